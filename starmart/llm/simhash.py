"""SimHash near-duplicates: fingerprints of word shingles, linked at a small bit distance.

Fingerprints are compared through the binary Golay code. A 64-bit fingerprint
has three segments of 23, 23 and 18 bits. Every 23-bit word lies within three
bits of exactly one codeword, so the codewords of a segment and of its one-bit
neighbours are few, and two segments that differ in one bit share one of them.
Two differing bits leave some segment free of errors and the next one with at
most one, so a key of an exact segment and the next segment's codeword finds
every pair; the bit distance then decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.workers import batch_column
from starmart.session import materialize

SEED = 42
#: Bits of the segments, from the highest; the last is filled up with zeros.
SEGMENTS = ((41, 23), (18, 23), (0, 18))
#: The Golay code's generator x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101

# The five primes of XXH64.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _hash_equal_lengths(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """XXH64 of the strings of one length starting at ``at``; ``words`` holds the eight bytes from each offset."""
    done = 0
    if length >= 32:
        seed = np.uint64(SEED)
        lanes = [np.full(len(at), s, np.uint64) for s in (seed + _P1 + _P2, seed + _P2, seed, seed - _P1)]
        while done + 32 <= length:
            for i in range(4):
                lanes[i] = _rotate(lanes[i] + words[at + (done + 8 * i)] * _P2, 31) * _P1
            done += 32
        h = _rotate(lanes[0], 1) + _rotate(lanes[1], 7) + _rotate(lanes[2], 12) + _rotate(lanes[3], 18)
        for lane in lanes:
            h = (h ^ (_rotate(lane * _P2, 31) * _P1)) * _P1 + _P4
    else:
        h = np.full(len(at), np.uint64(SEED) + _P5, np.uint64)
    h = h + np.uint64(length)
    while done + 8 <= length:
        h = _rotate(h ^ (_rotate(words[at + done] * _P2, 31) * _P1), 27) * _P1 + _P4
        done += 8
    if done + 4 <= length:
        h = _rotate(h ^ ((words[at + done] & np.uint64(0xFFFFFFFF)) * _P1), 23) * _P2 + _P3
        done += 4
    while done < length:
        h = _rotate(h ^ ((words[at + done] & np.uint64(0xFF)) * _P5), 11) * _P1
        done += 1
    h = (h ^ (h >> np.uint64(33))) * _P2
    h = (h ^ (h >> np.uint64(29))) * _P3
    return h ^ (h >> np.uint64(32))


def hash_slices(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """XXH64, seed 42, of slices of ``text``; slices of one length are hashed together."""
    padded = np.frombuffer(text + bytes(8), np.uint8)
    words = np.ndarray((len(text) + 1,), "<u8", padded, strides=(1,))
    out = np.empty(len(starts), np.uint64)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    with np.errstate(over="ignore"):
        for group in np.split(order, cuts):
            if not len(group):
                continue
            length = int(lengths[group[0]])
            if length < 512:
                out[group] = _hash_equal_lengths(words, starts[group], length)
            else:  # few slices are this long
                out[group] = [xxhash.xxh64_intdigest(text[s : s + length], SEED) for s in starts[group].tolist()]
    return out


def fingerprints(texts: list[str], shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text, as signed integers."""
    out = np.zeros(len(texts), np.uint64)
    words = [text.encode().lower().split() for text in texts]  # of bytes, only A-Z and ASCII white space count
    filled = [i for i, w in enumerate(words) if w]
    if not filled:
        return out.view(np.int64)
    joined = b" ".join(b" ".join(words[i]) for i in filled)
    counts = np.array([len(words[i]) for i in filled])
    sizes = np.fromiter((len(x) for i in filled for x in words[i]), np.int64, int(counts.sum()))
    ends = np.cumsum(sizes + 1) - 1
    begins = ends - sizes
    made = np.maximum(counts - shingle + 1, 1)
    first = np.repeat(np.cumsum(counts) - counts, made) + np.arange(made.sum()) - np.repeat(np.cumsum(made) - made, made)
    last = first + np.repeat(np.minimum(counts, shingle), made) - 1
    hashes = hash_slices(joined, begins[first], ends[last] - begins[first])
    row_ends = np.cumsum(made)
    for i, end, n in zip(filled, row_ends.tolist(), made.tolist(), strict=True):
        bits = np.unpackbits(hashes[end - n : end].astype(">u8").view(np.uint8).reshape(n, 8), axis=1)
        out[i] = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > n).view(">u8")[0]
    return out.view(np.int64)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """SimHash of a text's word shingles, as a long; null texts and texts without words give zero.

    A-Z are lower-cased and words are parted by ASCII white space. A text with
    fewer words than a shingle is one shingle. A bit is set when more than half
    of the shingles' XXH64 hashes, repeats included, have it set.
    """

    return batch_column(lambda texts: fingerprints([x or "" for x in texts], shingle), "long", pa.int64(), text)


def _golay_errors() -> np.ndarray:
    """The error pattern of up to three bits that each 11-bit syndrome stands for."""
    bits = 1 << np.arange(23)
    one = np.append(0, bits)
    patterns = np.unique(one[:, None, None] | one[None, :, None] | one[None, None, :])
    table = np.zeros(2048, np.int64)
    table[_syndrome(patterns)] = patterns
    return table


def _syndrome(words: np.ndarray) -> np.ndarray:
    """The remainder of 23-bit words after division by the generator."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GENERATOR << (bit - 11))
    return words


def codewords(words: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """The index (the 12 message bits) of the Golay codeword nearest to each 23-bit word."""
    return (words ^ errors[_syndrome(words)]) >> 11


def golay_keys(prints: np.ndarray, errors: np.ndarray, reach: int) -> list[np.ndarray]:
    """Keys of each fingerprint: segment number, exact segment, codeword of the next segment.

    With ``reach`` 1 the codewords of the next segment's one-bit neighbours count
    too. Any two fingerprints at most two bits apart share a key of one's reach 1
    with the other's reach 0.
    """
    prints = prints.view(np.uint64)
    parts = [((prints >> np.uint64(low)) & np.uint64((1 << size) - 1)).astype(np.int64) for low, size in SEGMENTS]
    keys = []
    for i in range(3):
        exact, near, size = parts[i], parts[(i + 1) % 3], SEGMENTS[(i + 1) % 3][1]
        flips = np.append(0, 1 << np.arange(size)) if reach else np.zeros(1, np.int64)
        found = codewords(near[:, None] ^ flips[None, :], errors)
        keys.append((((np.int64(i) << 23) | exact) << 12)[:, None] | found)
    together = np.sort(np.concatenate(keys, axis=1), axis=1)
    fresh = np.ones(together.shape, bool)
    fresh[:, 1:] = together[:, 1:] != together[:, :-1]
    return [row[new] for row, new in zip(together, fresh, strict=True)]


def _keys(prints: Column, reach: int) -> Column:
    return batch_column(lambda rows: golay_keys(np.array(rows, np.int64), _golay_errors(), reach),
                        "array<long>", pa.list_(pa.int64()), prints)


def near_pairs(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints in column ``print`` that differ in ``distance`` bits at most (0 to 2)."""
    if not 0 <= distance <= 2:
        raise ValueError("the segments' keys cover distances up to two bits")
    probes = prints.select(F.col("print").alias("a"), F.explode(_keys(F.col("print"), 1)).alias("key"))
    index = prints.select(F.col("print").alias("b"), F.explode(_keys(F.col("print"), 0)).alias("key"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return probes.join(index, "key").where(close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Groups of documents whose fingerprints are linked at ``distance`` differing bits or fewer.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of the group, for every row.
    Texts without words share fingerprint zero and so one group. Rows without an
    id get their group's id, null when no row of the group has one.

    Documents with one fingerprint count as one vertex, so copies are never paired.
    """
    marked = materialize(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "simhash")
    classes = marked.groupBy("print").agg(F.min("doc_id").alias("first"))
    joined = connected_components(near_pairs(classes.select("print"), distance))
    grouped = classes.join(joined, classes["print"] == joined["vertex"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    # Only fingerprints with a partner need the second aggregation's result.
    labels = grouped.join(smallest, "component").select("print", "component_id")
    return marked.join(labels, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
