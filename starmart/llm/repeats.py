"""Passages that repeat across a corpus, found with longest-previous-factor arrays.

A byte is removed when some string of ``LENGTH`` bytes that covers it also starts
earlier. The suffix array of a whole corpus fits no machine, so its suffixes are
first brought together by content. The smallest hash among the ``GRAM``-byte
pieces of a string, its anchor, is the same wherever the string occurs. Starts in
a row that share their anchor form a zone:

* zones of equal bytes repeat as a whole, and the first one stays;
* zones of equal anchor but different bytes share some strings perhaps. Only
  these, the edges of repeated passages, go through a suffix array. In suffix
  order, the previous and next suffix of smaller position are the longest
  earlier matches, which tells every start whether its string came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.simhash import hash_slices
from starmart.llm.workers import batch_column, share_package
from starmart.session import materialize

LENGTH = 100
GRAM = 32
WINDOW = LENGTH - GRAM + 1
#: Bytes of text, and of edge zones, handled at once in a worker.
SEGMENT = 2_000_000
#: Anchors with more edge zones than this are compared string by string in Spark instead of in one worker.
CROWD = 100_000
#: Stands for a null id while positions are compared.
NO_ID = -(2**63)
REPEATED, EDGE = 1, 2


def _smallest(values: np.ndarray) -> np.ndarray:
    """The least of each ``WINDOW`` neighbouring values."""
    size = 1
    while 2 * size <= WINDOW:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = WINDOW - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of the string at each start, and whether the string holds it twice."""
    grams, size, factor = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15), 1, np.uint64(0xC2B2AE3D27D4EB4F)
    while size < GRAM:
        grams = (grams ^ (grams >> np.uint64(31))) * factor
        grams = grams[:-size] * np.uint64(2 * size + 1) + grams[size:]
        size *= 2
    grams ^= grams >> np.uint64(29)
    # The low bits carry the place: the least and the greatest place of a tie differ.
    place, high = np.arange(len(grams), dtype=np.uint64) & np.uint64(127), grams & ~np.uint64(127)
    first, last = _smallest(high | place), _smallest(high | (np.uint64(127) - place))
    return (first >> np.uint64(7)).astype(np.int64), (first & np.uint64(127)) != np.uint64(127) - (last & np.uint64(127))


def zones(ids: list[int], hashes: list[int], texts: list[bytes]) -> dict[str, np.ndarray]:
    """Zones of the texts, each known by its id and hash; those equal to an earlier one of the same batch are marked as repeated."""
    joined = b"".join(texts)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    found = []
    for low in range(0, max(len(joined) - LENGTH + 1, 0), SEGMENT):
        part = joined[low : low + SEGMENT + LENGTH - 1]
        anchor, twice = anchors(np.frombuffer(part, np.uint8))
        at = np.arange(low, low + len(anchor))
        owner = np.searchsorted(begins, at, "right") - 1
        inside = at + LENGTH <= (begins + sizes)[owner]
        at, anchor, twice, owner = at[inside], anchor[inside], twice[inside], owner[inside]
        if not len(at):
            continue
        fresh = np.ones(len(at), bool)
        fresh[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(at) != 1)
        first = np.flatnonzero(fresh)
        count = np.diff(np.append(first, len(at)))
        digest = hash_slices(part, at[first] - low, count + LENGTH - 1).view(np.int64)
        ties = np.logical_or.reduceat(twice, first) | (count > WINDOW)
        mine = owner[first]
        found.append((anchor[first], digest, np.array(ids, np.int64)[mine], np.array(hashes, np.int64)[mine], at[first] - begins[mine], count, ties))
    if not found:
        found = [tuple(np.empty(0, np.int64) for _ in range(7))]
    anchor, digest, doc, text, start, count, ties = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((start, text, doc, digest, anchor))
    anchor, digest, doc, text, start, count, ties = (x[order] for x in (anchor, digest, doc, text, start, count, ties))
    repeated = np.zeros(len(anchor), bool)
    repeated[1:] = (anchor[1:] == anchor[:-1]) & (digest[1:] == digest[:-1]) & (
        (doc[1:] != doc[:-1]) | (text[1:] != text[:-1]) | (start[1:] != start[:-1]))
    # What is settled needs no meeting, so it is spread out instead of following its anchor.
    spread = np.where(repeated, (doc * 1_000_003 + start) * 7_919, anchor)
    return {"anchor": spread, "digest": digest, "doc": doc, "text": text, "start": start, "count": count,
            "mark": np.where(repeated, REPEATED, np.where(ties.astype(bool), EDGE, 0))}


_ZONE = "anchor long, digest long, doc long, text long, start long, count long, mark long"
_COLUMNS = ("anchor", "digest", "doc", "text", "start", "count", "mark")


def _batch(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array(np.asarray(v, np.int64)) for k, v in columns.items()})


def _find_zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, len(batch) * SEGMENT // max(batch.nbytes, 1))
        for i in range(0, len(batch), rows):
            part = batch.slice(i, rows)
            yield _batch(zones(part.column(0).to_pylist(), part.column(1).to_pylist(), [x or b"" for x in part.column(2).to_pylist()]))


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of zones in order of anchor, bytes and position: those that repeat an earlier one, and the edges.

    Only the first zone of the current anchor waits for its successor, so a
    frequent anchor needs no memory.
    """
    waiting = np.empty((len(_COLUMNS), 0), np.int64)
    closed = {"anchor": None}  # the anchor known to have several kinds of zones

    def settle(rows: np.ndarray, last: bool) -> tuple[np.ndarray, np.ndarray]:
        anchor, digest, doc, text, start, _, mark = rows
        known = mark == REPEATED
        same = np.zeros(rows.shape[1], bool)
        same[1:] = anchor[1:] == anchor[:-1]
        equal = same.copy()
        equal[1:] &= digest[1:] == digest[:-1]
        leads = ~equal  # first of its kind
        head = np.maximum.accumulate(np.where(leads, np.arange(len(anchor)), 0))
        repeated = known | (equal & ((doc != doc[head]) | (text != text[head]) | (start != start[head])))
        group = np.cumsum(~same) - 1
        kinds = np.bincount(group, leads & ~known, group[-1] + 1)[group]
        edge = leads & ~known & ((kinds > 1) | (mark == EDGE) | (anchor == closed["anchor"]))
        # The last kind stays to be compared with the next batch.
        keep = len(anchor) if last else head[-1]
        if not last and kinds[-1] > 1:
            closed["anchor"] = anchor[-1]
        out = rows[:, :keep].copy()
        out[-1] = np.where(repeated[:keep], REPEATED, np.where(edge[:keep], EDGE, 0))
        held = rows[:, keep : keep + 1] if not last else rows[:, :0]
        later = rows[:, keep + 1 :][:, repeated[keep + 1 :]].copy() if not last else rows[:, :0]
        if later.shape[1]:
            later[-1] = REPEATED
        return np.concatenate([out[:, out[-1] > 0], later], axis=1), held

    for batch in batches:
        rows = np.concatenate([waiting, np.stack([np.asarray(c, np.int64) for c in batch.columns])], axis=1)
        if rows.shape[1]:
            done, waiting = settle(rows, False)
            yield _batch(dict(zip(_COLUMNS, done, strict=True)))
    if waiting.shape[1]:
        yield _batch(dict(zip(_COLUMNS, settle(waiting, True)[0], strict=True)))


def earlier_matches(text: bytes, starts: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Whether the string at each start of ``text`` also occurs at a start of smaller position.

    Sorts the suffixes by their first ``LENGTH`` bytes. Each one's longest
    previous factor is shared with the nearest suffix of smaller position before
    or after it in that order.
    """
    count = len(starts)
    if not count:
        return np.zeros(0, bool)
    words = np.ndarray((len(text) + 1,), ">u8", np.frombuffer(text + bytes(8), np.uint8), strides=(1,))
    offsets = [*range(0, LENGTH - 7, 8), *([LENGTH - 8] if LENGTH % 8 else [])]
    keys = [words[starts + i].astype(np.uint64) for i in offsets]
    order = np.lexsort((position, *keys[::-1]))
    apart = np.zeros(count, bool)  # shares fewer than LENGTH bytes with the suffix before
    apart[0] = True
    for key in keys:
        apart[1:] |= key[order[1:]] != key[order[:-1]]
    shared = np.cumsum(apart)
    place = position[order]
    flagged = np.zeros(count, bool)
    for step in (-1, 1):
        near = np.arange(count) + step
        while True:  # follow the neighbours' own links past larger positions
            inside = (near >= 0) & (near < count)
            far = np.flatnonzero(inside)
            far = far[(place[near[far]] >= place[far]) & (shared[near[far]] == shared[far])]
            if not len(far):
                break
            near[far] = near[near[far]]
        inside = np.flatnonzero((near >= 0) & (near < count))
        flagged[order[inside[shared[near[inside]] == shared[inside]]]] = True
    return flagged


def _compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Starts with an earlier match, from edge zones in order of their anchor."""
    rows: list[tuple] = []

    def done(group: list[tuple]) -> pa.RecordBatch:
        texts = [r[4] for r in group]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        counts = sizes - LENGTH + 1
        doc, text, first = (np.repeat([r[i] for r in group], counts) for i in (1, 2, 3))
        inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = np.repeat(np.cumsum(sizes) - sizes, counts) + inner
        start = first + inner
        order = np.lexsort((start, text, doc))
        fresh = np.ones(len(order), bool)
        fresh[1:] = np.any([x[order[1:]] != x[order[:-1]] for x in (doc, text, start)], axis=0)
        position = np.empty(len(order), np.int64)
        position[order] = np.cumsum(fresh)
        hit = earlier_matches(b"".join(texts), begin, position)
        return _batch({"doc": doc[hit], "text": text[hit], "start": start[hit], "count": np.ones(int(hit.sum()), np.int64)})

    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= SEGMENT and row[0] != rows[-1][0]:
                yield done(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[4])
    if rows:
        yield done(rows)


def _strings(pieces: list) -> list:
    """Two hashes of every string of a zone; the second is taken from the reversed bytes."""
    out = []
    for piece in pieces:
        starts = np.arange(len(piece) - LENGTH + 1)
        size = np.full(len(starts), LENGTH)
        a, b = hash_slices(piece, starts, size), hash_slices(piece[::-1], starts[::-1].copy(), size)
        out.append([{"a": x, "b": y} for x, y in zip(a.view(np.int64).tolist(), b.view(np.int64).tolist(), strict=True)])
    return out


def repeated_starts(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Runs of starts (``doc``, ``text``, ``start``, ``count``) whose strings also start earlier.

    ``docs`` has ``doc``, ``text`` (a hash of the bytes, which tells texts of one id apart) and binary ``bytes``.
    """
    share_package(docs.sparkSession)
    found = docs.select("doc", "text", "bytes").mapInArrow(_find_zones, _ZONE)
    ordered = found.repartition("anchor").sortWithinPartitions("anchor", "digest", "doc", "text", "start")
    settled = materialize(ordered.mapInArrow(_settle, _ZONE), "repeats-zones")

    edges = settled.where(F.col("mark") == EDGE)
    wanted = edges.groupBy("doc", "text").agg(F.collect_list(F.struct("anchor", "start", "count")).alias("zones"))
    cut = F.transform("zones", lambda z: F.struct(
        z["anchor"].alias("anchor"), z["start"].alias("start"),
        F.substr(F.col("bytes"), (z["start"] + 1).cast("int"), (z["count"] + LENGTH - 1).cast("int")).alias("piece")))
    pieces = materialize(docs.join(wanted, ["doc", "text"]).select("doc", "text", F.inline(cut)).select("anchor", "doc", "text", "start", "piece"), "repeats-edges")
    crowded = pieces.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor")
    few = pieces.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    compared = few.select("anchor", "doc", "text", "start", "piece").mapInArrow(_compare_edges, "doc long, text long, start long, count long")

    hashes = batch_column(_strings, "array<struct<a:long,b:long>>", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])), F.col("piece"))
    strings = pieces.join(crowded, "anchor", "left_semi").select("doc", "text", "start", F.posexplode(hashes).alias("at", "string")).select(
        "doc", "text", (F.col("start") + F.col("at")).alias("start"), "string.a", "string.b")
    place = F.struct("doc", "text", "start")
    firsts = strings.groupBy("a", "b").agg(F.min(place).alias("first"))
    crossed = strings.join(firsts, ["a", "b"]).where(place > F.col("first")).select("doc", "text", "start", F.lit(1).cast("long").alias("count"))
    return settled.where(F.col("mark") == REPEATED).select("doc", "text", "start", "count").union(compared).union(crossed)


def _keep(rows: list) -> list[dict]:
    out = []
    for row in rows:
        text = np.frombuffer(row["bytes"] or b"", np.uint8)
        change = np.zeros(len(text) + 1, np.int64)
        runs = np.array([(r["start"], r["start"] + r["count"] + LENGTH - 1) for r in row["runs"] or []], np.int64).reshape(-1, 2)
        np.add.at(change, runs[:, 0], 1)
        np.add.at(change, runs[:, 1], -1)
        gone = np.cumsum(change)[:-1] > 0
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        out.append({"kept": text[~gone].tobytes(), "removed": int(gone.sum()), "spans": spans})
    return out


def remove_repeats(docs: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Every text without the bytes of passages that came before.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_bytes``, ``kept`` (the
    remaining UTF-8 bytes), ``n_removed`` and ``n_spans`` for every row. Earlier
    means a smaller id, or the same id and an earlier start; a null id comes
    first, and different texts of one id follow the order of their hashes. Overlapping occurrences count, matches never cross texts, and all are
    judged on the input. Null texts are empty. Rows that repeat an id and its
    text are one document: neither makes the other a repeat.
    """
    given = docs.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    given = given.withColumn("text", F.xxhash64("bytes"))
    runs = repeated_starts(given, crowd).groupBy("doc", "text").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    kind = pa.struct([("kept", pa.binary()), ("removed", pa.int64()), ("spans", pa.int64())])
    cleaned = given.join(runs, ["doc", "text"], "left").select("doc_id", F.octet_length("bytes").cast("long").alias("n_bytes"), batch_column(
        _keep, "struct<kept:binary,removed:long,spans:long>", kind, F.struct("bytes", "runs")).alias("x"))
    return cleaned.select("doc_id", "n_bytes", "x.kept", F.col("x.removed").alias("n_removed"), F.col("x.spans").alias("n_spans"))
