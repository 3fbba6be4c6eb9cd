"""Byte-pair encoding and decoding of text columns.

Texts are cut at single spaces, where no pre-token can cross. Each distinct
piece is encoded once per worker: many pieces lie end to end in one numpy array
of symbols, and every round merges the lowest-ranked pair of each word, found
by binary search over the sorted pair keys. Splitting rules follow the
tokenizer file (the JSON format of the ``tokenizers`` library).
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from starmart.llm.workers import batch_column

UNRANKED = np.iinfo(np.int64).max
#: Characters of text handled at once, and distinct pieces remembered per worker.
BATCH_CHARS = 1_000_000
MEMORY_PIECES = 200_000

# Classes of the characters below U+0300 whose runs form pre-tokens.
HARD, LETTER, NUMBER, OTHER, SPACE = range(5)


def _character_classes() -> np.ndarray:
    """Class per code point; HARD marks what needs the tokenizer's own splitter."""
    table = np.full(0x300, OTHER, np.uint8)
    for code in range(0x300):
        char = chr(code)
        if char in "'\x00İ" or char.isspace():
            table[code] = HARD
        elif unicodedata.category(char)[0] in "LN":
            table[code] = LETTER if unicodedata.category(char)[0] == "L" else NUMBER
    table[ord(" ")] = SPACE
    return table


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PairMerges:
    """The merge table of a vocabulary, applied to many words at once.

    Merging every occurrence of a word's lowest-ranked pair in one round gives
    the same result as merging one occurrence at a time, because no pair ranks
    before the merges that made its parts; the constructor checks that.
    """

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        made = {left + right: rank for rank, (left, right) in enumerate(pairs)}
        # A merged string drops the end-of-word mark of its left part only when there is none to drop.
        if len(made) != len(pairs) or any(max(made.get(a, -1), made.get(b, -1)) >= r for r, (a, b) in enumerate(pairs)):
            raise ValueError("merge ranks must follow the order in which their parts are made")
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        chars = byte_characters()
        self.inner = np.array([vocab[chars[b]] for b in range(256)], np.int64)
        self.last = np.array([vocab[chars[b] + suffix] for b in range(256)], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], UNRANKED)

    def merge(self, text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of non-empty words given as bytes end to end, and the number of ids of each word."""
        total = len(lengths)
        if not total:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        symbols, ends = self.inner[text], np.cumsum(lengths) - 1
        symbols[ends] = self.last[text[ends]]
        names, counts, done = np.arange(total), lengths.astype(np.int64), []
        rank = np.full(len(symbols), UNRANKED)
        rank[:-1] = self.ranks(symbols[:-1], symbols[1:])
        rank[ends] = UNRANKED
        while len(names):
            starts = np.cumsum(counts) - counts
            lowest = np.minimum.reduceat(rank, starts)
            finished = lowest == UNRANKED
            if finished.any():
                out = np.repeat(finished, counts)
                done.append((np.repeat(names[finished], counts[finished]), symbols[out]))
                symbols, rank = symbols[~out], rank[~out]
                names, counts, lowest = names[~finished], counts[~finished], lowest[~finished]
                if not len(names):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, counts))
            # Of overlapping occurrences (a a a) take the first, third and so on.
            fresh = np.ones(len(at), bool)
            fresh[1:] = np.diff(at) != 1
            index = np.arange(len(at))
            at = at[(index - np.maximum.accumulate(np.where(fresh, index, 0))) % 2 == 0]
            owner = np.repeat(np.arange(len(names)), counts)
            counts = counts - np.bincount(owner[at], minlength=len(names))
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at = at - np.arange(len(at))
            symbols, rank = symbols[keep], rank[keep]
            last = np.zeros(len(symbols), bool)
            last[np.cumsum(counts) - 1] = True
            touched = np.zeros(len(symbols), bool)
            touched[at] = touched[at[at > 0] - 1] = True
            rank[touched] = UNRANKED
            changed = np.flatnonzero(touched & ~last)
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        word, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=total)


class PieceSplitter:
    """Splits pieces of text into pre-tokens, as bytes end to end."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.lower = parsed["normalizer"] is not None
        self.single_digits = self.lower
        self.classes = _character_classes()
        self.bytes_of = {char: byte for byte, char in byte_characters().items()}
        self.specials = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

    def _exact(self, piece: str) -> list[bytes]:
        """Pre-tokens by the tokenizer's own normalizer and splitter."""
        if self.tokenizer.normalizer is not None:
            piece = self.tokenizer.normalizer.normalize_str(piece)
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)
        return [bytes(self.bytes_of[c] for c in token) for token, _ in found]

    def split(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all pre-tokens, the length of each, and the number of pre-tokens of each piece.

        Pieces of plain letters, digits and marks are cut where the character
        class changes; the few others go through the tokenizer's splitter.
        """
        joined = "\x00".join(pieces) + "\x00"
        simple = joined.count("\x00") == len(pieces)
        text = np.frombuffer((joined.lower() if self.lower else joined).encode(), np.uint8)
        ends = np.flatnonzero(text == 0)
        if not simple or len(ends) != len(pieces):
            exact = [self._exact(p) for p in pieces]
            flat = [t for tokens in exact for t in tokens]
            return (np.frombuffer(b"".join(flat), np.uint8), np.array([len(t) for t in flat], np.int64),
                    np.array([len(t) for t in exact], np.int64))
        following = np.append(text[1:], 0)
        inner = (text & 0xC0) == 0x80
        code = np.where(text < 0x80, text, np.where((text >= 0xC2) & (text < 0xCC),
                                                    ((text & 31).astype(np.int64) << 6) | (following & 63), 0))
        kind = self.classes[code]
        kind[1:][inner[1:]] = kind[:-1][inner[1:]]  # every simple character has two bytes at most
        kind[ends] = SPACE
        starts = np.append(0, ends[:-1] + 1)
        sizes = ends - starts + 1
        plain_space = (kind == SPACE)
        plain_space[ends] = False
        plain_space[starts] &= self.lower  # a leading space belongs to the first pre-token
        hard = np.logical_or.reduceat((kind == HARD) | plain_space, starts)
        begins = np.zeros(len(text), bool)
        begins[1:] = (kind[1:] != kind[:-1]) & (kind[:-1] != SPACE)
        if self.single_digits:
            begins |= (kind == NUMBER) & ~inner
        begins[starts] = True
        keep = np.repeat(~hard, sizes)
        keep[ends] = False
        begins &= keep
        owner = np.repeat(np.arange(len(pieces)), sizes)
        at = np.flatnonzero(begins[keep])
        text, owner_of = text[keep], owner[begins]
        lengths = np.diff(np.append(at, len(text)))
        counts = np.bincount(owner_of, minlength=len(pieces))
        if hard.any():
            exact = {int(i): self._exact(pieces[i]) for i in np.flatnonzero(hard)}
            more = [t for tokens in exact.values() for t in tokens]
            of = np.repeat(np.fromiter(exact, np.int64), [len(t) for t in exact.values()])
            lengths_all = np.concatenate([lengths, np.array([len(t) for t in more], np.int64)])
            first = np.concatenate([np.cumsum(lengths) - lengths, len(text) + np.cumsum([0, *map(len, more)])[:-1]]).astype(np.int64)
            text = np.concatenate([text, np.frombuffer(b"".join(more), np.uint8)])
            order = np.argsort(np.concatenate([owner_of, of]), kind="stable")
            lengths, first = lengths_all[order], first[order]
            text = text[np.repeat(first - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())]
            counts = np.bincount(np.concatenate([owner_of, of]).astype(np.int64), minlength=len(pieces))
        return text, lengths, counts


#: A single space between characters that are not white space: no pre-token crosses it.
_CUT = re.compile(r"(?<=\S) (?=\S)")


def cut(text: str) -> list[str]:
    """The text's pieces between single spaces; pieces after the first follow a space."""
    if len(" ".join(text.split())) == len(text):  # no white space beside other white space or at an end
        return text.split(" ")
    return _CUT.split(text)


def batches(texts: list[str]) -> Iterator[list[str]]:
    """The texts in groups of about ``BATCH_CHARS`` characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= BATCH_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


class Encoder:
    """Encodes texts with one tokenizer file, remembering frequent pieces."""

    def __init__(self, spec: str):
        self.splitter = PieceSplitter(spec)
        self.merges = PairMerges(json.loads(spec)["model"])
        #: By special token's id, by piece after a space, and by (piece,) where no space precedes.
        self.known: dict[int | str | tuple[str], bytes] = {i: i.to_bytes(4, "little") for i in self.splitter.specials.values()}

    def _solve(self, keys: list[str | tuple[str]]) -> list[bytes]:
        text, lengths, counts = self.splitter.split([k[0] if isinstance(k, tuple) else " " + k for k in keys])
        ids, sizes = self.merges.merge(text, lengths)
        ends = 4 * np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        packed, ends = ids.astype("<u4").tobytes(), ends.tolist()
        return [packed[a:b] for a, b in zip(ends, ends[1:], strict=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        specials, out = self.splitter.specials, []
        for group in batches(texts):
            cuts = []
            for text in group:
                parts = self.splitter.special_pattern.split(text) if any(s in text for s in specials) else [text]
                keys: list[int | str | tuple[str]] = []
                for part in parts:
                    if part in specials:
                        keys.append(specials[part])
                    elif part:
                        first, *rest = cut(part)
                        keys.append((first,))
                        keys.extend(rest)
                cuts.append(keys)
            new = [k for k in set().union(*cuts) if k not in self.known]
            if new:
                self.known.update(zip(new, self._solve(new), strict=True))
            out.extend(b"".join(map(self.known.__getitem__, keys)) for keys in cuts)
            self.known = trimmed(self.known)
        return out


def trimmed(known: dict) -> dict:
    """What to remember for the next batch: the oldest entries, which hold the frequent ones."""
    return known if len(known) <= MEMORY_PIECES else dict(islice(known.items(), MEMORY_PIECES // 2))


class Decoder:
    """Turns ids back into text."""

    def __init__(self, spec: str):
        parsed = json.loads(spec)
        back = {char: byte for byte, char in byte_characters().items()}
        strings = {i: bytes(back[c] for c in token) for token, i in parsed["model"]["vocab"].items()}
        strings |= {t["id"]: t["content"].encode() for t in parsed["added_tokens"]}
        self.strings = [strings.get(i, b"") for i in range(max(strings) + 1)]

    def decode(self, packed: bytes) -> str:
        ids = np.frombuffer(packed, "<u4").tolist()
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


class TokenCounter:
    """Counts tokens: one for each pre-token proven to be a whole token, merging only the rest."""

    def __init__(self, spec: str):
        self.splitter = PieceSplitter(spec)
        self.merges = PairMerges(json.loads(spec)["model"])
        self.whole = whole_tokens(spec)
        self.known: dict[str, int] = {}

    def _solve(self, pieces: list[str]) -> list[int]:
        text, lengths, counts = self.splitter.split(pieces)
        packed, ends = text.tobytes(), np.append(0, np.cumsum(lengths)).tolist()
        words = [packed[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        single = np.fromiter(map(self.whole.__contains__, words), bool, len(words))
        sizes = np.ones(len(words), np.int64)
        rest = text[np.repeat(~single, lengths)]
        sizes[~single] = self.merges.merge(rest, lengths[~single])[1]
        sums = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))]
        return np.diff(sums).tolist()

    def count(self, texts: list[str]) -> list[int]:
        specials, out = self.splitter.specials, []
        for group in batches(texts):
            cuts, extra = [], []
            for text in group:
                parts = self.splitter.special_pattern.split(text) if any(s in text for s in specials) else [text]
                extra.append(sum(p in specials for p in parts))
                cuts.append([x for p in parts if p and p not in specials for x in cut(p)])
            new = [k for k in set().union(*cuts) if k not in self.known]
            if new:
                self.known.update(zip(new, self._solve(new), strict=True))
            out.extend(n + sum(map(self.known.__getitem__, keys)) for n, keys in zip(extra, cuts, strict=True))
            self.known = trimmed(self.known)
        return out


def whole_tokens(spec: str) -> frozenset[bytes]:
    """Vocabulary strings that, standing alone as a word, encode as exactly their own token."""
    model = json.loads(spec)["model"]
    merges, suffix = PairMerges(model), model.get("end_of_word_suffix") or ""
    back = {char: byte for byte, char in byte_characters().items()}
    words = [(bytes(back[c] for c in token[: len(token) - len(suffix)]), i)
             for token, i in model["vocab"].items() if token.endswith(suffix) and len(token) > len(suffix)]
    text = np.frombuffer(b"".join(w for w, _ in words), np.uint8)
    ids, sizes = merges.merge(text, np.array([len(w) for w, _ in words], np.int64))
    first = ids[np.cumsum(sizes) - sizes]
    return frozenset(w for (w, i), n, got in zip(words, sizes, first, strict=True) if n == 1 and got == i)


@lru_cache(maxsize=4)
def _tool(kind: type, spec: str):
    """One encoder, decoder or counter per worker and tokenizer."""
    return kind(spec)


def read_spec(path: str) -> str:
    """The text of a tokenizer file; a vocabulary, so of bounded size."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Token ids of a text column, packed as little-endian unsigned 32-bit integers.

    Null and empty texts give no ids. Special-token strings inside a text become
    their token, as the ``tokenizers`` library does; nothing is added or cut.
    """
    spec = spark.sparkContext.broadcast(read_spec(tokenizer))
    return batch_column(lambda texts: _tool(Encoder, spec.value).encode([x or "" for x in texts]), "binary", pa.binary(), text)


def decoded(spark: SparkSession, ids: Column, tokenizer: str) -> Column:
    """The text of packed token ids (see ``encoded``), special tokens included; null gives empty text."""
    spec = spark.sparkContext.broadcast(read_spec(tokenizer))
    return batch_column(lambda rows: [_tool(Decoder, spec.value).decode(x or b"") for x in rows], "string", pa.string(), ids)


def token_count(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column, as a long; null and empty texts have none."""
    spec = spark.sparkContext.broadcast(read_spec(tokenizer))
    return batch_column(lambda texts: _tool(TokenCounter, spec.value).count([x or "" for x in texts]), "long", pa.int64(), text)
