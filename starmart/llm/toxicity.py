"""Toxicity scores from the nearest labelled examples.

Texts become TF-IDF vectors over every word of the examples. A word matches as
strongly as toxic examples favour it; words they do not favour only add to a
text's length. An inverted index of the examples stores, for every term and
block of examples, the largest weight. A search adds terms in order of what they
can still contribute and stops when the rest can bring no other example among
the nearest, so its result is exact. Neighbours
vote with weights that fall with distance, and votes are turned into
probabilities by how often equal votes were right among the examples.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.workers import batch_column, share_package, slices, split_words
from starmart.session import materialize

#: Most labelled examples in the index, chosen by a hash of their id.
MAX_EXAMPLES = 20_000
NEIGHBOURS = 15
#: Examples of average toxicity added to those that hold a term, so that a few say less than many.
PRIOR_EXAMPLES = 3
#: Share of its TF-IDF weight that every term adds to a text's length.
PLAIN_SHARE = 0.02
#: Words also count by their first bytes, which joins inflected forms.
BEGINNING = 4
#: Blocks of examples in the index, and examples that are compared in full once no others can be nearest.
BLOCKS = 8
FINALISTS = 150
#: Terms added before a search first looks whether it may stop.
FIRST_TERMS = 8
#: More than the share by which sums in single precision can be off.
ROUNDING = 1e-4
#: Words that a worker remembers.
KEPT_WORDS = 200_000
#: Half of the way from average to always toxic.
TELLING = 0.25
_BETWEEN = bytes(b for b in range(128) if not chr(b).isalpha())
_LETTERS_ONLY = bytes(32 if b in _BETWEEN else b for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_LETTERS_ONLY).split()


def forms(word: bytes) -> tuple[bytes, bytes]:
    """The terms a word counts for: itself, and its beginning marked with a star."""
    return word, word[:BEGINNING] + b"*"


def hashes(terms: Iterable[bytes]) -> np.ndarray:
    """Terms as 64-bit numbers, which stand for them everywhere: a million terms share one with a chance of 1 in 10 million."""
    return np.fromiter(map(xxhash.xxh64_intdigest, terms), np.uint64).view(np.int64)


def _held_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each batch's texts: how many hold each term, and how many of those are toxic."""
    for batch in batches:
        held: Counter[bytes] = Counter()
        toxic: Counter[bytes] = Counter()
        for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            terms = {form for word in set(words(text)) for form in forms(word)}
            held.update(terms)
            if label:
                toxic.update(terms)
        yield pa.RecordBatch.from_pydict({
            "term": pa.array(hashes(held), pa.int64()), "n": pa.array(list(held.values()), pa.int64()),
            "t": pa.array([toxic[x] for x in held], pa.int64())})


def example_terms(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The sorted terms of the examples (``text``, ``toxic``), and how far toxic ones favour each, from 0 to 1."""
    sums = examples.agg(F.count("*"), F.sum("toxic")).first()
    total, toxic = sums[0], sums[1] or 0
    if not 0 < toxic < total:
        return np.empty(0, np.int64), np.empty(0)
    share_package(examples.sparkSession)
    held = examples.select("text", "toxic").mapInArrow(_held_terms, "term long, n long, t long")
    table = held.groupBy("term").agg(F.sum("n").alias("n"), F.sum("t").alias("t")).toArrow().sort_by("term")
    n, t = table["n"].to_numpy(), table["t"].to_numpy()
    surplus = np.maximum(t - n * (toxic / total), 0) / (n + PRIOR_EXAMPLES) / (1 - toxic / total)
    return table["term"].to_numpy(), surplus**2


class Reading(NamedTuple):
    """What ``texts`` texts hold: their distinct words, the places of both forms of each, and for every word in order which it is and whose."""

    texts: int
    names: np.ndarray
    whole: np.ndarray
    beginning: np.ndarray
    word: np.ndarray
    owner: np.ndarray


class Vectors:
    """Turns texts into vectors over known terms; a term's place is that of its hash in sorted order.

    Words looked up before are remembered, each with the places of both its forms in one number.
    """

    def __init__(self, terms: np.ndarray, strength: np.ndarray, idf: np.ndarray):
        self.terms, self.strength, self.idf = terms, strength.astype(np.float32), idf.astype(np.float32)
        self.known: dict[bytes, int] = {}

    def __reduce__(self) -> tuple:
        return Vectors, (self.terms, self.strength, self.idf)

    def _places(self, terms: Iterable[bytes]) -> np.ndarray:
        """Places counted from 1, and 0 for unknown terms."""
        wanted = hashes(terms)
        if not len(self.terms):
            return np.zeros(len(wanted), np.int64)
        at = np.minimum(np.searchsorted(self.terms, wanted), len(self.terms) - 1)
        return np.where(self.terms[at] == wanted, at + 1, 0)

    def read(self, texts: list[str | None]) -> Reading:
        """Look up the words of all texts at once."""
        held = [(text or "").lower().encode() for text in texts]
        words, begins = split_words(b" ".join([*held, b""]), _BETWEEN)
        names = words.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        unseen = [name for name in names if name not in self.known]
        if unseen:
            whole, beginning = (self._places(x) for x in zip(*map(forms, unseen), strict=True))
            self.known.update(zip(unseen, (whole | beginning << 32).tolist(), strict=True))
        both = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))
        owner = np.searchsorted(np.cumsum([len(text) + 1 for text in held]), begins, "right")
        return Reading(len(texts), names, both & 0xFFFFFFFF, both >> 32, words.indices.to_numpy(), owner)

    def count(self, read: Reading) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The places of the terms that each text holds, text after text, their occurrences, and where each text begins and the last ends."""
        width = len(self.terms) + 1
        first = read.owner * width
        both, times = np.unique(np.concatenate([first + read.whole[read.word], first + read.beginning[read.word]]), return_counts=True)
        known = both % width > 0
        both, times = both[known], times[known]
        return both % width - 1, times, np.searchsorted(both, np.arange(read.texts + 1) * width)

    def weigh(self, read: Reading) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the terms that can match and their weights, as parts of the text's whole length."""
        terms, times, bounds = self.count(read)
        plain = (1 + np.log(times)) * self.idf[terms]
        weights = plain * self.strength[terms]
        vectors = []
        for a, b in pairwise(bounds.tolist()):
            every, some = plain[a:b], weights[a:b]
            telling = some > 0
            length = np.sqrt(some @ some + PLAIN_SHARE**2 * (every @ every))
            vectors.append((terms[a:b][telling].astype(np.int32), (some[telling] / length).astype(np.float32)))
        return vectors

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        return self.weigh(self.read([text]))[0]

    def telling(self, read: Reading) -> list[list[str]]:
        """For each text its terms that toxic examples favour most, in writing."""
        strong = np.append(False, self.strength >= TELLING)
        kinds = [strong[read.whole], strong[read.beginning]]
        found: list[set[bytes]] = [set() for _ in range(read.texts)]
        for form, kind in enumerate(kinds):
            at = np.flatnonzero(kind[read.word])
            for owner, name in zip(read.owner[at].tolist(), read.names[read.word[at]], strict=True):
                found[owner].add(forms(name)[form])
        return [[term.decode("utf-8", "replace") for term in sorted(terms)] for terms in found]


def document_frequencies(docs: DataFrame, vectors: Broadcast, terms: int) -> np.ndarray:
    """How many of the texts hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                total += np.bincount(vectors.value.count(vectors.value.read(part.to_pylist()))[0], minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(held, pa.int64()), "n": pa.array(total[held], pa.int64())})

    sums = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(terms)
    frequency[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return frequency


class BlockMaxIndex:
    """Exact cosine search over vectors of examples, no longer than 1, given as (terms, weights)."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], terms: int):
        self.size = len(vectors)
        self.sizes = np.array([len(t) for t, _ in vectors], np.int64)
        self.term = np.concatenate([np.empty(0, np.int32), *[t for t, _ in vectors]]).astype(np.int32)
        self.own = np.concatenate([np.empty(0, np.float32), *[w for _, w in vectors]]).astype(np.float32)
        self.terms, self.arranged = terms, False

    def arrange(self) -> None:
        """Build what searches need from the vectors, where the first search is made."""
        self.arranged = True
        # Terms are counted anew, without those that no example holds: small tables are faster to look up.
        held = np.flatnonzero(np.bincount(self.term, minlength=self.terms))
        self.number = np.full(self.terms, -1, np.int32)
        self.number[held] = np.arange(len(held))
        self.numbered = self.number[self.term]
        self.begins = np.cumsum(self.sizes) - self.sizes
        example = np.repeat(np.arange(self.size, dtype=np.int32), self.sizes)
        self.width = -(-self.size // BLOCKS)
        self.largest = np.zeros((len(held), BLOCKS), np.float32)
        np.maximum.at(self.largest, (self.numbered, example // max(self.width, 1)), self.own)
        self.peak = self.largest.max(axis=1)
        order = np.argsort(self.numbered, kind="stable")
        self.example, self.weight = example[order].astype(np.intp), self.own[order]
        self.bounds = np.searchsorted(self.numbered[order], np.arange(len(held) + 1))
        self.query = np.zeros(len(held))

    def vector(self, example: int) -> tuple[np.ndarray, np.ndarray]:
        if not self.arranged:
            self.arrange()
        part = slice(self.begins[example], self.begins[example] + self.sizes[example])
        return self.term[part], self.own[part]

    def __getstate__(self) -> tuple:
        """The vectors alone, packed, because every worker gets a copy."""
        return self.size, self.sizes, zlib.compress(self.term.tobytes(), 1), zlib.compress(self.own.tobytes(), 1), self.terms

    def __setstate__(self, state: tuple) -> None:
        self.size, self.sizes, term, own, self.terms = state
        self.term, self.own = np.frombuffer(zlib.decompress(term), np.int32), np.frombuffer(zlib.decompress(own), np.float32)
        self.arranged = False

    def _similarities(self, near: np.ndarray) -> np.ndarray:
        """The whole similarity of some examples to the vector in ``query``."""
        sizes = self.sizes[near]
        at = np.arange(sizes.sum()) + np.repeat(self.begins[near] - (np.cumsum(sizes) - sizes), sizes)
        return np.bincount(np.repeat(np.arange(len(near)), sizes), self.query[self.numbered[at]] * self.own[at], len(near))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of highest similarity above zero, and the similarities, best first."""
        if not self.arranged:
            self.arrange()
        terms = self.number[terms]
        terms, weights = terms[terms >= 0], weights[terms >= 0].astype(np.float32)
        order = np.argsort(-weights * self.peak[terms], kind="stable")
        terms, weights = terms[order], weights[order]
        # What the terms from each one on can still add, by block.
        rest = np.zeros((len(terms) + 1, BLOCKS), np.float32)
        rest[:-1] = np.cumsum((weights[:, None] * self.largest[terms])[::-1], axis=0)[::-1]
        begins, ends = self.bounds[terms].tolist(), self.bounds[terms + 1].tolist()
        scores, done, step = np.zeros(BLOCKS * self.width, np.float32), 0, FIRST_TERMS
        while True:
            for a, b, weight in zip(begins[done : done + step], ends[done : done + step], weights[done : done + step], strict=True):
                scores[self.example[a:b]] += weight * self.weight[a:b]
            done, step = min(done + step, len(terms)), 2 * step
            if skip >= 0:
                scores[skip] = 0
            above = scores[scores > 0]
            least = np.partition(above, -k)[-k] if len(above) > k else 0.0
            # What an example of each block needs to have by now.
            needed = np.maximum(least * (1 - ROUNDING) - rest[done] * (1 + ROUNDING), 0)
            near = np.flatnonzero(scores.reshape(BLOCKS, -1) >= needed[:, None])
            if done == len(terms) or len(near) <= FINALISTS:
                break
        near = near[(near < self.size) & (near != skip)]
        if done == len(terms):
            near = near[scores[near] > 0]
        self.query[terms] = weights
        # The best so far are compared first; most others cannot reach them then.
        near = near[np.argsort(-scores[near], kind="stable")]
        near, others = near[: 2 * k], near[2 * k :]
        similarity = self._similarities(near)
        if len(others):
            least = np.partition(similarity, -k)[-k]
            others = others[scores[others] + rest[done][others // self.width] * (1 + ROUNDING) >= least * (1 - ROUNDING)]
            near, similarity = np.concatenate([near, others]), np.concatenate([similarity, self._similarities(others)])
        self.query[terms] = 0
        top = np.lexsort((near, -similarity))[:k]
        top = top[similarity[top] > 0]
        return near[top], similarity[top]


def rising_rates(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of label 1 by vote, made never to fall as votes rise (isotonic regression); each step adds one half-right case."""
    groups: list[list[float]] = []  # lowest vote, positives, cases
    for vote in np.unique(votes):
        here = labels[votes == vote]
        groups.append([vote, float(here.sum()), float(len(here))])
        while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
            _, positives, cases = groups.pop()
            groups[-1][1] += positives
            groups[-1][2] += cases
    steps = np.array(groups).reshape(-1, 3)
    return steps[:, 0], (steps[:, 1] + 0.5) / (steps[:, 2] + 1)


class Scorer:
    """Scores vectors by distance-weighted votes of the nearest examples."""

    def __init__(self, examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, ids: np.ndarray, terms: int):
        filled = np.array([len(t) > 0 for t, _ in examples], bool)
        # Examples with the same leading term share blocks, which keeps the bounds tight.
        leading = np.array([t[np.argmax(w)] if len(t) else -1 for t, w in examples], np.int64)
        order = np.lexsort((ids, leading))[np.count_nonzero(~filled):]
        self.ids, self.labels = ids[order], labels[order]
        self.index = BlockMaxIndex([examples[i] for i in order], terms)
        without = labels[~filled]
        self.plain_rate = float((without.sum() + labels.mean()) / (len(without) + 1)) if len(labels) else 0.0

    def vote(self, near: np.ndarray, similarity: np.ndarray) -> float:
        if not len(near):
            return 0.0
        weights = similarity / (0.1 + np.maximum(1 - similarity, 0))
        return float((weights * self.labels[near]).sum() / weights.sum())

    def own_vote(self, example: int) -> float:
        """The vote of the other examples on one of them."""
        return self.vote(*self.index.search(*self.index.vector(example), NEIGHBOURS, skip=example))

    def score(self, terms: np.ndarray, weights: np.ndarray, steps: np.ndarray, rates: np.ndarray) -> tuple[float, list[int]]:
        """The probability that a text is toxic, and the ids of its nearest examples."""
        if not len(terms) or not self.index.size:
            return self.plain_rate, []
        near, similarity = self.index.search(terms, weights, NEIGHBOURS)
        at = max(int(np.searchsorted(steps, self.vote(near, similarity), "right")) - 1, 0)
        return float(rates[at]), self.ids[near].tolist()


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """Learn toxicity from labelled documents; returns a function from a text column to its findings.

    Learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1) joined to ``docs``
    (``doc_id``, ``text``), at most ``MAX_EXAMPLES`` of them; document
    frequencies cover all of ``docs``. The findings are a struct of ``score``,
    the probability that a text is toxic, ``examples``, the ids of its nearest
    examples, and ``terms``, its most telling terms. Null and empty texts, and texts
    without a telling term, get the rate of toxic examples among such texts;
    with no usable labels every score is 0.
    """
    spark = docs.sparkSession
    marked = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    # Labels may name documents that are gone, so the sample is drawn after the join. Of different texts of one id, one is taken.
    hashed = docs.select("doc_id", F.xxhash64("text").alias("hash")).join(marked.dropDuplicates(["doc_id"]), "doc_id")
    chosen = hashed.groupBy("doc_id").agg(F.min("hash").alias("hash"), F.first("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_EXAMPLES)
    chosen = materialize(chosen, "toxicity-examples")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash")).join(F.broadcast(chosen), ["doc_id", "hash"])
    texts = materialize(texts, "toxicity-texts")
    # Copies of one text would make its chance words look telling.
    terms, strength = example_terms(texts.join(F.broadcast(chosen.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))), ["doc_id", "hash"], "left_semi"))
    idf = np.ones(len(terms))
    if len(terms):
        held = document_frequencies(docs, spark.sparkContext.broadcast(Vectors(terms, strength, idf)), len(terms))
        idf = np.log((docs.count() + 1) / (held + 1)) + 1
    vectors = spark.sparkContext.broadcast(Vectors(terms, strength, idf))

    def weigh(texts: list) -> list[dict]:
        return [dict(zip(("terms", "weights"), vector, strict=True)) for vector in vectors.value.weigh(vectors.value.read(texts))]

    kind = pa.struct([("terms", pa.list_(pa.int32())), ("weights", pa.list_(pa.float32()))])
    made = batch_column(weigh, "struct<terms:array<int>,weights:array<float>>", kind, F.col("text"))
    rows = texts.select("doc_id", "toxic", made.alias("made")).dropDuplicates(["doc_id"]).select("doc_id", "toxic", "made.*").toArrow()  # MAX_EXAMPLES rows at most
    examples = [(t.values.to_numpy(), w.values.to_numpy()) for t, w in zip(rows["terms"], rows["weights"], strict=True)]
    scorer = Scorer(examples, rows["toxic"].to_numpy().astype(float), rows["doc_id"].to_numpy(), len(terms))
    labels_in_order = scorer.labels
    shared = spark.sparkContext.broadcast(scorer)
    del rows, examples, scorer
    own = batch_column(lambda places: [shared.value.own_vote(x) for x in places], "double", pa.float64(), F.col("id"))
    votes = spark.range(len(labels_in_order)).select("id", own.alias("vote")).toArrow()
    steps, rates = rising_rates(votes["vote"].to_numpy(), labels_in_order[votes["id"].to_numpy()])

    def find(texts: list) -> list[dict]:
        distinct = list(dict.fromkeys(texts))
        read, found = vectors.value.read(distinct), {}
        for text, vector, terms in zip(distinct, vectors.value.weigh(read), vectors.value.telling(read), strict=True):
            score, near = shared.value.score(*vector, steps, rates)
            found[text] = {"score": score, "examples": near, "terms": terms}
        return [found[text] for text in texts]

    kind = pa.struct([("score", pa.float64()), ("examples", pa.list_(pa.int64())), ("terms", pa.list_(pa.string()))])
    return lambda text: batch_column(find, "struct<score:double,examples:array<long>,terms:array<string>>", kind, text)
