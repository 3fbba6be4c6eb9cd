"""Collocations: phrases whose words come together more often than apart.

Phrases grow by one word a round. A phrase can only be frequent if the phrases
without its first and without its last word are, so each round counts only what
continues the phrases that were frequent before. While these are few, they lie in a
double-array trie that every worker gets; numpy moves the states of all text
positions through it at once. More of them are marked in a bit map of fixed size,
which Spark fills, so no list of phrases ever passes through the driver. Spark sums
the counts of all shards of text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.workers import share_package, split_words
from starmart.session import materialize

#: Most phrases in a trie, which is built on the driver.
BLOCK_PHRASES = 20_000
#: Bits of the map that marks any number of phrases: 16 MB.
FILTER_BITS = 1 << 27
#: A word's number is two digits of the trie's alphabet.
DIGIT = 2048
#: Bytes of text handled at once, and distinct words and continuations that a worker keeps before passing them on.
SLICE_BYTES = 1_500_000
KEPT_WORDS = 300_000
KEPT_SUMS = 1_000_000
#: Language of texts without one.
UNDETERMINED = "und"
#: Signs that end a piece of text, and white space within it.
BREAKS, BLANKS = b".,;:!?\n\v\f\r", b" \t"
_IS_BREAK = bytes(b in BREAKS for b in range(256))


def tokens(texts: list[bytes | None], numbers: defaultdict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """The ``numbers`` of the words of texts, A-Z in lower case, with a 0 wherever a piece ends; and the text that each is from."""
    texts = [text or b"" for text in texts]
    joined = b"\n".join([*texts, b""])
    words, begins = split_words(joined.lower(), BREAKS + BLANKS)
    known = np.fromiter(map(numbers.__getitem__, words.dictionary.to_numpy(zero_copy_only=False)), np.int32, len(words.dictionary))
    piece = np.cumsum(np.frombuffer(joined.translate(_IS_BREAK), np.uint8), dtype=np.int32)[begins]
    width = 1 + np.append(piece[1:] != piece[:-1], True)[: len(words)]
    found = np.zeros(width.sum(), np.int32)
    found[np.cumsum(width) - width] = known[words.indices.to_numpy()]
    ends = np.cumsum([len(text) + 1 for text in texts])
    return found, np.repeat(np.searchsorted(ends, begins, "right"), width)


class PhraseTrie:
    """A double-array trie: the child of state ``s`` by digit ``d`` is ``base[s] + d`` if ``check`` there is ``s``.

    Phrases of one length are given as a language and words; a phrase's state
    has its place in that list in ``phrase``.
    """

    def __init__(self, langs: list[str], phrases: list[list[bytes]]):
        numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__)
        coded = np.array([[numbers[w] for w in words] for words in phrases], np.int64).reshape(len(phrases), -1)
        self.words = dict(numbers)
        if len(self.words) >= DIGIT**2:
            raise ValueError("too many different words for one trie")
        self.roots = {lang: i for i, lang in enumerate(dict.fromkeys(langs))}
        self.depth = coded.shape[1]
        digits = np.stack([coded // DIGIT, coded % DIGIT], axis=2).reshape(len(phrases), -1)
        node = np.array([self.roots[lang] for lang in langs], np.int64)
        # Nodes level by level: the parent and digit of each, and each phrase's node.
        parents, edges, made = [], [], len(self.roots)
        for level in range(digits.shape[1]):
            keys, node = np.unique(node * DIGIT + digits[:, level], return_inverse=True)
            parents.append(keys // DIGIT)
            edges.append(keys % DIGIT)
            node = node + made
            made += len(keys)
        self._place(np.concatenate([np.empty(0, np.int64), *parents]), np.concatenate([np.empty(0, np.int64), *edges]), made)
        self.phrase = np.full(len(self.base), -1, np.int32)
        self.phrase[self.slot[node]] = np.arange(len(phrases))
        del self.slot

    def _place(self, parent: np.ndarray, edge: np.ndarray, nodes: int) -> None:
        """Find a base for every node with children, so that no two children share a slot."""
        roots = len(self.roots)
        order = np.lexsort((edge, parent))
        owner, first, sizes = np.unique(parent[order], return_index=True, return_counts=True)
        edges = edge[order]
        used = np.zeros(roots + 4 * len(edge) + 4 * DIGIT, bool)
        used[:roots] = True
        bases = np.zeros(len(owner), np.int64)
        by_size = np.argsort(-sizes, kind="stable")
        start, previous = roots, 0
        many = by_size[sizes[by_size] > 12]
        for i in many.tolist():  # large families one by one, at the first place where they fit
            family = edges[first[i] : first[i] + sizes[i]]
            if sizes[i] < previous // 2 or not previous:
                start, previous = roots, int(sizes[i])
            while True:
                if start + 64 + DIGIT > len(used):
                    used = np.append(used, np.zeros(len(used), bool))
                free = ~used[start + np.arange(64)[:, None] + family].any(axis=1)
                if free.any():
                    bases[i] = start + int(np.argmax(free))
                    used[bases[i] + family] = True
                    break
                start += 64
        few, rng = by_size[(sizes[by_size] <= 12) & (sizes[by_size] > 1)], np.random.default_rng(1)
        while len(few):  # small families all at once at random places; those that collide try again
            tried = rng.integers(roots, len(used) - DIGIT, len(few))
            member = np.repeat(np.arange(len(few)), sizes[few])
            at = np.arange(len(member)) - np.repeat(np.cumsum(sizes[few]) - sizes[few], sizes[few]) + np.repeat(first[few], sizes[few])
            slots = tried[member] + edges[at]
            clash = used[slots]
            _, same, times = np.unique(slots, return_inverse=True, return_counts=True)
            failed = np.bincount(member, clash | (times[same] > 1), len(few)) > 0
            used[slots[~failed[member]]] = True
            bases[few[~failed]] = tried[~failed]
            few = few[failed]
        single = by_size[sizes[by_size] == 1]
        room = np.flatnonzero(~used)
        room = room[room >= roots + DIGIT][: len(single)]
        bases[single] = room - edges[first[single]]
        # Slots of all nodes, then both arrays.
        self.slot = np.arange(nodes)
        self.slot[roots + order] = np.repeat(bases, sizes) + edges
        self.base = np.zeros(len(used) + DIGIT, np.int32)
        self.check = np.full(len(used) + DIGIT, -1, np.int32)
        self.base[self.slot[owner]] = bases
        self.check[self.slot[roots:]] = self.slot[parent]

    def walk(self, words: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions where a phrase starts, and its place in the list; ``words`` are numbers, 0 for unknown ones."""
        at = np.arange(max(len(words) - self.depth + 1, 0))
        states, high, low = states[at], words // DIGIT, words % DIGIT
        for level in range(self.depth):
            for digits in (high, low):
                following = self.base[states] + digits[at + level]
                alive = self.check[following] == states
                at, states = at[alive], following[alive]
        return at, self.phrase[states]


class _Sums:
    """Numbers of equal rows of whole numbers, added up whenever many have come together."""

    def __init__(self, names: list[str]):
        self.names, self.parts, self.size = names, [], 0

    def add(self, *columns: np.ndarray) -> None:
        self.parts.append(self._summed(pa.table([*map(pa.array, columns), pa.repeat(pa.scalar(1, pa.int64()), len(columns[0]))], [*self.names, "n"])))
        self.size += len(self.parts[-1])
        if self.size > KEPT_SUMS:
            self.merge()

    def _summed(self, rows: pa.Table) -> pa.Table:
        return rows.group_by(self.names, use_threads=False).aggregate([("n", "sum")]).rename_columns([*self.names, "n"])

    def merge(self) -> pa.Table | None:
        if self.parts:
            self.parts = [self._summed(pa.concat_tables(self.parts))]
            self.size = len(self.parts[0])
            pa.default_memory_pool().release_unused()  # grouping took several times the memory that its result takes
        return self.parts[0] if self.parts else None


def _counted(
    batches: Iterator[pa.RecordBatch], names: list[str], langs: dict[str, int],
    pick: Callable[[np.ndarray, np.ndarray, dict[bytes, int]], tuple[np.ndarray, ...]], rows: Callable[[pa.Table, pa.Array], pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Counts over a shard of texts: what ``pick`` finds in each slice of them, added up and turned into ``rows``."""

    def fresh() -> tuple[defaultdict[bytes, int], _Sums]:
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        numbers[b"."]  # the number 0, since no word is a full stop
        return numbers, _Sums(names)

    def flush() -> Iterator[pa.RecordBatch]:
        if (summed := sums.merge()) is not None:
            held = pa.array(list(numbers), pa.binary())
            for i in range(0, len(summed), 100_000):
                yield from rows(summed.slice(i, 100_000), held).combine_chunks().to_batches()

    numbers, sums = fresh()
    for batch in batches:
        step = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        for i in range(0, len(batch), step):
            named, texts = batch.slice(i, step).columns
            words, owners = tokens(texts.cast(pa.binary()).to_pylist(), numbers)
            places = np.array([langs[x] for x in named.to_pylist()], np.int32)[owners]
            sums.add(*pick(places, words, numbers))
            if len(numbers) > KEPT_WORDS or sums.size > KEPT_SUMS:
                yield from flush()
                numbers, sums = fresh()
    yield from flush()


def _shard_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a shard of texts."""
    langs: defaultdict[str, int] = defaultdict(count().__next__)

    def pick(places: np.ndarray, words: np.ndarray, _: dict[bytes, int]) -> tuple[np.ndarray, ...]:
        at = np.flatnonzero(words)
        return places[at], words[at]

    def rows(summed: pa.Table, held: pa.Array) -> pa.Table:
        return pa.table({"lang": pa.array(list(langs), pa.string()).take(summed["lang"]), "word": held.take(summed["word"]), "n": summed["n"]})

    return _counted(batches, ["lang", "word"], langs, pick, rows)


def _shard_continuations(trie: Callable[[], PhraseTrie]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each word follows each of the trie's phrases in a shard of texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = trie()
        langs: defaultdict[str, int] = defaultdict(lambda: -1, known.roots)
        table: list[int] = []
        seen: list[dict] = [{}]

        def pick(places: np.ndarray, words: np.ndarray, numbers: dict[bytes, int]) -> tuple[np.ndarray, ...]:
            if numbers is not seen[0]:
                seen[0] = numbers
                table.clear()
            table.extend(known.words.get(w, 0) for w in islice(numbers, len(table), None))
            at, found = known.walk(np.where(places >= 0, np.array(table)[words], 0), np.maximum(places, 0))
            inside = at + known.depth < len(words)
            at, found = at[inside], found[inside]
            after = words[at + known.depth]
            return found[after > 0], after[after > 0]

        def rows(summed: pa.Table, held: pa.Array) -> pa.Table:
            return pa.table({"prefix": summed["prefix"].cast(pa.int64()), "word": held.take(summed["word"]), "n": summed["n"]})

        return _counted(batches, ["prefix", "word"], langs, pick, rows)

    return run


def _mark(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def _slots(langs: np.ndarray, words: list[np.ndarray]) -> np.ndarray:
    """The place of phrases in a map of ``FILTER_BITS`` bits, from the marks of their language and words."""
    state = langs
    for word in words:
        state = (state ^ word) * np.uint64(0x9E3779B97F4A7C15)
        state = state ^ (state >> np.uint64(32))
    return (state % np.uint64(FILTER_BITS)).astype(np.int64)


def _phrase_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            marks = [np.array([_mark(w) for w in x.dictionary.to_pylist()], np.uint64)[x.indices.to_numpy()]
                     for x in (batch["lang"].cast(pa.binary()).dictionary_encode(), batch["words"].flatten().dictionary_encode())]
            slots = _slots(marks[0], list(marks[1].reshape(len(batch), -1).T))
            yield pa.RecordBatch.from_arrays([pa.array(slots + 1)], ["slot"])  # Spark's bit maps count from 1


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """A map with the bits of all ``phrases`` set. Spark fills it in pieces; its size is the same for any number of phrases."""
    pieces = phrases.select("lang", "words").mapInArrow(_phrase_slots, "slot long").groupBy(F.bitmap_bucket_number("slot").alias("piece"))
    pieces = pieces.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).toArrow()
    filled = np.zeros((-(-FILTER_BITS // 32768), 4096), np.uint8)
    for piece, bits in zip(pieces["piece"].to_pylist(), pieces["bits"], strict=True):
        filled[piece - 1] = np.frombuffer(bits.as_py(), np.uint8)
    return filled.reshape(-1)


def _shard_phrases(bit_map: Callable[[], np.ndarray], length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often phrases of ``length`` words occur in a shard of texts, if the map has both phrases one word shorter.

    A few others share a bit with one in the map; they are counted too, just as exactly.
    """
    names = ["lang", *(f"w{i}" for i in range(length))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bit_map()
        langs: defaultdict[str, int] = defaultdict(count().__next__)
        marks, seen = [np.empty(0, np.uint64)], [{}]

        def pick(places: np.ndarray, words: np.ndarray, numbers: dict[bytes, int]) -> tuple[np.ndarray, ...]:
            if numbers is not seen[0]:
                seen[0], marks[0] = numbers, np.empty(0, np.uint64)
            marks[0] = np.append(marks[0], np.array([_mark(w) for w in islice(numbers, len(marks[0]), None)], np.uint64))
            starts = max(len(words) - length + 2, 0)  # of phrases one word shorter
            lang = np.array([_mark(x.encode()) for x in langs], np.uint64)[places[:starts]]
            word = marks[0][words]
            slots = _slots(lang, [word[i : i + starts] for i in range(length - 1)])
            held = (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)
            whole = held[:-1] & held[1:]
            for i in range(length):
                whole &= words[i : i + starts - 1] > 0
            at = np.flatnonzero(whole)
            return places[at], *(words[at + i] for i in range(length))

        def rows(summed: pa.Table, held: pa.Array) -> pa.Table:
            phrase = pc.binary_join_element_wise(*(held.take(summed[x].combine_chunks()) for x in names[1:]), pa.scalar(b" ", pa.binary()))
            return pa.table({"lang": pa.array(list(langs), pa.string()).take(summed["lang"].combine_chunks()), "phrase": phrase.cast(pa.string()), "n": summed["n"]})

        return _counted(batches, names, langs, pick, rows)

    return run


def _one_word_longer(texts: DataFrame, frequent: DataFrame, length: int, least: int) -> DataFrame:
    """The phrases of ``length`` words that occur at least ``least`` times, given those one word shorter."""
    context = texts.sparkSession.sparkContext
    if frequent.count() <= BLOCK_PHRASES:
        phrases = frequent.select("lang", "words").toArrow()
        places = pa.table({"prefix": pa.array(np.arange(len(phrases)), pa.int64()), "lang": phrases["lang"], "words": phrases["words"]})
        trie = context.broadcast(PhraseTrie(phrases["lang"].to_pylist(), phrases["words"].to_pylist()))
        found = texts.mapInArrow(_shard_continuations(lambda: trie.value), "prefix long, word binary, n long")
        found = found.groupBy("prefix", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
        found = found.join(texts.sparkSession.createDataFrame(places), "prefix")
        return found.select("lang", F.concat("words", F.array("word")).alias("words"), "f")
    bit_map = context.broadcast(_bit_map(frequent))
    found = texts.mapInArrow(_shard_phrases(lambda: bit_map.value, length), "lang string, phrase string, n long")
    found = found.groupBy("lang", "phrase").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    return found.select("lang", F.split("phrase", " ").cast("array<binary>").alias("words"), "f")


def count_phrases(texts: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """How often every phrase of up to ``longest`` words occurs in ``texts`` (``lang``, ``text``), if at least ``least`` times.

    Returns ``lang``, ``words`` (binary) and ``f``, and the number ``n`` of all words of each language.
    """
    share_package(texts.sparkSession)
    sums = texts.mapInArrow(_shard_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("f"))
    sums = materialize(sums, "phrase-words")
    counted = [sums.where(F.col("f") >= least).select("lang", F.array("word").alias("words"), "f")]
    for length in range(2, longest + 1):
        if counted[-1].isEmpty():
            break
        counted.append(materialize(_one_word_longer(texts, counted[-1], length, least), "phrases"))
    return reduce(DataFrame.union, counted), sums.groupBy("lang").agg(F.sum("f").alias("n"))


def _phrase(words: Column) -> Column:
    return F.array_join(F.transform(words, lambda w: w.cast("string")), " ")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language, of two to ``longest`` words, by how often their parts come together.

    Takes ``lang`` and ``text``; other columns are ignored. Null texts are empty
    and texts without a language count as ``und``. A-Z are lower-cased; phrases do not cross ``.,;:!?`` or
    line breaks. A phrase that occurs ``a`` times scores 2,000,000 a / (l + r), rounded down, where l and r
    count its two parts at the cut with the lowest score. Phrases that are mostly
    part of one longer phrase (in at least 80% of cases) are left out. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    counted, totals = count_phrases(texts, least, longest)
    counts = materialize(counted.select("lang", "words", _phrase(F.col("words")).alias("phrase"), "f"), "phrase-counts")
    size = F.size("words")
    long = counts.where(size > 1)
    cuts = long.select("lang", "phrase", F.col("f").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _phrase(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
                       _phrase(F.slice("words", F.col("k") + 1, size)).alias("right"))
    parts = counts.select("lang", "phrase", "f")
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    score = F.expr("cast(2000000 * cast(a as decimal(20,0)) as decimal(38,0)) div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    def inside(words: Column) -> Column:
        """All shorter phrases of two words or more within a phrase."""
        sizes = F.sequence(F.lit(2), F.size(words) - 1)
        return F.flatten(F.transform(sizes, lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: _phrase(F.slice(words, i, n)))))

    held = long.where(size > 2).select("lang", F.explode(inside(F.col("words"))).alias("phrase"), "f")
    held = held.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    whole = F.col("longer").isNull() | (100 * F.col("longer").cast("decimal(20,0)") < 80 * F.col("a").cast("decimal(20,0)"))
    kept = scored.join(held, ["lang", "phrase"], "left").where(whole).select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
