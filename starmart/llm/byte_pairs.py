"""Byte-level BPE as folds over the bytes of words, inside Spark's own expressions.

A word starts as the string of its bytes, each written as one character. A fold
merges the neighbours whose joined bytes rank lowest until no joined pair is in
the vocabulary. Pairs are a literal map, dealt into buckets by hash because Spark
searches a map from its start. Distinct words that are frequent in the corpus are
folded once and join a second literal map; a rare word is folded where it stands.
Decoding joins the byte pieces that the ids stand for. No Python code runs on the rows.

The literals are session variables: a query takes over their values when it is
built, as one block of memory each. ``ByteEncoder.release`` gives the variables
back, which would otherwise stay in the driver's memory for as long as the session.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import materialize

#: Pre-tokens of the rank files: contractions, letters, digits, other signs, white space (Unicode's, by the U flag).
SPLIT = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Most words folded ahead, and the longest such word in characters; both bound the literal.
KNOWN_WORDS = 500_000
KNOWN_CHARS = 48
#: Words of more bytes merge all their pairs of the lowest rank at once.
LONG_WORD = 200
#: Tokens are written as one character each, from this one on, so that a word in the making is a short string.
FIRST_SYMBOL = 0xE000
#: The rank of neighbours that form no token, after all others; and a mark for both ends of a word.
NO_TOKEN, EDGE = "\U0010ffff", "|"
#: Bytes, as Latin-1 reads them.
OCTETS = bytes(range(256)).decode("ISO-8859-1")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token ids by their bytes, from a file of base64 tokens and ranks; a vocabulary, so of bounded size."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, file))}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def literal(rows: DataFrame, variables: list[str]) -> Column:
    """The single value of a DataFrame, as a constant; the name of its session variable is added to ``variables``."""
    spark, name = rows.sparkSession, f"literal_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(name)
    spark.sql(f"DECLARE VARIABLE {name} {rows.schema[0].dataType.simpleString()}")
    variables.append(name)
    spark.sql(f"SET VAR {name} = (SELECT * FROM {name})")
    spark.catalog.dropTempView(name)
    return F.expr(name)


class LiteralMap:
    """A constant map from the strings ``key`` of a bounded DataFrame to its ``value``, searched in the same time whatever its size."""

    def __init__(self, entries: DataFrame, size: int, variables: list[str]):
        self.mask = (1 << max(size.bit_length() - 1, 4)) - 1  # one or two keys a bucket
        bucket = F.map_from_entries(F.collect_list(F.struct("key", "value")))
        held = entries.groupBy(self._slot(F.col("key")).alias("slot")).agg(bucket.alias("bucket"))
        slots = entries.sparkSession.range(self.mask + 1).select(F.col("id").cast("int").alias("slot"))
        # One bounded partition in the order of the slots, so that a bucket's place is its hash.
        placed = slots.join(held, "slot", "left").repartition(1).sortWithinPartitions("slot")
        self.buckets = literal(placed.agg(F.collect_list(F.coalesce("bucket", F.create_map().cast(held.schema["bucket"].dataType)))), variables)

    def _slot(self, key: Column) -> Column:
        return F.xxhash64(key).bitwiseAND(F.lit(self.mask)).cast("int")

    def __getitem__(self, key: Column) -> Column:
        return F.get(self.buckets, self._slot(key))[key]


def symbol(token: int) -> str:
    """The character that stands for a token; characters sort as the ranks do."""
    return chr(FIRST_SYMBOL + token)


def _lowest(pairs: Column) -> Column:
    """The place of the first lowest rank."""
    return F.position(F.array_min(F.split(pairs, "")), pairs)


def _merge_one(state: Column, ranks: LiteralMap) -> Column:
    """The state after merging the first of the lowest-ranked pairs."""
    pairs, at = state["pairs"], state["at"]
    # A rank is also the token that the pair becomes.
    parts = F.overlay(state["parts"], F.substring(pairs, at, F.lit(1)), at, F.lit(2))
    before, after = (F.coalesce(ranks[F.substring(parts, at - back, F.lit(2))], F.lit(NO_TOKEN)) for back in (1, 0))
    around = F.overlay(F.overlay(pairs, before, at - 1, F.lit(2)), after, at, F.lit(1))
    return let(around, lambda p: F.struct(parts.alias("parts"), p.alias("pairs"), _lowest(p).alias("at")))


def _merge_all(state: Column, ranks: LiteralMap) -> Column:
    """The state after merging every pair of the lowest rank; of overlapping ones the first, third and so on."""
    pair, token = F.substring(state["parts"], state["at"], F.lit(2)), F.substring(state["pairs"], state["at"], F.lit(1))
    return let(F.replace(state["parts"], pair, token), lambda parts: _start(parts, ranks))


def _start(parts: Column, ranks: LiteralMap) -> Column:
    """A word's parts, the rank of every two neighbours and the place of the first lowest rank."""
    def ranked(split: Column) -> Column:
        found = F.zip_with(split, F.slice(split, F.lit(2), F.size(split)), lambda a, b: F.coalesce(ranks[F.concat(a, b)], F.lit(NO_TOKEN)))
        return F.array_join(F.slice(found, F.lit(1), F.size(split) - 1), "")

    return let(let(F.split(parts, ""), ranked), lambda p: F.struct(parts.alias("parts"), p.alias("pairs"), _lowest(p).alias("at")))


def fold_word(word: Column, ranks: LiteralMap, octets: str) -> Column:
    """Token ids of one pre-token, as an array of ints; ``octets`` holds the symbols of the 256 bytes."""
    def fold(merge: Callable[[Column, LiteralMap], Column]) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), _start(parts, ranks),
                           lambda state, _: F.when(F.substring(state["pairs"], state["at"], F.lit(1)) == NO_TOKEN, state).otherwise(merge(state, ranks)),
                           lambda state: F.split(F.translate(state["parts"], EDGE, ""), ""))

    parts = F.concat(F.lit(EDGE), F.translate(F.decode(word.cast("binary"), "ISO-8859-1"), OCTETS, octets), F.lit(EDGE))
    tokens = F.when(F.octet_length(word) > LONG_WORD, fold(_merge_all)).otherwise(fold(_merge_one))
    return F.transform(tokens, lambda token: F.ascii(token) - FIRST_SYMBOL)


class ByteEncoder:
    """Encodes and decodes text columns by the ranks of one vocabulary."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        self.spark, self.variables = spark, []
        pairs = {symbol(ranks[token[:i]]) + symbol(ranks[token[i:]]): symbol(rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.ranks = LiteralMap(spark.createDataFrame(pa.table({"key": list(pairs), "value": list(pairs.values())})), len(pairs), self.variables)
        self.octets = "".join(symbol(ranks[bytes([b])]) for b in range(256))
        # A token that is whole text is found without a fold; a piece of a character is never a whole word.
        whole = {token.decode(): [i] for token, i in ranks.items() if token.decode("utf-8", "ignore").encode() == token}
        self.whole = spark.createDataFrame(pa.table({"key": list(whole), "value": pa.array(whole.values(), pa.list_(pa.int32()))}))
        self.size = len(whole)
        self.known = LiteralMap(self.whole, self.size, self.variables)
        self.pieces = self._by_id(spark, {i: token for token, i in ranks.items()})
        self.packed = self._by_id(spark, {i: i.to_bytes(4, "little") for i in ranks.values()})

    def _by_id(self, spark: SparkSession, values: dict[int, bytes]) -> Column:
        """The bytes of every id as a constant array of strings; a cast keeps bytes, characters or not."""
        rows = spark.createDataFrame(pa.table({"i": pa.array(values, pa.int32()), "bytes": pa.array(values.values(), pa.binary())}))
        held = spark.range(max(values) + 1).join(rows, F.col("id") == F.col("i"), "left").repartition(1).sortWithinPartitions("id")
        return literal(held.agg(F.collect_list(F.coalesce(F.col("bytes").cast("string"), F.lit("")))), self.variables)

    def release(self) -> None:
        """Give back the memory of the constants. DataFrames built before keep working; the encoder can't build more."""
        while self.variables:
            self.spark.sql(f"DROP TEMPORARY VARIABLE {self.variables.pop()}")

    def learn(self, texts: DataFrame) -> None:
        """Fold the most frequent words of column ``text`` once, so that encoding finds them.

        Ids do not depend on what is learned, only the time that encoding takes.
        """
        words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(SPLIT), F.lit(0))).alias("key"))
        counts = words.groupBy("key").agg(F.count("*").alias("n")).where((F.col("n") > 1) & (F.length("key") <= KNOWN_CHARS))
        counts = materialize(counts, "words")
        # A few numbers: how many words there are of every count, in steps of a quarter of a doubling.
        step = F.floor(F.log2("n") * 4).cast("int")
        least, size = None, 0
        for row in sorted(counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).collect(), reverse=True):
            if size + row["words"] > KNOWN_WORDS:
                break
            least, size = row["step"], size + row["words"]
        if least is None:
            return
        frequent = counts.where(step >= least).join(F.broadcast(self.whole), "key", "left_anti").select("key")
        folded = frequent.repartition(texts.sparkSession.sparkContext.defaultParallelism).select("key", fold_word(F.col("key"), self.ranks, self.octets).alias("value"))
        self.known = LiteralMap(materialize(folded, "folded-words").union(self.whole), size + self.size, self.variables)

    def encode(self, text: Column) -> Column:
        """Token ids as an array of ints; null and empty texts have none."""
        words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT), F.lit(0))
        return F.flatten(F.transform(words, lambda word: F.coalesce(self.known[word], fold_word(word, self.ranks, self.octets))))

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; null and empty arrays give none."""
        return self._joined(self.pieces, ids)

    def pack(self, ids: Column) -> Column:
        """Token ids as little-endian unsigned 32-bit integers end to end; null and empty arrays give none."""
        return self._joined(self.packed, ids)

    @staticmethod
    def _joined(strings: Column, ids: Column) -> Column:
        return F.coalesce(F.array_join(F.transform(ids, lambda i: F.get(strings, i)), "").cast("binary"), F.lit(b""))
