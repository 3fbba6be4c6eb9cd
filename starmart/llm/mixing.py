"""Mixing documents to target shares of tokens by source, language and topic.

Token counts are summed by cell, a combination of source, language and topic.
Iterative proportional fitting rakes the cells to each set of target shares in
turn until all hold. What a cell keeps of its tokens is the probability with
which each of its documents is drawn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import materialize

#: Most cells whose drawing rates are sent to every worker; those of more are joined by shuffle.
MAX_SENT = 500_000
DIMENSIONS = ("source", "lang", "topic")


def writing_form(text: Column) -> Column:
    """A stand-in for a topic where the data has none: how a text is written, from its size and lines."""
    size = F.regexp_count(text, F.lit(r"\S+"))
    lines = F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1
    return (F.when(text.isNull() | (size == 0), "empty").when(size < 8 * lines, "list")
            .when(size < 150, "note").when(size < 1500, "article").otherwise("long form"))


def rake(tokens: np.ndarray, members: list[np.ndarray], targets: list[np.ndarray], share: float,
         rounds: int = 500, tolerance: float = 1e-6) -> np.ndarray:
    """Tokens to keep of each cell, so that ``share`` of all is kept and each target share holds.

    ``members`` gives each cell's category in each dimension, ``targets`` the
    share of each category. No cell keeps more than it has: where a target asks
    for more tokens than exist, what exists is kept and the rest of the mix is
    fitted around it.
    """
    kept, wanted = tokens * share, tokens.sum() * share
    for _ in range(rounds):
        before = kept
        for group, target in zip(members, targets, strict=True):
            now = np.bincount(group, kept, len(target))
            factor = np.divide(target * wanted, now, out=np.ones(len(target)), where=now > 0)
            kept = np.minimum(kept * factor[group], tokens)
        if np.abs(kept - before).max(initial=0) <= tolerance * max(wanted, 1):
            break
    return kept


def mix(docs: DataFrame, topic: Column, languages: dict[str, float], topics: dict[str, float],
        share: float = 0.5, flatten: float = 0.7, seed: int = 0) -> DataFrame:
    """The documents with a struct ``mix``: ``source``, ``lang``, ``topic``, ``tokens``, ``probability`` and ``drawn``.

    ``languages`` and ``topics`` give target shares of tokens; categories they do
    not name share what is left over in proportion to their size. Sources aim at
    their tokens to the power ``flatten``, which lifts small ones. ``tokens``
    counts words. Null categories form their own. The draw depends on id, text
    and ``seed`` alone, so repeated rows are drawn together and a rerun draws the
    same documents. Texts without words have no weight and are never drawn.
    """
    spark = docs.sparkSession
    facts = F.struct(
        F.coalesce("source", F.lit("(none)")).alias("source"), F.coalesce("lang", F.lit("(none)")).alias("lang"), topic.alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("tokens"))
    rows = materialize(docs.select(facts.alias("facts")).groupBy("facts.source", "facts.lang", "facts.topic").agg(
        F.sum("facts.tokens").alias("tokens")), "mixing")
    named = {"lang": list(languages), "topic": list(topics)}

    def cell(at: str) -> list[Column]:
        """A cell in numbers: a hash of the source, and places among the named languages and topics."""
        places = [F.coalesce(F.array_position(F.array(*map(F.lit, named[name])), F.col(f"{at}{name}")), F.lit(0)).cast("int")
                  if named[name] else F.lit(0) for name in named]
        return [F.xxhash64(f"{at}source").alias("source_cell"), *[x.alias(f"{name}_cell") for name, x in zip(named, places, strict=True)]]

    cells = [f"{name}_cell" for name in DIMENSIONS]
    # A few numbers for each source, language and topic that occur together, whatever the number of documents.
    table = rows.select(*cell(""), "tokens").groupBy(*cells).agg(F.sum("tokens").alias("n")).where("n > 0").toArrow().sort_by(
        [(c, "ascending") for c in cells])
    tokens = table["n"].to_numpy().astype(float)
    members, targets = [], []
    for name, wanted in zip(DIMENSIONS, (None, languages, topics), strict=True):
        categories, group = np.unique(table[f"{name}_cell"].to_numpy(), return_inverse=True)
        have = np.bincount(group, tokens, len(categories))
        if wanted is None:
            aim = have**flatten
        else:
            shares = np.array([0.0, *wanted.values()])[categories]
            rest = have * (categories == 0)
            spare = max(1 - shares.sum(), 0)
            aim = shares + (spare * rest / rest.sum() if rest.sum() else 0)
        members.append(group)
        targets.append(aim / aim.sum() if aim.sum() else aim)
    kept = rake(tokens, members, targets, share)
    rates = spark.createDataFrame(table.select(cells).append_column("_probability", pa.array(kept / np.maximum(tokens, 1))))
    rates = rates.select(F.struct(*cells).alias("_cell"), "_probability")
    placed = docs.drop("mix").withColumn("mix", facts).select("*", F.struct(*cell("mix.")).alias("_cell"))
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    joined = placed.join(F.broadcast(rates) if len(tokens) <= MAX_SENT else rates, "_cell", "left")
    probability = F.coalesce("_probability", F.lit(0.0))
    mixed = F.struct("mix.*", probability.alias("probability"), (chance < probability).alias("drawn"))
    return joined.withColumn("mix", mixed).drop("_cell", "_probability")
