"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped whole to every task.
# Lookups and small dimensions (cities, industries, dates, feed file headers)
# stay far below it; anything larger takes a shuffle join, where adaptive
# execution splits skewed partitions of the streamed side.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it holds at most ``max_rows`` rows.

    ``max_rows`` defaults to ``BROADCAST_ROW_LIMIT``. Each partition is counted
    where it lies; for stored tables that reads only file footers.
    """
    max_rows = BROADCAST_ROW_LIMIT if max_rows is None else max_rows
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def bounded_broadcast_all(dfs: Sequence[DataFrame], max_rows: int | None = None) -> list[DataFrame]:
    """``bounded_broadcast`` for several sides, with all size checks run as one job."""
    max_rows = BROADCAST_ROW_LIMIT if max_rows is None else max_rows
    counts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        for i, df in enumerate(dfs)
    ]
    sizes = dict(reduce(DataFrame.unionByName, counts).collect()) if counts else {}
    return [F.broadcast(df) if sizes[i] <= max_rows else df for i, df in enumerate(dfs)]


# A key with more rows than this is spread over several tasks. There can be at
# most one such key per so many rows, so the list of them stays small.
HOT_KEY_ROWS = 1_000_000
# Tasks that share the rows of one hot key.
HOT_KEY_TASKS = 64


def skew_aware_left_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    max_broadcast_rows: int | None = None,
    hot_key_rows: int | None = None,
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join on equality of all key pairs, safe when one key holds a large share of rows.

    Column names of the two sides must not overlap. Keys compare with plain
    equality, or with null-safe equality (null matches null) when ``null_safe``.
    A right side under the broadcast bound is broadcast. Otherwise the sides are
    shuffled, and the rows of each key with more than ``hot_key_rows`` left rows
    are dealt over several tasks, each of which gets a copy of the key's right
    rows. The left side is read twice, once to count its keys; ``keys_from``, rows with
    the same keys that are cheaper to compute, is counted in its place. A stream cannot
    be counted in advance; it is joined with a plain shuffle.

    ``max_broadcast_rows`` and ``hot_key_rows`` default to ``BROADCAST_ROW_LIMIT``
    and ``HOT_KEY_ROWS``.
    """
    max_broadcast_rows = BROADCAST_ROW_LIMIT if max_broadcast_rows is None else max_broadcast_rows
    hot_key_rows = HOT_KEY_ROWS if hot_key_rows is None else hot_key_rows

    def equal(a: Sequence[str], b: Sequence[str], nulls_match: bool) -> Column:
        pairs = [F.col(x).eqNullSafe(F.col(y)) if nulls_match else F.col(x) == F.col(y) for x, y in zip(a, b)]
        return reduce(lambda x, y: x & y, pairs)

    cond = equal(left_keys, right_keys, null_safe)
    if right.count() <= max_broadcast_rows:
        return left.join(F.broadcast(right), cond, "left")
    if left.isStreaming:
        return left.join(right, cond, "left")
    names = [f"_hot_{i}" for i in range(len(left_keys))]
    counts = (left if keys_from is None else keys_from).groupBy(*[F.col(k).alias(n) for k, n in zip(left_keys, names)]).agg(F.count(F.lit(1)).alias("_rows"))
    hot = F.broadcast(counts.where(F.col("_rows") > hot_key_rows).select(*names, F.lit(True).alias("_hot")))
    # The task depends on the row's content alone, so a repeated task deals the rows the same way.
    dealt = F.when(F.col("_hot"), F.pmod(F.xxhash64(*left.columns), F.lit(HOT_KEY_TASKS))).otherwise(0).cast("int")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(HOT_KEY_TASKS - 1))).otherwise(F.array(F.lit(0)))
    spread = left.join(hot, equal(left_keys, names, True), "left").select(*left.columns, dealt.alias("_task"))
    copied = right.join(hot, equal(right_keys, names, True), "left").select(*right.columns, F.explode(copies).alias("_copy"))
    return spread.join(copied, cond & (F.col("_task") == F.col("_copy")), "left").select(*left.columns, *right.columns)
