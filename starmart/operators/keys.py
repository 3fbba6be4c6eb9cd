"""Dense surrogate keys without a single-partition window over large inputs.

``row_number()`` over an unpartitioned window moves every row into one task,
which is only acceptable for member sets with a proven small size. Otherwise rows are spread over many partitions (by range when the key must
follow a sort order; left where they are otherwise), each partition is sorted, the
per-partition row counts are prefix-summed on the driver (one number per
partition), and each row's key is its partition's offset plus its position in
the partition. The staged rows are checkpointed to reliable storage first, so
counting and numbering read exactly the same partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import checkpoint_dir, materialize

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33

# Largest member set numbered by one window in one task. Counted
# before use; larger sets take the distributed path.
SINGLE_TASK_ROWS = 1_000_000

# Rows per range of the distributed path: few enough to sort in one task's memory.
RANGE_ROWS = 5_000_000


def _ascending(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def dense_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[str] | None = None,
    num_partitions: int | None = None,
    start: int = 1,
    single_task_rows: int = SINGLE_TASK_ROWS,
    max_rows: int | None = None,
) -> DataFrame:
    """Prepend a long column ``name`` numbering the rows ``start..start+N-1`` without gaps.

    With ``order_by`` the numbers follow that ascending order (nulls last,
    strings by code point). Without it the rows are numbered where they lie:
    no shuffle, and no hot partition even when many rows are identical
    copies, but the order is only fixed within one run; give a unique
    ``order_by`` (such as a source position) for keys that repeat across runs.

    An ordered member set counted to hold at most
    ``single_task_rows`` rows is numbered by one window in a single task; this
    saves the range sampling, checkpoint and count passes for the small
    dimensions. ``max_rows``, a known upper bound on the row count (such as
    the size of the input the members were drawn from), replaces the counting
    pass. ``num_partitions`` forces the distributed path.
    """
    spark = df.sparkSession
    columns = df.columns
    rows = max_rows
    if order_by:
        order = _ascending(order_by) + _ascending([c for c in columns if c not in order_by])
        if num_partitions is None and (rows is None or rows > single_task_rows):
            df = materialize(df, "members")  # read for its size and its ranges too
            rows = df.count()
        if num_partitions is None and rows <= single_task_rows:
            number = F.row_number().over(Window.orderBy(*order)).cast("long") + F.lit(start - 1)
            return df.select(number.alias(name), *columns)
    checkpoint_dir(spark)
    parts = num_partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(rows or 0) // RANGE_ROWS))
    staged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order) if order_by else df
    staged = staged.checkpoint(eager=True)

    # One row per partition: the only values that reach the driver.
    counts = dict(staged.groupBy(F.spark_partition_id().alias("p")).count().collect())
    offsets, running = [], start
    for p in range(staged.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(p, 0)

    # A table of offsets, one small row per partition, keeps the plan the same size for any number of them.
    table = F.broadcast(spark.createDataFrame(list(enumerate(offsets)), "_part int, _offset long"))
    pid = F.spark_partition_id()
    position = F.monotonically_increasing_id() - pid.cast("long") * F.lit(_PARTITION_SHIFT)
    placed = staged.select("*", pid.alias("_part"), position.alias("_position"))
    return placed.join(table, "_part").select((F.col("_offset") + F.col("_position")).alias(name), *columns)


def extend_keys(
    existing: DataFrame,
    candidates: DataFrame,
    name: str,
    natural_key: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Keep every existing member's key and number new members after the largest key.

    ``existing`` holds ``name`` plus the natural key columns; ``candidates``
    holds natural keys. Members are matched with null-safe equality. New
    members are numbered in ascending natural-key order.
    """
    natural_key = list(natural_key)
    cond = [existing[c].eqNullSafe(candidates[c]) for c in natural_key]
    new = candidates.select(*natural_key).distinct().join(existing.select(*natural_key), cond, "left_anti")
    top = existing.agg(F.max(name)).first()[0] or 0
    numbered = dense_key(new, name, order_by=natural_key, num_partitions=num_partitions, start=top + 1)
    return existing.select(name, *natural_key).unionByName(numbered)
