"""Relational databases as a source and a sink, through Spark's JDBC data source.

Reads are split into parallel range queries on a numeric column whose bounds
are asked from the database first; loads truncate the target table instead of
dropping it, so grants and dependent views survive, and declare column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def extract(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """Read a table (or a parenthesised query with an alias) in parallel by ``partition_column``.

    Without a partition column the read is one query in one task.
    """
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).options(**props)
    if partition_column is None:
        return reader.option("dbtable", table_or_query).load()
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .options(**props)
        .option(
            "query",
            f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table_or_query}",
        )
        .load()
        .first()
    )
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return reader.option("dbtable", table_or_query).load()
    return (
        reader.option("dbtable", table_or_query)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(hi))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def load(
    df: DataFrame,
    url: str,
    table: str,
    column_types: dict[str, str] | None = None,
    properties: dict | None = None,
    batch_size: int = 10000,
) -> None:
    """Replace the rows of ``table`` with ``df``, truncating rather than dropping it.

    ``column_types`` declares database types for columns when the table is
    created; override only non-text columns where the database rejects nulls
    in overridden text columns.
    """
    writer = (
        df.write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .options(**(properties or {}))
    )
    if column_types:
        writer = writer.option("createTableColumnTypes", ", ".join(f"{c} {t}" for c, t in column_types.items()))
    writer.save()
