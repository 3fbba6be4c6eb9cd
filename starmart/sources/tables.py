"""Reading the raw input tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

EVENTS = "layoff_events"
LOOKUP = "city_coordinates"
FEED_LINES = "event_feed_lines"


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``.

    The scan is lazy: later projections and filters are pushed into it.
    """
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has cores.

    A small table stored as one row group, or an unsplittable file, is read
    by one task, which would then parse and write everything alone. Such an
    input is redistributed round-robin over all cores. A large input is
    already split into at least that many partitions and is returned as it is,
    so nothing is shuffled at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
