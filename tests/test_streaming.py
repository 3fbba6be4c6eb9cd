"""Streaming jobs: exactly-once loading across restarts, and equality with batch."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from starmart import jobs
from starmart.streaming import feed_ingest


def _land(df, folder, by):
    df.withColumn("_arrival", by).repartition("_arrival").write.partitionBy("_arrival").parquet(folder)


def test_many_small_deliveries_take_one_batch(spark):
    base = tempfile.mkdtemp(prefix="feed-small-")
    rows = [(f"f{i:03}", n, line) for i in range(101) for n, line in ((1, "event_no,Company"), (2, f"{i},Made up"))]
    _land(spark.createDataFrame(rows, "file_name string, line_no long, line string"), f"{base}/landing", F.col("file_name"))
    lines = feed_ingest.read_feed_stream(spark, f"{base}/landing")
    feed_ingest.start_feed_ingest(lines, f"{base}/rows", f"{base}/bad", f"{base}/checkpoint").awaitTermination()
    loaded = spark.read.parquet(f"{base}/rows")
    assert sorted(r[0] for r in loaded.select("event_no").collect()) == list(range(101))
    assert loaded.select("batch_id").distinct().count() == 1
