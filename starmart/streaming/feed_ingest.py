"""Continuous ingest of delivered update files.

Each landing file holds the lines ``(file_name, line_no, line)`` of one or
more whole delivered files. Every micro-batch therefore holds whole files, so
each line finds its header in the same batch and is parsed by the batch
parser. Parsed rows and quarantined lines go to their own sinks.

Exactly once: progress (which landing files belong to which batch) lives in
the checkpoint, and each batch writes into its own folder ``batch_id=<n>``
with overwrite. A restart replays an unfinished batch into the same folder,
so no line is lost or loaded twice, and committed batches are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.feed import parse_feed, quarantine
from starmart.schema import FEED_LINE_SCHEMA

BATCH_COLUMN = "batch_id"
#: Size of the landing files of one batch. Each batch has a fixed cost, so their number should follow the data, not the files.
BATCH_BYTES = 1 << 30


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of delivered lines, oldest files first.

    A batch takes ``BATCH_BYTES`` of files, however many these are, or ``files_per_batch`` if given.
    """
    bound = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.schema(FEED_LINE_SCHEMA)
        .option(*bound)
        .option("recursiveFileLookup", "true")
        .parquet(landing)
    )


def start_feed_ingest(
    lines: DataFrame, rows_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start parsing a stream of delivered lines into the rows and quarantine sinks.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running and picks up files as they land.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*FEED_LINE_SCHEMA.fieldNames())
        parse_feed(batch).write.mode("overwrite").parquet(f"{rows_path}/{BATCH_COLUMN}={batch_id}")
        quarantine(batch).write.mode("overwrite").parquet(f"{quarantine_path}/{BATCH_COLUMN}={batch_id}")

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """All committed rows of a batch-folder sink, without the batch column."""
    return spark.read.schema(schema).parquet(path).drop(BATCH_COLUMN)
