"""Columns computed by Python workers, one Arrow batch at a time."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import starmart


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import this package from where the session did.

    Workers on other machines need it installed or on their ``PYTHONPATH``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(starmart.__file__)))
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in known:
        environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, known)])


#: Bytes of input turned into Python objects at once.
SLICE_BYTES = 4_000_000


def slices(column: pa.Array) -> Iterator[pa.Array]:
    """A column in parts of about ``SLICE_BYTES``."""
    rows = max(1, len(column) * SLICE_BYTES // max(column.nbytes, 1))
    return (column.slice(i, rows) for i in range(0, len(column), rows))


def batch_column(values: Callable[[list], list], kind: str, arrow: pa.DataType, source: Column) -> Column:
    """A column of type ``kind`` that ``values`` computes from the list of a batch's input values."""
    share_package(SparkSession.active())

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [pa.array(values(part.to_pylist()), arrow) for part in slices(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], arrow)

    return F.arrow_udf(run, kind)(source)


def split_words(text: bytes, between: bytes) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of a text that any of the bytes ``between`` keep apart, and the place where each begins."""
    outside = np.frombuffer(text.translate(bytes(b in between for b in range(256))), bool)
    edges = np.flatnonzero(np.diff(outside, prepend=True, append=True))
    begins, ends = edges[::2], edges[1::2]
    places = np.append(0, np.cumsum(ends - begins))
    held = [None, pa.py_buffer(places), pa.py_buffer(text.translate(None, between))]
    return pa.Array.from_buffers(pa.large_binary(), len(begins), held).dictionary_encode(), begins
