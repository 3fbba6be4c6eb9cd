"""Fill-in-the-middle examples against a plain version with a list of all units."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import fill_in_middle

# Made-up texts: marks of the format itself, many scripts, long runs of either kind of unit.
TEXTS = [None, "", "a", "?", "one two", "x<P>y", "<S>", "<M", "é🙂中 aé", "\n\t ", "Word-word " * 9000, "-" * 70_000, "a b" * 50_000, "z" * 70_000 + "!"]


def plain(text: str | None, key: str):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    one, other, third, fourth = (int(hashlib.sha256(key.encode()).hexdigest()[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or re.search("<[PSM]>", text) or third % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if fourth % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_version_and_restore(spark):
    rng = random.Random(9)
    texts = TEXTS * 4 + ["".join(rng.choice("ab C<>PSM.é🙂") for _ in range(rng.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "junk") for i, t in enumerate(texts)], "doc_id long, text string, output string").repartition(4)
    made = docs.select("doc_id", "text", fill_in_middle.rearranged(F.col("text"), F.concat(F.lit("1:"), F.col("doc_id").cast("string"))).alias("made"))
    rows = made.withColumn("back", fill_in_middle.restored(F.col("made.output"), F.col("made.form"))).collect()
    assert len(rows) == len(texts) and {r["made"]["form"] for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        assert tuple(row["made"]) == plain(row["text"], f"1:{row['doc_id']}")
        assert row["back"] == (row["text"] or "")


def test_null_key_counts_as_empty(spark):
    row = spark.createDataFrame([("one two three",)], "text string").select(
        fill_in_middle.rearranged(F.col("text"), F.lit(None).cast("string")).alias("made")).first()
    assert tuple(row["made"]) == plain("one two three", "")


@pytest.mark.parametrize("share", [0.0001, 0.05, 0.5, 0.999, 1])
def test_boundary_set_selects_like_an_array(share):
    rng = np.random.default_rng(3)
    offsets = np.flatnonzero(rng.random(300_000) < share)
    held = fill_in_middle.BoundarySet(offsets)
    assert len(held) == len(offsets)
    for k in [0, len(offsets) - 1, *rng.integers(0, len(offsets), 300).tolist()]:
        assert held.select(k) == offsets[k]


def test_containers_take_the_smallest_form():
    kinds = [type(fill_in_middle.container(np.array(m))) for m in ([1, 5, 9], range(0, 60_000, 2), range(9000))]
    assert kinds == [fill_in_middle.ArrayContainer, fill_in_middle.BitmapContainer, fill_in_middle.RunContainer]
