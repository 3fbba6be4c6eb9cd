"""Near-duplicate vectors by cross-polytope hashing.

Vectors are turned by random rotations (sign flips and fast Hadamard transforms)
and hashed to the axis, with its sign, that lies nearest; two such axes make a
bucket. Vectors also probe the buckets of their second-nearest axes. Pairs that
meet in a bucket of any table are checked by their cosine.

Vectors travel as codes, unit vectors rounded to one byte per component. The
rounding error is bounded, so codes settle all pairs but those close to the
threshold, and only these are compared in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import connected_components
from starmart.llm.workers import batch_column
from starmart.session import materialize

#: Hash tables; with two axes each and three probes they find 98% of pairs whose cosine is just 0.9, and more above.
TABLES = 6
ROTATIONS = 3
SEED = 7
#: Nearest or second-nearest axis taken for each half of a key; the first is a vector's home.
PROBES = ((0, 0), (0, 1), (1, 0))
#: Random directions whose sides make a vector's sketch.
SKETCH_BITS = 64


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; the row length is a power of two."""
    count, size = rows.shape
    step = 1
    while step < size:
        pairs = rows.reshape(count, size // (2 * step), 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        step *= 2
    return rows


def nearest_axes(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each vector the numbers of the nearest and second-nearest signed axes after a random rotation."""
    turned = vectors
    for _ in range(ROTATIONS):
        turned = hadamard(turned * rng.choice([-1.0, 1.0], vectors.shape[1]))
    size = np.abs(turned)
    first = size.argmax(axis=1)
    here = np.arange(len(vectors))
    size[here, first] = -1
    second = size.argmax(axis=1) if vectors.shape[1] > 1 else first
    return np.stack([2 * axis + (turned[here, axis] < 0) for axis in (first, second)], axis=1)


def codes(vectors: list[list[float]], width: int) -> list[bytes]:
    """Unit vectors of ``width`` components as a scale (a double) and one signed byte per component."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps squares of huge and tiny components finite
    out /= np.linalg.norm(out, axis=1, keepdims=True)
    scale = np.abs(out).max(axis=1) / 127
    whole = np.rint(out / scale[:, None]).astype(np.int8)
    return [s.tobytes() + w.tobytes() for s, w in zip(scale, whole, strict=True)]


def decoded(coded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The rounded vectors and how far each may lie from the vector it stands for."""
    raw = np.frombuffer(b"".join(coded), np.uint8).reshape(len(coded), -1)
    scale = raw[:, :8].copy().view(float)
    whole = raw[:, 8:].view(np.int8)
    return whole * scale, scale[:, 0] * np.sqrt(whole.shape[1]) / 2


def settled(pairs: list[dict], least: float) -> list[bool | None]:
    """Whether each pair of codes has a cosine of ``least`` or more; null where rounding could decide."""
    (a, off_a), (b, off_b) = decoded([p["ca"] for p in pairs]), decoded([p["cb"] for p in pairs])
    near, slack = (a * b).sum(axis=1) - least, off_a + off_b + off_a * off_b + 1e-9
    return [None if unsure else linked for unsure, linked in zip((np.abs(near) <= slack).tolist(), (near > 0).tolist(), strict=True)]


def buckets(coded: list[bytes], tables: int = TABLES) -> list[dict]:
    """Sketch and bucket keys of each code: ``len(PROBES)`` keys per table, its home first."""
    vectors, _ = decoded(coded)
    width = 1 << max(vectors.shape[1] - 1, 0).bit_length()
    vectors = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    keys = []
    for table in range(tables):
        rng = np.random.default_rng([SEED, table, width])
        a, b = nearest_axes(vectors, rng), nearest_axes(vectors, rng)
        keys += [(table * 2 * width + a[:, i]) * 2 * width + b[:, j] for i, j in PROBES]
    sides = vectors @ np.random.default_rng([SEED, width]).normal(size=(width, SKETCH_BITS)) > 0
    sketch = np.packbits(sides, axis=1).view(np.int64)[:, 0]
    return [{"sketch": s, "keys": k} for s, k in zip(sketch.tolist(), np.stack(keys, axis=1).tolist(), strict=True)]


def sketch_distance(least: float) -> int:
    """Differing sketch bits that all but a few in 10,000 pairs of a cosine of ``least`` stay within."""
    share = np.arccos(np.clip(least, -1, 1)) / np.pi
    return int(np.ceil(SKETCH_BITS * share + 4 * np.sqrt(SKETCH_BITS * share * (1 - share))))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, no null or non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two array<double> columns; missing trailing components count as zero."""
    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: F.coalesce(p * q, F.lit(0.0))), F.lit(0.0), lambda s, v: s + v)

    return dot(a, b) / F.sqrt(dot(a, a) * dot(b, b))


def group_vectors(vectors: DataFrame, least: float = 0.9, tables: int = TABLES) -> DataFrame:
    """Links and groups of vectors (``vec_id``, ``embedding``) with a cosine of ``least`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether the vector is
    that smallest one) for every row. Vectors that are null, zero or hold null or
    non-finite components link with nothing. Rows without an id are left out.

    Equal vectors form a class first, and only classes are compared.
    """
    given = vectors.where("vec_id is not null").select("vec_id", F.col("embedding").alias("vector"))
    given = given.withColumn("vector", F.when(usable(F.col("vector")), F.col("vector")))
    width = given.agg(F.max(F.size("vector"))).first()[0] or 1
    # Two hashes of different seeds, 128 bits together, stand for the vector.
    same = [F.xxhash64("vector").alias("h1"), F.xxhash64(F.lit(SEED), "vector").alias("h2")]
    known = given.where("vector is not null")
    code = batch_column(lambda rows: codes(rows, width), "binary", pa.binary(), F.col("vector").cast("array<double>"))
    classes = materialize(known.select("vec_id", *same, code.alias("code")).groupBy("h1", "h2").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("members"), F.first("code").alias("code")), "vector-classes")

    hashed = classes.select("first", batch_column(
        lambda rows: buckets(rows, tables), "struct<sketch:long,keys:array<long>>",
        pa.struct([("sketch", pa.int64()), ("keys", pa.list_(pa.int64()))]), F.col("code")).alias("at"))
    hashed = materialize(hashed.select("first", "at.*"), "vector-buckets")
    probes = hashed.select(F.col("first").alias("a"), F.col("sketch").alias("sa"), F.posexplode("keys").alias("at", "key"))
    homes = hashed.select(F.col("first").alias("b"), F.col("sketch").alias("sb"), F.explode(
        F.filter("keys", lambda _, i: i % len(PROBES) == 0)).alias("key"))
    # Two vectors at home in one bucket meet once, not once from each side.
    meet = (F.col("a") < F.col("b")) | ((F.col("a") > F.col("b")) & (F.col("at") % len(PROBES) != 0))
    alike = F.bit_count(F.col("sa").bitwiseXOR(F.col("sb"))) <= sketch_distance(least)
    pairs = probes.join(homes, "key").where(meet & alike).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    left = classes.select(F.col("first").alias("a"), F.col("code").alias("ca"), F.col("members").alias("na"))
    right = classes.select(F.col("first").alias("b"), F.col("code").alias("cb"), F.col("members").alias("nb"))
    link = batch_column(lambda rows: settled(rows, least), "boolean", pa.bool_(), F.struct("ca", "cb"))
    judged = materialize(pairs.join(left, "a").join(right, "b").select("a", "b", "na", "nb", link.alias("link")), "vector-pairs")
    close = materialize(judged.where("link is null").drop("link"), "vector-close-pairs")
    exact = known.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).dropDuplicates(["vec_id"])
    close = close.join(exact.select(F.col("vec_id").alias("a"), F.col("vector").alias("va")), "a").join(
        exact.select(F.col("vec_id").alias("b"), F.col("vector").alias("vb")), "b").where(cosine(F.col("va"), F.col("vb")) >= least)
    links = materialize(judged.where("link").drop("link").unionByName(close.select("a", "b", "na", "nb")), "vector-links")

    reached = links.select(F.col("a").alias("first"), F.col("nb").alias("n")).union(links.select("b", "na"))
    counted = reached.groupBy("first").agg(F.sum("n").alias("others"))
    groups = connected_components(links.select("a", "b")).withColumnRenamed("vertex", "first")
    described = classes.join(counted, "first", "left").join(groups, "first", "left").select(
        "h1", "h2", (F.coalesce("others", F.lit(0)) + F.col("members") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    marked = given.select("vec_id", *[F.when(F.col("vector").isNotNull(), h).alias(n) for h, n in zip(same, ("h1", "h2"), strict=True)])
    joined = marked.join(described, ["h1", "h2"], "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
