"""Exact search for the largest inner products through distances to pivots.

One more component makes all vectors equally long, so that the largest inner
products are the smallest distances. Every vector is keyed by its nearest pivot
and by a ring, a range of distances to that pivot. By the triangle inequality a
query at distance d from the pivot is at least |d - r| away from vectors at
distance r. A query first visits its nearest ring with enough vectors, and then
only rings that could still hold a better one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.workers import batch_column
from starmart.session import materialize

#: Size of the sample that pivots and ring borders come from, pivots, and rings around each.
SAMPLE = 4_096
PIVOTS = 32
RINGS = 16
#: Vectors, and queries, compared in one block.
BLOCK_VECTORS = 4_096
BLOCK_QUERIES = 512
#: Sums below this are exact in double precision.
EXACT = 2.0**53


def padded(vectors: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


class PivotIndex:
    """Pivots, ring borders, and the extent of every ring; its size does not depend on the data's."""

    def __init__(self, sample: np.ndarray, length: float):
        self.length = length  # squared length that all lifted vectors share
        lifted = self.lift(sample)
        chosen, gap = [0], np.full(len(lifted), np.inf)
        while len(chosen) < min(PIVOTS, len(lifted)):  # each pivot lies far from those before it
            gap = np.minimum(gap, ((lifted - lifted[chosen[-1]]) ** 2).sum(axis=1))
            chosen.append(int(gap.argmax()))
        self.pivots = lifted[chosen]
        nearest, radius = self.nearest(lifted)
        steps = np.linspace(0, 1, RINGS + 1)[1:-1]
        self.borders = np.array([np.quantile(radius[nearest == p] if (nearest == p).any() else radius, steps) for p in range(len(self.pivots))])

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length - (vectors.astype(float) ** 2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points**2).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1)[None, :] - 2 * points @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = self.distances(points)
        pivot = distance.argmin(axis=1)
        return pivot, distance[np.arange(len(points)), pivot]

    def place(self, vectors: np.ndarray) -> list[dict]:
        """Cell (pivot and ring) and distance to the pivot of each vector."""
        pivot, radius = self.nearest(self.lift(vectors))
        ring = (self.borders[pivot] <= radius[:, None]).sum(axis=1)
        return [{"cell": c, "radius": r} for c, r in zip((pivot * RINGS + ring).tolist(), radius.tolist(), strict=True)]

    def reach(self, queries: np.ndarray, cells: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Least possible distance of each query to the vectors of each cell, less rounding."""
        points = np.column_stack([queries, np.zeros(len(queries))])
        distance = self.distances(points)[:, cells // RINGS]
        slack = 1e-6 * (np.sqrt(self.length) + np.sqrt((points**2).sum(axis=1)))[:, None]
        return np.maximum(np.maximum(low - distance, distance - high), 0) - slack

    def bound(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Distance at which a vector reaches a score."""
        return np.sqrt(np.maximum((queries.astype(float) ** 2).sum(axis=1) + self.length - 2 * scores, 0))


class Packing:
    """Whole vectors of one width as bytes, in the smallest integer type that holds all components."""

    def __init__(self, width: int, largest: int):
        self.width, self.kind = width, np.min_scalar_type(-largest - 1)
        self.exact = float(largest) ** 2 * width < EXACT  # whether double precision holds every score

    def pack(self, vectors: np.ndarray) -> list[bytes]:
        return [row.tobytes() for row in vectors.astype(self.kind)]

    def unpack(self, packed: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(packed), self.kind).reshape(len(packed), self.width).astype(np.int64)

    def best(self, queries: list[dict], vectors: list[dict], k: int) -> list[dict]:
        """The ``k`` best vectors of a block for each query of a block, ties to the smaller id."""
        vectors = sorted(vectors, key=lambda x: x["id"])
        a, b = self.unpack([x["vector"] for x in queries]), self.unpack([x["vector"] for x in vectors])
        scores = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if self.exact else a @ b.T
        ids = np.array([x["id"] for x in vectors])
        out = []
        for row, query in zip(scores, queries, strict=True):
            if len(row) > k + 1:  # one more, for the query itself
                floor = np.partition(row, len(row) - k - 1)[len(row) - k - 1]
                sure, level = np.flatnonzero(row > floor), np.flatnonzero(row == floor)[: k + 1]
                at = np.concatenate([sure, level])
            else:
                at = np.arange(len(row))
            at = at[ids[at] != query["id"]]
            at = at[np.lexsort((ids[at], -row[at]))][:k]
            out += [{"query_id": query["id"], "vec_id": int(ids[i]), "score": int(row[i])} for i in at]
        return out


def _slices(cell: Column, slices: dict[int, int]) -> Column:
    """Into how many blocks a cell's vectors are cut."""
    return F.element_at(F.create_map(*[F.lit(x) for pair in slices.items() for x in pair]), cell)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` highest inner products of every query with all other vectors.

    Components count as floor(``scale`` * x). Takes ``vec_id`` and ``embedding``;
    returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the
    smaller id. Rows with a null id, and vectors that are null or hold null or
    non-finite components, take no part; missing trailing components count as
    zero, and repeated rows of an id count once.
    """
    spark = vectors.sparkSession
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fine = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    given = materialize(vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine).select(
        F.col("vec_id").alias("id"), whole.alias("vector"), is_query.alias("asks")).dropDuplicates(["id"]), "scores")
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    length, width, largest, asked = given.agg(
        F.max(squares), F.max(F.size("vector")), F.max(F.array_max(F.transform("vector", F.abs))), F.count_if("asks")).first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if length is None:
        return empty
    sample = [r["vector"] for r in given.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()]
    packing = Packing(width, largest or 0)
    shared = spark.sparkContext.broadcast(PivotIndex(padded(sample, width), length))

    def place(rows: list) -> list:
        vectors = padded(rows, width)
        return [at | {"packed": p} for at, p in zip(shared.value.place(vectors), packing.pack(vectors), strict=True)]

    placed = materialize(given.select("id", "asks", batch_column(
        place, "struct<cell:int,radius:double,packed:binary>",
        pa.struct([("cell", pa.int32()), ("radius", pa.float64()), ("packed", pa.binary())]), F.col("vector")).alias("at")).select(
        "id", "asks", "at.cell", "at.radius", F.col("at.packed").alias("vector")), "scores-placed")
    extent = placed.groupBy("cell").agg(F.min("radius"), F.max("radius"), F.count("*")).orderBy("cell").collect()  # PIVOTS * RINGS rows at most
    cells, low, high, sizes = (np.array(x) for x in zip(*extent, strict=True))
    slices = _slices(F.col("cell"), {int(c): -(-int(n) // BLOCK_VECTORS) for c, n in zip(cells, sizes, strict=True)})
    index = materialize(placed.withColumn("slice", F.pmod(F.xxhash64("id"), slices)).groupBy("cell", "slice").agg(
        F.collect_list(F.struct("id", "vector")).alias("vectors")), "scores-index")
    queries = placed.where("asks").select("id", "vector")

    def visit(queries: DataFrame) -> DataFrame:
        """Best vectors of the cells that each query (``cell``, ``id``, ``vector``) visits."""
        part = F.pmod(F.xxhash64("id"), F.lit(-(-asked // BLOCK_QUERIES)))
        blocks = queries.withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1))).withColumn("part", part).groupBy(
            "cell", "slice", "part").agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
        # Both sides grow with the data, so neither may be broadcast.
        pairs = blocks.hint("merge").join(index, ["cell", "slice"])
        found = pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]))
        best = batch_column(lambda rows: [packing.best(r["queries"], r["vectors"], k) for r in rows],
                            "array<struct<query_id:long,vec_id:long,score:long>>", found, F.struct("queries", "vectors"))
        return pairs.select(F.inline(best))

    def first_cells(rows: list) -> list:
        """The nearest cells that together hold more than k vectors."""
        reach = shared.value.reach(packing.unpack(rows), cells, low, high)
        order = np.argsort(reach, axis=1, kind="stable")
        enough = (np.cumsum(sizes[order], axis=1) > k).argmax(axis=1)
        full = sizes.sum() > k
        return [cells[o[: n + 1] if full else o].tolist() for o, n in zip(order, enough, strict=True)]

    def other_cells(rows: list) -> list:
        """Cells not yet visited that may hold a vector at least as good as the k-th found."""
        vectors = packing.unpack([r["vector"] for r in rows])
        reach = shared.value.reach(vectors, cells, low, high)
        bound = shared.value.bound(vectors, np.array([r["least"] for r in rows], float))
        return [sorted(set(cells[near <= b].tolist()) - set(r["seen"])) for near, b, r in zip(reach, bound, rows, strict=True)]

    array = ("array<int>", pa.list_(pa.int32()))
    started = materialize(queries.withColumn("seen", batch_column(first_cells, *array, F.col("vector"))), "scores-queries")
    near = materialize(_ranked(visit(started.select("id", "vector", F.explode("seen").alias("cell"))), k).drop("rank"), "scores-near")
    least = near.groupBy("query_id").agg(F.min("score").alias("least"))
    going = started.join(least, started["id"] == least["query_id"]).select(
        "id", "vector", F.explode(batch_column(other_cells, *array, F.struct("vector", "least", "seen"))).alias("cell"))
    found = near.union(visit(going))
    return _ranked(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
