"""Exact top-k inner products through a pivot-distance index.

Vectors get one more coordinate that makes their norms equal, so the largest
inner product is the smallest distance.  Every vector is keyed by its nearest
pivot and its distance from it, and the index is sorted by that key.  A query
visits the annuli around the pivots from the nearest outwards and skips those
that the triangle inequality puts beyond its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitals.llm.text import stored

PIVOTS, RINGS, SAMPLE = 16, 8, 4096
BLOCK = 2048
SLACK = 1e-6
"""Relative slack of the bounds, far above the rounding of double distances."""


def whole_vectors(rows: DataFrame, vector: str = "embedding", factor: int = 64) -> DataFrame:
    """vec_id and ``vector`` as whole numbers floor(factor * x).  Null vectors and
    those with a null or non-finite component are left out."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return rows.where(x.isNotNull() & finite).select("vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * factor)).alias("v"))


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Vectors as rows; a shorter one ends in zeros."""
    sizes = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), dims))
    out[np.repeat(np.arange(len(sizes)), sizes), np.concatenate([np.arange(s) for s in sizes] or [[]]).astype(int)] = vectors.flatten().to_numpy()
    return out


def _centres(points: np.ndarray, count: int) -> np.ndarray:
    """Pivots: the means of a few rounds of nearest-mean assignment."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(8):
        near = ((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)).argmin(1)
        centres = np.array([points[near == i].mean(0) if (near == i).any() else c for i, c in enumerate(centres)])
    return centres


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of every query row against all other rows.

    ``vectors`` has vec_id and v, an array of whole numbers (see
    :func:`whole_vectors`).  Returns query_id, rank (from 1), vec_id and score,
    ties by the smaller vec_id, fewer than ``k`` where there are fewer rows.
    Repeated rows are candidates of each other.  Rows without a vec_id cannot be
    named and take no part.  No vectors, no rows.
    """
    rows = stored(vectors.select("vec_id", "v").where("vec_id is not null").withColumn("row", F.monotonically_increasing_id()), "vectors")
    norm = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    dims, reach = rows.agg(F.max(F.size("v")), F.max(norm)).first()
    out = "query bigint, query_id bigint, vec_id bigint, score bigint"
    if dims is None:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    exact = reach < 2**52  # else products do not fit a double

    def lifted(m: np.ndarray, own: bool = True) -> np.ndarray:
        last = np.sqrt(np.maximum(0.0, reach - (m**2).sum(1))) if own else np.zeros(len(m))
        return np.column_stack((m, last))

    def from_pivots(points: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, (points**2).sum(1)[:, None] - 2 * points @ pivots.T + (pivots**2).sum(1)))

    # Pivots only steer the search, so a fixed number of rows is enough.
    sample = rows.orderBy(F.xxhash64("row")).limit(SAMPLE).select("v").toArrow()["v"].combine_chunks()
    pivots = _centres(lifted(matrix(sample, dims)), PIVOTS)
    width = 2 * np.sqrt(reach) / RINGS + 1e-9

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            far = from_pivots(lifted(matrix(batch["v"], dims)))
            pivot = far.argmin(1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(pivot), pa.array(far[np.arange(len(far)), pivot]), *batch.columns], names=["pivot", "distance", *batch.schema.names])

    keyed = rows.mapInArrow(key, "pivot int, distance double, vec_id bigint, v array<bigint>, row bigint")
    index = stored(keyed.repartitionByRange("pivot", "distance", "row").sortWithinPartitions("pivot", "distance", "row"), "vector-index")
    index = index.withColumns({"cell": (F.col("pivot") * RINGS + F.floor(F.col("distance") / float(width))).cast("int"), "asks": F.coalesce(is_query, F.lit(False))})

    def best(scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Places of the k best of each line, by score and then the smaller id."""
        rank = np.empty(len(ids), np.int64)
        rank[np.argsort(ids, kind="stable")] = np.arange(len(ids))
        if np.abs(scores).max(initial=0) < 2**52 / max(1, len(ids)):
            order = scores * len(ids) - rank
            few = np.argpartition(-order, min(k, len(ids)) - 1, axis=1)[:, :k]
            return np.take_along_axis(few, np.argsort(-np.take_along_axis(order, few, 1), axis=1), 1)
        return np.array([np.lexsort((rank, -line))[:k] for line in scores], np.int64).reshape(len(scores), -1)

    def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a @ b.T if exact else (a.astype(np.int64) @ b.astype(np.int64).T)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbours in the index as blocks, and for each query among them the
        k-th best score within its block: what it can reach at least."""
        for batch in batches:
            cell, distance = batch["cell"].to_numpy(), batch["distance"].to_numpy()
            m, ids, row = matrix(batch["v"], dims), batch["vec_id"].to_numpy(zero_copy_only=False), batch["row"].to_numpy()
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            for a, b in zip(e := sorted({*np.flatnonzero(np.diff(cell, prepend=-1)), *range(0, len(cell), BLOCK), len(cell)}), e[1:]):
                q = a + np.flatnonzero(asks[a:b])
                least = np.full(len(q), -np.inf)
                if b - a > k and len(q):
                    s = products(m[q], m[a:b]).astype(float)
                    s[np.arange(len(q)), q - a] = -np.inf
                    least = np.partition(s, b - a - k, axis=1)[:, b - a - k]
                yield pa.RecordBatch.from_arrays([
                    pa.array([int(cell[a])], pa.int32()), pa.array([distance[a:b].min()]), pa.array([distance[a:b].max()]),
                    *(pa.array([x.tobytes()], pa.binary()) for x in (row[a:b], ids[a:b], m[a:b], q - a, least)),
                ], names=BLOCK_NAMES)

    packed = stored(index.select("cell", "distance", "vec_id", "v", "row", "asks").mapInArrow(blocks, BLOCKS), "vector-blocks")
    # One range for each cell, of which there are PIVOTS * RINGS at most.
    cells = {r[0]: (r[1], r[2]) for r in packed.groupBy("cell").agg(F.min("low"), F.max("high")).collect()}

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send blocks of queries to the cells that can hold better rows."""
        def send(held: list[tuple]) -> Iterator[pa.RecordBatch]:
            row, ids, m, least = (np.concatenate(x) for x in zip(*held))
            far = from_pivots(lifted(m, own=False))
            radius = np.sqrt(np.maximum(0.0, (m**2).sum(1) + reach - 2 * least)) * (1 + SLACK) + SLACK
            for cell, (low, high) in cells.items():
                d = far[:, cell // RINGS]
                go = (d - high <= radius) & (low - d <= radius)
                if go.any():
                    yield pa.RecordBatch.from_arrays([pa.array([cell], pa.int32()), *(pa.array([x[go].tobytes()], pa.binary()) for x in (row, ids, m, least, d, radius))], names=ASKED_NAMES)

        held: list[tuple] = []
        for batch in batches:
            for i in range(batch.num_rows):
                q = np.frombuffer(batch["asking"][i].as_py(), np.int64)
                if len(q):
                    row, ids = (np.frombuffer(batch[c][i].as_py(), np.int64)[q] for c in ("rows", "ids"))
                    held.append((row, ids, np.frombuffer(batch["m"][i].as_py()).reshape(-1, dims)[q], np.frombuffer(batch["least"][i].as_py())))
                if sum(len(h[0]) for h in held) >= BLOCK:
                    yield from send(held)
                    held = []
        if held:
            yield from send(held)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                x = {c: batch[c][i].as_py() for c in batch.schema.names}
                ids, rows_ = np.frombuffer(x["ids"], np.int64), np.frombuffer(x["rows"], np.int64)
                d, radius, least = (np.frombuffer(x[c]) for c in ("q_distance", "q_radius", "q_least"))
                near = np.flatnonzero((d - x["high"] <= radius) & (x["low"] - d <= radius))
                if not len(near):
                    continue
                q_rows, q_ids = (np.frombuffer(x[c], np.int64)[near] for c in ("q_rows", "q_ids"))
                s = products(np.frombuffer(x["q_m"]).reshape(-1, dims)[near], np.frombuffer(x["m"]).reshape(-1, dims))
                few = best(np.where(q_rows[:, None] == rows_, s.min() - 1, s), ids)  # a query's own row comes last
                value = np.take_along_axis(s, few, 1)
                keep = (value >= least[near, None]) & (q_rows[:, None] != rows_[few])
                q = np.nonzero(keep)[0]
                yield pa.RecordBatch.from_arrays([pa.array(q_rows[q]), pa.array(q_ids[q]), pa.array(ids[few[keep]]), pa.array(value[keep].astype(np.int64))], names=["query", "query_id", "vec_id", "score"])

    queries = packed.where(F.length("asking") > 0).select("rows", "ids", "m", "asking", "least").mapInArrow(ask, ASKED)
    found = packed.select("cell", "low", "high", "rows", "ids", "m").join(queries, "cell").mapInArrow(search, out)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


BLOCK_NAMES = ["cell", "low", "high", "rows", "ids", "m", "asking", "least"]
BLOCKS = "cell int, low double, high double, rows binary, ids binary, m binary, asking binary, least binary"
ASKED_NAMES = ["cell", "q_rows", "q_ids", "q_m", "q_least", "q_distance", "q_radius"]
ASKED = "cell int, q_rows binary, q_ids binary, q_m binary, q_least binary, q_distance binary, q_radius binary"


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector id against all vectors."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return top_k(vectors, F.col("vec_id") % 20 == 0)
