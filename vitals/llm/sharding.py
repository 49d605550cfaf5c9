"""Uniform shuffle into shards of exact size.

A hypergeometric communication matrix says how many rows of each input part go
to each output bucket.  Every part permutes its rows and deals them out by its
row of the matrix, the rows are exchanged, and each bucket permutes what it
got.  The result is a uniform permutation of all rows, and the sizes of
buckets and shards are fixed before any row moves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitals.llm.text import read_documents, stored

BUCKET_ROWS = 500_000


def bucket_sizes(rows: int, shards: int, bucket_rows: int = BUCKET_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the buckets and the shard of each; shards differ by one row at most."""
    per_shard = [rows // shards + (i < rows % shards) for i in range(shards)]
    pieces = max(1, math.ceil(max(per_shard) / bucket_rows))
    sizes = [n // pieces + (j < n % pieces) for n in per_shard for j in range(pieces)]
    return np.array(sizes, np.int64), np.repeat(np.arange(shards), pieces)


def hypergeometric(good: int, bad: int, n: int, rng: np.random.Generator, limit: int = 10**9) -> int:
    """How many good balls are among ``n`` drawn without return.

    From ``limit`` balls on, which is the bound of numpy's generator, each ball
    is first taken with probability n / (good + bad).  The few that are then
    missing or too many are drawn from those left or those taken, so every
    choice of n balls stays equally likely at any size.
    """
    balls = good + bad
    if balls < limit:
        return int(rng.hypergeometric(good, bad, n)) if balls else 0
    if n <= 32:
        found = 0
        for drawn in range(n):
            found += int(rng.integers(balls - drawn)) < good - found
        return found
    if 2 * n > balls:
        return good - hypergeometric(good, bad, balls - n, rng, limit)
    taken, other = int(rng.binomial(good, n / balls)), int(rng.binomial(bad, n / balls))
    missing = n - taken - other
    if missing >= 0:
        return taken + hypergeometric(good - taken, bad - other, missing, rng, limit)
    return taken - hypergeometric(taken, other, -missing, rng, limit)


def draw(colours: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """How many of each colour are among ``n`` balls drawn without return."""
    if len(colours) == 1:
        return np.array([n], np.int64)
    half = len(colours) // 2
    left = hypergeometric(int(colours[:half].sum()), int(colours[half:].sum()), n, rng)
    return np.concatenate((draw(colours[:half], left, rng), draw(colours[half:], n - left, rng)))


def matrix_row(parts: np.ndarray, buckets: np.ndarray, part: int, seed: int) -> np.ndarray:
    """Rows that ``part`` sends to each bucket.

    The parts are halved again and again; each half draws its share of the
    buckets with a generator that depends on its place alone.  So every task
    finds its own row of the matrix, and nobody holds the whole matrix.
    """
    low, high, room = 0, len(parts), buckets
    while high - low > 1:
        middle = (low + high) // 2
        left = draw(room, int(parts[low:middle].sum()), np.random.default_rng([seed, low, high]))
        low, high, room = (low, middle, left) if part < middle else (middle, high, room - left)
    return room


def shuffle_into_shards(rows: DataFrame, shards: int = 16, seed: int = 0, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place there, without gaps).

    Each shard gets the same number of rows, or one more.  All columns travel
    along; nulls and repeated rows are rows like any other, and columns named
    shard or slot are replaced.  An empty table gives an empty result.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    data = stored(rows.select(*names).withColumn("_part", F.spark_partition_id()), "shard-input")
    # one number for each part, never rows
    counts = {r[0]: r[1] for r in data.groupBy("_part").count().collect()}
    numbers = sorted(counts)
    parts = np.array([counts[p] for p in numbers], np.int64)
    sizes, shard_of = bucket_sizes(int(parts.sum()), shards, bucket_rows)
    first = np.concatenate([np.cumsum(sizes[shard_of == s]) - sizes[shard_of == s] for s in range(shards)])

    def targets(part: int) -> np.ndarray:
        """Bucket of each row of a part, after a permutation within the part."""
        sent = matrix_row(parts, sizes, numbers.index(part), seed)
        return np.random.default_rng([seed, part]).permutation(np.repeat(np.arange(len(sizes), dtype=np.int32), sent))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, dealt = -1, None
        for batch in batches:
            part, place = batch["_part"].to_numpy(), batch["_place"].to_numpy()
            bucket = np.empty(len(part), np.int32)
            for p in np.unique(part):
                if p != at:
                    at, dealt = p, targets(int(p))
                bucket[part == p] = dealt[place[part == p]]
            columns = [*(batch[c] for c in names), pa.array(bucket), batch["_part"], batch["_place"]]
            yield pa.RecordBatch.from_arrays(columns, names=[*names, "_bucket", "_part", "_place"])

    # A part is one file, whose reader numbers the rows.
    placed = data.select(*names, "_part", F.col("_metadata.row_index").alias("_place"))
    schema = placed.select(*names, F.lit(0).alias("_bucket"), "_part", "_place").schema
    dealt = placed.mapInArrow(deal, schema)
    within = Window.partitionBy("_bucket").orderBy(F.xxhash64(F.lit(seed), "_part", "_place"), "_part", "_place")
    start = F.element_at(F.lit([int(x) for x in first]), F.col("_bucket") + 1)
    shard = F.element_at(F.lit([int(x) for x in shard_of]), F.col("_bucket") + 1)
    return dealt.select(*names, shard.cast("int").alias("shard"), (start + F.row_number().over(within) - 1).cast("long").alias("slot"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document dealt with its text into 16 shards of equal row counts: its
    place, and the size and checksum of the text that arrived there."""
    sharded = shuffle_into_shards(read_documents(spark, sf_dir, "doc_id", "text"), 16)
    return sharded.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
