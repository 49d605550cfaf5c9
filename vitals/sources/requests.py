"""Download requests: splitting date ranges into API-sized chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.sources.inputs import read_input

DEFAULT_CHUNK_DAYS = 14


def chunk_ranges(
    requests: DataFrame,
    start: str = "start_date",
    end: str = "end_date",
    chunk_days: Column | None = None,
) -> DataFrame:
    """One row per half-open chunk ``[chunk_start, chunk_end)`` of each request.

    ``chunk_no`` k starts at ``start + k × chunk_days``; the last chunk is
    clipped to ``end``.  Empty or reversed ranges, NULL dates and chunk sizes
    below 1 give no chunk.  Expansion happens inside each task; no shuffle.
    """
    days = F.coalesce(chunk_days if chunk_days is not None else F.col("chunk_days"), F.lit(DEFAULT_CHUNK_DAYS))
    s, e = F.col(start), F.col(end)
    valid = s.isNotNull() & e.isNotNull() & (s < e) & (days >= 1)
    n = F.ceil(F.datediff(e, s) / days).cast("int")
    with_n = requests.where(valid).withColumn("_days", days).withColumn("_n", n)
    chunks = with_n.withColumn("chunk_no", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    chunk_start = F.date_add(s, F.col("chunk_no") * F.col("_days"))
    return chunks.withColumn("chunk_start", chunk_start).withColumn(
        "chunk_end", F.least(F.date_add(F.col("chunk_start"), F.col("_days")), e)
    ).drop("_days", "_n")


def date_chunks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every download request's range split into chunks of at most ``chunk_days`` days."""
    req = read_input(spark, input_dir, "sync_requests")
    return chunk_ranges(req).select(
        "request_id",
        F.col("chunk_no").cast("int").alias("chunk_no"),
        "subject_id",
        "source",
        F.lower(F.trim(F.col("data_type"))).alias("data_type"),
        "chunk_start",
        "chunk_end",
    )
