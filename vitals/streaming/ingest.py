"""Streams from a landing folder into the bronze tables.

A landing folder receives one sub-folder of Parquet files per delivery, in
the schema of the matching raw input table.  Each stream runs with
``trigger(availableNow=True)``: it processes everything landed since its
last run and stops, keeping its progress in a checkpoint folder under the
warehouse, so the next run resumes exactly where it left off.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitals.operators.store import Warehouse
from vitals.plans import bronze
from vitals.plans.insights import heart_rate_daily, sample_day
from vitals.sources import apple, heart_rate

log = logging.getLogger(__name__)

DAILY_TABLE = "heart_rate_daily_from_samples"


@dataclass
class IngestStream:
    """A restartable stream from ``landing`` through ``on_batch``."""

    name: str
    landing: str
    schema: StructType
    on_batch: Callable[[DataFrame, int], None]
    max_files_per_trigger: int | None = None

    def run(self, wh: Warehouse) -> None:
        """Process every delivery landed since the last run, then stop."""
        spark = wh.spark
        reader = spark.readStream.schema(self.schema)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        source = reader.parquet(f"{self.landing.rstrip('/')}/*")
        query = (
            source.writeStream.queryName(f"{self.name}_{wh.root.rsplit('/', 1)[-1]}")
            .foreachBatch(self.on_batch)
            .option("checkpointLocation", f"{wh.root}/_streams/{self.name}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"stream {self.name} failed: {query.exception()}")


def google_pages_stream(wh: Warehouse, landing: str, schema: StructType, **kw) -> IngestStream:
    """Landed Google pages into the thirteen Google bronze tables."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        bronze.load_google(wh, batch)

    return IngestStream("google_pages", landing, schema, on_batch, **kw)


def heart_rate_samples_stream(wh: Warehouse, landing: str, schema: StructType, **kw) -> IngestStream:
    """Raw heart-rate samples into the keyed samples table, late ones included."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        bronze.load_samples(wh, batch)

    return IngestStream("heart_rate_samples", landing, schema, on_batch, **kw)


def apple_exports_stream(wh: Warehouse, landing: str, schema: StructType, **kw) -> IngestStream:
    """Uploaded Apple exports into the three Apple bronze tables; cut-off files are reported and skipped."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        cut = apple.completeness(batch).where(~F.col("complete"))
        n = cut.count()
        if n:
            ids = [r.export_id for r in cut.select("export_id").limit(20).collect()]
            log.warning("apple stream batch %d: %d cut-off exports rejected (first ids: %s)", batch_id, n, ids)
        bronze.load_apple(wh, batch)

    return IngestStream("apple_exports", landing, schema, on_batch, **kw)


def withings_stream(wh: Warehouse, landing: str, schema: StructType, **kw) -> IngestStream:
    """Withings downloads into the wide measures table; error payloads are reported and skipped."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        bronze.load_withings(wh, batch)

    return IngestStream("withings_payloads", landing, schema, on_batch, **kw)


def weather_stream(wh: Warehouse, landing: str, schema: StructType, **kw) -> IngestStream:
    """Weather downloads into the daily weather table; later downloads revise earlier days."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        bronze.load_weather(wh, batch)

    return IngestStream("weather_payloads", landing, schema, on_batch, **kw)


def heart_rate_daily_stream(wh: Warehouse, landing: str, schema: StructType, **kw) -> IngestStream:
    """Daily heart-rate statistics kept current as raw samples arrive.

    Each micro-batch merges its samples into the keyed samples table (so a
    repeated sample counts once), then recomputes only the (subject, day)
    pairs it touched, from all stored samples of those days.  A corrected
    sample can move to another day, so the days of the rows it replaces are
    recomputed too; a day left without samples is marked as gone.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = heart_rate.decode_samples(batch, technical=False)
        touched = fresh.select("subject_id", sample_day().alias("date"))
        if wh.exists("bronze", bronze.SAMPLES_TABLE):
            replaced = bronze.samples_table(wh, fresh.select(*heart_rate.KEY))
            touched = touched.union(replaced.select("subject_id", sample_day().alias("date")))
        touched = wh.spark.read.parquet(wh.replace("landing", "touched_heart_rate_days", touched.distinct()))
        bronze.load_samples(wh, batch)

        def same_day(other: DataFrame):
            return touched["subject_id"].eqNullSafe(other["subject_id"]) & touched["date"].eqNullSafe(other["date"])

        stored = bronze.samples_table(wh, touched.select("subject_id")).withColumn("date", sample_day())
        daily = heart_rate_daily(stored.join(touched, same_day(stored), "left_semi").drop("date")).withColumn("_gone", F.lit(False))
        fresh_days = touched.join(daily, same_day(daily), "left").select(
            touched["subject_id"], touched["date"], "avg_bpm", "min_bpm", "max_bpm",
            F.coalesce("_gone", F.lit(True)).alias("_gone"), F.lit(batch_id).cast("long").alias("_batch"))
        wh.upsert("silver", DAILY_TABLE, fresh_days, ("subject_id", "date"), ("_batch",))

    return IngestStream("heart_rate_daily", landing, schema, on_batch, **kw)


def daily_table(wh: Warehouse) -> DataFrame:
    """The continuously maintained daily heart-rate table."""
    return wh.read("silver", DAILY_TABLE).where(~F.col("_gone")).select("subject_id", "date", "avg_bpm", "min_bpm", "max_bpm")


def spark_schema_of(spark: SparkSession, path: str) -> StructType:
    """Schema of landed Parquet files (streams need it declared up front)."""
    return spark.read.parquet(path).schema
