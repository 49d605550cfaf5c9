"""Reading the raw input tables.

Raw inputs are Parquet tables named after what they hold (``google_pages``,
``heart_rate_samples``, ``apple_exports``, ``withings_payloads``,
``weather_payloads``, ``subjects``, ``sync_requests``) in one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "subjects",
    "sync_requests",
    "google_pages",
    "heart_rate_samples",
    "apple_exports",
    "withings_payloads",
    "weather_payloads",
)


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Scan one raw input table; Spark prunes columns and pushes filters into it."""
    return spark.read.parquet(f"{input_dir.rstrip('/')}/{name}.parquet")
