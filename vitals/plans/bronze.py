"""Bronze loads: decode raw inputs and upsert them into keyed tables.

Each ``load_*`` function merges one batch of raw input into a
:class:`~vitals.operators.Warehouse`; it neither reads nor counts the rows
stored before.  Each ``bronze_*`` job runs the load over a whole input folder into a
new warehouse folder and returns the resulting table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from vitals.operators.store import Warehouse, public_columns
from vitals.session import concurrently, configure, run_folder
from vitals.sources import google
from vitals.sources import heart_rate
from vitals.sources.inputs import read_input

log = logging.getLogger(__name__)

SAMPLES_TABLE = "google_health_heart_rate_samples"


def new_warehouse(spark: SparkSession, store: str | None = None) -> Warehouse:
    """The warehouse in the folder ``store``, which later runs merge into, or one
    in a new folder under the cluster's shared storage."""
    configure(spark)
    return Warehouse(spark, store or run_folder(spark))


# -- Google pages -------------------------------------------------------------

def load_google_type(wh: Warehouse, pages: DataFrame, spec: google.PointSpec) -> None:
    """Decode one data type's pages and upsert its bronze table.

    Day-grain tables refuse a NULL date before anything is committed.
    """
    rows = google.decode(pages, spec)
    wh.upsert("bronze", spec.table, rows, spec.key, google.MERGE_ORDER,
              check_keys=spec.shape in ("daily", "rollup"))


def stage_pages(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Land pages once, partitioned by data type, so each of the thirteen
    decoders reads only its own partition instead of the whole table."""
    path = wh.replace("landing", "google_pages", pages, partition_by=["data_type"])
    return wh.spark.read.schema(pages.schema).parquet(path)


def load_google(wh: Warehouse, pages: DataFrame, specs=google.SPECS) -> None:
    """All Google bronze tables from one batch of pages (independent upserts,
    submitted together)."""
    staged = stage_pages(wh, pages) if len(specs) > 1 else pages
    concurrently([lambda spec=spec: load_google_type(wh, staged, spec) for spec in specs])


def google_table(wh: Warehouse, table: str) -> DataFrame:
    spec = google.SPEC_BY_TABLE[table]
    return public_columns(wh.read("bronze", table)).select(*spec.columns)


def _google_job(spark: SparkSession, input_dir: str, data_type: str) -> DataFrame:
    wh = new_warehouse(spark)
    spec = google.SPEC_BY_TYPE[data_type]
    load_google_type(wh, read_input(spark, input_dir, "google_pages"), spec)
    return google_table(wh, spec.table)


def bronze_google_steps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Step-count intervals, one row per point; a revised unnamed count keeps both keys."""
    return _google_job(spark, input_dir, "steps")


def bronze_google_distance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Distance intervals in millimetres; a revised unnamed value replaces the old one."""
    return _google_job(spark, input_dir, "distance")


def bronze_google_active_zone_minutes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Active-zone-minute intervals with their heart-rate zone."""
    return _google_job(spark, input_dir, "active-zone-minutes")


def bronze_google_sedentary_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sedentary periods, one row per period."""
    return _google_job(spark, input_dir, "sedentary-period")


def bronze_google_activity_level(spark: SparkSession, input_dir: str) -> DataFrame:
    """Activity-level intervals with their level category."""
    return _google_job(spark, input_dir, "activity-level")


def bronze_google_sleep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sleep sessions with type, minutes asleep and minutes awake."""
    return _google_job(spark, input_dir, "sleep")


def bronze_google_exercise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exercise sessions with active duration and summary metrics."""
    return _google_job(spark, input_dir, "exercise")


def bronze_google_weight(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weight samples in kilograms."""
    return _google_job(spark, input_dir, "weight")


def bronze_google_body_fat(spark: SparkSession, input_dir: str) -> DataFrame:
    """Body-fat samples in percent."""
    return _google_job(spark, input_dir, "body-fat")


def bronze_google_heart_rate_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily heart-rate rollups, one row per subject and civil date."""
    return _google_job(spark, input_dir, "heart-rate")


def bronze_google_resting_heart_rate_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily resting heart rate, one row per subject and day."""
    return _google_job(spark, input_dir, "daily-resting-heart-rate")


def bronze_google_oxygen_saturation_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily blood-oxygen saturation statistics."""
    return _google_job(spark, input_dir, "daily-oxygen-saturation")


def bronze_google_hrv_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily heart-rate variability."""
    return _google_job(spark, input_dir, "daily-heart-rate-variability")


# -- raw heart-rate samples -------------------------------------------------------

def load_samples(wh: Warehouse, samples: DataFrame) -> None:
    """Upsert raw heart-rate samples into the keyed samples table."""
    rows = heart_rate.decode_samples(samples)
    wh.upsert("bronze", SAMPLES_TABLE, rows, heart_rate.KEY, heart_rate.MERGE_ORDER)


def samples_table(wh: Warehouse, among: DataFrame | None = None) -> DataFrame:
    """Stored samples, or those whose key columns are in ``among``."""
    return public_columns(wh.read("bronze", SAMPLES_TABLE, among)).select(*heart_rate.COLUMNS)


def bronze_google_heart_rate_samples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Raw heart-rate samples, one row per distinct sample point."""
    wh = new_warehouse(spark)
    load_samples(wh, read_input(spark, input_dir, "heart_rate_samples"))
    return samples_table(wh)


# -- Apple exports ------------------------------------------------------------

APPLE_TABLES = ("health_records", "health_workouts", "health_activity_summary")


def load_apple(wh: Warehouse, exports: DataFrame, tables=APPLE_TABLES) -> DataFrame:
    """Parse exports once, land their elements and upsert the Apple bronze
    ``tables`` (all three by default).  Cut-off and malformed exports contribute
    nothing.  Returns the elements that were used."""
    from vitals.sources import apple

    return load_apple_elements(wh, apple.elements(exports), tables)


def load_apple_elements(wh: Warehouse, parsed: DataFrame, tables=APPLE_TABLES) -> DataFrame:
    """The same from elements that were parsed from anywhere."""
    from vitals.sources import apple

    landed = wh.replace("landing", "apple_elements", parsed, partition_by=["element"])
    found = apple.well_formed(wh.spark.read.schema(apple.ELEMENTS).parquet(landed))
    parts = {
        "health_records": (apple.records, apple.RECORD_KEY),
        "health_workouts": (apple.workouts, apple.WORKOUT_KEY),
        "health_activity_summary": (apple.summaries, apple.SUMMARY_KEY),
    }

    def load(table: str) -> None:
        build, key = parts[table]
        wh.upsert("bronze", table, build(found), key, apple.MERGE_ORDER, check_keys=table == "health_activity_summary")

    # the tables share only the landed elements, so they are written side by side
    concurrently([lambda t=t: load(t) for t in parts if t in tables])
    return found


def apple_table(wh: Warehouse, table: str) -> DataFrame:
    from vitals.sources import apple

    cols = {"health_records": apple.RECORD_COLUMNS, "health_workouts": apple.WORKOUT_COLUMNS,
            "health_activity_summary": apple.SUMMARY_COLUMNS}[table]
    return public_columns(wh.read("bronze", table)).select(*cols)


def _apple_job(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    wh = new_warehouse(spark)
    load_apple(wh, read_input(spark, input_dir, "apple_exports"))
    return apple_table(wh, table)


def bronze_apple_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every Record element of all complete exports, keyed by content."""
    return _apple_job(spark, input_dir, "health_records")


def bronze_apple_workouts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every Workout element of complete exports, with distance and energy totals."""
    return _apple_job(spark, input_dir, "health_workouts")


def bronze_apple_activity_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily activity summaries keyed by subject and day."""
    return _apple_job(spark, input_dir, "health_activity_summary")


# -- Withings -------------------------------------------------------------------

WITHINGS_TABLE = "withings_measures"


def load_withings(wh: Warehouse, payloads: DataFrame) -> None:
    """Upsert measure groups of successful downloads; report the failed ones."""
    from vitals.sources import withings

    errors = withings.errors(payloads)
    failed = errors.count()
    if failed:
        sample = [r.fetch_id for r in errors.select("fetch_id").limit(20).collect()]
        log.warning("withings: %d downloads with non-zero status skipped (first fetch ids: %s)", failed, sample)
    rows = withings.decode(payloads)
    wh.upsert("bronze", WITHINGS_TABLE, rows, withings.KEY, withings.MERGE_ORDER, check_keys=True)


def withings_table(wh: Warehouse) -> DataFrame:
    from vitals.sources import withings

    return public_columns(wh.read("bronze", WITHINGS_TABLE)).select(*withings.COLUMNS)


def bronze_withings_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Wide measure-group table: one scaled column per known code, a map for others."""
    wh = new_warehouse(spark)
    load_withings(wh, read_input(spark, input_dir, "withings_payloads"))
    return withings_table(wh)


# -- weather ----------------------------------------------------------------------

WEATHER_TABLE = "weather_daily"


def load_weather(wh: Warehouse, payloads: DataFrame) -> None:
    """Upsert daily weather rows; error payloads (no ``daily.time``) are skipped."""
    from vitals.sources import weather

    rows = weather.decode(payloads)
    wh.upsert("bronze", WEATHER_TABLE, rows, weather.KEY, weather.MERGE_ORDER, check_keys=True)


def weather_table(wh: Warehouse) -> DataFrame:
    from vitals.sources import weather

    return public_columns(wh.read("bronze", WEATHER_TABLE)).select(*weather.COLUMNS)


def bronze_weather_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily weather per requested location and local date."""
    wh = new_warehouse(spark)
    load_weather(wh, read_input(spark, input_dir, "weather_payloads"))
    return weather_table(wh)


# -- upkeep -------------------------------------------------------------------------

def compact(spark: SparkSession, store: str) -> None:
    """Merge the batches of each bronze table in ``store`` into one whole copy.
    Run it now and then on a store that many refreshes or streams write to."""
    wh = new_warehouse(spark, store)
    for table in BRONZE_TABLES:
        wh.compact("bronze", table)


BRONZE_TABLES = (*google.SPEC_BY_TABLE, SAMPLES_TABLE, *APPLE_TABLES, WITHINGS_TABLE, WEATHER_TABLE)
