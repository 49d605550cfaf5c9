"""Per-source builds: bronze loads, then silver and gold models, then checks.

Each source runs on its own (weather, Withings, Apple, Google, raw heart-rate
samples), so a failure in one never blocks the others.  Checks run after the
tables are written; a failing check marks that source's build failed but
leaves what it wrote in place.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vitals.operators import quality
from vitals.operators.store import Warehouse
from vitals.plans import bronze, models
from vitals.session import concurrently
from vitals.sources import google
from vitals.sources.inputs import read_input

log = logging.getLogger(__name__)

COUNT_SCHEMA = StructType(
    [StructField("layer", StringType()), StructField("table_name", StringType()), StructField("row_count", LongType())]
)


@dataclass(frozen=True)
class TableCheck:
    """Checks of one silver or gold table: its key is unique, and the key
    columns (plus any extra ones) are never NULL."""

    layer: str
    table: str
    source: str
    key: tuple[str, ...]
    not_null: tuple[str, ...]


CHECKS: tuple[TableCheck, ...] = (
    TableCheck("silver", "weather_daily", "weather", ("latitude", "longitude", "date"),
               ("latitude", "longitude", "date")),
    TableCheck("silver", "withings_measures", "withings", ("subject_id", "grpid"), ("subject_id", "grpid", "date")),
    TableCheck("silver", "health_daily", "apple", ("subject_id", "date"), ("subject_id", "date")),
    TableCheck("silver", "health_workouts", "apple", ("subject_id", "workout_id"), ("subject_id", "workout_id")),
    TableCheck("silver", "health_activity_summary", "apple", ("subject_id", "date"), ("subject_id", "date")),
    TableCheck("silver", "google_health_daily", "google", ("subject_id", "date"), ("subject_id", "date")),
    TableCheck("silver", "google_health_exercise", "google", ("subject_id", "data_point_id"),
               ("subject_id", "data_point_id")),
    TableCheck("gold", "exercise_minutes_by_type", "google", ("subject_id", "exercise_type"), ("subject_id",)),
)
CHECK_BY_TABLE = {c.table: c for c in CHECKS}


def check_frames(wh: Warehouse, checks=CHECKS) -> tuple[DataFrame | None, DataFrame | None, DataFrame | None]:
    """Duplicate keys, NULL counts and the per-check report of the written tables."""
    dups, nulls, report = [], [], []
    for c in checks:
        if not wh.exists(c.layer, c.table):
            continue
        df = wh.read(c.layer, c.table)
        d = quality.duplicate_keys(df, c.key, c.table)
        n = quality.null_counts(df, c.not_null, c.table)
        dups.append(d)
        nulls.append(n)
        report.append(
            d.agg(F.count(F.lit(1)).alias("failures")).select(
                F.lit(c.source).alias("source"),
                F.lit(c.table).alias("table_name"),
                F.lit(",".join(c.key)).alias("column_name"),
                F.lit("unique").alias("check_name"),
                F.col("failures").cast("long").alias("failures"),
            )
        )
        report.append(
            n.select(
                F.lit(c.source).alias("source"),
                "table_name",
                "column_name",
                F.lit("not_null").alias("check_name"),
                F.col("nulls").alias("failures"),
            )
        )

    def union(frames):
        if not frames:
            return None
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    rep = union(report)
    if rep is not None:
        rep = rep.withColumn("passed", F.col("failures") == 0)
    return union(dups), union(nulls), rep


@dataclass
class SourceRun:
    """Outcome of one source's build."""

    source: str
    counts: list[tuple[str, str, int]] = field(default_factory=list)
    failed_checks: list[tuple[str, str, str, int]] = field(default_factory=list)
    error: str | None = None

    @property
    def passed(self) -> bool:
        return self.error is None and not self.failed_checks


def _run_checks(wh: Warehouse, run: SourceRun, tables: list[str]) -> bool:
    checks = [CHECK_BY_TABLE[t] for t in tables]
    _, _, report = check_frames(wh, checks)
    if report is None:
        return True
    # one small row per check: bounded by the number of checks
    bad = [r for r in report.collect() if not r.passed]
    for r in bad:
        run.failed_checks.append((r.table_name, r.column_name, r.check_name, r.failures))
        log.error("%s build: check %s on %s.%s failed %d times",
                  run.source, r.check_name, r.table_name, r.column_name, r.failures)
    return not bad


def _count(wh: Warehouse, run: SourceRun, *tables: str) -> None:
    """Note the total rows of bronze tables, which refresh jobs report."""
    run.counts += [("bronze", t, n) for t, n in zip(tables, concurrently([lambda t=t: wh.row_count("bronze", t) for t in tables]))]


def _materialize(wh: Warehouse, run: SourceRun, layer: str, table: str, df: DataFrame) -> None:
    wh.replace(layer, table, df)
    run.counts.append((layer, table, wh.row_count(layer, table)))


def _guard(run: SourceRun, body: Callable[[], None]) -> SourceRun:
    try:
        body()
    except Exception as exc:  # a failing source is reported, never raised into the others
        run.error = f"{type(exc).__name__}: {exc}"
        log.error("%s build failed: %s", run.source, run.error)
    return run


# -- the per-source builds ---------------------------------------------------------

def build_weather(wh: Warehouse, payloads: DataFrame) -> SourceRun:
    """Bronze weather upsert, silver rebuild, checks."""
    run = SourceRun("weather")

    def body():
        bronze.load_weather(wh, payloads)
        _count(wh, run, bronze.WEATHER_TABLE)
        _materialize(wh, run, "silver", "weather_daily", models.weather_daily(bronze.weather_table(wh)))
        _run_checks(wh, run, ["weather_daily"])

    return _guard(run, body)


def build_withings(wh: Warehouse, payloads: DataFrame) -> SourceRun:
    """Bronze Withings upsert (new codes extend it), silver rebuild, checks."""
    run = SourceRun("withings")

    def body():
        bronze.load_withings(wh, payloads)
        _count(wh, run, bronze.WITHINGS_TABLE)
        _materialize(wh, run, "silver", "withings_measures", models.withings_measures(bronze.withings_table(wh)))
        _run_checks(wh, run, ["withings_measures"])

    return _guard(run, body)


APPLE_OUTPUTS = ("health_daily", "health_workouts", "health_activity_summary")
# silver table -> the bronze table it is built from
APPLE_SOURCES = {
    "health_daily": "health_records",
    "health_workouts": "health_workouts",
    "health_activity_summary": "health_activity_summary",
}


def build_apple(wh: Warehouse, exports: DataFrame, outputs=APPLE_OUTPUTS) -> SourceRun:
    """Validate and parse exports into the bronze tables that ``outputs`` need
    (all three by default), rebuild those Apple silver tables, check them.
    No export at all is an error."""
    run = SourceRun("apple")
    builders = {
        "health_daily": models.health_daily,
        "health_workouts": models.health_workouts,
        "health_activity_summary": models.health_activity_summary,
    }

    def body():
        if exports.limit(1).count() == 0:
            raise FileNotFoundError("no Apple export has been landed")
        needed = tuple(t for t in bronze.APPLE_TABLES if t in {APPLE_SOURCES[o] for o in outputs})
        bronze.load_apple(wh, exports, needed)
        _count(wh, run, *needed)
        for out in outputs:
            _materialize(wh, run, "silver", out, builders[out](bronze.apple_table(wh, APPLE_SOURCES[out])))
        _run_checks(wh, run, list(outputs))

    return _guard(run, body)


def google_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The Google bronze tables by name (empty frames for tables not loaded)."""
    return {s.table: bronze.google_table(wh, s.table) for s in google.SPECS if wh.exists("bronze", s.table)}


GOOGLE_OUTPUTS = ("google_health_daily", "google_health_exercise", "exercise_minutes_by_type")


def google_inputs(outputs) -> tuple[google.PointSpec, ...]:
    """The bronze data types that the requested silver and gold tables need."""
    tables = set()
    if "google_health_daily" in outputs:
        tables |= {s.table for s in google.SPECS if s.table != "google_health_exercise"}
    if {"google_health_exercise", "exercise_minutes_by_type"} & set(outputs):
        tables.add("google_health_exercise")
    return tuple(s for s in google.SPECS if s.table in tables)


def build_google(wh: Warehouse, pages: DataFrame, outputs=GOOGLE_OUTPUTS) -> SourceRun:
    """The bronze tables that ``outputs`` need (all thirteen by default), the
    daily and exercise silver tables, and the gold table, which is built only
    if the exercise table passes its checks."""
    run = SourceRun("google")

    def body():
        specs = google_inputs(outputs)
        bronze.load_google(wh, pages, specs)
        _count(wh, run, *(spec.table for spec in specs))
        if "google_health_daily" in outputs:
            t = google_tables(wh)
            _materialize(wh, run, "silver", "google_health_daily", models.google_health_daily(t))
            _run_checks(wh, run, ["google_health_daily"])
        if {"google_health_exercise", "exercise_minutes_by_type"} & set(outputs):
            _materialize(wh, run, "silver", "google_health_exercise",
                         models.google_health_exercise(bronze.google_table(wh, "google_health_exercise")))
            exercise_ok = _run_checks(wh, run, ["google_health_exercise"])
            if "exercise_minutes_by_type" not in outputs:
                return
            if exercise_ok:
                gold = models.exercise_minutes_by_type(wh.read("silver", "google_health_exercise"))
                _materialize(wh, run, "gold", "exercise_minutes_by_type", gold)
                _run_checks(wh, run, ["exercise_minutes_by_type"])
            else:
                log.error("google build: gold table not rebuilt, the exercise table failed its checks")

    return _guard(run, body)


def build_samples(wh: Warehouse, samples: DataFrame) -> SourceRun:
    """Raw heart-rate samples into their keyed bronze table."""
    run = SourceRun("samples")

    def body():
        bronze.load_samples(wh, samples)
        _count(wh, run, bronze.SAMPLES_TABLE)

    return _guard(run, body)


def counts_frame(spark: SparkSession, runs: list[SourceRun]) -> DataFrame:
    rows = [c for r in runs for c in r.counts]
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def _finish(wh: Warehouse, run: SourceRun) -> DataFrame:
    """Store the outcome of a single source's build and return its row counts."""
    save_outcomes(wh, [run])
    return counts_frame(wh.spark, [_raise_if_error(run)])


def _raise_if_error(run: SourceRun) -> SourceRun:
    if run.error is not None:
        raise RuntimeError(f"{run.source} build failed: {run.error}")
    return run


# -- refresh jobs -----------------------------------------------------------------------

def refresh_weather(spark: SparkSession, input_dir: str, store: str | None = None) -> DataFrame:
    """Whole weather job; returns ``layer, table_name, row_count`` per table written."""
    wh = bronze.new_warehouse(spark, store)
    return _finish(wh, build_weather(wh, read_input(spark, input_dir, "weather_payloads")))


def refresh_withings(spark: SparkSession, input_dir: str, store: str | None = None) -> DataFrame:
    """Whole Withings job; returns the bronze and silver row counts."""
    wh = bronze.new_warehouse(spark, store)
    return _finish(wh, build_withings(wh, read_input(spark, input_dir, "withings_payloads")))


def refresh_apple(spark: SparkSession, input_dir: str, store: str | None = None) -> DataFrame:
    """Whole Apple job; returns three bronze and three silver row counts."""
    wh = bronze.new_warehouse(spark, store)
    return _finish(wh, build_apple(wh, read_input(spark, input_dir, "apple_exports")))


def refresh_google(spark: SparkSession, input_dir: str, store: str | None = None) -> DataFrame:
    """Whole Google job; returns 13 bronze, 2 silver and 1 gold row counts."""
    wh = bronze.new_warehouse(spark, store)
    return _finish(wh, build_google(wh, read_input(spark, input_dir, "google_pages")))


OUTCOMES = "source string, built boolean, passed boolean, failed_checks bigint, bronze_rows bigint, error string"


def _read_and_build(wh: Warehouse, input_dir: str, build: Callable[..., SourceRun], name: str) -> SourceRun:
    """Build one source; an input that cannot be read fails that source alone."""
    try:
        data = read_input(wh.spark, input_dir, name)
    except AnalysisException as exc:
        log.error("%s cannot be read: %s", name, exc)
        return SourceRun(build.__name__.removeprefix("build_"), error=f"{name} cannot be read: {exc}")
    return build(wh, data)


def save_outcomes(wh: Warehouse, runs: list[SourceRun]) -> None:
    """Store whether each source was built and passed its checks, beside its tables.
    Outcomes of other sources stay; of each source the latest is read."""
    rows = [
        (r.source, r.error is None, r.passed, None if r.error else len(r.failed_checks),
         None if r.error else sum(n for layer, _, n in r.counts if layer == "bronze"), r.error)
        for r in runs
    ]
    outcomes = wh.spark.createDataFrame(rows, OUTCOMES).withColumn("_at", F.current_timestamp())
    wh.upsert("reports", "refresh_outcomes", outcomes, ("source",), ("_at",))


def refresh_outcomes(spark: SparkSession, input_dir: str, store: str | None = None) -> DataFrame:
    """Refresh every source and return the stored outcome of the four providers;
    raw heart-rate samples are a Google table and count there."""
    wh = bronze.new_warehouse(spark, store)
    refresh_everything(wh, input_dir)
    rows = wh.read("reports", "refresh_outcomes").withColumn(
        "source", F.when(F.col("source") == "samples", "google").otherwise(F.col("source")))
    built = F.min("built")
    return rows.groupBy("source").agg(
        built.alias("built"), F.min("passed").alias("passed"),
        F.when(built, F.sum("failed_checks")).alias("failed_checks"), F.when(built, F.sum("bronze_rows")).alias("bronze_rows"))


def refresh_everything(wh: Warehouse, input_dir: str) -> list[SourceRun]:
    """Every source, each on its own; one source failing never stops the others."""
    spark = wh.spark
    builds = [
        (build_weather, "weather_payloads"),
        (build_withings, "withings_payloads"),
        (build_google, "google_pages"),
        (build_apple, "apple_exports"),
        (build_samples, "heart_rate_samples"),
    ]
    # the sources share no table, so their builds run side by side
    runs = concurrently([lambda b=b, name=name: _read_and_build(wh, input_dir, b, name) for b, name in builds])
    save_outcomes(wh, runs)
    for r in runs:
        log.info("%s build %s", r.source, "passed" if r.passed else "FAILED")
    return runs


def refresh_all(spark: SparkSession, input_dir: str, store: str | None = None) -> DataFrame:
    """Daily full refresh of every source; returns all tables' row counts."""
    wh = bronze.new_warehouse(spark, store)
    return counts_frame(spark, refresh_everything(wh, input_dir))


# -- silver and gold tables as jobs ---------------------------------------------------

def _silver_job(spark: SparkSession, input_dir: str, build, table_layer: tuple[str, str], input_name: str,
                outputs=None):
    wh = bronze.new_warehouse(spark)
    data = read_input(spark, input_dir, input_name)
    run = build(wh, data) if outputs is None else build(wh, data, outputs)
    _raise_if_error(run)
    return wh.read(*table_layer)


def silver_weather_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed daily weather per location with the temperature range, oldest day first."""
    return models.oldest_first(
        _silver_job(spark, input_dir, build_weather, ("silver", "weather_daily"), "weather_payloads"),
        ("latitude", "longitude"),
    )


def silver_withings_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Body composition per measure group, newest first."""
    return models.newest_first(
        _silver_job(spark, input_dir, build_withings, ("silver", "withings_measures"), "withings_payloads"), "date"
    )


def silver_health_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apple daily steps, distance, heart rate, resting heart rate and sleep, oldest day first."""
    return models.oldest_first(
        _silver_job(spark, input_dir, build_apple, ("silver", "health_daily"), "apple_exports", ("health_daily",))
    )


def silver_health_workouts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apple workouts with instants and duration in minutes, newest first."""
    return models.newest_first(
        _silver_job(spark, input_dir, build_apple, ("silver", "health_workouts"), "apple_exports",
                    ("health_workouts",)),
        "start_ts",
    )


def silver_health_activity_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Typed Apple daily activity summaries, oldest day first."""
    return models.oldest_first(
        _silver_job(spark, input_dir, build_apple, ("silver", "health_activity_summary"), "apple_exports",
                    ("health_activity_summary",))
    )


def silver_google_health_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """The 18-metric Google daily table, oldest day first."""
    return models.oldest_first(
        _silver_job(spark, input_dir, build_google, ("silver", "google_health_daily"), "google_pages",
                    ("google_health_daily",))
    )


def silver_google_health_exercise(spark: SparkSession, input_dir: str) -> DataFrame:
    """Google exercise sessions with active minutes and km, newest first."""
    return models.newest_first(
        _silver_job(spark, input_dir, build_google, ("silver", "google_health_exercise"), "google_pages",
                    ("google_health_exercise",)),
        "start_ts",
    )


def gold_exercise_minutes_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exercise minutes per subject and type, largest first within a subject."""
    gold = _silver_job(spark, input_dir, build_google, ("gold", "exercise_minutes_by_type"), "google_pages",
                       ("exercise_minutes_by_type",))
    return models.largest_first(gold)


# -- checks as jobs -----------------------------------------------------------------------

def built_and_checked(spark: SparkSession, input_dir: str, store: str | None = None) -> Warehouse:
    wh = bronze.new_warehouse(spark, store)
    runs = [build_weather(wh, read_input(spark, input_dir, "weather_payloads")),
            build_withings(wh, read_input(spark, input_dir, "withings_payloads")),
            build_apple(wh, read_input(spark, input_dir, "apple_exports")),
            build_google(wh, read_input(spark, input_dir, "google_pages"))]
    save_outcomes(wh, runs)
    for r in runs:
        _raise_if_error(r)
    return wh


def check_unique_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Key values occurring more than once in each silver and gold table."""
    return check_frames(built_and_checked(spark, input_dir))[0]


def check_not_null(spark: SparkSession, input_dir: str) -> DataFrame:
    """NULL counts of each checked column of the silver and gold tables."""
    return check_frames(built_and_checked(spark, input_dir))[1]


def quality_report(spark: SparkSession, input_dir: str, store: str | None = None) -> DataFrame:
    """All checks with failure counts, by source; ``passed`` when none fail.  A
    source whose checks fail is marked as failed in the stored outcomes."""
    return check_frames(built_and_checked(spark, input_dir, store))[2]


def bronze_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total rows of each of the nineteen bronze tables after loading all inputs."""
    wh = bronze.new_warehouse(spark)
    runs = refresh_everything(wh, input_dir)
    for r in runs:
        _raise_if_error(r)
    return counts_frame(spark, runs).where(F.col("layer") == "bronze").select("table_name", "row_count")
