"""Analyses over the bronze and silver tables.

Each job loads what it needs from the raw inputs into a new warehouse (so
its result always reflects the whole input), then runs one declarative
plan.  Alignments of several daily sources are unions of narrow projections
followed by one grouped aggregation, which needs one shuffle instead of one
per join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitals.functions import offset_day, parse_zoned, utc_wall_clock, wall_clock_day
from vitals.operators.store import Warehouse
from vitals.plans import bronze, build, models
from vitals.sources import apple, google, withings
from vitals.session import concurrently
from vitals.sources.inputs import read_input

# Relative standard deviation asked of the approximate distinct count; the
# sketch answers exactly while it holds few distinct values.
DISTINCT_SKETCH_LG_K = 14
PERCENTILE_ACCURACY = 10_000
LATE_AFTER_S = 7 * 24 * 3600


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


# -- Google steps and heart rate ------------------------------------------------------

def daily_steps(steps: DataFrame) -> DataFrame:
    """Steps per subject and local day from the bronze step table."""
    day = offset_day("start_time", "start_utc_offset_s")
    return steps.groupBy("subject_id", day.alias("date")).agg(F.sum("count").alias("steps"))


def google_daily_steps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Steps each person took on each local calendar day, from landed step pages."""
    wh = bronze.new_warehouse(spark)
    bronze.load_google_type(wh, read_input(spark, input_dir, "google_pages"), google.SPEC_BY_TYPE["steps"])
    return daily_steps(bronze.google_table(wh, "google_health_steps"))


def sample_day() -> Column:
    return offset_day("sample_time", "sample_utc_offset_s")


def heart_rate_daily(samples: DataFrame) -> DataFrame:
    """Daily average, minimum and maximum bpm per subject from keyed samples.

    A day whose samples all lack bpm keeps a row of NULL statistics; ``nan`` is no bpm.
    """
    samples = samples.withColumn("bpm", F.when(~F.isnan("bpm"), F.col("bpm")))
    return samples.groupBy("subject_id", sample_day().alias("date")).agg(
        F.avg("bpm").alias("avg_bpm"),
        F.min("bpm").try_cast("long").alias("min_bpm"),
        F.max("bpm").try_cast("long").alias("max_bpm"),
    )


def _samples_loaded(spark: SparkSession, input_dir: str) -> tuple[Warehouse, DataFrame]:
    wh = bronze.new_warehouse(spark)
    bronze.load_samples(wh, read_input(spark, input_dir, "heart_rate_samples"))
    return wh, bronze.samples_table(wh)


def heart_rate_daily_from_samples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily heart-rate statistics computed from raw samples instead of the provider's rollup."""
    return heart_rate_daily(_samples_loaded(spark, input_dir)[1])


def asleep_awake(samples: DataFrame, sessions: DataFrame) -> DataFrame:
    """Mean heart rate asleep and awake per subject and day.

    A sample is asleep if some session that began by then ends later.  So samples
    and session starts are put in one order of time, and the latest end so far
    decides; overlapping sessions need no merging, and no sample meets a session
    one by one.  Sessions are cut at midnight (UTC), so that each order covers one
    day of one person.
    """
    spans = sessions.select(
        "subject_id", F.col("start_time").cast("timestamp").alias("at"), F.col("end_time").cast("timestamp").alias("until")).where("at < until")
    days = F.explode(F.sequence(F.to_date("at"), F.to_date("until")))
    spans = spans.withColumn("day", days).select(
        "subject_id", "day", F.greatest("at", F.col("day").cast("timestamp")).alias("at"), "until", F.lit(None).cast("double").alias("bpm"), F.lit(None).cast("date").alias("date"))
    finite = F.abs("bpm") < float("inf")
    taken = F.col("sample_time").cast("timestamp")
    points = samples.where(finite & ~F.isnan("bpm")).select(
        "subject_id", F.to_date(taken).alias("day"), taken.alias("at"), F.lit(None).cast("timestamp").alias("until"), "bpm", sample_day().alias("date"))
    so_far = Window.partitionBy("subject_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = points.unionByName(spans).withColumn("asleep", F.coalesce(F.max("until").over(so_far) > F.col("at"), F.lit(False))).where("bpm is not null")
    asleep, awake = F.when(F.col("asleep"), F.col("bpm")), F.when(~F.col("asleep"), F.col("bpm"))
    daily = marked.groupBy("subject_id", "date").agg(
        F.count(asleep).alias("asleep_samples"), F.count(awake).alias("awake_samples"), F.avg(asleep).alias("asleep_bpm"), F.avg(awake).alias("awake_bpm"))
    dip = 100 * (F.col("awake_bpm") - F.col("asleep_bpm")) / F.nullif("awake_bpm", F.lit(0.0))
    return daily.withColumn("dip_pct", dip)


def heart_rate_asleep_awake(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each person's heart rate asleep and awake per day, from raw samples and
    sleep sessions, which shows the nightly dip that daily averages hide."""
    wh, samples = _samples_loaded(spark, input_dir)
    bronze.load_google_type(wh, read_input(spark, input_dir, "google_pages"), google.SPEC_BY_TYPE["sleep"])
    return asleep_awake(samples, bronze.google_table(wh, "google_health_sleep"))


def rollup_check(rollup: DataFrame, from_samples: DataFrame) -> DataFrame:
    """Full alignment of provider rollups and sample statistics on (subject, day)."""
    r = rollup.select(
        "subject_id", F.col("date").cast("date").alias("date"),
        F.col("avg_bpm").alias("rollup_avg"), F.col("min_bpm").alias("rollup_min"), F.col("max_bpm").alias("rollup_max"),
    )
    s = from_samples.select(
        "subject_id", "date",
        F.col("avg_bpm").alias("sample_avg"), F.col("min_bpm").alias("sample_min"), F.col("max_bpm").alias("sample_max"),
        F.lit(True).alias("_has_samples"),
    )
    r = r.withColumn("_has_rollup", F.lit(True))
    cols = ["rollup_avg", "rollup_min", "rollup_max", "sample_avg", "sample_min", "sample_max"]
    aligned = _union_all([r, s]).groupBy("subject_id", "date").agg(*[F.max(c).alias(c) for c in cols])
    return aligned.withColumn("avg_diff", F.col("sample_avg") - F.col("rollup_avg"))


def heart_rate_rollup_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Provider daily rollup beside statistics computed from raw samples."""
    wh, samples = _samples_loaded(spark, input_dir)
    bronze.load_google_type(wh, read_input(spark, input_dir, "google_pages"), google.SPEC_BY_TYPE["heart-rate"])
    return rollup_check(bronze.google_table(wh, "google_health_heart_rate_daily"), heart_rate_daily(samples))


def percentiles_daily(samples: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of bpm per subject and day."""
    with_bpm = samples.where(F.col("bpm").isNotNull())
    q = F.percentile_approx("bpm", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        with_bpm.groupBy("subject_id", sample_day().alias("date"))
        .agg(F.count("bpm").alias("samples"), q.alias("q"))
        .select("subject_id", "date", "samples", F.col("q")[0].alias("p50_bpm"), F.col("q")[1].alias("p90_bpm"))
    )


def approx_heart_rate_percentiles_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile heart rate per subject and local day."""
    return percentiles_daily(_samples_loaded(spark, input_dir)[1])


def active_subjects_daily(samples: DataFrame) -> DataFrame:
    """Approximate distinct subjects with samples per day, and exact sample counts.

    Each task keeps one small HLL sketch per day, so the shuffle carries
    sketches, not subjects.
    """
    return (
        samples.groupBy(sample_day().alias("date"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("subject_id", DISTINCT_SKETCH_LG_K)).alias("subjects"),
            F.count(F.lit(1)).alias("samples"),
        )
    )


def approx_active_subjects_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate number of distinct subjects with heart-rate samples per local day."""
    return active_subjects_daily(_samples_loaded(spark, input_dir)[1])


def late_samples(samples: DataFrame) -> DataFrame:
    """Per subject: distinct raw rows, how many arrived over seven days late,
    and the largest delay in whole seconds."""
    distinct = samples.dropDuplicates()
    taken = F.col("physical_time").cast("timestamp")
    delay_us = F.unix_micros(F.col("fetched_at")) - F.unix_micros(taken)
    return (
        distinct.select("subject_id", delay_us.alias("delay_us"))
        .groupBy("subject_id")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count_if(F.col("delay_us") > F.lit(LATE_AFTER_S * 1_000_000)).alias("late"),
            F.max("delay_us").alias("max_us"),
        )
        .select("subject_id", "samples", "late", F.expr("max_us div 1000000").alias("max_delay_s"))
    )


def late_samples_by_subject(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many raw heart-rate samples per subject arrived over seven days after being taken."""
    return late_samples(read_input(spark, input_dir, "heart_rate_samples"))


EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def duplicate_landings(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (NULLs equal) and the extra copies."""
    frames = []
    for name, df in tables.items():
        frames.append(
            # a digest of the row, so that payloads are not shuffled
            df.groupBy(F.sha2(F.to_json(F.struct(*df.columns), {"timestampFormat": EXACT_TIME}), 256)).count().agg(
                F.sum("count").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
                F.col("distinct_rows").cast("long").alias("distinct_rows"),
            )
        )
    return _union_all(frames).withColumn("extra_copies", F.col("row_count") - F.col("distinct_rows"))


def landing_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows landed more than once in the raw page and sample tables."""
    return duplicate_landings({
        "google_pages": read_input(spark, input_dir, "google_pages"),
        "heart_rate_samples": read_input(spark, input_dir, "heart_rate_samples"),
    })


# -- Google daily table analyses -----------------------------------------------------------

def _built(spark: SparkSession, input_dir: str, builds) -> Warehouse:
    """A new warehouse with the given ``(build, input, outputs)`` source builds
    run side by side (they share no table); any failed build is raised."""
    wh = bronze.new_warehouse(spark)

    def run(b, name, outputs):
        data = read_input(spark, input_dir, name)
        return build._raise_if_error(b(wh, data) if outputs is None else b(wh, data, outputs))

    concurrently([lambda b=b, n=n, o=o: run(b, n, o) for b, n, o in builds])
    return wh


def _google_built(spark: SparkSession, input_dir: str, outputs=("google_health_daily",)) -> Warehouse:
    wh = bronze.new_warehouse(spark)
    build._raise_if_error(build.build_google(wh, read_input(spark, input_dir, "google_pages"), outputs))
    return wh


def daily_averages(daily: DataFrame) -> DataFrame:
    """Per-subject means over days where each metric is present."""
    return daily.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("steps").alias("avg_steps"),
        F.avg("sleep_hours").alias("avg_sleep_hours"),
        F.avg("resting_heart_rate").alias("avg_resting_heart_rate"),
        F.avg("very_active_minutes").alias("avg_very_active_minutes"),
    )


def subject_daily_averages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per-subject averages over all Google days."""
    return daily_averages(_google_built(spark, input_dir).read("silver", "google_health_daily"))


def minutes_by_type_overall(exercise: DataFrame) -> DataFrame:
    """Exercise minutes per type across subjects, with the number of subjects."""
    return exercise.groupBy("exercise_type").agg(
        F.sum("duration_minutes").alias("total_minutes"),
        F.count_distinct("subject_id").alias("subjects"),
    )


def exercise_minutes_by_type_overall(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total Google exercise minutes per exercise type across all subjects."""
    wh = _google_built(spark, input_dir, ("google_health_exercise",))
    return minutes_by_type_overall(wh.read("silver", "google_health_exercise"))


def home_weather(daily: DataFrame, subjects: DataFrame, weather: DataFrame) -> DataFrame:
    """Google daily steps and sleep beside the weather at the subject's home."""
    homes = subjects.where(F.col("home_latitude").isNotNull() & F.col("home_longitude").isNotNull()).select(
        "subject_id", F.col("home_latitude").alias("latitude"), F.col("home_longitude").alias("longitude")
    )
    w = weather.select("latitude", "longitude", "date", "temp_max", "temp_min", "precipitation")
    return (
        daily.select("subject_id", "date", "steps", "sleep_hours")
        .join(homes, "subject_id")
        .join(w, ["latitude", "longitude", "date"], "left")
        .select("subject_id", "date", "steps", "sleep_hours", "temp_max", "temp_min", "precipitation")
    )


def home_weather_daily_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each subject's Google daily steps and sleep beside the weather at home."""
    wh = _built(spark, input_dir, [
        (build.build_google, "google_pages", ("google_health_daily",)),
        (build.build_weather, "weather_payloads", None),
    ])
    return home_weather(
        wh.read("silver", "google_health_daily"),
        read_input(spark, input_dir, "subjects"),
        wh.read("silver", "weather_daily"),
    )


# -- Apple analyses --------------------------------------------------------------------------

def _apple_built(spark: SparkSession, input_dir: str, outputs=build.APPLE_OUTPUTS) -> Warehouse:
    wh = bronze.new_warehouse(spark)
    build._raise_if_error(build.build_apple(wh, read_input(spark, input_dir, "apple_exports"), outputs))
    return wh


def goal_attainment(summary: DataFrame) -> DataFrame:
    """Per subject, days on which each activity goal was met (NULL never meets)."""
    move = F.col("active_energy_kcal") >= F.col("active_energy_goal_kcal")
    exercise = F.col("exercise_minutes") >= F.col("exercise_goal_minutes")
    stand = F.col("stand_hours") >= F.col("stand_goal_hours")
    return summary.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.coalesce(move, F.lit(False))).alias("move_days"),
        F.count_if(F.coalesce(exercise, F.lit(False))).alias("exercise_days"),
        F.count_if(F.coalesce(stand, F.lit(False))).alias("stand_days"),
        F.count_if(F.coalesce(move & exercise & stand, F.lit(False))).alias("all_days"),
    )


def activity_goal_attainment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Days per subject on which the move, exercise and stand goals were met."""
    wh = _apple_built(spark, input_dir, ("health_activity_summary",))
    return goal_attainment(wh.read("silver", "health_activity_summary"))


def daily_by_type(records: DataFrame) -> DataFrame:
    """Every record type per subject and wall-clock day, with value statistics."""
    return records.groupBy("subject_id", wall_clock_day("start_date").alias("date"), "type").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("value").alias("value_count"),
        F.sum("value").alias("value_sum"),
        F.avg("value").alias("value_avg"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
    )


def apple_daily_by_type(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every Apple record type per subject and local day."""
    wh = bronze.new_warehouse(spark)
    bronze.load_apple(wh, read_input(spark, input_dir, "apple_exports"), ("health_records",))
    return daily_by_type(bronze.apple_table(wh, "health_records"))


def apple_export_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per export: complete or cut off, and its element counts."""
    return apple.completeness(read_input(spark, input_dir, "apple_exports"))


# -- cross-source alignments ----------------------------------------------------------------

def cross_source(apple_daily: DataFrame, google_daily: DataFrame) -> DataFrame:
    """Apple and Google daily steps and sleep side by side per subject and day."""
    a = apple_daily.select("subject_id", "date", F.col("steps").alias("apple_steps"),
                           F.col("sleep_hours").alias("apple_sleep_hours"))
    g = google_daily.select("subject_id", "date", F.col("steps").alias("google_steps"),
                            F.col("sleep_hours").alias("google_sleep_hours"))
    cols = ["apple_steps", "google_steps", "apple_sleep_hours", "google_sleep_hours"]
    return _union_all([a, g]).groupBy("subject_id", "date").agg(*[F.max(c).alias(c) for c in cols])


def cross_source_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Apple and Google daily steps and sleep per subject and day."""
    wh = _built(spark, input_dir, [
        (build.build_google, "google_pages", ("google_health_daily",)),
        (build.build_apple, "apple_exports", ("health_daily",)),
    ])
    return cross_source(wh.read("silver", "health_daily"), wh.read("silver", "google_health_daily"))


def coverage(apple_daily: DataFrame, google_daily: DataFrame, withings_silver: DataFrame,
             samples_daily: DataFrame) -> DataFrame:
    """Which sources delivered data per subject and day (NULL days left out)."""
    flags = ["apple", "google", "withings", "samples"]

    def flag(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("date").isNotNull()).select(
            "subject_id", "date", *[F.lit(f == name).alias(f) for f in flags]
        )

    aligned = _union_all([
        flag(apple_daily, "apple"), flag(google_daily, "google"),
        flag(withings_silver, "withings"), flag(samples_daily, "samples"),
    ]).groupBy("subject_id", "date").agg(*[F.max(f).alias(f) for f in flags])
    sources = sum((F.col(f).cast("int") for f in flags[1:]), F.col(flags[0]).cast("int"))
    return aligned.withColumn("sources", sources.cast("int"))


def daily_source_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per subject and day, which sources delivered data."""
    wh = _built(spark, input_dir, [
        (build.build_google, "google_pages", ("google_health_daily",)),
        (build.build_apple, "apple_exports", ("health_daily",)),
        (build.build_withings, "withings_payloads", None),
        (build.build_samples, "heart_rate_samples", None),
    ])
    return coverage(
        wh.read("silver", "health_daily"),
        wh.read("silver", "google_health_daily"),
        wh.read("silver", "withings_measures"),
        heart_rate_daily(bronze.samples_table(wh)),
    )


def weights(withings_silver: DataFrame, google_daily: DataFrame, records: DataFrame) -> DataFrame:
    """Body weight per subject and day from the scale, the Google account and
    Apple records, side by side and never merged."""
    w = withings_silver.select("subject_id", "date", F.col("poids_kg").alias("withings_kg"))
    g = google_daily.select("subject_id", "date", F.col("weight_kg").alias("google_kg"))
    a = records.where(F.col("type") == models.BODY_MASS).select(
        "subject_id", wall_clock_day("start_date").alias("date"), F.col("value").alias("apple_kg")
    )
    cols = ["withings_kg", "google_kg", "apple_kg"]
    # Withings and Apple average several readings a day; Google has one row a day.
    aligned = _union_all([w, g, a]).groupBy("subject_id", "date").agg(*[F.avg(c).alias(c) for c in cols])
    return aligned.where(F.col("withings_kg").isNotNull() | F.col("google_kg").isNotNull()
                         | F.col("apple_kg").isNotNull())


def weight_by_source_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Body weight by the scale, the Google account and Apple records on the same day."""
    wh = bronze.new_warehouse(spark)
    concurrently([
        lambda: build._raise_if_error(
            build.build_google(wh, read_input(spark, input_dir, "google_pages"), ("google_health_daily",))),
        lambda: bronze.load_apple(wh, read_input(spark, input_dir, "apple_exports"), ("health_records",)),
        lambda: build._raise_if_error(build.build_withings(wh, read_input(spark, input_dir, "withings_payloads"))),
    ])
    return weights(
        wh.read("silver", "withings_measures"),
        wh.read("silver", "google_health_daily"),
        bronze.apple_table(wh, "health_records"),
    )


# -- Withings analyses ------------------------------------------------------------------------

def _withings_built(spark: SparkSession, input_dir: str) -> Warehouse:
    wh = bronze.new_warehouse(spark)
    build._raise_if_error(build.build_withings(wh, read_input(spark, input_dir, "withings_payloads")))
    return wh


def latest_measures(silver: DataFrame, bronze_table: DataFrame) -> DataFrame:
    """Each subject's latest group with a weight: greatest epoch, then grpid."""
    g = silver.join(bronze_table.select("subject_id", "grpid", "unix_date"), ["subject_id", "grpid"])
    g = g.where(F.col("poids_kg").isNotNull())
    value = F.struct("grpid", "unix_date", "poids_kg", "taux_graisse_pct", "masse_grasse_kg", "masse_musculaire_kg")
    best = g.groupBy("subject_id").agg(F.max_by(value, F.struct("unix_date", "grpid")).alias("m"))
    return best.select(
        "subject_id",
        F.col("m.grpid").alias("grpid"),
        F.timestamp_seconds(F.col("m.unix_date")).alias("measured_at"),
        F.col("m.poids_kg").alias("poids_kg"),
        F.col("m.taux_graisse_pct").alias("taux_graisse_pct"),
        F.col("m.masse_grasse_kg").alias("masse_grasse_kg"),
        F.col("m.masse_musculaire_kg").alias("masse_musculaire_kg"),
    )


def withings_latest_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Latest body-composition measurement of each subject from the scale."""
    wh = _withings_built(spark, input_dir)
    return latest_measures(wh.read("silver", "withings_measures"), bronze.withings_table(wh))


def unknown_codes(bronze_table: DataFrame) -> DataFrame:
    """Measure codes outside the known twelve, with group and subject counts."""
    keys = bronze_table.select("subject_id", "grpid", F.explode(F.map_keys("extra_measures")).alias("column_name"))
    return keys.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("groups"), F.count_distinct("subject_id").alias("subjects")
    ).select(
        F.regexp_extract("column_name", r"^type_(-?\d+)$", 1).cast("long").alias("code"),
        "column_name", "groups", "subjects",
    )


def withings_unknown_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Withings measure codes outside the known ones, to extend the wide table."""
    wh = bronze.new_warehouse(spark)
    bronze.load_withings(wh, read_input(spark, input_dir, "withings_payloads"))
    return unknown_codes(bronze.withings_table(wh))


def wide_measures(bronze_table: DataFrame) -> DataFrame:
    """The bronze table with one ``type_<code>`` column per code ever seen.

    The distinct extra codes are few (a code is a kind of measurement, not a
    reading), so they are gathered on the driver to name the columns.
    """
    names = sorted(
        (r.k for r in bronze_table.select(F.explode(F.map_keys("extra_measures")).alias("k")).distinct().collect()),
        key=lambda n: (len(n), n),
    )
    known = [c for c in withings.COLUMNS if c != "extra_measures"]
    return bronze_table.select(*known, *[F.col("extra_measures").getItem(n).alias(n) for n in names])


def withings_wide_dynamic_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """The Withings bronze table with one column per measure code ever seen."""
    wh = bronze.new_warehouse(spark)
    bronze.load_withings(wh, read_input(spark, input_dir, "withings_payloads"))
    return wide_measures(bronze.withings_table(wh))


# -- trends and workouts ---------------------------------------------------------------------

def monthly_trends(daily: DataFrame) -> DataFrame:
    """Per subject and calendar month: days with Google data and the mean of
    steps, sleep hours and resting heart rate over the days that have each."""
    month = F.date_trunc("month", F.col("date")).cast("date")
    return daily.where(F.col("date").isNotNull()).groupBy("subject_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("steps").alias("avg_steps"),
        F.avg("sleep_hours").alias("avg_sleep_hours"),
        F.avg("resting_heart_rate").alias("avg_resting_heart_rate"),
    )


def monthly_google_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly means of each subject's Google daily steps, sleep and resting heart rate."""
    return monthly_trends(_google_built(spark, input_dir).read("silver", "google_health_daily"))


def workout_heart_rate(workouts: DataFrame, records: DataFrame) -> DataFrame:
    """Heart-rate records taken during each Apple workout (a range join).

    Both sides are bucketed by UTC day: a record falls in the bucket of its
    instant, a workout in every day it spans (so the pairing is exact across
    midnight).  The equi-join on (subject, day) keeps the candidate pairs to
    one day's records, and the interval test picks the ones inside.
    """
    w = workouts.where(F.col("end_ts") >= F.col("start_ts")).select(
        "subject_id", "workout_id", "workout_type", "start_ts", "end_ts",
        F.explode(F.sequence(F.to_date("start_ts"), F.to_date("end_ts"))).alias("day"),
    )
    taken = parse_zoned("start_date")
    hr = records.where(F.col("type") == models.HEART_RATE).select(
        "subject_id", taken.alias("t"), F.to_date(taken).alias("day"), F.col("value").alias("bpm")
    )
    inside = w.join(hr, ["subject_id", "day"]).where(F.col("t").between(F.col("start_ts"), F.col("end_ts")))
    per_workout = inside.groupBy("subject_id", "workout_id").agg(
        F.count("bpm").alias("samples"),
        F.avg("bpm").alias("avg_bpm"),
        F.min("bpm").alias("min_bpm"),
        F.max("bpm").alias("max_bpm"),
    )
    base = workouts.select("subject_id", "workout_id", "workout_type", "start_ts", "end_ts")
    return base.join(per_workout, ["subject_id", "workout_id"], "left").select(
        "subject_id", "workout_id", "workout_type", "start_ts", "end_ts",
        F.coalesce(F.col("samples"), F.lit(0)).cast("long").alias("samples"), "avg_bpm", "min_bpm", "max_bpm",
    )


def apple_workout_heart_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per Apple workout, the heart-rate records taken during it and their statistics."""
    wh = bronze.new_warehouse(spark)
    bronze.load_apple(wh, read_input(spark, input_dir, "apple_exports"), ("health_records", "health_workouts"))
    workouts = models.health_workouts(bronze.apple_table(wh, "health_workouts"))
    return workout_heart_rate(workouts, bronze.apple_table(wh, "health_records"))


# -- syncing gaps and sleep regularity --------------------------------------------------------

COVERAGE_SOURCES = ("apple", "google", "withings", "samples")


def coverage_gaps(coverage_daily: DataFrame) -> DataFrame:
    """Runs of consecutive days without data, per subject and source, between
    that source's first and last day with data.

    The input has one row per subject and day, so each window (one subject and
    source) holds at most one row per calendar day, however many raw rows a
    heavy subject sends.
    """
    days = coverage_daily.unpivot(["subject_id", "date"], list(COVERAGE_SOURCES), "source", "has_data")
    days = days.where(F.col("has_data") & F.col("date").isNotNull())
    prev = F.lag("date").over(Window.partitionBy("subject_id", "source").orderBy("date"))
    stepped = days.select("subject_id", "source", "date", prev.alias("prev"))
    gap = F.datediff("date", "prev") - F.lit(1)
    return stepped.where(gap > 0).select(
        "subject_id", "source",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        gap.cast("long").alias("gap_days"),
    )


def sync_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per subject and source, the runs of days without data between the first
    and last day that source delivered anything."""
    return coverage_gaps(daily_source_coverage(spark, input_dir))


def weekly_sleep_spread(sleep: DataFrame) -> DataFrame:
    """Per subject and week, how regular the Google sleep sessions were.

    A session belongs to the night of its local start moved back twelve hours
    (a 00:30 start counts for the evening before); weeks start on Monday.
    Each night's bedtime is the start of its session with the most minutes
    asleep (the earliest start on a tie), in minutes after the preceding noon,
    so 23:30 and 00:30 lie 60 minutes apart.  Its sleep hours are the minutes
    asleep of all its sessions.  The spreads are sample standard deviations
    over the nights of the week (NULL for a week of one night).
    """
    local = F.timestamp_add("SECOND", F.coalesce(F.col("start_utc_offset_s"), F.lit(0)),
                            utc_wall_clock("start_time"))
    night = F.to_date(F.timestamp_add("HOUR", F.lit(-12), local))
    clock = F.hour(local) * 60 + F.minute(local) + F.second(local) / F.lit(60.0)
    sessions = sleep.where(F.col("start_time").isNotNull()).select(
        "subject_id",
        night.alias("night"),
        F.date_trunc("week", night).cast("date").alias("week_start"),
        ((clock + F.lit(720)) % F.lit(1440)).alias("bedtime_min"),
        "minutes_asleep",
    )
    # One shuffle on (subject, week) serves both the nightly and the weekly
    # grouping; a week holds a handful of sessions whatever the subject's volume.
    sessions = sessions.repartition("subject_id", "week_start")
    main = F.struct(F.coalesce(F.col("minutes_asleep"), F.lit(0)), -F.col("bedtime_min"))
    nights = sessions.groupBy("subject_id", "week_start", "night").agg(
        F.max_by("bedtime_min", main).alias("bedtime_min"),
        (F.sum("minutes_asleep") / F.lit(60.0)).alias("sleep_hours"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return nights.groupBy("subject_id", "week_start").agg(
        F.count(F.lit(1)).alias("nights"),
        F.sum("sessions").alias("sessions"),
        F.avg("bedtime_min").alias("avg_bedtime_min"),
        F.stddev_samp("bedtime_min").alias("bedtime_sd_min"),
        F.avg("sleep_hours").alias("avg_sleep_hours"),
        F.stddev_samp("sleep_hours").alias("sleep_hours_sd"),
    )


def sleep_consistency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weekly spread of each subject's Google bedtimes and nightly sleep hours."""
    wh = bronze.new_warehouse(spark)
    spec = google.SPEC_BY_TABLE["google_health_sleep"]
    bronze.load_google_type(wh, read_input(spark, input_dir, "google_pages"), spec)
    return weekly_sleep_spread(bronze.google_table(wh, spec.table))


ROLLING_DAYS = 7


def rolling_week(daily: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Per subject and day, trailing means over that day and the ``days - 1``
    calendar days before it (a range frame, so missing days shorten the window
    instead of reaching further back).

    The daily table has one row per subject and day, so a window partition is
    one subject's calendar, whatever raw volume stands behind it.
    """
    frame = Window.partitionBy("subject_id").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    dated = daily.where(F.col("date").isNotNull())
    return dated.select(
        "subject_id", "date",
        F.count(F.lit(1)).over(frame).alias("days_in_window"),
        F.avg("steps").over(frame).alias("steps_avg"),
        F.avg("sleep_hours").over(frame).alias("sleep_hours_avg"),
        F.avg("resting_heart_rate").over(frame).alias("resting_heart_rate_avg"),
    )


def google_rolling_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trailing seven-day means of each subject's Google daily steps, sleep
    hours and resting heart rate, to show trends without day-to-day noise."""
    return rolling_week(_google_built(spark, input_dir).read("silver", "google_health_daily"))
