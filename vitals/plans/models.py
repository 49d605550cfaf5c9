"""Silver and gold models: pure DataFrame → DataFrame functions over bronze
tables (public columns).

The Apple and Google daily tables align many metrics on one day.  Instead of
a chain of full outer joins on the date (one shuffle per join), each is a
single grouped aggregation: one scan (Apple) or one union of narrow
projections (Google), partially aggregated before the only shuffle.  A
metric is NULL on a day that has rows of other metrics only, never 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitals.functions import (
    minute_boundaries,
    offset_day,
    parse_zoned,
    round_half_away,
    utc_wall_clock,
    wall_clock_day,
)

# HealthKit identifiers of the Apple daily table.
STEP_COUNT = "HKQuantityTypeIdentifierStepCount"
DISTANCE = "HKQuantityTypeIdentifierDistanceWalkingRunning"
HEART_RATE = "HKQuantityTypeIdentifierHeartRate"
RESTING_HEART_RATE = "HKQuantityTypeIdentifierRestingHeartRate"
SLEEP = "HKCategoryTypeIdentifierSleepAnalysis"
BODY_MASS = "HKQuantityTypeIdentifierBodyMass"
DAILY_TYPES = (STEP_COUNT, DISTANCE, HEART_RATE, RESTING_HEART_RATE, SLEEP)

# Google activity levels counted as active minutes.
ACTIVITY_LEVELS = {
    "lightly_active_minutes": "LIGHTLY_ACTIVE",
    "moderately_active_minutes": "MODERATELY_ACTIVE",
    "very_active_minutes": "VERY_ACTIVE",
}

# The nine body-composition measures kept in the silver Withings table.
WITHINGS_SILVER_MEASURES = (
    "poids_kg",
    "masse_maigre_kg",
    "masse_grasse_kg",
    "masse_musculaire_kg",
    "hydratation_kg",
    "masse_osseuse_kg",
    "taux_graisse_pct",
    "pouls",
    "spo2_pct",
)


# -- weather and Withings ---------------------------------------------------------

def weather_daily(bronze: DataFrame) -> DataFrame:
    """Typed daily weather with the temperature range to one decimal."""
    return bronze.select(
        "latitude",
        "longitude",
        F.col("date").cast("date").alias("date"),
        "temp_max",
        "temp_min",
        round_half_away(F.col("temp_max") - F.col("temp_min"), 1).alias("temp_range"),
        "precipitation",
        "pressure_msl",
    )


def withings_measures(bronze: DataFrame) -> DataFrame:
    """Body composition per group: nine measures and the typed date; blood
    pressure and temperature are dropped.  A column absent from the bronze
    table (a code never seen) is a typed NULL."""
    measures = [
        (F.col(c) if c in bronze.columns else F.lit(None).cast("double")).alias(c)
        for c in WITHINGS_SILVER_MEASURES
    ]
    return bronze.select("subject_id", "grpid", F.col("date").cast("date").alias("date"), *measures)


# -- Apple ----------------------------------------------------------------------

def health_daily(records: DataFrame) -> DataFrame:
    """Apple daily table per subject and wall-clock day of the record start.

    Only the five daily types pass the filter, and of sleep only records whose
    text contains ``Asleep``; so a day with in-bed sleep only has no row.
    """
    t = F.col("type")
    asleep = (t == SLEEP) & F.col("value_text").contains("Asleep")
    kept = records.where(t.isin(*DAILY_TYPES[:-1]) | asleep)
    v = F.col("value")
    sleep_minutes = minute_boundaries(parse_zoned("start_date"), parse_zoned("end_date"))
    return (
        kept.groupBy("subject_id", wall_clock_day("start_date").alias("date"))
        .agg(
            F.sum(F.when(t == STEP_COUNT, v)).alias("steps"),
            F.sum(F.when(t == DISTANCE, v)).alias("distance_km"),
            F.avg(F.when(t == HEART_RATE, v)).alias("avg_heart_rate"),
            F.min(F.when(t == HEART_RATE, v)).alias("min_heart_rate"),
            F.max(F.when(t == HEART_RATE, v)).alias("max_heart_rate"),
            F.avg(F.when(t == RESTING_HEART_RATE, v)).alias("resting_heart_rate"),
            (F.sum(F.when(t == SLEEP, sleep_minutes)) / F.lit(60.0)).alias("sleep_hours"),
        )
    )


def health_workouts(bronze: DataFrame) -> DataFrame:
    """Workouts with parsed instants; duration is minute boundaries crossed."""
    start = parse_zoned("start_date")
    end = parse_zoned("end_date")
    return bronze.select(
        "subject_id",
        "workout_id",
        "workout_type",
        "source_name",
        start.alias("start_ts"),
        end.alias("end_ts"),
        minute_boundaries(start, end).alias("duration_minutes"),
        "total_distance_km",
        "total_energy_kcal",
    )


def health_activity_summary(bronze: DataFrame) -> DataFrame:
    """Typed daily activity summaries."""
    return bronze.select(
        "subject_id",
        F.col("date").cast("date").alias("date"),
        "active_energy_kcal",
        "active_energy_goal_kcal",
        "exercise_minutes",
        "exercise_goal_minutes",
        "stand_hours",
        "stand_goal_hours",
    )


# -- Google ---------------------------------------------------------------------

GOOGLE_DAILY_COLUMNS = [
    ("steps", "long"),
    ("distance_mm", "double"),
    ("active_zone_minutes", "double"),
    ("sedentary_one", "long"),
    ("sedentary_minutes", "long"),
    ("lightly_active_minutes", "long"),
    ("moderately_active_minutes", "long"),
    ("very_active_minutes", "long"),
    ("avg_heart_rate", "double"),
    ("min_heart_rate", "long"),
    ("max_heart_rate", "long"),
    ("resting_heart_rate", "double"),
    ("avg_hrv_ms", "double"),
    ("spo2_avg_pct", "double"),
    ("minutes_asleep", "long"),
    ("weight_kg", "double"),
    ("body_fat_pct", "double"),
]


def _contribution(df: DataFrame, day: Column, **metrics: Column) -> DataFrame:
    cols = [F.col("subject_id"), day.alias("date")]
    for name, typ in GOOGLE_DAILY_COLUMNS:
        cols.append((metrics[name] if name in metrics else F.lit(None)).cast(typ).alias(name))
    return df.select(*cols)


def _interval_minutes() -> Column:
    return minute_boundaries(utc_wall_clock("start_time"), utc_wall_clock("end_time"))


def google_health_daily(t: dict[str, DataFrame]) -> DataFrame:
    """The 18-metric Google daily table per subject and local day.

    ``t`` maps bronze table names to their frames.  Interval and sample rows
    count on the day of UTC time plus their offset; daily tables use their
    own date.
    """
    iday = offset_day("start_time", "start_utc_offset_s")
    sday = offset_day("sample_time", "sample_utc_offset_s")
    dday = F.col("date").cast("date")
    cat = F.col("category")
    parts = [
        _contribution(t["google_health_steps"], iday, steps=F.col("count")),
        _contribution(t["google_health_distance"], iday, distance_mm=F.col("value")),
        _contribution(t["google_health_active_zone_minutes"], iday, active_zone_minutes=F.col("value")),
        _contribution(t["google_health_sedentary_periods"], iday, sedentary_one=F.lit(1),
                      sedentary_minutes=_interval_minutes()),
        _contribution(t["google_health_activity_level"], iday,
                      **{out: F.when(cat == level, _interval_minutes()) for out, level in ACTIVITY_LEVELS.items()}),
        _contribution(t["google_health_heart_rate_daily"], dday, avg_heart_rate=F.col("avg_bpm"),
                      min_heart_rate=F.col("min_bpm"), max_heart_rate=F.col("max_bpm")),
        _contribution(t["google_health_resting_heart_rate_daily"], dday, resting_heart_rate=F.col("resting_bpm")),
        _contribution(t["google_health_hrv_daily"], dday, avg_hrv_ms=F.col("avg_hrv_ms")),
        _contribution(t["google_health_oxygen_saturation_daily"], dday, spo2_avg_pct=F.col("avg_pct")),
        _contribution(t["google_health_sleep"], iday, minutes_asleep=F.col("minutes_asleep")),
        _contribution(t["google_health_weight"], sday, weight_kg=F.col("weight_kg")),
        _contribution(t["google_health_body_fat"], sday, body_fat_pct=F.col("value")),
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("subject_id", "date").agg(
        F.sum("steps").alias("steps"),
        (F.sum("distance_mm") / F.lit(1_000_000.0)).alias("distance_km"),
        F.sum("active_zone_minutes").alias("active_zone_minutes"),
        F.sum("sedentary_one").alias("sedentary_periods_count"),
        F.sum("sedentary_minutes").alias("sedentary_minutes"),
        *[F.sum(c).alias(c) for c in ACTIVITY_LEVELS],
        # one row per day in the daily tables: any aggregate passes it through
        F.max("avg_heart_rate").alias("avg_heart_rate"),
        F.max("min_heart_rate").alias("min_heart_rate"),
        F.max("max_heart_rate").alias("max_heart_rate"),
        F.max("resting_heart_rate").alias("resting_heart_rate"),
        F.max("avg_hrv_ms").alias("avg_hrv_ms"),
        F.max("spo2_avg_pct").alias("spo2_avg_pct"),
        (F.sum("minutes_asleep") / F.lit(60.0)).alias("sleep_hours"),
        F.avg("weight_kg").alias("weight_kg"),
        F.avg("body_fat_pct").alias("body_fat_pct"),
    )


def google_health_exercise(bronze: DataFrame) -> DataFrame:
    """Exercise sessions with UTC start and end; duration is the *active*
    time in minutes, not end minus start."""
    return bronze.select(
        "subject_id",
        "data_point_id",
        "platform",
        "exercise_type",
        "display_name",
        utc_wall_clock("start_time").alias("start_ts"),
        utc_wall_clock("end_time").alias("end_ts"),
        (F.col("active_duration_s") / F.lit(60.0)).alias("duration_minutes"),
        "calories_kcal",
        (F.col("distance_m") / F.lit(1000.0)).alias("distance_km"),
        "steps",
        "avg_heart_rate",
        "active_zone_minutes",
    )


def exercise_minutes_by_type(exercise: DataFrame) -> DataFrame:
    """Gold: total exercise minutes per subject and type (NULL type is a group)."""
    return exercise.groupBy("subject_id", "exercise_type").agg(
        F.sum("duration_minutes").alias("total_minutes")
    )


def oldest_first(df: DataFrame, keys: tuple[str, ...] = ("subject_id",)) -> DataFrame:
    """Reading order of the daily tables: per key, oldest day first, NULL days last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys], F.col("date").asc_nulls_last())


def newest_first(df: DataFrame, column: str, keys: tuple[str, ...] = ("subject_id",)) -> DataFrame:
    """Reading order of the event tables: per key, newest first, NULLs last."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys], F.col(column).desc_nulls_last())


def largest_first(gold: DataFrame) -> DataFrame:
    """Reading order of the gold table: per subject, largest total first."""
    return gold.orderBy(F.col("subject_id"), F.col("total_minutes").desc_nulls_last(), F.col("exercise_type"))
