"""Jobs over the invented landing folder, with every row worked out by hand."""

import datetime as dt

import pytest

from tests import landing
from tests.fixtures import at, pages, points
from vitals.operators.store import Warehouse
from vitals.plans import build, insights, pages as page_checks
from vitals.session import configure, run_folder

MAR4, MAR5, NOV18 = dt.date(2025, 3, 4), dt.date(2025, 3, 5), dt.date(2025, 11, 18)
HK = "HKQuantityTypeIdentifier"


@pytest.fixture(scope="module")
def landed(spark):
    configure(spark)
    return landing.land(spark, run_folder(spark, "landing"))


# job -> its rows; jobs with a stated order are compared in it
ORDERED = {
    build.silver_google_health_daily: [
        (1, MAR4, 1700, 1.5, 15.0, 1, 45, 20, None, 10, 70.5, 50, 120, 58.0, 41.25, 97.5, 6.5, None, None),
        (1, MAR5, 700, None, None, None, None, None, None, None, None, None, None, 60.0, None, None, None, 81.0, 20.5),
        (2, MAR4, 300, *[None] * 16)],
    build.gold_exercise_minutes_by_type: [(1, "RUNNING", 45.0), (1, "WALKING", 10.0), (2, "RUNNING", 10.0)],
    build.silver_health_daily: [(1, NOV18, 3008.0, 2.5, 112.5, 71.0, 150.0, 55.0, 0.75)],
    build.silver_health_activity_summary: [(1, NOV18, 612.0, 580.0, 51.0, 45.0, 9.0, 11.0)],
    build.silver_withings_measures: [
        (2, 7, MAR5, None, None, None, None, None, None, None, 62.0, None),
        (2, 5, MAR4, 70.0, None, None, None, None, None, 22.5, None, None),
        (2, 6, MAR4, 71.0, None, None, None, None, None, None, None, None)],
}

UNORDERED = {
    insights.google_daily_steps: [(1, MAR4, 1700), (1, MAR5, 700), (2, MAR4, 300)],
    insights.heart_rate_rollup_check: [(1, MAR4, 70.5, 50, 120, 70.0, 60, 80, -0.5), (1, MAR5, None, None, None, 66.0, 66, 66, None)],
    # taken at midnight of the 5th, fetched eight days and a second later
    insights.late_samples_by_subject: [(1, 3, 1, 8 * 86400 + 1)],
    insights.landing_duplicates: [("google_pages", 18, 17, 1), ("heart_rate_samples", 4, 3, 1)],
    insights.subject_daily_averages: [(1, 2, 1200.0, 6.5, 59.0, 10.0), (2, 1, 300.0, None, None, None)],
    insights.monthly_google_trends: [(1, dt.date(2025, 3, 1), 2, 1200.0, 6.5, 59.0), (2, dt.date(2025, 3, 1), 1, 300.0, None, None)],
    insights.exercise_minutes_by_type_overall: [("RUNNING", 55.0, 2), ("WALKING", 10.0, 1)],
    # person 2 has no home
    insights.home_weather_daily_activity: [(1, MAR4, 1700, 6.5, 12.5, 3.0, 0.4), (1, MAR5, 700, None, None, None, None)],
    insights.activity_goal_attainment: [(1, 1, 1, 1, 0, 0)],
    insights.apple_daily_by_type: [
        (1, NOV18, HK + "StepCount", 2, 2, 3008.0, 1504.0, 431.0, 2577.0),
        (1, NOV18, HK + "HeartRate", 4, 4, 450.0, 112.5, 71.0, 150.0),
        (1, NOV18, HK + "DistanceWalkingRunning", 1, 1, 2.5, 2.5, 2.5, 2.5),
        (1, NOV18, HK + "RestingHeartRate", 1, 1, 55.0, 55.0, 55.0, 55.0),
        (1, NOV18, HK + "BodyMass", 1, 1, 79.5, 79.5, 79.5, 79.5),
        (1, NOV18, "HKCategoryTypeIdentifierSleepAnalysis", 1, 0, None, None, None, None)],
    insights.cross_source_daily: [(1, NOV18, 3008.0, None, 0.75, None), (1, MAR4, None, 1700, None, 6.5), (1, MAR5, None, 700, None, None),
                                  (2, MAR4, None, 300, None, None)],
    insights.daily_source_coverage: [
        (1, NOV18, True, False, False, False, 1), (1, MAR4, False, True, False, True, 2), (1, MAR5, False, True, False, True, 2),
        (2, MAR4, False, True, True, False, 2), (2, MAR5, False, False, True, False, 1)],
    insights.weight_by_source_daily: [(1, MAR5, None, 81.0, None), (1, NOV18, None, None, 79.5), (2, MAR4, 70.5, None, None)],
    # the last group has no weight
    insights.withings_latest_measures: [(2, 6, dt.datetime(2025, 3, 4, 1), 71.0, None, None, None)],
    insights.withings_unknown_codes: [(999, "type_999", 1, 1)],
    page_checks.google_point_revisions: [(1, "steps", "a", 1000.0, 1200.0, 2)],
}


@pytest.mark.parametrize("job", ORDERED, ids=lambda job: job.__name__)
def test_tables_in_reading_order(spark, landed, job):
    rows = [tuple(r) for r in job(spark, landed).collect()]
    if job is build.silver_withings_measures:
        rows[1:] = sorted(rows[1:])  # two groups share a day
    assert rows == ORDERED[job]


@pytest.mark.parametrize("job", UNORDERED, ids=lambda job: job.__name__)
def test_rows_of_analyses(spark, landed, job):
    rows, expected = (sorted(rs, key=lambda r: tuple(map(str, r[:3]))) for rs in (map(tuple, job(spark, landed).collect()), UNORDERED[job]))
    assert rows == expected


def test_sessions_newest_first(spark, landed):
    rows = build.silver_google_health_exercise(spark, landed).collect()
    assert [(r.subject_id, r.exercise_type, r.start_ts, r.duration_minutes, r.distance_km) for r in rows] == [
        (1, "RUNNING", dt.datetime(2025, 3, 5, 17), 15.0, None), (1, "WALKING", dt.datetime(2025, 3, 5, 10), 10.0, None),
        (1, "RUNNING", dt.datetime(2025, 3, 4, 10), 30.0, 5.0), (2, "RUNNING", dt.datetime(2025, 3, 4, 9), 10.0, None)]


def test_heart_rate_during_a_workout(spark, landed):
    (row,) = insights.apple_workout_heart_rate(spark, landed).collect()
    assert (row.subject_id, row.workout_type, row.samples, row.avg_bpm, row.min_bpm, row.max_bpm) == (
        1, "HKWorkoutActivityTypeRowing", 2, 140.0, 130.0, 150.0)


def test_page_chains(spark, landed):
    found = {r.fetch_id: (r.pages_reached, r.pages_landed, r.complete) for r in page_checks.page_chain_check(spark, landed).collect()}
    assert (found[11], found[12], found[25]) == ((2, 2, True), (1, 1, True), (1, 1, False))


def test_refresh_counts_every_table(spark, landed):
    found = {(r.layer, r.table_name): r.row_count for r in build.refresh_all(spark, landed).collect()}
    google = {"steps": 4, "distance": 1, "active_zone_minutes": 2, "sedentary_periods": 1, "activity_level": 3, "sleep": 1, "exercise": 4, "weight": 2,
              "body_fat": 1, "heart_rate_daily": 1, "resting_heart_rate_daily": 2, "oxygen_saturation_daily": 1, "hrv_daily": 1, "heart_rate_samples": 3}
    bronze = {f"google_health_{t}": n for t, n in google.items()} | {
        "health_records": 10, "health_workouts": 1, "health_activity_summary": 1, "withings_measures": 3, "weather_daily": 1}
    silver = {"google_health_daily": 3, "google_health_exercise": 4, "health_daily": 1, "health_workouts": 1, "health_activity_summary": 1,
              "withings_measures": 3, "weather_daily": 1}
    assert found == {**{("bronze", t): n for t, n in bronze.items()}, **{("silver", t): n for t, n in silver.items()},
                     ("gold", "exercise_minutes_by_type"): 3}


def test_a_failed_check_is_reported_and_stored(spark, landed):
    folder, store = run_folder(spark, "landing"), run_folder(spark, "checked")
    for name in ("apple_exports", "withings_payloads", "weather_payloads"):
        spark.read.parquet(f"{landed}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    # steps without a time have no day
    pages(spark, [(1, "steps", 1, 0, at(0), points({"name": "x", "steps": {"count": 5}}))]).write.parquet(f"{folder}/google_pages.parquet")
    report = build.quality_report(spark, folder, store).where("not passed").collect()
    assert [(r.table_name, r.column_name, r.check_name, r.failures) for r in report] == [("google_health_daily", "date", "not_null", 1)]
    outcomes = {r.source: (r.built, r.passed, r.failed_checks) for r in Warehouse(spark, store).read("reports", "refresh_outcomes").collect()}
    assert outcomes == {"google": (True, False, 1), "apple": (True, True, 0), "withings": (True, True, 0), "weather": (True, True, 0)}
