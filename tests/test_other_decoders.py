"""Apple XML, Withings and weather decoders on invented inputs, with the edge
cases of ragged arrays, repeated codes, cut-off and malformed files."""

import datetime as dt
import json

import pytest

from tests.fixtures import APPLE_XML, EXPORT_DDL, WEATHER_DDL, WITHINGS_DDL, at
from vitals.operators.store import Warehouse
from vitals.plans import bronze, build, models
from vitals.session import run_folder
from vitals.sources import apple, weather, withings


def warehouse(spark):
    return Warehouse(spark, run_folder(spark, "test"))


def test_weather_days(spark):
    payload = {"latitude": -33.5, "longitude": 18.25, "daily": {
        "time": ["2025-02-27", "2025-02-28", "2025-03-01"], "temperature_2m_max": [31.5, 28.0, 19.75],
        "temperature_2m_min": [17.25, 16.0, 12.5], "precipitation_sum": [0.0, 0.1, 33.0], "pressure_msl_mean": [1001.0, 998.5, 990.25]}}
    df = spark.createDataFrame([(4, -33.4821, 18.3007, at(0), json.dumps(payload))], WEATHER_DDL)
    rows = weather.decode(df, technical=False).orderBy("date").collect()
    # the requested point, not the served grid point, identifies the location
    assert {(r.latitude, r.longitude) for r in rows} == {(-33.4821, 18.3007)}
    assert [(r.date, r.temp_max, r.temp_min, r.precipitation, r.pressure_msl) for r in rows] == [
        ("2025-02-27", 31.5, 17.25, 0.0, 1001.0), ("2025-02-28", 28.0, 16.0, 0.1, 998.5), ("2025-03-01", 19.75, 12.5, 33.0, 990.25)]


def test_weather_time_array_sets_the_rows(spark):
    payload = {"daily": {"time": ["d1", "d2", "d3"], "temperature_2m_max": [1.0, 2.0],
                         "temperature_2m_min": [1.0, None, 3.0, 4.0], "precipitation_sum": [0, 0, 0]}}
    error = {"error": True, "reason": "made up for the test"}
    df = spark.createDataFrame([(1, 1.0, 2.0, at(0), json.dumps(payload)), (2, 1.0, 2.0, at(1), json.dumps(error))],
                               WEATHER_DDL)
    rows = weather.decode(df, technical=False).orderBy("date").collect()
    assert [r.date for r in rows] == ["d1", "d2", "d3"]
    assert [r.temp_max for r in rows] == [1.0, 2.0, None]
    assert [r.temp_min for r in rows] == [1.0, None, 3.0]
    assert all(r.pressure_msl is None for r in rows)


def test_weather_range_rounds_half_away(spark):
    df = spark.createDataFrame([(1.0, 2.0, "2026-07-25", 24.15, 14.0, 0.0, 1.0)],
                               "latitude double, longitude double, date string, temp_max double, temp_min double, "
                               "precipitation double, pressure_msl double")
    row = models.weather_daily(df).first()
    assert row.date == dt.date(2026, 7, 25) and row.temp_range == round(24.15 - 14.0, 1)


def withings_rows(spark, payload, fetched=at(0)):
    df = spark.createDataFrame([(1, 9, fetched, json.dumps(payload))], WITHINGS_DDL)
    return [r.asDict() for r in withings.decode(df, technical=False).orderBy("grpid").collect()]


def test_withings_groups(spark):
    big = 2**53 + 1  # no double holds it
    payload = {"status": 0, "body": {"measuregrps": [
        {"grpid": 58, "date": 1740700800, "measures": [{"value": 8325, "type": 1, "unit": -2}, {"value": 2225, "type": 6, "unit": -2}]},
        {"grpid": big, "date": 1740787199, "measures": [{"value": 57, "type": 11, "unit": 0}]}]}}
    a, b = withings_rows(spark, payload)
    assert (a["poids_kg"], a["taux_graisse_pct"], a["pouls"], a["date"]) == (83.25, 22.25, None, "2025-02-28")
    assert (b["grpid"], b["poids_kg"], b["pouls"], b["date"]) == (big, None, 57.0, "2025-02-28")


def test_withings_repeated_unknown_and_empty(spark):
    payload = {"status": 0, "body": {"measuregrps": [
        {"grpid": 1, "date": 0, "measures": [{"value": 1, "type": 1, "unit": 0}, {"value": 2, "type": 1, "unit": 0},
                                             {"value": 5, "type": 999, "unit": 0}, {"value": 6, "type": 999, "unit": 0}]},
        {"grpid": 2, "date": 1751000000, "measures": []}]}}
    a, b = withings_rows(spark, payload)
    assert a["poids_kg"] == 2.0 and a["date"] is None and a["extra_measures"] == {"type_999": 6.0}
    assert all(b[c] is None for c in withings.MEASURE_COLUMNS.values()) and b["date"] == "2025-06-27"


def test_withings_error_status_is_reported_and_skipped(spark):
    df = spark.createDataFrame([(1, 9, at(0), json.dumps({"status": 401})),
                                (2, 9, at(1), json.dumps({"status": 0, "body": {"measuregrps": []}}))], WITHINGS_DDL)
    assert [r.fetch_id for r in withings.errors(df).collect()] == [1]
    assert withings.decode(df).count() == 0


def test_new_code_extends_the_wide_table(spark):
    from vitals.plans.insights import wide_measures

    wh = warehouse(spark)
    first = {"status": 0, "body": {"measuregrps": [{"grpid": 1, "date": 1, "measures": [{"value": 1, "type": 1, "unit": 0}]}]}}
    later = {"status": 0, "body": {"measuregrps": [{"grpid": 2, "date": 2, "measures": [{"value": 7, "type": 155, "unit": 0}]}]}}
    for i, p in enumerate((first, later)):
        bronze.load_withings(wh, spark.createDataFrame([(i, 9, at(i), json.dumps(p))], WITHINGS_DDL))
    wide = wide_measures(bronze.withings_table(wh))
    assert "type_155" in wide.columns
    assert {r.grpid: r.type_155 for r in wide.collect()} == {1: None, 2: 7.0}


def exports(spark, *xmls):
    return spark.createDataFrame(
        [(10 + i, 5, at(i), f"export{i}.xml", x) for i, x in enumerate(xmls)], EXPORT_DDL)


def test_apple_export_parse(spark):
    wh = warehouse(spark)
    bronze.load_apple(wh, exports(spark, APPLE_XML))
    assert [wh.row_count("bronze", t) for t in bronze.APPLE_TABLES] == [5, 1, 1]
    records = bronze.apple_table(wh, "health_records")
    nap = records.where("type like '%Sleep%'").first()
    assert (nap.value, nap.value_text) == (None, "HKCategoryValueSleepAnalysisAsleepREM")
    (day,) = models.health_daily(records).collect()
    assert (day.date, day.steps, day.avg_heart_rate, day.sleep_hours) == (dt.date(2025, 11, 18), 3008, 85, 0.75)
    assert day.distance_km is None and day.resting_heart_rate is None
    (rowing,) = models.health_workouts(bronze.apple_table(wh, "health_workouts")).collect()
    assert (rowing.total_distance_km, rowing.total_energy_kcal, rowing.duration_minutes) == (7.75, 411.5, 42)


def test_later_export_repeating_history_adds_no_rows(spark):
    wh = warehouse(spark)
    bronze.load_apple(wh, exports(spark, APPLE_XML, APPLE_XML))
    assert wh.row_count("bronze", "health_records") == 5
    assert wh.row_count("bronze", "health_activity_summary") == 1


def test_cut_off_exports_leave_empty_tables(spark):
    cut = APPLE_XML[: APPLE_XML.index("<Workout")]
    c = {r.export_id: r for r in apple.completeness(exports(spark, APPLE_XML, cut)).collect()}
    assert c[10].complete and not c[11].complete
    assert (c[11].records, c[11].workouts, c[11].summaries) == (5, 0, 0)
    wh = warehouse(spark)
    run = build.build_apple(wh, exports(spark, cut))
    assert run.passed and wh.read("silver", "health_daily").count() == 0


def test_malformed_export_is_refused_alone(spark):
    broken = APPLE_XML.replace("<ActivitySummary ", "<ActivitySummary <")  # damaged on purpose
    wh = warehouse(spark)
    bronze.load_apple(wh, exports(spark, broken, APPLE_XML, None))
    assert wh.row_count("bronze", "health_records") == 5


def test_workout_totals_fall_back_to_statistics(spark):
    xml = """<HealthData>
<Workout workoutActivityType="W" sourceName="s" startDate="2026-01-02 07:00:00 +0100" endDate="2026-01-02 07:10:00 +0100" totalDistance="0">
  <WorkoutStatistics type="HKQuantityTypeIdentifierDistanceWalkingRunning" sum="3.1"/>
</Workout>
<Workout workoutActivityType="W" sourceName="s" startDate="2026-01-03 07:00:00 +0100" endDate="2026-01-03 07:10:00 +0100" totalDistance="0"/>
<Correlation type="BP"><Record type="HKQuantityTypeIdentifierBloodPressureSystolic" sourceName="s" startDate="2026-01-03 07:00:00 +0100" endDate="2026-01-03 07:00:00 +0100" value=" 120 "/></Correlation>
</HealthData>"""
    wh = warehouse(spark)
    bronze.load_apple(wh, exports(spark, xml))
    w = sorted(bronze.apple_table(wh, "health_workouts").collect(), key=lambda r: r.start_date)
    assert [r.total_distance_km for r in w] == [3.1, None]
    (rec,) = bronze.apple_table(wh, "health_records").collect()
    assert rec.value == 120.0 and rec.value_text == " 120 "


def test_missing_export_fails_clearly(spark):
    wh = warehouse(spark)
    run = build.build_apple(wh, spark.createDataFrame([], EXPORT_DDL))
    assert not run.passed and "no Apple export" in run.error
