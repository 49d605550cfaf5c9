"""Google page decoders on invented points, with the edge cases of keys,
offsets, revisions and daily alignment."""

import datetime as dt
import hashlib

import pytest

from tests.fixtures import at, interval, pages, points
from vitals.operators.store import Warehouse
from vitals.plans import bronze, models
from vitals.session import run_folder
from vitals.sources import google


def decode(spark, dtype, payloads):
    df = pages(spark, [(1, dtype, 7, i, at(i), p) for i, p in enumerate(payloads)])
    return [r.asDict() for r in google.decode(df, google.SPEC_BY_TYPE[dtype], technical=False).collect()]


MORNING = interval("2025-05-11T04:17:00Z", "2025-05-11T04:32:00Z", "-10800s")


def key(*parts):
    return hashlib.sha1("|".join(parts).encode()).hexdigest()


def test_points_with_and_without_a_name(spark):
    named, bare = decode(spark, "steps", [points(
        {"name": "walk-17", "dataSource": {"platform": "BAND"}, "steps": {"interval": MORNING, "count": "941"}},
        {"steps": {"interval": interval("2025-05-11T09:00:00Z", "2025-05-11T09:15:00Z"), "count": "88"}})])
    assert (named["data_point_id"], named["platform"], named["count"], named["start_utc_offset_s"]) == ("walk-17", "BAND", 941, -10800)
    assert (bare["platform"], bare["count"], bare["start_utc_offset_s"]) == (None, 88, None)
    assert bare["data_point_id"] == key("steps", "2025-05-11T09:00:00Z", "2025-05-11T09:15:00Z", "88")


def test_sampled_values_are_keyed_by_their_float_text(spark):
    taken = {"physicalTime": "2025-05-12T20:45:10Z", "utcOffset": "19800s"}
    (weight,) = decode(spark, "weight", [points({"weight": {"sampleTime": taken, "weightGrams": "91250"}})])
    assert (weight["weight_kg"], weight["data_point_id"]) == (91.25, key("weight", taken["physicalTime"], "91250.0"))
    (fat,) = decode(spark, "body-fat", [points({"bodyFat": {"sampleTime": taken, "percentage": 30.0625}})])
    assert (fat["value"], fat["data_point_id"]) == (30.0625, key("bodyFat", taken["physicalTime"], "30.0625"))


def test_daily_values_have_civil_dates(spark):
    (day,) = decode(spark, "heart-rate", [points({
        "civilStartTime": {"date": {"year": 2025, "month": 12, "day": 3}},
        "heartRate": {"beatsPerMinuteAvg": 77.5, "beatsPerMinuteMin": "51", "beatsPerMinuteMax": 164}}, key="rollupDataPoints")])
    assert day == {"subject_id": 1, "date": "2025-12-03", "avg_bpm": 77.5, "min_bpm": 51, "max_bpm": 164}
    (rest,) = decode(spark, "daily-resting-heart-rate", [points({
        "dailyRestingHeartRate": {"date": {"year": 2024, "month": 2, "day": 9}, "beatsPerMinute": 54}})])
    assert rest == {"subject_id": 1, "date": "2024-02-09", "resting_bpm": 54.0}


def test_zone_minutes_and_exercise(spark):
    (zone,) = decode(spark, "active-zone-minutes", [points({
        "activeZoneMinutes": {"interval": MORNING, "activeZoneMinutes": 14, "heartRateZone": "PEAK"}})])
    assert (zone["value"], zone["category"]) == (14.0, "PEAK")
    (row,) = decode(spark, "exercise", [points({"exercise": {
        "interval": MORNING, "exerciseType": "KAYAKING", "activeDuration": "845.0s",
        "metricsSummary": {"distanceMillimeters": "1500250", "caloriesKcal": "99.5"}}})])
    assert (row["exercise_type"], row["active_duration_s"], row["distance_m"], row["calories_kcal"]) == ("KAYAKING", 845, 1500.25, 99.5)
    assert row["steps"] is None and row["avg_heart_rate"] is None


@pytest.mark.parametrize("count, expected", [("3.7", 3), ("abc", None), ("", None), (57, 57)])
def test_counts_parse_leniently(spark, count, expected):
    (row,) = decode(spark, "steps", [points({
        "name": "n1", "steps": {"interval": interval("2026-07-28T06:00:00Z", "2026-07-28T06:01:00Z"), "count": count},
    })])
    assert row["count"] == expected


def _load(spark, dtype, df):
    wh = Warehouse(spark, run_folder(spark, "test"))
    bronze.load_google_type(wh, df, google.SPEC_BY_TYPE[dtype])
    return wh, bronze.google_table(wh, google.SPEC_BY_TYPE[dtype].table)


def test_revised_unnamed_step_count_keeps_both_but_distance_replaces(spark):
    iv = interval("2026-07-28T06:00:00Z", "2026-07-28T06:01:00Z")
    steps = pages(spark, [
        (1, "steps", 7, 0, at(0), points({"steps": {"interval": iv, "count": "10"}})),
        (1, "steps", 8, 0, at(5), points({"steps": {"interval": iv, "count": "12"}})),
    ])
    _, table = _load(spark, "steps", steps)
    assert sorted(r["count"] for r in table.collect()) == [10, 12]
    dist = pages(spark, [
        (1, "distance", 7, 0, at(0), points({"distance": {"interval": iv, "millimeters": "100"}})),
        (1, "distance", 8, 0, at(5), points({"distance": {"interval": iv, "millimeters": "150"}})),
    ])
    _, table = _load(spark, "distance", dist)
    assert [r["value"] for r in table.collect()] == [150.0]


def test_later_download_wins_then_page_then_position(spark):
    iv = interval("2026-07-28T06:00:00Z", "2026-07-28T06:01:00Z")
    p = lambda c: {"name": "same", "steps": {"interval": iv, "count": c}}
    df = pages(spark, [
        (1, "steps", 7, 0, at(9), points(p("1"), p("2"))),     # latest download, later position
        (1, "steps", 6, 3, at(1), points(p("9"))),
    ])
    _, table = _load(spark, "steps", df)
    assert [r["count"] for r in table.collect()] == [2]


def test_upsert_keeps_stored_keys_absent_from_the_batch_and_replaces_whole_rows(spark):
    iv1 = interval("2026-07-28T06:00:00Z", "2026-07-28T06:01:00Z")
    iv2 = interval("2026-07-28T07:00:00Z", "2026-07-28T07:01:00Z")
    first = pages(spark, [(1, "steps", 7, 0, at(0), points(
        {"name": "a", "dataSource": {"platform": "FITBIT"}, "steps": {"interval": iv1, "count": "5"}},
        {"name": "b", "steps": {"interval": iv2, "count": "6"}}))])
    second = pages(spark, [(1, "steps", 8, 0, at(3), points({"name": "b", "steps": {"interval": iv2}}))])
    wh, _ = _load(spark, "steps", first)
    bronze.load_google_type(wh, second, google.SPEC_BY_TYPE["steps"])
    rows = {r["data_point_id"]: r for r in bronze.google_table(wh, "google_health_steps").collect()}
    assert rows["a"]["count"] == 5 and rows["a"]["platform"] == "FITBIT"
    assert rows["b"]["count"] is None


def test_loading_twice_or_in_reverse_order_equals_loading_once(spark):
    iv = interval("2026-07-28T06:00:00Z", "2026-07-28T06:01:00Z")
    old = pages(spark, [(1, "distance", 7, 0, at(0), points({"name": "x", "distance": {"interval": iv, "millimeters": "1"}}))])
    new = pages(spark, [(1, "distance", 8, 0, at(5), points({"name": "x", "distance": {"interval": iv, "millimeters": "2"}}))])
    wh = Warehouse(spark, run_folder(spark, "test"))
    spec = google.SPEC_BY_TYPE["distance"]
    for batch in (new, old, new):
        bronze.load_google_type(wh, batch, spec)
    assert [r["value"] for r in bronze.google_table(wh, spec.table).collect()] == [2.0]


def test_daily_table_without_civil_date_fails_before_writing(spark):
    df = pages(spark, [(1, "heart-rate", 7, 0, at(0), points({"heartRate": {"beatsPerMinuteAvg": 60}},
                                                              key="rollupDataPoints"))])
    wh = Warehouse(spark, run_folder(spark, "test"))
    with pytest.raises(Exception, match="NULL key"):
        bronze.load_google_type(wh, df, google.SPEC_BY_TYPE["heart-rate"])
    assert not wh.exists("bronze", "google_health_heart_rate_daily")


def test_google_daily_alignment_keeps_sedentary_only_days_and_nulls(spark):
    tables = {s.table: spark.createDataFrame([], _schema(spark, s)) for s in google.SPECS}
    tables["google_health_activity_level"] = spark.createDataFrame(
        [(1, "a", None, "2026-07-28T06:00:00Z", None, "2026-07-28T07:00:00Z", "SEDENTARY"),
         (1, "b", None, "2026-07-29T10:00:50Z", -18000, "2026-07-29T10:01:10Z", "VERY_ACTIVE")],
        _schema(spark, google.SPEC_BY_TABLE["google_health_activity_level"]),
    )
    rows = {r["date"]: r for r in models.google_health_daily(tables).collect()}
    assert set(rows) == {dt.date(2026, 7, 28), dt.date(2026, 7, 29)}
    assert rows[dt.date(2026, 7, 28)]["very_active_minutes"] is None
    assert rows[dt.date(2026, 7, 28)]["sedentary_periods_count"] is None
    assert rows[dt.date(2026, 7, 29)]["very_active_minutes"] == 1


def _schema(spark, spec):
    types = {"subject_id": "bigint", "start_utc_offset_s": "bigint", "sample_utc_offset_s": "bigint"}
    kinds = {"double": "double", "long": "bigint", "duration": "bigint", "per_thousand": "double", "text": "string"}
    for f in spec.fields:
        types[f.name] = kinds[f.kind]
    return ", ".join(f"{c} {types.get(c, 'string')}" for c in spec.columns)
