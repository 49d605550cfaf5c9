"""Requests answered from landed responses.  All inputs are made up for the tests."""

import datetime as dt
import json

from tests.fixtures import WEATHER_DDL, WITHINGS_DDL, at, pages, points
from vitals.plans import archive
from vitals.sources import google


def test_pages_are_taken_as_far_as_their_tokens_lead(spark):
    landed = pages(spark, [
        (1, "steps", 1, 0, at(0), points(next_token="a")), (1, "steps", 1, 1, at(0), points(next_token="b"), "a"),
        (1, "steps", 1, 3, at(0), points(), "c"),  # page 2 is missing
        (1, "steps", 2, 1, at(0), points(), "x"),  # and here the first one
        (1, "sleep", 3, 0, at(0), points()), (2, "steps", 4, 0, at(0), points())])
    requests = spark.createDataFrame([(1, " STEPS"), (1, "steps"), (2, "sleep"), (None, "steps")], "subject_id bigint, data_type string")
    found = archive.data_points(requests, landed.union(landed)).collect()
    assert sorted((r.fetch_id, r.page_no) for r in found) == [(1, 0), (1, 1)]


def rollup(day: dt.date, bpm):
    return {"civilStartTime": {"date": {"year": day.year, "month": str(day.month), "day": day.day}}, "heartRate": {"beatsPerMinuteAvg": bpm, "note": "a, \"b\""}}


def test_rollups_come_in_chunks_with_the_latest_value_of_each_day(spark):
    today = dt.date(2025, 6, 30)
    start = today - dt.timedelta(days=90)
    days = [start - dt.timedelta(days=1), start, start + dt.timedelta(days=13), start + dt.timedelta(days=14), today, today + dt.timedelta(days=1)]
    landed = pages(spark, [
        (1, "heart-rate", 2, 0, at(5), points(rollup(days[1], 99), key="rollupDataPoints")),
        (1, "heart-rate", 1, 0, at(0), points(*[rollup(d, 60 + i) for i, d in enumerate(days)], {"heartRate": {}}, key="rollupDataPoints")),
        (2, "heart-rate", 3, 0, at(0), points(rollup(today, 50), key="rollupDataPoints")), (1, "heart-rate", 4, 0, at(9), "no JSON")])
    people = spark.createDataFrame([(1,), (3,)], "subject_id bigint")
    found = archive.daily_rollups(people, landed, today)
    texts = [json.loads(r.payload) for r in found.collect()]
    assert sorted(len(t["rollupDataPoints"]) for t in texts) == [1, 1, 2]
    assert rollup(days[1], 99) in [p for t in texts for p in t["rollupDataPoints"]]
    # the usual decoder reads the new pages
    rows = google.decode(found, google.SPEC_BY_TYPE["heart-rate"]).collect()
    assert sorted((r.date, r.avg_bpm) for r in rows) == [(str(days[1]), 99.0), (str(days[2]), 62.0), (str(days[3]), 63.0), (str(today), 64.0)]


def test_weather_of_asked_places_only(spark):
    def days(*time):
        return json.dumps({"daily": {"time": time}})

    landed = spark.createDataFrame([(1, 1.0, 2.0, at(0), days("2017-12-31", "2018-01-01")), (2, 1.0, 2.0, at(1), days("2017-12-31")),
                                    (3, 1.0, 2.0, at(2), '{"error": true}'), (4, 5.0, 2.0, at(0), days("2025-01-01"))], WEATHER_DDL)
    places = spark.createDataFrame([(1.0, 2.0), (None, 2.0)], "latitude double, longitude double")
    assert [r.fetch_id for r in archive.weather_history(places, landed).collect()] == [1]


def test_latest_successful_measures_of_each_person(spark):
    good, bad = '{"status": 0, "body": {}}', '{"status": 401}'
    landed = spark.createDataFrame([(1, 1, at(0), good), (2, 1, at(5), good), (3, 1, at(9), bad), (4, 2, at(0), bad), (5, 3, at(0), good)], WITHINGS_DDL)
    people = spark.createDataFrame([(1,), (1,), (2,)], "subject_id bigint")
    assert [(r.fetch_id, r.status) for r in archive.body_measures(people, landed).collect()] == [(2, 0)]
