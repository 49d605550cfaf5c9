"""One small landing folder with inputs of every source, made up for the tests.

Person 1 has Google data on two March days of 2025 and an Apple export of a
November day; person 2 steps on a scale and has one broken Google download.
"""

from __future__ import annotations

import datetime as dt
import json

from tests.fixtures import (
    APPLE_XML, EXPORT_DDL, SAMPLE_DDL, WEATHER_DDL, WITHINGS_DDL, apple_record, at, interval, pages, points,
)

SUBJECT_DDL = "subject_id bigint, home_latitude double, home_longitude double"
MIDNIGHT = 1741046400  # 2025-03-04, UTC


def on(day: int, clock: str) -> str:
    return f"2025-03-{day:02}T{clock}Z"


def civil(day: int) -> dict:
    return {"year": 2025, "month": 3, "day": day}


def _steps(name, start, count, offset=None):
    return {"name": name, "steps": {"interval": interval(start, start, offset), "count": count}}


def _span(kind, start, end, **fields):
    return {kind: {"interval": interval(start, end), **fields}}


def _exercise(kind, start, active, millimeters=None):
    summary = {} if millimeters is None else {"metricsSummary": {"distanceMillimeters": millimeters}}
    return _span("exercise", start, start, exerciseType=kind, activeDuration=active, **summary)


def google_pages(spark):
    level = "activityLevelType"
    weighed = {"physicalTime": on(5, "06:00:00")}
    landed = pages(spark, [
        # the first point falls on the 4th by its own offset; a later download revises it
        (1, "steps", 11, 0, at(0), points(_steps("a", on(3, "23:30:00"), 1000, "3600s"), _steps("b", on(4, "10:00:00"), "500"), next_token="t")),
        (1, "steps", 11, 1, at(0), points(_steps("c", on(5, "08:00:00"), 700)), "t"),
        (1, "steps", 12, 0, at(5), points(_steps("a", on(3, "23:30:00"), 1200, "3600s"))),
        (1, "distance", 13, 0, at(0), points(_span("distance", on(4, "10:00:00"), on(4, "10:20:00"), millimeters="1500000"))),
        (1, "active-zone-minutes", 14, 0, at(0), points(
            _span("activeZoneMinutes", on(4, "10:00:00"), on(4, "10:20:00"), activeZoneMinutes=10, heartRateZone="FAT_BURN"),
            _span("activeZoneMinutes", on(4, "10:00:00"), on(4, "10:20:00"), activeZoneMinutes=5, heartRateZone="PEAK"))),
        (1, "sedentary-period", 15, 0, at(0), points(_span("sedentaryPeriod", on(4, "12:00:50"), on(4, "12:45:10")))),
        (1, "activity-level", 16, 0, at(0), points(
            _span("activityLevel", on(4, "13:00:00"), on(4, "13:20:00"), **{level: "LIGHTLY_ACTIVE"}),
            _span("activityLevel", on(4, "14:00:00"), on(4, "14:10:00"), **{level: "VERY_ACTIVE"}),
            _span("activityLevel", on(4, "15:00:00"), on(4, "16:00:00"), **{level: "SEDENTARY"}))),
        (1, "sleep", 17, 0, at(0), points(_span("sleep", on(4, "22:00:00"), on(5, "05:00:00"), type="STAGES",
                                                summary={"minutesAsleep": "390", "minutesAwake": 30}))),
        (1, "weight", 18, 0, at(0), points({"weight": {"sampleTime": weighed, "weightGrams": 80000}},
                                           {"weight": {"sampleTime": weighed, "weightGrams": 82000}})),
        (1, "body-fat", 19, 0, at(0), points({"bodyFat": {"sampleTime": weighed, "percentage": 20.5}})),
        (1, "heart-rate", 20, 0, at(0), points({"civilStartTime": {"date": civil(4)}, "heartRate": {
            "beatsPerMinuteAvg": 70.5, "beatsPerMinuteMin": 50, "beatsPerMinuteMax": 120}}, key="rollupDataPoints")),
        (1, "daily-resting-heart-rate", 21, 0, at(0), points(
            {"dailyRestingHeartRate": {"date": civil(4), "beatsPerMinute": 58}}, {"dailyRestingHeartRate": {"date": civil(5), "beatsPerMinute": 60}})),
        (1, "daily-oxygen-saturation", 22, 0, at(0), points({"dailyOxygenSaturation": {"date": civil(4), "averagePercentage": 97.5}})),
        (1, "daily-heart-rate-variability", 23, 0, at(0), points(
            {"dailyHeartRateVariability": {"date": civil(4), "averageHeartRateVariabilityMilliseconds": 41.25}})),
        (1, "exercise", 24, 0, at(0), points(_exercise("RUNNING", on(4, "10:00:00"), "1800s", 5000000), _exercise("WALKING", on(5, "10:00:00"), "600s"),
                                             _exercise("RUNNING", on(5, "17:00:00"), "900s"))),
        # the page that this one announces never came
        (2, "steps", 25, 0, at(0), points(_steps("d", on(4, "09:00:00"), 300), next_token="lost")),
        (2, "exercise", 26, 0, at(0), points(_exercise("RUNNING", on(4, "09:00:00"), "600s"))),
    ])
    return landed.union(landed.where("page_id = 1000"))  # one page landed twice


def samples(spark):
    soon, late = dt.datetime(2025, 3, 4, 12), dt.datetime(2025, 3, 13, 0, 0, 1)
    rows = [(1, None, None, on(4, "10:00:00"), "0s", "60", soon), (1, None, None, on(4, "11:00:00"), "0s", "80", soon),
            (1, None, None, on(5, "00:00:00"), "0s", "66", late)]
    return spark.createDataFrame(rows + rows[:1], SAMPLE_DDL)


def exports(spark):
    day = "2025-11-18"
    more = [("DistanceWalkingRunning", "18:40:00", 2.5), ("RestingHeartRate", "09:00:00", 55), ("BodyMass", "07:00:00", 79.5),
            # within the workout, the second one on its last second
            ("HeartRate", "20:10:00", 130), ("HeartRate", "20:42:00", 150)]
    extra = "\n".join(apple_record(f"QuantityTypeIdentifier{kind}", "Wrist", f"{day} {clock}", f"{day} {clock}", value) for kind, clock, value in more)
    return spark.createDataFrame([(1, 1, at(0), "export.xml", APPLE_XML.replace("</HealthData>", extra + "</HealthData>"))], EXPORT_DDL)


def scale(spark):
    def measure(code, value, unit=0):
        return {"type": code, "value": value, "unit": unit}

    groups = [{"grpid": 5, "date": MIDNIGHT, "measures": [measure(1, 700, -1), measure(6, 225, -1)]},
              {"grpid": 6, "date": MIDNIGHT + 3600, "measures": [measure(1, 71), measure(999, 4)]},
              {"grpid": 7, "date": MIDNIGHT + 86400, "measures": [measure(11, 62)]}]
    return spark.createDataFrame([(1, 2, at(0), json.dumps({"status": 0, "body": {"measuregrps": groups}}))], WITHINGS_DDL)


def weather(spark):
    daily = {"time": ["2025-03-04"], "temperature_2m_max": [12.5], "temperature_2m_min": [3.0], "precipitation_sum": [0.4]}
    return spark.createDataFrame([(1, 10.0, 20.0, at(0), json.dumps({"daily": daily}))], WEATHER_DDL)


def land(spark, folder: str) -> str:
    """Write all inputs into ``folder`` and return it."""
    inputs = {"google_pages": google_pages, "heart_rate_samples": samples, "apple_exports": exports, "withings_payloads": scale, "weather_payloads": weather}
    for name, build in inputs.items():
        build(spark).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(1, 10.0, 20.0), (2, None, None)], SUBJECT_DDL).write.parquet(f"{folder}/subjects.parquet")
    return folder
