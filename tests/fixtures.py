"""Small raw inputs built by the tests.  Every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

PAGE_DDL = ("page_id bigint, subject_id bigint, data_type string, fetch_id bigint, page_no int, "
            "page_token string, fetched_at timestamp, payload string")
SAMPLE_DDL = ("subject_id bigint, name string, platform string, physical_time string, utc_offset string, "
              "bpm string, fetched_at timestamp")
EXPORT_DDL = "export_id bigint, subject_id bigint, exported_at timestamp, file_name string, xml string"
WITHINGS_DDL = "fetch_id bigint, subject_id bigint, fetched_at timestamp, payload string"
WEATHER_DDL = "fetch_id bigint, latitude double, longitude double, fetched_at timestamp, payload string"

T0 = dt.datetime(2026, 7, 1, 6, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def pages(spark, rows):
    """rows: (subject_id, data_type, fetch_id, page_no, fetched_at, payload dict or text, page_token)"""
    out = []
    for i, r in enumerate(rows):
        subject, dtype, fetch, page_no, fetched, payload = r[:6]
        token = r[6] if len(r) > 6 else None
        text = payload if isinstance(payload, str) else json.dumps(payload)
        out.append((1000 + i, subject, dtype, fetch, page_no, token, fetched, text))
    return spark.createDataFrame(out, PAGE_DDL)


def points(*pts, next_token=None, key="dataPoints"):
    body = {key: list(pts)}
    if next_token:
        body["nextPageToken"] = next_token
    return body


def interval(start, end, offset=None):
    iv = {"startTime": start, "endTime": end}
    if offset is not None:
        iv["startUtcOffset"] = offset
        iv["endUtcOffset"] = offset
    return iv


def apple_record(kind, source, start, end, value, unit=""):
    return (f'<Record type="HK{kind}" sourceName="{source}"{f' unit="{unit}"' if unit else ""} startDate="{start} +0300" '
            f'endDate="{end} +0300" value="{value}"/>')


# A Tuesday of an invented person who walks, naps and rows.
APPLE_XML = "\n".join([
    "<HealthData>",
    apple_record("QuantityTypeIdentifierStepCount", "Pocket", "2025-11-18 13:05:00", "2025-11-18 13:20:00", 431, "count"),
    apple_record("QuantityTypeIdentifierStepCount", "Pocket", "2025-11-18 18:40:00", "2025-11-18 19:10:00", 2577, "count"),
    apple_record("QuantityTypeIdentifierHeartRate", "Wrist", "2025-11-18 13:06:00", "2025-11-18 13:06:00", 71, "count/min"),
    apple_record("QuantityTypeIdentifierHeartRate", "Wrist", "2025-11-18 18:50:00", "2025-11-18 18:50:00", 99, "count/min"),
    apple_record("CategoryTypeIdentifierSleepAnalysis", "Wrist", "2025-11-18 14:00:00", "2025-11-18 14:45:00", "HKCategoryValueSleepAnalysisAsleepREM"),
    '<Workout workoutActivityType="HKWorkoutActivityTypeRowing" sourceName="Wrist" startDate="2025-11-18 20:00:00 +0300" '
    'endDate="2025-11-18 20:42:00 +0300" totalDistance="7.75" totalEnergyBurned="411.5"/>',
    '<ActivitySummary dateComponents="2025-11-18" activeEnergyBurned="612" activeEnergyBurnedGoal="580" appleExerciseTime="51" '
    'appleExerciseTimeGoal="45" appleStandHours="9" appleStandHoursGoal="11"/>',
    "</HealthData>",
])
