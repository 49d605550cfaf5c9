"""Deliveries on invented inputs: export files, merging into a lasting store,
rejected inputs, answered requests and field counts."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.fixtures import (APPLE_XML, EXPORT_DDL, PAGE_DDL, SAMPLE_DDL, WEATHER_DDL, WITHINGS_DDL, at
                            )
from vitals.operators.store import Warehouse
from vitals.plans import bronze, build, insights
from vitals.session import run_folder
from vitals.sources import apple

INPUTS = {"google_pages": PAGE_DDL, "heart_rate_samples": SAMPLE_DDL, "apple_exports": EXPORT_DDL,
          "withings_payloads": WITHINGS_DDL, "weather_payloads": WEATHER_DDL}


def landed(spark, **tables):
    """A folder with all raw inputs; those not named are empty."""
    folder = run_folder(spark, "landing")
    for name, ddl in INPUTS.items():
        rows = tables.get(name, [])
        (rows if hasattr(rows, "write") else spark.createDataFrame(rows, ddl)).write.parquet(f"{folder}/{name}.parquet")
    return folder


def stored_rows(wh, layer, *tables):
    return {t: sorted(map(str, bronze.public_columns(wh.read(layer, t)).collect())) for t in tables}


def write_exports(root, texts):
    for number, text in texts.items():
        place = root / f"subject_id={number % 3}" / f"exported_at={number * 10**6}" / f"export_id={number}"
        place.mkdir(parents=True)
        (place / "export.xml").write_bytes(text if isinstance(text, bytes) else text.encode())


def test_a_long_file_is_parsed_piece_by_piece(spark, tmp_path):
    record = APPLE_XML.split("\n")[1]
    many = "".join(record.replace('"431"', f'"{i}"') for i in range(60_000))  # one line of 10 MB
    write_exports(tmp_path, {1: f"<HealthData>{many}</HealthData>"})
    found = apple.well_formed(apple.file_elements(spark, str(tmp_path)))
    assert found.where("element = 'Record'").select(F.col("attributes")["value"]).distinct().count() == 60_000


def test_tasks_read_a_bounded_share_of_the_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(apple, "TASK_BYTES", 1, raising=False)
    write_exports(tmp_path, {n: APPLE_XML for n in range(40)})
    assert apple.file_elements(spark, str(tmp_path)).rdd.getNumPartitions() == 40


def weather(fetch, day, high):
    return fetch, 5.0, 6.0, at(fetch), json.dumps({"daily": {"time": [day], "temperature_2m_max": [high]}})


def test_loads_read_no_stored_rows(spark, monkeypatch):
    wh = Warehouse(spark, run_folder(spark, "small-batch"))
    days = spark.createDataFrame([weather(1, "2025-01-01", 9.0)], WEATHER_DDL)
    samples = spark.createDataFrame([(1, "a", None, "2025-03-04T23:30:00Z", "0s", "60", at(0))], SAMPLE_DDL)
    monkeypatch.setattr(Warehouse, "read", lambda *a, **k: pytest.fail("a load read a stored table"))
    for _ in range(2):
        bronze.load_weather(wh, days)
        bronze.load_samples(wh, samples)
        bronze.load_apple(wh, spark.createDataFrame([(1, 2, at(0), "a.xml", APPLE_XML)], EXPORT_DDL))


def test_heart_rate_asleep_and_awake_equal_a_plain_search(spark):
    rng = random.Random(4)
    start = dt.datetime(2025, 3, 1)

    def text(minute):
        return (start + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ")

    sleeps = [(rng.choice((1, 1, 2)), a := rng.randrange(9000), a + rng.randrange(-5, 3000)) for _ in range(25)]
    taken = [(rng.choice((1, 1, 2, 3)), rng.randrange(10_000), rng.choice((50.0, 61.0, 90.0, None, float("nan"), float("inf")))) for _ in range(900)]
    taken += [(1, sleeps[0][1], 70.0), (1, sleeps[0][2], 70.0)]
    sessions = spark.createDataFrame([(s, text(a), text(b)) for s, a, b in sleeps] + [(1, None, text(5)), (1, text(5), None)], "subject_id long, start_time string, end_time string")
    samples = spark.createDataFrame([(s, text(t), 3600, bpm) for s, t, bpm in taken], "subject_id long, sample_time string, sample_utc_offset_s long, bpm double")
    want = {}
    for s, t, bpm in taken:
        if bpm is not None and 0 < bpm < 1000:
            day = (start + dt.timedelta(minutes=t + 60)).date()
            want.setdefault((s, day), ([], []))[any(s == x and a <= t < b for x, a, b in sleeps)].append(bpm)
    found = {(r.subject_id, r.date): r for r in insights.asleep_awake(samples, sessions).collect()}
    assert found.keys() == want.keys()
    for key, (awake, asleep) in want.items():
        r, means = found[key], [sum(x) / len(x) if x else None for x in (awake, asleep)]
        assert (r.awake_samples, r.asleep_samples) == (len(awake), len(asleep))
        assert [r.awake_bpm, r.asleep_bpm] == pytest.approx(means) if all(means) else [r.awake_bpm, r.asleep_bpm].count(None) == means.count(None)
        assert r.dip_pct == pytest.approx(100 * (means[0] - means[1]) / means[0]) if all(means) else r.dip_pct is None


def test_times_that_differ_by_less_than_a_millisecond_are_different_rows(spark):
    a, b = at(0), at(0) + dt.timedelta(microseconds=100)
    table = spark.createDataFrame([(1, a), (1, b), (1, b), (None, a)], "x int, t timestamp")
    assert [tuple(r) for r in insights.duplicate_landings({"t": table}).collect()] == [("t", 4, 3, 1)]


def test_failed_checks_are_stored_as_the_outcome(spark):
    folder, store = landed(spark, withings_payloads=[(1, 7, at(0), json.dumps({"status": 0, "body": {"measuregrps": [{"grpid": 1, "date": 0, "measures": []}]}}))]), run_folder(spark, "outcome")
    build.refresh_withings(spark, folder, store)  # a group without a date fails the check of the silver table
    build.refresh_weather(spark, folder, store)
    outcomes = {r.source: (r.built, r.passed, r.failed_checks) for r in Warehouse(spark, store).read("reports", "refresh_outcomes").collect()}
    assert outcomes == {"withings": (True, False, 1), "weather": (True, True, 0)}
