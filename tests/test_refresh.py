"""Refresh jobs on invented inputs: sources on their own, a lasting store, and
samples that move to another day."""

import json

from tests.fixtures import APPLE_XML, EXPORT_DDL, PAGE_DDL, SAMPLE_DDL, WEATHER_DDL, at
from vitals.operators.store import Warehouse
from vitals.plans import bronze, build, insights
from vitals.session import run_folder
from vitals.streaming import ingest


def weather(day, high):
    return json.dumps({"daily": {"time": [day], "temperature_2m_max": [high], "temperature_2m_min": [1.0]}})


def test_missing_inputs_fail_alone_and_a_second_run_merges(spark):
    store = run_folder(spark, "lasting")
    first, second = run_folder(spark, "landing"), run_folder(spark, "landing")
    spark.createDataFrame([(1, 5.0, 6.0, at(0), weather("2025-01-01", 9.0))], WEATHER_DDL).write.parquet(f"{first}/weather_payloads.parquet")
    spark.createDataFrame([], PAGE_DDL).write.parquet(f"{first}/google_pages.parquet")
    spark.createDataFrame([(1, 2, at(0), "a.xml", APPLE_XML)], EXPORT_DDL).write.parquet(f"{first}/apple_exports.parquet")
    spark.createDataFrame([], SAMPLE_DDL).write.parquet(f"{first}/heart_rate_samples.parquet")
    found = {r.source: r for r in build.refresh_outcomes(spark, first, store).collect()}
    assert {s: (r.built, r.passed, r.bronze_rows) for s, r in found.items()} == {
        "weather": (True, True, 1), "withings": (False, False, None), "apple": (True, True, 7), "google": (True, True, 0)}
    spark.createDataFrame([(2, 5.0, 6.0, at(9), weather("2025-01-02", 8.0))], WEATHER_DDL).write.parquet(f"{second}/weather_payloads.parquet")
    build.refresh_weather(spark, second, store)
    assert sorted(r.temp_max for r in Warehouse(spark, store).read("silver", "weather_daily").collect()) == [8.0, 9.0]


def test_corrected_offset_moves_a_sample_to_its_day(spark):
    landing = run_folder(spark, "landing")
    wh = Warehouse(spark, run_folder(spark, "stream"))
    rows = [(1, "a", None, "2025-03-04T23:30:00Z", "0s", "60", at(0)), (1, "b", None, "2025-03-06T12:00:00Z", "0s", "nan", at(0))]
    later = [(1, "a", None, "2025-03-04T23:30:00Z", "3600s", "60", at(5))]
    for k, part in enumerate((rows, later)):
        spark.createDataFrame(part, SAMPLE_DDL).write.parquet(f"{landing}/{k}")
        ingest.heart_rate_daily_stream(wh, landing, spark.createDataFrame([], SAMPLE_DDL).schema).run(wh)
    found = {str(r.date): (r.avg_bpm, r.min_bpm) for r in ingest.daily_table(wh).collect()}
    assert found == {"2025-03-05": (60.0, 60), "2025-03-06": (None, None)}
    assert sorted(map(tuple, insights.heart_rate_daily(bronze.samples_table(wh)).collect())) == sorted(map(tuple, ingest.daily_table(wh).collect()))
