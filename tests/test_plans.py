"""Plan shape: daily tables need one shuffle, decoders push their filter into
the scan, and no Python runs per row outside the download connectors."""

import pytest

from tests.conftest import data_dir
from vitals.operators.store import Warehouse
from vitals.plans import bronze, build, models
from vitals.session import run_folder
from vitals.sources import google
from vitals.sources.inputs import read_input


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse(spark, run_folder(spark, "plans"))
    folder = data_dir("sf0.001")
    bronze.load_google(wh, read_input(spark, folder, "google_pages"))
    bronze.load_apple(wh, read_input(spark, folder, "apple_exports"))
    return wh


def test_apple_daily_table_is_one_scan_and_one_shuffle(loaded):
    p = plan(models.health_daily(bronze.apple_table(loaded, "health_records")))
    assert p.count("Exchange") == 1 and p.count("FileScan") == 1


def test_google_daily_table_is_one_shuffle(loaded):
    p = plan(models.google_health_daily(build.google_tables(loaded)))
    assert p.count("Exchange") == 1


def test_decoder_pushes_the_type_filter_into_the_scan(spark):
    pages = spark.read.parquet(f"{data_dir('sf0.001')}/google_pages.parquet")
    p = plan(google.decode(pages, google.SPEC_BY_TYPE["sleep"]))
    assert "PushedFilters: [IsNotNull(data_type), EqualTo(data_type,sleep)]" in p
    assert "page_token" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_no_python_per_row_in_models(loaded):
    for df in (models.health_daily(bronze.apple_table(loaded, "health_records")),
               models.google_health_daily(build.google_tables(loaded))):
        p = plan(df)
        assert "EvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p
