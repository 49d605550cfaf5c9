"""Upserts write their batch alone; readers see the latest row of each key."""

import pytest

from vitals.operators.store import Warehouse
from vitals.session import run_folder

ROW = "id long, seen int, value string"


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_upsert_writes_only_its_batch_and_compacts_later(spark):
    wh = Warehouse(spark, run_folder(spark, "store"))

    def upsert(*batch, schema=ROW):
        return wh.upsert("bronze", "t", spark.createDataFrame(list(batch), schema), ("id",), ("seen",))

    upsert((1, 1, "a"), (2, 1, "b"), (2, 5, "c"), (None, 1, "n"))
    path = upsert((1, 2, "d"), (3, 1, "e"))
    assert rows(spark.read.parquet(path), "id", "value") == [(1, "d"), (3, "e")]
    upsert((1, 1, "a"), (2, 1, "b"))  # an old delivery again
    expected = [(1, "d"), (2, "c"), (3, "e"), (None, "n")]
    assert rows(wh.read("bronze", "t"), "id", "value") == expected
    assert rows(wh.read("bronze", "t", spark.createDataFrame([(2,), (2,), (None,)], "id long")), "id", "value") == [(2, "c"), (None, "n")]
    wh.compact("bronze", "t")
    assert len(wh.current_paths("bronze", "t")) == 1 and rows(wh.read("bronze", "t"), "id", "value") == expected
    upsert((3, 2, "f", True), schema=ROW + ", extra boolean")
    assert rows(wh.read("bronze", "t"), "id", "value", "extra") == [(1, "d", None), (2, "c", None), (3, "f", True), (None, "n", None)]
    assert wh.row_count("bronze", "t") == 4


def test_null_key_fails_before_the_write_commits(spark):
    wh = Warehouse(spark, run_folder(spark, "store"))
    with pytest.raises(Exception, match="NULL key column id"):
        wh.upsert("bronze", "t", spark.createDataFrame([(None, 1, "a")], ROW), ("id",), ("seen",), check_keys=True)
    assert not wh.exists("bronze", "t")
