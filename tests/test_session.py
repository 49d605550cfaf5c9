"""Running independent calls side by side from driver threads."""

import threading
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitals.session import BATCH_BYTES, concurrently, configure


def test_results_come_back_in_call_order():
    def slow(i):
        time.sleep(0.05 * (5 - i))
        return i

    assert concurrently([lambda i=i: slow(i) for i in range(5)]) == [0, 1, 2, 3, 4]


def test_calls_overlap_up_to_the_worker_count():
    running, peak, lock = [0], [0], threading.Lock()

    def call():
        with lock:
            running[0] += 1
            peak[0] = max(peak[0], running[0])
        time.sleep(0.1)
        with lock:
            running[0] -= 1

    concurrently([call] * 6, max_workers=3)
    assert peak[0] == 3


def test_every_call_finishes_before_the_first_failure_is_raised():
    done = []

    def fail():
        raise ValueError("first")

    def later():
        time.sleep(0.1)
        done.append(True)

    with pytest.raises(ValueError, match="first"):
        concurrently([fail, later, later])
    assert done == [True, True]


def test_one_call_or_one_worker_runs_in_the_calling_thread():
    me = threading.get_ident()
    assert concurrently([threading.get_ident]) == [me]
    assert concurrently([threading.get_ident] * 2, max_workers=1) == [me, me]


def test_large_values_travel_in_small_batches(spark):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    rows = configure(spark).range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    assert max(r.size for r in rows.mapInArrow(sizes, "size bigint").collect()) < 2 * BATCH_BYTES
