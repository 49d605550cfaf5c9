"""Session settings and the shared storage location.

Tables written by the jobs live under the folder that the cluster names in
``spark.checkpoint.dir``; that folder is shared by all executors, so it
survives the loss of any one of them.  The library never picks a
machine-local folder itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

# Driver threads that submit independent jobs together.  Small tables then
# share the cores instead of running one after another; large ones simply
# queue in Spark's scheduler.
CONCURRENT_JOBS = 4

BATCH_BYTES = 6 * 1024 * 1024
"""Most text bytes that one Arrow batch hands to a Python worker (a single
longer text still travels whole)."""


def bound_batches(spark: SparkSession) -> None:
    """Keep the Arrow batches of long texts small enough for a Python worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on.

    * UTC session time zone, so instants and dates do not depend on where the
      driver runs.
    * Adaptive execution with skew-join splitting and partition coalescing,
      so a subject holding a third of all rows does not become one task.
    * Arrow batches bounded by bytes, since one export or page may be large.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    bound_batches(spark)
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is absent: writing tables to a local temporary
    folder would lose them with the executor that wrote them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, prefix: str = "vitals") -> str:
    """A new, unique folder under :func:`storage_root` for one run's tables."""
    return f"{storage_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def concurrently(calls: Iterable[Callable[[], T]], max_workers: int = CONCURRENT_JOBS) -> list[T]:
    """Run independent zero-argument calls (each submitting its own Spark jobs)
    from a few driver threads; results come back in call order and the first
    failure, in that order, is raised once all calls have finished."""
    calls = list(calls)
    if len(calls) <= 1 or max_workers <= 1:
        return [c() for c in calls]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(calls))) as pool:
        futures = [pool.submit(c) for c in calls]
    return [f.result() for f in futures]
