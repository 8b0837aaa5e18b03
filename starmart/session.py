"""SparkSession configuration, checkpoint directory helpers and concurrent job execution."""

from __future__ import annotations

import tempfile
import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from starmart.sources.files import Location

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Without this, AQE does not split a skewed join partition when the next operator reuses the
# join's partitioning, e.g. when counting distinct orders after a join on order_id.
_SKEW_JOIN_OPTIONS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}
# Above 2,000 shuffle partitions Spark averages block sizes, which hides skew. This must be set at startup.
_SKEW_DETECTION_OPTIONS = {"spark.shuffle.accurateBlockSkewedFactor": "5"}

_STARTUP_OPTIONS = {
    **_SKEW_JOIN_OPTIONS,
    **_SKEW_DETECTION_OPTIONS,
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use a shuffled hash join, which avoids the sort, when partitions are this small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site for every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # AQE regenerates the full plan description after every stage, even though the Spark UI is disabled.
    "spark.sql.ui.explainMode": "simple",
    # One build generates more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own artifacts, and a per-session class loader slows compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 8


def get_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended options, overridden by ``options``."""
    merged = {**_STARTUP_OPTIONS, **(options or {})}
    return SparkSession.builder.appName("starmart").config(map=merged).getOrCreate()


def get_unset_options(
    spark: SparkSession, options: Mapping[str, str]
) -> dict[str, str]:
    """Return the subset of ``options`` not explicitly set on the session."""
    return {
        key: value
        for key, value in options.items()
        if spark.conf.get(key, None) is None
    }


def enable_skew_splitting(spark: SparkSession) -> None:
    """Force skew join optimization on a session not created by ``get_session``, unless already configured."""
    for key, value in get_unset_options(spark, _SKEW_JOIN_OPTIONS).items():
        spark.conf.set(key, value)


def warn_if_skew_options_missing(spark: SparkSession) -> None:
    """Warn about each unset option that skewed joins need, without modifying the session."""
    for key, value in get_unset_options(
        spark, {**_SKEW_JOIN_OPTIONS, **_SKEW_DETECTION_OPTIONS}
    ).items():
        warnings.warn(
            f"hot join keys may not be split; start the session with {key}={value}",
            stacklevel=2,
        )


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set SQL options, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="starmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{shared_folder(spark)}/starmart-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Like ``new_scratch_path``, but for files only this application reads. They are deleted on exit."""
    return (Location(spark, shared_folder(spark)).new_temporary_folder() / "rows").path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def spool(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``materialize``, but write Parquet so later reads can use column and partition pruning."""
    path = new_intermediate_path(rows.sparkSession)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs don't leave executors idle.

    Results are in the order of ``items``. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run zero-argument callables concurrently using ``map_concurrently``."""
    return map_concurrently(spark, lambda step: step(), steps)
