"""Scratch storage and other utilities for jobs that run multiple Spark actions.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. A materialised table
survives executor loss, truncates lineage and gives the optimiser accurate size statistics.
"""

import sys
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from uuid import uuid4

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkflow.sources.filesystem import SharedPath

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkflow-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder on shared storage that lasts until the application exits."""
    folder = SharedPath(
        spark, f"{_get_checkpoint_dir(spark)}/linkflow-{purpose}-{uuid4().hex}"
    )
    folder.make_temporary()
    return folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialised inside the block on exit."""
    folder = SharedPath(
        spark, f"{_get_checkpoint_dir(spark)}/linkflow-scope-{uuid4().hex}"
    )
    cleanup = folder.make_temporary()
    token = _scratch_scope.set(folder.path)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        cleanup()


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to one task per core, unless the session sets its own limit.

    By default Spark starts one task per file, which costs the driver more than the file's metadata.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS_SETTING)


def materialise(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Evaluate ``rows`` once by writing it to Parquet on shared storage, then read it back.

    The result is bound to ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    path = (
        f"{_scratch_scope.get() or create_scratch_folder(spark, 'rows')}/{uuid4().hex}"
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def counting(
    write: Callable[[DataFrame], Any], rows: DataFrame, which: Column | None = None
) -> tuple[Any, int]:
    """Write ``rows`` and return the result with a row count, without running an extra job.

    If ``which`` is given, only rows matching that condition are counted.
    """
    observation = Observation()
    count_expr = F.count("*") if which is None else F.count_if(which)
    return (
        write(rows.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, wrap_target(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
