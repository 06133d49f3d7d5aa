"""Spark session defaults and shared storage for intermediate results.

Jobs leave the session configuration unchanged. Results do not depend on the session time zone or ANSI mode.
"""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from gridflow.sources.filesystem import ManagedFolder, Storage, escape_glob

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One sketch per date or per town and month fits in memory; the default of 128 groups would trigger
    # the fallback to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Streaming state has one row per cell, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# A task that groups or sorts this many narrow rows needs a few hundred megabytes.
ROWS_PER_TASK = 1_000_000

# When enabled, Spark deletes a query's shuffle files on completion instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_folders", default=None
)


def build_session(
    app_name: str = "gridflow",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Both `settings` and the cluster configuration take precedence over `SQL_DEFAULTS`."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_isolated_session(df: DataFrame) -> DataFrame:
    """Return `df` in a cloned session whose configuration can be changed without affecting other threads."""
    spark = df.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    df.select("*").createTempView(view_name)
    try:
        return SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        ).table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


@contextmanager
def open_output_files(spark: SparkSession, count: int) -> Iterator[None]:
    """Temporarily let partitioned writes keep up to `count` files open per task instead of sorting rows first."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


@contextmanager
def bounded_tasks(df: DataFrame) -> Iterator[None]:
    """Temporarily scan and shuffle with at least one task per `ROWS_PER_TASK` rows of `df`. Triggers a count.

    Larger inputs then increase the task count rather than the task size. AQE coalescing is disabled when more than
    one task is needed, because it uses compressed sizes, which greatly underestimate the memory needed to hash or
    sort narrow rows.
    """
    spark = df.sparkSession
    min_tasks = math.ceil(df.count() / ROWS_PER_TASK)
    scan_tasks = int(
        spark.conf.get("spark.sql.files.minPartitionNum", None)
        or spark.sparkContext.defaultParallelism
    )
    overrides = {
        "spark.sql.files.minPartitionNum": max(min_tasks, scan_tasks),
        "spark.sql.shuffle.partitions": max(min_tasks, get_shuffle_partitions(spark)),
    }
    if min_tasks > 1:
        overrides["spark.sql.adaptive.coalescePartitions.enabled"] = False
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session, whose executors share one disk, may leave the setting out and get a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="gridflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the intermediate tables created in this scope on exit. Results must be written before then."""
    created_folders: list[ManagedFolder] = []
    token = _scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared one. It is deleted when the enclosing `scratch_scope`, if any, exits."""
    folder = Storage(spark).new_folder(get_shared_folder(spark))
    if (created_folders := _scratch_folders.get()) is not None:
        created_folders.append(folder)
    return folder.path


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its large intermediate tables before returning."""

    @wraps(operator)
    def wrapper(*args: object, **kwargs: object) -> DataFrame:
        input_df = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        )
        folder = create_scratch_folder(input_df.sparkSession)
        with scratch_scope():
            return materialize_as_table(operator(*args, **kwargs), folder)

    return wrapper


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize `df` as Parquet files so that Spark has accurate size statistics for the result.

    A checkpoint from `materialize` inherits its plan's size estimate, which is far too high for a small result of a
    large scan and grows without bound in iterative self-joins. Such loops can reuse a `folder` from
    `create_scratch_folder`. Shuffle files are deleted right after the write, so a multi-step job needs disk space
    for only one step at a time.
    """
    spark = df.sparkSession
    folder = folder or create_scratch_folder(spark)
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.mode("overwrite").parquet(folder, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return spark.read.schema(df.schema).parquet(escape_glob(folder))
