"""Spark session setup, shared scratch storage and concurrent Spark actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripmill.sources import filesystem

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_STORED_BYTES_PER_PARTITION = 16 << 20

T = TypeVar("T")

_scratch_space: ContextVar[ExitStack | None] = ContextVar("scratch_space", default=None)


def build_session(
    app_name: str = "tripmill", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession, leaving master, memory and shuffle partitions to `spark-submit`.

    The jobs also work with any other session: results do not depend on time zone or ANSI mode.
    """
    settings = {
        "spark.ui.enabled": "false",
        # Optimize skewed joins even if that adds a shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Let Spark clean up checkpoints that are no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column expression slows planning down.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Reuse generated code across pipeline steps and streaming micro-batches.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        **(conf or {}),
    }
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def configure_concurrent_writers(spark: SparkSession) -> None:
    """Allow enough open writers per task for a year of monthly partitions, unless already set.

    By default a task sorts all its rows before a partitioned write, even to a single partition.
    """
    _set_conf_if_missing(spark, "spark.sql.maxConcurrentOutputFileWriters", "13")


def configure_input_split_size(spark: SparkSession) -> None:
    """Reduce the input split size from 128 MB to 32 MB, unless already set.

    Each task sorts its trips for deduplication, and the rows expand to 12 times their Parquet size.
    """
    _set_conf_if_missing(spark, "spark.sql.files.maxPartitionBytes", "32m")


def configure_shuffle_partitions(spark: SparkSession, path: str) -> None:
    """Use at least one initial shuffle partition per 16 MB stored at `path`.

    With a fixed partition count, the data each task sorts or aggregates grows with the table.
    Adaptive query execution still coalesces small shuffles. The count is never lowered, and a
    user-configured initial partition count is left unchanged.
    """
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    marker_key = "tripmill.shuffleWidth"
    current_count = spark.conf.get(key, None)
    if current_count not in (
        None,
        spark.conf.get(marker_key, None),
    ) or not filesystem.exists(spark, path):
        return
    required_count = math.ceil(
        filesystem.get_size_in_bytes(spark, path) / _STORED_BYTES_PER_PARTITION
    )
    default_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if current_count or required_count > default_count:
        for conf_key in (marker_key, key):
            spark.conf.set(
                conf_key, max(required_count, default_count, int(current_count or 0))
            )


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to 4 MB, unless a limit is already set.

    Each running task holds several copies of a batch outside the executor's heap.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with ExitStack() as cleanup_stack:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, "4m")
            cleanup_stack.callback(spark.conf.unset, key)
        yield


def _set_conf_if_missing(spark: SparkSession, key: str, value: str) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    A local session without that setting gets a temporary folder; a cluster has to name one.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripmill-"))
    return spark.sparkContext.getCheckpointDir()


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the scratch directories and scratch warehouses created in this context.

    DataFrames that read from them must be written or collected before the context exits.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch_space.reset, _scratch_space.set(cleanup_stack))
        yield


def register_scratch_cleanup(callback: Callable[[], object]) -> None:
    """Register `callback` to run when the innermost `scratch_space`, if any, exits."""
    if (cleanup_stack := _scratch_space.get()) is not None:
        cleanup_stack.callback(callback)


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new subdirectory of the shared directory.

    The subdirectory is deleted when the enclosing `scratch_space` exits or, if there is none,
    when the application ends.
    """
    temp_dir = filesystem.TemporaryDir(
        spark, f"{get_shared_dir(spark)}/tripmill-{uuid.uuid4().hex}"
    )
    register_scratch_cleanup(temp_dir.remove)
    return f"{temp_dir.path}/{label}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    spark_context = df.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_dir(df.sparkSession))
    return df.checkpoint()


def materialize(
    df: DataFrame, reader: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Truncate lineage like `cut_lineage`, but via Parquet so Spark has accurate size statistics.

    A downstream join broadcasts the result if it is below the broadcast threshold, avoiding a
    shuffle of the other side; otherwise both sides are shuffled. The result is bound to the
    `reader` session, which defaults to the session of `df`.
    """
    path = create_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, compression=compression)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(thread_name_prefix="tripmill") as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
