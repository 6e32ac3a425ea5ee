"""Intermediate tables in the cluster's shared work folder, `spark.checkpoint.dir`."""

import contextvars
import functools
import itertools
import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from claimsieve.sources.folders import Folder, OwnedFolder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SCRATCH_PREFIX = "claimsieve-scratch"

# Below this many compressed bytes per task, task overhead outweighs the gain in parallelism.
_MIN_TASK_BYTES = 2**19

# A row is about 20 times larger in a sort or hash table than in Parquet, so a split of this size
# still fits in task memory. Files split at row group boundaries, so row groups are half this size.
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_SMALL_SPLIT_BYTES = 2**24
PARQUET_OPTIONS = {"compression": "zstd", "parquet.block.size": _SMALL_SPLIT_BYTES // 2}

# Target rows per shuffle partition, and target size in bytes when coalescing small partitions.
_TASK_ROWS = 500_000
_SMALL_PARTITION_BYTES = 2**23
_PARTITION_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Stack of previous values per session and setting, with one entry for each active override.
_original_settings: dict[tuple[SparkSession, str], list[str | None]] = {}

_scratch_scope: contextvars.ContextVar[OwnedFolder | None] = contextvars.ContextVar(
    "scope", default=None
)
_setup_lock = threading.RLock()


def shared_folder(spark: SparkSession) -> str:
    """Return the work folder shared by all executors.

    Only a local session may leave it unset, in which case a temporary folder is used until exit.
    """
    sc = spark.sparkContext
    with _setup_lock:
        configured = (
            spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
        )
        if configured:
            return configured.rstrip("/")
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        temp_folder = OwnedFolder(spark, f"file:{tempfile.gettempdir()}", "claimsieve")
        temp_folder.remove_at_exit()
        sc.setCheckpointDir(temp_folder.path)
        return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/claimsieve-{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute a DataFrame once, write it as Parquet to the shared folder, and return a scan of it.

    This truncates the lineage in a way that survives executor loss. It also improves join
    planning: the actual size is known, so the table is broadcast only when it is small, and then
    the other side is never shuffled.

    The table is kept until the application or the enclosing `scratch_scope` exits.
    The scan belongs to the session `reader`, which defaults to the DataFrame's own session.
    """
    spark = reader or frame.sparkSession
    return store(frame, _scratch_path(spark), spark)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and clean up its intermediate tables."""
    path = _scratch_path(spark)
    with scratch_scope(spark):
        return store(step(), path)


def store(frame: DataFrame, path: str, reader: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame as Parquet to a new path, and return a scan of it."""
    frame.write.options(**PARQUET_OPTIONS).parquet(path)
    return (reader or frame.sparkSession).read.schema(frame.schema).parquet(path)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame's input files fit within the session's broadcast threshold.

    Without input files, this falls back to Spark's estimate, which is huge if the size is unknown.
    """
    spark, files = df.sparkSession, df.inputFiles()
    threshold = _get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    if not files:
        return (
            int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
            <= threshold
        )
    return all(
        total <= threshold for total in itertools.accumulate(_file_sizes(spark, files))
    )


def broadcastable_fraction(df: DataFrame) -> float:
    """Return the fraction of input bytes within the broadcast threshold, or 0 without files."""
    spark = df.sparkSession
    threshold = _get_setting_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")
    total_bytes = sum(_file_sizes(spark, df.inputFiles()))
    return min(1.0, threshold / total_bytes) if total_bytes and threshold > 0 else 0.0


def is_large_scan(rows: DataFrame) -> bool:
    """Return whether a DataFrame scans a single stored table that is too large to broadcast."""
    if rows.isStreaming or not rows.inputFiles() or fits_broadcast(rows):
        return False
    return rows._jdf.queryExecution().analyzed().collectLeaves().size() == 1


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a stored table that would leave most cores idle during an expensive write.

    Parquet files split only at row group boundaries, and a row group is about the size of a split.
    Tables with enough splits, tables too small to benefit, and anything but a plain scan are
    returned unchanged, so at most half a split per core is shuffled. Row order is not preserved.
    """
    spark, files = df.sparkSession, df.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    is_scan = df._jdf.queryExecution().analyzed().children().isEmpty()
    if not is_scan or 2 * len(files) > num_cores:
        return df
    sizes = list(_file_sizes(spark, files))
    split_bytes = _get_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
    num_splits = sum(math.ceil(size / split_bytes) for size in sizes)
    num_tasks = min(num_cores, sum(sizes) // _MIN_TASK_BYTES)
    return df.repartition(num_tasks) if 0 < 2 * num_splits <= num_tasks else df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the tables materialized inside the block when it exits.

    Use this in jobs and micro-batches that write their results, so scratch data does not build up.
    """
    scratch = OwnedFolder(spark, shared_folder(spark), _SCRATCH_PREFIX)
    token = _scratch_scope.set(scratch)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scratch.remove()


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Read files in small splits, for steps whose tasks sort or group their entire input.

    Such tasks would otherwise spill all of it. The split size is a session setting, so concurrent
    jobs get small splits too. The setting is restored when the last active block exits.
    """
    split_bytes = min(_get_setting_bytes(spark, _SPLIT_SETTING), _SMALL_SPLIT_BYTES)
    with _override_setting(spark, _SPLIT_SETTING, split_bytes):
        yield


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Limit the input and shuffle partition sizes for a large stored table.

    In addition to `small_splits`, this scales the initial partition count of adaptive execution
    with the table and coalesces only very small partitions. These settings also apply to the whole
    session while the block is active. For any other DataFrame, this is a no-op.
    """
    if not is_large_scan(rows):
        yield
        return
    spark = rows.sparkSession
    num_partitions = spark.conf.get(
        _PARTITIONS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
    )
    target_bytes = min(
        _get_setting_bytes(spark, _PARTITION_BYTES_SETTING), _SMALL_PARTITION_BYTES
    )
    with (
        _override_setting(
            spark,
            _PARTITIONS_SETTING,
            max(int(num_partitions), estimate_task_count(rows)),
        ),
        _override_setting(spark, _PARTITION_BYTES_SETTING, target_bytes),
        small_splits(spark),
    ):
        yield


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks needed to sort or group a stored table without spilling."""
    return max(1, math.ceil(rows.count() / _TASK_ROWS))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit the Spark jobs of independent steps concurrently and return the results in order."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(step)
            )
            for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Override a setting. Blocks may overlap; the last one to exit restores the original value."""
    with _setup_lock:
        saved_values = _original_settings.setdefault((spark, name), [])
        saved_values.append(spark.conf.get(name, None))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _setup_lock:
            if (previous := saved_values.pop()) is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, previous)
            if not saved_values:
                del _original_settings[spark, name]


def _get_setting_bytes(spark: SparkSession, name: str) -> int:
    setting = spark.conf.get(name).lower()
    number, unit = re.fullmatch(r"\s*(-?\d+)([kmgtp]?)b?\s*", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def _file_sizes(spark: SparkSession, files: list[str]) -> Iterator[int]:
    return (Folder(spark, unquote(file)).size() for file in files)


def _scratch_path(spark: SparkSession) -> str:
    with _setup_lock:
        scratch = _scratch_scope.get() or _application_scratch(
            spark, shared_folder(spark)
        )
    return f"{scratch.path}/{uuid.uuid4().hex}"


@functools.lru_cache(maxsize=8)
def _application_scratch(spark: SparkSession, parent: str) -> OwnedFolder:
    scratch = OwnedFolder(spark, parent, _SCRATCH_PREFIX)
    scratch.remove_at_exit()
    return scratch
