"""Spark runtime helpers for materialization, size limits, broadcast joins and concurrency."""

from __future__ import annotations

import gc
import os
import sys
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from itertools import accumulate
from typing import TypeVar
from urllib.parse import unquote
from weakref import WeakKeyDictionary, WeakSet

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema

from hearthstat.files import HadoopPath

T = TypeVar("T")

MAX_GROUP_ROWS = "spark.hearthstat.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.hearthstat.maxBroadcastBytes"
LOCAL_FOLDER = "HEARTHSTAT_LOCAL_FOLDER"
_MAX_MEASURED_FILES = 200
_MAX_CONCURRENT_STEPS = 32
_MAX_INLINE_ROWS = 2000
_MAX_BUCKETS = 100_000
_SCAN_BATCH_ROWS = "spark.sql.parquet.columnarReaderBatchSize"
_FILES_PER_BATCH = 64

_materialized_paths: WeakKeyDictionary[DataFrame, HadoopPath] = WeakKeyDictionary()
_inline_tables: WeakSet[DataFrame] = WeakSet()
_working_table_scope: ContextVar[list[HadoopPath] | None] = ContextVar(
    "working_tables", default=None
)
_file_scan_lock = threading.Lock()


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may hold or sort."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size of a computed table that may be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, "10000000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, which is accessible to all executors.

    Uses `spark.checkpoint.dir`, then the directory passed to `setCheckpointDir`. Only local
    sessions may leave both unset; they fall back to `$HEARTHSTAT_LOCAL_FOLDER` or the warehouse.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = os.environ.get(LOCAL_FOLDER) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return f"{folder.rstrip('/')}/hearthstat-{sc.applicationId}"


def new_temp_folder(spark: SparkSession) -> str:
    """Create a temporary folder for a job with no output path, deleted on application exit."""
    path = f"{get_shared_folder(spark)}/tables-{uuid.uuid4().hex}"
    folder = HadoopPath(spark, path)
    folder.make_folder()
    folder.remove_at_exit()
    return path


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a working table in the shared folder, so it survives executor loss.

    Unlike `checkpoint()`, Parquet allows column pruning on later reads and gives Spark accurate
    size statistics. The table is deleted by `release`, at the end of the enclosing
    `working_tables` block, or on application exit.
    """
    path = _working_path(df.sparkSession)
    df.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by))
    return _register_working_table(
        df.sparkSession.read.schema(df.schema).parquet(path), path
    )


def materialize_files(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a table whose rows contain entire files.

    Spark reads Parquet in batches of 4,096 rows regardless of row size. The batch size is only
    configurable per session, so it is lowered temporarily while `df` is read. The working table
    needs no override: its row groups are small, and a batch never spans row groups.
    """
    spark = df.sparkSession
    path = _working_path(df.sparkSession)
    writer = df.write.option("parquet.block.row.count.limit", _FILES_PER_BATCH)
    with _file_scan_lock:
        original_batch_size = spark.conf.get(_SCAN_BATCH_ROWS)
        spark.conf.set(
            _SCAN_BATCH_ROWS, min(int(original_batch_size), _FILES_PER_BATCH)
        )
        try:
            writer.parquet(
                path, "errorifexists", list(partition_by), compression="zstd"
            )
        finally:
            spark.conf.set(_SCAN_BATCH_ROWS, original_batch_size)
    return _register_working_table(spark.read.schema(df.schema).parquet(path), path)


def materialize_in_buckets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize a table bucketed by `keys` for repeated joins or aggregations.

    Bucketing shuffles the data once so later reads can avoid a shuffle. Spark only writes buckets
    through its catalog, so the table is registered there temporarily until it is loaded.
    """
    spark = df.sparkSession
    name = f"hearthstat_{uuid.uuid4().hex}"
    path = _working_path(spark)
    num_buckets = min(shuffle_partitions(spark), _MAX_BUCKETS)
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(name, format="parquet", mode="errorifexists", path=path)
    try:
        return _register_working_table(spark.table(name), path)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _working_path(spark: SparkSession) -> str:
    return f"{get_shared_folder(spark)}/working-{uuid.uuid4().hex}"


def _register_working_table(table: DataFrame, path: str) -> DataFrame:
    _materialized_paths[table] = folder = HadoopPath(table.sparkSession, path)
    folder.remove_at_exit()
    if (cleanup_paths := _working_table_scope.get()) is not None:
        cleanup_paths.append(folder)
    return table


def inline_if_tiny(df: DataFrame) -> DataFrame:
    """Collect a table that is expected to be small and inline its rows in the query plan.

    This avoids file writes and scans. Tables over the row limit are materialized instead.
    """
    rows = df.take(_MAX_INLINE_ROWS + 1)
    schema = df.schema.toNullable()
    # Collected timestamps would be converted to the driver's local time zone.
    if len(rows) > _MAX_INLINE_ROWS or "timestamp" in schema.simpleString():
        return materialize(df)
    arrow_table = pa.Table.from_pylist(
        [row.asDict(True) for row in rows], to_arrow_schema(schema)
    )
    _inline_tables.add(
        inline_df := df.sparkSession.createDataFrame(arrow_table, schema)
    )
    return inline_df


def release(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize`. They must not be read afterwards."""
    for table in tables:
        _materialized_paths.pop(table).remove()


def free_finished_queries(spark: SparkSession) -> None:
    """Trigger garbage collection to free the broadcasts and shuffle files of completed queries.

    Spark retains them until their plans are garbage collected, which otherwise happens only when
    the heap is full or after 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def working_tables(keep: bool = False) -> Iterator[None]:
    """Delete working tables created in this block on exit. Save any results inside the block.

    With `keep`, the tables are retained until application exit, regardless of enclosing blocks.
    """
    cleanup_paths: list[HadoopPath] = []
    token = _working_table_scope.set(None if keep else cleanup_paths)
    try:
        yield
    finally:
        _working_table_scope.reset(token)
        for folder in cleanup_paths:
            folder.remove()


def materialize_result(step: Callable[..., DataFrame], *arguments: object) -> DataFrame:
    """Run `step`, materialize its result and delete its intermediate working tables."""
    caller_context = copy_context()
    with working_tables():
        return caller_context.run(materialize, step(*arguments))


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize a lookup table of group statistics for joining to a large table.

    The lookup is broadcast if it is within `max_broadcast_bytes`, and shuffle-joined otherwise.
    Materializing it ensures retried tasks see the same bounds and coefficients as other tasks.
    """
    if df in _inline_tables:
        return df
    table = df if df in _materialized_paths else materialize(df)
    can_broadcast = _materialized_paths[table].size() <= max_broadcast_bytes(
        df.sparkSession
    )
    return broadcast(table) if can_broadcast else table


def fits_broadcast_limit(df: DataFrame) -> bool:
    """Return whether `df` is inlined or its total file size is within `max_broadcast_bytes`.

    Does not trigger a Spark job.
    """
    if df in _inline_tables:
        return True
    spark, files = df.sparkSession, df.inputFiles()
    cumulative_sizes = accumulate(
        HadoopPath(spark, unquote(file)).size() for file in files
    )
    limit = max_broadcast_bytes(spark)
    return 0 < len(files) <= _MAX_MEASURED_FILES and all(
        size <= limit for size in cumulative_sizes
    )


def groups_fit_in_task(df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every group is within `max_group_rows`. Only the counts are shuffled."""
    limit = max_group_rows(df.sparkSession)
    return df.groupBy(*group_cols).count().where(f"`count` > {limit}").isEmpty()


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], T], at_once: int = _MAX_CONCURRENT_STEPS
) -> list[T]:
    """Run independent steps concurrently so straggler tasks do not leave the cluster idle.

    Each running step holds threads, plans and broadcasts, so use a low `at_once` limit for steps
    that launch concurrent work of their own.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        # Each step needs its own copy of the local properties Spark uses to track the active query.
        wrapped_steps = [inheritable_thread_target(spark)(step) for step in steps]
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
