"""Streaming file sources and exactly-once batch sinks for questionnaire modules.

No watermarks are used because field teams upload months late and no rows may be dropped. Each job
processes all available data and stops; restarting it with the same output directory resumes from
its checkpoint. Spark replays interrupted batches, so every sink here is idempotent.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthstat.files import HadoopPath
from hearthstat.operators.relational import keep_first
from hearthstat.runtime import working_tables
from hearthstat.sources.schemas import SCHEMAS
from hearthstat.sources.store import Store
from hearthstat.sources.tables import table_path

MAX_BATCH_FILES = "spark.hearthstat.maxBatchFiles"
BATCHES_PER_MERGE = "spark.hearthstat.batchesPerMerge"
FAN_IN = 8


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    path = table_path(data_dir, name)
    if HadoopPath(spark, path).is_file():
        # The file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, _, filename = path.rpartition("/")
        path = re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", parent_dir) + "/{" + filename + "}"
    reader = spark.readStream.option(
        "maxFilesPerTrigger", spark.conf.get(MAX_BATCH_FILES, "5000")
    )
    return reader.schema(SCHEMAS[name]).parquet(path)


def process_available_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call `handler` on every available micro-batch, checkpointing to the store."""
    scoped_handler = working_tables()(handler)
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(scoped_handler)
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=store.path(f"_streams/{name}"))
    try:
        query.awaitTermination()
    finally:
        query.stop()


class BatchLog:
    """An append-only table with one directory per batch, overwritten if the batch is replayed.

    Logs that are read by later batches take a `compact` function. Whenever `FAN_IN` directories
    hold the same number of batches, it compacts them into one, so the number of directories read
    grows logarithmically with the batch count. Their paths are derived from the batch ID, and no
    others are listed. After compaction, a source directory is deleted only if this run wrote it.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.store = store
        self.name = name
        self.schema = schema
        self._partition_by = partition_by
        self._compact = compact
        self._written: set[range] = set()

    def append(self, df: DataFrame, batch: int) -> None:
        """Write `df` as the complete output of `batch`."""
        self.store.claim(self.name)
        self._spans_before(batch)
        self._write(
            range(batch, batch + 1),
            df.selectExpr(*self.schema.names, f"{batch}L batch"),
        )
        self.store.record(self.name, {"last_batch": batch})

    def before(self, batch: int, waves: Sequence[int]) -> DataFrame:
        """Read `waves` from batches before the current one. The log must be partitioned by wave."""
        batch_ranges = self._spans_before(batch)
        paths = (
            f"{self._folder(batch_range)}/wave={wave}"
            for batch_range in batch_ranges
            for wave in waves
        )
        existing_paths = [path for path in paths if self._location(path).exists()]
        return self._scan(existing_paths).select(self.schema.names)

    def since(self, batch: int) -> DataFrame:
        """Read rows from this batch and all later ones, including the `batch` column."""
        last_id = self.store.recorded(self.name).get("last_batch")
        batch_ranges = (
            []
            if last_id is None
            else [*self._spans_before(last_id), range(last_id, last_id + 1)]
        )
        paths = [
            self._folder(batch_range)
            for batch_range in batch_ranges
            if batch_range.stop > batch
        ]
        return self._scan(paths).filter(f"batch >= {batch}")

    def read(self) -> DataFrame:
        """Read all rows in the log."""
        return self.since(0).select(self.schema.names)

    def _spans_before(self, batch: int) -> list[range]:
        """Return the ranges covering all batches before `batch`, compacting the last if needed."""
        if self._compact is None:
            return [range(batch_id, batch_id + 1) for batch_id in range(batch)]
        batch_ranges = _compaction_ranges(batch)
        if (
            batch_ranges
            and len(target := batch_ranges[-1]) > 1
            and not self.store.recorded(self._folder(target))
        ):
            sources = [
                source
                for source in _compaction_ranges(batch - 1)
                if source.start in target
            ] + [target[-1:]]
            self._write(
                target,
                self._compact(self._scan([self._folder(source) for source in sources])),
            )
            for source in self._written.intersection(sources):
                self._location(self._folder(source)).remove()
        return batch_ranges

    def _write(self, batch_range: range, df: DataFrame) -> None:
        self.store.write(self._folder(batch_range), df, self._partition_by)
        self._written.add(batch_range)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        spark = self.store.spark
        schema = StructType([*self.schema]).add("batch", "long")
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        reader = spark.read.schema(schema).option(
            "basePath", self.store.path(self.name)
        )
        return reader.parquet(*map(self.store.path, paths)).select(schema.names)

    def _folder(self, batch_range: range) -> str:
        return f"{self.name}/batches={batch_range[0]}_to_{batch_range[-1]}"

    def _location(self, path: str) -> HadoopPath:
        return HadoopPath(self.store.spark, self.store.path(path))


def _compaction_ranges(num_batches: int) -> list[range]:
    """Split the first `num_batches` batches into the fewest ranges sized in powers of `FAN_IN`."""
    batch_ranges, size = [], 1
    while num_batches:
        if num_batches % (size * FAN_IN):
            batch_ranges.insert(0, range(num_batches - size, num_batches))
            num_batches -= size
        else:
            size *= FAN_IN
    return batch_ranges


def upsert_stream(
    aggregates: DataFrame, store: Store, name: str, keys: Sequence[str], partition: str
) -> DataFrame:
    """Upsert a streaming aggregation's updates into a stored table and return the table.

    An upsert rewrites whole partitions, so running one per batch would make a backlog cost
    O(batch count * table size). Instead, each batch appends to the `<name>_changes` change log,
    which is merged into the table every `BATCHES_PER_MERGE` batches and at the end of the run.
    Log compaction retains only the latest change per key.
    """
    keep_latest = partial(keep_first, keys=keys, order="-batch")
    log = BatchLog(store, f"{name}_changes", aggregates.schema, compact=keep_latest)
    merge_interval = int(store.spark.conf.get(BATCHES_PER_MERGE, "50"))

    def process_batch(changes: DataFrame, batch: int) -> None:
        log.append(changes, batch)
        if batch - _last_merged_batch_id(store, name) >= merge_interval:
            _merge_change_log(log, name, keys, partition)

    process_available_batches(aggregates, store, name, process_batch, "update")
    _merge_change_log(log, name, keys, partition)
    return store.read(name)


def _last_merged_batch_id(store: Store, name: str) -> int:
    return store.recorded(f"{name}.merged").get("batch", -1) if store.has(name) else -1


def _merge_change_log(
    log: BatchLog, name: str, keys: Sequence[str], partition: str
) -> None:
    """Upsert the latest unmerged change per key, or rebuild a missing table from the log."""
    store = log.store
    pending = log.since(_last_merged_batch_id(store, name) + 1)
    max_batch_id = pending.selectExpr("max(batch)").first()[0]
    latest_changes = keep_first(pending, keys, "-batch").select(log.schema.names)
    if not store.has(name):
        store.write(name, latest_changes, [partition])
    elif max_batch_id is not None:
        store.upsert(name, latest_changes, keys, partition)
    if max_batch_id is not None:
        store.record(f"{name}.merged", {"batch": max_batch_id})
