"""An output store of plain Parquet tables with completion tracking."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthstat.files import HadoopPath
from hearthstat.functions.expressions import Scalar, is_in
from hearthstat.operators.relational import apply_overrides
from hearthstat.runtime import materialize, new_temp_folder, run_concurrently

# Tables are partitioned by wave or year; exceeding this limit indicates the wrong partition column.
MAX_PARTITIONS = 10_000


def get_partition_values(df: DataFrame, column: str) -> list[Scalar]:
    """Return the distinct values of a partition column in `df`."""
    values = [row[0] for row in df.select(column).distinct().take(MAX_PARTITIONS + 1)]
    if len(values) > MAX_PARTITIONS or None in values:
        raise ValueError(
            f"{column} has nulls or too many values to partition a table by"
        )
    return values


class Store:
    """Stores each table as a standard Parquet directory at `<root>/<name>`.

    After each write, a marker file in `<root>/_finished` records the table's schema, its size and
    the `version` of the inputs and rules that produced it. A table is complete only while its
    marker matches, so partially written, corrupt or stale tables are rebuilt.
    Without a `root`, tables go in the application's shared directory and last only until it exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, version: str = ""):
        self.spark = spark
        self.root = str(root or new_temp_folder(spark)).rstrip("/")
        self._version = hashlib.sha256(version.encode()).hexdigest()

    def path(self, name: str) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{name}"

    def within(self, name: str, version: str) -> Store:
        """Return a store in a subdirectory, versioned by this store's version and `version`."""
        return Store(self.spark, self.path(name), f"{self._version} {version}")

    def claim(self, name: str) -> str:
        """Register a table for writing and return its path.

        Raises `FileExistsError` rather than overwrite an existing path not managed by a store.
        """
        if not self._note(name).exists():
            if HadoopPath(self.spark, self.path(name)).exists():
                raise FileExistsError(
                    f"{self.path(name)} exists and is not one of our tables"
                )
            self.record(name, {})
        return self.path(name)

    def has(self, name: str) -> bool:
        """Return whether the table is complete, first finishing any interrupted replacement."""
        self._swap_in(name)
        metadata = self.recorded(name)
        if metadata.get("version") != self._version:
            return False
        table_dir = HadoopPath(self.spark, self.path(name))
        return table_dir.exists() and table_dir.size() == metadata["bytes"]

    def read(self, name: str) -> DataFrame:
        """Read a completed table with its recorded schema, even if it is empty."""
        if not self.has(name):
            raise FileNotFoundError(f"no finished table at {self.path(name)}")
        return self._scan(name, StructType.fromJson(self.recorded(name)["schema"]))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with `df` and return a DataFrame backed by the written files."""
        self._overwrite(name, df, partition_by)
        self._mark_finished(name, self._describe(df))
        return self._scan(name, df.schema)

    def export_csv(self, name: str, df: DataFrame) -> None:
        """Write `df` as CSV files with a header, for tools that only support CSV."""
        if not self.has(name):
            df.write.csv(
                self.claim(name),
                mode="overwrite",
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
            self._mark_finished(name, self._describe(df))

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        partition: str,
        values: Sequence[int] | None = None,
    ) -> None:
        """Overwrite the partitions in `values` (all by default) in a single write.

        `df` may read from the table, since Spark commits the new files only after all are written.
        An interrupted commit leaves the table incomplete, so use this only for rebuildable tables.
        """

        def list_partition_files() -> dict[str, set[str]]:
            dirs = HadoopPath(self.spark, self.path(name)).names()
            target_dirs = (
                dirs if values is None else {f"{partition}={value}" for value in values}
            )
            paths = (
                self.path(f"{name}/{entry}")
                for entry in dirs & target_dirs
                if "=" in entry
            )
            return {path: HadoopPath(self.spark, path).names() for path in paths}

        previous_files = list_partition_files()
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.claim(name), mode="overwrite", partitionBy=partition)
        # Dynamic overwrite skips partitions that receive no rows, so truncate them explicitly.
        for path, files in list_partition_files().items():
            if files == previous_files.get(path):
                df.drop(partition).limit(0).write.parquet(path, mode="overwrite")
        self._mark_finished(name, self._describe(df))

    def replace(
        self, name: str, df: DataFrame, partition: str, values: Sequence[int]
    ) -> None:
        """Overwrite partitions like `rewrite`, adding crash safety at the cost of a second write.

        All rows are staged before the table is modified. A failure during staging leaves the old
        table intact; a later failure leaves a marker that lets the next reader finish the commit.
        """
        self.claim(name)
        self._overwrite(f"_staged/{name}", df, [partition])
        self.record(
            f"{name}.staged",
            self._describe(df, partition=partition, values=list(values)),
        )
        self._swap_in(name)

    def upsert(
        self, name: str, changes: DataFrame, keys: Sequence[str], partition: str
    ) -> None:
        """Upsert `changes`, replacing rows with matching keys and inserting the rest.

        The keys must determine `partition`. The operation is idempotent, and unaffected partitions
        are neither read nor written. A corrupt table raises an error because it cannot be rebuilt
        from the changes alone.
        """
        if not self.has(name) and not self.recorded(name):
            self.write(name, changes, [partition])
            return
        changes = materialize(changes)
        if affected_partitions := get_partition_values(changes, partition):
            existing = self.read(name).filter(is_in(partition, affected_partitions))
            merged = apply_overrides(existing, changes, keys).select(existing.columns)
            self.replace(name, merged, partition, affected_partitions)

    def forget(self, name: str) -> None:
        """Invalidate the table's completion marker. Its files remain until the next write."""
        if self.recorded(name):
            self.record(name, {})

    def record(self, name: str, metadata: dict) -> None:
        """Write `metadata` to the marker file for `name`."""
        self._note(name).write_text(json.dumps(metadata))

    def recorded(self, name: str) -> dict:
        """Return the metadata for `name`, or `{}` if its marker is missing or truncated."""
        marker = self._note(name)
        try:
            return json.loads(marker.read_text()) if marker.exists() else {}
        except json.JSONDecodeError:
            return {}

    def _overwrite(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self.claim(name), mode="overwrite", partitionBy=list(partition_by)
        )

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .to(schema.toNullable())
        )

    def _swap_in(self, name: str) -> None:
        """Commit any pending staged partitions to the table. This operation is idempotent."""
        pending_commit = self.recorded(f"{name}.staged")
        if not pending_commit:
            return
        staged = self._scan(
            f"_staged/{name}", StructType.fromJson(pending_commit["schema"])
        )
        column = pending_commit["partition"]

        def copy_partition(value: int) -> None:
            partition_df = staged.filter(f"{column} = {value}").drop(column)
            partition_df.write.parquet(
                self.path(f"{name}/{column}={value}"), mode="overwrite"
            )

        run_concurrently(
            self.spark,
            *(partial(copy_partition, value) for value in pending_commit["values"]),
        )
        self._mark_finished(name, pending_commit)
        self.record(f"{name}.staged", {})

    def _describe(self, df: DataFrame, **details: object) -> dict:
        return {"version": self._version, "schema": df.schema.jsonValue(), **details}

    def _mark_finished(self, name: str, metadata: dict) -> None:
        self.record(
            name, {**metadata, "bytes": HadoopPath(self.spark, self.path(name)).size()}
        )

    def _note(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, self.path(f"_finished/{name}.json"))
