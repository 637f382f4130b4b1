"""Read input tables and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthstat.files import HadoopPath
from hearthstat.functions.expressions import all_not_null, literal
from hearthstat.operators.relational import union_by_name
from hearthstat.runtime import run_concurrently
from hearthstat.sources.csv_files import scan_csv
from hearthstat.sources.schemas import SCHEMAS

# These tables are edited by hand, so they may be supplied as `<name>.csv` instead of Parquet.
MANUALLY_MAINTAINED_TABLES = ("codebook", "module_layouts")


class SchemaError(ValueError):
    """Raised when an input table is missing or does not match its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path to an input table's Parquet file or directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with exactly its declared columns and types.

    Raises `SchemaError` if a column is missing. Spark would otherwise fill it with nulls, which
    the household accounts would treat as zeros.
    """
    if _is_csv(spark, data_dir, name):
        return scan_csv(spark, _csv_path(data_dir, name), SCHEMAS[name])
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if df.inputFiles():
        actual_columns = {column.lower() for column in spark.read.parquet(path).columns}
        if missing_columns := [
            column for column in df.columns if column not in actual_columns
        ]:
            raise SchemaError(f"{name}: no such column as {', '.join(missing_columns)}")
    return df


def fingerprint_inputs(spark: SparkSession, data_dir: str, names: Sequence[str]) -> str:
    """Return a fingerprint that changes whenever a file in any of the tables changes."""
    paths = [
        get_path(data_dir, name)
        for name in names
        for get_path in (table_path, _csv_path)
    ]
    return f"{data_dir} {fingerprint_files(spark, paths)}"


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a checksum of the path, size and mtime of every file at or under `paths`."""
    existing_paths = [
        str(path) for path in paths if HadoopPath(spark, str(path)).exists()
    ]
    if not existing_paths:
        return ""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(existing_paths)
    )
    checksum = "sum(cast(xxhash64(path, length, modificationTime) AS decimal(28, 0)))"
    return str(files.selectExpr(checksum).first()[0])


def _csv_path(data_dir: str, name: str) -> str:
    return table_path(data_dir, name).removesuffix("parquet") + "csv"


def _is_csv(spark: SparkSession, data_dir: str, name: str) -> bool:
    exists = (
        HadoopPath(spark, get_path(data_dir, name)).exists()
        for get_path in (table_path, _csv_path)
    )
    return name in MANUALLY_MAINTAINED_TABLES and list(exists) == [False, True]


def validate_inputs(spark: SparkSession, data_dir: str, names: Sequence[str]) -> None:
    """Validate the input tables, raising a `SchemaError` that lists any violations found.

    Columns and types are read from the file footers. The null-key filter is pushed down, so
    Parquet statistics avoid a row scan for valid tables.
    """
    names = [name for name in names if not _is_csv(spark, data_dir, name)]
    checks = (partial(_find_schema_mismatches, spark, data_dir, name) for name in names)
    errors = [
        error for mismatches in run_concurrently(spark, *checks) for error in mismatches
    ]
    if names and not errors:
        null_key_rows = union_by_name(
            _find_null_key_rows(spark, data_dir, name) for name in names
        )
        counts = null_key_rows.groupBy("name").count().take(len(names))
        errors = [
            f"{name}: {row_count} rows lack a required value"
            for name, row_count in counts
        ]
    if errors:
        raise SchemaError("; ".join(errors))


def _find_schema_mismatches(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    path = table_path(data_dir, name)
    if not HadoopPath(spark, path).exists():
        return [f"{name}: nothing at {path}"]
    actual = dict(spark.read.parquet(path).dtypes)
    expected = {field.name: field.dataType.simpleString() for field in SCHEMAS[name]}
    return [
        f"{name}.{column}: expected {data_type}, found {actual.get(column, 'no such column')}"
        for column, data_type in expected.items()
        if actual.get(column) != data_type
    ]


def _find_null_key_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    required = [field.name for field in SCHEMAS[name] if not field.nullable]
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df.filter(f"NOT {all_not_null(required)}").selectExpr(
        f"{literal(name)} AS name"
    )
