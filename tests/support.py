"""Test helpers for building input data and comparing tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthstat.definitions import definition
from hearthstat.sources.schemas import MODULES, SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate a job failure at a chosen point."""


def session_with(spark, settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


def create_df(spark, ddl, rows):
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    schema = StructType.fromDDL(ddl)
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_input_table(name, records, **overrides):
    """Create an input table from dicts, defaulting to sequential row IDs and one household."""
    defaults = {"wave": 2009, "hh": "1", "season": 1, **overrides}
    rows = [
        {"row_id": row_id, **defaults, **record}
        for row_id, record in enumerate(records, 1)
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name].toNullable()))


def module(spark, name, records, **overrides):
    return spark.createDataFrame(create_input_table(name, records, **overrides))


def codebook(spark, *entries):
    """Create a codebook from (kind, code, term, maps_to, amount); trailing fields are optional."""
    columns = SCHEMAS["codebook"].names[1:]
    return module(spark, "codebook", [dict(zip(columns, entry)) for entry in entries])


def rows(df, *columns):
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected = df.select(*columns or "*")
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )


def collect_column(df, name, order="row_id"):
    return [value for _, value in rows(df, order, name)]


def approx_row(values, tolerance):
    """Build an expected row: floats match within a relative tolerance, other values exactly."""
    return type(values)(
        pytest.approx(x, tolerance) if isinstance(x, float) else x for x in values
    )


def _to_arrow(table):
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table if isinstance(table, pa.Table) else table.toArrow()


def assert_tables_equal(actual, expected, tolerance=1e-9):
    """Assert equality in any row order, with a float tolerance, using the types of `actual`."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    schema = pa.schema([(field.name, field.type) for field in actual.schema])
    floats_last = sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    order = [
        (field.name, "ascending")
        for field in floats_last
        if not pa.types.is_list(field.type)
    ]
    actual, expected = (
        table.cast(schema).sort_by(order) for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual.to_pandas(),
        expected.to_pandas(ignore_metadata=True),
        rtol=tolerance,
        atol=tolerance,
    )
    assert [column.null_count for column in actual] == [
        column.null_count for column in expected
    ]


class InputDataset:
    """A directory of input tables for Spark jobs and DuckDB. Jobs share one output directory."""

    def __init__(self, spark, folder, output_dir):
        self.spark = spark
        self.folder = folder
        self.output_dir = output_dir
        self.db = duckdb.connect()
        self.db.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                self.db.execute(f"CREATE VIEW {name} AS FROM '{path}'")

    def run(self, job):
        takes_output_dir = "output_dir" in inspect.signature(job).parameters
        return job(self.spark, self.folder, *[self.output_dir] * takes_output_dir)

    @contextmanager
    def running(self, jobs):
        """Run jobs concurrently and yield a function that waits for a job's collected result."""
        pool = ThreadPoolExecutor(5)
        futures = {
            job: pool.submit(lambda job=job: self.run(job).toArrow()) for job in jobs
        }
        try:
            yield lambda job: futures[job].result()
        finally:
            pool.shutdown(cancel_futures=True)

    def defined(self, name):
        """Run a SQL definition in DuckDB and return the result as an Arrow table."""
        return self.db.sql(definition(name)).to_arrow_table()

    def pandas(self, name):
        """Return an input table or the result of a SQL definition as a pandas DataFrame."""
        query = f"FROM {name}" if name in SCHEMAS else definition(name)
        return self.db.sql(query).to_arrow_table().to_pandas()

    def stored(self, name):
        return self.spark.read.parquet(f"{self.output_dir}/{name}")


def write_corrupted_copy(source, target, seed=7):
    """Write a deliberately corrupted copy of the input tables for testing.

    Sets about 5% of nullable values to null and duplicates 10% of rows with new row IDs and
    independently drawn nulls. To create skew, assigns about a third of the rows in each module
    except the cover to a single household.
    """
    rng = np.random.default_rng(seed)
    hot_key = (
        pq.read_table(f"{source}/cover.parquet").select(["wave", "hh"]).to_pylist()[0]
    )
    for name, schema in SCHEMAS.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        records, key = table.to_pylist(), schema.names[0]
        max_id = max(record[key] for record in records)
        duplicate_indices = rng.choice(len(records), len(records) // 10)
        records += [
            {**records[i], key: max_id + n} for n, i in enumerate(duplicate_indices, 1)
        ]
        updates_by_id = {}
        for record in records:
            update = {
                f.name: None for f in schema if f.nullable and rng.random() < 0.05
            }
            if name in MODULES and name != "cover" and rng.random() < 1 / 3:
                update |= hot_key
            record |= updates_by_id.setdefault(record[key], update)
        shuffled = [records[i] for i in rng.permutation(len(records))]
        pq.write_table(
            pa.Table.from_pylist(shuffled, table.schema), f"{target}/{name}.parquet"
        )
    return str(target)


def list_data_files(directory):
    """List data files recursively. Spark generates new file names on every write."""
    return sorted(Path(directory).rglob("part-*"))
