"""Read documents and labels, and build join keys that identify documents across shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from hearthstat.runtime import prepare_lookup
from hearthstat.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# IDs may be null or duplicated, so documents use a composite key of ID and content hash.
# These two columns are also the sort key wherever documents need a deterministic order.
DOC_KEYS = ["doc", "version"]
_MAX_DOC_ID = 2**63 - 1


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table: `documents`, `labels` or `benchmark`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def key(*extra_columns: str) -> list[Column]:
    """Build the non-null `DOC_KEYS` columns, including `extra_columns` in the content hash."""
    hash_inputs = [
        expr
        for name in extra_columns
        for expr in (isnull(name), col(name).cast("string"))
    ]
    return [
        coalesce(doc_id(), lit(_MAX_DOC_ID)).alias("doc"),
        xxhash64(text(), isnull("doc_id"), *hash_inputs).alias("version"),
    ]


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results`, unique on `DOC_KEYS`, to the documents, which are nested in struct `row`.

    Document texts are not shuffled if the results are small enough to broadcast.
    """
    return docs.select(struct("*").alias("row"), *key()).join(
        prepare_lookup(results), DOC_KEYS, how
    )


def in_fold(fold: int, n_folds: int = 5) -> Column:
    """Return whether a document is in `fold`, by the CRC-32 of its ID. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one row of `doc_id` and `label` (0 or 1) for each ID whose non-null labels agree."""
    binary_labels = labels.select(
        doc_id(), (col(label_column).cast("int") != 0).cast("int").alias("label")
    )
    label_bounds = (
        binary_labels.dropna()
        .groupBy("doc_id")
        .agg(F.min("label"), F.max("label").alias("label"))
    )
    return label_bounds.filter("`min(label)` = label").select("doc_id", "label")


def sample_labelled(df: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to `limit` labelled IDs by hash and return their rows with a `label` column.

    `labels` comes from `get_consistent_labels`. Only the sampled IDs are broadcast.
    """
    matched_labels = labels.join(df.select("doc_id").distinct(), "doc_id", "left_semi")
    candidates = matched_labels.filter(
        uniform("doc_id") * matched_labels.count() < 1.1 * limit + 100
    )
    sampled_labels = candidates.orderBy(uniform("doc_id"), "doc_id").limit(limit)
    return df.join(prepare_lookup(sampled_labels), "doc_id")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
