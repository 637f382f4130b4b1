"""Vectorised helpers for processing text on executors in chunks of a few megabytes."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2_000_000


class TokenizedWords(NamedTuple):
    """Dictionary-encoded words in order, each with its source row and index into `vocabulary`."""

    rows: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def chunked_udf(func: Callable[..., object], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` per chunk of rows. Its first argument must be text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in _chunk_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                pa.array([], arrow_type),
                *(pa.array(result, arrow_type) for result in results),
            ]
        )

    return arrow_udf(apply, return_type)


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], list], output_schema: str
) -> DataFrame:
    """Apply `func` to each chunk of `df`, which must have a `text` column.

    `func` returns a list of columns and may produce any number of rows.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunk_slices(batch["text"]):
                yield pa.record_batch(func(batch[chunk]), schema=arrow_schema)

    return df.mapInArrow(apply, output_schema)


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    return runs(
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class, so executors need not have it installed."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes. Splitting and lower-casing bytes only affects ASCII."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def split_words(texts: pa.Array) -> TokenizedWords:
    """Tokenize the texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    row_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(token_lists).to_numpy()
    )
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    return TokenizedWords(
        row_indices[is_word], words.indices.to_numpy(), words.dictionary
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    for start, end in pairwise([*find_run_starts(values).tolist(), len(values)]):
        yield slice(start, end)


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into their elements, returning each element's range index and value."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def group_values_by_row(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.Array:
    """Group values into one list for each of `n_rows` rows. `row_indices` must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


def pack_binary(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `values` at `starts` and pack each segment into one binary value (zero-copy)."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack_binary(segments: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode segments produced by `pack_binary` into one concatenated array."""
    return np.frombuffer(b"".join(as_bytes(segments)), dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finaliser, a well-mixed bijection."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
