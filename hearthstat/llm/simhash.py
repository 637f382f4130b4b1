"""Near-duplicate detection with SimHash, using covering LSH to avoid false negatives."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    collect_set,
    explode,
    inline,
    struct,
)
from xxhash import xxh64_intdigest

from hearthstat.functions.expressions import with_columns, alias_columns
from hearthstat.llm import documents
from hearthstat.llm.batches import as_bytes, chunked_udf
from hearthstat.llm.components import connected_components
from hearthstat.llm.documents import DOC_KEYS
from hearthstat.operators.relational import union_by_name
from hearthstat.runtime import prepare_lookup, materialize, materialize_result

FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_535


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, max_bucket: int = 128
) -> DataFrame:
    """Return each document's key, `doc_id`, `fingerprint` (long), `group` and `component_id`.

    A fingerprint bit is set if it is set in over half of the XXH64 hashes of the text's word
    shingles, after ASCII lower-casing. A text shorter than `shingle_words` is one shingle, and a
    text that is null or has no words gets fingerprint 0. Fingerprints within Hamming distance
    `radius` are linked, and each connected component is a `group`. `component_id` is the group's
    smallest id, or null if all of its ids are null.

    Fingerprints are deduplicated before the search. `max_bucket` bounds the work per task and does
    not affect the result.
    """
    if shingle_words < 1 or radius < 0 or max_bucket < 2**radius:
        raise ValueError(
            "need shingle_words >= 1, radius >= 0 and max_bucket >= 2**radius"
        )
    fingerprint_udf = chunked_udf(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )
    fingerprint = fingerprint_udf(documents.text()).alias("fingerprint")
    fingerprints = materialize(
        docs.select(*documents.key(), documents.doc_id(), fingerprint)
    )
    groups = materialize_result(_assign_component_ids, fingerprints, radius, max_bucket)
    return fingerprints.join(groups, "fingerprint").select(
        *DOC_KEYS, "doc_id", *groups.columns
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `group_near_duplicates`.

    Ties are broken by the smallest text hash, then by the smallest hash of all columns. Texts
    without words form a single group.
    """
    key_counts = (
        group_near_duplicates(docs, shingle_words, radius)
        .groupBy("group", *DOC_KEYS)
        .count()
    )
    first_per_group = key_counts.groupBy("group").agg(
        F.min(struct(*DOC_KEYS, "count")).alias("first")
    )
    representatives = materialize(first_per_group.select("first.*"))
    matched = documents.join_doc_results(docs, representatives, "inner")
    if representatives.filter("`count` > 1").isEmpty():
        return matched.select("row.*")
    min_hash_row = alias_columns(row="min_by(row, xxhash64(to_json(row)))")
    deduplicated = matched.filter("`count` > 1").groupBy(*DOC_KEYS).agg(*min_hash_row)
    return (
        matched.filter("`count` = 1")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def build_covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Build bit masks such that any two fingerprints within `radius` bits match under at least one.

    This is Pagh's covering family (2016). Each bit gets a nonzero vector of `radius + 1` bits, and
    mask v selects the bits whose vector has an odd dot product with v. For any `radius` bits, some
    v is orthogonal to all their vectors. Every mask includes the bits of `fixed_mask`, which are
    already known to match.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not fixed_mask >> bit & 1]
    vector_by_bit = {bit: vectors[i % len(vectors)] for i, bit in enumerate(free_bits)}
    return [
        fixed_mask % 2**FINGERPRINT_BITS
        | sum(1 << bit for bit in free_bits if (vector_by_bit[bit] & v).bit_count() % 2)
        for v in vectors
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(as_bytes(texts)):
        words = text.lower().split()
        shingle_size = min(shingle_words, len(words))
        shingles = map(
            b" ".join,
            zip(*(islice(words, offset, None) for offset in range(shingle_size))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            batch_bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += batch_bits.reshape(-1, FINGERPRINT_BITS).sum(
                axis=0, dtype=np.uint16
            )
        bits[row] = 2 * bit_counts > len(hashes)
    return np.packbits(bits).view("<i8")


def _assign_component_ids(prints: DataFrame, radius: int, max_bucket: int) -> DataFrame:
    nodes = materialize(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    )
    labels = connected_components(
        _build_near_duplicate_edges(nodes.select("fingerprint"), radius, max_bucket)
    )
    linked_nodes = materialize(
        nodes.join(labels.toDF("fingerprint", "component"), "fingerprint")
    )
    component_ids = materialize(
        linked_nodes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    )
    assignments = linked_nodes.join(component_ids, "component").drop("smallest")
    group_columns = alias_columns(
        group="nvl(component, fingerprint)", component_id="nvl(component_id, smallest)"
    )
    return nodes.join(assignments, "fingerprint", "left").select(
        "fingerprint", *group_columns
    )


def _build_near_duplicate_edges(
    prints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Build edges that span the near-duplicate components, at most one per member of each bucket.

    A bucket larger than `max_bucket` is split with a new covering family over its free bits. Each
    split fixes over half of those bits, which quickly limits the distinct fingerprints per bucket.
    """
    bucket_keys, candidate_dfs = ["mask", "bits"], []
    pending, fixed_masks = with_columns(prints, mask="fingerprint & 0"), [0]
    while fixed_masks:
        refined_masks = [
            np.array(build_covering_masks(radius, mask), np.uint64).view(np.int64)
            for mask in fixed_masks
        ]
        families = prints.sparkSession.createDataFrame(
            pa.table({"mask": fixed_masks, "finer": refined_masks})
        )
        with_masks = pending.join(prepare_lookup(families), "mask")
        entries = with_masks.select("fingerprint", explode("finer").alias("mask"))
        entries = with_columns(entries, bits="fingerprint & mask")
        bucket_sizes = materialize(
            entries.groupBy(*bucket_keys).count().filter("`count` > 1")
        )
        members = materialize(entries.join(bucket_sizes, bucket_keys))
        candidate_dfs.append(members.filter(f"`count` <= {max_bucket}"))
        pending = (
            members.filter(f"`count` > {max_bucket}")
            .select("fingerprint", "mask")
            .distinct()
        )
        masks_to_split = (
            bucket_sizes.filter(f"`count` > {max_bucket}").select("mask").distinct()
        )
        fixed_masks = [row.mask for row in masks_to_split.collect()]

    @arrow_udf("array<long>")
    def find_representatives(buckets: pa.Array) -> pa.Array:
        representatives = [
            _find_bucket_representatives(bucket.values.to_numpy(), radius)
            for bucket in buckets
        ]
        return pa.array(representatives, pa.list_(pa.int64()))

    buckets = (
        union_by_name(candidate_dfs)
        .groupBy(*bucket_keys)
        .agg(collect_set("fingerprint").alias("a"))
    )
    return with_columns(buckets, b=find_representatives("a")).select(
        inline(arrays_zip("a", "b"))
    )


def _find_bucket_representatives(members: np.ndarray, radius: int) -> np.ndarray:
    """Map each fingerprint to the smallest one in its connected component within the bucket."""
    adjacency = np.bitwise_count((members[:, None] ^ members).view(np.uint64)) <= radius
    labels = members
    while True:
        new_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (new_labels == labels).all():
            return labels
        labels = new_labels
