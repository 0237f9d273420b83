"""SimHash near-deduplication (Charikar, 2002) with pigeonring candidate generation (Qin and Xiao, 2018).

Fingerprints are split into a ring of ``m`` segments. If two are within Hamming distance ``d``, there is a start segment
from which every chain of ``l`` segments differs in at most ``l * d / m`` bits. The shortest chains have a threshold
below one bit, so they serve as bucket keys. Within a bucket, longer chains prune pairs before the full comparison.

Edges are computed only between distinct fingerprints, oversized buckets are split without losing any matching pair,
and each task returns a spanning forest of the edges it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tripgauge.llm.batches import map_texts, to_utf8_bytes
from tripgauge.llm.checkpoints import (
    checkpoint_and_release_shuffles,
    skew_join_aggregates,
)
from tripgauge.llm.columns import let
from tripgauge.llm.components import merge_local_components, find_connected_components

SEED = 42
# Batch sizes for hashing the shingles of a long text and for the vectorized bucket search.
SHINGLE_BATCH = 65_536
BUCKET_BATCH_SIZE = 1024


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in more than half of its XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    n_hashes = 0
    bit_counts = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_hashes += len(batch)
    return int.from_bytes(np.packbits(2 * bit_counts > n_hashes).tobytes(), signed=True)


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words is a
    single shingle. Null or blank texts get fingerprint 0 and are matched like any other. Duplicate input rows produce
    duplicate output rows. The minimum ignores nulls, so ``component_id`` is null only if every id in the group is null.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.

    Args:
        max_distance: Maximum Hamming distance at which two fingerprints match, from 0 to 31.
        bucket_rows: Maximum number of fingerprints compared pairwise in one bucket. Does not affect the results.
    """
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "shingle_words must be at least 1, and max_distance from 0 to 31"
        )

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(
                [fingerprint(text, shingle_words) for text in to_utf8_bytes(texts)],
                pa.int64(),
            )
            for texts in batches
        )

    doc_fingerprints = checkpoint_and_release_shuffles(
        documents.select(
            "doc_id",
            map_texts("text", compute_fingerprints, "long").alias("fingerprint"),
        )
    )
    distinct = checkpoint_and_release_shuffles(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components = find_connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance, bucket_rows)
    )
    with_root = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = checkpoint_and_release_shuffles(
        with_root.withColumn("root", coalesce("root", "fingerprint"))
    )
    groups = skew_join_aggregates(
        with_root,
        with_root.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    return doc_fingerprints.join(
        checkpoint_and_release_shuffles(groups), "fingerprint"
    ).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate documents, keeping the row with the minimum id in each :func:`find_near_duplicate_groups` group.

    Null ids sort last. Exactly one row is kept per group, even if ids tie. All columns are preserved and may have any
    name. Empty input produces empty output.
    """
    dedup_key = struct(col("doc_id").isNull(), "doc_id", xxhash64("text"))
    keyed = documents.select(dedup_key.alias("doc_id"), struct("*").alias("row"))
    groups = find_near_duplicate_groups(
        keyed.select("doc_id", "row.text"),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    canonical_ids = checkpoint_and_release_shuffles(
        groups.filter(col("doc_id") == col("component_id")).select("doc_id")
    )
    return (
        keyed.join(canonical_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select("row.*")
    )


def build_chain_masks(max_distance: int) -> np.ndarray:
    """Return chain bitmasks indexed by ``[start segment, length - 1]``. Two-segment chains must match exactly."""
    n_segments = 2 * max_distance + 1
    segment_masks = np.array(
        [bits.sum() for bits in np.array_split(1 << np.arange(64), n_segments)]
    )
    return np.array(
        [
            np.bitwise_or.accumulate(np.roll(segment_masks, -start))
            for start in range(n_segments)
        ]
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return edges (``node``, ``other``) between distinct fingerprints that span each component of the match graph."""
    masks = build_chain_masks(max_distance)
    bucket_keys = array(
        *[
            col("fingerprint").bitwiseAND(int(chain_masks[:2][-1]))
            for chain_masks in masks
        ]
    )
    members = fingerprints.select(
        "fingerprint", posexplode(bucket_keys).alias("start", "bucket")
    )
    # A bucket with more than 2 ** max_distance fingerprints always has enough varying bits to be split.
    buckets = _split_oversized_buckets(
        members, max_distance + 1, max(bucket_rows, 2**max_distance)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), BUCKET_BATCH_SIZE):
                yield _find_edges_within_buckets(
                    batch[offset : offset + BUCKET_BATCH_SIZE], masks, max_distance
                )

    return buckets.mapInArrow(find_edges, "node long, other long")


def _split_oversized_buckets(
    members: DataFrame, n_parts: int, bucket_rows: int
) -> DataFrame:
    """Split oversized buckets, returning ``start`` and ``fingerprints`` for buckets of 2 to ``bucket_rows`` members.

    The bits that vary within an oversized bucket are split into ``n_parts`` masks, one more than the maximum Hamming
    distance. Matching fingerprints agree under at least one mask, so each mask is used to key smaller buckets.
    """
    finished_dfs = []
    bucket_cols = ["start", "bucket"]
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = members.groupBy(bucket_cols).agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        split_masks = when(
            col("size") > bucket_rows, _split_bits_round_robin(col("varying"), n_parts)
        )
        split_plan = bucket_stats.filter(col("size") > 1).select(
            *bucket_cols, split_masks.alias("parts")
        )
        with_masks = checkpoint_and_release_shuffles(
            skew_join_aggregates(members, split_plan, bucket_cols)
        )
        finished_dfs.append(with_masks.filter(col("parts").isNull()))
        if not with_masks.agg(count("parts")).first()[0]:
            break
        members = with_masks.withColumn("part", explode("parts"))
        sub_bucket_key = xxhash64(
            "bucket", "part", col("fingerprint").bitwiseAND(col("part"))
        )
        members = members.select("fingerprint", "start", sub_bucket_key.alias("bucket"))
    final_members = reduce(lambda acc, df: acc.union(df), finished_dfs)
    return (
        final_members.groupBy(bucket_cols)
        .agg(collect_list("fingerprint").alias("fingerprints"))
        .drop("bucket")
    )


def _split_bits_round_robin(bits: Column, n_parts: int) -> Column:
    """Distribute the set bits round-robin across ``n_parts`` masks."""
    single_bit_masks = F.filter(
        lit(1 << np.arange(64)), lambda bit: bit.bitwiseAND(bits) != 0
    )

    def build_mask(set_bits: Column, part_idx: int) -> Column:
        part_bits = F.filter(set_bits, lambda _, i: i % n_parts == part_idx)
        return aggregate(
            part_bits, lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    return let(
        single_bit_masks,
        lambda set_bits: array(*[build_mask(set_bits, i) for i in range(n_parts)]),
    )


def _find_edges_within_buckets(
    buckets: pa.RecordBatch, masks: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each bucket by increasing offset, and return a spanning forest of the matches."""
    members = buckets["fingerprints"].flatten().to_numpy()
    sizes = buckets["fingerprints"].value_lengths().to_numpy()
    start_segments = np.repeat(buckets["start"].to_numpy(), sizes)
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    distinct, nodes = np.unique(members, return_inverse=True)
    labels = np.arange(len(distinct))
    pending = np.arange(len(members))
    offset = 1
    while len(pending := pending[pending + offset < bucket_ends[pending]]):
        candidates = pending
        # The last chain covers all segments with a threshold of max_distance, so it is the full Hamming check.
        for length in range(min(3, len(masks)), len(masks) + 1):
            diff_bits = (members[candidates] ^ members[candidates + offset]) & masks[
                start_segments[candidates], length - 1
            ]
            candidates = candidates[
                np.bitwise_count(diff_bits.view(np.uint64))
                <= length * max_distance // len(masks)
            ]
        if len(candidates):
            labels = merge_local_components(
                labels, nodes[candidates], nodes[candidates + offset]
            )
        offset += 1
    non_roots = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.record_batch(
        {"node": distinct[non_roots], "other": distinct[labels[non_roots]]}
    )
