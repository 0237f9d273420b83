"""Substring deduplication: remove every word sequence that also occurs elsewhere, using one FM-index per shard.

Querying every shard with every document would be quadratic, so text is sharded by content. The *anchor* of a window is
its minimizer, the minimum hash of its word n-grams (Roberts et al., 2004). Equal windows have equal anchors, and
adjacent windows usually share one, so a document splits into overlapping *passages* that each belong to a single shard.

Three optimisations keep shards small. Passages with a unique anchor can't repeat and are filtered out. Identical
passages are deduplicated by anchor and 64-bit digest, and shuffled once with their count. Passages with a skewed
anchor, such as a line found on a third of all pages, are processed again with the hash of each window as its anchor.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    inline,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tripgauge.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    iter_text_slices,
    yield_and_release_memory,
    to_utf8_bytes,
)
from tripgauge.llm.checkpoints import (
    checkpoint_and_release_shuffles,
    skew_join_aggregates,
)
from tripgauge.llm.columns import words
from tripgauge.llm.fm_index import FMIndex

ANCHOR_WORDS = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_PATTERN = re.compile(rb"\S+")
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_CLEANED_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(_SPAN_TYPE),
    }
)


def remove_duplicate_substrings(
    documents: DataFrame, *, window: int = 35, shard_words: int = 400_000
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also occurs at another position in any document.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input, and all
    occurrences are removed. Each word is removed with its trailing whitespace; the rest of the text is unchanged.
    Null text stays null and has zero words. All rows are kept regardless of ``doc_id``, and duplicate rows count as
    duplicate text. Texts are never truncated, those shorter than a window are unchanged, and empty input stays empty.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed``, the ``[start, end)`` ranges of word indices.
    Existing columns with those names are overwritten, and all others pass through.

    Args:
        shard_words: Target number of words per index. A task needs about 150 bytes per word.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    key = _key(xxhash64("doc_id"), xxhash64("text"))
    texts = documents.select(key, "text", lit(1).alias("copies"))
    spans = _find_duplicate_spans(texts, window, min(ANCHOR_WORDS, window), shard_words)
    spans_by_text = checkpoint_and_release_shuffles(
        spans.groupBy("key").agg(
            sort_array(collect_set(struct("start", "end"))).alias("spans")
        )
    )

    @arrow_udf(
        "text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"
    )
    def clean_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return yield_and_release_memory(
            pa.array(
                map(
                    _remove_spans,
                    batch_texts[rows].to_pylist(),
                    batch_spans[rows].to_pylist(),
                ),
                _CLEANED_TEXT_TYPE,
            )
            for batch_texts, batch_spans in batches
            for rows in iter_text_slices(batch_texts)
        )

    joined = documents.select(key, struct("*").alias("row")).join(
        spans_by_text, "key", "left"
    )
    cleaned = joined.select("row", clean_batches("row.text", "spans").alias("cleaned"))
    columns = {name.lower(): col("row")[name].alias(name) for name in documents.columns}
    return cleaned.select(
        *(
            columns
            | {
                name: col("cleaned")[name].alias(name)
                for name in _CLEANED_TEXT_TYPE.names
            }
        ).values()
    )


def _key(first: Column, second: Column) -> Column:
    """Build the composite join key that identifies a text."""
    return struct(first.alias("first"), second.alias("second")).alias("key")


def _find_duplicate_spans(
    texts: DataFrame, window: int, anchor_words: int, shard_words: int
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of the word spans covering duplicate windows. Spans may overlap."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        )
        return yield_and_release_memory(
            _split_into_passages(rows, window, anchor_words) for rows in slices
        )

    schema = "key struct<first: long, second: long>, copies int, start int, length int, anchor long, digest long"
    occurrences = checkpoint_and_release_shuffles(
        texts.mapInArrow(split_batches, schema)
    )
    repeated_anchors = (
        occurrences.groupBy("anchor")
        .agg(F.sum("copies").alias("uses"))
        .filter(col("uses") > 1)
    )
    is_skewed = lit(anchor_words < window) & (col("uses") * 2 * window > shard_words)
    occurrences = checkpoint_and_release_shuffles(
        skew_join_aggregates(
            occurrences,
            repeated_anchors.select("anchor", is_skewed.alias("is_crowded")),
            "anchor",
        )
    )

    passages = checkpoint_and_release_shuffles(
        _deduplicate_passages(occurrences, texts)
    )
    # Duplicate input rows produce duplicate passages. distinct() shuffles the text, so only run it when needed.
    if passages.groupBy("anchor", "digest").count().filter(col("count") > 1).count():
        passages = checkpoint_and_release_shuffles(passages.distinct())
    word_counts_by_skew = dict(
        passages.groupBy("is_crowded").agg(F.sum("length")).collect()
    )
    n_shards = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(word_counts_by_skew.get(False, 0) / shard_words),
    )
    shard = pmod(xxhash64("anchor"), lit(n_shards))
    shards = (
        passages.filter(~col("is_crowded")).withColumn("shard", shard).groupBy("shard")
    )
    spans = shards.applyInArrow(
        lambda rows: _search(rows, window),
        "anchor long, digest long, start int, end int",
    )
    passage_key = _key(col("anchor"), col("digest"))
    spans = checkpoint_and_release_shuffles(spans.select(passage_key, "start", "end"))
    if True in word_counts_by_skew:
        skewed_passages = passages.filter("is_crowded").select(
            passage_key, "text", "copies"
        )
        spans = spans.unionByName(
            checkpoint_and_release_shuffles(
                _find_duplicate_spans(skewed_passages, window, window, shard_words)
            )
        )

    passage_offsets = occurrences.select(
        col("key").alias("text_key"), col("start").alias("offset"), passage_key
    )
    return passage_offsets.join(spans, "key").select(
        col("text_key").alias("key"),
        *[(col("offset") + col(name)).alias(name) for name in ("start", "end")],
    )


def _deduplicate_passages(places: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each distinct passage with its ``text``, extracted from one occurrence, and ``copies``, capped at 2."""
    distinct_passages = places.groupBy("anchor", "digest", "is_crowded", "length").agg(
        least(F.sum("copies"), lit(2)).cast("int").alias("copies"),
        F.min(struct("key", "start")).alias("place"),
    )
    passage_struct = struct(
        "anchor", "digest", "is_crowded", "length", "copies", "place.start"
    )
    passages_by_text = distinct_passages.groupBy("place.key").agg(
        collect_list(passage_struct).alias("wanted")
    )
    tokenized = (
        texts.select("key", "text")
        .join(passages_by_text, "key")
        .select(words("text").alias("words"), "wanted")
    )
    text = array_join(F.slice("words", col("start") + 1, col("length")), " ")
    return (
        tokenized.select("words", inline("wanted"))
        .withColumn("text", text)
        .drop("words", "start")
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_into_passages(
    texts: pa.RecordBatch, window: int, anchor_words: int
) -> pa.RecordBatch:
    """Split texts into passages: runs of consecutive windows that share an anchor position."""
    tokenized = [text.split() for text in to_utf8_bytes(texts["text"])]
    offsets = sizes_to_offsets([len(tokens) for tokens in tokenized])
    word_hashes = np.pad(
        np.fromiter(map(xxh3_64_intdigest, chain.from_iterable(tokenized)), np.uint64),
        (0, window),
    )
    ngram_hashes = np.zeros(len(word_hashes) - anchor_words + 1, np.uint64)
    for shift in range(anchor_words):
        ngram_hashes = (
            ngram_hashes + word_hashes[shift : shift + len(ngram_hashes)]
        ) * _HASH_MULTIPLIER
    anchors = _sliding_minima(ngram_hashes, window - anchor_words + 1)

    is_passage_start = np.concatenate(
        [
            [True],
            (anchors[1:] != anchors[:-1])
            | (anchors == ngram_hashes[: len(anchors)])[:-1],
        ]
    )
    is_passage_start[offsets] = True
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0)
    )
    first_windows = np.flatnonzero(is_passage_start[window_starts])
    starts = window_starts[first_windows]
    lengths = np.diff(first_windows, append=len(window_starts)) + window - 1
    digests = (
        xxh3_64_intdigest(word_hashes[start:end])
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    return pa.record_batch(
        {
            "key": texts["key"].take(text_indices),
            "copies": texts["copies"].take(text_indices),
            "start": (starts - offsets[text_indices]).astype(np.int32),
            "length": lengths.astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "digest": np.fromiter(digests, np.uint64).view(np.int64),
        }
    )


def _search(passages: pa.Table, window: int) -> pa.Table:
    """Match a shard's passages against their own FM-index and return duplicate spans of at least ``window`` words."""
    tokenized = pc.split_pattern(passages["text"].combine_chunks(), " ")
    symbols = tokenized.flatten().dictionary_encode().indices.to_numpy() + 1
    offsets = sizes_to_offsets(tokenized.value_lengths().to_numpy())
    # Every passage matches itself. That is enough if it has multiple copies; otherwise a second match is required.
    min_occurrences = np.where(passages["copies"].to_numpy() > 1, 1, 2)
    match_lengths = FMIndex(symbols, offsets).matching_statistics(
        symbols, offsets, min_occurrences
    )

    starts = np.flatnonzero(
        (match_lengths >= window) & (np.diff(match_lengths, prepend=0) >= 0)
    )
    passage_indices = np.searchsorted(offsets, starts, side="right") - 1
    return pa.table(
        {
            "anchor": passages["anchor"].take(passage_indices),
            "digest": passages["digest"].take(passage_indices),
            "start": (starts - offsets[passage_indices]).astype(np.int32),
            "end": (starts - offsets[passage_indices] + match_lengths[starts]).astype(
                np.int32
            ),
        }
    )


def _remove_spans(
    text: str | None, spans: list[dict[str, int]] | None
) -> tuple[str | None, int, int, list[dict[str, int]]]:
    """Remove sorted word spans. Return the cleaned text, original word count, removed word count and merged spans."""
    data = (text or "").encode()
    if not spans:
        return text, len(data.split()), 0, []
    merged = spans[:1]
    for span in spans:
        if span["start"] > merged[-1]["end"]:
            merged.append(span)
        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
    word_offsets = [*map(re.Match.start, _WORD_PATTERN.finditer(data)), len(data)]
    bounds = [
        0,
        *(word_offsets[span[field]] for span in merged for field in ("start", "end")),
        len(data),
    ]
    cleaned = b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
    return (
        cleaned.decode(),
        len(word_offsets) - 1,
        sum(span["end"] - span["start"] for span in merged),
        merged,
    )
