"""Pack documents into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Documents are only split if they exceed the sequence length. The chunks are hash-partitioned into groups of bounded
size, each with roughly the corpus's length distribution, and each group is packed independently using only the lengths.
"""

from __future__ import annotations

import math
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from tripgauge.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    broadcast_model,
    iter_text_slices,
    yield_and_release_memory,
)
from tripgauge.llm.checkpoints import checkpoint_and_release_shuffles
from tripgauge.llm.shards import with_shard

ID_TYPE = np.dtype("<u4")
# Bytes of text per batched word lookup.
SHARED_TEXT_BYTES = 8 << 20
# Each worker caches token ids for the first words it sees, up to this limit, at about 40 bytes per word.
MAX_CACHED_WORDS = 1_500_000

_WORDS_PER_CALL = 512
_SEPARATOR = " ^ "


class _Encoder:
    """Encodes each text as a whole."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text."""
        return (self._ids_of(text.as_py()) for text in texts)

    def _ids_of(self, text: str) -> np.ndarray:
        # Pass one text at a time, or the library would start its own threads alongside Spark's.
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )


class _WordEncoder(_Encoder):
    """Encodes each distinct word once, then concatenates the cached token ids for each text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        self._separator_ids = self._ids_of(_SEPARATOR)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        word_lists = to_list_array(words.indices, word_lists.offsets)
        ids = self._look_up(words.dictionary)
        return (
            ids.take(word_indices.values).values.to_numpy()
            for word_indices in word_lists
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[start : start + _WORDS_PER_CALL]
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words, self._ids = (
            pa.concat_arrays([self._words, misses])[:MAX_CACHED_WORDS],
            ids[:MAX_CACHED_WORDS],
        )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words as one joined string, which is much faster than one call per word.

        Falls back to per-word calls unless the separator encodes to a single token that none of the words contain.
        """
        ids = self._ids_of(
            pc.binary_join(to_list_array(words, [0, len(words)]), _SEPARATOR)[0].as_py()
            + _SEPARATOR
        )
        word_ends = (
            np.flatnonzero(ids == self._separator_ids[0])
            if len(self._separator_ids) == 1
            else []
        )
        if len(word_ends) != len(words):
            return pa.array(list(map(self._ids_of, words.to_pylist())), self._ids.type)
        return to_list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into chunks of ``capacity`` tokens; the last may be shorter.

    Null or empty text produces one chunk containing only ``end_id``. Every row is chunked, regardless of its ``doc_id``
    or text length. Other columns are ignored, and empty input gives empty output.

    Args:
        tokenizer_file: Path to a ``tokenizers`` JSON file. Only the driver needs access to it.
        by_word: Encode each distinct word once per task, which is several times faster. Only valid if the tokenizer
            discards whitespace and tokenizes each whitespace-separated word independently.

    Returns:
        ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset within the document), ``length`` and
        ``ids`` (token ids packed as binary, one little-endian uint32 each).
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    get_encoder = broadcast_model(
        documents.sparkSession,
        _WordEncoder(tokenizer) if by_word else _Encoder(tokenizer),
    )
    end_token = np.array(end_id, ID_TYPE).tobytes()
    chunk_bytes = capacity * ID_TYPE.itemsize

    def build_chunk_batch(
        doc_ids: pa.Array, encodings: Iterator[np.ndarray]
    ) -> pa.RecordBatch:
        encoded = [
            ids.astype(ID_TYPE).tobytes() + end_token
            for ids in islice(encodings, len(doc_ids))
        ]
        chunk_starts = [
            (row, start)
            for row, ids in enumerate(encoded)
            for start in range(0, len(ids), chunk_bytes)
        ]
        return pa.record_batch(
            {
                "doc_id": doc_ids.take([row for row, _ in chunk_starts]),
                "piece": pa.array(
                    [start // chunk_bytes for _, start in chunk_starts], pa.int32()
                ),
                "ids": [
                    encoded[row][start : start + chunk_bytes]
                    for row, start in chunk_starts
                ],
            }
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[rows]
            for batch in batches
            for rows in iter_text_slices(batch["text"], SHARED_TEXT_BYTES)
        ):
            encodings = get_encoder().encode(texts["text"].fill_null(""))
            yield from (
                build_chunk_batch(texts["doc_id"][rows], encodings)
                for rows in iter_text_slices(texts["text"])
            )

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, piece int, ids binary"
    chunks = documents.select("doc_id", "text").mapInArrow(
        lambda batches: yield_and_release_memory(tokenize_batches(batches)), schema
    )
    return chunks.select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


class _UnpackedPool:
    """Indices of the chunks that haven't been packed yet, grouped by length."""

    def __init__(self, lengths: Sequence[int]) -> None:
        self._length_of = lengths
        self._pieces: dict[int, list[int]] = {}
        self.lengths: list[int] = []
        for chunk_idx in reversed(range(len(lengths))):
            self.put(chunk_idx)

    def put(self, chunk_idx: int) -> None:
        length = self._length_of[chunk_idx]
        if not self._pieces.setdefault(length, []):
            insort(self.lengths, length)
        self._pieces[length].append(chunk_idx)

    def take(self, length: int) -> int:
        if len(self._pieces[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self._pieces[length].pop()

    def longest_within(self, capacity: int) -> int:
        """Return the largest available length that fits in ``capacity``, or 0 if none does."""
        n_fitting = bisect_right(self.lengths, capacity)
        return self.lengths[n_fitting - 1] if n_fitting else 0

    def best_pair_within(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the two chunks that best fill ``capacity``, or an empty tuple if no pair fits.

        Ties go to the pair closest in length.
        """
        best: tuple[int, ...] = ()
        for longer in self.lengths[
            max(bisect_right(self.lengths, capacity // 2) - 1, 0) :
        ]:
            if sum(best) == capacity or longer + self.lengths[0] > capacity:
                break
            shorter = self.longest_within(
                min(capacity - longer, longer - (len(self._pieces[longer]) == 1))
            )
            if shorter and longer + shorter > sum(best):
                best = longer, shorter
        return best


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack chunks into bins and return the chunk indices in each bin.

    Each bin is filled longest first, then its smallest chunk is swapped for two others if that leaves less free space.
    """
    pool, bins = _UnpackedPool(lengths), []
    while pool.lengths:
        current_bin, remaining = [], capacity
        while length := pool.longest_within(remaining):
            current_bin.append(pool.take(length))
            remaining -= length
        smallest = lengths[current_bin[-1]]
        if (
            remaining
            and sum(pair := pool.best_pair_within(remaining + smallest)) > smallest
        ):
            replaced = current_bin.pop()
            current_bin += map(pool.take, pair)
            pool.put(replaced)
        bins.append(current_bin)
    return bins


def pack(
    chunks: DataFrame, *, capacity: int = 2048, group_pieces: int = 50_000
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``, filling sequences contiguously from 0 up to ``capacity``.

    Requires ``doc_id``, ``piece`` and ``length`` columns. Duplicate rows are each packed, and ids may be null. Chunks
    whose length is null, below 1 or above the capacity are kept with a null ``sequence_id`` and ``offset``. Length ties
    are broken by the hash of ``doc_id`` and ``piece``, so distinct chunks give the same sequences regardless of input
    partitioning. Existing ``sequence_id`` and ``offset`` columns are replaced, all others pass through, and empty input
    gives empty output.

    Args:
        group_pieces: Approximate number of chunks per packing group. Each group's last sequence may be underfilled.
    """
    has_valid_length = col("length").between(1, capacity)
    sort_keys = [
        when(has_valid_length, col("length")).alias("length"),
        xxhash64("doc_id", "piece").alias("order"),
    ]
    rows = checkpoint_and_release_shuffles(
        chunks.select(
            *sort_keys,
            monotonically_increasing_id().alias("row_id"),
            struct("*").alias("row"),
        )
    )
    n_groups = max(1, math.ceil(rows.count() / group_pieces))

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("order", "ascending")])
        bins = best_two_fit(group["length"].to_pylist(), capacity)
        packed_indices = np.fromiter(chain.from_iterable(bins), int)
        bin_sizes = [len(members) for members in bins]
        group_offsets = sizes_to_offsets(group["length"].to_numpy()[packed_indices])[
            :-1
        ]
        return pa.table(
            {
                "row_id": group["row_id"].take(packed_indices),
                "sequence_id": np.repeat(
                    np.arange(len(bins)) * n_groups + group["shard"][0].as_py(),
                    bin_sizes,
                ),
                "offset": group_offsets
                - np.repeat(group_offsets[sizes_to_offsets(bin_sizes)[:-1]], bin_sizes),
            }
        )

    sharded = with_shard(
        rows.drop("row").dropna(), col("order"), n_groups, group_pieces
    )
    assignments = sharded.groupBy("shard").applyInArrow(
        pack_group, "row_id long, sequence_id long, offset long"
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in chunks.drop("sequence_id", "offset").columns
    ]
    return rows.join(assignments, "row_id", "left").select(
        *passthrough_columns, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` for each ``sequence_id``, with chunk start ``offsets`` for attention masking."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences = (
        packed.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks)
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("pieces.offset").alias("offsets")
    )
