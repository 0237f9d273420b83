"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Text is segmented into the pieces with the highest total log score: a double-array trie (Aoe, 1989) finds the candidate
pieces at each character, and the Viterbi algorithm selects the best path through them. Out-of-vocabulary characters use
byte fallback. Text is not normalised, so encoding and decoding round-trip losslessly.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tripgauge.llm.batches import (
    to_list_array,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
    broadcast_model,
    to_utf8_bytes,
)

SPACE_MARKER = "▁"
UNKNOWN_TEXT = " ⁇ "
# A byte-fallback character scores this much lower than the rarest piece.
FALLBACK_PENALTY = 10.0
# Scores are quantised to this step so that sums are exact and ties don't depend on summation order.
SCORE_STEP = 2.0**-24

_NONE = -1


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where a node's child for a byte is at ``base[node] + byte``, provided ``check[child] == node``."""

    base: np.ndarray
    check: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie, assigning each node the first base with free slots for all its children. The root is node 0."""
        used = bytearray(b"\1" + bytes(512))
        base = {}
        check = {}
        values = {}
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                values[node] = entries[keys.pop(0)]
            if not keys:
                continue
            branches = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            first_byte = keys[0][depth]
            offset = used.find(0, first_byte) - first_byte
            while any(used[offset + byte] for byte in branches):
                offset = used.find(0, offset + first_byte + 1) - first_byte
            used.extend(bytes(max(0, offset + 768 - len(used))))
            base[node] = offset
            for byte, child_keys in branches.items():
                used[offset + byte], check[offset + byte] = 1, node
                queue.append((offset + byte, depth + 1, child_keys))

        def to_dense(sparse: Mapping[int, int], fill_value: int) -> np.ndarray:
            return np.array(
                [sparse.get(slot, fill_value) for slot in range(len(used))], np.int32
            )

        return DoubleArrayTrie(
            to_dense(base, 0), to_dense(check, _NONE), to_dense(values, _NONE)
        )

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield starts, ends and values of the keys matching ``data`` at each start up to its limit, shortest first."""
        nodes = np.zeros(len(starts), np.int32)
        ends = starts
        while len(starts):
            children = self.base[nodes] + data[ends]
            ends = ends + 1
            exists = self.check[children] == nodes
            values = self.values[children]
            matched = np.flatnonzero(exists & (values != _NONE))
            active = np.flatnonzero(exists & (ends < limits))
            yield starts[matched], ends[matched], values[matched]
            nodes = children[active]
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]


class Vocabulary:
    """A vocabulary of pieces with log scores, plus 256 byte-fallback tokens.

    Args:
        pieces: Mapping from token id to piece and log score. Pieces use :data:`SPACE_MARKER` for spaces.
        byte_ids: The token id of each byte.
        control_ids: Ids that decode to an empty string. Any other id that is neither a piece nor a byte is unknown.
    """

    def __init__(
        self,
        pieces: Mapping[int, tuple[str, float]],
        byte_ids: Sequence[int],
        control_ids: Sequence[int] = (),
    ) -> None:
        if len(set(byte_ids)) != 256:
            raise ValueError("Byte fallback needs an id for each of the 256 bytes")
        # The trie stores real spaces, so a literal marker in the input matches no piece and round-trips as bytes.
        bytes_by_id = {
            token_id: piece.replace(SPACE_MARKER, " ").encode()
            for token_id, (piece, _) in pieces.items()
        }
        self._trie = DoubleArrayTrie.of(
            {piece: token_id for token_id, piece in bytes_by_id.items()}
        )
        self._splits_at_words = not any(
            b" " in piece.lstrip(b" ") for piece in bytes_by_id.values()
        )
        self._byte_ids = np.array(byte_ids, np.int32)

        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        } | dict.fromkeys(control_ids, b"")
        # A trailing sentinel entry holds the text for unknown ids and the byte-fallback score.
        self._spellings = pa.array(
            [
                bytes_by_id.get(token_id, UNKNOWN_TEXT.encode())
                for token_id in range(max(bytes_by_id) + 2)
            ]
        )
        scores = [score for _, score in pieces.values()]
        self.scores = np.full(
            len(self._spellings), min(scores, default=0) - FALLBACK_PENALTY
        )
        self.scores[list(pieces)] = scores
        self.scores = np.round(self.scores / SCORE_STEP) * SCORE_STEP

    @staticmethod
    def load(model_file: str) -> Vocabulary:
        """Load a SentencePiece model with byte fallback.

        BPE models store integer ranks instead of log scores, so their pieces are scored by Zipf's law in id order.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        all_ids = range(len(model))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = [
            token_id
            for token_id in all_ids
            if not any(check(token_id) for check in special_checks)
        ]
        scores = np.array(model.get_score(piece_ids))
        if (scores == scores.round()).all():
            zipf_weights = 1 / np.arange(1, len(piece_ids) + 1)
            scores = np.log(zipf_weights / zipf_weights.sum())
        return Vocabulary(
            dict(zip(piece_ids, zip(model.id_to_piece(piece_ids), scores.tolist()))),
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)],
            [token_id for token_id in all_ids if model.is_control(token_id)],
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. If no piece crosses a word boundary, each distinct word is segmented once."""
        prefixed = [text and b" " + text for text in to_utf8_bytes(texts)]
        data = b"".join(prefixed)
        text_offsets = sizes_to_offsets([len(text) for text in prefixed])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1] & self._splits_at_words
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        words = words.dictionary_encode()
        ids_per_word = self._best_paths(words.dictionary).take(words.indices)
        offsets = ids_per_word.offsets.take(np.searchsorted(word_offsets, text_offsets))
        return pa.ListArray.from_arrays(
            offsets, ids_per_word.values, mask=texts.is_null()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, stripping the leading space added during encoding."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
        token_bytes = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        joined = pc.binary_join(
            to_list_array(
                token_bytes,
                sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
            ),
            b"",
        )
        texts = [
            text.removeprefix(b" ").decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _lattice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and piece id of every lattice edge within the words. Byte-fallback edges have id -1."""
        char_starts = np.flatnonzero(data & 0xC0 != 0x80).astype(np.int32)
        char_ends = np.zeros(len(data), np.int32)
        char_ends[char_starts] = np.append(char_starts, len(data))[1:]
        edges = list(
            self._trie.matches(
                data, char_starts, np.repeat(offsets[1:], np.diff(offsets))[char_starts]
            )
        )
        for starts, ends, _ in edges[:4]:
            char_ends[starts[char_ends[starts] == ends]] = 0
        fallback_starts = np.flatnonzero(char_ends)
        edges.append(
            (
                fallback_starts,
                char_ends[fallback_starts],
                np.full(len(fallback_starts), _NONE),
            )
        )
        return tuple(np.concatenate(arrays, dtype=np.int32) for arrays in zip(*edges))

    def _best_paths(self, words: pa.Array) -> pa.ListArray:
        """Run Viterbi, vectorised across all segments. Ties go to the path with the longer last piece."""
        data = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
        offsets = sizes_to_offsets(pc.binary_length(words).to_numpy())
        starts, ends, piece_ids = self._lattice(data, offsets)
        bounds = _find_segment_bounds(starts, ends, len(data))
        sizes = np.diff(bounds)
        depths = (starts - np.repeat(bounds[:-1], sizes)[starts]).astype(
            np.min_scalar_type(sizes.max(initial=0))
        )

        # Edges starting at the same offset within their segments have distinct ends, so they can be relaxed together.
        best_scores = np.full(len(data) + 1, -np.inf)
        backpointers = np.zeros(len(data) + 1, np.int32)
        edges_by_depth = np.argsort(depths, kind="stable")
        for start, stop in pairwise(
            np.unique(sizes_to_offsets(np.bincount(depths))).tolist()
        ):
            edges = edges_by_depth[start:stop]
            path_scores = self.scores[piece_ids[edges]] + (
                best_scores[starts[edges]] if start else 0
            )
            is_better = path_scores > best_scores[ends[edges]]
            edges = edges[is_better]
            best_scores[ends[edges]], backpointers[ends[edges]] = (
                path_scores[is_better],
                edges,
            )

        on_best_path = np.zeros(len(starts), bool)
        positions = bounds[1:]
        while len(positions):
            edges = backpointers[positions]
            on_best_path[edges], positions = True, starts[edges[depths[edges] > 0]]
        ids = np.full(len(data), _NONE, np.int32)
        is_fallback = on_best_path & (piece_ids == _NONE)
        ids[starts[on_best_path]] = piece_ids[on_best_path]
        fallback_positions = concat_ranges(
            starts[is_fallback], ends[is_fallback] - starts[is_fallback]
        )
        ids[fallback_positions] = self._byte_ids[data[fallback_positions]]
        return to_list_array(ids[ids != _NONE], sizes_to_offsets(ids != _NONE)[offsets])


def _find_segment_bounds(
    starts: np.ndarray, ends: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return the positions that no edge crosses. Every path visits them, so segments can be solved independently.

    This keeps the number of Viterbi iterations low for scripts without spaces, where a whole text is one word.
    """
    max_ends = np.zeros(n_bytes + 1, np.int32)
    np.maximum.at(max_ends, starts + 1, ends)
    return np.flatnonzero(np.maximum.accumulate(max_ends) <= np.arange(n_bytes + 1))


def with_token_ids(
    documents: DataFrame, vocabulary: Vocabulary, *, verify: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``. Null text gives null, and empty text gives an empty array.

    Texts can be any length. Ties go to the encoding with the longer last piece. All rows are kept, including
    duplicates, and empty input stays empty. An existing ``ids`` column is overwritten, and all others pass through.

    With ``verify``, each task also decodes its ids, and ``round_trip`` indicates whether the result matches ``text``.
    """
    get_vocabulary = broadcast_model(documents.sparkSession, vocabulary)

    def encode(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_vocab = get_vocabulary()
        for texts in slices:
            ids = local_vocab.encode(texts)
            round_trip_ok = (
                pc.equal(local_vocab.decode(ids), texts)
                if verify
                else pa.nulls(len(texts), pa.bool_())
            )
            yield pa.StructArray.from_arrays(
                [ids, round_trip_ok.fill_null(True)], ["ids", "round_trip"]
            )

    encoded = map_texts("text", encode, "ids array<int>, round_trip boolean")
    return documents.withColumns(
        {name: encoded[name] for name in (["ids", "round_trip"] if verify else ["ids"])}
    )


def with_decoded_text(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``text``, decoded from ``ids`` with space markers as spaces. A null array gives null. All rows are kept.

    Control ids decode to an empty string, null and unknown ids to :data:`UNKNOWN_TEXT`, and invalid UTF-8 to U+FFFD.
    """
    get_vocabulary = broadcast_model(encoded.sparkSession, vocabulary)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(get_vocabulary().decode, batches)

    return encoded.withColumn("text", decode("ids"))
