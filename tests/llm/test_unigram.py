"""Test unigram encoding against an exhaustive search and verify lossless round trips."""

import math
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tripgauge.llm import queries, unigram
from tripgauge.sources.tables import create_small_dataframe


@pytest.fixture(scope="module")
def vocabulary():
    return unigram.Vocabulary.load(
        queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )


def make_vocabulary(scores):
    return unigram.Vocabulary(dict(enumerate(scores.items(), 256)), range(256))


@given(st.sets(st.binary(min_size=1, max_size=3), max_size=60), st.binary(max_size=5))
def test_trie_search_matches_brute_force(keys, separator):
    entries = {key: i for i, key in enumerate(keys)}
    text = separator.join(keys)
    matches_by_length = unigram.DoubleArrayTrie.of(entries).matches(
        np.frombuffer(text, np.uint8),
        np.arange(len(text)),
        np.full(len(text), len(text)),
    )
    expected = {
        (start, start + len(key), entries[key])
        for key in keys
        for start in range(len(text))
        if text.startswith(key, start)
    }
    assert {
        match for match_arrays in matches_by_length for match in zip(*match_arrays)
    } == expected


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4), st.floats(-9, -1), max_size=14
    ),
    st.lists(st.text("abé 😀", max_size=14), min_size=1, max_size=4),
)
def test_encode_finds_highest_scoring_segmentation(scores, texts):
    fallback_score = min(scores.values(), default=0) - unigram.FALLBACK_PENALTY
    vocab = make_vocabulary(scores)

    @cache
    def compute_best_score(suffix):
        prefix_scores = {
            n: scores.get(suffix[:n], fallback_score if n == 1 else -math.inf)
            for n in range(1, len(suffix) + 1)
        }
        return max(
            (
                score + compute_best_score(suffix[n:])
                for n, score in prefix_scores.items()
            ),
            default=0,
        )

    encoded = vocab.encode(pa.array(texts))
    for text, token_ids in zip(texts, encoded.to_pylist()):
        total_score = sum(
            vocab.scores[token_id]
            for token_id in token_ids
            if not 0x80 <= token_id < 0xC0
        )
        assert total_score == pytest.approx(
            compute_best_score(text and f" {text}".replace(" ", "▁"))
        )
    assert vocab.decode(encoded).to_pylist() == texts


def test_tie_resolves_to_longer_last_piece_and_unknown_characters_use_byte_fallback():
    vocab = make_vocabulary({"▁": -1.0, "▁a": -2.0, "ab": -2.0, "b": -1.0})
    assert vocab.encode(pa.array(["ab", "é"])).to_pylist() == [
        [256, 258],
        [256, 0xC3, 0xA9],
    ]


@given(st.floats(-9, -1), st.floats(-9, -5), st.floats(-9, -1))
def test_rounding_errors_do_not_affect_tie_breaking(space_score, a_score, aa_score):
    vocab = make_vocabulary(
        {"▁": space_score, "a": a_score, "aa": aa_score, "▁a": -50.0}
    )
    assert vocab.encode(pa.array(["aaaaa"])).to_pylist() == [[256, 257, 258, 258]]


def test_text_without_spaces_is_split_at_boundaries_no_piece_crosses():
    assert unigram._find_segment_bounds(
        np.array([0, 0, 1, 2, 3]), np.array([1, 2, 2, 3, 6]), 6
    ).tolist() == [0, 2, 3, 6]
    vocab = make_vocabulary(
        {"▁": -1.0, "日": -3.0, "本": -3.0, "日本": -4.0, "本語": -2.0, "。": -1.0}
    )
    (token_ids,) = vocab.encode(pa.array(["日本語。日本。" * 100_000])).to_pylist()
    assert token_ids == [256, *[257, 260, 261, 259, 261] * 100_000]


@settings(deadline=None)
@given(st.lists(st.none() | st.text(), min_size=1))
def test_arbitrary_text_round_trips(vocabulary, texts):
    assert (
        vocabulary.decode(vocabulary.encode(pa.array(texts, pa.string()))).to_pylist()
        == texts
    )


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [*EDGE_CASE_TEXTS, "  a  b ", "</s><0x41>", generate_text(1, 500_000), "", ""],
    ],
    ids=len,
)
def test_edge_case_rows_round_trip_through_spark(spark, vocabulary, texts):
    rows = [(i // 2 or None, text) for i, text in enumerate(texts)]
    encoded_df = unigram.with_token_ids(
        with_conflicting_columns(make_documents_df(spark, rows), "ids"), vocabulary
    )
    assert collect_sorted_tuples(
        unigram.with_decoded_text(
            with_conflicting_columns(encoded_df, "text"), vocabulary
        ).drop("ids")
    ) == collect_sorted_tuples(rows)


def test_decode_handles_special_and_invalid_token_ids(spark, vocabulary):
    ids_df = create_small_dataframe(
        spark,
        [([1, 264, 2],), ([264, 0, None, -5, 10**6],), ([3 + 0xC3],)],
        "ids array<int>",
    )
    assert [
        row.text for row in unigram.with_decoded_text(ids_df, vocabulary).collect()
    ] == ["a", "a" + " ⁇ " * 4, "�"]


def test_sentencepiece_decodes_job_output(spark, corpus):
    processor = sentencepiece.SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.SENTENCEPIECE_MODEL)
    )
    docs = queries.read_corpus_table(spark, corpus, "documents")
    rows = queries.encode_pieces(spark, corpus).join(docs, "doc_id").collect()
    assert all(row.round_trip and processor.decode(row.ids) == row.text for row in rows)
    assert sum(row.n_ids for row in rows) <= 1.02 * sum(
        map(len, processor.encode([row.text for row in rows]))
    )
