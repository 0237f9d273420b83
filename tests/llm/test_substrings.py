"""Test the FM-index and substring deduplication against brute-force implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql
from tripgauge.llm import queries, queries_sql, substrings
from tripgauge.llm.batches import sizes_to_offsets
from tripgauge.llm.fm_index import FMIndex, WaveletTree


def assert_matches_brute_force(spark, rows, window, **options):
    words_per_doc = [(text or "").encode().split() for _, text in rows]
    ngrams_per_doc = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_per_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    expected = []
    for (doc_id, _), words, ngrams in zip(rows, words_per_doc, ngrams_per_doc):
        removed_indices = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        expected.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed_indices],
                len(words),
                len(removed_indices),
            )
        )
    deduped_rows = substrings.remove_duplicate_substrings(
        make_documents_df(spark, rows), window=window, **options
    ).collect()
    actual = [
        (row.doc_id, (row.text or "").encode().split(), row.n_words, row.n_removed)
        for row in deduped_rows
    ]
    assert collect_sorted_tuples(actual) == collect_sorted_tuples(expected)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", min_size=1, max_size=14), st.integers(1, 3)),
        min_size=1,
        max_size=7,
    )
)
def test_matching_statistics_return_longest_match_lengths(passages):
    texts, min_counts = zip(*passages)
    counts = Counter(
        text[i:j] for text in texts for j in range(len(text) + 1) for i in range(j)
    )
    expected = [
        max(
            n
            for n in range(len(text) - start + 1)
            if not n or counts[text[start : start + n]] >= min_count
        )
        for text, min_count in passages
        for start in range(len(text))
    ]
    symbols = np.unique(list("".join(texts)), return_inverse=True)[1] + 1
    offsets = sizes_to_offsets([len(text) for text in texts])
    assert (
        FMIndex(symbols, offsets)
        .matching_statistics(symbols, offsets, np.array(min_counts))
        .tolist()
        == expected
    )


def test_wavelet_tree_ranks_correctly_with_size_near_entropy():
    sequence = np.unique(
        np.random.default_rng(1).zipf(1.5, 20_000), return_inverse=True
    )[1]
    tree = WaveletTree(sequence)
    probabilities = np.bincount(sequence) / len(sequence)
    assert (
        64 * len(tree.bits.words) / len(sequence)
        < -(probabilities * np.log2(probabilities)).sum() + 1
        < np.log2(len(probabilities))
    )
    positions = tree.sorted_positions(sequence, np.arange(len(sequence))[None])[0]
    assert (positions == np.argsort(np.argsort(sequence, kind="stable"))).all()


@pytest.mark.parametrize(
    "window, vocabulary, shard_words",
    [(1, 9000, 500), (5, 6, 500), (13, 2, 300), (35, 50, 2000)],
)
def test_deduplication_matches_brute_force(spark, window, vocabulary, shard_words):
    rng = random.Random(window)
    source_words = generate_text(0, 300, vocabulary).split()

    def generate_passage():
        start = rng.randrange(250)
        length = rng.choice([3, window - 1, window, window + 1, 70])
        return (
            " ".join(source_words[start : start + length])
            + " "
            + generate_text(rng.random(), 20, vocabulary)
        )

    rows = [
        (doc_id, "\n".join(generate_passage() for _ in range(doc_id % 4)))
        for doc_id in range(100)
    ]
    assert_matches_brute_force(spark, rows, window, shard_words=shard_words)


def test_shard_size_is_bounded_with_duplicate_texts_rows_and_lines(spark, monkeypatch):
    original_search = substrings._search

    def search_with_size_check(shard, window):
        if sum(shard["length"].to_pylist()) > 4 * 1500:
            raise MemoryError("A shard is far larger than asked for")
        return original_search(shard, window)

    monkeypatch.setattr(substrings, "_search", search_with_size_check)
    line = generate_text("line", 25)
    passage = generate_text("passage", 60)
    duplicate_text = generate_text("copy", 100)
    texts = [
        f"{generate_text(i, 40)} {(line, passage)[i % 2]} {generate_text(i + 1000, 40)}"
        for i in range(600)
    ] + [duplicate_text] * 300
    duplicate_rows = [(None, generate_text("row", 100))] * 500
    assert_matches_brute_force(
        spark, [*enumerate(texts), *duplicate_rows], 35, shard_words=1500
    )


def test_edge_case_rows_match_brute_force(spark):
    duplicate_text = generate_text(1, 40)
    long_text = generate_text(2, 150_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, duplicate_text),
        (10, duplicate_text),
        (10, generate_text(3, 40)),
        (None, generate_text(4, 40)),
    ]
    rows += [
        (None, long_text),
        (11, long_text[-400:]),
        (12, "la " * 36),
        (13, "do " * 35),
        (14, "re mi " * 20_000),
    ]
    assert_matches_brute_force(spark, rows, 35)


def test_removes_only_duplicate_spans_and_their_whitespace(spark):
    docs = make_documents_df(
        spark,
        [(1, " é\n\na b\tc\nend\n"), (2, "a  b c"), (3, " left\r\nalone "), (4, None)],
    )
    deduped_df = substrings.remove_duplicate_substrings(
        with_conflicting_columns(docs, "key", "row", "spans", "n_words"), window=3
    )
    assert collect_sorted_tuples(
        deduped_df.select(
            "doc_id", "text", "n_words", "removed.start", "removed.end", "row"
        )
    ) == [
        (1, " é\n\nend\n", 5, [1], [4], "extra"),
        (2, "", 3, [0], [3], "extra"),
        (3, " left\r\nalone ", 2, [], [], "extra"),
        (4, None, 0, [], [], "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        substrings.remove_duplicate_substrings(make_documents_df(spark, [])).count()
        == 0
    )


def test_job_matches_reference_sql(spark, corpus):
    assert_matches_sql(
        queries.remove_repeated_passages(spark, corpus),
        queries_sql.WORDS_OUTSIDE_REPEATS,
        corpus,
    )
