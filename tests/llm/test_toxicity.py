"""Test toxicity scoring. All insults are synthetic test data."""

import math

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tripgauge.llm import queries, toxicity
from tripgauge.sources.tables import create_small_dataframe

WEIGHTS = {"idiot*": 2, "idio+": 1, "dumb+": 1, "loser": 1, "trash": 1, "shut up": 1}


def get_matched_terms(text):
    return set(
        toxicity.LexiconMatcher(
            toxicity.Lexicon(WEIGHTS, exceptions=["trash can", "idiot proof"])
        ).densities(text)
    )


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "text, term",
    [
        ("You IDIOTS!", "idiot*"),
        ("1d10t", "idiot*"),
        ("id!ot", "idiot*"),
        ("іdіоt", "idiot*"),
        ("ｉｄｉｏｔ", "idiot*"),
        ("id\u200biot", "idiot*"),
        ("l0$3r!!!", "loser"),
        ("1oser", "loser"),
        ("loser$$$", "loser"),
        ("dumbo", "dumb+"),
        ("tr@sh", "trash"),
        ("shut,\n up", "shut up"),
        ("trash in the trash can", "trash"),
    ],
)
def test_matches_obfuscated_terms(text, term):
    assert get_matched_terms(text) == {term}


@pytest.mark.parametrize(
    "text",
    ["closer", "trashed", "the Trash-Can", "idiot proof", "shut it up", "dumb", "1053"],
)
def test_harmless_text_has_no_matches(text):
    assert get_matched_terms(text) == set()


def test_weights_are_summed_and_normalised_by_length(spark):
    docs = make_documents_df(
        spark, [(1, "bad worse bad " + "fine " * 297), (2, "fine " * 159_899 + "worse")]
    )
    scored_df = toxicity.with_toxicity(
        docs, toxicity.Lexicon({"bad": 1.0, "worse": 4.0}, bias=-2.0)
    ).orderBy("doc_id")
    log_odds = [math.log(row.score / (1 - row.score)) for row in scored_df.collect()]
    assert log_odds == pytest.approx([-2 + 6 / 2, -2 + 4 / 40])


@pytest.mark.parametrize(
    "lexicon", [toxicity.Lexicon({"bad": 1.0}, 0.0), toxicity.Lexicon({}, 0.0, ())]
)
def test_edge_case_rows_get_baseline_score(spark, lexicon):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (9, "fine"), (9, "fine")]
    scored_df = toxicity.with_toxicity(
        with_conflicting_columns(make_documents_df(spark, rows), "score", "toxic"),
        lexicon,
    )
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        (*row, 0.5, "extra") for row in rows
    )


def test_learns_stem_from_word_variants(spark):
    suffixes = [consonant + vowel for consonant in "bcdfg" for vowel in "aeiou"]
    texts = [
        f"they said {stem}{suffix} to us"
        for suffix in suffixes
        for stem in ("grumb", "flow", "tree", "hill")
    ]
    docs = make_documents_df(
        spark,
        [
            *enumerate(texts),
            *enumerate(EDGE_CASE_TEXTS, 200),
            (None, "grumbs"),
            (1, texts[1]),
        ],
    )
    labels = [
        *[(doc_id, int("grumb" in text)) for doc_id, text in enumerate(texts)],
        (200, 0),
        (201, None),
        (None, 1),
    ]
    labels = with_conflicting_columns(make_labels_df(spark, labels), "text")
    lexicon = toxicity.train_lexicon(
        with_conflicting_columns(docs, "toxic", "term"), labels
    )
    scored_df = toxicity.with_toxicity(
        make_documents_df(spark, [(1, "such a grumbler"), (0, "they said flower")]),
        lexicon,
    )
    assert all(round(row.score) == row.doc_id for row in scored_df.collect())


def test_lexicon_falls_back_to_seed_terms_without_labels(spark):
    lexicon = toxicity.train_lexicon(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert lexicon == toxicity.Lexicon(
        dict.fromkeys(toxicity.SEED_TERMS, toxicity.SEED_WEIGHT)
    )
    assert toxicity.with_toxicity(make_documents_df(spark, []), lexicon).count() == 0


def test_recall_and_precision_on_held_out_documents(spark, corpus):
    labels_df = queries.read_corpus_table(spark, corpus, "labels")
    rows = (
        queries.score_toxicity(spark, corpus)
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    true_positives = sum(row.predicted * row.toxic for row in rows)
    predicted_positives = sum(row.predicted for row in rows)
    assert (
        true_positives >= 0.8 * sum(row.toxic for row in rows) > 0
        and true_positives >= 0.9 * predicted_positives
    )
