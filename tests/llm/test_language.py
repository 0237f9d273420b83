"""Test language identification on handwritten samples and held-out documents."""

import math

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tripgauge.llm import language, queries
from tripgauge.sources.tables import create_small_dataframe

LABELLED_TEXTS = [
    ("the cat the hat", "en"),
    ("the cat the hat", "en"),
    ("die Katze, die Mütze", "de"),
    ("zzz zzz", None),
    (None, "de"),
]


def train_model(spark, rows):
    labelled_df = create_small_dataframe(spark, rows, "text string, lang string")
    return language.train_language_model(
        with_conflicting_columns(labelled_df, "count", "word", "n", "feature")
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, LABELLED_TEXTS)


def test_known_words_are_scored_by_log_frequency(model):
    assert model.languages == ["de", "en"] and "zzz" not in model.words
    assert model.log_frequencies[model.words["the"]] == pytest.approx(
        [math.log(1 / 4 / 3), math.log(2 / 4)]
    )
    assert model.predict("THE") == ("en", pytest.approx(6 / 7))


def test_unknown_words_back_off_to_longest_known_ngrams(model):
    assert model.back_off("katzen") == [model.grams[" katz"], model.grams["katze"]]
    assert model.back_off("bat") == [model.grams["at "]]
    assert model.back_off("süß") == [model.grams["ü"]]
    assert [model.predict(word)[0] for word in ("katzen", "bat", "süß")] == [
        "de",
        "en",
        "de",
    ]


def test_tie_resolves_to_first_language_and_unknown_script_scores_zero(model):
    assert model.predict("the die") == ("de", 0.5)
    assert model.predict("日本語") == ("de", 0.0)


def test_long_text_is_not_truncated(model):
    assert model.predict("the " * 100_000 + "die " * 100_100)[0] == "de"


def test_every_edge_case_row_gets_a_prediction(spark, model):
    docs = make_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS[:4]), (None, "the"), (9, "die"), (9, "die")]
    )
    scored_df = language.with_language(
        with_conflicting_columns(docs, "score", "lang_pred", "other"), model
    )
    assert scored_df.columns == ["doc_id", "text", "score", "lang_pred", "other"]
    assert collect_sorted_tuples(
        scored_df.selectExpr("doc_id", "lang_pred", "score > 0")
    ) == [
        *[(doc_id, "und", False) for doc_id in range(4)],
        *[(9, "de", True)] * 2,
        (None, "en", True),
    ]
    assert get_executed_plan(scored_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("rows", [[], [("some text", None)]])
def test_model_without_labels_predicts_undetermined(spark, rows):
    model = train_model(spark, rows)
    assert model.predict("some text") == ("und", 0.0)
    assert language.with_language(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, [None]])
def test_training_handles_edge_case_texts(spark, texts):
    assert (
        train_model(spark, [(text, "xx") for text in texts]).predict("xxx")[0] == "xx"
    )


def test_accuracy_on_held_out_documents(spark, corpus):
    labelled_df = queries.read_corpus_table(spark, corpus, "documents")
    rows = (
        queries.identify_languages(spark, corpus)
        .join(labelled_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200 and all(0 <= row.score <= 1 for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows)
