"""Test the pipeline on a synthetic corpus with a test case injected for each stage."""

import random

import pytest
from pyspark.sql.functions import col, raise_error

import corpus_pipeline
from tests.llm.support import collect_sorted_tuples, with_conflicting_columns
from tripgauge.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ["ka", "ma", "na", "ra", "ta", "sa"],
    "oo": ["bo", "do", "go", "lo", "vo", "zo"],
}


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


def write_corpus(spark, corpus_dir, texts, labels):
    rows = [
        (doc_id, text, lang, "web", text and len(text) or 0)
        for doc_id, text, lang in texts
    ]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "score",
        "row",
        "n_words",
        "lang_pred",
        "key",
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return spark.read.parquet(str(corpus_dir / "documents.parquet"))


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang)
        for doc_id, lang in enumerate(["aa", "oo"] * 10)
    ]
    original = generate_text("original", 20_000)
    passage = generate_text("passage", 55)
    injected_rows = [
        (100, "kamana you 1d10t, you m0r0n", "aa"),
        (101, "12345 ...", "aa"),
        (102, None, None),
        (103, "日本語の文章", None),
        (104, original, None),
        (105, original + " kakaka", "aa"),
        (106, f"mamama {passage} nanana", "aa"),
        (107, f"{generate_text(107, 200)} rara {passage}", "aa"),
        (108, " ".join(original.split()[500:560]), "aa"),
        clean_rows[0],
    ]
    docs = write_corpus(
        spark,
        tmp_path,
        clean_rows + injected_rows,
        [(100, 1), *[(doc_id, 0) for doc_id in range(20)]],
    )
    expected_clean_rows = set(docs.filter("doc_id < 100").collect())
    schema = docs.dtypes
    dropped_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs = {row.doc_id for row in docs.collect()}, stage(
            spark, docs, str(tmp_path)
        ).checkpoint()
        dropped_ids.append(input_ids - {row.doc_id for row in docs.collect()})
        assert docs.dtypes == schema
    assert dropped_ids == [{100}, {101, 102, 103}, {105}, {108}]
    assert collect_sorted_tuples(docs.filter("doc_id < 100")) == collect_sorted_tuples(
        expected_clean_rows
    )
    assert docs.filter("doc_id = 106").select("text", "n_chars").first() == (
        "mamama nanana",
        13,
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert collect_sorted_tuples(packed_df) == collect_sorted_tuples(
        corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    )
    assert {row.doc_id for row in packed_df.collect()} == {*range(20), 104, 106, 107}


@pytest.mark.parametrize(
    "texts", [[], [(1, "no labels at all", None), (None, "nor an id", None)]], ids=len
)
def test_handles_empty_or_unlabelled_corpus(spark, tmp_path, texts):
    write_corpus(spark, tmp_path, texts, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(texts)


def test_failed_run_resumes_after_last_completed_stage_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    executed_stages, failing_stages = [], {"second"}

    def make_drop_stage(name, doc_id):
        def stage(spark, docs, sf_dir):
            executed_stages.append(name)
            text = (
                raise_error("Stopped while writing").cast("string")
                if name in failing_stages
                else col("text")
            )
            return docs.filter(docs.doc_id != doc_id).withColumn("text", text)

        return name, stage

    def run_pipeline():
        executed_stages.clear()
        result_df = corpus_pipeline.run(
            spark, str(tmp_path), work_dir=str(tmp_path / "work")
        )
        return executed_stages, sorted(row.doc_id for row in result_df.collect())

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            make_drop_stage("first", 0),
            make_drop_stage("second", 1),
            make_drop_stage("third", 2),
        ],
    )
    docs = write_corpus(
        spark, tmp_path, [(i, generate_text(i, 5), "aa") for i in range(4)], []
    )
    with pytest.raises(Exception, match="Stopped while writing"):
        run_pipeline()
    failing_stages.clear()
    assert run_pipeline() == (["second", "third"], [3])
    assert run_pipeline() == ([], [3])
    docs.filter("doc_id = 3").write.parquet(
        str(tmp_path / "documents.parquet"), "append"
    )
    assert run_pipeline() == (["first", "second", "third"], [3, 3])
