"""Build packed training sequences from raw documents: filter, deduplicate, tokenize and pack.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, including extra columns whose names collide with those used by an operator. Empty input
produces empty output, and texts are never truncated. Duplicate rows pass through the filters until near-duplicate
removal reduces them to one row. No document is dropped for having a null id.
"""

from __future__ import annotations

import argparse
import logging
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from tripgauge import build_session
from tripgauge.llm import language, packing, simhash, substrings, toxicity
from tripgauge.llm.queries import WORD_TOKENIZER, read_corpus_table, get_tokenizer_path
from tripgauge.sources.storage import (
    matches,
    require_shared_path,
    get_checkpoint_root,
    write_table,
)
from tripgauge.workspace import Workspace, short_hash

MAX_TOXICITY = 0.5
MIN_LANGUAGE_SCORE = 0.5

log = logging.getLogger(__name__)


def _pack_row_with_text(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a struct of the full row, so columns added by an operator can't overwrite input columns."""
    return docs.select("text", struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon trained on ``labels``. Null and empty texts match no terms."""
    lexicon = toxicity.train_lexicon(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        toxicity.with_toxicity(_pack_row_with_text(docs), lexicon)
        .filter(col("score") < MAX_TOXICITY)
        .select("row.*")
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents not confidently identified as one of the languages in ``lang``, including null and empty texts.

    A document's ``lang`` may be null. If it is null for every document, there are no training labels and all are kept.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs
    return (
        language.with_language(_pack_row_with_text(docs), model)
        .filter(col("score") >= MIN_LANGUAGE_SCORE)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id from each group.

    Null ids sort last. Null and empty texts are treated as duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 35-word spans that occur more than once, and drop documents that lose all their words.

    Null and empty texts pass through unchanged. ``n_chars`` is recomputed for modified texts.
    """
    deduped_df = substrings.remove_duplicate_substrings(
        docs.select("doc_id", "text", struct("*").dropFields("text").alias("row"))
    )
    is_changed = col("n_removed") > 0
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(is_changed, length("text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_changed | (col("n_removed") < col("n_words")))
    return filtered_df.select(*[column.alias(name) for name, column in columns.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ids and position in a 2,048-token sequence.

    A null or empty text produces a single chunk containing only the EOS token id.
    """
    chunks_df = packing.tokenize_and_chunk(
        docs, get_tokenizer_path(WORD_TOKENIZER), by_word=True
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def _get_run_dir(spark: SparkSession, sf_dir: str, work_dir: str | None) -> str:
    """Return the directory for a run's stage outputs. Under ``work_dir``, only runs with identical inputs share one."""
    if work_dir is None:
        return f"{get_checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    require_shared_path(spark, work_dir)
    input_state = Workspace(spark, sf_dir).state_of("documents", "labels")
    tokenizer_bytes = Path(get_tokenizer_path(WORD_TOKENIZER)).read_bytes()
    return f"{work_dir}/corpus-{short_hash([input_state, tokenizer_bytes, MAX_TOXICITY, MIN_LANGUAGE_SCORE])}"


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output to a new Parquet directory and reading it back.

    Args:
        work_dir: Shared directory for stage outputs. A run on the same input files resumes after the last stage
            completed there. If omitted, the run starts from scratch in the shared checkpoint directory.
    """
    run_dir = _get_run_dir(spark, sf_dir, work_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    pending_stages = STAGES
    for n_completed, (name, _) in enumerate(STAGES, start=1):
        if success_markers := matches(spark, f"{run_dir}/{name}/*/_SUCCESS"):
            docs = spark.read.parquet(success_markers[0].removesuffix("/_SUCCESS"))
            pending_stages = STAGES[n_completed:]
    for name, stage in pending_stages:
        docs = write_table(
            stage(spark, docs, sf_dir), f"{run_dir}/{name}/{uuid.uuid4().hex}"
        )
        if log.isEnabledFor(logging.INFO):
            log.info("Stage %s gave %d rows", name, docs.count())
    return docs


def main() -> None:
    """Run the pipeline under ``spark-submit`` and write one row per sequence."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--work-dir",
        help="a shared folder for the stages' results, from which a stopped run resumes",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    packed_df = run(build_session(), args.corpus, work_dir=args.work_dir)
    packing.assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
