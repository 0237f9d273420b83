"""Jobs that each run a single operator on a corpus directory.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``toxic``) and
``embeddings`` (``vec_id``, ``embedding``), each as ``<name>.parquet``. Tokenizers are loaded from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from tripgauge.llm import (
    chat,
    language,
    licenses,
    nearest,
    packing,
    pivots,
    simhash,
    substrings,
    toxicity,
    unigram,
)
from tripgauge.llm.columns import words

WORD_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Give tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(directory, name)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _sample_query_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(col("vec_id") % 100 == 0)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours (Euclidean) of each vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest.find_nearest_neighbours(
        nearest.build_hnsw_index(vectors), _sample_query_vectors(vectors)
    )


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner products for each vector whose id is divisible by 100, quantizing to steps of 1/1024."""
    vectors = pivots.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return pivots.find_top_inner_products(
        pivots.build_pivot_index(vectors), _sample_query_vectors(vectors)
    )


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the windows back, and return digests of the parsed turns and targets for auditing.

    Partial SHA-256 digests can't be merged, so unlike formatting, this audit collects each conversation into one row.
    """
    windows = chat.parse_windows(chat.format_conversations(turns))
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts = struct(
        "position",
        array_join(lines, "").alias("turns"),
        array_join("targets", "").alias("loss"),
    )
    conversations = windows.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(parts)).alias("parts"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(array_join("parts.loss", "")).cast("long").alias("loss_chars"),
        sha2(array_join("parts.loss", ""), 256).alias("loss_sha256"),
        "formatted_chars",
        size("parts").alias("n_windows"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    documents = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    model = language.train_language_model(documents.filter(~col("held_out")))
    return language.with_language(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence families and return them with the matching paragraphs."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned = licenses.with_licenses(documents, licenses.train_license_model(documents))
    return scanned.select("doc_id", "licenses", "findings")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 35-word spans, returning each document's word counts and a digest of its remaining text."""
    cleaned = substrings.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    remaining_text = array_join(words(coalesce("text", lit(""))), " ")
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(remaining_text, 256).alias("kept_sha256")
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon trained without the labels of the 20% marked ``held_out``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    lexicon = toxicity.train_lexicon(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return toxicity.with_toxicity(documents, lexicon).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def encode_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    vocabulary = unigram.Vocabulary.load(
        get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    )
    encoded = unigram.with_token_ids(
        read_corpus_table(spark, data_dir, "documents"), vocabulary, verify=True
    )
    return encoded.select(
        "doc_id", "ids", array_size("ids").alias("n_ids"), "round_trip"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def pack_documents(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's position and a checksum of its token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(
        documents, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), by_word=True
    )
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))
