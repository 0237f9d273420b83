"""Word-based language identification with n-gram backoff (Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean score of its in-vocabulary character n-grams, using the largest n that has a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    create_map,
    desc,
    explode,
    length,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    substr,
    transform,
    when,
)

from tripgauge.llm.batches import map_texts, broadcast_model
from tripgauge.llm.columns import draw

UNDETERMINED = "und"
MAX_LANGUAGES = 200
# A run of more than 100 letters is split into several words.
WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,99}"

_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """A log-frequency matrix with one column per language, and vocabularies that map words and n-grams to its rows.

    N-grams are extracted from words padded with a space on each side.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    max_gram: int
    log_frequencies: np.ndarray

    def back_off(self, word: str) -> list[int]:
        """Return the row indices of a word's longest in-vocabulary n-grams."""
        padded, ngrams = f" {word} ", self.grams
        for n in range(self.max_gram, 0, -1):
            if rows := [
                row
                for i in range(len(padded) - n + 1)
                if (row := ngrams.get(padded[i : i + n])) is not None
            ]:
                return rows
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language of a text and its confidence score."""
        words = regex.findall(WORD_PATTERN, (text or "").lower())
        if not words or not self.languages:
            return UNDETERMINED, 0.0
        rows = list(map(self.words.get, words))
        known_rows = [row for row in rows if row is not None]
        backoff_rows = [
            ngram_rows
            for word, row in zip(words, rows)
            if row is None and (ngram_rows := self.back_off(word))
        ]
        sizes = np.array([len(ngram_rows) for ngram_rows in backoff_rows], np.intp)
        log_scores = self.log_frequencies[known_rows].sum(axis=0, dtype=np.float64)
        log_scores += (
            np.repeat(1 / sizes, sizes)
            @ self.log_frequencies[
                [row for ngram_rows in backoff_rows for row in ngram_rows]
            ]
        )

        # Words in a text aren't independent, so divide the log scores by the square root of the scored word count.
        n_scored = len(known_rows) + len(backoff_rows)
        odds = np.exp((log_scores - log_scores.max()) / np.sqrt(max(n_scored, 1)))
        return self.languages[log_scores.argmax()], float(
            n_scored / len(words) / odds.sum()
        )


def train_language_model(
    labelled_df: DataFrame,
    *,
    documents_per_language: int = 4000,
    max_words: int = 200_000,
    max_gram: int = 5,
    max_grams: int = 40_000,
) -> LanguageModel:
    """Train a model on the deduplicated rows that have non-null ``text`` and ``lang``.

    Args:
        documents_per_language: Languages with more rows are downsampled to about this many, by text hash.
        max_words: Maximum vocabulary size. Each language gets an equal quota for its most frequent words.
        max_gram: Maximum character n-gram length.
        max_grams: Maximum number of n-grams of each length, also split equally across languages.
    """
    lang_counts = (
        labelled_df.filter(col("lang").isNotNull())
        .groupBy("lang")
        .count()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return LanguageModel([], {}, {}, max_gram, np.empty((0, 0), np.float32))
    n_rows = create_map(*[lit(value) for row in lang_counts for value in row])[
        col("lang")
    ]
    sample_df = (
        labelled_df.filter(draw("text") * n_rows < documents_per_language)
        .select("lang", "text")
        .distinct()
    )

    words_df = sample_df.select(
        "lang",
        explode(regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)).alias("word"),
    )
    word_counts_df = words_df.groupBy("lang", "word").count()
    by_length_df = word_counts_df.withColumn(
        "n", explode(sequence(lit(0), lit(max_gram)))
    )
    features_df = by_length_df.withColumn(
        "feature", explode(_extract_ngrams(col("word"), col("n")))
    )
    counts_df = (
        features_df.filter(col("feature") != " ")
        .groupBy("lang", "n", "feature")
        .agg(F.sum("count").alias("count"))
    )

    ngram_window = Window.partitionBy("lang", "n")
    ranked_df = counts_df.withColumns(
        {
            "rank": row_number().over(ngram_window.orderBy(desc("count"), "feature")),
            "log_frequency": log(col("count") / F.sum("count").over(ngram_window)),
        }
    )
    top_features_df = ranked_df.filter(
        col("rank")
        <= when(col("n") == 0, max_words).otherwise(max_grams) / len(lang_counts)
    )
    table = top_features_df.select("lang", "n", "feature", "log_frequency").toArrow()
    return _build_model(table, sorted(lang for lang, _ in lang_counts), max_gram)


def _extract_ngrams(word: Column, n: Column) -> Column:
    """Return a word's character n-grams, or the word itself if ``n`` is 0."""
    padded = concat(lit(" "), word, lit(" "))
    ngram_count = length(word) + 3 - n
    ngrams = transform(
        array_repeat(padded, ngram_count),
        lambda text, offset: substr(text, offset + 1, n),
    )
    return when(n == 0, array(word)).otherwise(ngrams)


def _build_model(table: pa.Table, languages: list[str], max_gram: int) -> LanguageModel:
    """Build the model. A feature missing from a language gets a third of the lowest frequency for the same ``n``."""
    words, ngrams, blocks = {}, {}, []
    for n in range(max_gram + 1):
        subset = table.filter(pc.field("n") == n)
        features = subset["feature"].combine_chunks().dictionary_encode()
        log_freqs = subset["log_frequency"].to_numpy()
        block = np.full(
            (len(features.dictionary), len(languages)),
            log_freqs.min(initial=0) - np.log(3),
            np.float32,
        )
        block[
            features.indices.to_numpy(),
            pc.index_in(subset["lang"], pa.array(languages)).to_numpy(),
        ] = log_freqs
        first_row = len(words) + len(ngrams)
        (ngrams if n else words).update(
            zip(
                features.dictionary.to_pylist(),
                range(first_row, first_row + len(block)),
            )
        )
        blocks.append(block)
    return LanguageModel(languages, words, ngrams, max_gram, np.concatenate(blocks))


def with_language(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted from the full ``text`` alone, without a shuffle.

    The score is the language's probability times the fraction of words with a word or n-gram match, so text in an
    unknown script scores 0. Ties are broken alphabetically by language. The result is ``und`` with score 0 if the text
    is null or has no letters, or if the model has no languages. All rows are preserved, including duplicates and long
    texts, and empty input gives empty output. Existing columns with either name are overwritten; others pass through.
    """
    load_model = broadcast_model(documents_df.sparkSession, model)

    def predict(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        worker_model = load_model()
        return (
            pa.array(
                [worker_model.predict(text) for text in texts.to_pylist()],
                _PREDICTION_TYPE,
            )
            for texts in slices
        )

    prediction = map_texts("text", predict, "lang_pred string, score double")
    return documents_df.withColumns(
        {name: prediction[name] for name in _PREDICTION_TYPE.names}
    )
