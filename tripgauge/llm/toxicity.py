"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick against text normalised to undo obfuscation.

A term is a word or phrase. A trailing ``*`` matches zero or more letters, and a trailing ``+`` one or more. Of the
terms starting at the same word, only the highest-weighted counts, unless it is inside an exception phrase. The weights
are summed, normalised by text length and converted to a probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    left,
    lit,
    log,
    substr,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from tripgauge.llm.batches import map_texts, to_utf8_bytes
from tripgauge.llm.checkpoints import checkpoint_and_release_shuffles
from tripgauge.llm.columns import draw

# Common abusive terms in English. These always get full weight, regardless of the labels.
SEED_TERMS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dickhead*",
    "dumbass*",
    "fuck*",
    "idiot*",
    "imbecile*",
    "kill yourself",
    "moron*",
    "piece of shit",
    "scumbag*",
)
# Defaults when there are no labels: the log odds added by a full-weight term, and those of a text with no matches.
SEED_WEIGHT = 4.0
DEFAULT_BIAS = -3.0
# Allowlist of harmless phrases containing words that can also be insults.
EXCEPTION_PHRASES = (
    "bastard sword*",
    "circus clown*",
    "clown fish",
    "garbage collect*",
    "guinea pig*",
    "idiot proof",
    "idiot savant*",
    "soap scum",
    "trash bag*",
    "trash can",
    "trash cans",
)

# Maps Cyrillic and Greek homoglyphs to Latin letters.
HOMOGLYPHS = {
    **str.maketrans("АВЕЅІЈКМНОРСТУХ", "abesijkmhopctyx"),
    **str.maketrans("авеѕіјкмнорстухһԁԛԝӏ", "abesijkmhopctyxhdqwl"),
    **str.maketrans("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx"),
    **str.maketrans("αεικνορτυχ", "aeikvoptux"),
}
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_MAP = str.maketrans("01345789@$!", "oieastbgasi")

STEM_LENGTHS = range(3, 9)
# Minimum ratio of a learned term's frequency in toxic documents to its frequency in clean ones.
MIN_RATIO = 10.0
# Prior odds that any given term in the corpus is toxic.
PRIOR_ODDS = 1e-4
# Length normalisation, in words. Matches get full weight in very short texts and half at three times this length.
LENGTH_SCALE = 100

_INVISIBLE_PATTERN = regex.compile(r"\p{Cf}+")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
_SEPARATOR_PATTERN = regex.compile(r"[^\p{L}\p{M}\p{N} ]+")


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits and symbols adjacent to a letter. ``!`` and runs longer than two need a letter on both sides."""
    text = run.string
    start = run.start()
    end = run.end()
    letter_before = text[start - 1 : start].isalpha()
    letter_after = text[end : end + 1].isalpha()
    if letter_before and letter_after:
        return run[0].translate(LEETSPEAK_MAP)
    adjacent_chars = run[0].split("!")[0 if letter_before else -1]
    if not (letter_before or letter_after) or len(adjacent_chars) > 2:
        return f" {run[0]} "
    letters = adjacent_chars.translate(LEETSPEAK_MAP)
    return f"{letters} " if letter_before else f" {letters}"


def normalize_and_tokenize(text: str | None) -> list[str]:
    """Split text into lowercase words, decoding homoglyphs and leetspeak. Keep accents, which distinguish words."""
    text = text or ""
    if not text.isascii():
        text = _INVISIBLE_PATTERN.sub(
            "", unicodedata.normalize("NFKC", text)
        ).translate(HOMOGLYPHS)
    return _SEPARATOR_PATTERN.sub(
        " ", _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text.lower())
    ).split()


@dataclass(frozen=True)
class Lexicon:
    """Term weights and a bias, both in log odds, and the exception phrases in which matches are ignored."""

    weights: Mapping[str, float]
    bias: float = DEFAULT_BIAS
    exceptions: Sequence[str] = EXCEPTION_PHRASES


class LexiconMatcher:
    """Finds all terms and exception phrases of a lexicon in one pass over a text."""

    def __init__(self, lexicon: Lexicon) -> None:
        # Order by priority: exception phrases first, then terms by descending weight.
        self._entries = [
            *lexicon.exceptions,
            *sorted(lexicon.weights, key=lambda term: (-lexicon.weights[term], term)),
        ]
        self._n_exceptions = len(lexicon.exceptions)
        self._automaton = ahocorasick.Automaton()
        for index, entry in enumerate(self._entries):
            if words := normalize_and_tokenize(entry):
                pattern = (
                    " " + " ".join(words) + ("" if entry.endswith(("*", "+")) else " ")
                )
                # "1" and "I" normalise to "i" but can also replace "l", so match both spellings.
                for variant in {pattern, pattern.replace("l", "i")}:
                    self._automaton.add_word(
                        variant,
                        [*self._automaton.get(variant, []), (index, len(variant))],
                    )
        self._automaton.make_automaton()

    def densities(self, text: str | None) -> dict[str, float]:
        """Return the count of accepted matches for each term found, normalised by text length."""
        words = normalize_and_tokenize(text)
        normalized = f" {' '.join(words)} "
        hits = self._automaton.iter(normalized) if len(self._automaton) else ()
        matches = sorted(
            (last + 1 - length, index, last + 1)
            for last, entries in hits
            for index, length in entries
        )
        terms_by_start: dict[int, str] = {}
        exception_end = 0
        for start, index, end in matches:
            if self._entries[index].endswith("+") and normalized[end] == " ":
                continue
            if index < self._n_exceptions:
                exception_end = max(exception_end, normalized.index(" ", end - 1) + 1)
            elif end > exception_end:
                terms_by_start.setdefault(start, self._entries[index])
        length_norm = math.sqrt(1 + len(words) / LENGTH_SCALE)
        return {
            term: count / length_norm
            for term, count in Counter(terms_by_start.values()).items()
        }


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def with_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, based only on its full ``text``. Requires no shuffle.

    Null or empty text is scored as having no matches. All rows are kept, including duplicates, and empty input stays
    empty. Texts can be any length. Ties between equally weighted terms at the same word are broken alphabetically.
    An existing ``score`` column is overwritten, and all others pass through.
    """

    def score_texts(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        weights = lexicon.weights
        for texts in slices:
            matches = map(matcher.densities, texts.to_pylist())
            raw_scores = [
                sum(weights[term] * density for term, density in densities.items())
                for densities in matches
            ]
            yield pa.array(_sigmoid(lexicon.bias + np.array(raw_scores, np.float64)))

    return documents.withColumn("score", map_texts("text", score_texts, "double"))


def train_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    *,
    documents_per_label: int = 6000,
    max_terms: int = 2000,
    seeds: Sequence[str] = SEED_TERMS,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
) -> Lexicon:
    """Learn terms and weights from the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Words and prefixes are weighted by their toxic-to-clean frequency ratio and its statistical significance.
    A logistic regression then calibrates the weight scale and the bias. Exact duplicates and most near-duplicates
    are counted once. With no labels, the lexicon contains only the seed terms.

    Args:
        documents_per_label: Maximum number of training documents per class, sampled by the hash of ``doc_id``.
        max_terms: Maximum number of terms to learn in addition to the seeds.
    """
    labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    label_counts = labels.agg(
        *[count_if(col("toxic") == label) for label in (0, 1)]
    ).first()
    clean_labels, toxic_labels = (
        labels.filter(
            (col("toxic") == label) & (draw("doc_id") * count < 2 * documents_per_label)
        )
        .orderBy(draw("doc_id"))
        .limit(documents_per_label)
        for label, count in enumerate(label_counts)
    )
    sampled_docs = documents.select("doc_id", "text").join(
        broadcast(clean_labels.union(toxic_labels)), "doc_id"
    )
    sample = _drop_near_duplicates(
        checkpoint_and_release_shuffles(sampled_docs.select("text", "toxic").distinct())
    )
    candidates = Lexicon(
        _select_candidate_terms(sample, max_terms) | dict.fromkeys(seeds, 1.0),
        exceptions=exceptions,
    )

    def match_terms(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(candidates)
        map_type = pa.map_(pa.string(), pa.float64())
        return (
            pa.array(
                [[*matcher.densities(text).items()] for text in texts.to_pylist()],
                map_type,
            )
            for texts in slices
        )

    examples = sample.select(
        "toxic", map_texts("text", match_terms, "map<string, double>")
    ).collect()
    weights = {
        term: candidates.weights[term]
        for term in sorted({*seeds, *_filter_discriminative_terms(examples)})
    }
    raw_scores = np.array(
        [
            sum(weights.get(term, 0) * density for term, density in densities.items())
            for _, densities in examples
        ]
    )
    # Weight each class by its inverse sampling rate to correct for downsampling.
    is_toxic = np.array([label for label, _ in examples], int)
    class_weights = np.maximum(np.array(label_counts) / documents_per_label, 1)
    bias, scale = _calibrate(
        raw_scores, is_toxic, (class_weights / class_weights.min())[is_toxic]
    )
    return Lexicon(
        {term: scale * weight for term, weight in weights.items()}, bias, exceptions
    )


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Keep one text per label and word-trigram MinHash. Near-duplicates would make their rare words look toxic."""

    def compute_minhash(text: bytes) -> int:
        words = text.split()
        return (
            min(
                map(
                    xxh3_64_intdigest,
                    [text, *map(b" ".join, zip(words, words[1:], words[2:]))],
                )
            )
            >> 1
        )

    def compute_minhashes(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(map(compute_minhash, to_utf8_bytes(texts)), pa.int64())
            for texts in slices
        )

    hashed = sample.withColumn(
        "least_hash", map_texts("text", compute_minhashes, "long")
    )
    return checkpoint_and_release_shuffles(
        hashed.groupBy("toxic", "least_hash").agg(F.min("text").alias("text"))
    )


def _aggregate_stem_counts(word_counts: DataFrame) -> DataFrame:
    """Sum counts for prefixes with at least two distinct next characters, to avoid generalising from a single word."""
    exploded = word_counts.withColumn("n", explode(lit(list(STEM_LENGTHS)))).filter(
        col("n") < F.length("term")
    )
    stem = concat(left("term", "n"), lit("+"))
    next_char = F.ascii(substr("term", col("n") + 1, lit(1)))
    sums = [F.sum(name).alias(name) for name in ("in_toxic", "in_all")]
    stems = exploded.groupBy(stem.alias("term")).agg(
        *sums, (F.min(next_char) < F.max(next_char)).alias("branches")
    )
    return stems.filter("branches").drop("branches")


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the terms that best discriminate toxic documents from clean ones, with weights below 1."""

    def extract_unique_words(slices: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slices:
            yield pa.array(
                [set(normalize_and_tokenize(text)) for text in texts.to_pylist()],
                pa.list_(pa.string()),
            )

    doc_terms = sample.select(
        "toxic",
        explode(map_texts("text", extract_unique_words, "array<string>")).alias("term"),
    )
    word_counts = checkpoint_and_release_shuffles(
        doc_terms.groupBy("term").agg(
            F.sum("toxic").alias("in_toxic"), F.count("*").alias("in_all")
        )
    )
    toxic_count = col("in_toxic")
    clean_count = col("in_all") - col("in_toxic")
    toxic_total, clean_total = word_counts.agg(
        F.sum(toxic_count), F.sum(clean_count)
    ).first()
    if not (toxic_total and clean_total):
        return {}

    def llr_contribution(count: Column, total: int) -> Column:
        return zeroifnull(
            count * log(count / col("in_all") * ((toxic_total + clean_total) / total))
        )

    ratio = (toxic_count / toxic_total) / ((clean_count + 0.5) / clean_total)
    log_likelihood_ratio = llr_contribution(
        toxic_count, toxic_total
    ) + llr_contribution(clean_count, clean_total)
    weight = ratio / (ratio + MIN_RATIO) / (1 + exp(-log_likelihood_ratio) / PRIOR_ODDS)
    candidates = word_counts.union(_aggregate_stem_counts(word_counts)).filter(
        (ratio >= MIN_RATIO) & (weight >= 0.1)
    )
    return dict(
        candidates.select("term", weight.alias("weight"))
        .orderBy(desc("weight"), "term")
        .head(max_terms)
    )


def _filter_discriminative_terms(
    examples: Sequence[tuple[int, Mapping[str, float]]],
) -> list[str]:
    """Return the terms that remain discriminative when only the highest-weighted match at each word is counted."""
    n_toxic = sum(label for label, _ in examples)
    totals_by_label = (Counter(), Counter())
    for label, densities in examples:
        totals_by_label[label].update(densities)
    threshold = MIN_RATIO * n_toxic / max(len(examples) - n_toxic, 1)
    return [
        term
        for term, total in totals_by_label[1].items()
        if total >= threshold * totals_by_label[0][term]
    ]


def _calibrate(
    raw_scores: np.ndarray,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    n_iterations: int = 200,
) -> list[float]:
    """Fit bias and scale by logistic regression, using damped Newton steps and an L2 penalty towards the defaults."""
    features = np.column_stack([np.ones(len(raw_scores)), raw_scores])
    prior = np.array([DEFAULT_BIAS, SEED_WEIGHT])
    coefficients = prior
    for _ in range(n_iterations):
        probs = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (sample_weights * (probs - is_toxic)) + coefficients - prior
        )
        step = np.linalg.solve(
            features.T * (sample_weights * probs * (1 - probs)) @ features + np.eye(2),
            gradient,
        )
        coefficients = coefficients - step / (1 + np.abs(step).max())
    return coefficients.tolist()
