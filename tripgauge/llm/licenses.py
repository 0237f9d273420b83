"""License detection: classify paragraphs with logistic regression on word n-grams, then confirm by template matching.

Corpora have no license labels, so the classifier is trained on augmented templates for each family, and on hard
negatives and sampled corpus paragraphs for the unknown class. The fitted model is embedded as literals in a single
column expression, so a scan runs in the JVM without a shuffle.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_union,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    crc32,
    exp,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    min_by,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tripgauge.llm import license_texts
from tripgauge.llm.checkpoints import checkpoint_and_release_shuffles
from tripgauge.llm.columns import nested_literal, draw, let

UNKNOWN = "unknown"
MIN_SIMILARITY = 0.6
# Floor on a paragraph's bigram count in the similarity score, so a tiny fragment can't match a long template.
MIN_FRAGMENT_BIGRAMS = 10

# Paragraph delimiters: any line feed, or only a line with no words, such as a bare comment marker.
LINE_FEED = "\n"
BLANK_LINE = r"\n[^\p{L}\p{N}]*\n"

N_VARIANTS = 12
WORD_DROPOUT_RATE = 0.15
TEMPERATURES = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)
UNKNOWN_SHIFTS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)

_BACKGROUND_SLOTS = 64
# Keep this low: the training set is small, and every optimizer iteration launches one task per partition.
_EXAMPLE_PARTITIONS = 4


@dataclass(frozen=True)
class LicenseModel:
    """A paragraph classifier and the templates used to confirm its predictions.

    Attributes:
        classes: :data:`UNKNOWN`, followed by the license families.
        grams: The unigram and bigram vocabulary. Features are referenced elsewhere by their index in it.
        templates: The bigram indices of each template, grouped by class.
        intercepts: The log odds of each class for a paragraph with no features.
        weights: The feature coefficients of each class.
    """

    classes: Sequence[str]
    grams: Sequence[str]
    templates: Sequence[Sequence[Sequence[int]]]
    intercepts: Sequence[float] = ()
    weights: Sequence[Sequence[float]] = ()

    def features(self, words: Column) -> Column:
        """Return the distinct unigram and bigram indices for ``words``, looked up in a hash table of small maps."""
        buckets: list[dict[str, int]] = [{} for _ in range(2 * len(self.grams) + 1)]
        for index, ngram in enumerate(self.grams):
            buckets[zlib.crc32(ngram.encode()) % len(buckets)][ngram] = index
        hash_table = nested_literal(buckets, "array<map<string, int>>")

        def look_up(ngram: Column) -> Column:
            return hash_table[(crc32(ngram.cast("binary")) % len(buckets)).cast("int")][
                ngram
            ]

        def add_bigrams(unigram_ids: Column) -> Column:
            # A bigram is only in the vocabulary if both its words are, so most bigrams never need to be built.
            def look_up_bigram(unigram_id: Column, pos: Column) -> Column:
                both_in_vocab = (
                    unigram_id.isNotNull() & get(unigram_ids, pos + 1).isNotNull()
                )
                return when(
                    both_in_vocab, look_up(concat_ws(" ", words[pos], words[pos + 1]))
                )

            return array_union(
                array_compact(unigram_ids),
                array_compact(transform(unigram_ids, look_up_bigram)),
            )

        return let(transform(words, look_up), add_bigrams)

    def log_odds(self, features: Column) -> Column:
        """Return an array with the log odds of each class."""
        return zip_with(
            nested_literal(self.intercepts, "array<double>"),
            nested_literal(self.weights, "array<array<double>>"),
            lambda intercept, weights: aggregate(
                features, intercept, lambda acc, ngram_id: acc + weights[ngram_id]
            ),
        )

    def similarity(
        self, features: Column, n_words: Column, family: Column | None = None
    ) -> Column:
        """Return the highest bigram overlap with any template, normalized by the shorter of template and paragraph.

        If the class index ``family`` is given, only that class's templates are compared.
        """
        templates_by_class = nested_literal(self.templates, "array<array<array<int>>>")
        n_paragraph_bigrams = greatest(n_words - 1, lit(MIN_FRAGMENT_BIGRAMS))

        def compute_overlap(bigrams: Column) -> Column:
            return size(array_intersect(bigrams, features)) / least(
                size(bigrams), n_paragraph_bigrams
            )

        return array_max(
            transform(
                (
                    flatten(templates_by_class)
                    if family is None
                    else templates_by_class[family]
                ),
                compute_overlap,
            )
        )


def _words(paragraph: Column) -> Column:
    normalized = F.replace(lower(paragraph), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0)


def _extract_ngrams(sentence: str) -> tuple[list[str], list[str]]:
    """Return the unigrams and bigrams of a sentence, using the same tokenization as :func:`_words`."""
    words = re.findall(r"[^\W_]+", sentence.lower().replace("licenc", "licens"))
    return words, [" ".join(pair) for pair in pairwise(words)]


def _featurize_paragraph(model: LicenseModel, paragraph: Column) -> Column:
    """Return a struct with the paragraph's ``features`` and ``n_words``."""
    return let(
        _words(paragraph),
        lambda words: struct(
            model.features(words).alias("features"), size(words).alias("n_words")
        ),
    )


def _log_sum_exp(log_odds: Column) -> Column:
    """Compute log-sum-exp, subtracting the maximum first to avoid overflow."""
    return let(
        array_max(log_odds),
        lambda maximum: maximum
        + log(aggregate(log_odds, lit(0.0), lambda acc, x: acc + exp(x - maximum))),
    )


def train_license_model(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    *,
    sample_documents: int = 1000,
    sample_paragraphs: int = 4000,
) -> LicenseModel:
    """Train the classifier and calibrate it on a held-out 25% of the examples.

    Args:
        documents: The corpus, whose ``text`` column supplies negative examples. May be empty.
        templates: The notices for each family, at least two words each. Defaults to those in :mod:`.license_texts`.
        sample_documents: Approximate number of documents to sample, by the hash of their text.
        sample_paragraphs: Maximum number of paragraphs to use from the sampled documents.
    """
    templates, hard_negatives = (
        templates or license_texts.templates(),
        license_texts.get_hard_negatives(),
    )
    sentences = [
        (label, text)
        for label, texts in enumerate([hard_negatives, *templates.values()])
        for text in texts
    ]
    vocab = sorted(
        {
            ngram
            for _, text in sentences
            for ngrams in _extract_ngrams(text)
            for ngram in ngrams
        }
    )
    ngram_to_id = {ngram: index for index, ngram in enumerate(vocab)}
    template_bigrams = [
        [
            sorted({ngram_to_id[bigram] for bigram in _extract_ngrams(text)[1]})
            for text in texts
        ]
        for texts in templates.values()
    ]
    if not all(family and all(family) for family in template_bigrams):
        raise ValueError(
            "Every family needs templates, and every template at least two words"
        )
    model = LicenseModel([UNKNOWN, *templates], vocab, [[], *template_bigrams])

    negatives = _sample_negative_paragraphs(
        documents, model, sample_documents, sample_paragraphs
    )
    examples = checkpoint_and_release_shuffles(
        _augment_sentences(sentences, negatives, model)
        .unionByName(negatives)
        .repartition(_EXAMPLE_PARTITIONS)
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        [str(index) for index in ngram_to_id.values()], "names", "vector"
    )
    vectorized = vectorizer.transform(
        examples.withColumn("names", col("features").cast("array<string>"))
    )
    estimator = LogisticRegression(
        featuresCol="vector",
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        maxIter=40,
    )
    is_held_out = draw("example", lit("held out")) < 0.25
    lr_model = estimator.fit(vectorized.filter(~is_held_out))
    intercepts = lr_model.interceptVector.toArray().tolist()
    weights = lr_model.coefficientMatrix.toArray().tolist()
    return _calibrate_model(
        replace(model, intercepts=intercepts, weights=weights),
        examples.filter(is_held_out),
    )


def _sample_negative_paragraphs(
    documents: DataFrame, model: LicenseModel, n_documents: int, n_paragraphs: int
) -> DataFrame:
    """Sample corpus paragraphs as examples of the unknown class, excluding any that resemble a template."""
    sampled_documents = documents.filter(draw("text") * documents.count() < n_documents)
    paragraphs = sampled_documents.select(
        explode(split("text", LINE_FEED)).alias("paragraph")
    ).distinct()
    feature_columns = inline(array(_featurize_paragraph(model, col("paragraph"))))
    sample = paragraphs.select(xxhash64("paragraph").alias("example"), feature_columns)
    sample = checkpoint_and_release_shuffles(
        sample.orderBy("example").limit(n_paragraphs).repartition(_EXAMPLE_PARTITIONS)
    )
    negatives = sample.filter(
        model.similarity(col("features"), col("n_words")) < MIN_SIMILARITY
    )
    return checkpoint_and_release_shuffles(
        negatives.select("example", lit(0).alias("label"), "features")
    )


def _augment_sentences(
    sentences: Sequence[tuple[int, str]], negatives: DataFrame, model: LicenseModel
) -> DataFrame:
    """Generate variants of each sentence, with and without word dropout and a background paragraph from the corpus."""
    records = [{"label": label, "text": text} for label, text in sentences]
    sentence_columns = inline(
        nested_literal(records, "array<struct<label: int, text: string>>")
    )
    variants = negatives.sparkSession.range(N_VARIANTS).select(
        col("id").alias("variant"), sentence_columns
    )
    variants = variants.withColumn("example", xxhash64("text", "variant"))

    def should_keep_word(_: Column, pos: Column) -> Column:
        return (col("variant") % 3 == 0) | (draw("example", pos) >= WORD_DROPOUT_RATE)

    featurized = variants.withColumn(
        "features", let(F.filter(_words(col("text")), should_keep_word), model.features)
    )
    slot = pmod("example", lit(_BACKGROUND_SLOTS))
    backgrounds = negatives.groupBy(slot.alias("slot")).agg(
        min_by("features", "example").alias("around")
    )
    joined = featurized.withColumn("slot", when(col("variant") % 2 == 1, slot)).join(
        broadcast(backgrounds), "slot", "left"
    )
    merged_features = coalesce(array_union("features", "around"), "features")
    return joined.select("example", "label", merged_features.alias("features"))


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Grid-search the temperature and unknown-class shift that minimize log loss, and apply them to the model."""
    grid = [
        {"temperature": t, "shift": shift}
        for t, shift in product(TEMPERATURES, UNKNOWN_SHIFTS)
    ]
    scored = held_out.select("label", model.log_odds(col("features")).alias("log_odds"))
    trials = scored.select(
        "*",
        inline(
            nested_literal(grid, "array<struct<temperature: double, shift: double>>")
        ),
    )
    adjusted = transform(
        "log_odds",
        lambda logit, label: logit / col("temperature")
        + when(label == 0, col("shift")).otherwise(0),
    )
    loss = let(
        adjusted, lambda log_odds: _log_sum_exp(log_odds) - log_odds[col("label")]
    )
    losses = trials.groupBy("temperature", "shift").agg(avg(loss).alias("loss"))
    temperature, shift, _ = losses.orderBy("loss", "temperature", "shift").first()
    return replace(
        model,
        intercepts=[
            round(bias / temperature + shift * (label == 0), 3)
            for label, bias in enumerate(model.intercepts)
        ],
        weights=[
            [round(weight / temperature, 3) for weight in weights]
            for weights in model.weights
        ],
    )


def with_licenses(
    documents: DataFrame,
    model: LicenseModel,
    *,
    min_probability: float = 0.5,
    paragraph_end: str = LINE_FEED,
) -> DataFrame:
    """Classify every paragraph of ``text``, without truncation, and add ``findings`` and ``licenses`` columns.

    ``findings`` has one entry per paragraph whose predicted class is a family with at least ``min_probability``. Each
    holds the zero-based ``paragraph`` index, ``family``, ``probability``, ``similarity`` to that family's closest
    template, and ``is_confirmed``. ``licenses`` lists the distinct confirmed families, sorted. Both are empty for null
    or empty text. Ties go to the unknown class, then to the earlier family. All rows are kept, including duplicates,
    and empty input gives empty output. Existing columns with those two names are replaced; all others pass through.

    Args:
        paragraph_end: Paragraph delimiter regex. Use :data:`BLANK_LINE` for source code and other hard-wrapped text.
    """

    def build_finding(index: Column, paragraph: Column, log_odds: Column) -> Column:
        label = (array_position(log_odds, array_max(log_odds)) - 1).cast("int")
        probability = exp(array_max(log_odds) - _log_sum_exp(log_odds))

        def build_struct(similarity: Column) -> Column:
            return struct(
                index.alias("paragraph"),
                nested_literal(model.classes, "array<string>")[label].alias("family"),
                probability.alias("probability"),
                similarity.alias("similarity"),
                (similarity >= MIN_SIMILARITY).alias("is_confirmed"),
            )

        finding = let(
            model.similarity(paragraph["features"], paragraph["n_words"], label),
            build_struct,
        )
        return when((label > 0) & (probability >= min_probability), finding)

    def classify(paragraph: Column, index: Column) -> Column:
        return let(
            model.log_odds(paragraph["features"]),
            partial(build_finding, index, paragraph),
        )

    paragraphs = split(coalesce("text", lit("")), paragraph_end)
    findings = array_compact(
        transform(
            transform(paragraphs, lambda text: _featurize_paragraph(model, text)),
            classify,
        )
    )
    confirmed_families = F.filter("findings", lambda finding: finding["is_confirmed"])[
        "family"
    ]
    # Use a generator (explode) so findings are evaluated once, however often downstream expressions reference them.
    scanned = documents.withColumn("findings", explode(array(findings)))
    return scanned.withColumn(
        "licenses", sort_array(array_distinct(confirmed_families))
    )
