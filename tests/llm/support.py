"""Helpers for building and inspecting small corpus DataFrames. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from tripgauge.sources.tables import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 34 !!",
    "a\x00b \x0b\x0c c\u00a0d\u2003e \U0001f600 ▁ É",
    "x" * 30_000,
]


def make_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        3
    )


def with_conflicting_columns(df, *names):
    """Add placeholder string columns to test for name collisions with the columns an operator uses."""
    return df.withColumns({name: lit("extra") for name in names})


def generate_text(seed, n_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def collect_sorted_tuples(rows):
    """Return the rows of a DataFrame or iterable as tuples, sorted by ``repr`` for a null-safe ordering."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
