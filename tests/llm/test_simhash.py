"""Test SimHash fingerprints, edges and connected components against brute-force implementations."""

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tripgauge.llm import components, queries, simhash
from tripgauge.sources.tables import create_small_dataframe


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def compute_reference_components(fingerprints, labels, max_distance):
    """Return the minimum label in each fingerprint's connected component."""
    values = np.array([value % 2**64 for value in fingerprints], np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        labels != (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = min_labels
    return labels.tolist()


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS[1:5],
        "One",
        "one TWO",
        "a b c d",
        "ÀB c " * 50,
        generate_text(1, 500),
    ],
    ids=len,
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(monkeypatch, text):
    monkeypatch.setattr(simhash, "SHINGLE_BATCH", 64)
    assert simhash.fingerprint(
        text.encode(), 3
    ) % 2**64 == compute_reference_fingerprint(text)


@pytest.mark.parametrize(
    "max_distance, bucket_rows", [(0, 1024), (1, 20), (2, 1024), (2, 20), (3, 150)]
)
def test_bucket_splitting_preserves_connected_components(
    spark, max_distance, bucket_rows
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(20)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(1200)
    ]
    fingerprints = sorted(
        {
            (centres[max(0, i % 30 - 10)] ^ mask) - 2**63
            for i, mask in enumerate(flip_masks)
        }
    )
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    ).repartition(4)
    component_ids = dict(
        components.find_connected_components(
            simhash.find_spanning_edges(fingerprints_df, max_distance, bucket_rows)
        ).collect()
    )
    assert [
        component_ids.get(value, value) for value in fingerprints
    ] == compute_reference_components(fingerprints, fingerprints, max_distance)


def test_every_pair_within_max_distance_meets_all_thresholds_of_some_chain():
    bits = 1 << np.arange(64)
    masks = simhash.build_chain_masks(2)
    hamming_distances = np.bitwise_count(
        ((bits[:, None] | bits).reshape(-1, 1, 1) & masks).view(np.uint64)
    )
    assert (hamming_distances <= np.arange(1, 6) * 2 // 5).all(axis=2).any(axis=1).all()


def test_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *[(5000, leaf) for leaf in range(1000, 2000)],
        (7000, 7000),
        (path[0], path[1]),
    ]
    components_df = components.find_connected_components(
        create_small_dataframe(spark, edges, "node long, other long")
    )
    assert dict(components_df.collect()) == dict.fromkeys(
        range(1, 200), 0
    ) | dict.fromkeys([*range(1001, 2000), 5000], 1000)


def test_edge_case_rows_are_deduplicated_to_one_per_group(spark):
    long_text = generate_text(1, 100_000)
    short_text = generate_text(2, 50)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (5, long_text),
        (4, long_text.upper() + " end"),
        (6, short_text),
        (6, short_text),
    ]
    rows += [(None, short_text), (None, "alone"), (6, "same id, other text")]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "fingerprint", "component_id", "row", "root"
    )
    assert collect_sorted_tuples(
        simhash.find_near_duplicate_groups(docs).drop("fingerprint")
    ) == collect_sorted_tuples(
        [
            (1, 1),
            (2, 1),
            (3, 1),
            (5, 4),
            (4, 4),
            (6, 6),
            (6, 6),
            (None, 6),
            (None, None),
            (6, 6),
        ]
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_sorted_tuples(
        deduped_df.select("doc_id", "text")
    ) == collect_sorted_tuples(rows[i] for i in (0, 4, 5, 8, 9))


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_job_matches_all_pairs_comparison(spark, corpus):
    doc_ids, texts = zip(
        *queries.read_corpus_table(spark, corpus, "documents")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = [compute_reference_fingerprint(text) for text in texts]
    expected = zip(
        doc_ids,
        [f"{value:016x}" for value in fingerprints],
        compute_reference_components(fingerprints, doc_ids, 2),
    )
    assert collect_sorted_tuples(
        queries.group_near_duplicates(spark, corpus)
    ) == collect_sorted_tuples(expected)
