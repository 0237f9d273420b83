"""Test license detection on notices worded differently from the templates. All notices and owners are fictional."""

import pytest
from pyspark.sql.functions import col, inline, size

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_executed_plan,
    generate_text,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tripgauge.llm import licenses, queries

NOTICES = {
    "This project is licensed under the MIT licence; see the file LICENSE.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "All code here is released under the APACHE LICENSE, VERSION 2.0, by its authors.": "Apache",
    "Our tools are distributed under the terms of the GNU General Public License v3.": "GPL",
    "The parser is available under the GNU Lesser General Public License, or later.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Text is available under CC BY-SA 4.0; additional terms may apply.": "CC-BY-SA",
    "Photos are licensed under CC BY-NC 4.0 unless noted.": "CC-BY-NC",
    "This article is licensed under CC BY 4.0.": "CC-BY",
    "Copyright 2020 Example Ltd. All rights reserved.": "proprietary",
    "Redistribution and use in source and binary forms, with or without": "BSD",
}
NON_LICENSE_TEXTS = [
    "My driving license expired in the general chaos of moving.",
    "The MIT campus is open to the public.",
    "Licensed under the Eclipse Public License.",
    "Released under the Example Corporation License.",
    "He was released under a new law, and all his rights were restored.",
]


@pytest.fixture(scope="module")
def model(spark, corpus):
    return licenses.train_license_model(
        queries.read_corpus_table(spark, corpus, "documents")
    )


def test_classifies_license_families_without_false_positives(spark, model):
    scanned_df = licenses.with_licenses(
        make_documents_df(spark, enumerate([*NOTICES, *NON_LICENSE_TEXTS])), model
    )
    expected = {text: [family] for text, family in NOTICES.items()} | {
        text: [] for text in NON_LICENSE_TEXTS
    }
    assert {row.text: row.licenses for row in scanned_df.collect()} == expected


def test_findings_report_paragraph_index_at_both_ends_of_long_text(spark, model):
    text = "\n".join(
        [
            "All rights reserved.",
            *[generate_text(seed, 50) for seed in range(2000)],
            "Released under the MIT License.",
        ]
    )
    row = licenses.with_licenses(make_documents_df(spark, [(1, text)]), model).first()
    assert row.licenses == ["MIT", "proprietary"]
    assert [
        (finding.paragraph, finding.family, finding.similarity)
        for finding in row.findings
    ] == [
        (0, "proprietary", 1.0),
        (2001, "MIT", 1.0),
    ]
    assert all(0.8 < finding.probability <= 1 for finding in row.findings)


def test_notice_in_multiline_comment_is_one_paragraph(spark, model):
    lines = [
        "A tool.",
        "",
        "Released",
        "under the",
        "MIT",
        "License.",
        "",
        "",
        "All rights",
        "reserved.",
    ]
    docs = make_documents_df(
        spark,
        [
            (1, "".join(f" * {line}\r\n" for line in lines)),
            *enumerate(EDGE_CASE_TEXTS, 2),
        ],
    )
    scanned_df = licenses.with_licenses(docs, model, paragraph_end=licenses.BLANK_LINE)
    findings_df = scanned_df.select("doc_id", inline("findings")).select(
        "doc_id", "paragraph", "family", "is_confirmed"
    )
    assert collect_sorted_tuples(findings_df) == [
        (1, 1, "MIT", True),
        (1, 2, "proprietary", True),
    ]


def test_edge_case_rows_are_scanned_without_python_udfs_or_hash_shuffle(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "plain"), (9, "plain"), (9, "plain")]
    scanned_df = licenses.with_licenses(
        with_conflicting_columns(
            make_documents_df(spark, rows), "findings", "licenses", "paragraph"
        ),
        model,
    )
    assert collect_sorted_tuples(scanned_df) == collect_sorted_tuples(
        (*row, [], [], "extra") for row in rows
    )
    assert not any(
        name in get_executed_plan(scanned_df)
        for name in ("Python", "Pandas", "Arrow", "hashpartitioning")
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_trains_with_custom_templates_on_empty_or_edge_case_corpus(spark, texts):
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "label", "features", "paragraph"
    )
    model = licenses.train_license_model(
        docs, {"house": ["For internal use only.", "Do not share outside the team."]}
    )
    scanned_df = licenses.with_licenses(
        make_documents_df(spark, [(1, "FOR INTERNAL USE ONLY")]), model
    )
    assert scanned_df.first().licenses == ["house"]
    assert licenses.with_licenses(docs, model).count() == len(texts)


def test_scan_flags_exactly_the_corpus_documents_with_notices(spark, corpus):
    docs = queries.read_corpus_table(spark, corpus, "documents")
    has_notice = col("text").rlike("(?i)licensed under|released under|rights reserved")
    flags_df = (
        queries.scan_licenses(spark, corpus)
        .join(docs, "doc_id")
        .select(has_notice, size("licenses") > 0)
    )
    assert collect_sorted_tuples(flags_df.distinct()) == [(False, False), (True, True)]
