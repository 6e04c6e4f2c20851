"""Check that the filtered join matches a brute-force comparison of every block with every template."""

import random
import re
from itertools import pairwise

import pytest

from millwright.llm import licenses, queries
from millwright.llm.license_templates import PHRASES, TEMPLATES
from tests.llm.corpus import (
    altered,
    assert_rows_equal,
    frame,
    random_sentence,
    read_documents,
)


def split(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_mentions(words: list[str]) -> list[tuple]:
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    starts = range(len(words))
    return [
        (start, label)
        for start in starts
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


def reference_matches(rows: list[tuple], threshold: float) -> list[tuple]:
    stride = max(len(split(text)) for _, text in TEMPLATES)
    matches = []
    for doc_id, text in rows:
        bigrams = list(pairwise(split(text)))
        for start in range(0, len(bigrams), stride):
            for template_id, (label, template_text) in enumerate(TEMPLATES):
                template_bigrams = set(pairwise(split(template_text)))
                containment = len(
                    template_bigrams & set(bigrams[start : start + 2 * stride])
                ) / len(template_bigrams)
                matches += [(doc_id, start, template_id, label, containment)] * (
                    containment >= threshold
                )
    return matches


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    notices = (
        altered(rng, rng.choice(TEMPLATES)[1], rng.randint(0, 2)) for _ in range(200)
    )
    rows = [
        (
            n,
            f"{random_sentence(rng, rng.randrange(150))} {text} {random_sentence(rng, 9)}",
        )
        for n, text in enumerate(notices)
    ]
    expected = reference_matches(rows, threshold)
    assert len(expected) > 50
    assert_rows_equal(
        licenses.find_template_matches(frame(spark, rows), threshold=threshold),
        expected,
    )


def test_labels_include_template_matches_and_name_mentions(spark):
    bsd = "# Redistribution and use in source and\n# binary forms, with or without modification,\n#"
    rows = [
        (1, bsd + " are permitted provided that the following conditions are met:"),
        (2, "CC-BY-SA, or the MIT license; the mit\nLICENSE"),
        (3, "A mit licensee, an apache and a license under the bridge."),
    ]
    actual_df = licenses.scan_licenses(frame(spark, rows)).select(
        "doc_id", "mentions.start", "labels", "score"
    )
    expected = [
        (1, [], ["bsd"], 1.0),
        (2, [0, 5, 8], ["cc-by", "cc-by-sa", "mit"], 1.0),
        (3, [], [], 0.0),
    ]
    assert_rows_equal(actual_df, expected)


def test_distinguishes_related_licenses(spark):
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "{}General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version."
    )
    cases = {
        "Creative Commons Attribution-NonCommercial 4.0 International License": [
            "cc-by-nc"
        ],
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": [
            "cc-by-nc-nd"
        ],
        "Creative Commons Attribution-NoDerivs 3.0 Unported": ["cc-by-nd"],
        "Creative Commons Attribution 4.0 International License": ["cc-by"],
        "under the GNU Lesser General Public License, version 3": ["lgpl"],
        notice.format("Affero "): ["agpl"],
        notice.format("Lesser ") + notice.format(""): ["gpl", "lgpl"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
        "# SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
    }
    actual_df = licenses.scan_licenses(frame(spark, enumerate(cases))).select(
        "doc_id", "labels"
    )
    assert_rows_equal(actual_df, enumerate(cases.values()))


def test_handles_edge_case_rows(spark, rows):
    expected = [(doc_id, len(split(text)), [], [], 0.0) for doc_id, text, _ in rows]
    assert_rows_equal(licenses.scan_licenses(frame(spark, rows)), expected)


def test_name_mentions_match_reference_on_sample_data(spark, sample_dir):
    def build_expected_row(doc_id, text, _):
        mentions = reference_mentions(split(text))
        starts = [start for start, _ in mentions]
        labels = ",".join(sorted({label for _, label in mentions}))
        first = min(starts, default=None)
        last = max(starts, default=None)
        return doc_id, len(split(text)), len(mentions), first, last, labels

    actual_df = queries.license_labels(spark, sample_dir)
    assert_rows_equal(
        actual_df.drop("labels", "score"),
        [build_expected_row(*row) for row in read_documents(sample_dir)],
    )
    for row in actual_df.filter("n_base > 0").collect():
        assert set(row.base_labels.split(",")) <= set(row.labels.split(","))
