"""Learned formats find held-out credentials and spare ordinary text. All are made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import product
from math import inf
from string import ascii_letters, digits

import numpy as np
import pytest

from millwright.llm import credentials, queries
from millwright.llm.automata import infer_automaton
from millwright.llm.token_formats import PUBLISHED_FORMATS, generate_sample_tokens
from tests.llm.corpus import assert_rows_equal, frame, random_sentence, read_documents

LABELLED_SCHEMA = "format string, value string, lot string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_internal_key(rng: random.Random) -> str:
    body = "".join(rng.choices(ascii_letters + digits, k=22))
    return f"{rng.choice(['mw_live', 'mw_test'])}_{body}-{rng.randrange(10**4):04}"


@pytest.fixture(scope="module")
def formats(spark):
    rng = random.Random(0)
    docs_df = frame(
        spark,
        [
            (
                n,
                f"{random_sentence(rng, 300)} API_KEY: {random_internal_key(rng)}. And on",
            )
            for n in range(100)
        ],
    )
    return credentials.learn_formats(
        credentials.extract_labelled_credentials(docs_df), docs_df
    )


def test_state_merging_infers_loop_from_repeating_pattern():
    rng = random.Random(1)
    automaton = infer_automaton(
        "k" + "-_" * int(rng.expovariate(np.log(2))) for _ in range(4000)
    )
    assert len(automaton.moves) == 3
    assert automaton.bits("k" + "-_" * 40) == pytest.approx(41, rel=0.05)
    assert automaton.bits("k-") == automaton.bits("-_") == automaton.bits("") == inf


def test_probabilities_sum_to_one():
    rng = random.Random(2)
    automaton = infer_automaton(
        rng.choice(["", "7", "-"]) + str(rng.randrange(150)) for _ in range(2000)
    )
    strings = (
        "".join(chars)
        for length in range(6)
        for chars in product(digits + "-", repeat=length)
    )
    assert sum(2 ** -automaton.bits(text) for text in strings) == pytest.approx(
        1, abs=0.01
    )


@pytest.mark.parametrize("name", [*PUBLISHED_FORMATS, "assign"])
def test_detects_held_out_credentials_without_keyword(formats, name):
    rng = random.Random(3)
    keys = (
        [random_internal_key(rng) for _ in range(200)]
        if name == "assign"
        else generate_sample_tokens(name, seed=1)
    )
    contexts = [
        ("é😀 use ", "."),
        ("export CI_AUTH=", "\n"),
        ("https://example.org/hooks/", "/send"),
    ]
    hits = 0
    for key, (prefix, suffix) in product(keys, contexts):
        spans = credentials.find_spans(prefix + key + suffix, formats)
        hits += ("learned", len(prefix), len(prefix + key), name) in [
            span[:4] for span in spans
        ]
    assert hits >= 0.99 * len(keys) * len(contexts)


def test_ignores_ordinary_words_and_near_misses(formats):
    rng = random.Random(4)
    key = random_internal_key(rng)
    non_secrets = "npm_config_registry getElementsByTagName /usr/local/lib/python3.13/site-packages 2025-03-28T10"
    text = f"{random_sentence(rng, 5000)} {non_secrets} {key[:-1]} {key}7 xy{key[2:]} ghp_tooShortToBeAKey"
    assert credentials.find_spans(text, formats) == []


def test_rule_based_spans_match_reference_patterns(formats):
    rng = random.Random(5)
    parts = "token ToKen toKen ſecret api_key APIKEY = : \" ' AKIA 0123456789 ABCDEF7 abcdef . é".split()
    for _ in range(5000):
        text = "".join(rng.choices([*parts, " ", "=", "token="], k=rng.randint(1, 14)))
        spans = credentials.find_spans(text, formats)
        assert [
            span[:3] for span in spans if span.kind != "learned"
        ] == reference_spans(text)


def test_redaction_merges_overlapping_spans(spark, formats):
    key = generate_sample_tokens("github", 1, seed=2)[0]
    docs_df = frame(spark, [(1, f"token={'ab' * 10}, {key} or {key}"), (2, None)])
    expected = [(1, "[SECRET], [SECRET] or [SECRET]"), (2, "")]
    assert_rows_equal(
        credentials.redact_secrets(docs_df, formats).drop("spans"), expected
    )


def test_learning_caps_examples_and_ignores_order_duplicates_and_nulls(spark):
    rng = random.Random(6)
    valid_rows = [("house", random_internal_key(rng), "extra") for _ in range(300)]
    edge_cases = [
        ("house", None),
        (None, "a" * 20),
        ("house", "é" * 20),
        ("house", "a" * 5000),
        ("rare", "b" * 20),
    ]

    def learn_automata(rows: list[tuple], max_examples: int) -> dict:
        labelled_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
        return credentials.learn_formats(
            labelled_df, frame(spark, []), (), max_examples=max_examples
        ).automata

    baseline = learn_automata(valid_rows, 100)
    assert list(baseline) == ["house"]
    assert baseline == learn_automata(
        valid_rows[::-1] + valid_rows[:1] * 500 + [(*row, None) for row in edge_cases],
        100,
    )
    assert baseline != learn_automata(valid_rows, 200)


def test_handles_edge_case_rows(spark, rows):
    long_runs = [
        (20, "f" * 300_000),
        (21, "=token" + " " * 100_000),
        (22, ".=" * 9000 + "." * 20),
    ]
    rows = rows and rows + long_runs
    docs_df = frame(spark, rows)
    formats = credentials.learn_formats(
        credentials.extract_labelled_credentials(docs_df), docs_df
    )
    actual_df = credentials.find_secrets(docs_df, formats).select("doc_id", "spans.end")
    assert_rows_equal(
        actual_df,
        [(row[0], [end for *_, end in reference_spans(row[1])]) for row in rows],
    )


def test_matches_reference_on_sample_data(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str, _) -> tuple:
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert_rows_equal(
        queries.secret_spans(spark, sample_dir),
        [build_expected_row(*row) for row in read_documents(sample_dir)],
    )
