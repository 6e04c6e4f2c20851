"""Test quality metrics against a pure-Python reference and line rules against hand-labelled cases."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq

from millwright.llm import quality, queries
from tests.llm.corpus import assert_rows_equal, frame, random_sentence, read_documents

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Synthetic lines mapped to the rule each one fails, or None if it passes.
LINE_CASES = {
    "It rained all day.": None,
    "She said: “It costs $5, or 10% less!”": None,
    "It ended. And then the page was cut": None,
    "今天下雨了。": None,
    "NATO met the EU.": None,
    " \t": None,
    "Our privacy policy is discussed at length here. "
    + "More is said about it. " * 9: None,
    "buy cheap watches best price": "punctuation",
    "THIS OFFER ENDS TONIGHT.": "punctuation",
    "Wow### so$$$ much*** noise.": "punctuation",
    "Home | News | Sport | Weather.": "navigation",
    "Shop » Garden » Tools": "navigation",
    "  Read more...": "navigation",
    "© 2020 Example Ltd. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
}


def reference_counts(doc_id: int, text: str | None, _=None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + i
            for pos, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_lines_are_removed_by_expected_rule(spark):
    result = quality.assess_quality(frame(spark, [(1, "\n".join(LINE_CASES))])).first()
    assert [tuple(line) for line in result.removed_lines] == [
        case for case in enumerate(LINE_CASES.values()) if case[1]
    ]
    assert result.clean_text == "\n".join(
        line for line, rule in LINE_CASES.items() if not rule
    )


def test_documents_are_rejected_only_beyond_thresholds(spark):
    rng = random.Random(0)
    body = random_sentence(rng, 200)[:699] + "."
    repeated = f"{random_sentence(rng, 25)} " * 2
    rows = [
        (1, f"{body}\n{'x' * 300}"),
        (2, f"{body}\n{'x' * 301}"),
        (3, random_sentence(rng, 50)),
        (4, random_sentence(rng, 49)),
        (5, repeated + random_sentence(rng, 50)),
        (6, repeated + random_sentence(rng, 49)),
    ]
    docs = frame(spark, rows)
    filtered = quality.filter_by_quality(docs)
    assert filtered.columns == docs.columns
    expected = [(*row, "extra") for row in [(1, body), rows[2], rows[4]]]
    assert_rows_equal(filtered.select("doc_id", "text", "kept"), expected)


def test_edge_case_rows_match_reference(spark, rows):
    assessed = quality.assess_quality(frame(spark, rows))
    assert_rows_equal(
        assessed.select(COUNT_COLUMNS), [reference_counts(*row) for row in rows]
    )


def test_sample_matches_reference_counts_and_quality_labels(spark, sample_dir):
    assessed = queries.quality_verdicts(spark, sample_dir)
    assert_rows_equal(
        assessed.select(COUNT_COLUMNS),
        [reference_counts(*row) for row in read_documents(sample_dir)],
    )
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    label_by_id = {row["doc_id"]: row["quality"] for row in labels}
    labelled_rows = [
        row
        for row in assessed.filter("NOT base_failed").collect()
        if row.doc_id in label_by_id
    ]
    assert all(row.kept for row in labelled_rows if label_by_id[row.doc_id])
    assert sum(
        row.kept == label_by_id[row.doc_id] for row in labelled_rows
    ) > 0.97 * len(labelled_rows)
