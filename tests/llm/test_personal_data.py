"""Test that plain PII matches the reference regexes and obfuscated PII maps back to its source offsets.

All addresses and numbers are synthetic.
"""

import re
import time
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm import queries
from millwright.llm.personal_data import (
    KINDS,
    find_personal_data,
    redact_personal_data,
    find_spans,
)
from tests.llm.corpus import assert_rows_equal, frame, read_documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.sub("[^0-9]", "", candidate)][::-1]
        luhn_sum = sum(
            int(c) for n, digit in enumerate(digits) for c in str(digit * (1 + n % 2))
        )
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (k, *m.span())
        for k in KINDS
        for m in re.finditer(PATTERNS[k], text)
        if is_valid(k, m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=2000, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+-_ (é😀019", "x@y.z", "1.2", "256", "0000000", "4111111111111111"]
        )
    )
)
def test_plain_spans_match_reference_patterns(parts):
    text = "".join(parts)
    assert [span[:3] for span in find_spans(text) if span.plain] == reference_spans(
        text
    )


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jo.doe [at] example [dot] com"),
        ("email", "jo(at)mail.example(.)org"),
        ("email", "jo dot doe at mail dot example dot com"),
        ("email", "jo AT example.com"),
        ("email", "jo @ example DOT net"),
        ("email", "ｊｏ＠ｅｘａｍｐｌｅ．ｃｏｍ"),
        ("email", "jо@еx\u200bample.cоm"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "192[.]0[.]2[.]𝟏𝟕"),
        ("card", "four one one one " + "1111 " * 2 + "one, one, ONE-one"),
        ("card", "٤١١١–1111–1111–1111"),
        ("phone", "plus one 202 five five five zero one 43"),
        ("phone", "two zero two five five five zero one four three"),
        ("phone", "(202) 555-0143"),
    ],
)
def test_detects_obfuscated_identifiers(kind, disguised):
    prefix = "😀 ﬁrst, one\u00ad [dot] ½ then: "
    spans = find_spans(f"{prefix}{disguised}; bye")
    assert (kind, len(prefix), len(prefix + disguised), False) in spans
    assert all(
        len(prefix) <= span.start < span.end <= len(prefix + disguised)
        for span in spans
    )


@pytest.mark.parametrize(
    "text",
    [
        "Look at the dot product at one point.",
        "We met at example.com, at two or three.",
        "Order 2025550143 weighs four, five or six tons.",
        "Someone phoned. Это обычный текст.",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_spans(text) == []


def test_long_repetitive_input_takes_linear_time():
    start_time = time.process_time()
    for unit in ("aaaa", "1111", "1.1.", "one ", " at a"):
        find_spans(unit * 50_000 + ".1 @")
    assert time.process_time() - start_time < 10


def test_redacts_overlapping_spans_once(spark):
    docs = frame(spark, [(1, "Ask jo dot doe@example.com or +1 202 555 0143.")])
    assert redact_personal_data(docs).first().text == "Ask [EMAIL] or [PHONE]."


def test_edge_case_rows_have_no_spans(spark, rows):
    assert_rows_equal(
        find_personal_data(frame(spark, rows)), [(doc_id, []) for doc_id, _, _ in rows]
    )


def test_sample_matches_reference(spark, sample_dir):
    def build_expected(doc_id, text, _):
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in KINDS)
        return doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized

    actual = queries.personal_data_spans(spark, sample_dir)
    assert_rows_equal(
        actual, [build_expected(*row) for row in read_documents(sample_dir)]
    )


@pytest.mark.parametrize(
    "ending", ["it", "jp", "co dot za", "dev", " dot ".join("abcdefghijk") + " dot org"]
)
def test_detects_spelled_out_email_with_country_code_or_common_tld(ending):
    # Synthetic address.
    address = f"jo at example dot {ending}"
    assert find_spans(f"Ask {address}, please") == [
        ("email", 4, 4 + len(address), False)
    ]


@pytest.mark.parametrize(
    "text", ["Look at the dot com bubble", "I WAS AT A DOT COM", "aim at red dot sight"]
)
def test_prose_containing_at_and_dot_is_not_detected_as_email(text):
    assert find_spans(text) == []
