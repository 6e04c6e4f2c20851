"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, even if obfuscated.

The detectors run on the raw text, then again after normalising homoglyphs, spelled-out digits and words
for "@" and ".". Spans from the second pass are mapped back to offsets in the source text.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from millwright.llm.batches import flat_map_rows
from millwright.llm.disguises import DeobfuscatedText
from millwright.llm.text import select_texts

KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, plain: boolean>>"


class Span(NamedTuple):
    """A code point range in the source text, end exclusive. ``plain`` spans match a standard pattern as is."""

    kind: str
    start: int
    end: int
    plain: bool


class _Detector:
    """Finds the leftmost non-overlapping matches of a regex, skipping those that fail validation.

    If the pattern starts with a run of the character class ``opening``, a match that fails at the start of
    the run would also fail inside it. Skipping those positions avoids quadratic time on long runs.
    """

    def __init__(
        self,
        kind: str,
        prefilter: str,
        pattern: str,
        validator: Callable[[str], bool] = bool,
        opening: str = "",
    ):
        self.kind, self._check = kind, validator
        self._cue = re.compile(prefilter)
        self._here = re.compile(pattern)
        self._ahead = re.compile(f"(?<!{opening}){pattern}") if opening else self._here

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        if not self._cue.search(text):
            return
        pos = 0
        while match := self._here.match(text, pos) or self._ahead.search(text, pos):
            if self._check(match[0]):
                yield match.span()
            pos = match.end()


def _extract_digits(found: str) -> list[int]:
    return [int(character) for character in found if character.isdigit()]


def _is_ip(found: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in found.split("."))


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


_MAILBOX = "[A-Za-z0-9._%+-]"
_STANDARD_DETECTORS = (
    _Detector(
        "email",
        "@",
        rf"{_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
        opening=_MAILBOX,
    ),
    _Detector("ip", r"\.[0-9]", r"[0-9]++(?:\.[0-9]++){3}", _is_ip, opening="[0-9]"),
    _Detector("card", "", r"[0-9](?:[ -]?[0-9])++", _is_card),
    _Detector(
        "phone",
        "",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda found: 10 <= len(_extract_digits(found)) <= 15,
    ),
)
# Ten digits without a country code. find_spans skips unformatted numbers as likely false positives.
_NATIONAL_PHONE_DETECTOR = _Detector(
    "phone",
    "[0-9][0-9]{3}",
    r"(?<![\w.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![\w-]|\.[0-9])",
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each row's full text, sorted by start, then ``KINDS`` order.

    Each span has the fields of ``Span``. All plain spans are returned, even where different kinds overlap;
    other spans are dropped if earlier matches fully cover them. Null or empty text has no spans. Every row
    is scanned, including duplicates and null ids; other columns are ignored. Empty input returns no rows.
    """
    schema = f"doc_id long, spans {_SPANS_SCHEMA}"
    return flat_map_rows(
        select_texts(docs), lambda doc_id, text: [(doc_id, find_spans(text))], schema
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Like ``find_personal_data``, plus ``text`` with each span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def redact(doc_id: int, text: str) -> Iterable[tuple]:
        spans, parts, cursor = find_spans(text), [], 0
        for span in spans:
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        yield doc_id, spans, "".join([*parts, text[cursor:]])

    return flat_map_rows(
        select_texts(docs), redact, f"doc_id long, spans {_SPANS_SCHEMA}, text string"
    )


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    spans = [
        Span(detector.kind, *bounds, True)
        for detector in _STANDARD_DETECTORS
        for bounds in detector.spans(text)
    ]
    covered = bytearray(len(text))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)

    normalised = DeobfuscatedText(text)
    for detector in (
        *(_STANDARD_DETECTORS if normalised.text != text else ()),
        _NATIONAL_PHONE_DETECTOR,
    ):
        for bounds in detector.spans(normalised.text):
            start, end = normalised.source_span(*bounds)
            is_bare_number = (
                detector is _NATIONAL_PHONE_DETECTOR
                and text[start:end].encode().isdigit()
            )
            if 0 in covered[start:end] and not is_bare_number:
                spans.append(Span(detector.kind, start, end, False))
                covered[start:end] = b"\1" * (end - start)
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )
