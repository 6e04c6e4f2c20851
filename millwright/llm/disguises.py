"""Transducers that reverse common obfuscations of identifiers and track each character's source offset."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Maps Cyrillic and Greek letters to their Latin lookalikes.
HOMOGLYPHS = dict(
    zip(
        "АВЕКМНОРСТУХаеорсухЅІЈѕіјΑΒΕΖΗΙΚΜΝΟΡΤΥΧαινορυ",
        "ABEKMHOPCTYXaeopcyxSIJsijABEZHIKMNOPTYXaivopu",
        strict=True,
    )
)
DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
# The word "at" is too common to treat as obfuscation unless the domain after it ends in a two-letter
# country code or one of these generic TLDs, and does not start with one of these function words.
GENERIC_DOMAINS = (
    "aero app asia biz blog cloud club com coop dev edu email example gov info int mil mobi museum name net "
    "online org pro shop site store tech xyz"
).split()
FUNCTION_WORDS = "a an any each every her his its my no our some that the their these this those your".split()

_DIGIT_WORD = "|".join(DIGIT_WORDS)
_DOT = r"(?: ?[\[({<] ?(?:(?i:dot)|\.) ?[\])}>] ?| (?i:dot) (?=\w))"
_LABEL = r"[A-Za-z0-9-]{1,63}+"
_TLD = rf"(?i:{'|'.join(GENERIC_DOMAINS)}|[a-z][a-z])"
# A domain name has at most 127 labels.
_LAST_LABELS = rf"(?:{_LABEL}(?:{_DOT}|\.)){{0,125}}{_TLD}(?![\w@-]|\.\w)"
_NO_FUNCTION_WORD = rf"(?!(?i:{'|'.join(FUNCTION_WORDS)}) (?i:dot) )"
_AT = (
    r" ?[\[({<] ?(?:(?i:at)|@) ?[\])}>] ?"
    rf"| (?i:at) {_NO_FUNCTION_WORD}(?=(?:{_LABEL}\.){{0,125}}{_LABEL}{_DOT}{_LAST_LABELS})"
    rf"| (?:AT {_NO_FUNCTION_WORD}|@ )(?={_LABEL}(?:{_DOT}|\.){_LAST_LABELS})"
)


class Transducer(NamedTuple):
    """A regex rewrite rule. ``cues`` is a prefilter: the lowercased text must contain one for a match."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]
    cues: tuple[str, ...] = ("",)


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


def _normalize_character(match: re.Match) -> str:
    character = match[0]
    category = unicodedata.category(character)
    if category in ("Cf", "Mn", "Me"):
        return ""
    if category == "Nd":
        return str(unicodedata.digit(character))
    if category == "Pd":
        return "-"
    normalized = HOMOGLYPHS.get(character) or unicodedata.normalize("NFKC", character)
    return normalized if normalized.isascii() else character


TRANSDUCERS = (
    Transducer(re.compile(r"[^\x00-\x7FÀ-ÿ]"), _normalize_character),
    Transducer(
        re.compile(
            rf"\b(?ai:({_DIGIT_WORD}))\b(?:(?:, |[ -])(?=(?ai:{_DIGIT_WORD})\b))?"
        ),
        lambda match: str(DIGIT_WORDS.index(match[1].lower())),
    ),
    Transducer(re.compile(r"\b(?ai:plus) (?=[0-9])"), lambda _: "+", ("plus ",)),
    Transducer(re.compile(_AT), lambda _: "@"),
    Transducer(re.compile(_DOT), lambda _: ".", ("dot", "[", "(", "{", "<")),
)


class DeobfuscatedText:
    """The ``text`` produced by applying all transducers, with an offset mapping to the source."""

    def __init__(self, source: str):
        self.text = source
        self._passes: list[list[_Edit]] = []
        for transducer in TRANSDUCERS:
            self._apply(transducer)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that produced ``text[start:end]``, which must not be empty."""
        for edits in reversed(self._passes):
            start = _origin(edits, start)[0]
            end = _origin(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> None:
        edits: list[_Edit] = []

        def rewrite_and_record(match: re.Match) -> str:
            replacement = transducer.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        lowercased = self.text.lower() if any(transducer.cues) else ""
        if any(cue in lowercased for cue in transducer.cues):
            self.text = transducer.pattern.sub(rewrite_and_record, self.text)
            self._passes.append(edits)


def _origin(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Map a character position in the output of one pass to its span in that pass's input."""
    n_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
    if n_preceding:
        edit = edits[n_preceding - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
