"""Detect and redact secrets using regex patterns and formats learned from labelled credentials.

A candidate is a long run of characters from the credential alphabet. It is reported if it is far more
likely under some format's automaton than under a background model of the corpus's candidates. This detects
keys with no preceding keyword such as "token", without flagging long words or paths.
"""

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.automata import ALPHABET, Automaton, infer_automaton
from millwright.llm.batches import flat_map_rows, map_slices
from millwright.llm.text import select_texts
from millwright.llm.token_formats import PUBLISHED_FORMATS, generate_sample_tokens

PLAIN_KINDS = ("assign", "access", "hex")
KINDS = (*PLAIN_KINDS, "learned")

_MIN_SECRET_LENGTH = 12
_CHARACTER = f"[{re.escape(ALPHABET)}]"
_CANDIDATE = re.compile(rf"{_CHARACTER}{_CHARACTER}{{{_MIN_SECRET_LENGTH - 1},}}")
# A run such as NAME=key or host/path/key is scored whole first, then split into progressively smaller parts.
_FINER_CANDIDATES = tuple(
    re.compile(rf"[^{delimiters}]{{{_MIN_SECRET_LENGTH},}}")
    for delimiters in ("=", "/+", ".")
)
_KEYWORDS = ("password", "passwd", "secret", "token", "api_key", "apikey")
_ASSIGNMENT = re.compile(
    rf"""(?ai:{"|".join(_KEYWORDS)})["']? *+[:=] *+["']?({_CHARACTER}+)"""
)
_KEYS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f][0-9a-f]{15,}"),
}

_ASCII = 128
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, format: string, evidence: double>>"


class Span(NamedTuple):
    """A range of code points, end exclusive. Learned spans also have a format and evidence in bits."""

    kind: str
    start: int
    end: int
    format: str | None = None
    evidence: float | None = None


@dataclass(frozen=True)
class SecretFormats:
    """One automaton per format, and a background model giving the cost in bits of each character bigram."""

    automata: dict[str, Automaton]
    ordinary: np.ndarray

    def likeliest(self, candidate: str) -> tuple[float, str | None]:
        """Return the best format's log2 likelihood ratio and name, or ``(-inf, None)`` if none matches."""
        min_bits, best_format = np.inf, None
        for name, automaton in self.automata.items():
            if (
                candidate[:1] in automaton.moves[0]
                and (bits := automaton.bits(candidate)) < min_bits
            ):
                min_bits, best_format = bits, name
        if best_format is None:
            return -np.inf, None
        return (
            float(self.ordinary[_encode_bigrams([candidate])].sum()) - min_bits,
            best_format,
        )


def extract_labelled_credentials(docs: DataFrame) -> DataFrame:
    """Extract the ``value`` of each assignment and access key in the texts, labelled with its ``format``.

    Bare hex strings are excluded because many are only digests or long numbers.
    """

    def extract_from_text(text: str) -> Iterator[tuple[str, str]]:
        yield from (
            ("assign", match[1].rstrip(".")) for match in _find_assignments(text)
        )
        yield from (("access", key) for key in _KEYS["access"].findall(text))

    return flat_map_rows(
        select_texts(docs).select("text"),
        extract_from_text,
        "format string, value string",
    )


def learn_formats(
    labelled_df: DataFrame,
    docs: DataFrame,
    published_formats: Iterable[str] = tuple(PUBLISHED_FORMATS),
    min_examples: int = 10,
    max_examples: int = 5000,
    max_length: int = 1000,
) -> SecretFormats:
    """Learn each ``format`` from its distinct ``value``s, and fit the background model on all of ``docs``.

    Each format is learned from at most ``max_examples`` values, sampled by hash, and is skipped if it has
    fewer than ``min_examples``. Nulls, invalid candidates and values longer than ``max_length`` are dropped.
    The ``published_formats`` are learned from generated samples, unless they are also labelled. Other
    columns are ignored, both DataFrames may be empty, and row order does not matter.
    """
    pattern = rf"\A{_CHARACTER}{{{_MIN_SECRET_LENGTH},{max_length}}}\z"
    valid_df = (
        labelled_df.select("format", "value")
        .dropna()
        .filter(F.col("value").rlike(pattern))
        .distinct()
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("format").orderBy(F.xxhash64("value"), "value")
    )
    sampled_df = valid_df.withColumn("lot", sample_rank).filter(
        F.col("lot") <= max_examples
    )
    examples_df = sampled_df.groupBy("format").agg(
        F.collect_list("value").alias("values")
    )
    automata_df = flat_map_rows(
        examples_df.filter(F.size("values") >= min_examples),
        lambda name, values: [(name, json.dumps(astuple(infer_automaton(values))))],
        "format string, automaton string",
    )
    automata = {
        name: infer_automaton(generate_sample_tokens(name))
        for name in published_formats
    }
    automata |= {
        name: Automaton(*json.loads(states))
        for name, states in sorted(automata_df.collect())
    }
    return SecretFormats(automata, _fit_background_model(docs))


def find_secrets(
    docs: DataFrame, formats: SecretFormats, min_evidence: float = 20
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` in each row's full text, sorted by start, then ``KINDS`` order.

    Each span has the fields of ``Span``. All regex spans are returned, even where kinds overlap; an
    assignment span starts at its keyword. A learned span requires ``min_evidence`` bits and is omitted if
    regex spans fully cover it. Null or empty texts have no spans. Every row is scanned, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    return flat_map_rows(
        select_texts(docs),
        lambda doc_id, text: [(doc_id, find_spans(text, formats, min_evidence))],
        f"doc_id long, spans {_SPANS_SCHEMA}",
    )


def redact_secrets(
    docs: DataFrame, formats: SecretFormats, min_evidence: float = 20
) -> DataFrame:
    """Like ``find_secrets``, but also return the redacted ``text``. Overlapping spans become one ``[SECRET]``."""

    def redact(doc_id: int, text: str) -> Iterator[tuple]:
        spans = find_spans(text, formats, min_evidence)
        parts = []
        cursor = 0
        for span in spans:
            if span.start >= cursor:
                parts.append(text[cursor : span.start])
            cursor = max(cursor, span.end)
        yield doc_id, spans, "[SECRET]".join([*parts, text[cursor:]])

    return flat_map_rows(
        select_texts(docs), redact, f"doc_id long, spans {_SPANS_SCHEMA}, text string"
    )


def find_spans(
    text: str, formats: SecretFormats, min_evidence: float = 20
) -> list[Span]:
    """Return the spans of the secrets in a single text."""
    spans = [Span("assign", *match.span()) for match in _find_assignments(text)]
    spans += [
        Span(kind, *match.span())
        for kind, regex in _KEYS.items()
        for match in regex.finditer(text)
    ]
    covered = bytearray(len(text))
    for span in spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)

    def search(
        start: int, end: int, pattern: re.Pattern, *fallback_patterns: re.Pattern
    ) -> None:
        for match in pattern.finditer(text, start, end):
            candidate = match[0].rstrip(".")
            evidence, name = formats.likeliest(candidate)
            if evidence >= min_evidence:
                learned_span = Span(
                    "learned",
                    match.start(),
                    match.start() + len(candidate),
                    name,
                    evidence,
                )
                spans.extend(
                    [learned_span]
                    if 0 in covered[learned_span.start : learned_span.end]
                    else []
                )
            elif fallback_patterns and not candidate.isalnum():
                search(*match.span(), *fallback_patterns)

    search(0, len(text), _CANDIDATE, *_FINER_CANDIDATES)
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_assignments(text: str) -> list[re.Match]:
    if ":" not in text and "=" not in text:
        return []
    return [
        match
        for match in _ASSIGNMENT.finditer(text)
        if len(match[1]) >= _MIN_SECRET_LENGTH
    ]


def _encode_bigrams(candidates: list[str]) -> np.ndarray:
    """Encode each character bigram as an integer. A space marks the start and end of a candidate."""
    codes = np.frombuffer(" ".join(["", *candidates, ""]).encode(), np.uint8).astype(
        np.intp
    )
    return codes[:-1] * _ASCII + codes[1:]


def _fit_background_model(docs: DataFrame) -> np.ndarray:
    """Fit a character-level Markov chain on all candidates, excluding secrets matched by the regexes."""

    def count_bigrams(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        texts = (
            _ASSIGNMENT.sub(" ", text) if _find_assignments(text) else text
            for text in batch[0].to_pylist()
        )
        candidates = " ".join(_CANDIDATE.findall(" ".join(texts)))
        for regex in _KEYS.values():
            candidates = regex.sub(" ", candidates)
        counts = np.bincount(
            _encode_bigrams([candidate.rstrip(".") for candidate in candidates.split()])
        )
        return np.flatnonzero(counts), counts[counts > 0]

    bigram_counts_df = map_slices(
        select_texts(docs).select("text"), count_bigrams, "step long, count long"
    )
    in_alphabet = np.isin(np.arange(_ASCII), list(f" {ALPHABET}".encode()))
    counts = np.ones((_ASCII, _ASCII))
    for bigram, count in bigram_counts_df.groupBy("step").sum("count").collect():
        counts[divmod(bigram, _ASCII)] += count
    return np.log2((counts @ in_alphabet)[:, None] / counts).ravel()
