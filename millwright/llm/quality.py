"""Line-level quality filtering: remove lines that fail a rule, then reject documents that lose too much text.

All logic uses per-document column expressions, so there are no shuffles or Python UDFs.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.text import (
    WORD,
    let,
    split_lines,
    text_or_empty,
    with_struct_fields,
    extract_words,
)

# Phrases commonly found in web page boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Link and button labels, matched only when the line contains no other letters.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

SYMBOL = "[#*$%&|<>]"

_SENTENCE_END = r"""[.!?:;…؟।]["'”’»)\]]*(?:\s|$)|[。！？]"""
_NOISE_PUNCTUATION = r"[#*$%&<>=~^_{}\\]+|[!?]{2,}"
_MENU_SEPARATOR = r"[|•]|\s[>»›·/]\s"


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    # Punctuation: a line fails if it has no sentence terminator, is all caps with at least this many
    # letters, or has noise such as "###" and "!!" that both reaches this count and exceeds this ratio.
    min_shouted_letters: int = 12
    min_clutter: int = 4
    max_clutter_share: float = 0.15
    # Navigation: a line fails if it is a label, or a menu with enough items that are short on average.
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    min_menu_items: int = 3
    max_menu_item_chars: int = 30
    # Boilerplate: a line fails if it contains a listed phrase and is too short to hold other content.
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_chars: int = 200
    # Document-level thresholds.
    max_lost_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics and a pass/fail flag to each row, replacing any columns with the same names.

    - Computed on the original text: ``n_words``; ``word_chars``; ``n_symbols``; ``n_dup_lines``, non-blank
      lines that duplicate an earlier line; ``n_repeat_words``, words covered by repeated trigrams; and
      ``base_failed``, true if the text has too few words or is too repetitive.
    - ``removed_lines``, the zero-based number and first failed rule of each removed line; ``clean_text``,
      the remaining text; and ``lost_share``, the fraction of line characters removed. Blank lines are kept.
    - ``kept``, true unless ``base_failed`` is set or too much text was removed. Values at a threshold pass.

    Null text is treated as empty: it has zero counts and is rejected. Each row is evaluated independently
    on its full text. Empty input returns no rows.
    """
    text = text_or_empty()
    doc_stats = F.struct(
        let(extract_words(text), _compute_word_stats).alias("words"),
        F.transform(
            split_lines(text),
            lambda line, line_no: _evaluate_line(line, line_no, rules),
        ).alias("lines"),
    )
    return with_struct_fields(
        docs,
        let(
            doc_stats,
            lambda stats: _evaluate_document(
                text, stats["words"], stats["lines"], rules
            ),
        ),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the passing rows with their original columns and with failed lines removed from ``text``."""
    assessed = assess_quality(docs.select(F.struct("*").alias("row"), "text"), rules)
    cleaned_row = F.col("row").withField("text", F.col("clean_text"))
    return assessed.filter("kept").select(cleaned_row.alias("row")).select("row.*")


def _evaluate_line(line: Column, line_no: Column, rules: QualityRules) -> Column:
    failed_rule = (
        F.when(~line.rlike(WORD), None)
        .when(_is_boilerplate(line, rules), "boilerplate")
        .when(_is_navigation(line, rules), "navigation")
        .when(_is_badly_punctuated(line, rules), "punctuation")
    )
    return F.struct(
        line.alias("text"), line_no.alias("line_no"), failed_rule.alias("rule")
    )


def _is_boilerplate(line: Column, rules: QualityRules) -> Column:
    is_short = F.length(line) <= rules.max_notice_chars
    return is_short & line.rlike(
        rf"(?i)\b{_regex_alternation(rules.boilerplate_phrases)}\b"
    )


def _is_navigation(line: Column, rules: QualityRules) -> Column:
    n_items = F.regexp_count(line, F.lit(_MENU_SEPARATOR)) + 1
    is_menu = n_items >= F.greatest(
        F.lit(rules.min_menu_items), F.length(line) / rules.max_menu_item_chars
    )
    return is_menu | line.rlike(
        rf"(?i)^\P{{L}}*+{_regex_alternation(rules.navigation_labels)}\P{{L}}*+$"
    )


def _is_badly_punctuated(line: Column, rules: QualityRules) -> Column:
    n_uppercase = F.regexp_count(line, F.lit(r"\p{Lu}"))
    is_all_caps = ~line.rlike(r"[\p{Ll}\p{Lo}]") & (
        n_uppercase >= rules.min_shouted_letters
    )
    n_noise_chars = F.length(F.array_join(extract_words(line, _NOISE_PUNCTUATION), ""))
    max_noise_chars = F.greatest(
        F.lit(rules.min_clutter - 1), F.length(line) * rules.max_clutter_share
    )
    return ~line.rlike(_SENTENCE_END) | is_all_caps | (n_noise_chars > max_noise_chars)


def _regex_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _compute_word_stats(words: Column) -> Column:
    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def pack_hash_and_start(_: Column, start: Column) -> Column:
        return F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32).bitwiseOR(
            start
        )

    def unpack_trigram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    # Sorting integers is cheap, so only trigrams with a duplicate hash are compared as strings.
    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), pack_hash_and_start
    )
    candidates = _find_duplicates(hashes, lambda packed: F.shiftright(packed, 32))
    duplicates = _find_duplicates(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["words"]
    )
    covered_positions = F.flatten(
        F.transform(duplicates["start"], lambda start: F.sequence(start, start + 2))
    )
    return F.struct(
        F.size(words).cast("long").alias("count"),
        F.length(F.array_join(words, "")).cast("long").alias("chars"),
        F.size(F.array_distinct(covered_positions)).cast("long").alias("in_repeats"),
    )


def _find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return all items with a duplicate key. Items must sort by their key so that duplicates are adjacent."""

    def find_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, i - 1)), key(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), find_adjacent_duplicates)


def _evaluate_document(
    text: Column, words: Column, lines: Column, rules: QualityRules
) -> Column:
    non_blank_lines = F.filter(lines["text"], lambda line: line.rlike(WORD))
    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    passed_lines = F.filter(lines, lambda line: line["rule"].isNull())
    line_chars = F.length(text) - F.size(lines) + 1
    lost_share = F.length(F.array_join(failed_lines["text"], "")) / F.greatest(
        line_chars, F.lit(1)
    )
    is_repetitive = (
        100 * words["in_repeats"] > rules.max_repeat_percent * words["count"]
    )
    base_failed = (words["count"] < rules.min_words) | is_repetitive
    return F.struct(
        words["count"].alias("n_words"),
        words["chars"].alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        (F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines)))
        .cast("long")
        .alias("n_dup_lines"),
        words["in_repeats"].alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
        F.transform(failed_lines, lambda line: line.dropFields("text")).alias(
            "removed_lines"
        ),
        lost_share.alias("lost_share"),
        F.array_join(passed_lines["text"], "\n").alias("clean_text"),
    )
