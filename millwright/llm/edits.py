"""Exact edit similarity checks as column expressions. Cheap bounds short-circuit most long pairs."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.llm.text import let

# Up to this many bytes in the shorter text, computing the exact distance is cheaper than bounding it.
_SHORT_TEXT_BYTES = 160
# An anchor substring needs this many characters per digit of the line's length to identify one position.
_MARK_CHARS_PER_DIGIT = 4
# Number of binary search steps used to find a common prefix or suffix.
_BISECTION_STEPS = 5
# A text counts as repetitive if its words occur at least this often on average.
_REPEATS = 4
# Characters per edit between unrelated texts, and the safety margin in characters added to a sample.
_CHARS_PER_EDIT, _SPARE_CHARS = 1.5, 12


def max_edit_distance(
    length_a: Column, length_b: Column, min_similarity: float
) -> Column:
    """Return the largest Levenshtein distance at which texts of these lengths meet ``min_similarity``."""
    return F.floor(F.greatest(length_a, length_b) * (1 - min_similarity) + 1e-9).cast(
        "int"
    )


def within_edit_distance(a: Column, b: Column, limit: Column) -> Column:
    """Check whether the Levenshtein distance between two non-empty texts is at most ``limit``.

    For long texts where the bounds are inconclusive, the cost is quadratic in the length that remains after
    trimming the common prefix and suffix.
    """

    def check_distance(trimmed: Column) -> Column:
        x, y = trimmed[0], trimmed[1]
        char_count_check = F.when(
            char_count_lower_bound(char_counts(x), char_counts(y)) > limit, False
        )
        piecewise_check = char_count_check.when(
            _piecewise_upper_bound(x, y, limit) <= limit, True
        )
        bound_checks = piecewise_check.when(_affix_exceeds_limit(x, y, limit), False)
        are_long = F.least(F.octet_length(x), F.octet_length(y)) > _SHORT_TEXT_BYTES
        return F.coalesce(
            F.when(are_long, bound_checks),
            F.call_function("levenshtein", x, y, limit) >= 0,
        )

    return F.when(_wordwise_upper_bound(a, b) <= limit, True).otherwise(
        let(_trim_common_affixes(a, b), check_distance)
    )


def char_counts(text: Column) -> Column:
    """Return a map of character counts for a repetitive text, or null for any other text.

    Ordinary texts have nearly the same character distribution, so counting them is not useful.
    """

    def count_chars(words: Column) -> Column:
        distinct_words = F.array_distinct(words)
        chars = F.array_remove(
            F.array_union(F.split(F.array_join(distinct_words, " "), ""), F.lit([" "])),
            "",
        )
        counts = F.transform(
            chars, lambda char: F.struct(char, _count_occurrences(text, char))
        )
        return F.when(
            F.size(words) >= _REPEATS * F.size(distinct_words),
            F.map_from_entries(counts),
        )

    return let(F.split(text, " "), count_chars)


def char_count_lower_bound(a: Column, b: Column) -> Column:
    """Return a lower bound on edit distance from two ``char_counts`` maps, or null if either is null."""

    def compute_bound(diffs: Column) -> Column:
        return (
            _array_sum(F.transform(diffs, lambda diff: F.abs(diff)))
            + F.abs(_array_sum(diffs))
        ) / 2

    diffs = F.map_zip_with(
        a, b, lambda _, x, y: F.coalesce(x, F.lit(0)) - F.coalesce(y, F.lit(0))
    )
    return let(F.map_values(diffs), compute_bound)


def _trim_common_affixes(a: Column, b: Column) -> Column:
    """Trim most of the common prefix and suffix from both texts, which preserves their edit distance."""

    def find_common_length(
        max_length: Column, matches: Callable[[Column], Column]
    ) -> Column:
        steps = F.array(
            *(F.shiftright(max_length, n + 1) for n in range(_BISECTION_STEPS))
        )
        return F.aggregate(
            steps,
            F.lit(0),
            lambda n, step: F.when(matches(n + step), n + step).otherwise(n),
        )

    def trim_with_prefix(min_length: Column, prefix_len: Column) -> Column:
        def slice_texts(suffix_len: Column) -> Column:
            return F.array(
                *(
                    F.substring(
                        text, prefix_len + 1, F.length(text) - prefix_len - suffix_len
                    )
                    for text in (a, b)
                )
            )

        return let(
            find_common_length(
                min_length - prefix_len, lambda n: b.endswith(F.substring(a, -n, n))
            ),
            slice_texts,
        )

    def trim(min_length: Column) -> Column:
        prefix_len = find_common_length(
            min_length, lambda n: b.startswith(F.substring(a, 1, n))
        )
        return let(prefix_len, lambda n: trim_with_prefix(min_length, n))

    return let(F.least(F.length(a), F.length(b)), trim)


def _affix_exceeds_limit(a: Column, b: Column, limit: Column) -> Column:
    """Check whether the prefixes or the suffixes of two texts alone need more than ``limit`` edits.

    Truncating both texts by the same number of characters never increases their distance. It also preserves
    their length difference, so the more of the limit that difference uses, the shorter the affixes can be.
    """

    def check_affixes(length_a: Column, length_b: Column) -> Column:
        min_length = F.least(length_a, length_b)
        length_diff = F.abs(length_a - length_b)
        min_chars = (
            _CHARS_PER_EDIT * F.greatest(limit - length_diff, F.lit(0)) + _SPARE_CHARS
        )
        affix_len = F.ceil(
            (min_chars + F.sqrt(min_chars * (min_chars + 4 * length_diff))) / 2
        ).cast("int")
        n_trimmed = min_length - affix_len

        def exceeds_limit(start: Column) -> Column:
            x = F.substring(a, start, length_a - n_trimmed)
            y = F.substring(b, start, length_b - n_trimmed)
            return F.call_function("levenshtein", x, y, limit) < 0

        return (affix_len < n_trimmed) & (
            exceeds_limit(F.lit(1)) | exceeds_limit(n_trimmed + 1)
        )

    return let(
        F.array(F.length(a), F.length(b)),
        lambda lengths: check_affixes(lengths[0], lengths[1]),
    )


def _wordwise_upper_bound(a: Column, b: Column) -> Column:
    """Return an upper bound on edit distance: the cost of replacing each word that differs at its position."""

    def replacement_cost(x: Column, y: Column) -> Column:
        return F.when(x == y, 0).otherwise(F.greatest(F.length(x), F.length(y)) + 1)

    return _array_sum(F.zip_with(F.split(a, " "), F.split(b, " "), replacement_cost))


def _piecewise_upper_bound(a: Column, b: Column, limit: Column) -> Column:
    """Return an upper bound on edit distance by splitting two lines at short shared substrings (anchors).

    Each anchor is searched for near the position predicted by the previous split, so repetitive lines can
    be split too. Counting stops once the limit is exceeded. Returns null if no split is found.
    """

    def make_split(pos_a: Column, pos_b: Column, edits: Column) -> Column:
        return F.struct(pos_a.alias("a"), pos_b.alias("b"), edits.alias("edits"))

    def count_edits_up_to(prev: Column, pos_a: Column, pos_b: Column) -> Column:
        def count_segment_edits(segments: Column) -> Column:
            # levenshtein returns -1 above its threshold, which pmod maps to one edit over the budget.
            budget = limit - prev["edits"]
            distance = F.pmod(
                F.call_function("levenshtein", segments[0], segments[1], budget),
                budget + 2,
            )
            return F.when((budget < 0) | (segments[0] == segments[1]), 0).otherwise(
                distance
            )

        x = F.substring(a, prev["a"], pos_a - prev["a"])
        y = F.substring(b, prev["b"], pos_b - prev["b"])
        return prev["edits"] + let(F.array(x, y), count_segment_edits)

    def locate_anchor(prev: Column, segment_len: Column, anchor: Column) -> Column:
        window = F.substring(b, prev["b"], 2 * segment_len + F.length(anchor))
        nearest_pos = prev["b"] + let(
            window, lambda text: _find_nearest_offset(anchor, text, segment_len)
        )
        return F.coalesce(
            nearest_pos,
            F.when(
                _count_occurrences(a, anchor) == 1, F.position(anchor, b, prev["b"])
            ),
        )

    def compute_bound(length: Column) -> Column:
        def advance(prev: Column, pos_a: Column) -> Column:
            def update_split(pos_b: Column) -> Column:
                return F.when(
                    pos_b > 0,
                    make_split(pos_a, pos_b, count_edits_up_to(prev, pos_a, pos_b)),
                ).otherwise(prev)

            anchor_expr = F.substring(
                a, pos_a, _MARK_CHARS_PER_DIGIT * F.ceil(F.log10(length)).cast("int")
            )
            match_pos = let(
                anchor_expr,
                lambda anchor: locate_anchor(prev, pos_a - prev["a"], anchor),
            )
            return let(F.when(prev["edits"] <= limit, match_pos), update_split)

        def finish(prev: Column) -> Column:
            return F.when(
                prev["a"] > 1, count_edits_up_to(prev, length + 1, F.length(b) + 1)
            )

        positions = F.sequence(F.lit(1), length, F.sqrt(length).cast("int") * 2)
        return F.aggregate(
            positions, make_split(F.lit(1), F.lit(1), F.lit(0)), advance, finish
        )

    return let(F.length(a), compute_bound)


def _find_nearest_offset(anchor: Column, text: Column, offset: Column) -> Column:
    """Return the offset of the occurrence of ``anchor`` in ``text`` closest to ``offset``, or null if absent."""
    prefix = F.substring(text, 1, offset + F.length(anchor))

    def pick_nearest(forward_pos: Column, backward_pos: Column) -> Column:
        later = F.when(forward_pos > 0, forward_pos - 1)
        earlier = F.when(
            backward_pos > 0, F.length(prefix) - F.length(anchor) - backward_pos + 1
        )
        return F.when(offset - earlier < later - offset, earlier).otherwise(
            F.coalesce(later, earlier)
        )

    def resolve_offset(forward_pos: Column) -> Column:
        reversed_pos = F.instr(F.reverse(prefix), F.reverse(anchor))
        backward_pos = F.when(
            (forward_pos != offset + 1) & prefix.contains(anchor), reversed_pos
        )
        return let(backward_pos, lambda pos: pick_nearest(forward_pos, pos))

    return let(F.position(anchor, text, offset + 1), resolve_offset)


def _count_occurrences(text: Column, substring: Column) -> Column:
    return (
        (F.octet_length(text) - F.octet_length(F.replace(text, substring)))
        / F.octet_length(substring)
    ).cast("int")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)
