"""LSH bucketing of similar lines, using SimHash blocks and pairs of sampled n-grams.

Each line's character n-grams are sampled by hash, so similar lines get similar samples. The sample is used
to compute a SimHash of four blocks. By the pigeonhole principle, lines whose hashes differ in at most three
bits share a block.

This only catches small edits. At a similarity of 0.8, over a third of the bits may flip, leaving no block
intact. Such lines still share a few sampled n-grams, so some n-gram pairs are also used as bucket keys. The
two n-grams in a pair are half a line apart; otherwise all lines containing a common phrase would collide.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.functions.columns import any_of, evaluate_once
from millwright.llm.text import let, single_bit

BLOCKS, BLOCK_BITS = 4, 32
MASK_COLUMNS = ("mask", "distinct", "hidden")

# A struct column, or a mapping of its field names to columns.
Sketch = Column | Mapping[str, Column]

_NUM_SAMPLED_GRAMS = 40
# An n-gram takes every second character, because adjacent characters carry less information about a line.
_STRIDE = 2
# Short lines need narrow n-grams to tolerate edits, and long lines need wide ones to be distinguishable.
_NARROWEST = 3
_WIDEST = 10
_WIDTH_PER_DOUBLING = 0.8
# N-grams are first sampled by prefix to avoid reading the rest. The prefix is too short for a lower rate.
_MIN_INITIAL_SAMPLE_RATE = 1 / 16
# Positions are compared by zone. Short lines get relatively wider zones, as one word causes a large shift.
_ZONES, _ZONE_SLACK = 4, 48

# SimHash bit counts are summed in four packed lanes of a long at once.
_LANE_BITS, _EACH_LANE = 8, 0x01010101
# Two n-grams are paired if their hashes are close, so they are near each other in sorted order.
_LOOK_AHEAD = 10
# Lines that collide by chance share almost no other n-grams. Similar lines must share this fraction of the
# n-grams that would survive typos spread evenly over the line.
_MIN_SURVIVAL_RATIO = 0.6
# The minimum fraction of characters that differ between unrelated texts, and how far a shared region may
# extend beyond the outermost common n-grams, in multiples of the mean gap between common n-grams.
_UNRELATED_EDITS, _GAPS_OF_DOUBT = 0.7, 5
# Bitmask size in longs. Each sampled n-gram sets one bit.
_MASK_WORDS = 16


def build_sketches(lines_df: DataFrame, extra_width: float = 0) -> DataFrame:
    """Compute the SimHash ``blocks`` and sampled n-grams for each ``node`` from its ``length`` and ``line``.

    ``grams`` holds the n-gram hashes and ``starts`` their offsets. Their mean ``width`` is four characters
    for a line of length 32 and eight for a line of length 1,024, plus ``extra_width``.
    """
    width = _WIDTH_PER_DOUBLING * F.log2("length") + extra_width
    grams_df = _sample_ngrams(
        lines_df.select("node", "length", "line")
        .repartition("node")
        .withColumn("width", width)
    )
    block_hashes = {
        f"ballot_{block}": F.xxhash64("gram", F.lit(block)) for block in range(BLOCKS)
    }
    bit_counts = (
        F.sum(F.shiftright(hash_col, shift).bitwiseAND(_EACH_LANE)).alias(
            f"{hash_col}_{shift}"
        )
        for hash_col in block_hashes
        for shift in range(_LANE_BITS)
    )
    packed_grams = F.collect_list(F.shiftleft("gram", 32).bitwiseOR(F.col("at")))
    capped_grams = F.slice(F.sort_array(packed_grams), 1, 1 << _LANE_BITS).alias(
        "voters"
    )
    per_line = grams_df.withColumns(block_hashes).groupBy("node")
    # Only a repetitive line has enough n-grams to overflow a lane. It falls back to its minimum n-gram hash.
    count = F.size("voters")
    min_gram = F.shiftright(F.col("voters")[0], 32)
    blocks = (
        F.when(count < 1 << _LANE_BITS, _majority_bits(name, count)).otherwise(min_gram)
        for name in block_hashes
    )
    return per_line.agg(
        F.max("length").alias("length"), capped_grams, *bit_counts
    ).select(
        "node",
        "length",
        F.array(*blocks).alias("blocks"),
        F.transform(
            "voters", lambda packed: F.shiftright(packed, 32).cast("int")
        ).alias("grams"),
        F.transform(
            "voters", lambda packed: packed.bitwiseAND((1 << 32) - 1).cast("int")
        ).alias("starts"),
        F.greatest(width, F.lit(_NARROWEST)).cast("float").alias("width"),
    )


def buckets(
    sketches_df: DataFrame, n_pairs: int, partition_id: int = 0, n_partitions: int = 1
) -> DataFrame:
    """Return ``bucket``, ``node`` and ``length`` for each block of a sketch and about ``n_pairs`` n-gram pairs.

    Above roughly 60, raising ``n_pairs`` adds progressively fewer pairs. The output can be computed one of
    ``n_partitions`` at a time, and each bucket falls entirely within one partition.
    """
    length = F.col("length")
    index = F.col("number")
    offset = F.col("ahead")
    first = F.col("first")
    second = F.get("grams", index + offset).cast("long")
    start = F.get("starts", index)
    end = F.get("starts", index + offset)
    tolerance = length / 8 + 8
    n_eligible = F.pow(F.size("grams"), 2) * F.least(tolerance / length, F.lit(0.5))
    max_hash_gap = (
        1 - F.sqrt(F.greatest(1 - n_pairs / n_eligible, F.lit(0.0)))
    ) * 2**32
    is_sampled = (second - first < F.col("closeness")) & (
        F.abs(F.abs(end - start) - length / 2) <= tolerance
    )

    # Each pair shifts the length and position bands by its own offset, so no single boundary separates two lines.
    pair_hash = F.xxhash64(first, second)
    zone_width = (length + _ZONE_SLACK) / _ZONES
    bands = (
        F.floor(x + _uniform_from_low_bits(pair_hash))
        for x in (F.log2(zone_width), start / zone_width, end / zone_width)
    )
    block_bucket = F.xxhash64(offset, F.get("blocks", offset))
    bucket = F.when(first.isNull(), block_bucket).otherwise(
        F.xxhash64(pair_hash, *bands)
    )
    # A null sentinel after the n-grams generates the rows for the SimHash blocks.
    grams_with_sentinel = F.array_append("grams", F.lit(None).cast("int"))
    return (
        sketches_df.withColumn("closeness", max_hash_gap)
        .select("*", F.posexplode(grams_with_sentinel).alias("number", "first"))
        .filter(
            F.pmod(F.coalesce(first, F.lit(partition_id)), F.lit(n_partitions))
            == partition_id
        )
        .withColumn("ahead", F.explode(F.lit(list(range(_LOOK_AHEAD)))))
        .filter(
            F.when(
                first.isNull(),
                (offset < BLOCKS) & (offset % n_partitions == partition_id),
            ).otherwise(is_sampled)
        )
        .select(bucket.alias("bucket"), "node", "length")
    )


def with_masks(sketches_df: DataFrame) -> DataFrame:
    """Add a bit ``mask`` of the sampled n-grams, their ``distinct`` count, and the collision count ``hidden``.

    An n-gram counts as a collision if a different n-gram has already set its bit.
    """

    def build_mask_word(index: int) -> Column:
        def set_bit(bits: Column, gram: Column) -> Column:
            return bits.bitwiseOR(
                single_bit(F.shiftrightunsigned(gram, 8).bitwiseAND(63))
            )

        word_grams = F.filter(
            "grams", lambda gram: gram.bitwiseAND(_MASK_WORDS - 1) == index
        )
        return F.aggregate(word_grams, F.lit(0).cast("long"), set_bit)

    masks_df = sketches_df.withColumn(
        "mask", evaluate_once(F.array(*map(build_mask_word, range(_MASK_WORDS))))
    )
    counts_df = masks_df.withColumn("distinct", F.size(F.array_distinct("grams")))
    return counts_df.withColumn(
        "hidden", F.col("distinct") - _count_common_bits(F.col("mask"), F.col("mask"))
    )


def common_grams_upper_bound(a: Sketch, b: Sketch) -> Column:
    """Return an upper bound on the number of distinct n-grams shared by two sketches from ``with_masks``."""
    return _count_common_bits(a["mask"], b["mask"]) + F.least(a["hidden"], b["hidden"])


def may_be_candidate_pair(a: Sketch, b: Sketch, min_similarity: float) -> Column:
    """Check whether two sketches share a block or enough n-grams. The whole expression supports codegen.

    The sketches must come from ``with_masks``. The masks prune most unrelated pairs before any n-gram is read.
    """
    min_common = _min_common_grams(
        a, b, F.least(a["distinct"], b["distinct"]), min_similarity
    )
    common_grams = F.array_intersect(a["grams"], b["grams"])
    return _has_common_block(a, b) | (
        (common_grams_upper_bound(a, b) >= min_common)
        & (F.size(common_grams) >= min_common)
    )


def is_candidate_pair(a: Sketch, b: Sketch, min_similarity: float) -> Column:
    """Check whether two sketches share a block or enough n-grams to be worth verifying.

    The shared n-grams must also extend close enough to both ends, which excludes lines that only share a quote.
    """
    width, length = (F.greatest(a[name], b[name]) for name in ("width", "length"))

    def has_enough_coverage(grams: Column) -> Column:
        def within_edit_budget(margins: Column) -> Column:
            total_margin = margins[0] + margins[1]
            mean_gap = (length - total_margin) / F.greatest(F.size(grams) - 1, F.lit(1))
            unrelated_chars = total_margin - _STRIDE * width - _GAPS_OF_DOUBT * mean_gap
            return _UNRELATED_EDITS * unrelated_chars <= (1 - min_similarity) * length

        max_margins = F.zip_with(
            _margins(a, grams), _margins(b, grams), lambda x, y: F.greatest(x, y)
        )
        return let(max_margins, within_edit_budget)

    # Higher-order array functions do not support codegen, so evaluate them last.
    common_grams = F.array_intersect(a["grams"], b["grams"])
    min_distinct = F.least(
        *(F.size(F.array_distinct(sketch["grams"])) for sketch in (a, b))
    )
    has_enough_grams = F.size(common_grams) >= _min_common_grams(
        a, b, min_distinct, min_similarity
    )
    return _has_common_block(a, b) | (
        has_enough_grams & let(common_grams, has_enough_coverage)
    )


def _has_common_block(a: Sketch, b: Sketch) -> Column:
    blocks_a, blocks_b = (
        [F.get(sketch["blocks"], n) for n in range(BLOCKS)] for sketch in (a, b)
    )
    return any_of(block.isin(blocks_b) for block in blocks_a)


def _min_common_grams(
    a: Sketch, b: Sketch, min_distinct: Column, min_similarity: float
) -> Column:
    return F.floor(
        _MIN_SURVIVAL_RATIO
        * min_distinct
        * F.pow(min_similarity, F.greatest(a["width"], b["width"]))
    )


def _count_common_bits(a: Column, b: Column) -> Column:
    return sum(
        F.bit_count(F.get(a, n).bitwiseAND(F.get(b, n))) for n in range(_MASK_WORDS)
    )


def _margins(sketch: Column, grams: Column) -> Column:
    """Return the number of characters before the first of ``grams``, and from the last to the end of the line."""

    def get_start_if_matched(gram: Column, start: Column) -> Column:
        return F.when(F.array_contains(grams, gram), start)

    starts = F.zip_with(sketch["grams"], sketch["starts"], get_start_if_matched)
    return let(
        starts,
        lambda offsets: F.array(
            F.array_min(offsets), sketch["length"] - F.array_max(offsets)
        ),
    )


def _sample_ngrams(lines_df: DataFrame) -> DataFrame:
    """Return the hash (``gram``) and offset (``at``) of each sampled n-gram. N-grams wrap around the line."""
    length = F.col("length")
    pos = F.col("at")
    prefix_hash = F.col("head")
    width = F.col("width")
    padded_line = F.concat("line", F.lit(" "))
    # Unlike a string, two-byte code units can be sliced at any offset without scanning from the start.
    code_units = F.encode(
        F.rpad(padded_line, length + _STRIDE * _WIDEST, padded_line), "UTF-16BE"
    )
    initial_sample_rate = F.greatest(
        _NUM_SAMPLED_GRAMS / length, F.lit(_MIN_INITIAL_SAMPLE_RATE)
    )

    def get_code_unit(index: int) -> Column:
        return F.substring("units", 2 * (pos + _STRIDE * index) + 1, 2)

    suffix_units = (
        F.when(width >= index + 1, get_code_unit(index))
        for index in range(_NARROWEST, _WIDEST)
    )
    return (
        lines_df.withColumns({"units": code_units, "first_share": initial_sample_rate})
        .withColumn("at", F.explode(F.sequence(F.lit(0), length)))
        .withColumn("head", F.xxhash64(*map(get_code_unit, range(_NARROWEST))))
        .filter(
            (pos == 0) | (_uniform_from_high_bits(prefix_hash) < F.col("first_share"))
        )
        .withColumn("width", evaluate_once(width + _uniform_from_low_bits(prefix_hash)))
        .withColumn("gram", evaluate_once(F.xxhash64(prefix_hash, *suffix_units)))
        .filter(
            (pos == 0)
            | (
                _uniform_from_high_bits(F.col("gram")) * F.col("first_share")
                < _NUM_SAMPLED_GRAMS / length
            )
        )
        .withColumn("gram", F.shiftright(F.shiftleft("gram", 32), 32))
    )


def _majority_bits(hash_col: str, n_grams: Column) -> Column:
    """Build a SimHash block by per-bit majority. Lanes are biased so a count above half sets the top bit."""
    top_bit = _LANE_BITS - 1
    bias = ((1 << top_bit) - 1 - F.shiftright(n_grams, 1)) * _EACH_LANE

    def extract_bits(shift: int) -> Column:
        biased_counts = F.col(f"{hash_col}_{shift}") + bias
        return F.shiftleft(
            F.shiftright(biased_counts, top_bit).bitwiseAND(_EACH_LANE), shift
        )

    return reduce(lambda a, b: a.bitwiseOR(b), map(extract_bits, range(_LANE_BITS)))


def _uniform_from_high_bits(hash_value: Column) -> Column:
    """Map the high bits of a hash to a uniform value in [0, 1)."""
    return F.shiftrightunsigned(hash_value, 32) * 2.0**-32


def _uniform_from_low_bits(hash_value: Column) -> Column:
    """Map the low bits of a hash to a uniform value in [0, 1)."""
    return hash_value.bitwiseAND(1023) * 2.0**-10
