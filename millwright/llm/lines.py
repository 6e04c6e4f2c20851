"""Remove exact and near-duplicate lines across a corpus, using only DataFrame operations.

Each line is normalised to its lower-cased runs of letters and digits. Lines that share a bucket from
``line_sketches`` are linked if their edit similarity meets the threshold. Only the first occurrence in
each connected component is kept.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import evaluate_once
from millwright.llm.components import connected_components, relabel
from millwright.llm.edits import (
    max_edit_distance,
    char_counts,
    char_count_lower_bound,
    within_edit_distance,
)
from millwright.llm.line_sketches import (
    MASK_COLUMNS,
    buckets,
    may_be_candidate_pair,
    is_candidate_pair,
    build_sketches,
    with_masks,
)
from millwright.llm.staging import StagingStore, keep, scratch
from millwright.llm.text import (
    let,
    split_lines,
    single_bit,
    select_texts,
    text_or_empty,
    with_struct_fields,
)
from millwright.operators.frames import join_lookup
from millwright.session import get_positive_int_setting

# Matches any word separator other than a single space. The explicit a-z range is only a fast path.
_NON_WORD = r"[^a-z\p{L}\p{M}\p{N}]"
_GAP = rf"{_NON_WORD}(?:{_NON_WORD}+|(?<! ))"

# Lines are keyed by a 128-bit hash, so collisions are negligible even in the largest corpus.
_LINE_KEY = ["key_high", "key_low"]
_POSITION_COLUMNS = ["doc_id", "line_no"]

# Buckets are searched in passes, so that only one pass's shuffle is on disk at a time.
_PASSES = 4
# Larger buckets are split into tiles. Bucket sizes are estimated by sampling one in _SAMPLING lines.
_TILE_MEMBERS = 512
_SAMPLING = 64
# Approximate number of probes per bucket in the first round, and the growth factor for each later round.
_PROBES = 32
# Maximum size, in longs, of a node bitmap that is broadcast.
_MOST_BROADCAST_WORDS = 1 << 20


def find_duplicate_lines(
    docs: DataFrame,
    min_similarity: float = 0.8,
    voter_pairs: int = 34,
    extra_width: float = 0,
) -> DataFrame:
    """Return ``doc_id``, ``line_no`` (0-based), ``kept_doc_id`` and ``kept_line_no`` for each line to remove.

    Similarity is one minus the Levenshtein distance of the normalised lines divided by the longer length.
    Every match is verified. Lines whose SimHashes differ in at most three bits are always compared. Others
    are compared if they share one of their ``voter_pairs`` and have similar sketches; more pairs improve
    recall near the threshold. Chance collisions between unrelated lines grow quadratically with the corpus.
    Each unit of ``extra_width`` makes them about fifty times rarer, but misses some lines with a typo in
    most words. A large set of lines just below the threshold is compared pairwise, in tiles that emit only
    the matching pairs.

    The occurrence with the smallest id, then the smallest line number, is kept. Lines without a letter or
    digit are always kept. Rows with a null id are ignored, and a duplicate row does not make its own lines
    duplicates. Very long lines are compared in full, which takes quadratic time if they are candidates but
    differ throughout. Empty input returns no rows.
    """
    if voter_pairs < 0:
        raise ValueError(f"voter_pairs must not be negative, as {voter_pairs} is")
    occurrences = _explode_lines(select_texts(docs).filter(F.col("doc_id").isNotNull()))
    with scratch(docs.sparkSession) as store:
        lines = store(_get_distinct_lines(occurrences), compression="zstd")
        sketches = store(build_sketches(lines, extra_width))
        members = _find_candidate_buckets(sketches, voter_pairs, store)
        candidate_bitmap = store(_to_node_bitmap(members))
        positions = store(lines.drop("line"))
        # Most lines have no candidate match. Filter and release each wide table before shuffling the next.
        candidate_lines = store(
            _filter_by_node_bitmap(lines.select("node", "line"), candidate_bitmap),
            compression="zstd",
        )
        store.release(lines)
        candidate_sketches = store(_filter_by_node_bitmap(sketches, candidate_bitmap))
        store.release(sketches)
        components = _cluster_similar_lines(
            members, candidate_lines, candidate_sketches, min_similarity, store
        )
        canonical_lines = _select_canonical_lines(positions, components, store)
        duplicates = occurrences.join(canonical_lines, _LINE_KEY).filter(
            F.struct(*_POSITION_COLUMNS) != F.col("kept")
        )
        return keep(
            duplicates.select(
                *_POSITION_COLUMNS,
                *(
                    F.col("kept")[name].alias(f"kept_{name}")
                    for name in _POSITION_COLUMNS
                ),
            )
        )


def dedup_lines(docs: DataFrame, **settings: float) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed_lines`` and the deduplicated ``text`` for each row.

    Removes the lines reported by ``find_duplicate_lines``, which may leave a text empty. A null text becomes
    an empty string, which counts as one blank line. Duplicate rows get the same result, and other columns
    are ignored.
    """
    return _remove_lines(select_texts(docs), find_duplicate_lines(docs, **settings))


def drop_duplicate_lines(docs: DataFrame, **settings: float) -> DataFrame:
    """Deduplicate ``text`` as ``dedup_lines`` does, preserving all input rows and columns."""
    original_row = F.struct("*").withField("text", F.lit("")).alias("row")
    cleaned = _remove_lines(
        docs.select("doc_id", "text", original_row),
        find_duplicate_lines(docs, **settings),
    )
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _remove_lines(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    removed_by_doc = duplicates.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("removed")
    )
    removed = F.coalesce("removed", F.array())

    def build_result(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed
        )
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            F.size(removed).cast("long").alias("n_removed_lines"),
            F.array_join(
                F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
            ).alias("text"),
        )

    joined = df.join(removed_by_doc, "doc_id", "left")
    return with_struct_fields(
        joined, let(split_lines(text_or_empty()), build_result)
    ).drop("removed")


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "doc_id", F.posexplode(split_lines(F.col("text"))).alias("line_no", "line")
    )
    return lines.withColumns(
        {name: F.xxhash64(F.lit(seed), "line") for seed, name in enumerate(_LINE_KEY)}
    )


def _get_distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Return each distinct line that contains a word, normalised, with a ``node`` id and its first position.

    Partial aggregation removes duplicates within each task before the shuffle. Results do not depend on
    which ids are assigned.
    """
    lines = occurrences.groupBy(*_LINE_KEY).agg(
        F.min(F.struct(*_POSITION_COLUMNS, "line")).alias("first"),
        (F.count("*") > 1).alias("repeated"),
    )
    return (
        lines.select(*_LINE_KEY, "repeated", "first.*")
        .withColumn(
            "line", evaluate_once(F.trim(F.regexp_replace(F.lower("line"), _GAP, " ")))
        )
        .filter(F.col("line") != "")
        .withColumns(
            {"length": F.length("line"), "node": F.monotonically_increasing_id()}
        )
    )


def _find_candidate_buckets(
    sketches: DataFrame, voter_pairs: int, store: StagingStore
) -> DataFrame:
    """Return the members of non-singleton buckets, each with its bucket's ``pivot`` (a node and length)."""
    node_hash = F.xxhash64("node")
    member = F.struct("node", "length")
    num_tiles = F.ceil(F.count("*") * _SAMPLING / _TILE_MEMBERS).alias("tiles")
    sampled = buckets(
        sketches.filter(F.pmod(node_hash, F.lit(_SAMPLING)) == 0), voter_pairs
    ).groupBy("bucket")
    skewed_buckets = store(
        sampled.agg(num_tiles, F.min(member).alias("pivot")).filter("tiles > 1")
    )
    is_skewed = F.col("tiles").isNotNull()
    salted_key = F.when(
        is_skewed, F.xxhash64("bucket", F.pmod(node_hash, F.col("tiles")))
    ).otherwise(F.col("bucket"))
    cell_window = Window.partitionBy("cell")

    def run_pass(pass_index: int) -> DataFrame:
        pass_members = buckets(sketches, voter_pairs, pass_index, _PASSES)
        joined = join_lookup(
            pass_members,
            skewed_buckets,
            "left",
            ["bucket"],
            spread_by="node",
            count=True,
        )
        counted = joined.withColumn("cell", salted_key).withColumn(
            "size", F.count("*").over(cell_window)
        )
        candidates = counted.filter(is_skewed | (F.col("size") > 1))
        pivot = F.coalesce("pivot", F.min(member).over(cell_window)).alias("pivot")
        is_pair = (~is_skewed & (F.col("size") == 2)).alias("is_pair")
        return store(candidates.select(*pass_members.columns, pivot, is_pair))

    return reduce(DataFrame.unionByName, map(run_pass, range(_PASSES)))


def _to_node_bitmap(df: DataFrame) -> DataFrame:
    """Encode node ids as a bitmap with ``bits`` per 64-node ``word``. Ids come in runs, so it stays compact."""
    word, bit = _bitmap_word_and_bit()
    return df.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits"))


def _filter_by_node_bitmap(df: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Keep rows whose node is in a ``_to_node_bitmap`` bitmap. Shuffles only if it is too large to broadcast."""
    word, bit = _bitmap_word_and_bit()
    hinted = bitmap.hint(
        "broadcast" if bitmap.count() <= _MOST_BROADCAST_WORDS else "shuffle_hash"
    )
    return df.join(
        hinted, (F.col("word") == word) & (F.col("bits").bitwiseAND(bit) != 0), "semi"
    )


def _bitmap_word_and_bit() -> tuple[Column, Column]:
    return F.shiftright("node", 6), single_bit(F.col("node").bitwiseAND(63))


def _cluster_similar_lines(
    members: DataFrame,
    lines: DataFrame,
    sketches: DataFrame,
    min_similarity: float,
    store: StagingStore,
) -> DataFrame:
    """Return the same components as verifying all pairs in each bucket, without materialising those pairs.

    Members are first compared with their pivot, which connects a large set of near duplicates in linear
    time. Outliers, the members outside a bucket's largest group, then probe its other groups. Only a sample
    probes at first, so a cluster that the pivot missed is merged early and its remaining members are no
    longer outliers in later rounds.
    """
    max_distance = max_edit_distance(
        F.col("length_a"), F.col("length_b"), min_similarity
    )
    is_eligible = (F.col("a") != F.col("b")) & (
        F.abs(F.col("length_a") - F.col("length_b")) <= max_distance
    )
    pair_sides = [
        {name: F.col(f"{name}_{end}") for name in (*sketches.columns, *MASK_COLUMNS)}
        for end in "ab"
    ]
    passes_prefilter = is_eligible & may_be_candidate_pair(*pair_sides, min_similarity)
    is_candidate = is_candidate_pair(*pair_sides, min_similarity)
    is_similar = within_edit_distance(F.col("line_a"), F.col("line_b"), max_distance)
    exceeds_max_distance = (
        char_count_lower_bound(F.col("letters_a"), F.col("letters_b")) > max_distance
    )
    is_match = F.when(~passes_prefilter | exceeds_max_distance, False).when(
        is_candidate, is_similar
    )

    def join_both_sides(pairs: DataFrame, values: DataFrame) -> DataFrame:
        # Shuffling by b spreads a pivot's comparisons across tasks, which a broadcast join would not.
        return pairs.join(_alias_pair_side(values, "a"), "a").join(
            _alias_pair_side(values, "b").hint("merge"), "b"
        )

    pivot_pairs = members.select("pivot.*", "node", "length").toDF(
        "a", "length_a", "b", "length_b"
    )
    sketch_pairs = join_both_sides(
        pivot_pairs.filter(is_eligible).select("a", "b").distinct(), sketches
    )
    candidate_pairs = store(
        sketch_pairs.filter(is_candidate).select(*pivot_pairs.columns)
    )
    components = connected_components(
        join_both_sides(candidate_pairs, lines).filter(is_similar), store
    )

    pending = members.filter("NOT is_pair AND node != pivot.node")
    num_probes = _PROBES
    while not pending.isEmpty():
        mixed_members = store(
            _filter_mixed_buckets(pending, components, num_probes, store)
        )
        if mixed_members.isEmpty():
            break
        node_bitmap = store(_to_node_bitmap(mixed_members))
        # Masks are only worth computing for lines that are compared with many others.
        masked = with_masks(_filter_by_node_bitmap(sketches, node_bitmap))
        features = store(
            masked.join(
                _filter_by_node_bitmap(lines, node_bitmap).hint("merge"), "node"
            )
        )
        pruned_members = store(
            _prune_probes(mixed_members, features, passes_prefilter, store)
        )
        edges = _find_cross_group_edges(pruned_members, features, is_match, store)
        merged = connected_components(edges, store)
        components = store(
            relabel(components, "component", merged)
            .unionByName(merged)
            .dropDuplicates(["node"])
        )
        pending = mixed_members.filter("share < 1 AND NOT is_probe")
        num_probes *= _PROBES
    return components


def _filter_mixed_buckets(
    members: DataFrame, components: DataFrame, num_probes: int, store: StagingStore
) -> DataFrame:
    """Return the members of buckets that contain several groups, flagging sampled outliers as ``is_probe``.

    The sampling fraction, ``share``, gives about ``num_probes`` probes per bucket. All outliers are probes
    if members would be compared with at most ``num_probes`` of them on average.
    """
    labelled = store(
        relabel(
            members.select("bucket", "node", F.col("node").alias("group")),
            "group",
            components,
        )
    )
    group_sizes = labelled.groupBy("bucket", "group").count().groupBy("bucket")
    bucket_stats = group_sizes.agg(
        F.max_by("group", "count").alias("largest"),
        F.sum("count").alias("size"),
        (F.sum("count") - F.max("count")).alias("strays"),
    )
    bucket_stats = store(bucket_stats.filter("strays > 0"))
    num_pairs = (
        bucket_stats.select(
            F.sum(F.col("strays").cast("double") * F.col("size"))
        ).first()[0]
        or 0
    )
    fraction = (
        F.lit(1.0)
        if num_pairs <= num_probes * labelled.count()
        else num_probes / F.col("strays")
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("node"), 32) * 2.0**-32
    is_probe = (F.col("group") != F.col("largest")) & (uniform_hash < fraction)
    return labelled.join(bucket_stats, "bucket").withColumns(
        {"share": fraction, "is_probe": is_probe}
    )


def _prune_probes(
    members: DataFrame,
    features: DataFrame,
    passes_prefilter: Column,
    store: StagingStore,
) -> DataFrame:
    """Unflag probes that have no pair passing the prefilter, and drop buckets left without a probe.

    Uses only the sketches, tile by tile. Each probe stops at its first passing pair in a tile.
    """
    member_sketches = members.join(features.drop("line").hint("merge"), "node")
    num_tiles = F.ceil(F.col("size") / _TILE_MEMBERS)
    probes = _alias_pair_side(
        member_sketches.filter("is_probe").withColumn(
            "tile", _explode_tiles(num_tiles)
        ),
        "a",
    )
    targets = _alias_pair_side(
        member_sketches.withColumn("tile", _assign_tile(num_tiles)), "b"
    )
    join_condition = F.expr(
        "bucket_a = bucket_b AND tile_a = tile_b AND group_a != group_b"
    )
    should_compare = F.expr("a < b OR NOT is_probe_b")
    matched_probes = probes.join(
        targets.hint("merge"),
        join_condition & should_compare & passes_prefilter,
        "semi",
    )
    active_probes = store(
        matched_probes.select("bucket_a", "a", "is_probe_a")
        .toDF("bucket", "node", "is_probe")
        .distinct()
    )
    active_members = members.drop("is_probe").join(
        active_probes.select("bucket").distinct(), "bucket"
    )
    return active_members.join(active_probes, ["bucket", "node"], "left")


def _find_cross_group_edges(
    members: DataFrame, features: DataFrame, is_match: Column, store: StagingStore
) -> DataFrame:
    """Return an edge between groups ``a`` and ``b`` for each match of a probe with a member of its buckets.

    Each line is assigned to one tile of its largest bucket, its ``home``. Probes are replicated to the home
    buckets of the lines they share a bucket with. Two lines are therefore compared once, however many
    buckets they share, and non-matching pairs are never materialised. A home bucket's tile count grows with
    the square root of its line count.
    """
    nodes = members.groupBy("node", "group").agg(
        F.collect_set("bucket").alias("buckets"),
        F.collect_set(F.when(F.col("is_probe"), F.col("bucket"))).alias("probed"),
        F.max(F.struct("size", "bucket"))["bucket"].alias("home"),
    )
    tile_counts = nodes.groupBy("home").agg(
        F.ceil(F.sqrt(F.count("*")) / 2).alias("tiles")
    )
    node_features = nodes.join(tile_counts, "home").join(features.hint("merge"), "node")
    node_features = store(
        node_features.withColumn("letters", char_counts(F.col("line")))
    )

    member_homes = members.join(
        node_features.select("node", F.struct("home", "tiles").alias("address")), "node"
    )
    bucket_routes = member_homes.groupBy("bucket").agg(
        F.collect_set("address").alias("route")
    )
    grouped_by_probe = (
        members.filter("is_probe").join(bucket_routes, "bucket").groupBy("node")
    )
    probe_routes = grouped_by_probe.agg(
        F.array_distinct(F.flatten(F.collect_list("route"))).alias("route")
    )

    routed_probes = node_features.drop("home", "tiles").join(
        probe_routes.hint("merge"), "node"
    )
    replicated_probes = routed_probes.select("*", F.inline("route"))
    probes = _alias_pair_side(
        replicated_probes.withColumn("tile", _explode_tiles(F.col("tiles"))), "a"
    )
    targets = _alias_pair_side(
        node_features.withColumn("tile", _assign_tile(F.col("tiles"))), "b"
    )
    join_condition = F.expr(
        "home_a = home_b AND tile_a = tile_b AND group_a != group_b"
    )
    a_probes_b = F.arrays_overlap("probed_a", "buckets_b")
    b_probes_a = F.arrays_overlap("probed_b", "buckets_a")
    should_compare = a_probes_b & ((F.col("a") < F.col("b")) | ~b_probes_a)
    # Tiles are small but CPU-heavy. Repartition explicitly, or Spark would coalesce them into a few long tasks.
    num_partitions = get_positive_int_setting(
        members.sparkSession, "spark.sql.shuffle.partitions", 200
    )
    probes = probes.repartition(num_partitions, "home_a", "tile_a")
    targets = targets.repartition(num_partitions, "home_b", "tile_b")
    matches = probes.join(
        targets.hint("merge"), join_condition & F.when(should_compare, is_match)
    )
    return matches.select("group_a", "group_b").toDF("a", "b")


def _alias_pair_side(df: DataFrame, end: str) -> DataFrame:
    """Alias columns for one side of a pair: rename ``node`` to ``end`` and suffix the other columns with it."""
    return df.toDF(*(end if name == "node" else f"{name}_{end}" for name in df.columns))


def _assign_tile(num_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_tiles)


def _explode_tiles(num_tiles: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_tiles - 1))


def _select_canonical_lines(
    lines: DataFrame, components: DataFrame, store: StagingStore
) -> DataFrame:
    """Return the key of each line with exact or near duplicates, and its component's first position as ``kept``."""
    labelled = lines.join(components, "node", "left").filter(
        "repeated OR component IS NOT NULL"
    )
    component = F.coalesce("component", "node").alias("component")
    duplicates = store(labelled.select(*_LINE_KEY, *_POSITION_COLUMNS, component))
    first_positions = store(
        duplicates.groupBy("component").agg(
            F.min(F.struct(*_POSITION_COLUMNS)).alias("kept")
        )
    )
    return store(
        duplicates.join(first_positions, "component").select(*_LINE_KEY, "kept")
    )
