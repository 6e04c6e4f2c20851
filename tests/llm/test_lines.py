"""Test line deduplication against a brute-force comparison of all line pairs."""

import random
import re
from itertools import combinations, product
from string import ascii_lowercase

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millwright.llm import edits, line_sketches, lines, queries, staging
from millwright.llm.edits import within_edit_distance
from tests.llm.corpus import (
    altered,
    assert_rows_equal,
    components,
    frame,
    random_sentence,
    read_documents,
)


def levenshtein(a: str, b: str) -> int:
    b_chars = np.array(list(b))
    offsets = np.arange(len(b) + 1)
    row = offsets
    for n, char in enumerate(a, 1):
        row = np.append(n, np.minimum(row[1:] + 1, row[:-1] + (b_chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def reference_duplicates(rows: list[tuple]) -> list[tuple]:
    raw_lines = {
        (doc_id, n): line
        for doc_id, text in rows
        for n, line in enumerate(text.split("\n"))
    }
    texts = {
        key: cleaned for key, line in raw_lines.items() if (cleaned := normalised(line))
    }

    def is_similar(a: str, b: str) -> bool:
        limit = max(len(a), len(b)) // 5
        return abs(len(a) - len(b)) <= limit and levenshtein(a, b) <= limit

    groups = components(
        texts,
        ((a, b) for a, b in combinations(texts, 2) if is_similar(texts[a], texts[b])),
    )
    return [(*key, *first_key) for key, first_key in groups.items() if key != first_key]


def normalised(line: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", line.lower()))


def add_typos(
    rng: random.Random, line: str, rate: float, allow_indels: bool = False
) -> str:
    """Substitute a fraction of the line's characters; ``allow_indels`` also permits insertions and deletions."""
    characters = list(line)
    for pos in rng.sample(range(len(line)), int(rate * len(line))):
        typo = rng.choice(ascii_lowercase.replace(line[pos], ""))
        characters[pos] = (
            rng.choice([typo, "", line[pos] + typo]) if allow_indels else typo
        )
    return "".join(characters)


@pytest.fixture(scope="module")
def sample_lines(sample_dir) -> dict[tuple, str]:
    rows = read_documents(sample_dir)
    return {
        (doc_id, n): line
        for doc_id, text, _ in rows
        for n, line in enumerate(text.split("\n"))
    }


@pytest.mark.parametrize("one_bucket", [False, True])
def test_finds_all_duplicates_despite_bucket_collisions(spark, monkeypatch, one_bucket):
    if one_bucket:
        constant_bucket = F.lit(0).cast("long").alias("bucket")
        monkeypatch.setattr(
            lines,
            "buckets",
            lambda df, *_: df.select(constant_bucket, "node", "length"),
        )
        monkeypatch.setattr(lines, "_TILE_MEMBERS", 16)
        monkeypatch.setattr(lines, "_SAMPLING", 2)
    rng = random.Random(0)
    pool = [random_sentence(rng, rng.choice([3, 8, 12, 40])) for _ in range(25)]
    for _ in range(125):
        line = rng.choice(pool)
        words = line.split()
        shuffled = " ".join(rng.sample(words, len(words)))
        shorter = " ".join(words[: len(words) // 2] + words[len(words) // 2 + 1 :])
        pool.append(
            rng.choice([altered(rng, line), altered(rng, line), shuffled, shorter])
        )
    rng.shuffle(pool)
    rows = [(n, "\n".join(pool[n::30])) for n in range(30)]
    expected = reference_duplicates(rows)
    assert len(expected) >= 10
    assert_rows_equal(lines.find_duplicate_lines(frame(spark, rows)), expected)


def test_finds_duplicates_near_similarity_threshold(spark):
    rng = random.Random(2)
    originals = [
        random_sentence(rng, n_words)
        for n_words in (8, 12, 20, 55, 120)
        for _ in range(40)
    ]
    copies = [altered(rng, line, round(len(line.split()) / 6)) for line in originals]
    pairs = enumerate(zip(originals, copies))
    expected = {
        (2, n, 1, n) for n, pair in pairs if reference_duplicates(list(enumerate(pair)))
    }
    docs = frame(spark, [(1, "\n".join(originals)), (2, "\n".join(copies))])
    actual = set(map(tuple, lines.find_duplicate_lines(docs).collect()))
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected) > 150


@pytest.mark.parametrize(
    "slips, shares", [(False, (0.05, 0.1, 0.15, 0.2)), (True, (0.05, 0.1))]
)
def test_finds_duplicates_with_many_typos(spark, sample_lines, slips, shares):
    rng = random.Random(3)
    long_lines = sorted(
        {line for line in map(normalised, sample_lines.values()) if len(line) > 300}
    )
    cases = list(product((20, 60, 300), shares)) * 100
    originals = [
        line[:length]
        for line, (length, _) in zip(rng.sample(long_lines, len(cases)), cases)
    ]
    copies = [
        add_typos(rng, line, rate, slips) for line, (_, rate) in zip(originals, cases)
    ]
    duplicates = lines.find_duplicate_lines(
        frame(spark, [(1, "\n".join(originals)), (2, "\n".join(copies))])
    )
    canonical = {row[:2]: row[2:] for row in duplicates.collect()}
    assert sum(
        canonical.get((2, n)) == canonical.get((1, n), (1, n))
        for n in range(len(cases))
    ) >= 0.9 * len(cases)


def test_simhash_blocks_match_majority_bits_and_find_all_pairs_within_hamming_radius(
    spark,
):
    rng = random.Random(4)
    originals = [normalised(random_sentence(rng, 150)) for _ in range(100)]
    texts = originals + [normalised(add_typos(rng, line, 0.003)) for line in originals]
    rows = [(n, len(line), line) for n, line in enumerate(texts)]
    sketches = line_sketches.build_sketches(
        spark.createDataFrame(rows, "node long, length int, line string")
    )

    def hash_gram(gram):
        return F.array(
            *(
                F.xxhash64(gram.cast("long"), F.lit(n))
                for n in range(line_sketches.BLOCKS)
            )
        )

    def to_bits(blocks: list[int]) -> list[int]:
        return [
            block >> bit & 1
            for block in blocks
            for bit in range(line_sketches.BLOCK_BITS)
        ]

    simhash = {}
    for row in sketches.withColumn(
        "ballots", F.transform("grams", hash_gram)
    ).collect():
        simhash[row.node] = (
            np.mean([to_bits(gram_hashes) for gram_hashes in row.ballots], axis=0) > 0.5
        )
        assert (simhash[row.node] == to_bits(row.blocks)).all()
    within_radius = {
        n
        for n in range(100)
        if (simhash[n] != simhash[n + 100]).sum() < line_sketches.BLOCKS
    }
    duplicates = lines.find_duplicate_lines(
        frame(spark, enumerate(texts)), voter_pairs=0
    ).collect()
    assert len(within_radius) > 10 and within_radius < {
        row.kept_doc_id for row in duplicates
    }


def test_within_edit_distance_matches_exact_levenshtein(spark):
    rng = random.Random(5)
    pairs = []
    for line in (random_sentence(rng, rng.choice([30, 60, 200])) for _ in range(60)):
        pos = rng.randrange(len(line))
        inserted = line[:pos] + random_sentence(rng, 8) + line[pos:]
        rotated = line[pos:] + line[:pos]
        other = add_typos(
            rng,
            rng.choice([altered(rng, line, 5), inserted, rotated]),
            rng.random() / 20,
            True,
        )
        distance = int(levenshtein(line, other))
        pairs += [
            (line, other, limit, limit >= distance)
            for limit in (distance - 1, distance, 2 * distance)
        ]
    df = spark.createDataFrame(pairs, "a string, b string, limit int, expected boolean")
    is_within_limit = within_edit_distance(F.col("a"), F.col("b"), F.col("limit"))
    assert df.filter(~is_within_limit.eqNullSafe(F.col("expected"))).isEmpty()


def test_keeps_first_occurrence(spark):
    long_line = random_sentence(random.Random(0), 400)
    rows = [
        (2, f"Subscribe now!\n\n---\nOwn words.\nOWN  words\nnew {long_line}\nb a d c"),
        (1, f"subscribe NOW\n\n---\n{long_line}\na b c d"),
        (3, "Own words."),
    ]
    expected = [
        (1, 5, 0, rows[1][1]),
        (2, 7, 3, "\n---\nOwn words.\nb a d c"),
        (3, 1, 1, ""),
    ]
    assert_rows_equal(lines.dedup_lines(frame(spark, rows)), expected)


def test_insertion_in_very_long_line_avoids_quadratic_time(spark):
    long_line = random_sentence(random.Random(1), 60_000)
    docs = frame(spark, [(1, long_line), (2, long_line.replace(" ", " new ", 1))])
    assert_rows_equal(lines.find_duplicate_lines(docs), [(2, 0, 1, 0)])


def test_matches_long_repetitive_lines_but_not_partial_overlaps(spark):
    rng = random.Random(6)
    prefix = random_sentence(rng, 1200)
    rows = [
        (1, "same " * 9000),
        (2, "same " * 8000),
        *((n, f"{prefix} {random_sentence(rng, 800)}") for n in (3, 4)),
    ]
    assert_rows_equal(lines.find_duplicate_lines(frame(spark, rows)), [(2, 0, 1, 0)])


def test_removes_only_duplicates_from_edge_case_rows(spark, rows):
    docs = frame(spark, rows)
    cleaned = lines.drop_duplicate_lines(docs)
    assert cleaned.columns == docs.columns
    expected = [
        (doc_id, "" if doc_id == 8 else text or "", "extra") for doc_id, text, _ in rows
    ]
    assert_rows_equal(cleaned.select("doc_id", "text", "removed"), expected)


def test_sample_short_lines_match_brute_force(spark, sample_dir, sample_lines):
    cleaned = queries.deduplicated_lines(spark, sample_dir).collect()
    output_lines = [line for row in cleaned for line in row.text.split("\n") if line]
    assert len(output_lines) == len(set(output_lines)) and set(output_lines) <= set(
        sample_lines.values()
    )

    short_lines = sorted(
        {
            line
            for line in map(normalised, sample_lines.values())
            if 0 < len(line) <= 150
        }
    )
    # DuckDB computes edit distance over bytes, which for this data is at most twice the character distance.
    conn = duckdb.connect()
    conn.register("short", pa.table({"line": short_lines}))
    candidates = conn.sql(
        "SELECT a.line, b.line FROM short a JOIN short b ON a.line < b.line "
        "WHERE CASE WHEN 5 * least(len(a.line), len(b.line)) >= 4 * greatest(len(a.line), len(b.line)) "
        "THEN 5 * levenshtein(a.line, b.line) <= 2 * greatest(len(a.line), len(b.line)) END"
    ).fetchall()
    groups = components(
        short_lines,
        ((a, b) for a, b in candidates if 5 * levenshtein(a, b) <= max(len(a), len(b))),
    )
    # Skip groups with a line over 120 characters, which may match a line excluded from the brute-force input.
    complete_groups = set(groups.values()) - {
        group for line, group in groups.items() if len(line) > 120
    }
    output_groups = [
        groups[line]
        for line in map(normalised, output_lines)
        if groups.get(line) in complete_groups
    ]
    n_near_duplicates = sum(
        group in complete_groups for group in groups.values()
    ) - len(complete_groups)
    assert set(output_groups) == complete_groups
    assert (
        n_near_duplicates > 30
        and len(output_groups) - len(complete_groups) <= 0.02 * n_near_duplicates
    )


def test_masks_never_undercount_common_grams_and_prune_most_unrelated_pairs(spark):
    rng = random.Random(7)
    originals = [
        normalised(random_sentence(rng, rng.choice([8, 15, 60]))) for _ in range(40)
    ]
    texts = [
        *originals,
        *(add_typos(rng, line, 0.03) for line in originals),
        "same " * 900,
    ]
    rows = [(n, len(line), line) for n, line in enumerate(texts)]
    sketches = line_sketches.build_sketches(
        spark.createDataFrame(rows, "node long, length int, line string")
    )
    structs = line_sketches.with_masks(sketches).select(F.struct("*"))
    bound = line_sketches.common_grams_upper_bound(F.col("a"), F.col("b"))
    pairs = (
        structs.toDF("a")
        .crossJoin(structs.toDF("b"))
        .select("a.grams", "b.grams", bound)
        .collect()
    )
    counts = [(len(set(a) & set(b)), upper_bound) for a, b, upper_bound in pairs]
    assert all(n_common <= upper_bound for n_common, upper_bound in counts)
    assert (
        np.mean([upper_bound < 5 for n_common, upper_bound in counts if not n_common])
        > 0.8
    )


@pytest.mark.parametrize("most_words", [0, 1000])
def test_bitmap_filter_uses_broadcast_join_only_for_small_bitmaps(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(lines, "_MOST_BROADCAST_WORDS", most_words)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    nodes = [(partition_id << 33) + n for partition_id in range(3) for n in range(200)]
    df = session.createDataFrame([(node,) for node in nodes], "node long")
    selected_nodes = session.createDataFrame(
        [(node,) for node in nodes[::3] * 2], "node long"
    )
    filtered = lines._filter_by_node_bitmap(df, lines._to_node_bitmap(selected_nodes))
    assert sorted(row.node for row in filtered.collect()) == nodes[::3]
    assert (
        "BroadcastHashJoin" in filtered._jdf.queryExecution().executedPlan().toString()
    ) == bool(most_words)


@pytest.fixture
def table_sizes(monkeypatch) -> list[int]:
    """Record the row count of each intermediate table."""
    row_counts, original_write = [], staging._written

    def write_and_count(df, path, **options):
        stored = original_write(df, path, **options)
        row_counts.append(stored.count())
        return stored

    monkeypatch.setattr(staging, "_written", write_and_count)
    return row_counts


def test_does_not_materialize_all_pairs_of_lines_sharing_a_passage(spark, table_sizes):
    # Synthetic data: each line has 105 characters found in no other line, and the edit limit is 101.
    passage = normalised(random_sentence(random.Random(8), 80))[:400] + "a"
    texts = [
        passage + "".join(chr(0x4E00 + 35 * n + pos % 35) for pos in range(105))
        for n in range(300)
    ]
    # This line is similar to lines 7 and 250, and is the only connection between them.
    bridge_line = texts[7][:450] + texts[250][450:]
    duplicates = lines.find_duplicate_lines(
        frame(spark, enumerate([*texts, bridge_line]))
    )
    assert_rows_equal(duplicates, [(250, 0, 7, 0), (300, 0, 7, 0)])
    assert max(table_sizes) < 60 * len(texts)


def test_near_duplicates_not_matching_pivot_avoid_pairwise_edges(
    spark, monkeypatch, table_sizes
):
    def assign_single_bucket(df, _, part=0, parts=1):
        return df.filter(F.lit(part == 0)).select(
            F.lit(0).cast("long").alias("bucket"), "node", "length"
        )

    monkeypatch.setattr(lines, "buckets", assign_single_bucket)
    rng = random.Random(9)
    originals = [random_sentence(rng, 20), random_sentence(rng, 20)]
    rows = [(n, f"{originals[n % 2]} {n}") for n in range(800)]
    assert_rows_equal(
        lines.find_duplicate_lines(frame(spark, rows)),
        [(n, 0, n % 2, 0) for n in range(2, 800)],
    )
    assert max(table_sizes) < 40 * len(rows)


def test_edit_distance_bounds_classify_long_repetitive_lines(spark):
    # Synthetic data: a single word or sentence repeated many times.
    rng = random.Random(10)
    repeated = " ".join([random_sentence(rng, 60)] * 20)
    similar_pairs = [
        (repeated, add_typos(rng, repeated, 0.01, True)),
        ("ba " * 3000, "nu" + "ba " * 2900 + "li"),
    ]
    a, b = F.col("a"), F.col("b")
    limit = edits.max_edit_distance(F.length(a), F.length(b), 0.8)
    dissimilar_pair = ("mok " * 3000, "mos " * 3000)
    df = spark.createDataFrame([*similar_pairs, dissimilar_pair], "a string, b string")
    assert_rows_equal(
        df.filter(edits._piecewise_upper_bound(a, b, limit) <= limit), similar_pairs
    )
    lower_bound = edits.char_count_lower_bound(
        edits.char_counts(a), edits.char_counts(b)
    )
    assert_rows_equal(df.filter(lower_bound > limit), [dissimilar_pair])


def test_within_edit_distance_is_exact_with_repeats_and_common_affixes(spark):
    # Synthetic data: runs of repeated words and prose, with typos.
    rng = random.Random(11)

    def make_segment() -> str:
        repeated = rng.choice(
            [random_sentence(rng, rng.choice([1, 5])) + " ", "𠀀é ", "a"]
        ) * rng.randint(1, 60)
        return rng.choice([repeated, repeated, random_sentence(rng, 40), ""])

    pairs = []
    for _ in range(150):
        prefix = make_segment()
        middle = "x" + make_segment() + make_segment()
        suffix = make_segment()
        other = rng.choice(
            [
                make_segment() + "y",
                middle * 2,
                make_segment() + middle,
                add_typos(rng, middle, 0.03, True),
            ]
        )
        a, b = rng.sample([prefix + middle + suffix, prefix + other + suffix], 2)
        distance = int(levenshtein(a, b))
        pairs += [
            (a, b, limit, limit >= distance)
            for limit in (abs(distance - 1), distance, 2 * distance)
        ]
    df = spark.createDataFrame(pairs, "a string, b string, limit int, expected boolean")
    is_within_limit = within_edit_distance(F.col("a"), F.col("b"), F.col("limit"))
    assert df.filter(~is_within_limit.eqNullSafe(F.col("expected"))).isEmpty()


def test_affix_check_rejects_only_dissimilar_long_lines(spark):
    rng = random.Random(12)
    pairs = []
    for _ in range(20):
        prefix, suffix_a, suffix_b = (
            normalised(random_sentence(rng, 300)) for _ in range(3)
        )
        a, b = (
            prefix[:500] + suffix_a[:500],
            prefix[:500] + suffix_b[: rng.randint(300, 340)],
        )
        pairs += [(a, b, 200, True), (b[::-1], a[::-1], 200, True)]
        variant = add_typos(
            rng, rng.choice([a[160:], a[:840], a[:400] + a[560:]]), 0.02, True
        )
        pairs += [
            (x, y, int(levenshtein(a, variant)), False)
            for x, y in ((a, variant), (variant, a))
        ]
    assert all(
        (levenshtein(a, b) > limit) == expected for a, b, limit, expected in pairs
    )
    df = spark.createDataFrame(pairs, "a string, b string, limit int, expected boolean")
    exceeds_limit = edits._affix_exceeds_limit(F.col("a"), F.col("b"), F.col("limit"))
    assert df.filter(~exceeds_limit.eqNullSafe(F.col("expected"))).isEmpty()


def test_small_tile_comparisons_are_spread_across_partitions(spark):
    session = spark.newSession()
    nodes = session.range(400).withColumnRenamed("id", "node")
    members = nodes.selectExpr(
        "*", "node AS group", "node % 40 AS bucket", "10 AS size", "true AS is_probe"
    )
    details = nodes.withColumn("line", F.lit("a line"))
    with staging.scratch(session) as store:
        edges = lines._find_cross_group_edges(members, details, F.lit(True), store)
        partition_ids = [
            row.task
            for row in edges.withColumn("task", F.spark_partition_id()).collect()
        ]
    assert len(partition_ids) == 40 * 45
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3
