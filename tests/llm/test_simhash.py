"""Test SimHash grouping against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from millwright.llm import queries, simhash
from millwright.llm.components import connected_components
from millwright.llm.staging import scratch
from tests.llm.corpus import assert_rows_equal, components, frame, read_documents


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints: dict[int, int], max_bits: int = 3) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    return components(
        fingerprints,
        (
            (a, b)
            for a, b in pairs
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_bits
        ),
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_sample_groups_match_reference(spark, sample_dir):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text, _ in read_documents(sample_dir)
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in reference_groups(fingerprints).items()
    ]
    assert_rows_equal(queries.near_duplicate_components(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("max_bits", "tile_size"), [(3, 1024), (3, 8), (1, 8), (4, 16)]
)
def test_finds_all_matches_in_dense_clusters_and_across_tiles(
    spark, max_bits, tile_size
):
    rng = random.Random(max_bits)

    def flip_bits(value, count):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    dense_cluster = [flip_bits(2**64 - 1, rng.randint(2, 7)) for _ in range(600)]
    centres = [rng.getrandbits(64) for _ in range(200)]
    values = (
        dense_cluster
        + centres
        + [flip_bits(centre, n % 7) for n, centre in enumerate(centres)]
    )
    fingerprints = dict(enumerate(rng.sample(values, len(values))))
    df = spark.createDataFrame(
        [(n, to_signed_int64(v)) for n, v in fingerprints.items()],
        "doc_id long, fingerprint long",
    )
    with scratch(spark) as store:
        groups = simhash.group_fingerprints(df, store, max_bits, tile_size)
        assert_rows_equal(
            groups.drop("fingerprint"), reference_groups(fingerprints, max_bits).items()
        )


def test_edge_case_rows_match_reference(spark, rows):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text, _ in rows
        if doc_id is not None
    }
    groups = reference_groups(fingerprints)
    expected = [
        (n, to_signed_int64(fingerprints[n]), groups[n])
        for n, _, _ in rows
        if n is not None
    ]
    assert_rows_equal(simhash.find_near_duplicate_groups(frame(spark, rows)), expected)


def test_connected_components_converges_quickly_on_path_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(3000)]
        + [(9000, n) for n in range(5000, 8000)]
        + [(-1, -1)]
    )
    staged_tables = []
    with scratch(spark) as store:
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long"),
            lambda df: staged_tables.append(df) or store(df),
        )
        assert_rows_equal(
            actual,
            [(n, 0) for n in range(3001)]
            + [(n, 5000) for n in [*range(5000, 8000), 9000]],
        )
    assert len(staged_tables) < 50


def test_tile_join_does_not_broadcast_even_when_stored_tiles_are_small(spark):
    fingerprints = spark.range(500).selectExpr(
        "xxhash64(id) AS fingerprint", "id AS component_id"
    )
    with scratch(spark) as store:
        pairs = simhash._join_neighbouring_tiles(
            store(simhash._build_tiles(fingerprints, 2, 1024, store))
        )
        pairs.collect()
        assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
