"""Test that source mixes meet their targets, are nested across budgets, and sample in hash order."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millwright.llm import queries
from millwright.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpus import assert_rows_equal, frame, read_documents


def reference_targets(sizes: Counter, budget: float = 1.0) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(names)}
    capped_targets = {}
    while weights:
        size_per_weight = (budget * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name in weights
            if size_per_weight * weights[name] > 3 * sizes[name]
        ]
        if not over_cap:
            break
        capped_targets |= {
            name: 3 * sizes[name] for name in over_cap if weights.pop(name)
        }
    return capped_targets | {
        name: size_per_weight * weight for name, weight in weights.items()
    }


def assert_meets_targets(plan: list, rows: list[tuple], budget: float = 1.0) -> None:
    doc_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.source, row.size) for row in plan) == Counter(
        doc_sizes
    )
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    for source, target in reference_targets(source_sizes, budget).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.target == pytest.approx(target)
            and row.source_size == source_sizes[source]
            for row in source_rows
        )
        assert all(
            row.taken == row.size * row.copies and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1
        )


def skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(
        ["A", "b", "c", "é", "\uffff", "😀", None],
        [1, 900, 40, 10, 25, 4, 20],
        k=20_000,
    )
    return [(n, "w " * rng.randrange(12), source) for n, source in enumerate(sources)]


def test_sample_meets_targets(spark, sample_dir):
    assert_meets_targets(
        queries.source_mix(spark, sample_dir).collect(), read_documents(sample_dir)
    )


def test_edge_case_rows_meet_targets(spark, rows):
    assert_meets_targets(
        plan_mix(frame(spark, rows), queries.MIX_CONFIG).collect(), rows
    )


def test_plans_are_nested_across_budgets_and_redistribute_excess(spark):
    rows = skewed_rows()
    budgets = (0.0, 0.1, 1.0, 5.0)
    plan = (
        plan_mix(frame(spark, rows), queries.MIX_CONFIG, budgets)
        .orderBy("doc_id", "budget")
        .collect()
    )
    for n, budget in enumerate(budgets):
        assert_meets_targets(plan[n::4], rows, budget)
    assert all(
        row.copies <= next_row.copies
        for row, next_row in zip(plan, plan[1:])
        if next_row.budget
    )


def test_hash_threshold_matches_sort_and_limit(spark):
    docs = frame(spark, [(n, "one two", "only") for n in range(30_000)])
    expected = docs.orderBy(
        F.shiftrightunsigned(F.xxhash64(F.lit(9), "doc_id"), 1)
    ).limit(11_100)
    sampled = mix_sources(docs, MixConfig({"only": 1}, seed=9), budget=0.37)
    assert_rows_equal(
        sampled.select("doc_id"), map(tuple, expected.select("doc_id").collect())
    )


def test_mix_matches_plan_regardless_of_partitioning(spark):
    docs = frame(spark, skewed_rows()[:3000])
    config = MixConfig({"b": 1, None: 1})
    plan = plan_mix(docs, config).collect()
    mixed = mix_sources(docs.repartition(7), config)
    assert mixed.columns == docs.columns
    assert_rows_equal(
        mixed.select("doc_id"),
        [(row.doc_id,) for row in plan for _ in range(row.copies)],
    )
    assert {row.source for row in plan if row.copies} == {"b", None}
