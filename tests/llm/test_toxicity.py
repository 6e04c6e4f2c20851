"""Tests for the factorization machine toxicity classifier, including pairwise interactions and holdout accuracy."""

import random
from dataclasses import replace
from itertools import combinations
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from millwright.llm import queries
from millwright.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity,
    compute_loss_gradients,
    score_toxicity,
)
from tests.llm.corpus import frame, edge_case_rows, random_sentence

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_labelled_comments(count: int) -> tuple[list, list]:
    """Generate synthetic comments and labels in which no single word predicts the label.

    A comment is toxic if it insults a group or praises violence.
    """
    rng = random.Random(0)
    rows, labels = [], []
    for doc_id in range(count):
        is_insult = rng.random() < 0.5
        targets_group = rng.random() < 0.5
        adjective = rng.choice(("vile", "rotten") if is_insult else ("great", "lovely"))
        subject = rng.choice(
            ("martians", "elves") if targets_group else ("arson", "looting")
        )
        rows.append(
            (
                doc_id,
                f"{random_sentence(rng, 8)} {subject} {random_sentence(rng, 4)} {adjective}",
            )
        )
        labels.append((doc_id, int(is_insult == targets_group)))
    return rows, labels


def test_learns_pairwise_interactions_that_a_linear_model_misses(spark):
    rows, labels = generate_labelled_comments(2500)

    def compute_accuracy(config: TrainingConfig) -> float:
        model = fit_toxicity(
            frame(spark, rows),
            spark.createDataFrame(labels[:2000], LABEL_SCHEMA),
            config,
        )
        return np.mean(
            [(model.score(rows[n][1]) >= 0.5) == label for n, label in labels[2000:]]
        )

    assert compute_accuracy(TrainingConfig()) > 0.95
    assert compute_accuracy(TrainingConfig(shard_terms=5000)) > 0.95
    assert compute_accuracy(TrainingConfig(factors=0)) < 0.6


def test_score_matches_brute_force_pairwise_sum():
    rng = np.random.default_rng(0)
    text = "One lovely sentence, and another lovely one."
    model = ToxicityModel(-0.3, rng.normal(0, 0.3, 64), rng.normal(0, 0.3, (64, 3)))
    terms = {
        crc32(term) % 64
        for term in b"one lovely love* sentence sent* and another anot*".split()
    }
    interactions = sum(
        model.factors[a] @ model.factors[b] for a, b in combinations(terms, 2)
    )
    logit = model.bias + sum(model.weights[term] for term in terms) + interactions
    assert model.score(text) == pytest.approx(1 / (1 + np.exp(-logit)))


def test_gradients_match_finite_differences():
    docs = [[0, 1, 3], [1, 2, 3, 4], [], [2]]
    labels = np.array([1, 0, 1, 0])
    params = np.random.default_rng(1).normal(0, 0.5, 1 + 5 + 3 * 5)

    def unpack(flat: np.ndarray) -> tuple:
        return flat[0], flat[1:6], flat[6:].reshape(3, 5)

    def loss(flat: np.ndarray) -> float:
        bias, weights, factors = unpack(flat)
        interactions = [
            sum(factors[:, a] @ factors[:, b] for a, b in combinations(doc, 2))
            for doc in docs
        ]
        logits = bias + np.array([weights[doc].sum() for doc in docs]) + interactions
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    row_ids, term_ids = np.array(
        [(n, term) for n, doc in enumerate(docs) for term in doc]
    ).T
    analytic = np.hstack(
        [
            np.ravel(grad)
            for grad in compute_loss_gradients(
                *unpack(params), row_ids, term_ids, labels
            )
        ]
    )
    numerical = [
        (loss(params + delta) - loss(params - delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(params))
    ]
    assert analytic == pytest.approx(numerical, abs=1e-8)


def test_learns_every_term_in_a_large_vocabulary(spark):
    # Synthetic vocabulary: each number represents a rare word, and odd numbers are insults.
    words = range(6000)
    rows = [(n, " ".join(map(str, words[n % 600 :: 600]))) for n in range(7200)]
    labels = spark.createDataFrame([(n, n % 2) for n, _ in rows], LABEL_SCHEMA)
    model = fit_toxicity(frame(spark, rows), labels)
    baseline_score = model.score("")
    assert all(model.score(str(word)) > baseline_score for word in words[1::2])
    assert all(model.score(str(word)) < baseline_score for word in words[::2])
    assert model.factors.shape == (TrainingConfig().buckets, TrainingConfig().factors)


def test_model_is_invariant_to_partitioning_and_duplicates(spark):
    rows, labels = generate_labelled_comments(300)
    config = TrainingConfig(max_examples=100, shard_terms=500, steps=50)
    baseline = fit_toxicity(
        frame(spark, rows).coalesce(1),
        spark.createDataFrame(labels, LABEL_SCHEMA),
        config,
    )
    noisy_labels = spark.createDataFrame(
        labels * 2 + [(0, None), (1, 7), (None, 1), (999, 1)], LABEL_SCHEMA
    )
    refitted = fit_toxicity(frame(spark, rows[::-1] + rows[:50]), noisy_labels, config)
    assert (baseline.weights == refitted.weights).all() and (
        baseline.factors == refitted.factors
    ).all()
    larger_sample_model = fit_toxicity(
        frame(spark, rows), noisy_labels, replace(config, max_examples=200)
    )
    assert larger_sample_model.bias != baseline.bias


def test_scores_edge_case_rows_with_empty_or_all_negative_labels(spark, rows):
    docs = frame(spark, rows)
    for labels in ([], [(doc_id, 0) for doc_id, _, _ in rows]):
        scored = score_toxicity(
            docs, fit_toxicity(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
        ).collect()
        assert sorted(str(row.doc_id) for row in scored) == sorted(
            str(row[0]) for row in rows
        )
        assert all(0 <= row.score < 0.5 for row in scored)


def test_trains_on_edge_case_rows_labelled_toxic(spark):
    rows = edge_case_rows()
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id != 2)) for doc_id, _, _ in rows], LABEL_SCHEMA
    )
    model = fit_toxicity(frame(spark, rows), labels)
    assert all(
        0.5 < model.score(text or "") <= 1 for doc_id, text, _ in rows if doc_id != 2
    )


def test_holdout_recall_and_false_positives_on_larger_sample(spark, sample_dir):
    data_dir = Path(sample_dir).with_name("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
    }
    scored = queries.toxicity_scores(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in scored
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scored
        if row.held_out and row.doc_id in labels
    ]
    assert outcomes.count((1, 1)) >= 0.85 * sum(label for _, label in outcomes)
    assert outcomes.count((1, 0)) <= 0.005 * len(outcomes)
