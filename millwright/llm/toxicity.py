"""Scores documents for toxicity with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a latent vector, and every pair of terms in a text adds the dot product
of their vectors to its score. This lets the model learn interactions that a linear model cannot, such as
an insult being toxic together with the mention of a group when neither is toxic alone.

Examples and parameters stay in DataFrames. Shards run gradient descent in parallel, each on the parameters
of its own terms, and Spark averages the parameters between rounds.
"""

import re
from dataclasses import dataclass
from functools import partial
from math import ceil, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millwright.functions.columns import alias_columns
from millwright.functions.numbers import null_to_zero, deterministic_uniform
from millwright.llm.batches import flat_map_rows
from millwright.llm.staging import StagingStore, scratch
from millwright.llm.text import select_texts
from millwright.operators.series import unbounded_frame

_WORD = re.compile(r"\w+")
# Word prefixes are added as stems so that the model generalises across inflections.
_STEM_LETTERS = 4
_BATCH_ROWS = 256
# Few terms reach this information gain (in nats) by chance. Terms below it get an extra L1 penalty
# that scales with the sampling noise of their documents.
_CLEAR_EVIDENCE = 5
# The bias is stored as the weight of a sentinel term present in every shard.
_BIAS = -1
_FACTOR_INIT_RANGE = 0.17


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most ``max_examples`` labels are sampled by a hash of their id, which bounds the broadcast size.
    Terms are hashed into ``buckets``, which fixes the size of the model, and only the model is
    collected to the driver. Each task processes examples totalling about ``shard_terms`` terms.

    ``sparsity`` is the L1 penalty on the weight of a term clearly associated with the label. ``decay`` is
    the L2 penalty on a term's factors, relative to the interaction strength expected by chance.
    """

    max_examples: int = 50_000
    buckets: int = 1 << 20
    shard_terms: int = 1 << 21
    factors: int = 8
    steps: int = 1000
    rounds: int = 4
    learning_rate: float = 0.5
    sparsity: float = 0.05
    decay: float = 0.6
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine with a weight and a latent vector for each hash bucket."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, text: str) -> float:
        """Return the probability that a text is toxic."""
        term_ids = hash_terms(text, len(self.weights))
        vectors = self.factors[term_ids].astype(np.float64)
        interactions = (
            np.square(vectors.sum(axis=0)).sum() - np.square(vectors).sum()
        ) / 2
        return float(_sigmoid(self.bias + self.weights[term_ids].sum() + interactions))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 1 (toxic) or 0 (not toxic).

    Other label values are ignored. Documents and labels are deduplicated by id, and a document is toxic if
    any of its labels is. With no toxic examples (e.g. empty input), every text scores below 0.5. Texts are
    never truncated, and other columns are ignored. The result is independent of row order and partitioning.
    """
    doc_labels = labels.where(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    doc_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
    with scratch(docs.sparkSession) as store:
        sampled = store(
            doc_labels.orderBy(F.xxhash64(F.lit(training.seed), "doc_id")).limit(
                training.max_examples
            )
        )
        labelled = (
            select_texts(docs)
            .join(F.broadcast(sampled), "doc_id")
            .dropDuplicates(["doc_id"])
        )
        examples = store(
            flat_map_rows(
                labelled,
                lambda doc_id, text, toxic: [
                    (doc_id, toxic, hash_terms(text, training.buckets))
                ],
                "doc_id long, toxic int, terms array<int>",
            )
        )
        return _train_model(examples, training, store)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row, based only on its full text.

    Null or empty text scores the same as text with no known terms. Every row is scored, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    schema = "doc_id long, score double"
    return flat_map_rows(
        select_texts(docs), lambda doc_id, text: [(doc_id, model.score(text))], schema
    )


def hash_terms(text: str, num_buckets: int) -> np.ndarray:
    """Return the sorted, distinct hash buckets of a text's words and stems."""
    words = set(_WORD.findall(text.casefold()))
    words.update(
        [word[:_STEM_LETTERS] + "*" for word in words if len(word) > _STEM_LETTERS]
    )
    hashes = np.fromiter(map(crc32, map(str.encode, words)), np.uint32, len(words))
    sorted_buckets = np.sort(hashes % num_buckets).astype(np.int32)
    return sorted_buckets[np.diff(sorted_buckets, prepend=-1) > 0]


def compute_loss_gradients(
    bias: float,
    weights: np.ndarray,
    vectors: np.ndarray,
    row_idx: np.ndarray,
    term_idx: np.ndarray,
    labels: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the gradients of a batch's mean logistic loss with respect to the bias, weights and factors.

    ``vectors`` has one column per term. Example ``row_idx[i]`` contains term ``term_idx[i]`` (COO format).
    """
    sums = _sparse_matmul(vectors, term_idx, row_idx, len(labels))
    linear_part = _sparse_matmul(
        weights - np.square(vectors).sum(axis=0) / 2, term_idx, row_idx, len(labels)
    )
    error = (
        _sigmoid(bias + linear_part + np.square(sums).sum(axis=0) / 2) - labels
    ) / len(labels)
    weight_grad = _sparse_matmul(error, row_idx, term_idx, len(weights))
    return (
        error.sum(),
        weight_grad,
        _sparse_matmul(sums * error, row_idx, term_idx, len(weights))
        - vectors * weight_grad,
    )


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


def _factor_columns(training: TrainingConfig) -> list[str]:
    return [f"factor_{i}" for i in range(training.factors)]


def _train_model(
    examples: DataFrame, training: TrainingConfig, store: StagingStore
) -> ToxicityModel:
    totals = (
        F.count("*"),
        F.count_if(F.col("toxic") == 1),
        null_to_zero(F.sum(F.size("terms"))),
    )
    n_rows, n_toxic, n_terms = examples.agg(*totals).first()
    n_shards = max(1, ceil(n_terms / training.shard_terms))
    prior = log((n_toxic + 0.5) / (n_rows - n_toxic + 1))
    sharded = examples.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(n_shards))
    )
    state = store(_initial_state(sharded, n_rows, n_toxic, prior, n_shards, training))

    param_columns = ["weight", *_factor_columns(training)]
    term_window = unbounded_frame(Window.partitionBy("term").orderBy("shard"))
    averages = {
        name: F.avg(name).over(term_window).cast("float")
        for name in (*param_columns, "squares")
    }
    for round_no in range(training.rounds):
        train_shard = partial(
            _run_adagrad_round, training, round_no, ceil(_BATCH_ROWS / n_shards)
        )
        cogrouped = sharded.groupBy("shard").cogroup(state.groupBy("shard"))
        previous_state = state
        state = store(
            cogrouped.applyInPandas(train_shard, state.schema).withColumns(averages)
        )
        store.release(previous_state)

    final_params = state.groupBy("term").agg(*map(F.max, param_columns)).toArrow()
    values = np.zeros((training.buckets + 1, len(param_columns)), np.float32)
    values[_BIAS, 0] = prior
    values[final_params["term"].to_numpy()] = np.column_stack(final_params.columns[1:])
    return ToxicityModel(float(values[_BIAS, 0]), values[:_BIAS, 0], values[:_BIAS, 1:])


def _initial_state(
    sharded: DataFrame,
    n_rows: int,
    n_toxic: int,
    prior: float,
    n_shards: int,
    training: TrainingConfig,
) -> DataFrame:
    """Return the initial parameters and per-term constants for each (shard, term) pair."""
    exploded = sharded.withColumn("term", F.explode(F.array_append("terms", _BIAS)))
    counts = exploded.groupBy("shard", "term").agg(
        F.count("*").alias("n"),
        F.sum("toxic").alias("hits"),
        F.sum(F.size("terms")).alias("pairings"),
    )
    term_window = Window.partitionBy("term")
    n, n_pos, n_pairs = (
        F.sum(name).over(term_window) for name in ("n", "hits", "pairings")
    )

    def entropy(n_pos: Column, n: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.ln(n / count)).otherwise(0.0)
            for count in (n_pos, n - n_pos)
        )

    # Information gain from splitting the labels on this term, summed over all examples.
    info_gain = (
        entropy(F.lit(n_toxic), F.lit(n_rows))
        - entropy(n_pos, n)
        - entropy(n_toxic - n_pos, n_rows - n)
    )
    uncertainty = (1 + F.tanh((_CLEAR_EVIDENCE - info_gain) / 2)) / 2
    is_bias = F.col("term") == _BIAS
    columns = {
        "weight": F.when(is_bias, prior).otherwise(0),
        "squares": F.when(is_bias, 1e-2).otherwise(1e-3),
        # A term is averaged only over the shards that contain it, so scale its gradients by that fraction.
        "presence": F.count("*").over(term_window) / n_shards,
        # Scale weight updates by information gain per document, or common words would together act as the bias.
        "strength": F.sqrt(F.least(F.greatest(info_gain / n, F.lit(0)), F.lit(4))),
        "weight_cost": (training.sparsity + uncertainty * (1 + F.sqrt(n) / 4)) / n_rows,
        # Penalise by document length, or interactions between a text's rare terms would overfit its label.
        "factor_cost": (training.decay * F.sqrt(n_pairs) + n_pairs / n) / n_rows,
    }
    for name in _factor_columns(training):
        columns[name] = (
            deterministic_uniform(training.seed, F.lit(name), "term") - 0.5
        ) * _FACTOR_INIT_RANGE
    return counts.select(
        "shard",
        "term",
        *alias_columns({name: col.cast("float") for name, col in columns.items()}),
    )


def _run_adagrad_round(
    training: TrainingConfig,
    round_no: int,
    batch_rows: int,
    examples: pd.DataFrame,
    state: pd.DataFrame,
) -> pd.DataFrame:
    """Run one round of AdaGrad on a shard, with L1 on weights and L2 on factors, and return its new state.

    Each step updates only the terms in its batch. Other terms are regularised lazily when next used.
    """
    examples, state = examples.sort_values("doc_id"), state.sort_values("term")
    (
        terms,
        weights,
        grad_squares,
        shard_fraction,
        update_scale,
        l1_penalty,
        l2_penalty,
    ) = (
        state[name].to_numpy(copy=True)
        for name in (
            "term",
            "weight",
            "squares",
            "presence",
            "strength",
            "weight_cost",
            "factor_cost",
        )
    )
    factors = np.ascontiguousarray(state[_factor_columns(training)], np.float32)
    positions = [np.searchsorted(terms, doc_terms) for doc_terms in examples["terms"]]
    labels = examples["toxic"].to_numpy()
    rng = np.random.default_rng([training.seed, round_no, state["shard"].iat[0]])
    last_regularised_step = np.zeros(len(terms), np.int32)

    def regularise(indices: np.ndarray | slice, step: int) -> None:
        pending_steps = step - last_regularised_step[indices]
        step_size = training.learning_rate / np.sqrt(grad_squares[indices])
        shrinkage = (
            pending_steps * step_size * update_scale[indices] * l1_penalty[indices]
        )
        weights[indices] -= np.clip(weights[indices], -shrinkage, shrinkage)
        factors[indices] *= (
            (1 + step_size * l2_penalty[indices]) ** -pending_steps
        ).astype(np.float32)[:, None]
        last_regularised_step[indices] = step

    steps = ceil(training.steps / training.rounds)
    for step in range(steps):
        batch = rng.choice(len(labels), min(batch_rows, len(labels)), replace=False)
        active, term_idx = np.unique(
            np.concatenate([positions[i] for i in batch]), return_inverse=True
        )
        row_idx = np.repeat(np.arange(len(batch)), [len(positions[i]) for i in batch])
        regularise(active, step)
        vectors = factors[active].T.astype(np.float64, order="C")
        bias_grad, *grads = compute_loss_gradients(
            weights[0], weights[active], vectors, row_idx, term_idx, labels[batch]
        )
        weight_grad, factor_grad = (
            gradient * shard_fraction[active] for gradient in grads
        )

        grad_squares[active] += np.square(weight_grad) + np.square(factor_grad).sum(
            axis=0
        )
        step_size = training.learning_rate / np.sqrt(grad_squares[active])
        weights[active] -= step_size * update_scale[active] * weight_grad
        factors[active] = (vectors - step_size * factor_grad).T
        grad_squares[0] += bias_grad**2
        weights[0] -= training.learning_rate * bias_grad / np.sqrt(grad_squares[0])

    regularise(slice(1, None), steps)
    return state.assign(
        weight=weights,
        squares=grad_squares,
        **dict(zip(_factor_columns(training), factors.T)),
    )


def _sparse_matmul(
    values: np.ndarray, row_idx: np.ndarray, col_idx: np.ndarray, n_cols: int
) -> np.ndarray:
    """Multiply ``values`` by a sparse matrix with ``n_cols`` columns and ones at ``(row_idx, col_idx)``."""
    sums = [
        np.bincount(col_idx, vector[row_idx], n_cols)
        for vector in np.atleast_2d(values)
    ]
    return np.array(sums, np.float64).reshape(*values.shape[:-1], n_cols)
