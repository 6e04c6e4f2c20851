"""A linear autoencoder. It has a closed-form solution, so training takes a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Autoencoder:
    """Standardisation parameters and the orthonormal axes shared by encoder and decoder. Empty if untrained."""

    inputs: list[str]
    means: list[float]
    deviations: list[float]
    axes: list[list[float]]


def fit_autoencoder(
    train_df: DataFrame, input_cols: Sequence[str], latent_dim: int = 2
) -> Autoencoder:
    """Fit the top principal axes of the standardised inputs, which minimise reconstruction error."""
    covariances = F.array(
        *(F.array(*(F.covar_pop(a, b) for b in input_cols)) for a in input_cols)
    )
    n_rows, means, covariance = train_df.agg(
        F.count("*"), F.array(*(F.avg(name) for name in input_cols)), covariances
    ).first()
    if not n_rows:
        return Autoencoder(list(input_cols), [], [], [])
    stddevs = np.sqrt(np.diag(covariance))
    stddevs[stddevs == 0] = 1
    _, axes = np.linalg.eigh(np.array(covariance) / np.outer(stddevs, stddevs))
    return Autoencoder(
        list(input_cols), means, stddevs.tolist(), axes.T[-latent_dim:].tolist()
    )


def with_score(df: DataFrame, model: Autoencoder) -> DataFrame:
    """Add ``score``, the mean squared reconstruction error of the standardised inputs."""
    if not model.axes:
        return df.withColumn("score", F.lit(None).cast("double"))
    standardised = [
        (F.col(name) - mean) / stddev
        for name, mean, stddev in zip(model.inputs, model.means, model.deviations)
    ]
    axes = np.array(model.axes)
    residual_projection = np.eye(len(model.inputs)) - axes.T @ axes
    errors = [
        sum(z * weight for z, weight in zip(standardised, row))
        for row in residual_projection.tolist()
    ]
    return df.withColumn("score", sum(error * error for error in errors) / len(errors))
