"""Linear positive-unlabelled (PU) classifier trained with the non-negative risk estimator (Kiryo et al., 2017).

Given the class prior p (the fraction of positives among the unlabelled rows U) and the sigmoid loss, the risk is::

    p * loss(positives, as positive) + max(0, loss(U, as negative) - p * loss(positives, as negative))

The second term estimates the loss on negatives without any negative labels. The true loss is non-negative, so a
negative estimate indicates overfitting and triggers a gradient ascent step on that term.

All unlabelled rows are used. Each epoch trains on all shards in parallel and averages the weights.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    greatest,
    least,
    lit,
    stddev_pop,
    tanh,
)

from tillwise.llm.frames import hash_bucket
from tillwise.llm.tasks import Columns, map_groups

SHARD_ROWS = 50_000
_NUM_PASSES = 4
_BATCH_ROWS, _LEAST_STEPS = 256, 300
_LEARNING_RATE, _WEIGHT_DECAY = 0.05, 1e-5
# Adam's exponential decay rates for the first and second moments of the gradient.
_ADAM_BETAS = 0.9, 0.999
_MARGIN_STEP, _MARGIN_STEPS = 0.05, 1000


@dataclass(frozen=True)
class LinearScorer:
    """A linear model over a feature array, with the estimated class prior used to train it."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def margin(self, features: Column) -> Column:
        return sum(
            (features[i] * weight for i, weight in enumerate(self.weights)),
            lit(self.bias),
        )

    def score(self, features: Column) -> Column:
        return (1 + tanh(self.margin(features) / 2)) / 2


def fit(
    positives: np.ndarray, unlabelled: DataFrame, shard_rows: int = SHARD_ROWS
) -> LinearScorer:
    """Fit a scorer to a matrix of ``positives`` and unlabelled rows with ``features`` and ``lot`` (a unique row hash).

    The first epoch assumes a prior of 0.5, which amounts to classifying positive versus unlabelled. The prior is
    re-estimated between epochs. If either input is empty, every score is 0.5.
    """
    n_features = positives.shape[1]
    features = col("features")
    agg_exprs = [
        array(*(agg_func(features[i]) for i in range(n_features)))
        for agg_func in (avg, stddev_pop)
    ]
    count, means, stddevs = unlabelled.agg(F.count("*"), *agg_exprs).first()
    if not (count and len(positives)):
        return LinearScorer((0.0,) * n_features, 0.0, 0.5)

    # Train on standardized features plus an intercept. Rounding masks floating-point noise from summation order.
    means, stddevs = np.round(means, 6), np.round(stddevs, 6) + 0.01

    def standardize(matrix: np.ndarray) -> np.ndarray:
        return np.column_stack([(matrix - means) / stddevs, np.ones(len(matrix))])

    broadcast_positives = unlabelled.sparkSession.sparkContext.broadcast(
        standardize(positives)
    )
    shards = unlabelled.select(
        "lot",
        "features",
        hash_bucket(lit(math.ceil(count / shard_rows)), "lot").alias("shard"),
    )

    def train_epoch(initial_weights: np.ndarray, prior: float) -> np.ndarray:
        def train_shard(shard: pa.Table) -> Columns:
            rows = standardize(
                feature_matrix(shard.sort_by("lot")["features"], n_features)
            )
            return {
                "weights": [
                    (
                        run_adam(
                            initial_weights, broadcast_positives.value, rows, prior
                        )
                        * len(rows)
                        / count
                    ).tolist()
                ]
            }

        shard_weights = map_groups(
            shards, ["shard"], train_shard, "weights ARRAY<DOUBLE>"
        )
        return np.round(
            shard_weights.agg(
                *(F.sum(col("weights")[i]) for i in range(n_features + 1))
            ).first(),
            9,
        )

    weights, prior = np.zeros(n_features + 1), 0.5
    for remaining_epochs in reversed(range(_NUM_PASSES)):
        weights = train_epoch(weights, prior)
        raw_weights = weights[:-1] / stddevs
        scorer = LinearScorer(
            tuple(raw_weights.tolist()), float(weights[-1] - raw_weights @ means), prior
        )
        if remaining_epochs:
            prior = _estimate_prior(
                positives @ raw_weights + scorer.bias,
                unlabelled,
                scorer.margin(features),
            )
    broadcast_positives.destroy()
    return scorer


def feature_matrix(features: pa.ChunkedArray, n_features: int) -> np.ndarray:
    return (
        features.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, n_features)
    )


def risk_gradient(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the risk gradient, or the negated gradient of the negative-class loss if its estimate is below zero."""

    def compute_mean_score_and_gradient(rows: np.ndarray) -> tuple[float, np.ndarray]:
        scores = (1 + np.tanh(rows @ weights / 2)) / 2
        return scores.mean(), (scores * (1 - scores)) @ rows / len(rows)

    positive_score, positive_grad = compute_mean_score_and_gradient(positives)
    unlabelled_score, unlabelled_grad = compute_mean_score_and_gradient(unlabelled)
    negative_grad = unlabelled_grad - prior * positive_grad
    return (
        -negative_grad
        if unlabelled_score < prior * positive_score
        else negative_grad - prior * positive_grad
    )


def run_adam(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Run Adam with linear learning rate decay, using every unlabelled row at least once."""
    n_steps = max(math.ceil(len(unlabelled) / _BATCH_ROWS), _LEAST_STEPS)
    moments = np.zeros((2, len(weights)))
    betas = np.array(_ADAM_BETAS)[:, None]
    for step in range(n_steps):
        batch_indices = np.arange(step * _BATCH_ROWS, (step + 1) * _BATCH_ROWS)
        batches = [rows[batch_indices % len(rows)] for rows in (positives, unlabelled)]
        gradient = risk_gradient(weights, *batches, prior) + _WEIGHT_DECAY * weights
        moments = betas * moments + (1 - betas) * np.stack([gradient, gradient**2])
        first_moment, second_moment = moments / (1 - betas ** (step + 1))
        weights = weights - _LEARNING_RATE * (1 - step / n_steps) * first_moment / (
            np.sqrt(second_moment) + 1e-8
        )
    return weights


def _estimate_prior(
    positive_margins: np.ndarray, unlabelled: DataFrame, margin: Column
) -> float:
    """Estimate the class prior from a histogram of all margins using best-bin estimation (Garg et al., 2021).

    Only positives exceed a high enough margin threshold, so the fraction of unlabelled rows above it equals the prior
    times the fraction of positives above it. The threshold is chosen to minimize the ratio's upper confidence bound.
    """
    margin_bin = floor(margin / _MARGIN_STEP)
    margin_bin = least(greatest(margin_bin, lit(-_MARGIN_STEPS)), lit(_MARGIN_STEPS))
    bins, counts = np.array(
        sorted(unlabelled.groupBy(margin_bin.alias("step")).count().collect())
    ).T
    unlabelled_tail = np.cumsum(counts[::-1])[::-1] / counts.sum()
    positive_bins = np.sort(
        np.maximum(np.floor(positive_margins / _MARGIN_STEP), -_MARGIN_STEPS)
    )
    positive_tail = np.maximum(
        1 - np.searchsorted(positive_bins, bins) / len(positive_bins), 1e-9
    )
    # Each tail fraction's error exceeds this bound with probability at most 5%.
    error_bound = sum(
        math.sqrt(math.log(40) / (2 * n_rows))
        for n_rows in (counts.sum(), len(positive_bins))
    )
    best_index = np.argmin((unlabelled_tail + error_bound) / positive_tail)
    return float(
        np.clip(unlabelled_tail[best_index] / positive_tail[best_index], 0.01, 0.99)
    )
