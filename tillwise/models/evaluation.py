"""Evaluation metrics for predicted probabilities, computed exactly over all scored rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tillwise.functions.exact import quotient
from tillwise.operators.sequences import with_window_columns, running_sum
from tillwise.sources.scratch import materialize


def evaluate_probabilities(
    predictions: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Compute actual and predicted rates, ROC AUC and Brier score per ``split``, over rows with a 0/1 label.

    ``roc_area`` (ROC AUC) is the probability that a positive row outranks a negative one, with ties counting as
    half. It is 0.5 for random scores and null if either class is missing. ``brier_score`` is the mean squared error.
    """
    counts_by_score = materialize(
        predictions.dropna(subset=[label_col])
        .groupBy("split", col(probability_col).alias("p"))
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) == 0).alias("negatives"),
        )
    )
    p = col("p")
    positives = col("positives")
    negatives = col("negatives")
    row_count = F.sum(positives + negatives)
    negatives_below = col("negatives_so_far") - negatives / 2
    return (
        with_window_columns(
            counts_by_score, ["split"], ["p"], negatives_so_far=running_sum(negatives)
        )
        .groupBy("split")
        .agg(
            row_count.alias("labeled_rows"),
            quotient(F.sum(positives), row_count).alias("actual_rate"),
            quotient(F.sum(p * (positives + negatives)), row_count).alias(
                "predicted_rate"
            ),
            quotient(
                quotient(F.sum(positives * negatives_below), F.sum(positives)),
                F.sum(negatives),
            ).alias("roc_area"),
            quotient(
                F.sum(positives * (1 - p) ** 2 + negatives * p**2), row_count
            ).alias("brier_score"),
        )
    )
