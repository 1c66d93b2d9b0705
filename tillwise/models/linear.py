"""L2-regularized linear models, fitted with Spark ML and stored as a mapping of terms to weights.

Categorical features are one-hot encoded and numeric features are used unscaled. The solver is L-BFGS on sparse
vectors, so memory use is linear in the number of weights. Scoring is a plain column expression. String columns are
treated as categorical: null is its own category, and values unseen in training contribute zero.
"""

import json
import math
import zlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    crc32,
    exp,
    from_json,
    get,
    lit,
    log,
    stddev_pop,
    try_element_at,
    zeroifnull,
)

from tillwise.sources.scratch import materialize, release

# Model weights for the intercept, each numeric feature, and each categorical value (keyed as "feature=value").
Weights = dict[str, float]

TRAIN, TEST, OPEN = "train", "test", "open"
INTERCEPT = "(intercept)"

_ALL_VALUES_LIMIT = 2**31 - 1
# Precision of the prior on each weight. The equivalent L2 penalty decreases as the training set grows.
_PRIOR = 20.0
_SOLVER_PARAMS = {"weightCol": "rows", "standardization": False, "tol": 1e-5}


class AmountModel(NamedTuple):
    """Hurdle model: ``chance`` models P(amount > 0), and ``size`` models the log of the expected positive amount."""

    chance: Weights
    size: Weights


def fit_probability(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> Weights:
    """Fit a logistic regression on a 0/1 label, falling back to a smoothed base rate if either class is missing."""
    row_count, positive_count = train_df.agg(
        count("*"), zeroifnull(F.sum(label_col))
    ).first()
    if positive_count in (0, row_count):
        return {
            INTERCEPT: math.log((positive_count + 1) / (row_count - positive_count + 1))
        }
    return _fit(
        train_df,
        features,
        col(label_col),
        LogisticRegression(regParam=_PRIOR / row_count, **_SOLVER_PARAMS),
    )


def fit_amount(
    train_df: DataFrame, features: Sequence[str], label_col: str
) -> AmountModel:
    """Fit a hurdle model on a non-negative label, calibrated so training predictions sum to the actual total.

    Positive amounts are fitted on a log scale so that extreme outliers do not dominate the weights. Their full
    amounts still contribute to the calibration factor applied to all predictions.
    """
    is_positive = col(label_col) > 0
    probability_weights = fit_probability(
        train_df.withColumn("any", is_positive.cast("int")), features, "any"
    )
    positive_df = train_df.filter(is_positive)
    positive_count, log_stddev, actual_total = positive_df.agg(
        count("*"), stddev_pop(log(label_col)), F.sum(label_col)
    ).first()
    if not positive_count:
        return AmountModel(probability_weights, {INTERCEPT: -math.inf})
    regression = LinearRegression(
        regParam=_PRIOR / positive_count, solver="l-bfgs", **_SOLVER_PARAMS
    )
    amount_weights = (
        _fit(positive_df, features, log(label_col), regression)
        if log_stddev
        else {INTERCEPT: 0.0}
    )
    predicted_total = train_df.agg(
        F.sum(
            predict_amount(AmountModel(probability_weights, amount_weights), train_df)
        )
    ).first()[0]
    return AmountModel(
        probability_weights,
        {
            **amount_weights,
            INTERCEPT: amount_weights[INTERCEPT]
            + math.log(actual_total / predicted_total),
        },
    )


def predict_probability(weights: Weights, df: DataFrame) -> Column:
    """Return the predicted probability for each row of ``df``, using weights from :func:`fit_probability`."""
    return 1 / (1 + exp(-_weighted_sum(weights, df)))


def predict_amount(model: AmountModel, df: DataFrame) -> Column:
    """Return the expected amount for each row of ``df``, using a model from :func:`fit_amount`."""
    return predict_probability(model.chance, df) * exp(_weighted_sum(model.size, df))


def _fit(
    train_df: DataFrame, features: Sequence[str], label: Column, estimator: Estimator
) -> Weights:
    categorical_cols = [
        name for name, dtype in train_df.select(*features).dtypes if dtype == "string"
    ]
    numeric_cols = [name for name in features if name not in categorical_cols]
    terms = (
        array(*map(_category_term, categorical_cols))
        .cast("array<string>")
        .alias("terms")
    )
    # Aggregate identical examples into one weighted row to reduce the work per solver iteration.
    grouped = train_df.groupBy(
        terms,
        *(_number(name).alias(name) for name in numeric_cols),
        label.alias("label")
    )
    examples = materialize(grouped.agg(count("*").alias("rows")))
    stages = [
        CountVectorizer(
            inputCol="terms", outputCol="levels", vocabSize=_ALL_VALUES_LIMIT
        ),
        VectorAssembler(inputCols=[*numeric_cols, "levels"], outputCol="features"),
        estimator,
    ]
    vectorizer, _, model = Pipeline(stages=stages).fit(examples).stages
    release(examples)
    feature_names = [*numeric_cols, *vectorizer.vocabulary]
    return {
        INTERCEPT: model.intercept,
        **dict(zip(feature_names, model.coefficients.toArray().tolist(), strict=True)),
    }


def _weighted_sum(weights: Weights, df: DataFrame) -> Column:
    result = lit(weights[INTERCEPT])
    for name, dtype in df.dtypes:
        feature_weights = {
            term: weight
            for term, weight in weights.items()
            if term.partition("=")[0] == name
        }
        if feature_weights:
            result += (
                _lookup_weight(_category_term(name), feature_weights)
                if dtype == "string"
                else feature_weights[name] * _number(name)
            )
    return result


def _lookup_weight(term: Column, weights: Weights) -> Column:
    """Look up a term's weight. Spark map lookups are linear scans, so weights are hash-bucketed into small maps."""
    buckets = [{} for _ in weights]
    for key, weight in weights.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = weight
    hash_table = from_json(lit(json.dumps(buckets)), "array<map<string, double>>")
    return zeroifnull(
        try_element_at(get(hash_table, (crc32(term) % len(buckets)).cast("int")), term)
    )


def _category_term(category: str) -> Column:
    return concat_ws("=", lit(category), category)


def _number(name: str) -> Column:
    return zeroifnull(col(name).cast("double"))
