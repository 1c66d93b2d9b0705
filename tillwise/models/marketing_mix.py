"""Marketing mix modeling and budget allocation.

Monthly revenue is modeled as a trend, yearly seasonality and one response curve per channel. Each response
increases with the channel's adstock (the ``pressure`` column: spend with carry-over from earlier months) and
saturates as ``pressure / (pressure + half_saturation)``. Each combination of carry-over and saturation is fitted
as a separate group, and the one with the lowest walk-forward validation error is selected.

The model captures only the correlation between spend and revenue, so its allocation is a starting point for
experiments, not a causal estimate.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    lit,
    max_by,
    nullifzero,
    row_number,
    sequence,
    struct,
    when,
)

from tillwise.analytics.marketing.spend import CHANNEL_MONTH, monthly_spend
from tillwise.analytics.revenue.trends import daily_revenue
from tillwise.functions.dates import month_start, format_year_month
from tillwise.functions.exact import zero_if_null, quotient
from tillwise.shipping import ship_package
from tillwise.sources.scratch import materialize

# Fraction of adstock retained after one month, and the half-saturation point as a multiple of mean spend.
ADSTOCK_RATES = (0.0, 0.2, 0.4, 0.6)
SATURATION_FACTORS = (0.5, 1.0, 2.0, 4.0)

_HYPERPARAM_COLUMNS = ["carry_over", "saturation"]
_PENALTY, _SWEEPS = 0.02, 200
_MONTHS_PER_QUARTER = 3
_DAYS_PER_MONTH = 365.25 / 12
_BUDGET_STEPS = 1000
# The model cannot extrapolate far beyond a channel's historical spend. Where the budget allows, allocations stay
# within this factor of the channel's minimum and maximum monthly spend.
_MAX_SPEND_MULTIPLIER = 1.5


def marketing_mix_budget(
    sales: DataFrame, spend: DataFrame, channels: DataFrame, budget: float | None = None
) -> DataFrame:
    """Allocate ``budget`` across known channels with past spend for the three months after the last sale.

    The budget defaults to total spend over the last three months. ``expected_revenue`` is a channel's predicted
    incremental revenue under the allocation, and ``expected_revenue_unchanged`` assumes last quarter's spend.
    """
    adstock_features = materialize(
        _compute_adstock_features(_aggregate_monthly_spend(sales, spend, channels))
    )
    grid_results = materialize(_fit_param_grid(adstock_features))
    best_params = (
        grid_results.agg(F.min(struct("error", *_HYPERPARAM_COLUMNS)).alias("best"))
        .select("best.*")
        .drop("error")
    )
    channel_stats = adstock_features.groupBy(
        *_HYPERPARAM_COLUMNS, "channel_id", "half_saturation"
    ).agg(
        add_months(F.max("month"), 1).alias("quarter_start"),
        max_by("pressure", "month").alias("pressure"),
        F.min(nullifzero("spend")).alias("lowest_spend"),
        F.max("spend").alias("peak_spend"),
        F.sum(when(col("months_back") < _MONTHS_PER_QUARTER, col("spend"))).alias(
            "last_spend"
        ),
    )
    model = materialize(
        channel_stats.join(
            grid_results.join(best_params, _HYPERPARAM_COLUMNS),
            [*_HYPERPARAM_COLUMNS, "channel_id"],
        )
    )

    budget = (
        model.agg(F.sum("last_spend")).scalar()
        if budget is None
        else lit(float(budget))
    )
    proposed_spend = col("budget_share") * budget
    return (
        model.join(_allocate_budget(model, budget), "channel_id", "left")
        .fillna(0.0, ["budget_share"])
        .join(channels, "channel_id")
        .select(
            "channel_id",
            "channel_name",
            "quarter_start",
            "carry_over",
            "half_saturation",
            zero_if_null("last_spend").alias("last_quarter_spend"),
            zero_if_null(proposed_spend).alias("proposed_spend"),
            "budget_share",
            _predict_incremental_revenue(col("last_spend")).alias(
                "expected_revenue_unchanged"
            ),
            _predict_incremental_revenue(proposed_spend).alias("expected_revenue"),
            col("error").alias("monthly_revenue_rmse"),
        )
    )


def _aggregate_monthly_spend(
    sales: DataFrame, spend: DataFrame, channels: DataFrame
) -> DataFrame:
    """Return each known channel's ``spend`` and the shop-wide ``revenue`` for every month with sales."""
    # Normalize revenue to an average-length month, which also corrects for partial months.
    monthly_revenue = materialize(
        daily_revenue(sales)
        .groupBy(month_start("order_date").alias("month"))
        .agg(
            (
                quotient(F.sum("revenue"), count_distinct("order_date"))
                * _DAYS_PER_MONTH
            ).alias("revenue")
        )
    )
    return (
        monthly_revenue.withColumn(
            "channels", channels.agg(collect_list("channel_id")).scalar()
        )
        .select(
            "month",
            "revenue",
            format_year_month("month").alias("year_month"),
            explode("channels").alias("channel_id"),
        )
        .join(monthly_spend(spend), CHANNEL_MONTH, "left")
        .withColumn("spend", greatest(col("spend").cast("double"), lit(0.0)))
    )


def _compute_adstock_features(channel_months: DataFrame) -> DataFrame:
    """Compute monthly adstock (``pressure``) and its saturated ``effect`` for every hyperparameter combination.

    Channels with no spend are excluded.
    """
    channel_window = Window.partitionBy("channel_id")
    history_cols = {
        "spends": collect_list("spend").over(channel_window.orderBy("month")),
        "mean_spend": avg("spend").over(channel_window),
        "months_back": row_number().over(channel_window.orderBy(desc("month"))) - 1,
    }
    carry_over = col("carry_over")
    adstock = aggregate(
        "spends",
        col("spends")[0],
        lambda acc, spend: carry_over * acc + (1 - carry_over) * spend,
    )
    return (
        channel_months.withColumns(history_cols)
        .where(col("mean_spend") > 0)
        .withColumn("carry_over", explode(lit(list(ADSTOCK_RATES))))
        .withColumn("saturation", explode(lit(list(SATURATION_FACTORS))))
        .withColumns(
            {
                "pressure": adstock,
                "half_saturation": col("saturation") * col("mean_spend"),
            }
        )
        .withColumn("effect", _saturate(col("pressure")))
        .drop("spends")
    )


def _fit_param_grid(adstock_features: DataFrame) -> DataFrame:
    """Fit one model per hyperparameter combination.

    Return each channel's ``ceiling`` (maximum monthly incremental revenue) and the validation ``error``.
    """
    ship_package(adstock_features.sparkSession)
    schema = "carry_over DOUBLE, saturation DOUBLE, channel_id BIGINT, ceiling DOUBLE, error DOUBLE"
    return adstock_features.groupBy(*_HYPERPARAM_COLUMNS).applyInPandas(
        _fit_candidate, schema
    )


def _fit_candidate(rows: pd.DataFrame) -> pd.DataFrame:
    pivoted = rows.pivot(index="month", columns="channel_id", values="effect")
    effects = pivoted.to_numpy()
    revenue = rows.groupby("month")["revenue"].first().to_numpy()
    forecasts = walk_forward_forecast(effects, revenue)
    rmse = np.sqrt(np.mean((revenue[-len(forecasts) :] - forecasts) ** 2))
    result = {
        "channel_id": pivoted.columns,
        "ceiling": _fit_ridge(effects, revenue)[1],
        "error": rmse,
    }
    return pd.DataFrame({**rows.iloc[0][_HYPERPARAM_COLUMNS], **result})


def walk_forward_forecast(effects: np.ndarray, revenue: np.ndarray) -> np.ndarray:
    """Forecast revenue for each month in the second half of the series, refitting on all preceding months."""
    baseline = _build_baseline_features(len(revenue))
    forecasts = []
    for month in range(len(revenue) // 2, len(revenue)):
        baseline_weights, channel_weights = _fit_ridge(effects[:month], revenue[:month])
        forecasts.append(
            baseline[month] @ baseline_weights + effects[month] @ channel_weights
        )
    return np.array(forecasts)


def _build_baseline_features(num_months: int) -> np.ndarray:
    """Build a design matrix with an intercept, a linear trend and yearly Fourier terms."""
    month = np.arange(num_months)
    return np.column_stack(
        [
            np.ones(num_months),
            month,
            np.sin(month * np.pi / 6),
            np.cos(month * np.pi / 6),
        ]
    )


def _fit_ridge(
    effects: np.ndarray, revenue: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ridge regression by coordinate descent, with unconstrained baseline and non-negative channel weights."""
    baseline = _build_baseline_features(len(revenue))
    baseline_pinv = np.linalg.pinv(baseline)
    residual_effects = effects - baseline @ baseline_pinv @ effects
    gram = residual_effects.T @ residual_effects + _PENALTY * np.eye(effects.shape[1])
    xty = residual_effects.T @ revenue
    channel_weights = np.zeros(effects.shape[1])
    for channel in np.tile(np.arange(len(channel_weights)), _SWEEPS):
        step = (xty[channel] - gram[channel] @ channel_weights) / gram[channel, channel]
        channel_weights[channel] = max(0.0, channel_weights[channel] + step)
    return baseline_pinv @ (revenue - effects @ channel_weights), channel_weights


def _allocate_budget(model: DataFrame, budget: Column) -> DataFrame:
    """Assign each channel's ``budget_share`` greedily by marginal revenue, which is optimal as returns diminish."""
    step_size = budget / _BUDGET_STEPS
    quarter_spend = col("step") * step_size
    spend_per_month = quarter_spend / _MONTHS_PER_QUARTER
    is_needed_for_minimum = spend_per_month * _MAX_SPEND_MULTIPLIER <= col(
        "lowest_spend"
    )
    peak_spend_ratio = spend_per_month / col("peak_spend")
    marginal_revenue = _predict_incremental_revenue(
        quarter_spend
    ) - _predict_incremental_revenue(quarter_spend - step_size)
    return (
        model.withColumn("step", explode(sequence(lit(1), lit(_BUDGET_STEPS))))
        .withColumns(
            {
                "is_needed": is_needed_for_minimum,
                "stretch": peak_spend_ratio,
                "gain": marginal_revenue,
            }
        )
        .orderBy(
            desc("is_needed"),
            col("stretch") > _MAX_SPEND_MULTIPLIER,
            desc("gain"),
            "stretch",
            "step",
            "channel_id",
        )
        .limit(_BUDGET_STEPS)
        .groupBy("channel_id")
        .agg((count("*") / _BUDGET_STEPS).alias("budget_share"))
    )


def _predict_incremental_revenue(quarter_spend: Column) -> Column:
    """Predict a channel's incremental revenue for the quarter, assuming equal spend in each month."""
    decay_factors = [
        F.pow("carry_over", lit(month)) for month in range(1, _MONTHS_PER_QUARTER + 1)
    ]
    monthly_adstock = [
        decay * col("pressure") + (1 - decay) * quarter_spend / _MONTHS_PER_QUARTER
        for decay in decay_factors
    ]
    return col("ceiling") * sum(_saturate(adstock) for adstock in monthly_adstock)


def _saturate(adstock: Column) -> Column:
    return adstock / (adstock + col("half_saturation"))
