"""Daily revenue forecasts per channel: a smoothed level multiplied by shop-wide weekly and yearly seasonality.

The level is an exponentially weighted mean of the whole series. A short half-life tracks campaigns, while a long
one smooths out noise. The half-life and the strength of yearly seasonality are tuned by rolling-origin
backtesting, which forecasts each earlier period from the days before it. All candidates are fitted in a single
grouped aggregation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    floor,
    get,
    greatest,
    lit,
    min_by,
    month,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tillwise.analytics.revenue.trends import daily_revenue
from tillwise.functions.exact import quotient
from tillwise.sources.scratch import materialize

HALF_LIVES = (2, 4, 7, 14, 28, 56)
# Exponents applied to the yearly seasonal factor.
SEASON_STRENGTHS = (0.25, 0.5, 1.0)
_HYPERPARAMETERS = ["half_life", "strength"]
_WEEKDAYS, _HALF_MONTHS = range(7), range(24)
_HALF_YEAR_DAYS = 182
# Number of average days added to each half-month to shrink its seasonal factor toward 1.
_PRIOR_DAYS = 4


def forecast_channel_revenue(
    sales: DataFrame, channels: DataFrame, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily revenue for each known channel with sales.

    The last ``horizon_days`` form the 'test' split and the next ``horizon_days`` form the 'future' split.
    Orders from the test period are not used for 'test' forecasts or hyperparameter selection.
    """
    daily = daily_revenue(sales, at_least_days=horizon_days + 1)
    daily = materialize(daily.join(channels.select("channel_id"), "channel_id"))
    actuals = daily.withColumnsRenamed(
        {"order_date": "forecast_date", "revenue": "actual_revenue"}
    )
    candidates = materialize(
        _build_candidate_forecasts(daily, horizon_days).join(
            actuals, ["channel_id", "forecast_date"], "left"
        )
    )
    abs_error = when(
        col("periods_back") > 1, F.abs(col("forecast_revenue") - col("actual_revenue"))
    )
    best_params = (
        candidates.groupBy(*_HYPERPARAMETERS)
        .agg(F.round(F.sum(abs_error), 2).alias("error"))
        .agg(
            min_by(
                struct(*_HYPERPARAMETERS),
                struct("error", -col("half_life"), "strength"),
            )
        )
        .scalar()
    )
    return candidates.filter(
        (col("periods_back") <= 1) & (struct(*_HYPERPARAMETERS) == best_params)
    ).select(
        "channel_id",
        "forecast_date",
        when(col("periods_back") == 0, "future").otherwise("test").alias("split"),
        "actual_revenue",
        "forecast_revenue",
    )


def _build_candidate_forecasts(daily: DataFrame, horizon_days: int) -> DataFrame:
    """Forecast with every hyperparameter combination, stepping the origin back from the last day by whole horizons."""
    max_periods_back = floor(datediff("last_day", "order_date") / horizon_days).cast(
        "int"
    )
    history = (
        daily.withColumn("last_day", daily.agg(F.max("order_date")).scalar())
        .withColumn("periods_back", explode(sequence(lit(0), max_periods_back)))
        .withColumn("origin", date_sub("last_day", col("periods_back") * horizon_days))
        .withColumn("revenue", greatest(col("revenue").cast("double"), lit(0.0)))
    )
    seasonality = materialize(_estimate_seasonality(history))
    weight = F.pow(0.5, datediff("origin", "order_date") / col("half_life"))
    level = zeroifnull(
        quotient(
            F.sum(weight * col("revenue")),
            F.sum(weight * _seasonal_baseline("order_date")),
        )
    )
    return (
        history.join(seasonality, "origin")
        .withColumn("half_life", explode(lit(list(HALF_LIVES))))
        .withColumn("strength", explode(lit(list(SEASON_STRENGTHS))))
        .groupBy("periods_back", "origin", "channel_id", *_HYPERPARAMETERS)
        .agg(level.alias("level"))
        .join(seasonality, "origin")
        .withColumn("step", explode(sequence(lit(1), lit(horizon_days))))
        .withColumn("forecast_date", date_add("origin", "step"))
        .withColumn(
            "forecast_revenue", col("level") * _seasonal_baseline("forecast_date")
        )
        .select(
            "periods_back",
            *_HYPERPARAMETERS,
            "channel_id",
            "forecast_date",
            "forecast_revenue"
        )
    )


def _estimate_seasonality(history: DataFrame) -> DataFrame:
    """Estimate shop-wide mean revenue by weekday (``weekly``) and factors by half-month (``yearly``) per origin.

    Yearly factors are relative to a centered one-year moving average, so growth is not mistaken for seasonality.
    """
    revenue = col("revenue")
    mean_revenue = avg("revenue")
    trend_window = (
        Window.partitionBy("origin")
        .orderBy("order_date")
        .rowsBetween(-_HALF_YEAR_DAYS, _HALF_YEAR_DAYS)
    )

    def weekday_mean(weekday: int) -> Column:
        weekday_revenue = when(F.weekday("order_date") == weekday, revenue)
        return (zeroifnull(F.sum(weekday_revenue)) + mean_revenue) / (
            count(weekday_revenue) + 1
        )

    def seasonal_factor(half_month: int) -> Column:
        totals = (
            F.sum(when(_half_month("order_date") == half_month, col(name)))
            for name in ("revenue", "trend")
        )
        return coalesce(
            quotient(
                *(zeroifnull(total) + _PRIOR_DAYS * mean_revenue for total in totals)
            ),
            lit(1.0),
        )

    return (
        history.groupBy("origin", "order_date")
        .agg(F.sum(revenue).alias("revenue"))
        .withColumn("trend", mean_revenue.over(trend_window))
        .groupBy("origin")
        .agg(
            array(*map(weekday_mean, _WEEKDAYS)).alias("weekly"),
            array(*map(seasonal_factor, _HALF_MONTHS)).alias("yearly"),
        )
    )


def _seasonal_baseline(date_col: str) -> Column:
    return get("weekly", F.weekday(date_col)) * F.pow(
        get("yearly", _half_month(date_col)), col("strength")
    )


def _half_month(date_col: str) -> Column:
    return 2 * (month(date_col) - 1) + (dayofmonth(date_col) > 15).cast("int")
