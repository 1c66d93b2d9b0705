"""Tests that compare models with simple baselines on holdout data and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import islice, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    element_at,
    exp,
    floor,
    lit,
    rand,
    when,
)

from tests.support import (
    assert_same_rows,
    make_calendar_rows,
    create_df,
    sum_plan_metric,
    run_duckdb_sql,
    collect_tuples,
)
from tillwise.analytics.sales import load_sales, get_valid_sales
from tillwise.models import (
    carts,
    forecast,
    jobs,
    linear,
    marketing_mix,
    new_customers,
    recommender,
    segments,
)
from tillwise.models.registry import load_model, save_model
from tillwise.sources.tables import Tables
from tillwise.sources.warehouse import Warehouse

SALES_CTE = """WITH sales AS (
    SELECT DISTINCT o.*, full_date, max(full_date) OVER () - full_date AS age
    FROM fact_orders o JOIN dim_date USING (date_key)
    WHERE order_status NOT IN ('canceled', 'unavailable') AND user_key IS NOT NULL
)"""
OUTCOMES_SQL = f"""{SALES_CTE}, firsts AS (
    SELECT * FROM sales QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY full_date, order_id) = 1
)
SELECT f.user_key, CASE WHEN f.age < 180 THEN 'open' WHEN f.age < 360 THEN 'test' ELSE 'train' END AS split,
       if(f.age < 180, NULL, (count(s.order_id) = 0)::INT) AS is_churned_180d,
       if(f.age < 180, NULL, coalesce(sum(s.total_payment_value), 0))::DECIMAL(28,2) AS later_revenue_180d,
       coalesce(f.channel_id, 0) AS channel
FROM firsts f LEFT JOIN sales s ON s.user_key = f.user_key AND s.order_id <> f.order_id AND f.age - s.age <= 180
GROUP BY f.user_key, f.age, f.channel_id"""
CARTS_SQL = """
SELECT session_id, min(stage_timestamp) FILTER (stage = 'add_to_cart') AS cart_at,
       if(max(cart_at::DATE) OVER () - cart_at::DATE < 180, 'test', 'train') AS split,
       (count(*) FILTER (stage = 'purchase') > 0)::INT AS purchased,
       arg_min(coalesce(channel_id, 0), stage_timestamp) FILTER (stage = 'add_to_cart') AS channel
FROM fact_events WHERE session_id IS NOT NULL GROUP BY session_id HAVING cart_at IS NOT NULL"""
PURCHASES_SQL = f"""{SALES_CTE}
SELECT DISTINCT s.user_key, product_key, age >= 180 FROM sales s JOIN fact_order_items USING (order_id)
WHERE product_key IS NOT NULL"""


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def compute_auc_gain_over_baseline(predictions, ground_truth, label_col, score_col):
    pdf = ground_truth.to_pandas().merge(
        predictions.select(predictions.columns[0], score_col).toPandas()
    )
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    baseline = test.channel.map(train.groupby("channel")[label_col].mean())
    return compute_roc_auc(test[label_col], test[score_col]) - compute_roc_auc(
        test[label_col], baseline
    )


def load_purchase_splits(data_dir):
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for user, product, is_training in collect_tuples(
        run_duckdb_sql(PURCHASES_SQL, data_dir)
    ):
        (train_purchases if is_training else test_purchases)[user].add(product)
    return train_purchases, test_purchases


@pytest.mark.parametrize(
    "job, truth, upper",
    [
        (jobs.predict_churn, OUTCOMES_SQL, 1),
        (jobs.predict_customer_value, OUTCOMES_SQL, 1e6),
        (jobs.predict_cart_conversion, CARTS_SQL, 1),
    ],
    ids=["churn", "value", "carts"],
)
def test_splits_labels_and_scores_are_valid_on_dirty_data(
    hostile, awkward_shop, job, truth, upper
):
    predictions = job(hostile, awkward_shop)
    *truth_cols, score_col = predictions.columns
    assert_same_rows(
        predictions.select(*truth_cols),
        run_duckdb_sql(truth, awkward_shop).select(truth_cols),
    )
    assert all(
        0 <= value <= upper
        for (value,) in collect_tuples(predictions.select(score_col))
    )


def test_churn_auc_beats_channel_baseline(spark, large_shop):
    predictions = jobs.predict_churn(spark, large_shop)
    ground_truth = run_duckdb_sql(OUTCOMES_SQL, large_shop)
    assert (
        compute_auc_gain_over_baseline(
            predictions, ground_truth, "is_churned_180d", "churn_probability"
        )
        > 0
    )


def test_saved_model_metrics_match_brute_force_evaluation(
    hostile, awkward_shop, tmp_path
):
    predictions = collect_tuples(jobs.predict_churn(hostile, awkward_shop, tmp_path))
    quality = collect_tuples(
        jobs.churn_model_quality(hostile, awkward_shop, model_dir=tmp_path)
    )
    assert sorted(row[0] for row in quality) == ["test", "train"]
    for split, *metrics in quality:
        labels, scores = np.array([row[2:] for row in predictions if row[1] == split]).T
        concordance = (
            np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1
        ) / 2
        expected = [
            len(labels),
            labels.mean(),
            scores.mean(),
            concordance.mean(),
            ((labels - scores) ** 2).mean(),
        ]
        assert metrics == pytest.approx(expected, rel=1e-9)


def test_cart_conversion_auc_beats_channel_baseline(spark, sample_shop):
    predictions = jobs.predict_cart_conversion(spark, sample_shop)
    ground_truth = run_duckdb_sql(CARTS_SQL, sample_shop)
    assert (
        compute_auc_gain_over_baseline(
            predictions, ground_truth, "purchased", "purchase_probability"
        )
        > 0
    )


def test_customer_value_model_beats_mean_baseline(spark, large_shop):
    pdf = jobs.predict_customer_value(spark, large_shop).toPandas()
    actual = pdf.later_revenue_180d.astype(float)
    predicted = pdf.predicted_later_revenue
    train = pdf.split == "train"
    test = pdf.split == "test"
    assert ((actual - predicted)[test] ** 2).mean() < (
        (actual[test] - actual[train].mean()) ** 2
    ).mean()
    assert actual[test].rank().corr(predicted[test].rank()) > 0


def test_later_orders_do_not_leak_into_customer_features(spark):
    def build_features(*orders):
        dates = create_df(
            spark, "dim_date", make_calendar_rows("2021-01-01", "2021-02-01")
        )
        sales = get_valid_sales(create_df(spark, "fact_orders", orders), dates)
        items = create_df(
            spark, "fact_order_items", [(1, 1, 7, 1, "5.00"), (2, 1, 7, 2, "90.00")]
        )
        users = create_df(spark, "dim_users", [(7, None, "AA")])
        products = create_df(spark, "dim_products", [(1, "a"), (2, "b")])
        return new_customers.build_customer_features(
            sales, users, items, products
        ).select(*new_customers.FEATURES)

    first_order = (1, 7, 1, 20210105, "placed", "5.00")
    second_order = (2, 7, 2, 20210105, "placed", "90.00")
    assert_same_rows(
        build_features(first_order, second_order), build_features(first_order)
    )


def test_later_events_and_session_id_do_not_leak_into_cart_features(spark):
    cart_steps = [
        ("product_view", 2, "2021-01-01 10:00"),
        ("add_to_cart", 3, "2021-01-01 10:05"),
    ]
    later_steps = [
        ("product_view", 2, "2021-01-01 10:06"),
        ("checkout_start", 4, None),
        ("purchase", 5, "2021-01-01 10:07"),
    ]
    events = [("N-1", 1, *step) for step in cart_steps] + [
        ("S-1", 1, *step, 7) for step in cart_steps + later_steps
    ]
    features = carts.build_cart_features(create_df(spark, "fact_events", events))
    assert features.select(*carts.FEATURES).distinct().count() == 1


def test_saved_single_class_model_predicts_smoothed_rate(spark, tmp_path):
    df = create_df(spark, "x STRING, y INT", [("a", 1), ("b", 1)])
    warehouse = Warehouse(spark, tmp_path)
    save_model(warehouse, "rate", linear.fit_probability(df, ["x"], "y"))
    predictions = df.withColumn(
        "p", linear.predict_probability(load_model(warehouse, "rate"), df)
    )
    assert collect_tuples(predictions) == [("a", 1, 0.75), ("b", 1, 0.75)]


def test_linear_models_recover_true_weights_from_synthetic_data(spark):
    df = spark.range(100_000, numPartitions=4).select(
        element_at(lit(["a", "b=c", None]), (col("id") % 3 + 1).cast("int")).alias(
            "kind"
        ),
        (col("id") % 5 / 2 - 1).alias("size"),
    )
    linear_predictor = (
        -0.5 + 0.8 * col("size") + when(col("kind") == "b=c", 1.0).otherwise(0.0)
    )
    probability = 1 / (1 + exp(-linear_predictor))
    amount = 40 * exp(linear_predictor)
    df = df.withColumns(
        {"won": (rand(1) < probability).cast("int"), "spent": amount * 2 * rand(2)}
    )

    predicted_probability = linear.predict_probability(
        linear.fit_probability(df, ["kind", "size"], "won"), df
    )
    predicted_amount = linear.predict_amount(
        linear.fit_amount(df, ["kind", "size"], "spent"), df
    )
    max_errors = df.agg(
        F.max(F.abs(predicted_probability - probability)),
        F.max(F.abs(predicted_amount / amount - 1)),
    )
    assert max(max_errors.first()) < 0.02


def test_high_cardinality_feature_gets_one_weight_per_category(spark):
    df = spark.range(12_000).select(
        (col("id") % 6000).cast("string").alias("kind"), (col("id") % 2).alias("won")
    )
    weights = linear.fit_probability(df, ["kind"], "won")
    assert len(weights) == 6001
    assert df.where(
        (linear.predict_probability(weights, df) > 0.5) != (col("won") == 1)
    ).isEmpty()


def test_outlier_counts_toward_total_without_dominating_weights(spark):
    df = create_df(
        spark,
        "kind STRING, spent DOUBLE",
        [*[("a", 0), ("a", 10), ("b", 0), ("b", 10)] * 500, ("a", 10**6)],
    )
    predictions = df.withColumn(
        "predicted", linear.predict_amount(linear.fit_amount(df, ["kind"], "spent"), df)
    )
    total, max_min_ratio = predictions.agg(
        F.sum("predicted"), F.max("predicted") / F.min("predicted")
    ).first()
    assert total == pytest.approx(1_010_000) and max_min_ratio < 1.05


def test_clustering_converges_and_beats_quantile_baseline(spark, sample_shop):
    pdf = jobs.cluster_customers(spark, sample_shop).toPandas()
    points = np.column_stack(
        [
            pdf.recency_days,
            np.log(pdf.frequency),
            np.log1p(pdf.monetary.astype(float).clip(0)),
        ]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    for axis in range(3):
        quintiles = np.array_split(points[points[:, axis].argsort()], 5)
        baseline_inertia = sum(
            ((quintile - quintile.mean(axis=0)) ** 2).sum() for quintile in quintiles
        )
        assert ((points - centroids[pdf.segment]) ** 2).sum() <= baseline_inertia


@pytest.mark.parametrize("kinds", [1, 5, 6])
def test_segment_count_matches_distinct_profiles_up_to_limit(spark, kinds):
    amounts = [10] * 200 + [10 * (profile + 1) for profile in range(kinds)]
    orders = [
        (n, n, 1, 20210101, "placed", Decimal(amount))
        for n, amount in enumerate(amounts)
    ]
    dates = create_df(spark, "dim_date", make_calendar_rows("2021-01-01", "2021-01-01"))
    sales = get_valid_sales(create_df(spark, "fact_orders", orders), dates)
    assignments = collect_tuples(
        segments.cluster_customers(sales).select("monetary", "segment").distinct()
    )
    assert len(assignments) == kinds and {segment for _, segment in assignments} == set(
        range(min(kinds, 5))
    )


def to_purchases(df):
    """Convert ``user_key``, ``product_key`` and ``order_id`` rows to single-line orders on a fixed date."""
    return df.withColumns({"order_date": lit(date(2021, 1, 1)), "line_no": lit(1)})


def create_sequential_purchases(spark, rows):
    numbered_rows = [(*row, order_id) for order_id, row in enumerate(rows)]
    return to_purchases(
        create_df(
            spark, "user_key BIGINT, product_key BIGINT, order_id BIGINT", numbered_rows
        )
    )


def score_whole_catalog(train_df, k):
    """Return each customer's expected top-k recommendations by scoring every product they have not bought."""
    histories = defaultdict(list)
    for *_, product, user in sorted(
        collect_tuples(
            train_df.select(*recommender.PURCHASE_ORDER, "product_key", "user_key")
        )
    ):
        histories[user].append(product)
    buyer_counts = Counter(
        product for products in histories.values() for product in products
    )
    pair_counts = Counter(
        frozenset(pair)
        for products in histories.values()
        for pair in pairwise(products)
    )

    def score_candidate(products, candidate):
        prior = recommender.PRIOR_BUYERS
        affinities = [
            pair_counts[frozenset((purchased, candidate))]
            / (buyer_counts[purchased] + prior)
            for purchased in products
        ]
        return buyer_counts[candidate] / len(histories) + max(0, *affinities)

    expected = []
    for user, products in histories.items():
        ranked = sorted(
            (-score_candidate(products, candidate), candidate)
            for candidate in buyer_counts.keys() - set(products)
        )
        expected += [
            (user, rank, product, -neg_score)
            for rank, (neg_score, product) in enumerate(ranked[:k], start=1)
        ]
    return sorted(expected)


def test_recommendations_match_brute_force_scoring(hostile, awkward_shop):
    train_purchases, _ = load_purchase_splits(awkward_shop)
    tables = Tables(hostile, awkward_shop)
    train_df = recommender.get_training_purchases(
        load_sales(tables), tables["fact_order_items"]
    )
    assert sorted(row[:2] for row in collect_tuples(train_df)) == sorted(
        (user, p) for user in train_purchases for p in train_purchases[user]
    )
    assert sorted(
        collect_tuples(jobs.recommend_products(hostile, awkward_shop))
    ) == score_whole_catalog(train_df, 10)


def test_recommender_falls_back_when_top_candidates_are_already_purchased(spark):
    # Product 0 is co-purchased with products 1 to 9, with decreasing frequency. Customer 0 has bought 0 to 6.
    neighbors = [product for product in range(1, 10) for _ in range(12 - product)]
    rows = [
        (user, product)
        for user, neighbor in enumerate(neighbors, start=1)
        for product in (0, neighbor)
    ]
    rows += [(0, product) for product in range(7)]
    train_df = create_sequential_purchases(spark, rows)
    assert sorted(
        collect_tuples(recommender.recommend_products(train_df, k=2))
    ) == score_whole_catalog(train_df, 2)


def test_short_histories_do_not_shuffle_one_row_per_candidate(spark):
    rows = [
        (user, (user + step * (1 + user // 50)) % 50)
        for user in range(600)
        for step in range(3)
    ]
    train_df = create_sequential_purchases(spark, rows)
    recommendations = recommender.recommend_products(train_df)
    assert sum_plan_metric(
        recommendations, "Exchange", "shuffleRecordsWritten"
    ) < 3 * len(rows)
    assert sorted(collect_tuples(recommendations)) == score_whole_catalog(train_df, 10)


def test_recommender_skips_purchased_products_for_any_history_length(spark):
    # Product 0 is co-purchased with products 1 to 44. Customer n has bought the first n products.
    rows = [
        (100 + neighbor, product)
        for neighbor in range(1, 45)
        for product in (0, neighbor)
    ]
    rows += [(user, product) for user in range(1, 46) for product in range(user)]
    train_df = create_sequential_purchases(spark, rows)
    assert sorted(
        collect_tuples(recommender.recommend_products(train_df))
    ) == score_whole_catalog(train_df, 10)


def test_slicing_long_histories_preserves_purchase_sequences(hostile):
    histories = {
        0: range(900),
        1: range(100, 700),
        2: [1, 2, 150],
        3: [150],
        4: [2, 1000],
        5: [800],
    }
    rows = [
        (user, product) for user, products in histories.items() for product in products
    ]
    train_df = create_sequential_purchases(hostile, rows)
    assert sorted(
        collect_tuples(recommender.recommend_products(train_df, k=3))
    ) == score_whole_catalog(train_df, 3)


def test_single_long_history_produces_product_affinities(spark):
    purchases = create_sequential_purchases(
        spark, [*((1, product) for product in range(501)), (2, 7)]
    )
    score = pytest.approx(1 / 2 + 1 / (2 + recommender.PRIOR_BUYERS), abs=1e-9)
    recommendations = sorted(
        collect_tuples(recommender.recommend_products(purchases, k=3))
    )
    assert recommendations == [(2, 1, 6, score), (2, 2, 8, score), (2, 3, 0, 1 / 2)]


def test_repeat_purchases_are_deduplicated_to_first_occurrence(spark):
    first_date = date(2021, 1, 1)
    second_date = date(2021, 2, 1)
    sales = create_df(
        spark,
        "order_id BIGINT, user_key BIGINT, order_date DATE",
        [(9, 1, first_date), (4, 1, second_date)] * 2,
    )
    lines = [
        (9, 1, 70),
        (9, 2, None),
        (9, 3, 50),
        (9, 3, 50),
        (4, 1, 70),
        (4, 2, 60),
        (5, 1, 80),
    ]
    items = create_df(spark, "order_id BIGINT, line_no INT, product_key BIGINT", lines)
    actual = collect_tuples(
        recommender.get_training_purchases(sales, items, holdout_days=0)
    )
    assert sorted(actual) == [
        (1, 50, first_date, 9, 3),
        (1, 60, second_date, 4, 2),
        (1, 70, first_date, 9, 1),
    ]


def test_recommender_holdout_hit_rate_is_comparable_to_popularity_baseline(
    spark, large_shop
):
    train_purchases, test_purchases = load_purchase_splits(large_shop)
    popular = [
        product
        for product, _ in Counter(
            p for products in train_purchases.values() for p in products
        ).most_common()
    ]
    recommendations = defaultdict(set)
    for user, _, product, _ in collect_tuples(
        jobs.recommend_products(spark, large_shop)
    ):
        recommendations[user].add(product)
    returning_users = train_purchases.keys() & test_purchases.keys()
    baseline = {
        user: set(islice((p for p in popular if p not in train_purchases[user]), 10))
        for user in returning_users
    }
    hits, baseline_hits = (
        sum(bool(top_k[user] & test_purchases[user]) for user in returning_users)
        for top_k in (recommendations, baseline)
    )
    assert hits >= 0.9 * baseline_hits
    assert any(recommendations[user] != baseline[user] for user in returning_users)


def test_recommender_scales_to_customers_who_bought_entire_catalog(spark):
    purchases = spark.range(120_000).select(
        when(col("id") < 100_000, col("id") % 2).otherwise(col("id")).alias("user_key"),
        (floor(col("id") / 2) % 50_000).alias("product_key"),
        col("id").alias("order_id"),
    )
    recommendations = recommender.recommend_products(to_purchases(purchases))
    assert recommendations.agg(count("*"), F.min("user_key")).first() == (
        200_000,
        100_000,
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample_shop):
    tables = Tables(spark, sample_shop)
    sales = load_sales(tables)
    channels = tables["dim_marketing_channel"]
    forecasts = forecast.forecast_channel_revenue(sales, channels)
    pdf = forecasts.toPandas()
    test = pdf[pdf.split == "test"]
    assert (
        set(pdf.groupby(["channel_id", "split"]).size()) == {28}
        and (pdf.forecast_revenue >= 0).all()
    )
    assert pdf.actual_revenue.isna().equals(pdf.split == "future")

    test_start = test.forecast_date.min()
    last_week = sales.distinct().where(
        datediff(lit(test_start), "order_date").between(1, 7)
    )
    last_week = last_week.groupBy("channel_id", F.weekday("order_date")).agg(
        F.sum("total_payment_value")
    )
    last_week_revenue = {
        (channel, weekday): revenue
        for channel, weekday, revenue in collect_tuples(last_week)
    }
    baseline = [
        float(last_week_revenue.get((c, day.weekday())) or 0)
        for c, day in zip(test.channel_id, test.forecast_date)
    ]
    actual = test.actual_revenue.astype(float)
    assert (test.forecast_revenue - actual).abs().mean() < (
        baseline - actual
    ).abs().mean()

    inflated_revenue = col("total_payment_value") * when(
        col("order_date") >= test_start, 9
    ).otherwise(1)
    perturbed_forecasts = forecast.forecast_channel_revenue(
        sales.withColumn("total_payment_value", inflated_revenue), channels
    )
    assert_same_rows(
        *(
            df.where("split = 'test'").drop("actual_revenue")
            for df in (perturbed_forecasts, forecasts)
        )
    )


def test_forecast_uses_seasonality_from_earliest_year(spark):
    days = make_calendar_rows("2021-01-01", "2023-11-30")
    channels = create_df(spark, "dim_marketing_channel", [(1, "a", "b")])

    def forecast_december(*peak_months):
        orders = [
            (key, 7, 1, key, "placed", "300" if month in peak_months else "100")
            for key, _, month in days
        ]
        sales = get_valid_sales(
            create_df(spark, "fact_orders", orders), create_df(spark, "dim_date", days)
        )
        future = forecast.forecast_channel_revenue(sales, channels).where(
            "split = 'future'"
        )
        return future.agg(avg("forecast_revenue")).first()[0]

    assert (
        100
        < forecast_december("2022-12")
        < 250
        < forecast_december("2021-12", "2022-12")
        < 330
    )


def test_marketing_mix_walk_forward_validation_has_no_leakage():
    rng = np.random.default_rng(0)
    effects = rng.random((24, 2))
    revenue = rng.random(24)
    inflated_revenue = revenue + 100 * (np.arange(24) >= 18)
    original, perturbed = (
        marketing_mix.walk_forward_forecast(effects, series)
        for series in (revenue, inflated_revenue)
    )
    assert (original == perturbed).tolist() == [month <= 18 for month in range(12, 24)]


def test_channel_actuals_and_forecasts_are_valid_on_dirty_data(hostile, awkward_shop):
    expected_sql = """
        WITH sales AS (
            SELECT DISTINCT * FROM fact_orders JOIN dim_date USING (date_key)
            WHERE order_status NOT IN ('canceled', 'unavailable')
        ), days AS (
            SELECT DISTINCT channel_id, (SELECT max(full_date) FROM sales) + ahead::INT AS full_date, ahead
            FROM sales JOIN dim_marketing_channel USING (channel_id), range(-27, 29) r(ahead)
        )
        SELECT channel_id, full_date AS forecast_date, if(ahead > 0, 'future', 'test') AS split,
               if(ahead > 0, NULL, coalesce(sum(total_payment_value), 0))::DECIMAL(28,2) AS actual_revenue
        FROM days LEFT JOIN sales USING (channel_id, full_date) GROUP BY channel_id, full_date, ahead"""
    forecasts = jobs.forecast_channel_revenue(hostile, awkward_shop)
    assert_same_rows(
        forecasts.drop("forecast_revenue"), run_duckdb_sql(expected_sql, awkward_shop)
    )
    assert all(0 <= row[-1] < math.inf for row in collect_tuples(forecasts))


def test_rfm_metrics_and_segments_are_valid_on_dirty_data(hostile, awkward_shop):
    expected_sql = f"""{SALES_CTE}
        SELECT user_key, min(age)::INT AS recency_days, count(*) AS frequency,
               coalesce(sum(total_payment_value), 0)::DECIMAL(28,2) AS monetary
        FROM sales GROUP BY user_key"""
    customers = jobs.cluster_customers(hostile, awkward_shop)
    assert_same_rows(
        customers.drop("segment"), run_duckdb_sql(expected_sql, awkward_shop)
    )
    assert {row[-1] for row in collect_tuples(customers)} == set(range(5))


def test_marketing_mix_allocates_full_budget_on_dirty_data(hostile, awkward_shop):
    allocation = jobs.marketing_mix_budget(hostile, awkward_shop, budget=1000).collect()
    assert sorted(channel.channel_id for channel in allocation) == [-5, 2, 3, 4]
    assert sum(channel.proposed_spend for channel in allocation) == 1000
    assert all(
        channel.proposed_spend >= 0 and 0 <= channel.expected_revenue < math.inf
        for channel in allocation
    )


def test_forecast_covers_full_horizon_with_single_sale(spark):
    dates = create_df(spark, "dim_date", make_calendar_rows("2021-01-01", "2021-01-31"))
    sales = get_valid_sales(
        create_df(spark, "fact_orders", [(1, 7, 1, 20210110, "placed", "5.00")]), dates
    )
    forecasts = forecast.forecast_channel_revenue(
        sales, create_df(spark, "dim_marketing_channel", [(1, "a", "b")])
    )
    forecasts = sorted(collect_tuples(forecasts))
    assert (len(forecasts), forecasts[0][1], forecasts[-1][1]) == (
        56,
        date(2020, 12, 14),
        date(2021, 2, 7),
    )
    assert [row[3] for row in forecasts] == [0] * 27 + [5] + [None] * 28
    assert all(row[4] >= 0 for row in forecasts)


def test_marketing_mix_shifts_budget_to_effective_channel(spark):
    rng = random.Random(2)
    days = make_calendar_rows("2021-01-01", "2023-12-31")
    months = sorted({month for _, _, month in days})
    spend = {
        (channel, month): rng.randrange(200, 1800)
        for channel in (1, 2)
        for month in months
    }
    adstock, daily_revenue = 1000, {}
    for month_index, month in enumerate(months):
        adstock = 0.4 * adstock + 0.6 * spend[1, month]
        daily_revenue[month] = (
            100
            + month_index
            + 20 * math.sin(month_index * math.pi / 6)
            + 500 * adstock / (adstock + 1000)
        )
    orders = [
        (key, 7, None, key, "placed", f"{daily_revenue[month]:.2f}")
        for key, _, month in days
    ]
    spend_rows = [(*key, Decimal(amount)) for key, amount in spend.items()] + [
        (3, "2021-01", None),
        (9, "2021-01", "50"),
    ]

    allocation = marketing_mix.marketing_mix_budget(
        get_valid_sales(
            create_df(spark, "fact_orders", orders), create_df(spark, "dim_date", days)
        ),
        create_df(spark, "fact_channel_spend", spend_rows),
        create_df(
            spark,
            "dim_marketing_channel",
            [(1, "works", "paid"), (2, "idle", "paid"), (3, "free", "unpaid")],
        ),
        budget=6000,
    )
    effective, ineffective = allocation.orderBy("channel_id").collect()
    assert (effective.quarter_start, effective.carry_over) == (date(2024, 1, 1), 0.4)
    assert (
        effective.proposed_spend + ineffective.proposed_spend == 6000
        and effective.budget_share > 0.9
    )
    assert effective.expected_revenue > effective.expected_revenue_unchanged
    assert (
        ineffective.proposed_spend >= 2 * min(spend[2, month] for month in months) - 6
    )
