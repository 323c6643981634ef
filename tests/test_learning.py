"""Tests that evaluate the ML models against holdout data, baselines and brute-force results."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy
import pandas
import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.jobs import learning
from tallyhouse.jobs.sql import get_sql_definition
from tallyhouse.jobs.year_end import BACKTEST_CUTOFF, CLOSING_DAY
from tallyhouse.learning import recommendations
from tallyhouse.learning.clusters import MEASURES
from tallyhouse.learning.recommendations import PRIOR_INTERACTIONS
from tallyhouse.operators import joins
from tallyhouse.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    run_checks_concurrently,
    write_input_files,
    query_inputs,
    run_job,
    sample_dir,
    sample_rows,
)

# Maps each job to the reference query for its observed columns and to its prediction column.
OBSERVED = {
    "customer_clusters": ("customer_measures", "cluster_id"),
    "repeat_purchase_model": ("repeat_outcomes", "probability"),
    "future_spend_model": ("quarterly_spend", "predicted_spend"),
}
PREDICTED = {
    "repeat_purchase_model": ["probability"],
    "future_spend_model": ["predicted_spend"],
    "product_recommendations": ["list_rank", "product_id"],
}


def to_numeric_pandas(df):
    return pandas.DataFrame(df.collect(), columns=df.columns).astype(float)


def get_backtest_metrics(spark, output_dir, model):
    report_df = Warehouse(spark, output_dir).table(f"models.{model}_backtest").read()
    return {method: metric for method, metric, *_ in report_df.collect()}


def assert_observed(df, job, input_dir):
    query_name, prediction_col = OBSERVED[job]
    assert_rows(
        df.drop(prediction_col),
        query_inputs(input_dir, get_sql_definition(query_name))[1],
    )
    assert all(
        0 <= value < numpy.inf for (value,) in df.select(prediction_col).collect()
    )


def test_clusters_have_lower_inertia_than_spend_quartiles(spark):
    clusters_df = learning.customer_clusters(
        spark, sample_dir("0.01"), as_of=CLOSING_DAY
    )
    assert_observed(clusters_df, "customer_clusters", sample_dir("0.01"))
    customers = to_numeric_pandas(clusters_df.orderBy("total_spent", "customer_id"))
    log_features = numpy.log1p(customers[list(MEASURES)].clip(lower=0))
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.cluster_id).mean() >= 0.95
    assert compute_inertia(customers.cluster_id) <= 0.9 * compute_inertia(
        customers.index * 4 // len(customers)
    )


def test_repeat_purchase_auc_is_comparable_to_recency_baseline(spark, output_dir):
    predictions_df = learning.repeat_purchase_model(
        spark, sample_dir("0.01"), BACKTEST_CUTOFF, output_dir
    )
    assert_observed(predictions_df, "repeat_purchase_model", sample_dir("0.01"))
    customers = to_numeric_pandas(predictions_df)
    ordered_again = customers.ordered_again == 1

    def auc(score):
        pairwise_diffs = (
            score[ordered_again].to_numpy()[:, None] - score[~ordered_again].to_numpy()
        )
        return (numpy.sign(pairwise_diffs).mean() + 1) / 2

    metrics = {
        "model": auc(customers.probability),
        "recency": auc(-customers.recency_days),
    }
    assert get_backtest_metrics(spark, output_dir, "repeat_purchase") == pytest.approx(
        metrics
    )
    assert metrics["model"] >= metrics["recency"] - 0.03
    assert customers.probability.mean() == pytest.approx(ordered_again.mean(), abs=0.1)
    assert customers.probability.max() <= 1


def test_future_spend_is_comparable_to_previous_quarter_baseline(spark, output_dir):
    predictions_df = learning.future_spend_model(
        spark, sample_dir("0.01"), BACKTEST_CUTOFF, output_dir
    )
    assert_observed(predictions_df, "future_spend_model", sample_dir("0.01"))
    customers = to_numeric_pandas(predictions_df)
    correlations = customers.rank().corr().actual_spend
    model_corr = correlations.predicted_spend
    baseline_corr = correlations.previous_spend
    metrics = {"model": model_corr, "previous_quarter": baseline_corr}
    assert get_backtest_metrics(spark, output_dir, "future_spend") == pytest.approx(
        metrics
    )
    assert model_corr >= baseline_corr - 0.08
    assert 0.5 <= customers.predicted_spend.sum() / customers.actual_spend.sum() <= 2


@pytest.fixture(scope="module")
def on_other_data(request, spark, tmp_path_factory):
    """Check both forecasts on a larger sample, scaled amounts and single-day order spikes."""
    orders = sample_rows("raw_orders", "0.01")
    base_dir = tmp_path_factory.mktemp("variants")
    shared_inputs = {
        table: sample_rows(table, "0.01")
        for table in ("web_events", "customer_demographics")
    }

    def with_order_spike(days_before):
        spike_date = BACKTEST_CUTOFF - timedelta(days_before)
        return [
            row if i % 3 else (*row[:2], spike_date, *row[3:])
            for i, row in enumerate(orders)
        ]

    variants = {
        "times 150": [(*row[:3], row[3] and row[3] * 150, row[4]) for row in orders],
        "recent bulk day": with_order_spike(10),
        "earlier bulk day": with_order_spike(120),
    }

    def check(variant):
        input_dir = sample_dir("0.1")
        if variant in variants:
            input_dir = write_input_files(
                base_dir / variant, raw_orders=variants[variant], **shared_inputs
            )
        spend_pdf = to_numeric_pandas(run_job(spark, "future_spend_model", input_dir))
        correlations = spend_pdf.rank().corr().actual_spend
        assert correlations.predicted_spend >= correlations.previous_spend - 0.08
        assert (
            0.5 <= spend_pdf.predicted_spend.sum() / spend_pdf.actual_spend.sum() <= 2
        )
        repeat_pdf = to_numeric_pandas(
            run_job(spark, "repeat_purchase_model", input_dir)
        )
        rank_diff = repeat_pdf.rank().groupby(
            repeat_pdf.ordered_again
        ).mean().diff().loc[1] / len(repeat_pdf)
        assert rank_diff.probability >= -rank_diff.recency_days - 0.03
        assert repeat_pdf.probability.mean() == pytest.approx(
            repeat_pdf.ordered_again.mean(), abs=0.1
        )

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize(
    "job", ["larger", "times 150", "recent bulk day", "earlier bulk day"]
)
def test_forecasts_meet_accuracy_thresholds_on_data_variants(on_other_data, job):
    on_other_data[job].result()


def test_high_volume_account_prediction_is_close_to_actual_spend(spark, tmp_path):
    order_dates = (CLOSING_DAY - timedelta(1 + i % 730) for i in range(7300))
    account_orders = [
        (None, -1, order_date, 50.0, "completed") for order_date in order_dates
    ]
    orders = sample_rows("raw_orders", "0.01") + account_orders
    input_dir = write_input_files(tmp_path, raw_orders=orders, customer_demographics=[])
    predictions_df = learning.future_spend_model(spark, input_dir, BACKTEST_CUTOFF)
    account = predictions_df.where("customer_id = -1").first()
    assert account.predicted_spend == pytest.approx(
        float(account.actual_spend), rel=0.15
    )


def score_all_products(input_dir):
    """Return unseen-product scores per customer, product popularity and holdout interactions."""
    query = (
        "SELECT product_id, ifnull(min(lower(trim(category))), '') FROM product_catalog"
    )
    _, catalog_rows = query_inputs(
        input_dir, f"{query} WHERE product_id IS NOT NULL GROUP BY ALL"
    )
    categories = dict(catalog_rows)
    seen_products = defaultdict(set)
    holdout = set()
    for customer, product, before_cutoff in query_inputs(
        input_dir, get_sql_definition("product_touches")
    )[1]:
        if before_cutoff:
            seen_products[customer].add(product)
        else:
            holdout.add((customer, product))
    popularity = Counter(
        product for products in seen_products.values() for product in products
    )
    category_totals = Counter(categories[product] for product in popularity.elements())
    total_interactions = popularity.total()
    candidate_scores = {}
    for customer, products in seen_products.items():
        affinity = Counter(categories[product] for product in products)
        weights = {
            category: affinity[category] / category_totals[category]
            + PRIOR_INTERACTIONS / total_interactions
            for category in category_totals
        }
        candidate_scores[customer] = {
            product: popularity[product] * weights.get(category, 0)
            for product, category in categories.items()
            if product not in products
        }
    return candidate_scores, popularity, holdout


def assert_top_recommendations(df, input_dir):
    """Assert each customer gets the top-scoring products; return model and baseline hit counts."""
    candidate_scores, popularity, holdout = score_all_products(input_dir)
    recommended = defaultdict(list)
    hits = {"model": 0, "most_popular": 0}
    for customer, rank, product, hit in sorted(df.collect()):
        assert product not in recommended[customer] and hit == (
            (customer, product) in holdout
        )
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
        hits["model"] += hit
    assert recommended.keys() <= candidate_scores.keys()
    for customer, scores in candidate_scores.items():
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [scores[product] for product in recommended[customer]] == pytest.approx(
            top_scores
        )
        most_popular = sorted(
            scores, key=lambda product: (-popularity[product], product)
        )[:10]
        hits["most_popular"] += sum(
            (customer, product) in holdout for product in most_popular
        )
    return hits


def test_recommendations_match_brute_force_and_beat_popularity_baseline(
    spark, output_dir
):
    recommendations_df = learning.product_recommendations(
        spark, sample_dir("0.01"), BACKTEST_CUTOFF, output_dir
    )
    hits = assert_top_recommendations(recommendations_df, sample_dir("0.01"))
    assert get_backtest_metrics(spark, output_dir, "product_recommendations") == hits
    assert hits["model"] >= 1.2 * hits["most_popular"]


@pytest.mark.parametrize("customers", [1000, 4000])
def test_ranking_partition_size_is_bounded_as_customer_count_grows(
    spark, monkeypatch, customers
):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2400)
    categories_df = spark.range(20).selectExpr("id AS product_id", "'toys' AS category")
    pairs_df = spark.range(customers).selectExpr(
        "id AS customer_id", "id % 20 AS product_id"
    )
    interactions_df = pairs_df.selectExpr(
        "*", "'toys' AS category", "true AS earlier", "false AS later"
    )
    affinity_df = recommendations.compute_category_affinity(interactions_df)
    popularity_df = recommendations.compute_popularity(interactions_df, categories_df)
    for recommender in (
        recommendations.recommend,
        recommendations.recommend_most_popular,
    ):
        ranked_df = recommender(interactions_df, affinity_df, popularity_df).select(
            "customer_id", spark_partition_id()
        )
        rows = ranked_df.collect()
        assert len(rows) == 10 * customers
        assert (
            max(Counter(partition_id for _, partition_id in set(rows)).values()) <= 300
        )


@pytest.fixture(scope="module")
def on_odd_and_empty(request, spark, large_spark, odd_dir, empty_dir):
    def check(job):
        result_df = run_job(large_spark, job, odd_dir)
        if job in OBSERVED:
            assert_observed(result_df, job, odd_dir)
        else:
            assert_top_recommendations(result_df, odd_dir)
        assert run_job(spark, job, empty_dir).isEmpty()

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("job", OBSERVED | PREDICTED)
def test_handles_edge_case_rows_and_empty_tables(on_odd_and_empty, job):
    on_odd_and_empty[job].result()


@pytest.fixture(scope="module")
def without_the_future(request, spark, tmp_path_factory):
    cutoff = BACKTEST_CUTOFF.isoformat()
    pre_cutoff_dir = write_input_files(
        tmp_path_factory.mktemp("past"),
        raw_orders=[
            order for order in sample_rows("raw_orders") if str(order[2]) < cutoff
        ],
        web_events=[
            event for event in sample_rows("web_events") if str(event[4]) < cutoff
        ],
        customer_demographics=sample_rows("customer_demographics"),
        product_catalog=sample_rows("product_catalog"),
    )

    def check(job):
        columns = ["customer_id", *PREDICTED[job]]
        expected = run_job(spark, job, sample_dir("0.001")).select(*columns).collect()
        assert expected
        assert_rows(run_job(spark, job, pre_cutoff_dir).select(*columns), expected)

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize("job", PREDICTED)
def test_data_on_or_after_cutoff_does_not_leak_into_predictions(
    without_the_future, job
):
    without_the_future[job].result()


def test_saved_models_reproduce_training_run_predictions(spark, output_dir):
    input_dir = sample_dir("0.001")
    cutoff = BACKTEST_CUTOFF
    clusters_df = learning.customer_clusters(spark, input_dir, output_dir, cutoff)
    repeat_df = learning.repeat_purchase_model(spark, input_dir, cutoff, output_dir)
    spend_df = learning.future_spend_model(spark, input_dir, cutoff, output_dir)

    outlook_df = learning.customer_outlook(spark, input_dir, output_dir, cutoff)

    expected_df = clusters_df.join(repeat_df.drop("recency_days"), "customer_id").join(
        spend_df, "customer_id"
    )
    assert_rows(outlook_df, expected_df.select(*outlook_df.columns).collect())
