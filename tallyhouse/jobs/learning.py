"""Jobs that train a model, store it in the ``models`` namespace and report its performance.

Backtests train on data before ``cutoff`` and evaluate on the data that follows.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tallyhouse.learning import backtests, forecasts, linear, recommendations
from tallyhouse.learning.clusters import ClusteringModel, customer_measures
from tallyhouse.operators.joins import union_all
from tallyhouse.operators.staging import timed_customer_events
from tallyhouse.plans.project import Project
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def customer_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Cluster customers into four segments by frequency, spend and recency; return assignments."""
    project = Project(spark, input_dir, output_dir, as_of)
    features_df = materialize(
        customer_measures(project.read("stg_orders"), project.as_of)
    )
    model = ClusteringModel.fit(features_df)
    project.warehouse.store("models.customer_clusters", model.to_table(spark))
    return model.assign(features_df)


def repeat_purchase_model(
    spark: SparkSession, input_dir: str, cutoff: date, output_dir: str | None = None
) -> DataFrame:
    """Predict next-quarter order probability per customer; backtest against a recency baseline."""
    project = Project(spark, input_dir, output_dir)
    orders_df, events_df = project.read_all("stg_orders", "web_events")
    daily_events_df = materialize(
        forecasts.count_daily_events(timed_customer_events(events_df))
    )
    calendar = forecasts.OrderCalendar.before(orders_df, cutoff)
    model = forecasts.fit_repeat_purchase(orders_df, daily_events_df, calendar)
    project.warehouse.store("models.repeat_purchase", linear.to_table(spark, model))

    snapshot_df = forecasts.build_repeat_purchase_snapshots(
        orders_df, daily_events_df, [cutoff], calendar.bulk_days
    )
    predictions_df = snapshot_df.select(
        "customer_id",
        "recency_days",
        "ordered_again",
        model.prediction().alias("probability"),
    )
    predictions_df = project.warehouse.store(
        "models.repeat_purchase_predictions", predictions_df
    )
    scores_by_method = {"model": col("probability"), "recency": -col("recency_days")}
    backtest_df = backtests.area_under_roc(
        predictions_df, "ordered_again", scores_by_method
    )
    _save_backtest_report(project.warehouse, "repeat_purchase", backtest_df)
    return predictions_df


def future_spend_model(
    spark: SparkSession, input_dir: str, cutoff: date, output_dir: str | None = None
) -> DataFrame:
    """Predict next-quarter spend per customer; backtest against a previous-quarter baseline."""
    project = Project(spark, input_dir, output_dir)
    orders_df, demographics_df = project.read_all(
        "stg_orders", "stg_customer_demographics"
    )
    calendar = forecasts.OrderCalendar.before(orders_df, cutoff)
    probability_model, amount_model = forecasts.fit_future_spend(
        orders_df, demographics_df, calendar
    )
    project.warehouse.store(
        "models.future_spend", linear.to_table(spark, probability_model, amount_model)
    )

    expected_spend = forecasts.expected_spend(probability_model, amount_model)
    snapshot_df = forecasts.build_spend_snapshots(
        orders_df, demographics_df, [cutoff], calendar.bulk_days
    )
    predictions_df = snapshot_df.select(
        "customer_id",
        "previous_spend",
        "actual_spend",
        expected_spend.alias("predicted_spend"),
    )
    predictions_df = project.warehouse.store(
        "models.future_spend_predictions", predictions_df
    )
    scores_by_method = {
        "model": col("predicted_spend"),
        "previous_quarter": col("previous_spend"),
    }
    backtest_df = backtests.rank_correlation(
        predictions_df, "customer_id", "actual_spend", scores_by_method
    )
    _save_backtest_report(project.warehouse, "future_spend", backtest_df)
    return predictions_df


def product_recommendations(
    spark: SparkSession, input_dir: str, cutoff: date, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten unseen products per customer; backtest against a popularity baseline."""
    project = Project(spark, input_dir, output_dir)
    warehouse = project.warehouse
    categories_df = recommendations.get_product_categories(project.read("stg_products"))
    interactions_df = materialize(
        recommendations.build_interactions(
            project.read("web_events"), categories_df, cutoff
        )
    )
    affinity_df = warehouse.store(
        "models.customer_tastes",
        recommendations.compute_category_affinity(interactions_df),
    )
    popularity_df = recommendations.compute_popularity(interactions_df, categories_df)
    popularity_df = warehouse.store("models.product_popularity", popularity_df)

    recommendations_df = recommendations.recommend(
        interactions_df, affinity_df, popularity_df
    )
    recommendations_df = warehouse.store(
        "models.product_recommendations", recommendations_df
    )
    baseline_df = recommendations.recommend_most_popular(
        interactions_df, affinity_df, popularity_df
    )
    backtest_df = union_all(
        df.agg(lit(method).alias("method"), count_if("hit").alias("hits"))
        for method, df in {
            "model": recommendations_df,
            "most_popular": baseline_df,
        }.items()
    )
    _save_backtest_report(warehouse, "product_recommendations", backtest_df)
    return recommendations_df


def customer_outlook(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date | None = None
) -> DataFrame:
    """Predict each customer's segment, order probability and expected spend with the stored models.

    This job only runs inference, so it can run daily and also covers new customers.
    """
    project = Project(spark, input_dir, output_dir, as_of)
    cluster_model_df, repeat_model_df, spend_model_df = (
        project.warehouse.table(f"models.{model}").read()
        for model in ("customer_clusters", "repeat_purchase", "future_spend")
    )
    repeat_probability = linear.from_table(repeat_model_df, linear.CHANCE).prediction()
    probability_model, amount_model = (
        linear.from_table(spend_model_df, component)
        for component in (linear.CHANCE, linear.AMOUNT)
    )

    orders_df = project.read("stg_orders")
    scoring_date = project.as_of
    daily_events_df = forecasts.count_daily_events(
        timed_customer_events(project.read("web_events"))
    )
    snapshot_args = [scoring_date], forecasts.OrderCalendar.before(
        orders_df, scoring_date
    ).bulk_days
    repeat_snapshot_df = forecasts.build_repeat_purchase_snapshots(
        orders_df, daily_events_df, *snapshot_args
    )
    spend_snapshot_df = forecasts.build_spend_snapshots(
        orders_df, project.read("stg_customer_demographics"), *snapshot_args
    )
    expected_spend = forecasts.expected_spend(probability_model, amount_model)
    return (
        ClusteringModel.from_table(cluster_model_df)
        .assign(customer_measures(orders_df, scoring_date))
        .join(
            repeat_snapshot_df.select(
                "customer_id", repeat_probability.alias("probability")
            ),
            "customer_id",
        )
        .join(
            spend_snapshot_df.select(
                "customer_id", expected_spend.alias("predicted_spend")
            ),
            "customer_id",
        )
    )


def _save_backtest_report(
    warehouse: Warehouse, model: str, backtest_df: DataFrame
) -> None:
    """Store and log backtest results: one row for the model and one for its baseline."""
    rows = warehouse.store(f"models.{model}_backtest", backtest_df).take(2)
    log.info("Backtest of %s: %s", model, [row.asDict() for row in rows])
