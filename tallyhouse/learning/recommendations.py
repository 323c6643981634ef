"""Top-K recommendations of unseen products for each customer.

The model assumes a customer first picks a category by affinity, then a product within it by
popularity. Affinity is the customer's product count per category, smoothed with the global
category distribution as a prior. A product's score is therefore its popularity times a factor that
depends only on the customer and the category.

This gives the exact top ``n`` without scoring the full catalog per customer. For a customer who has
interacted with ``k`` products, the top ``n`` are among the ``n + k`` most popular overall or, with
``k`` counted per category, the ``n + k`` most popular in a category they have interacted with.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
)

from tallyhouse.functions.text import normalize_text
from tallyhouse.operators.joins import (
    adaptive_skew_join,
    repartition_for_fanout,
    repartition_by_row_count,
    union_all,
)
from tallyhouse.operators.ordered import with_preceding_sum
from tallyhouse.operators.shopping import product_events
from tallyhouse.operators.staging import timed_customer_events
from tallyhouse.sources.scratch import materialize

TOP_K = 10
# Weight of the global prior, as a pseudo-count of customer-product interactions.
PRIOR_INTERACTIONS = 2

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return one normalized category per product id, defaulting to '' when missing."""
    category = coalesce(F.min(normalize_text(col("category"))), lit("")).alias(
        "category"
    )
    return (
        products.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(category)
    )


def build_interactions(
    raw_events: DataFrame, categories: DataFrame, cutoff: date
) -> DataFrame:
    """Aggregate view and cart events to one row per customer and catalog product.

    ``earlier`` flags activity before ``cutoff`` and ``later`` on or after it; both may be true.
    """
    before_cutoff = col("event_timestamp").cast("date") < cutoff
    pairs = timed_customer_events(product_events(raw_events)).groupBy(
        *_CUSTOMER_PRODUCT_KEYS
    )
    pairs = pairs.agg(
        bool_or(before_cutoff).alias("earlier"), bool_or(~before_cutoff).alias("later")
    )
    return adaptive_skew_join(pairs, categories, ["product_id"])


def compute_popularity(touched: DataFrame, categories: DataFrame) -> DataFrame:
    """Count pre-cutoff ``customers`` per product, adding category totals and zero-based ranks."""
    customer_counts = (
        touched.filter("earlier")
        .groupBy("product_id")
        .agg(count("*").alias("customers"))
    )
    products = materialize(
        categories.join(customer_counts, "product_id", "left").fillna(0, "customers")
    )
    category_totals = products.groupBy("category").agg(
        F.sum("customers").alias("category_touches")
    )
    ranked = products.withColumns({"one": lit(1), "fewest_last": -col("customers")})
    order_by = ["fewest_last", "product_id"]
    ranked = with_preceding_sum(ranked, ["category"], order_by, "one", "category_place")
    ranked = with_preceding_sum(ranked, [], order_by, "one", "place")
    return adaptive_skew_join(
        ranked.drop("one", "fewest_last"), category_totals, ["category"]
    )


def compute_category_affinity(touched: DataFrame) -> DataFrame:
    """Count the ``products`` interacted with before the cutoff, per customer and category."""
    grouped = touched.filter("earlier").groupBy("customer_id", "category")
    return grouped.agg(count("*").alias("products"))


def recommend(
    touched: DataFrame, tastes: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank each customer's top unseen products, flagging later interactions as hits."""
    total_interactions = popularity.agg(F.sum("customers")).first()[0] or 1
    candidate_ranks = _explode_candidate_ranks(
        repartition_for_fanout(tastes, "customer_id"), "category_place"
    )
    category_products = adaptive_skew_join(
        candidate_ranks, popularity, ["category", "category_place"]
    )

    prior_score = col("customers") * (PRIOR_INTERACTIONS / total_interactions)
    affinity_score = col("products") * (col("customers") / col("category_touches"))
    candidates = category_products.select(
        *_CUSTOMER_PRODUCT_KEYS, (affinity_score + prior_score).alias("score")
    )
    popular = _get_popular_candidates(tastes, popularity).select(
        *_CUSTOMER_PRODUCT_KEYS, prior_score.alias("score")
    )
    return _select_top_unseen([candidates, popular], touched, tastes)


def recommend_most_popular(
    touched: DataFrame, tastes: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank unseen products by popularity alone, as a baseline for :func:`recommend`."""
    popular = _get_popular_candidates(tastes, popularity).select(
        *_CUSTOMER_PRODUCT_KEYS, col("customers").alias("score")
    )
    return _select_top_unseen([popular], touched, tastes)


def _explode_candidate_ranks(seen_counts: DataFrame, rank_col: str) -> DataFrame:
    """Explode each row into ``products + TOP_K`` ranks, leaving room to exclude seen products."""
    max_rank = col("products") + TOP_K - 1
    return seen_counts.withColumn(rank_col, explode(sequence(lit(0), max_rank)))


def _get_popular_candidates(tastes: DataFrame, popularity: DataFrame) -> DataFrame:
    by_customer = repartition_for_fanout(tastes, "customer_id").groupBy("customer_id")
    candidate_ranks = _explode_candidate_ranks(
        by_customer.agg(F.sum("products").alias("products")), "place"
    )
    return adaptive_skew_join(candidate_ranks, popularity, ["place"])


def _select_top_unseen(
    candidates: list[DataFrame], touched: DataFrame, tastes: DataFrame
) -> DataFrame:
    # The total number of per-category candidate ranks bounds the size of each candidate set.
    max_candidates = tastes.agg(F.sum(col("products") + TOP_K)).first()[0] or 0
    max_rows = len(candidates) * max_candidates + touched.count()
    combined = union_all([*candidates, touched.drop("category")])
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "product_id")
    return (
        repartition_by_row_count(combined, max_rows, "customer_id")
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(
            F.max("score").alias("score"),
            (count_if("earlier") > 0).alias("seen"),
            (count_if("later") > 0).alias("hit"),
        )
        .filter(col("score").isNotNull() & ~col("seen"))
        .withColumn("list_rank", row_number().over(rank_window))
        .filter(col("list_rank") <= TOP_K)
        .select("customer_id", "list_rank", "product_id", "hit")
    )
