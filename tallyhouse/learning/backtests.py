"""Exact rank-based evaluation metrics that avoid a single-partition sort."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    covar_pop,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tallyhouse.operators.joins import adaptive_skew_join
from tallyhouse.operators.ordered import with_preceding_sum
from tallyhouse.sources.scratch import materialize


def area_under_roc(
    df: DataFrame, label_col: str, scores: dict[str, Column]
) -> DataFrame:
    """Compute ROC AUC against the boolean ``label_col`` for each scoring ``method``.

    Tied pairs count as 0.5. ``auc`` is null unless both classes are present.
    """
    ranks = _rank_distinct_values(
        _unpivot_scores(df, label_col, scores), count_if(label_col).alias("hits")
    )
    positives = F.sum("hits").cast("double")
    u_statistic = F.sum(col("hits") * col("rank")) - positives * (positives + 1) / 2
    pair_count = positives * (F.sum("rows") - positives)
    return ranks.groupBy("method").agg(try_divide(u_statistic, pair_count).alias("auc"))


def rank_correlation(
    df: DataFrame, key_col: str, label_col: str, scores: dict[str, Column]
) -> DataFrame:
    """Compute Spearman's correlation with ``label_col`` for each scoring ``method``.

    Also returns the predicted and actual totals. ``key_col`` must uniquely identify each row.
    ``rank_correlation`` is null if either the score or the label is constant.
    """
    measures = {label_col: col(label_col), **scores}
    long_df = _unpivot_scores(df, key_col, measures)
    ranked_df = adaptive_skew_join(
        long_df, _rank_distinct_values(long_df), ["method", "value"]
    )
    wide_df = ranked_df.groupBy(key_col).agg(
        *(
            F.max(when(col("method") == name, col(field))).alias(f"{name}_{field}")
            for name in measures
            for field in ("value", "rank")
        )
    )

    def build_metrics(method: str) -> Column:
        pred = f"{method}_rank"
        actual = f"{label_col}_rank"
        correlation = try_divide(
            covar_pop(pred, actual), stddev_pop(pred) * stddev_pop(actual)
        )
        return struct(
            lit(method).alias("method"),
            correlation.alias("rank_correlation"),
            F.sum(f"{method}_value").alias("predicted_total"),
            F.sum(f"{label_col}_value").alias("actual_total"),
        )

    metrics_df = wide_df.agg(array(*map(build_metrics, scores)).alias("verdicts"))
    return metrics_df.select(inline("verdicts"))


def _unpivot_scores(df: DataFrame, id_col: str, scores: dict[str, Column]) -> DataFrame:
    score_cols = [
        score.cast("double").alias(method) for method, score in scores.items()
    ]
    return df.select(id_col, *score_cols).unpivot(
        id_col, list(scores), "method", "value"
    )


def _rank_distinct_values(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each method's distinct values with their count (``rows``) and average ``rank``."""
    counts = df.groupBy("method", "value").agg(count("*").alias("rows"), *extra_aggs)
    counts = with_preceding_sum(
        materialize(counts), ["method"], ["value"], "rows", "below"
    )
    return counts.withColumn("rank", col("below") + (col("rows") + 1) / 2)
