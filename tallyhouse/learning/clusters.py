"""K-means customer segmentation on recency, frequency and monetary (RFM) features."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    when,
    zeroifnull,
)

from tallyhouse.functions import money
from tallyhouse.functions.times import days_between
from tallyhouse.sources.literals import literal_table

MEASURES = ("order_rows", "total_spent", "recency_days")
NUM_CLUSTERS = 4
_SEED = 7


def customer_measures(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's RFM features from their orders before ``as_of``."""
    return (
        orders.filter(F.col("customer_id").isNotNull() & (F.col("order_date") < as_of))
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_rows"),
            money.total_or_zero(money.total("order_amount")).alias("total_spent"),
            days_between(F.max("order_date"), lit(as_of)).alias("recency_days"),
        )
    )


@dataclass(frozen=True)
class ClusteringModel:
    """Means and standard deviations of the log-transformed features, plus standardized centroids.

    Cluster IDs are ordered by ascending spend so that they stay comparable across runs.
    """

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, features_df: DataFrame) -> Self:
        """Fit on :func:`customer_measures` output. Too few distinct points yield fewer clusters."""
        log_features = [_log_transform(name) for name in MEASURES]
        stddev_cols = [
            when(F.min(col) < F.max(col), stddev_pop(col)) for col in log_features
        ]
        means, stddevs = features_df.agg(
            array(*(zeroifnull(avg(col)) for col in log_features)),
            array(*map(zeroifnull, stddev_cols)),
        ).first()
        if not any(stddevs):
            return cls(means, stddevs, [[0.0] * len(MEASURES)])
        feature_vector = array_to_vector(array(*_standardize_features(means, stddevs)))
        train_df = features_df.select(feature_vector.alias("features"))
        model = KMeans(k=NUM_CLUSTERS, seed=_SEED, maxIter=50, tol=0.02).fit(train_df)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        spend_index = MEASURES.index("total_spent")
        return cls(
            means,
            stddevs,
            sorted(centroids, key=lambda centroid: centroid[spend_index]),
        )

    @classmethod
    def from_table(cls, model_df: DataFrame) -> Self:
        """Load a model serialized by :meth:`to_table`."""
        return cls(*model_df.first())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the scaling parameters and centroids to a single-row DataFrame."""
        schema = "means array<double>, deviations array<double>, centres array<array<double>>"
        return literal_table(
            spark, [(self.means, self.deviations, self.centres)], schema
        )

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add the ``cluster_id`` of the nearest centroid to each customer's features."""
        point = _standardize_features(self.means, self.deviations)
        squared_distances = array(
            *(
                sum((x - c) ** 2 for x, c in zip(point, centroid))
                for centroid in self.centres
            )
        )
        cluster_id = array_position(squared_distances, array_min(squared_distances)) - 1
        return features_df.withColumn("cluster_id", cluster_id.cast("int"))


def _log_transform(feature: str) -> Column:
    return log1p(greatest(F.col(feature).cast("double"), lit(0.0)))


def _standardize_features(means: list[float], stddevs: list[float]) -> list[Column]:
    return [
        (_log_transform(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(MEASURES, means, stddevs)
    ]
