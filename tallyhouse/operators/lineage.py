"""Lineage graph queries. An edge ``(src_id, dst_id)`` means that dst reads from src."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from tallyhouse.operators import graph
from tallyhouse.operators.joins import adaptive_skew_join
from tallyhouse.operators.policies import is_view


def direct_upstreams(edges: DataFrame) -> DataFrame:
    """Return distinct direct ``(dataset_id, upstream_id)`` pairs, excluding self-references."""
    pairs = edges.filter(col("src_id") != col("dst_id")).select("dst_id", "src_id")
    return pairs.distinct().toDF("dataset_id", "upstream_id")


def all_upstreams(edges: DataFrame) -> DataFrame:
    """Return every dataset's direct and transitive upstreams, with the ``hops`` to each."""
    paths = graph.all_shortest_paths(_to_downstream_edges(edges))
    return paths.select("dst", "src", "hops").toDF("dataset_id", "upstream_id", "hops")


def upstreams_of(datasets: DataFrame, edges: DataFrame) -> DataFrame:
    """Like :func:`all_upstreams`, but traverse only from each ``dataset_id`` in ``datasets``."""
    upstream_edges = graph.reverse_edges(_to_downstream_edges(edges))
    paths = graph.shortest_paths_from(
        _outgoing_edges(upstream_edges, datasets), upstream_edges
    )
    return paths.toDF("dataset_id", "upstream_id", "hops")


def stored_upstreams(catalog: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each materialized dataset's materialized upstreams, direct or through views only.

    An upstream that is missing from the catalog is treated as materialized.
    """
    views = catalog.filter(is_view())
    stored_datasets = catalog.filter(~is_view())
    upstream_edges = graph.reverse_edges(_to_downstream_edges(edges))
    paths = graph.shortest_paths_from(
        _outgoing_edges(upstream_edges, stored_datasets),
        _outgoing_edges(upstream_edges, views),
    )
    paths_to_stored = adaptive_skew_join(
        paths, views.select(col("dataset_id").alias("dst")), ["dst"], "anti"
    )
    return paths_to_stored.select("src", "dst", "hops").toDF(
        "dataset_id", "upstream_id", "hops"
    )


def build_levels(catalog: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each catalog dataset's topological build level, flagging those blocked by a cycle."""
    nodes = catalog.select(col("dataset_id").alias("node"))
    catalog_edges = adaptive_skew_join(
        _to_downstream_edges(edges), nodes.toDF("dst"), ["dst"], "semi"
    )
    levels = graph.longest_path_levels(nodes, catalog_edges).toDF("dataset_id", "level")
    return levels.withColumn("blocked", col("level").isNull())


def cycles(edges: DataFrame) -> DataFrame:
    """Return datasets on a cycle, with their strongly connected component's minimum id and size."""
    members = graph.cyclic_groups(_to_downstream_edges(edges)).toDF(
        "dataset_id", "cycle_id"
    )
    sizes = members.groupBy("cycle_id").agg(count("*").alias("cycle_size"))
    return adaptive_skew_join(members, sizes, ["cycle_id"]).select(
        *members.columns, "cycle_size"
    )


def failing_datasets(runs: DataFrame) -> DataFrame:
    """Return the ``dataset_id`` of each dataset whose last finished step failed."""
    last_status = max_by("status", struct("ended_at", "step_id")).alias("status")
    dataset_statuses = (
        runs.filter(col("ended_at").isNotNull()).groupBy("dataset_id").agg(last_status)
    )
    return dataset_statuses.filter(col("status") == "FAILURE").select("dataset_id")


def failure_impact(runs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return datasets with failing upstreams, with the number of those and the nearest one."""
    downstream_edges = _to_downstream_edges(edges)
    paths = graph.shortest_paths_from(
        _outgoing_edges(downstream_edges, failing_datasets(runs)), downstream_edges
    )
    return paths.groupBy(col("dst").alias("dataset_id")).agg(
        count("*").alias("failing_upstreams"),
        F.min(struct("hops", "src"))["src"].alias("nearest_failing_id"),
        F.min("hops").alias("hops"),
    )


def _to_downstream_edges(edges: DataFrame) -> DataFrame:
    return edges.select(col("src_id").alias("src"), col("dst_id").alias("dst"))


def _outgoing_edges(edges: DataFrame, datasets: DataFrame) -> DataFrame:
    return adaptive_skew_join(
        edges, datasets.selectExpr("dataset_id AS src"), ["src"], "semi"
    )
