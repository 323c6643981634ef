"""Graph algorithms implemented as iterative joins over ``edges(src, dst)``.

No function has a depth limit, and all terminate on cyclic graphs. Each iteration chains a few
joins, materializes the result to shared storage and checks convergence with that write's metrics.
Only the two shortest-path functions return node pairs; the others keep one row per node or edge.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, when

from tallyhouse.operators.joins import (
    find_hot_keys,
    salt_bucket_count,
    salted_join,
    adaptive_skew_join,
    materialize_if_nonempty,
    union_all,
    with_salt,
)
from tallyhouse.sources.scratch import discard, materialize, materialize_measured

JOINS_PER_SEARCH_PASS = 4
JOINS_PER_LABEL_PASS = 8

# Path doubling is skipped if it would produce more than this many rows per graph edge.
MAX_SHORTCUTS_PER_EDGE = 4


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def all_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``(src, dst, hops)`` for every reachable pair of distinct nodes."""
    return shortest_paths_from(edges, edges)


def shortest_paths_from(seed_edges: DataFrame, edges: DataFrame) -> DataFrame:
    """Return shortest paths ``(src, dst, hops)`` that start with a seed edge and follow ``edges``.

    Runs a breadth-first search in steps of ``stride`` edges. The frontier holds the paths less than
    one stride short of ``depth``. Each iteration extends and writes only unvisited pairs.
    """
    hops, pair_keys = col("hops"), ["src", "dst"]
    shortcuts, edge_metrics = materialize_measured(
        _keep_shortest_paths(edges.withColumn("hops", lit(1)))
    )
    new_paths, path_metrics = materialize_measured(
        _keep_shortest_paths(seed_edges.withColumn("hops", lit(1)))
    )
    path_dfs = [new_paths]
    shortcut_count = edge_metrics["row_count"]
    depth = 1
    stride = 1
    while True:
        visited = union_all(path_dfs)
        frontier = new_paths.filter(hops > depth - stride)
        layers = []
        shortcut_edges = _ShortcutEdges(
            shortcuts, shortcut_count, frontier, path_metrics["row_count"]
        )
        for _ in range(JOINS_PER_SEARCH_PASS):
            frontier = _keep_shortest_paths(shortcut_edges.after(frontier)).join(
                visited.select(pair_keys), pair_keys, "anti"
            )
            layers.append(frontier)
            depth += stride
        new_paths, path_metrics = materialize_measured(
            _keep_shortest_paths(union_all(layers)), longest=count_if(hops == depth)
        )
        path_dfs.append(new_paths)
        if not path_metrics["longest"]:
            discard(shortcuts)
            return union_all(path_dfs)
        if doubled := shortcut_edges.doubled(edge_metrics["row_count"]):
            discard(shortcuts)
            (shortcuts, shortcut_count), stride = doubled, 2 * stride


def longest_path_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(node, level)``, where ``level`` is the length of the longest path to the node.

    The level is null for nodes on or downstream of a cycle.

    Each shortcut edge, including a zero-hop self-loop per node, carries the level of its source.
    Levels below ``depth`` are final, and leave the working set once no shortcut from them extends
    past ``depth``. Levels are contiguous, so once none equals ``depth - 1``, the levels that are
    still increasing will never converge.

    Every edge's ``dst`` must be in ``nodes``; edges whose ``src`` is not are ignored.
    """
    level, hops = col("level"), col("hops")
    self_loops = nodes.selectExpr("node AS src", "node AS dst", "0 AS hops")
    valid_edges = adaptive_skew_join(
        edges.withColumn("hops", lit(1)), nodes.toDF("src"), ["src"], "semi"
    )
    active_edges, initial_metrics = materialize_measured(
        self_loops.unionByName(valid_edges).withColumn("level", lit(0))
    )
    depth, stride, finalized_dfs = 0, 1, []
    while True:
        propagation_edges = active_edges.drop("level")
        hot_keys = materialize_if_nonempty(find_hot_keys(active_edges, ["src"]))
        for _ in range(JOINS_PER_LABEL_PASS):
            levels = (
                active_edges.groupBy("dst")
                .agg(F.max(level + hops))
                .toDF("src", "level")
            )
            active_edges = salted_join(
                hot_keys, propagation_edges, levels, ["src"], deal_by="dst"
            )
            depth += stride
        active_edges, metrics = materialize_measured(
            active_edges,
            rising=count_if(level == depth),
            just_settled=count_if(level == depth - 1),
        )
        if not (metrics["rising"] and metrics["just_settled"]):
            node_levels = union_all([*finalized_dfs, active_edges]).filter(hops == 0)
            return node_levels.select("src", when(level < depth, level)).toDF(
                "node", "level"
            )
        frontier_edges = active_edges.filter((hops > 0) & (level > depth - 2 * stride))
        if doubled := _ShortcutEdges(frontier_edges, metrics["row_count"]).doubled(
            initial_metrics["row_count"]
        ):
            active_edges = active_edges.filter(hops == 0).unionByName(doubled[0])
            stride = 2 * stride
        finalized_dfs.append(active_edges.filter(level <= depth - stride))
        active_edges = active_edges.filter(level > depth - stride)


def connected_groups(edges: DataFrame) -> DataFrame:
    """Return weakly connected components as ``(node, label)``, labeled by their smallest node."""
    return _propagate_min_labels(edges, symmetric=True)


def cyclic_groups(edges: DataFrame) -> DataFrame:
    """Return strongly connected components as ``(node, label)``, labeled by their smallest node.

    Only nodes on a cycle are returned. Nodes on the same cycle share their ancestors, so an edge
    whose endpoints have different minimum ancestors is on no cycle and is dropped. Edge direction
    alternates between iterations. A node with the same label in both directions both reaches and is
    reachable from that label, which determines its component.
    """
    edges = edges.withColumn("label", lit(None).cast(edges.schema["src"].dataType))
    has_converged = col("label").eqNullSafe(col("earlier"))
    component_dfs = []
    while True:
        edges = reverse_edges(edges).select("src", "dst", col("label").alias("earlier"))
        labels = _propagate_min_labels(edges.drop("earlier"), symmetric=False)
        candidate_edges = adaptive_skew_join(
            edges, labels.toDF("src", "label"), ["src"]
        )
        candidate_edges = adaptive_skew_join(
            candidate_edges, labels.toDF("dst", "label"), ["dst", "label"], "semi"
        )
        candidate_edges, metrics = materialize_measured(
            candidate_edges, unsettled=count_if(~has_converged)
        )
        component_dfs.append(
            candidate_edges.filter(has_converged).select(
                col("src").alias("node"), "label"
            )
        )
        if not metrics["unsettled"]:
            return union_all(component_dfs).distinct()
        edges = candidate_edges.filter(~has_converged)


def _propagate_min_labels(edges: DataFrame, symmetric: bool) -> DataFrame:
    """Return ``(node, label)``, where ``label`` is the minimum of the node and its ancestors.

    With ``symmetric``, edges are treated as undirected. Each iteration adds shortcut edges from a
    label to its nodes, which speeds up convergence on long chains.
    """
    node = col("node")
    label = col("label")
    dst = col("dst")
    endpoint = explode(array("src", "dst"))
    base_edges = edges.withColumn("node", endpoint).withColumn(
        "dst", endpoint if symmetric else dst
    )
    propagation_edges = base_edges = materialize(
        base_edges.select(node, dst).distinct()
    )
    seed_edges = base_edges if symmetric else edges.withColumnRenamed("src", "node")
    labels = (
        seed_edges.filter(node <= dst)
        .groupBy(dst)
        .agg(F.min(node))
        .toDF("node", "label")
    )
    while True:
        hot_keys = materialize_if_nonempty(find_hot_keys(propagation_edges, ["node"]))
        previous_labels = labels
        for _ in range(JOINS_PER_SEARCH_PASS if symmetric else JOINS_PER_LABEL_PASS):
            labels = (
                salted_join(
                    hot_keys,
                    propagation_edges,
                    labels.select(node, label),
                    ["node"],
                    deal_by="dst",
                )
                .filter(label <= dst)
                .groupBy(dst)
                .agg(
                    F.min(label).alias("label"),
                    F.min(when(node == dst, label)).alias("own"),
                )
                .withColumnRenamed("dst", "node")
            )
        changed_count = count_if(~label.eqNullSafe(col("own")))
        labels, metrics = materialize_measured(labels, changed=changed_count)
        discard(previous_labels)
        if not metrics["changed"]:
            return labels.select(node, label)
        propagation_edges = base_edges.union(labels.select(label, node))
        if symmetric:
            propagation_edges = propagation_edges.union(labels.select(node, label))


class _ShortcutEdges:
    """Materialized ``(src, dst, hops)`` shortcut edges used to extend paths.

    A single aggregation finds the nodes to salt: high fan-out nodes (``fork``), where many
    shortcuts start, and high fan-in nodes (``funnel``), where many shortcuts or ``paths`` end. It
    also counts the pairs of consecutive shortcuts.
    """

    def __init__(
        self,
        edges: DataFrame,
        count: int,
        paths: DataFrame | None = None,
        path_count: int = 0,
    ):
        self._rows = edges
        spark = edges.sparkSession
        endpoint_type = col("end")
        endpoints = edges.unpivot([], ["src", "dst"], "end", "via")
        if paths:
            endpoints = endpoints.union(paths.select(lit("path"), "dst"))
        out_degree = count_if(endpoint_type == "src")
        in_degree = count_if(endpoint_type != "src")
        node_stats = endpoints.groupBy("via").agg(
            salt_bucket_count(spark, out_degree, count).alias("fork"),
            salt_bucket_count(spark, in_degree, count + path_count).alias("funnel"),
            (count_if(endpoint_type == "dst").cast("double") * out_degree).alias(
                "pairs"
            ),
        )
        node_stats, metrics = materialize_measured(
            node_stats,
            fork=F.count("fork"),
            funnel=F.count("funnel"),
            pairs=F.sum("pairs"),
        )
        self._pairs = metrics["pairs"] or 0
        self._forks, self._funnels = (
            (
                node_stats.select("via", col(skew_type).alias("_pieces")).dropna()
                if metrics[skew_type]
                else None
            )
            for skew_type in ("fork", "funnel")
        )

    def after(self, paths: DataFrame) -> DataFrame:
        """Extend each path with every shortcut that starts at its destination."""
        prefixes = paths.withColumnsRenamed({"dst": "via", "hops": "head_hops"})
        suffixes = self._rows.selectExpr("src AS via", "dst", "hops")
        suffixes, prefixes, fan_out_salt = with_salt(
            self._forks, suffixes, prefixes, ["via"], deal_by="dst"
        )
        prefixes, suffixes, fan_in_salt = with_salt(
            self._funnels, prefixes, suffixes, ["via"], deal_by="src"
        )
        joined = suffixes.join(prefixes, ["via", *fan_out_salt, *fan_in_salt])
        return joined.withColumn("hops", col("head_hops") + col("hops")).select(
            *paths.columns
        )

    def doubled(self, edge_count: int) -> tuple[DataFrame, int] | None:
        """Return shortcuts of twice the length and their count, or None if over the size limit."""
        if self._pairs > MAX_SHORTCUTS_PER_EDGE * edge_count:
            return None
        doubled_edges, metrics = materialize_measured(self.after(self._rows).distinct())
        return doubled_edges, metrics["row_count"]


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    without_self_loops = paths.filter(col("src") != col("dst"))
    return without_self_loops.groupBy("src", "dst").agg(F.min("hops").alias("hops"))
