"""Graph algorithms as iterative joins over an edge list with non-null `src` and `dst` columns.

There is no depth limit, and a node's neighbours are never collected in one place: a high-degree
node only ever appears as a hot key in a salted join or an aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from vaultmere.operators.joins import many_to_many_join, matching, skew_join
from vaultmere.sources.scratch import iterate, materialize, materialize_with_count


def simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop duplicate edges, self-loops and edges with a null endpoint."""
    return edges.filter(col("src") != col("dst")).select("src", "dst").distinct()


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints in a `node` column."""
    return edges.select(explode(array("src", "dst")).alias("node")).distinct()


def with_endpoint_values(edges: DataFrame, node_values: DataFrame) -> DataFrame:
    """Inner join (node, value) rows to both endpoints of each edge as `of_src` and `of_dst`."""
    with_src_value = skew_join(edges, node_values.toDF("src", "of_src"), "src")
    return skew_join(
        with_src_value, node_values.toDF("dst", "of_dst"), "dst", keys_like=edges
    )


def shortest_paths(edges: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Return `src`, `dst` and the minimum `hops` for each pair of distinct, connected nodes.

    If given, `sources` (a single column of nodes) restricts `src`, and no paths from other nodes
    are computed. Otherwise each iteration doubles the path length covered: a shortest path of
    between n and 2n hops is a known path followed by one of exactly n hops.
    """
    if sources is not None:
        labelled_sources = (
            sources.toDF("node").distinct().withColumn("kind", col("node"))
        )
        reachable = nearest_sources(edges, labelled_sources).filter("hops > 0")
        return reachable.select("source", "node", "hops").toDF("src", "dst", "hops")

    def extend_paths(paths: DataFrame, iteration: int) -> DataFrame:
        max_hops = 2**iteration
        paths = paths.drop("may_go_on")
        suffixes = paths.filter(col("hops") == max_hops).select(
            col("src").alias("via"), "dst"
        )
        extended = (
            many_to_many_join(paths.withColumnRenamed("dst", "via"), suffixes, "via")
            .filter(col("src") != col("dst"))
            .withColumn("hops", col("hops") + max_hops)
        )
        by_pair = paths.unionByName(extended.drop("via")).groupBy("src", "dst")
        min_hops = F.min("hops")
        return by_pair.agg(
            min_hops.alias("hops"), (min_hops == 2 * max_hops).alias("may_go_on")
        )

    initial_paths = simplify_edges(edges).withColumns(
        {"hops": lit(1), "may_go_on": lit(True)}
    )
    return iterate(initial_paths, extend_paths, while_any="may_go_on")


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest `source` and its `hops` for each `node` and each `kind` that reaches it.

    `sources` has (node, kind) rows. A source reaches itself, and ties go to the smallest source.
    This breadth-first search expands only the frontier, so it keeps no state beyond the result.
    """
    edges = materialize(simplify_edges(edges)).toDF("node", "next")

    def expand_frontier(visited: DataFrame, iteration: int) -> DataFrame:
        neighbours = many_to_many_join(
            visited.filter("is_new").drop("is_new"), edges, "node"
        )
        neighbours = neighbours.select("next", "kind", "source", col("hops") + 1)
        return (
            visited.drop("is_new")
            .union(neighbours)
            .groupBy("node", "kind")
            .agg(
                F.min(struct("hops", "source"))["source"].alias("source"),
                F.min("hops").alias("hops"),
                (F.min("hops") > iteration).alias("is_new"),
            )
        )

    initial = {"source": col("node"), "hops": lit(0), "is_new": lit(True)}
    return iterate(
        sources.toDF("node", "kind").withColumns(initial),
        expand_frontier,
        while_any="is_new",
    )


def longest_path_depths(acyclic_edges: DataFrame) -> DataFrame:
    """Return each `node` with an incoming edge and its `depth`, the longest path to it in edges.

    Each node tracks only the length and start of the longest path found so far. An iteration
    appends an edge or prepends the whole path into that start, which doubles the length on a chain.
    """
    edges = materialize(simplify_edges(acyclic_edges))

    def extend_paths(paths: DataFrame, _: int) -> DataFrame:
        suffixes = edges.select("src", "dst", lit(1)).union(
            paths.select("start", "node", "depth")
        )
        prefixes = paths.select(col("node").alias("via"), "start", "depth")
        extended = skew_join(
            suffixes.toDF("via", "node", "length"), prefixes, "via"
        ).select("node", "start", (col("depth") + col("length")).alias("depth"))
        return (
            paths.withColumn("former", col("depth"))
            .unionByName(extended, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                max_by("start", struct("depth", xxhash64("start", "node"))).alias(
                    "start"
                ),
                F.max("depth").alias("depth"),
                (F.max("depth") > F.max("former")).alias("moved"),
            )
        )

    initial_paths = edges.groupBy(col("dst").alias("node")).agg(
        F.min("src").alias("start"), lit(1).alias("depth"), lit(True).alias("moved")
    )
    return iterate(initial_paths, extend_paths, while_any="moved").select(
        "node", "depth"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`: the smallest connected node, ignoring direction.

    That smallest node is itself omitted from the result. Uses the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """

    def find_min_neighbours(links: DataFrame) -> DataFrame:
        return links.groupBy("src").agg(F.min("dst").alias("least"))

    def contract_stars(links: DataFrame, _: int) -> DataFrame:
        min_neighbours = find_min_neighbours(links).withColumnRenamed("src", "dst")
        large_star = skew_join(links, min_neighbours, "dst", "left").select(
            "src",
            coalesce("least", "dst").alias("dst"),
            isnotnull("least").alias("moved"),
        )
        needs_relink = col("dst") != col("least")
        small_star = skew_join(
            large_star, find_min_neighbours(large_star), "src"
        ).select(
            when(needs_relink, col("dst")).otherwise(col("src")).alias("src"),
            col("least").alias("dst"),
            (col("moved") | needs_relink).alias("moved"),
        )
        return small_star.groupBy("src", "dst").agg(bool_or("moved").alias("moved"))

    oriented = edges.select(greatest("src", "dst"), least("src", "dst")).toDF(
        "src", "dst"
    )
    links = simplify_edges(oriented).withColumn("moved", lit(True))
    return iterate(links, contract_stars, while_any="moved").toDF("node", "component")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for at least all nodes on cycles; the rest are singletons.

    Mutually reachable nodes share a component, identified by one of its members. Each node is
    labelled with its minimum-rank upstream and downstream node. If the two labels are equal, they
    give its component. An edge whose endpoints differ in either label is on no cycle and is
    dropped, and the search repeats on the remaining edges. Unlike all-pairs reachability, this
    stays linear on very large cycles.
    """
    components = distinct_nodes(edges).withColumn("component", col("node")).limit(0)
    edges = simplify_edges(edges)
    while (edges := _trim_dangling_edges(edges)) is not None:
        labels = _min_rank_reachable_nodes(edges)
        is_resolved = col("upstream") == col("downstream")
        components = components.union(
            labels.filter(is_resolved).select("node", "upstream")
        )
        unresolved = labels.filter(~is_resolved).select(
            "node", struct("upstream", "downstream")
        )
        edges = (
            with_endpoint_values(edges, unresolved)
            .filter("of_src = of_dst")
            .select("src", "dst")
        )
    return components


def _trim_dangling_edges(edges: DataFrame) -> DataFrame | None:
    """Drop edges with no predecessor or no successor, since they cannot be on a cycle.

    Repeats while each pass removes at least half of the edges. Returns None if no edges remain.
    """
    edges, count_before = materialize_with_count(edges)
    while count_before:
        with_predecessor = matching(
            edges, edges.select(col("dst").alias("src")).distinct(), "src"
        )
        non_sink_nodes = edges.select(col("src").alias("dst")).distinct()
        trimmed = skew_join(
            with_predecessor, non_sink_nodes, "dst", "left_semi", keys_like=edges
        )
        edges, count_after = materialize_with_count(trimmed)
        if count_after > count_before / 2:
            return edges
        count_before = count_after
    return None


def _min_rank_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return the minimum-rank node `upstream` and `downstream` of each `node`, including itself."""
    forward_edges = edges.select(lit(True), "src", "dst")
    reverse_edges = edges.select(lit(False), "dst", "src")
    links = forward_edges.union(reverse_edges).toDF("forward", "sender", "node")
    # Rank by hash so that node IDs that happen to be in path order do not slow convergence.
    rank = struct(xxhash64("node").alias("hash"), "node")

    def propagate_labels(labels: DataFrame, _: int) -> DataFrame:
        # Pointer jumping: each node also receives its label's label, which shortcuts long paths.
        shortcuts = labels.select("forward", col("label.node").alias("sender"), "node")
        senders = labels.select("forward", col("node").alias("sender"), "label")
        messages = skew_join(links.union(shortcuts), senders, ["forward", "sender"])
        current_labels = labels.select(
            "forward", "node", "label", col("label").alias("former")
        )
        return (
            current_labels.unionByName(messages, allowMissingColumns=True)
            .groupBy("forward", "node")
            .agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("former")).alias("moved"),
            )
        )

    initial_labels = distinct_nodes(edges).select(
        explode(lit([True, False])).alias("forward"),
        "node",
        rank.alias("label"),
        lit(True).alias("moved"),
    )
    is_forward = col("forward")
    label = col("label.node")
    return (
        iterate(initial_labels, propagate_labels, while_any="moved")
        .groupBy("node")
        .agg(
            F.max(when(is_forward, label)).alias("upstream"),
            F.max(when(~is_forward, label)).alias("downstream"),
        )
    )
