"""Graph traversals using iterative joins. Each iteration is checkpointed to truncate lineage."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.operators.skew import broadcast_by_row_count, with_group_min
from quarterbell.runtime import checkpoint, checkpoint_without_stats

_CLEANUP_INTERVAL = 16
_MAX_SHORTCUT_FANOUT = 4


def compute_shortest_depths(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Compute the minimum hop count along ``edges`` (src, dst) from any of the ``roots`` (node).

    Returns (node, depth) for reachable nodes. Each iteration joins the edges to the frontier, the
    nodes whose depth just improved. A small frontier is broadcast to avoid shuffling the edges. A
    long chain would take one iteration per node, so deep searches use ``_build_shortcut_edges``.
    """
    edges = checkpoint(edges.select("src", "dst", F.lit(1).alias("length")))
    visited = frontier = checkpoint(
        roots.select("node", F.lit(0).alias("depth")).distinct()
    )
    n_visited = 0
    for iteration in count(1):
        if not (n_frontier := frontier.count()):
            return _min_depth_per_node(visited)
        n_visited += n_frontier
        if iteration % _CLEANUP_INTERVAL == 0:
            visited = checkpoint_without_stats(_min_depth_per_node(visited))
        known_depths = broadcast_by_row_count(
            visited.toDF("dst", "known_depth"), n_visited
        )
        if iteration == _CLEANUP_INTERVAL:
            # All depths so far are final, so prune edges to visited nodes (e.g. links to a home page).
            edges = checkpoint_without_stats(
                edges.join(known_depths, "dst", "left_anti")
            )
            edges = checkpoint_without_stats(
                edges.unionByName(_build_shortcut_edges(edges)).distinct()
            )
        frontier_edges = edges.join(
            broadcast_by_row_count(frontier.toDF("src", "depth"), n_frontier), "src"
        )
        candidate_depths = _min_depth_per_node(
            frontier_edges.selectExpr("dst as node", "depth + length as depth")
        )
        not_improved = F.expr("node = dst and known_depth <= depth")
        frontier = checkpoint(
            candidate_depths.join(known_depths, not_improved, "left_anti")
        )
        visited = visited.union(frontier)


def _min_depth_per_node(depths: DataFrame) -> DataFrame:
    return depths.groupBy("node").agg(F.min("depth").alias("depth"))


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Build shortcut edges for walks of ``length`` 1, 2, 4 and so on, using pointer doubling.

    Only nodes with low fan-out get shortcuts, so the edge count grows by at most a logarithmic
    factor. Each shortcut represents a real walk, so it speeds up the search without changing depths.
    """

    def filter_low_fanout(walks: DataFrame) -> DataFrame:
        low_fanout_nodes = (
            walks.groupBy("src").count().filter(F.col("count") <= _MAX_SHORTCUT_FANOUT)
        )
        return checkpoint_without_stats(
            walks.join(low_fanout_nodes, "src", "left_semi")
        )

    shortcuts = jumps = filter_low_fanout(edges)
    for _ in range(jumps.count().bit_length()):
        next_jumps = jumps.selectExpr("src as via", "dst")
        doubled = jumps.selectExpr("src", "dst as via", "2 * length as length").join(
            next_jumps, "via"
        )
        jumps = filter_low_fanout(doubled.filter("src != dst").drop("via").distinct())
        if jumps.isEmpty():
            break
        shortcuts = shortcuts.unionByName(jumps)
    return shortcuts


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the undirected ``edges`` (src, dst) to the minimum node in its component.

    Returns (node, root) for all non-root nodes. This alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never
    increases, and the number of iterations grows only logarithmically with component size.
    """
    endpoints = F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias(
        "root"
    )
    links = checkpoint_without_stats(
        edges.filter(F.col("src") != F.col("dst")).select(*endpoints).distinct()
    )
    while not _is_star_forest(links):
        links = checkpoint_without_stats(
            _small_star(checkpoint_without_stats(_large_star(links)))
        )
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors = links.toDF("centre", "other").union(links.select("root", "node"))
    larger_neighbors = with_group_min(neighbors, "centre", "other", "least").filter(
        "other > centre"
    )
    return larger_neighbors.select(
        F.col("other").alias("node"), F.least("centre", "least").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbors to the minimum among them."""
    relinked_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    links = with_group_min(links.distinct(), "node", "root", "least")
    return links.select(
        relinked_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if every node that has a root has exactly one and is not itself a root."""
    endpoints = links.selectExpr("stack(2, node, 1, root, 0) as (member, has_root)")
    degrees = endpoints.groupBy("member").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter("has_root = 1 and n > 1").isEmpty()


def find_chain_nodes(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the nodes reachable from ``start_nodes`` (node) via ``links`` (node, successor).

    Each node must have at most one successor. With pointer doubling, a chain of n nodes takes about
    log2(n) iterations, whether or not it ends in a cycle.
    """
    jumps = checkpoint(links.select("node", "successor"))
    visited = checkpoint(start_nodes.select("node"))
    prev_n_visited = 0
    while (n_visited := visited.count()) > prev_n_visited:
        prev_n_visited = n_visited
        successors = jumps.join(visited, "node", "left_semi").select("successor")
        visited = checkpoint(visited.union(successors).distinct())
        doubled = jumps.toDF("node", "via").join(jumps.toDF("via", "successor"), "via")
        jumps = checkpoint_without_stats(doubled.drop("via"))
    return visited
