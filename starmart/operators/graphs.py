"""Iterative graph algorithms: root resolution, transitive closure and connected components.

Each iteration doubles the distance covered, so the iteration count is logarithmic in the longest
path. Each iteration is materialized in the shared folder to truncate lineage and survive executor
loss. Nodes with a high in-degree are handled like any other skewed join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import lookup, lookup_each
from starmart.workspace import materialize


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``target`` edge to its root, the first node without one.

    Returns the root as ``target`` with the number of ``hops``; both are null if the path enters
    a cycle.
    """
    paths = materialize(
        edges.selectExpr("node", "target", "1L AS hops", "false AS ended")
    )
    unresolved_count = None
    while True:
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_ended")
        extended = lookup(paths.where("NOT ended"), next_paths, ["target"]).selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_ended, true) AS ended",
        )
        paths = materialize(paths.where("ended").unionByName(extended))
        previous_count = unresolved_count
        unresolved_count = paths.where("NOT ended").count()
        # Each iteration resolves the shortest remaining acyclic path, so an unchanged count means
        # that all unresolved paths enter a cycle.
        if unresolved_count in (0, previous_count):
            return paths.selectExpr(
                "node",
                "if(ended, target, NULL) AS target",
                "if(ended, hops, NULL) AS hops",
            )


def build_closure_table(tree: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``ancestor`` (including itself), with their ``distance``.

    ``tree`` has one row for each ``node`` with its ``parent``. Traversal stops at a null or unknown
    parent, or at an already visited node.
    """
    known_nodes = tree.selectExpr("node AS parent")
    parents = lookup(tree, known_nodes, ["parent"], "left_semi").where("parent != node")
    closure = materialize(
        tree.selectExpr("node", "node AS ancestor", "0 AS distance").unionByName(
            parents.selectExpr("node", "parent AS ancestor", "1 AS distance")
        )
    )
    max_distance = 1
    while not (frontier := closure.where(F.col("distance") == max_distance)).isEmpty():
        next_paths = closure.where("distance > 0").toDF("ancestor", "further", "added")
        extended = lookup(frontier, next_paths, ["ancestor"], "inner").selectExpr(
            "node", "further AS ancestor", "distance + added AS distance"
        )
        grouped = closure.unionByName(extended).groupBy("node", "ancestor")
        closure = materialize(grouped.agg(F.min("distance").alias("distance")))
        max_distance *= 2
    return closure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its ``component``, given edges ``(a, b)``.

    The smallest node itself is omitted. Each iteration links every node to its smallest lower
    neighbor, contracts the resulting trees to their roots, and keeps only edges between trees.
    """

    def normalize_edges(df: DataFrame) -> DataFrame:
        ordered_df = df.where("a != b").selectExpr(
            "greatest(a, b) AS a", "least(a, b) AS b"
        )
        return materialize(ordered_df.distinct())

    def map_to_roots(df: DataFrame, roots: DataFrame, *node_cols: str) -> DataFrame:
        joined_df = lookup_each(df, {c: roots.toDF(c, f"_root_{c}") for c in node_cols})
        mapped_df = joined_df.withColumns(
            {c: F.coalesce(f"_root_{c}", c) for c in node_cols}
        )
        return mapped_df.select(*df.columns)

    edges = normalize_edges(edges)
    root_maps = []
    while not edges.isEmpty():
        min_neighbors = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("target")
        )
        root_maps.append(
            resolve_roots(min_neighbors).selectExpr("node", "target AS component")
        )
        edges = normalize_edges(map_to_roots(edges, root_maps[-1], "a", "b"))

    # Later iterations produce smaller mappings, so resolve the roots in reverse order.
    components = root_maps.pop() if root_maps else edges.toDF("node", "component")
    while root_maps:
        components = components.unionByName(
            map_to_roots(root_maps.pop(), components, "component")
        )
        if root_maps:
            components = materialize(components)
    return components
