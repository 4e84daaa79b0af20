"""Ancestor traversal for parent-child tables of any depth, handling missing parents and cycles.

A path starts at a node and follows parent references. It ends at a null parent, at a parent that
does not exist, or before an already visited node. Each iteration extends the active paths with the
paths computed so far (pointer jumping), which quadruples their length. A depth of 1,000 takes five
iterations, whereas a recursive query would need a thousand and hit its recursion limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.records import literal
from feedhouse.operators.components import connected_components
from feedhouse.storage import Staging, materialize

HOPS_PER_ITERATION = 3

_NEXT_NODE_JOIN_CONDITION = "coalesce(next, node) = start AND next IS NOT NULL"


def build_ancestor_paths(
    nodes: DataFrame, id_column: str, parent_column: str, label: str | None = None
) -> DataFrame:
    """Return the full ancestor path of each ``node``. Ids must be unique and non-null.

    ``path`` lists the visited ids, starting with the node, and ``labels`` lists their labels if a
    ``label`` column is given. ``ending`` is 'root', 'missing' or 'cycle', and ``next`` is the
    parent id at which the traversal stopped.

    Completed paths are excluded from the left side of later joins. Many active paths join to the
    same ancestor; both sides are plain tables, so adaptive execution splits those skewed keys.
    """
    staging = Staging(nodes.sparkSession)
    active_paths = nodes.selectExpr(
        f"{id_column} AS node",
        f"array({id_column}) AS path",
        f"CAST(array({label or ''}) AS array<string>) AS labels",
        f"{parent_column} AS next",
        "string(NULL) AS ending",
    )
    completed_dfs = []
    while not completed_dfs or not active_paths.isEmpty():
        all_paths = reduce(DataFrame.union, completed_dfs, active_paths)
        paths = staging.keep(_extend_paths(active_paths, all_paths))
        completed_dfs.append(paths.where("ending IS NOT NULL"))
        active_paths = paths.where("ending IS NULL")
    return reduce(DataFrame.union, completed_dfs)


def build_closure_table(paths: DataFrame) -> DataFrame:
    """Return one row per ``node`` and ``ancestor``, including the node itself at ``lvl`` 1."""
    exploded = paths.selectExpr("node", "posexplode(path) AS (step, ancestor)")
    return exploded.selectExpr("node", "ancestor", "step + 1 AS lvl")


def with_parentage(paths: DataFrame, separator: str = " --> ") -> DataFrame:
    """Add ``parentage``: the path's non-null labels concatenated, or null if it has none."""
    joined_labels = f"array_join(labels, {literal(separator)})"
    return with_columns(
        paths, parentage=f"if(array_max(labels) IS NULL, NULL, {joined_labels})"
    )


def resolve_roots(nodes: DataFrame, id_column: str, parent_column: str) -> DataFrame:
    """Return the ``status``, ``top_id`` and ``depth`` (ancestor path length) of each ``node``.

    ``top_id`` is the root, the missing parent, or the lowest id in the cycle. No path arrays are
    built, so row size is independent of depth. Nodes that lead into a cycle are traversed a second
    time, up to the point where they enter it.
    """
    edges = nodes.selectExpr(f"{id_column} AS node", f"{parent_column} AS next")
    with Staging(nodes.sparkSession) as staging:
        terminated, cyclic = _traverse_ancestors(staging, edges)
        acyclic_results = terminated.selectExpr(
            "node",
            "if(next IS NULL, 'rooted', 'dangling') AS status",
            "coalesce(next, last) AS top_id",
            "int(depth) AS depth",
        )
        if cyclic.isEmpty():
            return materialize(acyclic_results)
        cycle_nodes = cyclic.selectExpr("next AS node").distinct()
        cycles = connected_components(
            edges.join(cycle_nodes, "node", "left_semi").toDF("a", "b")
        )
        cyclic_path_edges = edges.join(cyclic, "node", "left_semi").join(
            cycles, "node", "left"
        )
        acyclic_edges = cyclic_path_edges.selectExpr(
            "node", "if(component IS NULL, next, NULL) AS next"
        )
        cycle_entries, _ = _traverse_ancestors(staging, acyclic_edges)
        cyclic_results = cycle_entries.join(
            cycles.withColumnRenamed("node", "last"), "last"
        ).selectExpr(
            "node",
            "if(node = last, 'on_cycle', 'below_cycle')",
            "component",
            "int(depth - 1 + component_size)",
        )
        return materialize(acyclic_results.union(cyclic_results))


def find_lowest_common_ancestors(
    members: DataFrame, paths: DataFrame, group_column: str
) -> DataFrame:
    """Return the lowest common ancestor of each group, treating a node as its own ancestor.

    ``members`` must contain distinct (``group_column``, ``node``) rows. Only nodes that reach a
    root are considered, and ``node_count`` counts them. ``ancestor`` and its ``depth`` are null if
    they have different roots. The common prefix of the minimum and maximum root-first paths is
    shared by all paths that sort between them, so only those two need to be compared.
    """
    rooted_paths = paths.where("ending = 'root'").selectExpr(
        "node", "reverse(path) AS descent"
    )
    common_prefixes = (
        members.join(rooted_paths, "node")
        .groupBy(group_column)
        .agg(
            count("*").alias("node_count"),
            expr("array_intersect(min(descent), max(descent)) AS shared"),
        )
    )
    return common_prefixes.selectExpr(
        group_column,
        "node_count",
        "try_element_at(shared, -1) AS ancestor",
        "nullif(size(shared), 0) AS depth",
    )


def _traverse_ancestors(
    staging: Staging, edges: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the terminated and the cyclic paths, with their ``last`` node, ``depth`` and ``next``.

    The frontier (the distinct ``next`` nodes of active paths) shrinks with every iteration until
    it contains exactly the nodes on cycles. Depths are doubles because they grow without bound on
    a cycle.
    """
    active_paths = edges.selectExpr("node", "node AS last", "1D AS depth", "next")
    completed_dfs = []
    frontier_size = None
    previous_frontier_size = -1
    while frontier_size not in (0, previous_frontier_size):
        all_paths = reduce(DataFrame.union, completed_dfs, active_paths)
        path_lookup = all_paths.selectExpr(
            "node AS start", "struct(last, depth, next) AS onward"
        )
        for _ in range(HOPS_PER_ITERATION):
            active_paths = active_paths.join(
                path_lookup, expr(_NEXT_NODE_JOIN_CONDITION), "left"
            ).selectExpr(
                "node",
                "coalesce(onward.last, last) AS last",
                "depth + coalesce(onward.depth, 0) AS depth",
                "if(start IS NULL, next, onward.next) AS next",
                "onward.next IS NULL AS has_ended",
            )
        paths = staging.keep(active_paths)
        completed_dfs.append(paths.where("has_ended").drop("has_ended"))
        active_paths = paths.where("NOT has_ended").drop("has_ended")
        previous_frontier_size = frontier_size
        frontier_size = active_paths.select("next").distinct().count()
    return reduce(DataFrame.union, completed_dfs), active_paths


def _extend_paths(paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path of its ``next`` node, ``HOPS_PER_ITERATION`` times.

    Paths that have reached a root use their own id as the join key, so that null parents do not
    skew one task. A path that enters a cycle is truncated before its first repeated id.
    """
    path_lookup = all_paths.selectExpr(
        "node AS start", "struct(path, labels, next) AS onward"
    )
    for _ in range(HOPS_PER_ITERATION):
        paths = paths.join(
            path_lookup, expr(_NEXT_NODE_JOIN_CONDITION), "left"
        ).selectExpr(
            "node",
            "if(start IS NULL, path, concat(path, onward.path)) AS path",
            "if(start IS NULL, labels, concat(labels, onward.labels)) AS labels",
            "if(start IS NULL, next, onward.next) AS next",
            "start IS NULL AS is_stuck",
        )
    truncated_paths = with_columns(paths, visited="array_distinct(path)").selectExpr(
        "node",
        "visited AS path",
        "slice(labels, 1, size(visited)) AS labels",
        "coalesce(get(path, size(visited)), next) AS next",
        "is_stuck",
    )
    ending_expr = """CASE WHEN next IS NULL THEN 'root' WHEN is_stuck THEN 'missing'
                     WHEN array_contains(path, next) THEN 'cycle' END"""
    return with_columns(truncated_paths, ending=ending_expr).drop("is_stuck")
