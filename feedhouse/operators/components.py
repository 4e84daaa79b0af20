"""Connected components of rows that share values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from feedhouse.operators.joins import join_summary
from feedhouse.storage import Staging, materialize


def star_edges(df: DataFrame) -> DataFrame:
    """Build edges (``a``, ``b``) that connect every ``node`` with the same ``tie`` value.

    Each node is linked to the lowest one, so a value shared by ``n`` nodes gives ``n - 1`` edges.
    """
    centres = df.groupBy("tie").agg(
        F.min("node").alias("centre"), count("*").alias("nodes")
    )
    edges = join_summary(df, centres.where("nodes > 1"), ["tie"]).where(
        "node != centre"
    )
    return edges.selectExpr("node AS a", "centre AS b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and ``component_size`` of each ``node`` in edges (``a``, ``b``).

    A component's ID is its lowest node. Each step contracts the graph by mapping every node to the
    minimum of itself and its neighbours and relabelling the edges, until no edges remain. Even
    steps compare IDs, which collapses stars at once. Odd steps compare a reseeded hash, which
    shortens a chain by a constant factor regardless of its IDs, so the step count is logarithmic.
    A high-degree node costs one partially aggregated minimum and a skewed join that AQE can split.
    """
    with Staging(edges.sparkSession) as staging:
        edges, mappings = staging.keep(edges.select("a", "b")), []
        while not mappings or not edges.isEmpty():
            mappings.append(
                staging.keep(_contraction_mapping(edges, step=len(mappings)))
            )
            edges = staging.keep(_contract_edges(edges, mappings[-1]))
        labels = materialize(_resolve_components(mappings))
    components = labels.groupBy("place").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return join_summary(labels, components, ["place"]).drop("place")


def _contraction_mapping(edges: DataFrame, step: int) -> DataFrame:
    def sort_key(node: str) -> str:
        return f"xxhash64({step}, {node})" if step % 2 else node

    min_endpoint = f"if({sort_key('a')} < {sort_key('b')}, a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint} AS place"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(place, {sort_key('place')}) AS place")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return (
        mapped_edges.where("new_a != new_b")
        .selectExpr("greatest(new_a, new_b) AS a", "least(new_a, new_b) AS b")
        .distinct()
    )


def _resolve_components(mappings: list[DataFrame]) -> DataFrame:
    """Compose the contraction mappings to get each original node's final label, ``place``."""
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined_df = mapping.join(labels.toDF("place", "later_place"), "place", "left")
        labels = joined_df.selectExpr("node", "coalesce(later_place, place) AS place")
    return labels
