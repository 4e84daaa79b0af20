"""Agglomerative clustering of genres by shared artists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, inline, trim

from feedhouse.catalog.affinity import get_valid_links
from feedhouse.functions.evaluation import with_columns
from feedhouse.functions.names import normalize_name
from feedhouse.operators.components import connected_components
from feedhouse.operators.cooccurrence import (
    HUB_ITEMS,
    Cooccurrence,
    compute_cooccurrence,
)
from feedhouse.operators.joins import join_summary
from feedhouse.operators.ordering import top_per_group
from feedhouse.storage import materialize

# Critical value of the G statistic at p = 0.001.
SIGNIFICANCE_THRESHOLD = 10.83


def group_genres(
    genre: DataFrame, links: DataFrame, hub_items: int = HUB_ITEMS
) -> DataFrame:
    """Return one row per genre with its ``group_id`` (the group's lowest id) and curator hints.

    ``affinity`` is the G statistic of two genres' observed versus expected shared artists, so a
    catch-all genre is not similar to any other. Each genre starts in its own group. A group merges
    with its highest-affinity neighbour unless its internal affinity is higher, and this repeats
    until convergence. The number of groups is not specified up front, and noisy links cannot chain
    unrelated clusters together. All artists are counted; ``hub_items`` only affects performance.

    ``repeats_name`` flags likely duplicates: genres that share a name within a group.
    ``suggested_parent_id`` is set when most of the group shares a parent that differs from this
    genre's, which suggests the genre is misclassified.
    """
    affinities = _compute_affinities(genre, links, hub_items)
    groups = genre.selectExpr("genre_id", "genre_id AS group_id")
    edges = affinities.pairs.selectExpr(
        "item AS a", "other AS b", "affinity", "true AS is_new"
    )
    nearest_groups = materialize(_find_nearest_groups(edges, groups, affinities))
    closest_genres = nearest_groups.selectExpr(
        "a AS genre_id", "b AS closest_genre_id", "double(affinity) AS affinity"
    )
    while not (merge_edges := nearest_groups.where("a != b")).isEmpty():
        components = connected_components(merge_edges)
        group_mapping = materialize(
            components.selectExpr("node AS group_id", "component")
        )
        regrouped = groups.join(group_mapping, "group_id", "left")
        groups = materialize(
            regrouped.selectExpr(
                "genre_id", "coalesce(component, group_id) AS group_id"
            )
        )
        edges = materialize(_merged(edges, group_mapping))
        nearest_groups = materialize(_find_nearest_groups(edges, groups, affinities))
    return _add_curator_hints(genre.join(groups, "genre_id")).join(
        closest_genres, "genre_id", "left"
    )


def _compute_affinities(
    genre: DataFrame, links: DataFrame, hub_items: int
) -> Cooccurrence:
    """Compute ``affinity`` as a baseline per pair of kinds plus a residual per pair of genres.

    Each genre pair appears once, with the lower id first.
    """
    owner_items = materialize(get_valid_links(links, genre)).toDF("owner", "item")
    artist_count = owner_items.select("owner").distinct().count()

    def g_statistic_or_zero(observed: str) -> str:
        statistic = (
            f"2 * ({observed} * ln({observed} / expected) - {observed} + expected)"
        )
        rounded = f"CAST({statistic} AS decimal(18, 3))"
        return f"if({observed} > expected AND {rounded} > {SIGNIFICANCE_THRESHOLD}, {rounded}, 0)"

    def score_pairs(pairs: DataFrame, affinity: str, *keys: str) -> DataFrame:
        pairs = with_columns(pairs, expected=f"owners / {artist_count} * other_owners")
        return materialize(
            pairs.selectExpr(*keys, f"{affinity} AS affinity").where("affinity > 0")
        )

    pairs, kinds, kind_pairs = compute_cooccurrence(owner_items, hub_items)
    pairs, hub_affinity = pairs.where("item < other"), g_statistic_or_zero(
        "shared_hubs"
    )
    residuals = score_pairs(
        pairs, f"{g_statistic_or_zero('shared')} - {hub_affinity}", "item", "other"
    )
    if kinds is None:
        return Cooccurrence(residuals)
    kind_affinities = score_pairs(kind_pairs, hub_affinity, "kind", "other_kind")
    return Cooccurrence(residuals, materialize(kinds), kind_affinities)


def _merged(edges: DataFrame, group_mapping: DataFrame) -> DataFrame:
    """Return the edges after contracting each group in ``group_mapping`` into its component.

    An edge holds the summed residual ``affinity`` between groups ``a <= b``. Pairs within a group
    count once per direction. Only edges of merged groups are re-aggregated and flagged ``is_new``.
    """
    endpoints = edges.join(group_mapping.toDF("a", "new_a"), "a", "left").join(
        group_mapping.toDF("b", "new_b"), "b", "left"
    )
    endpoint_ids = "coalesce(new_a, a), coalesce(new_b, b)"
    remapped = endpoints.selectExpr(
        f"least({endpoint_ids}) AS a",
        f"greatest({endpoint_ids}) AS b",
        "if(a != b AND new_a = new_b, affinity + affinity, affinity) AS affinity",
        "coalesce(new_a, new_b) IS NOT NULL AS is_new",
    )
    changed = remapped.where("is_new").groupBy("a", "b", "is_new")
    return remapped.where("NOT is_new").unionByName(
        changed.agg(F.sum("affinity").alias("affinity"))
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr(
        "*", "explode(if(a = b, array(a), array(a, b))) AS end"
    )
    return endpoints.selectExpr("end", "if(end = a, b, a)", "affinity").toDF(
        "a", "b", "affinity"
    )


def _find_nearest_groups(
    edges: DataFrame, groups: DataFrame, affinities: Cooccurrence
) -> DataFrame:
    """For each group ``a``, find the group ``b`` with the highest ``affinity``, possibly itself.

    Unchanged edges between groups are skipped: both endpoints already ranked their self-loops
    higher, so these edges cannot rank first now.
    """
    candidates = _symmetrize_edges(edges.where("is_new OR a = b"))
    if affinities.kinds is not None:
        candidates = candidates.union(_hub_group_affinities(edges, groups, affinities))
    return top_per_group(candidates, ["a"], [desc("affinity"), "b"], 1)


def _hub_group_affinities(
    edges: DataFrame, groups: DataFrame, affinities: Cooccurrence
) -> DataFrame:
    """Compute the total ``affinity`` for candidate pairs of groups that have hubs.

    A group's candidates are its adjacent groups, itself and its top matches by hub affinity. No
    other group with hubs can be nearer, since additional shared artists never lower an affinity.
    Groups with the same genre count per kind share a signature (``blend``) and have the same hub
    affinities, so signatures are compared instead, each represented by its lowest group ids.
    """
    kind_counts = (
        affinities.kinds.join(groups.toDF("item", "a"), "item")
        .groupBy("a", "kind")
        .count()
    )
    histograms = kind_counts.groupBy("a").agg(
        expr("sort_array(collect_list((kind, count))) AS content")
    )
    signature_ids = histograms.groupBy("content").agg(F.min("a").alias("blend"))
    with_signatures = materialize(join_summary(histograms, signature_ids, ["content"]))
    signatures = with_signatures.select("a", "blend")
    signature_kinds = with_signatures.where("a = blend").select(
        "blend", inline("content")
    )
    # Within a group, the sum over kinds also pairs each genre with itself. ``echo`` tracks that
    # contribution so it can be subtracted.
    kind_affinities = (
        affinities.kind_pairs.join(signature_kinds, "kind")
        .groupBy("blend", "other_kind")
        .agg(
            expr("sum(count * affinity) AS pull"),
            expr("sum(if(kind = other_kind, count * affinity, 0)) AS echo"),
        )
    )
    signature_affinities = materialize(
        kind_affinities.join(
            signature_kinds.toDF("other_blend", "other_kind", "count"), "other_kind"
        )
        .groupBy("blend", "other_blend")
        .agg(expr("sum(count * pull) AS pull"), F.sum("echo").alias("echo"))
    )
    # Keep two per signature, since a group's top match may be itself.
    representatives = top_per_group(signatures, ["blend"], ["a"], 2).select(
        "blend", "a"
    )
    matches = signature_affinities.join(
        representatives.toDF("other_blend", "b"), "other_blend"
    )
    top_matches = top_per_group(matches, ["blend"], [desc("pull"), "b"], 2)
    hub_groups = signatures.select("a")
    hub_edges = _symmetrize_edges(
        edges.join(hub_groups, "a", "left_semi").join(
            hub_groups.toDF("b"), "b", "left_semi"
        )
    )
    candidates = (
        hub_edges.union(signatures.join(top_matches, "blend").selectExpr("a", "b", "0"))
        .union(signatures.selectExpr("a", "a AS b", "0"))
        .groupBy("a", "b")
        .agg(F.max("affinity").alias("added"))
    )
    scored_candidates = (
        candidates.join(signatures, "a", "left")
        .join(signatures.toDF("b", "other_blend"), "b", "left")
        .join(signature_affinities, ["blend", "other_blend"], "left")
    )
    affinity = "added + coalesce(pull - if(a = b, echo, 0), 0) AS affinity"
    return scored_candidates.selectExpr("a", "b", affinity).where("affinity > 0")


def _add_curator_hints(members: DataFrame) -> DataFrame:
    members = members.withColumn("spelling", trim(normalize_name("name")))
    name_counts = members.groupBy("group_id", "spelling").agg(
        count("name").alias("namesakes")
    )
    majority_parent = "if(2 * max(count) > sum(count), max_by(parent_id, count), NULL)"
    group_stats = (
        members.groupBy("group_id", "parent_id")
        .count()
        .groupBy("group_id")
        .agg(
            F.sum("count").alias("group_size"),
            expr(f"{majority_parent} AS usual_parent"),
        )
    )
    with_name_counts = join_summary(members, name_counts, ["group_id", "spelling"])
    has_different_parent = "usual_parent != genre_id AND NOT usual_parent <=> parent_id"
    return join_summary(with_name_counts, group_stats, ["group_id"]).selectExpr(
        "genre_id",
        "name AS genre_name",
        "group_id",
        "group_size",
        "namesakes > 1 AS repeats_name",
        f"if({has_different_parent}, usual_parent, NULL) AS suggested_parent_id",
    )
