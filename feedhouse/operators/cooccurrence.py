"""Compute the exact top-k co-occurring items for each item, ranked by shared owner count.

Generating an owner's item pairs is quadratic in its item count. That is cheap for most owners but
prohibitive for a *hub*, which owns a large fraction of all items, so hubs are never expanded into
pairs. Instead, each hub is assigned one bit, and an item's hubs form a bitmask:

- Two items share ``bit_count(mask & mask)`` hubs, which is added to their non-hub count.
- An item may also reach the top k through hubs alone. Items with equal masks are interchangeable
  in that case, so masks are compared instead of items, with each mask represented by its lowest
  item IDs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    lit,
    sort_array,
)

from feedhouse.functions.evaluation import with_columns
from feedhouse.operators.joins import join_summary
from feedhouse.operators.ordering import top_per_group
from feedhouse.storage import materialize

HUB_ITEMS = 512
MASK_BITS = 63

# Number of masks per hub, taking those with the most set bits, used to set the pruning threshold.
CHAMPIONS = 32

_SHARED_COUNT_SQL = "ordinary + bit_count(mask & other_mask)"


class Cooccurrence(NamedTuple):
    """All item pairs that share an owner, represented without expanding hubs into pairs.

    ``pairs`` lists each ``item`` and ``other`` that share a non-hub owner, with their total
    ``shared`` owner count and the ``shared_hubs`` included in it. ``kinds`` maps each ``item`` of a
    hub to a ``kind``: an equivalence class of items with the same hubs and owner count.
    ``kind_pairs`` has the ``shared_hubs`` of each ``kind`` and ``other_kind``, which is the full
    count for item pairs missing from ``pairs``. Both pair tables include ``owners`` and
    ``other_owners``. If there are no hubs, ``kinds`` and ``kind_pairs`` are ``None``.
    """

    pairs: DataFrame
    kinds: DataFrame | None = None
    kind_pairs: DataFrame | None = None


def top_cooccurring(
    links: DataFrame, k: int, hub_threshold: int = HUB_ITEMS
) -> DataFrame:
    """Return the top ``k`` ``other`` items per ``item`` in the distinct ``links`` (owner, item).

    Each row has its rank as ``place``, the ``shared`` owner count and each item's own owner count,
    ``owners`` and ``other_owners``. Ties are broken by lowest ID.
    ``links`` is read several times and should be materialized.
    """
    hub_count, items, pair_counts = _count_non_hub_pairs(links, hub_threshold)
    if hub_count:
        items = materialize(items)
        candidates = with_columns(
            _candidates_through_hubs(items, hub_count, k, hub_threshold), ordinary="0L"
        )
        pair_counts = (
            pair_counts.union(candidates)
            .groupBy("item", "other")
            .agg(F.max("ordinary").alias("ordinary"))
        )
        ranked_df = _rank(
            with_columns(
                _join_item_stats(pair_counts, items), shared=_SHARED_COUNT_SQL
            ),
            k,
        )
    else:
        ranked_df = _join_item_stats(
            _rank(with_columns(pair_counts, shared="ordinary"), k), items
        )
    return ranked_df.select(
        "item", "place", "other", "shared", "owners", "other_owners"
    )


def compute_cooccurrence(
    links: DataFrame, hub_threshold: int = HUB_ITEMS
) -> Cooccurrence:
    """Like :func:`top_cooccurring`, but return all pairs that share an owner, unranked."""
    hub_count, items, pair_counts = _count_non_hub_pairs(links, hub_threshold)
    if hub_count:
        items = materialize(items)
    count_exprs = (
        "bit_count(mask & other_mask) AS shared_hubs",
        "owners",
        "other_owners",
    )
    pairs = _join_item_stats(pair_counts, items).selectExpr(
        "item", "other", f"{_SHARED_COUNT_SQL} AS shared", *count_exprs
    )
    if not hub_count:
        return Cooccurrence(pairs)
    hub_members = items.where("mask != 0")
    kinds = materialize(
        hub_members.groupBy("mask", "owners").agg(F.min("item").alias("kind"))
    )
    return Cooccurrence(
        pairs,
        join_summary(hub_members, kinds, ["mask", "owners"]).select("item", "kind"),
        _pair_kinds(kinds, hub_count, hub_threshold).selectExpr(
            "kind", "other_kind", *count_exprs
        ),
    )


def _pair_kinds(kinds: DataFrame, hub_count: int, block_size: int) -> DataFrame:
    """Pair kinds, including self-pairs, using a block join on their largest shared hub."""
    hub_members = kinds.selectExpr(
        "kind", "mask", "owners", f"explode(sequence(0, {hub_count - 1})) AS hub"
    ).where("bit_get(mask, hub) = 1")
    block_counts = hub_members.groupBy("hub").agg(
        expr(f"count(*) div {block_size} + 1 AS blocks")
    )
    hub_members = hub_members.join(broadcast(block_counts), "hub")
    hash_block = "pmod(xxhash64(kind), blocks)"
    all_blocks = "explode(sequence(0, blocks - 1))"
    left = hub_members.selectExpr(
        "*", f"{hash_block} AS across", f"{all_blocks} AS down"
    )
    alias_exprs = (f"{name} AS other_{name}" for name in kinds.columns)
    right = hub_members.selectExpr(
        *alias_exprs, "hub", f"{all_blocks} AS across", f"{hash_block} AS down"
    )
    # The join output is far larger than its inputs, so prevent AQE from coalescing partitions.
    num_partitions = kinds.sparkSession.sparkContext.defaultParallelism
    join_keys = ["hub", "across", "down"]
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    return pairs.where("(mask & other_mask & ~shiftleft(-1L, hub)) = 0")


def _count_non_hub_pairs(
    links: DataFrame, hub_threshold: int
) -> tuple[int, DataFrame, DataFrame]:
    """Return the hub count, the items with their masks, and the pair counts for non-hub owners."""
    degrees = links.groupBy("owner").count().where(f"count > {hub_threshold}")
    hubs = [
        row.owner for row in degrees.orderBy(desc("count"), "owner").take(MASK_BITS)
    ]
    items = _summarize_items(links, {hub: 1 << rank for rank, hub in enumerate(hubs)})
    non_hub_links = links.where(~col("owner").isin(hubs))
    large_owners = degrees if len(hubs) == MASK_BITS else None
    return len(hubs), items, _count_pairs(non_hub_links, large_owners, hub_threshold)


def _summarize_items(links: DataFrame, hub_bits: dict[int, int]) -> DataFrame:
    when_clauses = " ".join(f"WHEN {hub} THEN {bit}L" for hub, bit in hub_bits.items())
    bit_expr = f"CASE owner {when_clauses} ELSE 0L END" if hub_bits else "0L"
    return links.groupBy("item").agg(
        count("*").alias("owners"), expr(f"bit_or({bit_expr}) AS mask")
    )


def _count_pairs(
    links: DataFrame, large_owners: DataFrame | None, block_size: int
) -> DataFrame:
    """Count shared non-hub owners per item pair. Pairs are partially aggregated before shuffling.

    ``large_owners`` is passed when they exhaust the mask's bits. Their items are then hashed into
    blocks and the join key is salted with each pair of blocks, so no key has more than about
    ``block_size`` items on either side.
    """
    left, right, join_keys = links, links, ["owner"]
    if large_owners is not None:
        blocked_links = with_columns(
            join_summary(links, large_owners, ["owner"], "left"),
            blocks=f"coalesce(count div {block_size}, 0) + 1",
        )
        hash_block = "pmod(xxhash64(item), blocks)"
        all_blocks = "explode(sequence(0, blocks - 1))"
        left = blocked_links.selectExpr(
            "owner", "item", f"{hash_block} AS across", f"{all_blocks} AS down"
        )
        right = blocked_links.selectExpr(
            "owner", "item", f"{all_blocks} AS across", f"{hash_block} AS down"
        )
        join_keys = ["owner", "across", "down"]
    pairs = left.join(right.withColumnRenamed("item", "other"), join_keys).where(
        "item < other"
    )
    pair_counts = pairs.groupBy("item", "other").agg(count("*").alias("ordinary"))
    return pair_counts.selectExpr(
        "stack(2, item, other, other, item) AS (item, other)", "ordinary"
    )


def _candidates_through_hubs(
    items: DataFrame, hub_count: int, k: int, block_size: int
) -> DataFrame:
    """Return candidate pairs (item, other) covering each item's top ``k`` by shared hubs alone.

    Bits are numbered from the largest hub. Within a hub, masks are truncated after that hub's own
    bit, so larger hubs have fewer distinct masks, and the largest has only one. Any two items
    still get their full score within the smallest hub that they share.
    """
    hub_members = (
        items.where("mask != 0")
        .selectExpr("item", "mask", f"explode(sequence(0, {hub_count - 1})) AS hub")
        .where("bit_get(mask, hub) = 1")
        .selectExpr("item", "hub", "mask & ~shiftleft(-2L, hub) AS prefix")
    )
    # Keep k + 1, since an item can appear among the top matches for its own mask.
    representatives = materialize(
        top_per_group(hub_members, ["hub", "prefix"], ["item"], k + 1)
    )
    top_matches = _top_representatives(representatives, k + 1, block_size)
    match_lists = top_matches.groupBy("hub", "prefix").agg(
        collect_list("other").alias("others")
    )
    candidates = join_summary(hub_members, match_lists, ["hub", "prefix"])
    return candidates.selectExpr("item", "explode(others) AS other").where(
        "item != other"
    )


def _top_representatives(
    representatives: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return the top ``k`` representatives by shared bits per ``hub`` and ``prefix``, as ``other``.

    A few of the densest masks give each prefix a lower bound, ``floor``, on its k-th best score.
    Representatives with fewer set bits are pruned. The rest are joined in blocks of about
    ``block_size`` rows per side. The densest masks and the block counts are bounded in size by the
    mask width, so both can be broadcast.
    """
    prefixes = representatives.where("place = 1").select("hub", "prefix")
    candidates = representatives.selectExpr(
        "hub", "prefix AS other_prefix", "item AS other", "bit_count(prefix) AS bits"
    )
    score = expr("bit_count(prefix & other_prefix)")
    densest_masks = top_per_group(
        candidates, ["hub"], [desc("bits"), "other"], CHAMPIONS
    )
    kth_score = get(sort_array(collect_list(score), asc=False), k - 1)
    lower_bounds = (
        prefixes.join(broadcast(densest_masks), "hub")
        .groupBy("hub", "prefix")
        .agg(coalesce(kth_score, lit(0)).alias("floor"))
    )
    block_count_expr = expr(f"count(*) div {block_size} + 1")
    block_counts = broadcast(
        candidates.groupBy("hub", "bits")
        .agg(block_count_expr.alias("rows"))
        .join(prefixes.groupBy("hub").agg(block_count_expr.alias("columns")), "hub")
    )
    left = (
        lower_bounds.join(block_counts, "hub")
        .where("bits >= floor")
        .selectExpr(
            "*",
            "pmod(xxhash64(prefix), columns) AS across",
            "explode(sequence(0, rows - 1)) AS down",
        )
    )
    right = candidates.join(block_counts, ["hub", "bits"]).selectExpr(
        "*",
        "explode(sequence(0, columns - 1)) AS across",
        "pmod(xxhash64(other), rows) AS down",
    )
    # The join output is far larger than its inputs, so prevent AQE from coalescing partitions.
    num_partitions = representatives.sparkSession.sparkContext.defaultParallelism
    join_keys = ["hub", "bits", "across", "down"]
    pairs = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )
    eligible_pairs = pairs.where(score >= col("floor"))
    return top_per_group(eligible_pairs, ["hub", "prefix"], [-score, "other"], k)


def _join_item_stats(pairs: DataFrame, items: DataFrame) -> DataFrame:
    other_items = items.toDF("other", "other_owners", "other_mask")
    return join_summary(join_summary(pairs, items, ["item"]), other_items, ["other"])


def _rank(scored_pairs: DataFrame, k: int) -> DataFrame:
    return top_per_group(scored_pairs, ["item"], [desc("shared"), "other"], k)
