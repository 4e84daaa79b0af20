"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing.

Texts are read once. Later steps operate on distinct 64-bit fingerprints, so a group of exact
duplicates takes a single row regardless of its size.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_digest

from feedhouse.llm.batches import apply_text_udf
from feedhouse.llm.documents import document_key, pack, unpack, workspace
from feedhouse.operators.components import connected_components
from feedhouse.operators.joins import join_summary
from feedhouse.storage import Staging, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Buckets up to this size are compared pairwise. Larger ones use a meet-in-the-middle search.
MAX_BUCKET_SIZE = 32


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and ``group_size``.

    Fingerprints are formatted as 16 hex digits. Documents are linked if the Hamming distance
    between their fingerprints is at most ``max_distance``, with no false negatives.
    ``component_id`` is the lowest id in the connected component, or null if all its ids are null.
    Texts without words all have fingerprint zero and are therefore grouped together.
    """
    with workspace(docs.sparkSession) as staging:
        members = docs.select(col("doc_id").alias("member"), "text")
        grouped = _assign_groups(
            staging, members, shingle_words, max_distance, max_bucket_size
        )
        return materialize(
            grouped.select(
                col("member").alias("doc_id"),
                lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                col("leader").alias("component_id"),
                "group_size",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the one with the lowest id, per group of ``near_duplicate_groups``.

    Ties on id are broken by hashes of the text and of the remaining columns.
    """
    metadata_json = to_json(struct("*").dropFields("text"))
    packed = pack(
        docs,
        struct(document_key(), xxhash64(metadata_json).alias("rest")).alias("member"),
    )
    with workspace(docs.sparkSession) as staging:
        members = packed.select("member", "row.text")
        grouped = _assign_groups(
            staging, members, shingle_words, max_distance, MAX_BUCKET_SIZE
        )
        representatives = materialize(
            grouped.where("member = leader").groupBy("member").count()
        )
    deduped = packed.join(representatives.where("count = 1"), "member", "left_semi")
    duplicate_keys = representatives.where("count > 1")
    if not duplicate_keys.isEmpty():
        deduped = deduped.union(
            packed.join(duplicate_keys, "member", "left_semi").dropDuplicates(
                ["member"]
            )
        )
    return unpack(deduped, {})


def simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in more than half of the shingle hashes.

    Shingles are space-joined word n-grams with ASCII letters lowercased. Repeated shingles count
    each time. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    words = data.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority), "big", signed=True)


def covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks such that any ``radius`` bits are all zero in at least one mask.

    Each bit is labeled with a non-zero binary vector of length ``radius + 1``. Each such vector
    defines a mask that selects the bits whose label has an odd dot product with it. The labels of
    ``radius`` bits cannot span the whole space, so some vector has an even dot product with all
    of them.
    """
    if not 0 <= radius <= 5:
        raise ValueError("64-bit fingerprints can be searched within 0 to 5 bits")
    vectors = range(1, 2 ** (radius + 1))
    labels = [vectors[bit % len(vectors)] for bit in range(64)]
    mask_bits = [
        [(label & vector).bit_count() % 2 for label in labels] for vector in vectors
    ]
    return [int.from_bytes(np.packbits(bits), "big", signed=True) for bits in mask_bits]


def spanning_edges(
    staging: Staging,
    fingerprints: DataFrame,
    radius: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct fingerprints.

    The edges yield the same connected components as linking every pair within ``radius``.
    """
    masks = array(*(lit(mask).cast("long") for mask in covering_masks(radius)))
    entries = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    entries = entries.selectExpr("*", "xxhash64(mask, fingerprint & mask) AS bucket")
    bucket_sizes = entries.groupBy("bucket").count().where("count > 1")
    candidates = staging.keep(join_summary(entries, bucket_sizes, ["bucket"]))
    pairwise_edges = _link_pairwise(
        candidates.where(col("count") <= max_bucket_size), radius
    )
    return pairwise_edges.union(
        _link_meet_in_the_middle(
            candidates.where(col("count") > max_bucket_size), radius
        )
    ).distinct()


def _link_pairwise(entries: DataFrame, radius: int) -> DataFrame:
    buckets = entries.groupBy("bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    return buckets.selectExpr("members", "explode(members) AS a").selectExpr(
        "a",
        f"explode(filter(members, b -> b < a AND bit_count(a ^ b) <= {radius})) AS b",
    )


def _link_meet_in_the_middle(entries: DataFrame, radius: int) -> DataFrame:
    """Link the fingerprints in oversized buckets with work linear in their number.

    Each fingerprint is expanded into variants by flipping up to ``ceil(radius / 2)`` of its
    masked-out bits. A fingerprint within ``floor(radius / 2)`` flips of a variant is within
    ``radius`` of all others that share the variant, so linking them to one such hub replaces all
    pairwise edges among them.
    """
    variants = entries.selectExpr(
        "fingerprint", "mask", "fingerprint AS point", "-1 AS bit"
    )
    for _ in range((radius + 1) // 2):
        # Flip bits in ascending order. Bit 64 is a sentinel for no further flips.
        is_masked_out = "if(i < 64, getbit(mask, i), 0) = 0"
        candidate_bits = (
            f"filter(sequence(least(bit + 1, 64), 64), i -> {is_masked_out})"
        )
        variants = variants.withColumn("bit", explode(expr(candidate_bits)))
        variants = variants.withColumn(
            "point", expr("point ^ if(bit < 64, shiftleft(1L, bit), 0L)")
        )
    hubs = variants.where(f"bit_count(point ^ fingerprint) <= {radius // 2}").groupBy(
        "point"
    )
    joined = join_summary(
        variants, hubs.agg(F.min("fingerprint").alias("host")), ["point"]
    )
    return joined.where("fingerprint != host").selectExpr(
        "fingerprint AS a", "host AS b"
    )


def _assign_groups(
    staging: Staging,
    members: DataFrame,
    shingle_words: int,
    radius: int,
    max_bucket_size: int,
) -> DataFrame:
    """Return each ``member`` with its ``fingerprint``, ``group_size`` and ``leader``.

    ``leader`` is the lowest ``member`` in the group.
    """
    simhash_fn = partial(simhash, shingle_words=shingle_words)
    fingerprint = apply_text_udf(
        members.sparkSession, simhash_fn, "bigint", col("text")
    )
    fingerprinted = staging.keep(
        members.select("member", fingerprint.alias("fingerprint"))
    )
    distinct_fingerprints = staging.keep(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("member").alias("leader"), count("*").alias("n")
        )
    )
    components = connected_components(
        spanning_edges(staging, distinct_fingerprints, radius, max_bucket_size)
    )
    assignments = distinct_fingerprints.join(
        components, col("fingerprint") == col("node"), "left"
    ).select(
        "fingerprint",
        "leader",
        "n",
        coalesce("component", "fingerprint").alias("component"),
    )
    groups = assignments.groupBy("component").agg(
        F.min("leader").alias("leader"), F.sum("n").alias("group_size")
    )
    fingerprint_groups = join_summary(
        assignments.select("fingerprint", "component"), groups, ["component"]
    )
    return join_summary(fingerprinted, fingerprint_groups, ["fingerprint"])
