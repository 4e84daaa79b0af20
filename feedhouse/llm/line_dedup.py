"""Corpus-wide line deduplication, by exact match or edit distance.

Uses only built-in functions. Hashing identifies exact duplicates, as well as the few lines that
share a segment with a different line. Only the latter enter the edit-distance join, once per
distinct line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from feedhouse.llm import edit_join
from feedhouse.llm.documents import (
    WORD,
    document_key,
    prefer_hash_joins,
    let,
    pack,
    unpack,
    workspace,
)
from feedhouse.storage import Staging, materialize

MAX_EDITS = 2

# Shorter lines must match exactly: two edits turn "Chapter 10" into "Chapter 21".
MIN_LENGTH = 20


def dedup_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    min_length: int = MIN_LENGTH,
    max_bucket_size: int = edit_join.MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove duplicate lines from each ``text`` and add the ``n_lines`` and ``removed`` columns.

    Lines are split on LF and ordered by ``doc_id``, then by position in the text. A line is removed
    if it equals an earlier line, or if both have at least ``min_length`` characters and are within
    ``max_edits`` of each other. This applies even if the earlier line is itself removed, so no two
    remaining lines are near-duplicates.

    ``removed`` lists each removed line's zero-based ``line_no``, the ``origin_id`` and
    ``origin_line_no`` of the line it duplicates, and their edit distance in ``edits``. ``n_lines``
    is the line count before deduplication.

    No rows are dropped. Lines without words are never removed, null texts stay null, and a text
    that loses all its lines becomes empty. Rows with the same id and text are not deduplicated
    against each other.
    """
    packed = pack(docs, document_key())
    with workspace(docs.sparkSession) as staging, prefer_hash_joins(docs.sparkSession):
        texts = packed.select("document", "row.text")
        duplicates = _find_duplicate_lines(
            staging, texts, max_edits, min_length, max_bucket_size
        )
        removal = struct(
            "place.line_no",
            col("origin.document.doc_id").alias("origin_id"),
            col("origin.line_no").alias("origin_line_no"),
            "edits",
        )
        removals = materialize(
            duplicates.groupBy("place.document").agg(
                sort_array(collect_set(removal)).alias("removed")
            )
        )
    joined = packed.join(removals, "document", "left").withColumn(
        "lines", split("row.text", "\n")
    )
    deduped_text = let(
        col("lines"), lambda lines: _remove_lines(lines, col("removed.line_no"))
    )
    return unpack(
        joined,
        {
            "text": when(isnull("removed"), col("row.text")).otherwise(deduped_text),
            "n_lines": when(col("row.text") != "", size("lines"))
            .otherwise(0)
            .cast("long"),
            "removed": coalesce("removed", array()),
        },
    )


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")


def _find_duplicate_lines(
    staging: Staging,
    texts: DataFrame,
    max_edits: int,
    min_length: int,
    max_bucket_size: int,
) -> DataFrame:
    """Return each duplicate's location (``place``), its original's (``origin``) and ``edits``."""
    lines = texts.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.where(col("line").rlike(WORD)).withColumn("length", length("line"))
    # Use two hashes, since a single 64-bit hash would have collisions across billions of lines.
    digests = staging.keep(
        edit_join.with_probe_keys(lines, max_edits).select(
            xxhash64("line").alias("hash"),
            xxhash64("length", "line").alias("check"),
            struct("document", "line_no").alias("place"),
            when(col("length") >= min_length, col("keys")).alias("keys"),
        )
    )
    occurrences = staging.keep(
        digests.drop("keys").join(_find_duplicate_candidates(staging, digests), "hash")
    )
    distinct_lines = staging.keep(
        occurrences.groupBy("hash", "check", "suspect").agg(
            F.min("place").alias("origin")
        )
    )
    duplicates = occurrences.join(distinct_lines, ["hash", "check"]).where(
        "place != origin"
    )
    # Materialize now: under a union, AQE would not split join partitions skewed by common lines.
    exact_matches = staging.keep(duplicates.selectExpr("place", "origin", "0 AS edits"))

    candidates = _lookup_lines(texts, distinct_lines.where("suspect"))
    pairs = edit_join.find_similar_lines(
        staging, candidates, max_edits, max_bucket_size
    )
    earliest_matches = pairs.groupBy("later").agg(
        F.min(struct("earlier", "edits")).alias("match")
    )
    return exact_matches.union(
        earliest_matches.select("later", "match.earlier", "match.edits")
    )


def _find_duplicate_candidates(staging: Staging, digests: DataFrame) -> DataFrame:
    """Return the ``hash`` of each line that repeats or may be a near-duplicate (``suspect``).

    Most lines are neither. They are filtered out by counting hashes alone and are never sorted.
    """
    collisions = staging.keep(_find_probe_key_collisions(staging, digests)).withColumn(
        "suspect", lit(True)
    )
    occurrences = digests.select("hash", lit(False).alias("suspect")).union(collisions)
    counts = occurrences.groupBy("hash").agg(
        F.max("suspect").alias("suspect"), count("*").alias("n")
    )
    return staging.keep(counts.where("n > 1").drop("n"))


def _find_probe_key_collisions(staging: Staging, digests: DataFrame) -> DataFrame:
    """Return the ``hash`` of each line that shares a probe key with a different line."""
    probes = digests.select("hash", explode("keys").alias("key"))
    keys = probes.groupBy("key").agg((F.min("hash") != F.max("hash")).alias("shared"))
    shared_keys = staging.keep(keys.where("shared").select("key"))
    return probes.join(shared_keys, "key", "left_semi").select("hash")


def _lookup_lines(texts: DataFrame, locations: DataFrame) -> DataFrame:
    """Look up the ``line`` at each ``origin`` in ``locations``, using the origin as ``line_id``."""
    doc_locations = locations.groupBy("origin.document").agg(
        collect_list("origin").alias("places")
    )

    def extract_lines(lines: Column) -> Column:
        return transform(
            "places",
            lambda loc: struct(
                loc.alias("line_id"), lines[loc["line_no"]].alias("line")
            ),
        )

    extracted = texts.join(doc_locations, "document").select(
        inline(let(split("text", "\n"), extract_lines))
    )
    return extracted.distinct()
