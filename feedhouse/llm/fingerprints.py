"""Locality-sensitive text fingerprints based on TLSH (Oliver, Cheng and Chen, 2013).

Byte triplets are hashed into buckets, and the digest encodes the quartile of each bucket's count.
Computing a digest requires no shuffle, and comparing digests uses only built-in expressions.

A digest has 70 hex digits: a checksum (2), the log of the length (2), the first and second
quartiles in sixteenths of the third (1 each), and two bits for each of 128 buckets (64).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Mapping
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    col,
    conv,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    shiftright,
    substring,
    when,
    zip_with,
)

from feedhouse.llm.batches import apply_text_udf

WINDOW = 5
BUCKET_BITS = 7
LENGTH_STEP = 1.3

# Unrelated texts have a distance of about 200. Distances above this cap add no information.
MAX_DIFFERENCE = 300

_BUCKETS = 2**BUCKET_BITS
_BYTES_AT_ONCE = 2**16

# Digest fields as (one-based position, width in hex digits).
_HEADER_FIELDS = [(3, 2), (5, 1), (6, 1)]
_BUCKET_FIELDS = [(start, 8) for start in range(7, 7 + _BUCKETS // 2, 8)]

# A triplet is the last byte of a sliding window plus two earlier bytes, given here by their lag.
_FIRST, _SECOND = np.array(list(combinations(range(1, WINDOW), 2))).T
_SALTS = np.arange(1, len(_FIRST) + 1, dtype=np.uint32)[:, None] << 24


def add_fingerprints(
    docs: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``fingerprint`` of ``text``, or one per ``columns`` entry (output name to text column).

    Fingerprints are deterministic and never null. A null or empty text yields all zeros.
    Texts under about 50 bytes leave most buckets empty, so their fingerprints tend to be similar.
    """
    return docs.withColumns(
        {
            output_col: apply_text_udf(
                docs.sparkSession, digest, "string", col(input_col)
            )
            for output_col, input_col in (columns or {"fingerprint": "text"}).items()
        }
    )


def digest(data: bytes) -> str:
    counts = bucket_counts(data)
    quartiles = np.sort(counts)[_BUCKETS // 4 - 1 :: _BUCKETS // 4][:3]
    codes = np.searchsorted(quartiles, counts).reshape(-1, 4) @ (64, 16, 4, 1)
    q1_ratio, q2_ratio = np.minimum(16 * quartiles[:2] // max(quartiles[2], 1), 15)
    log_length = math.ceil(math.log(len(data) + 1, LENGTH_STEP))
    return bytes(
        [zlib.crc32(data) % 256, log_length, 16 * q1_ratio + q2_ratio, *codes.tolist()]
    ).hex()


def bucket_counts(data: bytes) -> np.ndarray:
    """Count the triplets in each hash bucket. The input is left-padded with zero bytes."""
    padded = np.frombuffer(bytes(WINDOW - 1) + data, np.uint8)
    counts = np.zeros(_BUCKETS, np.int64)
    for start in range(0, len(data), _BYTES_AT_ONCE):
        block = padded[start : start + _BYTES_AT_ONCE + WINDOW - 1].astype(np.uint32)
        lagged = np.array(
            [block[WINDOW - 1 - lag : len(block) - lag] for lag in range(WINDOW)]
        )
        hashes = (
            _SALTS | lagged[0] << 16 | lagged[_FIRST] << 8 | lagged[_SECOND]
        ) * 0x9E3779B1
        hashes = (hashes ^ hashes >> 15) * 0x85EBCA77
        counts += np.bincount(
            (hashes >> (32 - BUCKET_BITS)).ravel(), minlength=_BUCKETS
        )
    return counts


def difference(a: Column, b: Column) -> Column:
    """Return the distance between two digests (0 to ``MAX_DIFFERENCE``), or null if either is null.

    Each bucket adds the distance between its quartile codes, or 6 if they are at opposite extremes.
    Each header field adds 1 for the first unit of difference and 12 for each additional unit.
    """

    def sum_distances(fields: list[tuple[int, int]], distance_fn: Callable) -> Column:
        field_values = (
            array(
                *(
                    conv(substring(side, *field), 16, 10).cast("long")
                    for field in fields
                )
            )
            for side in (a, b)
        )
        return aggregate(
            zip_with(*field_values, distance_fn), expr("0L"), lambda x, y: x + y
        )

    checksum_penalty = (substring(a, 1, 2) != substring(b, 1, 2)).cast("long")
    score = (
        checksum_penalty
        + sum_distances(_HEADER_FIELDS, _step_penalty)
        + sum_distances(_BUCKET_FIELDS, _quartile_distances)
    )
    return when(isnotnull(a) & isnotnull(b), least(score, lit(MAX_DIFFERENCE)))


def fingerprint_similarity(a: Column, b: Column) -> Column:
    """Convert ``difference`` to a similarity: 1 for equal digests, 0 at the maximum distance."""
    return 1 - difference(a, b) / MAX_DIFFERENCE


def _step_penalty(x: Column, y: Column) -> Column:
    return greatest(F.abs(x - y), 12 * F.abs(x - y) - 11)


def _quartile_distances(x: Column, y: Column) -> Column:
    """Sum the distances across 16 buckets packed as two bits each."""
    low_diff, high_diff = (
        shiftright(x.bitwiseXOR(y), bit).bitwiseAND(0x55555555) for bit in (0, 1)
    )
    extreme_mask = bitwise_not(x.bitwiseXOR(shiftright(x, 1)))
    two_apart_mask = high_diff.bitwiseAND(bitwise_not(low_diff))
    opposite_mask = high_diff.bitwiseAND(low_diff).bitwiseAND(extreme_mask)
    return (
        bit_count(low_diff)
        + 2 * bit_count(two_apart_mask)
        + 5 * bit_count(opposite_mask)
    )
