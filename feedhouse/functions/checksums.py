"""A file checksum that tasks can compute in chunks, independent of the chunk boundaries."""

from __future__ import annotations

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

# SQL aggregate that combines chunk checksums into a file checksum.
COMBINED_CHECKSUM_SQL = (
    "CAST(pmod(sum(CAST(checksum AS decimal(28))), 9223372036854775808BD) AS bigint)"
)


def checksum(data: bytes, offset: int = 0) -> int:
    """Sum the chunk's length and its 32-bit words weighted by position hash, mod ``2**63``."""
    words = np.frombuffer(
        bytes(offset % 4) + data + bytes(-(offset + len(data)) % 4), "<u4"
    )
    hashes = (
        np.arange(offset // 4 + 1, offset // 4 + 1 + len(words), dtype=np.uint64)
        * _STEP
    )
    hashes = (hashes ^ hashes >> 30) * _FIRST
    hashes = (hashes ^ hashes >> 27) * _SECOND
    return (int(((hashes ^ hashes >> 31 | 1) * words).sum()) + len(data)) % 2**63
