"""Detect credentials and distinguish live secrets from widely copied examples.

Regex patterns find candidates. A real credential belongs to one owner, while a sample key from
documentation appears under many, so distinct repositories and owners are counted per candidate hash
across the corpus. Only hashes and offsets are shuffled or returned, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from feedhouse.llm.batches import apply_text_udf
from feedhouse.llm.documents import workspace
from feedhouse.operators.joins import join_summary
from feedhouse.storage import materialize


class Detector(NamedTuple):
    """A regex that captures a secret. Captures shorter than ``min_length`` are discarded."""

    kind: str
    pattern: str
    min_length: int = 1


# Matches from these detectors are always reported, with their verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", r"([0-9a-f]{24,})"),
)

# Matches from these detectors are reported only if they look live and no earlier one found them.
EXTRA_DETECTORS = (
    Detector("private_key", r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{40,}+)-----END"),
    Detector("vendor", r"((?:gh[opsur]_|glpat-|xox[abprs]-|sk_live_|AIza)[\w-]{20,})"),
    Detector("web_token", r"(eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,})"),
    Detector("bearer", r"Bearer +([\w.~+/=-]{20,})"),
    Detector("url_password", r"://[^\s/:@]++:([^\s/@]++)@", min_length=6),
)

# A candidate is an example if it has this many owners, or multiple owners and this many repos.
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 50
MIN_ENTROPY_BITS = 2.5

_DETECTORS = [
    (detector, re.compile(detector.pattern, re.ASCII))
    for detector in (*BASE_DETECTORS, *EXTRA_DETECTORS)
]
_PLACEHOLDER = re.compile(
    "(?i)example|sample|dummy|changeme|placeholder|password|your|xxxx|123456"
)


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = EXAMPLE_OWNERS,
    min_example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by position, then by detector order.

    A finding contains its ``kind``, ``start`` and exclusive ``end`` offsets in code points, the
    secret's ``digest``, the number of ``repositories`` and ``owners`` it appears under, and a
    ``verdict``:

    - ``example``: has at least ``min_example_owners`` owners, or multiple owners and at least
      ``min_example_repositories`` repositories;
    - ``placeholder``: not an example, but has low entropy or contains a word like "changeme";
    - ``live``: everything else.

    ``match_start`` is the offset of the full match. For an assignment, that is the key name.

    ``repository_col`` and ``owner_col`` name columns of ``docs``. Repositories are scoped by owner,
    and null counts as a distinct value in both columns. Duplicate rows do not affect either count.
    A null or empty text has no findings.
    """
    spark = docs.sparkSession
    fields = """start: int, detector: int, end: int, kind: string, digest: string, random: boolean,
                match_start: int"""
    matches = apply_text_udf(
        spark, find_candidates, f"array<struct<{fields}>>", col("text")
    )
    with workspace(spark) as staging:
        # Materialize so the generated row ids are stable regardless of task scheduling or retries.
        scanned = staging.keep(
            docs.select(
                monotonically_increasing_id().alias("row"),
                "doc_id",
                col(repository_col).alias("repository"),
                col(owner_col).alias("owner"),
                matches.alias("candidates"),
            )
        )
        candidates = scanned.select("row", "repository", "owner", inline("candidates"))
        digest_repos = candidates.select("digest", "owner", "repository").distinct()
        digest_counts = (
            digest_repos.groupBy("digest", "owner")
            .count()
            .groupBy("digest")
            .agg(F.sum("count").alias("repositories"), F.count("*").alias("owners"))
        )
        is_example = (col("owners") >= min_example_owners) | (
            (col("owners") > 1) & (col("repositories") >= min_example_repositories)
        )
        verdict = (
            when(is_example, "example")
            .when(col("random"), "live")
            .otherwise("placeholder")
        )
        classified = join_summary(candidates, digest_counts, ["digest"]).withColumn(
            "verdict", verdict
        )
        finding = struct(
            "start",
            "detector",
            "end",
            "kind",
            "digest",
            "repositories",
            "owners",
            "verdict",
            "match_start",
        )
        sorted_findings = sort_array(collect_list(finding))
        output_findings = transform(sorted_findings, lambda x: x.dropFields("detector"))
        findings = (
            classified.where(f"detector < {len(BASE_DETECTORS)} OR verdict = 'live'")
            .groupBy("row")
            .agg(output_findings.alias("findings"))
        )
        joined = scanned.join(findings, "row", "left")
        findings_or_empty = coalesce("findings", array()).alias("findings")
        return materialize(joined.select("doc_id", findings_or_empty))


def find_candidates(data: bytes) -> list[tuple]:
    text = data.decode("utf-8", "replace")
    candidates = []
    seen_spans = set()
    for detector_index, (detector, pattern) in enumerate(_DETECTORS):
        for match in pattern.finditer(text):
            secret, (start, end) = match[1], match.span(1)
            if len(secret) < detector.min_length:
                continue
            if detector in BASE_DETECTORS or (start, end) not in seen_spans:
                seen_spans.add((start, end))
                digest = hashlib.sha256(secret.encode()).hexdigest()
                is_random = _looks_random(secret)
                candidates.append(
                    (
                        start,
                        detector_index,
                        end,
                        detector.kind,
                        digest,
                        is_random,
                        match.start(),
                    )
                )
    return candidates


def _looks_random(secret: str) -> bool:
    probabilities = [count / len(secret) for count in Counter(secret).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_ENTROPY_BITS and not _PLACEHOLDER.search(secret)
