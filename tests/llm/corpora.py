"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from feedhouse.llm.documents import SCHEMAS

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ña".split()

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = (
    "row document size origin draw rate copies copy member fingerprint leader count lines removed "
    "hash key item coded reading hits score toxic votes measures findings matches words training"
).split()


def generate_prose(seed: int, num_words: int, per_line: int = 25) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    lines = (
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )
    return "\n".join(f"{line.capitalize()}." for line in lines)


# Covers nulls in every column, empty, blank and very long texts, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (1, generate_prose(1, 120), "a"),
    (1, generate_prose(1, 120), "a"),
    (2, generate_prose(2, 80), "b"),
    (2, generate_prose(3, 60), None),
    (3, None, "b"),
    (4, "", None),
    (5, " \t\r\n\x0b\x0c\n", "c"),
    (None, generate_prose(4, 70), "a"),
    (None, None, None),
    (-7, "One", "é"),
    (2**62, "İİ ǅ 😀😀 a\xa0b \x00 x\x1cy 日本語の文。\r\nÉcole ÉCOLE", "B"),
    (8, generate_prose(1, 120), "c"),
    (9, f"{generate_prose(5, 40_000)}\n{'z' * 50_000}", "a"),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    full_rows = [
        (
            doc_id,
            text,
            None,
            source[0] if source else "web",
            None if text is None else len(text),
        )
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(full_rows, SCHEMAS["documents"]).coalesce(2)


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    extra_columns = {name: lit("mine") for name in CLASHING_COLUMN_NAMES}
    return docs_df.withColumns(extra_columns | {"a.b": create_map(lit(1), lit(2))})


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]
