"""Pipeline that converts raw documents into token ids for training.

Filters toxic documents, deduplicates lines, then removes near-duplicate documents. The result is
resampled to the target source weights and tokenized. Each stage takes (spark, docs, data
directory), and all but the last preserve the input columns. See ``feedhouse.llm`` for the handling
of nulls, empty and very long texts, duplicate rows, empty tables and extra columns.

Usage: spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from feedhouse import build_session
from feedhouse.llm import bpe, jobs, line_dedup, mixing, simhash, toxicity
from feedhouse.llm.documents import pack, read_corpus, unpack
from feedhouse.storage import Staging, tidy


@tidy
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on ``sf_dir`` labels. Keep null and empty text."""
    return toxicity.drop_toxic(docs, jobs.toxicity_model(spark, sf_dir))


@tidy
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    No rows are dropped and null text stays null. The next stage deduplicates texts left empty.
    """
    deduped = line_dedup.dedup_lines(pack(docs, col("doc_id"), col("text")))
    return unpack(
        deduped, {"text": col("text"), "n_chars": length("text").cast("long")}
    )


@tidy
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id per SimHash group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


@tidy
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to source weights that cycle through 1, 2, 3, with the null source last.

    Each row is sampled zero to three times. Copies keep their ``doc_id``.
    """
    weights = mixing.cycling_weights(docs, jobs.SOURCE_WEIGHTS)
    packed = pack(docs, col("doc_id"), col("source"), col("text"))
    return unpack(mixing.mix_sources(packed, weights), {})


@tidy
def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ``ids`` and flag lossless round trips. Null text has no tokens."""
    return bpe.round_trip(docs.select("doc_id", "lang", "source", "text")).selectExpr(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "ids",
        "decoded = coalesce(text, '') AS lossless",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode_decode", tokenize),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor recomputes at most one stage. A checkpoint is deleted once the next one is
    written.
    """
    docs = read_corpus(spark, sf_dir)
    previous_staging = Staging(spark)
    for _, stage in STAGES:
        with previous_staging:
            current_staging = Staging(spark)
            docs = current_staging.keep(stage(spark, docs, sf_dir))
        previous_staging = current_staging
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a documents table into token ids."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
