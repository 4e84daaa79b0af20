"""Tests for the corpus pipeline. The toxic text here is synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from feedhouse.llm.bpe import decode_ids
from feedhouse.llm.documents import SCHEMAS
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_prose
from tests.support.checks import collect_rows


def write_corpus(spark, corpus_dir, rows, labels=()):
    make_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    spark.createDataFrame(labels, SCHEMAS["labels"]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    footer = "Subscribe to our newsletter today."
    long_line = generate_prose(4, 3000, per_line=3000)
    rows = [
        (1, f"{generate_prose(1, 40)} You stupid idiot, you moron.", "a"),
        (2, f"{generate_prose(2, 100)}\n{footer}", "b"),
        (3, f"{footer.replace('.', '!!')}\n{generate_prose(3, 100)}", "b"),
        (4, long_line, "c"),
        (5, long_line.replace(" ", "  "), "c"),
        *((doc_id, generate_prose(doc_id, 2000), "a") for doc_id in range(10, 20)),
    ]
    result_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [(1, 1, 1), (2, 1, 0)])
    )
    test_cases_df = decode_ids(result_df).where("doc_id < 10")
    row_counts = Counter(
        collect_rows(test_cases_df.select("doc_id", "decoded", "lossless"))
    )
    assert row_counts == {
        (2, rows[1][1], True): 3,
        (3, generate_prose(3, 100), True): 3,
        (4, long_line, True): 3,
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, tmp_path, odd_docs, no_docs, name, stage
):
    corpus_dir = write_corpus(spark, tmp_path, [])
    result_df = stage(spark, odd_docs, corpus_dir)
    output_counts = Counter(row.doc_id for row in result_df.collect())
    input_counts = Counter(doc_id for doc_id, *_ in EDGE_CASE_ROWS)
    if name == "simhash_near_dedup":
        assert input_counts - output_counts == Counter([1, 4, 5, 8, None])
    elif name == "mix_sources":
        assert output_counts[-7] == 3 and all(
            output_counts[doc_id] <= 3 * input_counts[doc_id]
            for doc_id in output_counts
        )
    else:
        assert output_counts == input_counts
    assert result_df.columns == odd_docs.columns or stage is corpus_pipeline.tokenize
    assert stage(spark, no_docs, corpus_dir).isEmpty()
