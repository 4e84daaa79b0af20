import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, sort_array
from feedhouse.llm.mixing import allocate_copies, cycling_weights, mix_sources
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support.checks import (
    NO_BROADCAST,
    assert_rows,
    get_final_plan,
    collect_rows,
    settings,
)


def make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    source_expr = "if(id < 100, 'a', if(id < 1400, 'b', if(id < 9000, 'c', 'd')))"
    docs_df = spark.range(10_000).selectExpr("id AS doc_id", f"{source_expr} AS source")
    weights_df = make_weights_df(spark, a=2, b=1, c=1)
    allocated_df = allocate_copies(docs_df, weights_df, size=lit(1))
    totals_df = allocated_df.groupBy("source", "target").agg(
        F.sum("copies").alias("taken"),
        sort_array(collect_set("copies")).alias("copies"),
    )
    a, b, c, d = totals_df.orderBy("source").collect()
    # Source b starts below its cap and exceeds it after receiving its share of a's excess.
    assert [row.target for row in (a, b, c, d)] == pytest.approx([300, 3900, 5800, 0])
    assert [row.copies for row in (a, b, c, d)] == [[3], [3], [0, 1], [0]]
    assert c.taken == pytest.approx(c.target, rel=0.03)
    assert "Python" not in get_final_plan(allocated_df)
    with settings(spark, NO_BROADCAST):
        assert_rows(
            allocate_copies(docs_df.repartition(3), weights_df, size=lit(1)),
            collect_rows(allocated_df),
        )


def test_upsampling_edge_case_rows_preserves_all_columns(odd_docs):
    weights_df = cycling_weights(odd_docs, (1, 2, 3))
    assert_rows(weights_df, zip(["B", "a", "b", "c", "é", None], [1, 2, 3, 1, 2, 3]))
    mixed_df = mix_sources(odd_docs, weights_df, share=100)
    assert mixed_df.columns == odd_docs.columns
    assert_rows(
        mixed_df.select("doc_id", "text", "source", "copy", "size", "row"),
        [(*row, copy, "mine", "mine") for row in EDGE_CASE_ROWS for copy in (1, 2, 3)],
    )


def test_mix_sources_handles_empty_input(spark, no_docs):
    assert mix_sources(no_docs, make_weights_df(spark, a=1)).isEmpty()
