"""Tests for partition sizing in the TF-IDF computation."""

from pyspark.sql import functions as F

from tickertone.operators.joins import LookupTable
from tickertone.operators.tfidf import compute_tfidf


def test_tokens_per_partition_are_bounded_for_highly_compressible_input(spark):
    documents_df = spark.range(4000).selectExpr(
        "id", "array_repeat(string(id % 3), 1000) AS tokens"
    )
    vocabulary = LookupTable(
        spark.range(3).selectExpr("string(id) AS term", "2D AS idf"), "term"
    )
    weights_df = compute_tfidf(
        documents_df, F.col("tokens"), ["id"], vocabulary
    ).filter("weight = 1")
    tokens_per_partition = [
        n_tokens
        for _, n_tokens in weights_df.groupBy(F.spark_partition_id())
        .sum("term_count")
        .collect()
    ]
    assert (
        sum(tokens_per_partition) == 4_000_000 and max(tokens_per_partition) < 650_000
    )
