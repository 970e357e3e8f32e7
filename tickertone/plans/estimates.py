"""Approximate queries that accept a bounded error in exchange for a much cheaper pass over a large history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.statistics import polarity_counts, simple_bullishness
from tickertone.operators.estimates import (
    estimate_decision_quantiles,
    estimate_distinct_posts,
    estimate_frequent_terms,
    sample_per_day,
)
from tickertone.operators.index import with_post_date
from tickertone.operators.posts import drop_missing
from tickertone.operators.scoring import Scorer
from tickertone.sources.tables import ParquetTableSource


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct posts crawled per stock and month, and in total, without deduplicating."""
    return estimate_distinct_posts(
        drop_missing(ParquetTableSource(spark, data_dir)["posts"], "post_id")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that make up at least 0.1% of all bullish or all bearish text, with approximate counts."""
    return estimate_frequent_terms(ParquetTableSource(spark, data_dir)["scored_posts"])


def approx_decision_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the model's decision values per crawl date, which reveal drift earlier than the index."""
    tables = ParquetTableSource(spark, data_dir)
    scored = Scorer(tables["saved_model"]).score_titles(
        drop_missing(tables["posts"], "title"), ["seq"]
    )
    return estimate_decision_quantiles(scored)


def sampled_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily market bullishness by scoring a sample of 400 posts per day with the saved model."""
    tables = ParquetTableSource(spark, data_dir)
    posts = (
        with_post_date(tables["scored_posts"])
        .filter("title IS NOT NULL")
        .select("seq", "post_date", "title")
    )
    scored = Scorer(tables["saved_model"]).score_titles(sample_per_day(posts), ["seq"])
    return scored.groupBy("post_date", "n_posts").agg(
        F.count("*").alias("n_sampled"),
        simple_bullishness(*polarity_counts()).alias("bi_simple"),
    )
