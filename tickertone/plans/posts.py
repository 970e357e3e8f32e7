"""Queries that clean, validate and organise posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.text import has_chinese
from tickertone.jobs.crawl import clean_files, quarantine_posts
from tickertone.jobs.publishing import export_results, exported_records
from tickertone.jobs.scoring import remove_repeats
from tickertone.operators.joins import Watchlist
from tickertone.operators.posts import (
    correct_years,
    deduplicate_posts,
    get_latest_crawl_date,
    build_readiness_report,
)
from tickertone.sources.tables import ParquetTableSource
from tickertone.sources.workspace import Workspace


def clean_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the daily CSV files, dropping duplicate posts and lines with extra fields; return the remaining rows."""
    cleaned = clean_files(
        ParquetTableSource(spark, data_dir)["post_lines"], Workspace.fresh(spark)
    )
    return cleaned.select(
        "seq", "stock_id", "crawl_date", "post_id", "created_time", "title"
    )


def validate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid posts, and return every post's parsed timestamp and first validation error, if any."""
    validated = quarantine_posts(
        ParquetTableSource(spark, data_dir)["posts"], Workspace.fresh(spark)
    )
    return validated.select("seq", "stock_id", "created_time", "status")


def correct_post_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts with valid timestamps, subtracting a year from those dated after their crawl date."""
    corrected = correct_years(ParquetTableSource(spark, data_dir)["posts"])
    return corrected.select(
        "seq", "stock_id", "post_id", "crawl_date", "created_time", "corrected"
    )


def store_posts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all posts by crawl date and stock, then read back only the latest crawl date for watchlist stocks."""
    tables = ParquetTableSource(spark, data_dir)
    store = Workspace.fresh(spark).daily_posts
    posts = tables["posts"]
    store.append(posts)
    latest_posts = store.read().filter(
        F.col("crawl_date") == F.lit(get_latest_crawl_date(posts))
    )
    return Watchlist(tables["watchlist"]).filter(latest_posts).select(posts.columns)


def dedup_posts_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts across daily files, keeping the first row and adding occurrence count and last crawl date."""
    return deduplicate_posts(ParquetTableSource(spark, data_dir)["posts"]).select(
        "seq",
        "stock_id",
        "post_id",
        "crawl_date",
        "created_time",
        "title",
        "n_sightings",
        "last_crawl_date",
    )


def clean_results_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the results store, keeping each post's first label, and return its contents."""
    history = ParquetTableSource(spark, data_dir)["scored_posts"]
    return remove_repeats(Workspace.fresh(spark, history)).select(history.columns)


def export_results_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the results as one plain CSV file per stock for downstream tools, and return the exported records."""
    workspace = Workspace.fresh(
        spark, ParquetTableSource(spark, data_dir)["scored_posts"]
    )
    return exported_records(spark, export_results(workspace))


def flag_chinese_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag titles containing Chinese characters, to distinguish real posts from symbols and non-Chinese text."""
    posts = ParquetTableSource(spark, data_dir)["posts"]
    return posts.select("seq", "stock_id", has_chinese("title").alias("has_chinese"))


def watchlist_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each watchlist stock's available inputs and pending post count, as a check before the daily run."""
    tables = ParquetTableSource(spark, data_dir)
    return build_readiness_report(
        tables["watchlist"],
        tables["board_pages"],
        tables["posts"],
        tables["scored_posts"],
        tables["quotes"],
    )
