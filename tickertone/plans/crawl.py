"""Queries over the crawled list pages."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.crawl import ingest_pages, log_sightings, read_sightings_log
from tickertone.jobs.index import run_chain
from tickertone.jobs.scoring import numbered_results
from tickertone.modes import run
from tickertone.operators.joins import Watchlist
from tickertone.operators.pages import (
    audit_entries,
    crawl_gaps,
    page_entries,
    sightings,
    summarise_authors,
)
from tickertone.operators.scoring import Scorer
from tickertone.operators.segmentation import Segmenter, count_words
from tickertone.runtime import ensure_min_partitions
from tickertone.sources.tables import ParquetTableSource
from tickertone.sources.workspace import Workspace


def ingest_board_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the crawl job and return the stored posts of watchlist boards, segmented and deduplicated per crawl date."""
    tables = ParquetTableSource(spark, data_dir)
    workspace = Workspace.fresh(spark)
    segmenter = Segmenter(count_words(tables["corpus"]))
    ingest_pages(
        ensure_min_partitions(tables["board_pages"]),
        Watchlist(tables["watchlist"]),
        segmenter,
        workspace,
    )
    return workspace.daily_posts.read().drop("seq")


def pages_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline: ingest crawled pages, store posts and results, and build the smoothed index."""
    tables = ParquetTableSource(spark, data_dir)
    return run_chain(
        ensure_min_partitions(tables["board_pages"]),
        tables["quotes"],
        Watchlist(tables["watchlist"]),
        Segmenter(count_words(tables["corpus"])),
        Scorer(tables["saved_model"]),
        Workspace.fresh(spark),
        run_id="all-pages",
    )


def run_ingest_then_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and analyze with an existing model and no corpus; return results numbered per stock in arrival order."""
    workspace = Workspace.fresh(spark)
    run(spark, "ingest", data_dir, workspace.folder, use_dictionary=False)
    run(
        spark,
        "analyze",
        data_dir,
        workspace.folder,
        model_dir=data_dir,
        use_history=False,
        use_input_posts=False,
    )
    return numbered_results(workspace)


def archive_page_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every occurrence of a post on any page, with its author, to the JSON Lines log and read it back."""
    workspace = Workspace.fresh(spark)
    log_sightings(sightings(_entries(spark, data_dir)), workspace)
    post_cols = ["post_id", "title", "author_url", "author_name", "created_time"]
    return read_sightings_log(workspace).select(
        "page_id", "entry_no", "stock_id", *post_cols
    )


def audit_page_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's skipped entries by reason. A spike in one count suggests a failed fetch or a layout change."""
    return audit_entries(_entries(spark, data_dir))


def find_crawl_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new posts on each page. If all of them are new, the board is not crawled often enough."""
    return crawl_gaps(sightings(_entries(spark, data_dir)))


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts and boards per author, to identify authors who could bias the index."""
    return summarise_authors(sightings(_entries(spark, data_dir)))


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_entries(
        ensure_min_partitions(ParquetTableSource(spark, data_dir)["board_pages"])
    )
