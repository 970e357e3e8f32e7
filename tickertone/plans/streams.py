"""Streaming jobs that replay stored tables in arrival order. Each returns the final contents of its output store."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs.scoring import import_history, inserted_posts
from tickertone.operators.joins import Watchlist
from tickertone.operators.scoring import Scorer
from tickertone.operators.segmentation import Segmenter, count_words
from tickertone.operators.sentences import extract_raw_sentences
from tickertone.sources.tables import ParquetTableSource
from tickertone.sources.workspace import Workspace
from tickertone.streaming.index import (
    closed_day_index,
    live_index,
    score_and_index,
    smoothed_index,
)
from tickertone.streaming.posts import (
    drop_recent_repeats,
    extract_posts,
    predict,
    score_posts,
)
from tickertone.streaming.replay import ReplaySource, replay


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deduplicated posts for watchlist stocks from a stream of board pages."""
    tables = ParquetTableSource(spark, data_dir)
    workspace = Workspace.fresh(spark)
    pages_source = ReplaySource(tables["board_pages"], ["page_id"])
    replay(
        [pages_source],
        [extract_posts(pages_source.stream, Watchlist(tables["watchlist"]), workspace)],
    )
    return workspace.first_sightings.read()


def stream_dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of posts, retaining state for only two crawl days."""
    workspace = Workspace.fresh(spark)
    posts_source = ReplaySource(
        ParquetTableSource(spark, data_dir)["posts"], ["crawl_date", "seq"]
    )
    replay([posts_source], [drop_recent_repeats(posts_source.stream, workspace)])
    return workspace.passed_posts.read()


def stream_score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and insert incoming posts that are not yet in the results store, and return the inserted rows."""
    tables = ParquetTableSource(spark, data_dir)
    workspace = Workspace.fresh(spark)
    # Import the history into the store's layout once, so that no micro-batch needs a full scan of it.
    import_history(tables["scored_posts"], workspace)
    posts_source = ReplaySource(tables["posts"], ["seq"])
    replay(
        [posts_source],
        [score_posts(posts_source.stream, Scorer(tables["saved_model"]), workspace)],
    )
    return inserted_posts(workspace).select(
        "stock_id", "post_id", "seq", "created_time", "title", "polarity"
    )


def stream_predict_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment and classify a stream of raw sentences, and return the prediction log."""
    tables = ParquetTableSource(spark, data_dir)
    workspace = Workspace.fresh(spark)
    lines_source = ReplaySource(tables["sentence_lines"], ["line_id"])
    segmenter = Segmenter(count_words(tables["corpus"]))
    scorer = Scorer(tables["saved_model"])
    replay(
        [lines_source],
        [
            predict(
                extract_raw_sentences(lines_source.stream), segmenter, scorer, workspace
            )
        ],
    )
    return workspace.prediction_log.read()


def stream_daily_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily index from a stream of scored posts, updating past days when late data arrives."""
    workspace = Workspace.fresh(spark)
    scored_source = ReplaySource(
        ParquetTableSource(spark, data_dir)["scored_posts"].drop("post_id", "title"),
        ["seq"],
    )
    replay([scored_source], [live_index(scored_source.stream, workspace)])
    return workspace.live_index.read()


def stream_closed_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's final index once, after a one-day grace period for late posts."""
    tables = ParquetTableSource(spark, data_dir)
    workspace = Workspace.fresh(spark)
    posts_source = ReplaySource(tables["posts"], ["crawl_date", "seq"])
    replay(
        [posts_source],
        closed_day_index(posts_source.stream, Scorer(tables["saved_model"]), workspace),
    )
    return workspace.closed_index.read()


def stream_index_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the smoothed trading-day index from streams of scored posts and quotes."""
    tables = ParquetTableSource(spark, data_dir)
    workspace = Workspace.fresh(spark)
    scored_source = ReplaySource(
        tables["scored_posts"].drop("post_id", "title"), ["seq"]
    )
    quotes_source = ReplaySource(
        tables["quotes"].select("stock_id", "trade_date", "close_price")
    )
    replay(
        [scored_source, quotes_source],
        [smoothed_index(scored_source.stream, quotes_source.stream, workspace)],
    )
    return workspace.smoothed_index.read()


def stream_posts_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, deduplicate, score and aggregate raw posts into the daily index for watchlist stocks in one job."""
    tables = ParquetTableSource(spark, data_dir)
    workspace = Workspace.fresh(spark)
    posts_source = ReplaySource(tables["posts"], ["seq"])
    watchlist = Watchlist(tables["watchlist"])
    scorer = Scorer(tables["saved_model"])
    replay(
        [posts_source],
        [score_and_index(posts_source.stream, watchlist, scorer, workspace)],
    )
    return workspace.daily_index.read().drop("merge_action")
