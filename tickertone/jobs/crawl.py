"""Jobs that ingest posts from fetched pages and raw daily files."""

import datetime
from collections import Counter
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import to_fullwidth_commas
from tickertone.operators.joins import Watchlist, anti_join_stored
from tickertone.operators.pages import SIGHTING_ORDER, page_entries, sightings
from tickertone.operators.posts import (
    FILE_COLUMNS,
    STATUS_OK,
    filter_valid_posts,
    validate_posts,
    parse_post_lines,
    split_post_lines,
)
from tickertone.operators.rows import keep_first
from tickertone.operators.segmentation import BaseSegmenter
from tickertone.runtime import (
    checkpoint_reliably,
    bind_to_session,
    create_isolated_session,
)
from tickertone.schemas import POST_KEY
from tickertone.sources.store import Store
from tickertone.sources.workspace import (
    LOG_COLUMNS,
    Workspace,
    range_partition_and_sort,
)

_DAILY_POST_KEY = [*POST_KEY, "crawl_date"]

# By default Spark sends a Python worker up to 10,000 pages per Arrow batch, and the worker does not release the memory.
_SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}


def log_sightings(
    sightings_df: DataFrame, workspace: Workspace, label: str = ""
) -> None:
    """Append sightings to the JSON Lines log."""
    records_df = sightings_df.withColumnsRenamed(
        {column: key for key, column in LOG_COLUMNS.items()}
    )
    workspace.sighting_log.append(records_df, label)


def read_sightings_log(workspace: Workspace) -> DataFrame:
    """Read all sightings from the log."""
    return workspace.sighting_log.read().withColumnsRenamed(LOG_COLUMNS)


def ingest_pages(
    pages_df: DataFrame,
    watchlist: Watchlist,
    segmenter: BaseSegmenter,
    workspace: Workspace,
    label: str = "",
) -> Counter:
    """Log every post on the pages of watchlisted boards, then segment and store each post's first sighting per day.

    Posts already stored for that day are left unchanged, so a rerun adds none. Malformed entries are skipped;
    entry counts by status are reported and returned. Each stored post gets a unique `seq` that follows
    arrival order within a stock: earlier runs first, then by fetch time, page and position on the page.
    """
    spark = pages_df.sparkSession
    crawl_date = F.col("crawl_ts").cast("date")
    entries_df = page_entries(watchlist.filter(pages_df, "page_id")).withColumn(
        "crawl_date", crawl_date
    )
    entries_df = bind_to_session(
        checkpoint_reliably(
            bind_to_session(
                entries_df, create_isolated_session(spark, _SMALL_BATCH_CONFIG)
            )
        ),
        spark,
    )
    status_counts, crawl_dates = _collect_status_counts_and_dates(entries_df)
    workspace.report("page_entries", status_counts, label)

    sightings_df = sightings(entries_df)
    log_sightings(sightings_df, workspace, label)

    store = workspace.daily_posts
    candidates_df = sightings_df.select(
        *_DAILY_POST_KEY, *SIGHTING_ORDER, "created_time", "title"
    )
    new_df = keep_first(candidates_df, _DAILY_POST_KEY, SIGHTING_ORDER)
    if crawl_dates:
        new_df = anti_join_stored(
            new_df,
            store.read().filter(
                F.col("crawl_date").between(crawl_dates[0], crawl_dates[-1])
            ),
            _DAILY_POST_KEY,
        )
    # Range-partition before segmenting, because sampling the range boundaries evaluates the upstream plan twice.
    partitioned_df = range_partition_and_sort(
        new_df, "crawl_date", "stock_id", *SIGHTING_ORDER
    )
    numbered_df = partitioned_df.withColumn(
        "seq", F.monotonically_increasing_id() + _next_seq(store)
    )
    segmented_df = segmenter.segment(
        numbered_df, to_fullwidth_commas("title"), _DAILY_POST_KEY
    )
    posts_df = segmented_df.withColumn("title", F.array_join("words", " "))
    if segmenter.keeps_layout:
        replace(store, arrange=None).append(posts_df, label)
    else:
        store.append(checkpoint_reliably(posts_df), label)
    return status_counts


def store_new_posts(posts_df: DataFrame, workspace: Workspace) -> Counter:
    """Append the first valid row per post and crawl date to the daily posts store, regardless of the watchlist.

    This lets a stock be backfilled after the input is no longer available. A rerun adds no rows. Row counts by
    validation status are reported and returned. Rows are assigned a new `seq`, as in `ingest_pages`.
    """
    validated_df = validate_posts(posts_df)
    store = workspace.daily_posts
    status_counts, crawl_dates = _collect_status_counts_and_dates(validated_df)
    workspace.report(
        "arrivals",
        {"dropped": status_counts.total() - status_counts[STATUS_OK], **status_counts},
    )

    valid_df = (
        validated_df.filter(F.col("status") == STATUS_OK)
        .withColumn("created_time", F.col("raw_time"))
        .select(posts_df.columns)
    )
    stored_df = filter_valid_posts(
        validate_posts(store.read().filter(F.col("crawl_date").isin(crawl_dates)))
    )
    new_df = checkpoint_reliably(
        anti_join_stored(
            keep_first(valid_df, _DAILY_POST_KEY, ["seq"]), stored_df, _DAILY_POST_KEY
        )
    )
    if not new_df.isEmpty():
        partitioned_df = range_partition_and_sort(
            new_df, "crawl_date", "stock_id", "seq"
        )
        numbered_df = partitioned_df.withColumn(
            "seq", F.monotonically_increasing_id() + _next_seq(store)
        )
        replace(store, arrange=None).append(numbered_df)
    return status_counts


def _collect_status_counts_and_dates(
    df: DataFrame,
) -> tuple[Counter, list[datetime.date]]:
    summary = (
        df.groupBy("status").agg(F.count("*"), F.collect_set("crawl_date")).collect()
    )
    crawl_dates = sorted(
        {day for _, _, status_dates in summary for day in status_dates}
    )
    return Counter({status: count for status, count, _ in summary}), crawl_dates


def _next_seq(store: Store) -> int:
    """Return the next `seq`. Values increase with each write, so the latest non-empty commit holds the maximum."""
    max_seqs = (
        store.read_commits(commit).agg(F.max("seq")).first()[0]
        for commit in reversed(store.live_commits())
    )
    return next((seq + 1 for seq in max_seqs if seq is not None), 1)


def clean_files(lines_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Rewrite the daily CSV files without overlong lines or duplicate posts, and return the remaining rows."""
    workspace.set_aside(
        "long_post_lines",
        split_post_lines(lines_df).filter("too_long").select(lines_df.columns),
    )
    cleaned_df = checkpoint_reliably(
        keep_first(parse_post_lines(lines_df), _DAILY_POST_KEY, ["seq"])
    )
    workspace.post_files.replace(
        cleaned_df.withColumnsRenamed({name: key for key, name in FILE_COLUMNS.items()})
    )
    return cleaned_df


def quarantine_posts(posts_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Write posts in one pass to an accepted partition, with parsed timestamps, or to quarantine; return all rows."""
    verdict = F.when(F.col("status") == STATUS_OK, "accepted").otherwise("quarantined")
    validated_df = validate_posts(posts_df).withColumn("verdict", verdict)
    store = workspace.store(
        "checked_posts", validated_df.schema, partition_by=["verdict"]
    )
    return store.read_commits(store.replace(validated_df))
