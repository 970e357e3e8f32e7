"""Streaming extraction, deduplication and scoring of posts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tickertone.functions.text import to_fullwidth_commas
from tickertone.jobs.scoring import insert_new_posts
from tickertone.operators.joins import Watchlist
from tickertone.operators.pages import page_entries, sightings
from tickertone.operators.posts import drop_missing
from tickertone.operators.scoring import Scorer, predict_sentences
from tickertone.operators.segmentation import Segmenter
from tickertone.runtime import ensure_min_partitions
from tickertone.schemas import POST_KEY
from tickertone.sources.workspace import Workspace
from tickertone.streaming.batches import append_stateful, for_each_batch
from tickertone.streaming.event_time import to_utc_midnight


def extract_posts(
    pages: DataFrame, watchlist: Watchlist, workspace: Workspace
) -> DataStreamWriter:
    """Append the first occurrence of each post on a watchlisted board to `first_sightings`.

    There is no watermark, so state is retained for every post and one that stays pinned for months is not treated
    as new. Each micro-batch looks up only its own keys in the streaming state and never reads the output store.
    """
    store = workspace.first_sightings
    posts = sightings(page_entries(watchlist.filter(pages, "page_id"))).withColumn(
        "batch_time", F.current_timestamp()
    )
    value_cols = (name for name in store.schema.fieldNames() if name not in POST_KEY)
    # Unlike `dropDuplicates`, an aggregation picks the first occurrence within a batch and combines duplicates before
    # the shuffle. It emits a post every time it is seen; the post is new if all its occurrences are from one batch.
    first_seen = posts.groupBy(POST_KEY).agg(
        F.min(F.struct("page_id", "entry_no", *value_cols)).alias("first"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
    )
    new_df = (
        first_seen.filter("is_new")
        .select(*POST_KEY, "first.*")
        .withColumn("title", to_fullwidth_commas("title"))
    )
    return for_each_batch(
        new_df, workspace, "extract_posts", partial(append_stateful, store), "update"
    )


def drop_recent_repeats(posts: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Append rows to `passed_posts`, dropping posts already seen on the same or the previous day.

    Rows must arrive in crawl date order. Each row is exploded into a `claim` for its crawl date and another for
    the next day, and is kept if it is the earliest claim for its post on its crawl date. The watermark evicts state
    for older days. Unlike `dropDuplicatesWithinWatermark`, each duplicate extends the deduplication window, and
    the result does not depend on batch boundaries.
    """
    store = workspace.passed_posts
    payload = F.struct(
        "created_time", "title", F.current_timestamp().alias("batch_time")
    )
    claim = F.struct(
        "crawl_date", "seq", F.when(F.col("days_ahead") == 0, payload).alias("row")
    )
    first_claims = (
        drop_missing(posts, "post_id")
        .withColumn("days_ahead", F.explode(F.lit([0, 1])))
        .select(
            *POST_KEY,
            claim.alias("claim"),
            to_utc_midnight(F.date_add("crawl_date", "days_ahead")).alias("day")
        )
        .withWatermark("day", "2 days")
        .groupBy(*POST_KEY, "day")
        .agg(F.min("claim").alias("claim"))
        .select(*POST_KEY, "claim.seq", "claim.crawl_date", "claim.row.*")
    )
    # A later duplicate makes Spark re-emit the first claim. Detect this by batch timestamp, which is stable on replay.
    is_new = F.col("batch_time") == F.current_timestamp()

    def append_batch(batch_df: DataFrame, label: str) -> None:
        append_stateful(store, batch_df, label)

    return for_each_batch(
        first_claims.filter(is_new),
        workspace,
        "drop_recent_repeats",
        append_batch,
        "update",
    )


def score_posts(
    posts: DataFrame, scorer: Scorer, workspace: Workspace
) -> DataStreamWriter:
    """Score and insert incoming posts that are not yet in the results store. Late data is never dropped."""

    def insert_batch(batch_df: DataFrame, label: str) -> None:
        insert_new_posts(batch_df, scorer, workspace, label)

    return for_each_batch(posts, workspace, "score_posts", insert_batch)


def predict(
    sentences: DataFrame, segmenter: Segmenter, scorer: Scorer, workspace: Workspace
) -> DataStreamWriter:
    """Segment and classify incoming `line_id, sentence` rows, and append the results to `prediction_log`."""
    store = workspace.prediction_log

    def log_predictions(batch_df: DataFrame, label: str) -> None:
        store.append(
            predict_sentences(ensure_min_partitions(batch_df), segmenter, scorer), label
        )

    return for_each_batch(sentences, workspace, "predict", log_predictions)
