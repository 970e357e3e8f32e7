"""Tests that streams match batch results with different micro-batch boundaries and after a mid-batch failure."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, timedelta

import pytest

from tests.support.datasets import assert_same_rows, table, collect_sorted_tuples
from tests.support.stops import stopped_after_write
from tickertone.operators.index import daily_index
from tickertone.operators.joins import Watchlist
from tickertone.operators.scoring import Scorer
from tickertone.operators.segmentation import Segmenter, count_words
from tickertone.operators.sentences import extract_raw_sentences
from tickertone.plans import scoring, streams, streams_sql
from tickertone.sources.tables import ParquetTableSource
from tickertone.streaming.posts import drop_recent_repeats, extract_posts, predict
from tickertone.streaming.replay import ReplaySource, replay


@pytest.fixture(scope="module")
def tables(spark, awkward):
    return ParquetTableSource(spark, awkward.folder)


@pytest.fixture(scope="module")
def scorer(tables):
    return Scorer(tables["saved_model"])


def replay_with_restart(
    sources: list[ReplaySource], build_writers: Callable[[], list], store_name: str
) -> None:
    """Fail after the second batch is written to the store but before it reaches the commit log, then restart."""
    with stopped_after_write(store_name, nth=2):
        replay(sources, build_writers())
    replay(sources, build_writers())


def get_dates_in_state(spark, workspace, query_name: str) -> set[date]:
    state_df = spark.read.format("statestore").load(
        workspace.path(f"progress/{query_name}")
    )
    dates_df = state_df.selectExpr(
        "date_from_unix_date(int(unix_seconds(key.day) / 86400))"
    )
    return {day for (day,) in dates_df.distinct().collect()}


def test_extraction_resumes_after_failure(spark, awkward, tables, workspace):
    source = ReplaySource(tables["board_pages"], ["page_id"], 2)
    watchlist = Watchlist(tables["watchlist"])
    replay_with_restart(
        [source],
        lambda: [extract_posts(source.stream, watchlist, workspace)],
        "first_sightings",
    )
    assert_same_rows(
        workspace.first_sightings.read(),
        streams.stream_ingest_pages(spark, awkward.folder),
    )


def test_deduplication_resumes_after_failure_and_evicts_expired_state(
    spark, awkward, tables, workspace
):
    source = ReplaySource(tables["posts"], ["crawl_date", "seq"], 4)
    replay_with_restart(
        [source],
        lambda: [drop_recent_repeats(source.stream, workspace)],
        "passed_posts",
    )
    assert_same_rows(
        workspace.passed_posts.read(),
        awkward.sql(streams_sql.POSTS_WITHOUT_RECENT_DUPLICATES),
    )
    last_crawl_date = max(post["crawl_date"] for post in awkward["posts"])
    assert get_dates_in_state(spark, workspace, "drop_recent_repeats") == {
        last_crawl_date,
        last_crawl_date + timedelta(1),
    }


def test_duplicate_post_is_emitted_only_after_full_day_gap(spark, workspace):
    sightings = [
        (seq, "1", date(2024, 3, day), "7", None, None)
        for seq, day in enumerate([8, 8, 9, 10, 11, 13])
    ]
    source = ReplaySource(table(spark, "posts", sightings), ["crawl_date", "seq"], 6)
    replay([source], [drop_recent_repeats(source.stream, workspace)])
    assert collect_sorted_tuples(workspace.passed_posts.read(), "seq") == [(0,), (5,)]


def test_prediction_resumes_after_failure(spark, awkward, tables, scorer, workspace):
    source = ReplaySource(tables["sentence_lines"], ["line_id"], 4)
    segmenter = Segmenter(count_words(tables["corpus"]))
    sentences_df = extract_raw_sentences(source.stream)
    replay_with_restart(
        [source],
        lambda: [predict(sentences_df, segmenter, scorer, workspace)],
        "prediction_log",
    )
    assert_same_rows(
        workspace.prediction_log.read(),
        scoring.predict_raw_sentences(spark, awkward.folder),
    )
