"""Tests for page extraction, checked against the standard library's HTML parser. All markup is synthetic."""

import json
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from tests.support import brute_force
from tests.support.awkward import make_entry_html
from tests.support.brute_force import deduplicate_by, group_by, select_columns
from tests.support.datasets import assert_same_rows, table, collect_sorted_tuples
from tickertone.jobs.crawl import ingest_pages
from tickertone.operators.joins import Watchlist
from tickertone.operators.segmentation import Segmenter
from tickertone.plans import crawl, streams

FETCH_TIME = datetime(2024, 3, 2, 9, 0)
POST_FIELDS = ("post_id", "title", "author_url", "author_name", "created_time")


def daily_posts(dataset) -> list[dict]:
    word_counts = brute_force.dictionary(dataset["corpus"])
    sightings = brute_force.extract_sightings(
        brute_force.filter_by_watchlist(dataset, "board_pages")
    )
    for post in sightings:
        post["crawl_date"] = post["crawl_ts"].date()
        post["title"] = " ".join(
            brute_force.segment(post["title"].replace(",", "，"), word_counts)
        )
    dedup_key = ("stock_id", "crawl_date", "post_id")
    return select_columns(
        deduplicate_by(sightings, *dedup_key), *dedup_key, "created_time", "title"
    )


def test_archive_contains_every_sighting(spark, dataset):
    expected = select_columns(
        brute_force.extract_sightings(dataset["board_pages"]),
        "page_id",
        "entry_no",
        "stock_id",
        *POST_FIELDS,
    )
    assert_same_rows(crawl.archive_page_posts(spark, dataset.folder), expected)


def test_audit_counts_every_entry_once(spark, dataset):
    expected = []
    for page in dataset["board_pages"]:
        status_counts = Counter(
            entry["status"] for entry in brute_force.parse_entries(page)
        )
        row = {
            f"n_{reason}": status_counts[reason]
            for reason in ("wrong_spans", "no_link", "other_stock", "incomplete")
        }
        row.update(n_entries=status_counts.total(), n_posts=status_counts["listed"])
        expected.append(
            {"page_id": page["page_id"], "stock_id": page["stock_id"], **row}
        )
    assert_same_rows(crawl.audit_page_entries(spark, dataset.folder), expected)


def test_gap_detection_compares_consecutive_fetches(spark, dataset):
    expected, previous_by_stock = [], {}
    for (stock_id, page_id), sightings in group_by(
        brute_force.extract_sightings(dataset["board_pages"]), "stock_id", "page_id"
    ).items():
        post_ids = {post["post_id"] for post in sightings}
        previous_page_id, previous_post_ids = previous_by_stock.get(
            stock_id, (None, set())
        )
        counts = {"n_posts": len(post_ids), "n_new": len(post_ids - previous_post_ids)}
        has_gap = previous_page_id is not None and post_ids.isdisjoint(
            previous_post_ids
        )
        expected.append(
            dict(
                page_id=page_id,
                stock_id=stock_id,
                previous_page_id=previous_page_id,
                **counts,
                possible_gap=has_gap,
            )
        )
        previous_by_stock[stock_id] = page_id, post_ids
    assert_same_rows(crawl.find_crawl_gaps(spark, dataset.folder), expected)


def test_author_activity_is_aggregated_by_url(spark, dataset):
    expected = [
        {
            "author_url": url,
            "author_name": sightings[-1]["author_name"],
            "n_posts": len(group_by(sightings, "stock_id", "post_id")),
            "n_stocks": len(group_by(sightings, "stock_id")),
            "first_seen": sightings[0]["crawl_ts"],
            "last_seen": sightings[-1]["crawl_ts"],
        }
        for (url,), sightings in group_by(
            brute_force.extract_sightings(dataset["board_pages"]), "author_url"
        ).items()
    ]
    assert_same_rows(crawl.author_activity(spark, dataset.folder), expected)


def test_ingest_stores_first_sighting_per_day(spark, dataset):
    assert_same_rows(
        crawl.ingest_board_pages(spark, dataset.folder), daily_posts(dataset)
    )


def test_pages_are_scored_in_arrival_order_without_corpus(spark, dataset):
    model = brute_force.Model(dataset["saved_model"])
    sightings = brute_force.extract_sightings(
        brute_force.filter_by_watchlist(dataset, "board_pages")
    )
    for post in sightings:
        words = brute_force.segment(post["title"].replace(",", "，"), Counter())
        post.update(
            crawl_date=post["crawl_ts"].date(),
            created_time=brute_force.parse_time(post["created_time"]),
        )
        post.update(title=" ".join(words), polarity=int(model.decision(words) > 0))
    valid_posts = [
        post
        for post in deduplicate_by(sightings, "stock_id", "post_id", "crawl_date")
        if post["created_time"]
        and brute_force.MISSING_MARKERS.isdisjoint([post["post_id"], post["title"]])
    ]
    posts_by_stock = group_by(
        deduplicate_by(valid_posts, "stock_id", "post_id"), "stock_id"
    ).values()
    expected = [
        {**post, "arrival_no": arrival_no}
        for posts in posts_by_stock
        for arrival_no, post in enumerate(posts, 1)
    ]
    result_df = crawl.run_ingest_then_analyze(spark, dataset.folder)
    assert_same_rows(result_df, select_columns(expected, *result_df.columns))


def test_pipeline_builds_index_from_pages(spark, dataset):
    model = brute_force.Model(dataset["saved_model"])
    scored_posts = [
        {
            **post,
            "created_time": created_time,
            "polarity": int(model.decision(brute_force.words(post["title"])) > 0),
        }
        for post in daily_posts(dataset)
        if (created_time := brute_force.parse_time(post["created_time"]))
        and brute_force.MISSING_MARKERS.isdisjoint([post["post_id"], post["title"]])
    ]
    unique_posts = deduplicate_by(scored_posts, "stock_id", "post_id")
    expected = brute_force.smoothed_index(
        unique_posts, dataset["quotes"], ["close_price"], all_days=True
    )
    assert_same_rows(crawl.pages_to_index(spark, dataset.folder), expected)


def test_streaming_ingest_deduplicates_posts(spark, dataset):
    sightings = brute_force.extract_sightings(
        brute_force.filter_by_watchlist(dataset, "board_pages")
    )
    first_sightings = deduplicate_by(
        sorted(sightings, key=lambda post: post["page_id"]), "stock_id", "post_id"
    )
    normalized_posts = [
        {**post, "title": post["title"].replace(",", "，")} for post in first_sightings
    ]
    expected = select_columns(normalized_posts, "stock_id", "crawl_ts", *POST_FIELDS)
    assert_same_rows(streams.stream_ingest_pages(spark, dataset.folder), expected)


def test_incremental_ingest_appends_only_new_posts_and_logs_all_sightings(
    spark, workspace
):
    watchlist = Watchlist(table(spark, "watchlist", [("000001",)]))
    segmenter = Segmenter(
        spark.createDataFrame([("大涨", 2)], "word string, freq bigint")
    )

    def ingest_page(page_id: int, html: str) -> Counter:
        pages_df = table(spark, "board_pages", [(page_id, "000001", FETCH_TIME, html)])
        return ingest_pages(pages_df, watchlist, segmenter, workspace)

    assert ingest_page(
        2, make_entry_html(title="大涨,了") + make_entry_html(stock="000002")
    ) == {"listed": 1, "other_stock": 1}
    ingest_page(
        1, make_entry_html(title="改") + make_entry_html(post="8", title="跌😀")
    )
    assert collect_sorted_tuples(workspace.daily_posts.read(), "post_id", "title") == [
        ("7", "大涨 ， 了"),
        ("8", "跌 😀"),
    ]

    log_text = "".join(
        file.read_text("utf-8")
        for file in Path(workspace.sighting_log.path).rglob("*.json")
    )
    records = [json.loads(line) for line in log_text.splitlines()]
    assert len(records) == 3 and "跌😀" in log_text
    assert all(
        record.keys() >= {"pid", "titel", "author_url", "author_name", "ptime"}
        for record in records
    )
