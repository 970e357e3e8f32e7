"""Tests that batches and reruns scan only the affected data, not the full history. All data is synthetic."""

import random
from datetime import date, datetime

import pytest
from tests.support.datasets import table, collect_sorted_tuples
from tests.support.pages import make_page_html
from tests.support.scans import counting_scans
from tests.support.stops import stopped_after_write
from tickertone.operators import skipping
from tickertone.operators.joins import Watchlist
from tickertone.operators.scoring import Scorer
from tickertone.streaming.posts import extract_posts
from tickertone.streaming.replay import ReplaySource, replay

FIRST_ID = 1_000_000_000


@pytest.fixture
def watchlist(spark):
    return Watchlist(table(spark, "watchlist", [("1",), ("2",)]))


@pytest.fixture(scope="module")
def scorer(spark):
    return Scorer(table(spark, "saved_model", [("涨", 1.0, 1.0)]))


def make_page_row(day: int, titles: dict[str, str], stock: str = "1") -> tuple:
    return (
        day * 10 + int(stock),
        stock,
        datetime(2024, 3, day),
        make_page_html(stock, titles, f"03-0{day} 00:00"),
    )


def create_posts_df(spark, id_offsets):
    rows = [
        (seq, "1", date(2024, 3, 1), str(FIRST_ID + offset), "2024-03-01 10:00", "涨")
        for seq, offset in enumerate(id_offsets)
    ]
    return table(spark, "posts", rows)


def test_data_skipping_retains_requested_ids_of_any_format(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    ids = sorted(
        {
            "".join(rng.choices("0019a'\\ ${}涨😀\uffff", k=rng.randint(0, 5)))
            for _ in range(3000)
        }
    )
    stored_df = spark.createDataFrame(zip(ids), "id string").sortWithinPartitions("id")
    stored_df.write.options(**skipping.lookup_writer_options("id")).parquet(
        path := str(tmp_path / "ids")
    )
    monkeypatch.setattr(skipping, "_MAX_STRETCHES", 60)
    monkeypatch.setattr(skipping, "_IDS_PER_TASK", 100)
    for sample_size in (0, 1, 50, 400):
        lookup_ids = rng.sample(ids, sample_size)
        lookup_df = spark.createDataFrame(
            zip([*lookup_ids, *lookup_ids[:5], None]), "id string"
        )
        retained_ids = [
            value
            for (value,) in skipping.prune_by_ids(
                spark.read.parquet(path), lookup_df, "id", sample_size
            ).collect()
        ]
        assert set(lookup_ids) <= set(retained_ids) and len(retained_ids) == len(
            set(retained_ids)
        )


@pytest.mark.parametrize("watchlist_fits", [True, False])
def test_first_sightings_are_deduplicated_without_scanning_store(
    spark, watchlist, workspace, watchlist_fits, request
):
    if not watchlist_fits:
        request.getfixturevalue("nothing_fits")
    page_rows = [
        make_page_row(day, {"10": f"pinned {day}", f"{day}1": "new"})
        for day in (1, 2, 3)
    ]
    page_rows.append(make_page_row(4, {"9": "unwatched"}, stock="3"))
    source = ReplaySource(
        table(spark, "board_pages", page_rows).coalesce(1), ["page_id"], 4
    )
    original_settings = spark.conf.getAll
    with counting_scans() as scanned_rows:
        with stopped_after_write("first_sightings", nth=2):
            replay([source], [extract_posts(source.stream, watchlist, workspace)])
        replay([source], [extract_posts(source.stream, watchlist, workspace)])
    stored_posts = collect_sorted_tuples(
        workspace.first_sightings.read(), "post_id", "title"
    )
    assert stored_posts == [
        ("10", "pinned 1"),
        ("11", "new"),
        ("21", "new"),
        ("31", "new"),
    ]
    assert not scanned_rows and spark.conf.getAll == original_settings
