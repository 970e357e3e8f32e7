"""Tests against hand-computed results on small datasets, to catch mistakes shared by the code and the reference SQL."""

from datetime import date, datetime
from itertools import accumulate
from math import log

import pytest

from tests.support.datasets import Dataset, collect_sorted_tuples
from tickertone.plans import index, posts, scoring, sequences, training

THURSDAY = date(2024, 2, 29)
FRIDAY, SUNDAY, MONDAY, TUESDAY, WEDNESDAY, NEXT_THURSDAY = (
    date(2024, 3, day) for day in (1, 3, 4, 5, 6, 7)
)


def make_quote_row(stock_id: str, day: date, close: float) -> tuple:
    return stock_id, day, None, None, None, close, None


def add_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    """One week spanning a weekend and a month boundary. Stock A is suspended on Monday; U is not on the watchlist."""
    scored_posts = [
        ("A", "1", datetime(2024, 2, 29, 23, 59), "不跌", 1),
        ("A", "twice", datetime(2024, 3, 3, 23, 30), "涨", 1),
        ("A", "twice", datetime(2024, 3, 3, 23, 45), "涨", 1),
        ("A", "late", datetime(2024, 3, 4, 0, 10), None, 0),
        ("A", None, datetime(2024, 3, 7, 9), None, 2),
        ("B", "b1", datetime(2024, 3, 3, 10), None, 0),
        ("B", "b2", datetime(2024, 3, 3, 11), None, 1),
        ("U", "u1", datetime(2024, 3, 3, 10), None, 0),
    ]
    closes = [
        (FRIDAY, 10.0),
        (FRIDAY, 10.0),
        (MONDAY, 0.0),
        (TUESDAY, 12.0),
        (WEDNESDAY, 13.0),
    ]
    titles = [
        ("A", "1", "涨 新 新"),
        ("A", "1", "旧"),
        ("B", "2", "新 怪"),
        ("A", "3", "NA"),
    ]
    titles += [("A", "4", "不跌 异"), ("A", "5", "跌 跌")]
    lines = [
        *(("train", line) for line in ["ab 1", "az 7", "", "a b c", "a" * 301]),
        ("test", " 1"),
    ]
    vocabulary = [
        (token, token_id, "token2id")
        for token_id, token in enumerate(["<PAD>", "a", "b", "<UNK>"])
    ]
    tables = {
        "watchlist": list(zip("AABZ")),
        "scored_posts": add_row_numbers(scored_posts),
        "quotes": [make_quote_row("A", *close) for close in closes],
        "board_pages": add_row_numbers(
            [("A", datetime(2024, 3, 1), ""), ("A", datetime(2024, 3, 2), None)]
        ),
        "posts": add_row_numbers(
            [
                (stock_id, FRIDAY, post_id, None, title)
                for stock_id, post_id, title in titles
            ]
        ),
        "saved_model": [
            ("", 1.0, 0.1),
            ("涨", 1.0, 1.0),
            ("跌", 2.0, -1.0),
            ("不跌", 3.0, 1.0),
        ],
        "corpus": add_row_numbers([(1, "不跌"), (1, "涨"), (0, "跌"), (0, "")]),
        "sentence_lines": add_row_numbers(lines),
        "saved_vocab": [*vocabulary, ("<PAD>", 0, "label2id"), ("1", 1, "label2id")],
    }
    return Dataset.write(tmp_path_factory.mktemp("week"), tables).folder


@pytest.fixture(scope="module")
def twelve_days(tmp_path_factory):
    """Twelve trading days, two calendar days apart. Stock L's return tracks its index from the previous trading day."""
    days = [datetime(2024, 1, day) for day in range(1, 24, 2)]
    bullish_counts = {"L": [1, 4, 2, 7, 1, 1, 5, 3, 8, 2, 6, 1], "M": [1] * 10 + [3, 3]}
    lagged_closes = accumulate(
        bullish_counts["L"][:-1],
        lambda close, pos: close * (1 + log(1 + pos) / 100),
        initial=10.0,
    )
    closes = {"L": lagged_closes, "M": [5.0] * 9 + [1.0, 3.0, 2.0]}
    scored_posts = [
        (stock_id, "p", day, "t", 1)
        for stock_id in "LM"
        for day, pos in zip(days, bullish_counts[stock_id])
        for _ in range(pos)
    ]
    quotes = [
        make_quote_row(stock_id, day.date(), close)
        for stock_id in "LM"
        for day, close in zip(days, closes[stock_id])
    ]
    return Dataset.write(
        tmp_path_factory.mktemp("days"),
        {"scored_posts": add_row_numbers(scored_posts), "quotes": quotes},
    ).folder


def test_weeks_start_on_monday_and_months_on_the_first(spark, week):
    periods_df = index.period_sentiment_index(spark, week).filter("stock_id = 'A'")
    assert collect_sorted_tuples(
        periods_df, "grain", "period_start", "pos", "neg", "bi_simple"
    ) == [
        ("hour", datetime(2024, 2, 29, 23), 1, 0, 1),
        ("hour", datetime(2024, 3, 3, 23), 2, 0, 1),
        ("hour", datetime(2024, 3, 4, 0), 0, 1, -1),
        ("month", datetime(2024, 2, 1), 1, 0, 1),
        ("month", datetime(2024, 3, 1), 2, 1, 1 / 3),
        ("week", datetime(2024, 2, 26), 3, 0, 1),
        ("week", datetime(2024, 3, 4), 0, 1, -1),
    ]


def test_tied_stock_is_neither_bullish_nor_bearish(spark, week):
    assert collect_sorted_tuples(index.market_sentiment_index(spark, week), "*") == [
        (THURSDAY, 1, 1, 0, 1, 0, pytest.approx(log(2)), 1, None),
        (SUNDAY, 2, 1, 0, 3, 1, pytest.approx(log(2)), 0.5, None),
        (MONDAY, 1, 0, 1, 0, 1, pytest.approx(-log(2)), -1, None),
    ]


def test_as_of_join_excludes_future_and_suspended_quotes(spark, week):
    daily_df = index.index_with_latest_quote(spark, week)
    assert collect_sorted_tuples(
        daily_df, "stock_id", "post_date", "quote_date", "close_price"
    ) == [
        ("A", THURSDAY, None, None),
        ("A", SUNDAY, FRIDAY, 10),
        ("A", MONDAY, FRIDAY, 10),
        ("A", NEXT_THURSDAY, WEDNESDAY, 13),
        ("B", SUNDAY, None, None),
        ("U", SUNDAY, None, None),
    ]


def test_posts_roll_forward_to_next_trading_day(spark, week):
    assert collect_sorted_tuples(
        index.index_by_next_trading_day(spark, week),
        "trade_date",
        "pos",
        "neg",
        "bi_simple",
    ) == [
        (FRIDAY, 1, 0, 1),
        (TUESDAY, 2, 1, 1 / 3),
        (WEDNESDAY, 0, 0, None),
    ]


def test_positive_lag_means_sentiment_leads_returns(spark, twelve_days):
    lag_rows = (
        index.sentiment_return_lead_lag(spark, twelve_days)
        .filter("stock_id = 'L'")
        .collect()
    )
    assert {row.lag_days: row.n_pairs for row in lag_rows} == dict(
        zip(range(-5, 6), [6, 7, 8, 9, 10, 11, 11, 10, 9, 8, 7])
    )
    assert [
        row.lag_days for row in lag_rows if row.correlation == pytest.approx(1)
    ] == [1]


def test_price_correlation_uses_only_full_moving_average_windows(spark, twelve_days):
    # The moving averages increase linearly, like 1, 2, 3, and the closing prices are 1, 3, 2.
    correlations_df = index.sentiment_price_correlation(spark, twelve_days)
    assert collect_sorted_tuples(
        correlations_df.filter("stock_id = 'M'"), "n_days", "correlation"
    ) == [(3, pytest.approx(0.5))]


def test_coverage_includes_duplicate_posts_and_excludes_missing_titles(spark, week):
    assert collect_sorted_tuples(scoring.model_coverage_by_day(spark, week), "*") == [
        (FRIDAY, 5, 10, 6, 4, 2, 0.6)
    ]


def test_unknown_terms_count_once_per_post_and_break_ties_by_code_point(spark, week):
    assert collect_sorted_tuples(
        scoring.top_unknown_terms(spark, week), "rank_no", "term", "n_posts", "n_stocks"
    ) == [
        (1, "新", 2, 2),
        (2, "异", 1, 1),
        (3, "怪", 1, 1),
    ]


def test_driving_terms_break_ties_by_code_point_and_exclude_intercept(spark, week):
    assert collect_sorted_tuples(scoring.sentiment_driving_terms(spark, week), "*") == [
        ("A", "bearish", 1, "跌", 1, -1),
        ("A", "bullish", 1, "不跌", 1, 1),
        ("A", "bullish", 2, "涨", 1, 1),
    ]


def test_readiness_ignores_failed_fetches_and_scored_posts(spark, week):
    assert collect_sorted_tuples(posts.watchlist_readiness(spark, week), "*") == [
        ("A", datetime(2024, 3, 1), WEDNESDAY, True, 3, 3),
        ("B", None, None, True, 2, 1),
        ("Z", None, None, False, 0, 0),
    ]


def test_word_tokens_capture_negation_that_char_tokens_miss(spark, week):
    assert collect_sorted_tuples(training.evaluate_saved_model(spark, week), "*") == [
        ("char", 1, 1, 1, 1, 0.5, 0.5, 0.5, 0.5),
        ("word", 2, 1, 0, 1, 0.75, 2 / 3, 1, 0.8),
    ]
    assert collect_sorted_tuples(scoring.compare_token_units(spark, week), "*") == [
        ("A", THURSDAY, 1, 1, pytest.approx(-log(2)), pytest.approx(log(2))),
        ("A", SUNDAY, 2, 0, pytest.approx(log(3)), pytest.approx(log(3))),
    ]


def test_sequence_set_report_summarizes_each_split(spark, week):
    assert collect_sorted_tuples(sequences.sequence_set_report(spark, week), "*") == [
        ("test", 1, 0, 0, 0, 0, 0, None),
        ("train", 5, 3, 305, 1, 1, 1, 301),
    ]
