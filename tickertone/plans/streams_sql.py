"""DuckDB SQL batch equivalents of the final results of `plans.streams`."""

from tickertone.plans.shared_sql import (
    DISTINCT_QUOTES,
    IS_WATCHED,
    MISSING_VALUES,
    NEW_POSTS,
    VALID_POSTS,
    deduplicate_sql,
    score_sql,
    smooth_sql,
    daily_index_sql,
)

POSTS_WITHOUT_RECENT_DUPLICATES = f"""
    SELECT * FROM posts WHERE post_id NOT IN {MISSING_VALUES}
    QUALIFY coalesce(
        crawl_date - lag(crawl_date) OVER (PARTITION BY stock_id, post_id ORDER BY crawl_date, seq) > 1, true)"""

INSERTED_POSTS = f"""
    SELECT stock_id, post_id, seq, created_time, title, polarity FROM ({score_sql(deduplicate_sql(NEW_POSTS))})"""

LIVE_INDEX = daily_index_sql()

_ON_TIME_POSTS = f"{VALID_POSTS} AND crawl_date - created_time::DATE IN (0, 1)"
_FIRST_ON_TIME_POSTS = deduplicate_sql(
    _ON_TIME_POSTS, "stock_id, created_time::DATE, post_id", "crawl_date, seq"
)

CLOSED_DAY_INDEX = f"""
    SELECT * FROM ({daily_index_sql(score_sql(_FIRST_ON_TIME_POSTS))})
    WHERE post_date + 2 <= (SELECT max(crawl_date) FROM posts)"""

INDEX_ON_QUOTED_DAYS = smooth_sql(
    f"SELECT days.*, close_price FROM ({daily_index_sql()}) days JOIN ({DISTINCT_QUOTES}) USING (stock_id, post_date)",
    "close_price",
)

WATCHED_POSTS_INDEX = daily_index_sql(
    score_sql(deduplicate_sql(f"{VALID_POSTS} AND {IS_WATCHED}"))
)
