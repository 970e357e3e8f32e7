"""DuckDB reference SQL for the `plans.posts` queries."""

from tickertone.plans.shared_sql import (
    HAN_RANGE,
    IS_LATEST_DAY,
    IS_WATCHED,
    MISSING_VALUES,
    PARSED_TIME,
    deduplicate_sql,
)

_FILE_ROWS = f"""
    SELECT seq, stock_id, crawl_date, fields[1] AS post_id, fields[2] AS created_time, fields[3] AS title
    FROM (SELECT *, [if(field IN {MISSING_VALUES}, NULL, field) FOR field IN string_split(raw_line, ',')] AS fields
          FROM post_lines WHERE raw_line NOT IN ('', 'id,created_time,title'))
    WHERE len(fields) <= 3"""

CLEANED_POST_FILES = deduplicate_sql(_FILE_ROWS, "stock_id, crawl_date, post_id")

POST_STATUSES = f"""
    SELECT seq, stock_id, parsed AS created_time,
           CASE WHEN coalesce(post_id, '') IN {MISSING_VALUES} THEN 'missing_id'
                WHEN coalesce(checked.created_time, '') IN {MISSING_VALUES} THEN 'missing_time'
                WHEN coalesce(title, '') IN {MISSING_VALUES} THEN 'missing_title'
                WHEN parsed IS NULL THEN 'bad_time' ELSE 'ok' END AS status
    FROM (SELECT *, {PARSED_TIME} AS parsed FROM posts) checked"""

CORRECTED_YEARS = f"""
    SELECT seq, stock_id, post_id, crawl_date,
           if(parsed::DATE > crawl_date, parsed - INTERVAL 1 YEAR, parsed) AS created_time,
           parsed::DATE > crawl_date AS corrected
    FROM (SELECT *, {PARSED_TIME} AS parsed FROM posts) WHERE parsed IS NOT NULL"""

LATEST_WATCHED_POSTS = f"SELECT * FROM posts WHERE {IS_LATEST_DAY} AND {IS_WATCHED}"

DEDUPLICATED_POSTS = """
    SELECT seq, stock_id, post_id, crawl_date, created_time, title,
           count(*) OVER post AS n_sightings, max(crawl_date) OVER post AS last_crawl_date
    FROM posts WINDOW post AS (PARTITION BY stock_id, post_id) QUALIFY seq = min(seq) OVER post"""

DEDUPLICATED_RESULTS = deduplicate_sql("SELECT * FROM scored_posts")

CHINESE_TITLE_FLAGS = f"SELECT seq, stock_id, regexp_matches(title, '[{HAN_RANGE}]') AS has_chinese FROM posts"

WATCHLIST_READINESS = f"""
    SELECT stock_id,
           (SELECT max(crawl_ts) FROM board_pages WHERE stock_id = w.stock_id AND html IS NOT NULL)
               AS last_crawl_ts,
           (SELECT max(trade_date) FROM quotes WHERE stock_id = w.stock_id) AS last_trade_date,
           stock_id IN (SELECT stock_id FROM posts WHERE {IS_LATEST_DAY}) AS has_day_file,
           (SELECT count(DISTINCT post_id) FROM scored_posts WHERE stock_id = w.stock_id) AS n_scored,
           (SELECT count(DISTINCT post_id) FROM posts ANTI JOIN scored_posts USING (stock_id, post_id)
            WHERE stock_id = w.stock_id AND post_id NOT IN {MISSING_VALUES}) AS n_waiting
    FROM (SELECT DISTINCT stock_id FROM watchlist) w"""
