"""DuckDB reference SQL for the `plans.index` queries that do not require GBK decoding."""

from tickertone.plans.shared_sql import (
    POLARITY_COUNTS,
    DISTINCT_QUOTES,
    INDICES,
    IS_WATCHED,
    PRICE_COLUMNS,
    NEW_POSTS,
    deduplicate_sql,
    score_sql,
    smooth_sql,
    daily_index_sql,
)

_LABELLED_POSTS = (
    "SELECT * FROM scored_posts WHERE created_time IS NOT NULL AND polarity IN (0, 1)"
)

_TRADING_DAYS = """
    SELECT DISTINCT stock_id, trade_date, close_price FROM quotes WHERE isfinite(close_price) AND close_price > 0"""

_CORRELATION = """
    CASE WHEN count(*) >= 3 AND max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9 THEN corr(x, y) END"""

INDEX_ON_ALL_DAYS = smooth_sql(
    f"SELECT * FROM ({daily_index_sql()}) LEFT JOIN ({DISTINCT_QUOTES}) USING (stock_id, post_date)",
    *PRICE_COLUMNS,
    "volume",
)

DAILY_INDEX = f"""
    SELECT *, {INDICES}
    FROM (SELECT stock_id, created_time::DATE AS post_date, count(*) AS n_posts, {POLARITY_COUNTS}
          FROM scored_posts WHERE created_time IS NOT NULL GROUP BY ALL)"""

MOVING_AVERAGES = f"SELECT * EXCLUDE (pos, neg) FROM ({smooth_sql(daily_index_sql())})"

MERGED_INDEX = f"""
    SELECT stock_id, post_date, pos, neg, {INDICES}, merge_action
    FROM (SELECT stock_id, created_time::DATE AS post_date, {POLARITY_COUNTS},
                 CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
                     AS merge_action
          FROM (SELECT stock_id, created_time, polarity, false AS is_new FROM scored_posts
                UNION ALL
                SELECT stock_id, created_time, polarity, true FROM ({score_sql(deduplicate_sql(NEW_POSTS))}))
          WHERE created_time IS NOT NULL GROUP BY ALL)"""

MARKET_INDEX = f"""
    SELECT *, CASE WHEN count(*) OVER ten = 10 THEN avg(bi) OVER ten END AS bi_ma
    FROM (SELECT *, {INDICES}
          FROM (SELECT post_date, count(*) AS n_stocks, count(*) FILTER (d.pos > d.neg) AS n_bullish,
                       count(*) FILTER (d.pos < d.neg) AS n_bearish,
                       sum(d.pos)::BIGINT AS pos, sum(d.neg)::BIGINT AS neg
                FROM ({daily_index_sql(f"{_LABELLED_POSTS} AND {IS_WATCHED}")}) d GROUP BY post_date))
    WINDOW ten AS (ORDER BY post_date ROWS 9 PRECEDING)"""

PERIOD_INDEX = " UNION ALL ".join(
    f"""SELECT *, {INDICES}
        FROM (SELECT stock_id, '{grain}' AS grain, date_trunc('{grain}', created_time)::TIMESTAMP AS period_start,
                     {POLARITY_COUNTS}
              FROM ({_LABELLED_POSTS}) GROUP BY stock_id, period_start)"""
    for grain in ("hour", "week", "month")
)

STOCK_RANKS = f"""
    SELECT post_date, if(pos > neg, 'bullish', 'bearish') AS side,
           (row_number() OVER (PARTITION BY post_date, pos > neg
                               ORDER BY abs(bi) DESC, pos + neg DESC, stock_id))::INT AS rank_no,
           stock_id, pos, neg, bi
    FROM ({daily_index_sql()}) WHERE pos <> neg QUALIFY rank_no <= 10"""

INDEX_WITH_LATEST_QUOTE = f"""
    SELECT d.*, max(q.trade_date) AS quote_date, arg_max(q.close_price, q.trade_date) AS close_price
    FROM ({daily_index_sql()}) d
    LEFT JOIN ({_TRADING_DAYS}) q ON d.stock_id = q.stock_id AND q.trade_date <= d.post_date GROUP BY ALL"""

INDEX_BY_NEXT_TRADING_DAY = f"""
    WITH assigned AS (
        SELECT stock_id, polarity,
               (SELECT min(trade_date) FROM ({_TRADING_DAYS})
                WHERE stock_id = p.stock_id AND trade_date >= p.created_time::DATE) AS trade_date
        FROM scored_posts p)
    SELECT *, {INDICES}
    FROM (SELECT stock_id, trade_date, close_price, {POLARITY_COUNTS}
          FROM ({_TRADING_DAYS}) LEFT JOIN assigned USING (stock_id, trade_date) GROUP BY ALL)"""

PRICE_CORRELATION = f"""
    SELECT stock_id, count(*) AS n_days, {_CORRELATION} AS correlation
    FROM (SELECT d.stock_id, avg(bi) OVER ten AS x, close_price AS y
          FROM ({daily_index_sql()}) d JOIN ({_TRADING_DAYS}) q ON d.stock_id = q.stock_id AND post_date = trade_date
          WINDOW ten AS (PARTITION BY d.stock_id ORDER BY post_date ROWS 9 PRECEDING)
          QUALIFY count(*) OVER ten = 10)
    GROUP BY stock_id"""

RETURN_LEAD_LAG = f"""
    WITH days AS (
        SELECT stock_id, trade_date AS post_date, row_number() OVER by_date AS day_no,
               close_price / lag(close_price) OVER by_date - 1 AS day_return
        FROM ({_TRADING_DAYS}) WINDOW by_date AS (PARTITION BY stock_id ORDER BY trade_date))
    SELECT stock_id, lag_days, count(*) AS n_pairs, {_CORRELATION} AS correlation
    FROM (SELECT today.stock_id, (other.day_no - today.day_no)::INT AS lag_days, bi AS x, other.day_return AS y
          FROM days today JOIN ({daily_index_sql()}) USING (stock_id, post_date)
          JOIN days other ON other.stock_id = today.stock_id AND abs(other.day_no - today.day_no) <= 5)
    WHERE y IS NOT NULL GROUP BY stock_id, lag_days"""
