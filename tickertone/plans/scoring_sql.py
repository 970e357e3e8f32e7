"""DuckDB reference SQL for the `plans.scoring` queries."""

from tickertone.plans.shared_sql import (
    IS_LATEST_DAY,
    IS_WATCHED,
    MISSING_VALUES,
    TITLED_POSTS,
    NEW_POSTS,
    VALID_POSTS,
    split_characters_sql,
    deduplicate_sql,
    score_sql,
    weights,
    words,
)

_FIRST_TITLES = deduplicate_sql(f"{TITLED_POSTS} AND post_id NOT IN {MISSING_VALUES}")

_STORED_AND_NEW = f"""
    SELECT seq, stock_id, post_id, created_time, title, polarity, false AS is_new FROM scored_posts
    UNION ALL
    SELECT seq, stock_id, post_id, created_time, title, polarity, true
    FROM ({score_sql(f"{VALID_POSTS} AND {IS_LATEST_DAY}")})"""

RESULTS_AFTER_LATEST_DAY = f"""
    SELECT * EXCLUDE (seq) FROM ({deduplicate_sql(_STORED_AND_NEW, order="is_new, seq")}) WHERE {IS_WATCHED}"""

BACKFILLED_POSTS = f"""
    SELECT stock_id, post_id, crawl_date, created_time, title, polarity
    FROM ({score_sql(deduplicate_sql(NEW_POSTS, order="crawl_date, seq"))}) WHERE {IS_WATCHED}"""

SCORES_BY_WORD = (
    f"SELECT seq, n_known, decision, polarity FROM ({score_sql(TITLED_POSTS)})"
)

SCORES_BY_CHARACTER = f"""
    SELECT seq, n_known, decision, polarity FROM ({score_sql(TITLED_POSTS, split_characters_sql("title"))})"""

_FROM_COMPLETE_ROWS = (
    "FROM scored_posts WHERE created_time IS NOT NULL AND title IS NOT NULL"
)
_SCORED_BY_CHARACTER = score_sql(
    f"SELECT * EXCLUDE (polarity) {_FROM_COMPLETE_ROWS}", split_characters_sql("title")
)


def _index_changes_sql(baseline_sql: str) -> str:
    posts_sql = f"SELECT seq, stock_id, created_time, title, polarity AS former FROM ({baseline_sql})"
    return f"""
        SELECT stock_id, created_time::DATE AS post_date, count(*) AS n_posts,
               count(*) FILTER (former IS NULL OR former <> polarity) AS n_changed,
               ln((1 + count(*) FILTER (former = 1)) / (1 + count(*) FILTER (former = 0))) AS old_bi,
               ln((1 + count(*) FILTER (polarity = 1)) / (1 + count(*) FILTER (polarity = 0))) AS new_bi
        FROM ({score_sql(posts_sql)}) GROUP BY ALL"""


RESCORED_DAYS = _index_changes_sql(f"SELECT * {_FROM_COMPLETE_ROWS}")

DAYS_BY_TOKEN_UNIT = f"""
    SELECT * RENAME (old_bi AS char_bi, new_bi AS word_bi) FROM ({_index_changes_sql(_SCORED_BY_CHARACTER)})"""

MODEL_COVERAGE = f"""
    WITH tokens AS (
        SELECT *, term IN (SELECT term FROM saved_model) AS known
        FROM (SELECT seq, crawl_date, unnest({words("title")}) AS term FROM ({TITLED_POSTS})))
    SELECT crawl_date, count(DISTINCT seq) AS n_titles, count(term) AS n_words,
           count(*) FILTER (NOT known) AS n_unknown, count(DISTINCT term) FILTER (NOT known) AS n_unknown_terms,
           count(DISTINCT seq) FILTER (seq NOT IN (SELECT seq FROM tokens WHERE known)) AS n_blind_titles,
           n_unknown / nullif(n_words, 0) AS unknown_share
    FROM ({TITLED_POSTS}) LEFT JOIN tokens USING (seq, crawl_date) GROUP BY crawl_date"""

TOP_UNKNOWN_TERMS = f"""
    SELECT *, (row_number() OVER (ORDER BY n_posts DESC, term))::INT AS rank_no
    FROM (SELECT term, count(DISTINCT seq) AS n_posts, count(DISTINCT stock_id) AS n_stocks
          FROM (SELECT seq, stock_id, unnest({words("title")}) AS term FROM ({_FIRST_TITLES}))
          WHERE term NOT IN (SELECT term FROM saved_model) GROUP BY term)
    QUALIFY rank_no <= 100"""

DRIVING_TERMS = f"""
    SELECT stock_id, if(contribution > 0, 'bullish', 'bearish') AS side,
           (row_number() OVER (PARTITION BY stock_id, sign(contribution)
                               ORDER BY round(abs(contribution), 9) DESC, term))::INT AS rank_no,
           term, n_posts, contribution
    FROM (SELECT stock_id, term, count(*) AS n_posts, sum(weight * coef) AS contribution
          FROM ({weights(_FIRST_TITLES, words("title"), "stock_id, seq")}) GROUP BY ALL)
    WHERE contribution <> 0 QUALIFY rank_no <= 10"""
