"""DuckDB SQL fragments shared by multiple queries."""

WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
HAN_RANGE = r"\x{4e00}-\x{9fff}"
MISSING_VALUES = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL')"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

IS_WATCHED = "stock_id IN (SELECT stock_id FROM watchlist)"
IS_LATEST_DAY = "crawl_date = (SELECT max(crawl_date) FROM posts)"

POLARITY_COUNTS = (
    "count(*) FILTER (polarity = 1) AS pos, count(*) FILTER (polarity = 0) AS neg"
)
INDICES = (
    "ln((1 + pos) / (1 + neg)) AS bi, (pos - neg) / nullif(pos + neg, 0) AS bi_simple"
)

PARSED_TIME = r"""
    CASE WHEN regexp_full_match(created_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
          AND created_time NOT LIKE '0000%'
         THEN try_strptime(created_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M']) END"""

TITLED_POSTS = f"SELECT * FROM posts WHERE title NOT IN {MISSING_VALUES}"

VALID_POSTS = f"""
    SELECT * FROM (SELECT * REPLACE ({PARSED_TIME} AS created_time) FROM ({TITLED_POSTS}))
    WHERE post_id NOT IN {MISSING_VALUES} AND created_time IS NOT NULL"""

NEW_POSTS = (
    f"SELECT * FROM ({VALID_POSTS}) ANTI JOIN scored_posts USING (stock_id, post_id)"
)

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

DISTINCT_QUOTES = f"""
    SELECT DISTINCT stock_id, trade_date AS post_date,
           {", ".join(f"CASE WHEN NOT isnan({price}) THEN {price} END AS {price}" for price in PRICE_COLUMNS)}, volume
    FROM quotes"""

RAW_SENTENCES = (
    "SELECT line_id, split_part(raw_line, ' ', 1) AS sentence FROM sentence_lines"
)


def words(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, '[^{WHITESPACE_CHARS}]+')"


def split_characters_sql(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, '(?s).')"


def deduplicate_sql(
    source_sql: str, key: str = "stock_id, post_id", order: str = "seq"
) -> str:
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


def weights(
    source_sql: str, tokens_expr: str, key: str = "seq", vocabulary: str = "saved_model"
) -> str:
    """Build SQL for L2-normalized TF-IDF weights per key and term, including the vocabulary columns."""
    return f"""
        SELECT *, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY {key})) AS weight
        FROM (SELECT {key}, term, count(*)::INT AS term_count
              FROM (SELECT {key}, unnest({tokens_expr}) AS term FROM ({source_sql})) GROUP BY ALL)
        JOIN {vocabulary} USING (term)"""


def score_sql(
    source_sql: str, tokens_expr: str = words("title"), key: str = "seq"
) -> str:
    """Build SQL that scores rows with the saved model, adding `n_known`, `decision` and `polarity`."""
    return f"""
        SELECT texts.*, coalesce(n, 0)::INT AS n_known,
               coalesce(product, 0) + coalesce((SELECT coef FROM saved_model WHERE term = ''), 0) AS decision,
               (coalesce(product, 0) + coalesce((SELECT coef FROM saved_model WHERE term = ''), 0) > 0)::INT
                   AS polarity
        FROM ({source_sql}) texts
        LEFT JOIN (SELECT {key}, count(*) AS n, sum(weight * coef) AS product
                   FROM ({weights(source_sql, tokens_expr, key)}) GROUP BY ALL) USING ({key})"""


def daily_index_sql(source_sql: str = "SELECT * FROM scored_posts") -> str:
    """Build SQL that aggregates polarity counts, `bi` and `bi_simple` per stock and day."""
    return f"""
        SELECT *, {INDICES}
        FROM (SELECT stock_id, created_time::DATE AS post_date, {POLARITY_COUNTS}
              FROM ({source_sql}) WHERE created_time IS NOT NULL GROUP BY ALL)"""


def smooth_sql(daily_sql: str, *extra_fill_columns: str) -> str:
    """Build SQL that forward-fills nulls, then adds 10-row moving averages of `bi` and `bi_simple`."""
    fill_exprs = ", ".join(
        f"last_value({column} IGNORE NULLS) OVER (PARTITION BY stock_id ORDER BY post_date) AS {column}"
        for column in ("bi_simple", *extra_fill_columns)
    )
    return f"""
        SELECT *, CASE WHEN count(bi) OVER ten = 10 THEN avg(bi) OVER ten END AS bi_ma,
               CASE WHEN count(bi_simple) OVER ten = 10 THEN avg(bi_simple) OVER ten END AS bi_simple_ma
        FROM (SELECT * REPLACE ({fill_exprs}) FROM ({daily_sql}))
        WINDOW ten AS (PARTITION BY stock_id ORDER BY post_date ROWS 9 PRECEDING)"""
