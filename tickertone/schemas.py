"""Explicit schemas and key columns. Schema inference is avoided because it would parse the stock ID 000001 as 1."""

WATCHLIST_SCHEMA = "stock_id string"
BOARD_PAGES_SCHEMA = (
    "page_id bigint, stock_id string, crawl_ts timestamp_ntz, html string"
)
POST_LINES_SCHEMA = "seq bigint, stock_id string, crawl_date date, raw_line string"
POSTS_SCHEMA = "seq bigint, stock_id string, crawl_date date, post_id string, created_time string, title string"
SCORED_POSTS_SCHEMA = "seq bigint, stock_id string, post_id string, created_time timestamp_ntz, title string, polarity int"
CORPUS_SCHEMA = "doc_id bigint, label int, text string"
MODEL_SCHEMA = "term string, idf double, coef double"
QUOTE_FILES_SCHEMA = "stock_id string, file_bytes binary"
QUOTES_SCHEMA = (
    "stock_id string, trade_date date, open_price double, high_price double, low_price double, "
    "close_price double, volume bigint"
)
SENTENCE_LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"
VOCABULARIES_SCHEMA = "token string, token_id bigint, file_name string"
EMBEDDING_LINES_SCHEMA = "line_id bigint, raw_line string"

INPUT_TABLE_SCHEMAS = {
    "watchlist": WATCHLIST_SCHEMA,
    "board_pages": BOARD_PAGES_SCHEMA,
    "post_lines": POST_LINES_SCHEMA,
    "posts": POSTS_SCHEMA,
    "scored_posts": SCORED_POSTS_SCHEMA,
    "corpus": CORPUS_SCHEMA,
    "saved_model": MODEL_SCHEMA,
    "quote_files": QUOTE_FILES_SCHEMA,
    "quotes": QUOTES_SCHEMA,
    "sentence_lines": SENTENCE_LINES_SCHEMA,
    "saved_vocab": VOCABULARIES_SCHEMA,
    "embedding_lines": EMBEDDING_LINES_SCHEMA,
}

# Key columns of a post. The higher-cardinality column comes first for faster sorting.
POST_KEY = ["post_id", "stock_id"]

# Columns that sort results in write order. Historical rows have only `seq`, so they sort first.
WRITE_ORDER_COLUMNS = ["write_no", "crawl_date", "seq"]

# Key columns of the daily index and of quotes, respectively.
DAY_KEY = ["stock_id", "post_date"]
QUOTE_KEY = ["stock_id", "trade_date"]

# Sentinel term for the model row that stores the intercept. No tokenizer emits an empty token.
INTERCEPT_TERM = ""
