"""Parsing, validation and aggregation of the daily post files."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.fields import is_missing, null_if_missing, parse_time
from tickertone.operators.rows import keep_first
from tickertone.schemas import POST_KEY

# Maps the header fields of a daily post file to column names.
FILE_COLUMNS = {"id": "post_id", "created_time": "created_time", "title": "title"}

STATUS_OK = "ok"


def split_post_lines(lines: DataFrame) -> DataFrame:
    """Split each unquoted CSV line into its three columns, and flag lines with extra fields as `too_long`.

    Empty lines and headers are dropped wherever they appear. Absent fields and missing values become null.
    """
    fields = F.split("raw_line", ",")
    columns = {
        name: null_if_missing(F.get("_fields", i))
        for i, name in enumerate(FILE_COLUMNS.values())
    }
    return (
        lines.filter(~F.col("raw_line").isin("", ",".join(FILE_COLUMNS)))
        .withColumn("_fields", fields)
        .withColumns({**columns, "too_long": F.size("_fields") > len(FILE_COLUMNS)})
        .drop("_fields")
    )


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """Parse the lines of daily files into posts, keeping duplicates and dropping lines with too many fields."""
    return split_post_lines(lines).filter("NOT too_long").drop("raw_line", "too_long")


def validate_posts(posts: DataFrame) -> DataFrame:
    """Parse `created_time`, keep the original as `raw_time`, and set `status` to each row's first validation error."""
    status = (
        F.when(is_missing(F.col("post_id")), "missing_id")
        .when(is_missing(F.col("raw_time")), "missing_time")
        .when(is_missing(F.col("title")), "missing_title")
        .when(F.isnull("created_time"), "bad_time")
        .otherwise(STATUS_OK)
    )
    raw_time = F.col("created_time")
    return posts.withColumns(
        {"raw_time": raw_time, "created_time": parse_time(raw_time)}
    ).withColumn("status", status)


def filter_valid_posts(validated: DataFrame) -> DataFrame:
    """Return the posts that passed validation and can be scored."""
    return validated.filter(F.col("status") == STATUS_OK).drop("raw_time", "status")


def drop_missing(posts: DataFrame, *columns: str) -> DataFrame:
    """Drop posts with a missing value in any of the given columns."""
    for column in columns:
        posts = posts.filter(~is_missing(F.col(column)))
    return posts


def get_first_titles(posts: DataFrame) -> DataFrame:
    """Return the first non-missing title of each post that has an ID."""
    titled = drop_missing(posts, "post_id", "title").select(*POST_KEY, "seq", "title")
    return keep_first(titled, POST_KEY, ["seq"])


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Keep the first occurrence of each post, adding its occurrence count and latest crawl date."""
    aggregates = F.count("*").alias("n_sightings"), F.max("crawl_date").alias(
        "last_crawl_date"
    )
    return keep_first(posts, POST_KEY, ["seq"], *aggregates)


def correct_years(posts: DataFrame) -> DataFrame:
    """Parse timestamps and shift those after their crawl date back one year. Rows without a valid one are dropped.

    A post inherits the year of its crawl, so a December post crawled in January is dated in the future.
    """
    created_time = F.col("created_time")
    shifted_time = _previous_year_if_future(created_time)
    parsed = posts.withColumn("created_time", parse_time(created_time)).filter(
        created_time.isNotNull()
    )
    return parsed.withColumns(
        {
            "corrected": shifted_time.isNotNull(),
            "created_time": F.coalesce(shifted_time, created_time),
        }
    )


def with_repaired_years(posts: DataFrame) -> DataFrame:
    """Apply the `correct_years` fix before scoring, keeping all rows and leaving timestamps as strings."""
    shifted_time = _previous_year_if_future(parse_time(F.col("created_time")))
    return posts.withColumn(
        "created_time", F.coalesce(shifted_time.cast("string"), "created_time")
    )


def get_latest_crawl_date(posts: DataFrame) -> datetime.date | None:
    """Return the latest crawl date, or None if there are no posts."""
    return posts.agg(F.max("crawl_date")).first()[0]


def build_readiness_report(
    watchlist: DataFrame,
    pages: DataFrame,
    posts: DataFrame,
    scored: DataFrame,
    quotes: DataFrame,
) -> DataFrame:
    """Report page and quote freshness, and the number of scored and pending posts, for each watchlist stock."""
    crawled_keys = posts.select(
        *POST_KEY, "crawl_date", (~is_missing(F.col("post_id"))).alias("is_crawled")
    )
    scored_keys = scored.select(*POST_KEY, F.isnotnull("post_id").alias("is_scored"))
    backlog = (
        crawled_keys.unionByName(scored_keys, allowMissingColumns=True)
        .groupBy(POST_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("crawl_date", "is_crawled", "is_scored")
            )
        )
        .groupBy("stock_id")
        .agg(
            F.max("crawl_date").alias("last_crawl_date"),
            F.count_if("is_scored").alias("n_scored"),
            F.expr("count_if(is_crawled AND is_scored IS NOT TRUE)").alias("n_waiting"),
        )
    )
    last_crawls = (
        pages.filter("html IS NOT NULL")
        .groupBy("stock_id")
        .agg(F.max("crawl_ts").alias("last_crawl_ts"))
    )
    last_trades = quotes.groupBy("stock_id").agg(
        F.max("trade_date").alias("last_trade_date")
    )
    is_current = F.col("last_crawl_date") == F.lit(get_latest_crawl_date(posts))
    return (
        watchlist.select("stock_id")
        .distinct()
        .join(last_crawls, "stock_id", "left")
        .join(last_trades, "stock_id", "left")
        .join(backlog.withColumn("has_day_file", is_current), "stock_id", "left")
        .fillna({"has_day_file": False, "n_scored": 0, "n_waiting": 0})
        .select(
            "stock_id",
            "last_crawl_ts",
            "last_trade_date",
            "has_day_file",
            "n_scored",
            "n_waiting",
        )
    )


def _previous_year_if_future(timestamp: Column) -> Column:
    return F.when(
        timestamp.cast("date") > F.col("crawl_date"),
        timestamp - F.expr("INTERVAL 1 YEAR"),
    )
