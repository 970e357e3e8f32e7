"""The sentiment index: bullishness per stock and day, with price joins, smoothing and rollups.

Posts are always counted per stock and day first, using partial aggregation before the shuffle. Joins and
windows then process at most one row per stock and calendar day, regardless of a board's post volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickertone.defaults import MOVING_AVERAGE_ROWS
from tickertone.functions.statistics import (
    bullish_ratio,
    bullishness,
    polarity_counts,
    simple_bullishness,
)
from tickertone.operators.rows import top_per_group
from tickertone.schemas import DAY_KEY


def with_post_date(posts: DataFrame) -> DataFrame:
    """Drop posts with a null `created_time` and add its date as `post_date`."""
    return posts.filter("created_time IS NOT NULL").withColumn(
        "post_date", F.col("created_time").cast("date")
    )


def daily_counts(scored: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count bullish and bearish posts per stock and day, with `extra_aggs` columns first. Supports streaming input."""
    return with_post_date(scored).groupBy(DAY_KEY).agg(*extra_aggs, *polarity_counts())


def with_indices(counts: DataFrame) -> DataFrame:
    """Add both bullishness indices, `bi` and `bi_simple`, computed from the `pos` and `neg` columns."""
    pos, neg = F.col("pos"), F.col("neg")
    return counts.withColumns(
        {"bi": bullishness(pos, neg), "bi_simple": simple_bullishness(pos, neg)}
    )


def daily_index(scored: DataFrame) -> DataFrame:
    """Compute polarity counts and both indices per stock and day."""
    return with_indices(daily_counts(scored))


def stock_date_window() -> WindowSpec:
    """Return a window partitioned by stock and ordered by date."""
    return Window.partitionBy("stock_id").orderBy("post_date")


def moving_average(
    column: str, window: WindowSpec, n_rows: int = MOVING_AVERAGE_ROWS
) -> Column:
    """Return the trailing mean over `n_rows` rows (not calendar days), or null unless all of them have a value."""
    frame = window.rowsBetween(1 - n_rows, Window.currentRow)
    return F.when(F.count(column).over(frame) == n_rows, F.avg(column).over(frame))


def fill_forward(daily_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Forward-fill nulls in `columns` within each stock. Leading nulls are left unchanged."""
    frame = stock_date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_df.withColumns(
        {name: F.last(name, ignorenulls=True).over(frame) for name in columns}
    )


def smooth(
    index: DataFrame,
    extra_fill_cols: Sequence[str] = (),
    n_rows: int = MOVING_AVERAGE_ROWS,
) -> DataFrame:
    """Forward-fill `bi_simple` and `extra_fill_cols`, then add the moving average of both indices."""
    averages = {
        f"{name}_ma": moving_average(name, stock_date_window(), n_rows)
        for name in ("bi", "bi_simple")
    }
    return fill_forward(index, ["bi_simple", *extra_fill_cols]).withColumns(averages)


def attach_daily_quotes(daily_df: DataFrame, quotes: DataFrame, how: str) -> DataFrame:
    """Join daily rows to quotes on stock and date. `quotes` must have one row per stock and date."""
    return daily_df.join(
        quotes.withColumnRenamed("trade_date", "post_date"), DAY_KEY, how
    )


def index_with_quotes(
    scored: DataFrame, quotes: DataFrame, all_days: bool
) -> DataFrame:
    """Compute the daily index from scored posts and apply `smooth_with_quotes`."""
    return smooth_with_quotes(daily_index(scored), quotes, all_days)


def smooth_with_quotes(
    index: DataFrame, quotes: DataFrame, all_days: bool
) -> DataFrame:
    """Join a daily index to quotes and smooth it. Days without a quote are dropped unless `all_days` is set."""
    joined = attach_daily_quotes(index, quotes, "left" if all_days else "inner")
    return smooth(
        joined, [name for name in joined.columns if name not in index.columns]
    )


def with_latest_close(index: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Add the latest closing price on or before each day, and its `quote_date`, using a backward as-of join."""
    joined = attach_daily_quotes(
        index, trading_days.withColumn("quote_date", F.col("trade_date")), "full"
    )
    filled = fill_forward(joined, ["quote_date", "close_price"])
    return filled.filter("pos IS NOT NULL").select(
        *index.columns, "quote_date", "close_price"
    )


def roll_to_trading_days(counts: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Compute the index per trading day, rolling counts from non-trading days forward to the next trading day."""
    descending_window = Window.partitionBy("stock_id").orderBy(F.desc("post_date"))
    lookahead_frame = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    next_trading_day = F.min(
        F.when(F.isnotnull("close_price"), F.col("post_date"))
    ).over(lookahead_frame)
    rolled_counts = (
        attach_daily_quotes(counts, trading_days, "full")
        .fillna({"pos": 0, "neg": 0})
        .withColumn("trade_date", next_trading_day)
        .filter("trade_date IS NOT NULL")
        .groupBy("stock_id", "trade_date")
        .agg(F.max("close_price").alias("close_price"), *_sum_counts())
    )
    return with_indices(rolled_counts)


def period_index(scored: DataFrame) -> DataFrame:
    """Compute the index per stock at hourly, weekly (from Monday) and monthly grain, using each period's own counts."""
    # Build period starts from the date and hour, because `date_trunc` would convert through the session time zone.
    post_date = F.col("post_date")
    period_starts = {
        "hour": post_date.cast("timestamp_ntz")
        + F.make_dt_interval(hours=F.hour("created_time")),
        "week": F.trunc(post_date, "week").cast("timestamp_ntz"),
        "month": F.trunc(post_date, "month").cast("timestamp_ntz"),
    }
    periods = (
        with_post_date(_filter_labelled(scored))
        .withColumns(period_starts)
        .unpivot(["stock_id", "polarity"], list(period_starts), "grain", "period_start")
    )
    return with_indices(
        periods.groupBy("stock_id", "grain", "period_start").agg(*polarity_counts())
    )


def market_index(scored: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Compute a daily index across all watchlist stocks, with counts of bullish and bearish stocks."""
    watchlist_counts = daily_counts(_filter_labelled(scored)).join(
        watchlist, "stock_id", "semi"
    )
    market_counts = watchlist_counts.groupBy("post_date").agg(
        F.count("*").alias("n_stocks"),
        F.expr("count_if(pos > neg)").alias("n_bullish"),
        F.expr("count_if(pos < neg)").alias("n_bearish"),
        *_sum_counts(),
    )
    # Only one row per calendar day remains, so the unpartitioned window is safe at any scale.
    return with_indices(market_counts).withColumn(
        "bi_ma", moving_average("bi", Window.orderBy("post_date"))
    )


def rank_stocks(counts: DataFrame, size: int = 10) -> DataFrame:
    """Rank each day's most bullish and most bearish stocks. Ties are broken by higher post count, then lower id."""
    pos, neg = F.col("pos"), F.col("neg")
    non_neutral = counts.filter(pos != neg).withColumn(
        "side", F.when(pos > neg, "bullish").otherwise("bearish")
    )
    strength = bullish_ratio(F.greatest(pos, neg), F.least(pos, neg))
    order_by = [strength.desc(), (pos + neg).desc(), F.col("stock_id")]
    return top_per_group(non_neutral, ["post_date", "side"], order_by, size).select(
        "post_date",
        "side",
        "rank_no",
        "stock_id",
        "pos",
        "neg",
        bullishness(pos, neg).alias("bi"),
    )


def merge_counts(existing: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Add new counts to existing ones and return the index rows to upsert, marked by `merge_action`."""
    old_counts = existing.select(
        *DAY_KEY, F.col("pos").alias("old_pos"), F.col("neg").alias("old_neg")
    )
    merged = new_counts.join(old_counts, DAY_KEY, "left").select(
        *DAY_KEY,
        (F.col("pos") + F.coalesce("old_pos", F.lit(0))).alias("pos"),
        (F.col("neg") + F.coalesce("old_neg", F.lit(0))).alias("neg"),
        F.when(F.isnull("old_pos"), "inserted")
        .otherwise("updated")
        .alias("merge_action"),
    )
    return with_indices(merged)


def compare_labels(relabelled: DataFrame) -> DataFrame:
    """Compare each stock's daily index under `old_polarity` and `polarity`, and count the changed labels."""
    return (
        with_post_date(relabelled)
        .groupBy(DAY_KEY)
        .agg(
            F.count("*").alias("n_posts"),
            F.expr("count_if(old_polarity IS DISTINCT FROM polarity)").alias(
                "n_changed"
            ),
            bullishness(*polarity_counts("old_polarity")).alias("old_bi"),
            bullishness(*polarity_counts()).alias("new_bi"),
        )
    )


def _filter_labelled(scored: DataFrame) -> DataFrame:
    return scored.filter("polarity IN (0, 1)")


def _sum_counts() -> tuple[Column, Column]:
    return F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
