"""Correlations between a stock's sentiment and its price. Inputs have one row per stock and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.statistics import correlation
from tickertone.operators.index import (
    stock_date_window,
    attach_daily_quotes,
    moving_average,
)


def price_correlation(index: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Compute each stock's correlation between the smoothed index and the closing price over its trading days."""
    return (
        attach_daily_quotes(index, trading_days, "inner")
        .withColumn("bi_ma", moving_average("bi", stock_date_window()))
        .filter("bi_ma IS NOT NULL")
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("n_days"),
            correlation("bi_ma", "close_price").alias("correlation"),
        )
    )


def lead_lag(index: DataFrame, trading_days: DataFrame, max_lag: int = 5) -> DataFrame:
    """Compute the cross-correlation between the index and daily returns, per stock and lag in trading days.

    A strong correlation at a positive lag means sentiment leads the price; at a negative lag, it follows the price.
    """
    window = stock_date_window()
    shifted_returns = F.array(
        *(
            F.lead("day_return", lag).over(window)
            for lag in range(-max_lag, max_lag + 1)
        )
    )
    return (
        attach_daily_quotes(index, trading_days, "right")
        .withColumn(
            "day_return", F.col("close_price") / F.lag("close_price").over(window) - 1
        )
        .withColumn("returns", shifted_returns)
        .filter("bi IS NOT NULL")
        .select(
            "stock_id", "bi", F.posexplode("returns").alias("place", "later_return")
        )
        .filter("later_return IS NOT NULL")
        .groupBy("stock_id", (F.col("place") - max_lag).alias("lag_days"))
        .agg(
            F.count("*").alias("n_pairs"),
            correlation("bi", "later_return").alias("correlation"),
        )
    )
