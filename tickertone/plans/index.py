"""Queries that compute the sentiment index and relate it to prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.jobs.index import (
    export_all_days,
    export_trading_days,
    load_quotes,
    trading_day_index,
    update_index,
)
from tickertone.jobs.publishing import publish_index
from tickertone.jobs.scoring import insert_new_posts
from tickertone.operators import index
from tickertone.operators.correlation import lead_lag, price_correlation
from tickertone.operators.quotes import filter_trading_days
from tickertone.operators.scoring import Scorer
from tickertone.sources.tables import ParquetTableSource
from tickertone.sources.workspace import Workspace


def load_gbk_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded GBK-encoded price files into a single stored, typed table, keeping all columns."""
    return load_quotes(
        ParquetTableSource(spark, data_dir)["quote_files"], Workspace.fresh(spark)
    )


def build_index_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the index job for days with quotes, exporting each stock's smoothed bullishness with its GBK price data."""
    tables = ParquetTableSource(spark, data_dir)
    return export_trading_days(
        tables["scored_posts"], tables["quote_files"], Workspace.fresh(spark)
    )


def build_index_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the index job for every day with posts, forward-filling all quote columns over non-trading days."""
    tables = ParquetTableSource(spark, data_dir)
    return export_all_days(
        tables["scored_posts"], tables["quotes"], Workspace.fresh(spark)
    )


def publish_index_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each stock's trading-day index at a fixed path, and return the catalogue of files and latest values."""
    tables = ParquetTableSource(spark, data_dir)
    return publish_index(
        trading_day_index(tables["scored_posts"], tables["quote_files"]),
        Workspace.fresh(spark),
    )


def daily_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count and both bullishness indices per stock and day."""
    scored = ParquetTableSource(spark, data_dir)["scored_posts"]
    return index.with_indices(index.daily_counts(scored, F.count("*").alias("n_posts")))


def index_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both indices and their ten-row moving averages, including for stocks without quotes."""
    return index.smooth(
        index.daily_index(ParquetTableSource(spark, data_dir)["scored_posts"]).drop(
            "pos", "neg"
        )
    )


def update_index_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the historical index, then merge in the pending posts, upserting only the affected days."""
    tables = ParquetTableSource(spark, data_dir)
    workspace = Workspace.fresh(spark, tables["scored_posts"])
    insert_new_posts(tables["posts"], Scorer(tables["saved_model"]), workspace)
    return update_index(workspace)


def market_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one daily index across all watchlist stocks, with counts of bullish and bearish stocks."""
    tables = ParquetTableSource(spark, data_dir)
    return index.market_index(tables["scored_posts"], tables["watchlist"])


def period_sentiment_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the indices by hour (for high-volume boards) and by week and month (for low-volume boards)."""
    return index.period_index(ParquetTableSource(spark, data_dir)["scored_posts"])


def rank_stocks_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most bullish and ten most bearish stocks for each day."""
    return index.rank_stocks(
        index.daily_counts(ParquetTableSource(spark, data_dir)["scored_posts"])
    )


def index_with_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join the daily index to the latest valid closing price, which may come from a day without posts."""
    return index.with_latest_close(*_load_index_and_trading_days(spark, data_dir))


def index_by_next_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index per trading day, rolling forward posts from weekends, holidays and suspensions."""
    return index.roll_to_trading_days(*_load_index_and_trading_days(spark, data_dir))


def sentiment_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each stock's smoothed bullishness and its closing price."""
    return price_correlation(*_load_index_and_trading_days(spark, data_dir))


def sentiment_return_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead-lag correlation of each stock's sentiment and returns, up to five trading days either way."""
    return lead_lag(*_load_index_and_trading_days(spark, data_dir))


def _load_index_and_trading_days(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = ParquetTableSource(spark, data_dir)
    return index.daily_index(tables["scored_posts"]), filter_trading_days(
        tables["quotes"]
    )
