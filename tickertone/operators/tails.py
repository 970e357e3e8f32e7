"""Incremental smoothing of the index from each stock's most recent rows, without reading its full history.

Forward fill needs only the previous filled row, and the moving average only the previous nine rows. A *tail* stores
twice the moving average window, so late-arriving posts and quotes for recent days can also be applied incrementally.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.defaults import MOVING_AVERAGE_ROWS
from tickertone.operators.index import smooth, with_indices
from tickertone.operators.rows import top_per_group
from tickertone.schemas import DAY_KEY

TAIL_ROWS = 2 * MOVING_AVERAGE_ROWS

# `bi_simple` and `close_price` are forward-filled; `quoted_close` is the day's closing price before filling.
_TAIL_FIELDS = {
    "post_date": "date",
    "pos": "bigint",
    "neg": "bigint",
    "bi": "double",
    "bi_simple": "double",
    "close_price": "double",
    "quoted_close": "double",
}
TAILS_SCHEMA = f"stock_id string, tail array<struct<{', '.join(map(' '.join, _TAIL_FIELDS.items()))}>>"


def find_starting_points(changed_days: DataFrame, tails: DataFrame) -> DataFrame:
    """Return each changed stock's `first_change` date and its `tail`, which is null if missing or lacking lookback."""
    first_changes = changed_days.groupBy("stock_id").agg(
        F.min("post_date").alias("first_change")
    )
    is_full_history = F.size("tail") < TAIL_ROWS
    has_enough_lookback = F.get("tail", MOVING_AVERAGE_ROWS - 2)["post_date"] < F.col(
        "first_change"
    )
    usable_tail = F.when(is_full_history | has_enough_lookback, F.col("tail"))
    return first_changes.join(tails, "stock_id", "left").withColumn("tail", usable_tail)


def smooth_incrementally(starting_points: DataFrame, days: DataFrame) -> DataFrame:
    """Smooth `days` (`pos`, `neg`, `close_price`), which holds the changed days and all days of stocks with no tail.

    Rows flagged `revised` match a full recomputation of the index. The rest are returned only for `extract_tails`.
    """
    tail_rows = starting_points.select("stock_id", "first_change", F.inline("tail"))
    lookback_rows = tail_rows.filter("post_date < first_change").drop("first_change")
    unchanged = tail_rows.filter("post_date >= first_change").join(
        days, DAY_KEY, "anti"
    )
    unfilled = days.unionByName(
        unchanged.selectExpr(*DAY_KEY, "pos", "neg", "quoted_close AS close_price")
    )
    series = (
        with_indices(unfilled)
        .withColumn("quoted_close", F.col("close_price"))
        .unionByName(lookback_rows)
    )
    smoothed = smooth(series, ["close_price"]).join(
        starting_points.drop("tail"), "stock_id"
    )
    return smoothed.withColumn("revised", F.expr("post_date >= first_change")).drop(
        "first_change"
    )


def extract_tails(smoothed: DataFrame) -> DataFrame:
    """Collect each stock's latest `TAIL_ROWS` rows from the output of `smooth_incrementally`, as `TAILS_SCHEMA`."""
    latest_rows = top_per_group(
        smoothed, ["stock_id"], [F.desc("post_date")], TAIL_ROWS
    )
    return latest_rows.groupBy("stock_id").agg(
        F.sort_array(F.collect_list(F.struct(*_TAIL_FIELDS))).alias("tail")
    )
