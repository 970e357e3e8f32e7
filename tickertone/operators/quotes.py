"""Daily prices: parsing downloaded price files and preparing quotes for joins."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.fields import (
    null_if_empty,
    parse_count,
    parse_date,
    parse_decimal,
)
from tickertone.schemas import QUOTE_KEY


class QuoteField(NamedTuple):
    """A price file field: its header, its output column (None to skip it) and its parser."""

    header: str
    column: str | None
    parse: Callable[[Column], Column] = parse_decimal


# The twelve fields of a downloaded price file. The stock code is skipped because it comes from the file name.
FULL_LAYOUT = (
    QuoteField("日期", "trade_date", parse_date),
    QuoteField("股票代码", None),
    QuoteField("名称", "stock_name", null_if_empty),
    QuoteField("收盘价", "close_price"),
    QuoteField("最高价", "high_price"),
    QuoteField("最低价", "low_price"),
    QuoteField("开盘价", "open_price"),
    QuoteField("前收盘", "previous_close"),
    QuoteField("涨跌额", "price_change"),
    QuoteField("涨跌幅", "percent_change"),
    QuoteField("成交量", "volume", parse_count),
    QuoteField("成交金额", "turnover"),
)

# The six fields of a price file with English headers.
SHORT_LAYOUT = (
    QuoteField("date", "trade_date", parse_date),
    QuoteField("open", "open_price"),
    QuoteField("high", "high_price"),
    QuoteField("low", "low_price"),
    QuoteField("close", "close_price"),
    QuoteField("volume", "volume", parse_count),
)


def decode_files(files: DataFrame, encoding: str = "gbk") -> DataFrame:
    """Decode each stock's price file into a `lines` array."""
    return files.select(
        "stock_id", _decode_lines("file_bytes", encoding).alias("lines")
    )


def parse_quotes(
    decoded: DataFrame,
    columns: Sequence[str] | None = None,
    layout: Sequence[QuoteField] = FULL_LAYOUT,
) -> DataFrame:
    """Parse the first well-formed line for each stock and date, returning all columns or the key plus `columns`.

    Each stock has a single file, so dates are deduplicated within its row, without a shuffle.
    """

    def to_entry(line: Column, index: Column) -> Column:
        date = F.when(_has_all_fields(line, layout), _parse_line_date(line))
        return F.struct(date.alias("date"), index.alias("place"), line.alias("line"))

    sorted_entries = F.sort_array(
        F.filter(
            F.transform("lines", to_entry), lambda entry: entry["date"].isNotNull()
        )
    )
    first_per_date = F.filter(
        "entries",
        lambda entry, i: (i == 0) | (entry["date"] != F.get("entries", i - 1)["date"]),
    )
    lines = decoded.select("stock_id", sorted_entries.alias("entries")).select(
        "stock_id", F.inline(first_per_date)
    )
    selected_fields = {
        i: field
        for i, field in enumerate(layout)
        if field.column and (columns is None or field.column in [*QUOTE_KEY, *columns])
    }
    # Reuse the parsed date. Deriving it from `fields` would make a join on the date split every line again.
    values = [
        (F.col("date") if i == 0 else field.parse(F.get("fields", i))).alias(
            field.column
        )
        for i, field in selected_fields.items()
    ]
    # Stop splitting after the last selected field.
    return lines.withColumn(
        "fields", F.split("line", ",", max(selected_fields) + 2)
    ).select("stock_id", *values)


def find_malformed_lines(decoded: DataFrame) -> DataFrame:
    """Return lines with a wrong field count or invalid date, with line numbers. Headers and empty lines are ignored."""
    line = F.col("raw_line")
    header = ",".join(field.header for field in FULL_LAYOUT)
    lines = decoded.select(
        "stock_id", F.posexplode_outer("lines").alias("place", "raw_line")
    )
    is_malformed = ~line.isin("", header) & (
        ~_has_all_fields(line, FULL_LAYOUT) | _parse_line_date(line).isNull()
    )
    return lines.filter(is_malformed).selectExpr(
        "stock_id", "place + 1 AS line_no", "raw_line"
    )


def deduplicate_quotes(quotes: DataFrame) -> DataFrame:
    """Return one row per stock and date, with NaN replaced by null. Duplicates are assumed to be identical."""
    aggregates = (
        F.max(name).alias(name) for name in quotes.columns if name not in QUOTE_KEY
    )
    return replace_nan_with_null(quotes).groupBy(QUOTE_KEY).agg(*aggregates)


def replace_nan_with_null(quotes: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, so that gaps get filled and NaN does not propagate into averages."""
    double_columns = [name for name, dtype in quotes.dtypes if dtype == "double"]
    return quotes.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in double_columns}
    )


def filter_trading_days(quotes: DataFrame) -> DataFrame:
    """Return the days on which each stock traded, meaning it has a finite, positive closing price."""
    # Spark orders NaN above infinity, so the upper bound excludes both.
    is_traded = (F.col("close_price") > 0) & (F.col("close_price") < float("inf"))
    return deduplicate_quotes(
        quotes.filter(is_traded).select(*QUOTE_KEY, "close_price")
    )


def _has_all_fields(line: Column, layout: Sequence[QuoteField]) -> Column:
    return line.rlike(rf"\A(?:[^,]*+,){{{len(layout) - 1}}}+[^,]*+\z")


def _parse_line_date(line: Column) -> Column:
    return parse_date(F.substring_index(line, ",", 1))


def _decode_lines(bytes_column: str, encoding: str) -> Column:
    """Decode a file's bytes and split them into lines on LF or CRLF."""

    # Spark's built-in `decode` rejects GBK and malformed bytes unless legacy settings are enabled session-wide.
    @F.arrow_udf("array<string>")
    def decode(files: pa.Array) -> pa.Array:
        # Re-encode as UTF-8 to save memory: a Python string containing any Chinese uses two bytes even for digits.
        texts = (
            file.as_py().decode(encoding, "replace").encode().replace(b"\r\n", b"\n")
            for file in files
        )
        return pc.split_pattern(pa.array(texts, pa.string()), "\n")

    return decode(bytes_column)
