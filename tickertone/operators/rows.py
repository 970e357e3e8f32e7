"""Skew-resistant row deduplication, numbering and counting."""

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.operators.joins import LookupTable
from tickertone.runtime import checkpoint_reliably


def keep_first(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row for each key, along with any `aggregates` computed over all rows of that key.

    Null keys are treated as equal. This uses an aggregation instead of a window, so each task shuffles only
    one row per key, regardless of the number of duplicates.
    """
    value_columns = [name for name in df.columns if name not in key]
    first_row = F.min_by(F.struct(*value_columns), F.struct(*order_by)).alias("_first")
    return (
        df.groupBy(*key)
        .agg(first_row, *aggregates)
        .select("*", "_first.*")
        .drop("_first")
    )


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top `limit` rows of each group, ranked from 1 in `rank_no`.

    Spark applies limits of up to 1,000 before the shuffle, so no single task receives all of a large group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def count_by(df: DataFrame, column: str) -> Counter:
    """Count the rows for each value of a low-cardinality column."""
    return Counter(dict(df.groupBy(column).count().collect()))


class NumberedRows(NamedTuple):
    """Numbered rows and the row count of each category."""

    rows: DataFrame
    sizes: Counter


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str, per: str | None = None
) -> NumberedRows:
    """Number rows consecutively from 1 in a total order, restarting for each value of the low-cardinality `per`.

    A window would sort a whole category in one task. Instead, each task sorts and numbers one range
    partition, and only the partition sizes are collected to compute their offsets.
    """
    category = F.col(per) if per else F.lit("all")
    sort_keys = [per, *order_by] if per else order_by
    indexed = checkpoint_reliably(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                "_category": category,
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    range_key = ["_category", "_range"]
    range_stats = indexed.groupBy(range_key).agg(
        F.min("_place").alias("first"), F.count("*").alias("size")
    )
    range_stats = range_stats.toArrow().sort_by("first")

    sizes, offsets = Counter(), []
    for stats in range_stats.to_pylist():
        offsets.append(sizes[stats["_category"]] + 1 - stats["first"])
        sizes[stats["_category"]] += stats["size"]
    offset_table = range_stats.select(range_key).append_column(
        "_shift", pa.array(offsets, pa.int64())
    )
    # Safe to broadcast: at most one row per partition, plus one per category.
    numbered = indexed.join(
        F.broadcast(df.sparkSession.createDataFrame(offset_table)), range_key
    )
    return NumberedRows(
        numbered.select(
            *df.columns, (F.col("_place") + F.col("_shift")).alias(output_col)
        ),
        sizes,
    )


def number_rows_by_group(
    df: DataFrame, group_by: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number rows from 1 per group, for any number of groups. Unlike a window, this splits large groups over tasks."""
    numbered = number_rows(df, [group_by, *order_by], output_col).rows
    offsets = checkpoint_reliably(
        numbered.groupBy(group_by).agg((F.min(output_col) - 1).alias("_before"))
    )
    joined = LookupTable(offsets, group_by).join(numbered, [output_col])
    return joined.select(
        *df.columns, (F.col(output_col) - F.col("_before")).alias(output_col)
    )
