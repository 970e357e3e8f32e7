"""Data skipping: read only the parts of a large Parquet table that may contain a batch's IDs.

Post IDs increase over time, so a batch is a dense range of new IDs plus a few outliers: old posts that are pinned or
have new replies. A single min/max range would cover the full history, so the batch is split at its widest gaps.
Dense ranges are pushed down as range predicates, which skip files and pages of a sorted table by their statistics.
Outliers are pushed down as IN lists, which also skip row groups by their Bloom filters.
"""

import math
import re
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# These cap the predicate size. Beyond them, the narrowest gaps are scanned along with the surrounding IDs.
_MAX_STRETCHES = 4096
_MAX_RANGES = 16

# Planning one more range costs about as much as scanning this many bytes, so smaller tables get fewer ranges.
_TABLE_BYTES_PER_RANGE = 512 << 10
_MIN_CANDIDATE_RANGES = 128

# Spark pushes IN lists up to this size to Parquet value by value. Longer lists skip pages only by their min and max.
_IDS_PER_IN_LIST = 10

_IDS_PER_TASK = 2_000_000


class _IdRange(NamedTuple):
    low: bytes
    high: bytes


def lookup_writer_options(column: str) -> dict[str, str | bool]:
    """Return writer options for a table sorted by an ID column: a Bloom filter, small row groups and small pages."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        # Keep the false positive rate low: a row group is skipped only if its filter rejects every ID in a long list.
        f"parquet.bloom.filter.fpp#{column}": "0.00001",
        f"parquet.bloom.filter.candidates.number#{column}": "8",
        "parquet.bloom.filter.adaptive.enabled": True,
        # Parquet omits the Bloom filter for dictionary-encoded columns, and unique IDs gain nothing from that encoding.
        f"parquet.enable.dictionary#{column}": False,
        "parquet.block.size": str(16 << 20),
        "parquet.page.row.count.limit": "2000",
    }


def get_table_bytes(stored: DataFrame) -> int:
    """Return the size of a stored table in bytes, based on its file listing."""
    return stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def prune_by_ids(
    stored: DataFrame, batch: DataFrame, column: str, n_rows: int
) -> DataFrame:
    """Return a superset of the `stored` rows whose string `column` occurs in `batch`, which has about `n_rows` rows."""
    n_ranges = min(
        _MIN_CANDIDATE_RANGES + get_table_bytes(stored) // _TABLE_BYTES_PER_RANGE,
        _MAX_STRETCHES,
    )
    candidates = _find_id_ranges(batch, column, n_rows, n_ranges)
    ranges = _merge_ranges(
        [candidate for candidate in candidates if candidate.low < candidate.high]
    )
    outliers = [
        candidate
        for candidate in candidates
        if not any(r.low <= candidate.low <= r.high for r in ranges)
    ]
    range_matches = stored.filter(_in_ranges_sql(column, ranges))
    if not outliers:
        return range_matches
    # Scan for outliers separately, since Bloom filters cannot prune for a predicate that is ORed with a range.
    return range_matches.union(
        stored.filter(_in_list_sql(column, [outlier.low for outlier in outliers]))
    )


def _find_id_ranges(
    df: DataFrame, column: str, n_rows: int, n_ranges: int
) -> list[_IdRange]:
    """Return about `n_ranges` sorted, disjoint ranges covering all IDs. Gaps are found within each range partition."""
    n_partitions = math.ceil((n_rows + 1) / _IDS_PER_TASK)
    ids = (
        df.select(F.col(column).alias("id"))
        .dropna()
        .repartitionByRange(n_partitions, "id")
    )
    window = Window.partitionBy("task").orderBy("id")
    neighbours = ids.withColumn("task", F.spark_partition_id()).select(
        "id",
        F.lag("id").over(window).alias("previous"),
        F.lead("id").over(window).alias("next"),
    )
    is_boundary = F.isnull("previous") | F.isnull("next")
    width = F.abs(_id_to_fraction("id") - _id_to_fraction("previous"))
    gaps = neighbours.filter(is_boundary | (F.col("previous") < F.col("id"))).orderBy(
        is_boundary.desc(), width.desc()
    )
    widest_gaps = gaps.limit(n_ranges + 2 * n_partitions).selectExpr(
        "binary(previous) AS low", "binary(id) AS high"
    )
    id_pairs = list(zip(*widest_gaps.toArrow().to_pydict().values()))
    if not id_pairs:
        return []
    splits = sorted(
        (low, high) for low, high in id_pairs if low is not None and low < high
    )
    bounds = [
        min(high for _, high in id_pairs),
        *(bound for gap in splits for bound in gap),
        max(high for _, high in id_pairs),
    ]
    return list(map(_IdRange, bounds[::2], bounds[1::2]))


def _id_to_fraction(ids: str) -> Column:
    """Convert an ID's digits to a decimal fraction, which follows their lexicographic order."""
    return F.concat(F.lit("0."), F.regexp_replace(ids, "[^0-9]", ""), F.lit("0")).cast(
        "double"
    )


def _merge_ranges(ranges: list[_IdRange]) -> list[_IdRange]:
    """Merge sorted ranges into at most `_MAX_RANGES`, keeping only the widest gaps."""
    if not ranges:
        return []
    positions = [
        [float(b"0." + re.sub(rb"\D", b"", bound)) for bound in id_range]
        for id_range in ranges
    ]
    gaps_by_width = sorted(
        range(1, len(ranges)), key=lambda i: -abs(positions[i][0] - positions[i - 1][1])
    )
    split_indices = [0, *sorted(gaps_by_width[: _MAX_RANGES - 1]), len(ranges)]
    return [
        _IdRange(ranges[start].low, ranges[end - 1].high)
        for start, end in pairwise(split_indices)
    ]


def _in_ranges_sql(column: str, ranges: list[_IdRange]) -> str:
    """Build a SQL predicate that tests whether `column` falls in any of the sorted ranges."""
    cases = [
        (low, f"{column} >= {_sql_literal(low)} AND {column} <= {_sql_literal(high)}")
        for low, high in ranges
    ]
    return _binary_search_sql(column, cases) if cases else "false"


def _in_list_sql(column: str, ids: list[bytes]) -> str:
    """Build a SQL predicate that tests whether `column` is one of the sorted IDs."""
    chunks = (
        ids[start : start + _IDS_PER_IN_LIST]
        for start in range(0, len(ids), _IDS_PER_IN_LIST)
    )
    cases = [
        (chunk[0], f"{column} IN ({', '.join(map(_sql_literal, chunk))})")
        for chunk in chunks
    ]
    # The lambda excludes the filter from whole-stage code generation, which cannot split a method this long.
    return f"{_binary_search_sql(column, cases)} AND exists(array({column}), value -> value IS NOT NULL)"


def _binary_search_sql(column: str, cases: list[tuple[bytes, str]]) -> str:
    """Nest predicates, sorted by their lowest matching ID, into a binary search so that each row evaluates only one."""
    if len(cases) == 1:
        return f"({cases[0][1]})"
    lower = cases[: len(cases) // 2]
    upper = cases[len(cases) // 2 :]
    below, above = (f"{column} {op} {_sql_literal(upper[0][0])}" for op in ("<", ">="))
    return f"({below} AND {_binary_search_sql(column, lower)} OR {above} AND {_binary_search_sql(column, upper)})"


def _sql_literal(value: bytes) -> str:
    """Format an ID as a SQL literal. Filters use SQL because thousands of `Column` literals cost one JVM call each."""
    return f"'{value.decode()}'" if value.isalnum() else f"string(X'{value.hex()}')"
