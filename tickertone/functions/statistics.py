"""Statistical expressions for computing and evaluating the sentiment index."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Minimum number of pairs, and minimum range of each variable, required to compute a correlation.
_MIN_PAIRS = 3
_MIN_VALUE_RANGE = 1e-9


def polarity_counts(polarity_col: str = "polarity") -> tuple[Column, Column]:
    """Return the `pos` and `neg` count aggregates. Polarities other than 1 and 0 are ignored."""
    return F.count_if(F.col(polarity_col) == 1).alias("pos"), F.count_if(
        F.col(polarity_col) == 0
    ).alias("neg")


def bullish_ratio(pos: Column, neg: Column) -> Column:
    """Return the ratio of bullish to bearish posts, with add-one smoothing so that it is always defined."""
    return (pos + 1) / (neg + 1)


def bullishness(pos: Column, neg: Column) -> Column:
    """Return the bullishness index: the natural logarithm of the bullish ratio."""
    return F.ln(bullish_ratio(pos, neg))


def simple_bullishness(pos: Column, neg: Column) -> Column:
    """Return the bullish share minus the bearish share, in [-1, 1], or null if there are no labelled posts."""
    return F.try_divide(pos - neg, pos + neg)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation aggregate, or null if there are too few pairs or a variable is near-constant."""
    min_range = F.least(F.max(x) - F.min(x), F.max(y) - F.min(y))
    return F.when(
        (F.count("*") >= _MIN_PAIRS) & (min_range >= _MIN_VALUE_RANGE),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
    )


def random_sort_key(row_id: Column | str, seed: int) -> Column:
    """Return a pseudorandom sort key. Unlike `rand`, it is deterministic across partitionings and task retries."""
    return F.xxhash64(F.lit(seed).cast("bigint"), row_id)


def standard_normal(seed: int, *key_cols: Column) -> Column:
    """Return a deterministic sample from the standard normal distribution, using the Box-Muller transform."""

    def uniform(stream: int) -> Column:
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed).cast("bigint"), *key_cols, F.lit(stream)), 11
        )
        return (bits + 1) / float(2**53)

    return F.sqrt(F.ln(uniform(0)) * -2) * F.cos(uniform(1) * math.tau)
