"""Low-cost approximate statistics over large histories, using mergeable sketches and deterministic sampling."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.defaults import SEED
from tickertone.functions.statistics import random_sort_key
from tickertone.functions.text import words
from tickertone.operators.rows import top_per_group

# 2^14 registers keep the standard error of distinct counts below 1%.
_HLL_LOG_REGISTERS = 14

# The error of a frequent-items sketch is at most this factor * item count / sketch capacity.
_FREQUENT_ITEMS_ERROR = 3.5

# Number of per-task sketches combined in each intermediate merge, before the final merge.
_SKETCHES_PER_MERGE = 512

_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def estimate_distinct_posts(posts: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct post counts per stock and month. A null key marks a total."""
    month = F.trunc("crawl_date", "month").alias("crawl_month")
    sketch = F.hll_sketch_agg(
        F.xxhash64("stock_id", "post_id"), _HLL_LOG_REGISTERS
    ).alias("sketch")
    # Compute totals by merging the finest-grained sketches, so each post is hashed and counted only once.
    monthly_sketches = posts.groupBy("stock_id", month).agg(
        F.count("*").alias("n_rows"), sketch
    )
    return monthly_sketches.cube("stock_id", "crawl_month").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_posts"),
    )


def estimate_frequent_terms(scored: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return, per polarity, every term with at least `min_share` of all occurrences and none below `min_share / 2`.

    Sketches are sized for a maximum error of `min_share / 4`, and the threshold is midway between the two bounds.
    """
    capacity = math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4))
    max_terms = math.ceil(2 / min_share)
    occurrences = scored.filter("polarity IN (0, 1)").select(
        "polarity",
        F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE).alias("merge_group"),
        F.explode(words("title")).alias("term"),
    )
    sketches = (
        occurrences.groupBy("polarity", "merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {capacity}) AS sketch"),
            F.count("*").alias("n_words"),
        )
        .groupBy("polarity")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
            F.sum("n_words").alias("n_words"),
        )
    )
    estimate_expr = (
        f"inline(approx_top_k_estimate(sketch, {max_terms})) AS (term, approx_count)"
    )
    term_counts = sketches.selectExpr("polarity", estimate_expr, "n_words")
    return term_counts.filter(
        F.col("approx_count") >= F.col("n_words") * (0.75 * min_share)
    )


def estimate_decision_quantiles(
    scored: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate five quantiles of `decision` per crawl date, each within `rank_error` of its true rank."""
    approx_quantiles = F.percentile_approx(
        "decision", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    daily_stats = scored.groupBy("crawl_date").agg(
        F.count("*").alias("n_posts"), approx_quantiles.alias("quantiles")
    )
    quantile_cols = (
        F.get("quantiles", i).alias(name) for i, name in enumerate(_QUANTILES)
    )
    return daily_stats.select("crawl_date", "n_posts", *quantile_cols)


def sample_per_day(posts: DataFrame, size: int = 400, seed: int = SEED) -> DataFrame:
    """Return a uniform, deterministic sample of `size` posts per `post_date`, with the daily total as `n_posts`.

    The sample consists of the posts with the lowest random keys. The daily total gives a threshold for those keys,
    so nearly all other posts are filtered out during the scan, before any sort or shuffle.
    """
    # Small enough to broadcast: one row per calendar day.
    daily_totals = F.broadcast(
        posts.groupBy("post_date").agg(F.count("*").alias("n_posts"))
    )
    # By the Chernoff bound, the probability that fewer than `size` posts pass the filter is below exp(-100).
    expected_candidates = size + 200 + math.sqrt(200 * size)
    sort_key = random_sort_key("seq", seed)
    is_candidate = sort_key / float(2**64) + 0.5 <= expected_candidates / F.col(
        "n_posts"
    )
    candidates = posts.join(daily_totals, "post_date").filter(is_candidate)
    return top_per_group(
        candidates, ["post_date"], [sort_key, F.col("seq")], size
    ).drop("rank_no")
