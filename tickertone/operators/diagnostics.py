"""Sentiment model diagnostics: classification metrics, vocabulary coverage and term contributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import words
from tickertone.operators.joins import LookupTable, split_skewed_keys
from tickertone.operators.rows import top_per_group
from tickertone.operators.tfidf import compute_tfidf
from tickertone.runtime import checkpoint_reliably
from tickertone.schemas import POST_KEY

# Round contributions before ranking so that floating-point summation order cannot break ties.
_RANKING_DECIMALS = 9

# Stocks whose titles exceed this many bytes are split into slices of about this size. Several slices fit in one task.
_SLICE_BYTES = 128 << 10


def classification_report(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute confusion matrix counts, accuracy, precision, recall and F1 for `polarity` against `label`."""
    counts = predictions.groupBy(*group_cols).agg(
        F.expr("count_if(label = 1 AND polarity = 1) AS tp"),
        F.expr("count_if(label = 0 AND polarity = 1) AS fp"),
        F.expr("count_if(label = 1 AND polarity = 0) AS fn"),
        F.expr("count_if(label = 0 AND polarity = 0) AS tn"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(tp, tp + fp) AS precision_score",
        "try_divide(tp, tp + fn) AS recall_score",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1_score",
    )


def coverage_by_day(posts: DataFrame, model: DataFrame) -> DataFrame:
    """Count out-of-vocabulary words and titles with no in-vocabulary words, per crawl date."""
    tokens = posts.select(
        "seq", "crawl_date", F.posexplode_outer(words("title")).alias("place", "term")
    )
    flagged_tokens = LookupTable(
        model.select("term", F.lit(True).alias("known")), "term"
    ).join(tokens, ["seq"], "left")
    # Group known words by title and unknown words by term, so that one shuffle yields both distinct counts.
    partial_counts = flagged_tokens.groupBy(
        "crawl_date",
        F.expr("if(known, seq, NULL) AS read_title"),
        F.expr("if(known, NULL, term) AS unknown_term"),
    ).agg(
        F.count("term").alias("n_words"),
        F.expr("count_if(coalesce(place, 0) = 0) AS n_titles"),
    )
    daily_coverage = partial_counts.groupBy("crawl_date").agg(
        F.expr("sum(n_titles) AS n_titles"),
        F.expr("sum(n_words) AS n_words"),
        F.expr("sum(if(unknown_term IS NULL, 0, n_words)) AS n_unknown"),
        F.expr("count(unknown_term) AS n_unknown_terms"),
        F.expr("sum(n_titles) - count(read_title) AS n_blind_titles"),
    )
    return daily_coverage.withColumn(
        "unknown_share", F.try_divide("n_unknown", "n_words")
    )


def unknown_terms(posts: DataFrame, model: DataFrame, size: int = 100) -> DataFrame:
    """Return the out-of-vocabulary terms that appear in the most posts. `posts` must be deduplicated."""
    post_terms = posts.select(
        "stock_id", F.explode(F.array_distinct(words("title"))).alias("term")
    )
    term_counts = post_terms.groupBy("term").agg(
        F.count("*").alias("n_posts"), F.count_distinct("stock_id").alias("n_stocks")
    )
    order_by = [F.desc("n_posts"), F.asc("term")]
    return top_per_group(
        term_counts.join(model, "term", "anti").orderBy(*order_by).limit(size),
        [],
        order_by,
        size,
    )


def top_contributing_terms(
    posts: DataFrame, model: DataFrame, size: int = 10
) -> DataFrame:
    """Return the terms with the largest positive and negative contributions to each stock's decision scores.

    Titles are shuffled by stock because they are smaller than their per-term aggregates. A non-skewed stock is
    aggregated and ranked in the same task that computes its TF-IDF weights. A skewed stock is split across tasks, and
    only its partial aggregates are shuffled again.
    """
    titles = checkpoint_reliably(posts.select(*POST_KEY, "title"))
    vocabulary = LookupTable(model, "term")
    if not vocabulary.is_small:
        # The join shuffles by term, which would undo any partitioning by stock.
        return _rank_term_contributions(titles, vocabulary, size)
    non_skewed, skewed = split_skewed_keys(
        titles, ["stock_id"], ["post_id"], F.octet_length("title"), _SLICE_BYTES
    )
    ranked = _rank_term_contributions(non_skewed, vocabulary, size, ["stock_id"])
    return ranked.union(
        _rank_term_contributions(skewed, vocabulary, size, ["stock_id", "_slice"])
    )


def _rank_term_contributions(
    titles: DataFrame,
    vocabulary: LookupTable,
    size: int,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    contributions = (
        compute_tfidf(
            titles,
            words("title"),
            titles.drop("title").columns,
            vocabulary,
            partition_cols,
        )
        .groupBy("stock_id", "term")
        .agg(
            F.count("*").alias("n_posts"), F.expr("sum(weight * coef) AS contribution")
        )
        .filter("contribution != 0")
        .withColumn("side", F.expr("if(contribution > 0, 'bullish', 'bearish')"))
    )
    order_by = [F.round(F.abs("contribution"), _RANKING_DECIMALS).desc(), F.asc("term")]
    ranked = top_per_group(contributions, ["stock_id", "side"], order_by, size)
    return ranked.select(
        "stock_id", "side", "rank_no", "term", "n_posts", "contribution"
    )
