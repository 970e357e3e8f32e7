"""TF-IDF features in long format: one row per text and term, with no limit on vocabulary size."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.operators.joins import LookupTable
from tickertone.operators.rows import number_rows

_TOKENS_PER_TASK = 500_000

# Partitioning by group causes more skew than partitioning by text, so use a lower target to leave headroom.
_GROUPED_TOKENS_PER_TASK = _TOKENS_PER_TASK // 4


def smoothed_idf(n_texts: Column, doc_freq: Column) -> Column:
    """Return the smoothed inverse document frequency plus one, so a term found in every text has nonzero weight."""
    return F.ln((n_texts + 1) / (doc_freq + 1)) + 1


def fit_idf(texts: DataFrame, tokens: Column) -> DataFrame:
    """Compute `doc_freq` and `idf` for every `term`. Blank and duplicate texts count as documents."""
    doc_terms = texts.select(F.explode(F.array_distinct(tokens)).alias("term"))
    doc_freqs = doc_terms.groupBy("term").agg(F.count("*").alias("doc_freq"))
    return doc_freqs.withColumn(
        "idf", smoothed_idf(texts.agg(F.count("*")).scalar(), F.col("doc_freq"))
    )


def assign_term_numbers(vocabulary: DataFrame) -> DataFrame:
    """Add `term_no`, a zero-based index of the terms in code point order."""
    return number_rows(vocabulary, ["term"], "term_no").rows.withColumn(
        "term_no", F.col("term_no") - 1
    )


def count_terms(
    texts: DataFrame,
    tokens: Column,
    key: Sequence[str],
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences of each `term` in each text, as `term_count`.

    `partition_cols` is a subset of `key`. It co-locates groups of texts, so each must be much smaller than a partition.
    """
    # By default Spark sizes partitions from the compressed texts, which grow many times larger once exploded.
    n_tokens = texts.agg(F.sum(F.array_size(tokens))).first()[0] or 0
    tokens_per_task = _GROUPED_TOKENS_PER_TASK if partition_cols else _TOKENS_PER_TASK
    n_partitions = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_tokens / tokens_per_task),
    )
    # Repartition before exploding: texts are cheaper to shuffle than tokens, and later per-text steps need no shuffle.
    occurrences = texts.repartition(n_partitions, *(partition_cols or key)).select(
        *key, F.explode(tokens).alias("term")
    )
    # Few terms repeat within a text, so an aggregation would hold nearly every row in memory twice. A window needs
    # only one sort, which computing the weights requires anyway.
    term_window = Window.partitionBy(*key, "term").orderBy("term")
    window_cols = {
        "term_count": F.count("*").over(term_window).cast("int"),
        "_copy": F.row_number().over(term_window),
    }
    return occurrences.withColumns(window_cols).filter("_copy = 1").drop("_copy")


def compute_tfidf(
    texts: DataFrame,
    tokens: Column,
    key: Sequence[str],
    vocabulary: LookupTable,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each text's in-vocabulary terms with their vocabulary columns, `term_count` and `weight`.

    The weight is the term count times the IDF, L2-normalised per text.
    `partition_cols` co-locates texts, as in `count_terms`.
    """
    known_terms = vocabulary.join(count_terms(texts, tokens, key, partition_cols), key)
    tfidf = F.col("term_count") * F.col("idf")
    return known_terms.withColumn(
        "weight", tfidf / F.sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy(*key)))
    )
