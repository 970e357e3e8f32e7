"""Mine collocations: strongly associated word sequences such as names, technical terms and fixed expressions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.phrase_counts import count_phrases
from tickertone.operators.joins import KeySalter
from tickertone.runtime import checkpoint_reliably, get_target_parallelism

_PHRASE_KEY = ["lang", "phrase"]
_SCORE_SCALE = 1_000_000

# Fan-in of the top-k reduction: each task merges the top rows of this many salt buckets.
_SALT_BUCKETS_PER_TASK = 64


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    absorbing_percent: int = 80,
    top: int = 2000,
) -> DataFrame:
    """Return the `top` collocations per `lang` among the phrases from `count_phrases`, with a 1-based `rank`.

    A multi-word `phrase` occurs `a` times among the language's `n` words. When it is split in two, its parts occur `l`
    and `r` times. Its `score` is the minimum Dice coefficient 2a / (l + r) over all splits, in integer millionths.
    It is dropped if a longer frequent phrase accounts for at least `absorbing_percent` of its occurrences.
    `left_extension` and `right_extension` are the highest counts of a frequent phrase with one more word on that
    side, or 0.

    Ties between splits go to the earliest. Ties in score are broken by higher count, then by phrase in byte order.
    Null text is treated as empty and a null language as `und`. Texts are never truncated, and duplicate rows are each
    counted. Other columns are ignored, and empty input gives an empty result.
    """
    counts = checkpoint_reliably(count_phrases(docs, max_words, min_count))
    candidates = counts.selectExpr(
        *_PHRASE_KEY, "count AS a", "split(phrase, ' ') AS words"
    ).filter("size(words) > 1")
    scored_df = (
        _score_weakest_splits(candidates, counts)
        .join(_aggregate_extensions(candidates), _PHRASE_KEY, "left")
        .fillna(0)
    )
    # A phrase is at least as frequent as any phrase containing it, so checking one-word extensions is enough.
    max_extension = _to_decimal(F.greatest("left_extension", "right_extension"))
    ranked_df = _top_k_per_language(
        scored_df.filter(
            (max_extension == 0)
            | (100 * max_extension < absorbing_percent * _to_decimal(F.col("a")))
        ),
        top,
    )
    word_totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    return ranked_df.join(word_totals, "lang").select(
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
        "left_extension",
        "right_extension",
    )


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate's `score`, `l` and `r`. The join is salted because frequent words skew the join key."""
    parts_expr = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - size(words)))"
    splits = candidates.withColumn(
        "cut", F.expr("explode(sequence(1, size(words) - 1))")
    )
    parts = splits.select(
        *_PHRASE_KEY, "a", "cut", F.posexplode(F.expr(parts_expr)).alias("side", "part")
    )
    part_counts = KeySalter(parts, ["lang", "part"], ["phrase"]).join(
        counts.withColumnRenamed("phrase", "part")
    )
    side_counts = (
        F.max(F.when(F.col("side") == side, F.col("count"))).alias(name)
        for side, name in enumerate("lr")
    )
    score = F.call_function(
        "div",
        2 * _SCORE_SCALE * _to_decimal(F.col("a")),
        _to_decimal(F.col("l")) + F.col("r"),
    )
    scored_splits = (
        part_counts.groupBy(*_PHRASE_KEY, "a", "cut")
        .agg(*side_counts)
        .withColumn("score", score)
    )
    weakest_splits = scored_splits.groupBy(*_PHRASE_KEY, "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest")
    )
    return weakest_splits.select(*_PHRASE_KEY, "a", "weakest.*")


def _aggregate_extensions(candidates: DataFrame) -> DataFrame:
    subphrases_expr = """inline(array(
        struct(substring_index(phrase, ' ', 1 - size(words)) AS phrase, a AS left_extension, 0L AS right_extension),
        struct(substring_index(phrase, ' ', size(words) - 1) AS phrase, 0L AS left_extension, a AS right_extension)
    ))"""
    max_counts = (
        F.max(name).alias(name) for name in ("left_extension", "right_extension")
    )
    return (
        candidates.filter("size(words) > 2")
        .selectExpr("lang", subphrases_expr)
        .groupBy(_PHRASE_KEY)
        .agg(*max_counts)
    )


def _top_k_per_language(scored_df: DataFrame, top: int) -> DataFrame:
    """Return the `top` rows per language with their `rank`. Ranks in salted rounds, as one language may dominate."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    n_salt_buckets = get_target_parallelism(scored_df.sparkSession)
    while True:
        salted_window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_salt_buckets))
        ).orderBy(*order)
        scored_df = scored_df.withColumn(
            "rank", F.row_number().over(salted_window).cast("bigint")
        ).filter(F.col("rank") <= top)
        if n_salt_buckets == 1:
            return scored_df
        n_salt_buckets = -(-n_salt_buckets // _SALT_BUCKETS_PER_TASK)


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal so that multiplying it does not overflow."""
    return count.cast("decimal(20, 0)")
