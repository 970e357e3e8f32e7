"""Text scoring with a linear sentiment model stored as a table of `term, idf, coef`."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.sparse import count_terms, inverse_l2_norms
from tickertone.functions.text import Tokenizer, words
from tickertone.operators.joins import LookupTable
from tickertone.operators.segmentation import BaseSegmenter
from tickertone.operators.tfidf import compute_tfidf
from tickertone.schemas import INTERCEPT_TERM


class Scorer:
    """Classifies texts. The decision value is the intercept plus the dot product of TF-IDF weights and coefficients.

    A small model is broadcast and applied as one sparse product per Arrow batch, which avoids a shuffle.
    A larger one is joined to the texts' terms. `tokenizer` splits titles into words by default; pass
    `functions.text.characters` for character-level tokens.
    """

    def __init__(self, model: DataFrame, tokenizer: Tokenizer = words):
        self._terms = LookupTable(model.select("term", "idf", "coef"), "term")
        self._tokenizer = tokenizer

    def score(self, df: DataFrame, tokens: Column, key: Sequence[str]) -> DataFrame:
        """Add or replace `n_known` (distinct in-vocabulary tokens), `decision` and `polarity` (1 bullish, 0 bearish).

        Out-of-vocabulary tokens are ignored; if none remain, the decision value is the intercept. `key` only
        distributes rows with identical tokens across tasks. It need not be unique and never affects a score.
        """
        df = df.drop("n_known", "decision", "polarity")
        if self._terms.is_small:
            scored = df.withColumn("_score", self._product(tokens)).select(
                *df.columns, "_score.*"
            )
        else:
            scored = self._score_by_join(df, tokens, key)
        return scored.withColumn("polarity", (F.col("decision") > 0).cast("int"))

    def score_titles(self, posts: DataFrame, key: Sequence[str]) -> DataFrame:
        """Score the segmented `title` of each post."""
        return self.score(posts, self._tokenizer("title"), key)

    @cached_property
    def _product(self) -> Callable[[Column], Column]:
        model = self._terms.table.toArrow().sort_by("term")
        intercepts = (
            model["coef"].filter(pc.equal(model["term"], INTERCEPT_TERM)).to_pylist()
        )
        intercept = intercepts[-1] if intercepts else 0.0
        sc = self._terms.table.sparkSession.sparkContext
        broadcast = sc.broadcast(
            (
                model["term"].combine_chunks(),
                model["idf"].to_numpy(),
                model["coef"].to_numpy(),
            )
        )

        @F.arrow_udf("struct<n_known int, decision double>")
        def linear_score(token_lists: pa.Array) -> pa.Array:
            vocabulary, idf, coef = broadcast.value
            n_rows = len(token_lists)
            row_ids, term_ids, counts = count_terms(token_lists, vocabulary)
            weights = counts * idf[term_ids]
            dot_products = np.bincount(
                row_ids, weights * coef[term_ids], n_rows
            ) * inverse_l2_norms(row_ids, weights, n_rows)
            n_known = np.bincount(row_ids, minlength=n_rows).astype(np.int32)
            return pa.StructArray.from_arrays(
                [n_known, dot_products + intercept], ["n_known", "decision"]
            )

        return linear_score

    def _score_by_join(
        self, df: DataFrame, tokens: Column, key: Sequence[str]
    ) -> DataFrame:
        intercept = (
            self._terms.table.filter(F.col("term") == INTERCEPT_TERM)
            .select("coef")
            .scalar()
        )
        text_key = {"_row": F.xxhash64(*key), "_text": F.xxhash64(tokens)}
        keyed = df.withColumns(text_key)
        texts = keyed.select(*text_key, tokens.alias("_tokens")).distinct()
        dot_products = (
            compute_tfidf(texts, F.col("_tokens"), list(text_key), self._terms)
            .groupBy(*text_key)
            .agg(
                F.count("*").cast("int").alias("n_known"),
                F.expr("sum(weight * coef)").alias("decision"),
            )
        )
        return (
            keyed.join(dot_products, list(text_key), "left")
            .fillna({"n_known": 0, "decision": 0.0})
            .withColumn(
                "decision", F.col("decision") + F.coalesce(intercept, F.lit(0.0))
            )
            .select(*df.columns, "n_known", "decision")
        )


def predict_sentences(
    sentences: DataFrame, segmenter: BaseSegmenter, scorer: Scorer
) -> DataFrame:
    """Segment and classify raw `line_id, sentence` rows, returning `line_id, segmented, decision, polarity`."""
    segmented = segmenter.segment(sentences, F.col("sentence"), ["line_id"])
    titles = segmented.select("line_id", F.array_join("words", " ").alias("title"))
    return scorer.score_titles(titles, ["line_id"]).selectExpr(
        "line_id", "title AS segmented", "decision", "polarity"
    )
