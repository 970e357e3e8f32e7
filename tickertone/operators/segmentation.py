"""Chinese word segmentation using a word frequency dictionary built from the labelled corpus."""

import math
from collections.abc import Sequence
from functools import cached_property
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.functions.lexicon import Lexicon, Spelling, exact_log
from tickertone.functions.text import (
    HAN_RANGE,
    characters,
    tokenize_without_dictionary,
    tokenize_corpus_line,
    is_chinese_word,
)
from tickertone.operators.joins import LookupTable
from tickertone.runtime import checkpoint_reliably, ensure_min_partitions


def count_words(corpus: DataFrame) -> DataFrame:
    """Build a dictionary of every `word` in the corpus and its count `freq`, with no minimum frequency."""
    occurrences = corpus.select(F.explode(tokenize_corpus_line("text")).alias("word"))
    return occurrences.groupBy("word").agg(F.count("*").alias("freq"))


def with_frequency_share(dictionary: DataFrame) -> DataFrame:
    """Add each word's relative frequency as `share`."""
    return dictionary.withColumn(
        "share", F.col("freq") / dictionary.agg(F.sum("freq")).scalar()
    )


class BaseSegmenter(Protocol):
    """Interface for word segmenters. `keeps_layout` is true if partitioning and row order are preserved."""

    keeps_layout: bool

    def segment(self, df: DataFrame, text: Column, key: Sequence[str]) -> DataFrame:
        """Segment `text` into an ordered `words` array. `key` must be unique and non-null."""


class CharacterSegmenter:
    """Fallback when there is no corpus: each Chinese character, and each run of other characters, is one word."""

    keeps_layout = True

    def segment(self, df: DataFrame, text: Column, key: Sequence[str]) -> DataFrame:
        return df.withColumn(
            "words", tokenize_without_dictionary(F.coalesce(text, F.lit("")))
        )


class Segmenter:
    """Segments runs of Chinese text into the most probable word sequence under a dictionary's unigram frequencies.

    A small dictionary is broadcast, and texts are segmented without a shuffle. A larger one stays distributed:
    only its single-character entries, about 21,000 at most, are broadcast, and each text is joined to the
    multi-character words that occur in it.

    With `find_new_words`, characters that would otherwise stay single may be merged into an out-of-vocabulary
    word, such as a new name, when that is the more probable segmentation.
    """

    def __init__(self, dictionary: DataFrame, find_new_words: bool = False):
        dictionary = checkpoint_reliably(
            dictionary.select("word", "freq", _exact_logs("freq").alias("log_freq"))
        )
        total_freq = dictionary.agg(F.sum("freq")).first()[0] or 1
        log_total = exact_log(total_freq)
        chinese_words = dictionary.filter(is_chinese_word("word"))
        self._words = LookupTable(
            chinese_words.select(
                "word", (F.col("log_freq") - log_total).alias("weight")
            ),
            "word",
        )
        self._spelling = (
            _fit_spelling_model(chinese_words, total_freq) if find_new_words else None
        )
        self.keeps_layout = self._words.is_small

        broadcast_words = (
            self._words.table
            if self._words.is_small
            else self._words.table.filter("length(word) = 1")
        )
        # An out-of-vocabulary character is weighted as if it occurred once.
        lexicon = Lexicon.from_weights(
            _to_weight_dict(*broadcast_words.toArrow().columns),
            unseen_character=-log_total,
        )
        self._broadcast = dictionary.sparkSession.sparkContext.broadcast(tuple(lexicon))

    def segment(self, df: DataFrame, text: Column, key: Sequence[str]) -> DataFrame:
        """Segment `text` into an ordered `words` array. `key` must be unique and non-null."""
        broadcast = self._broadcast
        spelling = self._spelling

        @F.arrow_udf("array<string>")
        def segment_texts(texts: pa.Array, joined_words: pa.Array = None) -> pa.Array:
            lexicon = Lexicon(*broadcast.value)
            if joined_words is not None:
                # All joined words are dictionary entries, so the whole batch can share one lexicon.
                entries = joined_words.flatten()
                weights = lexicon.weights | _to_weight_dict(
                    entries.field("word"), entries.field("weight")
                )
                lexicon = Lexicon.from_weights(weights, lexicon.unseen_character)
            return pa.array(
                [lexicon.cut(value, spelling) for value in texts.to_pylist()],
                pa.list_(pa.string()),
            )

        text = F.coalesce(text, F.lit(""))
        if self._words.is_small:
            return df.withColumn("words", segment_texts(text))
        joined = df.join(self._longer_words_within(df, text, key), list(key), "left")
        return joined.withColumn("words", segment_texts(text, "_found")).drop("_found")

    def count_new_words(self, segmented: DataFrame, *aggregates: Column) -> DataFrame:
        """Count out-of-vocabulary multi-character Chinese words in `words`, as `word, freq` plus any `aggregates`."""
        # A plain explode would add an inferred filter on `words`, making Spark segment every text twice.
        occurrences = segmented.withColumn("word", F.explode_outer("words"))
        candidates = occurrences.filter(is_long_chinese_word("word"))
        word_counts = candidates.groupBy("word").agg(
            F.count("*").alias("freq"), *aggregates
        )
        return word_counts.join(self._words.table, "word", "anti")

    @cached_property
    def _beginnings(self) -> LookupTable:
        """Prefix index mapping each two-character prefix (`pair`) to the `lengths` of the words that start with it."""
        long_words = self._words.table.filter("length(word) > 1")
        lengths = long_words.groupBy(F.expr("left(word, 2) AS pair")).agg(
            F.expr("collect_set(length(word)) AS lengths")
        )
        return LookupTable(checkpoint_reliably(lengths), "pair")

    def _longer_words_within(
        self, df: DataFrame, text: Column, key: Sequence[str]
    ) -> DataFrame:
        """Collect the multi-character dictionary words that occur anywhere in each row's text.

        Each position is first joined to the prefix index for candidate lengths, which limits the substring lookups.
        """
        max_length = self._beginnings.table.agg(F.max(F.array_max("lengths"))).scalar()
        positions = (
            df.select(
                *key,
                F.explode(
                    F.regexp_extract_all(text, F.lit(f"[{HAN_RANGE}]{{2,}}"), 0)
                ).alias("run"),
            )
            .withColumn("start", F.expr("explode(sequence(1, length(run) - 1))"))
            .select(*key, F.substr("run", "start", max_length).alias("rest"))
            .withColumn("pair", F.expr("left(rest, 2)"))
        )
        candidates = (
            self._beginnings.join(positions, key)
            .withColumn("size", F.explode("lengths"))
            .select(*key, F.left("rest", "size").alias("word"))
        )
        matches = F.collect_list(F.struct("word", "weight")).alias("_found")
        return self._words.join(candidates, key).groupBy(*key).agg(matches)


def learn_new_words(
    dictionary: DataFrame, texts: DataFrame, n_rounds: int = 2, min_contexts: int = 2
) -> DataFrame:
    """Discover out-of-vocabulary words in the unsegmented `text` column and return them as `word, freq`.

    Each round segments all texts with new words allowed. Words found in at least `min_contexts` distinct Chinese runs
    are added to the next round's dictionary, where they compete with known words that would otherwise split them.
    Runs are deduplicated first, so a frequently reposted title counts as no more evidence than any other.
    """
    if n_rounds < 1:
        raise ValueError("learning takes at least one round")
    runs = texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(f"[{HAN_RANGE}]{{2,}}"), 0)).alias(
            "run"
        )
    )
    distinct_runs = ensure_min_partitions(
        checkpoint_reliably(runs.groupBy("run").agg(F.count("*").alias("copies")))
    )
    initial_segmenter = segmenter = Segmenter(dictionary, find_new_words=True)
    for rounds_left in reversed(range(n_rounds)):
        segmented = segmenter.segment(distinct_runs, F.col("run"), ["run"])
        new_words = initial_segmenter.count_new_words(
            segmented, F.sum("copies").alias("occurrences")
        )
        if rounds_left:
            confirmed = new_words.filter(F.col("freq") >= min_contexts).select(
                "word", "freq"
            )
            segmenter = Segmenter(
                dictionary.select("word", "freq").union(confirmed), find_new_words=True
            )
    return new_words.selectExpr("word", "occurrences AS freq")


def is_long_chinese_word(column: str) -> Column:
    """Return whether a word consists of two or more Chinese characters, the only kind segmentation can discover."""
    return is_chinese_word(column) & (F.length(column) > 1)


def _exact_logs(column: str) -> Column:
    @F.arrow_udf("bigint")
    def exact_logs(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        return pa.array(
            map(exact_log, encoded.dictionary.to_pylist()), pa.int64()
        ).take(encoded.indices)

    return exact_logs(column)


def _to_weight_dict(words: pa.Array, weights: pa.Array) -> dict[str, int]:
    return dict(zip(words.to_numpy(zero_copy_only=False), weights.to_numpy().tolist()))


def _fit_spelling_model(chinese_words: DataFrame, total_freq: int) -> Spelling:
    """Fit a length and character model for unseen words. By Good-Turing, they are as frequent as words seen once."""
    # Both results are safe to collect: one row per word length, and one row per character of a fixed range.
    singletons_by_length = (
        chinese_words.filter("freq = 1").groupBy(F.length("word")).count().collect()
    )
    chars = chinese_words.select(F.explode(characters("word")).alias("character"))
    char_counts = dict(chars.groupBy("character").count().collect())
    smoothed_total = sum(char_counts.values()) + len(char_counts) + 1
    return Spelling(
        lengths={
            length: math.log(count / total_freq)
            for length, count in singletons_by_length
        },
        characters={
            character: math.log((count + 1) / smoothed_total)
            for character, count in char_counts.items()
        },
        unseen_character=-math.log(smoothed_total),
    )
