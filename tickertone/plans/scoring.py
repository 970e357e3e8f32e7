"""Queries that apply the saved model and monitor how well it fits the posts."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.text import Tokenizer, characters, words
from tickertone.jobs.scoring import backfill, inserted_posts, rescore, score_day
from tickertone.operators.diagnostics import (
    coverage_by_day,
    top_contributing_terms,
    unknown_terms,
)
from tickertone.operators.index import compare_labels
from tickertone.operators.joins import Watchlist
from tickertone.operators.posts import get_first_titles, drop_missing
from tickertone.operators.scoring import Scorer, predict_sentences
from tickertone.operators.segmentation import Segmenter, count_words
from tickertone.operators.sentences import extract_raw_sentences
from tickertone.runtime import ensure_min_partitions
from tickertone.sources.tables import ParquetTableSource
from tickertone.sources.workspace import Workspace


def score_daily_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily scoring job on the latest crawl date, and return the updated results for watchlist stocks."""
    tables = ParquetTableSource(spark, data_dir)
    workspace = Workspace.fresh(spark, tables["scored_posts"])
    results = score_day(
        tables["posts"],
        Watchlist(tables["watchlist"]),
        Scorer(tables["saved_model"]),
        workspace,
    )
    return results.select(
        "stock_id", "post_id", "created_time", "title", "polarity", "is_new"
    )


def backfill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missed daily runs, and return the posts inserted into the results."""
    tables = ParquetTableSource(spark, data_dir)
    workspace = Workspace.fresh(spark, tables["scored_posts"])
    backfill(
        tables["posts"],
        Watchlist(tables["watchlist"]),
        Scorer(tables["saved_model"]),
        workspace,
    )
    return inserted_posts(workspace).select(
        "stock_id", "post_id", "crawl_date", "created_time", "title", "polarity"
    )


def score_posts_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's decision value and polarity using word-level tokens, as in training."""
    return _score_titles(ParquetTableSource(spark, data_dir), words)


def score_posts_by_character(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each title using character-level tokens, to reproduce labels that were generated that way."""
    return _score_titles(ParquetTableSource(spark, data_dir), characters)


def predict_raw_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each raw sentence and predict its label."""
    tables = ParquetTableSource(spark, data_dir)
    sentences = extract_raw_sentences(ensure_min_partitions(tables["sentence_lines"]))
    segmenter = Segmenter(count_words(tables["corpus"]))
    scorer = Scorer(tables["saved_model"])
    return predict_sentences(sentences, segmenter, scorer).drop("decision")


def rescore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the full history into a new version, and return the changes to each stock's daily index."""
    tables = ParquetTableSource(spark, data_dir)
    return rescore(
        Scorer(tables["saved_model"]),
        Workspace.fresh(spark, tables["scored_posts"]),
        "rescored",
    )


def compare_token_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's daily index under character-level and word-level tokenization of the stored titles."""
    tables = ParquetTableSource(spark, data_dir)
    scorer = Scorer(tables["saved_model"])
    titled_posts = tables["scored_posts"].filter("title IS NOT NULL")
    char_scores = scorer.score(titled_posts, characters("title"), ["seq"])
    baseline = char_scores.selectExpr(
        "seq", "stock_id", "created_time", "title", "polarity AS old_polarity"
    )
    comparison = compare_labels(scorer.score(baseline, words("title"), ["seq"]))
    return comparison.withColumnsRenamed({"old_bi": "char_bi", "new_bi": "word_bi"})


def model_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model's vocabulary coverage per day. A rising out-of-vocabulary rate means it needs retraining."""
    tables = ParquetTableSource(spark, data_dir)
    return coverage_by_day(
        drop_missing(tables["posts"], "title"), tables["saved_model"]
    )


def top_unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 out-of-vocabulary terms by document frequency."""
    tables = ParquetTableSource(spark, data_dir)
    return unknown_terms(get_first_titles(tables["posts"]), tables["saved_model"])


def sentiment_driving_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's top ten bullish and top ten bearish terms by total contribution to its posts' scores."""
    tables = ParquetTableSource(spark, data_dir)
    return top_contributing_terms(
        get_first_titles(tables["posts"]), tables["saved_model"]
    )


def _score_titles(tables: ParquetTableSource, tokenizer: Tokenizer) -> DataFrame:
    scored = Scorer(tables["saved_model"], tokenizer).score_titles(
        drop_missing(tables["posts"], "title"), ["seq"]
    )
    return scored.select("seq", "n_known", "decision", "polarity")
