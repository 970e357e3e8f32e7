"""Queries for model training and evaluation."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.text import TOKENIZERS_BY_UNIT, characters
from tickertone.jobs.training import (
    cross_validate,
    sweep_costs,
    train_on_characters,
    train_word_model,
)
from tickertone.modes import run
from tickertone.operators.diagnostics import classification_report
from tickertone.operators.scoring import Scorer
from tickertone.operators.sentences import parse_sentence_lines
from tickertone.runtime import new_run_dir
from tickertone.sources.tables import ParquetTableSource
from tickertone.sources.workspace import Workspace


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the balanced corpus and return the saved model. The empty term's coefficient is the intercept."""
    return train_word_model(
        ParquetTableSource(spark, data_dir)["corpus"], Workspace.fresh(spark)
    )


def run_train_then_analyze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the entry point from scratch: train a model, then score the latest day with the saved model."""
    output_dir = new_run_dir(spark)
    run(spark, "train", data_dir, output_dir)
    scored_df = run(spark, "analyze", data_dir, output_dir, use_history=False)
    return scored_df.select(
        "stock_id", "post_id", "created_time", "decision", "polarity"
    )


def cross_validate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-fold cross-validation predictions for the balanced corpus to estimate out-of-sample accuracy."""
    return cross_validate(
        ParquetTableSource(spark, data_dir)["corpus"], Workspace.fresh(spark)
    )


def svm_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the objective and the accuracy on a 10% holdout for four candidate values of the SVM cost parameter."""
    return sweep_costs(ParquetTableSource(spark, data_dir)["corpus"])


def train_character_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a character-level model, which needs no segmenter, then score the dev and test sentences."""
    lines_df = parse_sentence_lines(
        ParquetTableSource(spark, data_dir)["sentence_lines"]
    )
    model_df = train_on_characters(
        lines_df.filter("file_name = 'train'"), Workspace.fresh(spark)
    )
    holdout_df = lines_df.filter(
        "file_name IN ('dev', 'test') AND sentence IS NOT NULL"
    )
    scored_df = Scorer(model_df).score(holdout_df, characters("sentence"), ["line_id"])
    return scored_df.select("line_id", "file_name", "decision", "polarity")


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's classification metrics on the labelled corpus, with word and character tokenization."""
    tables = ParquetTableSource(spark, data_dir)
    scorer = Scorer(tables["saved_model"])
    corpus_df = tables["corpus"]
    report_dfs = (
        classification_report(
            scorer.score(corpus_df, tokenizer("text"), ["doc_id"])
        ).select(F.lit(unit).alias("token_unit"), "*")
        for unit, tokenizer in TOKENIZERS_BY_UNIT.items()
    )
    return reduce(DataFrame.union, report_dfs)
