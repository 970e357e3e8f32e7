"""Queries for tokenization, word segmentation and feature extraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.text import (
    tokenize_without_dictionary,
    tokenize_corpus_line,
    words,
)
from tickertone.jobs.segmentation import evaluate_on_held_out
from tickertone.operators.corpus import balance
from tickertone.operators.joins import LookupTable
from tickertone.operators.posts import drop_missing
from tickertone.operators.segmentation import (
    Segmenter,
    count_words,
    with_frequency_share,
)
from tickertone.operators.sentences import extract_raw_sentences
from tickertone.operators.tfidf import fit_idf, assign_term_numbers, compute_tfidf
from tickertone.runtime import checkpoint_reliably, ensure_min_partitions
from tickertone.sources.tables import ParquetTableSource
from tickertone.sources.workspace import Workspace


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the labelled training documents. Rows with blank text are kept."""
    corpus_df = ParquetTableSource(spark, data_dir)["corpus"]
    return corpus_df.select(
        "doc_id", "label", tokenize_corpus_line("text").alias("tokens")
    )


def balance_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the corpus to equal positive and negative counts to avoid class imbalance in training."""
    return balance(ParquetTableSource(spark, data_dir)["corpus"]).drop("place")


def build_word_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save corpus word counts as the segmentation dictionary and return them with relative frequencies."""
    store = Workspace.fresh(spark).dictionary
    store.replace(count_words(ParquetTableSource(spark, data_dir)["corpus"]))
    return with_frequency_share(store.read())


def segment_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each raw sentence into its most probable word sequence using the corpus dictionary."""
    tables = ParquetTableSource(spark, data_dir)
    return _segment_lines(
        tables["sentence_lines"], Segmenter(count_words(tables["corpus"]))
    )


def segment_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each raw sentence, also detecting out-of-vocabulary words such as names and slang."""
    tables = ParquetTableSource(spark, data_dir)
    return _segment_lines(
        tables["sentence_lines"],
        Segmenter(count_words(tables["corpus"]), find_new_words=True),
    )


def discover_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-vocabulary words in the raw sentences as candidates for the dictionary."""
    tables = ParquetTableSource(spark, data_dir)
    segmenter = Segmenter(count_words(tables["corpus"]), find_new_words=True)
    return segmenter.count_new_words(
        _segment_lines(tables["sentence_lines"], segmenter)
    )


def evaluate_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report segmentation metrics on a 20% holdout of the corpus and return the true and predicted words."""
    return evaluate_on_held_out(
        ParquetTableSource(spark, data_dir)["corpus"], Workspace.fresh(spark)
    )


def segment_without_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw sentences into single Chinese characters and runs of other characters, without needing a corpus."""
    sentences_df = extract_raw_sentences(
        ParquetTableSource(spark, data_dir)["sentence_lines"]
    )
    return sentences_df.select(
        "line_id", tokenize_without_dictionary("sentence").alias("words")
    )


def fit_corpus_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the corpus vocabulary with each term's index, document frequency and IDF."""
    vocabulary_df = assign_term_numbers(
        fit_idf(
            ParquetTableSource(spark, data_dir)["corpus"], tokenize_corpus_line("text")
        )
    )
    return Workspace.fresh(spark).save(
        "idf", vocabulary_df.select("term", "term_no", "doc_freq", "idf")
    )


def corpus_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit IDF on the corpus and compute its L2-normalized TF-IDF features."""
    corpus_df = ParquetTableSource(spark, data_dir)["corpus"]
    tokens = tokenize_corpus_line("text")
    vocabulary = LookupTable(
        checkpoint_reliably(fit_idf(corpus_df, tokens).select("term", "idf")), "term"
    )
    return compute_tfidf(corpus_df, tokens, ["doc_id"], vocabulary).select(
        "doc_id", "term", "term_count", "weight"
    )


def post_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF features for post titles using the saved model's vocabulary."""
    tables = ParquetTableSource(spark, data_dir)
    vocabulary = LookupTable(tables["saved_model"].select("term", "idf"), "term")
    features_df = compute_tfidf(
        drop_missing(tables["posts"], "title"), words("title"), ["seq"], vocabulary
    )
    return features_df.select("seq", "term", "term_count", "weight")


def _segment_lines(lines_df: DataFrame, segmenter: Segmenter) -> DataFrame:
    sentences_df = extract_raw_sentences(ensure_min_partitions(lines_df))
    return segmenter.segment(sentences_df, F.col("sentence"), ["line_id"]).select(
        "line_id", "words"
    )
