"""Queries that prepare sentences, vocabularies and embeddings for character-level models."""

from pyspark.sql import DataFrame, SparkSession

from tickertone.jobs import sequences as jobs
from tickertone.modes import run
from tickertone.operators.embeddings import parse_embedding_lines
from tickertone.operators.sentences import parse_sentence_lines, extract_raw_sentences
from tickertone.operators.sequences import (
    character_rows,
    encode_and_decode,
    fit_report,
    prediction_inputs,
)
from tickertone.operators.vocabulary import Vocabulary
from tickertone.runtime import ensure_min_partitions
from tickertone.sources.tables import ParquetTableSource
from tickertone.sources.workspace import Workspace


def load_sentence_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the sentence files, including blank lines, into a sentence, label and parse status."""
    return parse_sentence_lines(
        ParquetTableSource(spark, data_dir)["sentence_lines"]
    ).drop("raw_line")


def build_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the character and label vocabularies from the training file, save them, and read them back."""
    lines = ParquetTableSource(spark, data_dir)["sentence_lines"]
    return jobs.load_or_build_vocabularies(lines, Workspace.fresh(spark))


def prepare_sets_from_scratch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a new vocabulary, encode the train and dev sets, and decode them as a round-trip check."""
    lines = ParquetTableSource(spark, data_dir)["sentence_lines"]
    vocabulary = Vocabulary(
        jobs.load_or_build_vocabularies(lines, Workspace.fresh(spark))
    )
    sentences = parse_sentence_lines(lines).filter(
        "file_name IN ('train', 'dev') AND sentence IS NOT NULL"
    )
    return encode_and_decode(sentences, vocabulary).select(
        "line_id", "file_name", "token_ids", "n_unknown", "decoded"
    )


def prepare_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the shuffled training set and the dev set as fixed-length ID sequences using the saved vocabularies."""
    tables = ParquetTableSource(spark, data_dir)
    vocabulary = Vocabulary(tables["saved_vocab"])
    return jobs.encode_training_sets(
        tables["sentence_lines"], vocabulary, Workspace.fresh(spark)
    ).drop("file_name")


def split_train_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the training file and make an exact 90/10 train/validation split, for use when there is no dev file."""
    split = jobs.split_training_file(
        ParquetTableSource(spark, data_dir)["sentence_lines"], Workspace.fresh(spark)
    )
    return split.select("line_id", "sentence", "label", "sample_no", "subset")


def prepare_test_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the test set as fixed-length ID sequences, keeping the corresponding character tokens."""
    tables = ParquetTableSource(spark, data_dir)
    return jobs.encode_test_set(
        tables["sentence_lines"],
        Vocabulary(tables["saved_vocab"]),
        Workspace.fresh(spark),
    )


def prepare_inference_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode post titles as fixed-length inference inputs for a character-level model."""
    tables = ParquetTableSource(spark, data_dir)
    return prediction_inputs(
        ensure_min_partitions(tables["posts"]).filter("title IS NOT NULL"),
        Vocabulary(tables["saved_vocab"]),
    )


def map_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each character of each sentence to its token ID, without padding or truncation."""
    tables = ParquetTableSource(spark, data_dir)
    return character_rows(
        extract_raw_sentences(tables["sentence_lines"]),
        Vocabulary(tables["saved_vocab"]),
    )


def sequence_set_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sentence file's size, out-of-vocabulary counts and number of sentences over the length limit."""
    tables = ParquetTableSource(spark, data_dir)
    return fit_report(
        parse_sentence_lines(tables["sentence_lines"]),
        Vocabulary(tables["saved_vocab"]),
    )


def load_embedding_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the pretrained embedding file into typed columns and validate the vector dimension."""
    return parse_embedding_lines(
        ensure_min_partitions(ParquetTableSource(spark, data_dir)["embedding_lines"])
    )


def build_embedding_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an embedding for every saved token: pretrained if available, zeros for padding, otherwise random."""
    tables = ParquetTableSource(spark, data_dir)
    vocabulary = Vocabulary(ensure_min_partitions(tables["saved_vocab"]))
    return jobs.embed_vocabulary(
        tables["embedding_lines"], vocabulary, Workspace.fresh(spark)
    )


def run_prepare_with_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `prepare` with sequence length 400, and return all three datasets as saved with the embedding matrix."""
    workspace = Workspace.fresh(spark)
    run(
        spark,
        "prepare",
        data_dir,
        workspace.folder,
        sequence_length=400,
        vector_size=200,
    )
    return jobs.saved_sentences(workspace)
