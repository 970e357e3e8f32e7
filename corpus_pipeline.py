"""Five-stage pipeline that converts raw documents into token ids for language model training.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full output
of the previous stage. All stages but the last preserve the input columns, regardless of their names or null values.
Empty input produces empty output, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.decontamination import remove_contaminated
from tickertone.llm.documents import read_table
from tickertone.llm.jaccard import remove_near_duplicates
from tickertone.llm.lines import remove_repeated_lines
from tickertone.llm.quality_rules import remove_low_quality
from tickertone.llm.queries import compute_token_digests, load_standard_tokenizer
from tickertone.runtime import new_run_dir, ensure_min_partitions


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows are kept."""
    return remove_low_quality(ensure_min_partitions(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus, and drop documents that become empty as a result.

    Null and empty texts are kept, rows with the same id and text get the same result, and `n_chars` is recomputed.
    """
    deduped_df = remove_repeated_lines(docs, window=3)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, and one copy of any duplicate rows.

    Texts without words are never treated as duplicates and are kept.
    """
    return remove_near_duplicates(docs, words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain an item from the `benchmark` table. Null and empty texts never match."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id` and token `ids`, with digests of the ids and decoded text. Null texts have no ids."""
    return compute_token_digests(
        ensure_min_partitions(docs), load_standard_tokenizer(spark), "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("jaccard_join", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed as Parquet in the session's shared directory and read back, so that losing
    an executor recomputes at most part of one stage.
    """
    run_dir = new_run_dir(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}.parquet")
        docs = read_table(spark, run_dir, name)
    return docs
