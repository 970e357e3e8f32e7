"""Predefined report queries, each applying one operator to a full table in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.bpe import Tokenizer
from tickertone.llm.collocations import mine_collocations
from tickertone.llm.compression import CompressionClassifier
from tickertone.llm.decontamination import find_benchmark_items
from tickertone.llm.documents import read_table
from tickertone.llm.jaccard import jaccard_join
from tickertone.llm.licenses import scan_licenses
from tickertone.llm.lines import find_repeated_lines
from tickertone.llm.mentions import PII_KINDS
from tickertone.llm.personal_data import DISCOVERED_KIND, PiiDetector
from tickertone.llm.quality_rules import score_quality
from tickertone.llm.substrings import remove_repeated_substrings
from tickertone.llm.token_files import read_token_files, write_token_files
from tickertone.runtime import new_run_dir, ensure_min_partitions


def load_standard_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load the 50,000-token byte-level BPE tokenizer from `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return Tokenizer(
        spark,
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and locations per document, for redaction or review.

    `spans` lists all matches as `kind:start:end`, and `base_sha256` hashes that list without discovered identifiers.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return (
        PiiDetector(_read_documents(spark, data_dir))
        .spans()
        .select(
            "doc_id",
            *(_array_size(filter_spans(kind)).alias(f"n_{kind}") for kind in PII_KINDS),
            F.sha2(
                _format_structs(filter_spans(*PII_KINDS), "kind", "start", "end"), 256
            ).alias("base_sha256"),
            _format_structs(F.col("spans"), "kind", "start", "end").alias("spans"),
            _array_size(filter_spans(DISCOVERED_KIND)).alias("n_discovered"),
        )
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's highest-coverage licence (null if none) and all its notices as `license:start:end`."""
    best_license = F.expr(
        "get(filter(notices, notice -> notice.coverage = coverage), 0).license"
    )
    scanned = scan_licenses(_read_documents(spark, data_dir))
    return scanned.withColumn(
        "coverage", F.coalesce(F.array_max("notices.coverage"), F.lit(0.0))
    ).select(
        "doc_id",
        best_license.alias("license"),
        "coverage",
        _array_size(F.col("notices")).alias("n_notices"),
        _format_structs(F.col("notices"), "license", "start", "end").alias("notices"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in a document with a smaller id, and summarise the result per document."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        _array_size(F.col("removed")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded bytes."""
    return compute_token_digests(
        _read_documents(spark, data_dir), load_standard_tokenizer(spark)
    )


def compute_token_digests(
    docs: DataFrame, tokenizer: Tokenizer, *outputs: str
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids_sha256`, `decoded_sha256` and any extra tokenizer `outputs` per document."""
    return tokenizer.encode(
        docs, list(dict.fromkeys(["packed_ids", "decoded", *outputs]))
    ).selectExpr(
        "doc_id",
        "octet_length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *outputs,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality filter, its main statistics and its probability of being good."""
    return score_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "probability",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count (Jaccard >= 0.85 on four-word shingles)."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, using a classifier trained on two thirds of the labels.

    The remaining third, selected by a CRC32 of the id, is flagged as `held_out` for evaluation.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col("quality").alias("label"))
    )
    classifier = CompressionClassifier.fit(
        read_table(spark, data_dir, "documents"), train_labels
    )
    return classifier.score(_read_documents(spark, data_dir)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "margin",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus, and report each document's text and removal counts."""
    return find_repeated_lines(
        read_table(spark, data_dir, "documents"), window=3
    ).select(
        "doc_id",
        "n_lines",
        F.expr(
            "aggregate(removed, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed_lines"),
        _array_size(F.col("removed")).alias("n_spans"),
        "text",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document, with the matched items and the highest coverage of any item."""
    matches_df = find_benchmark_items(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return matches_df.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        _array_size(F.col("matches")).alias("n_items"),
        _format_structs(F.col("matches"), "item_id").alias("item_ids"),
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        F.exists("matches", lambda match: match["n_changed_slots"] > 0).alias(
            "reparameterised"
        ),
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to four words, among those occurring at least 30 times."""
    return mine_collocations(
        _read_documents(spark, data_dir),
        max_words=4,
        min_count=30,
        absorbing_percent=80,
        top=2000,
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to compressed token files, and report each document's offset, token count and checksum."""
    output_dir = new_run_dir(spark)
    tokenizer_path = (
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    )
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_path, end_id=2
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(packed_ids) AS ids_crc32"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "documents"))


def _array_size(values: Column) -> Column:
    return F.size(values).cast("bigint")


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string, joining the given fields with colons and the structs with commas."""
    return F.array_join(
        F.transform(
            structs, lambda struct: F.concat_ws(":", *(struct[name] for name in fields))
        ),
        ",",
    )
