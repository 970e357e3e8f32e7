"""The document table contract shared by all operators.

A document is a row with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- Null text is treated as empty, and texts are never truncated.
- Documents are ordered by `doc_id`, with nulls last. Ids need not be unique.
- Every input row produces one result row, and rows with the same id and text get the same result.
- Other columns are never read, whatever their names. Operators that filter or edit documents pass them through.
- Empty input gives an empty result.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_KEY = ["doc_rank", "doc_hash"]

_MAX_RANK = (1 << 63) - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from a directory on any file system that the session can access."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's `doc_id`, `text` and `DOC_KEY` columns, plus the original input as the struct `row`.

    The key is never null, sorts in id order, and distinguishes different texts with the same id.
    """
    normalized_df = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("bigint"),
        sanitize_text().alias("text"),
    )
    return normalized_df.withColumns(
        {
            "doc_rank": F.coalesce("doc_id", F.lit(_MAX_RANK)),
            "doc_hash": F.xxhash64("doc_id", "text"),
        }
    )
