"""Deduplicate identical documents so that each one is processed only once.

Operators partition documents by a hash of their id and text. Rows that match on both, such as duplicates with a null
id, always hash to the same partition and can cause severe skew. They are therefore collapsed in the task that reads
them, and the result is expanded back to the original row count at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.documents import DOC_KEY, with_document_key
from tickertone.operators.joins import KeySalter, fits_broadcast
from tickertone.runtime import checkpoint_reliably, get_target_parallelism

# Results are expanded in chunks of at most this many rows, so that the work can be spread across tasks.
_COPIES_PER_RUN = 4096


class DeduplicatedDocuments:
    """Documents from `with_document_key`, deduplicated by id and text into `rows`, with a `copies` count column.

    If duplicates differ in other columns, the representative `row` is chosen by hash. The deduplicated table has
    `n_rows` rows and `n_bytes` of text. Unique rows are not shuffled unless the duplicate keys are too large to
    broadcast.
    """

    def __init__(self, docs: DataFrame):
        self._input = with_document_key(docs)
        key_stats = self._input.groupBy(DOC_KEY).agg(
            F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("size")
        )
        totals = key_stats.agg(F.count("*"), F.sum("size"), F.max("copies")).first()
        self.n_rows, self.n_bytes, self._most_copies = (total or 0 for total in totals)
        self.rows = self._input.withColumn("copies", F.lit(1).cast("bigint"))
        if self._most_copies > 1:
            self.rows = _collapse_duplicate_keys(
                self.rows,
                checkpoint_reliably(key_stats.filter("copies > 1").select(DOC_KEY)),
            )

    def unfold(self, results: DataFrame) -> DataFrame:
        """Repeat each row of `results` `copies` times and drop the `copies` column."""
        columns = results.drop("copies").columns
        if self._most_copies <= 1:
            return results.select(columns)
        chunks = results.withColumn(
            "_done", F.expr(f"explode(sequence(0L, copies - 1, {_COPIES_PER_RUN}))")
        )
        if self._most_copies > _COPIES_PER_RUN:
            chunks = chunks.repartition(
                get_target_parallelism(results.sparkSession),
                F.xxhash64(*chunks.columns),
            )
        copy_index = F.expr(
            f"explode(sequence(1L, least(copies - _done, {_COPIES_PER_RUN})))"
        )
        return chunks.withColumn("_copy", copy_index).select(columns)

    def beside_input(self, results: DataFrame) -> DataFrame:
        """Left join every input `row` to `results` on the document key, salting by source partition if skewed."""
        input_rows = self._input.select("row", *DOC_KEY)
        if self._most_copies <= _COPIES_PER_RUN:
            return input_rows.join(results, DOC_KEY, "left")
        salter = KeySalter(
            input_rows.withColumn("_origin", F.spark_partition_id()),
            DOC_KEY,
            ["_origin"],
        )
        return salter.join(results, "left").drop("_origin")


def _collapse_duplicate_keys(df: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    if not fits_broadcast(duplicate_keys):
        return _fold(df)
    unique_rows, duplicate_rows = (
        df.join(F.broadcast(duplicate_keys), DOC_KEY, how) for how in ("anti", "semi")
    )
    return unique_rows.unionByName(_fold(duplicate_rows))


def _fold(df: DataFrame) -> DataFrame:
    """Deduplicate with an aggregation, so that map-side combining shuffles only one row per key from each task."""
    representative = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "row"
    )
    return df.groupBy(*DOC_KEY, "doc_id").agg(
        representative, F.any_value("text").alias("text"), F.count("*").alias("copies")
    )
