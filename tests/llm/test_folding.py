"""Test that rows with the same id and text, including null ids, are processed once and all receive the result."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    replace_random_words,
    get_executed_plan,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support.settings import session_settings
from tickertone.llm import folding
from tickertone.llm.census import DocumentBlocks
from tickertone.llm.documents import DOC_KEY
from tickertone.llm.folding import DeduplicatedDocuments
from tickertone.llm.jaccard import jaccard_join, remove_near_duplicates
from tickertone.llm.lines import remove_repeated_lines
from tickertone.llm.substrings import remove_repeated_substrings

TEXT = "\n".join(generate_text(f"copied {line}", 40) for line in range(3))
OTHER_DOCS = [(1, TEXT), (2, generate_text("alone", 80))]
N_COPIES = 100_000


@pytest.fixture
def flooded(spark):
    """Return a skewed DataFrame of two documents plus `N_COPIES` duplicates of the first with null ids."""
    duplicates_df = spark.range(N_COPIES, numPartitions=16).select(
        F.lit(None).cast("bigint"), F.lit(TEXT)
    )
    return (
        create_documents_df(spark, OTHER_DOCS)
        .select("doc_id", "text")
        .union(duplicates_df)
    )


def get_max_partition_size(df):
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize("keys_fit", [True, False])
def test_deduplication_round_trip_restores_all_rows(
    spark, monkeypatch, request, keys_fit
):
    if not keys_fit:
        request.getfixturevalue("nothing_fits")
    monkeypatch.setattr(folding, "_COPIES_PER_RUN", 3)
    rows = [
        *make_edge_case_documents(),
        *((n, "text") for n in range(1, 9) for _ in range(n)),
    ]
    expected = Counter((doc_id, text or "") for doc_id, text in rows)
    deduped = DeduplicatedDocuments(create_documents_df(spark, rows))
    counts_df = deduped.rows.select("doc_id", "text", "copies")
    assert to_multiset(counts_df) == to_multiset(
        (*row, n_copies) for row, n_copies in expected.items()
    )
    assert (deduped.n_rows, deduped.n_bytes) == (
        len(expected),
        sum(len(text.encode()) for _, text in expected),
    )
    assert to_multiset(deduped.unfold(counts_df)) == expected
    joined_df = deduped.beside_input(
        deduped.rows.filter("copies = 7").select(*DOC_KEY, "copies")
    )
    assert to_multiset(
        joined_df.select("row.doc_id", "row.text", "copies")
    ) == to_multiset((*r, 7 if r[0] == 7 else None) for r in rows)


def test_input_without_duplicates_is_not_shuffled(spark):
    deduped = DeduplicatedDocuments(create_documents_df(spark, OTHER_DOCS))
    assert "Exchange" not in get_executed_plan(deduped.unfold(deduped.rows))


def test_duplicates_do_not_cause_partition_skew(flooded, nothing_fits):
    deduped = DeduplicatedDocuments(flooded)
    empty_df = deduped.rows.select(DOC_KEY).limit(0)
    block_sizes_df = DocumentBlocks(deduped).meet(
        empty_df, lambda block, _: pa.table({"n": [len(block)]}), "n bigint"
    )
    assert sum(n for (n,) in block_sizes_df.collect()) == 3
    assert (
        get_max_partition_size(deduped.unfold(deduped.rows.select("doc_id", "copies")))
        < N_COPIES / 2
    )
    joined_df = deduped.beside_input(deduped.rows.select(*DOC_KEY, "copies"))
    assert (
        get_max_partition_size(joined_df.filter("nvl(copies, 1) > 0")) < N_COPIES * 0.6
    )


def test_removes_repeated_substrings_and_lines_from_skewed_duplicates(flooded):
    counts_df = (
        remove_repeated_substrings(flooded)
        .groupBy("doc_id", F.col("kept").cast("string"))
        .count()
    )
    assert to_multiset(counts_df) == to_multiset(
        [*((*row, 1) for row in OTHER_DOCS), (None, "", N_COPIES)]
    )
    assert to_multiset(remove_repeated_lines(flooded)) == to_multiset(OTHER_DOCS)


def test_skewed_duplicates_are_grouped_with_original(flooded):
    groups_df = (
        jaccard_join(flooded).groupBy("doc_id", "component_id", "n_links").count()
    )
    assert to_multiset(groups_df) == to_multiset(
        [(1, 1, N_COPIES, 1), (2, 2, 0, 1), (None, 1, N_COPIES, N_COPIES)]
    )
    assert to_multiset(remove_near_duplicates(flooded)) == to_multiset(OTHER_DOCS)


def test_link_counts_include_duplicate_rows(spark):
    text = generate_text("repeated", 200)
    rows = (
        [(1, text)] * 3
        + [(2, text), (None, "unique")] * 2
        + [(3, replace_random_words(text, 1, 1))] * 4
        + [(4, " ")] * 2
    )
    assert to_multiset(jaccard_join(create_documents_df(spark, rows))) == to_multiset(
        brute_force.jaccard_join(rows, 5, 0.8)
    )
