import random
import time

import pytest

from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
)
from tickertone.llm import queries, queries_sql
from tickertone.llm.lines import find_repeated_lines, remove_repeated_lines


def test_removes_duplicate_windows_and_merges_lines_into_spans(spark):
    rows = [
        (2, "x\na\nb\nc\nd\ny\nb\nc\nd"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nz\nc\nd"),
        (4, "\n a \n\nb\r\n\tc\n\nend"),
        (5, "p\nq\nr\np\nq\nr\ns"),
        (6, "k\nk\nk\nk"),
        (7, "a\nb\nc\np\nq\nr"),
        (8, "\n\n\n\n\n\n"),
    ]
    assert to_multiset(
        find_repeated_lines(create_documents_df(spark, rows)).drop("row")
    ) == to_multiset(
        [
            (1, 4, [], "a\nb\nc\nd"),
            (2, 9, [(1, 5), (6, 9)], "x\ny"),
            (3, 5, [], "a\nb\nz\nc\nd"),
            (4, 7, [(1, 5)], "\n\nend"),
            (5, 7, [(3, 6)], "p\nq\nr\ns"),
            (6, 4, [(1, 4)], "k"),
            (7, 6, [(0, 6)], ""),
            (8, 7, [], "\n\n\n\n\n\n"),
        ]
    )


def test_edge_cases_preserve_columns_and_drop_emptied_documents(spark):
    rows = make_edge_case_documents()
    docs_df = create_documents_df(spark, rows)
    assert find_repeated_lines(docs_df).count() == len(rows)
    expected = [
        (906, generate_text("lead", 5)) if row[0] == 906 else row
        for row in rows
        if row != rows[2]
    ]
    result_df = remove_repeated_lines(docs_df)
    assert result_df.columns == docs_df.columns and to_multiset(
        result_df
    ) == to_multiset(create_documents_df(spark, expected))


def test_keeps_only_first_occurrence_of_frequent_window(spark):
    rows = [(n, f"{n}\nhome\nabout\ncontact") for n in range(500)]
    result_df = remove_repeated_lines(create_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert to_multiset(result_df) == to_multiset(
        [rows[0], *((n, str(n)) for n in range(1, 500))]
    )


def test_keeps_shared_window_once_for_duplicate_doc_ids(spark):
    result = find_repeated_lines(
        create_documents_df(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    ).collect()
    assert sorted(len(row.removed) for row in result) == [0, 1]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []


def test_report_matches_sql(spark, corpus_dir):
    expected = run_duckdb_query(queries_sql.TEXTS_WITHOUT_REPEATED_LINES, corpus_dir)
    assert to_multiset(queries.repeated_lines(spark, corpus_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("window", [1, 3])
def test_random_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    lines = ["", " ", "a", " a\r", "b", "c", "d", "é"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for n in range(150)
    ]
    expected = brute_force.without_repeated_lines(rows, window)
    assert (
        dict(
            find_repeated_lines(create_documents_df(spark, rows), window)
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )
    expected_retained = {
        n: expected[n] for n, text in rows if expected[n] == text or expected[n].strip()
    }
    assert (
        dict(
            remove_repeated_lines(create_documents_df(spark, rows), window)
            .select("doc_id", "text")
            .collect()
        )
        == expected_retained
    )


def test_deduplicates_50000_shared_lines_and_50000_disjoint_spans_within_time_limit(
    spark,
):
    shared_lines, unique_lines = (
        [f"{prefix} {n}" for n in range(50_000)] for prefix in ("line", "other")
    )
    rows = [
        (1, "\n".join([*shared_lines, *"abc"])),
        (2, "\n".join(shared_lines)),
        (3, "\na\nb\nc\n".join(unique_lines)),
    ]
    start = time.monotonic()
    result = (
        remove_repeated_lines(create_documents_df(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert dict(result) == {1: rows[0][1], 3: "\n".join(unique_lines)}
    assert time.monotonic() - start < 60
