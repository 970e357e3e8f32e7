"""Tests for stores of many small CSV files. On a mounted disk, tasks write them directly and must match Spark's writer."""

from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter

from tests.support.datasets import assert_same_rows, table
from tests.support.settings import session_settings
from tickertone.jobs.crawl import clean_files
from tickertone.sources import filesystem
from tickertone.sources.store import Store
from tickertone.sources.workspace import Workspace

SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
DAYS = [date(2024, 3, 1), date(2024, 3, 2), None]

# Synthetic IDs and lines covering edge cases in partition directory names and CSV formatting.
STOCKS = ["000001", "../up", "50%25", "_hidden", "a+b [c] ", "x={y}:'\"\\#*?^\n", None]
LINES = [
    "1,t,涨",
    "1,t,again",
    '2,"t, "a" \\"b ',
    "3",
    ",,",
    "NA,t,no id",
    "#4, t ,",
    "5,t,a\rb",
    "6,t,a,b",
    "",
    None,
]


def post_lines(spark, stock_ids: list[str | None]) -> DataFrame:
    rows = (
        (stock_id, day, line)
        for line in LINES
        for stock_id in stock_ids
        for day in DAYS
    )
    return table(spark, "post_lines", ((seq, *row) for seq, row in enumerate(rows)))


def read_folder_contents(workspace: Workspace, store_name: str) -> dict[Path, bytes]:
    """Return the contents of each partition directory in a store, merging its part files under a single header."""
    root = Path(workspace.path(store_name))
    contents = {}
    for file in sorted(root.rglob("part-*.csv")):
        header, newline, body = file.read_bytes().partition(b"\n")
        partition_dir = file.parent.relative_to(root)
        contents[partition_dir] = contents.get(partition_dir, header + newline) + body
    return contents


@pytest.fixture
def saved_formats(monkeypatch) -> list[str]:
    """Record the file format of each `DataFrameWriter.save` call."""
    original_save, formats = DataFrameWriter.save, []

    def save_spy(
        writer: DataFrameWriter, path: str, file_format: str, **options
    ) -> None:
        formats.append(file_format)
        original_save(writer, path, file_format, **options)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return formats


def test_direct_write_matches_spark_csv_writer(
    spark, workspace, tmp_path, monkeypatch, saved_formats
):
    lines_df = post_lines(spark, STOCKS)
    reference_workspace = Workspace(spark, str(tmp_path / "elsewhere"))
    with session_settings(spark, SMALL_BATCH_CONFIG):
        clean_files(lines_df, workspace)
    assert "csv" not in saved_formats

    monkeypatch.setattr(filesystem, "mounted_path", lambda *_: None)
    clean_files(lines_df, reference_workspace)
    assert "csv" in saved_formats
    contents = read_folder_contents(workspace, "post_files")
    assert len(contents) == len(STOCKS) * len(
        DAYS
    ) and contents == read_folder_contents(reference_workspace, "post_files")


def test_null_and_empty_stock_ids_share_partitions(spark, workspace):
    cleaned_df = clean_files(post_lines(spark, [None, "", *"abcdefghij"]), workspace)
    contents = read_folder_contents(workspace, "post_files")
    assert len(contents) == 11 * len(DAYS)
    assert (
        sum(content.count(b"\n") - 1 for content in contents.values())
        == cleaned_df.count()
    )


def create_number_store(workspace: Workspace) -> Store:
    store_config = {
        "file_format": "csv",
        "options": {"header": True},
        "partition_by": ["key"],
        "small_csv_files": True,
    }
    return workspace.store("numbers", "id bigint, key bigint", **store_config)


def inject_task_failures(df: DataFrame, n_failed_attempts: int) -> DataFrame:
    """Return the same rows, but fail each task's first `n_failed_attempts` attempts after it emits its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() < n_failed_attempts:
            raise OSError("made to fail")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_task_retry_writes_no_duplicates(spark, workspace):
    store = create_number_store(workspace)
    df = spark.range(0, 60_000, 1, 2).selectExpr("id", "id DIV 1000 % 3 AS key")
    store.replace(inject_task_failures(df, 1))
    assert_same_rows(store.read(), df)


def test_failed_overwrite_preserves_data_and_empty_overwrite_clears_it(
    spark, workspace
):
    store = create_number_store(workspace)
    df = spark.range(0, 60_000, 1, 2).selectExpr("id", "id DIV 1000 AS key")
    store.replace(df.filter("id < 5"))
    with pytest.raises(Exception, match="made to fail"):
        store.replace(inject_task_failures(df, 99))
    assert_same_rows(store.read(), df.filter("id < 5"))
    store.replace(df.limit(0))
    assert store.exists() and store.read().isEmpty()
