"""Tests for exported files, read the way downstream tools would read them."""

import csv
import io
from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import brute_force
from tests.support.datasets import assert_same_rows, table
from tests.support.settings import session_settings
from tickertone.plans import index, posts
from tickertone.sources.files import read_result_records

HEADER = ["id", "created_time", "title", "polarity"]
LATEST_VALUE_COLUMNS = ["bi", "bi_simple", "close_price", "bi_ma", "bi_simple_ma"]


def read_csv(path: Path) -> list[list[str]]:
    with path.open(encoding="utf-8", newline="") as csv_file:
        return list(csv.reader(csv_file))


def record_text(fields: list) -> str:
    csv.writer(buffer := io.StringIO()).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def test_exported_records_are_deduplicated_and_ordered(spark, dataset):
    unique_posts = brute_force.deduplicate_by(
        sorted(dataset["scored_posts"], key=lambda row: row["seq"]),
        "stock_id",
        "post_id",
    )
    expected = []
    for (stock_id,), rows in brute_force.group_by(unique_posts, "stock_id").items():
        timestamps = [
            row["created_time"] and row["created_time"].replace(microsecond=0)
            for row in rows
        ]
        records = [
            [row["post_id"], timestamp, row["title"], row["polarity"]]
            for row, timestamp in zip(rows, timestamps)
        ]
        for record_no, fields in enumerate([HEADER, *records]):
            expected.append(
                {
                    "stock_id": stock_id,
                    "record_no": record_no,
                    "record_text": record_text(fields),
                }
            )
    assert_same_rows(posts.export_results_files(spark, dataset.folder), expected)


def test_catalog_summarizes_each_index_file(spark, dataset):
    quotes = brute_force.parse_quote_files(dataset["quote_files"])
    price_columns = ["close_price", "high_price", "low_price"]
    index_rows = brute_force.smoothed_index(
        dataset["scored_posts"], quotes, price_columns, all_days=False
    )
    expected = [
        {
            "stock_id": stock_id,
            "file_name": f"{stock_id}-idx.csv",
            "n_days": len(rows),
            "first_date": rows[0]["post_date"],
            "last_date": rows[-1]["post_date"],
            **{column: rows[-1][column] for column in LATEST_VALUE_COLUMNS},
        }
        for (stock_id,), rows in brute_force.group_by(index_rows, "stock_id").items()
    ]
    assert_same_rows(index.publish_index_files(spark, dataset.folder), expected)


def test_large_results_file_is_split_across_tasks_unless_multiline(spark, tmp_path):
    titles = ["涨 停", 'a,"b"', "x\ry", " padded ", "#", "back\\"]
    plain_records = [
        [str(n), "2024-03-01 10:00:00", titles[n % 6], "1"] for n in range(3000)
    ]
    records_by_stock = {
        "plain": plain_records,
        "broken": [*plain_records, ["x", "t", "two\nlines", "0"], *plain_records],
        "small": plain_records[:3],
    }
    for stock_id, records in records_by_stock.items():
        csv_text = "".join(record_text(fields) + "\n" for fields in [HEADER, *records])
        (tmp_path / f"{stock_id}.csv").write_bytes(csv_text.encode())

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        records_df = read_result_records(spark, str(tmp_path), split_from_bytes=20_000)
        rows = records_df.selectExpr("*", "spark_partition_id() AS task").collect()
    for stock_id, records in records_by_stock.items():
        file_rows = sorted(
            (row for row in rows if row.stock_id == stock_id), key=lambda row: row.place
        )
        assert [[row[column] for column in HEADER] for row in file_rows] == records
        assert (len({row.task for row in file_rows}) > 1) == (stock_id == "plain")
