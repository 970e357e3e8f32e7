"""Tests that the nightly job writes only changed data and matches a full publish. All data is synthetic."""

import shutil
from datetime import date

import pytest

from tests.support.datasets import table
from tickertone.sources.files import read_result_lines


def make_post_row(
    seq: int, stock_id: str, day: int, post_id: str, title: str = "涨"
) -> tuple:
    return seq, stock_id, date(2024, 3, day), post_id, f"2024-03-0{day} 10:00", title


def make_price_file(stock_id: str, close_price: int, days=(1, 2)) -> tuple:
    lines = [
        f"2024-03-0{day},'{stock_id},名,{close_price},9,1,2,2,0,0,5,5" for day in days
    ]
    return stock_id, "\n".join(lines).encode("gbk")


def test_scans_only_result_files_of_requested_stocks(spark, tmp_path):
    for file_name in ("01.csv", "01-idx.csv", "02.csv"):
        (tmp_path / file_name).write_text(f"{file_name}\n")
    lines_df = read_result_lines(spark, str(tmp_path), ["01", "01-idx"])
    assert [(line.stock_id, line.value) for line in lines_df.collect()] == [
        ("01", "01.csv")
    ]
    scan_node = lines_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan_node.metrics().apply("numFiles").value() == 1
