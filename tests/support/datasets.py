"""Helpers for building test datasets and comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickertone.schemas import INPUT_TABLE_SCHEMAS
from tickertone.sources.workspace import Workspace

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


class Dataset:
    """A directory of Parquet tables that can be read as lists of dicts or queried with DuckDB."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    @classmethod
    def write(
        cls,
        folder: Path,
        tables: Mapping[str, Sequence[tuple]],
        only_given: bool = False,
    ) -> "Dataset":
        """Write the tables as Parquet. Omitted input tables are written empty, or skipped if `only_given` is set."""
        for name in tables if only_given else INPUT_TABLE_SCHEMAS:
            fields = map(str.split, INPUT_TABLE_SCHEMAS[name].split(","))
            schema = pa.schema(
                (column, _ARROW_TYPES[data_type]) for column, data_type in fields
            )
            rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
            pq.write_table(
                pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet"
            )
        return cls(folder)

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def sql(self, statement: str) -> list[dict]:
        return self._connection.sql(statement).to_arrow_table().to_pylist()

    @cached_property
    def _connection(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for name in INPUT_TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{self.folder}/{name}.parquet"))
        return connection


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` with the schema of the named input table."""
    return spark.createDataFrame(list(rows), INPUT_TABLE_SCHEMAS[name])


def read_reported_metrics(workspace: Workspace, name: str) -> list[dict]:
    """Read the metrics that jobs reported under `name`."""
    return [
        json.loads(file.read_text())
        for file in sorted(Path(workspace.folder, "reports", name).glob("*.json"))
    ]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_dicts(rows) if isinstance(rows, DataFrame) else rows,
            key=_non_float_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows != {len(expected_rows)} rows"


def _non_float_sort_key(row: dict) -> list[str]:
    return [
        "" if isinstance(row[name], float) else repr(row[name]) for name in sorted(row)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-12)
    return actual == expected
