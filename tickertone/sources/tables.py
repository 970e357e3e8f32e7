"""Access to input tables by name."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tickertone.schemas import INPUT_TABLE_SCHEMAS
from tickertone.sources import filesystem


class TableSource(Protocol):
    """A source of the tables declared in `schemas.INPUT_TABLE_SCHEMAS`."""

    def __getitem__(self, name: str) -> DataFrame: ...

    def __contains__(self, name: str) -> bool: ...


@dataclass(frozen=True)
class ParquetTableSource:
    """A table source that reads each table from the file or directory `<folder>/<name>.parquet`."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            self._path(name)
        )

    def __contains__(self, name: str) -> bool:
        return filesystem.exists(self.spark, self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
