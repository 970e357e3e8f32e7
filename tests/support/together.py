"""Run many small queries concurrently, since each spends most of its time in single-threaded planning."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.support.datasets import Dataset, collect_dicts


def run_selected_queries(
    request: pytest.FixtureRequest, spark: SparkSession, dataset: Dataset
) -> dict[Callable, Future]:
    """Run the `query` of each selected test that uses the calling fixture and return a future of its rows."""
    queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    )

    def run_query(query: Callable) -> list[dict]:
        return collect_dicts(query(spark, dataset.folder))

    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(run_query, query) for query in queries}
