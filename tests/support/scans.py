"""Helpers for counting the rows that jobs scan from their stores, using physical plan metrics."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tickertone.sources.store import Store


@contextmanager
def counting_scans() -> Iterator[Counter]:
    """Yield a counter of the rows scanned by the block's writes and checkpoints, keyed by store name."""
    scanned_rows = Counter()
    original_write = Store._write
    original_checkpoint = DataFrame.checkpoint

    def record_scans(df: DataFrame) -> DataFrame:
        probe_df = df.select("*")
        if (
            "FileScan"
            in (plan := probe_df._jdf.queryExecution().executedPlan()).toString()
        ):
            probe_df.collect()
            _accumulate_scan_metrics(plan, scanned_rows)
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Store,
            "_write",
            lambda store, df, commit: original_write(store, record_scans(df), commit),
        )
        patch.setattr(
            DataFrame, "checkpoint", lambda df: original_checkpoint(record_scans(df))
        )
        yield scanned_rows


def _accumulate_scan_metrics(node, scanned_rows: Counter) -> None:
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        if store_match := re.search(
            r"(\w+)/commit=", node.relation().location().rootPaths().mkString(" ")
        ):
            scanned_rows[store_match[1]] += (
                node.metrics().apply("numOutputRows").value()
            )
    elif node_type == "AdaptiveSparkPlanExec":
        _accumulate_scan_metrics(node.executedPlan(), scanned_rows)
    elif node_type.endswith("QueryStageExec"):
        _accumulate_scan_metrics(node.plan(), scanned_rows)
    else:
        for child_index in range(node.children().size()):
            _accumulate_scan_metrics(node.children().apply(child_index), scanned_rows)
