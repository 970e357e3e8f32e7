"""Replay stored tables through the streaming jobs, to bootstrap their state or reprocess a period."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tickertone.runtime import (
    get_target_parallelism,
    new_run_dir,
    create_isolated_session,
)
from tickertone.sources import filesystem
from tickertone.streaming.batches import read_inbox

# With the default 128 MB split size, this caps each task at about 1 GB per batch.
_MAX_SPLITS_PER_FILE = 8


class ReplaySource:
    """Expose a static table as a `stream` that receives all of its rows, unchanged, over several batches.

    Batches are ordered by `order_by`. If it is empty, rows are distributed evenly in no particular order.
    """

    def __init__(
        self, df: DataFrame, order_by: Sequence[str] = (), min_batches: int = 3
    ):
        self._spark = df.sparkSession
        run_dir = new_run_dir(self._spark)
        self._inbox = f"{run_dir}/inbox"
        staging_dir = f"{run_dir}/waiting"
        # Split very large tables into more batches, to bound the batch size and the state each batch adds.
        n_splits = max(1, df.rdd.getNumPartitions())
        n_tasks = get_target_parallelism(self._spark)
        n_batches = max(
            min_batches, math.ceil(n_splits / (n_tasks * _MAX_SPLITS_PER_FILE))
        )
        self._files_per_delivery = min(math.ceil(n_splits / n_batches), n_tasks)
        self.n_files = self._files_per_delivery * n_batches
        partitioned_df = (
            df.repartitionByRange(self.n_files, *order_by)
            if order_by
            else df.repartition(self.n_files)
        )
        partitioned_df.write.parquet(staging_dir)
        self._waiting = sorted(
            filesystem.find(self._spark, f"{staging_dir}/part-*"),
            key=_parse_partition_id,
        )
        filesystem.make_dirs(self._spark, self._inbox)
        # A stream inherits its session's config, so use an isolated session to avoid affecting other queries.
        self.stream = read_inbox(
            create_isolated_session(self._spark), self._inbox, df.schema
        )

    @property
    def is_finished(self) -> bool:
        return not self._waiting

    def deliver(self) -> None:
        """Move the next batch of staged files, if any, into the stream's input directory."""
        for file in self._waiting[: self._files_per_delivery]:
            filesystem.move_to_dir(self._spark, file, self._inbox)
        del self._waiting[: self._files_per_delivery]


def replay(
    sources: Sequence[ReplaySource], writers: Sequence[DataStreamWriter]
) -> None:
    """Repeatedly deliver one batch per source and run the queries to completion, until all rows are processed.

    No query runs while files are being moved, so each delivery forms one complete micro-batch on any file system.
    After a failure, call this again to resume from where the queries stopped.
    """
    spark = sources[0].stream.sparkSession
    # Spark cannot coalesce streaming state partitions at runtime, so derive their count from the input size.
    n_partitions = min(
        sum(source.n_files for source in sources), get_target_parallelism(spark)
    )
    is_last_batch = False
    while not is_last_batch:
        for source in sources:
            source.deliver()
        is_last_batch = all(source.is_finished for source in sources)
        for conf in (source.stream.sparkSession.conf for source in sources):
            conf.set("spark.sql.shuffle.partitions", n_partitions)
            # A no-data micro-batch only applies the watermark, which the next batch does anyway.
            conf.set("spark.sql.streaming.noDataMicroBatches.enabled", is_last_batch)
        _run_available_now(writers)


def _run_available_now(writers: Sequence[DataStreamWriter]) -> None:
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def _parse_partition_id(file: str) -> int:
    return int(file.rsplit("/part-", 1)[1].split("-")[0])
