"""SparkSession setup and helpers for checkpointing intermediate results to a shared directory."""

import re
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings do not affect results, so the library also works with an externally created session.
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the number of stocks and posts, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Unix sockets avoid TCP latency in short Python tasks. A cluster's temp paths may exceed the socket path length limit.
_LOCAL_MODE_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the library defaults, or return the active session."""
    defaults = _SESSION_DEFAULTS | (
        _LOCAL_MODE_DEFAULTS if _LOCAL_MASTER_PATTERN.fullmatch(master or "") else {}
    )
    builder = SparkSession.builder.appName("tickertone").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(
    spark: SparkSession, overrides: Mapping[str, int] | None = None
) -> SparkSession:
    """Create a session on the same cluster with an independent copy of `spark`'s config, plus `overrides`."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **(overrides or {}),
    }.items() - session.conf.getAll.items():
        # Spark rejects cluster-level configs, which a builder may have added to an already running session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    return session


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return a DataFrame with the same plan as `df`, bound to `session`."""
    view_name = f"tickertone_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tickertone-"))
    return configured_dir or sc.getCheckpointDir()


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path for a run under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/tickertone-{uuid.uuid4().hex}"


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_reset_stats(df: DataFrame) -> DataFrame:
    """Checkpoint the state of an iterative job and reset its size statistics.

    A checkpoint preserves Spark's size estimate, which for a join is the product of the input sizes. If an iteration
    uses its state twice, the estimate's digit count doubles each time, and planning takes minutes after about twenty
    iterations.
    """
    spark = df.sparkSession
    jdf = checkpoint_reliably(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def checkpoint_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Checkpoint `df` partitioned and sorted by `key_columns`, so repeated joins on them do not shuffle it."""
    # A checkpoint preserves partitioning and sort order only if the plan is final before execution, so disable AQE.
    session = create_isolated_session(df.sparkSession)
    session.conf.set("spark.sql.adaptive.enabled", False)
    partitioned_df = (
        bind_to_session(df, session)
        .repartition(get_target_parallelism(session), *key_columns)
        .sortWithinPartitions(*key_columns)
    )
    return bind_to_session(checkpoint_reliably(partitioned_df), df.sparkSession)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a table scan to at least one partition per core before expensive per-row work.

    A table that already has enough partitions, as any large table does, is not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a partition count that fully utilizes the cluster, for the few steps that need an explicit one."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
