"""Schemas and storage layouts of the stores in an output directory."""

import json
import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickertone import schemas
from tickertone.operators.skipping import lookup_writer_options
from tickertone.runtime import get_target_parallelism, new_run_dir
from tickertone.sources import filesystem
from tickertone.sources.store import CommitListing, Store

logger = logging.getLogger(__name__)

# Maps JSON Lines keys in the sighting log to column names. The key spellings must match existing logs.
LOG_COLUMNS = {
    "pid": "post_id",
    "titel": "title",
    "author_url": "author_url",
    "author_name": "author_name",
    "ptime": "created_time",
}

_INDEX_SCHEMA = "stock_id string, post_date date, pos bigint, neg bigint, bi double, bi_simple double"

_UNQUOTED_CSV_OPTIONS = {
    "header": True,
    "quote": "",
    "escapeQuotes": False,
    # The writer quotes lines that start with the comment character, so use one that cannot start a line.
    "comment": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Workspace:
    """An output directory of stores, each created on first write.

    `history` is a table of scored posts that seeds the results store. It is read in place, so it must be
    passed on every run; use `jobs.scoring.import_history` to import it permanently instead.

    `stock_folders` partitions daily posts by stock within each date, which suits a few high-volume boards.

    `version` selects a version of the results written by rescoring, along with its own daily index and
    progress tracking.
    """

    spark: SparkSession
    folder: str
    history: DataFrame | None = None
    stock_folders: bool = False
    version: str = ""

    @classmethod
    def fresh(
        cls, spark: SparkSession, history: DataFrame | None = None
    ) -> "Workspace":
        """Create a new workspace under the session's shared directory."""
        return cls(spark, new_run_dir(spark), history)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def store(self, name: str, schema: str | StructType, **layout) -> Store:
        """Return a store in this workspace with the given name, schema and layout."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Store(self.spark, self.path(name), struct_type, **layout)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table using the default layout, and read it back."""
        store = self.store(name, df.schema)
        return store.read_commits(store.replace(df))

    def load(self, name: str) -> DataFrame:
        """Read only the latest version of a table written by `save`."""
        commits = CommitListing(self.spark, self.path(name)).live()
        if not commits:
            raise FileNotFoundError(self.path(name))
        return self.spark.read.parquet(self.path(f"{name}/{commits[-1].folder}"))

    def set_aside(self, name: str, rejected_df: DataFrame) -> int:
        """Quarantine rejected rows in `set_aside/<name>`, then report and return their count."""
        count = self.save(f"set_aside/{name}", rejected_df).count()
        self.report(name, {"rows_set_aside": count})
        return count

    def report(self, name: str, metrics: Mapping[str, object], label: str = "") -> None:
        """Log job metrics and write them to `reports/<name>`: one JSON file per label, or per call if unlabelled."""
        logger.info("%s: %s", name, dict(metrics))
        run_id = label or f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        record = json.dumps({"run": run_id, **metrics})
        filesystem.write_if_absent(
            self.spark, self.path(f"reports/{name}/{run_id}.json"), record + "\n"
        )

    @property
    def published_folder(self) -> str:
        """The export directory for downstream tools. It matches the text input layout, so jobs can also read it."""
        return self.path("published")

    @property
    def results_folder(self) -> str:
        """The directory containing each stock's published results and index."""
        return f"{self.published_folder}/results"

    @property
    def sighting_log(self) -> Store:
        """Every sighting (crawled occurrence) of a post, as UTF-8 JSON Lines."""
        post_fields = ", ".join(f"{key} string" for key in LOG_COLUMNS)
        schema = f"{post_fields}, stock_id string, page_id bigint, entry_no int"
        return self.store("sighting_log", schema, file_format="json")

    @property
    def daily_posts(self) -> Store:
        """Posts staged for scoring, clustered by crawl date and stock.

        Data is partitioned by date and sorted by stock, so readers skip other dates by partition pruning and
        other stocks by Parquet statistics. This avoids a small file per day for every low-volume stock.
        """
        layout_cols = ["crawl_date", "stock_id"]
        return self.store(
            "daily_posts",
            schemas.POSTS_SCHEMA,
            partition_by=layout_cols if self.stock_folders else layout_cols[:1],
            arrange=lambda df: range_partition_and_sort(df, *layout_cols, "seq"),
        )

    @property
    def post_files(self) -> Store:
        """Cleaned daily posts as unquoted CSV with a header, partitioned by stock and crawl date."""
        partition_cols = ["stock_id", "crawl_date"]
        return self.store(
            "post_files",
            "id string, created_time string, title string, stock_id string, crawl_date date",
            file_format="csv",
            options=_UNQUOTED_CSV_OPTIONS | filesystem.NO_CHECKSUM_OPTIONS,
            partition_by=partition_cols,
            arrange=lambda df: range_partition_and_sort(df, *partition_cols, "seq"),
            small_csv_files=True,
        )

    @property
    def first_sightings(self) -> Store:
        """Deduplicated posts from the page stream, with unsegmented titles and author details."""
        columns = (
            "created_time string, title string, author_url string, author_name string"
        )
        schema = f"stock_id string, post_id string, crawl_ts timestamp_ntz, {columns}"
        return self.store("first_sightings", schema, sorted_by=["post_id"])

    @property
    def passed_posts(self) -> Store:
        """Streamed posts with recent duplicates removed."""
        return self.store("passed_posts", schemas.POSTS_SCHEMA)

    @property
    def untimely_posts(self) -> Store:
        """Late-arriving and future-dated posts."""
        columns = (
            "post_id string, created_time timestamp_ntz, title string, reason string"
        )
        return self.store(
            "untimely_posts", f"seq bigint, stock_id string, crawl_date date, {columns}"
        )

    @property
    def prediction_log(self) -> Store:
        """The segmented text and predicted polarity of each input sentence."""
        return self.store(
            "prediction_log", "line_id bigint, segmented string, polarity int"
        )

    @property
    def results(self) -> Store:
        """Scored posts, optimized for lookups by `post_id`.

        Rows from `history` have nulls for the model's `decision`, `crawl_date` and `write_no` (which increases
        with each write).
        """
        extra_col_types = {
            "decision": "double",
            "crawl_date": "date",
            "write_no": "int",
        }
        null_cols = {
            name: F.lit(None).cast(dtype) for name, dtype in extra_col_types.items()
        }
        initial_df = (
            None
            if self.history is None or self.version
            else self.history.withColumns(null_cols)
        )
        schema = ", ".join(
            [schemas.SCORED_POSTS_SCHEMA, *map(" ".join, extra_col_types.items())]
        )
        layout = {"sorted_by": ["post_id"], "options": lookup_writer_options("post_id")}
        return self.store(
            self._versioned("results"), schema, initial=initial_df, **layout
        )

    @property
    def returning_posts(self) -> Store:
        """Repeatedly crawled old posts and their latest crawl date. They are in `results` from `base_commit` on."""
        schema = "stock_id string, post_id string, crawl_date date, base_commit int"
        return self.store(self._versioned("returning_posts"), schema)

    @property
    def scoring_progress(self) -> Store:
        """Per-stock high-water mark: `through` is the last `daily_posts` commit that has been scored."""
        return self.store(
            self._versioned("scoring_progress"),
            "stock_id string, through int",
            key=["stock_id"],
        )

    def job_inputs(self, job_name: str) -> Store:
        """Return the store of a job's last inputs: per-stock price digest, results version and commit (`through`).

        `stamp` describes the output produced from those inputs.
        """
        schema = "stock_id string, prices_digest string, version string, through int, stamp string"
        return self.store(f"job_inputs/{job_name}", schema)

    def file_manifest(self, file_type: str) -> Store:
        """Return the per-stock manifest for a published file type: source row digest, size and modification time."""
        return self.store(
            f"manifests/{file_type}",
            "stock_id string, digest string, n_bytes bigint, modified timestamp",
        )

    @property
    def scored_days(self) -> Store:
        """The crawl dates already backfilled for each stock."""
        return self.store(
            self._versioned("scored_days"), "stock_id string, crawl_date date"
        )

    @property
    def daily_index(self) -> Store:
        """The daily index computed from `results`, with the latest merge action for each day."""
        schema = f"{_INDEX_SCHEMA}, merge_action string"
        return self.store(
            self._versioned("daily_index"),
            schema,
            key=schemas.DAY_KEY,
            sorted_by=["post_date"],
        )

    @property
    def live_index(self) -> Store:
        """The index computed from a stream of scored posts."""
        return self.store("live_index", _INDEX_SCHEMA, key=schemas.DAY_KEY)

    @property
    def closed_index(self) -> Store:
        """The index for finalized days, each published once."""
        return self.store("closed_index", _INDEX_SCHEMA)

    @property
    def smoothed_index(self) -> Store:
        """The index joined with closing prices, with moving averages."""
        schema = (
            f"{_INDEX_SCHEMA}, close_price double, bi_ma double, bi_simple_ma double"
        )
        return self.store("smoothed_index", schema, key=schemas.DAY_KEY)

    def index_files(self, schema: StructType) -> Store:
        """Return the store for index exports: one CSV file per stock, with a header, sorted by date."""
        n_partitions = get_target_parallelism(self.spark)
        return self.store(
            "index_files",
            schema,
            file_format="csv",
            options={"header": True, **filesystem.NO_CHECKSUM_OPTIONS},
            partition_by=["stock_id"],
            arrange=lambda df: df.repartition(
                n_partitions, "stock_id"
            ).sortWithinPartitions(schemas.DAY_KEY),
            small_csv_files=True,
        )

    @property
    def model(self) -> Store:
        """The word-level model. Vocabulary, IDF and classifier share one table so they are replaced atomically."""
        return self.store("model", schemas.MODEL_SCHEMA)

    @property
    def character_model(self) -> Store:
        return self.store("character_model", schemas.MODEL_SCHEMA)

    @property
    def dictionary(self) -> Store:
        """Word frequencies used for segmentation."""
        return self.store("dictionary", "word string, freq bigint")

    @property
    def vocabulary_files(self) -> Store:
        """The character and label vocabularies as text files, with one partition per vocabulary."""
        return self.store(
            "vocabularies",
            "value string, file_name string",
            file_format="text",
            partition_by=["file_name"],
        )

    def _versioned(self, name: str) -> str:
        if not re.fullmatch(r"[\w.-]*", self.version):
            raise ValueError(
                f"a version is part of a folder name and cannot be {self.version!r}"
            )
        return f"{name}-{self.version}" if self.version else name


def range_partition_and_sort(df: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort rows, so large output partitions span several tasks and small ones get one file."""
    # By default Spark sizes tasks by bytes, which would leave one task writing thousands of small files.
    return df.repartitionByRange(
        get_target_parallelism(df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
