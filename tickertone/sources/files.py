"""Readers that load the tables in `schemas.INPUT_TABLE_SCHEMAS` from CSV and text files.

A path may be a file, a directory or a glob pattern; for a store directory, only live commits are read. IDs are always
read as strings. Where deduplication keeps the first or last record, rows get a sequence number in file and line order.
"""

import datetime
import posixpath
import re
import zlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.functions.fields import null_if_missing, parse_time
from tickertone.operators.posts import parse_post_lines
from tickertone.operators.quotes import SHORT_LAYOUT, decode_files, parse_quotes
from tickertone.operators.rows import number_rows
from tickertone.operators.vocabulary import LABEL_FILE, TOKEN_FILE
from tickertone.runtime import (
    checkpoint_reliably,
    bind_to_session,
    create_isolated_session,
)
from tickertone.sources import filesystem, vocabulary_lines
from tickertone.sources.publishing import INDEX_SUFFIX, RESULTS_SUFFIX, published_name
from tickertone.sources.store import CommitListing

RESULT_FIELDS = ("id", "created_time", "title", "polarity")
INDEX_VALUE_COLUMNS = (
    "bi",
    "bi_simple",
    "close_price",
    "high_price",
    "low_price",
    "bi_ma",
    "bi_simple_ma",
)

POSITIVE_FILE = "positive.txt"
NEGATIVE_FILE = "negative.txt"

# Match a CSV line with no unclosed quotes: each field is either fully quoted or contains no quotes.
_CSV_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\r?\z"

# Spark's default file open cost of 4 MB would pack only a few of the small per-stock files into each task.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 128 << 10}

# Above this many paths, Spark launches a separate listing task for each one.
_MAX_FILE_LOOKUPS = 32
_LITERAL_CSV_NAME_PATTERN = re.compile(r"[^\\*?\[{]*\.csv")
_NAMES_PER_BUCKET = 16

Paths = str | list[str]


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read stock IDs from the `id` column of a CSV file with a header."""
    return (
        spark.read.csv(path, header=True, inferSchema=False)
        .selectExpr("id AS stock_id")
        .dropna()
    )


def read_board_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read crawled UTF-8 pages saved as `<stock>/<yyyy-MM-dd>T<HHmmss>.html`, named by local crawl time."""
    path_pattern = r"/([^/]*)/([^/]*)\.html$"
    return _with_row_number(
        spark.read.text(path, wholetext=True, recursiveFileLookup=True), "page_id"
    ).select(
        "page_id",
        _extract_from_path(path_pattern, 1).alias("stock_id"),
        F.to_timestamp_ntz(
            _extract_from_path(path_pattern, 2), F.lit("yyyy-MM-dd'T'HHmmss")
        ).alias("crawl_ts"),
        F.col("value").alias("html"),
    )


def read_post_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from daily files `ID-<stock>/<date>.csv` or `stock_id=<stock>/crawl_date=<date>/*.csv`."""
    path_pattern = r"/(?:ID-|stock_id=)([^/]*)/(?:crawl_date=)?(\d{4}-\d{2}-\d{2})(?:/[^/]*)?\.csv$"
    return _with_row_number(_read_lines(spark, path), "seq").select(
        "seq",
        _extract_from_path(path_pattern, 1).alias("stock_id"),
        _extract_from_path(path_pattern, 2).cast("date").alias("crawl_date"),
        F.col("value").alias("raw_line"),
    )


def read_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read posts from daily files. Missing fields are padded with nulls, and lines with extra fields are skipped."""
    return parse_post_lines(read_post_lines(spark, path))


def read_result_records(
    spark: SparkSession,
    path: Paths,
    header: bool = True,
    split_from_bytes: int = 4 << 20,
) -> DataFrame:
    """Read `RESULT_FIELDS` as strings from result files `<stock>.csv`, adding `stock_id` and the position `place`.

    A quoted title may contain newlines, which makes the file unsplittable. Files of at least `split_from_bytes` are
    therefore scanned first, and those with exactly one record per line are split across tasks.
    """
    session = create_isolated_session(spark, _SMALL_FILE_SETTINGS)
    schema = ", ".join(f"{name} string" for name in RESULT_FIELDS)

    def read_records(files: Paths, multi_line: bool) -> DataFrame:
        # Set the line separator explicitly, because auto-detection alters newlines inside titles.
        options = {
            "header": header,
            "escape": '"',
            "multiLine": multi_line,
            "lineSep": "\n",
        }
        return _scan(partial(session.read.csv, schema=schema, **options), files)

    file_path = F.col("_metadata.file_path")
    is_large = F.col("_metadata.file_size") >= split_from_bytes
    lines_df = _scan(partial(session.read.text, lineSep="\n"), path).filter(is_large)
    large_files_df = lines_df.groupBy(file_path).agg(
        F.bool_and(F.col("value").rlike(_CSV_RECORD_PATTERN)).alias("by_line")
    )
    scans = [read_records(path, multi_line=True)]
    if splittable_files := [
        name for name, _ in large_files_df.filter("by_line").collect()
    ]:
        splittable_df = read_records(
            [filesystem.escape_glob(unquote(name)) for name in splittable_files],
            multi_line=False,
        )
        scans = [scans[0].filter(~file_path.isin(splittable_files)), splittable_df]
    records_df = reduce(DataFrame.union, map(_with_file_position, scans))
    return bind_to_session(
        records_df.select(
            _extract_stock_id(), *RESULT_FIELDS, F.col("_offset").alias("place")
        ),
        spark,
    )


def read_result_lines(
    spark: SparkSession, folder: str, stock_ids: list[str]
) -> DataFrame:
    """Read the published result lines for `stock_ids` byte for byte, as `stock_id`, `place` and `value`.

    Other files are pruned from the scan. Lines are not parsed, so any large file can be split across tasks.
    """
    scan = create_isolated_session(spark, _SMALL_FILE_SETTINGS).read.text(
        folder, lineSep="\n"
    )
    lines_df = scan.filter(
        _file_name_in(
            [published_name(stock_id, RESULTS_SUFFIX) for stock_id in stock_ids]
        )
    )
    return bind_to_session(
        _with_file_position(lines_df).select(
            _extract_stock_id(), F.col("_offset").alias("place"), "value"
        ),
        spark,
    )


def read_scored_posts(spark: SparkSession, path: Paths) -> DataFrame:
    """Result files `<stock>.csv` in UTF-8, with the header `id,created_time,title,polarity`."""
    return number_rows(
        read_result_records(spark, path), ["stock_id", "place"], "seq"
    ).rows.select(
        "seq",
        "stock_id",
        null_if_missing(F.col("id")).alias("post_id"),
        parse_time(F.col("created_time")).alias("created_time"),
        "title",
        # Integer columns with missing values are often written as floats.
        F.regexp_replace("polarity", r"(\.0*)?\r?\z", "")
        .try_cast("int")
        .alias("polarity"),
    )


def read_index_files(spark: SparkSession, path: Paths) -> DataFrame:
    """Read published index files `<stock>-idx.csv` as `stock_id`, `file_name`, `date` and `INDEX_VALUE_COLUMNS`.

    Each file has at most one line per day and is read whole, since initializing a CSV reader per file costs more than
    parsing its lines.
    """
    schema = ", ".join(
        ["date date", *(f"{name} double" for name in INDEX_VALUE_COLUMNS)]
    )
    files_df = _scan(
        partial(
            create_isolated_session(spark, _SMALL_FILE_SETTINGS).read.load,
            format="binaryFile",
        ),
        path,
    )
    exploded_lines = F.posexplode(
        F.regexp_extract_all(F.col("content").cast("string"), F.lit(r"[^\r\n]+"), 0)
    )
    lines_df = bind_to_session(
        files_df.select(
            F.col("_metadata.file_path").alias("_path"),
            exploded_lines.alias("place", "line"),
        ),
        spark,
    )
    parsed_df = lines_df.filter("place > 0").select(
        "_path", F.inline(F.array(F.from_csv("line", schema)))
    )
    file_name = _file_name("_path").alias("file_name")
    return parsed_df.select(
        _extract_stock_id(suffix=INDEX_SUFFIX), file_name, "date", *INDEX_VALUE_COLUMNS
    )


def list_published_files(spark: SparkSession, folder: str, *suffixes: str) -> DataFrame:
    """List `stock_id`, `file_name`, `n_bytes` and `modified` time for result or index files without opening them."""
    files_df = create_isolated_session(spark, _SMALL_FILE_SETTINGS).read.load(
        folder, "binaryFile", pathGlobFilter="*.csv"
    )
    is_index = F.col("path").endswith(INDEX_SUFFIX)
    matching_df = files_df.filter(
        F.when(is_index, INDEX_SUFFIX).otherwise(RESULTS_SUFFIX).isin(*suffixes)
    )
    return bind_to_session(
        matching_df.withColumn("_path", F.col("_metadata.file_path")), spark
    ).select(
        F.when(is_index, _extract_stock_id(suffix=INDEX_SUFFIX))
        .otherwise(_extract_stock_id())
        .alias("stock_id"),
        _file_name("_path").alias("file_name"),
        F.col("length").alias("n_bytes"),
        F.col("modificationTime").alias("modified"),
    )


def read_quote_files(spark: SparkSession, path: Paths) -> DataFrame:
    """Read price files `<stock>.csv` or `id-<stock>.csv` as bytes. Each has at most one line per calendar day."""
    files_df = spark.read.load(path, "binaryFile").withColumn(
        "_path", F.col("_metadata.file_path")
    )
    return files_df.select(
        _extract_stock_id("(?:id-)?"), F.col("content").alias("file_bytes")
    )


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 price files in the short or full layout, keeping the full layout's extra columns."""
    decoded_df = checkpoint_reliably(
        decode_files(read_quote_files(spark, path), "utf-8-sig")
    )
    return parse_quotes(decoded_df, layout=SHORT_LAYOUT).unionByName(
        parse_quotes(decoded_df), allowMissingColumns=True
    )


def read_corpus(
    spark: SparkSession, positive_path: str, negative_path: str
) -> DataFrame:
    """Read positive (1) and negative (0) UTF-8 files with one segmented document per line. Blank lines are kept."""
    labelled_df = _read_tagged_lines(
        spark, "label", {1: positive_path, 0: negative_path}, "doc_id"
    )
    return labelled_df.select("doc_id", "label", F.col("value").alias("text"))


def read_sentence_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read all lines, including blank ones, from the given `train`, `dev` and `test` files."""
    tagged_df = _read_tagged_lines(spark, "file_name", paths, "line_id")
    return tagged_df.select("line_id", "file_name", F.col("value").alias("raw_line"))


def read_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `token2id` and `label2id` files in `folder`."""
    lines_df = spark.read.text(
        [f"{folder}/{name}" for name in (TOKEN_FILE, LABEL_FILE)]
    )
    entries_df = vocabulary_lines.from_lines(
        lines_df.select("value", "_metadata.file_name")
    )
    return entries_df.select("token", "token_id", "file_name")


def read_embedding_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a pretrained embedding file."""
    return _with_row_number(_read_lines(spark, path), "line_id").select(
        "line_id", F.col("value").alias("raw_line")
    )


@dataclass(frozen=True)
class TextTableSource:
    """Input tables backed by a directory of text files. If `day` is set, daily files for other dates are skipped."""

    spark: SparkSession
    folder: str
    day: datetime.date | None = None

    def __contains__(self, name: str) -> bool:
        return name in _TABLE_LAYOUT and bool(self._files(name))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in _TABLE_LAYOUT:
            raise ValueError(
                f"{name} has no text form; it must be given as a Parquet table"
            )
        _, reader = _TABLE_LAYOUT[name]
        if name not in self:
            raise FileNotFoundError(self._path(name))
        return reader(
            self.spark,
            self._files(name) if name in _EXCLUDED_FILE_PATTERNS else self._path(name),
        )

    def _files(self, name: str) -> list[str]:
        matches = filesystem.find(self.spark, self._path(name))
        return [
            file
            for file in matches
            if not re.fullmatch(
                _EXCLUDED_FILE_PATTERNS.get(name, ""), posixpath.basename(file)
            )
        ]

    def _path(self, name: str) -> str:
        pattern, _ = _TABLE_LAYOUT[name]
        return f"{self.folder}/{pattern.replace('<day>', str(self.day or '*'))}"


def _read_corpus_pair(spark: SparkSession, positive_path: str) -> DataFrame:
    negative_path = posixpath.join(posixpath.dirname(positive_path), NEGATIVE_FILE)
    return read_corpus(
        spark, positive_path, filesystem.resolve_file_pattern(spark, negative_path)
    )


def _read_existing_sentence_files(spark: SparkSession, pattern: str) -> DataFrame:
    files = filesystem.find(spark, pattern)
    return read_sentence_lines(
        spark, {posixpath.basename(file).removesuffix(".csv"): file for file in files}
    )


# Maps each table name to its relative path pattern and reader function.
_TABLE_LAYOUT = {
    "watchlist": ("stocks.csv", read_watchlist),
    "board_pages": ("pages/*/*.html", read_board_pages),
    "post_lines": ("ID-*/<day>.csv", read_post_lines),
    "posts": ("ID-*/<day>.csv", read_posts),
    "scored_posts": ("results/*.csv", read_scored_posts),
    "corpus": (POSITIVE_FILE, _read_corpus_pair),
    "quote_files": ("*.csv", read_quote_files),
    "quotes": ("id-*.csv", read_quotes),
    "sentence_lines": ("{train,dev,test}.csv", _read_existing_sentence_files),
    "saved_vocab": ("vocabs", read_vocabularies),
    "embedding_lines": ("word.emb", read_embedding_lines),
}

# A stock ID can be any string, so other tables' files that match the same glob must be excluded by name.
_EXCLUDED_FILE_PATTERNS = {
    "scored_posts": r".*-idx\.csv",
    "quote_files": r"(.*-idx|id-.*|stocks|train|dev|test|index_catalogue)\.csv",
}


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    # Use the text reader because the CSV reader drops blank lines and truncates lines with extra fields.
    return spark.read.text(_resolve_live_paths(spark, path), recursiveFileLookup=True)


def _resolve_live_paths(spark: SparkSession, path: str) -> Paths:
    """Resolve a store directory to its live commits, skipping superseded and incomplete ones. Other paths are unchanged."""
    listing = CommitListing(spark, path)
    return (
        [f"{path}/{commit.folder}" for commit in listing.live()]
        if listing.next_number > 1
        else path
    )


def _scan(reader: Callable[[Paths], DataFrame], path: Paths) -> DataFrame:
    """Read the given paths. For many CSV files in one directory, list the directory once and filter by file name."""
    if isinstance(path, str) or len(path) <= _MAX_FILE_LOOKUPS:
        return reader(path)
    parent_dirs, file_names = zip(*map(posixpath.split, path))
    if len(set(parent_dirs)) > 1 or not all(
        map(_LITERAL_CSV_NAME_PATTERN.fullmatch, file_names)
    ):
        return reader(path)
    return reader(parent_dirs[0] or ".").filter(_file_name_in(file_names))


def _file_name_in(file_names: Sequence[str]) -> Column:
    """Build a predicate that matches `file_names` and lets Spark prune all other files from the scan.

    The names are hash-bucketed into a single string literal, since `isin` would add one expression per name to the plan.
    """
    buckets = ["/"] * (len(file_names) // _NAMES_PER_BUCKET + 1)
    for name in file_names:
        buckets[zlib.crc32(name.encode()) % len(buckets)] += f"{name}/"
    name_col = _file_name("_metadata.file_path")
    bucket = F.get(
        F.split(F.lit("\0".join(buckets)), "\0"),
        (F.crc32(name_col) % len(buckets)).cast("int"),
    )
    return bucket.contains(F.concat(F.lit("/"), name_col, F.lit("/")))


def _with_file_position(scan: DataFrame) -> DataFrame:
    """Add each row's source file (`_path`) and its split offset and position within the task (`_offset`)."""
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
    )
    return scan.select(
        "*", F.col("_metadata.file_path").alias("_path"), position.alias("_offset")
    )


def _with_row_number(scan: DataFrame, id_column: str) -> DataFrame:
    return number_rows(_with_file_position(scan), ["_path", "_offset"], id_column).rows


def _read_tagged_lines(
    spark: SparkSession, tag_column: str, paths_by_tag: Mapping, id_column: str
) -> DataFrame:
    tagged_dfs = (
        _with_file_position(_read_lines(spark, path)).withColumns(
            {tag_column: F.lit(tag), "_file_no": F.lit(file_no)}
        )
        for file_no, (tag, path) in enumerate(paths_by_tag.items())
    )
    return number_rows(
        reduce(DataFrame.union, tagged_dfs), ["_file_no", "_path", "_offset"], id_column
    ).rows


def _extract_from_path(pattern: str, group: int) -> Column:
    return _decode_path_segment(F.regexp_extract("_path", pattern, group))


def _file_name(path: str) -> Column:
    return _decode_path_segment(F.substring_index(path, "/", -1))


def _decode_path_segment(segment: Column) -> Column:
    # Spark URL-encodes paths but leaves plus signs unescaped.
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def _extract_stock_id(prefix_pattern: str = "", suffix: str = ".csv") -> Column:
    """Extract the stock ID from the file name, decoding any percent-encoded characters."""
    stem = F.regexp_extract(
        _file_name("_path"), f"^{prefix_pattern}([^/]*){re.escape(suffix)}$", 1
    )
    return F.coalesce(
        F.try_url_decode(F.replace(stem, F.lit("+"), F.lit("%2B"))), stem
    ).alias("stock_id")
