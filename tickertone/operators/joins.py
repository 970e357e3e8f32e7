"""Skew-resistant joins for data in which one key holds a large share of the rows.

Watchlists, dictionaries and models all grow with the data. The size of each is estimated before it is
broadcast, and tables that are too large fall back to a salted shuffle join.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.runtime import checkpoint_reliably, checkpoint_by_key

BROADCAST_BYTES_CONF = "spark.tickertone.maxBroadcastBytes"
ROWS_PER_SALT_CONF = "spark.tickertone.rowsPerSalt"

_DEFAULT_BROADCAST_BYTES = 128 << 20
_DEFAULT_ROWS_PER_SALT = 2_000_000

# Estimated hash table overhead per row and per field, excluding string data.
_ROW_OVERHEAD_BYTES = 48
_FIELD_BYTES = 8

# Caps the broadcast list of hot keys. Any other key holds under 1/100,000 of the rows and is joined unsalted.
_MAX_HOT_KEYS = 100_000

# A stream cannot be counted in advance, so every key gets this fixed number of salts.
_STREAM_SALTS = 32

# Pushdown filters use an IN list up to this many values, and a min/max range beyond that.
_MAX_IN_LIST_VALUES = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of a table of string and numeric columns is within the broadcast limit."""
    string_sizes = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(
        string_sizes,
        F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast("bigint"),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= _get_broadcast_limit(
        df.sparkSession
    )


class KeySalter:
    """Salts each hot key of `df`, including null, with a number of salts proportional to its row count."""

    def __init__(self, df: DataFrame, key: Sequence[str], row_id: Sequence[str]):
        rows_per_salt = int(
            df.sparkSession.conf.get(ROWS_PER_SALT_CONF, str(_DEFAULT_ROWS_PER_SALT))
        )
        self._key = list(key)
        salt_counts = df.groupBy(_key_hash(key)).agg(
            F.ceil(F.count("*") / rows_per_salt).alias("_salts")
        )
        hot_keys = (
            salt_counts.filter("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(_MAX_HOT_KEYS)
        )
        self._hot_keys = F.broadcast(checkpoint_reliably(hot_keys))
        # Use a hash instead of a random number so that salts are deterministic across task retries.
        self._rows = self._salted(df, F.pmod(F.xxhash64(*row_id), "_salts"))

    def keep_in_place(self) -> None:
        """Checkpoint the rows partitioned by salted key, so that repeated joins do not reshuffle them."""
        self._rows = checkpoint_by_key(self._rows, [*self._key, "_salt"])

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join the salted rows to `table`, replicating its hot-key rows once per salt."""
        replicated = self._salted(table, F.expr("explode(sequence(0, _salts - 1))"))
        return self._rows.join(replicated, [*self._key, "_salt"], how).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", _key_hash(self._key)).join(
            self._hot_keys, "_key_hash", "left"
        )
        return with_salt_counts.fillna({"_salts": 1}).select(
            *df.columns, salt.alias("_salt")
        )


class LookupTable:
    """A lookup table joined by key. Its size is estimated once and reused across joins."""

    def __init__(self, table: DataFrame, *key: str):
        self.table = table
        self.key = list(key)

    @cached_property
    def is_small(self) -> bool:
        return fits_broadcast(self.table)

    def join(
        self, df: DataFrame, row_id: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df` to the table (inner, left, semi or anti). `row_id` distinguishes rows with the same join key."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.key, how)
        if df.isStreaming:
            salted = df.withColumn(
                "_salt", F.pmod(F.xxhash64(*row_id), F.lit(_STREAM_SALTS))
            )
            replicated = self.table.withColumn(
                "_salt", F.expr(f"explode(sequence(0L, {_STREAM_SALTS - 1}L))")
            )
            return salted.join(replicated, [*self.key, "_salt"], how).drop("_salt")
        return KeySalter(df, self.key, row_id).join(self.table, how)


class Watchlist(LookupTable):
    """The stocks to track. IDs are matched as exact strings, and duplicate entries have no effect."""

    def __init__(self, stocks: DataFrame):
        super().__init__(stocks.select("stock_id"), "stock_id")

    def filter(self, df: DataFrame, row_id: str = "seq") -> DataFrame:
        """Return the rows whose stock is on the watchlist."""
        return self.join(df, [row_id], "semi")

    def scan(self, stored: DataFrame, row_id: str = "seq") -> DataFrame:
        """Like `filter`, but also push the IDs down to the scan, so that a short watchlist can skip data."""
        return self.filter(stored.filter(self._span), row_id)

    @cached_property
    def _span(self) -> Column:
        return build_pushdown_filter(self.table, "stock_id")


def split_skewed_keys(
    df: DataFrame,
    key: Sequence[str],
    row_id: Sequence[str],
    size: Column,
    slice_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of keys whose total `size` fits one slice, and the remaining rows with a `_slice` number.

    Null is treated as a regular key. Rows with the same key and `row_id` are assigned to the same slice.
    """
    slices = df.groupBy(_key_hash(key)).agg(
        F.ceil(F.sum(size) / slice_size).alias("_slices")
    )
    hot_keys = F.broadcast(
        checkpoint_reliably(
            slices.filter("_slices > 1").orderBy(F.desc("_slices")).limit(_MAX_HOT_KEYS)
        )
    )
    hashed = df.select("*", _key_hash(key))
    slice_id = F.pmod(F.xxhash64(*row_id), "_slices")
    return (
        hashed.join(hot_keys, "_key_hash", "anti").select(df.columns),
        hashed.join(hot_keys, "_key_hash").select(
            *df.columns, slice_id.alias("_slice")
        ),
    )


def prefilter_by_keys(
    stored: DataFrame, new_rows: DataFrame, key: Sequence[str], n_rows: int
) -> DataFrame:
    """Prefilter a large table to the rows that may share a key with `new_rows`, which has at most `n_rows` rows.

    Filtering in the scan stage avoids shuffling the full history in a daily or per-batch merge. The result has every
    match and may include false positives. If the key hashes are too large to broadcast, `stored` is returned as is.
    """
    if n_rows * (_ROW_OVERHEAD_BYTES + _FIELD_BYTES) > _get_broadcast_limit(
        stored.sparkSession
    ):
        return stored
    hashes = F.broadcast(new_rows.select(_key_hash(key)))
    return (
        stored.select("*", _key_hash(key))
        .join(hashes, "_key_hash", "semi")
        .drop("_key_hash")
    )


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a literal predicate covering the values of `column` in `df`, so that a scan can skip files and pages."""
    values = [
        value
        for (value,) in df.select(column)
        .distinct()
        .limit(_MAX_IN_LIST_VALUES + 1)
        .collect()
    ]
    if len(values) <= _MAX_IN_LIST_VALUES:
        return F.col(column).isin(values)
    return F.col(column).between(*df.agg(F.min(column), F.max(column)).first())


def anti_join_stored(df: DataFrame, stored: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `stored`. Stored keys are deduplicated before the shuffle."""
    return df.join(stored.select(*key).distinct(), list(key), "anti")


def _key_hash(key: Sequence[str]) -> Column:
    """Return a fixed-size, non-null hash of the key. Collisions add work but never affect results."""
    return F.xxhash64(*key).alias("_key_hash")


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))
