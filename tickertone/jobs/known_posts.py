"""Deduplicate a batch of posts against the results store.

Looking up an old post reads one data page of the store, and a pushdown filter can list only a few thousand ids. Every
board has pinned posts, so a crawl of all boards exceeds that limit and would scan the full history on every run. Since
the same posts recur in each crawl, an old post is cached in `returning_posts` once found, and is not looked up again
as long as it keeps reappearing.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.operators.joins import prefilter_by_keys, anti_join_stored
from tickertone.operators.posts import get_latest_crawl_date
from tickertone.operators.skipping import prune_by_ids, get_table_bytes
from tickertone.runtime import checkpoint_reliably
from tickertone.schemas import POST_KEY
from tickertone.sources.store import Commit
from tickertone.sources.workspace import Workspace

# Below this size, scanning the store's ids is cheaper than maintaining the cache.
SMALL_STORE_SETTING = "spark.tickertone.smallStoreBytes"
_DEFAULT_SMALL_STORE_BYTES = 64 << 20

# Recently stored posts fall in the same id range as new posts, so the same scan reads them anyway.
_LOOKBACK_DAYS = 1
_RETENTION_DAYS = 7


def find_new_posts(
    posts_df: DataFrame, n_rows: int, commits: Sequence[Commit], workspace: Workspace
) -> DataFrame:
    """Return the posts that are not in the live commits of the results store.

    `posts_df` must hold at most `n_rows` distinct posts, each with its `crawl_date`. The cache lists only stored posts,
    so it never changes the result, even if a batch is interrupted or retried. Rewriting the results invalidates it.
    It is not used for a history that is read in place, because that history may be replaced.
    """
    stored_df = workspace.results.read_commits(*commits)
    small_store_bytes = int(
        workspace.spark.conf.get(SMALL_STORE_SETTING, str(_DEFAULT_SMALL_STORE_BYTES))
    )
    if (
        not commits
        or commits[0].number == 0
        or get_table_bytes(stored_df) < small_store_bytes
    ):
        return anti_join_stored(
            posts_df, _prune_stored_posts(stored_df, posts_df, n_rows), POST_KEY
        )
    if n_rows == 0:
        return posts_df

    cache_store = workspace.returning_posts
    base_commit = F.lit(commits[0].number)
    age_days = F.datediff(F.lit(get_latest_crawl_date(posts_df)), "crawl_date")
    cached_df = (
        cache_store.read()
        .filter(F.col("base_commit") == base_commit)
        .drop("base_commit")
    )
    uncached_df = checkpoint_reliably(anti_join_stored(posts_df, cached_df, POST_KEY))
    is_old = F.bool_and(F.coalesce(age_days > _LOOKBACK_DAYS, F.lit(True))).alias(
        "is_old"
    )
    flagged_df = checkpoint_reliably(
        uncached_df.join(
            _prune_stored_posts(stored_df, uncached_df, n_rows)
            .groupBy(POST_KEY)
            .agg(is_old),
            POST_KEY,
            "left",
        )
    )

    returning_df = (
        flagged_df.filter("is_old")
        .drop("is_old")
        .unionByName(posts_df.join(cached_df, POST_KEY, "semi"))
    )
    sightings_df = cached_df.union(returning_df.select(cached_df.columns))
    last_seen_df = sightings_df.groupBy(POST_KEY).agg(
        F.max("crawl_date").alias("crawl_date")
    )
    cache_store.replace(
        last_seen_df.filter(age_days <= _RETENTION_DAYS).withColumn(
            "base_commit", base_commit
        )
    )
    return flagged_df.filter("is_old IS NULL").drop("is_old")


def _prune_stored_posts(
    stored_df: DataFrame, posts_df: DataFrame, n_rows: int
) -> DataFrame:
    """Prune the stored rows to those matching `posts_df`. A few false positives may remain."""
    return prefilter_by_keys(
        prune_by_ids(stored_df, posts_df, "post_id", n_rows), posts_df, POST_KEY, n_rows
    )
