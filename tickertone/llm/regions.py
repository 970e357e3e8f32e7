"""Distributed similarity self-join using recursive Voronoi partitioning.

Small regions are packed together to fill a task, which then repartitions their sets by pivot locally.

A region that is too large for one task is split recursively around pivots. If pivots cannot split a region because
its sets are tightly clustered, the *core* of sets near the main pivot is linked in linear time using only the
triangle inequality. If they cannot because its sets are far apart, it is split into `circles`, groups of sets that
share a rare shingle. Pairs with a set outside the core are then compared in tiles of two chunks each.

Partitioning replicates sets, but each pair must be counted once. Each set therefore carries a `settled` bitmask and,
within a circle, a list of its `earlier_circles`. Two sets that share a bit or an earlier circle are handled elsewhere.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm import voronoi
from tickertone.llm.arrays import lengths_to_offsets
from tickertone.llm.circles import LOAD_COLUMNS, chunk_counts, find_circles
from tickertone.llm.shingles import (
    SimilarityConfig,
    jaccard_distances,
    intersection_mask,
)
from tickertone.operators.joins import LookupTable
from tickertone.runtime import checkpoint_reliably

# A set's load is ceil(n_shingles / 1024), so a load limit bounds both the sets and the shingles in a task.
_SHINGLES_PER_LOAD_UNIT = 1024

# Regions no larger than this fraction of a task's load are packed together.
_PACKED_SHARE = 1 / 16

# With at most this many chunks outside the core, tiling is cheaper than searching for circles.
_SMALL_REGION_CHUNKS = 4

_CORE_BIT = 1
_LOW_CHUNK_BIT = 2
_HIGH_CHUNK_BIT = 4
_FIRST_VISITOR_BIT = 8

_MEMBERS_SCHEMA = (
    "region binary, set_id binary, copies bigint, load bigint, settled bigint, earlier_circles array<bigint>,"
    " text string"
)
_MEMBER_COLUMNS = [field.split()[0] for field in _MEMBERS_SCHEMA.split(",")]
_LINKS_SCHEMA = "set_id binary, linked_to binary, n_links bigint"


def self_join_regions(
    sets: DataFrame,
    rare_shingles: DataFrame,
    similarity: SimilarityConfig,
    task_load: int,
    count_links: bool,
) -> DataFrame:
    """Find all links within each `region` of distinct sets (`set_id`, `n_shingles`, `text`, number of `copies`).

    `rare_shingles` has `set_id` and `shingle` columns, and any two linked sets must share a shingle in it.

    Returns a row per set for each core or subregion where it has links. `n_links` is the number of documents linked to
    it there, and `linked_to` is a set in the same connected component. These edges span every component without
    listing all pairs. If `count_links` is false, cores are wider and `n_links` is undefined.
    """
    load = F.ceil(F.col("n_shingles") / _SHINGLES_PER_LOAD_UNIT)
    initial_state = {
        "settled": F.lit(0).cast("bigint"),
        "earlier_circles": F.array().cast("array<bigint>"),
    }
    members = _pack_small_regions(
        checkpoint_reliably(
            sets.withColumns({"load": load, **initial_state}).select(*_MEMBER_COLUMNS)
        ),
        task_load,
    )
    leaves = []
    core_links = []
    replica_bit = _FIRST_VISITOR_BIT
    while True:
        region_sizes = members.groupBy("region").agg(
            F.ceil(F.sum("load") / task_load).alias("n_chunks")
        )
        oversized = LookupTable(
            checkpoint_reliably(region_sizes.filter("n_chunks > 1")), "region"
        )
        if oversized.table.isEmpty():
            break
        leaves.append(oversized.join(members, ["set_id"], "anti"))
        placed = checkpoint_reliably(
            _place(oversized.join(members, ["set_id"]), similarity)
        )
        if replica_bit == _FIRST_VISITOR_BIT:
            placed, links = _resolve_cores(
                placed, similarity.radius - voronoi.DISTANCE_EPSILON, count_links
            )
            core_links.append(links)
        split_stats = checkpoint_reliably(_evaluate_splits(placed))
        with_stats = LookupTable(split_stats, "region").join(placed, ["set_id"])
        unsplit = with_stats.filter("NOT worthwhile")
        if not split_stats.filter(
            f"NOT worthwhile AND outer_load > {_SMALL_REGION_CHUNKS * task_load}"
        ).isEmpty():
            unsplit = _split_by_rare_shingles(unsplit, rare_shingles, task_load)
        leaves.append(_tiles(unsplit, task_load))
        members = checkpoint_reliably(
            _assign_subregions(with_stats.filter("worthwhile"), replica_bit).select(
                *_MEMBER_COLUMNS
            )
        )
        replica_bit *= 2

    leaf_members = reduce(
        DataFrame.union, (leaf.select(*_MEMBER_COLUMNS) for leaf in leaves), members
    )
    leaf_links = leaf_members.groupBy("region").applyInArrow(
        lambda rows: _join_in_task(rows, similarity), _LINKS_SCHEMA
    )
    return reduce(DataFrame.unionByName, core_links, leaf_links)


def _pack_small_regions(members: DataFrame, task_load: int) -> DataFrame:
    """Hash small regions into buckets averaging half a task's load. Oversized buckets are split again later."""
    loads = checkpoint_reliably(
        members.groupBy("region").agg(F.sum("load").alias("region_load"))
    )
    is_small = F.col("region_load") <= task_load * _PACKED_SHARE
    n_buckets = (
        1
        + 2
        * (loads.filter(is_small).agg(F.sum("region_load")).first()[0] or 0)
        // task_load
    )
    bucket_id = F.unhex(
        F.md5(F.pmod(F.xxhash64("region"), F.lit(n_buckets)).cast("string"))
    )
    with_load = LookupTable(loads.filter(~is_small), "region").join(
        members, ["set_id"], "left"
    )
    return with_load.withColumn(
        "region", F.nvl2("region_load", F.col("region"), bucket_id)
    ).select(*_MEMBER_COLUMNS)


def _place(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add each set's `home` pivot, the `pivots` whose regions it is sent to, and its `distance` to the main pivot.

    Every chunk of a region receives the same sample, so all of them choose the same pivots.
    """
    row_hash = F.xxhash64("region", "set_id")
    sample = members.groupBy(
        "region", "n_chunks", F.pmod(row_hash, F.lit(voronoi.MAX_PIVOTS)).alias("seat")
    ).agg(F.min_by("text", row_hash).alias("text"))
    samples = sample.select(
        "region", F.expr("explode(sequence(0L, n_chunks - 1)) AS chunk"), "seat", "text"
    )
    chunks = members.select(
        *_MEMBER_COLUMNS, F.pmod(row_hash, "n_chunks").alias("chunk")
    )

    def assign_pivots(chunk: pa.Table, candidates: pa.Table) -> pa.Table:
        pivots = voronoi.choose_pivots(
            similarity.sets(candidates.sort_by("seat")["text"]), similarity.radius
        )
        pivot_distances = jaccard_distances(pivots, similarity.sets(chunk["text"]))
        home_pivots, region_mask = voronoi.assign_regions(
            pivot_distances, similarity.radius
        )
        new_columns = {
            "home": home_pivots,
            "pivots": pa.ListArray.from_arrays(
                lengths_to_offsets(region_mask.sum(axis=0)),
                np.nonzero(region_mask.T)[1],
            ),
            "distance": pivot_distances[0],
        }
        return pa.table(
            {**{name: chunk[name] for name in _MEMBER_COLUMNS}, **new_columns}
        )

    # Both sides share the same lineage, so re-alias one side with toDF to avoid ambiguous column references.
    cogrouped = chunks.groupBy("region", "chunk").cogroup(
        samples.toDF(*samples.columns).groupBy("region", "chunk")
    )
    return cogrouped.applyInArrow(
        assign_pivots,
        f"{_MEMBERS_SCHEMA}, home bigint, pivots array<bigint>, distance double",
    )


def _resolve_cores(
    placed: DataFrame, radius: float, count_links: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the sets with core members flagged in `settled`, and the links within each core.

    Sets within half a radius of the pivot are all linked to each other, so their links can be counted directly. To
    share a connected component, sets only need a link to the *hub*, the set nearest to the pivot.
    """
    is_close = F.col("distance") <= radius / 2
    hubs = placed.groupBy("region").agg(
        F.min(F.struct("distance", "set_id")).alias("hub"),
        F.sum(F.when(is_close, F.col("copies"))).alias("n_close"),
    )
    with_hub = LookupTable(checkpoint_reliably(hubs), "region").join(placed, ["set_id"])
    in_core = (
        is_close if count_links else F.col("distance") + F.col("hub.distance") <= radius
    )
    links = with_hub.filter(in_core).selectExpr(
        "set_id", "hub.set_id AS linked_to", "n_close - copies AS n_links"
    )
    return (
        with_hub.withColumn(
            "settled", _set_settled_bit(F.when(in_core, _CORE_BIT))
        ).select(placed.columns),
        links,
    )


def _evaluate_splits(placed: DataFrame) -> DataFrame:
    """Return, for each region, whether splitting it is `worthwhile` and the load outside and inside its core."""
    assignments = placed.select(
        "region",
        "load",
        "home",
        _is_in_core().alias("core"),
        F.explode("pivots").alias("pivot"),
    )
    subregion_loads = assignments.groupBy("region", "pivot").agg(
        F.sum("load").alias("part_load"),
        F.expr("sum(IF(`pivot` = home AND NOT core, load, 0))").alias("outer_load"),
        F.expr("sum(IF(`pivot` = home AND core, load, 0))").alias("core_load"),
    )
    unsplit_cost = F.pow(F.sum(F.col("outer_load") + F.col("core_load")), 2)
    return subregion_loads.groupBy("region").agg(
        (
            F.sum(F.pow("part_load", 2)) <= voronoi.MAX_SPLIT_COST_RATIO * unsplit_cost
        ).alias("worthwhile"),
        *(F.sum(name).alias(name) for name in LOAD_COLUMNS),
    )


def _assign_subregions(placed: DataFrame, replica_bit: int) -> DataFrame:
    """Replicate each set to its pivots' subregions, setting `replica_bit` on copies outside its home subregion.

    Two such replicas skip each other, because the pair is compared in the home subregion of one of them.
    """
    assignments = placed.withColumn("pivot", F.explode("pivots"))
    settled = _set_settled_bit(F.when(F.col("pivot") != F.col("home"), replica_bit))
    return assignments.withColumns(
        {"region": _subregion_id(F.col("pivot")), "settled": settled}
    )


def _split_by_rare_shingles(
    members: DataFrame, rare_shingles: DataFrame, task_load: int
) -> DataFrame:
    """Split a region into one subregion per circle when that replicates fewer rows than tiling the whole region."""
    core_load = F.when(_is_in_core(), F.col("load")).otherwise(0)
    sets = members.withColumns(
        {"outer_load": F.col("load") - core_load, "core_load": core_load}
    )
    circles = find_circles(
        sets.select("region", "set_id", *LOAD_COLUMNS), rare_shingles, task_load
    )
    # Sets in regions that are not split have null `circles` and pass through unchanged.
    with_circles = members.join(circles, ["region", "set_id"], "left").filter(
        "circles IS NULL OR size(circles) > 0"
    )
    assignments = with_circles.select(
        "*", F.posexplode_outer("circles").alias("n_earlier", "circle")
    )
    overrides = {
        "region": _subregion_id(F.lit("circle"), F.col("circle.shingle")),
        "earlier_circles": F.slice("circles.shingle", 1, F.col("n_earlier")),
        **{name: F.col("circle")[name] for name in LOAD_COLUMNS},
    }
    return assignments.withColumns(
        {
            name: F.nvl2(F.col("circle"), value, F.col(name))
            for name, value in overrides.items()
        }
    )


def _tiles(placed: DataFrame, task_load: int) -> DataFrame:
    """Split regions into chunks and create a subregion for each pair of chunks, except core-to-core pairs."""
    set_hash, (n_outer, n_core) = F.xxhash64("set_id"), chunk_counts(task_load)
    chunk = F.when(_is_in_core(), n_outer + F.pmod(set_hash, n_core)).otherwise(
        F.pmod(set_hash, n_outer)
    )
    n_partners = F.when(_is_in_core(), n_outer).otherwise(n_outer + n_core)
    partners = F.explode(F.sequence(F.lit(0), n_partners - 1))
    replicated = placed.filter(n_outer > 0).select(
        "*", chunk.alias("chunk"), partners.alias("partner")
    )
    side_bit = F.when(F.expr("chunk < partner"), _LOW_CHUNK_BIT).when(
        F.expr("chunk > partner"), _HIGH_CHUNK_BIT
    )
    tile_id = _subregion_id(F.least("chunk", "partner"), F.greatest("chunk", "partner"))
    return replicated.withColumns(
        {"region": tile_id, "settled": _set_settled_bit(side_bit)}
    )


def _join_in_task(members: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    members = members.sort_by("set_id")
    settled = members["settled"].to_numpy()
    linked = voronoi.find_links(similarity.sets(members["text"]), similarity) & (
        settled[:, None] & settled == 0
    )
    np.fill_diagonal(linked, False)
    earlier_circles = members["earlier_circles"].to_numpy()
    if linked.any() and any(map(len, earlier_circles)):
        linked &= ~intersection_mask(list(earlier_circles))

    roots, prev_roots = np.arange(len(members)), None
    while not np.array_equal(roots, prev_roots):
        prev_roots = roots
        roots = np.where(linked, roots, roots[:, None]).min(axis=1)
        roots = roots[roots]
    n_links = linked @ members["copies"].to_numpy()
    links = pa.table(
        {
            "set_id": members["set_id"],
            "linked_to": members["set_id"].take(roots),
            "n_links": n_links,
        }
    )
    return links.filter(n_links > 0)


def _subregion_id(*key_parts: Column) -> Column:
    return F.unhex(F.md5(F.concat_ws(" ", F.hex("region"), *key_parts)))


def _set_settled_bit(bit: Column) -> Column:
    return F.col("settled").bitwiseOR(F.coalesce(bit, F.lit(0)))


def _is_in_core() -> Column:
    return F.col("settled").bitwiseAND(_CORE_BIT) != 0
