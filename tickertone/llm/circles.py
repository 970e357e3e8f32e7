"""Split regions that pivots cannot partition into *circles*: candidate groups of sets that share a rare shingle.

Rare shingles can transitively connect any number of unrelated texts into one region, in which nearly every pairwise
distance is 1. Every matching pair falls within a circle, so a set only needs to be replicated to its own circles,
regardless of the size of its region.

A region or circle is sized by `core_load`, the load of the sets that need not be compared with each other, and
`outer_load`, the load of the remaining sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.operators.joins import LookupTable
from tickertone.runtime import checkpoint_reliably

LOAD_COLUMNS = ["outer_load", "core_load"]


def chunk_counts(task_load: int) -> tuple[Column, Column]:
    """Return the number of outer chunks and the number of core chunks."""
    return F.ceil(F.col("outer_load") / task_load), F.ceil(
        F.col("core_load") / task_load
    )


def find_circles(
    sets: DataFrame, rare_shingles: DataFrame, task_load: int
) -> DataFrame:
    """Return each set's `region`, `set_id` and sorted `circles`, for regions where circles reduce replication.

    `sets` has `region`, `set_id` and the `LOAD_COLUMNS`, and `rare_shingles` maps each `set_id` to its rarest
    shingles. A circle is a `shingle` with the `LOAD_COLUMNS` summed over the sets that contain it. Shingles that occur
    in exactly the same sets are deduplicated into one circle, and a set that needs no comparison has no circles.
    """
    load_sums = [F.sum(name).alias(name) for name in LOAD_COLUMNS]
    set_shingles = checkpoint_reliably(sets.join(rare_shingles, "set_id"))
    circles = checkpoint_reliably(
        set_shingles.groupBy("region", "shingle")
        .agg(
            F.bit_xor(F.xxhash64("set_id")).alias("holders"),
            F.count("*").alias("n_sets"),
            *load_sums
        )
        .filter("n_sets > 1 AND outer_load > 0")
        .groupBy("region", "holders", *LOAD_COLUMNS)
        .agg(F.min("shingle").alias("shingle"))
    )

    n_outer, n_core = chunk_counts(task_load)
    replication_cost = (
        F.col("outer_load").cast("double") * (n_outer + n_core)
        + F.col("core_load").cast("double") * n_outer
    )
    circle_costs = circles.groupBy("region").agg(
        F.sum(replication_cost).alias("by_circles")
    )
    region_costs = (
        sets.groupBy("region").agg(*load_sums).join(circle_costs, "region", "left")
    )
    regions_to_split = LookupTable(
        checkpoint_reliably(
            region_costs.filter(F.zeroifnull("by_circles") < replication_cost).select(
                "region"
            )
        ),
        "region",
    )

    selected_circles = LookupTable(
        regions_to_split.join(circles, ["shingle"], "semi"), "region", "shingle"
    )
    circles_per_set = (
        selected_circles.join(set_shingles.drop(*LOAD_COLUMNS), ["set_id"])
        .groupBy("region", "set_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("shingle", *LOAD_COLUMNS))).alias(
                "circles"
            )
        )
    )
    result_df = regions_to_split.join(
        sets.drop(*LOAD_COLUMNS), ["set_id"], "semi"
    ).join(circles_per_set, ["region", "set_id"], "left")
    return result_df.withColumn("circles", F.coalesce("circles", F.array()))
