"""Voronoi partitioning for a Jaccard similarity join: pivots, their regions, and the overlap windows between regions.

Jaccard distance is a metric. If x is nearest to pivot p, y is nearest to q, and x and y are within r of each other,
then d(y, p) <= d(x, p) + r <= d(x, q) + r <= d(y, q) + 2r. No matching pair is therefore missed if y is replicated to
the region of every pivot at most 2r further away than its nearest pivot (Jacox and Samet, 2008).
"""

import numpy as np

from tickertone.llm.shingles import ShingleSets, SimilarityConfig, jaccard_distances

MAX_PIVOTS = 16

# Well above the floating-point error of a distance. Always applied so that borderline pairs are compared exactly.
DISTANCE_EPSILON = 1e-9

# Accept a split only if at most this fraction of pairs remains to be compared. This also makes the recursion terminate.
MAX_SPLIT_COST_RATIO = 0.5

_MAX_LEAF_SIZE = 32
_SETS_PER_SAMPLE = 64


def choose_pivots(sample: ShingleSets, radius: float) -> ShingleSets:
    """Cluster the sample greedily and return one pivot per cluster, largest cluster first.

    Pivots within `2 * radius` of each other would have entire regions inside each other's overlap windows, so such
    sets are grouped into one cluster. Its pivot consists of the shingles found in a majority of the members, which
    puts it closer to each member than the members are to one another.
    """
    adjacency = jaccard_distances(sample, sample) <= 2 * radius + DISTANCE_EPSILON
    unassigned = np.ones(len(sample), bool)
    pivots = []
    while unassigned.any():
        centre = np.argmax(
            np.where(unassigned, (adjacency & unassigned).sum(axis=1), 0)
        )
        cluster = np.flatnonzero(adjacency[centre] & unassigned)
        shingles, counts = np.unique(
            np.concatenate([sample[i] for i in cluster]), return_counts=True
        )
        majority_shingles = shingles[2 * counts > len(cluster)]
        pivots.append(majority_shingles if len(majority_shingles) else sample[centre])
        unassigned[cluster] = False
    return pivots


def assign_regions(
    pivot_distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's nearest pivot and a membership mask of regions (rows) by sets (columns).

    A set is replicated only to regions with a lower index than its nearest pivot, so two sets with different nearest
    pivots are compared in the lower-indexed region.
    """
    nearest_pivots = pivot_distances.argmin(axis=0)
    in_window = (
        pivot_distances <= pivot_distances.min(axis=0) + 2 * radius + DISTANCE_EPSILON
    )
    return nearest_pivots, in_window & (
        np.arange(len(pivot_distances))[:, None] <= nearest_pivots
    )


def cover_with_pivots(sets: ShingleSets, radius: float) -> np.ndarray:
    """Sample pivots from uncovered sets until none remain, and return the distances from pivots (rows) to all sets.

    A set that is far from every pivot falls into every overlap window, so each cluster needs its own pivot.
    """
    uncovered, distances = np.arange(len(sets)), []
    while len(uncovered):
        sample_indices = uncovered[:: -(-len(uncovered) // _SETS_PER_SAMPLE)]
        distances.append(
            jaccard_distances(
                choose_pivots([sets[i] for i in sample_indices], radius), sets
            )
        )
        uncovered = np.setdiff1d(
            uncovered[
                distances[-1].min(axis=0)[uncovered] > 2 * radius + DISTANCE_EPSILON
            ],
            sample_indices,
        )
    return np.vstack(distances)


def find_links(sets: ShingleSets, similarity: SimilarityConfig) -> np.ndarray:
    """Return the adjacency matrix for sets that fit in one task, splitting recursively while that saves comparisons."""
    _, region_masks = assign_regions(
        cover_with_pivots(sets, similarity.radius), similarity.radius
    )
    if (region_masks.sum(axis=1) ** 2).sum() > MAX_SPLIT_COST_RATIO * len(sets) ** 2:
        return similarity.links(sets)
    adjacency = np.zeros((len(sets), len(sets)), bool)
    for members in map(np.flatnonzero, region_masks):
        region = [sets[i] for i in members]
        if len(region) > _MAX_LEAF_SIZE:
            adjacency[np.ix_(members, members)] |= find_links(region, similarity)
        elif len(region) > 1:
            adjacency[np.ix_(members, members)] |= similarity.links(region)
    return adjacency
