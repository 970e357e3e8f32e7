"""Word shingling and exact Jaccard similarity."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickertone.llm.arrays import (
    run_start_mask,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_bounds,
    split_words,
)

_COLUMN_BATCH_SIZE = 4096

ShingleSets = Sequence[np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in `words`, and the minimum Jaccard similarity (`threshold`) for two texts to be linked."""

    words: int
    threshold: Fraction

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between linked sets."""
        return float(1 - self.threshold)

    def shingles(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, and the offsets that delimit the texts."""
        rows, word_ids, vocabulary = split_words(pc.ascii_lower(texts.combine_chunks()))
        word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary)
        )[word_ids]
        words_left = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows))
        hashes = splitmix64(word_hashes)
        for step in range(1, self.words):
            hashes = splitmix64(
                hashes + np.roll(word_hashes, -step) * (words_left > step)
            )
        is_shingle_start = (words_left >= self.words) | run_start_mask(rows)
        rows = rows[is_shingle_start]
        hashes = hashes[is_shingle_start]
        for start, end in pairwise(run_bounds(rows)):
            hashes[start:end].sort()
        distinct = run_start_mask(rows, hashes)
        return hashes[distinct], lengths_to_offsets(
            np.bincount(rows[distinct], minlength=len(texts))
        )

    def sets(self, texts: pa.ChunkedArray) -> ShingleSets:
        """Return one sorted array of distinct shingle hashes per text."""
        hashes, offsets = self.shingles(texts)
        return [hashes[start:end] for start, end in pairwise(offsets)]

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return, for each set size, the maximum number of its shingles that a linked set can be missing."""
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.denominator
        )

    def links(self, sets: ShingleSets) -> np.ndarray:
        """Return the adjacency matrix of linked sets, using exact integer arithmetic. The diagonal is undefined."""
        intersections, unions = _intersection_and_union_sizes(sets, len(sets))
        return (
            intersections * self.threshold.denominator
            >= unions * self.threshold.numerator
        )


def jaccard_distances(pivots: ShingleSets, sets: ShingleSets) -> np.ndarray:
    """Return the Jaccard distance from each pivot (rows) to each set (columns)."""
    intersections, unions = _intersection_and_union_sizes([*pivots, *sets], len(pivots))
    return 1 - (intersections / unions)[:, len(pivots) :]


def intersection_mask(sets: ShingleSets) -> np.ndarray:
    """Return a boolean matrix marking the pairs of sets that intersect. The diagonal is undefined."""
    return _intersection_and_union_sizes(sets, len(sets))[0] > 0


def _intersection_and_union_sizes(
    sets: ShingleSets, n_queries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the first `n_queries` sets against all sets.

    Shingles in exactly one query set are counted directly, so any number of disjoint pivots takes a single pass.
    Shingles in several query sets are counted by multiplying column batches of the incidence matrix.
    """
    sizes = np.array([len(members) for members in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    rows = offsets_to_row_indices(lengths_to_offsets(sizes))[order]
    is_new = run_start_mask(hashes[order])
    shingle_ids = np.cumsum(is_new) - 1
    is_query = rows < n_queries
    query_counts = np.bincount(shingle_ids[is_query], minlength=len(rows))[shingle_ids]
    query_rows = np.zeros(len(rows), np.int64)
    query_rows[shingle_ids[is_query]] = rows[is_query]
    in_one = query_counts == 1
    in_several = query_counts > 1
    flat_indices = query_rows[shingle_ids[in_one]] * len(sets) + rows[in_one]
    intersections = np.bincount(flat_indices, minlength=n_queries * len(sets)).reshape(
        n_queries, len(sets)
    )

    rows = rows[in_several]
    columns = np.cumsum(is_new[in_several]) - 1
    for start, end in pairwise(run_bounds(columns // _COLUMN_BATCH_SIZE)):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += (incidence[:n_queries] @ incidence.T).astype(np.int64)
    return intersections, sizes[:n_queries, None] + sizes - intersections
