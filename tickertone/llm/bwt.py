"""Compute Burrows-Wheeler transforms (BWTs) of small shards and merge them by interleave refinement.

Shards are treated as cyclic, so no sentinel is needed. The merge follows Holt and McMillan (2014). Longest common
prefix (LCP) lengths are derived from the pass in which two rows first differ, as in Egidi and Manzini (2017).
"""

from collections.abc import Sequence

import numpy as np

from tickertone.llm.arrays import run_start_mask, lengths_to_offsets

# With 16-bit ranks, three ranks and a position fit in one 64-bit word, and a shard can be sorted in the CPU cache.
_RANK_BITS = 16
SHARD_BYTES = 1 << _RANK_BITS


def transform(shard: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's BWT and suffix array, with suffixes sorted by at least their first `depth` bytes."""
    positions = np.arange(len(shard), dtype=np.uint64)
    ranks = shard.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        n_ranks = (64 - _RANK_BITS) // rank_bits
        keys = ranks
        for i in range(1, n_ranks):
            keys = keys << rank_bits | np.roll(ranks, -i * prefix_length)
        keys = np.sort(keys << _RANK_BITS | positions)
        suffix_array = (keys & SHARD_BYTES - 1).view(np.int64)
        prefix_length *= n_ranks
        if prefix_length >= depth:
            return shard[suffix_array - 1], suffix_array
        ranks[suffix_array], rank_bits = (
            np.cumsum(run_start_mask(keys >> _RANK_BITS)) - 1,
            _RANK_BITS,
        )


def merge_transforms(
    bwts: Sequence[np.ndarray], depth: int, stride: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the rows of several BWTs, ordered by their first `depth` bytes, without using the original texts.

    Rows are numbered consecutively across the BWTs. Returns the row at each merged position and its LCP length
    with the previous row, rounded down to whole passes and capped at `depth`.

    Given an interleave sorted by the first h bytes, a stable sort by each row's preceding bytes extends the order to
    a longer prefix. Each pass adds `stride` bytes, capped at the number that fit in a 64-bit word with a position.
    """
    symbols = np.concatenate(bwts)
    lf_mapping = _last_to_first_mapping(bwts)
    position_bits = len(symbols).bit_length()
    stride = min(stride, (64 - position_bits) // 8)
    pass_sizes = [min(stride, depth - offset) for offset in range(0, depth, stride)]
    steps_by_size = {
        n_bytes: _step_back(symbols, lf_mapping, n_bytes) for n_bytes in set(pass_sizes)
    }

    positions = np.arange(len(symbols), dtype=np.uint64)
    interleave = np.arange(len(symbols))
    block_ids = np.zeros(len(symbols), np.int32)
    lcp = np.zeros(len(symbols), np.int32)
    for n_bytes in pass_sizes:
        contexts, target_rows = steps_by_size[n_bytes]
        sort_keys = contexts.take(interleave) << position_bits | positions
        sort_keys.sort()
        source_positions = (sort_keys & (1 << position_bits) - 1).view(np.int64)
        interleave = target_rows.take(interleave).take(source_positions)
        is_block_start = run_start_mask(
            sort_keys >> position_bits, block_ids.take(source_positions)
        )
        block_ids = np.cumsum(is_block_start, dtype=np.int32)
        lcp += ~is_block_start * np.int32(n_bytes)
    return interleave, lcp


def _last_to_first_mapping(bwts: Sequence[np.ndarray]) -> np.ndarray:
    """Return the LF mapping, which maps each row to the row of the same shard that starts one byte earlier."""
    offsets = lengths_to_offsets([len(symbols) for symbols in bwts])
    lf_mapping = np.empty(offsets[-1], np.int64)
    for start, symbols in zip(offsets, bwts):
        lf_mapping[start + np.argsort(symbols, kind="stable")] = np.arange(
            start, start + len(symbols)
        )
    return lf_mapping


def _step_back(
    symbols: np.ndarray, lf_mapping: np.ndarray, n_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's preceding `n_bytes` packed into an integer, and the row reached after that many LF steps."""
    contexts = symbols.astype(np.uint64)
    target_rows = lf_mapping
    for distance in range(1, n_bytes):
        contexts |= symbols.take(target_rows).astype(np.uint64) << 8 * distance
        target_rows = lf_mapping.take(target_rows)
    return contexts, target_rows
