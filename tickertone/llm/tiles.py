"""Find word pairs at edit distance 1 by comparing dense tiles of code points.

Two distinct words differ by one insertion, deletion or substitution if and only if the lengths of their common prefix
and common suffix sum to at least the length of the longer word minus one.
"""

import numpy as np
import pyarrow as pa

from tickertone.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_bounds

NEIGHBOURS_SCHEMA = "word string, n_near bigint, form string, form_n bigint"

_TILE_ROWS = 128
_TILE_COLUMNS = 1024


def compare_blocks(members: pa.Table) -> pa.Table:
    """Return each word's neighbour count within its block and its most frequent neighbour as `form`.

    All rows of `members` (`block`, `word`, `n`) share a `length` and a position range [`start`, `end`). Each word has
    that length or is one character shorter. A pair matches only if its longer word has that length and its first
    mismatch falls within the range. The result follows `NEIGHBOURS_SCHEMA`.
    """
    length, start, end = (
        members[name][0].as_py() for name in ("length", "start", "end")
    )
    members = members.sort_by(
        [("block", "ascending"), ("n", "descending"), ("word", "ascending")]
    )
    block_sizes = np.diff(run_bounds(members["block"].to_numpy()))
    members, offsets = members.filter(
        np.repeat(block_sizes > 1, block_sizes)
    ), lengths_to_offsets(block_sizes[block_sizes > 1])
    block_indices = offsets_to_row_indices(offsets)
    words = members["word"].to_pylist()
    forward_matrix = _to_padded_matrix(words, length)
    reversed_matrix = _to_padded_matrix([word[::-1] for word in words], length)

    n_near = np.zeros(len(words), np.int64)
    best_indices = np.zeros(len(words), np.int64)
    for row_start in range(0, len(words), _TILE_ROWS):
        rows = slice(row_start, row_start + _TILE_ROWS)
        block_start = offsets[block_indices[rows][0]]
        block_end = offsets[block_indices[rows][-1] + 1]
        for column_start in range(block_start, block_end, _TILE_COLUMNS):
            columns = slice(column_start, min(column_start + _TILE_COLUMNS, block_end))
            prefix_len, suffix_len = (
                _common_prefix_lengths(matrix[:, rows], matrix[:, columns])
                for matrix in (forward_matrix, reversed_matrix)
            )
            is_neighbour = (
                (prefix_len + suffix_len >= length - 1)
                & (prefix_len >= start)
                & (prefix_len < end)
            )
            # Each block is sorted by descending frequency, then by word, so the first match is the best.
            best_indices[rows] = np.where(
                n_near[rows] == 0,
                column_start + is_neighbour.argmax(axis=1),
                best_indices[rows],
            )
            n_near[rows] += np.count_nonzero(is_neighbour, axis=1)

    matched_indices = np.flatnonzero(n_near)
    forms = members.take(best_indices[matched_indices])
    columns = (
        members["word"].take(matched_indices),
        n_near[matched_indices],
        forms["word"],
        forms["n"],
    )
    return pa.table(list(columns), ["word", "n_near", "form", "form_n"])


def _to_padded_matrix(words: list[str], length: int) -> np.ndarray:
    """Return a matrix with one column per word, holding its code points plus one and zero-padded to `length`."""
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4") + 1
    matrix = np.zeros(
        (len(words), length), np.min_scalar_type(code_points.max(initial=0))
    )
    matrix[np.arange(length) < np.fromiter(map(len, words), np.int64)[:, None]] = (
        code_points
    )
    return np.ascontiguousarray(matrix.T)


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise common prefix lengths between the columns of `left` and the columns of `right`."""
    lengths = np.zeros(
        (left.shape[1], right.shape[1]), np.min_scalar_type(2 * len(left))
    )
    prefix_matches = np.ones(lengths.shape, bool)
    for left_row, right_row in zip(left, right):
        prefix_matches &= left_row[:, None] == right_row
        lengths += prefix_matches
    return lengths
