"""A bidirectional FM-index over word ids, used to enumerate all short phrases of a text with their counts.

The rotations of the text that start with a phrase form an interval in sorted order, whose width is the phrase's
count. The Burrows-Wheeler transform (BWT) stores the word preceding each rotation, so mapping an interval through it
gives the intervals of the phrase's left extensions. The BWT of the reversed text does the same for right extensions,
and the two intervals are kept in sync (Lam et al., 2009). Rotations are sorted only to the depth that phrases need.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tickertone.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_bounds

# Separates the segments of a text and terminates it. It never appears in a phrase, and all word ids are greater.
SEPARATOR_ID = 0

LEFT, RIGHT = 0, 1


class PhraseLevel(NamedTuple):
    """All phrases of one length. Each extends a parent phrase from the previous level by one word on `side`."""

    side: int
    parents: np.ndarray
    words: np.ndarray
    counts: np.ndarray


class FMIndex(NamedTuple):
    """The BWTs of a text and of its reverse, which give the adjacent words to the `LEFT` and `RIGHT` respectively."""

    before: np.ndarray
    after: np.ndarray

    @classmethod
    def build(cls, text: np.ndarray, max_words: int) -> "FMIndex":
        """Build an index for phrases of up to `max_words`. The text must end with `SEPARATOR_ID`."""
        return cls(
            _compute_bwt(text, max_words - 1), _compute_bwt(text[::-1], max_words - 1)
        )

    def phrases(self, max_words: int) -> Iterator[PhraseLevel]:
        """Yield one level per phrase length, starting from single words and extending alternately right and left."""
        word_counts = np.bincount(self.before)
        first_words = offsets_to_row_indices(lengths_to_offsets(word_counts)).astype(
            np.int32
        )
        words = np.flatnonzero(word_counts)[1:]
        level = PhraseLevel(LEFT, np.zeros_like(words), words, word_counts[words])
        starts = [lengths_to_offsets(word_counts)[words]] * 2
        yield level
        # Inverse of the last-to-first (LF) mapping: maps each rotation to the one that starts a word later.
        inverse_lfs = [_stable_argsort(bwt) for bwt in self]
        for n_words in range(2, max_words + 1):
            side, parent_level = 1 - level.side, level
            level, starts[side] = _extend_phrases(
                side, starts[side], parent_level.counts, first_words, inverse_lfs[side]
            )
            yield level
            if n_words < max_words:
                starts[1 - side] = _reverse_interval_starts(
                    level, starts[1 - side] + parent_level.counts
                )


def _compute_bwt(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the word preceding each rotation, with rotations sorted by their first `depth` words."""
    keys = text.astype(np.int64)
    base = int(text.max()) + 1
    for shift in range(1, depth):
        if (int(keys.max()) + 1) * base >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + np.roll(text, -shift)
    return text[np.argsort(keys) - 1]


def _extend_phrases(
    side: int,
    starts: np.ndarray,
    counts: np.ndarray,
    first_words: np.ndarray,
    inverse_lf: np.ndarray,
) -> tuple[PhraseLevel, np.ndarray]:
    """Extend disjoint intervals by all words at once. Returns the extended phrases and their interval starts."""
    interval_ids = np.arange(1, len(starts) + 1, dtype=np.int32)
    deltas = np.zeros(len(inverse_lf) + 1, np.int32)
    deltas[starts] = interval_ids
    deltas[starts + counts] -= interval_ids
    parents = np.cumsum(deltas, dtype=np.int32)[inverse_lf] - 1
    bounds = run_bounds(first_words, parents)
    valid_runs = np.flatnonzero(
        ((parents >= 0) & (first_words != SEPARATOR_ID))[bounds[:-1]]
    )
    run_starts = bounds[valid_runs]
    return (
        PhraseLevel(
            side,
            parents[run_starts],
            first_words[run_starts],
            bounds[valid_runs + 1] - run_starts,
        ),
        run_starts,
    )


def _reverse_interval_starts(level: PhraseLevel, parent_ends: np.ndarray) -> np.ndarray:
    """Return interval starts in the opposite BWT, where a parent spans separators, then extensions in word order."""
    order = _stable_argsort(level.parents)
    cumulative_counts = np.cumsum(
        np.bincount(level.parents, level.counts, len(parent_ends))
    ).astype(np.int64)
    starts = np.empty(len(order), np.int64)
    starts[order] = (parent_ends - cumulative_counts)[
        level.parents[order]
    ] + lengths_to_offsets(level.counts[order])[:-1]
    return starts


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable `argsort` of 32-bit values by sorting packed (value, index) pairs, which is much faster."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF
