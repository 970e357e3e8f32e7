"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise, takewhile

Pair = tuple[int, int]


def align(text: Sequence[str], template: Sequence[str]) -> list[Pair]:
    """Return the (text, template) positions of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest increasing subsequence is kept. The
    gaps between anchors are aligned the same way, since a common word is often unique within a gap. A gap without
    anchors is matched by its common prefix and suffix.
    """
    pairs = []
    gaps = [((-1, -1), (len(text), len(template)))]
    while gaps:
        gap_start, gap_end = gaps.pop()
        text_range, template_range = range(gap_start[0] + 1, gap_end[0]), range(
            gap_start[1] + 1, gap_end[1]
        )
        if not text_range or not template_range:
            continue
        template_positions = _unique_word_positions(template, template_range)
        anchors = [
            (pos, template_positions[word])
            for word, pos in _unique_word_positions(text, text_range).items()
            if word in template_positions
        ]
        if matched := _longest_increasing_subsequence(
            anchors
        ) or _common_prefix_or_suffix(text, template, text_range, template_range):
            pairs += matched
            gaps += pairwise([gap_start, *matched, gap_end])
    return sorted(pairs)


def _unique_word_positions(words: Sequence[str], positions: range) -> dict[str, int]:
    counts = Counter(words[positions.start : positions.stop])
    return {words[pos]: pos for pos in positions if counts[words[pos]] == 1}


def _longest_increasing_subsequence(anchors: list[Pair]) -> list[Pair]:
    """Return the longest subsequence of anchors increasing in template position, using patience sorting.

    Each anchor is placed on the leftmost eligible pile, with a back-pointer to the top of the previous pile.
    """
    pile_tops, predecessors = [], {}
    for anchor in anchors:
        pile = bisect_left(pile_tops, anchor[1], key=lambda top: top[1])
        predecessors[anchor] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [anchor]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _common_prefix_or_suffix(
    text: Sequence[str],
    template: Sequence[str],
    text_range: range,
    template_range: range,
) -> list[Pair]:
    """Return the position pairs of a gap's common prefix, or of its common suffix if the prefix is empty."""

    def is_match(pair: Pair) -> bool:
        return text[pair[0]] == template[pair[1]]

    prefix = list(takewhile(is_match, zip(text_range, template_range)))
    return prefix or sorted(
        takewhile(is_match, zip(reversed(text_range), reversed(template_range)))
    )
