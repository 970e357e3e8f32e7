r"""Regex-free pre-tokenization for byte-level BPE: split text into the pieces within which merges apply.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the limited lookahead the pattern needs. Each class
defines a transition function of a small finite automaton. Function composition is associative, so a parallel prefix
scan computes the state before every code point at once. The state and class determine whether a piece starts there.
"""

import sys
import unicodedata
from typing import NamedTuple

import numpy as np

# Character classes. Whitespace followed by whitespace or the end of the text is WHITE. Other whitespace is
# LEADING_SPACE if it is U+0020, else LONE_WHITE. An apostrophe starting a one- or two-letter contraction has its own class.
LETTER, NUMBER, OTHER, WHITE, LEADING_SPACE, LONE_WHITE, APOSTROPHE_1, APOSTROPHE_2 = (
    _CLASSES
) = range(8)

# States: inside a run of each of the first four classes, after a leading space, between pieces, and inside a
# contraction with one or two letters remaining. Each state has the same index as the class that begins it.
(
    IN_LETTERS,
    IN_NUMBERS,
    IN_OTHERS,
    IN_WHITE,
    AFTER_SPACE,
    BETWEEN,
    ONE_TO_COME,
    TWO_TO_COME,
) = _STATES = range(8)

# Transitions that continue the current piece. Any other class starts a new piece, in the state with the same index.
_STATE_TRANSITIONS = {
    IN_LETTERS: {LETTER: IN_LETTERS},
    IN_NUMBERS: {NUMBER: IN_NUMBERS},
    IN_OTHERS: {OTHER: IN_OTHERS, APOSTROPHE_1: IN_OTHERS, APOSTROPHE_2: IN_OTHERS},
    IN_WHITE: {WHITE: IN_WHITE},
    AFTER_SPACE: {
        LETTER: IN_LETTERS,
        NUMBER: IN_NUMBERS,
        OTHER: IN_OTHERS,
        APOSTROPHE_1: IN_OTHERS,
        APOSTROPHE_2: IN_OTHERS,
    },
    BETWEEN: {},
    ONE_TO_COME: {LETTER: BETWEEN},
    TWO_TO_COME: {LETTER: ONE_TO_COME},
}

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Whitespace outside the Unicode separator categories, plus the letters and numbers added in Unicode 16, which the
# pattern matches but Python 3.13's Unicode database lacks. Code point ranges are inclusive.
_EXTRA_CODE_POINT_RANGES = {
    WHITE: "9-D 85-85",
    LETTER: """
        1C89-1C8A A7CB-A7CD A7DA-A7DC 105C0-105F3 10D4A-10D65 10D6F-10D85 10EC2-10EC4 11380-11389 1138B-1138B
        1138E-1138E 11390-113B5 113B7-113B7 113D1-113D1 113D3-113D3 11BC0-11BE0 13460-143FA 16100-1611D
        16D40-16D6C 18CFF-18CFF 1E5D0-1E5ED 1E5F0-1E5F0
    """,
    NUMBER: "10D40-10D49 116D0-116E3 11BF0-11BF9 16130-16139 16D70-16D79 1CCF0-1CCF9 1E5F1-1E5FA",
}


class Pretokenizer(NamedTuple):
    """Lookup tables for the prefix scan, about 1 MB in total.

    Transition functions are indexed in this order: one per class, then one per class at the start of a text (where
    the previous state is ignored), then all their compositions.
    """

    classes: np.ndarray
    functions: np.ndarray
    composition: np.ndarray
    continues: np.ndarray

    @classmethod
    def build(cls) -> "Pretokenizer":
        """Build the lookup tables from Python's Unicode database and the state transitions."""
        functions = [
            tuple(
                _STATE_TRANSITIONS[state].get(char_class, char_class)
                for state in _STATES
            )
            for char_class in _CLASSES
        ]
        functions += [(char_class,) * len(_STATES) for char_class in _CLASSES]
        while new_functions := {
            _compose_transitions(first, second)
            for first in functions
            for second in functions
        } - set(functions):
            functions += sorted(new_functions)
        composition = np.zeros((256, 256), np.uint8)
        for row, first in enumerate(functions):
            composition[row, : len(functions)] = [
                functions.index(_compose_transitions(first, second))
                for second in functions
            ]
        continues = np.array(
            [
                [char_class in _STATE_TRANSITIONS[state] for char_class in _CLASSES]
                for state in _STATES
            ]
        )
        return cls(
            _build_code_point_classes(),
            np.array(functions, np.uint8),
            composition,
            continues,
        )

    def piece_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the piece boundaries in `data`, whose UTF-8 texts are delimited by `offsets`."""
        code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        is_text_start = np.zeros(len(char_offsets) + 1, bool)
        is_text_start[np.searchsorted(char_offsets, offsets)] = True

        char_classes = self._classify(code_points, is_text_start)
        states = self._scan(char_classes + is_text_start[:-1] * np.uint8(len(_CLASSES)))
        is_piece_start = is_text_start[:-1]
        is_piece_start[1:] |= ~self.continues.take(
            states[:-1] * np.uint8(len(_CLASSES)) + char_classes[1:]
        )
        return np.append(char_offsets[is_piece_start], len(data))

    def _classify(
        self, code_points: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        char_classes = self.classes.take(code_points)
        is_whitespace = char_classes == WHITE
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
        )
        char_classes[last_whitespace] = np.where(
            code_points[last_whitespace] == ord(" "), LEADING_SPACE, LONE_WHITE
        )

        apostrophes = np.flatnonzero(code_points == ord("'"))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for distance, letter in enumerate(suffix, 1):
                matches = matches[~is_text_start[matches + distance]]
                matches = matches[code_points[matches + distance] == ord(letter)]
            char_classes[matches] = APOSTROPHE_1 if len(suffix) == 1 else APOSTROPHE_2
        return char_classes

    def _scan(self, transitions: np.ndarray) -> np.ndarray:
        """Return the state after each transition, doubling the stride until every composed function is constant."""
        is_constant = (self.functions == self.functions[:, :1]).all(axis=1)
        stride = 1
        while not is_constant.take(transitions).all():
            transitions[stride:] = self.composition.take(
                transitions[:-stride].astype(np.uint16) << 8 | transitions[stride:]
            )
            stride *= 2
        return self.functions[:, BETWEEN].take(transitions)


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _build_code_point_classes() -> np.ndarray:
    categories = np.array(
        list(map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))), "U1"
    )
    classes = np.select(
        [categories == "L", categories == "N", categories == "Z"],
        [LETTER, NUMBER, WHITE],
        OTHER,
    )
    for char_class, ranges in _EXTRA_CODE_POINT_RANGES.items():
        for first, last in (hex_range.split("-") for hex_range in ranges.split()):
            classes[int(first, 16) : int(last, 16) + 1] = char_class
    return classes.astype(np.uint8)
