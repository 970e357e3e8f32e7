"""Per-text word, line and repetition counts. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tickertone.llm.arrays import run_start_mask, map_texts, split_words

COUNT_DESCRIPTIONS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a three-word window that occurs twice or more",
    "n_lines": "lines with a word",
    "n_top_word": "occurrences of the most frequent word",
    "n_letter_words": "words with a letter",
    "n_plain_words": "words of letters, with no more punctuation than prose has",
    "n_capital_words": "words of two or more characters whose letters are all capitals",
    "n_noisy_words": "words with a run of exclamation marks, question marks or symbols",
}

_SYMBOL_PATTERN = "[#*$%&|<>]"
_PLAIN_WORD_PATTERN = r"""^[\p{Ps}\p{Pi}"'¿¡]*\pL[\pL\pM'’-]*[\p{Pe}\p{Pf}"']*[.,;:!?]?[\p{Pe}\p{Pf}"']*$"""
_NOISE_PATTERN = "[!?#*$%&|<>=_~^]{2}"


def text_statistics(text: Column) -> Column:
    """Return a struct of the exact counts listed in `COUNT_DESCRIPTIONS`. `text` must not be null."""
    return map_texts(
        text,
        lambda: _compute_counts,
        f"struct<{', '.join(f'{name}: bigint' for name in COUNT_DESCRIPTIONS)}>",
    )


def _compute_counts(texts: pa.Array) -> pa.Array:
    row_indices, word_ids, words = split_words(texts)
    # A term is a (text, word) pair, so matching terms and matching n-grams always belong to the same text.
    term_keys, term_ids, term_counts = np.unique(
        row_indices * len(words) + word_ids, return_inverse=True, return_counts=True
    )
    term_rows, term_word_ids = np.divmod(term_keys, max(len(words), 1))

    def sum_per_text(word_values: pa.Array) -> np.ndarray:
        return np.bincount(
            term_rows,
            word_values.to_numpy(zero_copy_only=False)[term_word_ids] * term_counts,
            len(texts),
        )

    n_top_word = np.zeros(len(texts), np.int64)
    np.maximum.at(n_top_word, term_rows, term_counts)
    n_lines, n_distinct_lines = _count_lines(texts)
    word_lengths = pc.utf8_length(words)
    counts = {
        "n_words": np.bincount(row_indices, minlength=len(texts)),
        "word_chars": sum_per_text(word_lengths),
        "n_symbols": sum_per_text(pc.count_substring_regex(words, _SYMBOL_PATTERN)),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": np.bincount(
            row_indices[_repeated_trigram_mask(row_indices, term_ids, term_counts)],
            minlength=len(texts),
        ),
        "n_lines": n_lines,
        "n_top_word": n_top_word,
        "n_letter_words": sum_per_text(pc.match_substring_regex(words, r"\pL")),
        "n_plain_words": sum_per_text(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        ),
        "n_capital_words": sum_per_text(
            pc.and_(pc.utf8_is_upper(words), pc.greater(word_lengths, 1))
        ),
        "n_noisy_words": sum_per_text(pc.match_substring_regex(words, _NOISE_PATTERN)),
    }
    return pa.StructArray.from_arrays(
        [counts[name].astype(np.int64) for name in COUNT_DESCRIPTIONS],
        list(COUNT_DESCRIPTIONS),
    )


def _repeated_trigram_mask(
    row_indices: np.ndarray, term_ids: np.ndarray, term_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the words in repeated trigrams. Extends n-grams one word at a time, pruning unique ones."""
    is_repeated = term_counts[term_ids] > 1
    starts = np.flatnonzero(
        (row_indices[:-2] == row_indices[2:])
        & is_repeated[:-2]
        & is_repeated[1:-1]
        & is_repeated[2:]
    )
    ngram_ids = term_ids[starts]
    for offset in (1, 2):
        ngram_keys = ngram_ids * len(term_counts) + term_ids[starts + offset]
        _, ngram_ids, counts = np.unique(
            ngram_keys, return_inverse=True, return_counts=True
        )
        starts = starts[counts[ngram_ids] > 1]
        ngram_ids = ngram_ids[counts[ngram_ids] > 1]
    mask = np.zeros(len(row_indices), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    row_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    line_ids = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    is_first = run_start_mask(np.sort(row_indices * len(line_ids) + line_ids))
    return np.bincount(row_indices, minlength=len(texts)), np.bincount(
        row_indices[is_first], minlength=len(texts)
    )
