"""Tokenizers and text predicates. All operate on code points, without case folding or Unicode normalization."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

Tokenizer = Callable[[Column | str], Column]

# The range of Chinese characters (CJK Unified Ideographs), for use inside a regex character class.
HAN_RANGE = r"一-鿿"
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"


def words(text: Column | str) -> Column:
    """Split pre-segmented text on Unicode whitespace."""
    return F.array_remove(F.split(text, SPACE), "")


def characters(text: Column | str) -> Column:
    """Split text into code points, including whitespace."""
    return F.array_remove(F.split(text, ""), "")


def tokenize_corpus_line(text: Column | str) -> Column:
    """Split a training line on ASCII spaces. Other whitespace is stripped from token ends but kept inside tokens."""
    return F.regexp_extract_all(text, F.lit(f"{NON_SPACE}(?:[^ ]*{NON_SPACE})?"), 0)


def tokenize_without_dictionary(text: Column | str) -> Column:
    """Split text into single Chinese characters and runs of other non-whitespace characters."""
    return F.regexp_extract_all(text, F.lit(f"[{HAN_RANGE}]|[^{HAN_RANGE}{SPACE}]+"), 0)


def has_chinese(text: Column | str) -> Column:
    """Return whether the text contains at least one Chinese character."""
    return F.regexp_like(text, F.lit(f"[{HAN_RANGE}]"))


def is_chinese_word(text: Column | str) -> Column:
    """Return whether the text consists only of Chinese characters."""
    return F.regexp_like(text, F.lit(rf"\A[{HAN_RANGE}]+\z"))


def to_fullwidth_commas(text: Column | str) -> Column:
    """Replace ASCII commas with full-width commas so that a title can be written as one unquoted CSV field."""
    return F.replace(text, F.lit(","), F.lit("，"))


# Tokenizers available for scoring titles, keyed by token unit.
TOKENIZERS_BY_UNIT: dict[str, Tokenizer] = {"word": words, "char": characters}
