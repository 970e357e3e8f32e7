"""Normalize texts into templates by replacing each number, name and unit with a typed placeholder."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder ids for template slots. Any other token is represented by the hash of its lowercase form.
NUMBER, NAME, UNIT = SLOTS = 0, 1, 2

# A token is a word, a number with its separators, a unit symbol, or a single kana or Chinese character.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_TOKEN_PATTERN = rf"[\p{{L}}\p{{M}}&&[^{_CJK_RANGES}]]++|\p{{N}}++(?:[.,]\p{{N}}++)*+|[%°\p{{Sc}}{_CJK_RANGES}]"

# English number words, unit words and symbols, and stopwords that are not names even when capitalised.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
_UNITS = """
    % percent $ € £ ¥ dollar dollars euro euros cent cents yen yuan rupee rupees
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    ° degree degrees
""".split()
_NAME_STOPWORDS = """
    an the this that these those there he she it we you they his her its their each every all some
    if when while after before then so and but or in on at for of to with from by
    how what which who why where is are was were does do did find calculate
""".split()


def count_tokens(text_col: str) -> Column:
    """Return the number of tokens in each value of a text column."""
    return F.regexp_count(text_col, F.lit(_TOKEN_PATTERN))


def extract_templates(texts: DataFrame) -> DataFrame:
    """Replace the `text` column with `tokens` and `template` columns."""

    def encode_token(token: Column, lowered: Column) -> Column:
        # Most tokens start with a-z and can skip the regex checks.
        needs_regex = (token < "a") | (token >= "{")
        return (
            F.when(lowered.isin(_UNITS), UNIT)
            .when(
                lowered.isin(_NUMBER_WORDS) | (needs_regex & token.rlike(r"^\p{N}")),
                NUMBER,
            )
            .when(
                needs_regex
                & token.rlike(r"^\p{Lu}\p{Ll}")
                & ~lowered.isin(_NAME_STOPWORDS),
                NAME,
            )
            .otherwise(F.xxhash64(lowered))
        )

    tokenized = texts.withColumn(
        "tokens", F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0)
    ).drop("text")
    return tokenized.withColumn(
        "template", F.zip_with("tokens", F.transform("tokens", F.lower), encode_token)
    )


def explode_windows(templates: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode templates into one row per sliding window, adding its `start`, `width` and `hash`.

    A window flagged `only_slots`, such as a list of numbers, has no literal text to identify it, so it is hashed by
    its token values instead.
    """
    starts = templates.select(
        "*", F.explode_outer(F.sequence(F.lit(0), F.size("template"))).alias("start")
    )
    windows = starts.withColumn("width", F.explode(F.lit(list(widths)))).filter(
        "start + width <= size(template)"
    )
    template_hash = only_slots = F.lit(None)
    for width in widths:
        elements, has_width = [
            F.get("template", F.col("start") + n) for n in range(width)
        ], F.col("width") == width
        all_slots = reduce(
            operator.and_, (element.isin(*SLOTS) for element in elements)
        )
        template_hash = F.when(has_width, F.xxhash64(*elements)).otherwise(
            template_hash
        )
        only_slots = F.when(has_width, all_slots).otherwise(only_slots)
    value_hash = F.expr(
        "xxhash64(lower(array_join(slice(tokens, start + 1, width), ' ')))"
    )
    # The hash is never null. Coalescing marks it non-nullable, so a join does not recompute it for a null check.
    window_hash = F.coalesce(
        F.when(only_slots, value_hash).otherwise(template_hash), F.lit(0)
    )
    return windows.withColumns({"hash": window_hash, "only_slots": only_slots})
