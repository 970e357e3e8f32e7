"""Group rare spelling variants under frequent words at edit distance 1.

Words are compared within blocks. If two words one edit apart first differ within a segment of the longer word, they
share the prefix before it and the suffix after it, which form the blocking key. Segments start as the two halves of a
word, and oversized blocks are bisected again, down to single positions. Every pair is therefore compared exactly
once, and no block is ever truncated.
"""

import math
import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.documents import with_document_key, sanitize_text
from tickertone.llm.tiles import NEIGHBOURS_SCHEMA, compare_blocks
from tickertone.operators.joins import LookupTable, KeySalter
from tickertone.runtime import checkpoint_reliably, get_target_parallelism

LATIN_WORD_PATTERN = r"[A-Za-z\xC0-\xFF]+"

_WORDS_PER_BUCKET = 50_000


def extract_word_occurrences(
    docs: DataFrame, pattern: str = LATIN_WORD_PATTERN
) -> DataFrame:
    """Return a (`doc_id`, `word`) row for each match of `pattern` in the full text, with ASCII letters lowercased.

    Null and empty texts yield no words. Duplicate rows yield duplicate words, whether or not they have an id. Other
    columns are ignored.
    """
    matches = with_document_key(docs).select(
        "doc_id",
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("run"),
    )
    # Most words are pure ASCII, where `lower` is faster than `translate` and gives the same result.
    translated = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(
        F.length("run") == F.octet_length("run"), F.lower("run")
    ).otherwise(translated)
    return matches.select("doc_id", lowered.alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    max_block: int = 256,
) -> DataFrame:
    """Return a row for each `word` with at least `min_length` code points and a count `n` of at least `min_count`.

    `n_near` is the number of such words that differ from it by one inserted, deleted or substituted code point. The
    most frequent of these neighbours is its canonical `form` if that word's count, `form_n`, is at least `dominance`
    times `n`; otherwise both are null. `root` is the word reached by following `form` transitively. Blocks larger than
    `max_block` are split, which does not affect the result.

    Ties go to the first word in code-point order. Null and empty words are dropped, and long words are never
    truncated. Duplicate rows are counted. Other columns are ignored, and empty input gives empty output.
    """
    if dominance < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = occurrences.select(sanitize_text("word").alias("word")).filter(
        F.length("word") >= max(min_length, 1)
    )
    counts = checkpoint_reliably(
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )

    dominates = F.col("form_n") >= dominance * F.col("n")
    form_columns = {name: F.when(dominates, F.col(name)) for name in ("form", "form_n")}
    word_forms = checkpoint_reliably(
        counts.join(_find_neighbours(counts, max_block), "word", "left").withColumns(
            form_columns
        )
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").selectExpr(
        "word",
        "form",
        "nvl(root, word) AS root",
        "n",
        "nvl(n_near, 0) AS n_near",
        "form_n",
    )


def _find_neighbours(counts: DataFrame, max_block: int) -> DataFrame:
    """Return the neighbour count and most frequent neighbour of each word that has any. Pairs are never shuffled."""
    bucket = F.pmod("block", F.lit(math.ceil((counts.count() + 1) / _WORDS_PER_BUCKET)))
    group_keys = ["length", "start", "end", "bucket"]
    members = _assign_blocks(counts, max_block).withColumn("bucket", bucket)
    grouped = members.repartition(
        get_target_parallelism(counts.sparkSession), *group_keys
    ).groupBy(group_keys)
    best = F.min(F.struct(-F.col("form_n"), "form", "form_n")).alias("best")
    neighbours = (
        grouped.applyInArrow(compare_blocks, NEIGHBOURS_SCHEMA)
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best)
    )
    return neighbours.select("word", "n_near", "best.form", "best.form_n")


def _assign_blocks(counts: DataFrame, max_block: int) -> DataFrame:
    """Assign each word to its blocks, as both the longer and the shorter word of a pair.

    A block can exceed `max_block` only if its segment is a single position, and it then holds at most one word per
    code point.
    """
    with_lengths = counts.withColumn(
        "length", F.expr("explode(array(length(word), length(word) + 1))")
    )
    pending = with_lengths.withColumns({"start": F.lit(0), "end": F.col("length")})
    finalized = []
    while True:
        members = checkpoint_reliably(_bisect_blocks(pending))
        block_sizes = members.filter("end - start > 1").groupBy("block").count()
        oversized = LookupTable(
            checkpoint_reliably(
                block_sizes.filter(F.col("count") > max_block).select("block")
            ),
            "block",
        )
        if oversized.table.isEmpty():
            return reduce(DataFrame.unionByName, finalized, members)
        finalized.append(oversized.join(members, ["word"], "anti"))
        pending = oversized.join(members, ["word"], "semi")


def _bisect_blocks(members: DataFrame) -> DataFrame:
    halves = "inline(array(struct(start, middle AS end), struct(middle AS start, end)))"
    block_key = F.expr(
        "xxhash64(length, start, end, left(word, start), right(word, length - end))"
    )
    with_midpoint = members.withColumn("middle", F.expr("shiftright(start + end, 1)"))
    return (
        with_midpoint.selectExpr("word", "n", "length", halves)
        .filter("start < end")
        .withColumn("block", block_key)
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Find the `root` of each word that has a form, using pointer jumping.

    Each iteration doubles the path length covered. Paths are short because word counts grow geometrically along them.
    """
    links = word_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_links = links.selectExpr("word AS root", "root AS next")
        hops = checkpoint_reliably(
            KeySalter(links, ["root"], ["word"]).join(next_links, "left")
        )
        if hops.filter("next IS NOT NULL").count() == 0:
            return links
        links = hops.selectExpr("word", "nvl(next, root) AS root")
