"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Both sides are normalized to templates, with a typed placeholder replacing each number, name and unit, and the
templates' token windows are joined by hash. Windows that match at the same offset form an *alignment*. An alignment
counts only if its slots are filled consistently: each value in the item maps to one value in the document, and
distinct names stay distinct. Everything here runs in Spark SQL.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.benchmark_index import NO_SLOT, BenchmarkIndex
from tickertone.llm.documents import DOC_KEY, with_document_key
from tickertone.llm.templates import (
    NAME,
    NUMBER,
    extract_templates,
    count_tokens,
    explode_windows,
)

_TEMPLATE_COLUMNS = ["template_id", "n_sought", "min_covered", "min_own"]
_MATCHES_SCHEMA = "array<struct<item_id: bigint, n_tokens: int, coverage: double, n_changed_slots: int>>"


class MatchRules(NamedTuple):
    """Thresholds for deciding whether a document contains a benchmark item."""

    # Window size in tokens. A shorter item is a single window, and one under half this size must match a whole line.
    window: int = 8
    # Minimum number of an item's non-boilerplate tokens that must be covered, or all of them if it has fewer.
    min_tokens: int = 13
    # Text is boilerplate if it is shared by more than this many times as many items as the item's rarest text.
    # If even the rarest text is shared by more items than this, as with generated items, all of it must be covered.
    max_sharing: int = 3
    # Minimum fraction of an alignment's slots that must be filled consistently.
    min_consistency: float = 0.8
    # Minimum fraction of an alignment's tokens that must be verbatim non-numeric matches, unless no slot was changed.
    min_wording: float = 0.25


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, **rules) -> DataFrame:
    """Return each document's `doc_id` and its `matches` in `benchmark` (`item_id`, `text`).

    `rules` overrides fields of `MatchRules`. A match has the `item_id`, the `n_tokens` covered by consistent
    alignments, their fraction of the item excluding boilerplate as `coverage`, and `n_changed_slots`, which is 0 for a
    verbatim copy. Punctuation and whitespace are ignored, and all-lowercase or all-uppercase copies are also detected.
    Boilerplate alone never matches.

    On either side, texts that are null or have no tokens never match; all others are searched in full. Duplicate items
    count once, identical texts with different ids all match, and a null `item_id` is reported as null. Each document
    row produces one result row. Other columns are ignored. Empty `docs` gives an empty result, and an empty
    `benchmark` gives no matches.
    """
    keyed_docs = with_document_key(docs)
    matches = _find_matches(keyed_docs, benchmark, MatchRules(**rules))
    matches_per_doc = matches.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list("match")).alias("matches")
    )
    result_df = keyed_docs.select("doc_id", *DOC_KEY).join(
        matches_per_doc, DOC_KEY, "left"
    )
    return result_df.select(
        "doc_id",
        F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA)).alias("matches"),
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **rules) -> DataFrame:
    """Drop the documents in which `find_benchmark_items` finds a match, preserving all input columns."""
    keyed_docs = with_document_key(docs)
    return keyed_docs.join(
        _find_matches(keyed_docs, benchmark, MatchRules(**rules)), DOC_KEY, "anti"
    ).select("row.*")


def _find_matches(
    keyed_docs: DataFrame, benchmark: DataFrame, rules: MatchRules
) -> DataFrame:
    """Return one row per document and matching item, with the document key and a `match` struct."""
    if rules.window < 2 or rules.max_sharing < 1:
        raise ValueError(
            "a window has at least two tokens, and max_sharing is at least 1"
        )
    index = BenchmarkIndex.build(
        benchmark, rules.window, rules.min_tokens, rules.max_sharing
    )
    widths = {
        width for (width,) in index.windows.table.select("width").distinct().collect()
    }
    hits = index.windows.join(
        _document_windows(keyed_docs.select(*DOC_KEY, "text"), widths, rules.window),
        [*DOC_KEY, "doc_start"],
    )

    # Filter on template coverage first, so that items are joined only to documents that could match.
    candidates = _build_alignments(hits).filter(
        _meets_min_coverage(F.flatten("alignments"))
    )
    alignments_df = _with_item_tokens(index.items.join(candidates, DOC_KEY))
    aligned = F.col("aligned")
    slots = F.filter("aligned", lambda token: token["kind"] != NO_SLOT)
    n_changed = F.size(F.filter(slots, lambda slot: slot["was"] != slot["now"]))
    n_verbatim = F.size(
        F.filter(
            aligned,
            lambda token: (token["was"] == token["now"]) & (token["kind"] != NUMBER),
        )
    )
    meets_min_wording = (n_changed == 0) | (
        n_verbatim >= rules.min_wording * F.size(aligned)
    )
    consistent_df = alignments_df.filter(
        meets_min_wording & (_slot_consistency(slots) >= rules.min_consistency)
    )

    aggregations = F.flatten(F.collect_set(aligned)).alias("covered"), F.max(
        n_changed
    ).alias("n_changed_slots")
    variants_df = consistent_df.groupBy(
        *DOC_KEY, "item_id", "spelling", *_TEMPLATE_COLUMNS
    ).agg(*aggregations)
    matched_df = variants_df.filter(_meets_min_coverage(F.col("covered"))).withColumn(
        "n_tokens", _count_distinct_positions(F.col("covered"))
    )
    best_match = F.max(
        F.struct(
            "item_id",
            "n_tokens",
            F.expr("n_tokens / n_sought AS coverage"),
            "n_changed_slots",
        )
    )
    return matched_df.groupBy(*DOC_KEY, "item_id").agg(best_match.alias("match"))


def _document_windows(texts: DataFrame, widths: set[int], window: int) -> DataFrame:
    """Return the `hash`, `doc_start` and `words` of each document window whose width matches an item window's."""
    short_widths = sorted(width for width in widths if 2 * width < window)
    sliding_windows = explode_windows(
        extract_templates(texts), sorted({window, *widths} - set(short_widths))
    )
    windows = sliding_windows.selectExpr(
        *DOC_KEY,
        "hash",
        "start AS doc_start",
        "slice(tokens, start + 1, width) AS words",
    )
    if not short_widths:
        return windows
    lines = texts.select(
        *DOC_KEY, F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    line_windows = explode_windows(
        extract_templates(lines.filter(count_tokens("text").isin(short_widths))),
        short_widths,
    ).filter("width = size(tokens)")
    return windows.union(line_windows.select(*DOC_KEY, "hash", "line", "tokens"))


def _build_alignments(hits: DataFrame) -> DataFrame:
    """Group matching tokens by offset per document and template. Each has its `place`, `own` flag and word `now`."""
    token_expr = "struct(start + i AS place, substr(own, i + 1, 1) = '1' AS own, lower(word) AS now)"
    tokens = hits.select("*", F.posexplode_outer("words").alias("i", "word"))
    offset = (F.col("doc_start") - F.col("start")).alias("shift")
    tokens_by_offset = tokens.groupBy(*DOC_KEY, *_TEMPLATE_COLUMNS, offset).agg(
        F.collect_set(F.expr(token_expr)).alias("aligned")
    )
    return tokens_by_offset.groupBy(*DOC_KEY, *_TEMPLATE_COLUMNS).agg(
        F.collect_set(F.sort_array("aligned")).alias("alignments")
    )


def _with_item_tokens(candidates: DataFrame) -> DataFrame:
    """Explode to one row per alignment, adding each token's slot `kind` and the item's original word as `was`."""
    array_columns = {
        "item_words": F.split("item_words", " "),
        "kinds": F.split("kinds", " ").cast("array<int>"),
    }
    token_expr = "struct(t.place, t.own, t.now, item_words[t.place] AS was, kinds[t.place] AS kind)"
    alignments = candidates.withColumns(array_columns).withColumn(
        "aligned", F.explode("alignments")
    )
    return alignments.withColumn(
        "aligned", F.expr(f"transform(aligned, t -> {token_expr})")
    )


def _meets_min_coverage(tokens: Column) -> Column:
    distinctive_tokens = F.filter(tokens, lambda token: token["own"])
    return (_count_distinct_positions(tokens) >= F.col("min_covered")) & (
        _count_distinct_positions(distinctive_tokens) >= F.col("min_own")
    )


def _count_distinct_positions(tokens: Column) -> Column:
    return F.size(F.array_distinct(tokens["place"]))


def _slot_consistency(slots: Column) -> Column:
    """Return 1 minus the conflicts per slot. Each extra substitution for a value and each merged name is a conflict."""

    def count_distinct(slot_array: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(
                    slot_array,
                    lambda slot: F.concat_ws(" ", *(slot[f] for f in fields)),
                )
            )
        )

    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    n_split_values = count_distinct(slots, "was", "now") - count_distinct(slots, "was")
    n_merged_names = count_distinct(name_slots, "was", "now") - count_distinct(
        name_slots, "now"
    )
    return 1 - (n_split_values + n_merged_names) / F.greatest(F.size(slots), F.lit(1))
