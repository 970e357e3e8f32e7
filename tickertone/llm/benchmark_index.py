"""An index of token windows (n-grams) for detecting benchmark items in documents.

Items often share boilerplate, such as an instruction, that does not identify any one item. A token's `sharing` is the
highest document frequency, over distinct item texts, of any window covering it. An item's distinctive (`own`) tokens
are those with the lowest sharing, and only windows covering them are indexed. Items that differ only in slot values
share a template, which is indexed once. This keeps matches on a common phrase from fanning out to every item using it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.documents import sanitize_text
from tickertone.llm.templates import SLOTS, extract_templates, explode_windows
from tickertone.operators.joins import LookupTable
from tickertone.runtime import checkpoint_reliably

NO_SLOT = -1


class BenchmarkIndex(NamedTuple):
    """Lookup tables of each template's `windows`, keyed by `hash`, and its `items`, keyed by `template_id`.

    A window row holds `start`, `width` and `own`, a mask with one digit per token that flags distinctive tokens. It also
    carries its template's `n_sought` (the number of tokens covered by indexed windows) and the match thresholds
    `min_covered` and `min_own`. An item row holds `item_id` and, for each case variant (`spelling`), the lowercase
    `item_words` and their slot `kinds`, both space-separated.
    """

    windows: LookupTable
    items: LookupTable

    @classmethod
    def build(
        cls, benchmark_df: DataFrame, window: int, min_tokens: int, max_sharing: int
    ) -> "BenchmarkIndex":
        """Index each item in two case variants: the original, and lowercase, in which no word is treated as a name."""
        text_variants = F.explode(
            F.array(sanitize_text(), F.lower(sanitize_text()))
        ).alias("text")
        templated_df = extract_templates(
            benchmark_df.select(
                F.col("item_id").cast("bigint"), text_variants
            ).distinct()
        )
        derived_cols = {
            "spelling": F.xxhash64("tokens"),
            "item_words": F.lower(F.array_join("tokens", " ")),
        }
        items_df = checkpoint_reliably(templated_df.withColumns(derived_cols))
        variants_df = checkpoint_reliably(
            _build_window_lists(items_df.dropDuplicates(["spelling"]), window)
        )

        windows_df = _select_distinctive_windows(
            checkpoint_reliably(variants_df.dropDuplicates(["template_id"])),
            min_tokens,
            max_sharing,
        )
        slot_kinds = F.transform(
            "template",
            lambda token: F.when(token.isin(*SLOTS), token).otherwise(NO_SLOT),
        )
        template_items_df = items_df.join(
            variants_df.select("spelling", "template_id"), "spelling"
        ).select(
            "template_id",
            "item_id",
            "spelling",
            "item_words",
            F.array_join(slot_kinds, " ").alias("kinds"),
        )
        return cls(
            LookupTable(checkpoint_reliably(windows_df), "hash"),
            LookupTable(template_items_df, "template_id"),
        )


def _build_window_lists(variants_df: DataFrame, window_size: int) -> DataFrame:
    """Collect each variant's `windows` in order, with their `sharing`, which is infinite for slot-only windows."""
    all_windows_df = explode_windows(
        variants_df.withColumn("text_id", F.xxhash64("item_words")),
        range(1, window_size + 1),
    )
    widest_df = all_windows_df.filter(
        F.col("width") == F.least(F.size("template"), F.lit(window_size))
    )
    windows_df = checkpoint_reliably(
        widest_df.select("spelling", "text_id", "start", "width", "hash", "only_slots")
    )
    doc_freq_df = windows_df.groupBy("hash").agg(
        F.count_distinct("text_id").alias("n_texts")
    )
    sharing = (
        F.when(F.col("only_slots"), float("inf"))
        .otherwise(F.col("n_texts"))
        .alias("sharing")
    )
    sorted_windows = F.sort_array(
        F.collect_list(F.struct("start", "hash", sharing))
    ).alias("windows")
    window_lists_df = (
        windows_df.join(doc_freq_df, "hash")
        .groupBy("spelling", "width")
        .agg(sorted_windows)
    )
    return window_lists_df.withColumn("template_id", F.xxhash64("windows.hash"))


def _select_distinctive_windows(
    templates_df: DataFrame, min_tokens: int, max_sharing: int
) -> DataFrame:
    slice_start = "greatest(place - width + 1, 0) + 1"
    covering_windows = f"slice(windows, {slice_start}, least(place + 1, width))"
    neighbor_flags = f"slice(own, {slice_start}, least(place, width - 1) + width)"
    positions = "sequence(0, size(windows) + width - 2)"
    annotated_df = (
        templates_df.withColumn(
            "sharing",
            F.expr(
                f"transform({positions}, place -> array_max({covering_windows}.sharing))"
            ),
        )
        .withColumn("least_sharing", F.array_min("sharing"))
        .withColumn(
            "own",
            F.expr(
                f"transform(sharing, shared -> int(shared <= {max_sharing} * least_sharing))"
            ),
        )
        .withColumn("n_own", F.size(F.array_remove("own", 0)))
        .withColumn(
            "n_sought",
            F.expr(
                f"size(filter({positions}, place -> array_contains({neighbor_flags}, 1)))"
            ),
        )
        .withColumn(
            "enough",
            F.when(F.col("least_sharing") <= max_sharing, min_tokens).otherwise(
                F.col("n_sought")
            ),
        )
    )
    window_struct = "struct(each.hash, each.start, array_join(slice(own, each.start + 1, width), '') AS own)"
    return annotated_df.selectExpr(
        "template_id",
        "width",
        "n_sought",
        "least(n_sought, enough) AS min_covered",
        "least(n_own, enough) AS min_own",
        f"inline(filter(transform(windows, each -> {window_struct}), each -> contains(each.own, '1')))",
    )
