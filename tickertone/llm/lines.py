"""Line-level deduplication of repeated blocks such as menus, footers and quoted replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.documents import DOC_KEY, sanitize_text
from tickertone.llm.folding import DeduplicatedDocuments
from tickertone.llm.groups import with_predecessor

_WHITE_SPACE = " \t\x0b\x0c\r"


def find_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line that is part of `window` consecutive lines that also occur earlier in the corpus.

    Returns `doc_id`, `n_lines`, `removed` (maximal spans of zero-based line numbers, end exclusive), `text` (the
    remaining lines, rejoined) and the input `row`. Windows overlap and are evaluated against the original input.

    Text is split on line feeds, and lines are compared with surrounding ASCII whitespace trimmed. Windows skip blank
    lines, which are removed only if they fall inside a removed window. "Earlier" means a smaller id or an earlier
    position in the same text.

    A null or empty text counts as one blank line. Nothing is removed from it or from any text shorter than a window.
    Null ids sort last, texts with the same id are ordered by hash, and rows with the same id and text count as one
    document. Other columns are passed through only in `row`, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    deduped = DeduplicatedDocuments(docs)
    docs_with_lines = deduped.rows.withColumn("lines", F.split("text", "\n"))
    duplicates = with_predecessor(
        _hash_line_windows(docs_with_lines, window), ["digest"], "place"
    ).filter("earlier IS NOT NULL")
    spans_by_doc = (
        duplicates.select("place.*", "end")
        .groupBy(*DOC_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )

    spans = F.sort_array(
        F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>"))
    )
    # The input row already contains the text, so split it again after the join instead of shuffling the lines too.
    joined = deduped.beside_input(spans_by_doc).select("row", spans.alias("spans"))
    lines = F.split(sanitize_text("row.text"), "\n")
    merged = joined.select(
        "row", lines.alias("lines"), _merge_spans(F.col("spans")).alias("removed")
    )
    return merged.select(
        F.col("row.doc_id").cast("bigint").alias("doc_id"),
        F.size("lines").cast("bigint").alias("n_lines"),
        "removed",
        F.array_join(
            _lines_outside_spans(F.col("lines"), F.col("removed")), "\n"
        ).alias("text"),
        "row",
    )


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Return the documents with all of their columns, minus the lines that `find_repeated_lines` removes.

    Documents left with only blank lines are dropped. Documents with no lines removed are returned unchanged, even if
    their text is null.
    """
    is_unchanged = F.size("removed") == 0
    updated_row = F.col("row").withField(
        "text", F.when(is_unchanged, F.col("row.text")).otherwise(F.col("text"))
    )
    # Avoid `where`: predicate pushdown would make Spark split the text and sort its spans again for every span.
    retained_rows = F.filter(
        F.array(updated_row), lambda row: is_unchanged | row["text"].rlike(r"\S")
    )
    return find_repeated_lines(docs, window).select(F.inline(retained_rows))


def _hash_line_windows(df: DataFrame, window: int) -> DataFrame:
    """Return each window's `digest`, its corpus position (`place`) and its exclusive `end` line number."""
    trimmed_lines = F.transform(
        "lines",
        lambda line, line_number: F.struct(
            line_number.alias("number"),
            F.btrim(line, F.lit(_WHITE_SPACE)).alias("text"),
        ),
    )
    non_blank = df.select(
        *DOC_KEY,
        F.filter(trimmed_lines, lambda line: line["text"] != "").alias("lines")
    )
    window_starts = non_blank.select(
        *DOC_KEY, "lines", F.posexplode_outer("lines.number").alias("first", "start")
    )
    window_lines = [F.get("lines", F.col("first") + offset) for offset in range(window)]
    return window_starts.filter(F.col("first") + window <= F.size("lines")).select(
        F.unhex(
            F.md5(F.concat_ws("\n", *(line["text"] for line in window_lines)))
        ).alias("digest"),
        F.struct(*DOC_KEY, "start").alias("place"),
        (window_lines[-1]["number"] + 1).alias("end"),
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The spans must be sorted, and none may contain another."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any span. The spans must be sorted and disjoint."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(lines))
    return F.flatten(
        F.zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
    )
