"""PII detection by bootstrapping from known formats to unseen ones (based on Agichtein and Gravano, 2000).

Email addresses, IP addresses, card numbers and phone numbers are the seeds. The words around them form context
patterns, and patterns and identifier-like values form a bipartite graph over the whole corpus. A pattern is trusted
if most of its values are known PII. Its remaining values are then labelled as PII too, which may make further
patterns trusted in the next iteration.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import map_texts
from tickertone.llm.documents import DOC_KEY, with_document_key
from tickertone.llm.mentions import PII_KINDS, extract_context_patterns, find_mentions
from tickertone.operators.joins import KeySalter
from tickertone.runtime import checkpoint_reliably

DISCOVERED_KIND = "identifier"

# A value gets a lower confidence than the pattern that found it, which limits semantic drift across iterations.
_CONFIDENCE_DECAY = 0.9

_MENTIONS_SCHEMA = "array<struct<start: bigint, end: bigint, kind: string, value: string, patterns: array<string>>>"
_MENTION_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "kind": pa.string(),
    "value": pa.string(),
    "patterns": pa.list_(pa.string()),
}


class PiiDetector:
    """Detect PII in a corpus. The constructor scans the texts once and runs the bootstrap eagerly.

    `seeds` optionally supplies additional known identifiers in a `value` column. A pattern's confidence is the sum
    of its distinct values' confidences divided by (number of distinct values + 1). A pattern is trusted if its
    confidence is at least `min_confidence` and at least `min_support` of its values are known. The bootstrap stops
    after `max_iterations`, or when an iteration finds no new values.

    Candidates for discovery are tokens containing a digit, an at sign or an inner underscore, and numbers written
    in digit groups, excluding dates and times. They must have at least `min_length` characters, because a discovered
    value is flagged throughout the corpus and short numbers would mostly produce false positives.

    For review, `values` holds each known `value` with its `confidence`, and `patterns` holds each trusted `pattern`
    with its `confidence` and `support`.

    Null and empty texts have no matches. Each (value, pattern) pair counts once, so duplicate documents do not affect
    the scores. Every input row gets its own result row, with or without an id. Other columns are never read, and
    empty input returns no rows.
    """

    def __init__(
        self,
        docs: DataFrame,
        seeds: DataFrame | None = None,
        min_confidence: float = 0.7,
        min_support: int = 3,
        max_iterations: int = 3,
        min_length: int = 5,
    ):
        if max_iterations < 1:
            raise ValueError("the bootstrap needs at least one iteration")
        self._rows = with_document_key(docs)
        mentions = map_texts(
            F.col("text"), lambda: partial(_mentions, min_length), _MENTIONS_SCHEMA
        )
        self._scanned = checkpoint_reliably(
            self._rows.select("doc_id", *DOC_KEY, mentions.alias("mentions"))
        )
        self._mentions = self._scanned.select(*DOC_KEY, F.inline("mentions"))

        seed_values = self._mentions.filter("kind IS NOT NULL").select("value")
        seed_values = (
            seed_values
            if seeds is None
            else seed_values.union(seeds.select("value").dropna())
        )
        edges = checkpoint_reliably(
            self._mentions.select(
                "value", F.explode("patterns").alias("pattern")
            ).distinct()
        )
        by_value = KeySalter(edges, ["value"], ["pattern"])
        by_pattern = KeySalter(edges, ["pattern"], ["value"])

        self.values = checkpoint_reliably(
            seed_values.distinct().withColumn("confidence", F.lit(1.0))
        )
        n_known = self.values.count()
        for _ in range(max_iterations):
            self.patterns = _select_trusted_patterns(
                by_value.join(self.values, "left"), min_confidence, min_support
            )
            discovered = by_pattern.join(self.patterns).select(
                "value", (_CONFIDENCE_DECAY * F.col("confidence")).alias("confidence")
            )
            max_confidence = F.max("confidence").alias("confidence")
            self.values = checkpoint_reliably(
                self.values.union(discovered).groupBy("value").agg(max_confidence)
            )
            prev_n_known = n_known
            n_known = self.values.count()
            if n_known == prev_n_known:
                break

    def spans(self) -> DataFrame:
        """Return each document's `doc_id` and PII `spans`.

        A span has `start`, `end` (code point offsets, end exclusive), `kind` and `confidence`. Spans are sorted by
        start, then in `PII_KINDS` order. Spans of known formats may overlap each other; a discovered value is flagged
        wherever it does not overlap one of them.
        """
        return self._keyed_spans().select("doc_id", "spans")

    def redacted(self) -> DataFrame:
        """Return the documents with all their columns, replacing each span with `[EMAIL]`, `[IDENTIFIER]`, etc."""
        spans = (
            self._keyed_spans()
            .filter("size(spans) > 0")
            .select(*DOC_KEY, "spans")
            .dropDuplicates(DOC_KEY)
        )
        text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
            _redact(F.col("text"), F.col("spans"))
        )
        redacted_rows = self._rows.join(spans, DOC_KEY, "left").select(
            F.col("row").withField("text", text).alias("row")
        )
        return redacted_rows.select("row.*")

    def _keyed_spans(self) -> DataFrame:
        candidates = self._mentions.filter("kind IS NULL").select(
            *DOC_KEY, "start", "end", "value"
        )
        confirmed = KeySalter(candidates, ["value"], [*DOC_KEY, "start"]).join(
            self.values
        )
        span = _sortable_span_struct(
            F.col("start"), F.col("end"), F.lit(DISCOVERED_KIND), F.col("confidence")
        )
        discovered = confirmed.groupBy(*DOC_KEY).agg(
            F.collect_set(span).alias("discovered")
        )

        known_spans = F.transform(
            F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
            lambda mention: _sortable_span_struct(
                mention["start"], mention["end"], mention["kind"], F.lit(1.0)
            ),
        )
        sorted_spans = F.sort_array(
            F.concat(known_spans, F.coalesce("discovered", F.array()))
        )
        spans = F.transform(sorted_spans, lambda span: span.dropFields("order"))
        return self._scanned.join(discovered, DOC_KEY, "left").select(
            "doc_id", *DOC_KEY, spans.alias("spans")
        )


def _mentions(min_length: int, texts: pa.Array) -> pa.Array:
    mentions_per_text = [
        [
            (
                start,
                end,
                kind,
                text[start:end],
                extract_context_patterns(text, start, end),
            )
            for start, end, kind in find_mentions(text, min_length)
        ]
        for text in texts.to_pylist()
    ]
    return pa.array(mentions_per_text, pa.list_(pa.struct(_MENTION_FIELDS)))


def _select_trusted_patterns(
    edges: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    # Decimal sums are order-independent, so the result is deterministic even for a pattern right at the threshold.
    total_confidence = F.sum(F.col("confidence").cast("decimal(10, 9)")).cast("double")
    scored = edges.groupBy("pattern").agg(
        (total_confidence / (F.count("*") + 1)).alias("confidence"),
        F.count("confidence").alias("support"),
    )
    return scored.filter(
        (F.col("confidence") >= min_confidence) & (F.col("support") >= min_support)
    )


def _sortable_span_struct(
    start: Column, end: Column, kind: Column, confidence: Column
) -> Column:
    kind_order = F.array_position(F.lit([*PII_KINDS, DISCOVERED_KIND]), kind)
    fields = {
        "start": start,
        "order": kind_order,
        "end": end,
        "kind": kind,
        "confidence": confidence,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _redact(text: Column, spans: Column) -> Column:
    @F.arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_replace_spans, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return redact(text, spans)


def _replace_spans(text: str, spans: list[dict] | None) -> str:
    """Replace spans with placeholders. Overlapping spans are merged and take the kind of the first."""
    parts, cursor = [], 0
    for span in spans or []:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
