"""Parse formatted conversations to verify that nothing was lost or injected and that the loss mask is correct."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tickertone.llm.arrays import rows_to_batches, batches_to_rows
from tickertone.llm.chat import ChatTemplate, unescape

_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
    " formatted_chars bigint, problem string"
)
_DIGEST_FIELDS = {
    name: pa.int64() if sql_type == "bigint" else pa.string()
    for name, sql_type in map(str.split, _DIGEST_SCHEMA.split(","))
}
_DIGEST_ROW_BYTES = 256


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute a digest per conversation from `format_conversations` output, relying on its partitioning and order.

    Returns `conv_id`, `n_turns` and `turns_sha256` (over each role and text, each followed by a newline), all parsed
    from the formatted text; `loss_chars` and `loss_sha256` of the unescaped text under the loss mask;
    `formatted_chars`; and `problem`. Rows read from storage must first be partitioned by `conv_id` and sorted by
    `conv_id` and `part`.
    """

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(batches_to_rows(batches), itemgetter(0))
        digests = (
            (conv_id, *_digest_conversation(parts, template))
            for conv_id, parts in conversations
        )
        return rows_to_batches(digests, _DIGEST_FIELDS, lambda _: _DIGEST_ROW_BYTES)

    loss_texts_expr = "filter(segments, segment -> segment.loss).text AS learnt"
    return formatted.selectExpr(
        "conv_id", "part", "text", loss_texts_expr, "problem"
    ).mapInArrow(audit_partition, _DIGEST_SCHEMA)


def _digest_conversation(parts: Iterable[tuple], template: ChatTemplate) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for expected_part, (conv_id, part, formatted, loss_texts, error) in enumerate(
        parts
    ):
        if part != expected_part:
            raise ValueError(
                f"the parts of conversation {conv_id} are not together and in order"
            )
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for text in map(unescape, loss_texts):
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(formatted)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        error,
    )
