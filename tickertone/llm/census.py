"""Count hashed keys across a corpus and return each count to the documents that contain the key.

A corpus has far too many shingles to shuffle one row per shingle. Instead, documents are hash-partitioned into blocks
of a few megabytes. Each block pre-aggregates its keys and sends them, packed, to the buckets that compute the global
totals. The totals come back in the same order, so the keys are shuffled only once. However frequent a key is, it
costs one entry per block.

Keys are counted by hash slot. Colliding keys share a total, so a total is never an underestimate, and it is the
same for every occurrence of the key.
"""

from collections.abc import Callable
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import (
    pack_binary,
    offsets_to_row_indices,
    run_bounds,
    unpack_binary,
)
from tickertone.llm.documents import DOC_KEY
from tickertone.llm.folding import DeduplicatedDocuments
from tickertone.runtime import get_target_parallelism

_BLOCK_BYTES = 4 << 20
_ROW_BYTES = 64

Found = TypeVar("Found")


class KeyOccurrences(NamedTuple):
    """Key occurrences in a block: uniformly distributed 64-bit hashes, each with an optional 32-bit label."""

    hashes: np.ndarray
    labels: np.ndarray | None = None


class KeyTotals(NamedTuple):
    """The corpus-wide count and minimum label of each occurrence's key.

    Most keys occur only once. These get the label 0, which compresses well.
    """

    counts: np.ndarray
    labels: np.ndarray | None


class DocumentBlocks:
    """Documents partitioned into blocks of about 4 MB by a hash of id and text, so task retries see the same block.

    A block stores each document once, with its number of `copies`. All uses in a query reuse one shuffle of the texts.
    """

    def __init__(self, docs: DeduplicatedDocuments):
        self._parallelism = get_target_parallelism(docs.rows.sparkSession)
        self._n_bytes = docs.n_bytes + docs.n_rows * _ROW_BYTES
        self._block = F.pmod(
            F.xxhash64(*DOC_KEY), F.lit(self.n_groups(_BLOCK_BYTES))
        ).alias("block")
        self._rows = docs.rows.select(self._block, "doc_id", *DOC_KEY, "copies", "text")

    def n_groups(self, bytes_per_group: int) -> int:
        """Return the number of groups needed to use every core with at most `bytes_per_group` of the corpus each."""
        return max(self._parallelism, -(-self._n_bytes // bytes_per_group))

    def meet(
        self, df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup each block's documents with the rows of `df` that have their document keys, and apply `func`."""
        with_block_df = df.select("*", self._block)
        return (
            self._rows.groupBy("block")
            .cogroup(with_block_df.groupBy("block"))
            .applyInArrow(func, schema)
        )

    def census(
        self,
        extract_keys: Callable[[pa.Table], tuple[Found, KeyOccurrences]],
        apply_totals: Callable[[pa.Table, Found, KeyTotals], pa.Table],
        schema: str,
        n_buckets: int,
        slot_bits: int = 32,
    ) -> DataFrame:
        """Count the keys from `extract_keys` over all blocks, and return the output of `apply_totals` for each block.

        Each bucket has 2 ** `slot_bits` slots. Fewer slots mean a smaller shuffle but more hash collisions.
        """

        def compute_slots(keys: KeyOccurrences) -> np.ndarray:
            return keys.hashes % (n_buckets << slot_bits)

        def build_requests(block: pa.Table) -> pa.Table:
            _, keys = extract_keys(block)
            slots, _, totals = _aggregate_by_slot(
                compute_slots(keys),
                KeyTotals(np.ones(len(keys.hashes), np.int64), keys.labels),
            )
            bounds = run_bounds(slots >> slot_bits)
            return pa.table(
                {
                    "block": np.full(len(bounds) - 1, block["block"][0].as_py()),
                    "bucket": (slots[bounds[:-1]] >> slot_bits).astype(np.int64),
                    # The high 16 bits of sorted slots repeat, so they compress well in a column of their own.
                    "high": pack_binary((slots >> 16).astype(np.uint16), bounds),
                    "low": pack_binary(slots.astype(np.uint16), bounds),
                    **_pack_totals(totals, bounds),
                }
            )

        def process_replies(block: pa.Table, replies: pa.Table) -> pa.Table:
            block_state, keys = extract_keys(block)
            _, slot_indices = np.unique(compute_slots(keys), return_inverse=True)
            totals = _unpack_totals(replies.sort_by("bucket"))
            return apply_totals(block, block_state, _take_totals(totals, slot_indices))

        reply_schema = "block bigint, bucket bigint, counts binary, labels binary"
        requests = self._rows.groupBy("block").applyInArrow(
            build_requests, f"{reply_schema}, high binary, low binary"
        )
        replies = requests.groupBy("bucket").applyInArrow(
            _answer_count_requests, reply_schema
        )
        return (
            self._rows.groupBy("block")
            .cogroup(replies.groupBy("block"))
            .applyInArrow(process_replies, schema)
        )


def _answer_count_requests(requests: pa.Table) -> pa.Table:
    (high, bounds), (low, _) = unpack_binary(
        requests["high"], np.uint16
    ), unpack_binary(requests["low"], np.uint16)
    _, slot_indices, totals = _aggregate_by_slot(
        high.astype(np.uint32) << 16 | low, _unpack_totals(requests)
    )
    if totals.labels is not None:
        totals.labels[totals.counts == 1] = 0
    replies = _pack_totals(_take_totals(totals, slot_indices), bounds)
    return pa.table(
        {"block": requests["block"], "bucket": requests["bucket"], **replies}
    )


def _aggregate_by_slot(
    slots: np.ndarray, partials: KeyTotals
) -> tuple[np.ndarray, np.ndarray, KeyTotals]:
    """Return the sorted distinct slots, the index of each input slot among them, and the totals per slot."""
    order = np.argsort(slots)
    bounds = run_bounds(slots[order])
    slot_indices = np.empty(len(slots), np.int64)
    slot_indices[order] = offsets_to_row_indices(bounds)
    labels = (
        None
        if partials.labels is None
        else np.minimum.reduceat(partials.labels[order], bounds[:-1])
    )
    return (
        slots[order[bounds[:-1]]],
        slot_indices,
        KeyTotals(np.add.reduceat(partials.counts[order], bounds[:-1]), labels),
    )


def _take_totals(totals: KeyTotals, indices: np.ndarray) -> KeyTotals:
    return KeyTotals(
        totals.counts[indices],
        None if totals.labels is None else totals.labels[indices],
    )


def _count_quantization_table() -> np.ndarray:
    """Return the counts that one byte can encode: exact up to 127, then in 20% steps. Other counts are rounded up."""
    return np.concatenate([np.arange(128), 128 * 1.2 ** np.arange(128)]).astype(
        np.int64
    )


def _pack_totals(totals: KeyTotals, bounds: np.ndarray) -> dict[str, pa.Array]:
    codes = np.searchsorted(_count_quantization_table()[:-1], totals.counts).astype(
        np.uint8
    )
    labels = (
        pa.nulls(len(bounds) - 1, pa.binary())
        if totals.labels is None
        else pack_binary(totals.labels, bounds)
    )
    return {"counts": pack_binary(codes, bounds), "labels": labels}


def _unpack_totals(table: pa.Table) -> KeyTotals:
    labels = (
        None
        if table["labels"].null_count
        else unpack_binary(table["labels"], np.uint32)[0]
    )
    return KeyTotals(
        _count_quantization_table()[unpack_binary(table["counts"])[0]], labels
    )
