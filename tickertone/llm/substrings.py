"""Exact substring deduplication across documents, by merging Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would shuffle every byte on each merge pass. Instead, suffixes are first partitioned
into bins that co-locate equal windows, and each bin is merged within one task:

1. A window's *anchor* (its minimizer) is the smallest hash of its half-length n-grams. Equal windows have equal
   anchors, so a window whose anchor occurs only once in the corpus is unique and needs no bin.
2. An anchor's bin is derived from one of the 4 KB *segments* of text that contain it. Adjacent anchors in a duplicated
   passage choose the same segment, so the passage is shuffled in one piece.
3. A bin's passages are split into shards, whose BWTs are built and merged. Each interval of rows with a long enough
   common prefix represents one substring, which is removed from all but the first document containing it.
4. To limit skew, a frequent anchor is salted across several bins according to its count. Substrings that are kept in
   those bins are then deduplicated across bins.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm import bwt
from tickertone.llm.arrays import (
    run_start_mask,
    splitmix64,
    lengths_to_offsets,
    pack_binary,
    offsets_to_row_indices,
    run_bounds,
    unpack_binary,
)
from tickertone.llm.census import DocumentBlocks, KeyOccurrences, KeyTotals
from tickertone.llm.documents import DOC_KEY
from tickertone.llm.folding import DeduplicatedDocuments

_SEGMENT_BYTES = 1 << 12
_OCCURRENCES_PER_BIN = 128
_CORPUS_BYTES_PER_BIN = 1 << 20
_CORPUS_BYTES_PER_BUCKET = 8 << 20
_HASH_BATCH_SIZE = 1 << 15

_PASSAGES_SCHEMA = "doc_rank bigint, doc_hash bigint, start bigint, bin bigint, spread boolean, content binary"
_REPEATS_SCHEMA = (
    "doc_rank bigint, doc_hash bigint, start bigint, length bigint, undecided binary"
)
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary, copies bigint"


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor: document row, window offsets [start, end), and segment hash."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stretches: np.ndarray


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, `removed` (the maximal spans of byte offsets, end exclusive) and `kept`, which is
    binary because a removal may split a character. Substrings are matched on the original input and never cross
    document boundaries.

    Null, empty and short texts have nothing removed. Repeats within a document, or between rows with the same id, are
    kept. Null ids are treated as one id that sorts last. Other columns are ignored, and empty input gives empty output.
    """
    if not 1 <= min_bytes <= _SEGMENT_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {_SEGMENT_BYTES}")
    deduplicated = DeduplicatedDocuments(docs)
    blocks = DocumentBlocks(deduplicated)
    passages = blocks.census(
        partial(_find_runs, width=min_bytes),
        partial(
            _assign_passages_to_bins,
            width=min_bytes,
            n_bins=blocks.n_groups(_CORPUS_BYTES_PER_BIN),
        ),
        _PASSAGES_SCHEMA,
        blocks.n_groups(_CORPUS_BYTES_PER_BUCKET),
    )
    repeats = passages.groupBy("bin").applyInArrow(
        lambda rows: _find_repeats_in_bin(rows, min_bytes), _REPEATS_SCHEMA
    )
    return deduplicated.unfold(
        blocks.meet(_resolve_cross_bin_repeats(repeats), _remove_spans, _RESULT_SCHEMA)
    )


def _find_runs(block: pa.Table, width: int) -> tuple[_AnchorRuns, KeyOccurrences]:
    data, offsets = unpack_binary(block["text"])
    n_windows = np.maximum(np.diff(offsets) - width + 1, 0)
    segment_bounds = lengths_to_offsets(-(-n_windows // _SEGMENT_BYTES))
    segment_rows = offsets_to_row_indices(segment_bounds)
    segment_starts = (
        offsets[segment_rows]
        + (np.arange(len(segment_rows)) - segment_bounds[segment_rows]) * _SEGMENT_BYTES
    )

    anchor_starts, anchors = _find_anchors(data, width)
    bounds = np.sort(
        np.concatenate([anchor_starts, segment_starts, offsets[:-1] + n_windows])
    )
    bounds = bounds[run_start_mask(bounds)]
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    in_document = bounds[:-1] - offsets[rows] < n_windows[rows]
    rows = rows[in_document]
    starts = bounds[:-1][in_document]
    ends = bounds[1:][in_document]

    hashes = splitmix64(anchors[np.searchsorted(anchor_starts, starts, "right") - 1])
    starts = starts - offsets[rows]
    ends = ends - offsets[rows]
    segment_hashes = splitmix64(
        block["doc_hash"].to_numpy()[rows] + starts // _SEGMENT_BYTES
    )
    return _AnchorRuns(rows, starts, ends, segment_hashes), KeyOccurrences(
        hashes, (segment_hashes >> 32).astype(np.uint32)
    )


def _find_anchors(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the windows whose anchor differs from the previous window's, and those anchors."""
    ngram_bytes = max(1, (width - 1) // 2)
    start_batches = [np.empty(0, np.int64)]
    anchor_batches = [np.empty(0, np.uint64)]
    for offset in range(0, len(data) - width + 1, _HASH_BATCH_SIZE):
        min_hashes = _hash_ngrams(
            data[offset : offset + _HASH_BATCH_SIZE + width - 1], ngram_bytes
        )
        covered = 1
        while step := min(covered, width - ngram_bytes + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        run_starts = np.flatnonzero(run_start_mask(min_hashes))
        start_batches.append(offset + run_starts)
        anchor_batches.append(min_hashes[run_starts])
    starts = np.concatenate(start_batches)
    anchors = np.concatenate(anchor_batches)
    return starts[run_start_mask(anchors)], anchors[run_start_mask(anchors)]


def _hash_ngrams(data: np.ndarray, ngram_bytes: int) -> np.ndarray:
    """Hash the n-gram of `ngram_bytes` bytes at every offset, reading eight bytes at a time."""
    words = np.ndarray(len(data), "<u8", data.tobytes() + bytes(7), strides=(1,)).copy()
    hashes = np.zeros(len(data) - ngram_bytes + 1, np.uint64)
    for offset in range(0, ngram_bytes, 8):
        hashes ^= (
            words[offset : offset + len(hashes)]
            & (1 << 8 * min(8, ngram_bytes - offset)) - 1
        )
        hashes ^= hashes >> 29
        hashes *= 0x9E3779B97F4A7C15
    return hashes


def _assign_passages_to_bins(
    block: pa.Table, runs: _AnchorRuns, totals: KeyTotals, width: int, n_bins: int
) -> pa.Table:
    """Assign a bin to each run whose anchor repeats, and merge adjacent runs in the same bin into passages."""
    n_salts = 1 << np.ceil(
        np.log2(np.maximum(totals.counts / _OCCURRENCES_PER_BIN, 1))
    ).astype(np.uint64)
    bins = (
        splitmix64(splitmix64(totals.labels) + n_salts + runs.stretches % n_salts)
        % n_bins
    )
    is_repeated = totals.counts > 1
    is_salted = n_salts > 1
    bounds = run_bounds(runs.rows, runs.stretches, bins, is_repeated, is_salted)
    first_runs = bounds[:-1][is_repeated[bounds[:-1]]]
    last_runs = bounds[1:][is_repeated[bounds[:-1]]] - 1

    data, offsets = unpack_binary(block["text"])
    rows = runs.rows[first_runs]
    starts = runs.starts[first_runs]
    lengths = runs.ends[last_runs] + width - 1 - starts
    content_bounds = lengths_to_offsets(lengths)
    content = data[
        np.arange(content_bounds[-1])
        + np.repeat(offsets[rows] + starts - content_bounds[:-1], lengths)
    ]
    columns = {
        "start": starts,
        "bin": bins[first_runs].astype(np.int64),
        "spread": is_salted[first_runs],
    }
    return _with_doc_key(
        block, rows, {**columns, "content": pack_binary(content, content_bounds)}
    )


def _find_repeats_in_bin(passages: pa.Table, width: int) -> pa.Table:
    """Return the spans that duplicate an earlier document in this bin, and the windows that need a cross-bin check."""
    data, offsets = unpack_binary(passages["content"])
    shard_bounds = offsets[
        run_bounds(offsets[:-1] // (bwt.SHARD_BYTES - _SEGMENT_BYTES - width))
    ]
    shards = [
        bwt.transform(data[start:end], width) for start, end in pairwise(shard_bounds)
    ]
    interleave, lcp = bwt.merge_transforms([symbols for symbols, _ in shards], width)
    suffixes = np.concatenate(
        [start + order for start, (_, order) in zip(shard_bounds, shards)]
    )[interleave]

    # Rank windows that overrun their passage after every document, so they never count as the first occurrence.
    rows = offsets_to_row_indices(offsets)
    in_passage = np.arange(len(data)) + width <= offsets[1:][rows]
    _, doc_order = np.unique(passages["doc_rank"].to_numpy(), return_inverse=True)
    ranks = np.where(in_passage, doc_order.astype(np.int32)[rows], len(passages))[
        suffixes
    ]
    intervals = np.append(np.flatnonzero(lcp < width), len(data))
    seen_earlier = np.empty(len(data), bool)
    seen_earlier[suffixes] = ranks > np.repeat(
        np.minimum.reduceat(ranks, intervals[:-1]), np.diff(intervals)
    )

    shifts = passages["start"].to_numpy() - offsets[:-1]

    def build_spans(
        first_windows: np.ndarray, last_windows: np.ndarray, undecided: pa.Array
    ) -> pa.Table:
        columns = {
            "start": first_windows + shifts[rows[first_windows]],
            "length": last_windows - first_windows + width,
            "undecided": undecided,
        }
        return _with_doc_key(passages, rows[first_windows], columns)

    is_duplicate = in_passage & seen_earlier
    bounds = run_bounds(is_duplicate, rows)
    is_duplicate_run = is_duplicate[bounds[:-1]]
    candidates = np.flatnonzero(
        in_passage & ~seen_earlier & passages["spread"].to_numpy()[rows]
    )
    windows = np.lib.stride_tricks.sliding_window_view(data, width)[candidates]
    return pa.concat_tables(
        [
            build_spans(
                bounds[:-1][is_duplicate_run],
                bounds[1:][is_duplicate_run] - 1,
                pa.nulls(is_duplicate_run.sum(), pa.binary()),
            ),
            build_spans(
                candidates,
                candidates,
                pack_binary(windows.ravel(), np.arange(len(candidates) + 1) * width),
            ),
        ]
    )


def _resolve_cross_bin_repeats(repeats: DataFrame) -> DataFrame:
    """Return the confirmed duplicate spans, plus undecided windows that an earlier document has in another bin.

    Windows are identified by a 96-bit hash. Each task first resolves its own bins, which leaves about one undecided
    row per task for a frequent window. Confirmed spans go through the same shuffle, keyed by document hash, because
    filtering them into a separate branch would compute every bin's merge twice.
    """
    columns = {
        "digest": F.xxhash64("undecided"),
        "check": F.hash("undecided"),
        "decided": F.isnull("undecided"),
    }
    spans = (
        repeats.withColumns(columns)
        .drop("undecided")
        .sortWithinPartitions("digest", "check", "doc_rank")
    )
    spans = spans.mapInArrow(_resolve_repeats_in_partition, spans.schema)
    spans = spans.withColumn("digest", F.expr("IF(decided, doc_hash, digest)"))
    min_doc_rank = F.min("doc_rank").over(Window.partitionBy("digest", "check"))
    return (
        spans.withColumn("first", min_doc_rank)
        .filter("decided OR doc_rank > first")
        .select(*DOC_KEY, "start", "length")
    )


def _resolve_repeats_in_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranks = batch["doc_rank"].to_numpy()
        bounds = run_bounds(batch["digest"].to_numpy(), batch["check"].to_numpy())
        seen_earlier = ranks > np.repeat(ranks[bounds[:-1]], np.diff(bounds))
        yield batch.set_column(
            batch.schema.get_field_index("decided"),
            "decided",
            pc.or_(batch["decided"], seen_earlier),
        )


def _remove_spans(block: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge the overlapping spans of each document in a block and remove them from its text."""
    block = block.sort_by("doc_hash")
    hashes, (data, offsets) = block["doc_hash"].to_numpy(), unpack_binary(block["text"])
    span_starts = (
        offsets[np.searchsorted(hashes, spans["doc_hash"].to_numpy())]
        + spans["start"].to_numpy()
    )
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, span_starts, np.int32(1))
    np.add.at(coverage_deltas, span_starts + spans["length"].to_numpy(), np.int32(-1))
    covered = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    is_boundary = np.append(run_start_mask(covered), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    starts = bounds[:-1][covered[bounds[:-1]]]
    ends = bounds[1:][covered[bounds[:-1]]]
    span_bounds = np.searchsorted(starts, offsets)
    shifts = offsets[offsets_to_row_indices(span_bounds)]
    removed = pa.StructArray.from_arrays(
        [starts - shifts, ends - shifts], ["start", "end"]
    )
    result = {
        "doc_id": block["doc_id"],
        "n_bytes": np.diff(offsets),
        "removed": pa.ListArray.from_arrays(span_bounds, removed),
        "kept": pack_binary(
            data[~covered], offsets - lengths_to_offsets(ends - starts)[span_bounds]
        ),
        "copies": block["copies"],
    }
    return pa.table(result)


def _with_doc_key(source: pa.Table, rows: np.ndarray, columns: dict) -> pa.Table:
    """Build a table from the document key of the given `rows` of `source`, followed by `columns`."""
    return pa.table({**{name: source[name].take(rows) for name in DOC_KEY}, **columns})
