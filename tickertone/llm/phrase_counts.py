"""Exact counts of all frequent phrases, computed from one FM-index per corpus shard.

Nearly all of a shard's phrases are globally rare, and materialising them as strings would shuffle many times the
size of the corpus. Each shard therefore enumerates its phrases in two passes. The first pass sums counts into hash
cells, at four bytes per phrase, to find the candidate cells that reach the minimum count. The second materialises
only the phrases in candidate cells and aggregates their exact counts per bucket.
Hash collisions can only increase a cell's count, so there are no false negatives.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    pack_binary,
    run_bounds,
    unpack_binary,
)
from tickertone.llm.documents import sanitize_text
from tickertone.llm.fm_index import SEPARATOR_ID, LEFT, FMIndex, PhraseLevel
from tickertone.runtime import get_target_parallelism

UNKNOWN_LANGUAGE = "und"

# Delimiters split a text into pieces that phrases cannot cross; spaces only separate words.
_PIECE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_SPACES = b" \t"
_IN_WORD, _SPACE, _PIECE_END = range(3)
_BYTE_CLASSES = bytes(
    _PIECE_END if byte in _PIECE_DELIMITERS else _SPACE if byte in _SPACES else _IN_WORD
    for byte in range(256)
)

# An entry packs a cell index within its bucket and a count. Counts saturate: _MAX_COUNT means "at least this many".
_CELL_BITS, _COUNT_BITS = 22, 10
_MAX_COUNT = (1 << _COUNT_BITS) - 1

# Partition sizing: approximate bytes of text per bucket for a single phrase length, and shards per task.
_TEXT_BYTES_PER_BUCKET = 24 << 20
_SHARDS_PER_TASK = 4

_SHARDS_SCHEMA = (
    "shard bigint, lang string, vocabulary binary, before binary, after binary"
)
_ENTRIES_SCHEMA = "bucket bigint, shard bigint, entries binary"
_CANDIDATE_CELLS_SCHEMA = "shard bigint, bucket bigint, cells binary"
_PARTIAL_COUNTS_SCHEMA = "bucket bigint, lang string, phrases string, counts binary"
_COUNTS_SCHEMA = "lang string, phrase string, count bigint"


def count_phrases(
    docs: DataFrame, max_words: int = 4, min_count: int = 30, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Count, per language, the phrases of up to `max_words` words that occur at least `min_count` times.

    Returns `lang`, `phrase` and `count`, including overlapping occurrences. ASCII letters are lowercased. Phrases
    never cross `.,;:!?` or line breaks. Words are split on spaces and tabs, and joined with single spaces in the
    output. The empty phrase holds the total word count. Each shard contains about `shard_bytes` of whole texts; the
    shard size does not affect the result.

    A null text is treated as empty, and a null language as `und`. Duplicate rows are each counted. Other columns are
    ignored, and empty input returns no rows.
    """
    if max_words < 1:
        raise ValueError("a phrase has at least one word")
    lang = F.when(F.isnull("lang"), UNKNOWN_LANGUAGE).otherwise(sanitize_text("lang"))
    texts = docs.select(lang.alias("lang"), sanitize_text().alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = get_target_parallelism(docs.sparkSession)
    n_buckets = max(n_tasks, math.ceil(n_bytes * max_words / _TEXT_BYTES_PER_BUCKET))
    options = {"max_words": max_words, "n_buckets": n_buckets}

    # Sort so that a retried task builds identical shards. Both passes reuse the same shuffle output.
    indexed = texts.sortWithinPartitions("lang", "text").mapInArrow(
        partial(_build_shard_indexes, max_words, shard_bytes), _SHARDS_SCHEMA
    )
    shards = indexed.repartition(
        max(n_tasks, math.ceil(n_bytes / shard_bytes / _SHARDS_PER_TASK)), "shard"
    )
    entries = shards.mapInArrow(partial(_entries, **options), _ENTRIES_SCHEMA)
    buckets = entries.repartition(n_buckets, "bucket").groupBy("bucket")
    candidate_cells = buckets.applyInArrow(
        lambda group: _find_candidate_cells(group, min_count), _CANDIDATE_CELLS_SCHEMA
    )
    cogrouped = shards.groupBy("shard").cogroup(candidate_cells.groupBy("shard"))
    partial_counts = cogrouped.applyInArrow(
        lambda shard, cells: _count_candidate_phrases(shard, cells, **options),
        _PARTIAL_COUNTS_SCHEMA,
    )
    by_language = partial_counts.repartition(n_buckets, "bucket").groupBy(
        "bucket", "lang"
    )
    return by_language.applyInArrow(
        lambda group: _aggregate_frequent_phrases(group, min_count), _COUNTS_SCHEMA
    )


def _build_shard_indexes(
    max_words: int, shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition's texts, which must be sorted by language, into shards and yield their compressed indexes."""
    for shard_number, ((lang, _), chunks) in enumerate(
        groupby(_split_into_shards(batches, shard_bytes), itemgetter(0))
    ):
        word_ids, vocabulary = _encode_word_ids(
            pc.ascii_lower(pa.chunked_array(chunk for _, chunk in chunks))
        )
        index = FMIndex.build(word_ids, max_words)
        # Byte shuffle: storing bytes of the same significance together improves compression.
        buffers = [
            b"\n".join(vocabulary),
            *(side.view(np.uint8).reshape(-1, 4).T.tobytes() for side in index),
        ]
        values = [
            TaskContext.get().partitionId() << 32 | shard_number,
            lang,
            *(zstandard.compress(buf, 1) for buf in buffers),
        ]
        yield pa.record_batch(
            [[value] for value in values],
            ["shard", "lang", "vocabulary", "before", "after"],
        )


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    """Yield chunks of consecutive texts, keyed by language and shard number within that language."""
    lang, n_bytes = None, 0
    for batch in batches:
        for lang_start, lang_end in pairwise(
            run_bounds(batch["lang"].dictionary_encode().indices.to_numpy())
        ):
            if batch["lang"][lang_start].as_py() != lang:
                lang, n_bytes = batch["lang"][lang_start].as_py(), 0
            texts = batch["text"][lang_start:lang_end]
            offsets = n_bytes + lengths_to_offsets(
                pc.binary_length(texts).to_numpy() + 1
            )
            shard_numbers, n_bytes = offsets[:-1] // shard_bytes, offsets[-1]
            yield from (
                ((lang, shard_numbers[start]), texts[start:stop])
                for start, stop in pairwise(run_bounds(shard_numbers))
            )


def _encode_word_ids(texts: pa.ChunkedArray) -> tuple[np.ndarray, list[bytes]]:
    """Return the texts as one sequence of word ids with a separator after each piece, and the vocabulary by id."""
    data, text_bounds = unpack_binary(texts)
    content = np.insert(data, text_bounds, ord("\n")).tobytes()
    byte_classes = np.frombuffer(content.translate(_BYTE_CLASSES), np.uint8)
    starts, ends = (
        np.flatnonzero(np.diff(byte_classes == _IN_WORD)).reshape(-1, 2).T + 1
    )
    word_bytes = np.frombuffer(
        content.translate(None, _PIECE_DELIMITERS + _SPACES), np.uint8
    )
    words = pack_binary(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    separator_positions = np.searchsorted(
        starts, np.flatnonzero(byte_classes == _PIECE_END)
    )
    word_ids = np.insert(
        words.indices.to_numpy() + 1,
        separator_positions[run_bounds(separator_positions)[:-1]],
        SEPARATOR_ID,
    )
    return word_ids.astype("<i4"), [
        b"",
        *words.dictionary.to_numpy(zero_copy_only=False),
    ]


def _enumerate_phrases(
    shard: dict, max_words: int, n_buckets: int
) -> tuple[list[bytes], Iterator[tuple[PhraseLevel, np.ndarray]]]:
    """Return a shard's vocabulary, and its phrases of each length with their cell ids (unique across buckets)."""
    vocabulary, *sides = (
        zstandard.decompress(shard[name]) for name in ("vocabulary", "before", "after")
    )
    index = FMIndex(
        *(
            np.frombuffer(side, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel()
            for side in sides
        )
    )
    words = vocabulary.split(b"\n")
    lang_hash = xxhash.xxh3_64_intdigest(shard["lang"].encode())
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )

    def iter_levels_with_cells() -> Iterator[tuple[PhraseLevel, np.ndarray]]:
        hashes = np.array([lang_hash], np.uint64)
        for level in index.phrases(max_words):
            hashes = splitmix64(hashes[level.parents] + word_hashes[level.words])
            buckets = (hashes >> 32) * n_buckets >> 32
            yield level, (buckets << _CELL_BITS | hashes & (1 << _CELL_BITS) - 1).view(
                np.int64
            )

    return words, iter_levels_with_cells()


def _entries(
    batches: Iterable[pa.RecordBatch], max_words: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per shard and bucket, containing the shard's packed (cell, count) entries for that bucket."""
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            _, levels = _enumerate_phrases(shard, max_words, n_buckets)
            entries = np.hstack(
                [
                    cells << _COUNT_BITS | level.counts.clip(0, _MAX_COUNT)
                    for level, cells in levels
                ]
            )
            entries.sort()
            bounds = run_bounds(entries >> 32)
            buckets = entries[bounds[:-1]] >> 32
            packed_entries = pack_binary(entries.astype(np.uint32), bounds)
            yield pa.record_batch(
                {
                    "bucket": buckets,
                    "shard": np.full_like(buckets, shard["shard"]),
                    "entries": packed_entries,
                }
            )


def _find_candidate_cells(bucket_entries: pa.Table, min_count: int) -> pa.Table:
    """Sum a bucket's entries by cell and return, per shard, the cells that may contain a frequent phrase."""
    entries, bounds = unpack_binary(bucket_entries["entries"], np.uint32)
    cells = entries >> _COUNT_BITS
    counts = entries & _MAX_COUNT
    is_candidate = np.bincount(cells, counts) >= min_count
    is_candidate[cells[counts == _MAX_COUNT]] = True
    candidate_indices = np.flatnonzero(is_candidate[cells])
    bounds = np.searchsorted(candidate_indices, bounds)
    candidate_cells = bucket_entries.select(["shard", "bucket"]).append_column(
        "cells", pack_binary(cells[candidate_indices], bounds)
    )
    return candidate_cells.filter(np.diff(bounds) > 0)


def _count_candidate_phrases(
    shards: pa.Table, candidate_cells: pa.Table, max_words: int, n_buckets: int
) -> pa.Table:
    """Return one shard's counts of the phrases in candidate cells and its total word count, one row per bucket."""
    (shard,) = shards.to_pylist()
    cells, bounds = unpack_binary(candidate_cells["cells"], np.uint32)
    candidate_cell_ids = pa.array(
        np.repeat(candidate_cells["bucket"].to_numpy(), np.diff(bounds)) << _CELL_BITS
        | cells,
        pa.int64(),
    )
    words, levels = _enumerate_phrases(shard, max_words, n_buckets)
    vocabulary = pa.array(words, pa.string())
    seen_levels = []
    level_results = []
    for level, level_cells in levels:
        seen_levels.append(level)
        phrase_indices = np.flatnonzero(
            pc.is_in(level_cells, candidate_cell_ids).to_numpy(zero_copy_only=False)
        )
        level_phrases = pc.binary_join_element_wise(
            *map(vocabulary.take, _reconstruct_word_ids(seen_levels, phrase_indices)),
            " ",
        )
        level_results.append(
            (
                level_phrases,
                level.counts[phrase_indices],
                level_cells[phrase_indices] >> _CELL_BITS,
            )
        )
    phrases, counts, buckets = zip(
        *level_results, (pa.array([""]), seen_levels[0].counts.sum(), 0)
    )

    order = np.argsort(buckets := np.hstack(buckets), kind="stable")
    bounds = run_bounds(buckets[order])
    joined_phrases = pc.binary_join(
        pa.ListArray.from_arrays(bounds, pa.concat_arrays(phrases).take(order)), "\n"
    )
    columns = {
        "bucket": buckets[order[bounds[:-1]]],
        "lang": pa.repeat(shard["lang"], len(joined_phrases)),
        "phrases": joined_phrases,
    }
    return pa.table(
        {
            **columns,
            "counts": pack_binary(np.hstack(counts)[order].astype(np.uint32), bounds),
        }
    )


def _aggregate_frequent_phrases(partial_counts: pa.Table, min_count: int) -> pa.Table:
    """Sum the per-shard phrase counts for one bucket and language, keeping totals of at least `min_count`."""
    phrases = (
        pc.list_flatten(pc.split_pattern(partial_counts["phrases"], "\n"))
        .combine_chunks()
        .dictionary_encode()
    )
    totals = np.zeros(len(phrases.dictionary), np.int64)
    np.add.at(
        totals,
        phrases.indices.to_numpy(),
        unpack_binary(partial_counts["counts"], np.uint32)[0].astype(np.int64),
    )
    frequent_indices = np.flatnonzero(totals >= min_count)
    lang = pa.repeat(partial_counts["lang"][0], len(frequent_indices))
    return pa.table(
        {
            "lang": lang,
            "phrase": phrases.dictionary.take(frequent_indices),
            "count": totals[frequent_indices],
        }
    )


def _reconstruct_word_ids(
    levels: list[PhraseLevel], phrase_indices: np.ndarray
) -> list[np.ndarray]:
    """Return the word ids, from left to right, of the phrases at `phrase_indices` in the last level."""
    if not levels:
        return []
    *parent_levels, level = levels
    parent_words = _reconstruct_word_ids(parent_levels, level.parents[phrase_indices])
    return (
        [level.words[phrase_indices], *parent_words]
        if level.side == LEFT
        else [*parent_words, level.words[phrase_indices]]
    )
