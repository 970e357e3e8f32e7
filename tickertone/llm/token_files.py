"""Read and write compressed token id files in document order.

A folder contains one Parquet file per shard (a range of document ids), with one row per block. Each block holds whole
documents, is encoded with a fresh model and has its own checksums, so any task can read any block and corruption is
detected and limited to that block. The remaining columns form an index: `first_doc_id`, `last_doc_id`, `n_ids`, and
`offset`, the number of token ids preceding the block in its shard.

Block layout (little-endian): the magic bytes `TID1`, the document count and the CRC-32 of the uncompressed ids; one
`_DOCUMENT_DTYPE` record per document; the output of `range_coder.encode`; and the CRC-32 of all preceding bytes.
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm import range_coder
from tickertone.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    run_bounds,
    unpack_binary,
)
from tickertone.llm.documents import DOC_KEY, with_document_key
from tickertone.llm.word_cache import TextEncoder

_MAGIC = b"TID1"
_HEADER_FORMAT = "<4sII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_ids", "<u4")])

_BLOCKS_SCHEMA = "shard int, offset bigint, n_ids bigint, first_doc_id bigint, last_doc_id bigint, block binary"

# Blocks are already compressed. Small row groups keep files splittable and reader memory usage low.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled#block": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

# The tokenizer is broadcast to every executor, so its file size is capped.
_MAX_FILE_BYTES = 64 << 20
_TEXT_BATCH_BYTES = 4 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    shard_bytes: int = 128 << 20,
    block_ids: int = 1 << 22,
) -> None:
    """Tokenize documents using a `tokenizers` definition file and write the token ids to a new folder.

    No special tokens are added, except for `end_id` after each document. Each shard covers up to roughly `shard_bytes`
    of text, and a block is closed at the first document boundary where it has at least `block_ids` token ids.

    Null or empty texts produce only `end_id`, and long texts are never truncated. All rows are written, including
    duplicates, ordered by `doc_id` (nulls last) and then by text hash. Other columns are ignored. Empty input produces
    a folder with no blocks.
    """
    spark = docs.sparkSession
    path = Path(tokenizer_file)
    if path.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    tokenizer_json = path.read_text(encoding="utf-8")
    driver_encoder = TextEncoder(tokenizer_json)
    by_word = driver_encoder.works_by_word()
    vocabulary_size = max(driver_encoder.vocabulary_size, end_id + 1)
    if end_id < 0 or vocabulary_size > range_coder.MAX_VOCABULARY:
        raise ValueError(f"ids must lie from 0 to below {range_coder.MAX_VOCABULARY}")
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, offset = TaskContext.get().partitionId(), 0
        for records, token_ids in _group_into_blocks(
            _encode_batches(
                batches, TextEncoder(tokenizer_broadcast.value, by_word), end_id
            ),
            block_ids,
        ):
            doc_ids = records["doc_id"][records["has_id"]].tolist() or [None]
            index = {
                "offset": offset,
                "n_ids": len(token_ids),
                "first_doc_id": doc_ids[0],
                "last_doc_id": doc_ids[-1],
            }
            columns = {
                name: pa.array([value], pa.int64()) for name, value in index.items()
            }
            block = pack_block(records, token_ids, vocabulary_size)
            yield pa.record_batch(
                {"shard": pa.array([shard], pa.int32()), **columns, "block": [block]}
            )
            offset += len(token_ids)

    # Use the source partition id as a tiebreaker so that duplicate rows can be spread across shards.
    keyed_docs = (
        with_document_key(docs).drop("row").withColumn("origin", F.spark_partition_id())
    )
    range_keys = [*DOC_KEY, "origin"]
    n_bytes = (
        keyed_docs.agg(
            F.sum(F.octet_length("text") + _DOCUMENT_DTYPE.itemsize)
        ).first()[0]
        or 1
    )
    parallelism = spark.sparkContext.defaultParallelism
    shards = keyed_docs.repartitionByRange(
        parallelism * math.ceil(n_bytes / shard_bytes / parallelism), *range_keys
    )
    blocks = (
        shards.sortWithinPartitions(*DOC_KEY)
        .select("doc_id", "text")
        .mapInArrow(encode_shard, _BLOCKS_SCHEMA)
    )
    blocks.write.options(**_PARQUET_OPTIONS).parquet(folder)


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: range | None = None
) -> DataFrame:
    """Return each document's `doc_id`, `start` (its token offset across all files), `n_tokens` and `packed_ids`.

    Token ids, including the end id, are packed as little-endian unsigned 32-bit integers. If `doc_ids` is given, only
    blocks overlapping that range are read. A corrupt block fails the job.
    """
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(folder)
    # Safe to collect: there is one row per shard, i.e. per task of the write job.
    shard_sizes = (
        blocks.groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
        .toArrow()
        .sort_by("shard")
    )
    shard_offsets = pa.table(
        {
            "shard": shard_sizes["shard"],
            "base": lengths_to_offsets(shard_sizes["n_ids"].to_numpy())[:-1],
        }
    )
    if doc_ids is not None:
        if doc_ids.step != 1:
            raise ValueError("the ids must be consecutive")
        blocks = blocks.filter(
            (F.col("last_doc_id") >= doc_ids.start)
            & (F.col("first_doc_id") < doc_ids.stop)
        )
    blocks_with_base = blocks.join(
        F.broadcast(spark.createDataFrame(shard_offsets)), "shard"
    )
    blocks_with_start = blocks_with_base.selectExpr("base + offset AS start", "block")
    docs = blocks_with_start.mapInArrow(
        _read_blocks, "doc_id bigint, start bigint, n_tokens bigint, packed_ids binary"
    )
    return (
        docs
        if doc_ids is None
        else docs.filter(F.col("doc_id").between(doc_ids.start, doc_ids.stop - 1))
    )


def pack_block(
    records: np.ndarray, token_ids: np.ndarray, vocabulary_size: int
) -> bytes:
    """Serialize document records and their token ids into a compressed block."""
    header = struct.pack(
        _HEADER_FORMAT,
        _MAGIC,
        len(records),
        zlib.crc32(token_ids.astype("<u4", copy=False)),
    )
    body = header + records.tobytes() + range_coder.encode(token_ids, vocabulary_size)
    return body + struct.pack("<I", zlib.crc32(body))


def unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a block from `pack_block`, verifying checksums both before and after decoding."""
    body, checksum = block[:-4], block[-4:]
    if not body.startswith(_MAGIC) or struct.pack("<I", zlib.crc32(body)) != checksum:
        raise ValueError("a block of token ids is damaged")
    _, n_documents, ids_checksum = struct.unpack_from(_HEADER_FORMAT, body)
    records = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents, _HEADER_BYTES)
    token_ids = range_coder.decode(body[_HEADER_BYTES + records.nbytes :])
    if zlib.crc32(token_ids) != ids_checksum:
        raise ValueError("a block does not decode to the ids that were written")
    return records, token_ids


def _encode_batches(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield document records and token ids for a few megabytes of text at a time, without splitting documents."""
    for batch in batches:
        for start, end in pairwise(
            run_bounds(unpack_binary(batch["text"])[1][:-1] // _TEXT_BATCH_BYTES)
        ):
            doc_ids = batch["doc_id"][start:end]
            token_ids, offsets = encoder.encode(batch["text"][start:end])
            fields = (
                doc_ids.fill_null(0),
                doc_ids.is_valid().to_numpy(zero_copy_only=False),
                np.diff(offsets) + 1,
            )
            yield np.rec.fromarrays(fields, _DOCUMENT_DTYPE), np.insert(
                token_ids, offsets[1:], end_id
            )


def _group_into_blocks(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]], block_ids: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup documents into blocks, closing each once it reaches `block_ids` token ids. The last may be smaller."""
    records = np.empty(0, _DOCUMENT_DTYPE)
    token_ids = np.empty(0, np.uint32)
    for chunk_records, chunk_token_ids in chunks:
        records = np.concatenate([records, chunk_records])
        token_ids = np.concatenate([token_ids, chunk_token_ids])
        while len(token_ids) >= block_ids:
            end_offsets = np.cumsum(records["n_ids"], dtype=np.int64)
            last_index = np.searchsorted(end_offsets, block_ids)
            yield records[: last_index + 1], token_ids[: end_offsets[last_index]]
            records = records[last_index + 1 :]
            token_ids = token_ids[end_offsets[last_index] :]
    if len(records):
        yield records, token_ids


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, block in zip(batch["start"], batch["block"]):
            records, token_ids = unpack_block(block.as_py())
            offsets = lengths_to_offsets(records["n_ids"])
            doc_ids = pa.array(records["doc_id"].copy(), mask=~records["has_id"])
            columns = (
                doc_ids,
                start.as_py() + offsets[:-1],
                np.diff(offsets),
                pack_binary(token_ids, offsets),
            )
            yield pa.record_batch(
                list(columns), ["doc_id", "start", "n_tokens", "packed_ids"]
            )
