"""Byte-level BPE encoding and decoding of text columns. Neither requires a shuffle."""

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.llm.arrays import (
    BatchFunction,
    map_texts,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from tickertone.llm.documents import with_document_key
from tickertone.llm.merging import BpeMerger
from tickertone.llm.pretokenizer import Pretokenizer

# The vocabulary is broadcast to every executor, so its file size and token ids are capped.
_MAX_FILE_BYTES = 32 << 20
_MAX_ID = 1 << 22

_DECODE_BATCH_ROWS = 512

_OUTPUT_TYPES = {
    "ids": "array<int>",
    "offsets": "array<int>",
    "packed_ids": "binary",
    "decoded": "binary",
}


class Tokenizer:
    """A BPE tokenizer loaded from a rank file. Each line holds a Base64-encoded token and its rank, which is its id.

    Special tokens are not supported: their strings are encoded as ordinary text.
    """

    def __init__(self, spark: SparkSession, rank_file: str | Path):
        path = Path(rank_file)
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        lines = filter(None, map(bytes.split, path.read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(f"{path} lacks a token for a single byte")
        if len({rank for rank in ranks.values() if 0 <= rank < _MAX_ID}) < len(ranks):
            raise ValueError(
                f"the ranks of {path} must differ and lie between 0 and {_MAX_ID}"
            )
        self._ranks = spark.sparkContext.broadcast(ranks)

    def encode(
        self, docs_df: DataFrame, outputs: Sequence[str] = ("ids", "offsets")
    ) -> DataFrame:
        """Tokenize documents and return `doc_id` plus the requested `outputs`, using one Python process per task.

        The available outputs are `ids`, the token ids; `offsets`, the UTF-8 byte offset at which each token starts;
        `packed_ids`, the ids as little-endian uint32 values for trainers to memory-map; and `decoded`, the bytes
        obtained by decoding the ids.

        Null or empty texts produce no tokens, and long texts are never truncated. Each row is encoded independently,
        including duplicates and rows with a null id. Other columns are ignored, and empty input gives empty output.
        """
        broadcast_ranks = self._ranks
        pretokenizer = Pretokenizer.build()
        result_type = (
            f"struct<{', '.join(f'{name}: {_OUTPUT_TYPES[name]}' for name in outputs)}>"
        )
        tokens = map_texts(
            F.col("text"),
            lambda: _make_encoder(broadcast_ranks.value, pretokenizer, outputs),
            result_type,
        )
        return (
            with_document_key(docs_df)
            .select("doc_id", tokens.alias("tokens"))
            .select("doc_id", "tokens.*")
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids, or any slice of one, to bytes. Null gives empty bytes; an unknown id raises."""
        broadcast_ranks = self._ranks

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = _tokens_by_id(broadcast_ranks.value)
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                    yield _decode(batch[start : start + _DECODE_BATCH_ROWS], vocabulary)

        return decode(ids)


def _make_encoder(
    ranks: dict[bytes, int], pretokenizer: Pretokenizer, outputs: Sequence[str]
) -> BatchFunction:
    merger = BpeMerger(ranks)
    vocabulary = _tokens_by_id(ranks)
    token_lengths = np.diff(unpack_binary(vocabulary)[1])

    def encode(texts: pa.Array) -> pa.Array:
        data, text_bounds = unpack_binary(texts)
        piece_bounds = pretokenizer.piece_bounds(data, text_bounds)
        ids, piece_id_bounds = unpack_binary(
            merger.ids(pack_binary(data, piece_bounds)), np.int32
        )
        id_bounds = piece_id_bounds[np.searchsorted(piece_bounds, text_bounds)]
        token_starts = lengths_to_offsets(token_lengths[ids])[:-1] - np.repeat(
            text_bounds[:-1], np.diff(id_bounds)
        )
        id_lists = pa.ListArray.from_arrays(id_bounds, ids)
        columns = {
            "ids": id_lists,
            "offsets": pa.ListArray.from_arrays(
                id_bounds, token_starts.astype(np.int32)
            ),
            "packed_ids": pack_binary(ids, id_bounds),
            "decoded": _decode(id_lists, vocabulary) if "decoded" in outputs else None,
        }
        return pa.StructArray.from_arrays([columns[name] for name in outputs], outputs)

    return encode


def _decode(id_lists: pa.ListArray, vocabulary: pa.BinaryArray) -> pa.BinaryArray:
    tokens = vocabulary.take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError("an id is not in the vocabulary")
    data, token_bounds = unpack_binary(tokens)
    return pack_binary(
        data,
        token_bounds[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.BinaryArray:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
