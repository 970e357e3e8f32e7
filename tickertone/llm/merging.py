"""Byte-pair encoding (BPE) merges: the adjacent pair whose concatenation has the lowest rank merges first, leftmost on ties."""

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa

from tickertone.llm.arrays import pack_binary, unpack_binary

_NO_RANK = np.iinfo(np.int32).max

# Pieces up to this length are merged in a vectorized batch and cached. Longer ones are rare and merged individually.
_SHORT_PIECE_BYTES = 32
_MAX_CACHED_PIECES = 1 << 18


class BpeMerger:
    """Encodes pieces as token ids, with a bounded cache of recent pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged_ids = np.array([*merges.values(), _NO_RANK])
        self._whole_tokens = {
            token: rank.to_bytes(4, "little") for token, rank in ranks.items()
        }
        self._cache = dict(self._whole_tokens)

    def ids(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Return the token ids of each piece, packed as little-endian 32-bit integers."""
        if len(self._cache) > len(self._whole_tokens) + _MAX_CACHED_PIECES:
            self._cache = dict(self._whole_tokens)
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(
            map(self._cache.get, distinct_pieces), object, len(distinct_pieces)
        )
        is_cache_miss = pd.isna(ids)
        is_short = (
            np.diff(unpack_binary(dict_encoded.dictionary)[1]) <= _SHORT_PIECE_BYTES
        )

        short_indices = np.flatnonzero(is_cache_miss & is_short)
        ids[short_indices] = self._merge_side_by_side(
            dict_encoded.dictionary.take(short_indices)
        )
        self._cache.update(zip(distinct_pieces[short_indices], ids[short_indices]))
        for index in np.flatnonzero(is_cache_miss & ~is_short):
            ids[index] = self._merge_by_heap(distinct_pieces[index])
        return pa.array(ids, pa.binary()).take(dict_encoded.indices)

    def _merge_side_by_side(self, pieces: pa.BinaryArray) -> np.ndarray:
        """Merge pieces in vectorized batches, using one matrix per token count.

        After each merge, a piece moves to the batch with one fewer token.
        """
        data, offsets = unpack_binary(pieces)
        lengths = np.diff(offsets)
        ids = np.empty(len(pieces), object)
        piece_indices = np.empty(0, np.int64)
        tokens = np.empty(0, np.int64)
        for width in range(lengths.max(initial=0), 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            piece_indices = np.concatenate([piece_indices, new_indices])
            byte_tokens = self._byte_ids[
                data[offsets[new_indices, None] + np.arange(width)]
            ]
            tokens = np.vstack([tokens.reshape(-1, width), byte_tokens])

            merge_ranks = np.full(tokens.shape, _NO_RANK)
            pairs = tokens[:, :-1] << 32 | tokens[:, 1:]
            merge_ranks[:, :-1] = self._merged_ids[
                self._pairs.get_indexer(pairs.ravel())
            ].reshape(pairs.shape)
            rows = np.arange(len(piece_indices))
            best_cols = merge_ranks.argmin(axis=1)
            is_done = merge_ranks[rows, best_cols] == _NO_RANK
            packed_ids = pack_binary(
                tokens[is_done].astype("<i4").ravel(),
                np.arange(is_done.sum() + 1) * width,
            )
            ids[piece_indices[is_done]] = packed_ids.to_numpy(zero_copy_only=False)

            tokens[rows, best_cols] = merge_ranks[rows, best_cols]
            piece_indices = piece_indices[~is_done]
            tokens = tokens[
                ~is_done[:, None] & (np.arange(width) != best_cols[:, None] + 1)
            ]
        return ids

    def _merge_by_heap(self, piece: bytes) -> bytes:
        """Merge an n-byte piece in O(n log n), using a linked list of token offsets and a heap of candidate merges."""
        token_end = {start: start + 1 for start in range(len(piece))}
        token_start = {start + 1: start for start in range(len(piece))}
        merge_heap = []

        def push_candidate(boundary: int) -> None:
            if boundary in token_start and boundary in token_end:
                start = token_start[boundary]
                end = token_end[boundary]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(merge_heap, (rank, start, boundary, end))

        for boundary in range(1, len(piece)):
            push_candidate(boundary)
        while merge_heap:
            _, start, boundary, end = heapq.heappop(merge_heap)
            if token_end.get(start) == boundary and token_end.get(boundary) == end:
                del token_end[boundary], token_start[boundary]
                token_end[start], token_start[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return np.array(
            [self._ranks[piece[start:end]] for start, end in token_end.items()], "<i4"
        ).tobytes()
