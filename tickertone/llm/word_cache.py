"""Encode texts with a `tokenizers` tokenizer, caching token ids per word to avoid repeated tokenization."""

import string
from array import array
from collections.abc import Callable
from itertools import chain, product
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickertone.llm.arrays import lengths_to_offsets, pack_binary, unpack_binary

_SPACES = " \t\n\x0b\x0c\r"
_ACCENTED_LETTERS = "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_LATIN_LETTERS = string.ascii_letters + _ACCENTED_LETTERS

# Byte classes. In UTF-8, an accented letter is a lead byte followed by a continuation (tail) byte.
_OTHER, _SPACE, _LETTER, _LEAD, _TAIL, _MARK = range(6)

# Small enough that a batch's token objects are freed before the garbage collector scans them.
_WORD_BATCH_SIZE = 512


class WordCache:
    """Cache of `encode` results per word, held in arrays of at most `max_bytes`. Evicts the least-used words first."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], max_bytes: int = 16 << 20
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._words = self._codes = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int64)

    @property
    def n_bytes(self) -> int:
        return self._words.nbytes + self._codes.nbytes + self._uses.nbytes

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the encoding of each word, computing and caching it on a cache miss."""
        dict_encoded = words.dictionary_encode()
        cache_indices = self._places_of(dict_encoded.dictionary)
        self._uses[cache_indices] += np.bincount(dict_encoded.indices.to_numpy())
        encodings = (
            self._codes.take(cache_indices)
            .cast(pa.large_binary())
            .take(dict_encoded.indices)
        )
        while len(self._words) and self.n_bytes > self._max_bytes:
            retained = np.flatnonzero(self._uses > 1)
            self._words, self._codes, self._uses = (
                self._words.take(retained),
                self._codes.take(retained),
                self._uses[retained] // 2,
            )
        return encodings

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, inserting any that are missing. `words` must be distinct."""
        # Build the hash table on the batch, which has fewer words than the cache.
        batch_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._codes = pa.concat_arrays([self._codes, self._encode(new_words)])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        return cache_indices


class TextEncoder:
    """Produces the same ids as `tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Many tokenizers discard whitespace and encode each word independently, which `works_by_word` detects. For these,
    setting `by_word` produces identical ids several times faster.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._by_word = by_word
        self._cache = WordCache(self._ids_of_words)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenize = self._tokenizer.model.tokenize
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LATIN_LETTERS
        }
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Added tokens must not be split, and many tokenizers treat the underscore as a letter.
        self._marks = "".join(
            sorted(set(string.punctuation).difference("_", *self._added))
        )
        self._kinds = np.full(256, _OTHER, np.uint8)
        accented_bytes = list(_ACCENTED_LETTERS.encode())
        self._kinds[accented_bytes[::2]], self._kinds[accented_bytes[1::2]] = (
            _LEAD,
            _TAIL,
        )
        for byte_class, chars in (
            (_SPACE, _SPACES),
            (_LETTER, string.ascii_letters),
            (_MARK, self._marks),
        ):
            self._kinds[list(chars.encode())] = byte_class

    @property
    def vocabulary_size(self) -> int:
        return max(self._tokenizer.get_vocab().values()) + 1

    def works_by_word(self) -> bool:
        """Return whether per-word and whole-text encoding produce the same ids on a set of probe texts.

        The probes cover every added token, Latin letter pair, punctuation mark after a letter and whitespace character.
        """
        added_tokens = self._added
        punctuation = self._marks
        probes = [
            " ".join(first + second for second in _LATIN_LETTERS + punctuation)
            for first in _LATIN_LETTERS
        ]
        probes += map(
            "".join,
            product(
                ["", "The", "3", "'", *added_tokens],
                _SPACES + punctuation,
                ["", " ", "s", ".", *added_tokens],
            ),
        )
        texts = pa.array([*probes, *(f"in{token}side" for token in added_tokens)])
        return all(
            map(np.array_equal, self._encode_words(texts), self._encode_whole(texts))
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. `texts` must not contain nulls."""
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return unpack_binary(self._ids_of_texts(texts), np.uint32)

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = self._cut(texts)
        token_ids, token_offsets = unpack_binary(self._cache.look_up(words), np.uint32)
        return token_ids, token_offsets[first_word_indices]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split on whitespace and before punctuation that follows a letter. Return the words and per-text offsets."""
        data, text_offsets = unpack_binary(texts)
        byte_classes = np.frombuffer(data.tobytes().translate(self._kinds), np.uint8)
        in_word = byte_classes != _SPACE
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1], punct_indices = ~in_word[:-1], np.flatnonzero(
            byte_classes == _MARK
        )
        prev_class, second_prev_class = (
            byte_classes.take(punct_indices - lag, mode="clip") for lag in (1, 2)
        )
        is_boundary[punct_indices] |= (prev_class == _LETTER) | (
            (prev_class == _TAIL) & (second_prev_class == _LEAD)
        )
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & in_word)
        ends = (
            np.flatnonzero(in_word & (is_boundary[1:] | np.append(~in_word[1:], True)))
            + 1
        )
        word_bytes = np.frombuffer(
            data.tobytes().translate(None, _SPACES.encode()), np.uint8
        )
        return pack_binary(
            word_bytes, lengths_to_offsets(ends - starts)
        ), np.searchsorted(starts, text_offsets)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Return each word's packed token ids. Normalizing ASCII and accented words separately is much faster."""
        words = words.cast(pa.string())
        is_ascii = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        other_indices = np.flatnonzero(~is_ascii)
        is_latin = pc.match_substring_regex(
            words.take(other_indices), f"^[{_LATIN_LETTERS}]+$"
        ).to_numpy(zero_copy_only=False)
        groups = (
            np.flatnonzero(is_ascii),
            other_indices[is_latin],
            other_indices[~is_latin],
        )
        encoders = self._ids_of_letters, self._ids_of_letters, self._ids_of_texts
        encoded = pa.concat_arrays(
            encoder(words.take(group)).cast(pa.binary())
            for encoder, group in zip(encoders, groups)
        )
        return encoded.take(np.argsort(np.concatenate(groups), kind="stable"))

    def _ids_of_letters(self, words: pa.Array) -> pa.Array:
        """Encode words of Latin letters directly with the tokenizer's model, since they need no further splitting."""
        normalized_words = (
            "\0".join([*words.to_numpy(zero_copy_only=False), ""])
            .translate(self._spelling)
            .split("\0")[:-1]
        )
        token_ids, lengths = array("I"), array("q")
        for start in range(0, len(normalized_words), _WORD_BATCH_SIZE):
            tokens = list(
                map(self._tokenize, normalized_words[start : start + _WORD_BATCH_SIZE])
            )
            token_ids.extend(map(attrgetter("id"), chain.from_iterable(tokens)))
            lengths.extend(map(len, tokens))
        return pack_binary(np.array(token_ids), lengths_to_offsets(np.array(lengths)))

    def _ids_of_texts(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings],
            pa.large_binary(),
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        pieces = (
            [(normalized, None)]
            if pre_tokenizer is None
            else pre_tokenizer.pre_tokenize_str(normalized)
        )
        return "".join(piece for piece, _ in pieces)
