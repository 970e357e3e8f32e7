import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm.support import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tickertone.llm import queries, range_coder
from tickertone.llm.token_files import read_token_files, unpack_block, write_token_files
from tickertone.llm.word_cache import TextEncoder, WordCache

EDGE_CASE_FRAGMENTS = [
    *"aJZéÉßİΣ'.,!?<|>1½ \t\n\r\x0b\x1c\x85\xa0😀中",
    "'s",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += [
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING CARON}",
    "\N{COMBINING LONG SOLIDUS OVERLAY}",
]
EDGE_CASE_FRAGMENTS += [*'"$%&()*-/=_×÷©Ã…', "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def word_file():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(word_file):
    return Tokenizer.from_file(str(word_file))


@pytest.fixture(scope="module")
def by_word(word_file):
    return TextEncoder(word_file.read_text(), by_word=True)


def encode_packed_ids(tokenizer, text, end_id=2):
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id], "<u4"
    ).tobytes()


def bits_per_id(ids, vocabulary_size=50_000):
    encoded = range_coder.encode(ids, vocabulary_size)
    assert np.array_equal(range_coder.decode(encoded), ids)
    return 8 * len(encoded) / max(len(ids), 1)


@pytest.mark.parametrize("n_ids", [0, 1, 2, 1024, 1025, 30_001])
@pytest.mark.parametrize("vocabulary_size", [1, 3, range_coder.MAX_VOCABULARY])
def test_range_coder_round_trips_ids(n_ids, vocabulary_size):
    bits_per_id(
        np.random.default_rng(n_ids).integers(vocabulary_size, size=n_ids),
        vocabulary_size,
    )
    bits_per_id(np.full(n_ids, vocabulary_size - 1), vocabulary_size)


def test_each_context_order_compresses_patterns_of_that_order():
    rng, n_ids = np.random.default_rng(0), 300_000
    assert bits_per_id(rng.integers(16, size=n_ids) * 1000) < 4.4
    first = rng.integers(256, size=n_ids // 2)
    assert bits_per_id(np.column_stack([first, first + 256]).ravel()) < 4.9
    first, second = rng.integers(32, size=(2, n_ids // 3))
    assert (
        bits_per_id(
            np.column_stack([first, second + 32, 64 + 32 * first + second]).ravel()
        )
        < 4.8
    )


def test_carry_propagates_across_multiple_words():
    sums = np.array([5 << 32 | 0xFFFFFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 1 << 32, 0])
    assert range_coder._propagate_carries(sums).tolist() == [6, 0, 0, 0, 0]


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="not in the vocabulary"):
        range_coder.encode(np.array([1, 5]), 5)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
        ).map("".join),
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(by_word, library, texts):
    ids, offsets = by_word.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


def test_word_cache_respects_size_limit_and_retains_frequent_words():
    cache_misses = []

    def fake_encode(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([word * 2 for word in words.to_pylist()], pa.binary())

    cache = WordCache(fake_encode, max_bytes=2000)
    batches = [
        [b"the"] * 5 + generate_text(seed, 20).encode().split() for seed in range(30)
    ]
    for words in [*batches, [], [b"w" * 5000] * 3, [b"last"]]:
        assert cache.look_up(pa.array(words, pa.binary())).to_pylist() == [
            word * 2 for word in words
        ]
        assert cache.n_bytes <= 2000
    assert cache_misses.count(b"the") == 1


@pytest.mark.parametrize(
    "name, works_by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_cases_round_trip_in_order_with_small_blocks(
    spark, tmp_path, word_file, name, works_by_word
):
    tokenizer_path = word_file.with_name(name)
    output_dir = str(tmp_path / "tokens")
    assert TextEncoder(tokenizer_path.read_text()).works_by_word() == works_by_word
    rows = make_edge_case_documents() + [
        (n, generate_text(n, 20)) for n in range(40, 0, -1)
    ]
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    write_token_files(
        create_documents_df(spark, rows),
        output_dir,
        tokenizer_path,
        end_id=60_000,
        block_ids=500,
    )
    actual = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    expected = [
        (doc_id, encode_packed_ids(tokenizer, text, 60_000)) for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, bytes(row.packed_ids)) for row in actual
    ) == to_multiset(expected)
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.packed_ids) // 4 for row in actual[:-1]),
    ]
    assert [row.doc_id for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda n: (n is None, n)
    )


def test_detects_corrupt_block_and_still_reads_other_blocks(spark, tmp_path, word_file):
    output_dir = str(tmp_path / "tokens")
    corrupt_path = str(tmp_path / "damaged")
    write_token_files(
        create_documents_df(spark, [(n, generate_text(n, 30)) for n in range(6)]),
        output_dir,
        word_file,
        2,
        block_ids=1,
    )
    table = pq.read_table(output_dir).sort_by("first_doc_id")
    first_block, *other_blocks = table["block"].to_pylist()
    # Simulate corruption: flip a bit in each byte in turn, then truncate the block.
    for offset in range(len(first_block)):
        with pytest.raises(ValueError, match="damaged"):
            unpack_block(
                first_block[:offset]
                + bytes([first_block[offset] ^ 1])
                + first_block[offset + 1 :]
            )
    pq.write_table(
        table.drop_columns("block").append_column(
            "block", [[first_block[:-9], *other_blocks]]
        ),
        corrupt_path,
    )
    with pytest.raises(PySparkException, match="damaged"):
        read_token_files(spark, corrupt_path).collect()
    assert to_multiset(
        read_token_files(spark, corrupt_path, range(1, 4))
    ) == to_multiset(read_token_files(spark, output_dir).filter("doc_id IN (1, 2, 3)"))


def test_handles_empty_input(spark, tmp_path, word_file):
    write_token_files(
        create_documents_df(spark, []), str(tmp_path / "tokens"), word_file, 2
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_report_matches_reference_tokenizer(spark, corpus, corpus_dir, library):
    packed_ids_by_doc = {
        doc_id: encode_packed_ids(library, text) for doc_id, text in sorted(corpus)
    }
    start_offsets = accumulate(
        (len(packed_ids) // 4 for packed_ids in packed_ids_by_doc.values()), initial=0
    )
    expected = [
        (n, start, len(ids) // 4, zlib.crc32(ids))
        for (n, ids), start in zip(packed_ids_by_doc.items(), start_offsets)
    ]
    assert to_multiset(queries.stored_tokens(spark, corpus_dir)) == to_multiset(
        expected
    )
