import os.path
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    replace_random_words,
    get_executed_plan,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    sha256,
)
from tickertone.llm import bwt, queries
from tickertone.llm.substrings import remove_repeated_substrings

SHARDS_STRATEGY = st.lists(
    st.lists(st.sampled_from([0, 97, 255]), min_size=1, max_size=40).map(bytes),
    min_size=1,
    max_size=4,
)


@settings(deadline=None, max_examples=300)
@given(SHARDS_STRATEGY, st.integers(1, 60), st.integers(1, 7))
def test_merge_transforms_returns_sorted_order_and_lcp_array(shards, depth, stride):
    transforms = [
        bwt.transform(np.frombuffer(shard, np.uint8), depth) for shard in shards
    ]
    rotations = [
        (shard * (depth + 1))[start : start + depth]
        for shard, (_, order) in zip(shards, transforms)
        for start in order
    ]
    interleave, lcp = bwt.merge_transforms(
        [symbols for symbols, _ in transforms], depth, stride
    )

    merged = [rotations[row] for row in interleave]
    assert sorted(interleave) == list(range(len(rotations))) and merged == sorted(
        rotations
    )
    exact_lcp = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]
    assert list(lcp) == [
        length if length == depth else length - length % stride for length in exact_lcp
    ]


def test_removes_only_full_windows_from_later_documents(spark):
    rows = [
        (3, "xxabcdeyyabcdz"),
        (1, "abcde abcde"),
        (2, "abc"),
        (4, "de"),
        (5, "éab"),
        (6, "©abcd"),
    ]
    assert to_multiset(
        remove_repeated_substrings(create_documents_df(spark, rows), min_bytes=4)
    ) == to_multiset(
        [
            (1, 11, [], b"abcde abcde"),
            (2, 3, [], b"abc"),
            (3, 14, [(2, 7), (9, 13)], b"xxyyz"),
            (4, 2, [], b"de"),
            (5, 4, [], "éab".encode()),
            (6, 6, [(2, 6)], "©".encode()),
        ]
    )


def test_handles_edge_cases_duplicates_and_passage_spanning_many_bins(spark):
    passage = generate_text("passage", 60)
    original = generate_text("original", 120)
    rows = [
        *make_edge_case_documents(),
        *(
            (
                5000 - n,
                f"{generate_text(n, 3)} {passage[n % 7 :]} {generate_text(n % 150, 9)}",
            )
            for n in range(600)
        ),
        *((6000 + n, replace_random_words(original, n % 200, 2)) for n in range(300)),
        *((7000 + n, "ab" * (20 + 3000 * n)) for n in range(3)),
        *((8000 + n, f"{n}{generate_text('edge', 20)[:n]}{n}") for n in range(44, 54)),
    ]
    assert to_multiset(
        remove_repeated_substrings(create_documents_df(spark, rows))
    ) == to_multiset(brute_force.find_repeated_substrings(rows, 50))


@pytest.mark.parametrize("width", [1, 13])
def test_two_letter_alphabet_with_frequent_anchors_matches_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (rng.randrange(60), "".join(rng.choices("ab", k=rng.randrange(900))))
        for _ in range(80)
    ]
    result_df = remove_repeated_substrings(create_documents_df(spark, rows), width)
    assert to_multiset(result_df) == to_multiset(
        brute_force.find_repeated_substrings(rows, width)
    )


def test_handles_empty_input_and_null_text_and_rejects_zero_min_bytes(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).collect() == []
    assert to_multiset(
        remove_repeated_substrings(create_documents_df(spark, [(1, None)]))
    ) == to_multiset([(1, 0, [], b"")])
    with pytest.raises(ValueError):
        remove_repeated_substrings(create_documents_df(spark, []), 0)


def test_report_matches_brute_force_and_scans_input_once(spark, corpus, corpus_dir):
    report_df = queries.repeated_substrings(spark, corpus_dir)
    assert to_multiset(report_df) == to_multiset(
        (doc_id, size, size - len(retained_bytes), len(spans), sha256(retained_bytes))
        for doc_id, size, spans, retained_bytes in brute_force.find_repeated_substrings(
            corpus, 50
        )
    )
    assert get_executed_plan(report_df).count("FileScan") == 1
