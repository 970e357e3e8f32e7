import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    replace_random_words,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
)
from tickertone.llm import queries, queries_sql, regions, voronoi
from tickertone.llm.jaccard import jaccard_join, remove_near_duplicates
from tickertone.llm.shingles import SimilarityConfig, jaccard_distances

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 11), min_size=1), min_size=2, max_size=60
)


def to_sorted_arrays(sets):
    return [np.array(sorted(members), np.uint64) for members in sets]


@settings(deadline=None)
@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(9, 10)]),
)
def test_each_similar_pair_is_in_exactly_one_region_for_any_pivots(
    sets, pivots, threshold
):
    similarity = SimilarityConfig(1, threshold)
    home_regions, membership = voronoi.assign_regions(
        jaccard_distances(to_sorted_arrays(pivots), to_sorted_arrays(sets)),
        similarity.radius,
    )
    adjacency = voronoi.find_links(to_sorted_arrays(sets), similarity)
    for i, j in zip(*np.triu_indices(len(sets), 1)):
        is_similar = len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])
        assert adjacency[i, j] == is_similar
        assert (
            not is_similar
            or sum(
                membership[region, i] & membership[region, j]
                for region in {home_regions[i], home_regions[j]}
            )
            == 1
        )


def make_near_duplicate_groups(n_groups):
    """Generate groups of three edited versions of a text, which may or may not meet the similarity threshold."""
    originals = [generate_text(f"family {n}", 100) for n in range(n_groups)]
    return [
        (3 * n + k, replace_random_words(text, 3 * n + k, k + n % 2))
        for n, text in enumerate(originals)
        for k in range(3)
    ]


def test_pivots_partition_batch_into_near_duplicate_groups(monkeypatch):
    similarity = SimilarityConfig(5, Fraction(4, 5))
    original_links = SimilarityConfig.links
    region_sizes = []
    sets = similarity.sets(
        pa.chunked_array([[text for _, text in make_near_duplicate_groups(150)]])
    )
    python_sets = [set(members.tolist()) for members in sets]
    expected = np.array(
        [
            [5 * len(left & right) >= 4 * len(left | right) for right in python_sets]
            for left in python_sets
        ]
    )
    monkeypatch.setattr(
        SimilarityConfig,
        "links",
        lambda self, region: region_sizes.append(len(region))
        or original_links(self, region),
    )
    assert np.triu(expected, 1).any()
    assert np.array_equal(
        np.triu(voronoi.find_links(sets, similarity), 1), np.triu(expected, 1)
    )
    assert max(region_sizes) == 3


@pytest.mark.parametrize("task_load, packed_share", [(512, 1 / 16), (6, 1 / 2)])
def test_finds_all_similar_pairs_even_when_batches_overflow(
    spark, monkeypatch, task_load, packed_share
):
    monkeypatch.setattr(regions, "_PACKED_SHARE", packed_share)
    rows = make_near_duplicate_groups(150)
    assert to_multiset(
        jaccard_join(create_documents_df(spark, rows), task_load=task_load)
    ) == to_multiset(brute_force.jaccard_join(rows, 5, 0.8))


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = generate_text("chain", 23).split()
    rows = [
        (5, " ".join(words[:20])),
        (4, "\t\n".join(words[:17])),
        (3, " ".join(words[:23])),
        (2, " ".join(words[:14])),
        (6, "Ab C"),
        (7, "aB\r\nc "),
        (8, "É"),
        (9, "é"),
    ]
    assert to_multiset(
        jaccard_join(create_documents_df(spark, rows), words=1, threshold=0.85)
    ) == to_multiset(
        [(5, 20, 3, 2), (4, 17, 3, 1), (3, 23, 3, 1), (2, 14, 2, 0)]
        + [(6, 2, 6, 1), (7, 2, 6, 1), (8, 1, 8, 0), (9, 1, 9, 0)]
    )


def make_dense_clusters():
    """Generate two near-duplicate clusters: a tight one with a few outliers, and a looser one."""
    tight_text = generate_text("tight", 400)
    loose_text = generate_text("loose", 100)
    return [
        *(
            (1000 + n, replace_random_words(tight_text, n % 50, 1 + 7 * (n % 50 > 39)))
            for n in range(70)
        ),
        *(
            (2000 + n, replace_random_words(loose_text, n, 1 + n % 3))
            for n in range(50)
        ),
    ]


def test_oversized_regions_are_split_and_tiled_without_double_counting(spark):
    words = generate_text("drifting", 700).split()
    rows = [
        *make_edge_case_documents(),
        *make_dense_clusters(),
        *(
            (3999 - n, " ".join(words[3 * n : 3 * n + 60]))
            for n in range(200)
            if not 100 <= n < 103
        ),
        *((4000 + n, ["a b", "a b c", "A b", "a b c d e"][n % 4]) for n in range(8)),
    ]
    assert to_multiset(
        jaccard_join(create_documents_df(spark, rows), task_load=12)
    ) == to_multiset(brute_force.jaccard_join(rows, 5, 0.8))


def make_overlapping_documents(n_texts):
    """Generate texts of three passages from a shared pool, so they overlap transitively but are not near duplicates."""
    rng = random.Random(n_texts)
    passage_seeds = range(n_texts // 2)
    return [
        (n, " ".join(generate_text(seed, 40) for seed in rng.sample(passage_seeds, 3)))
        for n in range(n_texts)
    ]


def test_replication_is_bounded_for_overlapping_dissimilar_documents(
    spark, monkeypatch
):
    rows = make_overlapping_documents(600)
    rows += [
        (1000 + n, replace_random_words(rows[n % 30][1], n, 1 + n % 3))
        for n in range(90)
    ]
    rows += [
        (2000 + n, f"{rows[50][1]} {generate_text(f'ending {n}', 1)}")
        for n in range(60)
    ] + rows[:10]
    original_tiles = regions._tiles
    replica_counts = []

    def tiles_spy(*args):
        replicated_df = original_tiles(*args)
        replica_counts.append(replicated_df.count())
        return replicated_df

    monkeypatch.setattr(regions, "_tiles", tiles_spy)
    assert to_multiset(
        jaccard_join(create_documents_df(spark, rows), task_load=12)
    ) == to_multiset(brute_force.jaccard_join(rows, 5, 0.8))
    assert len(rows) < sum(replica_counts) < 12 * len(rows)


def test_dense_cluster_deduplication_matches_brute_force_without_broadcast(
    spark, nothing_fits
):
    expected_ids = {
        component_id
        for _, _, component_id, _ in brute_force.jaccard_join(
            make_dense_clusters(), 5, 0.8
        )
    }
    assert to_multiset(
        remove_near_duplicates(
            create_documents_df(spark, make_dense_clusters()), task_load=12
        ).select("doc_id")
    ) == to_multiset(zip(expected_ids))


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text("kept", 200)
    rows = [
        (7, replace_random_words(text, 1, 1)),
        (3, text),
        (3, text),
        (None, text),
        (3, "other"),
        (8, None),
        (9, ""),
        (None, "z"),
    ]
    docs = create_documents_df(spark, rows)
    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_multiset(deduped_df) == to_multiset(
        create_documents_df(
            spark, [(3, text), (3, "other"), (8, None), (9, ""), (None, "z")]
        )
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        jaccard_join(create_documents_df(spark, []), threshold=0)


def test_report_matches_sql_and_brute_force(spark, corpus_dir, corpus):
    report = to_multiset(queries.near_duplicate_groups(spark, corpus_dir))
    assert report == to_multiset(
        run_duckdb_query(queries_sql.NEAR_DUPLICATE_GROUPS, corpus_dir)
    )
    assert report == to_multiset(brute_force.jaccard_join(corpus, 4, 0.85))
