"""Tests that every query runs on empty input tables."""

import inspect

import pytest

from tests.support.datasets import Dataset
from tests.support.together import run_selected_queries
from tickertone.plans import (
    crawl,
    estimates,
    index,
    posts,
    scoring,
    sequences,
    streams,
    text,
    training,
)

QUERIES = [
    function
    for module in (
        crawl,
        estimates,
        index,
        posts,
        scoring,
        sequences,
        streams,
        text,
        training,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
]

# Queries that return rows even for empty input: one per special token, token unit or SVM cost value.
FIXED_ROW_COUNTS = {
    sequences.build_vocabularies: 3,
    sequences.build_embedding_matrix: 2,
    training.evaluate_saved_model: 2,
    training.svm_cost_sweep: 4,
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    special_tokens = [
        ("<PAD>", 0, "token2id"),
        ("<UNK>", 1, "token2id"),
        ("<PAD>", 0, "label2id"),
    ]
    empty_dataset = Dataset.write(
        tmp_path_factory.mktemp("empty"), {"saved_vocab": special_tokens}
    )
    return run_selected_queries(request, spark, empty_dataset)


@pytest.mark.parametrize("query", QUERIES)
def test_query_on_empty_tables(outcomes, query):
    assert len(outcomes[query].result()) == FIXED_ROW_COUNTS.get(query, 0)
