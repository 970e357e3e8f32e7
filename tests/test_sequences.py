"""Tests for the vocabulary, shuffling and embedding steps that involve files or randomness."""

import numpy as np
import pytest

from tests.support.brute_force import group_by, select_columns
from tests.support.datasets import assert_same_rows, collect_dicts, table
from tickertone.plans import sequences, sequences_sql


def get_labelled_lines(dataset, *file_names: str) -> list[dict]:
    lines = dataset.sql(sequences_sql.SENTENCES_AND_LABELS)
    return [
        line
        for line in lines
        if line["file_name"] in file_names and line["status"] == "labelled"
    ]


def get_saved_token_ids(dataset, file_name: str) -> dict[str, int]:
    return {
        row["token"]: row["token_id"]
        for row in dataset["saved_vocab"]
        if row["file_name"] == file_name
    }


def get_sample_numbers_by_line(rows: list[dict]) -> list[int]:
    return [row["sample_no"] for row in sorted(rows, key=lambda row: row["line_id"])]


def test_training_sets_are_encoded_and_only_train_is_shuffled(spark, dataset):
    token_to_id = get_saved_token_ids(dataset, "token2id")
    label_to_id = get_saved_token_ids(dataset, "label2id")
    expected = [
        {
            "line_id": line["line_id"],
            "subset": {"train": "train", "dev": "validation"}[line["file_name"]],
            "token_ids": (
                [token_to_id.get(c, token_to_id["<UNK>"]) for c in line["sentence"]]
                + [token_to_id["<PAD>"]] * 300
            )[:300],
            "label_id": label_to_id[line["label"]],
        }
        for line in get_labelled_lines(dataset, "train", "dev")
        if line["label"] in label_to_id
    ]
    samples = collect_dicts(sequences.prepare_training_set(spark, dataset.folder))
    assert_same_rows(select_columns(samples, *expected[0]), expected)
    train_order, validation_order = (
        get_sample_numbers_by_line(group_by(samples, "subset")[subset,])
        for subset in ("train", "validation")
    )
    assert train_order != sorted(train_order) == list(range(1, len(train_order) + 1))
    assert validation_order == list(range(1, len(validation_order) + 1))


def test_train_validation_split_is_exact_permutation(spark, dataset):
    expected = select_columns(
        get_labelled_lines(dataset, "train"), "line_id", "sentence", "label"
    )
    samples = collect_dicts(sequences.split_train_validation(spark, dataset.folder))
    assert_same_rows(select_columns(samples, *expected[0]), expected)
    assert sorted(get_sample_numbers_by_line(samples)) == list(
        range(1, len(samples) + 1)
    )
    assert all(
        (row["subset"] == "train") == (row["sample_no"] <= len(samples) * 9 // 10)
        for row in samples
    )


def test_embedding_matrix_has_pretrained_zero_and_random_vectors(spark, dataset):
    lines = dataset.sql(sequences_sql.EMBEDDING_LINES)
    pretrained = {
        line["token"]: line["vector"] for line in lines if line["status"] == "ok"
    }
    matrix = collect_dicts(sequences.build_embedding_matrix(spark, dataset.folder))
    token_to_id = get_saved_token_ids(dataset, "token2id")
    assert sorted((row["token"], row["token_id"]) for row in matrix) == sorted(
        token_to_id.items()
    )

    rows_by_origin = group_by(matrix, "origin")
    vectors_by_origin = {
        origin: {row["token"]: row["vector"] for row in rows}
        for (origin,), rows in rows_by_origin.items()
    }
    assert vectors_by_origin["pretrained"] == {
        token: pretrained[token] for token in token_to_id.keys() & pretrained.keys()
    }
    assert vectors_by_origin["padding"] == {"<PAD>": [0.0] * 200}
    z_scores = np.array(list(vectors_by_origin["random"].values())) / 0.08
    tolerance = 4 / np.sqrt(z_scores.size)
    assert z_scores.shape[1] == 200 and len(np.unique(z_scores)) == z_scores.size
    assert abs(z_scores.mean()) < tolerance and abs(z_scores.std() - 1) < tolerance
    assert abs((np.abs(z_scores) < 1).mean() - 0.6827) < tolerance
    assert abs((z_scores[:, 1:] * z_scores[:, :-1]).mean()) < tolerance


def test_prepare_pipeline_encodes_train_dev_and_test_files(spark, dataset):
    token_to_id = get_saved_token_ids(dataset, "token2id")
    label_to_id = get_saved_token_ids(dataset, "label2id")
    pretrained_tokens = {
        line["token"]
        for line in dataset.sql(sequences_sql.EMBEDDING_LINES)
        if line["status"] == "ok"
    }
    expected = []
    for line in dataset.sql(sequences_sql.SENTENCES_AND_LABELS):
        label_id = (
            None if line["file_name"] == "test" else label_to_id.get(line["label"])
        )
        if line["sentence"] and (line["file_name"] == "test" or label_id is not None):
            tokens = [
                token if token in token_to_id else "<UNK>"
                for token in line["sentence"][:400]
            ]
            row = {
                "token_ids": [
                    token_to_id[token] for token in (tokens + ["<PAD>"] * 400)[:400]
                ],
                "label_id": label_id,
            }
            row.update(line_id=line["line_id"], file_name=line["file_name"])
            expected.append(
                {
                    **row,
                    "n_pretrained": sum(token in pretrained_tokens for token in tokens),
                }
            )
    assert_same_rows(
        sequences.run_prepare_with_options(spark, dataset.folder), expected
    )
