import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from tests.llm.support import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
)
from tickertone.llm import queries
from tickertone.llm.compression import CompressionClassifier


def create_labels_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, label int")
    )


@pytest.fixture(scope="module")
def report(spark, corpus_dir):
    return queries.quality_scores(spark, corpus_dir).collect()


def test_held_out_predictions_are_accurate_and_calibrated(
    report, corpus, quality_labels
):
    assert sorted(row.doc_id for row in report) == sorted(
        doc_id for doc_id, _ in corpus
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in report
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in report
    )
    held_out = [row for row in report if row.held_out and row.doc_id in quality_labels]
    scores, labels = np.array(
        [(row.score, quality_labels[row.doc_id]) for row in held_out]
    ).T
    assert ((scores >= 0.5) == labels).mean() >= 0.93
    assert (scores[labels == 1, None] > scores[labels == 0]).mean() >= 0.95
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_held_out_labels_do_not_leak_into_scores(
    spark, report, corpus_dir, quality_labels, tmp_path
):
    held_out = {row.doc_id for row in report if row.held_out}
    flipped_labels = [
        label ^ (doc_id in held_out) for doc_id, label in quality_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(quality_labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    shutil.copyfile(f"{corpus_dir}/documents.parquet", tmp_path / "documents.parquet")
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        report
    )


def test_scores_long_texts_without_truncation(spark, report, corpus, quality_labels):
    held_out = {row.doc_id for row in report if row.held_out}
    train_labels = [
        (doc_id, label)
        for doc_id, label in quality_labels.items()
        if doc_id not in held_out
    ]
    bad, good = (
        "\n".join(
            text for n, text in corpus if n in held_out and quality_labels.get(n) == k
        )
        for k in (0, 1)
    )
    rows = [
        (1, good * 4),
        (2, bad[:8000] + good),
        (3, bad * 20),
        (4, good[:8000] + bad * 20),
    ]
    scores = CompressionClassifier.fit(
        create_documents_df(spark, corpus), create_labels_df(spark, train_labels)
    ).score(create_documents_df(spark, rows))
    assert {row.doc_id: round(row.score, 2) for row in scores.collect()} == {
        1: 1,
        2: 1,
        3: 0,
        4: 0,
    }


def test_training_over_byte_limit_preserves_accuracy_and_matches_zstandard_reference(
    spark, report, corpus, quality_labels
):
    held_out = {
        row.doc_id: row.score
        for row in report
        if row.held_out and row.doc_id in quality_labels
    }
    oversized = [(-n, f"{generate_text(n, 20_000)} " * 15) for n in range(1, 5)]
    train_labels = [
        (n, label) for n, label in quality_labels.items() if n not in held_out
    ] + [(n, 1) for n, _ in oversized]
    model = CompressionClassifier.fit(
        create_documents_df(spark, corpus + oversized),
        create_labels_df(spark, train_labels),
        max_text_bytes=1 << 20,
    )
    assert (
        len(model.good_dictionary) == 64 << 10 and len(model.bad_dictionary) > 8 << 10
    )

    def compressed_size(content: bytes, dictionary: bytes) -> int:
        compressor = zstandard.ZstdCompressor(
            3, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        return sum(
            len(compressor.compress(content[offset : offset + 4096]))
            for offset in range(0, len(content), 4096)
        )

    texts = {doc_id: text.encode() for doc_id, text in corpus if doc_id in held_out}
    rows = [
        row
        for row in model.score(create_documents_df(spark, corpus)).collect()
        if row.doc_id in held_out
    ]
    for doc_id, margin, score in rows:
        content, smoothed_length = texts[doc_id], len(texts[doc_id]) + 64
        gain = compressed_size(content, model.bad_dictionary) - compressed_size(
            content, model.good_dictionary
        )
        log_odds = np.dot(
            model.weights, np.kron([1, (64 / smoothed_length) ** 0.5], [1, margin])
        )
        assert (margin, score) == pytest.approx(
            (gain / smoothed_length**0.5, 1 / (1 + np.exp(-log_odds)))
        )
    baseline_accuracy, accuracy = (
        np.mean(
            [
                (score >= 0.5) == quality_labels[doc_id]
                for doc_id, score in scores.items()
            ]
        )
        for scores in (held_out, {row.doc_id: row.score for row in rows})
    )
    assert accuracy >= baseline_accuracy - 0.02


def test_handles_edge_case_documents_and_labels(spark):
    # The low-quality texts are synthetic test data.
    good = [
        (
            n,
            f"the meeting of the committee took place in {generate_text(n, 2)} on the following day",
        )
        for n in range(40)
    ]
    bad = [
        (
            n,
            f"BUY NOW!!! $$$ CLICK HERE $$$ {generate_text(n, 2)} BEST PRICE!!! FREE FREE",
        )
        for n in range(40, 80)
    ]
    labels = [(n, int(n < 40)) for n in range(80)] * 2
    labels += [
        (None, 1),
        (901, 0),
        (902, None),
        (904, 7),
        (905, 1),
        (907, 1),
        (907, 0),
        (12345, 0),
    ]
    rows = [*good, *bad, *make_edge_case_documents()]
    docs = create_documents_df(spark, rows)
    scores = (
        CompressionClassifier.fit(
            docs, create_labels_df(spark, labels), max_text_bytes=5000
        )
        .score(docs)
        .collect()
    )

    assert to_multiset(row.doc_id for row in scores) == to_multiset(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    assert all(
        (row.score >= 0.5) == (row.doc_id < 40)
        for row in scores
        if row.doc_id in range(80)
    )
    assert {row.margin for row in scores if row.doc_id in (901, 902)} == {0}


def test_handles_empty_input_and_single_class_labels(spark):
    docs = create_documents_df(spark, [(n, generate_text(n, 20)) for n in range(20)])
    untrained_model = CompressionClassifier.fit(
        create_documents_df(spark, []), create_labels_df(spark, [])
    )
    assert {row.score for row in untrained_model.score(docs).collect()} == {0.5}
    assert untrained_model.score(create_documents_df(spark, [])).collect() == []
    single_class_model = CompressionClassifier.fit(
        docs, create_labels_df(spark, [(n, 1) for n in range(20)]), max_documents=12
    )
    assert all(row.score > 0.5 for row in single_class_model.score(docs).collect())
