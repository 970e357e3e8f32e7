"""Tests for word segmentation, checked against an exact-arithmetic reference and held-out word boundaries."""

from collections import Counter
from itertools import accumulate

import pytest
import regex
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.datasets import Dataset, assert_same_rows, collect_dicts, table
from tickertone.operators.segmentation import Segmenter, count_words
from tickertone.plans import scoring, streams, text


def expected_segmented_lines(dataset) -> list[dict]:
    word_counts = brute_force.dictionary(dataset["corpus"])
    return [
        {
            "line_id": line["line_id"],
            "words": brute_force.segment(line["raw_line"].split(" ")[0], word_counts),
        }
        for line in dataset["sentence_lines"]
    ]


def test_sentences_are_segmented_with_corpus_dictionary(spark, dataset):
    assert_same_rows(
        text.segment_sentences(spark, dataset.folder), expected_segmented_lines(dataset)
    )


@pytest.mark.parametrize("query", [text.segment_sentences, text.segment_unknown_words])
def test_segmentation_is_unchanged_without_broadcast(spark, awkward, request, query):
    expected = collect_dicts(query(spark, awkward.folder))
    request.getfixturevalue("nothing_fits")
    assert_same_rows(query(spark, awkward.folder), expected)


@pytest.mark.parametrize(
    "query", [scoring.predict_raw_sentences, streams.stream_predict_sentences]
)
def test_raw_sentences_are_segmented_and_labelled(spark, dataset, query):
    model = brute_force.Model(dataset["saved_model"])
    expected = [
        {
            "line_id": line_id,
            "segmented": " ".join(words),
            "polarity": int(model.decision(words) > 0),
        }
        for line_id, words in map(dict.values, expected_segmented_lines(dataset))
    ]
    assert_same_rows(query(spark, dataset.folder), expected)


def test_word_discovery_preserves_characters(spark, dataset):
    def join_words(lines: list[dict]) -> dict[int, str]:
        return {line["line_id"]: "".join(line["words"]) for line in lines}

    assert join_words(
        collect_dicts(text.segment_unknown_words(spark, dataset.folder))
    ) == join_words(expected_segmented_lines(dataset))


def test_discovered_words_are_out_of_vocabulary_segments(spark, sample):
    known_words = brute_force.dictionary(sample["corpus"])
    word_counts = Counter(
        word
        for line in text.segment_unknown_words(spark, sample.folder).collect()
        for word in line.words
    )
    expected = {
        word: word_counts[word]
        for word in word_counts.keys() - known_words
        if regex.fullmatch("[一-鿿]{2,}", word)
    }
    assert (
        expected
        and dict(text.discover_new_words(spark, sample.folder).collect()) == expected
    )


def test_segmentation_oov_recall_and_f1_on_held_out_text(spark, larger_sample):
    corpus = sorted(
        brute_force.deduplicate_by(larger_sample["corpus"], "text"),
        key=lambda row: row["doc_id"],
    )
    train_rows = [row for i, row in enumerate(corpus) if i % 5]
    ground_truth = [brute_force.words(row["text"]) for row in corpus[::5]]
    sentences_df = spark.createDataFrame(
        list(enumerate(map("".join, ground_truth))), "id bigint, sentence string"
    )
    dictionary_df = count_words(
        table(spark, "corpus", (tuple(row.values()) for row in train_rows))
    )

    def get_chinese_spans(segmentations) -> set[tuple]:
        spans = (
            (sentence_id, *span)
            for sentence_id, words in segmentations
            for span in zip(accumulate(map(len, words)), words)
        )
        return {span for span in spans if "\u4e00" <= span[2][0] <= "\u9fff"}

    def predict_spans(find_new_words: bool) -> set[tuple]:
        segmented_df = Segmenter(dictionary_df, find_new_words).segment(
            sentences_df, F.col("sentence"), ["id"]
        )
        return get_chinese_spans(segmented_df.select("id", "words").collect())

    def f1_score(predicted_spans: set[tuple]) -> float:
        return (
            2
            * len(predicted_spans & true_spans)
            / (len(predicted_spans) + len(true_spans))
        )

    true_spans = get_chinese_spans(enumerate(ground_truth))
    known_words = brute_force.dictionary(train_rows)
    spans_with_discovery = predict_spans(True)
    oov_spans = {
        span for span in true_spans if span[2] not in known_words and len(span[2]) > 1
    }
    assert len(oov_spans & spans_with_discovery) / len(oov_spans) > 0.6
    assert f1_score(spans_with_discovery) > max(
        0.85, f1_score(predict_spans(False)) + 0.1
    )


def test_word_discovery_precision_and_recall_on_held_out_text(
    spark, larger_sample, tmp_path
):
    corpus = sorted(larger_sample["corpus"], key=lambda row: row["doc_id"])
    train_rows = [row for i, row in enumerate(corpus) if i % 5]
    ground_truth = [brute_force.words(row["text"]) for row in corpus[::5]]
    lines = [
        (line_id, "test", "".join(words)) for line_id, words in enumerate(ground_truth)
    ]
    held_out = Dataset.write(
        tmp_path,
        {
            "corpus": [tuple(row.values()) for row in train_rows],
            "sentence_lines": lines,
        },
    )

    discovered_words = {
        row.word for row in text.discover_new_words(spark, held_out.folder).collect()
    }
    oov_words = {
        word
        for words in ground_truth
        for word in words
        if regex.fullmatch("[一-鿿]{2,}", word)
    }
    oov_words -= brute_force.dictionary(train_rows).keys()
    assert (
        len(discovered_words & oov_words) / len(discovered_words) > 0.6
        and len(discovered_words & oov_words) / len(oov_words) > 0.6
    )
