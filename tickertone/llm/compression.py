"""A text quality classifier based on two compression dictionaries.

A text compresses better with a dictionary trained on similar texts. Its *margin* is the difference between its
compressed sizes with the bad and the good dictionary, divided by the square root of its length, because random
differences grow at that rate. Platt scaling converts the margin to a probability using a length-dependent curve: a
short text may match neither dictionary, while a long good text consistently favours the good one across its chunks.
"""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.arrays import BatchFunction, map_texts
from tickertone.llm.documents import with_document_key
from tickertone.runtime import checkpoint_reliably

# The Zstandard trainer needs many small samples, totalling at least `_MIN_CONTENT_RATIO` times the dictionary size.
_SAMPLE_BYTES = 1024
_MIN_SAMPLES = 16
_MIN_CONTENT_RATIO = 2

# Added to every text's length so that a byte or two of noise cannot give a very short text an extreme margin.
_DAMPING_BYTES = 64

# A dictionary only helps until the compressor builds up its own history, so texts are compressed in separate chunks.
_CHUNK_BYTES = 4096

_NEWTON_STEPS = 100

# Weak L2 regularization of the slopes, which keeps the fit well defined when the examples do not determine them.
_L2_PENALTY = 0.01


@dataclass(frozen=True)
class CompressionClassifier:
    """Two Zstandard dictionaries, a compression level, and the Platt scaling weights that map margin to probability."""

    good_dictionary: bytes
    bad_dictionary: bytes
    level: int
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 30_000,
        max_text_bytes: int = 8 << 20,
        max_bytes_per_text: int = 32 << 10,
        dictionary_bytes: int = 64 << 10,
        level: int = 3,
    ) -> "CompressionClassifier":
        """Fit the classifier on the documents that `labels` (`doc_id`, `label`) marks as 1 (good) or 0 (bad).

        At most `max_documents` labelled ids are sampled by hash. About half of their texts train the dictionaries.
        Each class has a budget of `max_text_bytes`, shared evenly among its texts and capped at `max_bytes_per_text`
        each; a text over its quota contributes evenly spaced excerpts. The rest are held out for calibration, because
        a dictionary overfits its training texts. Duplicate texts always land in the same split.

        Null ids, other label values and ids with conflicting labels are dropped. If an id has several texts, the first
        in byte order is used. With no labelled documents, every score is 0.5.
        """
        sample_df = checkpoint_reliably(
            _sample_labelled_documents(docs, labels, max_documents)
        )
        is_train = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
        bad_content, good_content = _build_training_bytes(
            sample_df.filter(is_train), max_text_bytes, max_bytes_per_text
        )
        model = cls(
            _train_dictionary(good_content, dictionary_bytes, level),
            _train_dictionary(bad_content, dictionary_bytes, level),
            level,
        )
        holdout_df = model._measured(sample_df.filter(~is_train)).select(
            *_calibration_features(), "label"
        )
        return replace(model, weights=_fit_platt_scaling(sorted(holdout_df.collect())))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `margin` and `score`, the probability that it is good.

        The score depends only on the full text, so identical texts get the same score, with or without an id. Null or
        empty text has a margin of 0. Other columns are ignored, and empty input gives an empty result.
        """
        log_odds = sum(
            (
                weight * feature
                for weight, feature in zip(self.weights, _calibration_features())
            ),
            F.lit(0.0),
        )
        return self._measured(with_document_key(docs)).select(
            "doc_id", "margin", (1 / (1 + F.exp(-log_odds))).alias("score")
        )

    def margin(self, text: Column) -> Column:
        """Compute the margin, which is positive if the good dictionary compresses the text better."""
        return map_texts(text, self._measurer, "double")

    def _measured(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {"margin": self.margin(F.col("text")), "n_bytes": F.octet_length("text")}
        )

    def _measurer(self) -> BatchFunction:
        compressors = [
            zstandard.ZstdCompressor(
                self.level,
                zstandard.ZstdCompressionDict(dictionary),
                write_dict_id=False,
            )
            for dictionary in (self.good_dictionary, self.bad_dictionary)
        ]

        def compute_margins(texts: pa.Array) -> pa.Array:
            contents = texts.cast(pa.binary()).to_pylist()
            good_sizes, bad_sizes = (
                np.array(
                    [_compressed_size(compressor, content) for content in contents]
                )
                for compressor in compressors
            )
            return pa.array(
                (bad_sizes - good_sizes)
                / np.sqrt(pc.binary_length(texts).to_numpy() + _DAMPING_BYTES)
            )

        return compute_margins


def _compressed_size(compressor: zstandard.ZstdCompressor, content: bytes) -> int:
    starts = range(0, len(content), _CHUNK_BYTES)
    return sum(
        len(compressor.compress(content[start : start + _CHUNK_BYTES]))
        for start in starts
    )


def _calibration_features() -> list[Column]:
    """Return the features: an intercept, `margin`, a term that decays with `n_bytes`, and their interaction."""
    length_decay = F.sqrt(
        _DAMPING_BYTES / (F.col("n_bytes").cast("double") + _DAMPING_BYTES)
    )
    return [F.lit(1.0), F.col("margin"), length_decay, F.col("margin") * length_decay]


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return the `doc_id`, `label` and `text` of a bounded sample. For other documents, only the ids are shuffled."""
    keyed_docs = with_document_key(docs)
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("label").cast("int")
    ).filter("label IN (0, 1)")
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible_labels = label_ranges.filter("label = highest").join(
        keyed_docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sampled_labels = eligible_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    return (
        keyed_docs.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def _build_training_bytes(
    sample_df: DataFrame, max_per_class: int, max_per_text: int
) -> list[bytes]:
    """Build the dictionary training data for labels 0 and 1. Every text contributes to it."""
    texts = sample_df.selectExpr(
        "label", "binary(text) AS content", "bigint(octet_length(text)) AS n_bytes"
    ).distinct()
    labels, sizes = (
        np.array(texts.select("label", "n_bytes").collect(), np.int64).reshape(-1, 2).T
    )
    quotas = [
        _max_bytes_per_text(sizes[labels == label], max_per_class, max_per_text)
        for label in (0, 1)
    ]
    quota = F.least("n_bytes", F.get(F.lit(quotas), "label"))
    n_excerpts = F.when(
        quota < F.col("n_bytes"), F.greatest(F.ceil(quota / _SAMPLE_BYTES), F.lit(1))
    ).otherwise(1)
    # Divide the text into equal segments and take one excerpt from the middle of each.
    excerpt_expr = "substr(content, int((i * n_bytes + (n_bytes - share) DIV 2) DIV n_pieces) + 1, int(share DIV n_pieces))"
    excerpts_df = texts.withColumns(
        {"share": quota, "n_pieces": n_excerpts}
    ).selectExpr(
        "xxhash64(content)",
        "label",
        f"transform(sequence(0, n_pieces - 1), i -> {excerpt_expr})",
    )
    rows = sorted(excerpts_df.collect())
    return [
        b"\n".join(
            b"".join(excerpts) for _, label, excerpts in rows if label == target_label
        )
        for target_label in (0, 1)
    ]


def _max_bytes_per_text(sizes: np.ndarray, max_total: int, max_quota: int) -> int:
    """Return the largest per-text byte quota, up to `max_quota`, that keeps the total within `max_total`."""
    return bisect_right(
        range(1, max_quota + 1),
        max_total,
        key=lambda quota: np.minimum(sizes, quota).sum(),
    )


def _train_dictionary(content: bytes, max_bytes: int, level: int) -> bytes:
    """Train a dictionary on `content`. If there is too little to train on, use it as a raw content dictionary."""
    samples = [
        content[start : start + _SAMPLE_BYTES]
        for start in range(0, len(content), _SAMPLE_BYTES)
    ]
    if len(samples) < _MIN_SAMPLES:
        return content
    size = min(max_bytes, len(content) // _MIN_CONTENT_RATIO)
    return zstandard.train_dictionary(size, samples, k=200, d=6, level=level).as_bytes()


def _fit_platt_scaling(examples: Sequence[Sequence[float]]) -> tuple[float, ...]:
    """Fit logistic regression weights to rows of features and a label. Platt's smoothed targets keep them finite."""
    if not examples:
        return ()
    data = np.array(examples, float)
    features, labels = data[:, :-1], data[:, -1]
    n_good, n_bad = labels.sum(), (1 - labels).sum()
    targets = np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    ridge = _L2_PENALTY * (np.arange(features.shape[1]) > 0)

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, features @ weights) - targets * (features @ weights)
        ).sum() + ridge @ weights**2 / 2

    weights = np.zeros(len(ridge))
    for _ in range(_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.diag(ridge)
        step = np.linalg.pinv(hessian) @ (
            features.T @ (targets - probabilities) - ridge * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())
