"""Sparse term counts for an Arrow batch of token lists, in coordinate (COO) format."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def count_terms(
    token_lists: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, vocabulary index and count of each in-vocabulary term per row, sorted by row and term.

    Sorting makes per-row sums bitwise identical regardless of word order. The vocabulary is looked up in the batch's
    tokens, rather than the reverse, so that no worker has to build a hash table of the full vocabulary.
    """
    tokens = token_lists.flatten().dictionary_encode()
    vocab_to_batch = (
        pc.index_in(vocabulary, tokens.dictionary.cast(vocabulary.type))
        .fill_null(-1)
        .to_numpy()
    )
    batch_to_vocab = np.full(len(tokens.dictionary), -1)
    batch_to_vocab[vocab_to_batch[vocab_to_batch >= 0]] = np.flatnonzero(
        vocab_to_batch >= 0
    )
    term_indices = batch_to_vocab[tokens.indices.to_numpy()]
    row_indices = np.repeat(
        np.arange(len(token_lists)), token_lists.value_lengths().fill_null(0).to_numpy()
    )
    n_columns = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        (row_indices * n_columns + term_indices)[term_indices >= 0], return_counts=True
    )
    return *np.divmod(flat_indices, n_columns), counts


def inverse_l2_norms(
    row_indices: np.ndarray, values: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return the reciprocal of each row's L2 norm, or 0 for an empty row."""
    norms = np.sqrt(np.bincount(row_indices, values * values, n_rows))
    return np.divide(1.0, norms, out=np.zeros(n_rows), where=norms > 0)
