"""Range coding of token ids with an adaptive mixture of three context models.

The order-0 model gives every id a probability based on its count so far. The order-1 and order-2 models each predict
a single id from the previous one and two ids. The mixture is a weighted sum of the three. Its weights are selected by
a mixing context (the confidence of each prediction and whether they agree) and learned by expectation-maximisation.

A sequence is split into lanes that share the model but each have their own range coder, so every step is vectorized
across lanes. All arithmetic uses integers, so the decoder reproduces the encoder's model exactly on any machine.
"""

import struct

import numpy as np

MAX_VOCABULARY = 1 << 19

# Order-0 frequencies and mixing weights sum to these powers of two, and the mixture sums to their product.
_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS

# The range starts at 63 bits and is renormalized by one output word whenever it falls below 31 bits.
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1
_FULL_RANGE = (1 << 63) - 1
_RENORMALIZE_THRESHOLD = 1 << 31

_IDS_PER_LANE = 1024
_BIGRAM_SLOTS = 1 << 20
_BIGRAM_HASH_MULTIPLIER = 648_055

# A prediction is packed as 4 * id + confidence (0 to 3). A mixing context has 8 bits: both confidences, whether the
# predictions agree, and the lane's order-2 hit history for the last three steps.
_MAX_CONFIDENCE = 3
_N_MIXING_CONTEXTS = 256

# Frequencies and weights are updated at these intervals, and whenever the step count is a power of two.
# Weights learn only from the update step itself, so their interval is prime to avoid aliasing with short patterns.
_FREQUENCY_UPDATE_INTERVAL = 128
_WEIGHT_UPDATE_INTERVAL = 17

# The header holds the id count and vocabulary size. It is followed by each lane's word count, then the words.
_HEADER_FORMAT = "<QI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def encode(ids: np.ndarray, vocabulary_size: int) -> bytes:
    """Compress ids in the range [0, `vocabulary_size`), starting from an untrained model."""
    if not 0 < vocabulary_size <= MAX_VOCABULARY:
        raise ValueError(f"a vocabulary has from 1 to {MAX_VOCABULARY} ids")
    if len(ids) and not 0 <= ids.min() <= ids.max() < vocabulary_size:
        raise ValueError("an id is not in the vocabulary")
    n_lanes, n_steps = _get_lane_shape(len(ids))
    steps = (
        np.pad(ids, (0, n_lanes * n_steps - len(ids)))
        .reshape(n_lanes, n_steps)
        .T.astype(np.int32, order="C")
    )

    # A lane's output is the sum of its interval starts, each added at the lane's current word position.
    model = _AdaptiveModel(vocabulary_size, steps)
    sums = np.zeros((n_steps + 2) * n_lanes, np.int64)
    range_width = np.full(n_lanes, _FULL_RANGE)
    word_pos = np.arange(n_lanes)
    for step in range(n_steps):
        model.predict()
        start, size = model.learn(step)
        scale = range_width >> _TOTAL_BITS
        sums[word_pos] += scale * start
        range_width = scale * size
        needs_renorm = (range_width < _RENORMALIZE_THRESHOLD).astype(np.int64)
        range_width <<= needs_renorm * _WORD_BITS
        word_pos += needs_renorm * n_lanes

    n_words = word_pos // n_lanes + 2
    used_sums = sums.reshape(-1, n_lanes)[: n_words.max()].T[
        np.arange(n_words.max()) < n_words[:, None]
    ]
    header = struct.pack(_HEADER_FORMAT, len(ids), vocabulary_size)
    return (
        header
        + n_words.astype("<u2").tobytes()
        + _propagate_carries(used_sums).tobytes()
    )


def decode(encoded: bytes) -> np.ndarray:
    """Decompress the output of `encode` into unsigned 32-bit ids."""
    n_ids, vocabulary_size = struct.unpack_from(_HEADER_FORMAT, encoded)
    n_lanes, n_steps = _get_lane_shape(n_ids)
    n_words = np.frombuffer(encoded, "<u2", n_lanes, _HEADER_BYTES).astype(np.int64)
    words = np.frombuffer(encoded, "<u4", offset=_HEADER_BYTES + 2 * n_lanes).astype(
        np.int64
    )

    steps = np.zeros((n_steps, n_lanes), np.int32)
    model = _AdaptiveModel(vocabulary_size, steps)
    word_pos = np.cumsum(n_words) - n_words + 1
    range_width = np.full(n_lanes, _FULL_RANGE)
    value = words[word_pos - 1] << _WORD_BITS | words[word_pos]
    for step in range(n_steps):
        model.predict()
        scale = range_width >> _TOTAL_BITS
        steps[step] = model.find((value // scale).astype(np.int32))
        start, size = model.learn(step)
        range_width = scale * size
        needs_renorm = (range_width < _RENORMALIZE_THRESHOLD).astype(np.int64)
        word_pos += needs_renorm
        shift = needs_renorm * _WORD_BITS
        range_width <<= shift
        value = (value - scale * start) << shift | words.take(word_pos) * needs_renorm
    return steps.T.astype("<u4", order="C").ravel()[:n_ids]


class _AdaptiveModel:
    """Context-mixing model over a matrix with one row of ids per step. A row is not read until `learn` reaches it."""

    def __init__(self, vocabulary_size: int, steps: np.ndarray):
        self._steps, self._n_counted = steps, 0
        self._counts = np.zeros(vocabulary_size, np.int64)
        self._recount(0)
        # Order-2 predictions, indexed by context hash, followed by order-1 predictions.
        self._table = np.zeros(_BIGRAM_SLOTS + vocabulary_size, np.int32)
        self._slots = np.zeros((2, steps.shape[1]), np.int64)
        self._last, self._before_last, self._successes = np.zeros(
            (3, steps.shape[1]), np.int32
        )
        # EM responsibilities: each order's share of the probability of recent ids, per mixing context.
        self._credits = np.zeros((3, _N_MIXING_CONTEXTS), np.int64)
        self._reweigh()

    def predict(self) -> None:
        """Look up each lane's predicted ids and the weights for its mixing context."""
        self._slots[0] = self._last + _BIGRAM_SLOTS
        self._slots[1] = (self._before_last * _BIGRAM_HASH_MULTIPLIER + self._last) & (
            _BIGRAM_SLOTS - 1
        )
        self._entries = self._table.take(self._slots)
        self._guesses, self._trusts = (
            self._entries >> 2,
            self._entries & _MAX_CONFIDENCE,
        )
        agree = self._guesses[0] == self._guesses[1]
        self._situations = (
            self._successes * 32 + self._trusts[0] * 8 + self._trusts[1] * 2 + agree
        ).astype(np.int64)
        weights = self._weights.take(self._situations, axis=1)
        self._base_weight, self._masses = weights[0], weights[1:]

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the id whose interval contains each target.

        Subtracting the predictions' probability mass below a target reduces the search to an order-0 lookup.
        """
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        starts = self._base_weight * self._cumulated.take(self._guesses)
        in_order = self._guesses[0] <= self._guesses[1]
        starts[0] += self._masses[1] * ~in_order
        starts[1] += self._masses[0] * in_order
        mass_below = np.minimum(np.maximum(targets, starts) - starts, self._masses)
        return self._id_at.take(
            (targets - mass_below[0] - mass_below[1]) // self._base_weight
        )

    def learn(self, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's interval under the current prediction, and update the model."""
        ids = self._steps[step]
        hits = (self._guesses == ids).astype(np.int32)
        indices = ids.astype(np.int64)
        hit_mass = self._masses * hits
        mass_below = self._masses * (self._guesses < ids)
        base_mass = self._base_weight * self._frequencies.take(indices)
        start = (
            self._base_weight * self._cumulated.take(indices)
            + mass_below[0]
            + mass_below[1]
        )
        size = base_mass + hit_mass[0] + hit_mass[1]

        # A hit increments confidence and a miss decrements it; a prediction with none left is replaced.
        # If several lanes write to the same slot, the last write wins.
        new_entry = ids * 4 + 1
        after_miss = new_entry + (self._trusts >> 1) * (self._entries - 1 - new_entry)
        after_hit = self._entries + (self._trusts < _MAX_CONFIDENCE)
        self._table.put(self._slots, after_miss + hits * (after_hit - after_miss))
        self._before_last, self._last, self._successes = (
            self._last,
            ids,
            (self._successes * 2 + hits[1]) & 7,
        )

        n_done = step + 1
        if n_done.bit_count() == 1 or n_done % _WEIGHT_UPDATE_INTERVAL == 0:
            self._credits -= self._credits >> 3
            for responsibility, mass in zip(self._credits, (base_mass, *hit_mass)):
                np.add.at(
                    responsibility,
                    self._situations,
                    (mass.astype(np.int64) << _WEIGHT_BITS) // size,
                )
            self._reweigh()
        if n_done.bit_count() == 1 or n_done % _FREQUENCY_UPDATE_INTERVAL == 0:
            self._recount(n_done)
        return start, size

    def _reweigh(self) -> None:
        """Weight each order by its responsibility. Rounding favours order 0, so no id gets zero probability."""
        responsibilities = self._credits + (1 << _WEIGHT_BITS)
        prediction_weights = (
            responsibilities[1:] << _WEIGHT_BITS
        ) // responsibilities.sum(axis=0)
        base_weight = (1 << _WEIGHT_BITS) - prediction_weights.sum(axis=0)
        self._weights = np.vstack(
            [base_weight, prediction_weights << _FREQUENCY_BITS]
        ).astype(np.int32)

    def _recount(self, n_done: int) -> None:
        """Recompute the order-0 frequencies from the counts, with additive smoothing for unseen ids."""
        self._counts += np.bincount(
            self._steps[self._n_counted : n_done].ravel(), minlength=len(self._counts)
        )
        smoothed = 16 * self._counts + 1
        scaled = smoothed * ((1 << _FREQUENCY_BITS) - len(smoothed)) // smoothed.sum()
        self._frequencies = (1 + scaled).astype(np.int32)
        self._frequencies[smoothed.argmax()] += (
            1 << _FREQUENCY_BITS
        ) - self._frequencies.sum()
        self._cumulated = (
            np.cumsum(self._frequencies, dtype=np.int32) - self._frequencies
        )
        self._n_counted, self._id_at = n_done, None


def _get_lane_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps needed for `n_ids` ids."""
    n_lanes = max(1, -(-n_ids // _IDS_PER_LANE))
    return n_lanes, -(-n_ids // n_lanes)


def _propagate_carries(sums: np.ndarray) -> np.ndarray:
    """Add two-word sums, each offset one word from the previous, into 32-bit words. Carries never cross lanes."""
    words = sums >> _WORD_BITS
    words[1:] += sums[:-1] & _WORD_MASK
    while len(overflowed := np.flatnonzero(words > _WORD_MASK)):
        words[overflowed] &= _WORD_MASK
        words[overflowed - 1] += 1
    return words.astype("<u4")
