"""Bitwise byte prediction using logistic mixing, as in Mahoney's PAQ compressors.

Each predictor outputs the logit of the next bit for one hashed context. The first layer computes a
weighted sum of the corpus predictors, with a gate selecting the weight set, and refines it with an
adaptive probability map (APM). The second layer mixes the result with a match model that sees only the
current text, and learns online while scoring it. Both layers minimise coding cost by gradient descent.

Logits are signed so that positive values favour the observed bit, making its loss ``log(1 + exp(-x))``.
"""

from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

from settlewatch.llm import arrays

# Context lengths, in bytes, of the predictors estimated from corpus counts.
ORDERS = (1, 2, 3, 4)
GRAM_BYTES = max(ORDERS) + 1
# Quantisation step for the logits, which are stored as one byte per table entry.
LOGIT_STEP = 1 / 8

# The gate combines the bit's position in its byte with the highest-order logit's magnitude, binned at these thresholds.
_CONFIDENCE_LEVELS = np.searchsorted(
    [0, 0.75, 1.5, 2.5, 4, 6], LOGIT_STEP * np.arange(128)
)
_GATES = 8 * (int(_CONFIDENCE_LEVELS.max()) + 1)
# The APM stores one correction per gate and integer logit magnitude below this limit.
_MAP_LEVELS = 9
_TRAINING_BATCH, _TRAINING_RATE = 512, 0.05
# Block size in bytes and online learning rate. Weights are updated after each block of a text.
_BLOCK, _ONLINE_RATE = 128, 0.002
# Batch sizes for the first layer (n-grams) and second layer (texts), chosen to fit the CPU cache.
_SLICE, _TEXTS_AT_ONCE = 1 << 11, 32

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int8)
_SIGNS = (2 * _BITS - 1) * np.float32(LOGIT_STEP)
# Partial-byte context for each bit: a leading 1 followed by the preceding bits.
_PREFIXES = np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)
# Match model logits, indexed by the XOR of the predicted and actual bytes. They are zero after the
# first mismatched bit and in the last row, which represents no prediction.
_REPEAT_INPUTS = np.vstack(
    [3 * (1 - 2 * _BITS) * (_BITS.cumsum(axis=1) == _BITS), np.zeros(8)]
).astype(np.float32)
_NO_PREDICTION = 256
_POSITION_BITS = 0xFFFFFFFF << 8
_ONES = np.ones(8 * _BLOCK, np.float32)


@dataclass
class Mixer:
    """First-layer parameters: one weight per predictor and gate, plus the APM corrections."""

    weights: np.ndarray = field(
        default_factory=lambda: np.full(
            (len(ORDERS), _GATES), 1 / len(ORDERS), np.float32
        )
    )
    corrections: np.ndarray = field(
        default_factory=lambda: np.zeros(_GATES * _MAP_LEVELS, np.float32)
    )

    def to_vector(self) -> np.ndarray:
        """Flatten all parameters into a single vector."""
        return np.concatenate([self.weights.ravel(), self.corrections])

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "Mixer":
        """Build a mixer from the output of ``to_vector``."""
        weights, corrections = np.split(
            vector.astype(np.float32), [len(ORDERS) * _GATES]
        )
        return cls(weights.reshape(-1, _GATES), corrections)


class _Prediction:
    """First-layer activations for a batch of n-grams, each with one row per n-gram and one column per bit."""

    def __init__(self, ngrams: np.ndarray, table: np.ndarray, mixer: Mixer):
        logits = table.take(slot_indices(ngrams, len(table).bit_length() - 1))
        self.inputs = logits * _SIGNS.take(ngrams & 255, axis=0)
        self.gates = _CONFIDENCE_LEVELS.take(np.abs(logits[-1])) * 8 + np.arange(8)
        self.mixed = (self.inputs * mixer.weights.take(self.gates, axis=1)).sum(axis=0)
        self.cells = self.gates * _MAP_LEVELS + np.minimum(
            np.abs(self.mixed), _MAP_LEVELS - 1
        ).astype(np.intp)
        self.refined = self.mixed + np.sign(self.mixed) * mixer.corrections.take(
            self.cells
        )


def slot_indices(ngrams: np.ndarray, table_bits: int) -> np.ndarray:
    """Return the logit table index for each predictor, n-gram and bit of the n-gram's last byte."""
    contexts = np.stack(
        [((ngrams >> 8) & (256**order - 1)) << 3 | order for order in ORDERS]
    )
    base_slots = (arrays.splitmix64(contexts) >> (64 - table_bits)).view(np.int64)
    return np.repeat(base_slots, 8).reshape(*base_slots.shape, 8) ^ _PREFIXES.take(
        ngrams & 255, axis=0
    )


def train_mixer(ngrams: np.ndarray, counts: np.ndarray, table: np.ndarray) -> Mixer:
    """Train the mixer with one AdaGrad pass over n-grams held out from ``table``."""
    params = Mixer().to_vector()
    grad_sq_sum = np.full(len(params), 1e-4)
    # Normalise by the mean batch total, not per batch, so each n-gram's weight is proportional to its count.
    sample_weights = counts / (counts.mean() * _TRAINING_BATCH)
    for start in range(0, len(ngrams), _TRAINING_BATCH):
        batch = slice(start, start + _TRAINING_BATCH)
        pred, weight = (
            _Prediction(ngrams[batch], table, Mixer.from_vector(params)),
            sample_weights[batch, None],
        )
        grad_terms = [
            (pred.gates, weight * _error(pred.mixed) * logits, _GATES)
            for logits in pred.inputs
        ]
        grad_terms.append(
            (
                pred.cells,
                weight * _error(pred.refined) * np.sign(pred.mixed),
                _GATES * _MAP_LEVELS,
            )
        )
        gradient = np.concatenate(
            [
                np.bincount(index.ravel(), term.ravel(), size)
                for index, term, size in grad_terms
            ]
        )
        grad_sq_sum += gradient**2
        params += _TRAINING_RATE * gradient / np.sqrt(grad_sq_sum)
    return Mixer.from_vector(params)


def code_lengths(
    ngrams: np.ndarray, offsets: np.ndarray, table: np.ndarray, mixer: Mixer
) -> np.ndarray:
    """Return each text's code length in bits. The match model uses all but an n-gram's last byte as context.

    Each text has its own second-layer weights, so texts are scored independently. Texts of similar length are
    batched and processed one block at a time.
    """
    unique_ngrams, indices = arrays.distinct(ngrams & (256**GRAM_BYTES - 1))
    # The final all-zero row pads each text's last block. Padding costs one bit per bit and has zero gradient.
    first_layer = np.zeros((len(unique_ngrams) + 1, 8), np.float32)
    for start in range(0, len(unique_ngrams), _SLICE):
        chunk = unique_ngrams.slice(start, _SLICE).to_numpy()
        first_layer[start : start + len(chunk)] = _Prediction(
            chunk, table, mixer
        ).refined

    lengths = np.diff(offsets)
    n_blocks = -(-lengths // _BLOCK)
    pad_positions = np.repeat(offsets[1:], n_blocks * _BLOCK - lengths)
    indices = np.insert(indices, pad_positions, len(unique_ngrams)).reshape(-1, _BLOCK)
    residuals = np.insert(
        _repeat_residuals(ngrams, offsets), pad_positions, _NO_PREDICTION
    ).reshape(-1, _BLOCK)

    block_offsets = arrays.lengths_to_offsets(n_blocks)
    bits = 8.0 * (lengths - n_blocks * _BLOCK)
    for batch in np.split(
        np.argsort(-n_blocks, kind="stable"),
        range(_TEXTS_AT_ONCE, len(n_blocks), _TEXTS_AT_ONCE),
    ):
        corpus_weight = np.ones((len(batch), 1), np.float32)
        match_weight = np.zeros((len(batch), 1), np.float32)
        starts = block_offsets[batch]
        costs = np.zeros(len(batch))
        for step, n_active in enumerate(
            np.bincount(
                arrays.positions_in_row(arrays.lengths_to_offsets(n_blocks[batch]))
            ).tolist()
        ):
            block_ids = starts[:n_active] + step
            corpus_logits = first_layer.take(indices[block_ids], axis=0).reshape(
                n_active, -1
            )
            match_logits = _REPEAT_INPUTS.take(residuals[block_ids], axis=0).reshape(
                n_active, -1
            )
            costs[:n_active] += _mix_and_update(
                corpus_logits,
                match_logits,
                corpus_weight[:n_active],
                match_weight[:n_active],
            )
        bits[batch] += costs
    return bits


def _mix_and_update(
    corpus_logits: np.ndarray,
    match_logits: np.ndarray,
    corpus_weight: np.ndarray,
    match_weight: np.ndarray,
) -> np.ndarray:
    """Return the second-layer coding cost of one block per text and update both weights in place."""
    # Reuse one buffer for each bit's negated logit, then its inverse probability, then its error.
    buffer = corpus_logits * -corpus_weight
    buffer -= match_logits * match_weight
    np.exp(np.minimum(buffer, 80, out=buffer), out=buffer)
    buffer += 1
    cost = np.vecdot(np.log2(buffer), _ONES)
    np.subtract(1, np.divide(1, buffer, out=buffer), out=buffer)
    corpus_weight[:, 0] += _ONLINE_RATE * np.vecdot(buffer, corpus_logits)
    match_weight[:, 0] += _ONLINE_RATE * np.vecdot(buffer, match_logits)
    return cost


def _repeat_residuals(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """XOR each byte with the byte that last followed the same hashed context in its text, if there is one."""
    residuals = np.full(len(ngrams), _NO_PREDICTION, np.int16)
    positions = np.arange(np.diff(offsets).max()) << 8
    for start, end in pairwise(offsets.tolist()):
        text_ngrams = ngrams[start:end]
        # Sorting packed (context, position, byte) keys makes successive occurrences of a context adjacent.
        keys = (
            arrays.hash_to_buckets(text_ngrams >> 8, 23) << 40
            | positions[: len(text_ngrams)]
            | text_ngrams & 255
        )
        keys.sort()
        key_diffs = (keys[1:] ^ keys[:-1]) & ~_POSITION_BITS
        residuals[start:end][(keys[1:] & _POSITION_BITS) >> 8] = np.minimum(
            key_diffs, _NO_PREDICTION
        ).astype(np.int16)
    return residuals


def _error(logits: np.ndarray) -> np.ndarray:
    """Return the probability assigned to the incorrect bit."""
    return (1 - np.tanh(logits / 2)) / 2
