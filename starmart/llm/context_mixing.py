"""Vectorized logistic context mixing (Mahoney, 2005).

Each byte is predicted as eight bits. Several predictors each look up how often a 0 and a 1 followed
their hashed context. Their log-odds are summed with gated weights, selected by the position in the
word and each predictor's confidence, and an adaptive probability map then refines the sum. The
weights and the map are trained online by gradient descent on the coding cost.

A context extends back to the start of the word or, for a word's first byte, over the previous word.
Identical words therefore have the same cost at any position and need to be evaluated only once.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import GOLDEN_GAMMA, flatten_bytes, ranges
from starmart.llm.logistic import sigmoid
from starmart.llm.words import SliceHasher

# Context lengths in bytes for the predictors that share a table. One more uses the whole word.
ORDERS = (1, 2, 3, 5)
_NUM_PREDICTORS = len(ORDERS) + 1
_NUM_POSITIONS = 8
_CONFIDENCE_LEVELS = 16
_MAX_LOGIT = 12
_NUM_KNOTS = 2 * _MAX_LOGIT + 2
_LEVELS_PER_NAT = 8
_KEY_BATCH_SIZE = 1 << 15

# Per byte: its bits, most significant first, and each bit's tree node (a 1, then the earlier bits).
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)).reshape(256, 8)
NODES = (np.arange(256, 512)[:, None] >> np.arange(8, 0, -1)).astype(np.int32)

# A byte to predict, with its short-context slots and the whole-word context state for each bit.
EVENT_DTYPE = np.dtype(
    [
        ("slots", "<i4", len(ORDERS)),
        ("word_states", "<u2", 8),
        ("place", "<i2"),
        ("value", "<i2"),
    ]
)


def quantize_counts(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Quantize a context's zero and one counts on a log scale and pack them into two bytes."""
    levels = np.rint(_LEVELS_PER_NAT * np.log(np.float32([zeros, ones]) + 1))
    high, low = np.minimum(levels, 255).astype(np.uint16)
    return high << 8 | low


def _dequantize_all_states() -> list[np.ndarray]:
    return [
        np.rint(np.expm1(level / _LEVELS_PER_NAT))
        for level in divmod(np.arange(1 << 16), 256)
    ]


def hashes_to_slots(hashes: np.ndarray, table_size: int) -> np.ndarray:
    """Map context hashes to table slots. ``table_size`` must be a power of two."""
    return (hashes >> np.uint64(65 - table_size.bit_length())).astype(np.int32)


def lookup_states(
    table: np.ndarray, slots: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up the states for the eight bits of a byte at each of ``slots``."""
    return table.take(slots[..., None] ^ NODES[values])


def _gather_states(table: np.ndarray, events: np.ndarray) -> np.ndarray:
    short_states = lookup_states(
        table, np.ascontiguousarray(events["slots"].T), events["value"]
    )
    return np.concatenate([short_states, events["word_states"][None]])


class Cuts(NamedTuple):
    """Bytes to predict, each with the word index and end offset of its context."""

    words: np.ndarray
    ends: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Cuts":
        """Return the cuts selected by ``indices``."""
        return Cuts(*(column[indices] for column in self))


class PaddedWords:
    """Words padded with a space on each side."""

    def __init__(self, words: pa.Array | pa.ChunkedArray):
        self._bytes, offsets = flatten_bytes(
            pc.binary_join_element_wise("", words, "", " ")
        )
        self._bounds = pa.array(offsets, pa.int32()).to_numpy()
        self._hash = SliceHasher(self._bytes + np.uint16(1))

    def __len__(self) -> int:
        return len(self._bounds) - 1

    def inner_cuts(self) -> Cuts:
        """Return cuts for every byte after a word's first, including the trailing space."""
        sizes = np.diff(self._bounds) - 2
        ends = ranges(self._bounds[:-1] + 2, sizes).astype(np.int32)
        return Cuts(
            np.arange(len(self), dtype=np.int32).repeat(sizes), ends, self._bytes[ends]
        )

    def link_cuts(self, words: np.ndarray, next_bytes: np.ndarray) -> Cuts:
        """Return cuts for the first byte of the token that follows each of ``words``."""
        return Cuts(
            words.astype(np.int32), self._bounds[words + 1], next_bytes.astype(np.uint8)
        )

    def keys(self, cuts: Cuts) -> np.ndarray:
        """Return keys with the whole-word context hash in the top 56 bits, then the target byte."""
        keys = np.empty(len(cuts.ends), np.uint64)
        for start in range(0, len(keys), _KEY_BATCH_SIZE):
            batch = cuts.take(rows := slice(start, start + _KEY_BATCH_SIZE))
            keys[rows] = (
                self._hash(self._bounds[batch.words], batch.ends) << 8 | batch.values
            )
        return keys

    def slots(self, cuts: Cuts, table_size: int) -> np.ndarray:
        """Return the table slots of the short contexts, one row per order."""
        starts = self._bounds[cuts.words]
        slots = np.empty((len(ORDERS), len(cuts.ends)), np.int32)
        salts = np.cumprod(np.full(len(ORDERS), GOLDEN_GAMMA))
        for row, order, salt in zip(slots, ORDERS, salts):
            hashes = self._hash(np.maximum(starts, cuts.ends - order), cuts.ends)
            row[:] = hashes_to_slots(hashes * salt, table_size)
        return slots

    def places(self, cuts: Cuts) -> np.ndarray:
        """Return each byte's position in its word, capped to the range used by the gate."""
        positions = np.minimum(
            cuts.ends - self._bounds[cuts.words] - 1, _NUM_POSITIONS - 1
        )
        return np.where(cuts.ends == self._bounds[cuts.words + 1], 0, positions)


class _Prediction(NamedTuple):
    inputs: np.ndarray
    chosen_weights: np.ndarray
    mixed: np.ndarray
    lower_knots: np.ndarray
    upper_shares: np.ndarray
    refined: np.ndarray


class Mixer:
    """A gated logistic mixer whose output is refined by an adaptive probability map."""

    def __init__(self):
        zeros, ones = _dequantize_all_states()
        self._log_odds = np.log((ones + 0.3) / (zeros + 0.3)).astype(np.float32)
        self._confidence = np.minimum(
            np.log2(1 + zeros + ones), _CONFIDENCE_LEVELS - 1
        ).astype(np.int16)
        self.weights = np.full(
            _NUM_POSITIONS * _CONFIDENCE_LEVELS**2 * _NUM_PREDICTORS,
            1 / _NUM_PREDICTORS,
            np.float32,
        )
        self.corrections = np.zeros(256 * _NUM_KNOTS, np.float32)

    def _predict(self, states: np.ndarray, events: np.ndarray) -> _Prediction:
        inputs = self._log_odds.take(states)
        confidence = self._confidence.take(states)
        gate = events["place"][:, None] * _CONFIDENCE_LEVELS + confidence[-1]
        predictors = np.arange(_NUM_PREDICTORS, dtype=np.int16)[:, None, None]
        weight_indices = (
            gate * _NUM_PREDICTORS + predictors
        ) * _CONFIDENCE_LEVELS + confidence
        mixed = (self.weights.take(weight_indices) * inputs).sum(axis=0)
        position = np.clip(mixed, -_MAX_LOGIT, _MAX_LOGIT) + _MAX_LOGIT
        frac = position - np.floor(position)
        knot = NODES[events["value"]] * _NUM_KNOTS + position.astype(np.int32)
        lower = self.corrections.take(knot)
        upper = self.corrections.take(knot + 1)
        refined = mixed + lower + frac * (upper - lower)
        return _Prediction(inputs, weight_indices, mixed, knot, frac, refined)

    def costs(self, table: np.ndarray, events: np.ndarray) -> np.ndarray:
        """Return the coding cost of each event's byte, in bits."""
        nats = np.empty(len(events))
        for start in range(0, len(nats), 1024):
            batch = events[rows := slice(start, start + 1024)]
            pred = self._predict(_gather_states(table, batch), batch)
            error_logits = pred.refined * np.float32([1, -1])[BITS[batch["value"]]]
            nats[rows] = np.log1p(np.exp(np.minimum(error_logits, 80))).sum(axis=1)
        return nats / np.log(2)

    def learn(
        self,
        table: np.ndarray,
        events: np.ndarray,
        counts: np.ndarray,
        learning_rate: float = 0.1,
        batch_size: int = 512,
    ) -> None:
        """Train the mixer with AdaGrad on mini-batches of ``batch_size`` events.

        Each event is weighted by its number of occurrences, given by ``counts``.
        The context counts already include these events, so leave-one-out counts are used.
        Otherwise the mixer would overfit to contexts that occur only once.
        """
        zeros, ones = _dequantize_all_states()
        loo_zeros = np.maximum(zeros - 1, 0)
        loo_ones = np.maximum(ones - 1, 0)
        loo_states = np.stack(
            [quantize_counts(loo_zeros, ones), quantize_counts(zeros, loo_ones)]
        )
        weight_sq_grads, correction_sq_grads = map(
            np.ones_like, (self.weights, self.corrections)
        )
        mean_count = np.float32(counts.mean(dtype=float))

        def adagrad_step(
            params: np.ndarray, sq_grads: np.ndarray, indices, grads
        ) -> None:
            total_grad = np.bincount(np.ravel(indices), np.ravel(grads), len(params))
            sq_grads += total_grad**2
            params += learning_rate * total_grad / np.sqrt(sq_grads)

        for start in range(0, len(events), batch_size):
            batch = events[start : start + batch_size]
            bits = BITS[batch["value"]]
            sample_weights = counts[start : start + batch_size, None] / mean_count
            pred = self._predict(loo_states[bits, _gather_states(table, batch)], batch)
            grads = pred.inputs * (sample_weights * (bits - sigmoid(pred.mixed)))
            adagrad_step(self.weights, weight_sq_grads, pred.chosen_weights, grads)
            knots, frac = pred.lower_knots, pred.upper_shares
            grads = np.stack([1 - frac, frac]) * (
                sample_weights * (bits - sigmoid(pred.refined))
            )
            adagrad_step(
                self.corrections, correction_sq_grads, [knots, knots + 1], grads
            )
