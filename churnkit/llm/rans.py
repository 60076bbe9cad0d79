"""Static range asymmetric numeral system with interleaved states, in numpy.

A block of ids is spread over many lanes, each with a coder state of its own;
one numpy step codes one id of every lane. All blocks share one frequency table.
"""

import numpy as np

PRECISION = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_MASK = np.uint64((1 << PRECISION) - 1)
_BITS = np.uint64(PRECISION)


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Frequencies that sum to 2**PRECISION, at least 1 for every counted id."""
    counts = np.asarray(counts, np.float64)
    total, target = counts.sum(), 1 << PRECISION
    present = counts > 0
    if not present.any():
        return np.zeros(len(counts), np.uint64)
    if present.sum() > target:
        raise ValueError(f"more than {target} different ids")
    scaled = np.where(present, np.maximum(1, np.floor(counts / total * target)), 0).astype(np.int64)
    rest = target - int(scaled.sum())
    by_size = np.argsort(-scaled, kind="stable")
    while rest:  # the most frequent ids give or take what rounding left over
        room = scaled[by_size] - 1 if rest < 0 else np.full(len(by_size), rest)
        step = np.minimum(room, -(-abs(rest) // 64)).clip(0)
        step = np.where(np.cumsum(step) <= abs(rest), step, 0)
        if not step.any():
            step[np.argmax(room > 0)] = 1
        scaled[by_size] += np.sign(rest) * step
        rest = target - int(scaled.sum())
    return scaled.astype(np.uint64)


class Coder:
    """Encodes and decodes blocks of ids with one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.freq = np.asarray(frequencies, np.uint64)
        self.cum = np.cumsum(self.freq) - self.freq
        self.symbol = np.repeat(np.arange(len(self.freq), dtype=np.int32), self.freq.astype(np.int64))

    @staticmethod
    def lanes(n: int) -> int:
        """States for a block of n ids: few for short blocks, as each takes 8 bytes."""
        return int(np.clip(n // 256, 1, 4096))

    def encode(self, ids: np.ndarray) -> bytes:
        """Final states of all lanes, then the 32-bit words in reading order."""
        lanes = self.lanes(len(ids))
        state = np.full(lanes, _LOW, np.uint64)
        words = []
        for row in range(-(-len(ids) // lanes) - 1, -1, -1):
            s = ids[row * lanes:(row + 1) * lanes]
            x, f = state[:len(s)], self.freq[s]
            full = x >= f << np.uint64(63 - PRECISION)
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> _WORD, x)
            q = x // f
            state[:len(s)] = (q << _BITS) + (x - q * f) + self.cum[s]
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
        return state.astype("<u8").tobytes() + stream.astype("<u4").tobytes()

    def decode(self, data: bytes, n: int) -> np.ndarray:
        """The n ids of a block."""
        lanes = self.lanes(n)
        state = np.frombuffer(data, "<u8", lanes).astype(np.uint64)
        stream = np.frombuffer(data, "<u4", offset=8 * lanes).astype(np.uint64)
        out, at = np.empty(n, np.int32), 0
        for first in range(0, n, lanes):
            x = state[:min(lanes, n - first)]
            slot = x & _MASK
            s = self.symbol[slot]
            out[first:first + len(x)] = s
            x = self.freq[s] * (x >> _BITS) + slot - self.cum[s]
            low = np.flatnonzero(x < _LOW)
            x[low] = (x[low] << _WORD) | stream[at:at + len(low)]
            at += len(low)
            state[:len(x)] = x
        if at != len(stream) or (state != _LOW).any():
            raise ValueError("damaged block: its states do not return to their start")
        return out
