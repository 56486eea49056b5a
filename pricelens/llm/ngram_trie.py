"""A compact read-only trie of word pairs.

Level one holds the contexts, level two their successors with quantised smoothed
probabilities.  Sorted ids and the pointers between the levels are monotone, so
they are stored in Elias-Fano form: low bits packed, high bits in unary.  The
levels lie one after another in a memory-mapped file without a name, which the
system frees with the process.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Log10 probabilities from -STEPS * STEP to 0 in one byte; code 0 means none.
STEPS, STEP = 254, 0.035


def quantise(probability: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        steps = np.rint(-np.log10(probability) / STEP)
    return np.where(probability > 0, 1 + np.clip(steps, 0, STEPS), 0).astype(np.uint8)


#: Probability of each code.
VALUES = np.r_[0.0, 10 ** (-STEP * np.arange(STEPS + 1))]


def elias_fano(values: np.ndarray) -> tuple[tuple[int, int], np.ndarray]:
    """Encode ascending non-negative integers: ((count, low bits), bytes)."""
    n = len(values)
    low_bits = max(0, int(np.log2(max(int(values[-1]), 1) / n))) if n else 0
    high = np.zeros(int(values[-1] >> low_bits) + n if n else 0, dtype=np.uint8)
    high[(values >> low_bits) + np.arange(n)] = 1
    low = (values[:, None] >> np.arange(low_bits)[None, :] & 1).astype(np.uint8)
    return (n, low_bits), np.r_[np.packbits(low.ravel()), np.packbits(high)]


def read_elias_fano(shape: tuple[int, int], data: np.ndarray) -> np.ndarray:
    n, low_bits = shape
    split = -(-n * low_bits // 8)
    low = np.unpackbits(data[:split], count=n * low_bits).reshape(n, low_bits)
    values = (np.flatnonzero(np.unpackbits(data[split:]))[:n] - np.arange(n)) << low_bits
    for bit in range(low_bits):
        values |= low[:, bit].astype(np.int64) << bit
    return values


class PairTrie:
    """``contexts`` and ``successors`` are 31-bit ids, sorted as pairs without repeats."""

    def __init__(self, contexts: np.ndarray, successors: np.ndarray, probability: np.ndarray, backoff: np.ndarray):
        own, first = np.unique(contexts, return_index=True)
        rank = np.repeat(np.arange(len(own)), np.diff(np.r_[first, len(contexts)]))
        # The rank in front makes the successors of all contexts one ascending sequence.
        levels = [elias_fano(own), elias_fano(np.r_[first, len(contexts)]), elias_fano(rank << 32 | successors)]
        parts = [data for _, data in levels] + [quantise(probability), quantise(backoff[first])]
        self.shapes = [shape for shape, _ in levels]
        self.ends = np.cumsum([0, *map(len, parts)])
        with tempfile.TemporaryFile() as file:
            for part in parts:
                file.write(part.tobytes())
            file.write(b"\0")  # an empty file can't be mapped
            file.flush()
            self.file = np.memmap(file, dtype=np.uint8, mode="r")

    def _level(self, i: int) -> np.ndarray:
        data = self.file[self.ends[i] : self.ends[i + 1]]
        return read_elias_fano(self.shapes[i], data) if i < len(self.shapes) else data

    def open(self):
        """A function from (contexts, successors) to codes of their probabilities
        and of the contexts' backoff weights; 0 if unknown."""
        contexts, pointers, successors, probability, backoff = map(self._level, range(5))

        def find(context: np.ndarray, successor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            if not len(contexts):
                none = np.zeros(len(context), dtype=np.uint8)
                return none, none
            i = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            known = contexts[i] == context
            at = np.searchsorted(successors, i << 32 | successor)  # the next one from there on
            inside = at < pointers[i + 1]
            at = np.where(inside, at, 0)
            hit = known & inside & (successors[at] == (i << 32 | successor))
            return np.where(hit, probability[at], 0), np.where(known, backoff[i], 0)

        return find
