"""Vectorised helpers for the work that a task does on a block of texts."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task's working memory is a small multiple of this, or of its longest text if that is larger.
BLOCK_BYTES = 1 << 20

# Odd multipliers with well-spread bits: the golden ratio and the two of SplitMix64.
GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def iter_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of at most ``limit`` bytes. A longer text is a slice of its own."""
    _, bounds = flatten_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(
            first + 1, np.searchsorted(bounds, bounds[first] + limit, "right") - 1
        )
        yield texts[first:last]
        first = last


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, without a copy, and the bounds between them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where pieces of these sizes begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes of many ranges, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_runs(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal stretches of one value other than zero."""
    padded = np.pad(kinds, 1)
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    wanted = np.flatnonzero(padded[edges + 1])
    return edges[wanted], edges[wanted + 1]


def hash_integers(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole number."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * np.uint64(_FIRST_MIX)
    values = (values ^ (values >> 27)) * np.uint64(_SECOND_MIX)
    return values ^ (values >> 31)


class SpanHasher:
    """Hashes any span of an unsigned sequence in constant time, whatever its position."""

    def __init__(self, values: np.ndarray):
        self._powers = np.cumprod(np.broadcast_to(np.uint64(GOLDEN), len(values) + 1))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(values, self._powers[:-1], out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._undo = np.uint64(pow(GOLDEN, -len(values), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[::-1][starts]
        return hash_integers(aligned * self._undo)


class Characters:
    """Texts laid end to end as code points, each followed by a line break."""

    def __init__(self, texts: Sequence[str]):
        self.text = "\n".join(texts) + "\n"
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts])
        self.codes = np.frombuffer(self.text.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def map(self, function: Callable[[str], int], dtype: type) -> np.ndarray:
        """The function's value at every position. It is called once per distinct character."""
        table = np.zeros(self._alphabet[-1] + 1, dtype)
        table[self._alphabet] = [function(chr(code)) for code in self._alphabet]
        return table.take(self.codes)

    def lowered(self) -> np.ndarray:
        """The code points in lower case."""
        return self.map(lambda character: ord(character.lower()[0]), np.uint32)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text in which each position lies."""
        return np.searchsorted(self.bounds, positions, "right") - 1


def isin_words(hashes: np.ndarray, words: Sequence[str]) -> np.ndarray:
    """Which hashes of spans of lowered characters are those of the listed words."""
    listed = Characters(words)
    known = SpanHasher(listed.lowered())(listed.bounds[:-1], listed.bounds[1:] - 1)
    return pc.is_in(pa.array(hashes), pa.array(known)).to_numpy(zero_copy_only=False)
