"""Vectorised words and substring hashes over Arrow text columns.

Tasks read the UTF-8 bytes of a whole batch in place and work on them with
numpy, so that no Python code runs per word or per byte. Batches are cut into
slices of whole texts to bound memory; one text longer than a slice is a slice
of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_class(excluded: list[tuple[int, int]]) -> np.ndarray:
    """A table of 256 flags: True for bytes outside the given closed ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in excluded:
        table[low : high + 1] = False
    return table


#: Runs without ASCII white space.
SPACED = byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: Runs of digits, lower-case letters and everything beyond ASCII; upper case counts as lower.
ALNUM = byte_class([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])


@lru_cache(maxsize=8)
def _byte_values(seed: int, lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD + np.uint64(seed))
    if lower:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd multiplier and of its inverse modulo 2**64, up to n."""
    if seed not in _POWERS or len(_POWERS[seed][0]) <= n:
        base = (0xD6E8FEB86659FD93 + 8 * seed) % 2**64
        size = 1 << (n + 1).bit_length()

        def table(factor: int) -> np.ndarray:
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        _POWERS[seed] = table(base), table(pow(base, -1, 2**64))
    return _POWERS[seed]


class Rolling:
    """Hashes of any range of a sequence of 64-bit values in constant time.

    Equal ranges hash alike wherever they stand. ``seed`` picks one of several
    independent functions; two of them together act as one of 128 bits.
    """

    def __init__(self, values: np.ndarray, seed: int = 0):
        power, self.inverse = _powers(seed, len(values))
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * power[: len(values)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` values, by its start."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size : size + n] - self.sums[:n]) * self.inverse[:n])


def byte_hashes(data: np.ndarray, seed: int = 0, lower: bool = False) -> Rolling:
    return Rolling(_byte_values(seed, lower)[data], seed)


class Texts:
    """A run of whole texts: their bytes end to end, and where each begins."""

    def __init__(self, first: int, data: np.ndarray, bounds: np.ndarray):
        self.first, self.data, self.bounds = first, data, bounds

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def rows(self) -> slice:
        return slice(self.first, self.first + len(self))

    def words(self, kind: np.ndarray) -> Words:
        return Words(self, kind)


class Words:
    """The words of a slice of texts: byte ranges, and each text's range of words."""

    def __init__(self, texts: Texts, kind: np.ndarray):
        inside = kind[texts.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        first = texts.bounds[:-1][np.diff(texts.bounds) > 0]
        last = texts.bounds[1:][np.diff(texts.bounds) > 0] - 1
        begins[first], ends[last] = inside[first], inside[last]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.bounds = np.searchsorted(self.start, texts.bounds)
        self.texts = texts

    def __len__(self) -> int:
        return len(self.start)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owner(self) -> np.ndarray:
        """For each word, the number of its text within the slice."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def room(self) -> np.ndarray:
        """For each word, how many words its text has from there on."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def hashes(self, seed: int = 0, lower: bool = False) -> np.ndarray:
        return byte_hashes(self.texts.data, seed, lower)(self.start, self.end)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string or binary column into slices of whole texts; null counts as empty."""
    wide = pa.large_binary()
    column = column.cast(pa.large_string()) if pa.types.is_string(column.type) else column
    column = column.cast(wide)
    if column.null_count:
        column = pc.fill_null(column, pa.scalar(b"", wide))
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, by the first of them."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:]) if len(out) > step else out[:0]
        done += step
    return out


def ranges(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... count - 1 for each count, end to end."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def list_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list column whose i-th list is values[bounds[i]:bounds[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
