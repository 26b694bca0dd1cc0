"""Words of Arrow text columns as 64-bit hashes, computed with numpy over the column's own bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return; A-Z are
lower-cased and every other character stays. Null texts have no words. Equal words have equal hashes in every
process; of n distinct words, about n*n / 2**65 pairs share one by chance.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_LOWER = np.arange(256)
_LOWER[65:91] += 32
#: One random number for each byte value, the same for both cases of A-Z.
BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[[ord(c) for c in string.punctuation]] = 32
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


@dataclass
class Words:
    """Hashes of all words of a batch; those of text i are hashes[bounds[i]:bounds[i + 1]].

    starts and ends are byte positions in data, the texts' joined UTF-8 bytes.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit of the result depends on every bit given."""
    out = values ^ (values >> np.uint64(31))
    out = out * np.uint64(0x7FB5D329728EA185)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x81DADEF4BC2DD44D)
    return out ^ (out >> np.uint64(33))


_UP, _DOWN = powers(BASE, SLICE_BYTES), powers(INVERSE, SLICE_BYTES)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined UTF-8 bytes of a text column and the n + 1 positions where texts begin and end."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    _, offsets, data = texts.buffers()
    if not n or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where words start and end; a word never crosses from one text into the next."""
    filled = ~SPACES[data]
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    stops = filled.copy()
    stops[:-1] &= ~filled[1:]
    inner = bounds[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    begins[inner] = filled[inner]
    stops[inner - 1] = filled[inner - 1]
    return np.flatnonzero(begins), np.flatnonzero(stops) + 1


def span_hashes(codes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash data[start:end] of ascending spans that do not overlap; codes holds a number for each byte value.

    With running sums of code * BASE**position, a span's hash is a difference of two sums times BASE**-start.
    """
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + SLICE_BYTES, side="right")))
        size = int(ends[j - 1] - first)
        up, down = (_UP, _DOWN) if size <= SLICE_BYTES else (powers(BASE, size), powers(INVERSE, size))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[first : first + size]] * up[:size], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


def hash_words(texts: pa.Array, signs: bool = True) -> Words:
    """Hashes of all words; without signs, ASCII punctuation separates words as spaces do."""
    data, bounds = text_bytes(texts)
    if not signs:
        data = PLAIN[data]
    starts, ends = word_spans(data, bounds)
    return Words(span_hashes(BYTE_CODES, data, starts, ends), np.searchsorted(starts, bounds), starts, ends, data)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n neighbouring values, in order; empty when there are fewer than n."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k, factor in enumerate(powers(BASE, n + 1)[1:]):
        out += hashes[k : len(hashes) - n + 1 + k] * factor
    return mix(out)


def sliced(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about size bytes of text each, so that working memory stays bounded."""
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j
