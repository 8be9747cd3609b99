"""Word shingles of whole Arrow text batches, hashed with NumPy.

Words are separated by ASCII white space and compared after lower-casing
A-Z; every other byte counts.  A word's hash is a polynomial over its bytes
taken from one running sum per batch, so the work per text is a few array
operations whatever the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1_000_000          # text bytes handled by one round of array operations

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, n of each."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_MULTIPLIER), -1, 2**64))
        for name, base in (("up", _MULTIPLIER), ("down", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into runs of rows of about `limit` bytes.

    Yields (first row, byte offsets of the run's rows from 0, bytes).  Null
    texts have no bytes.  A single longer text makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, n)
        yield first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]]
        first = last


def word_spans(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word of a run of texts, and each text's
    first word: text i has the words bounds[i] to bounds[i + 1]."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~_WHITE[data]
    edge = np.zeros(len(data) + 1, bool)          # a text begins here
    edge[offsets] = True
    begins = edge[:-1].copy()
    begins[1:] |= ~inside[:-1]
    closes = edge[1:].copy()
    closes[:-1] |= ~inside[1:]
    closes[-1] = True
    starts = np.flatnonzero(inside & begins)
    return starts, np.flatnonzero(inside & closes) + 1, np.searchsorted(starts, offsets)


def word_hashes(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a run of texts, and each text's first word."""
    starts, ends, bounds = word_spans(offsets, data)
    return span_hashes(data, starts, ends), bounds


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch of bytes; equal stretches (A-Z as a-z) hash alike."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of k words inside a text, with repeats, in order.

    A text of fewer than k words, but at least one, has its whole word
    sequence as its only shingle.  Returns (hashes, bounds) as word_hashes.
    """
    counts = np.diff(bounds)
    if not len(words):
        return words, bounds
    padded = np.concatenate([words, np.zeros(k - 1, np.uint64)])
    total = np.zeros(len(words), np.uint64)
    for i in range(k):
        total = total * _MULTIPLIER + padded[i:i + len(words)]
    text = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(words)) - bounds[text]
    whole = position + k <= counts[text]
    short = np.flatnonzero((counts > 0) & (counts < k))
    for i in short:
        own = np.uint64(int(counts[i]))
        for w in words[bounds[i]:bounds[i + 1]]:
            own = np.uint64((int(own) * int(_MULTIPLIER) + int(w)) % 2**64)
        total[bounds[i]] = own
    whole[bounds[short]] = True
    kept = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    return mix(total[whole]), np.concatenate([[0], np.cumsum(kept)])


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for _, offsets, data in text_slices(texts):
        hashes, bounds = shingle_hashes(*word_hashes(offsets, data), k)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            own = np.sort(hashes[a:b])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if b > a else own
