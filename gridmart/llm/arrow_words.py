"""Words of whole Arrow text columns as numpy arrays: spans in the UTF-8 buffer and 64-bit hashes.

Working on the bytes of a column keeps per-word Python objects out of the
executors. ASCII letters hash alike in either case, so texts need no lowering.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text to work on at a time; the arrays made of them take some twenty times as much.
SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: ASCII white space; everything else belongs to words.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Everything in ASCII but letters and digits.
NOT_ALNUM = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
#: Everything in ASCII but letters.
NOT_LETTER = byte_set((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def _letter_codes() -> np.ndarray:
    codes = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    codes[65:91] = codes[97:123]
    return codes


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for every i below n."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


_CODES = _letter_codes()
#: Powers are put together from those within a step and those of whole steps, so that no table grows with a text.
_STEP_BITS = 14
_STEP = 1 << _STEP_BITS
_UP, _DOWN = _powers(_BASE, _STEP), _powers(_INVERSE, _STEP)


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The column in row order, cut into pieces of about ``most_bytes``; a longer text stands alone."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + most_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a non-null large_string array and each row's offsets in them."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, offsets - offsets[0]


def word_spans(raw: np.ndarray, rows: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of non-separators, never across rows, and the first word of each row."""
    inside = ~separators[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = rows[:-1] < rows[1:]
    first[rows[:-1][filled]] = inside[rows[:-1][filled]]
    last[rows[1:][filled] - 1] = inside[rows[1:][filled] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, rows)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(29))
    return values * np.uint64(0x94D049BB133111EB)


class SpanHasher:
    """Hashes of any byte ranges of one buffer, each in constant time."""

    def __init__(self, raw: np.ndarray):
        self.sums = np.zeros(len(raw) + 1, np.uint64)
        sums = self.sums[1:]  # filled in place: a second array of this size would double a worker's memory
        np.take(_CODES, raw, out=sums, mode="clip")
        steps = len(raw) // _STEP + 1
        for k, power in enumerate(_powers(pow(_BASE, _STEP, 1 << 64), steps)):
            part = sums[k * _STEP:(k + 1) * _STEP]
            part *= _UP[:len(part)]
            part *= power
        np.cumsum(sums, out=sums)
        self.steps_down = _powers(pow(_INVERSE, _STEP, 1 << 64), steps)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        down = _DOWN[starts & (_STEP - 1)] * self.steps_down[starts >> _STEP_BITS]
        return mix((self.sums[ends] - self.sums[starts]) * down + (ends - starts).astype(np.uint64))


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that :class:`SpanHasher` gives these words inside a text."""
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw], dtype=np.int64)
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return SpanHasher(np.frombuffer(b"".join(raw), np.uint8))(starts, ends) if raw else np.zeros(0, np.uint64)


def batch_words(texts: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of one slice, and each row's offsets in them."""
    raw, rows = utf8(texts)
    starts, ends, first = word_spans(raw, rows, separators)
    return SpanHasher(raw)(starts, ends), first
