"""Vectorised tokenisation: words, lines and their 64-bit hashes from Arrow text.

A word is a run of bytes outside ``\\x20`` and ``\\x09-\\x0D``.  All functions
work on whole columns of text at once with numpy, so a task handles a batch of
documents without a Python loop over words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)
SLICE_BYTES = 2 << 20
#: Ranges of more bytes are hashed one by one with BLAKE2: long texts of few letters can be
#: built so that their sums of powers are equal.
LONG_RANGE = 256


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so equality is kept)."""
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return x ^ (x >> U64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(MULTIPLIER)) | U64(1)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[65:91] = BYTE_CODES[97:123]
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {MULTIPLIER: np.ones(1, U64), INVERSE: np.ones(1, U64)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for later calls."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=U64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=U64)
    return _powers[base][:n]


@dataclass
class Spans:
    """Byte ranges in a buffer, grouped by document.

    Ranges of document i are ``doc[i]:doc[i + 1]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray

    def hashes(self, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
        """One 64-bit hash for each range, equal for equal bytes."""
        sums = np.zeros(len(self.data) + 1, U64)
        np.cumsum(codes[self.data] * powers(MULTIPLIER, len(self.data)), out=sums[1:])
        out = mix((sums[self.end] - sums[self.start]) * powers(INVERSE, len(self.data) + 1)[self.start])
        for i in np.flatnonzero(self.end - self.start > LONG_RANGE):
            found = self.data[self.start[i]:self.end[i]].tobytes()
            digest = hashlib.blake2b(found.lower() if codes is LOWER_CODES else found, digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
        return out

    def owner(self) -> np.ndarray:
        """The document's index for each range."""
        return np.repeat(np.arange(len(self.doc) - 1), np.diff(self.doc))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's offsets; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_spans(texts: pa.Array, separators: np.ndarray = IS_SPACE) -> Spans:
    """The words of each text; ``separators`` tells which bytes lie between words."""
    data, offsets = text_buffer(texts)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    start, end = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    start[offsets] |= inside[offsets + 1]  # texts lie side by side: words end where texts do
    end[offsets] |= inside[offsets]
    start = np.flatnonzero(start[:-1])
    return Spans(data, start, np.flatnonzero(end), np.searchsorted(start, offsets))


def cut_after_letters(words: Spans, marks: bytes = b".,;:!?") -> Spans:
    """Words cut where one of ``marks`` follows an ASCII letter."""
    letter, mark = np.zeros(256, bool), np.zeros(256, bool)
    letter[[*range(65, 91), *range(97, 123)]] = True
    mark[list(marks)] = True
    cut = np.flatnonzero(letter[words.data[:-1]] & mark[words.data[1:]]) + 1
    cut = cut[np.isin(cut, words.start, invert=True)]  # not where two texts meet
    start = np.sort(np.concatenate([words.start, cut]), kind="stable")
    end = np.sort(np.concatenate([words.end, cut]), kind="stable")
    borders = np.append(words.start, len(words.data))[words.doc]
    return Spans(words.data, start, end, np.searchsorted(start, borders))


def line_spans(texts: pa.Array) -> Spans:
    """The lines of each text, split at ``\\n`` alone; an empty text has one."""
    data, offsets = text_buffer(texts)
    breaks = np.flatnonzero(data == 10)
    start = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, offsets[1:]]), kind="stable")
    counts = np.searchsorted(breaks, offsets[1:]) - np.searchsorted(breaks, offsets[:-1]) + 1
    return Spans(data, start, end, np.concatenate([[0], np.cumsum(counts)]))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text.

    A single text is never cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """An Arrow list column from one flat array and its offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... for count[0] values, then start[1], ..."""
    ends = np.cumsum(count)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(start - (ends - count), count)
