"""Hashes of words and of windows of consecutive words, for Arrow batches of texts.

A word is a maximal run of characters other than ASCII white space (space, tab,
line feed, vertical tab, form feed, carriage return). Hashes are 64-bit polynomial
(Rabin-Karp) hashes, computed with numpy over the raw UTF-8 bytes of a whole slice
of documents at once. They depend only on the words, never on the batch, so that
equal windows get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = 0xD6E8FEB86659FD93


def _alphabet(separators: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes are inside words, and the code of each byte in a hash."""
    codes = np.where(separators, np.uint64(0), _BYTE_CODES)
    if fold_case:
        codes[65:91] = codes[97:123]
    return ~separators, codes


_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
PLAIN = _alphabet(_SPACE, False)
FOLDED = _alphabet(_SPACE, True)
#: Runs of letters (every non-ASCII character counts as one) instead of words, A-Z lower-cased.
LETTERS = _alphabet(~_LETTER, True)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


@dataclass
class Words:
    """Words of a run of documents. ``bounds[i]:bounds[i + 1]`` are those of document ``first + i``;
    ``starts`` and ``ends`` are byte positions in ``data``, where the texts begin at ``offsets``."""

    first: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string array; null texts count as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return offsets, data


def words_of(texts: pa.Array, alphabet: tuple[np.ndarray, np.ndarray] = PLAIN) -> Iterator[Words]:
    """The words of every text, in slices of about ``SLICE_BYTES`` (one document at least)."""
    if not len(texts):
        return
    offsets, data = _text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = data[offsets[first]:offsets[last]]
        yield _slice_words(first, part, offsets[first:last + 1] - offsets[first], *alphabet)
        first = last


def text_slices(batch: pa.RecordBatch, size: int, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes in a column, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _slice_words(first: int, data: np.ndarray, offsets: np.ndarray, is_inside: np.ndarray, codes: np.ndarray) -> Words:
    inside = is_inside[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[begins] = inside[begins]
    starts = np.flatnonzero(opens)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(first, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none, data, offsets)
    limits = np.append(starts[1:], len(data))
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | opens[1:]
    lengths = np.flatnonzero(closes) + 1 - starts
    powers = np.full(int((limits - starts).max()), _BYTE_BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    tail = data[starts[0]:]
    codes = codes[tail]
    codes *= powers[np.arange(len(tail)) - np.repeat(starts - starts[0], limits - starts)]
    hashes = mix(np.add.reduceat(codes, starts - starts[0]) + lengths.astype(np.uint64))
    return Words(first, hashes, np.searchsorted(starts, offsets), starts, starts + lengths, data, offsets)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` consecutive words, by doubling: ``len(words) - width + 1`` values."""
    if len(words) < width:
        return np.zeros(0, np.uint64)
    size = len(words) - width + 1
    total, done, span, block = np.zeros(size, np.uint64), 0, 1, words
    while True:
        if width & span:
            total = total * _power(span) + block[done:done + size]
            done += span
        if span * 2 > width:
            return mix(total)
        block = block[:-span] * _power(span) + block[span:]
        span *= 2


def _power(span: int) -> np.uint64:
    return np.uint64(pow(_WORD_BASE, span, 2**64))


def document_windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window that lies inside one document: its hash, the document's index in ``words``, and the
    position of its first word in that document."""
    sizes = np.maximum(words.counts - width + 1, 0)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    places = np.arange(len(owners)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    if not len(owners):
        return np.zeros(0, np.uint64), owners, places
    return window_hashes(words.hashes, width)[words.bounds[owners] + places], owners, places


def pack(values: np.ndarray) -> bytes:
    """Integers as bytes, all lowest bytes first: columns of like bytes compress well in a shuffle.

    Hashes (unsigned 64-bit) are mostly sorted, so each is stored as its difference from the one before.
    """
    if values.dtype == np.uint64:
        values = np.diff(values, prepend=np.uint64(0))
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    values = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()
    return np.cumsum(values, dtype=np.uint64) if kind is np.uint64 else values
