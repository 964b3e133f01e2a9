"""Word hashes and word shingles of whole Arrow text columns, computed with numpy.

A word is a maximal run of letters and digits; case is ignored.  Every byte of
a non-ASCII character counts as part of a word, so text without spaces forms
one word per run.  All functions work on a column at once, in segments of
about a megabyte, so that memory follows the batch and not the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BYTE = np.zeros(256, dtype=bool)
_WORD_BYTE[128:] = True
for _low, _high in (("0", "9"), ("a", "z"), ("A", "Z")):
    _WORD_BYTE[ord(_low):ord(_high) + 1] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_PLACE = mix(np.arange(1001, 1001 + 64, dtype=np.uint64)) | np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if size > _SEGMENT:
        return _make_powers(size)
    if not _powers:
        _powers[0] = _make_powers(_SEGMENT)
    return _powers[0]


def _make_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size + 1, base, dtype=np.uint64)
        factors[0] = 1
        both.append(np.cumprod(factors, dtype=np.uint64))
    return both[0], both[1]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and where each text starts (null counts as empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def batches_by_size(texts: pa.Array, most_bytes: int = 4 * _SEGMENT) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``most_bytes`` together; one longer text stands alone."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, end
        start = end


def word_hashes(texts: pa.Array, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hash of every word of a text column, and where each text's words start.

    With ``prefixes``, hashes are rows: the words' hashes, then those of their beginnings
    of so many bytes (a shorter word counts as its own beginning).
    """
    data, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
    hashes, starts, at = [], [], 0
    while at < len(data):
        end = min(at + _SEGMENT, len(data))
        if end < len(data):
            gaps = np.flatnonzero(~_WORD_BYTE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:
                later = np.flatnonzero(~_WORD_BYTE[data[end:]])
                end = end + int(later[0]) if len(later) else len(data)
        h, s = _segment_words(data[at:end], offsets[(offsets >= at) & (offsets < end)] - at,
                              prefixes)
        hashes.append(h)
        starts.append(s + at)
        at = end
    rows = np.concatenate(hashes, axis=1) if hashes else np.zeros((1 + len(prefixes), 0), dtype=np.uint64)
    places = np.searchsorted(np.concatenate(starts), offsets) if starts else np.zeros(len(texts) + 1, dtype=np.int64)
    return (rows if prefixes else rows[0]), places


def _segment_words(data: np.ndarray, text_starts: np.ndarray, prefixes: tuple[int, ...]) \
        -> tuple[np.ndarray, np.ndarray]:
    inside = _WORD_BYTE[data]
    joined = np.zeros(len(data) + 1, dtype=bool)  # joined[i]: bytes i - 1 and i belong to one word
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[text_starts] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    powers, inverse = _power_tables(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers[:len(data)], out=sums[1:])
    cuts = np.stack([ends, *(np.minimum(starts + length, ends) for length in prefixes)])
    return mix((sums[cuts] - sums[starts]) * inverse[starts]), starts


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each text's shingles start.

    A text of fewer words has one shingle made of all its words; a text without words has none.
    """
    counts = np.diff(offsets)
    n_shingles = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(n_shingles)])
    first = np.repeat(offsets[:-1] - out_offsets[:-1], n_shingles) + np.arange(out_offsets[-1])
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    total = np.zeros(len(first), dtype=np.uint64)
    for place in range(size):
        total += padded[first + place] * _PLACE[place]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        value = np.zeros(len(short), dtype=np.uint64)
        for place in range(size):
            there = place < counts[short]
            value += np.where(there, padded[offsets[:-1][short] + place], np.uint64(0)) * _PLACE[place]
        total[out_offsets[:-1][short]] = value
    return mix(total), out_offsets


def shingle_counts(shingles: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles and how often they occur: (text index, shingle, count).

    Shingles keep 40 bits here, which tells the shingles of one text apart, so that one
    64-bit sort serves a whole batch of fewer than 2**24 texts.
    """
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    keys = np.sort((text << np.uint64(40)) | (shingles >> np.uint64(24)))
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    counts = np.diff(np.concatenate([new, [len(keys)]]))
    distinct = keys[new]
    return (distinct >> np.uint64(40)).astype(np.int64), distinct & np.uint64((1 << 40) - 1), counts
