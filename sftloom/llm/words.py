"""Words of many texts at once: splitting and hashing as array operations on the UTF-8 bytes of an Arrow column.

A batch of texts is one array of bytes with the offset at which each text starts. Words are maximal runs of
bytes of a class and never cross texts. Nothing here loops over words in Python, so a pass costs some tens of
nanoseconds a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_M1, _M2, _M3 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Space and the controls from tab to carriage return separate words; every other byte belongs to one.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, *range(9, 14)]] = False

# ASCII digits, lower-case letters and all bytes of non-ASCII characters.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text (or one row), to bound a task's memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and where each text starts in them (with the end last). Null is empty."""
    column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word (with the number of words last)."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = in_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[offsets] = inside[offsets]
    starts = np.flatnonzero(begins)
    ends = np.empty(len(data) + 1, dtype=bool)  # the byte after a word
    ends[0], ends[1:] = False, inside[:-1] & ~inside[1:]
    cut = offsets[offsets > 0]
    ends[cut] = inside[cut - 1]
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range, read eight bytes at a time."""
    padded = np.zeros((len(data) // 8 + 2) * 8, np.uint8)
    padded[:len(data)] = data
    eights = padded.view("<u8")
    left = (ends - starts).astype(np.int64)
    hashes = mix(left.astype(np.uint64) + _M1)
    at, todo = starts.astype(np.int64), None
    while len(at):
        shift = ((at & 7) << 3).astype(np.uint64)
        block = at >> 3
        value = eights[block] >> shift
        value |= np.where(shift > 0, eights[block + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        short = np.clip(8 - left, 0, 8).astype(np.uint64) << np.uint64(3)
        value = np.where(short < 64, (value << (short & np.uint64(63))) >> (short & np.uint64(63)), np.uint64(0))
        if todo is None:
            hashes = mix(hashes * _M1 ^ value)
        else:
            hashes[todo] = mix(hashes[todo] * _M1 ^ value)
        more = np.flatnonzero(left > 8)
        todo = more if todo is None else todo[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes


def combine(*hashes: np.ndarray) -> np.ndarray:
    """One hash for a sequence of hashes; order matters."""
    out = hashes[0]
    for h in hashes[1:]:
        out = mix(out * _M1 + h)
    return out


def text_of(first: np.ndarray) -> np.ndarray:
    """The text that each word belongs to, from each text's first word."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def ngrams(hashes: np.ndarray, first: np.ndarray, n: int, skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` consecutive words of one text, and their texts. With ``skip``, of two words that far apart."""
    reach = n - 1 if not skip else skip + 1
    count = len(hashes) - reach
    if count <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    text = text_of(first)
    whole = text[:count] == text[reach:]
    parts = [hashes[i:i + count] for i in range(n)] if not skip else [hashes[:count] ^ np.uint64(skip), hashes[reach:]]
    return combine(*parts)[whole], text[:count][whole]
