"""Words of Arrow text columns as numpy arrays: positions and 64-bit keys.

Texts are handled as UTF-8 bytes, a block of a few megabytes at a time, so a
task's memory doesn't depend on how many texts it gets. A word is a run of
bytes of a given class; every byte from 0x80 belongs to a character outside
ASCII and counts as a word byte. Words and word sequences are compared by
random-looking 64-bit keys that are the same in every process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20

#: Byte tables: 1 for bytes that belong to words. Anything but ASCII white space.
NOT_SPACE = bytes(b not in b"\x20\x09\x0a\x0b\x0c\x0d" for b in range(256))
#: ASCII letters and digits, and every character outside ASCII.
ALPHANUMERIC = bytes(b >= 0x80 or chr(b).isalnum() for b in range(256))
LOWER = bytes(range(256)).lower()

_SEQUENCE_STEPS = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F))
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys; one to one."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, extended when needed."""

    def __init__(self, step: np.uint64):
        self.steps = (step, np.uint64(pow(int(step), -1, 2**64)))
        self.tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    def upto(self, n: int) -> list[np.ndarray]:
        if len(self.tables[0]) < n:
            size = 1 << max(16, int(n - 1).bit_length())
            self.tables = [np.cumprod(np.r_[np.uint64(1), np.full(size - 1, s)], dtype=np.uint64) for s in self.steps]
        return self.tables


_SEQUENCE_POWERS = tuple(_Powers(s) for s in _SEQUENCE_STEPS)


@dataclass
class Words:
    """Words of a block of texts in order. `first[i]:first[i + 1]` are those of text i."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `size` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end


def _word_keys(data: bytes, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Keys of words from eight bytes at a time; the rare long words are hashed one by one."""
    eight = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    key = mix((eight[start] & _LOW_BYTES[np.minimum(length, 8)]) + length.astype(np.uint64))
    at = np.flatnonzero(length > 8)
    for done in range(8, _LONG_WORD, 8):
        at = at[length[at] > done]
        if not len(at):
            return key
        part = eight[start[at] + done] & _LOW_BYTES[np.minimum(length[at] - done, 8)]
        key[at] = mix(key[at] * _SEQUENCE_STEPS[0] + part)
    for i in at[length[at] > _LONG_WORD]:
        word = data[start[i] : start[i] + length[i]]
        key[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return key


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: bytes = NOT_SPACE, lower: bool = False) -> Words:
    """Split texts into words. With `lower`, A-Z and a-z give the same keys."""
    raw = data.tobytes()
    if lower:
        raw = raw.translate(LOWER)
    n = len(raw)
    inside = np.frombuffer(raw.translate(word_bytes) + b"\0", bool)
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: max(n - 1, 0)]
    ends = inside[:n] & ~inside[1:]
    cut = offsets[(offsets > 0) & (offsets < n)]  # a word doesn't go on in the next text
    cut = cut[inside[cut] & inside[cut - 1]]
    begins[cut] = True
    ends[cut - 1] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(np.searchsorted(start, offsets), start, end, _word_keys(raw, start, end - start))


def sequence_keys(key: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """A key for each run of `length` consecutive words; `which` picks one of two independent keys."""
    n = len(key) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    power, back = _SEQUENCE_POWERS[which].upto(len(key) + 1)
    total = np.zeros(len(key) + 1, np.uint64)
    np.cumsum((mix(key + np.uint64(which)) if which else key) * power[: len(key)], out=total[1:])
    return mix((total[length:] - total[:-length]) * back[:n])


def windows(words: Words, length: int) -> np.ndarray:
    """First words of the runs of `length` words that lie within one text."""
    n = len(words.key) - length + 1
    if n <= 0:
        return np.empty(0, np.int64)
    text = words.text_of_word()
    return np.flatnonzero(text[:n] == text[length - 1 :])
