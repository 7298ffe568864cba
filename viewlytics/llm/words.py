"""Vectorised word and shingle hashing over batches of texts.

A word is a run of bytes that are no separators. Texts are handled as UTF-8,
in slices of bounded size, so memory does not follow the size of a batch.
Hashes are 64 bits wide and the same on every machine and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

SLICE_BYTES = 2_000_000
MULTIPLIER = 0x9E3779B97F4A7C15
SHINGLE_WEIGHTS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93,
                            0xA0761D6478BD642F, 0xE7037ED1A0B428DB], dtype=np.uint64)


class Words(NamedTuple):
    """Words of several texts, in order: hash, index of the text, byte span inside the slice's buffer."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits are usable."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def byte_table(separators: bytes) -> np.ndarray:
    """Map of byte values: separators to 0, A-Z to lower case, others to themselves."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[np.frombuffer(separators, dtype=np.uint8)] = 0
    table[0] = 0 if 0 in separators else 255
    return table


#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_table(b" \t\n\v\f\r")
#: White space, control characters and ASCII punctuation.
NON_WORD = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, ``n`` or more of each."""
    size = 1 << max(16, (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        inverse = pow(MULTIPLIER, -1, 1 << 64)
        both = []
        for base in (MULTIPLIER, inverse):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            both.append(np.multiply.accumulate(factors))
        _powers[size] = both[0], both[1]
    return _powers[size]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts that hold about ``limit`` bytes; a longer text stands alone."""
    begin = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield begin, i
            begin, size = i, 0
        size += len(text) + 1
    if begin < len(texts):
        yield begin, len(texts)


def split_words(texts: list[bytes], table: np.ndarray = WHITE_SPACE) -> Words:
    """Hash every word of ``texts``; equal words have equal hashes wherever they stand."""
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    raw = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    letters = table[raw]
    letters[np.cumsum(lengths) - 1] = 0
    inside = letters != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    up, down = power_tables(len(raw) + 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(letters * up[: len(raw)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(np.cumsum(lengths), start, side="right"), start, end)


def shingle_sets(texts: list[bytes], size: int = 5, table: np.ndarray = WHITE_SPACE) -> Iterator[np.ndarray]:
    """For each text its distinct word shingles as sorted hashes.

    A text with fewer words than ``size`` has one shingle, the whole word
    sequence; a text without words has none.
    """
    for begin, stop in slices(texts):
        words = split_words(texts[begin:stop], table)
        n = len(words.hashes)
        bounds = np.searchsorted(words.text, np.arange(stop - begin + 1))
        last = bounds[1:][words.text] if n else np.zeros(0, dtype=np.int64)
        first = bounds[:-1][words.text] if n else last
        at = np.arange(n)
        sums = np.zeros(n, dtype=np.uint64)
        for j in range(size):
            reach = at + j < last
            sums[reach] += words.hashes[at[reach] + j] * SHINGLE_WEIGHTS[j]
        whole = np.minimum(last - at, size)
        sums = mix(sums + whole.astype(np.uint64))
        keep = (whole == size) | (at == first)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(sums[a:b][keep[a:b]])


def encode(texts) -> list[bytes]:
    """UTF-8 bytes of each text; a null is an empty text."""
    return [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
