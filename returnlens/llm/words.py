"""Hashes of all words of a text in a few numpy passes, without a Python object per word."""

from __future__ import annotations

import re

import numpy as np

BLOCK = 1 << 20  # bytes hashed at a time; a block ends at white space
SPACE = re.compile(rb"[\x20\x09-\x0d]")

# Byte classes: white space 0, letters, digits and all non-ASCII bytes 1, other symbols 2.
CLASSES = np.full(256, 2, np.uint8)
CLASSES[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
CLASSES[[32, *range(9, 14)]] = 0

# Byte values with A-Z lower-cased.
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += np.uint64(32)

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, MULTIPLIER, np.uint64))


def word_hashes(raw: bytes, symbols: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hash, first byte and end byte of every word in order. A word is a run of letters and
    digits, and with symbols=True also a run of other symbols. Case of A-Z is ignored."""
    hashes, starts, ends, at = [], [], [], 0
    while at < len(raw):
        gap = SPACE.search(raw, at + BLOCK)
        end = gap.start() if gap else len(raw)
        data = np.frombuffer(raw, np.uint8, end - at, at)
        kind = CLASSES[data]
        first = np.concatenate([[0], np.flatnonzero(kind[1:] != kind[:-1]) + 1])
        sizes = np.diff(first, append=len(data))
        place = np.arange(len(data)) - np.repeat(first, sizes)
        mixed = np.add.reduceat((LOWER[data] + np.uint64(1)) * _powers(int(sizes.max()))[place], first)
        wanted = kind[first] > 0 if symbols else kind[first] == 1
        hashes.append((mixed ^ (mixed >> np.uint64(29))) * MULTIPLIER)
        hashes[-1] = (hashes[-1] ^ (hashes[-1] >> np.uint64(32)))[wanted]
        starts.append(first[wanted] + at)
        ends.append((first + sizes)[wanted] + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(starts), np.concatenate(ends)
