"""Distinct word shingles of a text as 64-bit hashes."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, *range(0x09, 0x0E)]] = True
_powers = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits of the result depend on all bits given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the hash base and of its inverse modulo 2^64."""
    if _powers.get("n", 0) < n + 1:
        size = 1 << int(n + 1).bit_length()
        steps = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        for s in steps:
            s[0] = 1
        _powers.update(n=size, up=np.multiply.accumulate(steps[0]), down=np.multiply.accumulate(steps[1]))
    return _powers["up"], _powers["down"]


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of ``text`` (UTF-8), letters A-Z read as a-z.

    A prefix sum of byte times base power gives every word's polynomial hash
    at once, without a Python step per word.
    """
    letters = np.frombuffer(text.lower(), dtype=np.uint8)
    edges = np.flatnonzero(np.diff(_GAP[letters], prepend=True, append=True))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_tables(len(letters))
    sums = np.zeros(len(letters) + 1, dtype=np.uint64)
    np.cumsum((letters.astype(np.uint64) + np.uint64(1)) * up[: len(letters)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words, or no text, has none.
    """
    words = word_hashes(text or b"")
    width = min(width, len(words))
    if not width:
        return words
    runs = len(words) - width + 1
    hashes = np.full(runs, np.uint64(width))
    for k in range(width):
        hashes = mix(hashes * _BASE + words[k : k + runs])
    return np.unique(hashes)
