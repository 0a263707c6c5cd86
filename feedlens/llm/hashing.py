"""Vectorised 64-bit hashing of bytes and words with numpy; equal on every machine."""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Bijective scrambling of 64-bit values (splitmix finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# Weights of a byte by its place in a word: low ten bits of the place, then the rest.
_NEAR = mix(np.arange(1, 1025, dtype=np.uint64) * ODD) | np.uint64(1)
_FAR = mix(np.arange(2001, 2001 + 4096, dtype=np.uint64) * ODD) | np.uint64(1)

# Normalised byte of each byte value: digits, lower-cased letters and bytes beyond ASCII keep a
# value, everything else is 0 and separates words.
_WORD = np.zeros(256, np.uint8)
for _b in (*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)):
    _WORD[_b] = _b
_WORD[0x41:0x5B] = np.arange(0x61, 0x7B)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per normalised word (runs of digits, letters and non-ASCII, A-Z lower-cased)."""
    data = _WORD[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 0
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    kept = data[data != 0].astype(np.uint64)
    sizes = ends - starts
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    place = np.arange(len(kept)) - np.repeat(first, sizes)
    weight = _NEAR[place & 1023]
    if sizes.max() > 1024:
        weight = weight * _FAR[(place >> 10) & 4095]
    return mix(np.add.reduceat(kept * weight, first) + sizes.astype(np.uint64))


def run_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive values; a shorter input is one run."""
    width = min(width, len(values))
    if not width:
        return values
    total = np.zeros(len(values) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(0x2545F4914F6CDD1D) + values[k : k + len(total)]
    return mix(total)
