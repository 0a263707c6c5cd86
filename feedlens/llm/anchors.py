"""Content-defined anchors: byte strings that any two copies of a long passage both choose."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from feedlens.llm.hashing import ODD, mix

# Length of the repeated strings to find, and of the anchors inside them.
LENGTH = 400
PARTS = (256, 64, 16)
ANCHOR = sum(PARTS)
# Bytes on each side of an anchor that a string of LENGTH around it can reach.
SIDE = LENGTH - ANCHOR
# Long texts are hashed in pieces of this many bytes.
PIECE = 1 << 20


def _hashes(data: np.ndarray) -> dict[int, np.ndarray]:
    """Hash of the string of 1, 2, 4, ... 256 bytes at each place, by doubling."""
    level = mix((data.astype(np.uint64) + np.uint64(1)) * ODD)
    found, width = {1: level}, 1
    while width < PARTS[0]:
        right = level[width:]
        level = level[: len(level) - width] * np.uint64(0xD6E8FEB86659FD93) + (right ^ (right >> np.uint64(32)))
        width *= 2
        found[width] = level
    return found


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """Smallest or largest value of each run of ``width``."""
    level, size = values, 1
    while size * 2 <= width:
        level = pick(level[: len(level) - size], level[size:])
        size *= 2
    rest = width - size
    return pick(level[: len(level) - rest], level[rest:]) if rest else level


def anchors(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Anchors of a text as (places, hashes, hashes of the surroundings).

    Every string of :data:`LENGTH` bytes contains :data:`SIDE` + 1 strings of :data:`ANCHOR`
    bytes; the one with the smallest hash is an anchor.  Two copies of a string thus share an
    anchor at the same place in it.  The surroundings are the anchor with up to :data:`SIDE`
    bytes on either side.  Texts shorter than :data:`LENGTH` have no anchors."""
    whole = np.frombuffer(data, np.uint8)
    for start in range(0, len(whole) - ANCHOR + 1 if len(whole) >= LENGTH else 0, PIECE):
        begin = max(0, start - SIDE)
        piece = whole[begin : start + PIECE + LENGTH]
        levels = _hashes(piece)
        value, at = np.uint64(0), 0
        for part in PARTS:
            value = value * np.uint64(0x2545F4914F6CDD1D) + levels[part][at : at + len(piece) - ANCHOR + 1]
            at += part
        value = mix(value)
        least = _slide(value, SIDE + 1, np.minimum)
        edge = np.zeros(SIDE, np.uint64)
        places = np.flatnonzero(value == _slide(np.concatenate([edge, least, edge]), SIDE + 1, np.maximum))
        places = places[(places + begin >= start) & (places + begin < start + PIECE)]
        left, right = np.maximum(places - SIDE, 0), np.minimum(places + ANCHOR + SIDE, len(piece))
        shape = ((places - left) * 1024 + (right - places)).astype(np.uint64)
        around = mix(levels[256][left] * ODD + (levels[256][right - 256] ^ (shape * np.uint64(0x9E3779B1))))
        yield places + begin, value[places], around
