"""Texts as sets of hashed word shingles."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from turnstile.llm.frames import blanks, cut_place

SHINGLE_WORDS = 5
_SLICE = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[ord("A") : ord("Z") + 1] += np.uint64(32)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2 ** 64, for each place of a slice."""

    def powers(base: int) -> np.ndarray:
        out = np.full(_SLICE + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers spread evenly over 64 bits; different ones stay different."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of each word of UTF-8 ``data``, with A to Z in lower case. Blanks part words."""
    ahead, back = _powers()
    out, low = [], 0
    while low < len(data):
        high = cut_place(data, low, len(data), _SLICE)
        part = data[low:high]
        gap = np.flatnonzero(blanks(part))
        low = high
        starts, ends = np.r_[0, gap + 1], np.r_[gap, len(part)]
        real = ends > starts
        starts, ends = starts[real], ends[real]
        if len(part) > _SLICE:
            # A single word longer than a slice, with nothing but a blank after it.
            pieces = [part[i : min(i + _SLICE, ends[-1])] for i in range(0, ends[-1], _SLICE)]
            total = np.zeros(1, np.uint64)
            for piece in pieces:
                total = mixed(total * np.uint64(31) + (_LOWER[piece] * ahead[: len(piece)]).sum())
            out.append(total)
            continue
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_LOWER[part] * ahead[: len(part)], out=sums[1:])
        out.append(mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64)))
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def shingle_set(data: np.ndarray, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; a shorter text is one run as a whole."""
    hashes = word_hashes(data)
    if not len(hashes):
        return hashes
    run = min(words, len(hashes))
    total = np.full(len(hashes) - run + 1, run, np.uint64)
    for k in range(run):
        total = total * np.uint64(0x100000001B3) + hashes[k : len(hashes) - run + 1 + k]
    return np.unique(mixed(total))
