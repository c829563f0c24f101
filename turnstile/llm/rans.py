"""Range asymmetric numeral system with a static frequency table, over many interleaved lanes.

Symbol ``i`` of a block belongs to lane ``i % lanes``; all lanes advance together, so each step is a
handful of array operations. A block records the lanes' states every ``SEGMENT_STEPS`` steps, with
the place in the word stream and a CRC-32 of the symbols, so that any segment can be decoded and
checked alone.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
LANES = 2048
SEGMENT_STEPS = 256

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)
_MASK = np.uint64((1 << SCALE_BITS) - 1)
_HEADER = struct.Struct("<4sIQII")
_MAGIC = b"rANS"


@dataclass(frozen=True)
class FrequencyTable:
    """Shares of the symbols, summing to ``2 ** SCALE_BITS``; a symbol without one can't be encoded."""

    frequency: np.ndarray
    start: np.ndarray
    symbol: np.ndarray

    @staticmethod
    def of(frequency: np.ndarray) -> FrequencyTable:
        start = np.cumsum(frequency) - frequency
        return FrequencyTable(frequency.astype(np.uint64), start.astype(np.uint64), np.repeat(np.arange(len(frequency), dtype=np.uint32), frequency))


def scaled(counts: np.ndarray) -> np.ndarray:
    """Whole shares of ``2 ** SCALE_BITS`` in proportion to ``counts``, at least 1 for each that occurs."""
    counts = np.asarray(counts, float)
    if not counts.sum():
        return np.zeros(len(counts), np.int64)
    share = np.where(counts > 0, np.maximum(np.floor(counts / counts.sum() * (1 << SCALE_BITS)), 1), 0).astype(np.int64)
    order = np.argsort(-share, kind="stable")
    spare = (1 << SCALE_BITS) - int(share.sum())
    if spare > 0:
        share[order[0]] += spare
    for i in order:
        if spare >= 0:
            break
        cut = min(int(share[i]) // 2, -spare)
        share[i] -= cut
        spare += cut
    return share


def encode(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """A self-contained block of ``symbols``."""
    n = len(symbols)
    lanes = int(np.clip(n // 256, 1, LANES))
    steps = -(-n // lanes)
    state = np.full(lanes, _LOW, np.uint64)
    words: list[np.ndarray] = []
    marks = []
    emitted = 0
    for step in range(steps - 1, -1, -1):
        part = symbols[step * lanes : (step + 1) * lanes]
        f, x = table.frequency[part], state[: len(part)]
        full = x >= f << np.uint64(63 - SCALE_BITS)
        out = x[full].astype(np.uint32)
        x = np.where(full, x >> _WORD, x)
        quotient = x // f
        state[: len(part)] = (quotient << _SCALE) + (x - quotient * f) + table.start[part]
        words.append(out)
        emitted += len(out)
        if step % SEGMENT_STEPS == 0:
            crc = zlib.crc32(symbols[step * lanes : (step + SEGMENT_STEPS) * lanes].astype("<u4").tobytes())
            marks.append((emitted, crc, state.astype("<u8").tobytes()))
    stream = np.concatenate(words[::-1]).astype("<u4").tobytes() if words else b""
    heads = b"".join(struct.pack("<QI", emitted - done, crc) + held for done, crc, held in marks[::-1])
    return _HEADER.pack(_MAGIC, lanes, n, len(marks), emitted) + heads + stream


def segments(block: bytes) -> int:
    """Number of parts of a block that can be decoded apart."""
    return _HEADER.unpack_from(block)[3]


def decode_segment(block: bytes, table: FrequencyTable, number: int) -> np.ndarray:
    """The symbols of one segment, after checking them against their checksum."""
    magic, lanes, n, marks, emitted = _HEADER.unpack_from(block)
    if magic != _MAGIC or not 0 <= number < marks:
        raise ValueError("not a block of encoded tokens, or no such segment in it")
    size = 12 + 8 * lanes
    at = _HEADER.size + number * size
    place, crc = struct.unpack_from("<QI", block, at)
    state = np.frombuffer(block, "<u8", lanes, at + 12).astype(np.uint64)
    stream = np.frombuffer(block, "<u4", emitted, _HEADER.size + marks * size)
    first = number * SEGMENT_STEPS * lanes
    out = np.empty(min(n, first + SEGMENT_STEPS * lanes) - first, np.uint32)
    for low in range(0, len(out), lanes):
        x = state[: min(lanes, len(out) - low)]
        slot = x & _MASK
        part = table.symbol[slot]
        out[low : low + len(part)] = part
        x = table.frequency[part] * (x >> _SCALE) + slot - table.start[part]
        need = np.flatnonzero(x < _LOW)
        x[need] = (x[need] << _WORD) | stream[place : place + len(need)]
        place += len(need)
        state[: len(part)] = x
    if zlib.crc32(out.astype("<u4").tobytes()) != crc:
        raise ValueError("an encoded block of tokens is damaged: its checksum differs")
    return out


def decode(block: bytes, table: FrequencyTable) -> np.ndarray:
    """All symbols of a block."""
    parts = [decode_segment(block, table, i) for i in range(segments(block))]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)
