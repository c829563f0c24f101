"""Helpers that several text operators share: texts as bytes, in bounded slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text that are worked on at once.
SLICE_BYTES = 1 << 20


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its rows in them; a null text has none."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def blanks(data: np.ndarray) -> np.ndarray:
    """Where ``data`` has a blank: a space or one of the bytes 9 to 13."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def cut_place(data: np.ndarray, low: int, high: int, size: int) -> int:
    """End of a slice of ``data[low:high]`` with about ``size`` bytes that cuts no word.

    That is after the last blank within ``size`` bytes, or else after the next one.
    """
    if high - low <= size:
        return high
    found = np.flatnonzero(blanks(data[low : low + size]))
    if len(found):
        return low + int(found[-1]) + 1
    for at in range(low + size, high, size):
        found = np.flatnonzero(blanks(data[at : min(at + size, high)]))
        if len(found):
            return at + int(found[0]) + 1
    return high


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts of a column as slices of about ``size`` bytes, each ended by a blank.

    Yields the bytes, the row of each piece of text in them and where each piece begins. Short texts
    share a slice, with a line feed after each; a long text is cut after a blank.
    """
    data, offsets = text_bytes(column)
    parts: list[np.ndarray] = []
    owners: list[int] = []
    begins: list[int] = []
    held = 0
    gap = np.array([0x0A], np.uint8)
    for row in range(len(column)):
        low, high = int(offsets[row]), int(offsets[row + 1])
        while low < high:
            cut = cut_place(data, low, high, size)
            owners.append(row)
            begins.append(held)
            parts += [data[low:cut], gap]
            held += cut - low + 1
            low = cut
            if held >= size:
                yield np.concatenate(parts), np.array(owners), np.array(begins)
                parts, owners, begins, held = [], [], [], 0
    if owners:
        yield np.concatenate(parts), np.array(owners), np.array(begins)


def extended(df: DataFrame, columns: str) -> StructType:
    """The schema of ``df`` with further columns, given as in ``"n bigint, name string"``."""
    return StructType([*df.schema.fields, *StructType.fromDDL(columns).fields])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores after it if ``df`` has a column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
