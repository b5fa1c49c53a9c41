"""Shared helpers: reading documents, tables between steps, and raw text buffers."""

from __future__ import annotations

import ctypes
import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a corpus folder."""
    return spark.read.parquet(posixpath.join(folder, "documents.parquet"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the documents kept back from learning: crc32 of the id's text, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def raw_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column as one byte array, and where each value starts and ends.

    Value ``i`` is ``data[offsets[i]:offsets[i + 1]]``; null counts as empty.
    """
    if column.null_count:
        column = column.fill_null(b"")
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_parts(column: pa.Array, rows: int = 500) -> Iterator[list[bytes]]:
    """The values of a binary column, some at a time, so that no second copy of all is held; null counts as empty."""
    for at in range(0, len(column), rows):
        yield [t or b"" for t in column.slice(at, rows).to_pylist()]


_libc = ctypes.CDLL(None)


def hand_back_memory() -> None:
    """Return freed memory to the system; Spark keeps Python workers after their tasks, beside those at work."""
    pa.default_memory_pool().release_unused()
    if hasattr(_libc, "malloc_trim"):
        _libc.malloc_trim(0)


def byte_blocks(texts: list[bytes], size: int, gap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The texts as byte arrays of about ``size`` with ``gap`` spaces around each text.

    Yields the array, the texts' numbers, and where each starts and ends.  A
    longer text comes in several parts, so that memory stays bounded.  Each part
    starts ``gap`` bytes before the end of the last, so no string of ``gap + 1``
    bytes is missed.
    """

    def parts():
        for number, text in enumerate(texts):
            yield number, text[: size + gap]
            for at in range(size, len(text) - gap, size):
                yield number, text[at : at + size + gap]

    def block():
        data = np.frombuffer(spaces + spaces.join(waiting) + spaces, np.uint8)
        length = np.fromiter(map(len, waiting), np.int64, len(waiting))
        start = np.cumsum(length + gap) - length
        return data, np.array(numbers), start, start + length

    spaces, waiting, numbers, total = b" " * gap, [], [], 0
    for number, text in parts():
        if waiting and total + len(text) > size:
            yield block()
            waiting, numbers, total = [], [], 0
        waiting.append(text)
        numbers.append(number)
        total += len(text) + gap
    if waiting:
        yield block()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits look random (a bijection)."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    return x
