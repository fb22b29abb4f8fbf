"""Helpers for Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import scratch_path

ASCII_SPACE = " \t\n\x0b\x0c\r"


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write rows to a compressed table in the shared folder and read them back.

    Like ``checkpoint`` this ends the plan, so a lost executor costs no earlier work.
    """
    path = scratch_path(rows.sparkSession, job)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def small_enough(rows: DataFrame, most: int) -> DataFrame:
    """Mark stored rows for a broadcast join if they are no more than ``most``."""
    return F.broadcast(rows) if rows.count() <= most else rows


def slices(data, rows: int = 512) -> Iterator:
    """Cut an Arrow array or batch into pieces of at most ``rows`` rows.

    Spark sends up to 10,000 rows at once; working on a few hundred keeps the
    intermediate arrays of a task small also when some texts are very long.
    """
    for at in range(0, len(data), rows):
        yield data.slice(at, rows)


_held: dict = {}


def held_in_worker(make: Callable, *args):
    """What ``make`` returns, kept by the Python worker until it is asked for anything else.

    Spark's workers outlive their tasks. Holding one such object at a time keeps the memory
    of earlier steps from adding up.
    """
    key = (make, *args)
    if key not in _held:
        _held.clear()
        _held[key] = make(*args)
    return _held[key]


def raw_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text, without decoding them; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def lists_of(values: np.ndarray, lengths, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow list column whose rows are consecutive runs of ``values``."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def lower_table(word_byte=lambda b: True) -> bytes:
    """Byte table that lower-cases A-Z and turns each byte that is in no word into a space."""
    low = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return bytes(b if word_byte(b) else 32 for b in low)


IS_SPACE = np.isin(np.arange(256), list(ASCII_SPACE.encode()))
_random = np.random.default_rng(11)
BYTE_CODES = _random.integers(1, 1 << 62, 256, dtype=np.uint64) * np.uint64(4) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, dtype=np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


class _Powers:
    """Powers of the hash base and of its inverse modulo 2 ** 64, as many as were needed so far."""

    up = down = np.zeros(0, dtype=np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(1 << 16, 1 << n.bit_length())
            cls.up, cls.down = _powers(BASE, size), _powers(pow(BASE, -1, 1 << 64), size)
        return cls.up, cls.down


def word_codes(text: bytes, block: int = 1 << 21) -> np.ndarray:
    """64-bit hashes of a text's words, which are runs of anything but ASCII white space.

    All words are hashed at once from running sums over the bytes. Texts beyond
    ``block`` bytes are cut at white space, so that memory stays bounded.
    """
    if len(text) > block:
        parts, at = [], 0
        while at < len(text):
            cut = next((i for i in range(at + block, len(text)) if IS_SPACE[text[i]]), len(text))
            parts.append(word_codes(text[at:cut], cut - at))
            at = cut
        return np.concatenate(parts)
    codes = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(codes) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[codes]
    borders = np.diff(inside)
    starts, ends = np.flatnonzero(borders == 1), np.flatnonzero(borders == -1)
    up, down = _Powers.of(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(BYTE_CODES[codes] * up[:len(codes)], out=sums[1:])
    found = (sums[ends] - sums[starts]) * down[starts]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(32))
