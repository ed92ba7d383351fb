"""Whole texts of Arrow batches as byte arrays, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at once; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20


def text_blocks(
    batch: pa.RecordBatch, column: str = "text", size: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut a batch into slices of about ``size`` bytes of text.

    Yields the slice, its texts' UTF-8 bytes end to end, and the offset of each
    text in them (one more than there are rows).  A null counts as empty.
    """
    if not batch.num_rows:
        return
    texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        start, end = offsets[first], offsets[last]
        yield batch.slice(first, last - first), data[start:end], offsets[first : last + 1] - start
        first = last


def runs_of(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; a run ends with its text at the latest."""
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][np.diff(offsets) > 0]
    starts[first] = inside[first]
    ends[first[1:] - 1] = inside[first[1:] - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each byte, it and the seven that follow as one integer; zeros follow the last."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to its end; equal words have equal hashes everywhere."""
    lengths = ends - starts
    value = lengths.astype(np.uint64)
    eight, masks = eight_bytes(data), np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    rows, done = np.arange(len(starts)), 0
    while len(rows):
        left = lengths[rows] - done
        part = eight[starts[rows] + done] & masks[np.minimum(left, 8)]
        value[rows] = mix(value[rows] * np.uint64(0x9E3779B97F4A7C15) + part)
        done += 8
        rows = rows[left > 8]
    return value


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
