"""Vectorised text handling inside tasks: word boundaries, word hashes and hashes of word runs.

``map_text`` runs a function over the texts of a table block by block.  A
block holds about ``block_bytes`` of text, so memory does not depend on how many
rows Arrow puts into a batch.  The other helpers work on one block: its bytes,
the offsets of its texts in them, and the words found there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BLOCK_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15

_BYTES = np.arange(256)
#: White space is the blank and bytes 9 to 13; every other byte belongs to a word.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Digits, lower-case a-z and everything beyond ASCII.
ALPHANUMERIC = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


@dataclass
class Block:
    """Texts of some rows: all bytes, and where each text starts (one more entry than rows)."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Block:
        """Null texts count as empty."""
        array = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
        if not len(array):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        data = array.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        return cls(data[offsets[0]:offsets[-1]], offsets - offsets[0])


@dataclass
class Words:
    """Words of a block in order: first byte, end, and for each text the index of its first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(block: Block, word_bytes: np.ndarray) -> Words:
    """Maximal runs of ``word_bytes`` (a mask over byte values), never across texts."""
    inside = np.zeros(len(block.data) + 2, bool)
    inside[1:-1] = word_bytes[block.data]
    cut = np.zeros(len(block.data) + 1, bool)
    cut[block.offsets] = True
    starts = np.flatnonzero(inside[1:] & (cut | ~inside[:-1]))
    ends = np.flatnonzero(inside[:-1] & (cut | ~inside[1:]))
    return Words(starts, ends, np.searchsorted(starts, block.offsets))


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(MULTIPLIER, -1, 1 << 64)
    both = []
    for factor in (MULTIPLIER, inverse):
        table = np.full(size, factor, np.uint64)
        table[0] = 1
        both.append(np.multiply.accumulate(table))
    return both[0], both[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each run, whatever its place in the array."""
    size = 1 << max(16, int(len(values)).bit_length())
    powers, inverse = _powers(size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(block: Block, words: Words) -> np.ndarray:
    return run_hashes(block.data, words.starts, words.ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` values, also of runs that cross texts."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    powers, inverse = _powers(1 << max(16, int(len(hashes)).bit_length()))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum((hashes.astype(np.uint64) + np.uint64(1)) * powers[:len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:count]) * inverse[:count])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbours, by doubling: log2(size) passes."""
    out, width = values, 1
    while width < size:
        step = min(width, size - width)
        out = np.minimum(out[:len(out) - step], out[step:])
        width += step
    return out


def blocks(batch: pa.RecordBatch, column: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``block_bytes`` of text, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        done = total[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(total, done + block_bytes, side="right")))
        yield batch.slice(row, end - row)
        row = end


def map_text(docs: DataFrame, compute: Callable[[pa.RecordBatch], list], fields: list[T.StructField],
             text: str = "text", carry: list[str] | None = None, also: list[str] | None = None,
             block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with new columns that ``compute`` derives from each block of rows.

    ``carry`` names the columns to keep (all by default); a new column replaces
    one of the same name.  ``also`` names columns that only ``compute`` reads.  Rows stay as they are, in number and order, so nothing
    is shuffled.
    """
    new = {f.name for f in fields}
    carry = [c for c in (docs.columns if carry is None else carry) if c not in new]
    read = list(dict.fromkeys([*carry, text, *(also or [])]))
    schema = T.StructType([docs.schema[c] for c in carry] + fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, text, block_bytes):
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in carry), *made], names=names)

    return docs.select(*read).mapInArrow(run, schema)
