"""Words and hashes of whole texts, computed on Arrow batches with numpy.

A column of texts is one byte buffer with offsets. Word boundaries and hashes
of any run of bytes or words come from a few array operations over that buffer,
so no Python object is made for each word. Batches are worked through in slices
of a few megabytes, which bounds the memory of a task whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20

#: A-Z to a-z; every other byte stays.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
_BYTE = np.arange(256)
#: Bytes of words made of digits, letters and everything beyond ASCII.
ALNUM = (_BYTE >= 128) | ((_BYTE >= 48) & (_BYTE < 58)) | ((_BYTE | 32) >= 97) & ((_BYTE | 32) < 123)
#: Bytes of words that end at a space, tab or line break.
SOLID = ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)))

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that equal ones stay equal and others look random."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class RunningHash:
    """Hashes of any runs of a sequence, each in constant time.

    The hash of a run is a polynomial of its values modulo 2**64, taken from
    running sums, so equal runs hash alike wherever they stand.
    """

    def __init__(self, values: np.ndarray):
        global _powers, _inverses
        n = len(values)
        if len(_powers) <= n:
            size = max(n + 1, 2 * len(_powers))
            for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                globals()[name] = np.cumprod(steps)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * _powers[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _inverses[start])


@dataclass
class Words:
    """The words of consecutive texts: byte positions, and where each text begins."""

    data: np.ndarray  # the bytes of all texts
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of text i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return RunningHash(BYTE_CODES[self.data]).of(self.start, self.end)

    def spaced(self) -> Words:
        """The same words in a new buffer, with one space after each."""
        sizes = self.end - self.start
        at = np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)
        data = np.full(len(at) + len(sizes), 32, np.uint8)
        data[at] = self.data[at - np.repeat(np.cumsum(sizes + 1) - sizes - 1 - self.start, sizes)]
        start = np.cumsum(sizes + 1) - sizes - 1
        return Words(data, start, start + sizes, self.first)


def byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and len(texts) + 1 offsets. A null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray, fold: bool = False) -> Words:
    """Maximal runs of word_bytes in every text, lower-casing A-Z first if asked."""
    data, offsets = byte_buffers(texts)
    if fold:
        data = FOLD[data]
    inside = word_bytes[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start = np.flatnonzero(inside & ~before)
    return Words(data, start, np.flatnonzero(inside & ~after) + 1, np.searchsorted(start, offsets))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `most` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            taken = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, taken + most, "right")))
            yield batch.slice(row, stop - row)
            row = stop


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every `width` consecutive ones."""
    if len(values) < width:
        return values[:0]
    reach, out = 1, values
    while 2 * reach <= width:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def with_text_columns(df: DataFrame, added: str, compute: Callable[[pa.RecordBatch], dict[str, pa.Array]], text: str = "text") -> DataFrame:
    """df and the columns `added` (a DDL schema) that compute makes from slices of df.

    A column of df that has the name of an added one is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [f for f in df.schema if f.name not in new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            columns = compute(batch)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *(columns[n] for n in new.names)],
                names=[*(f.name for f in kept), *new.names],
            )

    return df.mapInArrow(run, StructType([*kept, *new]))
