"""Words of many texts at once, as arrays of 64-bit hashes.

Python objects per word would dominate the cost of a pass over a corpus, so
texts stay in their Arrow buffers: word boundaries, lengths and hashes are
computed for a few hundred texts in one numpy expression.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_BYTES = 1 << 20
SEPARATOR = 512
BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE_BASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def byte_table(is_word: Callable[[int], bool], lower: bool) -> np.ndarray:
    """A number for each byte, optionally with A-Z lower-cased; those that separate words are SEPARATOR or more."""
    return np.array([(b + 32 if lower and 65 <= b <= 90 else b) + (1 if is_word(b) else SEPARATOR)
                     for b in range(256)], np.uint16)


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(lambda b: b not in b" \t\n\v\f\r", lower=False)
SPACED_LOWER = byte_table(lambda b: b not in b" \t\n\v\f\r", lower=True)
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC_LOWER = byte_table(lambda b: b >= 128 or chr(b).isalnum(), lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, extended on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, PIECE_BYTES)
            for name, base in (("up", BASE), ("down", _INVERSE_BASE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up, cls.down


@dataclass
class Words:
    """Words of consecutive texts: text i has those from ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the bytes between given places; equal contents have equal hashes."""
        return mix((self.sums[ends] - self.sums[starts]) * _Powers.upto(len(self.sums))[1][starts])


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and each text's offset in them; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(column: pa.Array, table: np.ndarray) -> Words:
    """All words of a text column under a byte table."""
    data, offsets = utf8(column)
    values = table[data]
    inside = np.zeros(len(values) + 1, bool)
    np.less(values, SEPARATOR, out=inside[:-1])
    edge = np.zeros(len(values) + 1, bool)
    edge[offsets] = True
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2] | edge[1:-1]
    closes = inside[:-1] & (~inside[1:] | edge[1:])
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    up, _ = _Powers.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    words = Words(sums, np.searchsorted(starts, offsets), starts, ends, data, offsets, sums)
    words.hashes = words.span_hashes(starts, ends)
    return words


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of so many consecutive words, by its first word."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * BASE + hashes[i:i + n]
    return mix(total)


def pieces(batch: pa.RecordBatch, text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """A batch cut between rows so that each piece has about ``limit`` bytes of text, or one row."""
    column = batch.column(batch.schema.get_field_index(text)).cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]) \
        if len(column) else np.zeros(0, np.int64)
    group = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(column)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def annotate(df: DataFrame, text: str, fields: list[T.StructField],
             compute: Callable[[pa.Array], list], keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from a text column, without a shuffle.

    ``compute`` gets the texts of a piece of a batch and returns one array per
    field. ``keep`` names the columns to pass on (default: all); those that the
    new fields replace are left out. An empty table gives an empty table.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    schema = T.StructType([df.schema[c] for c in kept] + fields)
    source = df.select(*(f"`{c}`" for c in kept), *([] if text in kept else [df[text].alias("__text")]))
    body = text if text in kept else "__text"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, body):
                made = compute(piece.column(piece.schema.get_field_index(body)))
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[:len(kept)], *(a if isinstance(a, pa.Array) else pa.array(a) for a in made)],
                    names=[*kept, *(f.name for f in fields)])

    return source.mapInArrow(run, schema)


def where_computed(df: DataFrame, text: str, judge: Callable[[DataFrame, str], DataFrame], verdict: str) -> DataFrame:
    """The rows for which ``judge`` sets a boolean column, with exactly the columns they came with.

    Columns are numbered meanwhile, so that none clashes with what ``judge`` adds.
    """
    own = [f"__column{i}" for i in range(len(df.columns))]
    judged = judge(df.toDF(*own), own[df.columns.index(text)])
    return judged.where(verdict).select(*(judged[c].alias(name) for c, name in zip(own, df.columns)))


def field(name: str, kind: T.DataType) -> T.StructField:
    return T.StructField(name, kind, True)
