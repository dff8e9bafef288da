"""Compression of vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Codebooks are improved in rounds, as in k-means, in whole numbers, so that any
division into tasks gives the same result. The search for the nearest entry
measures every part's distance to a few fixed pivots once. In each round only
the entries' distances to the pivots are new; by the triangle inequality, the
difference of the two is a lower bound of the distance between part and entry.
Entries are tried in the order of their bounds, and as soon as a bound exceeds
the best distance found, all others are passed over.

Spark sums the parts of each entry; only codebooks pass through the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.components import written
from tidepool.workspace import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
PIVOTS = 3
#: Share by which a bound is lowered, more than the rounding of stored pivot distances (32-bit) can raise it.
SLACK = 1e-6


def usable(vector: str | Column) -> Column:
    """Whether a vector and all its components are present and finite."""
    value = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return value.isNotNull() & finite


def whole_numbers(vectors: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """Scaled and floored components of each part; vectors shorter than the others go on with zeros.

    Components are kept within what lets squared distances fit into 64 bits.
    """
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), parts * width), np.int64)
    most = math.isqrt((1 << 57) // width)
    values = np.clip(np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale), -most, most).astype(np.int64)
    out[np.arange(parts * width) < lengths[:, None]] = values
    return out.reshape(len(vectors), parts, width)


def pivots_of(entries: np.ndarray, n: int) -> np.ndarray:
    """A few of the entries of one part, each as far as possible from those before it."""
    chosen = [0]
    while len(chosen) < min(n, len(entries)):
        apart = np.min([((entries - entries[i]) ** 2).sum(axis=1) for i in chosen], axis=0)
        chosen.append(int(apart.argmax()))
    return entries[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all rows of two tables, from exact squares."""
    return np.sqrt(np.stack([((a - row) ** 2).sum(axis=1) for row in b], axis=1).astype(np.float64))


def nearest(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry; of equally near ones, the first."""
    between = distances(entries, pivots)
    bound = np.zeros((len(parts), len(entries)))
    for own, theirs in zip(to_pivots.T.astype(np.float64), between.T):
        np.maximum(bound, np.abs(own[:, None] - theirs) - SLACK * (own[:, None] + theirs), out=bound)
    order = np.argsort(bound, axis=1)
    best, at = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
    left = np.arange(len(parts))
    for turn in range(len(entries)):
        entry = order[left, turn]
        open_ = bound[left, entry] ** 2 <= best[left]
        left, entry = left[open_], entry[open_]
        if not len(left):
            break
        found = ((parts[left] - entries[entry]) ** 2).sum(axis=1)
        better = (found < best[left]) | ((found == best[left]) & (entry < at[left]))
        best[left[better]], at[left[better]] = found[better], entry[better]
    return at, best


class Coder:
    """Codebooks (part, entry, component) with the pivots of each part."""

    def __init__(self, codebooks: np.ndarray, pivots: list[np.ndarray]) -> None:
        self.codebooks, self.pivots = codebooks, pivots

    def assign(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts of a stored batch with the number and squared distance of each part's nearest entry."""
        parts, _, width = self.codebooks.shape
        whole = batch.column("whole").flatten().to_numpy().astype(np.int64).reshape(len(batch), parts, width)
        far = batch.column("far").flatten().to_numpy().reshape(len(batch), parts, -1)
        found = [nearest(whole[:, p], far[:, p], self.codebooks[p], self.pivots[p]) for p in range(parts)]
        return whole, np.stack([at for at, _ in found], axis=1), np.stack([best for _, best in found], axis=1)


def improved(stored: DataFrame, coder: Coder) -> np.ndarray:
    """The codebooks with each entry replaced by the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = coder.codebooks.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            whole, at, _ = coder.assign(batch)
            for p in range(parts):
                own = (at[:, p] == np.arange(entries)[:, None]).astype(np.int64)
                total[p, :, 0] += own.sum(axis=1)
                total[p, :, 1:] += own @ whole[:, p]
        used = np.repeat(total[:, :, 0] > 0, width + 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(used)), pa.array(total.ravel()[used])],
                                         names=["place", "total"])

    rows = stored.select("whole", "far").mapInArrow(sums, "place long, total long")
    found = rows.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(parts * entries * (width + 1), np.int64)
    total[found.column("place").to_numpy()] = found.column("total").to_numpy()
    total = total.reshape(parts, entries, width + 1)
    used = total[:, :, :1]
    return np.where(used > 0, total[:, :, 1:] // np.maximum(used, 1), coder.codebooks)


def compress(df: DataFrame, key: str, vector: str, keep: list[str], parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component).

    The table has the ``keep`` columns, ``code`` (two hex digits for each part)
    and ``error`` (squared distances to the entries, summed over the parts).
    Codebooks start as the vectors with the smallest keys. Vectors that are
    null, or hold null or non-finite components, are left out.
    """
    spark = df.sparkSession
    rows = df.where(usable(vector)).select(
        F.struct(*(F.col(f"`{c}`") for c in keep)).alias("kept"), F.col(key).alias("key"),
        F.col(vector).cast("array<double>").alias("vector"))
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = rows.orderBy("key", "vector").limit(entries).select("vector").toArrow().column("vector").combine_chunks()
    start = whole_numbers(first, parts, width, scale).transpose(1, 0, 2)
    if not len(first):
        return df.select(*keep, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).limit(0), start
    pivots = [pivots_of(own, PIVOTS) for own in start]

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = whole_numbers(batch.column("vector"), parts, width, scale)
            far = np.concatenate([distances(whole[:, p], pivots[p]) for p in range(parts)], axis=1).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("kept"), *(pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1, dtype=np.int32) * values.shape[1], values.ravel())
                    for values in (whole.reshape(len(batch), -1).astype(np.int32), far))], names=["kept", "whole", "far"])

    kept = rows.schema["kept"].dataType.simpleString()
    stored = written(rows.select("kept", "vector").mapInArrow(
        prepare, f"kept {kept}, whole array<int>, far array<float>"), "parts")
    coder = Coder(start, pivots)
    for _ in range(rounds):
        coder = Coder(improved(stored, coder), pivots)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, at, best = coder.assign(batch)
            codes = [row.tobytes().hex() for row in at.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(codes, pa.string()),
                                              pa.array(best.sum(axis=1))], names=["kept", "code", "error"])

    coded = stored.mapInArrow(encode, f"kept {kept}, code string, error long")
    return written(coded.select("kept.*", "code", "error"), "codes"), coder.codebooks


def codebooks_hash(codebooks: np.ndarray) -> str:
    """A hash of all entries' components, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Codes of all embeddings with their error, and the error of all vectors with the same label."""
    coded, codebooks = compress(read_table(spark, tables, "embeddings"), "vec_id", "embedding", ["vec_id", "label"])
    by_label = written(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_hash(codebooks)).alias("codebooks_sha256"))
