"""Assignment of rows to shards on a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring. A row belongs to the first node
clockwise of its key's hash; rows that a full shard cannot take continue to
the next node, and so on. With no slack every shard ends with the same number
of rows (at most one apart), and adding a shard moves little more than the
rows that it takes over.

Only the number of rows in each of a fixed number of ring cells is needed to
find out how many rows overflow, and to where; the rows themselves are
numbered within their cell by Spark.
"""

from __future__ import annotations

from collections import deque
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.components import written
from tidepool.workspace import read_table, run_folder

CELLS = 8192
LANES = 8
NODES_PER_SHARD = 64
SHARDS = 40


def ring_owners(shards: int, nodes_per_shard: int, cells: int = CELLS) -> tuple[np.ndarray, np.ndarray]:
    """Cell and shard of each virtual node, clockwise. A shard's nodes do not depend on the number of shards."""
    cell = np.concatenate([np.random.default_rng([7, s]).integers(0, cells, nodes_per_shard) for s in range(shards)])
    shard = np.repeat(np.arange(shards), nodes_per_shard)
    order = np.lexsort((shard, cell))
    return cell[order], shard[order]


def capacities(total: int, shards: int, slack: float) -> np.ndarray:
    """Rows that each shard may take: an equal part, enlarged by the slack."""
    part = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    return part if slack <= 0 else np.maximum(part, int(np.ceil(total / shards * (1 + slack))))


def fill_ring(counts: np.ndarray, node_cell: np.ndarray, node_shard: np.ndarray, room: np.ndarray) -> pd.DataFrame:
    """Send the rows of each block clockwise to the first shards that have room.

    ``counts`` holds rows per cell and lane. The result has ranges of row
    numbers within a block, with their shard and the slot of the first row.
    """
    lanes = counts.shape[1]
    first_node = np.searchsorted(node_cell, np.arange(len(counts)), side="left") % len(node_cell)
    waiting: list[deque] = [deque() for _ in node_cell]
    for cell in np.flatnonzero(counts.sum(axis=1)):
        waiting[first_node[cell]].extend(
            (int(cell * lanes + lane), 0, int(counts[cell, lane])) for lane in np.flatnonzero(counts[cell]))
    left, taken, out = room.astype(np.int64).tolist(), [0] * len(room), []
    busy = [i for i, queue in enumerate(waiting) if queue]
    while busy:
        passed: dict[int, deque] = {}
        for node in busy:
            queue, shard = waiting[node], int(node_shard[node])
            while queue and left[shard]:
                block, low, high = queue.popleft()
                n = min(high - low, left[shard])
                out.append((block, low, low + n, shard, taken[shard] - low))
                left[shard] -= n
                taken[shard] += n
                if low + n < high:
                    queue.appendleft((block, low + n, high))
            if queue:
                passed.setdefault((node + 1) % len(node_cell), deque()).extend(queue)
                waiting[node] = deque()
        for node, queue in passed.items():
            waiting[node].extend(queue)
        busy = sorted(passed)
    return pd.DataFrame(out, columns=["__block", "__low", "__high", "shard", "__shift"])


def file_order(table: DataFrame) -> tuple[Column, Column]:
    """The order in which the rows of a sorted table were written: number of the file, and place in it.

    ``table`` must be read from files that Spark wrote, whose numbers follow the order of the sorted partitions.
    """
    file = table.metadataColumn("_metadata")
    number = F.regexp_extract(file["file_name"], r"^part-(\d+)-", 1)
    return F.try_to_number(number, F.lit("9" * 18)).cast("long"), file["row_index"]


def _ranked(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows with ``shard`` and ``slot``, from the ranges of row numbers that each shard takes of a block."""
    numbered = rows.withColumn("__rank", F.row_number().over(
        Window.partitionBy("__block").orderBy("__place", "__row")).cast("long") - 1)
    # the ranges are bounded by the fixed number of blocks and virtual nodes, not by the rows
    inside = reduce(Column.__and__, [numbered["__block"] == ranges["__block"], F.col("__rank") >= F.col("__low"),
                                     F.col("__rank") < F.col("__high")])
    return numbered.join(F.broadcast(ranges), inside).select(
        *(numbered[c] for c in rows.columns), "shard", (F.col("__rank") + F.col("__shift")).alias("slot"))


def _slots_in_order(placed: DataFrame) -> DataFrame:
    """``__row`` and ``shard`` with slots that follow ``__part`` and ``__at``; no task holds more than a part of a shard."""
    placed = written(placed.select("__row", "shard", "__part", "__at"), "placed")
    sizes = placed.groupBy(F.col("shard").alias("__of"), F.col("__part").alias("__in")).agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.partitionBy("__of").orderBy(F.col("__in").asc_nulls_last())) - F.col("__n")
    inner = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("__at", "__row")) - 1
    return placed.withColumn("__inner", inner).join(
        sizes.withColumn("__before", before), (F.col("shard") == F.col("__of")) & F.col("__part").eqNullSafe(F.col("__in"))
    ).select(F.col("__row").alias("__id"), "shard", (F.col("__before") + F.col("__inner")).alias("slot"))


def assign_shards(df: DataFrame, key: list[str | Column], shards: int = SHARDS, slack: float = 0.0,
                  nodes_per_shard: int = NODES_PER_SHARD, order: tuple[Column, Column] | None = None) -> DataFrame:
    """Rows with ``shard`` (0 to shards - 1) and ``slot`` (their number in the shard, from 0 without gaps).

    Null keys are keys like any other. Rows that share one key share a ring
    position, but are numbered in several lanes, so that a frequent key is no
    single task's work. The rows are written to the session's shared folder
    once, which fixes their numbers should a task run again.

    Slots follow the ring unless ``order`` is given: the part of the table that
    a row stands in (of a size that one task can sort) and its place there, as
    from :func:`file_order`. Then each shard is read in that order.
    """
    own = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    path = run_folder(df.sparkSession, "ring")
    columns = [F.col(k) if isinstance(k, str) else k for k in key]
    places = [] if order is None else [order[0].alias("__part"), order[1].alias("__at")]
    (df.select(*(f"`{c}`" for c in own), F.xxhash64(*columns).alias("__place"), *places)
       .withColumn("__row", F.monotonically_increasing_id())
       .withColumn("__block", (F.pmod("__place", F.lit(CELLS)) * LANES + F.pmod("__row", F.lit(LANES))).cast("int"))
       .write.parquet(path))
    rows = df.sparkSession.read.parquet(path)
    counts = np.zeros(CELLS * LANES, np.int64)
    found = rows.groupBy("__block").count().toPandas()
    counts[found["__block"].to_numpy(int)] = found["count"].to_numpy(int)
    cell, shard = ring_owners(shards, nodes_per_shard)
    ranges = fill_ring(counts.reshape(CELLS, LANES), cell, shard, capacities(int(counts.sum()), shards, slack))
    ranges = df.sparkSession.createDataFrame(
        ranges, "__block int, __low long, __high long, shard int, __shift long")
    if order is None:
        return _ranked(rows, ranges).select(*(f"`{c}`" for c in own), "shard", "slot")
    slots = _slots_in_order(_ranked(rows.select("__block", "__place", "__row", "__part", "__at"), ranges))
    return rows.join(slots, rows["__row"] == slots["__id"]).select(*(f"`{c}`" for c in own), "shard", "slot")


def shard_documents(spark: SparkSession, tables: str, shards: int = SHARDS) -> DataFrame:
    """All documents in equally filled shards, with each text's size (bytes plus a fixed overhead) and checksum.

    A null text has no bytes. The law that holds is that of equal row counts.
    """
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, ["doc_id"], shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
