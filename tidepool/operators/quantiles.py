"""Exact quantiles of columns too long to sort.

A sketch of a column is small, merges across tasks, and tells roughly where a
quantile lies. Counting the values below and inside such a bracket is exact, so
the search goes on inside it, each time with about a fiftieth of the rows. Once
few enough are left, they are grouped and ordered; no others are ever shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Values that one task may order.
FEW = 1_000_000
#: Equal parts in which a sketch divides a bracket.
GRID = 100


@dataclass(frozen=True)
class Bracket:
    """Bounds, both included, between which the values of rank ``first`` to ``last`` lie, with exact counts."""

    number: int
    column: str
    first: int
    last: int
    inside: int
    below: int = 0
    low: float = -math.inf
    high: float = math.nan  # Spark orders NaN above all other values

    def narrowed(self, grid: Sequence[float]) -> Bracket:
        """Bounds about one part of the grid to either side of the ranks; they are yet to be counted."""
        left = math.floor((self.first - self.below) / self.inside * GRID) - 1
        right = math.ceil((self.last + 1 - self.below) / self.inside * GRID) + 1
        return replace(self, low=grid[left] if left > 0 else self.low, high=grid[right] if right < GRID else self.high)


def _inside(long: DataFrame, brackets: Sequence[Bracket], inside: bool = True) -> DataFrame:
    """The (column_name, value) rows with each bracket of their column, only those inside it if wanted."""
    table = long.sparkSession.createDataFrame(
        [(b.number, b.column, float(b.low), float(b.high)) for b in brackets],
        "number int, column_name string, low double, high double")
    rows = long.join(F.broadcast(table), "column_name")  # a few rows for each column
    return rows.where("value >= low and value <= high") if inside else rows


def exact_quantiles(long: DataFrame, probs: Sequence[float], few: int = FEW) -> dict[str, list[float]]:
    """Exact quantiles of non-null (column_name, value) rows, interpolated at position q * (n - 1)."""
    counts = long.groupBy("column_name").agg(F.count("value").alias("n")).collect()
    places = [(r.column_name, q * (r.n - 1), r.n) for r in counts for q in probs]
    brackets = [Bracket(i, column, math.floor(at), math.ceil(at), n) for i, (column, at, n) in enumerate(places)]
    wide = [b for b in brackets if b.inside > few]
    while wide:
        grid = F.percentile_approx("value", [i / GRID for i in range(GRID + 1)], 10 * GRID)
        grids = {r.number: r.grid for r in _inside(long, wide).groupBy("number").agg(grid.alias("grid")).collect()}
        tried = [b.narrowed(grids[b.number]) for b in wide]
        below, upto = F.count_if(F.col("value") < F.col("low")), F.count_if(F.col("value") <= F.col("high"))
        counted = {r.number: r for r in _inside(long, tried, inside=False).groupBy("number").agg(
            below.alias("below"), upto.alias("upto")).collect()}
        narrower = []
        for old, new in zip(wide, tried):
            found = counted[new.number]
            new = replace(new, below=found.below, inside=found.upto - found.below)
            # a sketch may miss, and a frequent value can't be narrowed down: the old bracket holds in any case
            if new.below <= new.first and new.last < found.upto and new.inside < old.inside:
                brackets[new.number] = new
                if new.inside > few and new.low != new.high:
                    narrower.append(new)
        wide = narrower
    if not brackets:
        return {}
    values = _inside(long, brackets).groupBy("number", "value").agg(F.count(F.lit(1)).alias("c"))
    ranks = long.sparkSession.createDataFrame([(b.number, b.first - b.below, b.last - b.below) for b in brackets],
                                              "number int, first long, last long")
    upto = F.sum("c").over(Window.partitionBy("number").orderBy("value"))
    hits = (values.withColumn("upto", upto).join(F.broadcast(ranks), "number")
            .where((F.col("upto") > F.col("first")) & (F.col("upto") - F.col("c") <= F.col("last"))))
    bounds = {r.number: r for r in hits.groupBy("number").agg(F.min("value").alias("low"), F.max("value").alias("high")).collect()}
    out: dict[str, list[float]] = {}
    for bracket, (column, at, _) in zip(brackets, places):
        low, high = bounds[bracket.number].low, bounds[bracket.number].high
        out.setdefault(column, []).append(low + (at - bracket.first) * (high - low) if high != low else low)
    return out
