"""Record-level preparation: projections, casts, validation, previews and gates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allowed traffic categories, matched exactly.
TRAFFIC_DOMAINS: dict[str, tuple[str, ...]] = {
    "city": ("SolarisVille", "AquaCity", "Neuroburg", "Ecoopolis", "TechHaven", "MetropolisX"),
    "vehicle_type": ("Drone", "Flying Car", "Autonomous Vehicle", "Car"),
    "weather": ("Snowy", "Solar Flare", "Clear", "Rainy", "Electromagnetic Storm"),
    "economic_condition": ("Stable", "Recession", "Booming"),
    "day_of_week": ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"),
}

# Allowed traffic ranges: (lowest, highest); None is open.
TRAFFIC_RANGES: dict[str, tuple[float | None, float | None]] = {
    "hour_of_day": (0, 23),
    "speed": (0, None),
    "is_peak_hour": (0, 1),
    "random_event_occurred": (0, 1),
    "energy_consumption": (0, None),
    "traffic_density": (0, None),
}

TRAFFIC_FLAGS = ("is_peak_hour", "random_event_occurred")


def drop_and_cast(df: DataFrame, drop: Sequence[str] = ("user_id",),
                  casts: Mapping[str, str] | None = None) -> DataFrame:
    """Drop identifier columns and cast labels; uncastable values become null.

    Columns that are absent are neither dropped nor produced.
    """
    casts = dict(casts or {"smart_home_efficiency": "int", "malfunction_incidents": "double"})
    cols = [F.col(c).try_cast(casts[c]).alias(c) if c in casts else F.col(c)
            for c in df.columns if c not in set(drop)]
    return df.select(*cols)


def preview_rows(df: DataFrame, n: int, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The first n rows in the given order (a top-n, not a sample)."""
    return df.orderBy(*[F.asc(c) for c in order]).limit(n).select(*columns)


def _breaks(column: str, df: DataFrame, domains: Mapping[str, Sequence[str]],
            ranges: Mapping[str, tuple[float | None, float | None]], flags: Sequence[str]) -> Column | None:
    c = F.col(column)
    if column in domains:
        return ~c.isin(list(domains[column]))
    if column in flags:
        return ~c.isin(0, 1)
    if column in ranges:
        lo, hi = ranges[column]
        cond = F.lit(False)
        if lo is not None:
            cond = cond | (c < lo)
        if hi is not None:
            cond = cond | (c > hi)
        return cond
    return None


def validate_domains(df: DataFrame, key: Sequence[str] = ("topic_partition", "msg_offset"),
                     domains: Mapping[str, Sequence[str]] = TRAFFIC_DOMAINS,
                     ranges: Mapping[str, tuple[float | None, float | None]] = TRAFFIC_RANGES,
                     flags: Sequence[str] = TRAFFIC_FLAGS) -> DataFrame:
    """Per row, the names of columns whose non-null value breaks its rule, in column order."""
    checks = []
    for column in df.columns:
        cond = _breaks(column, df, domains, ranges, flags)
        if cond is not None:
            checks.append(F.when(F.col(column).isNotNull() & cond, F.lit(column)))
    violations = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    return df.select(*key, violations.alias("violations"))


def min_rows_gate(counts: DataFrame, gate: str = "gate", rows: str = "rows",
                  min_rows: str = "min_rows") -> DataFrame:
    """Adds ``ok``: whether a training set has at least its minimum number of rows."""
    return counts.withColumn("ok", F.col(rows) >= F.col(min_rows))
