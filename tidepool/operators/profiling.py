"""Column profiles of a table, each returned as a DataFrame.

Every report is one or two aggregations. Wide profiles unpivot the columns
into (column_name, value) rows first, so each column's statistics finish in
their own reducer instead of one global task, and Spark still combines
partial aggregates in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.quantiles import exact_quantiles
from tidepool.operators.ranking import positions
from tidepool.workspace import persisted

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType, T.DecimalType)


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES)


FLOATING_TYPES = (T.DoubleType, T.FloatType)


def number_text(x: Column) -> Column:
    """A floating-point number in plain decimal form, with the fewest digits that read back exactly.

    Whole numbers keep one fractional digit (``23.0``). Spark writes very small
    and very large numbers with an exponent, which is turned into zeros here.
    """
    text = x.cast("string")
    sign, first, rest, exponent = (F.regexp_extract(text, r"^(-?)(\d)\.(\d+?)0*E(-?\d+)$", i) for i in range(1, 5))
    power = exponent.try_cast("int")
    digits = F.when(rest == "0", "").otherwise(rest)
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -power - 1), first, digits)
    fraction = F.substring(digits, power + 1, F.length(digits))
    large = F.concat(sign, first, F.rpad(digits, power, "0"), F.lit("."), F.when(fraction == "", "0").otherwise(fraction))
    return F.when(power < 0, small).when(power > 0, large).otherwise(text)


def _unpivot(df: DataFrame, columns: Sequence[str], value: callable, keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column_name, value) rows, one per input row and column."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in columns])
    return df.select(*keep, F.inline(entries))


def profile_schema(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, non-null count, table rows and columns."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    entries = F.array(*[F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                                 F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"c{i}").alias("non_null")) for i, f in enumerate(fields)])
    return counts.select(F.inline(entries), "rows", F.lit(len(fields)).alias("columns"))


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column.

    Moments come from one aggregation; quartiles from :func:`exact_quantiles`,
    which shuffles only the values near them.
    """
    long = _unpivot(df, columns, lambda c: F.col(c).cast("double")).where(F.col("value").isNotNull())
    # The narrow (column, value) rows are kept so the input is decoded once for both passes.
    with persisted(long) as values:
        stats = {r["column_name"]: r for r in values.groupBy("column_name").agg(
            F.count("value").alias("count"), F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
            F.max("value").alias("max")).collect()}
        quartiles = exact_quantiles(values, (0.25, 0.5, 0.75)) if stats else {}
    rows = []
    for c in columns:
        s, q = stats.get(c), quartiles.get(c, [None, None, None])
        rows.append((c, s["count"] if s else 0, s["mean"] if s else None, s["std"] if s else None,
                     s["min"] if s else None, q[0], q[1], q[2], s["max"] if s else None))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count bigint, mean double, std double, min double, p25 double, "
              "p50 double, p75 double, max double")


def _value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = _unpivot(df, columns, lambda c: F.col(c).cast("string")).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def profile_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Non-null count, distinct count, most frequent value (ties: smallest) and its count."""
    counts = _value_counts(df, columns)
    best = F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value")))
    stats = counts.groupBy("column_name").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("unique"),
                                              best.alias("best"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return F.broadcast(names).join(stats, "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
        F.col("best.value").alias("top"), (-F.col("best.neg")).cast("bigint").alias("freq"))


def profile_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing cells per column (null, or NaN in floating columns), only where above zero."""
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(c)
        return F.count_if(cond)

    counts = df.agg(*[missing(c).alias(f"m{i}") for i, c in enumerate(columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
                        for i, c in enumerate(columns)])
    return counts.select(F.inline(entries)).where(F.col("missing") > 0)


def _first_seen_values(df: DataFrame, columns: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Distinct values per column, null included, with the order key where first seen.

    A floating-point value is held in ``num`` alone, any other in ``text``, with
    ``num`` beside it for numbers; :func:`_value_text` gives either as text.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def value(c: str) -> Column:
        text = F.lit(None) if isinstance(types[c], FLOATING_TYPES) else F.col(c)
        num = F.col(c) if _is_numeric(types[c]) else F.lit(None)
        return F.struct(text.cast("string").alias("text"), num.cast("double").alias("num"))

    first = F.struct(*[F.col(o) for o in order])
    long = _unpivot(df.select(*columns, first.alias("_seen")), columns, value, keep=("_seen",))
    return (long.groupBy("column_name", F.col("value.text").alias("text"), F.col("value.num").alias("num"))
            .agg(F.min("_seen").alias("first_seen")))


def _value_text(df: DataFrame) -> Column:
    """Text of a value found by :func:`_first_seen_values` in a table."""
    single = [f.name for f in df.schema.fields if isinstance(f.dataType, T.FloatType)]
    number = F.when(F.col("column_name").isin(single), number_text(F.col("num").cast("float"))).otherwise(
        number_text(F.col("num"))) if single else number_text(F.col("num"))
    return F.coalesce("text", number)


def profile_value_domain(df: DataFrame, columns: Sequence[str], order: Sequence[str],
                         limit: int = 20, sample: int = 5) -> DataFrame:
    """Every distinct value of text columns and columns with <= ``limit`` values; else a summary.

    Null counts as a value. Complete columns list all values in first-seen
    order; the others list their first ``sample`` values with min and max over
    non-null values, compared as numbers. An empty table has no values.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    with persisted(_first_seen_values(df, columns, order)) as distinct:
        stats = {r["column_name"]: r for r in distinct.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("distinct_values"), F.min("num").alias("min_num"),
            F.max("num").alias("max_num")).collect()}
        complete = [c for c in stats if not _is_numeric(types[c]) or stats[c]["distinct_values"] <= limit]
        partial = [c for c in stats if c not in complete]
        parts = []
        if complete:
            # Every value is listed, so positions are numbered without sending a column to one task.
            parts.append(positions(distinct.where(F.col("column_name").isin(complete)), "column_name", "first_seen"))
        if partial:
            head = Window.partitionBy("column_name").orderBy("first_seen")
            parts.append(distinct.where(F.col("column_name").isin(partial))
                         .withColumn("position", F.row_number().over(head).cast("int"))
                         .where(F.col("position") <= sample))
        if not parts:
            return df.sparkSession.createDataFrame(
                [], "column_name string, distinct_values bigint, complete boolean, position int, value string, "
                    "min_value string, max_value string")
        listed = parts[0]
        for p in parts[1:]:
            listed = listed.unionByName(p)
        # Written to the checkpoint folder so the result no longer needs the cached table.
        listed = listed.select("column_name", "position", _value_text(df).alias("value")).checkpoint()
    summary = df.sparkSession.createDataFrame(
        [(c, stats[c]["distinct_values"], c in complete,
          None if c in complete else _format_number(stats[c]["min_num"], types[c]),
          None if c in complete else _format_number(stats[c]["max_num"], types[c])) for c in stats],
        "column_name string, distinct_values bigint, complete boolean, min_value string, max_value string")
    return listed.join(F.broadcast(summary), "column_name").select(
        "column_name", "distinct_values", "complete", "position", "value", "min_value", "max_value")


def _format_number(x: float | None, dt: T.DataType) -> str | None:
    """Text of a column minimum or maximum, in the form of :func:`number_text`."""
    if x is None:
        return None
    if not isinstance(dt, (T.DoubleType, T.FloatType)):
        return str(int(x))
    if x != x or x in (float("inf"), float("-inf")):
        return repr(x)
    whole, _, frac = format(Decimal(repr(x)), "f").partition(".")
    return f"{whole}.{frac.rstrip('0') or '0'}"


def profile_distinct_sample(df: DataFrame, columns: Sequence[str], order: Sequence[str],
                            n: int = 10) -> DataFrame:
    """First n distinct values (null included) in first-seen order, and the non-null distinct count.

    Columns the table lacks get one row with found = false.
    """
    present = [c for c in columns if c in df.columns]
    absent = [c for c in columns if c not in df.columns]
    spark = df.sparkSession
    out_schema = "column_name string, found boolean, position int, value string, distinct_count bigint"
    parts = []
    if present:
        distinct = _first_seen_values(df, present, order)
        rank = F.row_number().over(Window.partitionBy("column_name").orderBy("first_seen"))
        head = distinct.withColumn("position", rank).where(F.col("position") <= n)
        counts = distinct.groupBy("column_name").agg(
            F.count(F.coalesce("text", F.col("num").cast("string"))).alias("distinct_count"))
        parts.append(head.join(counts, "column_name").select(
            "column_name", F.lit(True).alias("found"), F.col("position").cast("int").alias("position"),
            _value_text(df).alias("value"), "distinct_count"))
    if absent:
        parts.append(spark.createDataFrame([(c, False, None, None, None) for c in absent], out_schema))
    if not parts:
        return spark.createDataFrame([], out_schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_header_echo(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Text columns whose every value equals the column's own name; numeric summaries.

    A leftover header line read as data shows up as a text column that only
    repeats its name. For numeric columns: mean, min and max over non-null values.
    """
    columns = list(columns or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(columns):
        if _is_numeric(types[c]):
            aggs += [F.avg(c).alias(f"a{i}"), F.min(c).cast("double").alias(f"l{i}"),
                     F.max(c).cast("double").alias(f"h{i}")]
        else:
            aggs.append(F.bool_and(F.coalesce(F.col(c).cast("string") == F.lit(c), F.lit(False))).alias(f"e{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, c in enumerate(columns):
        if _is_numeric(types[c]):
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("boolean").alias("header_echo"),
                                    F.col(f"a{i}").cast("double").alias("mean"), F.col(f"l{i}").alias("min"),
                                    F.col(f"h{i}").alias("max")))
        else:
            entries.append(F.struct(F.lit(c).alias("column_name"), F.col(f"e{i}").alias("header_echo"),
                                    F.lit(None).cast("double").alias("mean"), F.lit(None).cast("double").alias("min"),
                                    F.lit(None).cast("double").alias("max")))
    return row.select(F.inline(F.array(*entries)))
