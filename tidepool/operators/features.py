"""MLlib feature stages: category index, one-hot blocks, assembly and scaling.

Two encodings are used:

* ``keep``: width n+1; null and unseen values set the last slot (traffic).
* ``zero``: width n; null and unseen values give all zeros (smart home).

Indexes order values by descending frequency, ties by code point order, and
null or unseen values get index n. Every stage is fitted on training rows
only; fitting costs one pass for the indexer and one for the scaler.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns make a feature vector and how categories are encoded."""

    categories: tuple[str, ...]
    numerics: tuple[str, ...]
    encoding: str = "keep"        # keep | zero
    on_invalid: str = "skip"      # VectorAssembler handleInvalid: skip | error | keep
    scale: bool = True

    @property
    def index_cols(self) -> list[str]:
        return [f"{c}__idx" for c in self.categories]

    @property
    def onehot_cols(self) -> list[str]:
        return [f"{c}__vec" for c in self.categories]


def category_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The fitted index as a table: (column_name, value, index, freq).

    Non-null values are ranked by count descending, ties by value; one extra
    row per column with value null holds index n, used for null and unseen
    values. Counting is one aggregation with partial combine per task.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                        for c in columns])
    counts = (df.select(F.inline(entries)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq")))
    by_column = Window.partitionBy("column_name")
    ranked = counts.select("column_name", "value", "freq",
                           (F.row_number().over(by_column.orderBy(F.desc("freq"), F.asc("value"))) - 1)
                           .cast("int").alias("index"),
                           F.count(F.lit(1)).over(by_column).cast("int").alias("n"))
    # The last value of each column also emits the row for null and unseen values (index n).
    row = F.struct("column_name", "value", "index", "freq")
    unknown = F.struct("column_name", F.lit(None).cast("string").alias("value"), F.col("n").alias("index"),
                       F.lit(None).cast("bigint").alias("freq"))
    return ranked.select(F.inline(F.when(F.col("index") == F.col("n") - 1, F.array(row, unknown))
                                  .otherwise(F.array(row))))


def indexer(spec: FeatureSpec) -> StringIndexer:
    return StringIndexer(inputCols=list(spec.categories), outputCols=spec.index_cols,
                         handleInvalid="keep", stringOrderType="frequencyDesc")


def encoder(spec: FeatureSpec) -> OneHotEncoder:
    if spec.encoding == "keep":
        return OneHotEncoder(inputCols=spec.index_cols, outputCols=spec.onehot_cols,
                             handleInvalid="keep", dropLast=True)
    if spec.encoding == "zero":
        return OneHotEncoder(inputCols=spec.index_cols, outputCols=spec.onehot_cols,
                             handleInvalid="error", dropLast=True)
    raise ValueError(f"unknown encoding {spec.encoding!r}")


def assembler(spec: FeatureSpec, output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=spec.onehot_cols + list(spec.numerics), outputCol=output,
                           handleInvalid=spec.on_invalid)


def scaler(input_col: str = "features", output: str = "scaled") -> StandardScaler:
    """Divide by the sample standard deviation, no centring; constant slots become 0."""
    return StandardScaler(inputCol=input_col, outputCol=output, withMean=False, withStd=True)


def feature_stages(spec: FeatureSpec) -> list:
    """index -> encode -> assemble (-> scale)."""
    stages = [indexer(spec), encoder(spec), assembler(spec)]
    if spec.scale:
        stages.append(scaler())
    return stages


def features_column(spec: FeatureSpec) -> str:
    return "scaled" if spec.scale else "features"


def fit_features(spec: FeatureSpec, train: DataFrame) -> PipelineModel:
    """Fit the feature stages on training rows only."""
    return Pipeline(stages=feature_stages(spec)).fit(train)


def complete_rows(columns: Sequence[str]) -> Column:
    """True when none of the columns is null (or NaN for doubles)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).try_cast("double"))
    return cond


def as_array(vector_col: str) -> Column:
    return vector_to_array(F.col(vector_col))


def one_hot_slots(encoded: DataFrame, spec: FeatureSpec, key: Sequence[str]) -> DataFrame:
    """(key..., column_name, slot, width) per row and category column.

    ``slot`` is the position holding 1 (null when all zeros); ``width`` the block size.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), as_array(v).alias("a"))
                        for c, v in zip(spec.categories, spec.onehot_cols)])
    long = encoded.select(*key, F.inline(entries))
    pos = F.array_position(F.col("a"), F.lit(1.0))
    return long.select(*key, "column_name", F.when(pos > 0, pos - 1).cast("int").alias("slot"),
                       F.size("a").cast("int").alias("width"))
