"""Model metrics over a scored table, returned as one-row DataFrames.

Accuracy and RMSE are single aggregations. Silhouette with squared Euclidean
distance is computed from per-cluster sums, which makes it exact and linear:

    mean_j d(x, y_j) over cluster C = |x|^2 - 2 x.S_C / n_C + Q_C / n_C

with n_C the size, S_C the vector sum and Q_C the sum of squared norms of the
cluster. The per-cluster sums are one small aggregate (k rows) that every
point then meets; no pairs of points are ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def accuracy(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(rows, accuracy): share of rows whose prediction equals the label; nulls left out."""
    valid = scored.where(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    return valid.agg(F.count(F.lit(1)).alias("rows"),
                     F.avg(F.when(F.col(prediction).cast("double") == F.col(label).cast("double"), 1.0)
                           .otherwise(0.0)).alias("accuracy"))


def rmse(scored: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """(rows, rmse): root mean squared error; rows with a null side left out."""
    valid = scored.where(F.col(prediction).isNotNull() & F.col(label).isNotNull())
    err = F.col(prediction).cast("double") - F.col(label).cast("double")
    return valid.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def silhouette(points: DataFrame, features: Sequence[str] | str, cluster: str) -> DataFrame:
    """(points, silhouette): mean silhouette with squared Euclidean distance.

    ``features`` is a list of numeric columns or one array<double> column.
    A point alone in its cluster scores 0. Rows with a null cluster are left out.
    The k per-cluster sums (count, vector sum, sum of squared norms) are one
    aggregation; those k rows become a literal that every point is scored against.
    """
    vec = F.col(features) if isinstance(features, str) else F.array(*[F.col(c).cast("double") for c in features])
    pts = points.where(F.col(cluster).isNotNull()).select(F.col(cluster).alias("_c"), vec.alias("_x"))
    pts = pts.withColumn("_q", F.aggregate("_x", F.lit(0.0), lambda acc, v: acc + v * v))
    sums = (pts.select("_c", "_q", F.posexplode("_x").alias("_i", "_v"))
            .groupBy("_c", "_i").agg(F.sum("_v").alias("_s"))
            .groupBy("_c").agg(F.sort_array(F.collect_list(F.struct("_i", "_s"))).alias("_S")))
    sizes = pts.groupBy("_c").agg(F.count(F.lit(1)).alias("_n"), F.sum("_q").alias("_Q"))
    rows = sizes.join(sums, "_c", "left").collect()
    spark = points.sparkSession
    if not rows:
        return spark.createDataFrame([(0, None)], "points bigint, silhouette double")
    ks = F.array(*[F.struct(F.lit(r["_c"]).alias("c"), F.lit(float(r["_n"])).alias("n"),
                            F.lit(float(r["_Q"])).alias("Q"),
                            F.array(*[F.lit(float(e["_s"])) for e in (r["_S"] or [])]).alias("S"))
                   for r in rows])

    def mean_dist(k):
        dot = F.aggregate(F.zip_with("_x", k["S"], lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)
        return F.col("_q") - 2.0 * dot / k["n"] + k["Q"] / k["n"]

    own = F.filter(ks, lambda k: k["c"] == F.col("_c"))[0]
    others = F.array_min(F.transform(F.filter(ks, lambda k: k["c"] != F.col("_c")), mean_dist))
    n_own = own["n"]
    # Mean over the other points of the own cluster: the zero self-distance is removed.
    a = mean_dist(own) * n_own / (n_own - 1)
    s = (F.when((n_own <= 1) | others.isNull(), F.lit(0.0))
         .when(F.greatest(a, others) <= 0, F.lit(0.0))
         .otherwise((others - a) / F.greatest(a, others)))
    return pts.select(s.alias("s")).agg(F.count(F.lit(1)).alias("points"), F.avg("s").alias("silhouette"))
