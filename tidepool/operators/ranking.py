"""Row numbers within groups without sorting a whole group in one task.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each group to a
single task. :func:`positions` instead range-partitions the rows by (g, o),
so one large group is spread over many tasks, counts the rows of every
(partition, group) chunk (a small table), turns those counts into starting
offsets, and numbers rows inside each chunk. The range-partitioned rows are
checkpointed so that partition ids stay fixed between the counting and the
numbering pass, even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.workspace import work_root


def positions(df: DataFrame, group: str, order: str, out: str = "position") -> DataFrame:
    """``df`` with ``out`` = 1-based position of each row within its group, by ``order`` (a total order)."""
    spark = df.sparkSession
    work_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(parts, group, order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    sizes = ranged.groupBy(group, "_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    starts, running = [], {}
    for r in sorted(sizes, key=lambda r: (r[group] is None, r[group], r["_pid"])):
        key = r[group]
        starts.append((key, r["_pid"], running.get(key, 0)))
        running[key] = running.get(key, 0) + r["n"]
    schema = ranged.select(group).schema.add("_pid", T.IntegerType()).add("_start", T.LongType())
    offsets = spark.createDataFrame(starts, schema)
    within = Window.partitionBy(group, "_pid").orderBy(order)
    numbered = ranged.join(offsets, [group, "_pid"]).withColumn(
        out, (F.col("_start") + F.row_number().over(within)).cast("int"))
    return numbered.drop("_pid", "_start")
