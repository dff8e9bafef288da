"""A small table that each micro-batch replaces, such as running totals per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.workspace import glob_paths, path_exists


class Versions:
    """Versions of one table below a folder, ``<root>/epoch=<n>``, one for each micro-batch.

    A micro-batch reads the version before its own and writes the next one
    whole. Run again after a failure, it reads the same and overwrites its own.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/epoch={epoch}")

    def newest(self, before: int | None = None) -> int | None:
        """The last complete version, optionally of those before an epoch; None if there is none."""
        if before and path_exists(self.spark, f"{self.root}/epoch={before - 1}/_SUCCESS"):
            return before - 1
        found = [int(p.rsplit("epoch=", 1)[1].split("/")[0]) for p in glob_paths(self.spark, f"{self.root}/epoch=*/_SUCCESS")]
        return max((e for e in found if before is None or e < before), default=None)

    def read(self, before: int | None = None) -> DataFrame | None:
        epoch = self.newest(before)
        return None if epoch is None else self.spark.read.parquet(f"{self.root}/epoch={epoch}")
