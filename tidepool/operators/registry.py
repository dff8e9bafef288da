"""Model versions: find the newest saved set of each model from a file listing.

Model directories are named ``<name>_set_<n>`` directly under a models root.
Only all-digit suffixes count (``03`` is set 3; ``old``, ``final``, ``2.bak``
are ignored) and a set is complete for a model when its directory holds a
``metadata/`` file. The listing is a table (path, ...) so the search is a
couple of small aggregations however many files there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.workspace import path_exists, qualified

HOME_MODEL_NAMES = ("efficiency_model", "malfunction_model", "clustering_model")


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, modified_at, size_bytes) of every file below a folder, without reading contents."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select("path", F.col("modificationTime").alias("modified_at"), F.col("length").alias("size_bytes")))


def models_root(listing: DataFrame, names: Sequence[str] = HOME_MODEL_NAMES) -> str | None:
    """The folder that holds the models of a listing: the topmost one with a numbered model directory."""
    parent = F.regexp_extract("path", rf"^(.*?)/({'|'.join(names)})_set_[^/]+/", 1)
    found = listing.select(parent.alias("parent")).where("parent != ''").agg(
        F.min(F.struct(F.size(F.split("parent", "/")).alias("depth"), "parent"))["parent"].alias("root"))
    return found.first().root


def model_directories(listing: DataFrame, names: Sequence[str] = HOME_MODEL_NAMES,
                      root: str | None = None) -> DataFrame:
    """(model_name, set_id, complete) per numbered model directory in a listing, if given only directly under a root."""
    if root is not None:
        listing = listing.where(F.regexp_extract("path", rf"^(.*)/({'|'.join(names)})_set_[^/]+/", 1) == root)
    alt = "|".join(names)
    pattern = rf"^(.*)/({alt})_set_([^/]+)(/.*)?$"
    parts = listing.select(
        F.regexp_extract("path", pattern, 2).alias("model_name"),
        F.regexp_extract("path", pattern, 3).alias("suffix"),
        F.regexp_extract("path", pattern, 4).alias("rest"))
    numbered = parts.where((F.col("model_name") != "") & F.col("suffix").rlike("^[0-9]+$"))
    return (numbered.groupBy("model_name", F.col("suffix").try_cast("int").alias("set_id"))
            .agg(F.max(F.col("rest").startswith("/metadata/")).alias("complete")))


def latest_sets(listing: DataFrame, names: Sequence[str] = HOME_MODEL_NAMES, root: str | None = None) -> DataFrame:
    """Per model: highest set number, whether it is complete, and the newest set complete for all."""
    dirs = model_directories(listing, names, root)
    per_model = dirs.groupBy("model_name").agg(F.max("set_id").alias("latest_set"),
                                              F.max_by("complete", "set_id").alias("available"))
    complete_all = (dirs.where("complete").groupBy("set_id")
                    .agg(F.count_distinct("model_name").alias("n"))
                    .where(F.col("n") == len(names))
                    .agg(F.max("set_id").alias("latest_complete_set"), F.lit(1).alias("_one")))
    base = listing.sparkSession.createDataFrame([(n, 1) for n in names], "model_name string, _one int")
    return (base.join(per_model, "model_name", "left").join(F.broadcast(complete_all), "_one", "left")
            .select("model_name", F.col("latest_set").cast("int").alias("latest_set"),
                    F.coalesce("available", F.lit(False)).alias("available"),
                    F.col("latest_complete_set").cast("int").alias("latest_complete_set")))


def load_models(spark: SparkSession, root: str, names: Sequence[str],
                set_id: int | None = None) -> dict[str, PipelineModel | None]:
    """The saved models of these names, of a numbered set if one is given; None for each that is missing."""
    suffix = "" if set_id is None else f"_set_{set_id}"
    paths = {name: f"{root}/{name}{suffix}" for name in names}
    return {name: PipelineModel.load(p) if path_exists(spark, f"{p}/metadata") else None for name, p in paths.items()}


def load_latest_set(spark: SparkSession, root: str, names: Sequence[str] = HOME_MODEL_NAMES,
                    ) -> tuple[int | None, dict[str, PipelineModel | None]]:
    """Number and models of the newest set under a root that holds them all; (None, no models) without one."""
    found = (latest_sets(list_files(spark, root), names, qualified(spark, root)).first().latest_complete_set
             if path_exists(spark, root) else None)
    return found, dict.fromkeys(names) if found is None else load_models(spark, root, names, found)


# Newest set per smart-home model from a file listing `model_sets`.
MODEL_LATEST_SET_SQL = r"""
WITH parts AS (
  SELECT regexp_extract(path, '^(.*)/(efficiency_model|malfunction_model|clustering_model)_set_([^/]+)(/.*)?$', 2) AS model_name,
         regexp_extract(path, '^(.*)/(efficiency_model|malfunction_model|clustering_model)_set_([^/]+)(/.*)?$', 3) AS suffix,
         regexp_extract(path, '^(.*)/(efficiency_model|malfunction_model|clustering_model)_set_([^/]+)(/.*)?$', 4) AS rest
  FROM model_sets
),
dirs AS (
  SELECT model_name, CAST(suffix AS INTEGER) AS set_id, bool_or(starts_with(rest, '/metadata/')) AS complete
  FROM parts WHERE model_name <> '' AND regexp_full_match(suffix, '[0-9]+')
  GROUP BY 1, 2
),
per_model AS (
  SELECT model_name, max(set_id) AS latest_set, arg_max(complete, set_id) AS available FROM dirs GROUP BY 1
),
full_sets AS (
  SELECT max(set_id) AS latest_complete_set FROM (
    SELECT set_id FROM dirs WHERE complete GROUP BY set_id HAVING count(DISTINCT model_name) = 3) s
),
names AS (SELECT unnest(['efficiency_model', 'malfunction_model', 'clustering_model']) AS model_name)
SELECT n.model_name, CAST(p.latest_set AS INTEGER) AS latest_set, coalesce(p.available, false) AS available,
       CAST((SELECT latest_complete_set FROM full_sets) AS INTEGER) AS latest_complete_set
FROM names n LEFT JOIN per_model p USING (model_name)
"""
