"""Answers to prediction requests from models that are already saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.models import DENSITY_MODEL, ENERGY_MODEL, PEAK_MODEL
from tidepool.plans.jobs import MODEL_UNAVAILABLE, answer_home_requests, answer_traffic_requests
from tidepool.workspace import path_exists

TRAFFIC_MODELS = {"traffic_density": DENSITY_MODEL.name, "peak_hour": PEAK_MODEL.name,
                  "energy_consumption": ENERGY_MODEL.name}
HOME_MODELS = {"efficiency": "efficiency_model", "malfunction": "malfunction_model", "segment": "clustering_model"}


def answer_requests(spark: SparkSession, root: str, requests: DataFrame) -> DataFrame:
    """Every request with a known endpoint, the saved model that answers it, and the prediction or an error.

    Nothing is trained. A request whose model is missing is refused whatever its
    body holds; smart-home models answer only as a complete set, the newest one.
    """
    def named(models: dict[str, str | None]) -> F.Column:
        pairs = [x for endpoint, name in models.items() if name for x in (F.lit(endpoint), F.lit(name))]
        return F.create_map(*pairs)[F.col("endpoint")] if pairs else F.lit(None).cast("string")

    saved = {endpoint: name if path_exists(spark, f"{root}/{name}/metadata") else None
             for endpoint, name in TRAFFIC_MODELS.items()}
    notes = spark.createDataFrame([], "segment_id int, description string")
    traffic = answer_traffic_requests(spark, root, requests).withColumn("model", named(saved))
    home = answer_home_requests(spark, root, requests, notes).withColumn(
        "model", F.concat(named(HOME_MODELS), F.lit("_set_"), F.col("set_id").cast("string")))
    columns = ["request_id", "endpoint", "model", "error", "prediction"]
    refused = F.when(F.col("model").isNull(), MODEL_UNAVAILABLE).otherwise(F.col("error"))
    return traffic.select(columns).union(home.select(columns)).withColumn("error", refused)
