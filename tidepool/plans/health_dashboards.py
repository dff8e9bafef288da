"""Health tables for dashboards: predicted beside observed mortality, and countries with a double burden."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.features import complete_rows
from tidepool.operators.health import FACTORS
from tidepool.plans.health import silver_rows
from tidepool.streaming.lakehouse import register_view, write_table
from tidepool.workspace import persisted, run_folder

DASHBOARD_VIEW = "health_prediction_dashboard"
GROUPS = {"communicable": "communicable", "non_communicable": "non-communicable"}


def fit_mortality_model(rows: DataFrame) -> PipelineModel:
    """A forest that predicts the mortality rate from income, education, doctors, access to care, and the disease.

    ``rows`` are silver records with all four factors; those without a mortality rate are not learnt from.
    """
    stages = [StringIndexer(inputCol="disease", outputCol="disease_index", handleInvalid="keep"),
              OneHotEncoder(inputCol="disease_index", outputCol="disease_slots"),
              VectorAssembler(inputCols=["disease_slots", *FACTORS], outputCol="features"),
              RandomForestRegressor(labelCol="mortality_rate", predictionCol="predicted", numTrees=20, maxDepth=8, seed=42)]
    return Pipeline(stages=stages).fit(rows.where(complete_rows(["mortality_rate"])))


def predicted_beside_observed(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Per country and disease: records with all factors, mean observed and mean predicted mortality rate."""
    return model.transform(rows.where(complete_rows(FACTORS))).groupBy("country", "disease").agg(
        F.count(F.lit(1)).alias("records"), F.avg("mortality_rate").alias("observed_mortality_rate"),
        F.avg("predicted").alias("predicted_mortality_rate"))


def health_prediction_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save a mortality model, score the silver table with the saved one, and offer the comparison to SQL."""
    run = run_folder(spark, "health-dashboard")
    with persisted(silver_rows(spark, tables_dir)) as rows:
        usable = rows.where(complete_rows(FACTORS))
        if usable.where(complete_rows(["mortality_rate"])).isEmpty():
            return spark.createDataFrame([], "country string, disease string, records bigint, "
                                             "observed_mortality_rate double, predicted_mortality_rate double")
        fit_mortality_model(usable).write().save(f"{run}/mortality_model")
        compared = predicted_beside_observed(rows, PipelineModel.load(f"{run}/mortality_model"))
        register_view(write_table(compared, f"{run}/dashboard"), DASHBOARD_VIEW)
    return spark.sql(f"SELECT * FROM {DASHBOARD_VIEW}")


def double_burden(rows: DataFrame) -> DataFrame:
    """Per country: income, access to care, and the burden of communicable and of non-communicable disease.

    ``double_burden`` tells whether the country's mean DALYs exceed the mean of
    all records in both groups; it is null where a country lacks one of them.
    """
    def of(group: str, measure: str):
        return F.when(F.col("disease_group") == GROUPS[group], F.col(measure))

    countries = rows.groupBy("country").agg(
        F.avg("income_per_capita").alias("avg_income_per_capita"), F.avg("care_access_pct").alias("avg_care_access_pct"),
        *[F.avg(of(g, m)).alias(f"{g}_{name}") for g in GROUPS for m, name in
          (("dalys", "dalys"), ("mortality_rate", "mortality_rate"))],
        *[f(of(g, "dalys")).alias(f"{name}_{g}") for g in GROUPS for f, name in ((F.sum, "sum"), (F.count, "n"))])
    everywhere = Window.partitionBy()  # one row for each country
    above = [F.round(f"{g}_dalys", 6) > F.round(F.try_divide(F.sum(f"sum_{g}").over(everywhere),
                                                             F.sum(f"n_{g}").over(everywhere)), 6) for g in GROUPS]
    both = F.when(F.col("communicable_dalys").isNotNull() & F.col("non_communicable_dalys").isNotNull(), above[0] & above[1])
    return countries.select(
        "country", "avg_income_per_capita", "avg_care_access_pct", "communicable_dalys", "communicable_mortality_rate",
        "non_communicable_dalys", "non_communicable_mortality_rate", both.alias("double_burden"))


def health_double_burden(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries that carry both kinds of disease above average, from the silver records."""
    return double_burden(silver_rows(spark, tables_dir))
