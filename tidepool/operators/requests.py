"""Prediction requests: project JSON bodies onto each model's typed input schema.

Rules, per request:

* The endpoint names the schema: traffic endpoints take the eleven traffic
  keys, the smart-home endpoints six device keys.
* An absent number becomes 0 and an absent string null; unknown keys are ignored.
* ``error`` is ``empty_body`` for a null, empty, non-JSON, non-object or empty
  object body; else ``bad_value:<column>`` for the first schema column holding
  JSON null or non-numeric text where a number belongs; else null.
* Integer columns truncate toward zero. On error rows every schema column is null.

Each body is parsed once; every field is a lookup in the parsed value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions import json as js
from tidepool.sources.feeds import TRAFFIC_FIELDS, Field

TRAFFIC_ENDPOINTS = ("traffic_density", "peak_hour", "energy_consumption")
HOME_ENDPOINTS = ("efficiency", "malfunction", "segment")

HOME_REQUEST_FIELDS = (
    Field("DeviceType", "device_type", "string"),
    Field("UsageHoursPerDay", "usage_hours_per_day", "double"),
    Field("EnergyConsumption", "energy_consumption", "double"),
    Field("UserPreferences", "user_preferences", "int"),
    Field("MalfunctionIncidents", "malfunction_incidents", "int"),
    Field("DeviceAgeMonths", "device_age_months", "int"),
)

OUTPUT_COLUMNS = (
    ("city", "string"), ("vehicle_type", "string"), ("weather", "string"), ("economic_condition", "string"),
    ("day_of_week", "string"), ("hour_of_day", "int"), ("speed", "double"), ("is_peak_hour", "int"),
    ("random_event_occurred", "int"), ("energy_consumption", "double"), ("traffic_density", "double"),
    ("device_type", "string"), ("usage_hours_per_day", "double"), ("user_preferences", "int"),
    ("malfunction_incidents", "int"), ("device_age_months", "int"),
)

EMPTY_BODY = "empty_body"


def _present(doc: Column, key: str) -> Column:
    return js.field_variant(doc, key, "variant").isNotNull()


def _value_and_bad(doc: Column, f: Field) -> tuple[Column, Column]:
    present = _present(doc, f.key)
    value = js.field_value(doc, f.key, f.kind)
    if f.kind == "string":
        return value, F.lit(False)
    default = F.lit(0).cast(f.kind)
    return F.when(present, value).otherwise(default), present & value.isNull()


def _coerce_group(parsed: DataFrame, fields: tuple[Field, ...], key: str, endpoint: str) -> DataFrame:
    """Coerce the requests of endpoints that share one schema."""
    doc = F.col("_doc")
    empty = (js.reject_reason(F.col("_b"), doc).isNotNull()
             | (F.schema_of_variant(F.try_variant_get(doc, "$[0]", "variant")) == F.lit("OBJECT<>")))
    values, first_bad = {}, None
    for f in fields:
        value, bad = _value_and_bad(doc, f)
        values[f.column] = value
        mark = F.when(bad, F.lit(f"bad_value:{f.column}"))
        first_bad = mark if first_bad is None else F.coalesce(first_bad, mark)
    error = F.when(empty, F.lit(EMPTY_BODY)).otherwise(first_bad)
    staged = parsed.select(key, endpoint, error.alias("error"),
                           *[v.alias(c) for c, v in values.items()])
    ok = F.col("error").isNull()
    return staged.select(key, endpoint, "error", *[
        (F.when(ok, F.col(c)) if c in values else F.lit(None)).cast(kind).alias(c) for c, kind in OUTPUT_COLUMNS])


def request_coerce(requests: DataFrame, body: str = "body", endpoint: str = "endpoint",
                   key: str = "request_id") -> DataFrame:
    """(request_id, endpoint, error, <typed input columns>) for every request.

    Requests are split by schema (traffic or smart home), each group is
    projected with its own small expression, and the groups are appended.
    """
    js.keep_last_of_repeated_keys(requests.sparkSession)
    parsed = requests.select(key, endpoint, js.parse_wrapped(F.col(body)).alias("_doc"), F.col(body).alias("_b"))
    ep = F.col(endpoint)
    traffic = _coerce_group(parsed.where(ep.isin(list(TRAFFIC_ENDPOINTS))), TRAFFIC_FIELDS, key, endpoint)
    home = _coerce_group(parsed.where(ep.isin(list(HOME_ENDPOINTS))), HOME_REQUEST_FIELDS, key, endpoint)
    known = list(TRAFFIC_ENDPOINTS) + list(HOME_ENDPOINTS)
    unknown = parsed.where(ep.isNull() | ~ep.isin(known)).select(
        key, endpoint, F.lit("unknown_endpoint").alias("error"),
        *[F.lit(None).cast(kind).alias(c) for c, kind in OUTPUT_COLUMNS])
    return traffic.unionByName(home).unionByName(unknown)
