"""Physical plans: one JSON parse per message, no Python in the traffic path, no global sort of raw rows."""

import re

import pytest

from tidepool.plans import records, reports, traffic_models


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [records.traffic_records, records.traffic_rejects, reports.validate_domains,
                                 reports.profile_categorical, reports.profile_missing, traffic_models.string_index])
def test_traffic_plans_parse_once_and_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert len(re.findall(r"parseJson", plan)) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [records.traffic_records, reports.validate_domains, reports.split_three_way,
                                 traffic_models.vector_assemble])
def test_row_level_plans_have_no_single_partition_exchange(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "SinglePartition" not in plan


def test_scan_prunes_columns(spark, sf001):
    plan = _plan(reports.preview_rows(spark, sf001))
    assert "ReadSchema: struct<topic_partition:int,msg_offset:bigint,value:string>" in plan
