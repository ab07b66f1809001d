"""Properties that hold on any input, checked on the small and odd tables, and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from footfall.operators import records as R
from footfall.operators import visits
from footfall.plans import reports
from footfall.plans.tables import Tables


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_hours_sum_to_days(spark, folder):
    by_day = {r["dt"]: r["devices"] for r in reports.dau_by_day(spark, folder).collect()}
    by_hour = reports.dau_by_hour(spark, folder).groupBy("dt").agg(F.sum("devices").alias("n"))
    assert {r["dt"]: r["n"] for r in by_hour.collect()} == by_day


def test_first_visit_keys_unique(spark, folder):
    df = reports.first_visit_per_day(spark, folder)
    assert df.count() == df.select("dt", "mid").distinct().count()


def test_every_record_is_first_repeat_filtered_or_rejected(spark, folder):
    log = Tables(spark, folder).log()
    total = log.count()
    rejected = R.rejected(log).count()
    filtered = log.filter(F.col("reason").isNull() & ~F.col("is_entry")).count()
    verdicts = {r["verdict"]: r["n"] for r in
                reports.visit_verdicts(spark, folder).groupBy("verdict").agg(F.count("*").alias("n")).collect()}
    assert verdicts.get("first", 0) == reports.first_visit_per_day(spark, folder).count()
    assert rejected + filtered + verdicts.get("first", 0) + verdicts.get("repeat", 0) == total


def test_first_visit_plan_has_one_key_shuffle_and_no_python(spark, small):
    # Enough input splits that the scan is not spread, as on a cluster.
    raw = spark.read.parquet(f"{small}/raw_logs.parquet").filter("topic = 'ODS_BASE_LOG'")
    plan = visits.first_visits(R.session_entries(R.log_rows(raw)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning") == 1
    assert "hashpartitioning(dt" in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("from_json") == 1
