"""Physical plans: filters reach the scan, scans read only needed columns, no Python."""

from __future__ import annotations

import re

import pytest

from postpulse.plans import dashboard, polling


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan)


def test_totals_read_only_their_columns(spark, tables_dir):
    plan = plan_of(dashboard.kpi_totals(spark, tables_dir))
    assert read_schemas(plan) == ["struct<mentioned_users:bigint,referenced_posts:bigint,urls_shared:bigint>"]


@pytest.mark.parametrize(
    "job",
    [polling.batch_metrics, polling.high_water_mark, dashboard.top_words, dashboard.ticker_counts],
)
def test_batch_jobs_run_without_python(spark, tables_dir, job):
    plan = plan_of(job(spark, tables_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_batch_metrics_reads_text_once_per_table(spark, tables_dir):
    plan = plan_of(polling.batch_metrics(spark, tables_dir))
    assert sum("text:string" in s for s in read_schemas(plan)) == 1
