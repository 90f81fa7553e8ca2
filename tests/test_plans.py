"""Physical plans: pushdown, no Python evaluation, no Cartesian products."""

import pytest

from cohortcast.plans import report, revenue, stored
from cohortcast.plans.job import ForecastJob

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: ForecastJob.from_dir(s, d, checkpoint_intermediates=False).report,
    lambda s, d: revenue.whale_concentration(s, d),
    lambda s, d: report.top_campaigns_by_roas(s, d),
])
def test_no_python_or_cartesian_nodes(spark, data_root, build):
    text = plan_text(build(spark, f"{data_root}/sf0.001"))
    for bad in FORBIDDEN:
        assert bad not in text


def test_filters_and_columns_reach_the_scan(spark, data_root):
    job = ForecastJob.from_dir(spark, f"{data_root}/sf0.001")
    text = plan_text(job.mature_revenue)
    assert "PushedFilters: [IsNotNull(install_date), IsNotNull(source), GreaterThanOrEqual(install_date,2021-04-01)" in text
    assert "ReadSchema: struct<install_pk:bigint,date:date,revenue:double>" in text


def test_revenue_is_aggregated_before_the_install_join(spark, data_root):
    job = ForecastJob.from_dir(spark, f"{data_root}/sf0.001")
    plan = job.mature_revenue._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [install_pk" in plan[join_at:]


def test_no_single_partition_step_in_the_report(spark, data_root):
    """Every window and aggregation of the report is partitioned by a key."""
    job = ForecastJob.from_dir(spark, f"{data_root}/sf0.001", checkpoint_intermediates=False)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(job.report)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SinglePartition" not in text
    windows = [ln for ln in text.splitlines() if ln.strip().lstrip("+- :").startswith("Window [")]
    assert windows
    for line in windows:
        assert "], [], [" not in line


def test_report_reads_revenue_once(spark, data_root):
    job = ForecastJob.from_dir(spark, f"{data_root}/sf0.001", both_fits=True)
    for revenue_rows in (job.mature_revenue, job.recent_revenue):
        assert "loaded_at" not in plan_text(revenue_rows) and "user_revenue" not in " ".join(revenue_rows.inputFiles())


def test_campaign_feed_is_summed_before_the_lookups(spark, data_root):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    for job in (report.campaign_cohort_revenue, stored.bound_checkpoint_query):
        df = job(spark, f"{data_root}/sf0.001")
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("campaign_type") < plan.index("Aggregate [install_date")
        assert plan.count("Aggregate [") == 1
        assert "In(app_name, [" in plan_text(df) and "In(day, [" in plan_text(df)
