"""Hand-worked cases for the exact rules of each step."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortcast.config import RunConfig
from cohortcast.operators import curves, decay, extract, forecast, targets

D = dt.date


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy(*cols).collect()]


def test_gap_fill_and_out_of_range_ages(spark):
    df = spark.createDataFrame(
        [(D(2022, 1, 1), -1, 99.0), (D(2022, 1, 1), 0, 10.0), (D(2022, 1, 1), 2, 5.0)],
        "install_date date, day int, revenue_on_day double",
    )
    out = curves.dense_cumulative_curve(df, ["install_date"], "revenue_on_day", 270, D(2022, 1, 6))
    assert rows(out, "day", "revenue_cumulative") == [(0, 10.0), (1, 10.0), (2, 15.0), (3, 15.0), (4, 15.0)]


def test_cohort_installed_on_run_date_has_no_curve(spark):
    df = spark.createDataFrame([(D(2022, 1, 6), 0, 1.0)], "install_date date, day int, revenue_on_day double")
    assert curves.dense_cumulative_curve(df, ["install_date"], "revenue_on_day", 270, D(2022, 1, 6)).count() == 0


def test_cohort_with_only_out_of_range_rows_gets_zero_curve(spark):
    df = spark.createDataFrame([(D(2022, 1, 1), -3, 7.0), (D(2022, 1, 1), 400, None)],
                               "install_date date, day int, revenue_on_day double")
    out = curves.dense_cumulative_curve(df, ["install_date"], "revenue_on_day", 270, D(2022, 1, 4))
    assert rows(out, "day", "revenue_cumulative") == [(0, 0.0), (1, 0.0), (2, 0.0)]


def test_size_threshold_and_null_tier_match(spark):
    rev = spark.createDataFrame(
        [(D(2022, 1, 1), D(2021, 12, 27), "a", "ios", t, 0, 1.0) for t in ("T1", "T2", "T3", None)],
        "install_date date, install_week date, app_name string, platform string, tier string, day int, revenue_on_day double",
    )
    sizes = spark.createDataFrame(
        [(D(2022, 1, 1), "a", "ios", "T1", 50), (D(2022, 1, 1), "a", "ios", "T2", 51),
         (D(2022, 1, 1), "a", "ios", None, 60)],
        "install_date date, app_name string, platform string, tier string, installs bigint",
    )
    out = extract.sized_cohort_revenue(rev, sizes, 50)
    assert sorted(rows(out, "tier", "installs"), key=str) == sorted([("T2", 51), (None, 60)], key=str)


def test_ragged_rollup_sums_and_sags(spark):
    df = spark.createDataFrame(
        [("w", 0, 10.0), ("w", 1, 20.0), ("w", 2, 30.0), ("w", 0, 10.0), ("w", 1, 20.0)],
        "install_week string, day int, revenue_cumulative double",
    )
    out = curves.curve_rollup(df, ["install_week"], 3)
    assert rows(out, "day", "revenue_cumulative") == [(0, 20.0), (1, 40.0), (2, 30.0), (3, 0.0)]


def test_ratio_of_sums_and_zero_denominator(spark):
    df = spark.createDataFrame(
        [("g", 1, 10.0), ("g", 3, 40.0), ("g", 1, 30.0), ("g", 3, 60.0), ("z", 1, 0.0), ("z", 3, 40.0)],
        "k string, day int, revenue_cumulative double",
    )
    out = curves.growth_multipliers(df, ["k"], [1], 3)
    assert rows(out, "k", "growth") == [("g", 2.5), ("z", None)]


def test_decay_rate_is_mean_of_curve_means(spark):
    data = [("a", d, 0.5) for d in (2, 3, 4)] + [("b", 2, 0.9)]
    df = spark.createDataFrame(data, "k string, day int, ratio double").withColumn(
        "curve_mean", F.avg("ratio").over(Window.partitionBy("k"))
    )
    r = decay.decay_rate(df, ["k"]).first()
    assert r["decay_rate"] == pytest.approx(0.7) and r["curves"] == 2


def _completion(spark, values, start):
    curve = spark.createDataFrame(
        [("c", i, float(v)) for i, v in enumerate(values)], "k string, day int, revenue_cumulative double"
    ).withColumn("app_name", F.lit("x"))
    keys = ["k", "app_name"]
    inc = decay.curve_increments(curve, keys)
    rate = decay.decay_rate(decay.decay_ratios(inc, keys, start), keys, by=["app_name"])
    return rate, decay.curve_completion(curve, rate, keys)


def test_completion_by_geometric_decay(spark):
    rate, out = _completion(spark, [10, 18, 22, 22, 23, 0, 0], 0)
    assert rate.first()["decay_rate"] == pytest.approx(0.5)
    got = [v for _, v in rows(out, "day", "revenue_cumulative")]
    assert got == pytest.approx([10, 18, 22, 24, 25, 25.5, 25.75])


def test_flat_first_day_nulls_the_curve(spark):
    curve = spark.createDataFrame(
        [("c", "x", i, float(v)) for i, v in enumerate([10, 10, 14, 16])],
        "k string, app_name string, day int, revenue_cumulative double",
    )
    rate = spark.createDataFrame([("x", 0.5)], "app_name string, decay_rate double")
    out = decay.curve_completion(curve, rate, ["k", "app_name"])
    assert rows(out, "day", "revenue_cumulative") == [(0, 10.0), (1, None), (2, None), (3, None)]


def test_seasonal_transfer(spark):
    cfg = RunConfig(anchor_window=(D(2021, 8, 1), D(2021, 9, 1)), young_app="young")
    t = spark.createDataFrame(
        [(D(2021, 8, 2), "a", "ios", "T1", 1, 2.0), (D(2021, 8, 2), "b", "ios", "T1", 1, 4.0),
         (D(2021, 10, 4), "a", "ios", "T1", 1, 3.0), (D(2021, 10, 4), "b", "ios", "T1", 1, 6.0)],
        "install_week date, app_name string, platform string, tier string, day int, growth double",
    )
    idx = targets.seasonal_index(t, cfg)
    assert rows(idx, "install_week", "seasonal_index") == [(D(2021, 8, 2), 1.0), (D(2021, 10, 4), 1.5)]
    level = spark.createDataFrame([("ios", 1, 5.0)], "platform string, day int, level double")
    young = targets.young_app_targets(level, idx, cfg)
    assert rows(young, "install_week", "app_name", "growth") == [
        (D(2021, 8, 2), "young", 5.0), (D(2021, 10, 4), "young", 7.5)]


def test_reference_week_alignment(spark):
    df = spark.createDataFrame([(D(2022, 8, 1),), (D(2022, 8, 2),), (D(2024, 2, 29),)], "install_date date")
    out = forecast.reference_week_alignment(df, RunConfig())
    assert rows(out, "install_date", "aligned_week") == [
        (D(2022, 8, 1), D(2021, 7, 26)), (D(2022, 8, 2), D(2021, 8, 2)), (D(2024, 2, 29), D(2021, 2, 22))]


def _scored(spark, actuals, cost):
    cfg = RunConfig(checkpoints=(1, 3, 7), horizon=270,
                    campaign_keys=("install_date", "app_name", "platform", "tier", "source", "campaign",
                                   "campaign_type", "network_group", "cost", "installs"))
    row = (D(2022, 8, 1), "a", "ios", "T1", "s", "c", "roas", "social", float(cost), 10, *actuals, 10.0, 5.0, 4.0)
    df = spark.createDataFrame(
        [row],
        "install_date date, app_name string, platform string, tier string, source string, campaign string, "
        "campaign_type string, network_group string, cost double, installs bigint, day_1 double, day_3 double, "
        "day_7 double, growth_1_to_270 double, growth_3_to_270 double, growth_7_to_270 double",
    )
    s = forecast.score(df, cfg)
    long = forecast.forecast_long(s, cfg)
    return rows(long, "day", "predicted_cumulative_revenue", "target_cumulative_revenue")


def test_forecast_and_break_even(spark):
    assert _scored(spark, (10.0, 24.0, None), 100) == [
        (1, 10.0, 10.0), (3, 24.0, 20.0), (7, 30.0, 25.0), (270, 120.0, 100.0)]


def test_zero_cost(spark):
    assert _scored(spark, (10.0, 24.0, None), 0) == [
        (1, None, None), (3, None, None), (7, 30.0, None), (270, 120.0, 0.0)]


def test_hole_in_actuals(spark):
    got = _scored(spark, (10.0, None, 40.0), 100)
    assert [(d, p) for d, p, _ in got] == [(1, 10.0), (3, None), (7, 40.0), (270, 160.0)]
