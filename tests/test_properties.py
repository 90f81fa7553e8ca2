"""Properties: closed form against the recurrence, sparse against dense, round trips."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortcast.config import RunConfig
from cohortcast.operators import curves, decay, targets

D = dt.date


def recurrence(values, rate):
    """Step-by-step completion as a plain loop."""
    inc = [None] + [(b - a) if b - a > 0 else None for a, b in zip(values, values[1:])]
    filled = [None] * len(values)
    for d in range(1, len(values)):
        if inc[d] is not None:
            filled[d] = inc[d]
        elif d == 1 or filled[d - 1] is None:
            filled[d] = None
        else:
            filled[d] = filled[d - 1] * rate
    out, total = [values[0]], values[0]
    for d in range(1, len(values)):
        total = None if total is None or filled[d] is None else total + filled[d]
        out.append(total)
    return out


increments = st.lists(st.one_of(st.just(0.0), st.floats(0.01, 50.0)), min_size=3, max_size=40)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(steps=increments, start=st.floats(0.0, 100.0), rate=st.floats(0.3, 1.2))
def test_closed_form_equals_recurrence(spark, steps, start, rate):
    values = [start]
    for s in steps:
        values.append(values[-1] + s)
    curve = spark.createDataFrame(
        [("c", "x", i, float(v)) for i, v in enumerate(values)],
        "k string, app_name string, day int, revenue_cumulative double",
    )
    r = spark.createDataFrame([("x", float(rate))], "app_name string, decay_rate double")
    got = [row["revenue_cumulative"] for row in decay.curve_completion(curve, r, ["k", "app_name"]).orderBy("day").collect()]
    want = recurrence(values, rate)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or g == pytest.approx(w, rel=1e-9)


def _sized(spark, data_root):
    from cohortcast.plans.job import ForecastJob

    return ForecastJob.from_dir(spark, f"{data_root}/sf0.01").sized_mature


def test_sparse_targets_equal_dense(spark, data_root):
    cfg = RunConfig()
    sized = _sized(spark, data_root)
    dense = curves.dense_cumulative_curve(sized, targets.DAILY_COHORT, "revenue_on_day", cfg.horizon, cfg.as_of)
    a = {tuple(r[:5]): r[5] for r in targets.mature_targets(sized, cfg).collect()}
    b = {tuple(r[:5]): r[5] for r in targets.mature_targets_dense(dense, cfg).collect()}
    assert a.keys() == b.keys() and a
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k], rel=1e-9)


def test_scaling_revenue_leaves_growth_unchanged(spark, data_root):
    cfg = RunConfig()
    sized = _sized(spark, data_root)
    a = {tuple(r[:5]): r[5] for r in targets.mature_targets(sized, cfg).collect()}
    scaled = sized.withColumn("revenue_on_day", F.col("revenue_on_day") * 7.0)
    b = {tuple(r[:5]): r[5] for r in targets.mature_targets(scaled, cfg).collect()}
    for k in a:
        assert (a[k] is None and b[k] is None) or a[k] == pytest.approx(b[k], rel=1e-9)


def test_pivot_unpivot_round_trip(spark):
    df = spark.createDataFrame(
        [("a", 1, 1.5), ("a", 3, None), ("b", 1, 2.0), ("b", 3, 4.0)], "k string, day int, revenue_cumulative double"
    )
    wide = curves.curve_pivot(df, ["k"], [1, 3])
    back = curves.unpivot_days(wide, ["k"], [1, 3])
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_pivot_rejects_two_rows_for_one_cell(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 2.0)], "k string, day int, revenue_cumulative double")
    with pytest.raises(Exception, match="several rows"):
        curves.curve_pivot(df, ["k"], [1], strict=True).collect()


def test_result_does_not_depend_on_partitioning(spark, data_root):
    from cohortcast.plans.job import ForecastJob

    job = ForecastJob.from_dir(spark, f"{data_root}/sf0.01")
    base = sorted(map(tuple, job.mature_targets.collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, ForecastJob.from_dir(spark, f"{data_root}/sf0.01").mature_targets.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(base) == len(again)
    for x, y in zip(base, again):
        assert x[:5] == y[:5] and ((x[5] is None and y[5] is None) or x[5] == pytest.approx(y[5], rel=1e-9))
