"""Approximate aggregates stay within their stated error against exact answers."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT
from cohortcast.functions import paid_traffic, week_start
from cohortcast.operators import extract
from cohortcast.plans import revenue
from cohortcast.sources import load_sources


def test_payers_estimate_within_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    s = load_sources(spark, d)
    inst = extract.with_tier(
        s.installs.filter(paid_traffic(DEFAULT.all_apps, DEFAULT.platforms, DEFAULT.organic_label)), s.country_tiers
    )
    exact = (
        s.user_revenue.filter(F.col("revenue") > 0).join(inst, "install_pk")
        .groupBy("install_date", "app_name", "platform", "tier").agg(F.count_distinct("install_pk").alias("n"))
    )
    est = revenue.approx_payers_per_cohort(spark, d)
    keys = ["install_date", "app_name", "platform", "tier"]
    j = exact.join(est, [exact[k].eqNullSafe(est[k]) for k in keys], "full_outer").collect()
    assert j
    for r in j:
        n, e = r["n"], r["payers_est"]
        assert n is not None and e is not None
        assert abs(e - n) <= (1 if n < 20 else 0.05 * n)


def test_quantiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    got = {(r["install_week"], r["app_name"], r["platform"]): r for r in revenue.revenue_quantiles_per_week(spark, d).collect()}
    s = load_sources(spark, d)
    import datetime as dt

    inst = s.installs.filter(
        F.col("app_name").isin(list(DEFAULT.all_apps)) & F.col("platform").isin(list(DEFAULT.platforms))
        & (F.col("install_date") < F.lit(dt.date(2022, 10, 2)))
    )
    rev = s.user_revenue.join(inst.select("install_pk", "install_date"), "install_pk").filter(
        F.datediff("date", "install_date").between(0, 30)
    ).groupBy("install_pk").agg(F.sum("revenue").alias("v"))
    vals = inst.join(rev, "install_pk", "left").select(
        week_start("install_date").alias("w"), "app_name", "platform", F.coalesce("v", F.lit(0.0)).alias("v")
    ).toPandas()
    assert got
    for (w, a, p), g in vals.groupby(["w", "app_name", "platform"]):
        r = got[(w, a, p)]
        values = sorted(g["v"])
        n = len(values)
        assert r["installs"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = sum(1 for v in values if v < r[col])
            hi = sum(1 for v in values if v <= r[col])
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
