"""Past-run replays checked against brute-force versions."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortcast import schemas
from cohortcast.config import RunConfig
from cohortcast.plans import report, targets
from cohortcast.plans.job import ForecastJob
from cohortcast.sources import load_sources
from cohortcast.streaming.merge_table import CohortRevenueTable

D = dt.date
KEYS = ["install_date", "app_name", "platform", "tier", "source", "campaign", "campaign_type", "network_group",
        "cost", "installs", "day"]


def _restricted_copy(spark, data_dir, as_of, dest):
    """The source tables physically cut to what was known before ``as_of``."""
    for name in schemas.SOURCES:
        df = spark.read.parquet(f"{data_dir}/{name}.parquet")
        if name == "attribution":
            df = df.filter(F.date_add("install_date", F.col("day")) < F.lit(as_of))
        if name == "user_revenue":
            df = df.filter(F.col("date") < F.lit(as_of))
        df.write.parquet(f"{dest}/{name}.parquet")
    return dest


def _frame(df, cols):
    return df.select(*cols).toPandas().sort_values(cols, na_position="first").reset_index(drop=True)


@pytest.fixture(scope="module")
def backfill(spark, data_root, tmp_path_factory):
    d = f"{data_root}/sf0.1"
    dates = [D(2022, 9, 5), D(2022, 10, 3)]
    out = str(tmp_path_factory.mktemp("backfill"))
    return d, dates, report.forecast_backfill(spark, d, run_dates=dates, out_dir=out)


def test_each_partition_equals_a_run_on_cut_sources(spark, backfill, tmp_path):
    d, dates, rep = backfill
    for x in dates:
        cut = _restricted_copy(spark, d, x, str(tmp_path / x.isoformat()))
        want = report.forecast_report(spark, cut, RunConfig(as_of=x))
        got = rep.filter(F.col("upload_date") == F.lit(x))
        cols = schemas.REPORT.fieldNames()
        a, b = _frame(got, cols), _frame(want, cols)
        assert len(a) == len(b) and len(a) > 0
        pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-9)


def test_latest_row_per_key(spark, backfill):
    _, _, rep = backfill
    pdf = rep.toPandas()
    pdf["_k"] = pdf[KEYS].astype(str).agg("|".join, axis=1)
    want = pdf.sort_values("upload_date").groupby("_k").tail(1).drop(columns="_k")
    got = report.latest_rows(rep).toPandas()
    cols = schemas.REPORT.fieldNames()
    assert len(got) == len(want)
    a = got[cols].sort_values(cols, na_position="first").reset_index(drop=True)
    b = want[cols].sort_values(cols, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def _same(a, b):
    return (pd.isna(a) and pd.isna(b)) or (not pd.isna(a) and not pd.isna(b) and a == pytest.approx(b, rel=1e-9))


def test_target_drift_against_two_runs(spark, data_root):
    d = f"{data_root}/sf0.01"
    old_as_of = D(2022, 10, 1)
    src = load_sources(spark, d)
    old = ForecastJob(src.restricted_to(old_as_of), RunConfig(as_of=old_as_of)).all_targets.toPandas()
    new = ForecastJob(src, RunConfig()).all_targets.toPandas()
    keys = ["install_week", "app_name", "platform", "tier", "day"]
    m = old.rename(columns={"growth": "g_old"}).merge(new.rename(columns={"growth": "g_new"}), on=keys, how="outer")
    drift = targets.target_drift(spark, d).toPandas()
    j = drift.merge(m, on=keys)
    assert len(drift) == len(m) == len(j) > 0
    for _, r in j.iterrows():
        assert _same(r.growth_old, r.g_old) and _same(r.growth_new, r.g_new)
        if pd.isna(r.g_old) or pd.isna(r.g_new) or r.g_old == 0:
            assert pd.isna(r.change)
        else:
            assert _same(r.change, r.g_new / r.g_old - 1)


def test_backtest_compares_only_unobserved_checkpoints(spark, data_root):
    d = f"{data_root}/sf0.1"
    cfg = RunConfig()
    bt = report.forecast_backtest(spark, d, cfg).toPandas()
    assert len(bt) > 0
    src = load_sources(spark, d)
    pred = ForecastJob(src.restricted_to(D(2022, 8, 1)), RunConfig(as_of=D(2022, 8, 1))).report.toPandas()
    latest = (pred.dropna(subset=["actual_cumulative_revenue"]).groupby(KEYS[:-1], dropna=False)["day"].max()
              .rename("m").reset_index())
    for _, r in bt.head(50).iterrows():
        rows = pred[(pred.install_date == r.install_date) & (pred.app_name == r.app_name)
                    & (pred.platform == r.platform) & (pred.tier == r.tier) & (pred.source == r.source)
                    & (pred.campaign.fillna("\0") == ("\0" if pd.isna(r.campaign) else r.campaign))
                    & (pred.day == r.day)]
        assert len(rows) >= 1
        assert r.predicted in list(rows.predicted_cumulative_revenue)
        assert r.error == pytest.approx(r.predicted - r.actual)
    assert (bt.day <= 180).all()
    assert latest.m.notna().all()


def test_segment_decay_rates_are_means_of_curve_means(spark, data_root):
    from cohortcast.operators import targets as ops

    d = f"{data_root}/sf0.1"
    job = ForecastJob.from_dir(spark, d)
    keys = ["install_week", "app_name", "platform", "tier"]
    fit = ops.YoungFit(job.sized_recent, job.cfg, curve_keys=keys, rate_by=("app_name", "platform", "tier"))
    ratios = fit.ratios.toPandas()
    per_curve = ratios.dropna(subset=["ratio"]).groupby(keys)["ratio"].mean().reset_index()
    want = per_curve.groupby(["app_name", "platform", "tier"])["ratio"].agg(["mean", "count"]).reset_index()
    got = targets.decay_rate_by_segment(spark, d).toPandas()
    j = got.merge(want, on=["app_name", "platform", "tier"], how="outer")
    assert len(j) == len(got) == len(want)
    for _, r in j.iterrows():
        assert r.decay_rate == pytest.approx(r["mean"], rel=1e-9) and r.curves == r["count"]


def test_merges_add_each_load_day_once(spark, out_dir):
    """Rows that land on a day still open are merged later, and repeated merges change nothing."""
    at = lambda d, h: dt.datetime(2022, 5, d, h, tzinfo=dt.timezone.utc)
    rows = [(1, dt.date(2022, 5, 1), 2.0, at(1, 9)), (1, dt.date(2022, 5, 1), 3.0, at(2, 9)), (1, dt.date(2022, 5, 1), 4.0, at(2, 20))]
    schema = "install_pk bigint, date date, revenue double, loaded_at timestamp"
    paid = spark.createDataFrame(
        [(1, dt.date(2022, 5, 1), "a", "ios", None)],
        "install_pk bigint, install_date date, app_name string, platform string, tier string",
    )
    table = CohortRevenueTable(spark, out_dir)
    total = lambda: [(r["day"], r["revenue"], r["events"]) for r in table.read().collect()]
    assert total() == []
    table.merge(spark.createDataFrame(rows[:2], schema), paid, dt.date(2022, 5, 2))
    assert total() == [(0, 2.0, 1)]
    for _ in range(2):
        table.merge(spark.createDataFrame(rows, schema), paid, dt.date(2022, 5, 3))
        assert total() == [(0, 9.0, 3)]


def test_overlapping_merges_count_a_load_day_once(spark, out_dir):
    """Two processes start from the same record and merge days that overlap."""
    at = lambda d: dt.datetime(2022, 5, d, 9, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(1, D(2022, 5, 1), float(d), at(d)) for d in (1, 2, 3)], "install_pk bigint, date date, revenue double, loaded_at timestamp")
    paid = spark.createDataFrame([(1, D(2022, 5, 1), "a", "ios", None)], "install_pk bigint, install_date date, app_name string, platform string, tier string")
    one, other = CohortRevenueTable(spark, out_dir), CohortRevenueTable(spark, out_dir)
    one.merge(rows, paid, D(2022, 5, 2))
    record = one.partials.recorded()
    other.partials.recorded = lambda: record  # what the second process saw before the first one wrote
    one.merge(rows, paid, D(2022, 5, 3))
    other.merge(rows, paid, D(2022, 5, 4))
    assert [(r["revenue"], r["events"]) for r in one.read().collect()] == [(6.0, 3)]
