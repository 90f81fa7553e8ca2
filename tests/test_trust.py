"""Ranges, explained changes and the calibration search, against plain versions."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cohortcast.operators.percentiles import exact_percentiles
from cohortcast.plans import completion, report

D = dt.date
COHORT = ["install_date", "app_name", "platform", "tier", "source", "campaign", "campaign_type", "network_group"]


def test_percentiles_equal_a_plain_sort(spark):
    draw = np.random.default_rng(4)
    groups = {1: draw.lognormal(0, 2, 999), 2: np.r_[draw.normal(0, 1, 500), np.zeros(300)], 3: np.array([7.0]), 4: np.full(50, -2.5), 5: np.array([1.0, 2.0])}
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g int, v double")
    shares = {"low": 0.1, "middle": 0.5, "high": 0.9, "least": 0.0, "most": 1.0}
    for r in exact_percentiles(rows, "g", "v", shares).collect():
        assert [r[name] for name in shares] == pytest.approx(np.quantile(groups.pop(r["g"]), list(shares.values())), rel=1e-9)
    assert not groups


def _last_variant(report_rows: pd.DataFrame) -> pd.DataFrame:
    """One row per cohort of a report: forecast, cost, latest checkpoint and its actual."""
    rows = []
    for key, g in report_rows.groupby(COHORT + ["cost", "installs"], dropna=False):
        seen = g.dropna(subset=["actual_cumulative_revenue"]).sort_values("day").iloc[-1]
        forecast = g[g.day == 270].predicted_cumulative_revenue.iloc[0]
        if np.isfinite(forecast):
            rows.append((*key[:8], key[8], forecast, seen.day, seen.actual_cumulative_revenue))
    out = pd.DataFrame(rows, columns=COHORT + ["cost", "forecast", "m", "actual"]).sort_values("m")
    return out.groupby(COHORT, dropna=False).tail(1).set_index(COHORT)


def test_young_curves_beat_one_rate_on_months_held_out(spark, data_root):
    curves = completion.young_curve_forecast(spark, f"{data_root}/sf0.1").toPandas()
    assert np.isfinite(curves.forecast).all() and (curves[curves.actual.isna()].day == 270).all()
    proof = curves.dropna(subset=["actual"])
    off = lambda forecast: (forecast - proof.actual).abs().sum()
    assert len(proof) > 50
    assert off(proof.forecast) < off(proof.revenue) and off(proof.forecast) < off(proof.one_rate_forecast.fillna(proof.revenue))
    assert off(proof.forecast) < 0.25 * proof.actual.sum()
