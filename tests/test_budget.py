"""Spending decisions against plain versions, on small rows that are made up for the test."""

import itertools
import random

import numpy as np
import pytest

from cohortcast.operators.names import compared_form, near_names
from cohortcast.plans import budget


def test_rising_fit_has_the_least_error():
    draw = np.random.default_rng(5)
    for n in (1, 2, 3, 4):
        for _ in range(20):
            y, weight = draw.integers(-3, 6, n).astype(float), draw.integers(1, 4, n).astype(float)
            fit = budget.rising_fit(y, weight)
            assert (np.diff(fit) >= 0).all()
            # The best fit is made of means of neighbouring values; try every way to cut them.
            best = np.inf
            for cuts in itertools.product([0, 1], repeat=n - 1):
                group = np.r_[0, np.cumsum(cuts)].astype(int)
                means = np.bincount(group, y * weight) / np.bincount(group, weight)
                if (np.diff(means) >= 0).all():
                    best = min(best, (weight * (means[group] - y) ** 2).sum())
            assert (weight * (fit - y) ** 2).sum() == pytest.approx(best)


def test_return_curve_is_concave_and_covers_the_fit():
    draw = np.random.default_rng(6)
    for n in (1, 2, 5, 26):
        x, y = draw.integers(1, 12, n).astype(float), draw.normal(3, 4, n)
        curve = budget.return_curve(x, y)
        assert curve[0][0] == 0 and curve[-1][1] == x.max()
        slopes = [s for _, _, s in curve]
        assert slopes == sorted(slopes, reverse=True) and slopes[-1] >= 0
    assert budget.return_curve(np.array([4.0, 2.0]), np.array([8.0, 8.0])) == [(0, 2, 4), (2, 4, 0)]  # flat stays flat
    assert budget.return_curve(np.array([3.0]), np.array([-1.0])) == [(0, 3, 0)]


def test_split_equals_a_greedy_loop(spark):
    draw = random.Random(7)
    rows = []
    for k in range(40):
        at = 0.0
        for slope in sorted((draw.choice([0.5, 1.0, 2.0, draw.random() * 9]) for _ in range(4)), reverse=True):
            length = draw.random() * 10
            rows.append((f"c{k:02}" if k else None, at, at + length, slope))
            at += length
    table = spark.createDataFrame(rows, "campaign string, start double, end double, per_unit double")
    for total in (0.0, 100.0, 333.3, 1e6):
        left, expected = total, {}
        for name, start, end, _ in sorted(rows, key=lambda r: (-r[3], r[0] or "", r[1])):
            expected[name, start] = min(left, end - start)
            left -= expected[name, start]
        got = budget.best_split(table, spark.createDataFrame([(total,)], "budget double"), ["campaign"]).collect()
        assert {(r["campaign"], r["start"]): r["planned"] for r in got} == pytest.approx(expected, abs=1e-6)


def test_planned_budget_brings_more(spark, data_root):
    plan = budget.budget_split(spark, f"{data_root}/sf0.1").toPandas()
    assert len(plan) > 20 and plan.planned_spend.sum() <= plan.current_spend.sum() * (1 + 1e-9)
    assert plan.planned_revenue.sum() >= plan.current_revenue.sum()


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_near_names_equal_all_pairs(spark):
    draw = random.Random(8)
    base = ["Summer Sale 2022", "summer sale 2023", "HB_IOS_US_broad_12", "a", "", "12", "夏のキャンペーン", "Ünïcode promo", "x" * 230, "ab", "Spring"]
    spoil = lambda s: "".join(c for c in s if draw.random() > 0.06) + draw.choice(["", "", "z", " ", "Z9"])
    entries = [(s, n, f"t{i}") for i, (s, n) in enumerate(itertools.product("pq", base))]
    names = sorted({(draw.choice("pqr"), spoil(n).swapcase()) for n in base * 12} | {("p", "\t SUMMER SALE 2022 "), ("q", "Sp1ring"), ("p", "gniprS")})
    forms = {r[0]: r[1] for r in spark.createDataFrame([(n,) for n in {n for _, n in names} | set(base)], "n string").select("n", compared_form("n")).collect()}
    digits = lambda s: [c for c in s if c in "0123456789"]
    expected = set()
    for (s, name), (t, entry, value) in itertools.product(names, entries):
        a, b = forms[name], forms[entry]
        if s == t and digits(a) == digits(b) and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2:
            expected.add((name, s, entry, value, edits(a, b)))
    got = near_names(spark.createDataFrame(names, "source string, name string"), spark.createDataFrame(entries, "source string, name string, value string"), "source")
    assert len(expected) > 60 and sorted(map(tuple, got.collect())) == sorted(expected)


def test_campaigns_without_lookup_are_all_listed(spark, data_root):
    found = budget.campaign_lookup_repair(spark, f"{data_root}/odd").toPandas()
    assert not found.duplicated(["lookup", "campaign", "source"]).any() and found.campaign.notna().all()
    assert (found.edits.isna() == found.suggested_value.isna()).all() and found.edits.dropna().between(0, 2).all()


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_install_values_beat_both_simple_rules(spark, data_root, dataset):
    errors = budget.install_value_errors(spark, f"{data_root}/{dataset}").first()
    assert errors["installs"] > 500
    assert errors["forecast"] < errors["mean_rule"] and errors["forecast"] < errors["ratio_rule"]
    values = budget.install_value_forecast(spark, f"{data_root}/{dataset}")
    assert values.filter("predicted_270 is null or isnan(predicted_270) or abs(predicted_270) = double('infinity')").count() == 0
    assert values.count() == values.select("install_pk").distinct().count()
