"""Day arithmetic does not depend on the session time zone."""

import math

import pytest

from cohortcast.plans import report, revenue


@pytest.mark.parametrize("job", [revenue.late_arrival_profile, report.forecast_report, revenue.daily_app_revenue])
def test_same_rows_in_another_session_time_zone(spark, data_root, job):
    d = f"{data_root}/sf0.01"
    utc = sorted(map(tuple, job(spark, d).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(map(tuple, job(spark, d).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert len(utc) == len(other) > 0
    for a, b in zip(utc, other):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float) and math.isnan(x):
                assert math.isnan(y)
            else:
                assert x == y or (isinstance(x, float) and x == pytest.approx(y, rel=1e-9))
