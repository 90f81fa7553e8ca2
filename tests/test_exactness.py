"""No input is lost, rounded away or invented."""

import datetime as dt
import shutil

from pyspark.sql import functions as F

from cohortcast.operators import curves, decay
from cohortcast.sources import load_sources
from cohortcast.streaming import daily_revenue

D = dt.date


def test_files_that_land_in_a_nested_folder_are_read(spark, data_root, tmp_path):
    for name in ("installs", "attribution", "country_tiers", "campaign_types", "network_groups"):
        shutil.copy(f"{data_root}/sf0.001/{name}.parquet", tmp_path)
    revenue = spark.read.parquet(f"{data_root}/sf0.001/user_revenue.parquet").limit(50)
    part = f"{tmp_path}/user_revenue.parquet/part=1"
    revenue.coalesce(1).write.parquet(part)
    assert load_sources(spark, str(tmp_path)).user_revenue.count() == 50
    revenue.coalesce(1).write.mode("append").parquet(part)
    assert load_sources(spark, str(tmp_path)).user_revenue.count() == 100


def test_growth_of_an_unfinished_curve_is_unknown(spark):
    curve = spark.createDataFrame([("a", 1, 5.0), ("a", 3, None)], "k string, day int, revenue_cumulative double")
    row = curves.growth_multipliers(curve, ["k"], [1], 3, missing_is_zero=False).first()
    assert row["growth"] is None


def test_a_cent_on_a_large_curve_is_an_increment_and_a_flat_day_is_none(spark):
    cohorts = [(D(2022, 1, 1), f"c{i}", day, amount) for i in range(40) for day, amount in ((0, 2.5e7 + i / 7), (1, 0.00025), (3, 0.1))]
    daily = spark.createDataFrame(cohorts, "install_date date, c string, day int, revenue double")
    for parts in (1, 7):
        dense = curves.dense_cumulative_curve(daily.repartition(parts, F.rand(parts)), ["install_date", "c"], "revenue", 4, D(2022, 2, 1))
        total = curves.curve_rollup(dense, ["install_date"], 4)
        steps = {r["day"]: r["increment"] for r in decay.curve_increments(total, ["install_date"]).collect()}
        assert steps[2] is None and steps[4] is None
        assert abs(steps[1] - 0.01) < 1e-6 and abs(steps[3] - 4.0) < 1e-6


def test_a_row_from_the_future_makes_no_other_row_late(spark, out_dir):
    installs = spark.createDataFrame([(1, "a")], "install_pk long, app_name string")
    at = lambda day, hour=1: dt.datetime(2022, 1, day, hour, tzinfo=dt.timezone.utc)
    batches = [[(1, D(2030, 1, 1), 1.0, at(1))], [(1, D(2022, 1, 1), 2.0, at(2)), (1, D(2022, 1, 1), 4.0, at(5, 0))]]
    for batch in batches:
        spark.createDataFrame(batch, "install_pk long, date date, revenue double, loaded_at timestamp").write.mode("append").parquet(f"{out_dir}/landing")
        daily_revenue.start(spark, f"{out_dir}/landing", installs, f"{out_dir}/sink", f"{out_dir}/state").awaitTermination()
    found = {r["date"]: (r["revenue"], r["rows"], r["dropped"]) for r in daily_revenue.current(spark, f"{out_dir}/sink").collect()}
    assert found == {D(2030, 1, 1): (1.0, 1, 0), D(2022, 1, 1): (2.0, 1, 1)}
    assert [r["date"] for r in daily_revenue.closed_dates(spark, f"{out_dir}/sink").collect()] == [D(2022, 1, 1)]
