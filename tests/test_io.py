"""Sources and sinks: declared schemas, stored query binding, snapshots, report partitions."""

import datetime as dt

import pytest

from cohortcast import schemas
from cohortcast.config import RunConfig
from cohortcast.plans import report
from cohortcast.sources import SchemaMismatch, load_sources, read_source
from cohortcast.sources.stored_query import campaign_checkpoint_query

D = dt.date


def test_missing_or_mistyped_column_fails_before_reading(spark, out_dir):
    spark.createDataFrame([(1, "x")], "INSTALL_PK int, app_name string").write.parquet(f"{out_dir}/t")
    with pytest.raises(SchemaMismatch, match="missing column install_date"):
        read_source(spark, f"{out_dir}/t", schemas.INSTALLS)
    spark.createDataFrame([("1", D(2022, 1, 1))], "install_pk string, date date").write.parquet(f"{out_dir}/u")
    with pytest.raises(SchemaMismatch, match="install_pk is string"):
        read_source(spark, f"{out_dir}/u", schemas.USER_REVENUE)


def test_upper_case_names_and_widening(spark, out_dir):
    spark.createDataFrame([("US", "T1")], "COUNTRY_CODE string, Tier string").write.parquet(f"{out_dir}/t")
    df = read_source(spark, f"{out_dir}/t", schemas.COUNTRY_TIERS)
    assert df.columns == ["country_code", "tier"] and df.first()["tier"] == "T1"


def test_run_fails_on_bad_source_before_writing(spark, data_root, out_dir, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    base = f"{data_root}/sf0.001"
    for name in schemas.SOURCES:
        df = spark.read.parquet(f"{base}/{name}.parquet")
        if name == "attribution":
            df = df.drop("users")
        df.write.parquet(str(src / f"{name}.parquet"))
    with pytest.raises(SchemaMismatch):
        report.roi_forecast_run(spark, str(src), out_dir=f"{out_dir}/run")
    assert not (tmp_path / "run").exists()


def test_stored_query_binds_values(spark, data_root):
    s = load_sources(spark, f"{data_root}/sf0.01")
    none = campaign_checkpoint_query(spark, s, checkpoints=[])
    assert none.count() == 0
    ends = campaign_checkpoint_query(spark, s, checkpoints=[0, 270])
    assert {r["day"] for r in ends.select("day").distinct().collect()} <= {0, 270}
    # A made-up app name shaped like an injection attempt: it must stay data.
    quoted = campaign_checkpoint_query(spark, s, apps=["o'clock'); DROP TABLE x; --"])
    assert quoted.count() == 0


def test_sources_are_opened_when_used(spark, out_dir):
    spark.createDataFrame([("US", "T1")], schemas.COUNTRY_TIERS).write.parquet(f"{out_dir}/country_tiers.parquet")
    sources = load_sources(spark, out_dir)
    assert sources.country_tiers.count() == 1
    with pytest.raises(Exception, match="installs"):
        sources.check()
