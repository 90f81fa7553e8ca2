"""Stored SQL run with bound parameters.

Values reach Spark as typed literals through ``spark.sql(..., args=...)``,
so a value containing quotes is data, never query text.  Tables are bound
by reference (DataFrames), not by name.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.config import DEFAULT, RunConfig
from cohortcast.sources.tables import Sources


def load_query_text(name: str) -> str:
    return resources.files("cohortcast.sources").joinpath(name).read_text(encoding="utf-8")


def _array(values: Sequence) -> Column:
    """An array parameter; the stored text casts it to its element type."""
    return F.array(*[F.lit(v) for v in values])


def parameterized_query(spark: SparkSession, text: str, params: Mapping[str, object], tables: Mapping[str, DataFrame]) -> DataFrame:
    return spark.sql(text, args=dict(params), **tables)


def campaign_checkpoint_query(
    spark: SparkSession, sources: Sources, checkpoints: Sequence[int] | None = None,
    apps: Sequence[str] | None = None, as_of: dt.date | None = None, cfg: RunConfig = DEFAULT,
) -> DataFrame:
    """The stored campaign query for any checkpoint list, app list and run date."""
    params = {
        "checkpoints": _array(list(cfg.checkpoints if checkpoints is None else checkpoints)),
        "apps": _array(list(cfg.all_apps if apps is None else apps)),
        "platforms": _array(list(cfg.platforms)),
        "organic_label": cfg.organic_label,
        "as_of": as_of or cfg.as_of,
        "windowed": cfg.campaign_lookback is not None,
        "lookback_days": cfg.campaign_lookback or 0,
    }
    # Array parameters are not pushed into a scan; the same lists as a filter on the table are.
    listed = (
        F.col("day").isin(list(cfg.checkpoints if checkpoints is None else checkpoints))
        & F.col("app_name").isin(list(cfg.all_apps if apps is None else apps))
        & F.col("platform").isin(list(cfg.platforms))
    )
    tables = {
        "attribution": sources.attribution.filter(listed),
        "country_tiers": sources.country_tiers,
        "campaign_types": sources.campaign_types,
        "network_groups": sources.network_groups,
    }
    return parameterized_query(spark, load_query_text("campaign_checkpoint_query.sql"), params, tables)
