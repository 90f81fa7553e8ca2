"""Jobs around the stored campaign query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.config import DEFAULT, RunConfig
from cohortcast.sources import load_sources
from cohortcast.sources.stored_query import campaign_checkpoint_query


def bound_checkpoint_query(spark: SparkSession, source_dir: str, cfg: RunConfig = DEFAULT) -> DataFrame:
    """The stored campaign query with the default checkpoints, apps and run date bound."""
    return campaign_checkpoint_query(spark, load_sources(spark, source_dir), cfg=cfg)
