"""Declared schemas of the source tables and of the forecast report."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _I, _L, _F = T.StringType(), T.DateType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


INSTALLS = _struct(
    ("install_pk", _L), ("install_date", _D), ("app_name", _S), ("platform", _S),
    ("country_code", _S), ("source", _S),
)

USER_REVENUE = _struct(
    ("install_pk", _L), ("date", _D), ("revenue", _F), ("loaded_at", T.TimestampType()),
)

ATTRIBUTION = _struct(
    ("install_date", _D), ("app_name", _S), ("platform", _S), ("country_code", _S),
    ("source", _S), ("campaign", _S), ("day", _I), ("users", _L), ("cost", _F),
    ("rev_open", _F), ("rev_ads", _F), ("rev_store", _F), ("rev_purchase", _F), ("rev_coins", _F),
)

# The five cumulative revenue measures of the attribution feed.
REVENUE_MEASURES = ("rev_open", "rev_ads", "rev_store", "rev_purchase", "rev_coins")

COUNTRY_TIERS = _struct(("country_code", _S), ("tier", _S))

CAMPAIGN_TYPES = _struct(("campaign", _S), ("source", _S), ("campaign_type", _S))

NETWORK_GROUPS = _struct(("campaign", _S), ("source", _S), ("network_group", _S))

SOURCES: dict[str, T.StructType] = {
    "installs": INSTALLS,
    "user_revenue": USER_REVENUE,
    "attribution": ATTRIBUTION,
    "country_tiers": COUNTRY_TIERS,
    "campaign_types": CAMPAIGN_TYPES,
    "network_groups": NETWORK_GROUPS,
}

REPORT = _struct(
    ("install_date", _D), ("app_name", _S), ("platform", _S), ("tier", _S), ("source", _S),
    ("campaign", _S), ("campaign_type", _S), ("network_group", _S), ("cost", _F),
    ("installs", _L), ("day", _I), ("actual_cumulative_revenue", _F),
    ("predicted_cumulative_revenue", _F), ("target_cumulative_revenue", _F),
    ("upload_date", _D),
)

TARGETS = _struct(
    ("install_week", _D), ("app_name", _S), ("platform", _S), ("tier", _S), ("day", _I),
    ("growth", _F),
)
