"""Row-set comparison of a Spark result with a reference result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

SOURCE_TABLES = ("installs", "user_revenue", "attribution", "country_tiers", "campaign_types", "network_groups")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.datetime) and v.time() == dt.time(0):
        return v.date()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def same_rows(spark_rows: list[tuple], ref_rows: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when the multisets agree (doubles within tolerance), else a description."""
    if len(spark_rows) != len(ref_rows):
        return f"row counts differ: {len(spark_rows)} vs {len(ref_rows)}"
    a = sorted(spark_rows, key=_key)
    b = sorted(ref_rows, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    if u is not v:
                        return f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
                elif not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol):
                    return f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
            elif u != v:
                return f"row {i} col {j}: {u!r} vs {v!r}\n{x}\n{y}"
    return None


def compare(spark_df, con, sql: str, rel: float = 1e-9) -> str | None:
    ref = con.execute(sql).df()
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return f"reference lacks columns {missing}"
    got = spark_df.toPandas()
    return same_rows(rows_of(got, cols), rows_of(ref, cols), rel=rel)
