"""Declared-schema source scans.

A scan reads a relation, lower-cases its column names and checks them
against the declared schema before any job step runs.  A missing column, or
a column whose stored type is not the declared one (or a lossless widening
of it), raises :class:`SchemaMismatch` at plan time, so a run with a bad
source fails before it writes anything.

Only the footer/catalog schema is consulted for the check; no data is read.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortcast import schemas


class SchemaMismatch(ValueError):
    pass


# Stored types accepted for a declared type, besides the declared type itself.
_WIDENINGS: dict[type, tuple[type, ...]] = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.ShortType, T.ByteType),
    T.DoubleType: (T.FloatType, T.IntegerType, T.LongType, T.DecimalType),
    T.TimestampType: (T.TimestampNTZType,),
}


def _compatible(declared: T.DataType, stored: T.DataType) -> bool:
    if type(declared) is type(stored):
        return True
    return isinstance(stored, _WIDENINGS.get(type(declared), ()))


def lower_case_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def conform(df: DataFrame, schema: T.StructType, name: str, keep_order: bool = False) -> DataFrame:
    """Check ``df`` (already lower-cased) against ``schema`` and project to it.

    Widened numeric columns are cast to the declared type; other columns pass
    through untouched.  ``keep_order`` keeps the stored column order.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in stored:
            problems.append(f"missing column {f.name}")
        elif not _compatible(f.dataType, stored[f.name]):
            problems.append(
                f"column {f.name} is {stored[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    declared = {f.name: f.dataType for f in schema.fields}
    order = [c for c in df.columns if c in declared] if keep_order else list(declared)
    cols = []
    for c in order:
        if type(stored[c]) is type(declared[c]):
            cols.append(F.col(c))
        else:
            cols.append(F.col(c).cast(declared[c]).alias(c))
    return df.select(*cols)


def read_source(
    spark: SparkSession,
    location: str,
    schema: T.StructType,
    name: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Read one relation with its declared schema and lower-case column names.

    ``fmt`` is any Spark data source (``parquet``, ``orc``, ``csv``, ``jdbc``
    ...) or ``table`` for a catalog table named by ``location``.  Text formats
    get the declared schema applied at read time; self-describing formats are
    checked against it.
    """
    name = name or location
    opts = dict(options or {})
    if fmt == "table":
        df = spark.table(location)
    elif fmt in ("csv", "json"):
        reader = spark.read.format(fmt).options(**opts).schema(schema)
        df = reader.load(location)
    elif fmt == "jdbc":
        df = spark.read.format("jdbc").options(dbtable=location, **opts).load()
    else:
        df = spark.read.format(fmt).options(**opts).load(location)
    return conform(lower_case_columns(df), schema, name, keep_order=keep_order)


class Sources:
    """The six inputs of a forecast run: ``sources.installs`` and so on.

    A table is opened and its schema checked when it is first used, so a job
    touches only the tables that it needs.
    """

    def __init__(self, spark: SparkSession, open_table: Callable[[str], DataFrame]):
        self.spark, self._open_table = spark, open_table

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.SOURCES:
            raise AttributeError(name)
        table = self._open_table(name)
        setattr(self, name, table)
        return table

    def check(self) -> "Sources":
        """Open all tables now, so that a bad one fails the run before it writes anything."""
        for name in schemas.SOURCES:
            getattr(self, name)
        return self

    def restricted_to(self, as_of) -> "Sources":
        """What was known before ``as_of``: feed rows whose age had completed
        and revenue earned before that day.  Used to replay past runs."""
        known = {
            "attribution": F.date_add("install_date", F.col("day")) < F.lit(as_of),
            "user_revenue": F.col("date") < F.lit(as_of),
        }
        return Sources(self.spark, lambda name: getattr(self, name).filter(known.get(name, F.lit(True))))


def source_location(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def load_sources(
    spark: SparkSession, base_dir: str, fmt: str = "parquet", options: Mapping[str, str] | None = None,
) -> Sources:
    """The six source tables stored as ``{base_dir}/{name}.{fmt}``.

    Files are listed afresh for every call, so a job sees all that has landed by then.
    """
    return Sources(spark, lambda name: read_source(
        spark, source_location(base_dir, name, fmt), schemas.SOURCES[name], name=name, fmt=fmt, options=options
    ))
