"""Where jobs put what they write.

Jobs write snapshots, report tables and stream checkpoints under the shared
folder named by the session's ``spark.checkpoint.dir``; every run takes a
fresh sub-folder so runs never see each other's files.  The setting is only
filled in here when it is missing and the session runs in local mode (tests
and single-machine use); a cluster session must name a shared folder.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get().rstrip("/")
    d = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if d:
        sc.setCheckpointDir(d)
        return d.rstrip("/")
    if not d:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="cohortcast-")
        spark.sparkContext.setCheckpointDir(d)
        spark.conf.set("spark.checkpoint.dir", d)
    return d.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def materialize(df):
    """Compute ``df`` once into a Parquet table in the shared folder and read it back.

    Used for small intermediates (bounded by calendar and dimensions) that
    several later steps read: they are computed once, in one job (a
    reliable ``checkpoint()`` would run the plan twice), and the lineage is
    cut, so a lost executor recomputes from the saved copy.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'intermediate')}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def send_package(spark: SparkSession) -> None:
    """Send this package to the executors, which need not have it installed, for functions that run there."""
    context = spark.sparkContext
    package = Path(__file__).parent
    if package.is_dir() and not getattr(context, "_cohortcast_sent", False):
        archive = f"{tempfile.mkdtemp(prefix='cohortcast-')}/{package.name}"
        context.addPyFile(shutil.make_archive(archive, "zip", package.parent, package.name))
        context._cohortcast_sent = True
