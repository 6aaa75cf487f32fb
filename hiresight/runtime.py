"""Where jobs keep their outputs, checkpoints and keyed tables.

Everything a job writes lives under the session's ``spark.checkpoint.dir``,
which on a cluster names a shared, fault-tolerant folder.  Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets one temporary folder per
    application, which also becomes its checkpoint folder.  A cluster session
    without the setting is an error: a machine-local folder would not survive
    the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or object storage) before running jobs"
        )
    root = tempfile.mkdtemp(prefix="hiresight-")
    sc.setCheckpointDir(root + "/rdd-checkpoints")
    _LOCAL_ROOTS[app] = root
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the work root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/hiresight/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and return the written table.

    For results that are read more than once: the lineage is cut, and the
    rows survive the loss of any executor.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_time() -> _dt.datetime:
    """The processing time a batch job stamps on its rows, taken once per run.

    It keeps its zone: Spark reads a time without one in the zone of the
    machine that runs the driver.
    """
    return _dt.datetime.now(_dt.timezone.utc)
