"""Reading the collection tables and locating the job's output folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a collection folder (``<data_dir>/<name>.parquet``).

    Only the columns and rows a job uses are read: Spark pushes projections
    and filters into the parquet scan.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, parallelism: int | None = None, max_tasks: int = 64) -> DataFrame:
    """Spread a scan over the cores when it arrives in fewer partitions than that.

    A small table stored as one large row group scans as a single task,
    which leaves the regular-expression and parsing work on one core.  Only
    then is it repartitioned round-robin, into ``parallelism`` (default: the
    cluster's) partitions but never more than ``max_tasks``: a single split
    holds at most one row group, so a bounded fan-out is enough and a huge
    cluster does not cut a small table into thousands of tiny tasks.  A
    large table already has more splits than that and is returned
    untouched, so no shuffle is added at scale.
    """
    target = min(parallelism or df.sparkSession.sparkContext.defaultParallelism, max_tasks)
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is ``spark.checkpoint.dir`` as the session names it.  Only when a local
    session names none is a fresh local folder created and set; on a cluster,
    where each executor would write to its own disk, that is an error.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    current = sc.getCheckpointDir()
    if current:
        base = current
    elif conf_dir:
        base = conf_dir
        sc.setCheckpointDir(base)
    elif not sc.master.startswith("local[") and sc.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        base = tempfile.mkdtemp(prefix="pricelens-")
        sc.setCheckpointDir(base)
    return base


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    base = shared_dir(spark)
    return os.path.join(str(base).rstrip("/"), "pricelens-out", f"{job}-{uuid.uuid4().hex[:12]}")


def job_output_dir(spark: SparkSession, job: str) -> str:
    """Where ``job`` writes its outputs.

    With ``spark.pricelens.output.dir`` set this is that folder's subfolder
    ``job``, whose tables every run replaces; otherwise a fresh shared folder.
    """
    configured = spark.conf.get("spark.pricelens.output.dir", None)
    return f"{configured.rstrip('/')}/{job}" if configured else new_output_dir(spark, job)
