"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "packlens") -> SparkSession:
    """A local session with settings suited to small runs (UI off, UTC, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def share_package(spark: SparkSession) -> None:
    """Lets Python workers import this package from where the driver found it, installed or not."""
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if here not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, here])


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder, because a local
    folder is visible to every task there; on a cluster the setting is
    required.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="packlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder name no earlier run has used, under the shared work folder."""
    return f"{work_root(spark)}/packlens/{job}/run-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str) -> str:
    """The folder of a job that can resume: below the session setting ``packlens.output.dir``, or else a new one.

    A job that finds its own log or checkpoint there goes on where it stopped.
    """
    root = spark.conf.get("packlens.output.dir", None)
    return f"{root.rstrip('/')}/{job}" if root else new_run_folder(spark, job)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` as Parquet to a fresh folder under the shared work folder and reads it back.

    This cuts the lineage (a lost executor re-reads files instead of
    recomputing the whole decode) and lets later steps that read the table
    several times prune columns and push filters into the scan.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
