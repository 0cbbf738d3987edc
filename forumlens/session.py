"""Session helpers: a sensible local session and the shared work folder.

Jobs that store tables (collections, snapshot tables, saved models, stream
checkpoints) write under the folder named by ``spark.checkpoint.dir``. On a
cluster that setting points at shared storage, so every executor can read what
another one wrote and a lost executor never takes data with it.
"""

from __future__ import annotations

import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  work_dir: str | None = None, app_name: str = "forumlens",
                  **extra: str) -> SparkSession:
    """Return a session configured the way the jobs expect.

    What ``spark-submit`` or the cluster has set stays, unless an argument says
    otherwise; without any master the session is local. ``work_dir`` becomes
    ``spark.checkpoint.dir``, the shared folder of stored tables. ``extra``
    settings are written with ``__`` for each dot. The session zone is UTC, so
    instants print as UTC.
    """
    given = SparkConf()
    settings = {
        "spark.master": master or given.get("spark.master", "local[*]"),
        "spark.app.name": given.get("spark.app.name", app_name),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if work_dir:
        settings["spark.checkpoint.dir"] = work_dir
    settings |= {key.replace("__", "."): value for key, value in extra.items()}
    spark = SparkSession.builder.config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must never fall back to a folder
    that only one machine can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach before running jobs that store tables"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of one job, under the shared root."""
    return f"{checkpoint_root(spark)}/forumlens/{job}-{uuid.uuid4().hex[:12]}"
