"""Where jobs put the tables they write.

Outputs and streaming checkpoints go to the shared folder the cluster names in
``spark.checkpoint.dir``, never to a machine-local temporary folder, so a lost
executor or a restarted driver finds them again. Only a local master, which has no
other machines, may go without that setting; it gets a new temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local") and not master.startswith("local-cluster"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sftloom-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared folder; a new run id gives a new folder."""
    return f"{shared_dir(spark)}/sftloom/{job}/{run_id or uuid.uuid4().hex}"
