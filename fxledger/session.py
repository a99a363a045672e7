"""Where jobs put their own working output.

Jobs that must cut lineage or stage intermediate tables write under the shared
folder the cluster names in ``spark.checkpoint.dir``.  That folder is read from
the session and never invented here, so a job on a cluster never writes to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when the cluster names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that stage data need a shared folder"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder for one run's outputs under the shared folder."""
    return f"{shared_work_dir(spark)}/fxledger/{label}-{uuid.uuid4().hex[:12]}"


def new_table_name(label: str) -> str:
    """A catalog table name that no other run of this session uses."""
    return f"{label}_{uuid.uuid4().hex[:10]}"
