"""Where jobs put their outputs when the caller gives no explicit location.

Outputs live under the shared folder named by ``spark.checkpoint.dir`` (the cluster's
reliable storage), in a fresh sub-folder per run, so concurrent runs never collide and
nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; raises if the session names none."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc_dir = spark.sparkContext.getCheckpointDir()
        if sc_dir:
            base = sc_dir
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder for job outputs")
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/shelfrank-runs/{job}-{uuid.uuid4().hex[:12]}"
