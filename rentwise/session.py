"""Where jobs keep their own files: the cluster's shared checkpoint folder.

Jobs that write (raw tables, histories, warehouse layers, stream progress)
put their files under ``spark.checkpoint.dir``, which a cluster points at
shared storage. The setting is read from the session; a job never falls
back to a machine-local folder.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import SparkSession

LOG = logging.getLogger("rentwise")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), "rentwise", f"{name}-{uuid.uuid4().hex[:12]}")
