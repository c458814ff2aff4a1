"""Where jobs write: folders under the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with the setting unset, a fresh folder is created and set; on a cluster
    an unset setting is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    base = sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_CONF} must name a shared folder on a cluster")
    base = tempfile.mkdtemp(prefix="cohortscan-")
    sc.setCheckpointDir(base)
    sc._conf.set(CHECKPOINT_DIR_CONF, base)
    return base


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/cohortscan/{name}/{uuid.uuid4().hex}"
