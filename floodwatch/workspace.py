"""Where jobs keep checkpoints and intermediate tables.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage visible to every executor. Each run takes a fresh
sub-folder, so runs never overwrite each other and nothing is deleted. Only when
the setting is absent (a single-machine trial) is a local folder chosen and set.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a new local folder when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage that all executors share")
        local = tempfile.mkdtemp(prefix="floodwatch-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s (clusters must set shared storage)", local)
        sc.setCheckpointDir(local)
        root = sc.getCheckpointDir() or local
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"
