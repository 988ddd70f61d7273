"""Session helpers: the shared work folder and the checkpoint folder.

Jobs that write text folders, checkpoints or streaming state need storage that every executor
can reach. Both come from the session:

- ``spark.checkpoint.dir`` names the cluster's shared checkpoint folder; ``DataFrame.checkpoint``
  writes there.
- ``keyline.work.dir`` names where jobs create their output folders. When it is unset, a
  ``keyline-work`` folder inside the checkpoint folder is used.

Nothing here sets either value; a deployment (or a test) does.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "keyline.work.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; point it at storage shared by all executors"
        )
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext checkpoints into the configured folder and return it."""
    path = checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def work_root(spark: SparkSession) -> str:
    """Root folder for job outputs, shared by all executors."""
    path = spark.conf.get(WORK_DIR_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/keyline-work"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job``.

    Writers create it; nothing is ever deleted from it by this library.
    """
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
