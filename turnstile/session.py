"""Where jobs keep staged files, checkpoints and stream progress."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (the session's checkpoint folder).

    On a cluster this must be shared storage, since executors can be lost and their local disks
    with them. Only a local-mode session without the setting gets a fresh folder of its own, which
    then becomes the session's checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at shared storage before running this job"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="turnstile-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    Used where a result is read more than once and recomputing it would repeat a full pass over
    the data. A reliable checkpoint on shared storage, unlike a local one, survives the loss of
    the executors that computed it.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
