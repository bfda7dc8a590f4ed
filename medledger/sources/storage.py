"""Where jobs write the tables they publish.

Jobs that must persist a table (bronze extracts, silver history, gold) write below a
*work root*.  On a cluster that is the shared folder named by ``spark.checkpoint.dir``,
so written tables and checkpoints survive the loss of any executor.  Only a local
session with no such setting gets a private folder, created for this process.

Each job run takes a fresh, uniquely named sub-folder, so reruns never write over a
previous run's files and nothing needs deleting.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables, read from the session's settings.

    The same folder backs ``DataFrame.checkpoint()``, so it is registered with the
    Spark context when the setting only reached the session configuration.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="medledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the work root for one run of one job."""
    return f"{work_root(spark)}/medledger/{label}-{uuid.uuid4().hex[:12]}"
