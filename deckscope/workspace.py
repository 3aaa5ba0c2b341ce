"""Where jobs keep the tables and checkpoints they write.

Jobs write into the shared folder that the cluster names in
``spark.checkpoint.dir`` so that every executor sees the same files and a
lost executor never takes written state with it. Only a local session with
no such setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared folder, making one only for local sessions.

    The folder comes from ``spark.checkpoint.dir`` or, failing that, from the
    checkpoint folder already given to the SparkContext. ``spark.checkpoint.dir``
    cannot be changed on a running session, so a local session without either
    gets a fresh folder registered through ``setCheckpointDir``.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; name a shared folder for job state"
            )
        base = tempfile.mkdtemp(prefix="deckscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no other run uses, below the shared folder."""
    path = f"{shared_dir(spark)}/deckscope/{label}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_name(label: str) -> str:
    """A catalog-safe table name that no other run uses."""
    return f"{label}_{uuid.uuid4().hex[:10]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    Loops that go over the same rows again start from these files: a lost executor
    costs the tasks it ran, and Spark knows the size of what it reads.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/data"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
