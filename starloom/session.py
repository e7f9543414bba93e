"""Session helpers: building a session and locating shared work folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "starloom",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Return a session configured the way the loaders expect.

    UTC session time, adaptive query execution with skew-join handling and
    no web UI.  On a cluster pass the cluster's master and a shuffle
    partition count sized to the data; AQE coalesces small partitions.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only when it is unset and the
    session runs in local mode is a private folder created (a local folder
    is the shared folder there); on a cluster an unset setting is an error,
    because executors must all see the folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach")
        root = tempfile.mkdtemp(prefix="starloom-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/starloom/{name}-{uuid.uuid4().hex[:12]}"


def store_rows(df):
    """Write a large ``df`` to a fresh shared folder and read it from there.

    Like ``cut_lineage``, but the rows are packed by column and take a fraction
    of a checkpoint's space.
    """
    folder = work_folder(df.sparkSession, "rows")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def cut_lineage(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its plan.

    Used where one derived table feeds many later steps (the dimension that
    every fact lookup reads) or where iterative plans would otherwise grow.
    A reliable checkpoint survives executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
