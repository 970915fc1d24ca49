"""Where jobs keep lineage cuts and saved models.

Both live under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local session may do without that setting; it
uses the SQL warehouse folder. Nothing is written to temporary folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir") + "/tickframe_work"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def checkpointer(spark: SparkSession):
    """A function that returns a lineage-free, reliable copy of a DataFrame.

    The copy is a Parquet table written to a fresh folder under the work
    root and read back. Unlike ``Dataset.checkpoint``, the re-read table
    carries no constraints or statistics of the plan that produced it, so
    iterative jobs (one cut per boosting round) keep a constant planning
    cost instead of one that compounds with every round.
    """

    def cut(df: DataFrame) -> DataFrame:
        path = new_work_path(spark, "cuts")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return cut


def new_work_path(spark: SparkSession, kind: str) -> str:
    """A fresh folder name under the work root for one run's output."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"
