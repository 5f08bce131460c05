"""Truncate lineage by materialising DataFrames in the cluster's shared checkpoint folder.

Materialised data survives executor loss, and later passes read
exactly the same rows as the first pass.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a unique folder on shared storage that is deleted when the application exits."""
    folder = shared_root(spark) / f"{prefix}-{uuid.uuid4().hex}"
    fs, path = folder.hadoop()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def stage(df: DataFrame) -> DataFrame:
    """Materialise a wide DataFrame as Parquet so that later passes benefit from column pruning."""
    return create_scratch_folder(df.sparkSession, "stage").write_table("rows", df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame that later passes read in full."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            create_scratch_folder(spark, "checkpoints").path
        )
    return df.checkpoint()


def shared_root(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names or, where that is unset, one in the session's warehouse."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return Folder(spark, checkpoint_dir)
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse_dir.startswith("file:") and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Folder(spark, warehouse_dir) / "scratch"
