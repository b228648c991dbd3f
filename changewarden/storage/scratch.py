"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from changewarden.errors import UsageError
from changewarden.storage.folders import Location


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise UsageError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changewarden-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create an empty scratch directory that is deleted when the application exits."""
    folder = (
        Location(spark, _get_checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    folder.create_transient_folder()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for downstream joins.
    """
    spark = df.sparkSession
    path = (create_scratch_folder(spark, "stage") / "rows").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
