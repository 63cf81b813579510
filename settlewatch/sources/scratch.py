"""Scratch storage for intermediate results, in the cluster's shared folder so they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from settlewatch.sources.location import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession) -> Location:
    """Create an empty folder accessible to all executors. It is deleted when the application exits."""
    shared_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_path:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="settlewatch-"))
        shared_path = spark.sparkContext.getCheckpointDir()
    return Location(spark, shared_path).temporary_folder()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    Use this for results that are read more than once or built iteratively. Unlike a cache, the copy
    survives executor loss, and its known size helps Spark choose downstream join strategies.
    """
    path = (create_scratch_folder(df.sparkSession) / "rows").path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
