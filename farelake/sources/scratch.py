"""Temporary storage in the cluster's shared checkpoint directory."""

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.storage import Location


def create_scratch_folder(spark: SparkSession, label: str) -> Location:
    """Create a temporary folder shared by all executors and deleted when the application exits."""
    folder = Location(spark, _get_scratch_root(spark)).new_folder(f"farelake-{label}")
    folder.remove_at_exit()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary parquet files and read it back, to avoid recomputing it.

    Unlike a cache, the written copy survives executor loss, and the planner knows its size.
    """
    location = create_scratch_folder(df.sparkSession, "copy") / "rows"
    df.write.parquet(location.path)
    return df.sparkSession.read.schema(df.schema).parquet(location.pattern)


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return root
