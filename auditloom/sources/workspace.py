"""Scratch directories on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from auditloom.session import is_local_mode
from auditloom.sources.files import Files

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may do without one."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/auditloom-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so that it is computed only once.

    This truncates the lineage and gives the optimizer size statistics. The files are deleted when Spark exits.
    """
    output_dir = new_folder(df.sparkSession, label)
    materialized_df = _materialize_as_parquet(df, output_dir)
    fs, hadoop_path = Files(df.sparkSession).locate(output_dir)
    fs.deleteOnExit(hadoop_path)
    return materialized_df


class Scratch:
    """Like ``materialize``, for DataFrames that are needed only within a ``with`` block.

    Data is written to a new, randomly named directory, and only that directory is deleted when the block exits.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._files = Files(spark)
        self._folder = new_folder(spark, label)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        fs, hadoop_path = self._files.locate(self._folder)
        fs.delete(hadoop_path, True)

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet in the scratch directory and read it back, so that it is computed only once."""
        return _materialize_as_parquet(df, f"{self._folder}/{uuid.uuid4().hex}")


def _materialize_as_parquet(df: DataFrame, output_dir: str) -> DataFrame:
    # Dictionary encoding could make repetitive data look small enough to broadcast, yet take gigabytes once decoded.
    df.write.option("parquet.enable.dictionary", "false").parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="auditloom-")
