"""Access to the Parquet tables the jobs read: one file or folder per table under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{data_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The files of a table as a stream. Its path is given as a pattern, since only a folder can be a plain path there."""
    return spark.readStream.schema(read_table(spark, data_dir, name).schema).parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")
