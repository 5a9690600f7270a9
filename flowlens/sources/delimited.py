"""Delimited text in and out: edge lists, ranks, labelled points and histogram triples."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

EDGE_SCHEMA = "src STRING, dst STRING, weight DOUBLE"


def read_edges(spark: SparkSession, path: str, sep: str = "\t", schema: str = EDGE_SCHEMA) -> DataFrame:
    """Tab-separated source, target, weight lines. Text fields are taken as they stand, quotes and
    empty ones included; a field that isn't of its column's type fails the job."""
    parts = F.split("value", re.escape(sep), -1)
    return spark.read.text(path).select(
        *[F.get(parts, F.lit(i)).cast(f.dataType).alias(f.name) for i, f in enumerate(StructType.fromDDL(schema))])


def write_delimited(df: DataFrame, path: str, sep: str = ",", mode: str = "errorifexists") -> None:
    """Write every row as one line of its columns' text joined by ``sep``; arrays are flattened and nulls
    are written as empty fields."""
    parts = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() == "array":
            parts.append(F.array_join(c.cast("array<string>"), sep, ""))
        else:
            parts.append(c.cast("string"))
    df.select(F.concat_ws(sep, *[F.coalesce(p, F.lit("")) for p in parts]).alias("value")).write.mode(mode).text(path)


def write_ordered(df: DataFrame, path: str, order: list[str], partitions: int | None = None,
                  file_format: str = "parquet") -> None:
    """Write ``df`` as files that, read in file-name order, give the rows sorted by ``order``.

    Rows are range-partitioned on the sort key and sorted inside each partition, so every
    file holds one contiguous key range and part numbers follow the key order.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c).asc_nulls_first() for c in order]
    # A row id as the last key lets a large group of equal keys span several files.
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    full = [*cols, F.col("_tie")]
    (keyed.repartitionByRange(n, *full).sortWithinPartitions(*full).drop("_tie")
     .write.mode("errorifexists").format(file_format).save(path))


def save_clustering(points: DataFrame, labels: DataFrame, path: str, settings: dict) -> None:
    """Save a clustering: ``labels/`` holds each point's coordinates followed by its cluster id
    as comma-separated text, ``settings/`` one JSON record of the parameters used."""
    text = points.join(labels.select("point_id", "cluster"), "point_id").select(
        F.concat_ws(",", F.array_join(F.col("coords").cast("array<string>"), ","),
                    F.col("cluster").cast("string")).alias("value"))
    text.write.mode("errorifexists").text(f"{path}/labels")
    spark = points.sparkSession
    spark.createDataFrame([tuple(settings.values())], list(settings)).coalesce(1).write.mode("errorifexists").json(
        f"{path}/settings")
