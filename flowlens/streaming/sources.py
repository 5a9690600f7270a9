"""Stream sources: files arriving in folders and topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The record layout a topic source delivers.
TOPIC_RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])


def kafka_available(spark: SparkSession) -> bool:
    """Whether the Kafka connector is on the classpath."""
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def read_text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files arriving in a folder, as ``value``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def read_csv_stream(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None,
                    sep: str = ",") -> DataFrame:
    """Typed CSV rows of files arriving in a folder."""
    reader = spark.readStream.schema(schema).option("sep", sep)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def read_table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder read as a stream of its files, with the schema of the batch table."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_topic(spark: SparkSession, topic: str, bootstrap_servers: str | None = None, folder: str | None = None,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Records of a topic: ``key, value, topic, partition, offset, timestamp, timestampType``.

    With ``bootstrap_servers`` the Kafka source is used, from ``starting_offsets`` and with
    at most ``max_offsets_per_trigger`` records per micro-batch. Without a broker, topic
    records stored as Parquet files in ``folder`` (the layout ``write_topic`` produces) are
    read with the same schema.
    """
    if bootstrap_servers:
        reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic).option("startingOffsets", starting_offsets))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    if folder is None:
        raise ValueError("either bootstrap_servers or folder is required")
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder).where(f"topic = '{topic}'")
