"""Payloads that the decoders of all feeds reject, in one shape for a quarantine table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .cars import decode_car_messages
from .envelopes import avro_to_documents, csv_to_documents, decode_alerts, header, json_to_documents, of_stream

#: The decoder of each envelope stream.
DECODERS = {
    "employees": csv_to_documents,
    "activity": json_to_documents,
    "users": avro_to_documents,
    "alerts": lambda envelopes: decode_alerts(envelopes, keep=("headers", "body")),
}


def rejected_payloads(envelopes: DataFrame, car_messages: DataFrame) -> DataFrame:
    """``feed, host, topic, partition, offset, payload, error`` of every payload that its decoder rejects.

    Works on tables and on streams. Payloads are the original bytes; repeats are kept.
    """
    feeds = [
        decode(of_stream(envelopes, name)).select(
            F.lit(name).alias("feed"), header("host").alias("host"), F.lit(None).cast("string").alias("topic"),
            F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), F.col("body").alias("payload"), "error")
        for name, decode in DECODERS.items()
    ]
    cars = decode_car_messages(car_messages, keep=("topic", "partition", "offset", "value")).select(
        F.lit("cars").alias("feed"), F.lit(None).cast("string").alias("host"), "topic", "partition", "offset",
        F.col("value").alias("payload"), "error")
    return reduce(DataFrame.unionByName, [*feeds, cars]).where(F.col("error").isNotNull())
