"""Ingest jobs over the ``envelopes`` table: routing and decoding of event bodies into
search documents, and decoding of alert lines for the partitioned alerts table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import envelopes as E
from ..sources.rejects import rejected_payloads
from ..tables import read_table


def _envelopes(spark, data_dir):
    return read_table(spark, data_dir, "envelopes")


def csv_envelopes_to_index(spark: SparkSession, data_dir: str, fields: str = E.EMPLOYEE_FIELDS,
                           index: str = "employees", doc_type: str = "doc") -> DataFrame:
    """Employee CSV bodies as typed JSON documents, routed by headers."""
    docs = E.csv_to_documents(E.of_stream(_envelopes(spark, data_dir), "employees"), fields)
    return E.index_documents(docs, index, doc_type)


def json_envelopes_to_index(spark: SparkSession, data_dir: str, index: str = "", doc_type: str = "") -> DataFrame:
    """Activity JSON bodies passed through unchanged, malformed ones rejected."""
    docs = E.json_to_documents(E.of_stream(_envelopes(spark, data_dir), "activity"))
    return E.index_documents(docs, index, doc_type)


def avro_envelopes_to_index(spark: SparkSession, data_dir: str, index: str = "users", doc_type: str = "doc") -> DataFrame:
    """Bare Avro user records as flat JSON documents."""
    docs = E.avro_to_documents(E.of_stream(_envelopes(spark, data_dir), "users"))
    return E.index_documents(docs, index, doc_type)


def ingest_feeds_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the search index holds after all document feeds: the newest version of each document."""
    return E.newest_documents(_envelopes(spark, data_dir), E.DOCUMENT_FEEDS)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload that a decoder rejects, with its feed, origin and reason."""
    return rejected_payloads(_envelopes(spark, data_dir), read_table(spark, data_dir, "car_messages"))


def route_static(spark: SparkSession, data_dir: str, index: str | None = None, doc_type: str | None = None) -> DataFrame:
    """Every event to the configured index and type."""
    return E.route_static(_envelopes(spark, data_dir), index, doc_type)


def route_by_headers(spark: SparkSession, data_dir: str, index: str | None = None, doc_type: str | None = None) -> DataFrame:
    """Index, type and id of every event from its headers."""
    return E.route_by_headers(_envelopes(spark, data_dir), index, doc_type)


def decode_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert lines decoded, rejects with a reason."""
    return E.decode_alerts(E.of_stream(_envelopes(spark, data_dir), "alerts"))


def alerts_to_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The well-formed alerts that go to the table partitioned by continent and country
    (see ``streaming.sinks.append_partitioned``)."""
    alerts = E.decode_alerts(E.of_stream(_envelopes(spark, data_dir), "alerts"))
    return alerts.where(F.col("error").isNull()).select("id", "msg", "continent", "country")
