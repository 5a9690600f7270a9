"""Exactly-once sinks for batch and streaming DataFrames.

* ``write_topic``         - key/value records to a Kafka topic, or to Parquet topic files.
* ``write_fanout``        - one stream to several sinks, each with its own mode, trigger and checkpoint.
* ``append_to_table``     - append to an existing catalog table, columns matched by name.
* ``append_partitioned``  - append to a table partitioned by columns, partitions made on demand.
* ``write_olap_table``    - per-micro-batch inserts tagged by batch id; a replayed batch replaces its rows.
* ``bulk_requests`` / ``write_search_index`` - search-index bulk requests of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, MapType, StringType, StructField, StructType

from ..session import cut_lineage
from .search_delivery import MAX_ACTIONS, MAX_BYTES, action_lines
from .sources import TOPIC_RECORD_SCHEMA


def _start(writer, trigger: dict | None):
    if trigger:
        writer = writer.trigger(**trigger)
    return writer


def _as_bytes(df: DataFrame, column: str):
    if isinstance(df.schema[column].dataType, BinaryType):
        return F.col(column)
    return F.col(column).cast("string").cast("binary")


def to_topic_records(df: DataFrame, topic: str, key: str | None, value: str) -> DataFrame:
    """Project ``key`` and ``value`` columns as bytes (text is UTF-8 encoded) plus ``topic``."""
    key_col = _as_bytes(df, key) if key else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), _as_bytes(df, value).alias("value"), F.lit(topic).alias("topic"))


def write_topic(df: DataFrame, topic: str, checkpoint: str, key: str | None = None, value: str = "value",
                bootstrap_servers: str | None = None, folder: str | None = None, trigger: dict | None = None,
                output_mode: str = "append") -> StreamingQuery:
    """Publish a stream to a topic with a checkpoint.

    With ``bootstrap_servers`` the Kafka sink is used. Without a broker, records go to
    Parquet files in ``folder`` in the topic record layout (partition 0, offsets numbered by
    batch), through the file sink whose commit log makes the output exactly-once.
    """
    records = to_topic_records(df, topic, key, value)
    if bootstrap_servers:
        writer = (records.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", topic).option("checkpointLocation", checkpoint).outputMode(output_mode))
        return _start(writer, trigger).start()
    if folder is None:
        raise ValueError("either bootstrap_servers or folder is required")
    shaped = records.select("key", "value", "topic", F.lit(0).alias("partition"),
                            F.lit(None).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"),
                            F.lit(0).alias("timestampType"))
    writer = (shaped.select([F.col(f.name).cast(f.dataType) for f in TOPIC_RECORD_SCHEMA.fields])
              .writeStream.format("parquet").option("path", folder).option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    return _start(writer, trigger).start()


@dataclass
class SinkSpec:
    """One destination of a fan-out: a format with options, output mode, trigger and checkpoint."""

    format: str
    checkpoint: str
    output_mode: str = "append"
    options: dict = field(default_factory=dict)
    trigger: dict | None = None
    query_name: str | None = None


def write_fanout(df: DataFrame, sinks: Sequence[SinkSpec]) -> list[StreamingQuery]:
    """Start one streaming query per sink; each has its own checkpoint, so each resumes on
    its own after a restart without double output."""
    queries = []
    for spec in sinks:
        writer = df.writeStream.format(spec.format).outputMode(spec.output_mode).option(
            "checkpointLocation", spec.checkpoint).options(**spec.options)
        if spec.query_name:
            writer = writer.queryName(spec.query_name)
        queries.append(_start(writer, spec.trigger).start())
    return queries


def check_columns(df: DataFrame, table_columns: Sequence[str]) -> DataFrame:
    """Reorder ``df`` to the table's columns; fail when the column-name sets differ."""
    have, want = set(df.columns), list(table_columns)
    if have != set(want):
        raise ValueError(f"columns {sorted(have)} do not match table columns {sorted(want)}")
    return df.select(*want)


def append_to_table(df: DataFrame, table: str, checkpoint: str | None = None, trigger: dict | None = None):
    """Append rows to an existing catalog table whose column names equal the stream's, in any
    order. Checked before anything is written. Streams commit each micro-batch once through
    the checkpoint; batch DataFrames are appended directly."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
    ordered = check_columns(df, spark.table(table).columns)
    if not df.isStreaming:
        ordered.write.insertInto(table)
        return None
    if checkpoint is None:
        raise ValueError("a checkpoint location is required for a stream")
    writer = ordered.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, trigger).toTable(table)


def _writer_id(checkpoint: str) -> str:
    """Tells queries that write to one table apart: batch ids start at 0 in each checkpoint folder."""
    return hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]


_BAD_PARTITION_TYPES = (BinaryType, ArrayType, MapType, StructType)


def check_partition_columns(df: DataFrame, partition_cols: Sequence[str]) -> None:
    """Partition columns must exist and be of an atomic, non-binary type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    for c in partition_cols:
        if c not in types:
            raise ValueError(f"partition column {c} is missing")
        if isinstance(types[c], _BAD_PARTITION_TYPES):
            raise ValueError(f"partition column {c} has unsupported type {types[c].simpleString()}")


def append_partitioned(df: DataFrame, table: str, partition_cols: Sequence[str], checkpoint: str,
                       auto_create: bool = True, max_rows_per_commit: int = 10_000,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a table partitioned by ``partition_cols``; partitions appear on demand.

    The table is created when absent (``auto_create``). Its column ``written_by`` names the query
    and micro-batch of each row; an existing table needs it too. Only the first batch after a
    start can be a replay: of that one, just the rows that aren't in the table yet are added, so
    a crash at any point neither loses nor repeats rows. Files hold at most
    ``max_rows_per_commit`` rows. With ``auto_create=False`` rows for partitions that do not
    exist yet go to the table ``<table>_rejects`` instead.
    """
    check_partition_columns(df, partition_cols)
    spark = df.sparkSession
    data_cols = [c for c in df.columns if c not in partition_cols]
    if not spark.catalog.tableExists(table):
        if not auto_create:
            raise ValueError(f"table {table} does not exist")
        layout = StructType([*(df.schema[c] for c in data_cols), StructField("written_by", StringType()),
                             *(df.schema[c] for c in partition_cols)])
        spark.createDataFrame([], layout).write.partitionBy(*partition_cols).saveAsTable(table)
    else:
        check_columns(df.withColumn("written_by", F.lit("")), spark.table(table).columns)
    writer_id = _writer_id(checkpoint)
    started = False

    def add(rows: DataFrame, target: str) -> None:
        session = rows.sparkSession
        if not session.catalog.tableExists(target):
            rows.limit(0).write.partitionBy(*partition_cols).saveAsTable(target)
        session.catalog.refreshTable(target)
        rows = rows.select(*session.table(target).columns)
        if not started:
            mark = rows.select("written_by").first()
            if mark:
                # Written out first: a table can't be read while rows are added to it.
                rows = cut_lineage(rows.exceptAll(session.table(target).where(F.col("written_by") == mark[0])))
        rows.write.option("maxRecordsPerFile", max_rows_per_commit).insertInto(target)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        rows = batch.withColumn("written_by", F.lit(f"{writer_id}/{batch_id}"))
        if not auto_create:
            batch.sparkSession.catalog.refreshTable(table)
            known = cut_lineage(batch.sparkSession.table(table).select(*partition_cols).distinct())
            same = [rows[c].eqNullSafe(known[c]) for c in partition_cols]
            add(rows.join(known, same, "left_anti"), f"{table}_rejects")
            rows = rows.join(known, same, "left_semi")
        add(rows, table)
        started = True

    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger).start()


def write_olap_table(df: DataFrame, table: str, checkpoint: str, date_col: str = "date", date_source: str = "event_time",
                     index_cols: Sequence[str] = ("date", "id"), trigger: dict | None = None) -> StreamingQuery:
    """Insert each micro-batch into an analytic table with a derived UTC date column.

    The table is created when absent, partitioned by ``writer`` (the query) and
    ``batch_id``, and sorted by ``index_cols`` inside each file. A batch overwrites only its own partition (dynamic
    partition overwrite), so a replay after a failure replaces its rows instead of adding
    copies.
    """
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    def shaped(batch: DataFrame, batch_id: int) -> DataFrame:
        wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), F.col(date_source).cast("timestamp_ntz"))
        return (batch.withColumn(date_col, F.to_date(wall)).withColumn("writer", F.lit(_writer_id(checkpoint))).withColumn("batch_id", F.lit(batch_id).cast("long"))
                .sortWithinPartitions(*index_cols))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = shaped(batch, batch_id)
        if not session.catalog.tableExists(table):
            rows.limit(0).write.partitionBy("writer", "batch_id").saveAsTable(table)
        rows.select(*session.table(table).columns).write.insertInto(table, overwrite=True)

    writer = df.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger).start()


BULK_SCHEMA = StructType([
    StructField("partition", IntegerType()),
    StructField("request", LongType()),
    StructField("actions", IntegerType()),
    StructField("bytes", LongType()),
    StructField("body", StringType()),
])


def bulk_requests(docs: DataFrame, max_actions: int = MAX_ACTIONS, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Group documents ``(index, doc_type, doc_id, document)`` into bulk request bodies.

    Inside each partition documents are taken in order and a request is closed when it
    reaches ``max_actions`` actions or adding the next would pass ``max_bytes``. Rows
    without a document (rejected bodies) are not indexed. Nothing leaves its partition.
    """
    indexed = docs.where(F.col("document").isNotNull()).select(
        "index", "doc_type", "doc_id", "document", F.spark_partition_id().alias("_pid"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        request, lines, size, pid = 0, [], 0, None
        out = []
        for pdf in batches:
            for idx, typ, did, doc, p in zip(pdf["index"], pdf["doc_type"], pdf["doc_id"], pdf["document"], pdf["_pid"]):
                pid = int(p)
                text = action_lines(idx, typ, did, doc)
                n = len(text.encode("utf-8"))
                if lines and (len(lines) >= max_actions or size + n > max_bytes):
                    out.append((pid, request, len(lines), size, "".join(lines)))
                    request, lines, size = request + 1, [], 0
                lines.append(text)
                size += n
        if lines:
            out.append((pid, request, len(lines), size, "".join(lines)))
        yield pd.DataFrame(out, columns=[f.name for f in BULK_SCHEMA.fields])

    return indexed.mapInPandas(pack, BULK_SCHEMA)


def write_search_index(docs: DataFrame, checkpoint: str, folder: str, max_actions: int = MAX_ACTIONS,
                       max_bytes: int = MAX_BYTES, trigger: dict | None = None) -> StreamingQuery:
    """Write a stream of documents as bulk requests, for a loader that sends them later.

    Each micro-batch becomes NDJSON files under ``folder/batch=<id>``, overwritten on replay, whose requests hold
    at most ``max_actions`` actions or ``max_bytes``. ``search_delivery.deliver_stream`` sends documents to an index itself.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Bodies end with a newline and the text writer ends every row with one too.
        body = F.expr("substring(body, 1, length(body) - 1)")
        bulk_requests(batch, max_actions, max_bytes).select(body.alias("value")).write.mode("overwrite").text(f"{folder}/batch={batch_id}")

    writer = docs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, trigger).start()


def run_to_completion(query: StreamingQuery) -> StreamingQuery:
    """Process everything available, then stop (for ``availableNow`` runs and tests)."""
    query.processAllAvailable()
    query.stop()
    return query
