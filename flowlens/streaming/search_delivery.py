"""Delivery of documents to a search index, with the outcome of every single one.

Documents are gathered into bulks. The index answers a bulk document by document: some are stored, some
refused for good, and some turned away because the index is busy. Only the busy ones are sent again. What
doesn't arrive is kept, with the reason.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

MAX_ACTIONS, MAX_BYTES, FLUSH_SECONDS, RETRIES = 1000, 5 * 1024 * 1024, 10.0, 8

STORED, BUSY, REFUSED, REJECTED, GAVE_UP = "stored", "busy", "refused", "rejected", "gave_up"


class Reply(NamedTuple):
    """What an index says to one document: ``stored``, ``busy`` or ``refused``, and why."""

    status: str
    reason: str | None = None


#: Sends the action lines of a bulk and returns a reply for each, in order.
Send = Callable[[Sequence[str]], Sequence[Reply]]


def action_lines(index: str | None, doc_type: str | None, doc_id: str | None, document: str) -> str:
    """The two lines of a bulk request that index one document; an id is sent only if it isn't empty.

    A line break in a JSON text stands between its parts, where a blank does as well; one in a request ends the line.
    """
    meta = {"_index": index, "_type": doc_type}
    if doc_id:
        meta["_id"] = doc_id
    return json.dumps({"index": meta}, separators=(",", ":")) + "\n" + document.replace("\r", " ").replace("\n", " ") + "\n"


def read_replies(text: str | bytes, count: int) -> list[Reply]:
    """Replies in the answer to a bulk request of ``count`` documents. Status 429 and those from 500 on mean busy."""
    items = json.loads(text)["items"]
    if len(items) != count:
        raise ValueError(f"{len(items)} replies to {count} documents")
    replies = []
    for item in items:
        (result,) = item.values()
        status, error = int(result["status"]), result.get("error")
        reason = error.get("reason") or error.get("type") if isinstance(error, dict) else error
        replies.append(Reply(STORED) if status < 300 else Reply(BUSY if status == 429 or status >= 500 else REFUSED, str(reason or f"status {status}")))
    return replies


def http_index(url: str, timeout: float = 60) -> Send:
    """Sends bulks to the search endpoint at ``url``. If a whole request fails, all its documents count as busy."""

    def send(actions: Sequence[str]) -> Sequence[Reply]:
        import urllib.request

        request = urllib.request.Request(url.rstrip("/") + "/_bulk", data="".join(actions).encode(),
                                         headers={"Content-Type": "application/x-ndjson"}, method="POST")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as answer:
                return read_replies(answer.read(), len(actions))
        except (OSError, ValueError, KeyError, TypeError) as problem:
            return [Reply(BUSY, f"request failed: {problem}")] * len(actions)

    return send


def send_bulk(actions: Sequence[str], send: Send, retries: int = RETRIES, backoff_seconds: float = 0.05,
              sleep: Callable[[float], None] = time.sleep) -> list[tuple[str, int, str | None]]:
    """``(status, attempts, reason)`` of each document; busy ones are sent again, waiting twice as long each time."""
    results: list = [None] * len(actions)
    left = list(range(len(actions)))
    for attempt in range(1, retries + 2):
        replies = send([actions[i] for i in left])
        for i, (status, reason) in zip(left, replies, strict=True):
            results[i] = (GAVE_UP if status == BUSY else status, attempt, reason)
        left = [i for i, reply in zip(left, replies) if reply.status == BUSY]
        if not left:
            break
        if attempt <= retries:
            sleep(backoff_seconds * 2 ** (attempt - 1))
    return results


class Bulks:
    """Gathers the documents of Arrow batches into bulks and hands every batch back with the outcomes added.

    A bulk is sent when it holds ``max_actions`` documents, when the next would take it over ``max_bytes``, or when
    ``flush_seconds`` have gone by since its first document; rows without a document are never sent.
    """

    def __init__(self, deliver: Callable[[list[str]], list[tuple]], max_actions: int, max_bytes: int, flush_seconds: float,
                 clock: Callable[[], float] = time.monotonic):
        self.deliver, self.max_actions, self.max_bytes, self.flush_seconds, self.clock = deliver, max_actions, max_bytes, flush_seconds, clock
        self.waiting: list[tuple[pa.RecordBatch, list]] = []  # batches with documents that aren't sent yet
        self.bulk: list[tuple[list, int, str]] = []
        self.size, self.since = 0, 0.0

    def _flush(self) -> None:
        for (outcomes, row, _), outcome in zip(self.bulk, self.deliver([action for _, _, action in self.bulk]), strict=True):
            outcomes[row] = outcome
        self.bulk, self.size = [], 0

    def add(self, batch: pa.RecordBatch) -> None:
        outcomes: list = [None] * len(batch)
        self.waiting.append((batch, outcomes))
        columns = (batch.column(name).to_pylist() for name in ("index", "doc_type", "doc_id", "document", "error"))
        for row, (index, doc_type, doc_id, document, error) in enumerate(zip(*columns)):
            if document is None:
                outcomes[row] = (REJECTED, 0, error or "no document")
                continue
            action = action_lines(index, doc_type, doc_id, document)
            size = len(action.encode())
            if self.bulk and (self.size + size > self.max_bytes or self.clock() - self.since >= self.flush_seconds):
                self._flush()
            if not self.bulk:
                self.since = self.clock()
            self.bulk.append((outcomes, row, action))
            self.size += size
            if len(self.bulk) >= self.max_actions:
                self._flush()

    def done(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """Batches whose documents have all been answered; with ``last``, what is left is sent first."""
        if self.bulk and (last or self.clock() - self.since >= self.flush_seconds):
            self._flush()
        open_rows = {id(outcomes) for outcomes, _, _ in self.bulk}
        while self.waiting and id(self.waiting[0][1]) not in open_rows:
            batch, outcomes = self.waiting.pop(0)
            status, attempts, reason = zip(*outcomes) if outcomes else ((), (), ())
            kept = [name for name in batch.schema.names if name != "error"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(status, pa.string()), pa.array(attempts, pa.int32()), pa.array(reason, pa.string())],
                [*kept, "status", "attempts", "reason"])


def deliver_documents(docs: DataFrame, send: Send, max_actions: int = MAX_ACTIONS, max_bytes: int = MAX_BYTES,
                      flush_seconds: float = FLUSH_SECONDS, retries: int = RETRIES, backoff_seconds: float = 0.05) -> DataFrame:
    """Send ``docs`` (``index, doc_type, doc_id, document, error`` and any other columns) to an index from the executors.

    Every row comes back with ``status``, ``attempts`` and ``reason`` in place of ``error``: 'stored'; 'refused' for
    good; 'gave_up' after ``retries`` further attempts; or 'rejected', with no attempt, if it has no document. Evaluating
    the result is what sends the documents, so write it somewhere once and read the copy.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bulks = Bulks(lambda actions: send_bulk(actions, send, retries, backoff_seconds), max_actions, max_bytes, flush_seconds)
        for batch in batches:
            bulks.add(batch)
            yield from bulks.done()
        yield from bulks.done(last=True)

    schema = docs.drop("error", "status", "attempts", "reason").select(
        "*", F.lit("").alias("status"), F.lit(0).alias("attempts"), F.lit("").alias("reason")).schema
    for field in schema.fields:
        field.nullable = True
    return docs.drop("status", "attempts", "reason").mapInArrow(run, schema)


def deliver_stream(docs: DataFrame, send: Send, checkpoint: str, report: str, trigger: dict | None = None, **limits) -> StreamingQuery:
    """Deliver a stream of documents and keep the outcome of each in Parquet files below ``report``.

    Every micro-batch writes its own folder ``batch=<number>``. A batch that was cut short is sent again as a whole
    after a restart, so no document is lost; one without an id can then be in the index twice. Batches start every
    10 seconds unless ``trigger`` says otherwise, so no document waits longer for its bulk.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        deliver_documents(batch, send, **limits).write.mode("overwrite").parquet(f"{report.rstrip('/')}/batch={batch_id}")

    writer = docs.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def undelivered(report: DataFrame) -> DataFrame:
    """The documents that didn't arrive, with the reason."""
    return report.where(F.col("status") != STORED)
