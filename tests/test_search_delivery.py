"""Bulks, replies and retries of the search-index delivery. Replies and documents are made up; no server runs."""

import json
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flowlens.streaming import search_delivery as D


def batch(documents, error=None):
    n = len(documents)
    return pa.RecordBatch.from_pydict({"place": list(range(n)), "index": ["i"] * n, "doc_type": ["t"] * n, "doc_id": [None] * n,
                                       "document": pa.array(documents, pa.string()), "error": pa.array([error] * n, pa.string())})


def test_replies_are_read_per_document():
    answer = {"errors": True, "items": [
        {"index": {"status": 201}}, {"index": {"status": 429, "error": {"type": "rejected", "reason": "queue full"}}},
        {"index": {"status": 400, "error": {"type": "mapper"}}}, {"index": {"status": 503}}]}
    assert D.read_replies(json.dumps(answer), 4) == [("stored", None), ("busy", "queue full"), ("refused", "mapper"), ("busy", "status 503")]
    with pytest.raises(ValueError):
        D.read_replies(json.dumps(answer), 3)


def test_only_busy_documents_are_sent_again():
    sent, waits = Counter(), []

    def send(actions):
        sent.update(actions)
        return [D.Reply("refused", "bad") if a == "r" else D.Reply("busy", "full") if sent[a] <= int(a) else D.Reply("stored") for a in actions]

    got = D.send_bulk(["0", "r", "2", "9", "8"], send, backoff_seconds=1, sleep=waits.append)
    assert got == [("stored", 1, None), ("refused", 1, "bad"), ("stored", 3, None), ("gave_up", 9, "full"), ("stored", 9, None)]
    assert sent == {"0": 1, "r": 1, "2": 3, "9": 9, "8": 9} and waits == [1, 2, 4, 8, 16, 32, 64, 128]


def test_bulks_leave_by_count_size_and_time():
    now, sizes = [0.0], []

    def deliver(actions):
        sizes.append(len(actions))
        return [("stored", 1, None)] * len(actions)

    bulks = D.Bulks(deliver, 3, 1000, 10, lambda: now[0])
    bulks.add(batch(["{}"] * 7))
    assert sizes == [3, 3] and not list(bulks.done())
    now[0] = 9.9
    bulks.add(batch(["{}"]))
    assert not list(bulks.done())
    now[0] = 10.0
    assert [len(b) for b in bulks.done()] == [7, 1] and sizes == [3, 3, 2]
    bulks.add(batch(["x" * 600, "y" * 600, None]))
    (last,) = bulks.done(last=True)
    assert sizes[3:] == [1, 1] and last.column("status").to_pylist() == ["stored", "stored", "rejected"] and "error" not in last.schema.names


def test_requests_have_two_lines_per_document():
    lines = D.action_lines("i", "t", "", '{"a":\r\n 1}').splitlines()
    assert len(lines) == 2 and json.loads(lines[0]) == {"index": {"_index": "i", "_type": "t"}} and json.loads(lines[1]) == {"a": 1}


def test_stream_reports_every_document(spark, tmp_path):
    rows = [(i, "Bad" if i % 7 == 0 else "good", None if i % 5 == 0 else f'{{"n": {i}}}', "broken" if i % 5 == 0 else None) for i in range(60)]
    frame = spark.createDataFrame(rows, "n int, index string, document string, error string").withColumn("doc_type", F.lit("t")).withColumn("doc_id", F.lit(""))
    frame.repartition(3).write.parquet(str(tmp_path / "docs"))

    def send(actions):
        return [D.Reply("refused", "upper case") if '"Bad"' in a else D.Reply("stored") for a in actions]

    stream = spark.readStream.schema(frame.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "docs"))
    report = str(tmp_path / "report")
    for _ in range(2):  # a restart sends nothing twice
        D.deliver_stream(stream, send, str(tmp_path / "checkpoint"), report, {"availableNow": True}, max_actions=4).awaitTermination()
    got = {r.n: (r.status, r.attempts, r.reason) for r in spark.read.parquet(report).collect()}
    assert spark.read.parquet(report).count() == 60
    assert got == {i: ("rejected", 0, "broken") if i % 5 == 0 else ("refused", 1, "upper case") if i % 7 == 0 else ("stored", 1, None) for i in range(60)}
    assert D.undelivered(spark.read.parquet(report)).count() == sum(i % 5 == 0 or i % 7 == 0 for i in range(60))
