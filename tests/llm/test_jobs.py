"""The corpus jobs and the pipeline from end to end, on small tables that the tests write."""

import hashlib
import os
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from flowlens.llm import jobs

from .test_corpus_operators import sentence

QUESTION = sentence(900, 14)


def site_page(host, i):
    return f"https://{host}/{i}", f"<html><p>Site menu</p><p>{sentence(i, 12)}</p></html>"


@pytest.fixture(scope="module")
def tables(spark):
    """A folder of invented tables: copies, near copies, a leaked question, insults from a made-up word, nulls and a very long text."""
    base = sentence(800, 200)
    texts = {i: sentence(i, 60 + i % 50) for i in range(300)}
    for i in range(0, 240, 3):
        texts[i] += " zorgblat zorgblats zorgblaten" * 3
    texts |= {400: base, 401: base, 402: base + " tail", 410: sentence(810, 40) + " " + QUESTION + " " + sentence(811, 40),
              420: None, 421: "", 422: sentence(820, 30_000)}
    docs = [(i, t, f"s{i % 4}" if i != 401 else None, "xx") for i, t in texts.items()]
    folder = tempfile.mkdtemp(prefix="flowlens-tables-")
    made = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, source string, lang string"),
        "labels": spark.createDataFrame([(i, int(i % 3 == 0 and i < 240)) for i in range(300)], "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([("q1", QUESTION), ("q2", sentence(1, 60).split()[0]), ("q3", None)], "item_id string, text string"),
        "pages": spark.createDataFrame([(i, *site_page(f"h{i % 2}.example", i)) for i in range(40)] + [(90, None, None)], "page_id long, url string, html string"),
    }
    for name, table in made.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder, {i: t for i, t, *_ in docs}


def test_sharded_documents(spark, tables):
    folder, texts = tables
    rows = jobs.shard_documents(spark, folder).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in rows} == {
        i: (len((t or "").encode()) + 1, None if t is None else zlib.crc32(t.encode())) for i, t in texts.items()}
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(16)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_mixed_documents(spark, tables):
    folder, texts = tables
    rows = jobs.mix_sources(spark, folder).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len((t or "").split()) for i, t in texts.items()}
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    targets = {None if r.doc_id == 401 else r.doc_id % 4: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(len((t or "").split()) for t in texts.values()))


def test_benchmark_passages(spark, tables):
    folder, texts = tables
    common = sentence(1, 60).split()[0]
    for r in jobs.find_benchmark_passages(spark, folder).collect():
        words = re.findall("[a-z]+", texts[r.doc_id] or "")
        items = ["q1"] * (r.doc_id == 410) + ["q2"] * (common in words)
        assert (r.n_words, r.n_hit) == (len(words), 14 * (r.doc_id == 410) + words.count(common) - (r.doc_id == 410) * QUESTION.split().count(common))
        assert (r.n_items, r.items_sha256, r.contaminated) == (len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), bool(items))


def test_repeated_strings(spark, tables):
    folder, texts = tables
    got = {r.doc_id: r for r in jobs.remove_repeated_strings(spark, folder).collect()}
    assert set(got) == set(texts)
    size = len(texts[400])
    assert [got[i].n_removed for i in (400, 401, 402)] == [size] * 3 and got[402].kept_sha256 == hashlib.sha256(b" tail").hexdigest()
    for i in (410, 420, 421, 422):
        data = (texts[i] or "").encode()
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (len(data), 0, 0, hashlib.sha256(data).hexdigest())


def test_scores_of_held_out_documents(spark, tables):
    folder, texts = tables
    rows = jobs.score_documents(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in texts}
    held = [r for r in rows if r.held_out and r.doc_id < 300]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert sum(r.predicted == (r.doc_id % 3 == 0 and r.doc_id < 240) for r in held) >= 0.95 * len(held)


def test_boilerplate_and_near_duplicates(spark, tables):
    folder, texts = tables
    pages = {r.page_id: r for r in jobs.drop_boilerplate_lines(spark, folder).collect()}
    assert all(pages[i].text == sentence(i, 12) and pages[i].n_dropped == 1 for i in range(40)) and pages[90].text == ""
    classes = {r.doc_id: (r.class_id, r.class_size) for r in jobs.group_near_duplicates(spark, folder).collect()}
    assert len(classes) == len(texts) and [classes[i] for i in (400, 401, 402)] == [(400, 3)] * 3 and classes[410] == (410, 1)


def test_pipeline_stages_take_effect(spark, tables):
    folder, texts = tables
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, kept, folder)
        assert after.columns == docs.columns
        kept = spark.createDataFrame(after.collect(), docs.schema)
    ids = Counter(r.doc_id for r in kept.collect())
    toxic = {i for i in range(0, 240, 3)}
    assert len(toxic & set(ids)) <= 4 and not {401, 402, 410} & set(ids)
    clean = set(texts) - toxic - {401, 402, 410}
    assert len(clean - set(ids)) <= 3 and max(ids.values()) == 1


def test_pipeline_packs_tokens(spark, tables):
    rows = corpus_pipeline.run(spark, tables[0])
    assert rows.count() > 0
