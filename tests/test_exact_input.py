"""Input at the edges of its formats, and numbering of rows that the sort key doesn't tell apart."""

import pytest
from pyspark.sql import functions as F

from flowlens.sources.envelopes import _json_problem as json_problem_of
from flowlens.sources.envelopes import deep_json_problem
from flowlens.functions.text import tokenize
from flowlens.operators.mail import mail_count
from flowlens.operators.numbering import number_rows
from flowlens.sources.common import INTEGER_TEXT, decimal_number, utc_timestamp
from flowlens.sources.delimited import read_edges, write_delimited
from flowlens.sources.envelopes import json_to_documents


def test_numbers_fit_the_rows_they_were_counted_for(spark):
    # Far more rows than a range partitioner samples, with columns that aren't part of the key.
    rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.col("id").alias("other"), F.lit("x" * 20).alias("text"))
    got = number_rows(rows, [F.col("k")], "n", partitions=13)
    in_order = got.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first()
    assert tuple(in_order) == (1, 1_000_000, 1_000_000)
    after = got.select("n", "k").join(got.select((F.col("n") - 1).alias("n"), F.col("k").alias("next")), "n")
    assert after.where("next < k").isEmpty()


def test_patterns_reject_a_final_line_break(spark):
    row = spark.range(1).select(F.lit("12\n").rlike(INTEGER_TEXT).alias("a"), tokenize(F.lit("good bad  worse\u0085")).alias("t"),
                                utc_timestamp(F.lit("2026-03-08 02:30:00\n")).alias("u")).first()
    assert not row.a and row.u is None and row.t == ["good"]


def test_decimal_numbers(spark):
    texts = ["12.5", "-3", ".5", "1e3", "12.5d", "7f", "NaN", "Infinity", " 1", ""]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(decimal_number(F.col("t"))).collect()]
    assert got == [12.5, -3.0, 0.5, 1000.0] + [None] * 6


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_utc_times_in_any_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        # 02:30 doesn't exist in New York on this day.
        seconds = spark.range(1).select(F.unix_seconds(utc_timestamp(F.lit("2026-03-08 02:30:00")))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seconds == 1_772_937_000


def test_edges_round_trip(spark, tmp_path):
    edges = [('"q"', "", 1.5), ("a b", "é", 2.0)]
    write_delimited(spark.createDataFrame(edges, "src string, dst string, weight double"), str(tmp_path / "edges"), sep="\t")
    assert sorted(map(tuple, read_edges(spark, str(tmp_path / "edges")).collect())) == sorted(edges)


def test_null_fields_keep_their_place(spark, tmp_path):
    write_delimited(spark.createDataFrame([("a", None, 3)], "x string, y string, z int"), str(tmp_path / "rows"))
    assert spark.read.text(str(tmp_path / "rows")).first()[0] == "a,,3"


def test_deep_and_long_json(spark):
    bodies = [b"[" * 100_000 + b"]" * 100_000, b"1" * 5000]
    rows = json_to_documents(spark.createDataFrame([({}, b) for b in bodies], "headers map<string,string>, body binary")).collect()
    long, deep = sorted(rows, key=lambda r: len(r.body))
    assert deep.error is None and len(deep.document) == 200_000 and long.error is None and len(long.document) == 5000


def test_mail_count_reads_no_bodies(spark, sf01):
    plan = mail_count(spark.read.parquet(f"{sf01}/mails.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "body" not in plan


def test_json_of_any_depth_is_accepted():
    deep = "[" * 50_000 + '{"a": ' * 50_000 + "1" + "}" * 50_000 + "]" * 50_000
    assert json_problem_of(deep) is None and json_problem_of(deep[:-1]) and json_problem_of(deep + "]")
    texts = ['{"a": [1, -2.5e3, "x\\n\\u00e9", true, null], "b": {}}', "[]", " [ ] ", "1", '"a"', "", " ", "[1,]", "[,1]", '{"a"}', '{"a":}', '{"a":1,}', '{1:2}', "[1 2]",
             "01", "1.", "+1", "tru", "[}", "{]", '"a\nb"', '"\\x"', "1 2", "]", ",", '{"a":1 "b":2}', "-", "[[1],[2]]", "NaN", '{"a":{"b":[{}]}}']
    for text in texts:
        assert (deep_json_problem(text) is None) == (json_problem_of(text) is None), text
