"""Ledgers, threads, profiles and boards against plain Python on the same rows."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.operators import stateful as S
from flowlens.operators import telemetry as T
from flowlens.operators.mail import mail_threads
from flowlens.plans import ingest, mail, points, rides_state
from flowlens.sources.cars import well_formed_cars
from flowlens.sources.trips import valid_trips
from flowlens.streaming import jobs as SJ
from flowlens.streaming.sources import read_table_stream
from flowlens.tables import read_table


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_shift_statement_matches_a_plain_scan(spark, sf01, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        trips = valid_trips(read_table(spark, sf01, "trip_lines"))
        micros = trips.select("license_id", F.unix_micros("dropoff_time"), F.unix_micros("pickup_time"), "file", "line_no", "total")
        want, start = {}, {}
        for lic, d, p, _, _, total in sorted(micros.collect()):
            if lic not in start or p - start[lic] > 20 * 3_600_000_000:
                start[lic] = p
            row = want.setdefault((lic, start[lic]), [0, d, 0, 0.0, 0])
            row[0] += 1
            row[1] = max(row[1], d)
            row[2] += d - p
            row[3] += total
            row[4] += p - start[lic] > 12 * 3_600_000_000
        got = S.shift_statement(trips).withColumn("at", F.unix_micros("shift_start")).withColumn("end", F.unix_micros("last_dropoff")).collect()
        assert len(got) == len(want) and sum(r.trips for r in got) == trips.count()
        for r in got:
            n, d, driven, total, bad = want[r.license_id, r.at]
            assert (r.trips, r.end, r.violations) == (n, d, bad)
            assert r.driving_minutes == pytest.approx(driven / 6e7) and r.total == pytest.approx(total)
        assert sum(r.violations for r in got) > 0
        shifted = S.working_time_monitor(trips).where("unix_micros(shift_end) - unix_micros(shift_start) <> 43200000000")
        assert shifted.isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_threads_join_replies_in_both_directions(spark):
    # Made-up mails: c answers b, b answers a; d answers an unknown mail; e stands alone and was delivered twice.
    rows = [("c", "2024-03", "x", "Re: 2", "b"), ("b", "2024-02", "Y <y>", "Re: 1", "a"), ("a", "2024-02", "<x>", "1", None),
            ("d", "2024-01", "z", "lost", "q"), ("f", "2024-05", "z", "lost too", "q"), ("e", "2024-04", "z", None, "null"), ("e", "2024-04", "z", None, "null")]
    got = {tuple(r) for r in mail_threads(spark.createDataFrame(rows, "message_id string, sent string, sender string, subject string, reply_to string")).collect()}
    assert got == {("a", "1", 3, 2, "2024-02", "2024-03"), ("d", "lost", 1, 1, "2024-01", "2024-01"),
                   ("f", "lost too", 1, 1, "2024-05", "2024-05"), ("e", None, 1, 1, "2024-04", "2024-04")}


def test_threads_hold_every_mail_once(spark, sf01):
    threads = mail.mail_threads(spark, sf01)
    assert threads.agg(F.sum("mails")).first()[0] == read_table(spark, sf01, "mails").select("message_id").distinct().count()


def test_cluster_profiles(spark, sf01):
    coords = {r.point_id: r.coords for r in read_table(spark, sf01, "crowd_points").collect()}
    members, cores = defaultdict(list), defaultdict(int)
    for r in points.crowd_clusters(spark, sf01).where("cluster <> 0").collect():
        members[r.cluster].append(coords[r.point_id])
        cores[r.cluster] += r.kind == "core"
    got = points.cluster_profiles(spark, sf01).collect()
    assert {r.cluster for r in got} == set(members) and got
    for r in got:
        at = np.array(members[r.cluster])
        assert (r.points, r.cores) == (len(at), cores[r.cluster])
        assert r.center == pytest.approx(at.mean(0)) and r.low == list(at.min(0)) and r.high == list(at.max(0))
        assert r.radius == pytest.approx(np.sqrt(((at - at.mean(0)) ** 2).sum(1)).max())


def test_rejected_and_accepted_payloads_add_up(spark, sf01):
    rejects = {r.feed: r["count"] for r in ingest.quarantine_rejects(spark, sf01).groupBy("feed").count().collect()}
    for name, job in (("employees", ingest.csv_envelopes_to_index), ("activity", ingest.json_envelopes_to_index),
                      ("users", ingest.avro_envelopes_to_index), ("alerts", ingest.decode_alerts)):
        assert rejects[name] == job(spark, sf01).where("error IS NOT NULL").count() > 0
    messages = read_table(spark, sf01, "car_messages")
    assert rejects["cars"] + well_formed_cars(messages).count() == messages.count()


def test_index_holds_the_newest_documents(spark, sf01):
    want, loose = {}, 0
    headers = "coalesce(try_cast(headers['timestamp'] as long), -1)"
    assert read_table(spark, sf01, "envelopes").where(f"{headers} > 0").count() > 0
    got = ingest.ingest_feeds_to_index(spark, sf01)
    keyed = got.where("doc_id IS NOT NULL")
    assert keyed.count() == keyed.select("index", "doc_type", "doc_id").distinct().count() > 0
    for job in (ingest.csv_envelopes_to_index, ingest.json_envelopes_to_index, ingest.avro_envelopes_to_index):
        for r in job(spark, sf01).where("error IS NULL").collect():
            if r["index"].strip() and r["index"] == r["index"].lower():
                want.setdefault((r["index"], r.doc_type, r.doc_id), set()).add(r.document)
                loose += r.doc_id is None
    assert got.where("doc_id IS NULL").count() == loose
    assert {(r["index"], r.doc_type, r.doc_id) for r in keyed.collect()} == {k for k in want if k[2] is not None}
    assert all(r.document in want[r["index"], r.doc_type, r.doc_id] for r in got.collect())


def test_board_and_quarantine_survive_restarts(spark, sf01, tmp_path):
    messages, envelopes = (read_table(spark, sf01, t) for t in ("car_messages", "envelopes"))
    folders = {n: str(tmp_path / n) for n in ("messages", "envelopes", "board", "rejects")}
    for part in range(2):
        for name, table in (("messages", messages), ("envelopes", envelopes)):
            key = "offset" if name == "messages" else "hash(body)"
            table.where(F.expr(f"pmod({key}, 2) = {part}")).coalesce(1).write.mode("append").parquet(folders[name])
        cars, bodies = (read_table_stream(spark, folders[n], max_files_per_trigger=1) for n in ("messages", "envelopes"))
        for query in (SJ.live_car_board(cars, str(tmp_path / "ck1"), folders["board"], {"availableNow": True}),
                      SJ.quarantine_rejects(bodies, cars, str(tmp_path / "ck2"), folders["rejects"], {"availableNow": True})):
            query.awaitTermination()
    board = SJ.read_board(spark.read.parquet(folders["board"]))
    exact = ["car_id", "readings", "max_speed", "last_ts", "last_speed", "last_acceleration"]
    want = T.car_board(well_formed_cars(messages))
    assert board.columns == want.columns
    assert board.select(exact).exceptAll(want.select(exact)).isEmpty() and board.count() == want.count()
    stored = spark.read.parquet(folders["rejects"]).groupBy("feed").count()
    assert {tuple(r) for r in stored.collect()} == {tuple(r) for r in ingest.quarantine_rejects(spark, sf01).groupBy("feed").count().collect()}


def test_ledger_holds_every_ride_once(spark, sf01):
    ledger = rides_state.ride_ledger(spark, sf01)
    ids = read_table(spark, sf01, "ride_events").select("ride_id").union(read_table(spark, sf01, "ride_fares").select("ride_id")).distinct()
    assert ledger.count() == ids.count() == ledger.select("ride_id").distinct().count()
