"""Streams on the raw topics with stops in between. All messages are made up for the tests."""

import datetime as dt
import json
from collections import defaultdict

from airsentinel.model.base import ModelSpec
from airsentinel.operators.topics import rebuild_topic
from airsentinel.schema import ENRICHED_TOPIC, MESSAGE_SCHEMA, SOURCE_JSON_NAMES
from airsentinel.sources.messages import decode_messages
from airsentinel.streaming import silence
from airsentinel.streaming.jobs import start_enriched_topic
from airsentinel.streaming.sources import read_message_stream

START = dt.datetime(2016, 3, 26, 23, 0)  # summer time begins that night in some zones
NOW = {"availableNow": True}


def message(device, hours, offset, value="0.04", partition=0, micros=0):
    fields = dict.fromkeys(SOURCE_JSON_NAMES, "x") | {
        "poc": device, "dateGMT": "2016-03-27", "timeGMT": f"{offset % 24}:00", "sampleMeasurement": value, "datum": None}
    return (b"old/key", json.dumps(fields | {"anomaly": 0.9, "other": 1}).encode(), "airq.raw.v1", partition, offset,
            START + dt.timedelta(hours=hours, microseconds=micros))


def deliver(spark, rows, folder):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_silences_are_reported_while_they_last(spark, scratch, monkeypatch):
    monkeypatch.setattr(silence, "SNAPSHOT_EVERY", 2)
    landing, table = f"{scratch}/landing", f"{scratch}/table"

    def after(rows):
        deliver(spark, rows, landing)
        run(silence.watch_silences(read_message_stream(spark, landing), table, f"{scratch}/checkpoint", trigger=NOW))
        at = lambda t: t and (t - START).total_seconds() / 3600
        return sorted((r.device_id[-1], at(r.last_seen), at(r.back_at)) for r in silence.read_silences(spark, table).collect())

    junk = (None, b"[1]", "airq.raw.v1", 0, 99, START + dt.timedelta(hours=30))
    assert after([message("a", 0, 0), message("b", 5, 1, value="bad"), message("c", 0, 2), message("c", 24, 3)]) == []
    assert after([junk]) == [("a", 0, None), ("b", 5, None)]
    assert after([message("a", 31, 4), message("b", 29, 5)]) == [("a", 0, 31)]  # b's message came late, a is back
    assert after([message("c", 48, 6, micros=1)]) == [("a", 0, 31), ("c", 24, 48 + 1 / 3.6e9)]
    assert after([message("a", 0, 0)]) == [("a", 0, 31), ("c", 24, 48 + 1 / 3.6e9)]


def test_enriched_topic_keeps_order_over_restarts(spark, scratch):
    landing, table, spec = f"{scratch}/landing", f"{scratch}/topic", ModelSpec(kind="last_value")
    sent = [message("ab"[n % 2], n, n, value=f"0.0{n % 9}", partition=n % 2) for n in range(24)]
    for part in (sent[:9], [(None, b"{", "airq.raw.v1", 0, 50, START)], sent[9:10], sent[10:]):
        deliver(spark, part[::-1], landing)
        run(start_enriched_topic(read_message_stream(spark, landing), table, f"{scratch}/checkpoint", spec, NOW))
    rows = spark.read.parquet(table).orderBy("offset").collect()
    assert [r.offset for r in rows] == list(range(24)) and {r.partition for r in rows} == {0}
    assert [r.source_offset for r in rows] == list(range(24))
    last = defaultdict(float)
    for r in rows:
        value = json.loads(r.value)
        assert len(value) == 28 and value["datum"] is None and r.key.decode() == f"x-x-x-x-{value['poc']}"
        assert value["prediction"] == last[r.key]  # the value before, also when the job stopped in between
        last[r.key] = value["predictionNext"]
        assert value["predictionNext"] == float(value["sampleMeasurement"])

    read = decode_messages(read_message_stream(spark, f"{table}/batch_id=*", ENRICHED_TOPIC))
    run(read.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/reader").trigger(**NOW).start(f"{scratch}/read"))
    decoded = spark.read.parquet(f"{scratch}/read").orderBy("offset").collect()
    assert [(r.poc, r.prediction_next) for r in decoded] == [
        ("ab"[n % 2], float(f"0.0{n % 9}")) for n in range(24)]


def test_rebuilt_topic_has_no_gaps_whatever_is_numbered_together(spark):
    rows = [message(f"{n % 7}", n % 50, n, partition=n % 3, micros=n) for n in range(200)]
    rows += [(None, rows[n][1], "airq.raw.backfill", 0, n, rows[n][5] + dt.timedelta(hours=n - 5)) for n in range(0, 40, 2)]
    messages = spark.createDataFrame([*rows, (None, None, "airq.raw.v1", 0, 999, START)], MESSAGE_SCHEMA)
    results = []
    for width in (1_000_000, 3_600_000_000, 10**15):
        kept, unreadable = rebuild_topic(messages, numbered_together=width)
        results.append(sorted((r.partition, r.offset, r.timestamp, r.old_topic, r.old_offset) for r in kept.collect()))
        assert [r.offset for r in unreadable.collect()] == [999]
    assert results[0] == results[1] == results[2] and len(results[0]) == len({r[1] for r in rows})
    for partition in {r[0] for r in results[0]}:
        times = [r[1:3] for r in results[0] if r[0] == partition]
        assert [offset for offset, _ in times] == list(range(len(times))) and times == sorted(times, key=lambda t: t[1])
