"""Per-device scoring over tables and streams: order, independence, restarts."""

import datetime as dt
import json
import random

from airsentinel.model.base import ModelSpec
from airsentinel.operators.validation import split_messages
from airsentinel.plans.streams import run_detector
from airsentinel.schema import MESSAGE_SCHEMA, SOURCE_JSON_NAMES
from airsentinel.streaming.sources import read_message_stream

SCORES = ["prediction", "error", "anomaly", "prediction_next"]


def _messages(n_per_device=40, devices=("06-031-0047-60101-1", "19-077-0100-60101-1", "48-006-0025-60101-2")):
    """Raw-topic messages made up for the test: hourly ozone readings of a few devices, a
    few broken values, a redelivered copy, shuffled storage order."""
    rows, offset = [], 0
    start = dt.datetime(2015, 12, 30, 20, 0)
    rng = random.Random(7)
    for i in range(n_per_device):
        for d in devices:
            codes = d.split("-")
            payload = dict(zip(SOURCE_JSON_NAMES, codes + [""] * 19))
            t = start + dt.timedelta(hours=i)
            payload.update(dateGMT=t.strftime("%Y-%m-%d"), timeGMT=t.strftime("%H:%M"),
                           sampleMeasurement=f"{rng.choice([0.01, 0.04, 0.07, 0.09]):.3f}",
                           prediction=0.0, error=0.0, anomaly=0.0, predictionNext=0.0)
            value = json.dumps(payload)
            if i == 5 and d == devices[0]:
                value = value[:40]                      # truncated
            if i == 6 and d == devices[1]:
                payload["sampleMeasurement"] = "NaN"
                value = json.dumps(payload)
            rows.append((d.encode(), value.encode(), "airq.raw.v1", 0, offset,
                         dt.datetime(2016, 1, 1) + dt.timedelta(seconds=offset)))
            offset += 1
    rows.append((rows[10][0], rows[10][1], "airq.raw.v1", 0, offset,
                 dt.datetime(2016, 1, 1) + dt.timedelta(seconds=offset)))
    rng.shuffle(rows)
    return rows


def _valid(spark, rows):
    valid, _ = split_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    return valid.select("topic", "partition", "offset", "timestamp", "device_id", "event_time", "measurement")


def test_last_value_stream_restart_equals_one_run(spark, scratch):
    rows = sorted(_messages(), key=lambda r: r[5])
    spec = ModelSpec(kind="last_value")
    single = f"{scratch}/single"
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{single}/landing/drop-0")
    one = run_detector(spark, read_message_stream(spark, f"{single}/landing/drop-*/*.parquet"),
                       f"{single}/detector", spec)
    half = len(rows) // 2
    twice = f"{scratch}/twice"
    for k, part in enumerate([rows[:half], rows[half:]]):
        spark.createDataFrame(part, MESSAGE_SCHEMA).write.parquet(f"{twice}/landing/drop-{k}")
        two = run_detector(spark, read_message_stream(spark, f"{twice}/landing/drop-*/*.parquet"),
                           f"{twice}/detector", spec)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


def test_file_bound_splits_a_backlog_and_the_report_counts_every_batch(spark, scratch):
    from airsentinel.streaming import jobs

    rows = sorted(_messages(), key=lambda r: r[5])
    cut = [0, len(rows) // 3, 2 * len(rows) // 3, len(rows)]
    landing = f"{scratch}/landing"
    for k in range(3):
        (spark.createDataFrame(rows[cut[k]:cut[k + 1]], MESSAGE_SCHEMA).coalesce(1)
         .write.parquet(f"{landing}/drop-{k}"))
    source = read_message_stream(spark, f"{landing}/drop-*/*.parquet", options={"maxFilesPerTrigger": "1"})
    query = jobs.start_detector(source, f"{scratch}/scored", f"{scratch}/checkpoint",
                                ModelSpec(kind="last_value"), trigger={"availableNow": True})
    query.awaitTermination()
    report = jobs.batch_report(spark, [query]).orderBy("batch_id").collect()
    assert [r.rows for r in report] == [cut[k + 1] - cut[k] for k in range(3)]
    assert report[-1].devices_in_state == 3
    assert all(r.duration_ms > 0 and r.run == 0 for r in report)
