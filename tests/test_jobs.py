"""Jobs without reference SQL, checked against brute force or exact round trips."""

import json
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from airsentinel.functions.columns import device_key, event_time
from airsentinel.functions.positions import global_position
from airsentinel.operators import monitor, readings as R
from airsentinel.plans import batch
from airsentinel.schema import SOURCE_COLUMNS, SOURCE_JSON_NAMES


def test_global_position_matches_a_sort(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).distinct()
    got = global_position(df.repartition(7), ["k"], partitions=5).select("k", "x").toPandas()
    got = got.sort_values("k").reset_index(drop=True)
    assert got["x"].tolist() == list(range(len(got)))


@pytest.mark.parametrize("n,kept", [(500, 500), (501, 501), (502, 501)])
def test_chart_tail_keeps_501(spark, n, kept):
    rows = spark.range(n).select(
        F.col("id").alias("offset"), F.lit(0).alias("partition"), F.lit("t").alias("topic"),
        F.lit("d").alias("device_id"), F.lit(0.01).alias("measurement"), F.lit(0.0).alias("prediction"),
        F.lit(0.0).alias("error"), F.when(F.col("id") == 0, 0.9).otherwise(0.7).alias("anomaly"))
    assert dict(monitor.recent_readings(rows).dtypes)["x"] == "bigint"
    assert dict(monitor.recent_anomalies(rows).dtypes)["x"] == "bigint"
    tail = monitor.recent_readings(rows).toPandas()
    assert len(tail) == kept and tail["x"].max() == n - 1 and tail["x"].min() == n - kept
    flagged = monitor.recent_anomalies(rows).toPandas()
    assert len(flagged) == kept and (n <= 501) == (0 in flagged["offset"].tolist())


def test_threshold_is_inclusive(spark):
    rows = spark.createDataFrame([(1, "d", 0.01, 0.675), (2, "d", 0.01, 0.7), (3, "d", 0.01, 0.725)],
                                 "offset long, device_id string, measurement double, anomaly double")
    assert sorted(r.offset for r in monitor.flag_anomalies(rows).collect()) == [2, 3]


def test_decode_then_encode_round_trip(spark, data_root):
    tables = f"{data_root}/sf0.001"
    readings = spark.read.parquet(f"{tables}/readings.parquet")
    encoded = batch.encode_messages(spark, tables).toPandas()
    source = readings.toPandas().set_index("seq")
    for _, m in encoded.iterrows():
        value = json.loads(m["value"])
        row = source.loc[m["seq"]]
        assert [value[j] for j in SOURCE_JSON_NAMES] == [None if pd.isna(row[c]) else row[c] for c in SOURCE_COLUMNS]
        assert value["prediction"] == 0.0 and value["predictionNext"] == 0.0


def test_decode_messages_matches_python_json(spark, data_root):
    tables = f"{data_root}/odd"
    raw = pd.read_parquet(f"{tables}/raw_messages.parquet")
    expected = {}
    for _, m in raw.iterrows():
        try:
            v = json.loads(m["value"].decode()) if m["value"] else None
        except (ValueError, UnicodeDecodeError):
            v = None
        if isinstance(v, dict):
            expected[(m["topic"], m["partition"], m["offset"])] = v
    got = batch.decode_messages(spark, tables).toPandas()
    assert len(got) == len(expected)
    for _, r in got.iterrows():
        v = expected[(r["topic"], r["partition"], r["offset"])]
        assert r["state_code"] == v.get("stateCode") and r["poc"] == v.get("poc")
        assert r["prediction_next"] == float(v.get("predictionNext", 0.0))


def test_quantiles_within_rank_error(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = batch.measurement_range_by_device(spark, tables).toPandas().set_index("device_id")
    vals = batch.score_with_model(spark, tables).select("device_id", "measurement").toPandas()
    for device, g in vals.groupby("device_id"):
        xs = sorted(g["measurement"])
        n = len(xs)
        assert got.loc[device, "n"] == n
        for q, col in [(0.01, "p01"), (0.5, "p50"), (0.99, "p99")]:
            v = got.loc[device, col]
            assert sum(x < v for x in xs) <= q * n + 0.01 * n
            assert sum(x <= v for x in xs) >= q * n - 0.01 * n


def test_active_devices_within_five_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.day: r.devices for r in batch.approx_active_devices(spark, tables).collect()}
    dec = batch.decode_messages(spark, tables)
    truth = (dec.withColumn("t", event_time("date_gmt", "time_gmt")).filter(F.col("t").isNotNull())
             .groupBy(F.to_date("t").alias("day"))
             .agg(F.countDistinct(device_key()).alias("n")).collect())
    assert len(truth) == len(got)
    for r in truth:
        assert abs(got[r.day] - r.n) <= 0.05 * r.n


def test_device_tail_recency(spark):
    rows = spark.createDataFrame([(o, 0, "t", "a" if o % 3 else "b", 0.0, float(o % 2)) for o in range(1200)],
                                 "offset long, partition int, topic string, device_id string, "
                                 "measurement double, anomaly double")
    got = monitor.recent_readings_by_device(rows, size=501).toPandas()
    counts = Counter(got["device_id"])
    assert counts == {"a": 501, "b": 400}
    last_a = got[(got.device_id == "a") & (got.recency == 1)]["offset"].item()
    assert last_a == 1199 and math.isclose(got["recency"].max(), 501)


def test_published_messages_keep_their_order_in_each_partition(spark, data_root, scratch):
    from airsentinel.plans.publish import published
    from airsentinel.sources.messages import to_raw_topic

    readings = spark.read.parquet(f"{data_root}/sf0.001/readings.parquet")
    messages = to_raw_topic(readings).select("seq", "key", "value", "topic", "partition")
    out = published(messages.repartition(5), f"{scratch}/messages", ["seq"])
    assert out.dtypes == messages.dtypes
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, messages.collect()))
    stored = (out.select("partition", "seq", F.input_file_name().alias("file"),
                         F.monotonically_increasing_id().alias("row")).toPandas())
    stored = stored.sort_values(["partition", "file", "row"])
    assert all(s.is_monotonic_increasing for _, s in stored.groupby("partition")["seq"])


def test_chart_tail_follows_offsets_whatever_order_files_arrive_in(spark, data_root, scratch):
    from airsentinel.schema import ENRICHED_TOPIC
    from airsentinel.streaming import jobs
    from airsentinel.streaming.sources import read_message_stream

    messages = spark.read.parquet(f"{data_root}/sf0.001/enriched_messages.parquet")
    half = messages.approxQuantile("offset", [0.5], 0.0)[0]
    tails = []
    for name, parts in {"whole": [F.lit(True)], "late": [F.col("offset") > half, F.col("offset") <= half]}.items():
        for k, part in enumerate(parts):
            messages.where(part).coalesce(1).write.parquet(f"{scratch}/{name}/landing/drop-{k}")
            source = read_message_stream(spark, f"{scratch}/{name}/landing/drop-*/*.parquet", ENRICHED_TOPIC)
            jobs.start_chart_tail(source, f"{scratch}/{name}/table", f"{scratch}/{name}/checkpoint",
                                  trigger={"availableNow": True}).awaitTermination()
        rows = jobs.read_chart_tail(spark, f"{scratch}/{name}/table").collect()
        tails.append(sorted((r.series, r.x, str(r.y)) for r in rows))
    assert tails[0] and tails[0] == tails[1]


def _plan_lines(df, operator):
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    return [line for line in plan.splitlines() if line.lstrip(" :+-").startswith(operator)]


def test_last_value_scoring_sorts_only_what_it_returns(spark, tmp_path):
    rows = [tuple([i] + ["2014-01-01" if c == "date_gmt" else "01:00" if c == "time_gmt" else "0.5" for c in SOURCE_COLUMNS])
            for i in range(3)]     # readings made up for the test
    spark.createDataFrame(rows, ["seq", *SOURCE_COLUMNS]).write.parquet(f"{tmp_path}/readings.parquet")
    scored = batch.score_with_model(spark, str(tmp_path))
    assert scored.count() == 3
    staged = _plan_lines(scored, "MapInArrow")
    assert staged and not any("method_name" in line for line in staged)


def test_repeated_readings_tells_fields_apart_and_groups_without_their_texts(spark):
    blank = dict.fromkeys(SOURCE_COLUMNS)
    rows = [blank, {**blank, "datum": ""}, {**blank, "datum": "-"}, {**blank, "datum": "ab", "mdl": "c"},
            {**blank, "datum": "a", "mdl": "bc"}, blank, {**blank, "datum": "a", "mdl": "bc"}]     # made up for the test
    schema = ", ".join(["seq long", *(f"{c} string" for c in SOURCE_COLUMNS)])
    readings = spark.createDataFrame([(i, *(r[c] for c in SOURCE_COLUMNS)) for i, r in enumerate(rows)], schema)
    found = R.repeated_readings(readings)
    assert sorted(found.collect()) == [(0, "null-null-null-null-null", 2), (4, "null-null-null-null-null", 2)]
    groups = _plan_lines(found, "Aggregate")
    assert groups and not any("method_name" in line for line in groups)


def test_readings_are_sent_to_their_groups_before_grouping(spark, capsys):
    # Made-up readings: three equal ones, then two that differ from them in one field.
    rows = spark.range(5).select(F.col("id").alias("seq"), *(F.lit("1").alias(c) for c in SOURCE_COLUMNS)).withColumn(
        "qualifier", F.when(F.col("seq") > 2, F.col("seq").cast("string")))
    found = R.repeated_readings(rows).collect()
    assert [(r.first_seq, r.copies) for r in found] == [(0, 3)]
    capsys.readouterr()
    R.repeated_readings(rows).explain()
    plan = capsys.readouterr().out
    assert plan.rindex("Aggregate") < plan.index("Exchange")
