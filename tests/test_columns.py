"""Column expressions: routing hash, model time, measurement parsing and encodings."""

import datetime as dt

from pyspark.sql import functions as F

from airsentinel.functions.columns import event_time, java_string_hash, measurement, route_partition
from airsentinel.functions.encoding import device_bucket, measurement_bits, measurement_bucket, season_bits, season_centre


def test_java_string_hash_and_partition(spark):
    cases = [("10-001-0002-44201-1", 806084950, 0), ("10-001-0002-44201-2", 806084951, 1),
             ("10-003-1007-44201-1", -523287304, 4), ("polygenelubricants", -2147483648, 8),
             ("", 0, 0)]
    df = spark.createDataFrame([(k,) for k, _, _ in cases], ["k"])
    got = df.select("k", java_string_hash("k").alias("h"), route_partition("k").alias("p")).collect()
    assert {(r.k, r.h, r.p) for r in got} == set(cases)


def test_java_string_hash_beyond_basic_plane(spark):
    text = "a\U0001F600é"
    expected = 0
    units = []
    for ch in text:
        cp = ord(ch)
        if cp >= 0x10000:
            units += [0xD800 + ((cp - 0x10000) >> 10), 0xDC00 + ((cp - 0x10000) & 0x3FF)]
        else:
            units.append(cp)
    for u in units:
        expected = (expected * 31 + u) & 0xFFFFFFFF
    expected = expected - (1 << 32) if expected >= (1 << 31) else expected
    got = spark.createDataFrame([(text,)], ["k"]).select(java_string_hash("k")).first()[0]
    assert got == expected


def test_event_time_shape_and_calendar(spark):
    rows = [("2014-01-01", "05:00", dt.datetime(2014, 1, 1, 5, 0)),
            ("2014-1-2", "3:4", dt.datetime(2014, 1, 2, 3, 4)),
            ("2014-03-09", "02:30", dt.datetime(2014, 3, 9, 2, 30)),  # a New York clock-change gap
            ("2014-02-30", "01:00", None), ("2014-01-01", "24:00", None),
            ("14-01-01", "01:00", None), ("2014/01/01", "01:00", None),
            ("2014-01-01", "", None), (None, "01:00", None), ("2014-01-01", "1:60", None)]
    df = spark.createDataFrame([(d, t) for d, t, _ in rows], "d string, t string")
    got = [r[0] for r in df.select(event_time("d", "t")).collect()]
    assert got == [e for _, _, e in rows]


def test_event_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2014-03-09", "02:30")], "d string, t string")
        assert df.select(event_time("d", "t")).first()[0] == dt.datetime(2014, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_measurement_parsing(spark):
    rows = [("0.016", 0.016), (" 0.020 ", 0.02), ("-1.5", -1.5), ("1e-3", 0.001), (".5", 0.5),
            ("NaN", None), ("Infinity", None), ("1e999", None), ("", None), (None, None),
            ("n/a", None), ("0x10", None), ("1.2.3", None)]
    df = spark.createDataFrame([(s,) for s, _ in rows], "s string")
    got = [r[0] for r in df.select(measurement("s")).collect()]
    assert got == [e for _, e in rows]


def test_measurement_buckets(spark):
    df = spark.createDataFrame([(-0.01,), (0.0,), (0.016,), (0.1,), (0.5,), (0.0215,)], "x double")
    got = [r[0] for r in df.select(measurement_bucket(F.col("x"))).collect()]
    assert got == [0, 0, 16, 100, 100, 22]
    bits = df.select(measurement_bits(measurement_bucket(F.col("x")))).first()[0]
    assert bits == list(range(0, 51))


def test_season_ring_wraps(spark):
    df = spark.createDataFrame([(dt.datetime(2016, 1, 1),), (dt.datetime(2016, 12, 31),)], "t timestamp_ntz")
    rows = df.select(season_centre(F.col("t")).alias("c"),
                     season_bits(season_centre(F.col("t"))).alias("b")).collect()
    assert [r.c for r in rows] == [0, 123]
    first, last = set(rows[0].b), set(rows[1].b)
    assert len(first) == len(last) == 31 and len(first & last) == 30


def test_device_buckets_follow_the_range_of_their_parameter(spark):
    df = spark.createDataFrame([("1-2-3-44201-1", 0.05), ("1-2-3-62101-1", 0.05), ("1-2-3-62101-1", 25.0),
                                ("1-2-3-62101-1", 80.0), ("user", 0.02)], "d string, x double")
    got = [r[0] for r in df.select(device_bucket(F.col("x"), F.col("d"), [("62101", 0.0, 50.0)])).collect()]
    assert got == [50, 0, 50, 100, 20]
