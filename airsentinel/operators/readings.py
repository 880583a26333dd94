"""Jobs over stored readings: keys, routing, encodings, inventory and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsentinel.functions.columns import device_key, route_partition
from airsentinel.functions.encoding import (
    MEASUREMENT_MAX,
    MEASUREMENT_MIN,
    MEASUREMENT_WIDTH,
    RESOLUTION,
    feature_bits,
    measurement_bits,
    measurement_bucket,
    season_bits,
    season_centre,
)
from airsentinel.functions.sequences import BLOCK_SIZE, device_sequence, running_max_before
from airsentinel.operators.validation import valid_readings, with_model_inputs
from airsentinel.schema import RAW_PARTITIONS, SOURCE_COLUMNS


def key_by_device(readings: DataFrame) -> DataFrame:
    """seq and the device key built from the payload's five codes."""
    return readings.select("seq", device_key().alias("device_id"))


def route_by_device(readings: DataFrame, partitions: int = RAW_PARTITIONS) -> DataFrame:
    """One row per device: its pinned topic partition and its number of readings.

    Rows are counted per device first (a partial aggregate before the shuffle), so the
    hash is computed once per device, not once per reading.
    """
    counts = readings.groupBy(device_key().alias("device_id")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("device_id", route_partition(F.col("device_id"), partitions).alias("partition"),
                         "rows")


def encode_measurement(readings: DataFrame, low: float = MEASUREMENT_MIN, high: float = MEASUREMENT_MAX,
                       resolution: float = RESOLUTION, width: int = MEASUREMENT_WIDTH) -> DataFrame:
    """Bucket and set bits of each valid reading's measurement: buckets of `resolution` between
    `low` and `high`, `width` bits from the bucket on."""
    v = valid_readings(readings).withColumn("bucket", measurement_bucket(F.col("measurement"), low, high, resolution))
    return v.select("seq", "bucket", measurement_bits(F.col("bucket"), width).alias("bits"))


def encode_season(readings: DataFrame) -> DataFrame:
    """Season ring centre and set bits of each valid reading's day of year."""
    v = valid_readings(readings).withColumn("centre", season_centre(F.col("event_time")))
    return v.select("seq", "centre", season_bits(F.col("centre")).alias("bits"))


def encode_features(readings: DataFrame) -> DataFrame:
    """The model's input pattern of each valid reading: 82 set bits of 275."""
    v = valid_readings(readings)
    return v.select("seq", feature_bits(season_centre(F.col("event_time")),
                                        measurement_bucket(F.col("measurement"))).alias("bits"))


def anomaly_score(readings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Raw anomaly score |A - P| / |A| with stand-in sets.

    A is the reading's input pattern and P the pattern of the device's previous valid
    reading by seq (empty for its first). This checks the score's arithmetic and the
    per-device ordering the model relies on, independently of learning.
    """
    v = valid_readings(readings).withColumn(
        "_a", feature_bits(season_centre(F.col("event_time")), measurement_bucket(F.col("measurement"))))
    v = device_sequence(v, "device_id", ["seq"], {"_prev": ("_a", 1)}, block_size=block_size)
    prev = F.coalesce(F.col("_prev"), F.array().cast("array<int>"))
    return v.select(
        "seq", "device_id",
        F.when(F.size("_a") == 0, F.lit(0.0))
        .otherwise(F.size(F.array_except("_a", prev)) / F.size("_a")).alias("anomaly_raw"))


def device_inventory(readings: DataFrame) -> DataFrame:
    """Per device: all rows, valid rows, seq range (all rows) and time range (valid rows)."""
    m = with_model_inputs(readings)
    valid = F.col("event_time").isNotNull() & F.col("measurement").isNotNull()
    return m.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min(F.when(valid, F.col("event_time"))).alias("first_time"),
        F.max(F.when(valid, F.col("event_time"))).alias("last_time"))


def encoder_range_coverage(readings: DataFrame, lo: float = MEASUREMENT_MIN,
                           hi: float = MEASUREMENT_MAX) -> DataFrame:
    """Per parameter: valid rows, and how many fall below or above the encoder range."""
    v = valid_readings(readings)
    return v.groupBy("parameter_code").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.count(F.when(F.col("measurement") < lo, 1)).alias("below"),
        F.count(F.when(F.col("measurement") > hi, 1)).alias("above"))


def daily_device_stats(readings: DataFrame) -> DataFrame:
    """Per device and GMT day: count, min, max and mean of valid measurements."""
    v = valid_readings(readings).withColumn("day", F.to_date("event_time"))
    return v.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("measurement").alias("min_value"),
        F.max("measurement").alias("max_value"),
        F.avg("measurement").alias("mean_value"))


def out_of_order_readings(readings: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Valid readings older than the newest valid reading of the device that arrived before."""
    v = valid_readings(readings).select("seq", "device_id", "event_time")
    return (running_max_before(v, "device_id", "seq", "event_time", "prior_max_time", block_size)
            .filter(F.col("event_time") < F.col("prior_max_time"))
            .select("seq", "device_id", "event_time", "prior_max_time"))


def repeated_readings(readings: DataFrame) -> DataFrame:
    """Groups of readings equal in all 24 source fields (null equal to null).

    Nearly every reading is a group of its own, so the groups are kept by a SHA-256 digest of
    the fields, each written with its length: that takes a fraction of the memory of their texts.
    For the same reason readings are sent to their groups first: to group those of each part of a
    file beforehand would hold all of them in memory and save next to nothing.
    """
    fields = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in SOURCE_COLUMNS]
    return (readings.select(F.unhex(F.sha2(F.concat(*fields), 256)).alias("_digest"), device_key().alias("device_id"), "seq")
            .repartition("_digest").groupBy("_digest", "device_id")
            .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("first_seq", "device_id", "copies"))


def measurement_range_by_device(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per device: exact valid count and approximate 1st, 50th and 99th percentiles.

    percentile_approx keeps a mergeable sketch per device, built before the shuffle, with
    a rank error of about 1/accuracy of the count.
    """
    v = valid_readings(readings)
    q = F.percentile_approx("measurement", [0.01, 0.5, 0.99], accuracy)
    return (v.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("device_id", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p99")))
