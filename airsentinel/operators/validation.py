"""Model inputs and validation of readings and messages.

A reading is valid when its GMT date and time form a real time of the model's shape and
its measurement is a finite number. Invalid rows are set aside with a reason instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsentinel.functions.columns import device_key, event_time, measurement
from airsentinel.sources.messages import parse_payload, payload_columns, payload_device_key
from airsentinel.schema import SOURCE_COLUMNS


def with_model_inputs(readings: DataFrame) -> DataFrame:
    """Add device_id, event_time (null when malformed) and measurement (null when bad)."""
    return (readings
            .withColumn("device_id", device_key())
            .withColumn("event_time", event_time("date_gmt", "time_gmt"))
            .withColumn("measurement", measurement("sample_measurement")))


def model_inputs(readings: DataFrame) -> DataFrame:
    """seq, device_id, event_time and measurement of every reading."""
    return with_model_inputs(readings).select("seq", "device_id", "event_time", "measurement")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Readings with a real model time and a finite measurement, with the model inputs."""
    return (with_model_inputs(readings)
            .filter(F.col("event_time").isNotNull() & F.col("measurement").isNotNull()))


def message_reason() -> F.Column:
    """First failing rule of a parsed message (see `parse_payload`), or 'ok'."""
    p = F.col("_p")
    return (
        F.when(F.col("value").isNull() | (F.length(F.col("value")) == 0), F.lit("no_value"))
        .when(~F.col("_is_object"), F.lit("bad_json"))
        .when(event_time(p.getField("dateGMT"), p.getField("timeGMT")).isNull(), F.lit("bad_time"))
        .when(measurement(p.getField("sampleMeasurement")).isNull(), F.lit("bad_measurement"))
        .otherwise(F.lit("ok"))
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Messages with `reason` ('ok' when valid), device_id, event_time, measurement and the
    decoded fields. Decoded fields are null for values that are not JSON objects."""
    p = F.col("_p")
    return (
        parse_payload(messages)
        .withColumn("reason", message_reason())
        .withColumn("device_id", payload_device_key())
        .withColumn("event_time", event_time(p.getField("dateGMT"), p.getField("timeGMT")))
        .withColumn("measurement", measurement(p.getField("sampleMeasurement")))
    )


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid readings, rejects) of raw messages.

    Valid readings carry topic, partition, offset, timestamp, the message key as text,
    device_id (from the payload; the key is not trusted), event_time, measurement, the
    24 source fields and the four scores. Rejects carry topic, partition, offset and reason.
    """
    classified = classify_messages(messages)
    valid = classified.filter(F.col("reason") == "ok").select(
        "topic", "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"),
        "device_id", "event_time", "measurement", *payload_columns())
    rejects = classified.filter(F.col("reason") != "ok").select(
        "topic", "partition", "offset", "reason")
    return valid, rejects


def reject_summary(messages: DataFrame) -> DataFrame:
    """Messages per topic and validation outcome (redelivered copies counted)."""
    return (classify_messages(messages)
            .groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("messages")))


__all__ = ["SOURCE_COLUMNS", "with_model_inputs", "model_inputs", "valid_readings",
           "classify_messages", "split_messages", "reject_summary"]
