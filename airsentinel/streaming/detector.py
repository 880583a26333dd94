"""The streaming anomaly detector.

raw messages -> decode and validate -> key by device (from the payload) -> one model per
device in Spark's state store -> scored readings -> enriched topic or table.

The per-device state holds the whole model in bytes, together with the row count and the
carried forecast, so a restart from the checkpoint continues every device exactly where
it stopped. Within a micro-batch a device's messages are scored in (timestamp, topic,
partition, offset) order; across batches the source's arrival order holds. Invalid
messages never reach the state: they go to a quarantine sink with their reason.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from airsentinel.functions.encoding import device_bucket, season_centre
from airsentinel.model.base import DeviceScorer, ModelSpec
from airsentinel.operators.validation import classify_messages
from airsentinel.schema import ENRICHED_TOPIC, SCORE_COLUMNS, SOURCE_COLUMNS, SOURCE_JSON_NAMES
from airsentinel.session import ship_package
from airsentinel.sources.messages import PAYLOAD_SCHEMA, message_value

MESSAGE_ORDER = ["timestamp", "topic", "partition", "offset"]

SCORED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("measurement", T.DoubleType()),
    T.StructField("value", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in SCORE_COLUMNS],
])

STATE_SCHEMA = T.StructType([T.StructField("scorer", T.BinaryType())])

INPUT_COLUMNS = ["topic", "partition", "offset", "timestamp", "device_id", "event_time",
                 "measurement", "_bucket", "_centre", "value"]


def _score_group(spec: ModelSpec):
    def score(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        (device_id,) = key
        rows = pd.concat(list(chunks), ignore_index=True)
        rows = rows.sort_values(MESSAGE_ORDER, kind="stable").reset_index(drop=True)
        if state.exists:
            scorer = DeviceScorer.from_bytes(spec, state.get[0])
            if scorer.device_id != device_id:
                raise ValueError(f"state of {scorer.device_id} found under key {device_id}")
        else:
            scorer = DeviceScorer(spec, device_id)
        out = scorer.score_rows(*(rows[c].to_numpy() for c in ("_bucket", "_centre", "measurement")))
        scores = pd.DataFrame(out.T, columns=SCORE_COLUMNS)
        state.update((scorer.to_bytes(),))
        result = pd.concat([rows.drop(columns=["_bucket", "_centre"]), scores], axis=1)
        yield result[[f.name for f in SCORED_SCHEMA.fields]]
    return score


def detect_anomalies(messages: DataFrame, spec: ModelSpec | None = None) -> DataFrame:
    """Scored readings of a message stream (or table): one row per valid message.

    Columns: topic, partition, offset, timestamp, device_id, event_time, measurement,
    value (the raw message as JSON text) and the four scores.
    """
    spec = spec or ModelSpec()
    ship_package(messages.sparkSession)
    valid = (classify_messages(messages).filter(F.col("reason") == "ok")
             .withColumn("_bucket", device_bucket(F.col("measurement"), F.col("device_id"), spec.ranges))
             .withColumn("_centre", season_centre(F.col("event_time")))
             .withColumn("value", F.col("_json"))
             .select(*INPUT_COLUMNS))
    return valid.groupBy("device_id").applyInPandasWithState(
        _score_group(spec), SCORED_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def quarantined(messages: DataFrame) -> DataFrame:
    """Invalid messages with their reason: topic, partition, offset, timestamp, key, value."""
    return (classify_messages(messages).filter(F.col("reason") != "ok")
            .select("topic", "partition", "offset", "timestamp", "key", "value", "reason"))


def enriched_messages(scored: DataFrame, topic: str = ENRICHED_TOPIC, details: bool = False) -> DataFrame:
    """Scored readings as enriched-topic messages: key = device id, value = the 24 source
    fields of the raw message with the four scores, topic = `topic`.

    With `details`, for tables, the raw message's position (source_topic, source_partition,
    source_offset), timestamp, event_time, measurement and the scores follow as columns.
    """
    more = []
    if details:
        more = [*(F.col(c).alias(f"source_{c}") for c in ["topic", "partition", "offset"]),
                "timestamp", "event_time", "measurement", *SCORE_COLUMNS]
    parsed = scored.withColumn("_p", F.from_json("value", PAYLOAD_SCHEMA))
    src = [F.col("_p").getField(j).alias(c) for j, c in zip(SOURCE_JSON_NAMES, SOURCE_COLUMNS)]
    return (parsed.select("topic", "partition", "offset", "timestamp", "event_time", "measurement",
                          "device_id", *src, *SCORE_COLUMNS)
            .select(F.col("device_id").alias("key"), message_value().alias("value"),
                    F.lit(topic).alias("topic"), *more))
