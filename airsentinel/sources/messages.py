"""Kafka-shaped messages: decode JSON values into readings and encode readings back.

A message has Kafka's columns (key, value, topic, partition, offset, timestamp). The
value is one flat JSON object with the 24 source fields under camel-case names and the
four scores. Decoding and encoding are plain `from_json` / `to_json` projections, so they
run the same way over a stored dump, a file stream or a Kafka source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airsentinel.functions.columns import device_key, route_partition
from airsentinel.schema import (
    RAW_PARTITIONS,
    RAW_TOPIC,
    SCORE_COLUMNS,
    SCORE_JSON_NAMES,
    SOURCE_COLUMNS,
    SOURCE_JSON_NAMES,
)

# Every field is read as text: a JSON number in a text field keeps its literal text, and a
# quoted score does not make the whole object unreadable.
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType()) for n in SOURCE_JSON_NAMES]
    + [T.StructField(n, T.StringType()) for n in SCORE_JSON_NAMES]
)

POSITION_COLUMNS = ["topic", "partition", "offset", "timestamp"]


def value_text(value: Column | str = "value") -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v.cast("string")


def is_json_object(text: Column) -> Column:
    """True when the text parses as a JSON object (not null, empty, truncated or an array)."""
    return F.json_object_keys(text).isNotNull()


def parse_payload(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add `_json` (the text), `_is_object` and `_p` (the parsed struct) to messages.

    The parse comes out of a one-row generator, so filters on parsed fields stay above it
    and each value is parsed once, not once per filter and projection that reads it.
    """
    text = value_text(value)
    parsed = F.struct(
        text.alias("_json"),
        F.coalesce(is_json_object(text), F.lit(False)).alias("_is_object"),
        F.from_json(text, PAYLOAD_SCHEMA).alias("_p"))
    return (messages.withColumn("_parsed", F.explode(F.array(parsed)))
            .select("*", "_parsed._json", "_parsed._is_object", "_parsed._p").drop("_parsed"))


def payload_device_key() -> Column:
    return device_key(*[F.col("_p").getField(n) for n in SOURCE_JSON_NAMES[:5]])


def score_value(text: Column) -> Column:
    """A score read as a number; 0.0 when missing or unreadable."""
    return F.coalesce(text.try_cast("double"), F.lit(0.0))


def payload_columns() -> list[Column]:
    src = [F.col("_p").getField(j).alias(c) for j, c in zip(SOURCE_JSON_NAMES, SOURCE_COLUMNS)]
    scores = [score_value(F.col("_p").getField(j)).alias(c)
              for j, c in zip(SCORE_JSON_NAMES, SCORE_COLUMNS)]
    return src + scores


def decode_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object, as readings with their Kafka position.

    Columns: topic, partition, offset, timestamp, key (UTF-8 text or null), the 24 source
    fields (null when missing) and the four scores (0.0 when missing). Values are not
    validated here; see `airsentinel.operators.validation`.
    """
    parsed = parse_payload(messages)
    return (
        parsed.filter(F.col("_is_object"))
        .select(*POSITION_COLUMNS, F.col("key").cast("string").alias("key"), *payload_columns())
    )


def message_value(score_cols: list[Column] | None = None) -> Column:
    """JSON text of a reading with all 28 fields; nulls are written as JSON null."""
    src = [F.col(c).alias(j) for c, j in zip(SOURCE_COLUMNS, SOURCE_JSON_NAMES)]
    if score_cols is None:
        score_cols = [F.col(c) for c in SCORE_COLUMNS]
    scores = [s.cast("double").alias(j) for s, j in zip(score_cols, SCORE_JSON_NAMES)]
    return F.to_json(F.struct(*src, *scores), {"ignoreNullFields": "false"})


def encode_messages(readings: DataFrame, with_scores: bool = False) -> DataFrame:
    """Readings as keyed JSON messages: key = device id, value = the 28 fields.

    Without scores in the input (`with_scores=False`) the four scores are written as 0.0,
    as a raw reading carries them.
    """
    scores = None if with_scores else [F.lit(0.0)] * 4
    return readings.select("seq", device_key().alias("key"), message_value(scores).alias("value"))


def to_raw_topic(readings: DataFrame, topic: str = RAW_TOPIC,
                 partitions: int = RAW_PARTITIONS) -> DataFrame:
    """Keyed raw messages with the topic and the partition their device is pinned to."""
    return (
        encode_messages(readings)
        .withColumn("topic", F.lit(topic))
        .withColumn("partition", route_partition(F.col("key"), partitions))
    )
