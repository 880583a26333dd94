"""Message streams: a Kafka subscription, or a folder where message dumps land as Parquet.

Both give Kafka's columns (key, value, topic, partition, offset, timestamp). A run
without a checkpoint starts at the latest Kafka offsets unless told otherwise; a file
stream takes every file not yet recorded in its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsentinel.schema import MESSAGE_SCHEMA, RAW_TOPICS

# Default bound of one micro-batch from Kafka, so that a backlog arrives in pieces. Files get no
# such bound: they say nothing of the order of the messages in them, and a device's messages
# are scored in order only within a batch.
MAX_OFFSETS_PER_TRIGGER = "500000"


def read_message_stream(spark: SparkSession, source: str, topics: str = RAW_TOPICS,
                        fmt: str = "parquet", starting_offsets: str = "latest",
                        options: dict[str, str] | None = None) -> DataFrame:
    """Stream of messages from the comma-separated `topics`.

    fmt="kafka": `source` is the bootstrap server list; the subscription and the starting
    offsets are passed to the Kafka source, and `maxOffsetsPerTrigger` bounds a
    micro-batch (`MAX_OFFSETS_PER_TRIGGER` unless `options` sets it). Any other format
    reads files of Kafka-shaped rows landing under `source`, all new ones in one micro-batch
    unless `options` sets `maxFilesPerTrigger`, and keeps the subscribed topics.
    """
    wanted = [t.strip() for t in topics.split(",") if t.strip()]
    if fmt == "kafka":
        opts = {"maxOffsetsPerTrigger": MAX_OFFSETS_PER_TRIGGER, **(options or {})}
        stream = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", ",".join(wanted))
                  .option("startingOffsets", starting_offsets)
                  .options(**opts)
                  .load())
        return stream.select("key", "value", "topic", "partition", "offset",
                             F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))
    stream = (spark.readStream.format(fmt).schema(MESSAGE_SCHEMA)
              .options(**(options or {})).load(source))
    return stream.filter(F.col("topic").isin(wanted))
