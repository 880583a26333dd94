"""Publishing readings to the raw topic: from stored readings or from station CSV files.

Messages are keyed by device, carry the reading as JSON and are routed to the partition
their device is pinned to. `write_messages` lands them in a Kafka topic or in a
partitioned file table, in each device's order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsentinel.functions.columns import device_key, route_partition
from airsentinel.schema import RAW_PARTITIONS, RAW_TOPIC
from airsentinel.sources.csv_lines import scan_lines
from airsentinel.sources.messages import message_value


def lines_to_messages(lines: DataFrame, topic: str = RAW_TOPIC,
                      partitions: int = RAW_PARTITIONS) -> tuple[DataFrame, DataFrame]:
    """(messages, rejects) from station CSV lines.

    Headers are skipped; lines under 24 fields and 28-field lines with a non-numeric
    score are rejected with a reason. A 28-field line keeps its scores; others carry 0.0.
    Messages: line_id, file_name, line_no, key (the first five fields joined with '-'),
    value (JSON with the 28 fields), topic and partition.
    """
    readings, rejects = scan_lines(lines, scored=True)
    messages = readings.select(
        "line_id", "file_name", "line_no",
        device_key().alias("key"), message_value().alias("value"),
        F.lit(topic).alias("topic"))
    messages = messages.withColumn("partition", route_partition(F.col("key"), partitions))
    return messages, rejects


def write_messages(messages: DataFrame, target: str, order: Sequence[str], fmt: str = "parquet",
                   options: dict[str, str] | None = None) -> None:
    """Write keyed messages so that each topic partition receives them in `order`.

    For `fmt="kafka"` the `partition` column picks the topic partition and `target` is ignored
    in favour of the per-row topic; one task writes each topic partition, as Kafka appends in
    order of arrival. Other formats write a table partitioned by topic and partition, whose
    files follow one another in `order`, so that any number of tasks can write one partition.
    """
    position = ["topic", "partition"]
    if fmt == "kafka":
        ordered = messages.repartition(*position).sortWithinPartitions(*position, *order)
        (ordered.select("key", "value", "topic", "partition")
         .write.format("kafka").options(**(options or {})).save())
    else:
        ordered = (messages.repartitionByRange(*position, *order)
                   .sortWithinPartitions(*position, *order))
        (ordered
         .write.options(**(options or {})).mode("append")
         .partitionBy("topic", "partition").format(fmt).save(target))


def published(messages: DataFrame, target: str, order: Sequence[str]) -> DataFrame:
    """Write keyed messages to a table at `target` and return what it holds."""
    write_messages(messages, target, order)
    return messages.sparkSession.read.schema(messages.schema).parquet(target).select(*messages.columns)
