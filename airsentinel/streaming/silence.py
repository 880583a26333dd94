"""Devices that stop sending, found while they are silent and dated when they come back.

A silence is a time longer than a limit between two messages of a device. Each micro-batch adds, for
every device, the first and last message of each stretch of time as long as the limit: nothing
within one can be a silence. From these spans the silences follow, in whatever order and
however often messages arrived, so a replayed batch or a late message changes nothing for the
worse. The newest time on any message serves as the clock that ends open silences.

    <table>/batch_id=<n>    device_id, first_seen, last_seen; the clock is the row without device

Every `SNAPSHOT_EVERY` batches the spans so far are joined and written along, and older batches
are not read any more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airsentinel.functions.columns import time_seconds
from airsentinel.sources.folders import list_names
from airsentinel.sources.messages import parse_payload, payload_device_key

#: Seconds without a message that make a silence.
LIMIT = 24 * 3600
SNAPSHOT_EVERY = 100
SPANS = "device_id string, first_seen timestamp_ntz, last_seen timestamp_ntz"


def _is_silence(since: Column, until: Column, limit: int) -> Column:
    return until - since > F.make_dt_interval(secs=F.lit(limit))


def activity(messages: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Spans of each device's messages, and the clock. Any JSON object is a sign of life."""
    found = parse_payload(messages).select(
        F.when(F.col("_is_object"), payload_device_key()).alias("device_id"), "timestamp")
    return (found.withColumn("stretch", F.when(F.col("device_id").isNotNull(), F.floor(time_seconds("timestamp") / limit)))
            .groupBy("device_id", "stretch").agg(F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
            .drop("stretch"))


def join_spans(spans: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Spans of the same device that no silence parts, as one."""
    order = Window.partitionBy("device_id").orderBy("first_seen", "last_seen")
    before = F.max("last_seen").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = _is_silence(F.col("_before"), F.col("first_seen"), limit)
    return (spans.withColumn("_before", before).withColumn("_new", F.coalesce(gap, F.lit(False)).cast("int"))
            .withColumn("_span", F.sum("_new").over(order)).groupBy("device_id", "_span")
            .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).drop("_span"))


def _batches(spark: SparkSession, table: str, below: int | None = None) -> list[int]:
    """Batches to read: the newest snapshot and those after it."""
    found = sorted(int(n.split("=")[1]) for n in list_names(spark, table)
                   if n.startswith("batch_id=") and "_SUCCESS" in list_names(spark, f"{table}/{n}"))
    found = [n for n in found if below is None or n < below]
    snapshots = [n for n in found if n % SNAPSHOT_EVERY == 0]
    return [n for n in found if not snapshots or n >= snapshots[-1]]


def _read(spark: SparkSession, table: str, batches: list[int]) -> DataFrame:
    return (spark.read.schema(SPANS).parquet(*[f"{table}/batch_id={n}" for n in batches])
            if batches else spark.createDataFrame([], SPANS))


def watch_silences(messages: DataFrame, table: str, checkpoint: str, limit: int = LIMIT,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep the spans of a message stream at `table`; `read_silences` reports from them at any time.

    A restart on the same checkpoint goes on where the stream stopped.
    """
    spark = messages.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        spans = activity(batch, limit)
        if batch_id % SNAPSHOT_EVERY == 0:
            spans = join_spans(spans.unionByName(_read(spark, table, _batches(spark, table, batch_id))), limit)
        spans.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return (messages.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).foreachBatch(update).start())


def read_silences(spark: SparkSession, table: str, limit: int = LIMIT) -> DataFrame:
    """Silences so far: device_id, last_seen, and back_at, which is null while a silence lasts."""
    spans = _read(spark, table, _batches(spark, table))
    clock = F.lit(spans.agg(F.max("last_seen")).first()[0]).cast("timestamp_ntz")
    after = F.lead("first_seen").over(Window.partitionBy("device_id").orderBy("first_seen"))
    ended = join_spans(spans.where("device_id is not null"), limit).withColumn("back_at", after)
    return (ended.where(F.col("back_at").isNotNull() | _is_silence(F.col("last_seen"), clock, limit))
            .select("device_id", "last_seen", "back_at"))
