"""Jobs over raw-topic messages: placement audits, partition load, redeliveries and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airsentinel.functions.columns import event_time, route_partition, time_micros
from airsentinel.functions.sequences import device_sequence
from airsentinel.operators.validation import classify_messages
from airsentinel.schema import RAW_PARTITIONS, RAW_TOPIC
from airsentinel.sources.messages import parse_payload, payload_device_key


def _objects(messages: DataFrame) -> DataFrame:
    return parse_payload(messages).withColumn(
        "device_id", F.when(F.col("_is_object"), payload_device_key()))


def device_partition_audit(messages: DataFrame) -> DataFrame:
    """Devices spread over more than one (topic, partition), or with keys that disagree
    with the payload. The key is compared exactly as UTF-8 text; a null key disagrees."""
    m = _objects(messages).filter(F.col("_is_object"))
    key = F.col("key").cast("string")
    per = m.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("topic", "partition").alias("placements"),
        F.count(F.when(key.isNull() | (key != F.col("device_id")), 1)).alias("key_mismatches"))
    return per.filter((F.col("placements") > 1) | (F.col("key_mismatches") > 0))


def partition_load(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, distinct devices, offset and time ranges."""
    m = _objects(messages)
    return m.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("device_id").alias("devices"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"))


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages with byte-equal key and value (null keys equal).

    Each group reports its size and the position of its first copy by (timestamp, topic,
    partition, offset). min over a struct is a mergeable aggregate, so copies are combined
    before the shuffle.
    """
    first = F.min(F.struct("timestamp", "topic", "partition", "offset"))
    return (messages.filter(F.col("value").isNotNull())
            .groupBy("key", "value")
            .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
            .filter(F.col("copies") >= 2)
            .select(F.col("_first.topic").alias("topic"), F.col("_first.partition").alias("partition"),
                    F.col("_first.offset").alias("offset"), F.col("key").cast("string").alias("key"),
                    "copies"))


def approx_active_devices(messages: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per GMT day, from messages with a valid time.

    HyperLogLog++ sketches merge before the shuffle; relative_sd 0.01 keeps the estimate
    well inside 5% of the exact count.
    """
    m = _objects(messages).filter(F.col("_is_object"))
    t = event_time(F.col("_p").getField("dateGMT"), F.col("_p").getField("timeGMT"))
    return (m.withColumn("_t", t).filter(F.col("_t").isNotNull())
            .groupBy(F.to_date("_t").alias("day"))
            .agg(F.approx_count_distinct("device_id", relative_sd).alias("devices")))


#: Microseconds whose messages are numbered together when a topic is rebuilt: an hour.
NUMBERED_TOGETHER = 3_600_000_000


def rebuild_topic(messages: DataFrame, topic: str = RAW_TOPIC, partitions: int = RAW_PARTITIONS,
                  numbered_together: int = NUMBERED_TOGETHER) -> tuple[DataFrame, DataFrame]:
    """(kept messages, unreadable ones): one topic with a key and a partition for each device.

    Of messages with equal values the first by (timestamp, topic, partition, offset) is kept. Most
    values are told apart by their hash alone; only those whose hash occurs twice are compared.
    Offsets have no gaps. They come from positions within an hour of a partition and the counts
    of the hours before, so a partition is spread over many tasks.

    Kept messages have key, value, topic, partition, offset and timestamp as in the new topic, and
    old_topic, old_partition and old_offset.
    """
    place = ["timestamp", "topic", "partition", "offset"]
    m = _objects(messages)
    readable = (m.where("_is_object").select(*place, "value", F.col("device_id").alias("key"))
                .withColumn("_hash", F.xxhash64("value")))
    twice = readable.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    copies = readable.join(twice, "_hash", "left_semi")
    firsts = copies.groupBy("value").agg(F.min(F.struct(*place)).alias("first")).select("first.*")
    later = copies.select(*place).join(firsts, place, "left_anti")
    kept = (readable.join(later, place, "left_anti")
            .select("key", "value", "timestamp", *(F.col(c).alias(f"old_{c}") for c in place[1:]),
                    route_partition(F.col("key"), partitions).alias("partition"),
                    time_micros("timestamp").alias("_micros")))
    numbered = device_sequence(kept, "partition", ["_micros", "old_topic", "old_partition", "old_offset"], {},
                               position="offset", block_size=numbered_together)
    unreadable = m.where("not _is_object").select(*place, F.col("key"), "value")
    return (numbered.select("key", "value", F.lit(topic).alias("topic"), "partition", "offset", "timestamp",
                            "old_topic", "old_partition", "old_offset"), unreadable)


def scoring_coverage(raw: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per device and day of the readings' own time: distinct readings received, scored, received but
    not scored (missing) and scored but not received (unexpected).

    A reading is a device and a time. Both topics are brought down to one row for each before they
    meet, so copies cost little.
    """
    def readings(messages: DataFrame, side: str) -> DataFrame:
        valid = classify_messages(messages).where("reason = 'ok'")
        return valid.select("device_id", "event_time", *(F.lit(side == s).alias(s) for s in ("received", "scored")))

    seen = (readings(raw, "received").union(readings(enriched, "scored")).groupBy("device_id", "event_time")
            .agg(F.max("received").alias("received"), F.max("scored").alias("scored")))
    return seen.groupBy("device_id", F.to_date("event_time").alias("day")).agg(
        F.count_if("received").alias("received"), F.count_if("scored").alias("scored"),
        F.count_if(F.col("received") & ~F.col("scored")).alias("missing"),
        F.count_if(F.col("scored") & ~F.col("received")).alias("unexpected"))
