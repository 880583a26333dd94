"""Streaming jobs run over stored message dumps, returning what their sinks hold.

Each job subscribes to a dump folder as a file stream (`<tables_dir>/<name>.parquet`),
starts from the earliest message, processes everything available with an
`availableNow` trigger under a fresh checkpoint in the session's checkpoint folder, and
returns the sink's contents as a DataFrame. The same `start_*` functions run
continuously against Kafka in production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from airsentinel.model.base import ModelSpec
from airsentinel.schema import ENRICHED_TOPIC, RAW_TOPICS
from airsentinel.session import work_folder
from airsentinel.sources.messages import decode_messages
from airsentinel.sources.tables import table_stream_path
from airsentinel.streaming import jobs, silence
from airsentinel.streaming.sources import read_message_stream

CATCH_UP = {"availableNow": True}
SCORED_OUTPUT = ["source_topic as topic", "source_partition as partition", "source_offset as offset",
                 "key as device_id", "event_time", "measurement",
                 "prediction", "error", "anomaly", "prediction_next"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_stream(spark, table_stream_path(tables_dir, "raw_messages"), RAW_TOPICS)


def _enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_message_stream(spark, table_stream_path(tables_dir, "enriched_messages"), ENRICHED_TOPIC)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _land(spark: SparkSession, stream: DataFrame, purpose: str) -> DataFrame:
    folder = work_folder(spark, purpose)
    _drain(jobs._write(stream, f"{folder}/out", f"{folder}/checkpoint", CATCH_UP))
    return spark.read.parquet(f"{folder}/out")


def read_raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both raw topics as one stream of decoded readings, redeliveries included."""
    return _land(spark, decode_messages(_raw(spark, tables_dir)), "read-raw")


def read_enriched_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched topic as an independent stream of decoded scored readings."""
    return _land(spark, decode_messages(_enriched(spark, tables_dir)), "read-enriched")


def run_detector(spark: SparkSession, source: DataFrame, folder: str,
                 spec: ModelSpec | None = None) -> DataFrame:
    """Run the detector and its quarantine over `source` until it is drained, with
    checkpoints under `folder`; returns the scored rows written so far."""
    scored = jobs.start_detector(source, f"{folder}/scored", f"{folder}/checkpoint/scored", spec,
                                 trigger=CATCH_UP)
    rejects = jobs.start_quarantine(source, f"{folder}/quarantine", f"{folder}/checkpoint/quarantine",
                                    trigger=CATCH_UP)
    _drain(scored)
    _drain(rejects)
    return spark.read.parquet(f"{folder}/scored").selectExpr(*SCORED_OUTPUT)


def detect_anomalies_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detector over the raw topics: one scored row per valid message."""
    return run_detector(spark, _raw(spark, tables_dir), work_folder(spark, "detector"))


def archive_raw_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid raw messages landed in a table partitioned by GMT day."""
    folder = work_folder(spark, "raw-archive")
    source = _raw(spark, tables_dir)
    q = jobs.start_raw_archive(source, f"{folder}/table", f"{folder}/checkpoint", CATCH_UP)
    qq = jobs.start_quarantine(source, f"{folder}/quarantine", f"{folder}/checkpoint-quarantine", CATCH_UP)
    _drain(q)
    _drain(qq)
    return spark.read.parquet(f"{folder}/table")


def archive_enriched_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored messages landed in a table partitioned by GMT day."""
    folder = work_folder(spark, "enriched-archive")
    _drain(jobs.start_enriched_archive(_enriched(spark, tables_dir), f"{folder}/table",
                                       f"{folder}/checkpoint", CATCH_UP))
    return spark.read.parquet(f"{folder}/table")


def alert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged scored readings appended to an alert table."""
    folder = work_folder(spark, "alerts")
    _drain(jobs.start_alerts(_enriched(spark, tables_dir), f"{folder}/alerts", f"{folder}/checkpoint",
                             trigger=CATCH_UP))
    return spark.read.parquet(f"{folder}/alerts")


def device_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per device with its latest scored reading, kept up to date from the stream."""
    folder = work_folder(spark, "device-status")
    _drain(jobs.start_device_status(_enriched(spark, tables_dir), f"{folder}/table",
                                    f"{folder}/checkpoint", CATCH_UP))
    return jobs.read_device_status(spark, f"{folder}/table")


def watch_enriched_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart series of the latest 501 scored readings, followed live."""
    folder = work_folder(spark, "chart-tail")
    _drain(jobs.start_chart_tail(_enriched(spark, tables_dir), f"{folder}/table",
                                 f"{folder}/checkpoint", trigger=CATCH_UP))
    return jobs.read_chart_tail(spark, f"{folder}/table")


def write_enriched_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched topic as the detector writes it: one keyed message per valid raw message."""
    folder = work_folder(spark, "enriched-topic")
    source = _raw(spark, tables_dir)
    rejects = jobs.start_quarantine(source, f"{folder}/quarantine", f"{folder}/checkpoint/quarantine", CATCH_UP)
    _drain(jobs.start_enriched_topic(source, f"{folder}/topic", f"{folder}/checkpoint/topic", trigger=CATCH_UP))
    _drain(rejects)
    return spark.read.parquet(f"{folder}/topic").selectExpr(
        "source_topic as raw_topic", "source_partition as raw_partition", "source_offset as raw_offset",
        "cast(key as string) as key", "cast(value as string) as value", "topic", "partition")


def silent_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of more than a day on the raw topics, those that last included."""
    folder = work_folder(spark, "silences")
    _drain(silence.watch_silences(_raw(spark, tables_dir), f"{folder}/spans", f"{folder}/checkpoint", trigger=CATCH_UP))
    return silence.read_silences(spark, f"{folder}/spans")
