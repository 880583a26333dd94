"""Batch jobs: each reads its tables from a folder of Parquet tables and returns a DataFrame.

Every job takes `(spark, tables_dir)`; the tables are `readings`, `reading_lines`,
`raw_messages`, `enriched_messages` and `events`, each stored as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airsentinel.model.base import ModelSpec
from airsentinel.operators import monitor, readings as R, scored_history, topics
from airsentinel.operators.model_settings import compare_settings
from airsentinel.operators.scoring import fit_ranges, model_state_sizes, score_devices, trace_devices
from airsentinel.plans.publish import lines_to_messages, published
from airsentinel.operators.validation import model_inputs as _model_inputs
from airsentinel.operators.validation import reject_summary as _reject_summary
from airsentinel.operators.validation import split_messages, valid_readings
from airsentinel.schema import SOURCE_COLUMNS
from airsentinel.session import work_folder
from airsentinel.sources.csv_lines import line_rejects, scan_lines
from airsentinel.sources.events import events_as_readings as _events_as_readings
from airsentinel.sources.events import events_model_inputs
from airsentinel.sources.messages import decode_messages as _decode_messages
from airsentinel.sources.messages import encode_messages as _encode_messages
from airsentinel.sources.messages import to_raw_topic
from airsentinel.sources.tables import read_table
from airsentinel.functions.columns import device_key, event_time, measurement
from airsentinel.functions.encoding import MEASUREMENT_MAX, MEASUREMENT_MIN, MEASUREMENT_WIDTH, RESOLUTION

SCORED = ["prediction", "error", "anomaly", "prediction_next"]
TOPIC_SCORE_COLUMNS = ["topic", "partition", "offset", "device_id", "event_time", "measurement", *SCORED]


def _landed(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a table at `path` and return what it holds."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _scan(spark: SparkSession, tables_dir: str, scored: bool) -> DataFrame:
    """Readings of the station lines; rejected lines go to a quarantine table."""
    readings, rejects = scan_lines(read_table(spark, tables_dir, "reading_lines"), scored)
    _landed(rejects, f"{work_folder(spark, 'scan')}/quarantine")
    return readings


# Sources and codecs --------------------------------------------------------------------

def scan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station CSV lines read by position into readings with zero scores."""
    return _scan(spark, tables_dir, scored=False)


def scan_scored_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines that may carry scores: 28-field lines keep theirs, others get zeros."""
    return _scan(spark, tables_dir, scored=True)


def reject_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CSV lines that cannot become valid readings, with the first reason, as written to a
    quarantine table."""
    return _landed(line_rejects(read_table(spark, tables_dir, "reading_lines")),
                   f"{work_folder(spark, 'bad-lines')}/quarantine")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw messages decoded into readings with their Kafka position."""
    return _decode_messages(read_table(spark, tables_dir, "raw_messages"))


def encode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings as keyed JSON messages with all 28 fields (zero scores)."""
    return _encode_messages(read_table(spark, tables_dir, "readings"))


def publish_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings written to a table of raw-topic messages, each device pinned to one
    partition, in seq order; returns the messages written."""
    messages = (to_raw_topic(read_table(spark, tables_dir, "readings"))
                .select("seq", "key", "value", "topic", "partition"))
    return published(messages, f"{work_folder(spark, 'publish')}/messages", ["seq"])


def backfill_raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station CSV lines written to a table of raw-topic messages, keyed and routed by device,
    in line order; rejected lines go to a quarantine table. Returns the messages written."""
    folder = work_folder(spark, "backfill")
    messages, rejects = lines_to_messages(read_table(spark, tables_dir, "reading_lines"))
    _landed(rejects, f"{folder}/quarantine")
    return published(messages, f"{folder}/messages", ["file_name", "line_no"])


def events_as_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shared events table as stand-in readings, one device per user."""
    return _events_as_readings(read_table(spark, tables_dir, "events"))


# Keys, validation and routing ----------------------------------------------------------

def key_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.key_by_device(read_table(spark, tables_dir, "readings"))


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_inputs(read_table(spark, tables_dir, "readings"))


def route_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.route_by_device(read_table(spark, tables_dir, "readings"))


def reject_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages split into a table of valid readings and a quarantine table of rejects,
    each with its reason; returns the rejects written."""
    folder = work_folder(spark, "bad-rows")
    valid, rejects = split_messages(read_table(spark, tables_dir, "raw_messages"))
    _landed(valid, f"{folder}/valid")
    return _landed(rejects, f"{folder}/quarantine")


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reject_summary(read_table(spark, tables_dir, "raw_messages"))


def rebuild_raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topics rewritten as one, each device in one partition and without copies;
    unreadable messages go to a quarantine table. Returns old and new positions."""
    folder = work_folder(spark, "rebuilt-topic")
    kept, unreadable = topics.rebuild_topic(read_table(spark, tables_dir, "raw_messages"))
    _landed(unreadable, f"{folder}/quarantine")
    return published(kept, f"{folder}/messages", ["offset"]).select(
        F.col("old_topic").alias("topic"), F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset"),
        F.col("key").alias("new_key"), F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"))


def scoring_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.scoring_coverage(read_table(spark, tables_dir, "raw_messages"),
                                   read_table(spark, tables_dir, "enriched_messages"))


def device_partition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.device_partition_audit(read_table(spark, tables_dir, "raw_messages"))


def partition_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.partition_load(read_table(spark, tables_dir, "raw_messages"))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.redelivered_messages(read_table(spark, tables_dir, "raw_messages"))


def approx_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topics.approx_active_devices(read_table(spark, tables_dir, "raw_messages"))


# Readings checks and encodings ---------------------------------------------------------

def out_of_order_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.out_of_order_readings(read_table(spark, tables_dir, "readings"))


def repeated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.repeated_readings(read_table(spark, tables_dir, "readings"))


def device_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.device_inventory(read_table(spark, tables_dir, "readings"))


def encoder_range_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.encoder_range_coverage(read_table(spark, tables_dir, "readings"))


def daily_device_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_device_stats(read_table(spark, tables_dir, "readings"))


def measurement_range_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.measurement_range_by_device(read_table(spark, tables_dir, "readings"))


def encode_measurement(spark: SparkSession, tables_dir: str, low: float = MEASUREMENT_MIN, high: float = MEASUREMENT_MAX,
                       resolution: float = RESOLUTION, width: int = MEASUREMENT_WIDTH) -> DataFrame:
    return R.encode_measurement(read_table(spark, tables_dir, "readings"), low, high, resolution, width)


def encode_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.encode_season(read_table(spark, tables_dir, "readings"))


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.encode_features(read_table(spark, tables_dir, "readings"))


def anomaly_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.anomaly_score(read_table(spark, tables_dir, "readings"))


# Scored readings (enriched topic) ------------------------------------------------------

def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.scored_rows(read_table(spark, tables_dir, "enriched_messages"))


def flag_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.flag_anomalies(_scored(spark, tables_dir))


def carry_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.carry_prediction(_scored(spark, tables_dir))


def forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.forecast_error(_scored(spark, tables_dir))


def mask_warmup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.mask_warmup(_scored(spark, tables_dir))


def aligned_forecast_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.aligned_forecast_error(_scored(spark, tables_dir))


def arrival_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.arrival_index(_scored(spark, tables_dir))


def recent_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.recent_readings(_scored(spark, tables_dir))


def recent_readings_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.recent_readings_by_device(_scored(spark, tables_dir))


def recent_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.recent_anomalies(_scored(spark, tables_dir))


def recent_anomalies_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.recent_anomalies_by_device(_scored(spark, tables_dir))


def monitor_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.monitor_series(_scored(spark, tables_dir))


def device_anomaly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.device_anomaly_summary(_scored(spark, tables_dir))


def top_anomalous_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.top_anomalous_devices(_scored(spark, tables_dir))


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.anomaly_episodes(_scored(spark, tables_dir))


def error_quantiles_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.error_quantiles_by_device(_scored(spark, tables_dir))


# Model scoring -------------------------------------------------------------------------

def score_history(spark: SparkSession, tables_dir: str, spec: ModelSpec | None = None) -> DataFrame:
    """Stored readings scored by one online HTM model per device, in seq order."""
    valid = valid_readings(read_table(spark, tables_dir, "readings"))
    scored = score_devices(valid, spec, order=("seq",))
    return scored.select("seq", "device_id", "event_time", "measurement", *SCORED, *SOURCE_COLUMNS)


def score_with_fitted_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings scored over the range of measurements that their parameter has."""
    valid = valid_readings(read_table(spark, tables_dir, "readings")).select(
        "seq", "device_id", "parameter_code", "event_time", "measurement")
    scored = score_devices(fit_ranges(valid), order=("seq",), bucket="bucket")
    return scored.select("seq", "device_id", "parameter_code", "event_time", "measurement", "range_min", "range_max",
                         "bucket", *SCORED)


def compare_model_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoder settings ranked for each parameter by their forecast errors over stored readings."""
    valid = valid_readings(read_table(spark, tables_dir, "readings"))
    return compare_settings(valid.select("seq", "device_id", "parameter_code", "event_time", "measurement"))


def update_scored_history(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Stored readings scored in several runs, each over the next share of seq numbers and going on
    from the models that the one before it saved."""
    readings = read_table(spark, tables_dir, "readings")
    store = f"{work_folder(spark, 'scored-history')}/store"
    low, high = readings.agg(F.min("seq"), F.max("seq")).first()
    for run in range(1, runs + 1 if low is not None else 1):
        scored_history.update_scores(readings, store, until=low + (high - low + 1) * run // runs)
    return scored_history.read_scores(spark, store)


def score_with_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings scored with the last-value stand-in model."""
    valid = valid_readings(read_table(spark, tables_dir, "readings")).select(
        "seq", "device_id", "event_time", "measurement")
    scored = score_devices(valid, ModelSpec(kind="last_value"), order=("seq",))
    return scored.select("seq", "device_id", "measurement", *SCORED)


def score_raw_topic_batch(spark: SparkSession, tables_dir: str,
                          spec: ModelSpec | None = None) -> DataFrame:
    """A stored dump of the raw topics scored in one batch, each device in
    (timestamp, topic, partition, offset) order, as the stream would score it."""
    valid, _ = split_messages(read_table(spark, tables_dir, "raw_messages"))
    scored = score_devices(valid.select(*TOPIC_SCORE_COLUMNS[:6], "timestamp"), spec,
                           order=("timestamp", "topic", "partition", "offset"))
    return scored.select(*TOPIC_SCORE_COLUMNS)


def score_csv_history(spark: SparkSession, tables_dir: str,
                      spec: ModelSpec | None = None) -> DataFrame:
    """Station CSV lines scored directly, each device in (file_name, line_no) order."""
    lines, _ = scan_lines(read_table(spark, tables_dir, "reading_lines"), scored=False)
    inputs = (lines
              .withColumn("device_id", device_key())
              .withColumn("event_time", event_time("date_gmt", "time_gmt"))
              .withColumn("measurement", measurement("sample_measurement"))
              .filter(F.col("event_time").isNotNull() & F.col("measurement").isNotNull())
              .select("line_id", "file_name", "line_no", "device_id", "event_time", "measurement"))
    scored = score_devices(inputs, spec, order=("file_name", "line_no"))
    return scored.select("line_id", "device_id", "event_time", "measurement", *SCORED)


def _score_events(spark: SparkSession, tables_dir: str, device: str,
                  spec: ModelSpec | None) -> DataFrame:
    inputs = events_model_inputs(read_table(spark, tables_dir, "events"), device)
    scored = score_devices(inputs, spec, order=("seq", "_ts", "_value"))
    return scored.select("seq", "device_id", "event_time", "measurement", *SCORED)


def score_events(spark: SparkSession, tables_dir: str, spec: ModelSpec | None = None) -> DataFrame:
    """The events table as many short series (one per user), scored per device."""
    return _score_events(spark, tables_dir, "user_id", spec)


def score_events_by_type(spark: SparkSession, tables_dir: str,
                         spec: ModelSpec | None = None) -> DataFrame:
    """The events table as a few long series (one per event type), scored per device."""
    return _score_events(spark, tables_dir, "event_type", spec)


def _trace(spark: SparkSession, tables_dir: str, **stages: bool) -> DataFrame:
    valid = valid_readings(read_table(spark, tables_dir, "readings"))
    return trace_devices(valid.select("seq", "device_id", "event_time", "measurement"), order=("seq",),
                         **stages)


def pool_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spatial pooling per device in seq order: the 40 active columns of each reading."""
    return _trace(spark, tables_dir, pooling_only=True).select("seq", "device_id", "columns")


def learn_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temporal memory per device: active cells and the columns predicted for the next row."""
    return _trace(spark, tables_dir).select("seq", "device_id", "columns", "active_cells",
                                            "predicted_columns", "anomaly_raw")


def forecast_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classifier per device: the most probable next measurement after each reading."""
    return _trace(spark, tables_dir, predictions=False).select("seq", "device_id", "measurement",
                                                               "forecast")



def model_state_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: rows of its stored history and the bytes of its model state after them."""
    valid = valid_readings(read_table(spark, tables_dir, "readings"))
    return model_state_sizes(valid, order=("seq",))
