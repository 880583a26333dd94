"""Long-running streaming jobs: detector, quarantine, archives, alerts, device status and
the live chart tail.

Each `start_*` function starts one streaming query with its own checkpoint and returns
it. `trigger` is passed to `DataStreamWriter.trigger`: the detector's default is a
micro-batch every 10 seconds; `{"availableNow": True}` processes what has arrived and
stops, which is how a backlog is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airsentinel.functions.columns import event_time
from airsentinel.functions.positions import global_position
from airsentinel.model.base import ModelSpec
from airsentinel.operators.monitor import flagged, scored_rows, series_points
from airsentinel.operators.validation import classify_messages
from airsentinel.schema import ANOMALY_THRESHOLD, CHART_TAIL, ENRICHED_TOPIC, SCORE_COLUMNS, SOURCE_COLUMNS
from airsentinel.session import ensure_checkpoint_dir
from airsentinel.sources.messages import payload_columns
from airsentinel.streaming.detector import detect_anomalies, enriched_messages, quarantined

DETECTOR_TRIGGER = {"processingTime": "10 seconds"}


def _write(df: DataFrame, path: str, checkpoint: str, trigger: dict | None, fmt: str = "parquet",
           partition_by: list[str] | None = None, options: dict[str, str] | None = None) -> StreamingQuery:
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint)
              .options(**(options or {}))
              .trigger(**(trigger or DETECTOR_TRIGGER)))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "kafka":
        return writer.start()
    return writer.start(path)


def start_detector(messages: DataFrame, sink: str, checkpoint: str, spec: ModelSpec | None = None,
                   trigger: dict | None = None, sink_format: str = "parquet",
                   sink_options: dict[str, str] | None = None) -> StreamingQuery:
    """Score a message stream and write scored readings.

    Scored readings become messages keyed by device. With sink_format="kafka" they go to the
    topic named in `sink_options["topic"]` (default: the enriched topic); otherwise they land
    in a table at `sink`, with the columns that `enriched_messages` adds for tables. Offsets and every device's model are in `checkpoint`.
    """
    scored = detect_anomalies(messages, spec)
    if sink_format == "kafka":
        opts = dict(sink_options or {})
        topic = opts.pop("topic", ENRICHED_TOPIC)
        out = enriched_messages(scored, topic)
        return _write(out, sink, checkpoint, trigger, "kafka", options=opts)
    return _write(enriched_messages(scored, details=True), sink, checkpoint, trigger, sink_format,
                  options=sink_options)


def start_enriched_topic(messages: DataFrame, table: str, checkpoint: str, spec: ModelSpec | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Score a message stream and append the scored readings to the enriched topic kept at `table`.

    The table has Kafka's columns, so any consumer of the topic can read it, and the position of
    the raw message (source_topic, source_partition, source_offset). The topic has one partition.
    Its offsets follow the order of the raw messages within a micro-batch, and batches follow one
    another, so each device's readings lie in the order in which they were scored. A batch that
    is replayed writes the same messages at the same offsets again.
    """
    spark = messages.sparkSession

    def append(batch: DataFrame, batch_id: int) -> None:
        order = ["timestamp", "source_topic", "source_partition", "source_offset"]
        ensure_checkpoint_dir(spark)
        scored = enriched_messages(batch, details=True).checkpoint()  # scored once, however often it is read
        earlier = _latest_version(spark, table, below=batch_id)
        start = 0
        if earlier is not None:
            start = spark.read.parquet(f"{table}/batch_id={earlier}").agg(F.max("offset")).first()[0] + 1
        if scored.isEmpty():
            return
        (global_position(scored, order, "_place")
         .select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), "topic",
                 F.lit(0).alias("partition"), (F.col("_place") + start).alias("offset"), "timestamp", *order[1:])
         .write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}"))

    return (detect_anomalies(messages, spec).writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DETECTOR_TRIGGER))
            .foreachBatch(append).start())


BATCH_REPORT_SCHEMA = ("run int, batch_id long, rows long, devices_updated long, "
                       "devices_in_state long, state_memory_bytes long, duration_ms long")


def batch_report(spark: SparkSession, runs: list[StreamingQuery]) -> DataFrame:
    """One row per micro-batch of the given detector runs (in the order given): rows
    read, devices whose model state changed, devices held in state, state store memory and
    the batch's trigger duration, to check the batch-time target (every batch after the
    first within the trigger interval). It reads Spark's streaming progress, which keeps
    the latest `spark.sql.streaming.numRecentProgressUpdates` batches of each query, so
    the report stays small however much data the batches held. Batches that read no
    rows are left out."""
    rows = []
    for run, query in enumerate(runs):
        for p in query.recentProgress:
            if not p["numInputRows"]:
                continue
            state = (p["stateOperators"] or [{}])[0]
            rows.append((run, p["batchId"], p["numInputRows"], state.get("numRowsUpdated"),
                         state.get("numRowsTotal"), state.get("memoryUsedBytes"),
                         p["durationMs"].get("triggerExecution")))
    return spark.createDataFrame(rows, BATCH_REPORT_SCHEMA)


def start_quarantine(messages: DataFrame, sink: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Write invalid messages with their reason to a quarantine table."""
    return _write(quarantined(messages), sink, checkpoint, trigger)


def archive_raw(messages: DataFrame) -> DataFrame:
    """Valid raw messages as readings with their position and GMT day."""
    c = classify_messages(messages).filter(F.col("reason") == "ok")
    return c.select("topic", "partition", "offset", *payload_columns()[:24],
                    F.to_date("event_time").alias("day"))


def start_raw_archive(messages: DataFrame, sink: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Land valid raw messages in a table partitioned by GMT day (exactly once: the file
    sink commits each micro-batch with its offsets)."""
    return _write(archive_raw(messages), sink, checkpoint, trigger, partition_by=["day"])


def archive_enriched(messages: DataFrame) -> DataFrame:
    """Scored messages as rows with device_id, the 24 source fields, the four scores and
    the GMT day (null when the GMT time is not valid)."""
    rows = scored_rows(messages)
    return rows.select("offset", "device_id", *SOURCE_COLUMNS, *SCORE_COLUMNS,
                       F.to_date(event_time("date_gmt", "time_gmt")).alias("day"))


def start_enriched_archive(messages: DataFrame, sink: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    return _write(archive_enriched(messages), sink, checkpoint, trigger, partition_by=["day"])


def alerts(messages: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    rows = scored_rows(messages)
    return rows.filter(flagged(threshold)).select("offset", "device_id", "measurement", "anomaly")


def start_alerts(messages: DataFrame, sink: str, checkpoint: str, threshold: float = ANOMALY_THRESHOLD,
                 trigger: dict | None = None, sink_format: str = "parquet",
                 sink_options: dict[str, str] | None = None) -> StreamingQuery:
    """Append flagged readings (anomaly at or above the threshold) to an alert sink."""
    out = alerts(messages, threshold)
    if sink_format == "kafka":
        out = out.select(F.col("device_id").alias("key"),
                         F.to_json(F.struct("offset", "device_id", "measurement", "anomaly")).alias("value"))
    return _write(out, sink, checkpoint, trigger, sink_format, options=sink_options)


# Device status -------------------------------------------------------------------------

def status_updates(messages: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Per device, its latest scored row by offset and its row count, kept in the state
    store and emitted for the devices that changed in each micro-batch."""
    rows = scored_rows(messages)
    latest = F.max_by(F.struct("offset", "measurement", "prediction_next", "anomaly"), F.col("offset"))
    return (rows.groupBy("device_id")
            .agg(latest.alias("_l"), F.count(F.lit(1)).alias("readings"))
            .select("device_id", F.col("_l.offset").alias("offset"),
                    F.col("_l.measurement").alias("measurement"),
                    F.col("_l.prediction_next").alias("prediction_next"),
                    F.col("_l.anomaly").alias("anomaly"),
                    (F.col("_l.anomaly") >= threshold).alias("flagged"), "readings"))


def start_device_status(messages: DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Upsert each micro-batch's changed devices into the status table at `table`.

    Every batch appends its updated rows under `batch_id=<id>` (rewritten whole if the
    batch is replayed, so a retry cannot duplicate it); `read_device_status` keeps each
    device's row from the newest batch.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}"))

    return (status_updates(messages).writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or DETECTOR_TRIGGER))
            .foreachBatch(upsert).start())


def read_device_status(spark: SparkSession, table: str) -> DataFrame:
    """The status table: one row per device, from the newest batch that updated it."""
    versions = spark.read.parquet(table)
    newest = F.max_by(F.struct("offset", "measurement", "prediction_next", "anomaly", "flagged",
                               "readings"), F.col("batch_id"))
    return (versions.groupBy("device_id").agg(newest.alias("s"))
            .select("device_id", "s.offset", "s.measurement", "s.prediction_next", "s.anomaly",
                    "s.flagged", "s.readings"))


# Live chart tail -----------------------------------------------------------------------

def start_chart_tail(messages: DataFrame, table: str, checkpoint: str, size: int = CHART_TAIL,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the chart's tail: the `size` latest scored rows with their arrival index x.

    Each micro-batch merges its `size` rows of the largest offsets with the previous tail,
    keeps the `size` largest of both and numbers them so that the last one's x is the count of
    all rows so far less one; the order in which files arrive makes no difference. The tail and the running count are written under `batch_id=<id>`, so a
    replayed batch rewrites the same version and nothing is counted twice.
    """
    spark = messages.sparkSession

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = scored_rows(batch).select("offset", "partition", "topic", "measurement",
                                         "prediction", "error", "anomaly")
        prev_total, prev_tail = 0, None
        earlier = _latest_version(spark, table, below=batch_id)
        if earlier is not None:
            prev = spark.read.parquet(f"{table}/batch_id={earlier}")
            prev_tail = prev.drop("total", "x")
            head = prev.select("total").limit(1).collect()
            prev_total = head[0][0] if head else 0
        total = F.lit(prev_total + rows.count()).cast("long")
        newest = [F.col(c).desc() for c in ("offset", "partition", "topic")]
        top = rows.orderBy(*newest).limit(size)
        merged = top if prev_tail is None else prev_tail.unionByName(top)
        tail = (merged.orderBy(*newest).limit(size)
                .withColumn("x", total - F.row_number().over(Window.orderBy(*newest))))
        (tail.withColumn("total", total)
         .write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}"))

    return (messages.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "3 seconds"}))
            .foreachBatch(update).start())


def _latest_version(spark: SparkSession, table: str, below: int | None = None) -> int | None:
    """Largest batch_id written under `table` (below `below`, if given), or None."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("batch_id=") and fs.exists(jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    ids = [i for i in ids if below is None or i < below]
    return max(ids) if ids else None


def read_chart_tail(spark: SparkSession, table: str, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Chart series of the newest committed tail: measurement, error, anomaly, prediction
    and flagged points, as (series, x, y)."""
    last = _latest_version(spark, table)
    tail = spark.read.parquet(f"{table}/batch_id={last}")
    return series_points(tail, threshold)
