"""Jobs over scored readings (the enriched topic): flags, chart tails, series and summaries.

Scored rows are messages whose value is a JSON object; redelivered copies count as rows.
A device's rows are ordered by offset. `measurement` is the sample text, trimmed, as a
finite number, else null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airsentinel.functions.columns import measurement
from airsentinel.functions.positions import global_position
from airsentinel.functions.sequences import BLOCK_SIZE, device_sequence
from airsentinel.schema import ANOMALY_THRESHOLD, CHART_TAIL, WARMUP_ROWS
from airsentinel.sources.messages import parse_payload, payload_columns, payload_device_key

ORDER = ["offset", "partition", "topic"]


def scored_rows(messages: DataFrame) -> DataFrame:
    """Decoded scored messages: topic, partition, offset, timestamp, device_id, measurement,
    the 24 source fields and the four stored scores."""
    return (parse_payload(messages).filter(F.col("_is_object"))
            .select("topic", "partition", "offset", "timestamp",
                    payload_device_key().alias("device_id"),
                    measurement(F.col("_p").getField("sampleMeasurement")).alias("measurement"),
                    *payload_columns()))


def flagged(threshold: float = ANOMALY_THRESHOLD) -> Column:
    return F.col("anomaly") >= F.lit(threshold)


def flag_anomalies(rows: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Rows whose anomaly reaches the threshold (inclusive)."""
    return rows.filter(flagged(threshold)).select("offset", "device_id", "measurement", "anomaly")


def _sequence(rows: DataFrame, lags: dict[str, tuple[str, int]], block_size: int,
              position: str = "_t") -> DataFrame:
    """Rows with their position within the device by offset, and the requested lags."""
    return device_sequence(rows, "device_id", ORDER, lags, position=position, block_size=block_size)


def carry_prediction(rows: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """prediction = the device's previous prediction_next, 0.0 on its first row."""
    seq = _sequence(rows, {"_pn1": ("prediction_next", 1)}, block_size)
    return seq.select("offset", "device_id",
                      F.when(F.col("_t") == 0, F.lit(0.0)).otherwise(F.col("_pn1")).alias("prediction"))


def forecast_error(rows: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """The lagged error: |carried prediction - measurement| of the previous row.

    The previous row's carried prediction is the prediction_next of the row before it
    (0.0 when the previous row is the device's first). Null on a device's first row and
    when the previous measurement is not a number.
    """
    seq = _sequence(rows, {"_x1": ("measurement", 1), "_pn2": ("prediction_next", 2)}, block_size)
    carried = F.when(F.col("_t") == 1, F.lit(0.0)).otherwise(F.col("_pn2"))
    return seq.select("offset", "device_id",
                      F.when(F.col("_t") == 0, F.lit(None).cast("double"))
                      .otherwise(F.abs(carried - F.col("_x1"))).alias("error_raw"))


def mask_warmup(rows: DataFrame, warmup: int = WARMUP_ROWS, block_size: int = BLOCK_SIZE) -> DataFrame:
    """record_number within the device, and error and anomaly zeroed during warm-up."""
    numbered = _sequence(rows, {}, block_size, position="record_number")
    warm = F.col("record_number") < warmup
    return numbered.select(
        "offset", "device_id", "record_number",
        F.when(warm, F.lit(0.0)).otherwise(F.col("error")).alias("error"),
        F.when(warm, F.lit(0.0)).otherwise(F.col("anomaly")).alias("anomaly"))


def aligned_forecast_error(rows: DataFrame, warmup: int = WARMUP_ROWS,
                           block_size: int = BLOCK_SIZE) -> DataFrame:
    """|prediction - measurement| of the row itself; 0.0 during warm-up."""
    seq = _sequence(rows, {}, block_size)
    return seq.select(
        "offset", "device_id",
        F.when(F.col("_t") < warmup, F.lit(0.0))
        .otherwise(F.abs(F.col("prediction") - F.col("measurement"))).alias("aligned_error"))


def arrival_index(rows: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """x: position among all rows by offset; device_record: position within the device."""
    positioned = global_position(rows.select("offset", "partition", "topic", "device_id"), ORDER)
    return _sequence(positioned, {}, block_size, position="device_record").select(
        "offset", "device_id", "x", "device_record")


def _tail_with_x(rows: DataFrame, size: int) -> DataFrame:
    """The `size` latest rows with their global position x.

    x = (number of rows) - (rank from the newest): one count and one bounded top-k, so no
    task ever sorts the whole topic.
    """
    total = rows.count()
    tail = rows.orderBy(*[F.col(c).desc() for c in ORDER]).limit(size)
    newest_first = Window.orderBy(*[F.col(c).desc() for c in ORDER])
    return tail.withColumn("x", F.lit(total).cast("long") - F.row_number().over(newest_first))


def recent_readings(rows: DataFrame, size: int = CHART_TAIL) -> DataFrame:
    """The `size` latest rows across all devices (the chart keeps 501)."""
    return _tail_with_x(rows, size).select(
        "offset", "x", "device_id", "measurement", "prediction", "error", "anomaly")


def recent_anomalies(rows: DataFrame, size: int = CHART_TAIL,
                     threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Flagged rows inside the latest `size`: the tail is cut before flagging."""
    return _tail_with_x(rows, size).filter(flagged(threshold)).select(
        "offset", "x", "device_id", "measurement", "anomaly")


def _device_tail(rows: DataFrame, size: int) -> DataFrame:
    newest_first = Window.partitionBy("device_id").orderBy(*[F.col(c).desc() for c in ORDER])
    # A row_number filter lets Spark keep only the top rows of each device before the
    # shuffle, so a hot device sends at most `size` rows per input partition.
    return (rows.withColumn("recency", F.row_number().over(newest_first).cast("long"))
            .filter(F.col("recency") <= size))


def recent_readings_by_device(rows: DataFrame, size: int = CHART_TAIL) -> DataFrame:
    return _device_tail(rows, size).select("offset", "device_id", "recency", "measurement", "anomaly")


def recent_anomalies_by_device(rows: DataFrame, size: int = CHART_TAIL,
                               threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    return (_device_tail(rows, size).filter(flagged(threshold))
            .select("offset", "device_id", "recency", "measurement", "anomaly"))


def monitor_series(rows: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Chart series (series, x, y): measurement, error, anomaly, prediction, and flagged
    points (y = measurement) for rows at or above the threshold."""
    positioned = global_position(
        rows.select("offset", "partition", "topic", "measurement", "error", "anomaly", "prediction"),
        ORDER)
    return series_points(positioned, threshold)


def series_points(positioned: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Unpivot rows that carry x into the five chart series."""
    points = positioned.select(
        "x",
        F.explode(F.array(
            F.struct(F.lit("measurement").alias("series"), F.col("measurement").alias("y")),
            F.struct(F.lit("error").alias("series"), F.col("error").alias("y")),
            F.struct(F.lit("anomaly").alias("series"), F.col("anomaly").alias("y")),
            F.struct(F.lit("prediction").alias("series"), F.col("prediction").alias("y")),
        )).alias("p"))
    flags = positioned.filter(flagged(threshold)).select(
        F.lit("flagged").alias("series"), "x", F.col("measurement").alias("y"))
    return (points.select(F.col("p.series").alias("series"), "x", F.col("p.y").alias("y"))
            .unionByName(flags))


def _position_two_or_later(rows: DataFrame, warmup: int) -> DataFrame:
    """Rows at position `warmup` or later within their device.

    The first `warmup` rows of each device are found with a per-device top-k (bounded
    before the shuffle) and removed with an anti join, so no window sorts a whole device.
    """
    first = Window.partitionBy("device_id").orderBy(*ORDER)
    head = (rows.select("device_id", *ORDER)
            .withColumn("_pos", F.row_number().over(first))
            .filter(F.col("_pos") <= warmup).drop("_pos"))
    return rows.join(head, ["device_id", *ORDER], "left_anti")


def device_anomaly_summary(rows: DataFrame, threshold: float = ANOMALY_THRESHOLD,
                           warmup: int = WARMUP_ROWS) -> DataFrame:
    """Per device: readings, flagged, max and mean anomaly, and the mean aligned error
    |prediction - measurement| over rows after warm-up where both are numbers."""
    totals = rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(flagged(threshold), 1)).alias("flagged"),
        F.max("anomaly").alias("max_anomaly"),
        F.avg("anomaly").alias("mean_anomaly"))
    errors = (_position_two_or_later(rows, warmup)
              .groupBy("device_id")
              .agg(F.avg(F.abs(F.col("prediction") - F.col("measurement"))).alias("mean_abs_error")))
    return (totals.join(errors, "device_id", "left")
            .select("device_id", "readings", "flagged", "max_anomaly", "mean_anomaly",
                    "mean_abs_error"))


def top_anomalous_devices(rows: DataFrame, k: int = 10,
                          threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """The k devices with the most flagged rows (ties by device_id), ranked 1..k."""
    counts = (rows.filter(flagged(threshold)).groupBy("device_id")
              .agg(F.count(F.lit(1)).alias("flagged")))
    top = counts.orderBy(F.col("flagged").desc(), F.col("device_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("flagged").desc(), F.col("device_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "device_id", "flagged")


def anomaly_episodes(rows: DataFrame, threshold: float = ANOMALY_THRESHOLD,
                     block_size: int = BLOCK_SIZE) -> DataFrame:
    """Maximal runs of consecutive flagged rows of a device, in offset order.

    A run is identified by (position among all the device's rows) - (position among its
    flagged rows), which is constant within a run.
    """
    numbered = _sequence(rows, {}, block_size, position="_all")
    flags = _sequence(numbered.filter(flagged(threshold)), {}, block_size, position="_flag")
    runs = flags.withColumn("_run", F.col("_all") - F.col("_flag"))
    return (runs.groupBy("device_id", "_run")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("readings"), F.max("anomaly").alias("max_anomaly"))
            .drop("_run"))


def error_quantiles_by_device(rows: DataFrame, warmup: int = WARMUP_ROWS,
                              accuracy: int = 10000) -> DataFrame:
    """Per device, after warm-up: exact count n and approximate p50, p95 of the stored error.

    percentile_approx is a mergeable sketch, so it is built partially before the shuffle.
    """
    after = _position_two_or_later(rows, warmup)
    return after.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("error", 0.5, accuracy).alias("p50"),
        F.percentile_approx("error", 0.95, accuracy).alias("p95"))


def detection_quality(scored: DataFrame, planted: str = "planted", threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Per device: readings known to be wrong (boolean column `planted`), how many of them are
    flagged, all other readings, and how many of those are flagged."""
    is_flagged, known = flagged(threshold), F.col(planted)
    return scored.groupBy("device_id").agg(
        F.count_if(known).alias("planted"), F.count_if(known & is_flagged).alias("planted_flagged"),
        F.count_if(~known).alias("others"), F.count_if(~known & is_flagged).alias("others_flagged"))
