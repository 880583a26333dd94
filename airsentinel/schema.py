"""The reading record: 24 text fields as stations send them, plus four model scores.

Field order is the CSV column order of station files. Every source field stays text,
because codes carry leading zeros and measurements arrive dirty.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 24 source fields, in CSV order, as snake_case column names.
SOURCE_COLUMNS = [
    "state_code", "county_code", "site_num", "parameter_code", "poc",
    "latitude", "longitude", "datum", "parameter_name",
    "date_local", "time_local", "date_gmt", "time_gmt",
    "sample_measurement", "units_of_measure", "mdl", "uncertainty", "qualifier",
    "method_type", "method_code", "method_name", "state_name", "county_name",
    "date_of_last_change",
]

# The same 24 fields under their camel-case names in JSON messages, in the same order.
SOURCE_JSON_NAMES = [
    "stateCode", "countyCode", "siteNum", "parameterCode", "poc",
    "latitude", "longitude", "datum", "parameterName",
    "dateLocal", "timeLocal", "dateGMT", "timeGMT",
    "sampleMeasurement", "unitsOfMeasure", "mdl", "uncertainty", "qualifier",
    "methodType", "methodCode", "methodName", "stateName", "countyName",
    "dateOfLastChange",
]

# The four model outputs: column names and their camel-case JSON names.
SCORE_COLUMNS = ["prediction", "error", "anomaly", "prediction_next"]
SCORE_JSON_NAMES = ["prediction", "error", "anomaly", "predictionNext"]

# The five fields that identify a device, joined with '-' in this order.
DEVICE_COLUMNS = SOURCE_COLUMNS[:5]
DEVICE_JSON_NAMES = SOURCE_JSON_NAMES[:5]

# Kafka record columns of a message dump or a Kafka source.
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

READINGS_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS]
)

# Topic names used by the detector.
RAW_TOPIC = "airq.raw.v1"
BACKFILL_TOPIC = "airq.raw.backfill"
ENRICHED_TOPIC = "airq.enriched.v1"
RAW_TOPICS = f"{RAW_TOPIC},{BACKFILL_TOPIC}"

# Number of partitions of the raw topic; a device is pinned to one of them.
RAW_PARTITIONS = 10

# Alert threshold on the anomaly score, inclusive.
ANOMALY_THRESHOLD = 0.7

# Rows kept by the live chart: the limit is 500, and one more row survives the trim.
CHART_TAIL = 501

# Rows of each device before error and anomaly are reported.
WARMUP_ROWS = 2
