"""Load station CSV files from a folder into a table of readings, each file once.

The folder is read as a stream of text files: the stream's checkpoint is the ledger of files
taken, and each run takes those that are new. A large file is read by several tasks. Each numbers
the lines of its part of the file, and the counts of the parts before it are added, so no
task has to read a file from its start.

    <table>/readings/batch_id=<n>, <table>/rejects/batch_id=<n>, <table>/checkpoint
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airsentinel.schema import SCORE_COLUMNS, SOURCE_COLUMNS
from airsentinel.session import ensure_checkpoint_dir
from airsentinel.sources.csv_lines import scan_lines
from airsentinel.sources.folders import path_in_uri

#: A stream of files leaves out those older than this, counted from the newest; so none.
ANY_AGE = "36500d"
READINGS = ", ".join(["file_name string", "line_no int", *(f"{c} string" for c in SOURCE_COLUMNS),
                      *(f"{c} double" for c in SCORE_COLUMNS)])


def numbered_lines(lines: DataFrame) -> DataFrame:
    """file_name, line_no and line from `file`, `start` (where a part of a file begins) and `line`.

    Rows of a part must lie in a row in their partition, in order, as the text reader gives them.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    # Written once, so that no part is numbered twice and differently.
    placed = lines.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy("file", "start").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .select("file", "start", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift")))
    return placed.join(parts, ["file", "start"]).select(
        F.col("file").alias("file_name"), (F.col("_at") + F.col("_shift")).cast("int").alias("line_no"), "line")


def load_station_files(spark: SparkSession, folder: str, table: str) -> None:
    """Add the readings of all files under `folder` that no earlier run has loaded.

    Lines are accepted and rejected as by `scan_lines` with scores. A batch that is broken off is
    written anew by the next run.
    """
    root = f"{path_in_uri(spark, folder)}/"
    uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))  # a plus is no space here
    lines = (spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("maxFileAge", ANY_AGE).load(folder)
             .select(F.url_decode(uri.substr(F.locate(root, uri) + len(root), F.length(uri))).alias("file"),
                     F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line")))

    def load(batch: DataFrame, batch_id: int) -> None:
        numbered = numbered_lines(batch).withColumn("line_id", F.lit(None).cast("long"))
        readings, rejects = scan_lines(numbered, scored=True)
        readings.drop("line_id").write.mode("overwrite").parquet(f"{table}/readings/batch_id={batch_id}")
        rejects.drop("line_id").write.mode("overwrite").parquet(f"{table}/rejects/batch_id={batch_id}")

    query = (lines.writeStream.option("checkpointLocation", f"{table}/checkpoint").trigger(availableNow=True)
             .foreachBatch(load).start())
    query.awaitTermination()


def read_station_readings(spark: SparkSession, table: str) -> DataFrame:
    """What all runs have loaded."""
    return spark.read.schema(READINGS).parquet(f"{table}/readings").drop("batch_id")
