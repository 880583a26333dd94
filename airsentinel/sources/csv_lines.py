"""Station CSV lines into readings.

Stations drop one CSV file per device and year. Lines are split at commas outside double
quotes (a doubled quote inside quotes is one quote) after one trailing carriage return is
dropped, and trailing empty fields are dropped. A line whose first field is `stateCode`
is a header. Raw files hold 24 fields per line; scored files add prediction, error,
anomaly and predictionNext. Splitting is a regular-expression projection, so it runs in
the JVM next to the scan, whatever the line length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airsentinel.functions.columns import event_time, measurement
from airsentinel.schema import SCORE_COLUMNS, SOURCE_COLUMNS

# One field per match, each after its leading comma (the line gets one prepended): either
# a quoted run (group 1, "" inside it stands for one quote) with any text after the closing
# quote (group 2), or a run without commas (group 3). Possessive quantifiers keep the
# match linear on long junk lines.
_FIELD = r',(?:"((?:[^"]++|"")*+)"([^,]*+)|([^,]*+))'

LINE_COLUMNS = ["line_id", "file_name", "line_no"]


def with_fields(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add `_f`: the CSV fields of each line as array<string>, unquoted, with trailing
    empty fields dropped.

    `_f` is produced by a one-row generator, so filters on columns derived from it stay
    above the split instead of being pushed below it with the split copied into them:
    the regular expressions run once per line.
    """
    raw = F.col(line)
    body = F.when(raw.endswith("\r"), raw.substr(F.lit(1), F.length(raw) - 1)).otherwise(raw)
    text = F.concat(F.lit(","), body)
    pat = F.lit(_FIELD)
    fields = F.zip_with(
        F.zip_with(F.regexp_extract_all(text, pat, F.lit(1)), F.regexp_extract_all(text, pat, F.lit(2)),
                   lambda q, a: F.concat(F.replace(q, F.lit('""'), F.lit('"')), a)),
        F.regexp_extract_all(text, pat, F.lit(3)),
        lambda qa, p: F.concat(qa, p))
    staged = lines.withColumn("_all", F.explode(F.array(fields)))
    last = F.aggregate(
        F.sequence(F.lit(0), F.size("_all")), F.lit(0),
        lambda acc, i: F.when((i > 0) & (F.element_at("_all", F.greatest(i, F.lit(1))) != ""), i)
        .otherwise(acc))
    return staged.withColumn("_f", F.explode(F.array(F.slice("_all", 1, last)))).drop("_all")


def _field(i: int) -> Column:
    """1-based field i of the split line, null when the line is shorter."""
    return F.try_element_at(F.col("_f"), F.lit(i))


def parse_lines(lines: DataFrame, scored: bool) -> DataFrame:
    """Split lines and decide each line's fate.

    Adds `_f` (fields), `_n` (field count), `_header`, and `_reason` (null when the line
    gives a reading). With `scored`, a 28-field line must carry four numeric scores.
    """
    df = with_fields(lines).withColumn("_n", F.size("_f"))
    df = df.withColumn("_header", (F.col("_n") > 0) & (_field(1) == "stateCode"))
    score_ok = F.lit(True)
    if scored:
        for i in range(25, 29):
            score_ok = score_ok & measurement(_field(i)).isNotNull()
    reason = (
        F.when(F.col("_n") < 24, F.lit("too_few_fields"))
        .when((F.col("_n") == 28) & ~score_ok, F.lit("bad_score"))
    )
    return df.withColumn("_reason", reason)


def _reading_columns(scored: bool) -> list[Column]:
    src = [_field(i + 1).alias(c) for i, c in enumerate(SOURCE_COLUMNS)]
    if scored:
        scores = [F.when(F.col("_n") == 28, measurement(_field(25 + i)))
                  .otherwise(F.lit(0.0)).alias(c) for i, c in enumerate(SCORE_COLUMNS)]
    else:
        scores = [F.lit(0.0).alias(c) for c in SCORE_COLUMNS]
    return src + scores


def scan_lines(lines: DataFrame, scored: bool = False) -> tuple[DataFrame, DataFrame]:
    """Readings parsed by position from CSV lines, and the rejected lines.

    Returns (readings, rejects). Readings carry line_id, file_name, line_no, the 24 source
    fields as text (a blank stays "") and the four scores: 0.0 for raw lines; with
    `scored`, a 28-field line keeps its own. Rejects carry line_id, file_name, line_no and
    a reason. Header lines are in neither.
    """
    parsed = parse_lines(lines, scored)
    readings = parsed.filter(~F.col("_header") & F.col("_reason").isNull()).select(
        *LINE_COLUMNS, *_reading_columns(scored))
    rejects = parsed.filter(~F.col("_header") & F.col("_reason").isNotNull()).select(
        *LINE_COLUMNS, F.col("_reason").alias("reason"))
    return readings, rejects


def line_rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot become valid readings, with the first reason that applies.

    Reasons, in order: too_few_fields, bad_score (a 28-field line with a non-numeric score),
    bad_time (GMT date and time not a real time of the model's shape), bad_measurement
    (not a finite number). Header lines are skipped.
    """
    parsed = parse_lines(lines, scored=True)
    reason = F.coalesce(
        F.col("_reason"),
        F.when(event_time(_field(12), _field(13)).isNull(), F.lit("bad_time")),
        F.when(measurement(_field(14)).isNull(), F.lit("bad_measurement")),
    )
    return (parsed.withColumn("reason", reason)
            .filter(~F.col("_header") & F.col("reason").isNotNull())
            .select(*LINE_COLUMNS, "reason"))
