"""Column expressions shared by every job: device keys, routing hash, validity rules.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage code
generation and are evaluated next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airsentinel.schema import DEVICE_COLUMNS, RAW_PARTITIONS

# Shape of a model time: four-digit year, then month, day, hour and minute of one or two
# ASCII digits each.
TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}\z"

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_SHAPE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Whitespace removed around a measurement before it is parsed.
_EDGE_SPACE = r"^[ \t\r\n\f\u000B]+|[ \t\r\n\f\u000B]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def device_key(*fields: Column | str) -> Column:
    """Join the five device codes with '-', writing a null code as 'null'.

    Text is taken as stored: no trimming, case and leading zeros kept.
    """
    parts = fields or tuple(DEVICE_COLUMNS)
    return F.concat_ws("-", *[F.coalesce(_col(p), F.lit("null")) for p in parts])


def java_string_hash(text: Column | str) -> Column:
    """The JVM's String.hashCode of a string column, as a signed 32-bit value in a long.

    The hash runs over UTF-16 code units, so a code point above U+FFFF contributes its
    surrogate pair. Arithmetic is kept modulo 2^32 at every step.
    """
    units = F.flatten(F.transform(
        F.split(_col(text), ""),
        lambda ch: F.when(
            F.ascii(ch) >= 65536,
            F.array(
                F.lit(0xD800) + F.shiftright(F.ascii(ch) - 65536, 10),
                F.lit(0xDC00) + F.pmod(F.ascii(ch) - 65536, F.lit(1024)),
            ),
        ).otherwise(F.array(F.ascii(ch))),
    ))
    unsigned = F.aggregate(
        units, F.lit(0).cast("long"),
        lambda acc, u: F.pmod(acc * 31 + u.cast("long"), F.lit(4294967296)),
    )
    return F.when(unsigned >= 2147483648, unsigned - 4294967296).otherwise(unsigned)


def route_partition(key: Column | str, partitions: int = RAW_PARTITIONS) -> Column:
    """Topic partition of a device key: |hashCode| mod n, with |h| taken in 64 bits.

    Taking the absolute value in 64 bits keeps a hash of -2^31 from giving a negative
    partition.
    """
    return (F.abs(java_string_hash(key)) % F.lit(partitions)).cast("int")


def time_text(date_col: Column | str, time_col: Column | str) -> Column:
    return F.concat(_col(date_col), F.lit(" "), _col(time_col))


def event_time(date_col: Column | str, time_col: Column | str) -> Column:
    """Wall-clock model time from GMT date and time text, or null when malformed.

    The text must have the model's shape (four-digit year) and name a real date, an hour
    0-23 and a minute 0-59. It is read as a zone-less timestamp, so no daylight-saving
    shift can move it.
    """
    text = time_text(date_col, time_col)
    return F.when(text.rlike(TIME_SHAPE), text.try_cast("timestamp_ntz"))


def time_seconds(time: Column | str) -> Column:
    """Whole seconds since 1970 of a time without a zone, free of the session's time zone."""
    t = _col(time)
    return F.unix_date(F.to_date(t)).cast("long") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60 + F.second(t)


def time_micros(time: Column | str) -> Column:
    """Microseconds since 1970 of a time without a zone."""
    fraction = F.date_format(_col(time), "SSSSSS").cast("long")
    return time_seconds(time) * 1_000_000 + fraction


def trimmed(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def measurement(text: Column | str) -> Column:
    """Measurement text as a finite double, or null when blank, malformed, NaN or infinite."""
    t = trimmed(text)
    value = t.try_cast("double")
    return F.when(
        t.rlike(NUMBER_SHAPE) & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))),
        value,
    )


def finite_or_null(value: Column | str) -> Column:
    v = _col(value)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
