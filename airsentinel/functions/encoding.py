"""Model input encodings as Spark column expressions.

* Measurement: clip to [lo, hi], bucket at `resolution` (0.001 gives buckets 0-100) and
  set `width` (51) consecutive bits starting at the bucket, out of buckets + width - 1
  (151).
* Season: the day of year on a ring of `ring` (124) bits, with `width` (31) bits set
  around centre = floor((doy - 1) * ring / 366).
* Features: season bits first, then the measurement bits shifted by the ring size: 82 set
  bits out of 275.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASUREMENT_MIN = 0.0
MEASUREMENT_MAX = 0.1
RESOLUTION = 0.001
#: Steps between the first bucket of a range and the last.
BUCKET_STEPS = 100
MEASUREMENT_WIDTH = 51
SEASON_RING = 124
SEASON_WIDTH = 31
#: Bits of the ring for the time of day: 21 of them set span 9.5 hours.
DAY_RING = 53


def measurement_bucket(x: Column, lo: float = MEASUREMENT_MIN, hi: float = MEASUREMENT_MAX,
                       resolution: float = RESOLUTION) -> Column:
    """floor((clip(x, lo, hi) - lo + resolution / 2) / resolution), in double precision."""
    clipped = F.least(F.greatest(x, F.lit(lo)), F.lit(hi))
    return F.floor((clipped - F.lit(lo) + F.lit(resolution / 2)) / F.lit(resolution)).cast("int")


def device_bucket(x: Column, device: Column, ranges: Sequence[tuple[str, float, float]] = ()) -> Column:
    """`measurement_bucket` over the range of the device's parameter: the fourth part of its id.

    `ranges` holds (parameter code, lo, hi); each range is cut into as many buckets as the
    default one, which applies to all other parameters.
    """
    code = F.get(F.split(device, "-"), F.lit(3))
    bucket = measurement_bucket(x)
    for parameter, lo, hi in ranges:
        bucket = F.when(code == parameter, measurement_bucket(x, lo, hi, (hi - lo) / BUCKET_STEPS)).otherwise(bucket)
    return bucket


def measurement_bits(bucket: Column, width: int = MEASUREMENT_WIDTH) -> Column:
    return F.sequence(bucket, bucket + F.lit(width - 1))


def season_centre(ts: Column, ring: int = SEASON_RING) -> Column:
    """floor((day of year - 1) * ring / 366) in integer arithmetic."""
    return F.floor((F.dayofyear(ts) - 1) * F.lit(ring) / F.lit(366)).cast("int")


def day_centre(ts: Column, ring: int = DAY_RING) -> Column:
    """floor(minute of the day * ring / 1440): the place of the time of day on its ring."""
    return F.floor((F.hour(ts) * 60 + F.minute(ts)) * F.lit(ring) / F.lit(1440)).cast("int")


def season_bits(centre: Column, ring: int = SEASON_RING, width: int = SEASON_WIDTH) -> Column:
    half = width // 2
    return F.array_sort(F.transform(
        F.sequence(F.lit(-half), F.lit(half)), lambda k: F.pmod(centre + k, F.lit(ring))))


def feature_bits(centre: Column, bucket: Column, ring: int = SEASON_RING,
                 width: int = MEASUREMENT_WIDTH, season_width: int = SEASON_WIDTH) -> Column:
    """Season bits, then measurement bits shifted up by the ring size, sorted."""
    return F.concat(
        season_bits(centre, ring, season_width),
        F.transform(measurement_bits(bucket, width), lambda b: b + F.lit(ring)),
    )
