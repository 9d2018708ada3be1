"""Store visits near a place, from a table whose files each cover a small area and time."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import utc_timestamp
from keyfold.session import scratch_path
from keyfold.sources.tables import read_table

EARTH_KM = 6371.0
ROWS_IN_FILE = 1_000_000
LEAST_FILES = 64
_BITS = 6  # each dimension of the curve has 2 ** 6 steps
_AXES = ("lat", "lng", "visit_time")


def _along_curve(visits: DataFrame) -> Column:
    """Each visit's place on a Z-order curve through latitude, longitude and time.

    Each dimension is cut into steps with about as many visits each, so busy places and times get finer ones.
    """
    shares = [k / (1 << _BITS) for k in range(1, 1 << _BITS)]
    values = [F.col(c).cast("double") for c in _AXES]
    cuts = visits.agg(*(F.percentile_approx(v, shares) for v in values)).first()
    bits = []
    for axis, (value, held) in enumerate(zip(values, cuts, strict=True)):
        step = F.size(F.filter(F.array(*map(F.lit, held or [0.0])), lambda cut: cut <= value))
        bits += [F.shiftleft(F.shiftright(step, k).bitwiseAND(1), 3 * k + axis) for k in range(_BITS)]
    return reduce(Column.bitwiseOR, bits)


def store_visits(visits: DataFrame, path: str) -> None:
    """Store ``visits`` (with lat, lng and visit_time) so that each file covers a small part of space and time.

    Rows are sorted along the curve over all files.  ``<path>/ranges`` lists
    what each file in ``<path>/visits`` covers.
    """
    files = max(visits.count() // ROWS_IN_FILE, LEAST_FILES)
    placed = visits.withColumn("place", _along_curve(visits))
    placed.repartitionByRange(files, "place").sortWithinPartitions("place").drop("place").write.parquet(f"{path}/visits")
    held = visits.sparkSession.read.schema(visits.schema).parquet(f"{path}/visits")
    ends = [f(c).alias(f"{name}_{c}") for c in _AXES for name, f in (("least", F.min), ("most", F.max))]
    held.groupBy(F.col("_metadata.file_name").alias("file")).agg(*ends).write.parquet(f"{path}/ranges")


def distance_km(lat: float, lng: float) -> Column:
    """Great-circle distance of a row's lat and lng from a place."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - F.lit(b)) / 2), 2)
    chord = half(F.col("lat"), lat) + F.cos(F.radians("lat")) * math.cos(math.radians(lat)) * half(F.col("lng"), lng)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def visits_in(spark: SparkSession, path: str, lat: float, lng: float, radius_km: float, begin: str, end: str) -> DataFrame:
    """Stored visits at most ``radius_km`` from a place, from ``begin`` up to ``end`` (UTC, exclusive), with distance_km.

    Only files that may hold such visits are read.
    """
    begin, end = (F.lit(datetime.fromisoformat(t).replace(tzinfo=timezone.utc)) for t in (begin, end))
    angle = radius_km / EARTH_KM + 1e-9
    reach = math.degrees(angle)
    near = (F.col("most_lat") >= lat - reach) & (F.col("least_lat") <= lat + reach)
    near &= (F.col("most_visit_time") >= begin) & (F.col("least_visit_time") < end)
    if abs(lat) + reach < 90:  # no pole within reach
        across = math.degrees(math.asin(math.sin(angle) / math.cos(math.radians(lat)))) + 1e-9
        near &= reduce(Column.__or__, ((F.col("most_lng") >= lng + turn - across) & (F.col("least_lng") <= lng + turn + across)
                                       for turn in (-360, 0, 360)))
    files = [r[0] for r in spark.read.parquet(f"{path}/ranges").where(near).select("file").collect()]
    visits = spark.read.parquet(f"{path}/visits")
    held = spark.read.schema(visits.schema).parquet(*(f"{path}/visits/{f}" for f in files)) if files else visits.limit(0)
    found = held.where((F.col("visit_time") >= begin) & (F.col("visit_time") < end))
    return found.withColumn("distance_km", distance_km(lat, lng)).where(F.col("distance_km") <= radius_km)


def visits_near_place(spark: SparkSession, source_dir: str, lat: float = 27.5, lng: float = 107.3, radius_km: float = 30.0,
                      begin: str = "2024-11-11 00:00:00", end: str = "2024-11-18 00:00:00",
                      table: str | None = None) -> DataFrame:
    """Store visits near a place in a time span; each distinct visit once.

    ``table`` names visits stored before; without it, those of ``user_behavior_h`` are stored first.
    """
    if not table:
        table = scratch_path(spark, "visits")
        rows = read_table(spark, source_dir, "user_behavior_h").withColumn("visit_time", utc_timestamp("start_time"))
        store_visits(rows.select("user_id", "store_id", *_AXES).dropna(subset=_AXES).distinct(), table)
    return visits_in(spark, table, lat, lng, radius_km, begin, end)


VISITS_NEAR_PLACE_SQL = r"""
WITH visits AS (
  SELECT DISTINCT user_id, store_id, lat, lng, TRY_CAST(start_time AS TIMESTAMP) AS visit_time FROM user_behavior_h
  WHERE regexp_full_match(start_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')),
placed AS (
  SELECT *, 2 * 6371 * asin(sqrt(pow(sin(radians(lat - 27.5) / 2), 2)
                                 + cos(radians(lat)) * cos(radians(27.5)) * pow(sin(radians(lng - 107.3) / 2), 2))) AS distance_km
  FROM visits)
SELECT * FROM placed WHERE distance_km <= 30 AND visit_time >= '2024-11-11' AND visit_time < '2024-11-18'
"""
