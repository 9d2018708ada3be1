"""Declared schemas of the raw tables the jobs read.

Reading under a declared schema keeps types stable whatever the files carry,
and lets a streaming source start before any file has been seen.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


APP_USER_LOG = _schema(
    ("user_id", StringType()),
    ("android_id", StringType()),
    ("device_id", StringType()),
    ("server_time", StringType()),
    ("event", StringType()),
    ("os", StringType()),
    ("app_version", StringType()),
    ("props", StringType()),
    ("pt", StringType()),
)

USER_BEHAVIOR_H = _schema(
    ("user_id", LongType()),
    ("gender", StringType()),
    ("age", IntegerType()),
    ("education", StringType()),
    ("profession", StringType()),
    ("income", StringType()),
    ("marriage", StringType()),
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("province_id", LongType()),
    ("province", StringType()),
    ("city_id", LongType()),
    ("city", StringType()),
    ("district_id", LongType()),
    ("district", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("brand_type_id", LongType()),
    ("brand_type", StringType()),
    ("start_time", StringType()),
    ("pt", StringType()),
    ("hour", StringType()),
)

STORE_DIM = _schema(
    ("store_id", LongType()),
    ("store_name", StringType()),
    ("province_id", LongType()),
    ("province", StringType()),
    ("city_id", LongType()),
    ("city", StringType()),
    ("district_id", LongType()),
    ("district", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("brand_type_id", LongType()),
    ("brand_type", StringType()),
    ("opened_on", StringType()),
)

NUM_RECORDS = _schema(
    ("name", StringType()),
    ("num", LongType()),
    ("begintime", StringType()),
    ("pt1", StringType()),
    ("pt2", StringType()),
)

TRIP_BATCHES = _schema(
    ("commit_time", StringType()),
    ("op", StringType()),
    ("ts", LongType()),
    ("uuid", StringType()),
    ("rider", StringType()),
    ("driver", StringType()),
    ("begin_lat", DoubleType()),
    ("begin_lon", DoubleType()),
    ("end_lat", DoubleType()),
    ("end_lon", DoubleType()),
    ("fare", DoubleType()),
    ("partitionpath", StringType()),
)

TRIP_JSON = _schema(
    ("commit_time", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# The trip record: the fields of one change, in record order, partition path last.
TRIP_RECORD = _schema(
    ("ts", LongType()),
    ("uuid", StringType()),
    ("rider", StringType()),
    ("driver", StringType()),
    ("begin_lat", DoubleType()),
    ("begin_lon", DoubleType()),
    ("end_lat", DoubleType()),
    ("end_lon", DoubleType()),
    ("fare", DoubleType()),
    ("partitionpath", StringType()),
)

TRIP_PAYLOAD_COLUMNS = [
    "ts", "rider", "driver", "begin_lat", "begin_lon", "end_lat", "end_lon", "fare",
]

# Columns of a trip history table: commit, key, delete marker, then the payload.
TRIP_HISTORY = _schema(
    ("commit_time", StringType()),
    ("uuid", StringType()),
    ("partitionpath", StringType()),
    ("is_deleted", BooleanType()),
    ("ts", LongType()),
    ("rider", StringType()),
    ("driver", StringType()),
    ("begin_lat", DoubleType()),
    ("begin_lon", DoubleType()),
    ("end_lat", DoubleType()),
    ("end_lon", DoubleType()),
    ("fare", DoubleType()),
)

TABLES = {
    "app_user_log": APP_USER_LOG,
    "user_behavior_h": USER_BEHAVIOR_H,
    "store_dim": STORE_DIM,
    "num_records": NUM_RECORDS,
    "trip_batches": TRIP_BATCHES,
    "trip_json": TRIP_JSON,
}
