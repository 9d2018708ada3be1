"""The JSON trip feed: strict parsing under the trip schema, quarantine and upserts.

A line is valid when, without surrounding white space, it is exactly one
JSON object whose ten trip fields are present, not null and of the right
JSON type: ``ts`` an integer, the ids and partition path strings, the
coordinates and fare numbers (a number written as a string is invalid).
Other fields are ignored.

Structure, types and values all come from one VARIANT parse of the line
wrapped in ``[...]``: wrapping makes trailing text after the object a parse
error instead of being ignored, and a single element must remain.  Lines with equal ``line_no`` are copies and are
kept once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions import strip_space
from keyfold.operators.keyed import latest_by_key
from keyfold.operators.quarantine import REASON
from keyfold.session import scratch_path
from keyfold.sources.layout import replace_partitioned
from keyfold.sources.schemas import TRIP_RECORD
from keyfold.sources.tables import read_table

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NUMBER_TYPES = INTEGER_TYPES + ("DOUBLE", "FLOAT")
STRING_FIELDS = ("uuid", "rider", "driver", "partitionpath")
NUMBER_FIELDS = ("begin_lat", "begin_lon", "end_lat", "end_lon", "fare")
RECORD_FIELDS = TRIP_RECORD.names
OUTPUT_COLUMNS = ["commit_time", "line_no", *RECORD_FIELDS]


def _type_ok(kind: Column, field: str) -> Column:
    if field == "ts":
        return kind.isin(*INTEGER_TYPES)
    if field in STRING_FIELDS:
        return kind == "STRING"
    return kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")


_VARIANT_RECORD = "struct<" + ", ".join(f"{f} variant" for f in RECORD_FIELDS) + ">"


def classify_lines(lines: DataFrame) -> DataFrame:
    """``lines`` plus ``reason`` (null for a valid line) and the typed record ``__record``.

    Each line is parsed once; the parsed object is cast once to a struct
    holding each trip field as a VARIANT (a missing field gives SQL null, a
    JSON null gives a variant null), and every check reads that struct.  An object
    that names a field twice is not taken for JSON, whatever the field.
    """
    # The parse runs inside a one-row generator: filters on the reason cannot be pushed below a
    # generator's output, so the optimizer never copies the parse into each place it is used.
    # The parser stops at the end of the first value.  The digest after the text shows that it got there.
    doc = F.expr("""try_parse_json(concat('[', __text, ',"', md5(__text), '"]'))""")
    parsed = (lines.withColumn("__text", strip_space("line"))
                   .withColumn("__doc", F.explode(F.array(doc)))
                   .withColumn("__parts", F.explode(F.array(F.struct(
                       F.expr(f"try_variant_get(__doc, '$[0]', '{_VARIANT_RECORD}')").alias("obj"),
                       F.expr("NOT (try_variant_get(__doc, '$[1]', 'string') <=> md5(__text)) "
                              "OR variant_get(__doc, '$[2]') IS NOT NULL").alias("more")))))
                   .withColumn("__obj", F.col("__parts.obj"))
                   .withColumn("__more", F.col("__parts.more"))
                   .drop("__doc", "__parts"))
    missing = F.lit(False)
    nulls = F.lit(False)
    wrong = F.lit(False)
    for f in RECORD_FIELDS:
        v = F.col("__obj")[f]
        missing = missing | v.isNull()
        nulls = nulls | F.coalesce(F.expr(f"is_variant_null(__obj.{f})"), F.lit(False))
        wrong = wrong | ~F.coalesce(_type_ok(F.expr(f"schema_of_variant(__obj.{f})"), f), F.lit(False))
    reason = (F.when(F.col("__text").isNull() | (F.col("__text") == ""), "empty")
               .when(F.col("__obj").isNull() | F.col("__more"), "not_json")
               .when(missing, "missing_field")
               .when(nulls, "null_field")
               .when(wrong, "bad_type"))
    typed = F.struct(*[F.expr(f"try_variant_get(__obj.{f.name}, '$', '{f.dataType.simpleString()}')")
                       .alias(f.name) for f in TRIP_RECORD.fields])
    return (parsed.withColumn(REASON, reason)
                  .withColumn("__record", F.when(F.col(REASON).isNull(), typed))
                  .drop("__obj", "__more"))


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "trip_json").dropDuplicates(["line_no"])


def valid_records(classified: DataFrame) -> DataFrame:
    return classified.where(F.col(REASON).isNull()).select(
        "commit_time", "line_no", *[F.col("__record")[f].alias(f) for f in RECORD_FIELDS])


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col(REASON).isNotNull()).select("commit_time", "line_no", "line", REASON)


def trip_json_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed lines that fail parsing or schema checks, once per line_no, with the reason."""
    return rejected_lines(classify_lines(_feed(spark, source_dir)))


def ingest_feed(lines: DataFrame, target: str, quarantine: str) -> DataFrame:
    """Store valid records partitioned by partitionpath and rejects in ``quarantine``; read back."""
    spark = lines.sparkSession
    classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = valid_records(classified)
        replace_partitioned(good, target, ["partitionpath"])
        rejected_lines(classified).write.mode("overwrite").parquet(quarantine)
        schema = good.schema
    finally:
        classified.unpersist()
    return (spark.read.schema(schema).option("basePath", target).parquet(target)
            .select(*OUTPUT_COLUMNS))


def trip_json_ingest(spark: SparkSession, source_dir: str, target: str | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Parse the JSON feed into typed trip records, once per line_no; quarantine bad lines."""
    root = scratch_path(spark, "trip_json_ingest")
    return ingest_feed(_feed(spark, source_dir), target or f"{root}/records",
                       quarantine or f"{root}/quarantine")


def trip_json_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the parsed batches commit by commit as upserts (no deletes); one row per key.

    Within a commit the greatest ts wins; a later commit replaces the key
    whatever its ts.  Both rules rank greatest first, so one window per key
    resolves all commits.
    """
    records = valid_records(classify_lines(_feed(spark, source_dir)))
    winners = latest_by_key(records, ["uuid", "partitionpath"],
                            ["commit_time", "ts"],
                            ties=["line_no"])
    return winners.select("uuid", "partitionpath", "commit_time", "ts", "rider", "driver",
                          "begin_lat", "begin_lon", "end_lat", "end_lon", "fare")
