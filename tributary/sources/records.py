"""Broker records: the raw change feed, read as a batch or as a stream.

Records have the broker source's own schema.  In production the stream comes
from a Kafka-compatible broker (``fmt="kafka"``); a recorded feed stored as
Parquet is read with the same schema, as a batch or as a file stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]

RECORDS_TABLE = "cdc_records"


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_records(spark: SparkSession, folder: str, table: str = RECORDS_TABLE) -> DataFrame:
    """Batch read of a recorded feed, columns in the broker schema's order."""
    df = spark.read.parquet(table_path(folder, table))
    return df.select(*[F.col(c).cast(RECORD_SCHEMA[c].dataType) for c in RECORD_COLUMNS])


def broker_options(servers: str, pattern: str, max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Options of a broker stream that reads every matching topic from its first record."""
    options = {"kafka.bootstrap.servers": servers, "subscribePattern": pattern, "startingOffsets": "earliest"}
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_record_stream(spark: SparkSession, folder: str, table: str = RECORDS_TABLE, *,
                       fmt: str = "parquet", options: dict[str, str] | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the feed.

    With ``fmt="kafka"`` the options are those of ``broker_options``.
    Otherwise ``folder`` is a landing folder.  What is named
    ``{table}.parquet`` or ``{table}-<part>.parquet`` there, a file or a folder
    of files, is read as it arrives, oldest first, whatever its age.
    """
    options = dict(options or {})
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**options).load()
    reader = (spark.readStream.schema(RECORD_SCHEMA).format(fmt)
              .option("maxFileAge", "36500d")
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**options).load(f"{folder.rstrip('/')}/{table}{{,-*}}.{fmt}")


def full_match(topic: Column, pattern: str) -> Column:
    """Whole-name regular-expression match, as a topic subscription applies it."""
    return F.coalesce(topic.rlike(f"^(?:{pattern})$"), F.lit(False))


def subscribe(records: DataFrame, pattern: str) -> DataFrame:
    """Records whose topic the subscription pattern matches, unchanged."""
    return records.filter(full_match(F.col("topic"), pattern))


def route_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, by exact case-sensitive name."""
    return records.filter(F.col("topic") == F.lit(topic))
