"""The clean medallion stream: rejects set aside, Silver without repeats, one Gold row per key.

Two streams follow each other, each with a checkpoint of its own:

1. ``IntakeSink`` appends every subscribed record to Bronze, then parses the
   batch once.  Rejected records go to ``quarantine/records`` with their reason
   and text, valid ones to ``staged/valid_events``, and each row key's latest
   change of the batch to ``gold_changes/latest``.
2. ``SilverSink`` reads the valid events as they are staged and writes those
   that never came before.  Spark keeps the identity of every event seen in
   its RocksDB state store: on the executors' disks, spread by a hash, and saved
   in the checkpoint.  There is no watermark, so a copy is recognised however
   late it comes; the state grows with the number of distinct events.

Writes of a batch replace that batch's earlier attempt.  An event that is
staged twice, because a failed batch was read in between, is one more copy to
the second stream.  ``gold_tables`` takes the latest change of each key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.functions import json as J
from tributary.functions.time import utc_instant, utc_now
from tributary.operators.changes import ORDER, ROW_KEY
from tributary.operators.envelope import after, parse_envelope, typed_fields, with_columns_once, with_reject_reason, with_row_key
from tributary.plans.envelope_sql import ROW_KEY_COLUMNS, VALIDATED_CTE
from tributary.plans.medallion import BRONZE_TABLE, gold_rows
from tributary.plans.specs import RETAIL, SUBSCRIPTION, TableSpec
from tributary.session import new_run_dir
from tributary.sources import lake
from tributary.sources.records import RECORD_COLUMNS, RECORD_SCHEMA, RECORDS_TABLE, read_record_stream, subscribe
from tributary.streaming.medallion import stream_run_id

IDENTITY = [*ROW_KEY, "lsn", "op"]
QUARANTINE = ("quarantine", "records")
VALID = ("staged", "valid_events")
LATEST = ("gold_changes", "latest")
DELETES = ("silver", "deleted_rows")
OUTCOMES = ("_meta", "record_outcomes")
OUTCOMES_SCHEMA = "topic string, n_records long, n_tombstones long, n_rejected long, n_valid long"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checked_records(raw: DataFrame, specs: tuple[TableSpec, ...]) -> DataFrame:
    """Entity-topic records with their reject reason, row key and typed images (one struct per table)."""
    place = ["topic", "partition", "offset", "timestamp"]
    parsed = parse_envelope(raw.where(F.col("topic").isin(*[s.topic for s in specs])).select(*place, "value"), keep=[*place, "value"])
    parsed = with_row_key(with_reject_reason(parsed, specs), specs)
    valid = F.col("value").isNotNull() & F.col("reason").isNull()
    parsed = with_columns_once(parsed, F.when(valid & F.col("has_after"), after()).alias("image"))
    image = F.col("image")
    images = [F.when(image.isNotNull() & (F.col("topic") == s.topic), F.struct(*typed_fields(image, s, "silver"))).alias(s.table) for s in specs]
    text = F.when(F.col("reason").isNotNull(), F.make_valid_utf8(J.value_text(F.col("value")))).alias("value_text")
    return parsed.select(*place, "reason", text, F.col("value").isNull().alias("tombstone"), valid.alias("valid"),
                         "key_id", "line_item", "lsn", "source_ts_ms", "op", *images)


@dataclass
class BatchWriter:
    """Retry-safe writes of a stream's batches below ``root``."""

    root: str
    checkpoint: str
    specs: tuple[TableSpec, ...] = RETAIL
    run_id: str | None = None

    def write(self, df: DataFrame, table: tuple[str, str], epoch_id: int) -> None:
        if self.run_id is None:
            self.run_id = stream_run_id(df.sparkSession, self.checkpoint)
        lake.batch_write(df, self.root, *table, self.run_id, epoch_id)


class IntakeSink(BatchWriter):
    """Bronze, quarantine, staged valid events and the latest change of each key."""

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        raw = batch.select(*RECORD_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        checked = None
        try:
            self.write(raw, ("bronze", BRONZE_TABLE), epoch_id)
            checked = checked_records(raw, self.specs).persist(StorageLevel.MEMORY_AND_DISK)
            self.write(checked.groupBy("topic").agg(
                F.count("*").alias("n_records"), F.count_if("tombstone").alias("n_tombstones"),
                F.count("reason").alias("n_rejected"), F.count_if("valid").alias("n_valid")), OUTCOMES, epoch_id)
            self.write(checked.where(F.col("reason").isNotNull())
                       .select("topic", "partition", "offset", "timestamp", "reason", "value_text"), QUARANTINE, epoch_id)
            valid, images = checked.where("valid"), [s.table for s in self.specs]
            self.write(first_copies(valid, images), VALID, epoch_id)
            self.write(latest_changes(valid, images), LATEST, epoch_id)
        finally:
            if checked is not None:
                checked.unpersist()
            raw.unpersist()


def first_copies(events: DataFrame, images: list[str]) -> DataFrame:
    """Each event once: of its copies, that with the lowest offset."""
    first = F.min(F.struct("offset", "partition", *images)).alias("first")
    return events.groupBy(*IDENTITY).agg(first).select(*IDENTITY, *[f"first.{t}" for t in images])


def written_schema(spark: SparkSession, step: Callable[[DataFrame, list[str]], DataFrame], specs: tuple[TableSpec, ...]) -> T.StructType:
    """The columns that ``step`` makes of valid events, known before any has come."""
    return step(checked_records(spark.createDataFrame([], RECORD_SCHEMA), specs), [s.table for s in specs]).schema


def latest_changes(events: DataFrame, images: list[str]) -> DataFrame:
    """The latest change of each row key, in event order; deletes are changes."""
    last = F.max(F.struct(*ORDER, "op", *images)).alias("last")
    return events.groupBy(*ROW_KEY).agg(last).select(*ROW_KEY, "last.*")


class SilverSink(BatchWriter):
    """The Silver tables, and the keys of deleted rows, from events that are no repeats."""

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        events = batch.persist(StorageLevel.MEMORY_AND_DISK)
        processed_at = utc_instant(utc_now())
        try:
            found = events.agg(F.count_if(F.col("op") == "d").alias("deletes"), *[F.count(s.table).alias(s.table) for s in self.specs]).first()
            for s in self.specs:
                if found[s.table]:
                    rows = events.where(F.col(s.table).isNotNull() & (F.col("op") != "d")).select(f"{s.table}.*")
                    self.write(rows.withColumn("processed_at", processed_at), ("silver", s.silver_table), epoch_id)
            if found["deletes"]:
                self.write(events.where("op = 'd'").select(*ROW_KEY, "lsn").withColumn("processed_at", processed_at), DELETES, epoch_id)
        finally:
            events.unpersist()


def state_session(spark: SparkSession) -> SparkSession:
    """A session for one stream that keeps its state in RocksDB; the caller's settings stay as they are."""
    own = spark.newSession()
    own.conf.set(STATE_STORE, ROCKSDB)
    for name in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        own.conf.set(name, spark.conf.get(name))
    return own


def started(stream: DataFrame, sink: BatchWriter | Callable, checkpoint: str, processing_time: str | None = None,
            mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()


def start_intake(records: DataFrame, root: str, pattern: str = SUBSCRIPTION, specs: tuple[TableSpec, ...] = RETAIL,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the first stream; without ``processing_time`` it reads what is there and stops."""
    checkpoint = f"{root}/_checkpoints/intake"
    return started(subscribe(records, pattern), IntakeSink(root, checkpoint, specs), checkpoint, processing_time)


def start_silver(spark: SparkSession, root: str, specs: tuple[TableSpec, ...] = RETAIL, max_files_per_trigger: int | None = None,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the second stream over the events staged so far; the state store is set for this stream alone."""
    path = lake.layer_path(root, *VALID)
    schema = written_schema(spark, first_copies, specs).add("run_id", "string").add("epoch_id", "long")
    reader = state_session(spark).readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    events = reader.parquet(path).drop(*lake.BATCH_COLUMNS).dropDuplicates(IDENTITY)
    checkpoint = f"{root}/_checkpoints/silver"
    return started(events, SilverSink(root, checkpoint, specs), checkpoint, processing_time)


def gold_tables(spark: SparkSession, root: str, specs: tuple[TableSpec, ...] = RETAIL) -> dict[str, DataFrame]:
    """The Gold tables with one row per row key: the after image of its latest valid change, none after a delete."""
    changes = lake.read_batches(spark, root, *LATEST, written_schema(spark, latest_changes, specs))
    latest = latest_changes(changes, [s.table for s in specs])
    live = latest.where("op <> 'd'")
    return {s.gold_table: gold_rows(live.where((F.col("topic") == s.topic) & F.col(s.table).isNotNull()).select(f"{s.table}.*"), s) for s in specs}


def awaited(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_clean_medallion(spark: SparkSession, folder: str, root: str | None = None, *, table: str = RECORDS_TABLE,
                        max_files_per_trigger: int | None = None) -> str:
    """Read all records that ``folder`` has gained since the last run on ``root``; returns ``root``."""
    root = root or new_run_dir(spark, "clean-medallion")
    awaited(start_intake(read_record_stream(spark, folder, table, max_files_per_trigger=max_files_per_trigger), root))
    if lake.table_exists(spark, lake.layer_path(root, *VALID)):
        awaited(start_silver(spark, root, max_files_per_trigger=max_files_per_trigger))
    return root


def publish_gold(spark: SparkSession, root: str, target: str, specs: tuple[TableSpec, ...] = RETAIL) -> dict[str, str]:
    """Write the Gold tables as they stand to the new folder ``target``; returns their paths."""
    paths = {}
    for name, rows in gold_tables(spark, root, specs).items():
        paths[name] = lake.layer_path(target, "gold", name)
        rows.write.mode("errorifexists").parquet(paths[name])
    return paths


def account(spark: SparkSession, root: str, gold: dict[str, str], specs: tuple[TableSpec, ...] = RETAIL) -> DataFrame:
    """Where the records of each entity topic went: rejected, repeated, deletes, Silver rows, and the Gold rows left."""
    def counted(path: str, column: str, topic: str | None = None) -> DataFrame:
        rows = spark.read.schema("topic string").parquet(path)
        return rows.groupBy(F.lit(topic).alias("topic") if topic else "topic").agg(F.count("*").alias(column))

    totals = lake.read_batches(spark, root, *OUTCOMES, OUTCOMES_SCHEMA).groupBy("topic").agg(*[F.sum(c).alias(c) for c in ("n_records", "n_tombstones", "n_rejected", "n_valid")])
    parts = {"n_deletes": [(lake.layer_path(root, *DELETES), None)], "n_silver": [(lake.layer_path(root, "silver", s.silver_table), s.topic) for s in specs],
             "n_gold": [(gold[s.gold_table], s.topic) for s in specs]}
    for column, tables in parts.items():
        found = [counted(path, column, topic) for path, topic in tables if lake.table_exists(spark, path)]
        for rows in found[1:]:
            found[0] = found[0].unionByName(rows)
        totals = totals.join(found[0], "topic", "left") if found else totals.withColumn(column, F.lit(0).cast("long"))
    totals = totals.fillna(0, list(parts))
    repeats = F.col("n_valid") - F.col("n_deletes") - F.col("n_silver")
    return totals.select("topic", "n_records", "n_tombstones", "n_rejected", repeats.alias("n_repeats"), "n_deletes", "n_silver", "n_gold")


def clean_medallion_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run both streams over the feed, write the Gold star, and account for every record by topic."""
    root = run_clean_medallion(spark, folder)
    return account(spark, root, publish_gold(spark, root, new_run_dir(spark, "star")))


# The account restated as DuckDB SQL over the whole feed.
CLEAN_MEDALLION_SQL = "WITH" + VALIDATED_CTE + f""",
valid AS (SELECT *, {ROW_KEY_COLUMNS} FROM validated WHERE reason IS NULL),
events AS (SELECT DISTINCT topic, key_id, line_item, lsn, op FROM valid),
latest AS (
  SELECT topic, op FROM valid
  QUALIFY row_number() OVER (PARTITION BY topic, key_id, line_item ORDER BY lsn DESC NULLS LAST, source_ts_ms DESC NULLS LAST,
                             "offset" DESC, "partition" DESC) = 1
),
records AS (
  SELECT topic, count(*) AS n_records, count(*) FILTER (WHERE value IS NULL) AS n_tombstones FROM cdc_records
  WHERE topic IN ('dbserver1.public.customer', 'dbserver1.public.product', 'dbserver1.public.salesorder') GROUP BY topic
)
SELECT r.*, (SELECT count(*) FROM validated v WHERE v.topic = r.topic AND reason IS NOT NULL) AS n_rejected,
       (SELECT count(*) FROM valid v WHERE v.topic = r.topic) - (SELECT count(*) FROM events e WHERE e.topic = r.topic) AS n_repeats,
       (SELECT count(*) FROM events e WHERE e.topic = r.topic AND op = 'd') AS n_deletes,
       (SELECT count(*) FROM events e WHERE e.topic = r.topic AND op <> 'd') AS n_silver,
       (SELECT count(*) FROM latest l WHERE l.topic = r.topic AND op <> 'd') AS n_gold
FROM records r"""
