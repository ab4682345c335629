"""The medallion stream: each micro-batch fans out to Bronze, Silver and Gold.

Per micro-batch the sink

1. appends the raw records to ``bronze/all_events`` (a failure here fails
   the batch, so its offsets are not committed and it is retried);
2. parses and types the batch once and caches only the typed columns;
3. counts the rows of every table in one grouped aggregate, and skips the
   writes of tables that would get no rows (a table appears with its first
   row);
4. writes the three Silver tables, then the three Gold tables, each in its own
   guard: every sink is tried and its outcome recorded; a failed sink then
   fails the batch (``on_error="raise"``) or is only reported
   (``on_error="continue"``);
5. appends the batch's metrics: (run, epoch, layer, table, rows, status,
   error).

That is at most eight Spark actions per batch.  With ``idempotent=True``
every write is tagged with the run and epoch and replaces exactly that
batch's partition, so a retried or re-run batch leaves one copy.  The run id
is the stream's own id from its checkpoint: stable across restarts of one
checkpoint, new for a new checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
import traceback
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.time import utc_instant, utc_now
from tributary.operators.envelope import after_fields, typed_fields
from tributary.plans.medallion import BRONZE_TABLE, layer_counts
from tributary.plans.specs import RETAIL, SUBSCRIPTION, TableSpec
from tributary.sources import lake
from tributary.sources.records import RECORD_COLUMNS, subscribe

METRICS_SCHEMA = ("run_id string, epoch_id bigint, layer string, table_name string, "
                  "n_rows bigint, status string, error string, processed_at timestamp")


class BatchFailed(RuntimeError):
    """Raised after all sinks of a micro-batch were tried and some failed."""


def error_text(exc: Exception) -> str:
    return "".join(traceback.format_exception_only(exc)).strip()


def stream_run_id(spark: SparkSession, checkpoint: str) -> str:
    """The stream's persistent id, read from its checkpoint metadata."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(checkpoint.rstrip("/") + "/metadata")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(path)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        first = reader.readLine()
    finally:
        stream.close()
    return json.loads(first)["id"]


def typed_batch(raw: DataFrame, specs: tuple[TableSpec, ...] = RETAIL, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per raw record holding, per table, its typed Silver columns as a
    struct (NULL when the record does not produce a row of that table), after the columns in ``keep``."""
    names = list(dict.fromkeys(name for s in specs for f, _ in s.layer_fields("silver") for name in f.sources))
    parsed, image = after_fields(raw, names, keep=["topic", *keep])
    cols = []
    for s in specs:
        row = F.struct(*typed_fields(image, s, "silver"))
        ok = (F.col("topic") == s.topic) & row[s.required("silver")].isNotNull()
        cols.append(F.when(ok, row).alias(s.table))
    return parsed.select(*keep, *cols)


def layer_rows(typed: DataFrame, spec: TableSpec, layer: str, processed_at: dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """The rows of one Silver or Gold table in a typed batch."""
    part = typed.filter(F.col(spec.table).isNotNull()).select(*keep, f"{spec.table}.*")
    if layer == "silver":
        return part.withColumn("processed_at", utc_instant(processed_at))
    return part.select(*keep, *[F.col(f.silver).alias(f.gold) for f in spec.fields if f.silver and f.gold])


@dataclass
class MedallionSink:
    """``foreachBatch`` function writing the seven layer tables under ``root``."""

    root: str
    checkpoint: str
    specs: tuple[TableSpec, ...] = RETAIL
    idempotent: bool = True
    on_error: str = "raise"
    fmt: str = "parquet"
    writes_per_batch: int = 1
    fail_tables: frozenset = frozenset()
    run_id: str | None = None
    outcomes: list = field(default_factory=list)

    def _write(self, df: DataFrame, layer: str, table: str, epoch_id: int) -> None:
        if table in self.fail_tables:
            raise RuntimeError(f"sink {layer}/{table} is unavailable")
        for _ in range(self.writes_per_batch):
            if self.idempotent:
                lake.batch_write(df, self.root, layer, table, self.run_id, epoch_id, self.fmt)
            else:
                lake.layer_append(df, self.root, layer, table, self.fmt)

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if self.run_id is None:
            self.run_id = stream_run_id(spark, self.checkpoint)
        processed_at = utc_now()
        raw = batch.select(*RECORD_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        typed = None
        rows = []
        failed: list[str] = []
        try:
            # Bronze first; a failure is recorded and fails the batch.
            try:
                self._write(raw, "bronze", BRONZE_TABLE, epoch_id)
            except Exception as exc:
                rows.append(("bronze", BRONZE_TABLE, 0, "failed", error_text(exc)))
                raise
            typed = typed_batch(raw, self.specs).persist(StorageLevel.MEMORY_AND_DISK)
            counts = typed.agg(F.count(F.lit(1)).alias("bronze"),
                               *[F.count(s.table).alias(s.table) for s in self.specs]).first()
            rows.append(("bronze", BRONZE_TABLE, counts["bronze"], "written", None))
            for layer in ("silver", "gold"):
                for s in self.specs:
                    table = s.silver_table if layer == "silver" else s.gold_table
                    n = counts[s.table]
                    if n == 0:
                        rows.append((layer, table, 0, "skipped_empty", None))
                        continue
                    out = layer_rows(typed, s, layer, processed_at)
                    try:
                        self._write(out, layer, table, epoch_id)
                        rows.append((layer, table, n, "written", None))
                    except Exception as exc:  # recorded, then raised below
                        failed.append(f"{layer}/{table}")
                        rows.append((layer, table, 0, "failed",
                                     error_text(exc)))
        finally:
            if typed is not None:
                typed.unpersist()
            raw.unpersist()
            self._record(spark, epoch_id, rows, processed_at)
        if failed and self.on_error == "raise":
            raise BatchFailed(f"epoch {epoch_id}: failed sinks {failed}")

    def _record(self, spark: SparkSession, epoch_id: int, rows: list, processed_at) -> None:
        data = [(self.run_id, int(epoch_id), layer, table, int(n), status, err, processed_at)
                for layer, table, n, status, err in rows]
        self.outcomes.extend(data)
        if data:
            df = spark.createDataFrame(data, METRICS_SCHEMA)
            lake.batch_write(df, self.root, "_meta", "batch_metrics", self.run_id, epoch_id)


def start_medallion_stream(records: DataFrame, sink: MedallionSink,
                           pattern: str = SUBSCRIPTION, available_now: bool = True,
                           processing_time: str | None = None) -> StreamingQuery:
    """Start the stream job: subscription filter, then the sink per micro-batch.

    A broker source already applies the subscription; for a file-stream
    replay the same pattern is applied as a filter.  ``available_now`` reads
    what is there and stops; otherwise the query runs until stopped.
    """
    stream = subscribe(records, pattern) if "topic" in records.columns else records
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", sink.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def table_counts(spark: SparkSession, root: str, specs: tuple[TableSpec, ...] = RETAIL) -> DataFrame:
    tables = [("bronze", BRONZE_TABLE)] + [("silver", s.silver_table) for s in specs] \
        + [("gold", s.gold_table) for s in specs]
    return layer_counts(spark, root, tables)
