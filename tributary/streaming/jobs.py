"""Stream jobs over a recorded feed, run to completion with ``availableNow``.

Each job reads the feed as a file stream (a broker source in production),
keeps its checkpoint and output under a fresh run folder, and returns a
DataFrame over what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.time import utc_now
from tributary.plans.medallion import BRONZE_TABLE
from tributary.session import new_run_dir
from tributary.sources import lake
from tributary.sources.records import RECORD_SCHEMA, RECORDS_TABLE, read_record_stream
from tributary.streaming.medallion import METRICS_SCHEMA, MedallionSink, start_medallion_stream, table_counts


def run_medallion(spark: SparkSession, folder: str, root: str | None = None, *,
                  table: str = RECORDS_TABLE, max_files_per_trigger: int | None = None,
                  **sink_options) -> tuple[str, MedallionSink]:
    """Run the medallion stream over ``folder`` until all input is read."""
    root = root or new_run_dir(spark, "medallion")
    sink = MedallionSink(root=root, checkpoint=f"{root}/_checkpoint", **sink_options)
    records = read_record_stream(spark, folder, table, max_files_per_trigger=max_files_per_trigger)
    finished(start_medallion_stream(records, sink))
    return root, sink


def finished(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to end; its failure is raised."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def medallion_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in each of the seven tables after the stream has read all input."""
    root, _ = run_medallion(spark, folder)
    return table_counts(spark, root)


def bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """The Bronze table after the stream: every subscribed record, unparsed."""
    root, _ = run_medallion(spark, folder)
    return lake.read_batches(spark, root, "bronze", BRONZE_TABLE, RECORD_SCHEMA)


def write_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """The recorded outcome of every table write; empty while no batch has run."""
    return lake.read_batches(spark, root, "_meta", "batch_metrics", METRICS_SCHEMA)


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows written to each table in each micro-batch epoch, with the outcome."""
    root, _ = run_medallion(spark, folder)
    return write_outcomes(spark, root).select(
        "run_id", "epoch_id", "layer", "table_name", "n_rows", "status", "error")


def skip_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Per epoch and table: whether the write ran or was skipped for having no
    rows, and whether the table exists after the run."""
    root, _ = run_medallion(spark, folder)
    metrics = write_outcomes(spark, root)
    exists = {(r.layer, r.table_name) for r in table_counts(spark, root).collect()}
    present = F.struct(F.col("layer"), F.col("table_name")).isin(
        *[F.struct(F.lit(a), F.lit(b)) for a, b in sorted(exists)]) if exists else F.lit(False)
    return metrics.select("epoch_id", "layer", "table_name", "n_rows", "status",
                          present.alias("table_exists"))


def isolate_failures(spark: SparkSession, folder: str,
                     failing: tuple[str, ...] = ("dim_product",)) -> DataFrame:
    """Run with one Gold sink unavailable and errors set to continue: every
    other sink still writes, and each sink's outcome is recorded."""
    root, sink = run_medallion(spark, folder, on_error="continue", fail_tables=frozenset(failing))
    return write_outcomes(spark, root).select(
        "epoch_id", "layer", "table_name", "n_rows", "status", "error")


def idempotent_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write every micro-batch twice, as a retry after a crash would; each
    table still holds one copy of every batch."""
    root, _ = run_medallion(spark, folder, writes_per_batch=2)
    return table_counts(spark, root)


def seconds_until_committed(started: dt.datetime, query: StreamingQuery) -> float:
    """Wall-clock seconds from ``started`` until the query's last micro-batch was committed, by its own progress reports."""
    ends = [dt.datetime.fromisoformat(p.timestamp) + dt.timedelta(milliseconds=p.durationMs["triggerExecution"])
            for p in query.recentProgress if "addBatch" in p.durationMs]
    return max((max(ends) - started).total_seconds(), 0.001) if ends else 0.001


def events_per_second(spark: SparkSession, folder: str) -> DataFrame:
    """Throughput of the stream job: broker records a second from the feed into all seven tables."""
    root = new_run_dir(spark, "throughput")
    sink = MedallionSink(root=root, checkpoint=f"{root}/_checkpoint")
    records = read_record_stream(spark, folder)
    started = utc_now()
    seconds = seconds_until_committed(started, finished(start_medallion_stream(records, sink)))
    counts = table_counts(spark, root)
    n_records = F.coalesce(F.sum(F.when(F.col("layer") == "bronze", F.col("n_rows"))), F.lit(0).cast("long"))
    return (counts.agg(n_records.alias("n_records"), F.coalesce(F.sum("n_rows"), F.lit(0).cast("long")).alias("n_written"))
            .select("*", F.lit(seconds).alias("seconds"), (F.col("n_records") / F.lit(seconds)).alias("records_per_second")))
