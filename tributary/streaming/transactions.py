"""Order lines that change by whole transactions only.

A transaction is announced by its END record, which says how many change events
it has.  Until all of them are there, none of them reaches the Gold table.
Two streams follow each other, each with a checkpoint of its own:

1. ``ChangeSink`` keeps, for each order line and transaction of a batch, the
   latest change (``changes/latest``).  Events and END records of transactions
   go on to ``staged/transaction_events``.
2. ``ProgressSink`` counts the events of each transaction that never came before,
   with the repeats left out by Spark's state store.  A transaction of any size
   is one row a batch.

``publish_order_lines`` then leaves out the changes of unfinished transactions.
All tables replace a retried batch's earlier attempt, and every figure is a sum,
a least or a greatest value, so batches and arrival order change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions import json as J
from tributary.operators.changes import ORDER, ROW_KEY, current_state, key_columns, latest_events, state_columns
from tributary.operators.envelope import after, change_events, parse_envelope, typed_fields
from tributary.plans.envelope_sql import CURRENT_CUSTOMER_CTE
from tributary.plans.specs import ENTITY_TOPICS, SALESORDER, SUBSCRIPTION, TRANSACTION_TOPIC
from tributary.session import new_run_dir
from tributary.sources import lake
from tributary.sources.records import RECORDS_TABLE, read_record_stream, subscribe
from tributary.streaming.clean import BatchWriter, awaited, started, state_session
from tributary.streaming.state import latest_schema

CHANGES = ("changes", "latest")
EVENTS = ("staged", "transaction_events")
PROGRESS = ("transactions", "progress")
CLOCK = ("_meta", "broker_clock")
ORDER_LINES = ("gold", "order_lines")
UNFINISHED = ("transactions", "unfinished")
SET_ASIDE = ("set_aside", "changes")
TIME_LIMIT = dt.timedelta(hours=1)

LINE = ["tx_id", *ROW_KEY]
EVENT = ["tx_id", *ROW_KEY, "lsn", "op", "expected", "ended_at"]
EVENT_SCHEMA = ("tx_id string, topic string, key_id long, line_item long, lsn long, op string, changed_at timestamp, "
                "expected long, ended_at timestamp")
PROGRESS_SCHEMA = "tx_id string, received long, expected long, ended_at timestamp, changed_at timestamp"
VALUES = [c for c in state_columns(SALESORDER) if c not in key_columns(SALESORDER)]


def end_records(records: DataFrame) -> DataFrame:
    """Announced transactions: id, number of change events, and when the END record reached the broker."""
    parsed = parse_envelope(records.where(F.col("topic") == TRANSACTION_TOPIC), keep=["timestamp"])
    ends = parsed.where(J.as_text(J.get(F.col("env"), "$.status")) == "END")
    return ends.select(J.as_text(J.get(F.col("env"), "$.id")).alias("tx_id"), F.try_variant_get("env", "$.event_count", "bigint").alias("expected"),
                       F.col("timestamp").alias("ended_at")).where(F.col("tx_id").isNotNull())


class ChangeSink(BatchWriter):
    """The latest change per order line and transaction, and all that tells how far a transaction has come."""

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        raw = batch.select("topic", "partition", "offset", "timestamp", "value").persist(StorageLevel.MEMORY_AND_DISK)
        parsed = parse_envelope(raw.where(F.col("topic").isin(*ENTITY_TOPICS)), keep=["topic", "partition", "offset", "timestamp"])
        changes = change_events(parsed).select("tx_id", *ROW_KEY, *ORDER, "timestamp", "op", *typed_fields(after(), SALESORDER, "state", skip_key=True))
        changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # Changes before counts: what counts as complete is then always there.
            lines = changes.where(F.col("topic") == SALESORDER.topic)
            self.write(latest_events(lines, LINE, VALUES), CHANGES, epoch_id)
            events = changes.where(F.col("tx_id").isNotNull()).groupBy("tx_id", *ROW_KEY, "lsn", "op").agg(F.max("timestamp").alias("changed_at"))
            self.write(events.unionByName(end_records(raw).distinct(), allowMissingColumns=True), EVENTS, epoch_id)
            self.write(raw.agg(F.max("timestamp").alias("newest")), CLOCK, epoch_id)
        finally:
            changes.unpersist()
            raw.unpersist()


class ProgressSink(BatchWriter):
    """How many events of each transaction a batch has brought, and what its END record says."""

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        self.write(batch.groupBy("tx_id").agg(F.count("op").alias("received"), F.max("expected").alias("expected"),
                                              F.min("ended_at").alias("ended_at"), F.max("changed_at").alias("changed_at")), PROGRESS, epoch_id)


def start_changes(records: DataFrame, root: str, processing_time: str | None = None) -> StreamingQuery:
    """Start the first stream; without ``processing_time`` it reads what is there and stops."""
    checkpoint = f"{root}/_checkpoints/changes"
    return started(subscribe(records, f"{SUBSCRIPTION}|{TRANSACTION_TOPIC}"), ChangeSink(root, checkpoint), checkpoint, processing_time)


def start_progress(spark: SparkSession, root: str, processing_time: str | None = None) -> StreamingQuery:
    """Start the second stream over the events staged so far; the state store is set for this stream alone."""
    staged = state_session(spark).readStream.schema(EVENT_SCHEMA).option("maxFileAge", "36500d").parquet(lake.layer_path(root, *EVENTS))
    checkpoint = f"{root}/_checkpoints/progress"
    return started(staged.drop(*lake.BATCH_COLUMNS).dropDuplicates(EVENT), ProgressSink(root, checkpoint), checkpoint, processing_time)


def transactions(spark: SparkSession, root: str, limit: dt.timedelta = TIME_LIMIT) -> DataFrame:
    """Every transaction seen so far with its expected and received events and its status.

    ``complete``: all events are there.  ``waiting``: some are missing.
    ``timed_out``: some are still missing when the broker's clock, the newest
    record's time, is ``limit`` past the END record.  ``open``: no END record yet, and
    the last change is younger than ``limit``.  ``unannounced``: none, and it is older.
    """
    [newest] = lake.read_batches(spark, root, *CLOCK, "newest timestamp").agg(F.unix_micros(F.max("newest"))).first()
    late = F.timestamp_micros(F.lit(newest).cast("long")) - F.lit(limit)
    totals = lake.read_batches(spark, root, *PROGRESS, PROGRESS_SCHEMA).groupBy("tx_id").agg(
        F.sum("received").alias("received"), F.max("expected").alias("expected"), F.min("ended_at").alias("ended_at"),
        F.max("changed_at").alias("changed_at"), F.count_if(F.col("ended_at").isNotNull() | F.col("expected").isNotNull()).alias("ends"))
    status = (F.when(F.col("received") >= F.col("expected"), "complete")
              .when(F.col("ends") == 0, F.when(F.col("changed_at") > late, "open").otherwise("unannounced"))
              .when(F.col("ended_at") <= late, "timed_out").otherwise("waiting"))
    return totals.select("tx_id", "expected", "received", "ended_at", status.alias("status"))


def publish_order_lines(spark: SparkSession, root: str, target: str, *, finished: bool = True, limit: dt.timedelta = TIME_LIMIT) -> DataFrame:
    """Write the order lines as whole transactions leave them to the new folder ``target``; returns them.

    Beside them go the unfinished transactions and, of those that timed out, the latest change of each line.
    While the feed goes on (``finished=False``), transactions without
    an END record wait for it too, up to ``limit`` after their last change.
    """
    def written(rows: DataFrame, table: tuple[str, str]) -> DataFrame:
        path = lake.layer_path(target, *table)
        rows.write.mode("errorifexists").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    held = ["waiting", "timed_out"] + ([] if finished else ["open"])
    unfinished = written(transactions(spark, root, limit).where(F.col("status").isin(held)), UNFINISHED)
    changes = lake.read_batches(spark, root, *CHANGES, f"tx_id string, {latest_schema((SALESORDER,))}")
    late = changes.join(unfinished.where("status = 'timed_out'"), "tx_id", "left_semi")
    written(latest_events(late, LINE, VALUES), SET_ASIDE)
    # Changes outside transactions stay out of the join, where they would all share one key.
    whole = changes.where(F.col("tx_id").isNotNull()).join(unfinished, "tx_id", "left_anti")
    applied = changes.where(F.col("tx_id").isNull()).unionByName(whole)
    return written(current_state(applied, SALESORDER), ORDER_LINES)


def run_transactions(spark: SparkSession, folder: str, root: str | None = None, *, table: str = RECORDS_TABLE,
                     max_files_per_trigger: int | None = None) -> str:
    """Read all records that ``folder`` has gained since the last run on ``root``; returns ``root``."""
    root = root or new_run_dir(spark, "transactions")
    awaited(start_changes(read_record_stream(spark, folder, table, max_files_per_trigger=max_files_per_trigger), root))
    if lake.table_exists(spark, lake.layer_path(root, *EVENTS)):
        awaited(start_progress(spark, root))
    return root


def transactional_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Current order lines without any half-finished transaction."""
    return publish_order_lines(spark, run_transactions(spark, folder), new_run_dir(spark, "whole-orders"))


# The order lines restated as DuckDB SQL over the whole feed.
TRANSACTIONAL_SQL = "WITH" + CURRENT_CUSTOMER_CTE.replace("  FROM events\n)", """  FROM events
  WHERE coalesce(json_extract_string(j, '$.transaction.id') NOT IN (
    SELECT e.tx_id
    FROM (SELECT json_extract_string(j, '$.id') AS tx_id, max(TRY_CAST(json_extract_string(j, '$.event_count') AS BIGINT)) AS expected
          FROM parsed WHERE topic = 'dbserver1.transaction' AND json_extract_string(j, '$.status') = 'END' GROUP BY 1) e
    LEFT JOIN (SELECT json_extract_string(j, '$.transaction.id') AS tx_id, count(DISTINCT (topic, key_id, line_item, lsn, op)) AS received
               FROM events GROUP BY 1) r ON r.tx_id = e.tx_id
    WHERE e.tx_id IS NOT NULL AND coalesce(coalesce(r.received, 0) < e.expected, true)), true)
)""") + "\nSELECT * FROM current_salesorder"
