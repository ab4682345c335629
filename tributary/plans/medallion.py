"""The medallion tables: Bronze, three Silver and three Gold tables.

Silver and Gold are derived from one typed DataFrame per table (the Gold
rows are the Silver rows without ``processed_at``, under source-style names),
so the two layers cannot drift apart.  Each table gets one row per event with
an after image, not one per key: the layers are append-only logs, and the
state queries derive current rows from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import utc_instant, utc_now
from tributary.operators.envelope import after, image_rows, parse_envelope, typed_fields
from tributary.plans.specs import RETAIL, SUBSCRIPTION, TableSpec
from tributary.sources import lake
from tributary.sources.records import RECORD_COLUMNS, read_records, subscribe

LAYERS = ("bronze", "silver", "gold")
BRONZE_TABLE = "all_events"


def typed_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of one table under its Silver names, NULL keys dropped."""
    rows = image_rows(parsed, spec).select(*typed_fields(after(), spec, "silver"))
    return rows.filter(F.col(spec.required("silver")).isNotNull())


def silver_rows(typed: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """Silver rows: typed rows plus one processing time for the whole batch."""
    stamp = utc_instant(processed_at) if processed_at is not None else F.current_timestamp()
    return typed.withColumn("processed_at", stamp)


def gold_rows(typed: DataFrame, spec: TableSpec) -> DataFrame:
    """Gold rows: the same typed rows under the Gold names."""
    return typed.select(*[F.col(f.silver).alias(f.gold)
                          for f in spec.fields if f.silver and f.gold])


def silver_table(parsed: DataFrame, spec: TableSpec,
                 processed_at: dt.datetime | None = None) -> DataFrame:
    return silver_rows(typed_rows(parsed, spec), processed_at)


def gold_table(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    return gold_rows(typed_rows(parsed, spec), spec)


def layer_tables(raw: DataFrame, processed_at: dt.datetime,
                 specs: tuple[TableSpec, ...] = RETAIL) -> list[tuple[str, str, DataFrame]]:
    """The seven (layer, table, rows) outputs of one batch of raw records, in
    write order: Bronze, then Silver, then Gold."""
    parsed = parse_envelope(raw.select("topic", "value"), keep=["topic"])
    typed = {s.table: typed_rows(parsed, s) for s in specs}
    out = [("bronze", BRONZE_TABLE, raw.select(*RECORD_COLUMNS))]
    out += [("silver", s.silver_table, silver_rows(typed[s.table], processed_at)) for s in specs]
    out += [("gold", s.gold_table, gold_rows(typed[s.table], s)) for s in specs]
    return out



def replay_bronze(bronze: DataFrame, start=None, end=None,
                  specs: tuple[TableSpec, ...] = RETAIL,
                  processed_at: dt.datetime | None = None) -> list[tuple[str, str, DataFrame]]:
    """Silver and Gold rebuilt from Bronze, optionally for broker time in [start, end)."""
    rows = bronze
    if start is not None:
        rows = rows.filter(F.col("timestamp") >= utc_instant(start))
    if end is not None:
        rows = rows.filter(F.col("timestamp") < utc_instant(end))
    stamp = processed_at or utc_now()
    return [t for t in layer_tables(rows, stamp, specs) if t[0] != "bronze"]


def layer_counts(spark: SparkSession, root: str, tables: list[tuple[str, str]]) -> DataFrame:
    """(layer, table_name, n_rows) of the written tables that exist."""
    parts = []
    for layer, table in tables:
        path = lake.layer_path(root, layer, table)
        if lake.table_exists(spark, path):
            # A table whose batches had no rows has no file to take a schema from.
            parts.append(spark.read.schema("epoch_id bigint").parquet(path).select(
                F.lit(layer).alias("layer"), F.lit(table).alias("table_name")))
    if not parts:
        return spark.createDataFrame([], "layer string, table_name string, n_rows bigint")
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("layer", "table_name").agg(F.count(F.lit(1)).alias("n_rows"))



def subscribed_records(spark: SparkSession, folder: str, pattern: str = SUBSCRIPTION) -> DataFrame:
    return subscribe(read_records(spark, folder), pattern)
