"""Shared steps of the batch jobs: read the feed once, parse it, write results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators.envelope import entity_events, parse_envelope
from tributary.plans.specs import TableSpec
from tributary.session import new_run_dir
from tributary.sources.records import read_records


def parsed_feed(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The recorded feed with its envelopes parsed; ``columns`` prunes the scan."""
    records = read_records(spark, folder)
    if columns is not None:
        need = list(dict.fromkeys([*columns, "value"]))
        records = records.select(*need)
        return parse_envelope(records, keep=[c for c in need if c != "value"] + ["value"])
    return parse_envelope(records)


def typed_events(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    parsed = parsed_feed(spark, folder, ["topic", "partition", "offset"])
    return entity_events(parsed, spec)


def write_table(spark: SparkSession, df: DataFrame, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write a job's result as a table in a fresh run folder and read it back."""
    path = f"{new_run_dir(spark, name)}/{name}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = spark.read.parquet(path)
    return out.select(*df.columns)
