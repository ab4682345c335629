"""Repair of a medallion run in which some Silver or Gold writes failed.

The stream records the outcome of every write.  ``repair`` takes the failed ones
that nothing has made good yet, reads just their micro-batches from Bronze, and
writes them to the tables that lack them.  It replaces whole batches, so a repair
that is itself interrupted can simply run again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import utc_now
from tributary.plans.medallion import BRONZE_TABLE
from tributary.plans.specs import RETAIL, TableSpec
from tributary.sources import lake
from tributary.streaming.medallion import layer_rows, table_counts, typed_batch

BATCH = lake.BATCH_COLUMNS
# A write that fails again after its repair has a new processing time.
FAILURE = [*BATCH, "layer", "table_name", "processed_at"]
REPAIRS = ("_meta", "repairs")


def open_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed writes of Silver and Gold tables that no repair has made good.

    A failed Bronze write is not among them: it fails its batch, which the stream reads again.
    """
    outcomes = lake.read_layer(spark, root, "_meta", "batch_metrics", drop_batch_columns=False)
    failed = outcomes.where((F.col("status") == "failed") & (F.col("layer") != "bronze")).select(*FAILURE)
    if lake.table_exists(spark, lake.layer_path(root, *REPAIRS)):
        failed = failed.join(spark.read.parquet(lake.layer_path(root, *REPAIRS)), FAILURE, "left_anti")
    return failed


def repair(spark: SparkSession, root: str, specs: tuple[TableSpec, ...] = RETAIL) -> dict[tuple[str, str], int]:
    """Write what the failed writes left out; returns the rows written to each repaired (layer, table)."""
    failures = open_failures(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    lacking = {tuple(r) for r in failures.select("layer", "table_name").distinct().collect()}
    rebuilt: dict[tuple[str, str], int] = {}
    if not lacking:
        failures.unpersist()
        return rebuilt
    bronze = lake.read_layer(spark, root, "bronze", BRONZE_TABLE, drop_batch_columns=False)
    typed = typed_batch(bronze.join(failures.select(*BATCH).distinct(), BATCH, "left_semi"), specs, tuple(BATCH)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for layer in ("silver", "gold"):
            for s in specs:
                table = s.silver_table if layer == "silver" else s.gold_table
                if (layer, table) not in lacking:
                    continue
                failed = failures.where((F.col("layer") == layer) & (F.col("table_name") == table))
                here = typed.join(failed.select(*BATCH), BATCH, "left_semi")
                lake.replace_batches(layer_rows(here, s, layer, utc_now(), tuple(BATCH)), root, layer, table)
                lake.layer_append(failed, root, *REPAIRS)
                rebuilt[layer, table] = here.where(F.col(s.table).isNotNull()).count()
        return rebuilt
    finally:
        typed.unpersist()
        failures.unpersist()


def repaired_tables(spark: SparkSession, root: str, rebuilt: dict[tuple[str, str], int]) -> DataFrame:
    """Every table of the run with the rows that a repair wrote to it, and all of its rows."""
    wrote = spark.createDataFrame([(*table, n) for table, n in rebuilt.items()], "layer string, table_name string, n_rebuilt long")
    return (table_counts(spark, root).join(wrote, ["layer", "table_name"], "left")
            .select("layer", "table_name", F.coalesce("n_rebuilt", F.lit(0).cast("long")).alias("n_rebuilt"), "n_rows"))
