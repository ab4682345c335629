"""Seed-folder jobs: load, scan one file, and check table and column names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.plans.specs import RETAIL
from tributary.session import new_run_dir
from tributary.sources import seed as S

# Types of the known source tables' columns, by normalised name.
KNOWN_TYPES = {s.table: dict(s.source_columns) for s in RETAIL}


def seed_load(spark: SparkSession, folder: str, min_files: int = 3,
              max_files: int | None = 3) -> DataFrame:
    """Load the first ``max_files`` seed files into replaced tables; row counts
    are read back from the written tables."""
    root = new_run_dir(spark, "seed-load")
    out = S.load_seed_folder(spark, folder, f"{root}/tables", min_files=min_files,
                             max_files=max_files, scratch=f"{root}/scratch")
    return out.select("table_name", "n_rows")


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Load every seed file (no file cap; a later file replaces an earlier one
    that normalises to the same table) and report each table's rows."""
    root = new_run_dir(spark, "seed-load-all")
    return S.load_seed_folder(spark, folder, f"{root}/tables", min_files=1, max_files=None,
                              replace_collisions=True, scratch=f"{root}/scratch")


def csv_scan(spark: SparkSession, folder: str, file_name: str = "Product.csv") -> DataFrame:
    """One seed file parsed into typed rows with normalised column names."""
    files = {f.name: f for f in S.list_folder(spark, folder)}
    f = files[file_name]
    table = S.table_names(spark, [f]).first().table_name
    root = new_run_dir(spark, "csv-scan")
    return S.read_seed_csv(spark, S.readable_path(spark, f, f"{root}/scratch"),
                           KNOWN_TYPES.get(table))


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every table name (file stem) and column name (header field) of the
    non-empty seed CSV files, with its normalised form."""
    files = [f for f in S.csv_candidates(spark, folder) if f.length > 0]
    root = new_run_dir(spark, "normalize-names")
    return S.header_names(spark, files, f"{root}/scratch")


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised table names held by two or more seed CSV files."""
    names = S.table_names(spark, S.csv_candidates(spark, folder))
    agg = names.groupBy("table_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_files"),
        F.array_sort(F.collect_list("file")).alias("files"))
    return agg.filter(F.col("n_files") >= 2)
