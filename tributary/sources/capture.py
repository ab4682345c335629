"""Producing change records from tables.

``snapshot_to_changes`` turns every row of a source table into a snapshot
record (op ``r``), as a capture connector does for rows that exist before it
starts.  ``diff_to_changes`` compares two full snapshots of a table and emits
the net inserts, updates and deletes between them.  Both work on any
DataFrame (a Parquet table or a partitioned JDBC read) and stay distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.plans.specs import TOPIC_PREFIX

JSON_OPTIONS = {"ignoreNullFields": "false"}


def snapshot_to_changes(df: DataFrame, table: str, keys: list[str] | None,
                        prefix: str = TOPIC_PREFIX) -> DataFrame:
    """One snapshot record per row: topic, op 'r', row_key JSON (NULL for a
    keyless table) and after_json holding the row's columns under their names,
    NULLs kept as JSON null."""
    row = F.to_json(F.struct(*[F.col(c) for c in df.columns]), JSON_OPTIONS)
    key = F.to_json(F.struct(*[F.col(k) for k in keys]), JSON_OPTIONS) if keys else F.lit(None).cast("string")
    return df.select(F.lit(prefix + table).alias("topic"), F.lit("r").alias("op"),
                     key.alias("row_key"), row.alias("after_json"))



def diff_to_changes(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """Net changes between two snapshots keyed by ``keys``.

    Identical repeated rows count once.  A key only in ``new`` gives 'c', only
    in ``old`` gives 'd', and in both with any value different (exactly: case
    and blanks matter, NULL equals only NULL) gives 'u'.  The old values are
    returned as ``before_*`` and the new as ``after_*``.
    """
    values = [c for c in old.columns if c not in keys]
    o = old.dropDuplicates().select(*keys, F.struct(*values).alias("_b"), F.lit(True).alias("_in_old"))
    n = new.dropDuplicates().select(*keys, F.struct(*values).alias("_a"), F.lit(True).alias("_in_new"))
    j = o.join(n, keys, "full_outer")
    op = (F.when(F.col("_in_old").isNull(), "c")
          .when(F.col("_in_new").isNull(), "d")
          .when(~F.col("_b").eqNullSafe(F.col("_a")), "u"))
    out = j.withColumn("op", op).filter(F.col("op").isNotNull())
    return out.select(*keys, "op", *[F.col("_b." + v).alias("before_" + v) for v in values],
                      *[F.col("_a." + v).alias("after_" + v) for v in values])


def apply_diff(old: DataFrame, diff: DataFrame, keys: list[str]) -> DataFrame:
    """Apply the changes of :func:`diff_to_changes` to ``old``."""
    values = [c for c in old.columns if c not in keys]
    base = old.dropDuplicates().join(diff.select(*keys).distinct(), keys, "left_anti")
    added = diff.filter(F.col("op").isin("c", "u")).select(
        *keys, *[F.col("after_" + v).alias(v) for v in values])
    return base.unionByName(added)
