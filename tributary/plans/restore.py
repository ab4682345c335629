"""The source tables as they stood at any commit time, from stored month-end states.

``store_changes`` keeps the typed changes of all tables, partitioned by the load
that brought them and the month of their commit.  ``store_state`` folds them into
each row's latest change up to a month's end, deletes included.  ``latest_at``
starts from the newest state before the wanted time and reads only what that
state lacks: the months after it, and loads that came after it was stored.  A
change that arrives months late therefore counts without any state being built again.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import utc_month_of_millis
from tributary.operators.changes import ORDER, ROW_KEY, as_of, key_columns, latest_events, state_columns, typed_changes, value_names
from tributary.plans.common import parsed_feed
from tributary.plans.envelope_sql import CURRENT_CUSTOMER_CTE
from tributary.plans.sales import month_of
from tributary.plans.specs import RETAIL, SALESORDER, TableSpec
from tributary.session import new_run_dir
from tributary.sources.lake import table_exists

# Last moment before the change to undo: 2026-05-20 12:00:00 UTC.
RESTORE_AT_MS = 1779278400000
STORED_MONTHS = (202603, 202604)
CLOSED_MONTHS = (202603, 202604, 202605)
REVENUE = "decimal(29,4)"


def month_end_ms(month: int) -> int:
    """The last millisecond (UTC) of a month such as 202604."""
    following = dt.datetime(month // 100 + month % 100 // 12, month % 100 % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return int(following.timestamp()) * 1000 - 1


def month_of_ms(at_ms: int) -> int:
    day = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=at_ms)
    return day.year * 100 + day.month


def store_changes(changes: DataFrame, root: str, load: int) -> None:
    """Add one load of typed changes; loads are numbered upwards, and writing one again replaces it.

    Changes without a commit time belong to no point in time and are left out.
    """
    (changes.where(F.col("source_ts_ms").isNotNull())
     .select("*", F.lit(load).alias("load"), utc_month_of_millis(F.col("source_ts_ms")).alias("month"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load", "month").parquet(f"{root}/changes"))


def newest_state(spark: SparkSession, root: str, at_ms: int) -> tuple[DataFrame, int, int] | None:
    """The newest stored state that ends by ``at_ms``, its month, and the last load in it."""
    if not table_exists(spark, f"{root}/states"):
        return None
    states = spark.read.parquet(f"{root}/states").where(F.col("month") < month_of_ms(at_ms + 1))
    last = states.agg(F.max(F.struct("month", "load")).alias("last")).first()["last"]
    return last and (states.where((F.col("month") == last["month"]) & (F.col("load") == last["load"])), last["month"], last["load"])


def latest_at(spark: SparkSession, root: str, at_ms: int) -> DataFrame:
    """Each row's latest change among those committed by ``at_ms``, however late they arrived."""
    changes = spark.read.parquet(f"{root}/changes").where(F.col("month") <= month_of_ms(at_ms))
    changes, state = as_of(changes, at_ms), newest_state(spark, root, at_ms)
    if state:
        stored, month, load = state
        changes = changes.where((F.col("month") > month) | (F.col("load") > load)).unionByName(stored)
    return latest_events(changes, ROW_KEY, [c for c in changes.columns if c not in (*ROW_KEY, *ORDER, "op", "load", "month")])


def store_state(spark: SparkSession, root: str, month: int) -> None:
    """Store each row's latest change at the end of a month, from all loads so far."""
    load = spark.read.parquet(f"{root}/changes").agg(F.max("load")).first()[0]
    if load is not None:
        latest_at(spark, root, month_end_ms(month)).write.mode("errorifexists").parquet(f"{root}/states/month={month}/load={load}")


def rows_of(latest: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of one table that the latest changes leave."""
    names = dict(zip(key_columns(spec), ["key_id", "line_item"]))
    live = latest.where((F.col("topic") == spec.topic) & (F.col("op") != "d"))
    return live.select(*[F.col(names.get(c, c)).alias(c) for c in state_columns(spec)])


def restore(spark: SparkSession, root: str, at_ms: int, target: str, specs: tuple[TableSpec, ...] = RETAIL) -> dict[str, str]:
    """Write every table as it stood at ``at_ms`` below the new folder ``target``; returns their paths."""
    latest = latest_at(spark, root, at_ms).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = {s.table: f"{target}/{s.table}" for s in specs}
        for s in specs:
            rows_of(latest, s).write.mode("errorifexists").parquet(paths[s.table])
        return paths
    finally:
        latest.unpersist()


def one_table(spark: SparkSession, paths: dict[str, str], specs: tuple[TableSpec, ...] = RETAIL) -> DataFrame:
    """The rows of all restored tables; columns that a table lacks are NULL."""
    out = None
    for s in specs:
        rows = spark.read.parquet(paths[s.table]).withColumnsRenamed(dict(zip(key_columns(s), ["key_id", "line_item"])))
        rows = rows.withColumn("table_name", F.lit(s.table))
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select("table_name", "key_id", "line_item", *value_names(specs))


def stored_feed(spark: SparkSession, folder: str, months: tuple[int, ...], specs: tuple[TableSpec, ...] = RETAIL) -> str:
    """Store a recorded feed as one load, and the state at the end of each month; returns their folder."""
    root = new_run_dir(spark, "states")
    store_changes(typed_changes(parsed_feed(spark, folder, ["topic", "partition", "offset"]), specs), root, 1)
    for month in months:
        store_state(spark, root, month)
    return root


def restore_tables(spark: SparkSession, folder: str, at_ms: int = RESTORE_AT_MS) -> DataFrame:
    """All source tables as they stood before a bad change; written as tables, returned as one."""
    root = stored_feed(spark, folder, STORED_MONTHS)
    return one_table(spark, restore(spark, root, at_ms, new_run_dir(spark, "restored")))


def revenue_restatements(spark: SparkSession, folder: str, months: tuple[int, ...] = CLOSED_MONTHS) -> DataFrame:
    """How the revenue of closed months changed by the next month-end close.

    A line's states at all closes meet in one row; where its month changed, it is
    cancelled in the old one and added to the new one.
    """
    root = stored_feed(spark, folder, months, (SALESORDER,))
    books = None
    for month in months:
        lines = rows_of(latest_at(spark, root, month_end_ms(month)), SALESORDER).where("order_date <> ''").select(
            "order_id", "line_item", F.lit(month).alias("close"),
            F.struct(month_of(F.col("order_date")).alias("month"), F.coalesce("line_total", F.lit(0).cast("decimal(19,4)")).alias("total")).alias("line"))
        books = lines if books is None else books.unionByName(lines)
    at_close = {m: F.max(F.when(F.col("close") == m, F.col("line"))).alias(f"at_{m}") for m in months}
    lines = books.groupBy("order_id", "line_item").agg(*at_close.values())

    def compared(before: int, after: int) -> list:
        a, b = F.col(f"at_{before}"), F.col(f"at_{after}")
        same, last = F.coalesce(a["month"] == b["month"], F.lit(False)), f"{before // 100}-{before % 100:02d}"
        names = ["close", "last", "month", "earlier", "later"]
        close, last, none = F.lit(f"{after // 100}-{after % 100:02d}"), F.lit(last), F.lit(None).cast("decimal(19,4)")
        sides = [(a["month"], a["total"], F.when(same, b["total"])), (F.when(~same, b["month"]), none, b["total"])]
        return [F.struct(*[c.alias(n) for c, n in zip((close, last, *side), names)]) for side in sides]

    pairs = [row for before, after in zip(months, months[1:]) for row in compared(before, after)]
    rows = lines.select(F.inline(F.array(*pairs))).where("month <= last")
    parts = {"reported": "earlier", "added": "CASE WHEN earlier IS NULL THEN later END", "cancelled": "CASE WHEN later IS NULL THEN earlier END",
             "changed": "later - earlier", "restated": "later"}
    return rows.groupBy("close", "month").agg(*[F.coalesce(F.sum(F.expr(e)), F.lit(0)).cast(REVENUE).alias(n) for n, e in parts.items()])


# ---------------------------------------- the results restated as DuckDB SQL

def tables_at_sql(at_ms: int) -> str:
    """The common tables of the current-state queries, over the changes committed by ``at_ms``."""
    return "WITH" + CURRENT_CUSTOMER_CTE.replace("  FROM events\n)", f"  FROM events WHERE source_ts_ms <= {at_ms}\n)")


RESTORE_TABLES_SQL = tables_at_sql(RESTORE_AT_MS) + """
SELECT 'customer' AS table_name, customerid AS key_id, NULL::BIGINT AS line_item, firstname, lastname, emailaddress, NULL AS name, NULL AS category,
       NULL::DOUBLE AS price, NULL::BIGINT AS customer_id, NULL::BIGINT AS product_id, NULL::INT AS quantity, NULL AS order_date, NULL AS line_total
FROM current_customer
UNION ALL
SELECT 'product', productid, NULL, NULL, NULL, NULL, name, category, price, NULL, NULL, NULL, NULL, NULL FROM current_product
UNION ALL
SELECT 'salesorder', order_id, line_item, NULL, NULL, NULL, NULL, NULL, NULL, customer_id, product_id, quantity, order_date, line_total
FROM current_salesorder"""

_BOOKS = " UNION ALL ".join(
    f"SELECT * FROM ({tables_at_sql(month_end_ms(m))} SELECT {i} AS n, order_id, line_item, substr(order_date, 1, 7) AS month, "
    f"coalesce(line_total, 0) AS total FROM current_salesorder WHERE order_date <> '')" for i, m in enumerate(CLOSED_MONTHS))
REVENUE_RESTATEMENTS_SQL = f"""WITH books AS ({_BOOKS}),
closes AS (SELECT * FROM (VALUES (1, '2026-04', '2026-03'), (2, '2026-05', '2026-04')) t(n, close, last)),
a AS (SELECT c.close, c.last, b.* FROM books b JOIN closes c ON b.n = c.n - 1),
b AS (SELECT c.close, c.last, b.* FROM books b JOIN closes c ON b.n = c.n),
paired AS (
  SELECT close, month, coalesce(a.last, b.last) AS last, a.total AS earlier, b.total AS later
  FROM a FULL JOIN b USING (close, order_id, line_item, month)
)
SELECT close, month, CAST(coalesce(sum(earlier), 0) AS DECIMAL(29,4)) AS reported,
       CAST(coalesce(sum(later) FILTER (WHERE earlier IS NULL), 0) AS DECIMAL(29,4)) AS added,
       CAST(coalesce(sum(earlier) FILTER (WHERE later IS NULL), 0) AS DECIMAL(29,4)) AS cancelled,
       CAST(coalesce(sum(later - earlier), 0) AS DECIMAL(29,4)) AS changed,
       CAST(coalesce(sum(later), 0) AS DECIMAL(29,4)) AS restated
FROM paired WHERE month <= last GROUP BY close, month"""
