"""Jobs over the source tables: snapshot capture, nightly-extract diffs,
snapshot completeness and key conflicts in the keyless source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import json as J
from tributary.plans.common import parsed_feed
from tributary.plans.envelope_sql import ENVELOPE_CTE, json_number, json_text
from tributary.plans.specs import RETAIL, TableSpec
from tributary.sources.capture import diff_to_changes
from tributary.sources.capture import snapshot_to_changes
from tributary.sources.records import table_path

SOURCE_TABLES = {"customer": "customer_rows", "product": "product_rows",
                 "salesorder": "salesorder_rows"}
EXTRACTS_TABLE = "store_product_extracts"
# The two consecutive nightly extracts compared by the diff job.
DIFF_OLD = dt.date(2026, 3, 4)
DIFF_NEW = dt.date(2026, 3, 5)


def source_table(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    df = spark.read.parquet(table_path(folder, SOURCE_TABLES[spec.table]))
    return df.select(*[F.col(c).cast(t) for c, t in spec.source_columns])


def _keyed(spec: TableSpec) -> list[str] | None:
    # The order-line table has no primary key, so its records carry none.
    return None if len(spec.key) > 1 else list(spec.key)


def snapshot_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the three source tables as a snapshot record on its topic."""
    parts = [snapshot_to_changes(source_table(spark, folder, s), s.table, _keyed(s)) for s in RETAIL]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def diff_capture(spark: SparkSession, folder: str, old_day: dt.date = DIFF_OLD,
                 new_day: dt.date = DIFF_NEW) -> DataFrame:
    """Insert, update and delete changes between two nightly product extracts."""
    ex = spark.read.parquet(table_path(folder, EXTRACTS_TABLE))
    cols = ["productid", "productname", "category", "listprice"]
    old = ex.filter(F.col("extract_date") == F.lit(old_day)).select(*cols)
    new = ex.filter(F.col("extract_date") == F.lit(new_day)).select(*cols)
    return diff_to_changes(old, new, ["productid"])


def _combined_row(specs) -> tuple[list[str], list]:
    """Column names and per-topic typed values of a struct that holds the
    source columns of every table (NULL for the other tables' columns)."""
    names, cols = [], []
    for spec in specs:
        for c, t in spec.source_columns:
            names.append(f"{spec.table}__{c}")
            cols.append((spec, c, t))
    return names, cols


def snapshot_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per source table: its rows, the snapshot records on its topic, and how
    many rows a snapshot record reproduces exactly (multiset matching).

    One pass over the feed: snapshot records of all three topics are typed
    into one combined row (each table's columns, NULL for the others), and
    the source tables are mapped into the same shape, so one grouped count
    per side and one join match every table.
    """
    parsed = parsed_feed(spark, folder, ["topic", "partition", "offset"])
    snaps = (parsed.filter(F.col("topic").isin(*[s.topic for s in RETAIL]) & (F.col("op") == "r"))
             .dropDuplicates(["topic", "partition", "offset"]))
    names, cols = _combined_row(RETAIL)
    env = F.col("env")
    rec_row = F.struct(*[F.when(F.col("topic") == spec.topic,
                                J.typed(J.get(env, J.json_path("after", c)), t)).alias(n)
                         for n, (spec, c, t) in zip(names, cols)])
    records = snaps.select(F.col("topic"), rec_row.alias("row"))
    sources = None
    for spec in RETAIL:
        src = source_table(spark, folder, spec)
        row = F.struct(*[(F.col(c) if sp is spec else F.lit(None)).cast(t).alias(n)
                         for n, (sp, c, t) in zip(names, cols)])
        part = src.select(F.lit(spec.topic).alias("topic"), row.alias("row"))
        sources = part if sources is None else sources.unionByName(part)
    r_counts = records.groupBy("topic", "row").agg(F.count(F.lit(1)).alias("_r"))
    s_counts = sources.groupBy("topic", "row").agg(F.count(F.lit(1)).alias("_s"))
    matched = (s_counts.join(r_counts, ["topic", "row"], "inner")
               .groupBy("topic").agg(F.sum(F.least("_s", "_r")).alias("matched")))
    n_src = sources.groupBy("topic").agg(F.count(F.lit(1)).alias("source_rows"))
    n_rec = snaps.groupBy("topic").agg(F.count(F.lit(1)).alias("snapshot_records"))
    out = n_src.join(n_rec, "topic", "left").join(matched, "topic", "left")
    table = F.coalesce(*[F.when(F.col("topic") == s.topic, F.lit(s.table)) for s in RETAIL])
    return out.select(table.alias("table_name"), "source_rows",
                      F.coalesce("snapshot_records", F.lit(0)).cast("bigint").alias("snapshot_records"),
                      F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"))


def source_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys held by two or more rows of the keyless source tables, and how many
    distinct full rows they hold (NULL equals NULL, text compared exactly)."""
    parts = []
    for spec in RETAIL:
        src = source_table(spark, folder, spec)
        key = list(spec.key)
        line = F.col(key[1]) if len(key) > 1 else F.lit(None).cast("bigint")
        rows = src.filter(F.col(key[0]).isNotNull() & (line.isNotNull() if len(key) > 1 else F.lit(True)))
        agg = rows.groupBy(F.col(key[0]).alias("key_id"), line.alias("line_item")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct(*src.columns)).alias("n_distinct"))
        parts.append(agg.filter(F.col("n_rows") >= 2).select(
            F.lit(spec.table).alias("table_name"), "key_id", "line_item", "n_rows", "n_distinct"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---------------------------------------- the results restated as DuckDB SQL

DIFF_CAPTURE_SQL = """
WITH o AS (SELECT DISTINCT productid, productname, category, listprice FROM store_product_extracts
           WHERE extract_date = DATE '2026-03-04'),
     n AS (SELECT DISTINCT productid, productname, category, listprice FROM store_product_extracts
           WHERE extract_date = DATE '2026-03-05')
SELECT coalesce(o.productid, n.productid) AS productid,
       CASE WHEN o.productid IS NULL THEN 'c' WHEN n.productid IS NULL THEN 'd' ELSE 'u' END AS op,
       o.productname AS before_productname, o.category AS before_category, o.listprice AS before_listprice,
       n.productname AS after_productname, n.category AS after_category, n.listprice AS after_listprice
FROM o FULL OUTER JOIN n ON o.productid = n.productid
WHERE o.productid IS NULL OR n.productid IS NULL
   OR o.productname IS DISTINCT FROM n.productname OR o.category IS DISTINCT FROM n.category
   OR o.listprice IS DISTINCT FROM n.listprice"""

SOURCE_KEY_CONFLICTS_SQL = """
SELECT 'customer' AS table_name, customerid AS key_id, CAST(NULL AS BIGINT) AS line_item,
       count(*) AS n_rows, count(DISTINCT (customerid, firstname, lastname, emailaddress)) AS n_distinct
FROM customer_rows WHERE customerid IS NOT NULL GROUP BY customerid HAVING count(*) >= 2
UNION ALL
SELECT 'product', productid, NULL, count(*),
       count(DISTINCT (productid, productname, category, listprice))
FROM product_rows WHERE productid IS NOT NULL GROUP BY productid HAVING count(*) >= 2
UNION ALL
SELECT 'salesorder', salesorderid, lineitem, count(*),
       count(DISTINCT (salesorderid, orderdate, customerid, lineitem, productid, orderqty, lineitemtotal))
FROM salesorder_rows WHERE salesorderid IS NOT NULL AND lineitem IS NOT NULL
GROUP BY salesorderid, lineitem HAVING count(*) >= 2"""


def _snapshot_completeness_sql() -> str:
    sql_types = {"bigint": "BIGINT", "double": "DOUBLE"}
    ctes, selects = [], []
    for spec in RETAIL:
        cols = [c for c, _ in spec.source_columns]
        typed = ", ".join(
            (json_text("aft", c) if t == "string" else json_number("aft", c, sql_types[t])) + f" AS {c}"
            for c, t in spec.source_columns)
        on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM r.{c}" for c in cols)
        src = SOURCE_TABLES[spec.table]
        ctes.append(f"""{spec.table}_src AS (SELECT {", ".join(cols)}, count(*) AS n FROM {src} GROUP BY ALL),
{spec.table}_rec AS (
  SELECT {", ".join(cols)}, count(*) AS n FROM (
    SELECT {typed} FROM snaps WHERE topic = '{spec.topic}')
  GROUP BY ALL)""")
        selects.append(f"""SELECT '{spec.table}' AS table_name, (SELECT count(*) FROM {src}) AS source_rows,
       (SELECT count(*) FROM snaps WHERE topic = '{spec.topic}') AS snapshot_records,
       CAST(coalesce((SELECT sum(least(s.n, r.n)) FROM {spec.table}_src s JOIN {spec.table}_rec r ON {on}), 0)
            AS BIGINT) AS matched""")
    return ("WITH" + ENVELOPE_CTE + """,
snaps AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM parsed WHERE j IS NOT NULL AND op = 'r'),
""" + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(selects))


SNAPSHOT_COMPLETENESS_SQL = _snapshot_completeness_sql()
