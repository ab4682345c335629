"""Batch jobs for the Silver and Gold tables and queries over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import utc_now
from tributary.operators.envelope import after, image_rows, typed_fields
from tributary.operators.star import category_of
from tributary.plans import medallion as M
from tributary.plans.common import parsed_feed
from tributary.plans.envelope_sql import (
    ENVELOPE_CTE, PRODUCT_NAME_SQL, PRODUCT_PRICE_SQL, json_number, json_text)
from tributary.plans.specs import CUSTOMER, PRODUCT, SALESORDER, TableSpec
from tributary.session import new_run_dir
from tributary.sources import lake

# Broker-time range of the Bronze replay: 2026-04-21 00:00 to 2026-04-22 00:00 UTC.
REPLAY_START = dt.datetime(2026, 4, 21)
REPLAY_END = dt.datetime(2026, 4, 22)


def _now() -> dt.datetime:
    return utc_now()


def _layer_job(spark: SparkSession, folder: str, spec: TableSpec, layer: str) -> DataFrame:
    parsed = parsed_feed(spark, folder, ["topic"])
    if layer == "silver":
        rows, table = M.silver_table(parsed, spec, _now()), spec.silver_table
    else:
        rows, table = M.gold_table(parsed, spec), spec.gold_table
    root = new_run_dir(spark, f"{layer}-{table}")
    path = lake.layer_append(rows, root, layer, table)
    return spark.read.parquet(path).select(*rows.columns)


def silver_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Typed customer rows, one per customer event with an after image."""
    return _layer_job(spark, folder, CUSTOMER, "silver")


def silver_product(spark: SparkSession, folder: str) -> DataFrame:
    """Typed product rows, reading both source spellings of name and price."""
    return _layer_job(spark, folder, PRODUCT, "silver")


def silver_salesorder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order-line rows, one per order-line event with an after image."""
    return _layer_job(spark, folder, SALESORDER, "silver")


def gold_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return _layer_job(spark, folder, CUSTOMER, "gold")


def gold_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return _layer_job(spark, folder, PRODUCT, "gold")


def gold_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _layer_job(spark, folder, SALESORDER, "gold")


def dimension_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that repeat in the append-only Gold dimensions, with how many
    distinct row versions each holds (a join to them would over-count).

    Both dimensions come from one pass: every dimension row is typed into one
    struct holding the fields of both (NULL for the other dimension), so one
    aggregation keyed by (topic, key) counts rows and distinct versions.
    """
    specs = (CUSTOMER, PRODUCT)
    parsed = parsed_feed(spark, folder, ["topic"]).filter(
        F.col("topic").isin(*[s.topic for s in specs]) & F.col("parsed") & F.col("has_after"))
    names = [f.gold for s in specs for f in s.fields if f.silver and f.gold]
    fields = []
    for s in specs:
        cond = F.col("topic") == s.topic
        fields += [F.when(cond, c) for c in typed_fields(after(), s, "gold")]
    rows = parsed.select("topic", F.struct(*fields).alias("row"))
    rows = rows.select("topic", F.col("row").cast(
        "struct<" + ", ".join(f"{n}:{t}" for n, t in zip(names, _gold_types(specs))) + ">").alias("row"))
    key = F.coalesce(*[F.when(F.col("topic") == s.topic, F.col("row." + s.required("gold"))) for s in specs])
    keyed = rows.select("topic", key.alias("key_id"), "row").filter(F.col("key_id").isNotNull())
    agg = keyed.groupBy("topic", "key_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                               F.count_distinct("row").alias("n_versions"))
    dim = F.coalesce(*[F.when(F.col("topic") == s.topic, F.lit(s.gold_table)) for s in specs])
    return agg.filter(F.col("n_rows") >= 2).select(dim.alias("dim"), "key_id", "n_rows", "n_versions")


def _gold_types(specs) -> list[str]:
    return [f.type for s in specs for f in s.fields if f.silver and f.gold]


def star_units_by_category_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Units sold per category from the snapshot (op 'r') events alone."""
    parsed = parsed_feed(spark, folder, ["topic", "partition", "offset"])
    snap = parsed.filter(F.col("op") == "r")
    dim_rows = image_rows(snap, PRODUCT).select(
        "partition", "offset", *typed_fields(after(), PRODUCT, "gold"))
    dim_rows = dim_rows.filter(F.col("productid").isNotNull())
    dim = (dim_rows.groupBy("productid")
           .agg(F.max(F.struct("offset", "partition", "category")).alias("_d"))
           .select("productid", F.col("_d.category").alias("category")))
    fact = M.gold_table(snap, SALESORDER)
    # Pre-aggregate the fact per product before the join: a hot product is
    # reduced map-side instead of being shuffled line by line.
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))
    joined = per_product.join(dim, per_product["product_id"] == dim["productid"], "left")
    return (joined.groupBy(category_of(joined["product_id"], joined["category"]).alias("category"))
            .agg(F.sum("lines").alias("lines"), F.sum("units").cast("bigint").alias("units")))


def replay_bronze(spark: SparkSession, folder: str, start: dt.datetime | None = REPLAY_START,
                  end: dt.datetime | None = REPLAY_END) -> DataFrame:
    """Rebuild Silver and Gold from Bronze (read as a batch) for broker time
    in [start, end); returns the rebuilt tables' row counts."""
    bronze = M.subscribed_records(spark, folder)
    root = new_run_dir(spark, "replay")
    written = []
    for layer, table, df in M.replay_bronze(bronze, start, end, processed_at=_now()):
        if not df.isEmpty():
            lake.layer_append(df, root, layer, table)
            written.append((layer, table))
    return M.layer_counts(spark, root, written)


# ---------------------------------------- the results restated as DuckDB SQL

def _image_rows_sql(topic: str, select: str, key: str) -> str:
    return ("WITH" + ENVELOPE_CTE + f"""
SELECT * FROM (
  SELECT {select} FROM parsed
  WHERE topic = '{topic}' AND j IS NOT NULL AND has_after
) WHERE {key} IS NOT NULL""")


GOLD_DIM_CUSTOMER_SQL = _image_rows_sql(
    "dbserver1.public.customer",
    f"{json_number('aft', 'customerid', 'BIGINT')} AS customerid, {json_text('aft', 'firstname')} AS firstname, "
    f"{json_text('aft', 'lastname')} AS lastname, {json_text('aft', 'emailaddress')} AS emailaddress",
    "customerid")

GOLD_DIM_PRODUCT_SQL = _image_rows_sql(
    "dbserver1.public.product",
    f"{json_number('aft', 'productid', 'BIGINT')} AS productid, {PRODUCT_NAME_SQL} AS name, "
    f"{json_text('aft', 'category')} AS category, {PRODUCT_PRICE_SQL} AS price",
    "productid")

GOLD_FACT_SALES_SQL = _image_rows_sql(
    "dbserver1.public.salesorder",
    f"{json_number('aft', 'salesorderid', 'BIGINT')} AS order_id, "
    f"{json_number('aft', 'customerid', 'BIGINT')} AS customer_id, "
    f"{json_number('aft', 'productid', 'BIGINT')} AS product_id, "
    f"{json_number('aft', 'orderqty', 'INTEGER')} AS quantity, {json_text('aft', 'orderdate')} AS order_date",
    "order_id")

DIMENSION_KEY_DUPLICATES_SQL = (
    "WITH c AS (" + GOLD_DIM_CUSTOMER_SQL + "), p AS (" + GOLD_DIM_PRODUCT_SQL + """)
SELECT 'dim_customer' AS dim, customerid AS key_id, count(*) AS n_rows,
       count(DISTINCT (customerid, firstname, lastname, emailaddress)) AS n_versions
FROM c GROUP BY customerid HAVING count(*) >= 2
UNION ALL
SELECT 'dim_product', productid, count(*), count(DISTINCT (productid, name, category, price))
FROM p GROUP BY productid HAVING count(*) >= 2""")

STAR_UNITS_BY_CATEGORY_SNAPSHOT_SQL = "WITH" + ENVELOPE_CTE + f""",
snap AS (SELECT * FROM parsed WHERE j IS NOT NULL AND op = 'r' AND has_after),
dim AS (
  SELECT productid, category FROM (
    SELECT {json_number('aft', 'productid', 'BIGINT')} AS productid,
           {json_text('aft', 'category')} AS category,
           row_number() OVER (PARTITION BY {json_number('aft', 'productid', 'BIGINT')}
                              ORDER BY "offset" DESC, "partition" DESC) AS rn
    FROM snap WHERE topic = 'dbserver1.public.product')
  WHERE rn = 1 AND productid IS NOT NULL
),
fact AS (
  SELECT * FROM (
    SELECT {json_number('aft', 'salesorderid', 'BIGINT')} AS order_id,
           {json_number('aft', 'productid', 'BIGINT')} AS product_id,
           {json_number('aft', 'orderqty', 'INTEGER')} AS quantity
    FROM snap WHERE topic = 'dbserver1.public.salesorder')
  WHERE order_id IS NOT NULL
)
SELECT CASE WHEN f.product_id IS NULL OR d.category IS NULL THEN '(unknown)' ELSE d.category END AS category,
       count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact f LEFT JOIN dim d ON f.product_id = d.productid GROUP BY 1"""

