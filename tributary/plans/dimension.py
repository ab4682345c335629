"""The product dimension over time, and reports that need the product as it was."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.periods import in_force_on, state_periods
from tributary.operators.star import UNKNOWN
from tributary.plans.common import typed_events, write_table
from tributary.plans.envelope_sql import CURRENT_CUSTOMER_CTE, PRODUCT_PRICE_SQL
from tributary.plans.sales import current_tables
from tributary.plans.specs import PRODUCT, SALESORDER

PRODUCT_VALUES = ["name", "category", "price"]
MONEY = "decimal(38,4)"


def product_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which each product kept its name, category and price."""
    events = typed_events(spark, folder, PRODUCT).withColumnRenamed("key_id", "productid")
    return state_periods(events, "productid", PRODUCT_VALUES)


def dimension_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The type-2 product dimension: one row per product and period, with a key of its own; written as a table.

    The key is unique within this table; it is given anew when the table is built again.
    """
    rows = product_periods(spark, folder).withColumn("product_key", F.monotonically_increasing_id())
    return write_table(spark, rows.select("product_key", "productid", *PRODUCT_VALUES, "valid_from", "valid_to"), "dim_product_history")


def discounts(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Per category and month: lines, and for those with a price in force, list amount, charged amount and discount.

    Lines are summed per product and date before they look up their version, so
    a product that is on a large share of all lines has one row a day.
    """
    whole = F.col("quantity").isNotNull() & F.col("line_total").isNotNull()
    per_day = lines.groupBy("product_id", F.try_to_date("order_date", "yyyy-MM-dd").alias("day")).agg(
        F.count("*").alias("lines"), F.count_if(whole).alias("whole"),
        F.sum(F.when(whole, F.col("quantity"))).alias("units"), F.sum(F.when(whole, F.col("line_total"))).alias("charged"))
    found = in_force_on(per_day, "product_id", "day", periods, "productid", ["category", "price"])
    price = F.expr("try_cast(in_force.price AS decimal(19,4))")
    priced = price.isNotNull() & (F.col("whole") > 0)
    out = found.groupBy(F.coalesce("in_force.category", F.lit(UNKNOWN)).alias("category"), F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sum("lines").alias("lines"), F.coalesce(F.sum(F.when(priced, F.col("whole"))), F.lit(0).cast("long")).alias("priced_lines"),
        F.sum(F.when(priced, F.col("units") * price)).cast(MONEY).alias("list_amount"), F.sum(F.when(priced, F.col("charged"))).cast(MONEY).alias("charged"))
    return out.withColumn("discount", (F.col("list_amount") - F.col("charged")).cast(MONEY))


def discount_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """The list price in force on each order's date against the amount charged, by category and month."""
    [lines] = current_tables(spark, folder, SALESORDER)
    return discounts(lines, product_periods(spark, folder))


# ---------------------------------------- the results restated as DuckDB SQL

# Every day that a product was sold on is looked up among all of its events.
DISCOUNT_BY_CATEGORY_MONTH_SQL = "WITH" + CURRENT_CUSTOMER_CTE + f""",
lines AS (SELECT *, TRY_CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS day FROM current_salesorder),
states AS (
  SELECT d.product_id, d.day, e.op, json_extract_string(e.aft, '$.category') AS category,
         CAST({PRODUCT_PRICE_SQL.replace('aft', 'e.aft')} AS DECIMAL(19,4)) AS price
  FROM (SELECT DISTINCT product_id, day FROM lines) d
  JOIN events e ON e.topic = 'dbserver1.public.product' AND e.key_id = d.product_id
               AND e.source_ts_ms < epoch_ms(CAST(d.day + INTERVAL 1 DAY AS TIMESTAMP))
  QUALIFY row_number() OVER (PARTITION BY d.product_id, d.day ORDER BY e.lsn DESC NULLS LAST, e.source_ts_ms DESC, e."offset" DESC, e."partition" DESC) = 1
),
priced AS (
  SELECT l.*, s.category, CASE WHEN l.quantity IS NOT NULL AND l.line_total IS NOT NULL THEN s.price END AS price
  FROM lines l LEFT JOIN states s ON s.product_id = l.product_id AND s.day = l.day AND s.op <> 'd'
)
SELECT coalesce(category, '(unknown)') AS category, strftime(day, '%Y-%m') AS month, count(*) AS lines, count(price) AS priced_lines,
       CAST(sum(quantity * price) AS DECIMAL(38,4)) AS list_amount, CAST(sum(line_total) FILTER (WHERE price IS NOT NULL) AS DECIMAL(38,4)) AS charged,
       CAST(sum(quantity * price - line_total) AS DECIMAL(38,4)) AS discount
FROM priced GROUP BY 1, 2"""
