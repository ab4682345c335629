"""Reports on how customers come back after their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.plans.envelope_sql import CURRENT_CUSTOMER_CTE
from tributary.plans.sales import current_tables
from tributary.plans.specs import SALESORDER


def cohorts(lines: DataFrame) -> DataFrame:
    """Per month of first order and month since: customers of the cohort, those who ordered, and their revenue.

    Lines are summed per customer and month first, so a customer with a large
    share of all lines has one row a month from there on.  Lines without a
    customer or a valid date are left out.
    """
    day = F.try_to_date("order_date", "yyyy-MM-dd")
    months = (lines.where(F.col("customer_id").isNotNull()).select("customer_id", F.trunc(day, "month").alias("month"), "line_total")
              .where(F.col("month").isNotNull()).groupBy("customer_id", "month").agg(F.sum("line_total").alias("revenue")))
    placed = months.withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    later = (F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first")
    totals = placed.groupBy(F.date_format("first", "yyyy-MM").alias("cohort"), later.cast("int").alias("months_later")).agg(
        F.count("*").alias("active"), F.sum("revenue").cast("decimal(29,4)").alias("revenue"))
    # All customers of a cohort ordered in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return totals.select("cohort", "months_later", size.alias("customers"), "active", "revenue")


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers order again in the months after their first order, and what they spend."""
    [lines] = current_tables(spark, folder, SALESORDER)
    return cohorts(lines)


# ---------------------------------------- the result restated as DuckDB SQL

CUSTOMER_COHORTS_SQL = "WITH" + CURRENT_CUSTOMER_CTE + """,
lines AS (
  SELECT customer_id, CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS day, line_total FROM current_salesorder WHERE customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(day) AS first FROM lines WHERE day IS NOT NULL GROUP BY customer_id),
sizes AS (SELECT strftime(first, '%Y-%m') AS cohort, count(*) AS customers FROM firsts GROUP BY 1)
SELECT cohort, CAST(datediff('month', first, day) AS INTEGER) AS months_later, any_value(s.customers) AS customers,
       count(DISTINCT customer_id) AS active, CAST(sum(line_total) AS DECIMAL(29,4)) AS revenue
FROM lines JOIN firsts f USING (customer_id) JOIN sizes s ON s.cohort = strftime(f.first, '%Y-%m')
WHERE day IS NOT NULL GROUP BY 1, 2"""
