"""Sales analytics over current order lines and current dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators import changes as C
from tributary.operators.star import MONEY_SUM, UNKNOWN, by_product, month_of, rollup, with_category
from tributary.plans.common import parsed_feed, write_table
from tributary.plans.envelope_sql import CURRENT_CUSTOMER_CTE
from tributary.plans.specs import CUSTOMER, PRODUCT, SALESORDER, TableSpec


def current_tables(spark: SparkSession, folder: str, *specs: TableSpec) -> list[DataFrame]:
    """Current rows of the given tables from one parse of the feed; other topics are not read."""
    parsed = parsed_feed(spark, folder, ["topic", "partition", "offset"])
    cur = C.current_states(parsed, specs)
    return [cur[s.table] for s in specs]


def star_units_by_category_current(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and revenue per product category over current lines and products."""
    lines, products = current_tables(spark, folder, SALESORDER, PRODUCT)
    return rollup(with_category(by_product(lines), products), ["category"]).select(
        "category", "lines", "units", "revenue")


def revenue_by_category_month(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and units per product category and order month."""
    lines, products = current_tables(spark, folder, SALESORDER, PRODUCT)
    partial = by_product(lines.withColumn("month", month_of(F.col("order_date"))), ["month"])
    return rollup(with_category(partial, products), ["category", "month"]).select(
        "category", "month", "lines", "units", "revenue")


def _order_lines(lines: DataFrame, by: list) -> DataFrame:
    # Distinct orders per group: first reduce to one row per (group, order).
    per_order = lines.groupBy(*by, "order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("line_total").alias("revenue"))
    return per_order.groupBy(*by).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast(MONEY_SUM).alias("revenue"))


def sales_by_customer_current(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, units and revenue per customer with the current email."""
    lines, customers = current_tables(spark, folder, SALESORDER, CUSTOMER)
    agg = _order_lines(lines, ["customer_id"])
    email = customers.select(F.col("customerid"), F.col("emailaddress").alias("email"))
    out = agg.join(email, agg["customer_id"] == email["customerid"], "left")
    return out.select("customer_id", "email", "orders", "lines", "units", "revenue")


def sales_by_month_current(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, units and revenue per order month."""
    [lines] = current_tables(spark, folder, SALESORDER)
    agg = _order_lines(lines.withColumn("month", month_of(F.col("order_date"))), ["month"])
    return agg.select("month", "orders", "lines", "units", "revenue")


def top_products_by_units(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k products with the most units on current lines, with their name."""
    lines, products = current_tables(spark, folder, SALESORDER, PRODUCT)
    agg = (lines.filter(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units"),
                                      F.count(F.lit(1)).alias("lines"))
           .filter(F.col("units").isNotNull()))
    order = [F.col("units").desc(), F.col("product_id").asc()]
    top = agg.orderBy(*order).limit(k)
    names = products.select("productid", "name")
    joined = top.join(names, top["product_id"] == names["productid"], "left")
    w = Window.orderBy(*order)
    return joined.select(F.row_number().over(w).cast("int").alias("rank"), "product_id",
                         "name", "units", "lines")


def enrich_lines(lines: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Current lines with product category and price and customer email, none dropped."""
    prod = products.select(F.col("productid"), F.col("category").alias("_category"),
                           F.col("price"))
    cust = customers.select(F.col("customerid"), F.col("emailaddress").alias("email"))
    j = lines.join(prod, lines["product_id"] == prod["productid"], "left")
    j = j.join(cust, j["customer_id"] == cust["customerid"], "left")
    category = F.when(F.col("product_id").isNull() | F.col("_category").isNull(),
                      F.lit(UNKNOWN)).otherwise(F.col("_category"))
    return j.select("order_id", "line_item", F.try_to_date("order_date", "yyyy-MM-dd").alias("order_date"),
                    "customer_id", "email", "product_id", category.alias("category"), "price",
                    "quantity", "line_total")


def fact_sales_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Current order lines joined to current products and customers; written as a table."""
    lines, products, customers = current_tables(spark, folder, SALESORDER, PRODUCT, CUSTOMER)
    return write_table(spark, enrich_lines(lines, products, customers), "fact_sales_enriched")


def orphan_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines whose non-NULL product or customer has no current row."""
    lines, products, customers = current_tables(spark, folder, SALESORDER, PRODUCT, CUSTOMER)
    pk = products.select(F.col("productid"), F.lit(True).alias("_p"))
    ck = customers.select(F.col("customerid"), F.lit(True).alias("_c"))
    j = lines.join(pk, lines["product_id"] == pk["productid"], "left")
    j = j.join(ck, j["customer_id"] == ck["customerid"], "left")
    no_p = F.col("product_id").isNotNull() & F.col("_p").isNull()
    no_c = F.col("customer_id").isNotNull() & F.col("_c").isNull()
    missing = F.when(no_p & no_c, "both").when(no_p, "product").when(no_c, "customer")
    return (j.select("order_id", "line_item", "product_id", "customer_id", missing.alias("missing"))
            .filter(F.col("missing").isNotNull()))


def order_summary_current(spark: SparkSession, folder: str) -> DataFrame:
    """One row per current order: date, customer, lines, units and total."""
    [lines] = current_tables(spark, folder, SALESORDER)
    return lines.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"), F.min("customer_id").alias("customer_id"),
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").cast(MONEY_SUM).alias("total"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance.

    A product counts once per order.  Pairs are formed within an order, so
    their number follows the sizes of single orders, not a product's sales.
    """
    items = lines.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    a, b = (items.withColumnRenamed("product_id", f"product_{s}") for s in "ab")
    pairs = (a.join(b, "order_id").filter("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    sold = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    for s in "ab":
        pairs = pairs.join(sold.toDF(f"product_{s}", f"orders_{s}"), f"product_{s}")
    # A one-row total, joined on a constant key.
    total = items.agg(F.count_distinct("order_id").alias("_total")).withColumn("_one", F.lit(1))
    lift = F.col("orders").cast("double") * F.col("_total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one").select(
        "product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Products that occur in the same current orders; reads order lines only."""
    return bought_together(*current_tables(spark, folder, SALESORDER))


# ---------------------------------------- the results restated as DuckDB SQL

PRODUCTS_BOUGHT_TOGETHER_SQL = "WITH" + CURRENT_CUSTOMER_CTE + """,
items AS (SELECT DISTINCT order_id, product_id FROM current_salesorder WHERE product_id IS NOT NULL),
sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
  FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders, x.n AS orders_a, y.n AS orders_b,
       CAST(orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM items) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN sold x ON x.product_id = product_a JOIN sold y ON y.product_id = product_b"""

STAR_UNITS_BY_CATEGORY_CURRENT_SQL = "WITH" + CURRENT_CUSTOMER_CTE + """
SELECT CASE WHEN l.product_id IS NULL OR p.category IS NULL THEN '(unknown)' ELSE p.category END AS category,
       count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.line_total) AS DECIMAL(29,4)) AS revenue
FROM current_salesorder l LEFT JOIN current_product p ON l.product_id = p.productid
GROUP BY 1"""

SALES_BY_MONTH_CURRENT_SQL = "WITH" + CURRENT_CUSTOMER_CTE + """
SELECT substr(order_date, 1, 7) AS month, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(29,4)) AS revenue
FROM current_salesorder GROUP BY 1"""

ORDER_SUMMARY_CURRENT_SQL = "WITH" + CURRENT_CUSTOMER_CTE + """
SELECT order_id, min(order_date) AS order_date, min(customer_id) AS customer_id, count(*) AS n_lines,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(line_total) AS DECIMAL(29,4)) AS total
FROM current_salesorder GROUP BY order_id"""

ORPHAN_FACT_LINES_SQL = "WITH" + CURRENT_CUSTOMER_CTE + """,
flags AS (
  SELECT l.order_id, l.line_item, l.product_id, l.customer_id,
         l.product_id IS NOT NULL AND l.product_id NOT IN (SELECT productid FROM current_product) AS no_p,
         l.customer_id IS NOT NULL AND l.customer_id NOT IN (SELECT customerid FROM current_customer) AS no_c
  FROM current_salesorder l
)
SELECT order_id, line_item, product_id, customer_id,
       CASE WHEN no_p AND no_c THEN 'both' WHEN no_p THEN 'product' ELSE 'customer' END AS missing
FROM flags WHERE no_p OR no_c"""

REVENUE_BY_CATEGORY_MONTH_SQL = "WITH" + CURRENT_CUSTOMER_CTE + """
SELECT CASE WHEN l.product_id IS NULL OR p.category IS NULL THEN '(unknown)' ELSE p.category END AS category,
       substr(l.order_date, 1, 7) AS month, count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.line_total) AS DECIMAL(29,4)) AS revenue
FROM current_salesorder l LEFT JOIN current_product p ON l.product_id = p.productid
GROUP BY 1, 2"""

SALES_BY_CUSTOMER_CURRENT_SQL = "WITH" + CURRENT_CUSTOMER_CTE + """
SELECT l.customer_id, any_value(c.emailaddress) AS email, count(DISTINCT l.order_id) AS orders,
       count(*) AS lines, CAST(sum(l.quantity) AS BIGINT) AS units,
       CAST(sum(l.line_total) AS DECIMAL(29,4)) AS revenue
FROM current_salesorder l LEFT JOIN current_customer c ON l.customer_id = c.customerid
GROUP BY l.customer_id"""

TOP_PRODUCTS_BY_UNITS_SQL = "WITH" + CURRENT_CUSTOMER_CTE + """,
per_product AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units, count(*) AS lines
  FROM current_salesorder WHERE product_id IS NOT NULL GROUP BY product_id HAVING sum(quantity) IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (ORDER BY units DESC, product_id) AS rk FROM per_product)
SELECT CAST(rk AS INTEGER) AS rank, r.product_id, p.name, r.units, r.lines
FROM ranked r LEFT JOIN current_product p ON r.product_id = p.productid WHERE rk <= 10"""

FACT_SALES_ENRICHED_SQL = "WITH" + CURRENT_CUSTOMER_CTE + """
SELECT l.order_id, l.line_item, TRY_CAST(try_strptime(l.order_date, '%Y-%m-%d') AS DATE) AS order_date,
       l.customer_id, c.emailaddress AS email, l.product_id,
       CASE WHEN l.product_id IS NULL OR p.category IS NULL THEN '(unknown)' ELSE p.category END AS category,
       p.price, l.quantity, l.line_total
FROM current_salesorder l
LEFT JOIN current_product p ON l.product_id = p.productid
LEFT JOIN current_customer c ON l.customer_id = c.customerid"""
