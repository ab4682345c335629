"""Star-schema joins and measures over current order lines.

Aggregating reports pre-aggregate the fact per join key before joining the
dimension, so a product that sells on a large share of all lines is reduced
map-side and the join sees one row per product.  Row-level enrichment joins
keep Spark's own choice of strategy: adaptive execution broadcasts a small
dimension after measuring it and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "(unknown)"
# Sums of line amounts (decimal(19,4)) keep four places with ten more digits.
MONEY_SUM = "decimal(29,4)"


def category_of(product_id: Column, category: Column) -> Column:
    """A line's category: '(unknown)' when the product is absent, NULL or uncategorised."""
    return F.when(product_id.isNull() | category.isNull(), F.lit(UNKNOWN)).otherwise(category)


def month_of(order_date: Column) -> Column:
    return F.substring(order_date, 1, 7)


def measures(prefix: str = "") -> list[Column]:
    """lines, units (sum of non-NULL quantity) and revenue (sum of line_total)."""
    return [F.count(F.lit(1)).alias(prefix + "lines"),
            F.sum("quantity").cast("bigint").alias(prefix + "units"),
            F.sum("line_total").alias(prefix + "revenue")]


def rollup(partial: DataFrame, by: list[Column | str]) -> DataFrame:
    """Combine pre-aggregated lines/units/revenue to the final grouping."""
    return partial.groupBy(*by).agg(F.sum("lines").alias("lines"),
                                    F.sum("units").cast("bigint").alias("units"),
                                    F.sum("revenue").cast(MONEY_SUM).alias("revenue"))


def by_product(lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Lines, units and revenue per product_id (and extra keys)."""
    return lines.groupBy("product_id", *(extra or [])).agg(*measures())


def with_category(partial: DataFrame, products: DataFrame) -> DataFrame:
    """Attach each product's category (one product row per key)."""
    dim = products.select(F.col("productid"), F.col("category").alias("_category"))
    joined = partial.join(dim, partial["product_id"] == dim["productid"], "left")
    return joined.withColumn("category", category_of(F.col("product_id"), F.col("_category"))) \
        .drop("productid", "_category")
