"""Silver tables that take in every source field, typed by its values.

The declared Silver tables hold the fields of their spec.  A column that the source
gains later stays behind in Bronze until the spec names it.  The tables written
here follow the source instead: one column for each field that any event carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions import json as J
from tributary.functions.names import normalize_name
from tributary.operators.envelope import after, with_columns_once
from tributary.plans.common import parsed_feed
from tributary.plans.specs import RETAIL, TableSpec
from tributary.session import new_run_dir
from tributary.sources import lake

SPARK_TYPES = {"boolean": "boolean", "long": "bigint", "double": "double", "string": "string"}


def entity_images(parsed: DataFrame, specs: tuple[TableSpec, ...] = RETAIL) -> DataFrame:
    """One row per event that the declared Silver tables keep: its table and its after image."""
    table = F.coalesce(*[F.when((F.col("topic") == s.topic) & J.as_number(J.get(after(), J.json_path(s.key[0])), "bigint").isNotNull(), s.table)
                         for s in specs])
    rows = parsed.where(F.col("topic").isin(*[s.topic for s in specs]) & F.col("parsed") & F.col("has_after"))
    return with_columns_once(rows, table.alias("table_name")).where(F.col("table_name").isNotNull()).select("table_name", after().alias("image"))


def fields_of(image: str) -> Column:
    return F.try_variant_get(image, "$", "map<string,variant>")


def source_columns(images: DataFrame) -> dict[str, dict[str, list[str]]]:
    """For each table its columns, each with the source fields whose names clean up to it."""
    seen = images.select("table_name", F.explode(F.map_keys(fields_of("image"))).alias("field")).distinct()
    found: dict[str, dict[str, list[str]]] = {}
    for table, field, column in sorted(tuple(r) for r in seen.select("*", normalize_name("field")).collect()):
        found.setdefault(table, {}).setdefault(column, []).append(field)
    return found


def column_values(images: DataFrame, table: str, columns: dict[str, list[str]]) -> DataFrame:
    """The rows of one table as ``row``, a struct of its columns' values.

    Of the fields that share a column, the first one with a value fills it.
    """
    def filled(fields: list[str]) -> Column:
        values = [F.try_element_at("fields", F.lit(f)) for f in fields]
        return F.coalesce(*[F.when(J.is_present(v), v) for v in values])

    rows = with_columns_once(images.where(F.col("table_name") == table), fields_of("image").alias("fields"))
    return with_columns_once(rows, F.struct(*[filled(fields).alias(c) for c, fields in columns.items()]).alias("row")).select("table_name", "row")


def is_whole(value: Column) -> Column:
    """A JSON number without a fraction that fits into 64 bits; 3.0 is one."""
    double = F.when(F.schema_of_variant(value) == "DOUBLE", F.try_variant_get(value, "$", "double"))
    whole = J.as_text(value).rlike(r"^-?[0-9]+(\.0*)?$") | F.coalesce(F.floor(double) == double, F.lit(False))
    return J.as_number(value, "bigint").isNotNull() & whole


def column_types(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Every column of a table with the first type that fits all its values, and how many it has."""
    value = F.col("value")
    seen = rows.select("table_name", F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("row")[c].alias("value")) for c in columns])))
    flags = seen.select("table_name", "column_name", value.isNotNull().alias("filled"), (F.schema_of_variant(value) == "BOOLEAN").alias("is_boolean"),
                        is_whole(value).alias("is_long"), J.is_number(value).alias("is_double"))
    found = flags.groupBy("table_name", "column_name").agg(
        F.count_if("filled").alias("n_values"), *[F.count_if(F.col("filled") & F.col(f"is_{t}")).alias(t) for t in ("boolean", "long", "double")])
    fitting = F.coalesce(*[F.when((F.col("n_values") > 0) & (F.col(t) == F.col("n_values")), t) for t in ("boolean", "long", "double")], F.lit("string"))
    return found.select("table_name", "column_name", fitting.alias("type"), "n_values")


def typed_column(name: str, kind: str) -> Column:
    value = F.col("row")[name]
    return (F.try_variant_get(value, "$", "boolean") if kind == "boolean" else J.typed(value, SPARK_TYPES[kind])).alias(name)


def write_evolved(parsed: DataFrame, root: str, specs: tuple[TableSpec, ...] = RETAIL) -> DataFrame:
    """Write the Silver tables with all their columns below ``root``; returns the columns.

    The feed is parsed once, into ``staged/source_images``, from which the
    columns are found and the tables written.  Only the list of columns, which
    the source's schema bounds, passes through the driver.
    """
    spark, found = parsed.sparkSession, entity_images(parsed, specs)
    images = spark.read.schema(found.schema).parquet(lake.layer_append(found, root, "staged", "source_images"))
    written: list[tuple] = []
    for table, columns in source_columns(images).items():
        rows = column_values(images, table, columns)
        typed = sorted(tuple(r) for r in column_types(rows, list(columns)).collect())
        [silver_table] = [s.silver_table for s in specs if s.table == table]
        lake.layer_append(rows.select(*[typed_column(name, kind) for _, name, kind, _ in typed]), root, "silver", silver_table)
        written.extend(typed)
    return spark.createDataFrame(written, "table_name string, column_name string, type string, n_values long")


def evolve_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver tables with a typed column for every field the source has ever sent, and a list of these columns."""
    return write_evolved(parsed_feed(spark, folder, ["topic"]), new_run_dir(spark, "evolved-silver"))
