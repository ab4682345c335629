"""Changes that do not follow from the same row's previous event.

A before image says what the row held when the change was made.  If that is not
what the previous event left behind, a change in between is missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions import json as J
from tributary.operators.changes import ROW_KEY, lsn_bucket
from tributary.operators.envelope import after, before, with_columns_once
from tributary.operators.sequence import scan_by_key

LATEST_COPY = ["source_ts_ms", "offset", "partition"]


def comparable(value: Column) -> Column:
    """A JSON value as text that is equal for equal values: numbers by value, text exactly, null as null."""
    exact = F.try_variant_get(value, "$", "decimal(38,12)").cast("string")
    rough = F.try_variant_get(value, "$", "double").cast("string")
    text = F.try_variant_get(value, "$", "string")
    is_text = F.schema_of_variant(value) == "STRING"
    return (F.when(value.isNull() | F.is_variant_null(value), F.lit(None))
            .when(J.is_number(value), F.concat(F.lit("n"), F.coalesce(exact, rough)))
            .when(is_text, F.concat(F.lit("s"), text)).otherwise(F.concat(F.lit("j"), F.to_json(value))))


def image_text(flag: str, image: Column) -> Column:
    """An image as JSON text; null without one."""
    return F.when(F.col(flag), F.to_json(image))


def image_fields(text: Column) -> Column:
    """The fields of an image as an array of (name, comparable value); null without an image."""
    fields = F.map_entries(F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>"))
    return F.transform(fields, lambda f: F.struct(f["key"].alias("name"), comparable(f["value"]).alias("value")))


def placed_changes(events: DataFrame) -> DataFrame:
    """The distinct changes of each row by log position, and what the last of them left; images are JSON text."""
    typed = events.select(*ROW_KEY, "lsn", "op", *LATEST_COPY,
                          image_text("has_before", before()).alias("before"), image_text("has_after", after()).alias("after"))
    one = typed.groupBy(*ROW_KEY, "lsn", "op").agg(F.max(F.struct(*LATEST_COPY, "before", "after")).alias("copy"))
    # A log position holds few different events of a row; the last of them is what the next position follows.
    last = F.max(F.struct(*[F.col(f"copy.{c}").alias(c) for c in LATEST_COPY], "op", F.col("copy.after").alias("after"))).alias("left")
    return one.groupBy(*ROW_KEY, "lsn").agg(last, F.collect_list(F.struct("op", "copy.before")).alias("changes"))


def contradictions(placed: DataFrame) -> DataFrame:
    """Creates, updates and deletes that contradict the previous event of their row: row key, lsn, op, problem, previous_lsn.

    ``problem`` is ``row_exists`` for a create of a row that is there, ``no_row``
    for an update or delete of one that is not, and ``row_differs`` if a field of
    the before image is not what the previous event left.  Copies of an event
    count once, in any order of arrival.  Events without a log position have no
    previous event.  Only images whose texts differ are compared field by field.
    ``placed`` comes from ``placed_changes`` and is read several times.
    """
    followed = scan_by_key(placed.where(F.col("lsn").isNotNull()), ROW_KEY, ["lsn"], lsn_bucket(), prev=("lsn", "left"))
    every = followed.unionByName(placed.where(F.col("lsn").isNull()), allowMissingColumns=True)
    change = every.select(*ROW_KEY, "lsn", F.col("prev_lsn").alias("previous_lsn"), F.col("prev_left").alias("previous"), F.inline("changes"))
    other = F.col("op").isin("u", "d") & ~F.col("before").eqNullSafe(F.col("previous.after"))
    change = with_columns_once(change, F.when(other, image_fields(F.col("before"))).alias("said"),
                               F.when(other, image_fields(F.col("previous.after"))).alias("held"))

    def differs(field: Column) -> Column:
        held = F.get(F.filter("held", lambda f: f["name"] == field["name"]), F.lit(0))["value"]
        return ~field["value"].eqNullSafe(held)

    existed = F.coalesce(F.col("previous.op") != "d", F.lit(False))
    problem = (F.when(F.col("op") == "c", F.when(existed, "row_exists"))
               .when(F.col("op").isin("u", "d"), F.when(~existed, "no_row").when(F.exists("said", differs), "row_differs")))
    return change.select(*ROW_KEY, "lsn", "op", problem.alias("problem"), "previous_lsn").where(F.col("problem").isNotNull())


def lost_changes(events: DataFrame) -> DataFrame:
    """``contradictions`` of change events."""
    return contradictions(placed_changes(events))
