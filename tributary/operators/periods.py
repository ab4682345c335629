"""Periods in which a row kept its values, and which period was in force on a day.

Both work on days first: events are folded per key and millisecond or day
before anything is ordered, and ordered scans split a key's events by day, so a
key with a large share of all changes is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.time import MS_PER_DAY, utc_day
from tributary.operators.changes import ORDER
from tributary.operators.sequence import scan_by_key


def state_periods(events: DataFrame, key: str, values: list[str]) -> DataFrame:
    """Longest unbroken periods in which a row exists with the same values: key, values, valid_from, valid_to.

    At any time the state of a row is its latest event, in event order, of those
    committed until then.  An event that is committed later but stands earlier in the
    log changes nothing.  ``valid_to`` is null while a period lasts.
    """
    change = F.struct(*ORDER, "op", *values)
    day = F.floor(F.col("source_ts_ms") / F.lit(MS_PER_DAY))
    at_once = events.where(F.col("source_ts_ms").isNotNull()).groupBy(key, "source_ts_ms").agg(F.max(change).alias("now"))
    seen = scan_by_key(at_once, [key], ["source_ts_ms"], day, prior_max="now").withColumnRenamed("prior_max_now", "was")
    newer = seen.where(F.col("was").isNull() | (F.col("now") > F.col("was")))

    def state(c: str) -> Column:
        return F.when(F.col(c).isNotNull() & (F.col(f"{c}.op") != "d"), F.struct(*[F.col(f"{c}.{v}") for v in values]))

    turns = newer.select(key, "source_ts_ms", state("now").alias("now"), state("was").alias("was")).where(~F.col("now").eqNullSafe(F.col("was")))
    ended = scan_by_key(turns.select(key, "source_ts_ms", "now"), [key], ["source_ts_ms"], day, nxt=("source_ts_ms",))
    return ended.where(F.col("now").isNotNull()).select(key, "now.*", F.timestamp_millis("source_ts_ms").alias("valid_from"),
                                                        F.timestamp_millis("next_source_ts_ms").alias("valid_to"))


def in_force_on(rows: DataFrame, key: str, day: str, periods: DataFrame, period_key: str, values: list[str]) -> DataFrame:
    """Add to each row the values of the period that was in force at the end of its (UTC) day, as the struct ``in_force``.

    It is null where the key or the day is null or no period was in force.  Only
    the last turn of each key and day matters, so however often a row changed,
    a key has one entry a day to look through.  Reduce ``rows`` to one a key and
    day first where that is possible.
    """
    starts = periods.select(F.col(period_key).alias("_key"), F.col("valid_from").alias("_at"), F.lit(True).alias("_on"), F.struct(*values).alias("in_force"))
    ends = periods.where(F.col("valid_to").isNotNull()).select(F.col(period_key).alias("_key"), F.col("valid_to").alias("_at"), F.lit(False).alias("_on"), F.lit(None).alias("in_force"))
    turns = (starts.unionByName(ends).groupBy("_key", utc_day(F.col("_at")).alias("_day"))
             .agg(F.max(F.struct("_at", "_on", "in_force")).alias("_turn")))
    asked = rows.select(F.col(key).alias("_key"), F.col(day).alias("_day"), F.struct("*").alias("_row"))
    both = turns.unionByName(asked, allowMissingColumns=True)
    # On one day, the turn comes first.
    until = Window.partitionBy("_key").orderBy("_day", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.withColumn("_turn", F.last("_turn", ignorenulls=True).over(until)).where(F.col("_row").isNotNull())
    return found.select("_row.*", F.when(F.col("_day").isNotNull(), F.col("_turn.in_force")).alias("in_force"))
