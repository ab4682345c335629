"""Audit of the change feed: changes that were lost, and data that has to go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators.changes import deleted_keys
from tributary.operators.envelope import change_events, parse_envelope
from tributary.operators.erase import erase_rows, may_hold, with_rows_held
from tributary.operators.lost import contradictions, placed_changes
from tributary.plans.common import parsed_feed, write_table
from tributary.plans.medallion import subscribed_records
from tributary.plans.specs import CUSTOMER
from tributary.sources.records import RECORD_COLUMNS, route_topic

PERSONAL = ("firstname", "lastname", "emailaddress")


def lost_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change events that contradict the previous event of their row."""
    events = change_events(parsed_feed(spark, folder, ["topic", "partition", "offset"]))
    return contradictions(write_table(spark, placed_changes(events), "placed_changes"))


def without_deleted_customers(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rewrite broker records without the personal data of customers whose latest change is a delete.

    Returns the rewritten table, which has every record, and the changed records.
    Only records that may hold personal data are parsed and compared.
    """
    spark, key = records.sparkSession, CUSTOMER.key[0]
    customers = parse_envelope(route_topic(records, CUSTOMER.topic), keep=["topic", "partition", "offset"])
    deleted = deleted_keys(change_events(customers, (CUSTOMER,)))
    maybe = may_hold(key, PERSONAL)
    held = write_table(spark, with_rows_held(records.where(maybe), key, PERSONAL), "personal_records")
    checked = write_table(spark, erase_rows(held, deleted, key, PERSONAL), "checked_records")
    whole = records.where(~maybe).select(*RECORD_COLUMNS).unionByName(checked.select(*RECORD_COLUMNS))
    return write_table(spark, whole, "all_events"), checked.where("changed")


def erase_deleted_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write Bronze anew without the names and addresses of deleted customers; returns the changed records."""
    _, changed = without_deleted_customers(subscribed_records(spark, folder))
    return changed.select("topic", "partition", "offset", "fields_cleared")
