"""The product dimension equals the product table at any time, and reports look up the right version."""

import random

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, envelope, records_df, rows
from tributary.operators import periods
from tributary.operators.envelope import entity_events, parse_envelope
from tributary.plans import dimension
from tributary.plans.specs import PRODUCT


def test_periods_of_late_and_repeated_changes(spark):
    cup = {"productid": 1, "name": "cup", "category": "kitchen", "price": 2.5}
    day = 86_400_000
    changes = [("r", cup, 1, 10), ("u", cup | {"price": 3.0}, 5, 5 * day), ("u", cup | {"price": 9.0}, 4, 6 * day), ("u", cup | {"discontinued": True, "price": 3.0}, 6, 7 * day),
               ("u", cup, 7, 8 * day), ("u", cup | {"price": 4.0}, 8, 8 * day), ("d", None, 9, 9 * day), ("c", cup | {"price": 4.0}, 10, 9 * day + 1), ("d", None, 11, 12 * day)]
    recs = [(PRODUCT.topic, envelope(op, after, None if after else {"productid": 1}, lsn, ts), 0, k, 0) for k, (op, after, lsn, ts) in enumerate(changes * 2)]
    events = entity_events(parse_envelope(records_df(spark, recs)), PRODUCT).withColumnRenamed("key_id", "productid")
    out = periods.state_periods(events, "productid", ["price"])
    got = sorted(tuple(r) for r in out.select("price", F.unix_millis("valid_from").alias("a"), F.unix_millis("valid_to").alias("b")).collect())
    assert got == [(2.5, 10, 5 * day), (3.0, 5 * day, 8 * day), (4.0, 8 * day, 9 * day), (4.0, 9 * day + 1, 12 * day)]
    asked = spark.createDataFrame([(1, d) for d in (-1, 0, 4, 5, 6, 8, 9, 11, 12, None)] + [(None, 3), (2, 3)], "id long, d int").withColumn("day", F.date_from_unix_date("d"))
    found = periods.in_force_on(asked, "id", "day", out, "productid", ["price"])
    prices = {(r["id"], r["d"]): r["in_force"] and r["in_force"]["price"] for r in found.collect()}
    assert prices == {(1, -1): None, (1, 0): 2.5, (1, 4): 2.5, (1, 5): 3.0, (1, 6): 3.0, (1, 8): 4.0, (1, 9): 4.0, (1, 11): 4.0, (1, 12): None,
                      (1, None): None, (None, 3): None, (2, 3): None}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_discounts_equal_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = dimension.discount_by_category_month(spark, folder)
    res = duck(folder).execute(dimension.DISCOUNT_BY_CATEGORY_MONTH_SQL)
    assert got.columns == [d[0] for d in res.description]
    assert rows(got.collect()) == rows(res.fetchall())
    assert got.where("discount > 0").count() > 0
