"""Capture from tables: snapshot records round-trip, diffs apply exactly."""

from pyspark.sql import functions as F

from tests.conftest import rows
from tributary.functions import json as J
from tributary.plans import capture
from tributary.plans.specs import RETAIL
from tributary.sources.capture import apply_diff, diff_to_changes


def test_snapshot_records_round_trip(spark, odd):
    snaps = capture.snapshot_capture(spark, odd).cache()
    for spec in RETAIL:
        src = capture.source_table(spark, odd, spec)
        recs = snaps.filter(F.col("topic") == spec.topic)
        assert recs.filter(F.col("op") != "r").count() == 0
        v = F.parse_json("after_json")
        typed = recs.select(*[J.typed(J.get(v, "$." + c), t).alias(c) for c, t in spec.source_columns])
        assert rows(typed.collect()) == rows(src.collect())


def test_diff_applies_to_old_gives_new(spark, odd):
    ex = spark.read.parquet(f"{odd}/store_product_extracts.parquet")
    cols = ["productid", "productname", "category", "listprice"]
    days = sorted(r.extract_date for r in ex.select("extract_date").distinct().collect())
    for a, b in zip(days, days[1:]):
        old = ex.filter(F.col("extract_date") == a).select(*cols)
        new = ex.filter(F.col("extract_date") == b).select(*cols)
        diff = diff_to_changes(old, new, ["productid"])
        assert rows(apply_diff(old, diff, ["productid"]).collect()) == rows(new.distinct().collect())


def test_diff_exact_comparison(spark):
    # made-up rows: case, trailing blank and NULL changes are all updates
    old = spark.createDataFrame([(1, "A", "x", 1.0), (2, "b", None, None), (3, "c", "z", 2.0),
                                 (3, "c", "z", 2.0), (4, "d", "w", 1.0)],
                                "productid long, productname string, category string, listprice double")
    new = spark.createDataFrame([(1, "a", "x", 1.0), (2, "b", None, None), (3, "c ", "z", 2.0),
                                 (5, "e", "v", None)],
                                "productid long, productname string, category string, listprice double")
    got = {r.productid: r.op for r in diff_to_changes(old, new, ["productid"]).collect()}
    assert got == {1: "u", 3: "u", 4: "d", 5: "c"}
