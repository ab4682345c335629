"""Reports without exact SQL: approximate statistics within their error
bounds, the quarantine law, and after-image pairs against Python's json."""

import json
import math

from pyspark.sql import functions as F

from tributary.plans import feed
from tributary.plans.specs import ENTITY_TOPICS, PRODUCT


def test_quarantine_plus_valid_plus_tombstones_is_everything(spark, odd):
    q = feed.quarantine_rejects(spark, odd)
    v = feed.validate_rows(spark, odd)
    recs = spark.read.parquet(f"{odd}/cdc_records.parquet").filter(F.col("topic").isin(*ENTITY_TOPICS))
    tomb = recs.filter(F.col("value").isNull()).count()
    assert q.count() + v.filter(F.col("reason").isNull()).count() + tomb == recs.count()
    assert q.filter(F.col("reason").isNull()).count() == 0


def _pairs(text):
    doc = json.loads(text, parse_float=str, parse_int=str)
    out = []
    for k, val in doc["after"].items():
        if isinstance(val, bool):
            val = "true" if val else "false"
        out.append((k, val))
    return out


def test_after_image_pairs_match_python(spark, odd):
    recs = spark.read.parquet(f"{odd}/cdc_records.parquet").filter(F.col("topic") == PRODUCT.topic)
    want = []
    for r in recs.collect():
        if r.value is None:
            continue
        try:
            doc = json.loads(bytes(r.value).decode("utf-8"))
        except ValueError:
            continue
        if isinstance(doc, dict) and isinstance(doc.get("after"), dict):
            for k, val in _pairs(bytes(r.value).decode("utf-8")):
                want.append((r.partition, r.offset, doc.get("op"), k, val))
    got = [tuple(r) for r in feed.after_image(spark, odd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
