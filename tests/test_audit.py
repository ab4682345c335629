"""Lost changes are found by what they leave behind; erased data goes and nothing else."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import envelope, records_df, rows
from tributary.operators.changes import deleted_keys
from tributary.operators.envelope import change_events, parse_envelope
from tributary.operators.erase import cleared
from tributary.operators.lost import lost_changes
from tributary.plans import audit
from tributary.plans.medallion import subscribed_records
from tributary.sources.records import read_records

CUSTOMER, PRODUCT, ORDER = (f"dbserver1.public.{t}" for t in ("customer", "product", "salesorder"))
KEYS = {CUSTOMER: ("customerid",), PRODUCT: ("productid",), ORDER: ("salesorderid", "lineitem")}


def lost_in(events):
    """The same by a plain walk over events (topic, key, lsn, (ts, offset, partition), op, before, after)."""
    copies = {}
    for topic, key, lsn, place, op, before, after in events:
        held = copies.get((topic, key, lsn, op))
        if held is None or place > held[0]:
            copies[topic, key, lsn, op] = (place, before, after)
    by_row = {}
    for (topic, key, lsn, op), (place, before, after) in copies.items():
        by_row.setdefault((topic, key), []).append((lsn, place, op, before, after))
    out = set()
    for (topic, key), changes in by_row.items():
        for lsn, _, op, before, _ in changes:
            earlier = [c for c in changes if c[0] < lsn]
            last = max(earlier, key=lambda c: c[:2]) if earlier else None
            there = last is not None and last[2] != "d"
            problem = None
            if op == "c" and there:
                problem = "row_exists"
            elif op in "ud" and not there:
                problem = "no_row"
            elif op in "ud" and any((last[4] or {}).get(f) != v for f, v in (before or {}).items()):
                problem = "row_differs"
            if problem:
                out.add((topic, key[0], key[1] if len(key) > 1 else None, lsn, op, problem, last and last[0]))
    return out


def plain_events(records):
    for r in records:
        if r["topic"] not in KEYS or r["value"] is None:
            continue
        try:
            env = json.loads(bytes(r["value"]).decode(), parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(env, dict) or env.get("op") not in ("r", "c", "u", "d"):
            continue
        image = env["after"] if env.get("after") is not None else env.get("before")
        key = [image.get(k) if isinstance(image, dict) else None for k in KEYS[r["topic"]]]
        if all(isinstance(k, (int, Decimal)) for k in key):
            yield (r["topic"], tuple(map(int, key)), env["source"]["lsn"], (env["source"]["ts_ms"], r["offset"], r["partition"]), env["op"], env.get("before"), env.get("after"))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_lost_changes_equal_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    want = lost_in(plain_events(read_records(spark, folder).collect()))
    got = audit.lost_changes(spark, folder)
    assert rows(got.collect()) == rows(want)
    assert want or which == "small"


def test_removed_events_leave_exactly_their_gaps(spark):
    row = lambda price, name="cup": {"customerid": 1, "n": name, "p": price}
    feed = [("c", None, row(1), 1), ("u", row(1), row(2.5), 2), ("u", row(2.5), row(3), 3), ("u", row(3.0), row(3, None), 4), ("d", {"customerid": 1, "p": 3}, None, 5), ("c", None, row(9), 6)]

    def problems(kept):
        recs = [(CUSTOMER, envelope(op, a, b, lsn, 1000 + lsn), 0, k, 0) for k, (op, b, a, lsn) in enumerate(kept[::-1] * 2)]
        found = lost_changes(change_events(parse_envelope(records_df(spark, recs)))).collect()
        return sorted((r["lsn"], r["problem"], r["previous_lsn"]) for r in found)

    assert problems(feed) == []
    assert problems(feed[1:]) == [(2, "no_row", None)]
    assert problems(feed[:2] + feed[3:]) == [(4, "row_differs", 2)]
    assert problems(feed[:4] + feed[5:]) == [(6, "row_exists", 4)]


def test_only_the_fields_change():
    fields = frozenset(audit.PERSONAL)
    # Made up for the test.
    text = '\n{ "before" : {"customerid":7.0, "firstname" : "A\\"}, b" ,"x":1.50},"note":"firstname","payload":{"after":{"lastname":null,"emailaddress":["a",{"b":2}],"customerid":7}}, "after":{"customerid":8,"firstname":"C"} }'
    want = text.replace('"A\\"}, b"', "null").replace('["a",{"b":2}]', "null")
    assert cleared(text, "customerid", {7}, fields) == (want, 2)
    assert cleared(want, "customerid", {7}, fields) == (want, 0)


def test_deleted_customers_are_erased_and_nothing_else(spark, odd):
    before = subscribed_records(spark, odd)
    bronze, changed = audit.without_deleted_customers(before)
    assert bronze.count() == before.count() and changed.count() > 0
    place = ["topic", "partition", "offset"]
    same = before.join(changed.select(*place).distinct(), place, "left_anti")
    assert rows(bronze.join(changed.select(*place).distinct(), place, "left_anti").collect()) == rows(same.collect())
    gone = {r["key_id"] for r in deleted_keys(change_events(parse_envelope(before))).where(F.col("topic") == CUSTOMER).collect()}
    for r in bronze.where(F.col("value").isNotNull()).collect():
        try:
            env = json.loads(bytes(r["value"]).decode())
        except ValueError:
            assert not r["key"] or json.loads(bytes(r["key"])).get("customerid") not in gone
            continue
        for part in (env, env.get("payload")) if isinstance(env, dict) else ():
            for image in ((part or {}).get("before"), (part or {}).get("after")):
                if isinstance(image, dict) and image.get("customerid") in gone:
                    assert not any(image.get(f) for f in audit.PERSONAL)
    again, more = audit.without_deleted_customers(bronze)
    assert more.count() == 0 and rows(again.collect()) == rows(bronze.collect())


def test_lost_changes_parse_the_feed_once(spark, small):
    """The scan over each row's changes reads them several times, from a table written for it."""
    files = audit.lost_changes(spark, small).inputFiles()
    assert files and not any("cdc_records" in f for f in files)
