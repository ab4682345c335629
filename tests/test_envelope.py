"""Envelope parsing, typing and validation on hand-built records.

All records here are made up for the tests.
"""


from tests.conftest import envelope, records_df
from tributary.operators.envelope import change_events, parse_envelope, validate_rows
from tributary.plans import medallion as M
from tributary.plans.specs import CUSTOMER, PRODUCT, SALESORDER
from tributary.streaming.medallion import typed_batch

C, P, S = CUSTOMER.topic, PRODUCT.topic, SALESORDER.topic


def test_parse_flags(spark):
    recs = records_df(spark, [
        (P, envelope("r", {"productid": 1, "name": "a"}), 0, 0, 0),
        (P, '{"schema":{},"payload":{"op":"c","after":{"productid":2}}}', 0, 1, 0),
        (P, '{"before":null,"after":{"productid":3', 0, 2, 0),
        (P, "", 0, 3, 0),
        (P, None, 0, 4, 0),
        (P, "[1,2]", 0, 5, 0),
        (P, b"\xff\xfe{}", 0, 6, 0),
        (P, envelope("d", None, {"productid": 7}), 0, 7, 0),
    ])
    got = {r.offset: r for r in parse_envelope(recs).collect()}
    assert got[0].parsed and got[0].op == "r" and got[0].has_after and not got[0].has_before
    assert got[0].lsn == 1 and got[0].source_ts_ms == 1772409600000 and got[0].ts_ms == 1772409600005
    assert got[1].parsed and got[1].op is None and got[1].lsn is None and not got[1].has_after
    for o in (2, 3, 4, 5, 6):
        assert got[o].parsed is False and got[o].op is None and got[o].has_after is None
    assert got[7].has_before and not got[7].has_after


def test_images_are_told_by_kind_not_by_content(spark):
    """Describing every field of an image, only to see that it is an object, costs as much as reading it."""
    images = ['{}', '{"productid":1}', '{"a":{"b":[1]}}', 'null', '[{}]', '"{}"', '1', 'true']
    recs = records_df(spark, [(P, envelope("c", raw_after=a), 0, i, 0) for i, a in enumerate(images)])
    flags = parse_envelope(recs).select("offset", "has_before", "has_after")
    assert {r.offset: r.has_after for r in flags.collect()} == {i: i < 3 for i in range(len(images))}
    assert "schemaofvariant" not in flags._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "")


def test_a_batch_is_typed_without_copying_envelopes(spark):
    """Only the fields of the after image are taken from a parsed value; copying the rest costs as much as parsing it."""
    good = envelope("c", {"customerid": 1, "firstname": "Ann"})
    values = [good, " \n" + good, good + " x", f"[{good}]", good.encode().replace(b"Ann", b"\xff"), None, "",
              envelope("c", raw_after='[{"customerid":1}]'), envelope("c", raw_after='{"customerid":"1"}'), envelope("d", None, {"customerid": 1})]
    typed = typed_batch(records_df(spark, [(C, v, 0, i, 0) for i, v in enumerate(values)]), keep=("offset",))
    assert {r.offset: r.customer.first_name for r in typed.where("customer is not null").collect()} == {0: "Ann", 1: "Ann"}
    assert typed.where("product is not null or salesorder is not null").isEmpty()
    assert "$[0], VariantType" not in typed._jdf.queryExecution().optimizedPlan().toString()


def test_numbers_truncate_and_check_type(spark):
    raw = ('{"salesorderid":30000123.0,"lineitem":2,"customerid":-12.9,"productid":"77",'
           '"orderqty":2147483648,"orderdate":"2026-03-22","lineitemtotal":12345678.55555}')
    recs = records_df(spark, [(S, envelope("c", raw_after=raw), 0, 0, 0)])
    parsed = parse_envelope(recs)
    row = M.typed_rows(parsed, SALESORDER).first()
    assert row.order_id == 30000123
    assert row.customer_id == -12
    assert row.product_id is None          # a JSON string is not a number
    assert row.quantity is None            # out of the int range
    assert row.order_date == "2026-03-22"


def test_product_spellings_and_price(spark):
    recs = records_df(spark, [
        (P, envelope("r", {"productid": 1, "productname": "old", "listprice": 2.5}), 0, 0, 0),
        (P, envelope("u", {"productid": 1, "name": "new", "price": 3.25, "listprice": 9,
                           "discontinued": True}), 0, 1, 0),
        (P, envelope("u", {"productid": 1, "name": None, "productname": "fallback",
                           "price": "abc"}), 0, 2, 0),
    ])
    got = sorted(M.typed_rows(parse_envelope(recs), PRODUCT).collect(), key=lambda r: r.product_name)
    assert [(r.product_name, r.price) for r in got] == [("fallback", None), ("new", 3.25), ("old", 2.5)]


def test_validate_reasons(spark):
    recs = records_df(spark, [
        (C, envelope("r", {"customerid": 1, "firstname": "x"}), 0, 0, 0),
        (C, "{oops", 0, 1, 0),
        (C, '{"schema":{},"payload":{}}', 0, 2, 0),
        (C, envelope("t", {"customerid": 1}), 0, 3, 0),
        (C, envelope("u", None), 0, 4, 0),
        (C, envelope("d", None, None), 0, 5, 0),
        (C, envelope("c", {"firstname": "no key"}), 0, 6, 0),
        (P, envelope("u", {"productid": 5, "price": "cheap"}), 0, 7, 0),
        (S, envelope("c", {"salesorderid": 1, "lineitem": 1, "orderqty": 1e12}), 0, 8, 0),
        (S, envelope("d", None, {"salesorderid": 1, "lineitem": 1}), 0, 9, 0),
        (S, None, 0, 10, 0),
        ("dbserver1.public.customer_v2", envelope("r", {"customerid": 1}), 0, 11, 0),
        (C, envelope("c", {}), 0, 12, 0),
    ])
    got = {r.offset: r.reason for r in validate_rows(parse_envelope(recs)).collect()}
    assert got == {0: None, 1: "bad_json", 2: "bad_envelope", 3: "bad_envelope",
                   4: "missing_image", 5: "missing_image", 6: "null_key", 7: "bad_cast",
                   8: "bad_cast", 9: None, 12: "null_key"}


def test_change_event_keys(spark):
    recs = records_df(spark, [
        (S, envelope("c", {"salesorderid": 9.0, "lineitem": 3.0}), 0, 0, 0),
        (S, envelope("d", None, {"salesorderid": 9, "lineitem": 3}), 0, 1, 0),
        (S, envelope("c", {"salesorderid": 9}), 0, 2, 0),
        (P, envelope("d", None, {"productid": 4}), 0, 3, 0),
        (P, envelope("x", {"productid": 4}), 0, 4, 0),
    ])
    got = {r.offset: (r.key_id, r.line_item) for r in change_events(parse_envelope(recs)).collect()}
    assert got == {0: (9, 3), 1: (9, 3), 3: (4, None)}


def test_silver_gold_same_rows(spark, small):
    from tributary.plans.common import parsed_feed
    parsed = parsed_feed(spark, small, ["topic"])
    for spec in (CUSTOMER, PRODUCT, SALESORDER):
        silver = M.silver_table(parsed, spec).drop("processed_at")
        gold = M.gold_table(parsed, spec)
        assert sorted(map(tuple, silver.collect()), key=str) == sorted(map(tuple, gold.collect()), key=str)


def test_delete_key_is_read_from_before(spark):
    recs = records_df(spark, [
        (C, envelope("d", {"customerid": 4}, None), 0, 0, 0),
        (C, envelope("d", None, {"customerid": 4}), 0, 1, 0),
    ])
    got = {r.offset: r.reason for r in validate_rows(parse_envelope(recs)).collect()}
    assert got == {0: "null_key", 1: None}
