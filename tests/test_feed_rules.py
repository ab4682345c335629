"""Faults that a feed may hold, on records made up for the tests."""

import os
import shutil

import pytest

from tests.conftest import envelope, records_df
from tributary.operators.changes import current_states, row_history
from tributary.operators.envelope import entity_events, parse_envelope, validate_rows
from tributary.operators.fields import _pairs
from tributary.plans import feed
from tributary.plans.specs import CUSTOMER, PRODUCT, RETAIL, Field, TableSpec
from tributary.sources.records import broker_options, read_record_stream
from tributary.streaming.medallion import MedallionSink, start_medallion_stream

P = PRODUCT.topic


def test_only_one_whole_json_object_counts_as_parsed(spark):
    good = envelope("c", {"productid": 1})
    values = [good, f"  {good}\n", good + " trailing", good + good, good + "," + good, '{"op":"c","op":"u"}', good + "]", "[" + good + "]", good[:-1]]
    got = parse_envelope(records_df(spark, [(P, v, 0, i, 0) for i, v in enumerate(values)])).collect()
    assert [r.parsed for r in sorted(got, key=lambda r: r.offset)] == [True, True, False, False, False, True, False, False, False]


def test_a_key_out_of_range_is_a_bad_cast(spark):
    images = ['{"productid":1e30}', '{"productid":"1"}', '{"productid":null}', '{"productid":5}']
    recs = records_df(spark, [(P, envelope("c", raw_after=a), 0, i, 0) for i, a in enumerate(images)])
    got = {r.offset: r.reason for r in validate_rows(parse_envelope(recs)).collect()}
    assert got == {0: "bad_cast", 1: "null_key", 2: "null_key", 3: None}


def test_nested_numbers_stay_as_written():
    pairs = _pairs('{"after":{"a":1.50,"b":{"x":1.50,"y":[2.0,"é",null,true]},"c":"t"}}', "after")
    assert pairs == [{"field": "a", "value": "1.50"}, {"field": "b", "value": '{"x":1.50,"y":[2.0,"é",null,true]}'}, {"field": "c", "value": "t"}]


def test_an_update_read_twice_is_one_version(spark):
    first = envelope("u", {"customerid": 1, "firstname": "a"}, lsn=5)
    again = first.replace('"ts_ms":1772409600005', '"ts_ms":1772409699999')
    assert again != first
    snapshot = [envelope("r", {"customerid": 2, "firstname": n}, lsn=1) for n in "xy"]
    recs = records_df(spark, [(CUSTOMER.topic, v, 0, i, 0) for i, v in enumerate([first, again, *snapshot, snapshot[0]])])
    events = entity_events(parse_envelope(recs), CUSTOMER).withColumnRenamed("key_id", "customerid")
    got = row_history(events, "customerid", ["firstname", "lastname", "emailaddress"]).collect()
    assert sorted((r.customerid, r.version, r.firstname) for r in got) == [(1, 1, "a"), (2, 1, "x"), (2, 2, "y")]


def test_an_added_table_needs_only_its_spec(spark):
    store = TableSpec(table="store", key=("storeid",), source_columns=(("storeid", "bigint"), ("city", "string")),
                      fields=(Field(("storeid",), "bigint", "store_id", "store_id", "storeid"), Field(("city",), "string", "city", "city", "city")))
    recs = records_df(spark, [(store.topic, envelope("c", {"storeid": 1, "city": "Bern"}, lsn=1), 0, 0, 0),
                              (store.topic, envelope("u", {"storeid": 1, "city": "Basel"}, lsn=2), 0, 1, 0),
                              (store.topic, envelope("c", {"storeid": 2, "city": "Chur"}, lsn=3), 0, 2, 0),
                              (store.topic, envelope("d", None, {"storeid": 2}, lsn=4), 0, 3, 0)])
    got = current_states(parse_envelope(recs), (*RETAIL, store))["store"].collect()
    assert [tuple(r) for r in got] == [(1, "Basel")]


def test_filters_do_not_shuffle(spark, odd):
    for job in (feed.route_topic, feed.change_stream_subscribe):
        assert "Exchange" not in job(spark, odd)._jdf.queryExecution().executedPlan().toString()


def test_stream_reads_old_files_and_no_others(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("cdc_records.parquet", "cdc_records-2.parquet", "cdc_records_old.parquet"):
        shutil.copy(f"{odd}/cdc_records.parquet", landing / name)
    os.utime(landing / "cdc_records.parquet", (10**9, 10**9))
    query = (read_record_stream(spark, str(landing)).writeStream.format("memory").queryName("landed").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("landed").count() == 2 * spark.read.parquet(f"{odd}/cdc_records.parquet").count()


def test_a_bronze_failure_leaves_its_outcome(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(f"{odd}/cdc_records.parquet", landing)
    sink = MedallionSink(str(tmp_path / "lake"), str(tmp_path / "check"), fail_tables=frozenset({"all_events"}))
    with pytest.raises(Exception):
        start_medallion_stream(read_record_stream(spark, str(landing)), sink).awaitTermination()
    out = spark.read.parquet(str(tmp_path / "lake/_meta/batch_metrics")).collect()
    assert [(r.layer, r.table_name, r.status) for r in out] == [("bronze", "all_events", "failed")]
    assert "unavailable" in out[0].error


def test_broker_streams_start_with_the_first_record():
    options = broker_options("host:9092", "shop.*", 1000)
    assert (options["startingOffsets"], options["subscribePattern"], options["maxOffsetsPerTrigger"]) == ("earliest", "shop.*", "1000")


def test_valid_records_reach_silver_and_rejects_quarantine(spark, odd, tmp_path):
    checked = feed.validate_rows(spark, odd, str(tmp_path)).collect()
    with_image = {(r.topic, r.partition, r.offset) for r in feed.parse_envelope_job(spark, odd).where("has_after").collect()}
    for s in RETAIL:
        silver = spark.read.parquet(f"{tmp_path}/silver/{s.table}")
        want = sum(r.topic == s.topic and r.reason is None and (r.topic, r.partition, r.offset) in with_image for r in checked)
        assert silver.count() == want > 0 and silver.where("processed_at is null").isEmpty()
    rejects = spark.read.parquet(f"{tmp_path}/quarantine/records")
    assert rejects.count() == sum(r.reason is not None for r in checked) > 0


def test_rejects_are_found_by_compiled_code(spark, odd):
    """Checks too large to compile would run interpreted, several times slower."""
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        assert feed.quarantine_rejects(spark, odd).count() > 0
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")
