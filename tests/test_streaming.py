"""Stream jobs agree with the batch jobs; retries and failures are safe."""

import pathlib
import time

from pyspark.sql import functions as F

from tests.conftest import  records_df, rows
from tributary.plans import layers
from tributary.plans.common import parsed_feed
from tributary.plans import medallion as M
from tributary.plans.specs import RETAIL
from tributary.sources.records import read_records
from tributary.streaming import jobs
from tributary.streaming.medallion import table_counts


def _batch_counts(spark, folder):
    parsed = parsed_feed(spark, folder, ["topic"])
    out = {("bronze", "all_events"): M.subscribed_records(spark, folder).count()}
    for spec in RETAIL:
        n = M.typed_rows(parsed, spec).count()
        if n:
            out[("silver", spec.silver_table)] = n
            out[("gold", spec.gold_table)] = n
    return out


def test_stream_equals_batch_and_retry_is_safe(spark, odd):
    want = _batch_counts(spark, odd)
    root, _ = jobs.run_medallion(spark, odd)
    got = {(r.layer, r.table_name): r.n_rows for r in table_counts(spark, root).collect()}
    assert got == want
    twice = {(r.layer, r.table_name): r.n_rows for r in jobs.idempotent_write(spark, odd).collect()}
    assert twice == want
    # Silver rows of the stream equal the batch job's rows
    silver = spark.read.parquet(f"{root}/silver/customer").drop("processed_at", "run_id", "epoch_id")
    batch = layers.silver_customer(spark, odd).drop("processed_at")
    assert rows(silver.collect()) == rows(batch.collect())


def test_throughput_counts_what_the_stream_wrote(spark, odd):
    started = time.monotonic()
    [got] = jobs.events_per_second(spark, odd).collect()
    took = time.monotonic() - started
    want = _batch_counts(spark, odd)
    assert got["n_records"] == want["bronze", "all_events"] and got["n_written"] == sum(want.values())
    assert 0.1 < got["seconds"] < took and got["records_per_second"] == got["n_records"] / got["seconds"]


def test_failing_sink_is_isolated(spark, odd):
    root, sink = jobs.run_medallion(spark, odd, on_error="continue",
                                    fail_tables=frozenset({"dim_product"}))
    status = {(o[2], o[3]): o[5] for o in sink.outcomes}
    assert status[("gold", "dim_product")] == "failed"
    assert all(s == "written" for k, s in status.items() if k != ("gold", "dim_product"))
    names = {r.table_name for r in table_counts(spark, root).collect()}
    assert "dim_product" not in names and "fact_sales" in names


def test_bronze_keeps_every_subscribed_record(spark, odd):
    bronze = jobs.bronze_append(spark, odd)
    want = M.subscribed_records(spark, odd)
    assert rows(bronze.collect()) == rows(want.collect())


def test_a_feed_may_be_a_folder_of_files(spark, odd, tmp_path):
    read_records(spark, odd).repartition(3, "offset").write.parquet(f"{tmp_path}/cdc_records.parquet")
    folder, want = str(tmp_path), _batch_counts(spark, odd)
    written = {(r.layer, r.table_name): r.n_rows for r in jobs.batch_metrics(spark, folder).collect()}
    assert written == want


def test_bronze_of_a_folder_feed(spark, odd, tmp_path):
    read_records(spark, odd).repartition(3, "offset").write.parquet(f"{tmp_path}/cdc_records.parquet")
    assert rows(jobs.bronze_append(spark, str(tmp_path)).collect()) == rows(M.subscribed_records(spark, odd).collect())


def test_bronze_of_an_empty_feed_is_empty(spark, tmp_path):
    records_df(spark, []).write.parquet(f"{tmp_path}/cdc_records.parquet")
    assert jobs.bronze_append(spark, str(tmp_path)).collect() == []
    assert jobs.medallion_stream(spark, str(tmp_path)).collect() == []


def test_outcomes_of_failures_without_a_feed(spark, tmp_path):
    assert jobs.isolate_failures(spark, str(tmp_path)).collect() == []


def test_skipped_writes_without_a_feed(spark, tmp_path):
    assert jobs.skip_empty(spark, str(tmp_path)).collect() == []


def _split_feed(odd, tmp_path, parts=5):
    """The odd feed split into files whose order scrambles arrival order."""
    import pyarrow.parquet as pq
    table = pq.read_table(f"{odd}/cdc_records.parquet")
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    folder = tmp_path / "landing"
    folder.mkdir()
    for p in range(parts):
        idx = order[p::parts]
        pq.write_table(table.take(idx), folder / f"cdc_records-{p}.parquet")
    return str(folder)


def test_replay_without_bounds_equals_stream(spark, odd):
    from tributary.plans import medallion as M2
    root, _ = jobs.run_medallion(spark, odd)
    stream = {(r.layer, r.table_name): r.n_rows for r in table_counts(spark, root).collect()
              if r.layer != "bronze"}
    replay = {(r.layer, r.table_name): r.n_rows
              for r in layers.replay_bronze(spark, odd, start=None, end=None).collect()}
    assert replay == stream
    bronze = M2.subscribed_records(spark, odd)
    rebuilt = dict((t, df) for layer, t, df in M2.replay_bronze(bronze) if layer == "gold")
    streamed = spark.read.parquet(f"{root}/gold/fact_sales").drop("run_id", "epoch_id")
    assert rows(rebuilt["fact_sales"].collect()) == rows(streamed.collect())


def test_tables_appear_with_their_first_row(spark, odd, tmp_path):
    """Batch 0 carries only order lines, batch 1 everything else."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    table = pq.read_table(f"{odd}/cdc_records.parquet")
    is_sales = pc.equal(table["topic"], "dbserver1.public.salesorder")
    folder = tmp_path / "landing"
    folder.mkdir()
    pq.write_table(table.filter(is_sales), folder / "cdc_records-0.parquet")
    pq.write_table(table.filter(pc.invert(is_sales)), folder / "cdc_records-1.parquet")
    root, sink = jobs.run_medallion(spark, str(folder), max_files_per_trigger=1)
    status = {(o[1], o[2], o[3]): o[5] for o in sink.outcomes}
    assert status[(0, "silver", "salesorder")] == "written"
    assert status[(0, "silver", "customer")] == "skipped_empty"
    assert status[(0, "gold", "dim_product")] == "skipped_empty"
    assert status[(1, "silver", "salesorder")] == "skipped_empty"
    assert status[(1, "gold", "dim_product")] == "written"
    epochs = {r.table_name: r.first for r in spark.read.parquet(f"{root}/gold/dim_product")
              .groupBy().agg(F.min("epoch_id").alias("first")).select(
                  F.lit("dim_product").alias("table_name"), "first").collect()}
    assert epochs == {"dim_product": 1}
