"""Order lines change by whole transactions, whatever the batches, restarts and arrival order."""

import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck, envelope, records_df, rows
from tributary.session import new_run_dir
from tributary.sources import lake
from tributary.sources.records import read_records
from tributary.streaming import transactions as T

ORDERS = "dbserver1.public.salesorder"
MARKERS = "dbserver1.transaction"


def line(item, quantity):
    return {"salesorderid": 7, "lineitem": item, "customerid": 1, "productid": 2, "orderqty": quantity, "orderdate": "2026-03-02", "lineitemtotal": 5}


def end(tx, events):
    return json.dumps({"status": "END", "id": tx, "event_count": events})


def published(spark, root, **options):
    target = new_run_dir(spark, "whole")
    lines = T.publish_order_lines(spark, root, target, **options)
    unfinished = {r.tx_id: (r.expected, r.received, r.status) for r in lake.read_layer(spark, target, *T.UNFINISHED).collect()}
    return {(r.line_item, r.quantity) for r in lines.collect()}, unfinished, lake.read_layer(spark, target, *T.SET_ASIDE).count()


@pytest.mark.parametrize("which", ["small", "odd"])
def test_lines_equal_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    want = duck(folder).execute(T.TRANSACTIONAL_SQL).fetchall()
    assert want and rows(T.transactional_stream(spark, folder).collect()) == rows(want)


def test_a_transaction_waits_times_out_and_is_applied_late(spark):
    folder, root = new_run_dir(spark, "landing"), new_run_dir(spark, "tx")

    def arrive(*records):
        records_df(spark, records).coalesce(1).write.mode("append").parquet(folder)
        T.run_transactions(spark, folder, root, table="part")

    arrive((ORDERS, envelope("c", line(1, 1), lsn=1), 0, 0, 0), (ORDERS, envelope("c", line(2, 1), lsn=2, tx="a"), 0, 1, 0))
    # While the feed goes on, "a" may still be announced; once the feed has ended, it never will be.
    assert published(spark, root, finished=False) == ({(1, 1)}, {"a": (None, 1, "open")}, 0)
    assert published(spark, root) == ({(1, 1), (2, 1)}, {}, 0)
    # "a" has two more changes: an update of line 1 and a third line; a redelivery does not count.
    arrive((MARKERS, end("a", 3), 0, 0, 1), (ORDERS, envelope("c", line(2, 1), lsn=2, tx="a"), 0, 2, 1),
           (ORDERS, envelope("u", line(1, 9), lsn=3, tx="a"), 0, 3, 1))
    assert published(spark, root) == ({(1, 1)}, {"a": (3, 2, "waiting")}, 0)
    arrive((ORDERS, envelope("c", line(4, 4), lsn=9), 0, 4, 61))
    assert published(spark, root) == ({(1, 1), (4, 4)}, {"a": (3, 2, "timed_out")}, 2)
    arrive((ORDERS, envelope("c", line(3, 3), lsn=4, tx="a"), 0, 5, 200), (MARKERS, end("a", 3), 0, 1, 200))
    assert published(spark, root) == ({(1, 9), (2, 1), (3, 3), (4, 4)}, {}, 0)


def test_batches_and_a_failed_write_change_nothing(spark, small, monkeypatch):
    want = duck(small).execute(T.TRANSACTIONAL_SQL).fetchall()
    folder, root = new_run_dir(spark, "landing"), new_run_dir(spark, "tx")
    records = read_records(spark, small)
    records.repartition(3, F.xxhash64("offset", "topic")).write.parquet(folder)
    write = T.BatchWriter.write

    def failing(self, df, table, epoch_id):
        if table == T.CLOCK and epoch_id == 1:
            raise OSError("no space left")
        write(self, df, table, epoch_id)

    with monkeypatch.context() as patch:
        patch.setattr(T.BatchWriter, "write", failing)
        with pytest.raises(Exception, match="no space left"):
            T.run_transactions(spark, folder, root, table="part", max_files_per_trigger=1)
    T.run_transactions(spark, folder, root, table="part", max_files_per_trigger=1)
    assert rows(T.publish_order_lines(spark, root, new_run_dir(spark, "whole")).collect()) == rows(want)
