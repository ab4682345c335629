"""The clean stream accounts for every record, whatever the batches, restarts and retries."""

import pytest

from tests.conftest import duck, envelope, records_df, rows
from tributary.session import new_run_dir
from tributary.sources import lake
from tributary.sources.records import read_records
from tributary.streaming import clean

PRODUCT = "dbserver1.public.product"


def test_account_equals_sql(spark, odd):
    want = duck(odd).execute(clean.CLEAN_MEDALLION_SQL).fetchall()
    assert rows(clean.clean_medallion_stream(spark, odd).collect()) == rows(want)


def test_a_copy_is_recognised_however_late(spark):
    folder, root = new_run_dir(spark, "landing"), new_run_dir(spark, "clean")
    row = {"productid": 1, "name": "cup", "category": "kitchen", "price": 2.5}
    days = [0, 400, 4000]
    for k, day in enumerate(days):
        records = records_df(spark, [(PRODUCT, envelope("c", row, lsn=5), 0, k, day * 1440), (PRODUCT, envelope("u", row, lsn=10 + k), 0, 100 + k, day * 1440), (PRODUCT, "{", 0, 200 + k, 0)])
        records.coalesce(1).write.mode("append").parquet(folder)
        clean.run_clean_medallion(spark, folder, root, table="part")
    [got] = clean.account(spark, root, clean.publish_gold(spark, root, new_run_dir(spark, "star"))).collect()
    assert tuple(got) == (PRODUCT, 9, 0, 3, 2, 0, 4, 1)
    assert lake.read_layer(spark, root, "quarantine", "records").select("reason").distinct().collect() == [("bad_json",)]
    silver = lake.read_layer(spark, root, "silver", "product")
    assert silver.count() == 4 and silver.where("processed_at is null").isEmpty()


def test_a_folder_feed_of_rejects_and_an_empty_one(spark, tmp_path):
    records_df(spark, [(PRODUCT, "{", 0, 1, 0), (PRODUCT, None, 0, 2, 0)]).write.parquet(f"{tmp_path}/rejects/cdc_records.parquet")
    [got] = clean.clean_medallion_stream(spark, f"{tmp_path}/rejects").collect()
    assert tuple(got) == (PRODUCT, 2, 1, 1, 0, 0, 0, 0)
    assert clean.clean_medallion_stream(spark, f"{tmp_path}/nothing").collect() == []
