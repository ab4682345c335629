"""After a repair, every table equals that of a run without failures."""

from tests.conftest import rows
from tributary.session import new_run_dir
from tributary.sources import lake
from tributary.sources.records import read_records
from tributary.streaming.jobs import run_medallion
from tributary.streaming.medallion import MedallionSink
from tributary.streaming.repair import repair, repaired_tables

LACKING = {("silver", "product"), ("gold", "fact_sales"), ("gold", "dim_product")}


def test_repair_writes_exactly_what_is_missing(spark, small, monkeypatch):
    folder, clean, root = (new_run_dir(spark, name) for name in ("landing", "clean", "failing"))
    read_records(spark, small).repartition(3, "offset").write.parquet(folder)
    run_medallion(spark, folder, clean, table="part", max_files_per_trigger=1)
    write, left = MedallionSink._write, set(LACKING)

    def failing(self, df, layer, table, epoch_id):
        # The product dimension fails in every batch, so it does not exist before the repair.
        if (layer, table) in left or table == "dim_product":
            left.discard((layer, table))
            raise OSError("unavailable")
        write(self, df, layer, table, epoch_id)

    with monkeypatch.context() as patch:
        patch.setattr(MedallionSink, "_write", failing)
        run_medallion(spark, folder, root, table="part", max_files_per_trigger=1, on_error="continue")
    rebuilt = repair(spark, root)
    assert set(rebuilt) == LACKING and all(rebuilt.values())
    counts = {(r.layer, r.table_name): (r.n_rebuilt, r.n_rows) for r in repaired_tables(spark, root, rebuilt).collect()}
    assert len(counts) == 7 and counts["gold", "dim_product"][0] == counts["gold", "dim_product"][1]
    assert counts["gold", "fact_sales"][0] < counts["gold", "fact_sales"][1]
    for layer, table in counts:
        got, want = (lake.read_layer(spark, r, layer, table).drop("processed_at") for r in (root, clean))
        assert got.columns == want.columns
        assert rows(got.collect()) == rows(want.collect())
    assert repair(spark, root) == {}


def test_nothing_to_repair(spark, odd):
    root, _ = run_medallion(spark, odd)
    assert repair(spark, root) == {}
    assert repaired_tables(spark, root, {}).where("n_rebuilt <> 0").isEmpty()
