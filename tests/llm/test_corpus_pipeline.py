import os
import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tributary.llm import near_copies
from tributary.llm.tables import settled, written
from tributary.session import work_root

# Made up for the tests: not a real credential.
KEY = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


def table(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    return docs.select("*", F.lit("web").alias("source"), F.lit("en").alias("lang"), F.length("text").alias("n_chars"))


def test_one_row_of_each_class_is_kept(spark):
    a, b, c, d = (words(i, 80) for i in range(4))
    docs = table(spark, [(1, a), (1, a), (None, a), (2, a + " more"), (None, b), (None, b), (5, c), (None, c), (None, d)])
    out = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert out.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in out.collect()) == Counter([(1, a), (None, b), (5, c), (None, d)])


def test_later_stages_keep_the_number_of_rows(spark, tmp_path):
    shared, own = words(10, 60), words(11, 60)
    docs = table(spark, [(1, shared), (2, f"{own} {shared}"), (2, f"{own} {shared}"), (None, f"{shared} end")])
    out = corpus_pipeline.cut_repeats(spark, docs, "").collect()
    assert Counter(r["doc_id"] for r in out) == {1: 1, 2: 2, None: 1}
    assert sum(shared in r["text"] for r in out) == 1 and all(r["n_chars"] == len(r["text"]) for r in out)
    docs = table(spark, [(1, f"password: {KEY}"), (1, f"password: {KEY}"), (None, f"password: {KEY}"), (3, "none")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    out = corpus_pipeline.hide_secrets(spark, docs, str(tmp_path)).collect()
    assert Counter((r["doc_id"], r["text"]) for r in out) == {(1, "[assign]"): 2, (None, "[assign]"): 1, (3, "none"): 1}


def test_an_example_that_many_sites_hold_stays(spark, tmp_path):
    # Made up for the test: all sites copy the first token, and one holds the second.
    rows = [(i, f"{words(20, 60)} token = {KEY}", f"site{i}") for i in range(12)] + [(50, f"{words(21, 60)} token = {KEY[::-1]}", "site1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").select("*", F.lit("en").alias("lang"), F.length("text").alias("n_chars"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, str(tmp_path))
    out = {r["doc_id"]: r["text"] for r in corpus_pipeline.hide_secrets(spark, kept, str(tmp_path)).collect()}
    assert out == {0: rows[0][1], 50: f"{words(21, 60)} [assign]"}


def test_stages_take_clashing_columns_and_empty_tables(spark, tmp_path):
    docs = table(spark, [(1, words(30, 80)), (2, None), (3, words(31, 80) + words(30, 80))])
    docs = docs.select("*", *[F.lit(c).alias(c) for c in ("row", "doc", "kept", "cut", "class_id", "stats", "removed", "_secrets")])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for stage in (corpus_pipeline.keep_one_of_each, corpus_pipeline.cut_repeats, corpus_pipeline.hide_secrets):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns and out.where("kept = 'kept' and row = 'row'").count() == 3
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_tables_written_on_the_way_are_removed(spark):
    docs = table(spark, [(i, words(i // 2, 80)) for i in range(8)])
    mine = written(docs, "mine")
    runs = f"{work_root(spark)}/runs".removeprefix("file:")
    before, tables = set(os.listdir(runs)), spark.catalog.listTables()
    classes = settled(lambda: near_copies.near_copies(mine), "classes")
    [left] = set(os.listdir(runs)) - before
    assert left.startswith("classes-") and before <= set(os.listdir(runs)) and spark.catalog.listTables() == tables
    assert {(r["doc_id"], r["class_id"]) for r in classes.collect()} == {(i, i // 2 * 2) for i in range(8)}
    assert mine.count() == 8
