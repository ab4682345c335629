"""Seed-folder loading on files written by the test (all made up)."""

import pytest

from tributary.plans import seed as jobs
from tributary.sources import seed as S


@pytest.fixture()
def folder(tmp_path):
    d = tmp_path / "seed"
    d.mkdir()
    (d / "Customer.csv").write_bytes("﻿CustomerID,First Name\r\n1,Ann\r\n2,Bo\r\n".encode())
    (d / "Product.csv").write_bytes(
        b'ProductID,ProductName,List-Price\n7,"Mug, ""big""",1.5000\n8,"two\nlines",\n9,plain,3')
    (d / "SalesOrder.csv").write_bytes(b"SalesOrderID,CustomerID\n1,\n2,5\n")
    (d / "_hidden.csv").write_bytes(b"a,b\n1,2\n")
    (d / "empty.csv").write_bytes(b"")
    (d / "notes.txt").write_bytes(b"not a table\n")
    (d / "sales.CSV").write_bytes(b"x\n1\n")
    (d / "sales.csv").write_bytes(b"x\n1\n2\n")
    (d / "order returns.csv").write_bytes(b"Return ID\n1\n")
    (d / "order_returns.csv").write_bytes(b"Return ID\n1\n2\n3\n")
    sub = d / "archive"
    sub.mkdir()
    (sub / "Product.csv").write_bytes(b"ProductID\n1\n")
    return str(d)


def test_rule_examples(spark):
    from pyspark.sql import functions as F
    from tributary.functions.names import normalize_name
    cases = {"SalesOrderID": "salesorderid", "Order Date": "order_date", "a-b.c": "a_b_c",
             "a  b": "a__b", "Price ($)": "price", "$$$": "table", "2024 sales": "2024_sales",
             "Ürün Adı": "ürün_adı", "__x__": "x"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.n for r in df.select("s", normalize_name(F.col("s")).alias("n")).collect()}
    assert got == cases


def test_scan_types_quotes_and_last_line(spark, folder):
    df = jobs.csv_scan(spark, folder, "Product.csv")
    assert df.columns == ["productid", "productname", "list_price"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(7, 'Mug, "big"', 1.5), (8, "two\nlines", None), (9, "plain", 3.0)]


def test_load_first_three_and_counts(spark, folder):
    got = {r.table_name: r.n_rows for r in jobs.seed_load(spark, folder).collect()}
    assert got == {"customer": 2, "product": 3, "salesorder": 2}


def test_load_all_replaces_collisions(spark, folder):
    got = {r.table_name: (r.source_file, r.n_rows) for r in jobs.load_row_counts(spark, folder).collect()}
    assert got["hidden"] == ("_hidden.csv", 1)
    assert got["empty"] == ("empty.csv", 0)
    assert got["sales"] == ("sales.csv", 2)
    assert got["order_returns"] == ("order_returns.csv", 3)


def test_collision_raises_and_minimum(spark, folder, tmp_path):
    with pytest.raises(ValueError):
        S.load_seed_folder(spark, folder, str(tmp_path / "out"))
    with pytest.raises(RuntimeError):
        S.load_seed_folder(spark, folder, str(tmp_path / "out2"), min_files=50)
    with pytest.raises(FileNotFoundError):
        S.load_seed_folder(spark, str(tmp_path / "missing"), str(tmp_path / "out3"))


def test_names_and_collisions(spark, folder):
    names = jobs.normalize_names(spark, folder).collect()
    cust = [(r.kind, r.position, r.original, r.normalized) for r in names if r.file == "Customer.csv"]
    assert cust == [("table", 0, "Customer", "customer"), ("column", 1, "CustomerID", "customerid"),
                    ("column", 2, "First Name", "first_name")]
    assert not any(r.file == "empty.csv" for r in names)
    coll = {r.table_name: (r.n_files, list(r.files)) for r in jobs.name_collisions(spark, folder).collect()}
    assert coll == {"order_returns": (2, ["order returns.csv", "order_returns.csv"])}


def test_scan_round_trips_quoting(spark, tmp_path):
    import csv
    import io
    # made-up product rows: commas, doubled quotes, outer blanks, a line break
    text = ('ProductID,ProductName,Category,ListPrice\n'
            '1,"Mug, tall",Kitchen,2.5\n'
            '2,"Say ""hi""", Padded ,3.25\n'
            '3,"two\nlines",,4.0\n'
            '4,plain,Tools,10.1234')
    d = tmp_path / "rt"
    d.mkdir()
    (d / "Product.csv").write_bytes(text.encode())
    df = jobs.csv_scan(spark, str(d), "Product.csv")
    got = sorted(df.collect(), key=lambda r: r.productid)
    out = io.StringIO()
    w = csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
    w.writerow(["ProductID", "ProductName", "Category", "ListPrice"])
    for r in got:
        w.writerow([r.productid, r.productname, "" if r.category is None else r.category, repr(r.listprice)])
    assert out.getvalue().rstrip("\n") == text
