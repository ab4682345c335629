"""Silver tables that follow the source's fields."""

import json
import re
from collections import defaultdict
from decimal import Decimal

import pytest

from tests.conftest import envelope, records_df, rows
from tributary.operators.envelope import parse_envelope
from tributary.plans import evolve, layers
from tributary.plans.common import parsed_feed
from tributary.plans.specs import RETAIL

PRODUCT = "dbserver1.public.product"


def name_of(field):
    name = re.sub(r"[^\w]", "", re.sub(r"[ .-]", "_", field.lower())).strip("_")
    return name or "table"


def type_of(values):
    if values and all(isinstance(v, bool) for v in values):
        return "boolean"
    if values and all(isinstance(v, Decimal) for v in values):
        return "long" if all(v == int(v) and abs(v) < 2**63 for v in values) else "double"
    return "string"


def expected(records):
    """All columns by plain Python over the records' JSON."""
    found, tables = defaultdict(list), {s.topic: s for s in RETAIL}
    for r in records:
        if r.topic not in tables or r.value is None:
            continue
        try:
            doc = json.loads(bytes(r.value).decode(), parse_int=Decimal, parse_float=Decimal, parse_constant=lambda _: 1 / 0)
        except (ValueError, ZeroDivisionError):
            continue
        image = doc.get("after") if isinstance(doc, dict) else None
        if not isinstance(image, dict) or not isinstance(image.get(tables[r.topic].key[0]), Decimal):
            continue
        row = {}
        for field in sorted(image):
            if row.get(name_of(field)) is None:
                row[name_of(field)] = image[field]
        for name, value in row.items():
            found[tables[r.topic].table, name].append(value)
    present = {k: [v for v in values if v is not None] for k, values in found.items()}
    return [(*k, type_of(values), len(values)) for k, values in present.items()]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_columns_equal_plain_python(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    records = spark.read.parquet(f"{folder}/cdc_records.parquet").select("topic", "value").collect()
    got = evolve.write_evolved(parsed_feed(spark, folder, ["topic"]), str(tmp_path))
    assert rows(got.collect()) == rows(expected(records))
    for s, job in zip(RETAIL, [layers.silver_customer, layers.silver_product, layers.silver_salesorder]):
        assert spark.read.parquet(f"{tmp_path}/silver/{s.table}").count() == job(spark, folder).count()


def test_types_and_shared_names(spark, tmp_path):
    images = ['{"productid": 1, "On Sale": true, "stock": 3.0, "weight": 1, "tags": ["a"], "gone": null, "size": 9223372036854775808}',
              '{"productid": 2, "on_sale": false, "On-Sale": null, "stock": 4, "weight": 2.5, "tags": "b ", "gone": null, "size": 1e3}']
    records = records_df(spark, [(PRODUCT, envelope("c", raw_after=image), 0, n, 0) for n, image in enumerate(images)])
    got = evolve.write_evolved(parse_envelope(records), str(tmp_path)).collect()
    assert {r.column_name: (r.type, r.n_values) for r in got} == {
        "productid": ("long", 2), "on_sale": ("boolean", 2), "stock": ("long", 2), "weight": ("double", 2), "tags": ("string", 2),
        "gone": ("string", 0), "size": ("double", 2)}
    table = spark.read.parquet(f"{tmp_path}/silver/product").orderBy("productid").collect()
    assert [(r.on_sale, r.stock, r.weight, r.tags, r.gone, r.size) for r in table] == [
        (True, 3, 1.0, '["a"]', None, 2.0**63), (False, 4, 2.5, "b ", None, 1000.0)]


def test_events_are_staged_once_for_all_tables(spark, small, tmp_path):
    evolve.write_evolved(parsed_feed(spark, small, ["topic"]), str(tmp_path))
    staged = spark.read.parquet(f"{tmp_path}/staged/source_images")
    assert staged.count() == sum(spark.read.parquet(f"{tmp_path}/silver/{s.silver_table}").count() for s in RETAIL)
