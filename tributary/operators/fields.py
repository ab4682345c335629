"""Field and value pairs of after images, with numbers kept as written.

Spark's JSON readers pass JSON numbers with a fraction through ``double``
(``25.0`` stays ``25.0`` but ``12345678.5`` becomes ``1.23456785E7``) and
VARIANT normalises decimals (``25.0`` becomes ``25``), so neither returns a
number's original text.  This small Arrow-batched helper reads the raw JSON
text of each value; the rows are then exploded by Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELD_PAIRS = T.ArrayType(T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
]))


class _Number(str):
    """A number as it was written."""


def _json(v):
    if isinstance(v, _Number):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(f"{_json(k)}:{_json(x)}" for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(_json, v)) + "]"
    return json.dumps(v, ensure_ascii=False)


def _value_text(v):
    return v if v is None or isinstance(v, str) else _json(v)


def _pairs(text: str | None, image: str):
    if text is None:
        return None
    try:
        doc = json.loads(text, parse_float=_Number, parse_int=_Number, parse_constant=_Number)
    except ValueError:
        return None
    img = doc.get(image) if isinstance(doc, dict) else None
    if not isinstance(img, dict):
        return None
    return [{"field": k, "value": _value_text(v)} for k, v in img.items()]


@F.pandas_udf(FIELD_PAIRS)
def _after_pairs(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: _pairs(t, "after"))


def after_field_pairs(text: Column) -> Column:
    """array<struct<field, value>> of the top-level after object of an envelope."""
    return _after_pairs(text)
