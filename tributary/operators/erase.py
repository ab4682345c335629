"""Clearing personal fields inside JSON values while every other character stays.

Which records hold data of an erased row is found with joins.  The small helper
here only edits the text of those: it finds where a field's value stands and puts
``null`` in its place, so numbers, spaces and unknown fields stay as they were.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions import json as J
from tributary.operators.envelope import parse_envelope
from tributary.sources.records import RECORD_COLUMNS

IMAGES = ("before", "after")
READER = json.JSONDecoder(strict=False)
BLANK = " \t\r\n"


def members(text: str, at: int) -> Iterator[tuple[str, int, int]]:
    """The members of the JSON object that starts at ``at``: name, and start and end of the value."""
    def skipped(at: int) -> int:
        while text[at] in BLANK:
            at += 1
        return at

    at = skipped(at + 1)
    while text[at] != "}":
        name, at = READER.raw_decode(text, at)
        start = skipped(skipped(at) + 1)
        _, end = READER.raw_decode(text, start)
        yield name, start, end
        at = skipped(end)
        if text[at] == ",":
            at = skipped(at + 1)


def images(text: str) -> Iterator[list[tuple[str, int, int]]]:
    """The members of each before and after image, at the top or inside ``payload``."""
    top = len(text) - len(text.lstrip(BLANK))
    places = [top]
    for place in places:
        for name, start, end in members(text, place):
            if name in IMAGES and text[start] == "{":
                yield list(members(text, start))
            elif name == "payload" and text[start] == "{" and place == top:
                places.append(start)


def whole_number(text: str) -> int | None:
    """A JSON number without its fraction, if it fits 64 bits; None for any other value."""
    value = json.loads(text)
    return int(Decimal(text)) if type(value) in (int, float) and abs(value) < 2**63 else None


def cleared(text: str, key: str, erased: set[int], fields: frozenset[str]) -> tuple[str, int]:
    """The text with the fields of erased rows set to null, and how many were not null before."""
    spans = []
    for image in images(text):
        ids = [whole_number(text[a:b]) for name, a, b in image if name == key]
        if ids and ids[-1] in erased:
            spans += [(a, b) for name, a, b in image if name in fields and text[a:b] != "null"]
    for a, b in sorted(spans, reverse=True):
        text = text[:a] + "null" + text[b:]
    return text, len(spans)


def may_hold(key: str, fields: tuple[str, ...]) -> Column:
    """Whether a record may name personal fields, or a row in its key.  Names may be written with escapes."""
    value, record_key = J.value_text(F.col("value")), J.value_text(F.col("key"))
    named = value.rlike("|".join(fields) + r"|\\u") | record_key.rlike(key + r"|\\u")
    return F.col("value").isNotNull() & F.coalesce(named, F.lit(False))


def with_rows_held(records: DataFrame, key: str, fields: tuple[str, ...]) -> DataFrame:
    """Add to each record the ids of the rows whose personal data it may hold, and a number of its own.

    For a value that is no JSON object, that is the row that the record's key names.
    Write the result before using it: the numbers must not change between two reads.
    """
    parsed = parse_envelope(records, keep=RECORD_COLUMNS)

    def held(path: str) -> Column:
        image = J.get(F.col("env"), path)
        filled = reduce(or_, (J.is_present(J.get(image, J.json_path(f))) for f in fields))
        return F.when(filled, J.as_number(J.get(image, J.json_path(key)), "bigint"))

    in_value = [held(f"$.{place}{image}") for place in ("", "payload.") for image in IMAGES]
    in_key = J.as_number(J.get(F.try_parse_json(J.value_text(F.col("key"))), J.json_path(key)), "bigint")
    ids = F.array_distinct(F.array_compact(F.when(F.col("parsed"), F.array(*in_value)).otherwise(F.array(in_key))))
    return parsed.select(*RECORD_COLUMNS, "parsed", ids.alias("ids"), F.monotonically_increasing_id().alias("row"))


def erase_rows(held: DataFrame, erased: DataFrame, key: str, fields: tuple[str, ...]) -> DataFrame:
    """Clear the personal ``fields`` of erased rows (``key_id``) in records from ``with_rows_held``.

    Returns the record columns, ``changed`` and ``fields_cleared``.  Fields become null
    in each image whose ``key`` is an erased one.  A value that is no JSON object
    cannot be edited; it becomes null, and so does ``fields_cleared``, if the
    record's key names an erased row.  Records with nothing to clear stay as they are.
    """
    hits = (held.select("row", F.explode("ids").alias("key_id")).join(erased.select("key_id").distinct(), "key_id")
            .groupBy("row").agg(F.collect_set("key_id").alias("hits")))
    personal = frozenset(fields)

    @F.pandas_udf("text string, n int")
    def clear(texts: pd.Series, hits: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cleared(t, key, set(h), personal) for t, h in zip(texts, hits)], columns=["text", "n"])

    found = held.join(hits, "row", "left")
    editable, gone = F.col("hits").isNotNull() & F.col("parsed"), F.col("hits").isNotNull()
    others = [c for c in RECORD_COLUMNS if c != "value"]
    new = found.where(editable).withColumn("new", clear(J.value_text(F.col("value")), F.col("hits"))).select(
        *others, F.encode("new.text", "UTF-8").alias("value"), (F.col("new.n") > 0).alias("changed"), F.col("new.n").alias("fields_cleared"))
    rest = found.where(~editable).select(
        *others, F.when(~gone, F.col("value")).alias("value"), gone.alias("changed"), F.lit(None).cast("int").alias("fields_cleared"))
    return new.unionByName(rest)
