"""Decoding broker records into change envelopes, and checking them.

The value is parsed once per record into a VARIANT column ``env``; every
other envelope column is a cheap lookup into it.  Parsing is permissive: a
value that is not a JSON object gives ``parsed = false`` and NULL fields, never
an error, so one bad record cannot fail a batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions import json as J
from tributary.plans.specs import RETAIL, TableSpec

CHANGE_OPS = ("r", "c", "u", "d")
IMAGE_OPS = ("r", "c", "u")

ENVELOPE_COLUMNS = ["parsed", "op", "ts_ms", "lsn", "source_ts_ms", "has_before", "has_after"]


def with_columns_once(df: DataFrame, *cols: Column) -> DataFrame:
    """Add columns that later filters reference, evaluated once per row.

    The columns are produced by a one-row generator, which the optimizer does
    not push predicates through; a derived column is therefore never
    re-evaluated inside each predicate that mentions it.
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def read_values(records: DataFrame, keep: list[str]) -> DataFrame:
    """The columns in ``keep``, each value's text as ``_text`` and its parse as ``_pair`` (see ``parse_json_text``)."""
    text = J.value_text(F.col("value"))
    # The parse sits in a one-row generator: predicates on envelope fields
    # cannot be pushed below it, so the optimizer never substitutes the parse
    # into each predicate (which would parse a value once per reference).
    # Predicates on record columns such as topic still reach the scan.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return records.select(*keep, F.inline(F.array(F.struct(text.alias("_text"), J.parse_json_text(text).alias("_pair")))))


def parse_envelope(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the parsed envelope to each record.

    Adds ``env`` (VARIANT, NULL unless the value is a JSON object), ``parsed``,
    ``op``, ``ts_ms``, ``lsn`` and ``source_ts_ms`` (as long), ``has_before``
    and ``has_after`` (non-null JSON objects) and ``tx_id``.  Only top-level
    envelope fields are read, so an envelope wrapped in ``payload`` parses but
    carries no op.  ``keep`` lists the record columns to carry along
    (default: all).
    """
    keep = list(records.columns) if keep is None else keep
    staged = read_values(records, keep).select(*keep, "_text", F.inline(F.array(F.struct(J.sole_value(F.col("_pair")).alias("_raw")))))
    is_obj = J.is_json_object_text(F.col("_text"), F.col("_raw"))
    staged = staged.select(*keep, is_obj.alias("parsed"),
                           F.when(is_obj, F.col("_raw")).alias("env"))
    env = F.col("env")
    on = F.col("parsed")
    return staged.select(
        *keep, "parsed", "env",
        J.as_text(J.get(env, "$.op")).alias("op"),
        F.try_variant_get(env, "$.ts_ms", "bigint").alias("ts_ms"),
        F.try_variant_get(env, "$.source.lsn", "bigint").alias("lsn"),
        F.try_variant_get(env, "$.source.ts_ms", "bigint").alias("source_ts_ms"),
        F.when(on, J.is_object(J.get(env, "$.before"))).alias("has_before"),
        F.when(on, J.is_object(J.get(env, "$.after"))).alias("has_after"),
        J.as_text(J.get(env, "$.transaction.id")).alias("tx_id"),
    )


def after_fields(records: DataFrame, names: list[str], keep: list[str]) -> tuple[DataFrame, dict[str, Column]]:
    """The named fields of each record's after image, without the rest of its envelope.

    Returns the records with the columns in ``keep`` and one VARIANT column for
    each name, and these columns by name.  They are NULL where ``parse_envelope``
    finds no after image.
    """
    columns = {name: f"_after_{i}" for i, name in enumerate(names)}
    image = F.when(F.is_valid_utf8("_text"), J.sole_value_fields(F.col("_pair"), "after", names))
    staged = read_values(records, keep).select(*keep, F.inline(F.array(image)).alias(*columns.values()))
    return staged, {name: F.col(column) for name, column in columns.items()}


def after(env: Column | None = None) -> Column:
    return J.get(F.col("env") if env is None else env, "$.after")


def before(env: Column | None = None) -> Column:
    return J.get(F.col("env") if env is None else env, "$.before")


def typed_fields(image: Column | dict[str, Column], spec: TableSpec, layer: str,
                 skip_key: bool = False) -> list[Column]:
    """Look up, type and name each field of ``spec`` that ``layer`` keeps.

    A missing field, JSON null, a non-number in a numeric field or an
    out-of-range number gives NULL.  Other fields of the image are ignored.
    ``image`` is the image itself or, from ``after_fields``, its fields by name.
    """
    cols = []
    for fld, name in spec.layer_fields(layer):
        if skip_key and fld.sources[0] in spec.key:
            continue
        raw = J.first_present([image[s] if isinstance(image, dict) else J.get(image, J.json_path(s)) for s in fld.sources])
        cols.append(J.typed(raw, fld.type).alias(name))
    return cols


def image_rows(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Envelopes on the spec's topic that carry a non-null after object (op ignored)."""
    return parsed.filter((F.col("topic") == spec.topic) & F.col("parsed") & F.col("has_after"))


def key_image() -> Column:
    """The after image, or the before image when after is absent or null."""
    a = after()
    return F.when(J.is_present(a), a).otherwise(before())


def _key_columns(image: Column, specs: tuple[TableSpec, ...]) -> tuple[Column, Column]:
    key_id = None
    for spec in specs:
        val = J.as_number(J.get(image, J.json_path(spec.key[0])), "bigint")
        cond = F.col("topic") == spec.topic
        key_id = F.when(cond, val) if key_id is None else key_id.when(cond, val)
    line_item = None
    for spec in specs:
        if len(spec.key) > 1:
            val = J.as_number(J.get(image, J.json_path(spec.key[1])), "bigint")
            cond = F.col("topic") == spec.topic
            line_item = F.when(cond, val) if line_item is None else line_item.when(cond, val)
    return key_id, line_item if line_item is not None else F.lit(None).cast("bigint")


def with_row_key(parsed: DataFrame, specs: tuple[TableSpec, ...]) -> DataFrame:
    """Add key_id and line_item of a parsed event (see ``change_events``); its image is taken out once."""
    key_id, line_item = _key_columns(F.col("_key_image"), specs)
    staged = with_columns_once(parsed, key_image().alias("_key_image"))
    return with_columns_once(staged, key_id.alias("key_id"), line_item.alias("line_item")).drop("_key_image")


def change_events(parsed: DataFrame, specs: tuple[TableSpec, ...] = RETAIL) -> DataFrame:
    """Change events on the topics of ``specs``, with their row key.

    An event is an envelope whose top-level op is r, c, u or d.  The row key
    is taken from the after image, or from the before image when after is
    null (deletes); events whose key has a NULL part are dropped.  Adds
    ``key_id`` (first key part) and ``line_item`` (second part, or NULL).
    """
    ev = parsed.filter(F.col("topic").isin(*[s.topic for s in specs]) & F.col("parsed")
                       & F.col("op").isin(*CHANGE_OPS))
    ev = with_row_key(ev, specs)
    needs_line = F.col("topic").isin(*[s.topic for s in specs if len(s.key) > 1])
    return ev.filter(F.col("key_id").isNotNull() & (~needs_line | F.col("line_item").isNotNull()))


def entity_events(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Change events of one table with its non-key state columns typed from
    the after image (NULL for deletes); the key stays in key_id / line_item."""
    ev = change_events(parsed, (spec,))
    return ev.select("*", *typed_fields(after(), spec, "state", skip_key=True))


# ---------------------------------------------------------------- validation

def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds) if conds else F.lit(False)


def with_reject_reason(parsed: DataFrame, specs: tuple[TableSpec, ...] = RETAIL) -> DataFrame:
    """Add ``reason``: why an entity record is rejected, or NULL if it is valid.

    bad_json (empty, not UTF-8 or not a JSON object), bad_envelope (op absent
    or not r/c/u/d), missing_image (no after object for r/c/u, no image at
    all for d), null_key (a key field absent, null or not a number), bad_cast
    (another numeric field not a number, or any number outside its type).
    Records of other topics and tombstones have no reason.

    Every field is looked up once and checked once, in steps of their own:
    as one expression, the checks are too large for Spark to compile.
    """
    op = F.col("op")
    # Keys and numbers are checked in after, or in before for a delete.
    names = list(dict.fromkeys([*[k for s in specs for k in s.key], *[f for s in specs for f, _ in s.numeric_fields()]]))
    looked_up = [F.when(op == "d", J.get(F.col("env"), J.json_path("before", n))).otherwise(J.get(F.col("env"), J.json_path("after", n))).alias(n) for n in names]
    value = {n: F.col("_values")[n] for n in names}
    checks = {f"{n} is a number": J.is_number(value[n]) for n in dict.fromkeys(k for s in specs for k in s.key)}
    checks |= {f"{n} fits {kind}": J.number_fits(value[n], kind) for s in specs for n, kind in s.numeric_fields()}
    staged = with_columns_once(parsed, F.struct(*looked_up).alias("_values"))
    staged = with_columns_once(staged, F.struct(*[check.alias(name) for name, check in checks.items()]).alias("_checks"))

    def fails(check: str) -> Column:
        return ~F.col("_checks")[check]

    def of_topic(columns: Callable[[TableSpec], list[str]]) -> Column:
        return _any([(F.col("topic") == s.topic) & _any([fails(c) for c in columns(s)]) for s in specs])

    reason = (F.when(~F.col("parsed"), "bad_json")
              .when(op.isNull() | ~op.isin(*CHANGE_OPS), "bad_envelope")
              .when(op.isin(*IMAGE_OPS) & ~F.col("has_after"), "missing_image")
              .when((op == "d") & ~J.is_present(after()) & ~J.is_present(before()), "missing_image")
              .when(of_topic(lambda s: [f"{k} is a number" for k in s.key]), "null_key")
              .when(of_topic(lambda s: [f"{n} fits {kind}" for n, kind in s.numeric_fields()]), "bad_cast"))
    entity = F.col("topic").isin(*[s.topic for s in specs]) & F.col("value").isNotNull()
    return with_columns_once(staged, F.when(entity, reason).alias("reason")).drop("_values", "_checks")


def validate_rows(parsed: DataFrame, specs: tuple[TableSpec, ...] = RETAIL) -> DataFrame:
    """Entity-topic records that are not tombstones, each with its reject reason."""
    topics = [s.topic for s in specs]
    return with_reject_reason(parsed.filter(F.col("topic").isin(*topics) & F.col("value").isNotNull()), specs)


def with_record_outcome(parsed: DataFrame, specs: tuple[TableSpec, ...] = RETAIL) -> DataFrame:
    """Add ``outcome``: unrouted, tombstone, rejected or valid, for any record."""
    topics = [s.topic for s in specs]
    outcome = (F.when(~F.col("topic").isin(*topics), "unrouted")
               .when(F.col("value").isNull(), "tombstone")
               .when(F.col("reason").isNotNull(), "rejected")
               .otherwise("valid"))
    return with_reject_reason(parsed, specs).withColumn("outcome", outcome)
