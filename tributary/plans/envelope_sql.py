"""SQL (DuckDB dialect) stating the envelope rules independently of Spark.

These texts restate, over the ``cdc_records`` table, what the change-event
jobs compute; the tests run them in DuckDB and compare.  ``ENVELOPE_CTE``
decodes and classifies every record; ``CHANGE_EVENTS_CTE`` adds row keys.
"""

from __future__ import annotations

_NUMBER_TYPES = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER')"


def json_number(doc: str, key: str, sql_type: str) -> str:
    """A JSON number at ``$.key`` truncated toward zero into ``sql_type``; NULL otherwise."""
    path = f"'$.\"{key}\"'"
    if sql_type in ("BIGINT", "INTEGER"):
        val = f"TRY_CAST(trunc(TRY_CAST(json_extract_string({doc}, {path}) AS DECIMAL(38,8))) AS {sql_type})"
    else:
        val = f"TRY_CAST(json_extract_string({doc}, {path}) AS {sql_type})"
    return f"(CASE WHEN json_type({doc}, {path}) IN {_NUMBER_TYPES} THEN {val} END)"


def json_text(doc: str, key: str) -> str:
    return f"json_extract_string({doc}, '$.\"{key}\"')"


def json_present(doc: str, key: str) -> str:
    return f"(coalesce(json_type({doc}, '$.\"{key}\"'), 'NULL') <> 'NULL')"


# Every record with its decoded JSON object (NULL unless the value is a UTF-8 JSON object).
ENVELOPE_CTE = """
rec AS (
  SELECT topic, "partition", "offset", "timestamp", value, try(decode(value)) AS txt
  FROM cdc_records
),
env AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                 THEN txt END AS j
  FROM rec
),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", value, j,
         json_extract_string(j, '$.op') AS op,
         TRY_CAST(json_extract_string(j, '$.source.lsn') AS BIGINT) AS lsn,
         TRY_CAST(json_extract_string(j, '$.source.ts_ms') AS BIGINT) AS source_ts_ms,
         coalesce(json_type(j, '$.after'), 'NULL') = 'OBJECT' AS has_after,
         json_extract(j, '$.after') AS aft,
         CASE WHEN coalesce(json_type(j, '$.after'), 'NULL') <> 'NULL'
              THEN json_extract(j, '$.after') ELSE json_extract(j, '$.before') END AS img
  FROM env
)"""

# Row keys from the image that an event carries.
ROW_KEY_COLUMNS = f"""CASE topic WHEN 'dbserver1.public.customer' THEN {json_number('img', 'customerid', 'BIGINT')}
                    WHEN 'dbserver1.public.product' THEN {json_number('img', 'productid', 'BIGINT')}
                    WHEN 'dbserver1.public.salesorder' THEN {json_number('img', 'salesorderid', 'BIGINT')}
         END AS key_id,
         CASE WHEN topic = 'dbserver1.public.salesorder' THEN {json_number('img', 'lineitem', 'BIGINT')} END AS line_item"""

CHANGE_EVENTS_CTE = ENVELOPE_CTE + f""",
keyed AS (
  SELECT *,
         {ROW_KEY_COLUMNS}
  FROM parsed
  WHERE j IS NOT NULL AND op IN ('r', 'c', 'u', 'd')
    AND topic IN ('dbserver1.public.customer', 'dbserver1.public.product', 'dbserver1.public.salesorder')
),
events AS (
  SELECT * FROM keyed
  WHERE key_id IS NOT NULL AND (topic <> 'dbserver1.public.salesorder' OR line_item IS NOT NULL)
),
latest AS (
  SELECT *, row_number() OVER (PARTITION BY topic, key_id, line_item
                               ORDER BY lsn DESC NULLS LAST, source_ts_ms DESC NULLS LAST,
                                        "offset" DESC, "partition" DESC) AS rn
  FROM events
)"""

PRODUCT_NAME_SQL = (f"CASE WHEN {json_present('aft', 'name')} THEN {json_text('aft', 'name')} "
                    f"ELSE {json_text('aft', 'productname')} END")
PRODUCT_PRICE_SQL = (f"CASE WHEN {json_present('aft', 'price')} THEN {json_number('aft', 'price', 'DOUBLE')} "
                     f"ELSE {json_number('aft', 'listprice', 'DOUBLE')} END")

CURRENT_CUSTOMER_CTE = CHANGE_EVENTS_CTE + f""",
current_customer AS (
  SELECT key_id AS customerid, {json_text('aft', 'firstname')} AS firstname,
         {json_text('aft', 'lastname')} AS lastname, {json_text('aft', 'emailaddress')} AS emailaddress
  FROM latest WHERE rn = 1 AND op <> 'd' AND topic = 'dbserver1.public.customer'
),
current_product AS (
  SELECT key_id AS productid, {PRODUCT_NAME_SQL} AS name, {json_text('aft', 'category')} AS category,
         {PRODUCT_PRICE_SQL} AS price
  FROM latest WHERE rn = 1 AND op <> 'd' AND topic = 'dbserver1.public.product'
),
current_salesorder AS (
  SELECT key_id AS order_id, line_item, {json_number('aft', 'customerid', 'BIGINT')} AS customer_id,
         {json_number('aft', 'productid', 'BIGINT')} AS product_id,
         {json_number('aft', 'orderqty', 'INTEGER')} AS quantity,
         {json_text('aft', 'orderdate')} AS order_date,
         {json_number('aft', 'lineitemtotal', 'DECIMAL(19,4)')} AS line_total
  FROM latest WHERE rn = 1 AND op <> 'd' AND topic = 'dbserver1.public.salesorder'
)"""

# Change events deduplicated by key, lsn, op and after-image values, keeping the
# earliest-committed, lowest-offset copy (used by the history queries).
def distinct_versions_cte(topic: str, values: dict[str, str], read_time: bool = True) -> str:
    cols = ", ".join(f"{expr} AS {name}" for name, expr in values.items())
    names = ", ".join(values)
    order = ('off := "offset", part := "partition", ts := source_ts_ms' if read_time
             else 'ts := source_ts_ms, off := "offset", part := "partition"')
    return CHANGE_EVENTS_CTE + f""",
typed AS (
  SELECT key_id, lsn, op, has_after, source_ts_ms, "offset", "partition", {cols},
         {"TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT)" if read_time else "NULL"} AS read_ts
  FROM events WHERE topic = '{topic}'
),
dedup AS (
  SELECT key_id, lsn, op, {f"CASE WHEN op = 'r' THEN struct_pack(read_ts, has_after, {names}) END AS same," if read_time else ""}
         {"min" if read_time else "max"}(struct_pack({order}, has_after := has_after, {", ".join(f"{n} := {n}" for n in values)})) AS o
  FROM typed GROUP BY ALL
),
seq AS (
  SELECT key_id, lsn, op, o.has_after AS has_after, {", ".join(f"o.{n} AS {n}" for n in values)},
         o.ts AS source_ts_ms, o.off AS "offset", o.part AS "partition"
  FROM dedup
)"""


def reject_reason_sql() -> str:
    """The first reject reason of an entity record (NULL when valid)."""
    from tributary.plans.specs import RETAIL
    parts = []
    for spec in RETAIL:
        key_bad = " OR ".join(f"coalesce(json_type(img_v, '$.\"{k}\"'), 'NULL') NOT IN {_NUMBER_TYPES}" for k in spec.key)
        casts = []
        for src, typ in spec.numeric_fields():
            sql_type = {"bigint": "BIGINT", "int": "INTEGER", "double": "DOUBLE"}.get(typ, typ.upper())
            casts.append(f"({json_present('img_v', src)} AND {json_number('img_v', src, sql_type)} IS NULL)")
        cast_bad = " OR ".join(casts) if casts else "FALSE"
        parts.append(f"WHEN topic = '{spec.topic}' THEN CASE WHEN {key_bad} THEN 'null_key' "
                     f"WHEN {cast_bad} THEN 'bad_cast' END")
    per_topic = "CASE " + " ".join(parts) + " END"
    return f"""CASE WHEN j IS NULL THEN 'bad_json'
     WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_envelope'
     WHEN op IN ('r', 'c', 'u') AND coalesce(json_type(j, '$.after'), 'NULL') <> 'OBJECT' THEN 'missing_image'
     WHEN op = 'd' AND coalesce(json_type(j, '$.after'), 'NULL') = 'NULL'
          AND coalesce(json_type(j, '$.before'), 'NULL') = 'NULL' THEN 'missing_image'
     ELSE {per_topic} END"""


VALIDATED_CTE = ENVELOPE_CTE + """,
imaged AS (
  SELECT *, CASE WHEN op = 'd' THEN json_extract(j, '$.before') ELSE json_extract(j, '$.after') END AS img_v
  FROM parsed
),
validated AS (
  SELECT *, """ + reject_reason_sql() + """ AS reason
  FROM imaged
  WHERE topic IN ('dbserver1.public.customer', 'dbserver1.public.product', 'dbserver1.public.salesorder')
    AND value IS NOT NULL
)"""
