"""Record-level jobs: parsing, routing, validation and feed-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions import json as J
from tributary.functions.time import utc_day, utc_day_of_millis, utc_instant, utc_now
from tributary.operators import changes as C
from tributary.operators.envelope import (
    after, change_events, parse_envelope, typed_fields, validate_rows as _validate, with_record_outcome)
from tributary.operators.fields import after_field_pairs
from tributary.operators.sequence import scan_by_key
from tributary.plans.common import parsed_feed, write_table
from tributary.plans.envelope_sql import CHANGE_EVENTS_CTE, ENVELOPE_CTE, VALIDATED_CTE
from tributary.plans.specs import (
    ENTITY_TOPICS, PRODUCT, RETAIL, SUBSCRIPTION, TRANSACTION_TOPIC)
from tributary.session import new_run_dir
from tributary.sources.lake import layer_append
from tributary.sources.records import RECORD_COLUMNS, read_records, route_topic as _route, subscribe

CHANGE_KINDS = ("c", "u", "d")


def parse_envelope_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its envelope fields (all topics, repeats kept)."""
    parsed = parsed_feed(spark, folder, ["topic", "partition", "offset"])
    return parsed.select("topic", "partition", "offset", "parsed", "op", "ts_ms", "lsn",
                         "source_ts_ms", "has_before", "has_after")


def route_topic(spark: SparkSession, folder: str, topic: str = PRODUCT.topic) -> DataFrame:
    """Records of one topic by exact name (tombstones and bad values included)."""
    return _route(read_records(spark, folder), topic).select(
        "topic", "partition", "offset", "timestamp", "value")


def change_stream_subscribe(spark: SparkSession, folder: str,
                            pattern: str = SUBSCRIPTION) -> DataFrame:
    """Records the stream job's subscription pattern selects, unchanged."""
    return subscribe(read_records(spark, folder), pattern).select(*RECORD_COLUMNS)


def after_image(spark: SparkSession, folder: str, topic: str = PRODUCT.topic) -> DataFrame:
    """(field, value) pairs of each after image on one topic, numbers as written."""
    parsed = parse_envelope(
        _route(read_records(spark, folder), topic).select("partition", "offset", "value"),
        keep=["partition", "offset", "value"])
    rows = parsed.filter(F.col("parsed") & F.col("has_after"))
    pairs = rows.select("partition", "offset", "op",
                        F.explode(after_field_pairs(J.value_text(F.col("value")))).alias("p"))
    return pairs.select("partition", "offset", "op", "p.field", "p.value")


def validate_rows(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Route entity-topic records: valid ones to the Silver tables below ``root``, rejects to ``quarantine/records``.

    The feed is parsed once, into ``staged/validated``, from which the tables are
    written.  Returns each record (tombstones aside) with its reject reason,
    NULL where it is valid.
    """
    root = root or new_run_dir(spark, "validated")
    parsed = parsed_feed(spark, folder, ["topic", "partition", "offset", "timestamp"])
    valid = F.col("reason").isNull() & F.col("has_after")
    images = [F.when(valid & (F.col("topic") == s.topic), F.struct(*typed_fields(after(), s, "silver"))).alias(s.table) for s in RETAIL]
    text = F.when(F.col("reason").isNotNull(), F.make_valid_utf8(J.value_text(F.col("value")))).alias("value_text")
    checked = _validate(parsed).select("topic", "partition", "offset", "timestamp", "reason", text, *images)
    staged = spark.read.schema(checked.schema).parquet(layer_append(checked, root, "staged", "validated"))
    for s in RETAIL:
        rows = staged.where(F.col(s.table).isNotNull()).select(f"{s.table}.*")
        layer_append(rows.withColumn("processed_at", utc_instant(utc_now())), root, "silver", s.silver_table)
    layer_append(staged.where(F.col("reason").isNotNull())
                 .select("topic", "partition", "offset", "timestamp", "reason", "value_text"), root, "quarantine", "records")
    return staged.select("topic", "partition", "offset", "reason")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected records with reason and the value as text (invalid UTF-8 replaced)."""
    rej = _validate(parsed).filter(F.col("reason").isNotNull())
    return rej.select("topic", "partition", "offset", "timestamp", "reason",
                      F.make_valid_utf8(J.value_text(F.col("value"))).alias("value_text"))


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table; Bronze and the feed stay as they are."""
    parsed = parsed_feed(spark, folder, ["topic", "partition", "offset", "timestamp"])
    return write_table(spark, quarantine(parsed), "quarantine")


def bronze_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every record accounted for as valid, rejected, tombstone or unrouted, per topic."""
    parsed = parsed_feed(spark, folder, ["topic"])
    return (with_record_outcome(parsed)
            .groupBy("topic", "outcome").agg(F.count(F.lit(1)).alias("n_records")))


def op_counts_by_topic_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mix of change kinds per entity topic by broker arrival day."""
    parsed = parsed_feed(spark, folder, ["topic", "timestamp"])
    rows = parsed.filter(F.col("topic").isin(*ENTITY_TOPICS))
    kind = (F.when(F.col("value").isNull(), "tombstone")
            .when(F.col("parsed") & F.col("op").isin("r", "c", "u", "d"), F.col("op"))
            .otherwise("invalid"))
    return (rows.select("topic", utc_day(F.col("timestamp")).alias("day"), kind.alias("kind"))
            .groupBy("topic", "day", "kind").agg(F.count(F.lit(1)).alias("n_records")))


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Field names seen in after images per topic, when they appeared, and
    whether the Silver tables read them."""
    parsed = parsed_feed(spark, folder, ["topic"])
    rows = parsed.filter(F.col("topic").isin(*ENTITY_TOPICS) & F.col("parsed") & F.col("has_after"))
    keys = F.map_keys(F.try_variant_get(F.col("env"), "$.after", "map<string,variant>"))
    fields = rows.select("topic", "source_ts_ms", F.explode(keys).alias("field"))
    agg = fields.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.timestamp_millis(F.min("source_ts_ms")).alias("first_seen"),
        F.timestamp_millis(F.max("source_ts_ms")).alias("last_seen"))
    read = None
    for s in RETAIL:
        cond = (F.col("topic") == s.topic) & F.col("field").isin(*sorted(s.read_fields()))
        read = cond if read is None else read | cond
    return agg.select("topic", "field", "n_events", "first_seen", "last_seen",
                      read.alias("read_by_job"))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    parsed = parsed_feed(spark, folder, ["topic", "partition", "offset", "timestamp"])
    return change_events(parsed)


def capture_lag_percentiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of commit-to-broker delay per entity topic
    (every c/u/d record counted, repeats included)."""
    ev = _events(spark, folder).filter(F.col("op").isin(*CHANGE_KINDS))
    lag = F.unix_millis("timestamp") - F.col("source_ts_ms")
    pct = F.percentile_approx(lag, [0.5, 0.95, 0.99], accuracy)
    agg = ev.groupBy("topic").agg(F.count(F.lit(1)).alias("n_events"), pct.alias("p"))
    return agg.select("topic", "n_events", *[F.col("p")[i].cast("bigint").alias(n)
                                              for i, n in enumerate(["p50_ms", "p95_ms", "p99_ms"])])


def approx_distinct_changed_keys_daily(spark: SparkSession, folder: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Per entity topic and commit day: c/u/d records and an estimate of the
    distinct row keys they changed (HyperLogLog++, mergeable map-side)."""
    ev = _events(spark, folder).filter(F.col("op").isin(*CHANGE_KINDS))
    day = utc_day_of_millis(F.col("source_ts_ms"))
    agg = ev.groupBy("topic", day.alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct(F.struct("key_id", "line_item"), rsd).alias("approx_keys"))
    return agg.select("topic", "day", "n_events",
                      F.greatest(F.col("approx_keys"), F.lit(1)).cast("bigint").alias("approx_keys"))


# Delay from commit to broker arrival above which a change counts as late.
LATE_AFTER_MS = 3_600_000


def late_arrivals_daily(spark: SparkSession, folder: str, late_after_ms: int = LATE_AFTER_MS) -> DataFrame:
    """Per entity topic and UTC commit day: change records, how many reached
    the broker more than ``late_after_ms`` after their commit, and the worst
    delay.  Every record counts, repeats included, and those without a commit
    time are counted under a NULL day; the worst delay bounds the
    watermark a stream needs to drop nothing."""
    ev = _events(spark, folder)
    lag = F.unix_millis("timestamp") - F.col("source_ts_ms")
    return (ev.select("topic", utc_day_of_millis(F.col("source_ts_ms")).alias("day"), lag.alias("lag"))
            .groupBy("topic", "day").agg(
                F.count(F.lit(1)).alias("n_events"),
                F.count_if(F.col("lag") > F.lit(late_after_ms)).alias("n_late"),
                F.max("lag").alias("max_lag_ms")))


def hot_keys_top10(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k row keys with the most distinct change events, and their share."""
    idents = C.dedup_changes(_events(spark, folder))
    per_key = idents.groupBy("topic", "key_id", "line_item").agg(F.count(F.lit(1)).alias("n_events"))
    order = [F.col("n_events").desc(), F.col("topic").asc(), F.col("key_id").asc_nulls_first(),
             F.col("line_item").asc_nulls_first()]
    top = per_key.orderBy(*order).limit(k)
    # One-row total, joined on a constant key (a proven one-row broadcast).
    total = idents.agg(F.count(F.lit(1)).alias("_total")).withColumn("_one", F.lit(1))
    w = Window.orderBy(*order)
    ranked = top.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one", "left")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "topic", "key_id",
                         "line_item", "n_events",
                         (F.col("n_events") / F.col("_total")).cast("double").alias("share"))


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Change events that reached the broker at two or more distinct offsets."""
    ev = _events(spark, folder)
    ident = ["topic", "key_id", "line_item", "lsn", "op"]
    per_copy = ev.groupBy(*ident, "partition", "offset").agg(F.min("timestamp").alias("ts"))
    agg = per_copy.groupBy(*ident).agg(F.count(F.lit(1)).alias("deliveries"),
                                       F.min("ts").alias("first_seen"),
                                       F.max("ts").alias("last_seen"))
    return agg.filter(F.col("deliveries") >= 2).select(*ident, "deliveries", "first_seen", "last_seen")


# Arrival-ordered scans split a key's records into broker-time minutes, so a
# range holds at most a minute of one key's traffic.
ARRIVAL_BUCKET_MICROS = 60 * 1000 * 1000


def out_of_order_events(spark: SparkSession, folder: str) -> DataFrame:
    """Records that arrived after a newer change of the same row, per topic,
    and row keys whose last arrival is not their newest change."""
    ev = _events(spark, folder)
    records = ev.dropDuplicates(["topic", "partition", "offset"])
    arrival = ["timestamp", "partition", "offset"]
    key = ["topic", "key_id", "line_item"]
    minute = F.floor(F.unix_micros("timestamp") / F.lit(ARRIVAL_BUCKET_MICROS))
    scanned = scan_by_key(records, key, arrival, minute, prior_max="lsn")
    flagged = scanned.withColumn("_stale", F.coalesce(F.col("prior_max_lsn") > F.col("lsn"), F.lit(False)))
    per_key = flagged.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("_stale").cast("long")).alias("stale"),
        F.max_by("lsn", F.struct(*arrival)).alias("_last_lsn"), F.max("lsn").alias("_max_lsn"))
    wrong = F.coalesce((F.col("_last_lsn") < F.col("_max_lsn")), F.lit(False)).cast("long")
    return per_key.groupBy("topic").agg(
        F.sum("n").alias("n_records"), F.sum("stale").alias("n_stale"),
        F.sum(wrong).alias("n_keys_wrong"))


def transaction_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Announced transactions (END markers) against the distinct change events
    that carry their transaction id."""
    parsed = parsed_feed(spark, folder, ["topic", "partition", "offset"])
    ends = (parsed.filter((F.col("topic") == TRANSACTION_TOPIC) & F.col("parsed")
                          & (J.as_text(J.get(F.col("env"), "$.status")) == "END"))
            .select(J.as_text(J.get(F.col("env"), "$.id")).alias("tx_id"),
                    F.try_variant_get(F.col("env"), "$.event_count", "bigint").alias("expected"))
            .filter(F.col("tx_id").isNotNull())
            .groupBy("tx_id").agg(F.max("expected").alias("expected")))
    ev = change_events(parsed).filter(F.col("tx_id").isNotNull())
    received = (ev.select("tx_id", "topic", "key_id", "line_item", "lsn", "op").distinct()
                .groupBy("tx_id").agg(F.count(F.lit(1)).alias("received")))
    out = ends.join(received, "tx_id", "left")
    got = F.coalesce(F.col("received"), F.lit(0)).cast("bigint")
    return out.select("tx_id", F.col("expected").cast("bigint").alias("expected"),
                      got.alias("received"), F.coalesce(got == F.col("expected"), F.lit(False)).alias("complete"))


# ---------------------------------------- the results restated as DuckDB SQL

ROUTE_TOPIC_SQL = """
SELECT topic, "partition", "offset", "timestamp", value FROM cdc_records
WHERE topic = 'dbserver1.public.product'"""

CHANGE_STREAM_SUBSCRIBE_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM cdc_records
WHERE regexp_full_match(topic, 'dbserver1.public.*')"""

OP_COUNTS_BY_TOPIC_DAY_SQL = "WITH" + ENVELOPE_CTE + """
SELECT topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
       CASE WHEN value IS NULL THEN 'tombstone'
            WHEN j IS NOT NULL AND op IN ('r', 'c', 'u', 'd') THEN op ELSE 'invalid' END AS kind,
       count(*) AS n_records
FROM parsed
WHERE topic IN ('dbserver1.public.customer', 'dbserver1.public.product', 'dbserver1.public.salesorder')
GROUP BY ALL"""

REDELIVERY_REPORT_SQL = "WITH" + CHANGE_EVENTS_CTE + """,
copies AS (
  SELECT topic, key_id, line_item, lsn, op, "partition", "offset", min("timestamp") AS ts
  FROM events GROUP BY ALL
)
SELECT topic, key_id, line_item, lsn, op, count(*) AS deliveries,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM copies GROUP BY topic, key_id, line_item, lsn, op HAVING count(*) >= 2"""

PARSE_ENVELOPE_SQL = "WITH" + ENVELOPE_CTE + """
SELECT topic, "partition", "offset", j IS NOT NULL AS parsed, op,
       TRY_CAST(json_extract_string(j, '$.ts_ms') AS BIGINT) AS ts_ms, lsn, source_ts_ms,
       CASE WHEN j IS NOT NULL THEN coalesce(json_type(j, '$.before'), 'NULL') = 'OBJECT' END AS has_before,
       CASE WHEN j IS NOT NULL THEN has_after END AS has_after
FROM parsed"""

VALIDATE_ROWS_SQL = "WITH" + VALIDATED_CTE + """
SELECT topic, "partition", "offset", reason FROM validated"""

BRONZE_RECONCILIATION_SQL = "WITH" + VALIDATED_CTE + """,
outcomes AS (
  SELECT topic, CASE WHEN topic NOT IN ('dbserver1.public.customer', 'dbserver1.public.product',
                                        'dbserver1.public.salesorder') THEN 'unrouted'
                     WHEN value IS NULL THEN 'tombstone' END AS outcome
  FROM cdc_records
  WHERE topic NOT IN ('dbserver1.public.customer', 'dbserver1.public.product', 'dbserver1.public.salesorder')
     OR value IS NULL
  UNION ALL
  SELECT topic, CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END FROM validated
)
SELECT topic, outcome, count(*) AS n_records FROM outcomes GROUP BY ALL"""

OUT_OF_ORDER_EVENTS_SQL = "WITH" + CHANGE_EVENTS_CTE + """,
recs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM events),
scan AS (
  SELECT *, max(lsn) OVER (PARTITION BY topic, key_id, line_item
                           ORDER BY "timestamp", "partition", "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior,
         row_number() OVER (PARTITION BY topic, key_id, line_item
                            ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS from_last
  FROM recs
),
per_key AS (
  SELECT topic, key_id, line_item, count(*) AS n,
         sum(CASE WHEN prior > lsn THEN 1 ELSE 0 END) AS stale,
         max(lsn) AS mx, max(CASE WHEN from_last = 1 THEN lsn END) AS last_lsn
  FROM scan GROUP BY ALL
)
SELECT topic, CAST(sum(n) AS BIGINT) AS n_records, CAST(sum(stale) AS BIGINT) AS n_stale,
       CAST(sum(CASE WHEN last_lsn < mx THEN 1 ELSE 0 END) AS BIGINT) AS n_keys_wrong
FROM per_key GROUP BY topic"""

HOT_KEYS_TOP10_SQL = "WITH" + CHANGE_EVENTS_CTE + """,
idents AS (SELECT DISTINCT topic, key_id, line_item, lsn, op FROM events),
per_key AS (SELECT topic, key_id, line_item, count(*) AS n_events FROM idents GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY n_events DESC, topic, key_id NULLS FIRST,
                                        line_item NULLS FIRST) AS rk
  FROM per_key
)
SELECT CAST(rk AS INTEGER) AS rank, topic, key_id, line_item, n_events,
       n_events / (SELECT count(*) FROM idents) AS share
FROM ranked WHERE rk <= 10"""

TRANSACTION_COMPLETENESS_SQL = "WITH" + CHANGE_EVENTS_CTE + """,
ends AS (
  SELECT json_extract_string(j, '$.id') AS tx_id,
         max(TRY_CAST(json_extract_string(j, '$.event_count') AS BIGINT)) AS expected
  FROM parsed
  WHERE topic = 'dbserver1.transaction' AND j IS NOT NULL
    AND json_extract_string(j, '$.status') = 'END' AND json_extract_string(j, '$.id') IS NOT NULL
  GROUP BY 1
),
got AS (
  SELECT tx, count(*) AS received FROM (
    SELECT DISTINCT json_extract_string(j, '$.transaction.id') AS tx, topic, key_id, line_item, lsn, op
    FROM events WHERE json_extract_string(j, '$.transaction.id') IS NOT NULL)
  GROUP BY tx
)
SELECT e.tx_id, e.expected, coalesce(g.received, 0) AS received,
       coalesce(coalesce(g.received, 0) = e.expected, FALSE) AS complete
FROM ends e LEFT JOIN got g ON g.tx = e.tx_id"""

SCHEMA_DRIFT_FIELDS_SQL = "WITH" + ENVELOPE_CTE + """,
fields AS (
  SELECT topic, unnest(json_keys(aft)) AS field, source_ts_ms FROM parsed
  WHERE j IS NOT NULL AND has_after
    AND topic IN ('dbserver1.public.customer', 'dbserver1.public.product', 'dbserver1.public.salesorder')
)
SELECT topic, field, count(*) AS n_events, epoch_ms(min(source_ts_ms)) AS first_seen,
       epoch_ms(max(source_ts_ms)) AS last_seen,
       (topic = 'dbserver1.public.customer' AND field IN ('customerid', 'firstname', 'lastname', 'emailaddress'))
       OR (topic = 'dbserver1.public.product'
           AND field IN ('productid', 'name', 'productname', 'category', 'price', 'listprice'))
       OR (topic = 'dbserver1.public.salesorder'
           AND field IN ('salesorderid', 'customerid', 'productid', 'orderqty', 'orderdate')) AS read_by_job
FROM fields GROUP BY topic, field"""

LATE_ARRIVALS_DAILY_SQL = "WITH" + CHANGE_EVENTS_CTE + f"""
SELECT topic, CAST(epoch_ms(source_ts_ms) AS DATE) AS day, count(*) AS n_events,
       count(*) FILTER (WHERE epoch_ms("timestamp") - source_ts_ms > {LATE_AFTER_MS}) AS n_late,
       max(epoch_ms("timestamp") - source_ts_ms) AS max_lag_ms
FROM events GROUP BY 1, 2"""
