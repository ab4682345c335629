"""Change semantics over the append-only change log.

Current state is the latest event per row key, ordered by the commit-log
position (``lsn``), then commit time, then offset.  It is computed with a
grouped ``max`` over a struct whose leading fields are that order: the
aggregate combines map-side, so a key that holds a large share of all events
is reduced inside each input task before anything is shuffled, and no task
ever sees all events of one key.  Deletes win like any other event and are
dropped only afterwards, so a delete followed by an older, late-arriving
update stays deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators.envelope import after, change_events, typed_fields
from tributary.operators.sequence import scan_by_key
from tributary.plans.specs import TableSpec

ROW_KEY = ["topic", "key_id", "line_item"]
ORDER = ["lsn", "source_ts_ms", "offset", "partition"]
# Ordered scans over a key's events split it into commit-log ranges of this
# many lsn units (about 1 GiB of log each), so a hot key spreads over tasks.
LSN_BUCKET = 1 << 30


def lsn_bucket(width: int = LSN_BUCKET) -> Column:
    return F.floor(F.col("lsn") / F.lit(width))


def event_order() -> list[Column]:
    return [F.col(c) for c in ORDER]


def dedup_changes(events: DataFrame) -> DataFrame:
    """One row per event identity (topic, row key, lsn, op) with its copy count.

    Exact repeats and redeliveries of one event share the identity; distinct
    updates of a row have different lsn values and stay apart.
    """
    return (events.groupBy("topic", "key_id", "line_item", "lsn", "op")
            .agg(F.count(F.lit(1)).alias("copies")))


def dedup_events(events: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Distinct events, each at its lowest offset.

    A create, update or delete is the same event if key, lsn and op are equal,
    even if the connector read it twice.  The rows of one snapshot share these
    three, so they must also agree in read time (top-level ``ts_ms``) and values.
    """
    snapshot = F.col("op") == "r"
    told = [F.when(snapshot, F.col(c)).alias(f"_{k}") for k, c in enumerate(["ts_ms", *values])]
    rest = ["offset", "partition", "source_ts_ms", *values]
    return (events.groupBy(*keys, "lsn", "op", *told).agg(F.min(F.struct(*rest)).alias("_o"))
            .select(*keys, "lsn", "op", *[F.col("_o." + c).alias(c) for c in rest]))


def identities(events: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One event per identity (key, lsn, op): the latest copy in event order."""
    payload = F.struct(*[F.col(c) for c in ORDER[1:]], *[F.col(v) for v in values])
    win = events.groupBy(*keys, "lsn", "op").agg(F.max(payload).alias("_w"))
    return win.select(*keys, "lsn", "op", *[F.col("_w." + c).alias(c) for c in [*ORDER[1:], *values]])


def latest_events(events: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The winning (latest) event per key, with its op, order fields and values."""
    payload = F.struct(*event_order(), F.col("op"), *[F.col(v) for v in values])
    win = events.groupBy(*keys).agg(F.max(payload).alias("_w"))
    return win.select(*keys, *[F.col("_w." + c).alias(c) for c in [*ORDER, "op", *values]])


def apply_changes(events: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current state: the latest event per key wins; a winning delete removes the key."""
    latest = latest_events(events, keys, values)
    return latest.filter(F.col("op") != "d").select(*keys, *values)


def state_columns(spec: TableSpec) -> list[str]:
    return [name for _, name in spec.layer_fields("state")]


def key_columns(spec: TableSpec) -> list[str]:
    """The state-layer names of the key fields."""
    names = []
    for k in spec.key:
        for f in spec.fields:
            if f.sources[0] == k:
                names.append(f.state)
    return names


def current_state(entity_events: DataFrame, spec: TableSpec) -> DataFrame:
    """Current rows of one table from its typed change events."""
    cols = state_columns(spec)
    keys = key_columns(spec)
    values = [c for c in cols if c not in keys]
    ev = entity_events.withColumnRenamed("key_id", keys[0])
    ev = ev.withColumnRenamed("line_item", keys[1]) if len(keys) > 1 else ev.drop("line_item")
    state = apply_changes(ev, keys, values)
    return state.select(*cols)


def as_of(events: DataFrame, at_ms: int) -> DataFrame:
    """Events committed at or before ``at_ms`` (epoch milliseconds)."""
    return events.filter(F.col("source_ts_ms") <= F.lit(at_ms))


def deleted_keys(events: DataFrame) -> DataFrame:
    """Row keys whose latest event is a delete, with the delete's commit time."""
    latest = latest_events(events, ROW_KEY, [])
    return (latest.filter(F.col("op") == "d")
            .select(*ROW_KEY, F.timestamp_millis("source_ts_ms").alias("deleted_at")))


def row_history(events: DataFrame, key: str, values: list[str],
                bucket_width: int = LSN_BUCKET) -> DataFrame:
    """Versions of each row with half-open validity ranges.

    Copies of an event are removed first.  Each event
    with an after image starts a version, numbered per key in event order;
    the version ends at the key's next event of any kind, a delete included.
    """
    distinct = dedup_events(events.withColumn("_img", F.col("has_after")),
                            [key], ["_img", *values])
    seq = scan_by_key(distinct, [key], ORDER, lsn_bucket(bucket_width), nxt=("source_ts_ms",))
    versions = scan_by_key(seq.filter(F.col("_img")), [key], ORDER, lsn_bucket(bucket_width),
                           position="version")
    return versions.select(
        key, F.col("version").cast("int").alias("version"), *values,
        F.timestamp_millis("source_ts_ms").alias("valid_from"),
        F.timestamp_millis("next_source_ts_ms").alias("valid_to"),
        F.col("next_source_ts_ms").isNull().alias("is_current"))


def value_periods(events: DataFrame, key: str, value: str,
                  bucket_width: int = LSN_BUCKET) -> DataFrame:
    """Periods during which a key kept one value of ``value``.

    A period starts at an event with an after image whose value differs
    (NULL equals NULL) from the value in force before it; nothing is in force
    before the first event or after a delete.  It ends at the next period
    start or delete of the key.
    """
    distinct = identities(events.withColumn("_img", F.col("has_after")), [key], ["_img", value])
    relevant = distinct.filter(F.col("_img") | (F.col("op") == "d"))
    seq = scan_by_key(relevant, [key], ORDER, lsn_bucket(bucket_width), prev=("op", value))
    prev_op = F.col("prev_op")
    starts = seq.withColumn(
        "_start", F.col("_img") & (prev_op.isNull() | (prev_op == "d")
                                   | ~F.col("prev_" + value).eqNullSafe(F.col(value))))
    bounds = starts.filter(F.col("_start") | (F.col("op") == "d")).drop("prev_op", "prev_" + value)
    ends = scan_by_key(bounds, [key], ORDER, lsn_bucket(bucket_width), nxt=("source_ts_ms",))
    out = ends.filter(F.col("_start"))
    return out.select(key, "lsn", value,
                      F.timestamp_millis("source_ts_ms").alias("valid_from"),
                      F.timestamp_millis("next_source_ts_ms").alias("valid_to"))


def value_names(specs: tuple[TableSpec, ...]) -> list[str]:
    """The state columns of all tables, without their keys."""
    return [c for s in specs for c in state_columns(s) if c not in key_columns(s)]


def typed_changes(parsed: DataFrame, specs: tuple[TableSpec, ...]) -> DataFrame:
    """Change events of several tables with the columns of all of them; those of other tables are NULL."""
    ev = change_events(parsed, specs)
    typed = ev.select(*ROW_KEY, *[F.col(c) for c in ORDER], "op",
                      *[F.when(F.col("topic") == s.topic, col) for s in specs
                        for col in typed_fields(after(), s, "state", skip_key=True)])
    return typed.toDF(*ROW_KEY, *ORDER, "op", *value_names(specs))


def current_states(parsed: DataFrame, specs: tuple[TableSpec, ...]) -> dict[str, DataFrame]:
    """Current rows of several tables from one pass over the feed.

    All entity topics are typed and aggregated together (one scan, one
    parse, one shuffle).  The per-table split is placed behind a one-row
    generator so the optimizer keeps the topic filters above the shared
    aggregate, and the tables' plans reuse its shuffle instead of each
    re-reading the feed.
    """
    typed, names = typed_changes(parsed, specs), value_names(specs)
    payload = F.struct(*[F.col(c) for c in ORDER], F.col("op"), *[F.col(n) for n in names])
    winners = typed.groupBy("topic", "key_id", "line_item").agg(F.max(payload).alias("_w"))
    shared = winners.select(F.inline(F.array(F.struct("topic", "key_id", "line_item", "_w"))))
    out = {}
    for s in specs:
        keys = key_columns(s)
        values = [c for c in state_columns(s) if c not in keys]
        live = shared.filter((F.col("topic") == s.topic) & (F.col("_w.op") != "d"))
        key_sel = [F.col("key_id").alias(keys[0])] + ([F.col("line_item").alias(keys[1])] if len(keys) > 1 else [])
        out[s.table] = live.select(*key_sel, *[F.col("_w." + v).alias(v) for v in values]).select(
            *state_columns(s))
    return out
