"""Ordered scans within a key that do not funnel a hot key into one task.

A window partitioned by a row key sorts every event of that key in a single
task; when one key holds a large share of the feed, that task holds it too.
``scan_by_key`` gives the same results as such a window (previous and next
row values, position, maximum over earlier rows) in two levels:

1. rows are windowed within (key, bucket), where the bucket is a coarse,
   order-preserving function of the sort key (an lsn range, an hour), so a
   hot key is spread over as many tasks as it has buckets;
2. each (key, bucket) is summarised (first row, last row, row count,
   maximum), and a window over the summaries, one row per bucket, carries
   values across bucket boundaries;
3. the summaries are joined back on (key, bucket).

The order must be total within a key (ties only between identical rows).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    r = right.select(*[F.col(c).alias("_r_" + c) for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(r["_r_" + c]) for c in cols])
    return left.join(r, cond, "left").drop(*["_r_" + c for c in cols])


def _order_fields(order: list[str]) -> list[Column]:
    return [F.col(o).alias(f"o{i}") for i, o in enumerate(order)]


def scan_by_key(df: DataFrame, key: list[str], order: list[str], bucket: Column, *,
                prev: tuple[str, ...] = (), nxt: tuple[str, ...] = (),
                position: str | None = None, prior_max: str | None = None) -> DataFrame:
    """Add, per row and in ``order`` within ``key``:

    * ``prev_<c>`` for c in ``prev``: c of the previous row (NULL for the first);
    * ``next_<c>`` for c in ``nxt``: c of the next row (NULL for the last);
    * ``position``: 1-based row number;
    * ``prior_max`` of column ``pm``: named ``prior_max_<pm>``, the maximum of
      ``pm`` over strictly earlier rows (NULL for the first).
    """
    d = df.withColumn(BUCKET, bucket)
    parts = [*key, BUCKET]
    wl = Window.partitionBy(*parts).orderBy(*order)
    local = []
    for c in prev:
        local += [F.lag(c).over(wl).alias("_lp_" + c), F.lag(F.lit(1)).over(wl).alias("_lpf_" + c)]
    for c in nxt:
        local += [F.lead(c).over(wl).alias("_ln_" + c), F.lead(F.lit(1)).over(wl).alias("_lnf_" + c)]
    if position:
        local.append(F.row_number().over(wl).alias("_lrn"))
    if prior_max:
        local.append(F.max(prior_max).over(wl.rowsBetween(Window.unboundedPreceding, -1)).alias("_lmax"))
    rows = d.select("*", *local)

    aggs = [F.count(F.lit(1)).alias("_n")]
    if nxt:
        aggs.append(F.min(F.struct(*_order_fields(order), *[F.col(c).alias("v_" + c) for c in nxt]))
                    .alias("_first"))
    if prev:
        aggs.append(F.max(F.struct(*_order_fields(order), *[F.col(c).alias("v_" + c) for c in prev]))
                    .alias("_last"))
    if prior_max:
        aggs.append(F.max(prior_max).alias("_bmax"))
    summary = d.groupBy(*parts).agg(*aggs)
    ws = Window.partitionBy(*key).orderBy(F.col(BUCKET).asc_nulls_first())
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.sum("_n").over(before).alias("_before")]
    if nxt:
        carried.append(F.lead("_first").over(ws).alias("_next_first"))
    if prev:
        carried.append(F.lag("_last").over(ws).alias("_prev_last"))
    if prior_max:
        carried.append(F.max("_bmax").over(before).alias("_prior_bmax"))
    summary = summary.select(*parts, *carried)

    j = _null_safe_join(rows, summary, parts)
    out = []
    for c in prev:
        out.append(F.when(F.col("_lpf_" + c).isNotNull(), F.col("_lp_" + c))
                   .otherwise(F.col("_prev_last.v_" + c)).alias("prev_" + c))
    for c in nxt:
        out.append(F.when(F.col("_lnf_" + c).isNotNull(), F.col("_ln_" + c))
                   .otherwise(F.col("_next_first.v_" + c)).alias("next_" + c))
    if position:
        out.append((F.col("_lrn") + F.coalesce(F.col("_before"), F.lit(0))).alias(position))
    if prior_max:
        out.append(F.greatest(F.col("_lmax"), F.col("_prior_bmax")).alias("prior_max_" + prior_max))
    return j.select(*df.columns, *out)
