"""Fingerprints of documents that keep every shingle hash below a fixed fraction.

Whether a shingle is kept depends on its hash alone, so fingerprints of any
two documents can be compared or merged, however unequal their lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import slices
from tributary.llm.words import Words, text_bytes, windows


def scaled_sketch(texts: pa.Array, size: int, scale: int) -> pa.Array:
    """The kept hashes of each text, ascending, as 32-bit values."""
    data, at = text_bytes(texts)
    length = np.diff(at)
    hashes = windows(data, size) if len(data) >= size else np.zeros(0, np.uint64)
    doc = np.repeat(np.arange(len(length)), length)[:len(hashes)]
    whole = np.arange(len(hashes)) + size <= at[1:][doc]
    keep = whole & (hashes < np.uint64(2**64 // scale))
    kept, owner = hashes[keep], doc[keep]
    # The least hash stands for a text of which none is small enough; a short text is one shingle.
    bare = np.setdiff1d(np.flatnonzero(length > 0), owner)
    short = bare[length[bare] < size]
    spans = Words(data, at[short], at[short + 1], np.zeros(1, np.int64)).hashes()
    for i in np.setdiff1d(bare, short).tolist():
        spans = np.append(spans, hashes[at[i]:at[i + 1] - size + 1].min())
        short = np.append(short, i)
    kept, owner = np.append(kept, spans), np.append(owner, short).astype(np.int64)
    value = (kept % np.uint64(2**32)).astype(np.int64)
    both = np.unique(owner << 32 | value)
    return pa.ListArray.from_arrays(np.searchsorted(both, np.arange(len(length) + 1) << 32).astype(np.int32), both & (2**32 - 1))


def fingerprint_columns(df: DataFrame, columns: dict[str, str], size: int = 12, scale: int = 32,
                        keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Fingerprint text columns: ``columns`` maps each result to its text column.

    A shingle is ``size`` bytes; one in ``scale`` is kept.  Null and empty texts
    have an empty fingerprint, every other text has at least one value, and
    equal texts have equal fingerprints.  Returns the ``keep`` columns and an
    array of ascending values for each entry of ``columns``.
    """
    texts = [F.coalesce(F.col(c), F.lit("")).alias(f"text{k}") for k, c in enumerate(columns.values())]
    rows = df.select(*keep, *texts)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema),
                        *(f"`{c}` array<long>" for c in columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text0"):
            sketches = [scaled_sketch(part.column(f"text{k}"), size, scale) for k in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *sketches], [*keep, *columns])

    return rows.mapInArrow(run, schema)


def containment(part: Column, whole: Column) -> Column:
    """The share of one document's shingles that the other has: 1 for two empty ones, 0 if only one is empty."""
    return (F.when(F.size(part) > 0, F.size(F.array_intersect(part, whole)) / F.size(part))
            .otherwise(F.when(F.size(whole) == 0, 1.0).otherwise(0.0)))


def likeness(a: Column, b: Column) -> Column:
    """How much of the smaller of two documents the larger one contains, from 0 to 1."""
    return F.when(F.size(a) <= F.size(b), containment(a, b)).otherwise(containment(b, a))


def as_text(sketch: Column) -> Column:
    """A fingerprint as one string: eight hexadecimal digits for each value."""
    return F.array_join(F.transform(sketch, lambda v: F.lpad(F.lower(F.hex(v)), 8, "0")), "")
