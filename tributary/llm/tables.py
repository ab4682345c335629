"""Steps shared by the text operators: input columns, written tables, Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import new_run_dir

SLICE_BYTES = 2 << 20
# The folders, each with its catalog table if it has one, that ``settled`` removes.
_on_the_way: ContextVar[list[tuple[str, str | None]] | None] = ContextVar("on_the_way", default=None)


def text_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns the operators read; a null text is an empty one.

    Every other column is left behind here, so none can clash with a result.
    """
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))


def new_table_dir(spark: SparkSession, name: str, prefix: str | None = None) -> tuple[str, str | None]:
    """A new folder for a table, and with ``prefix`` a new name for it in the catalog."""
    path = new_run_dir(spark, name)
    table = prefix and f"{prefix}_{path.rpartition('-')[2]}"
    made = _on_the_way.get()
    if made is not None:
        made.append((path, table))
    return path, table


def settled(build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Write the result of ``build``, then remove the tables that its operators wrote on the way.

    Only folders that this call made itself go.  Where ``build`` fails, they stay.
    """
    made: list[tuple[str, str | None]] = []
    token = _on_the_way.set(made)
    try:
        result = build()
    finally:
        _on_the_way.reset(token)
    result = written(result, name)
    spark = result.sparkSession
    for path, table in made:
        if table:
            spark.sql(f"DROP TABLE {table}")
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    This cuts the lineage: later steps do not compute it again, and losing an
    executor loses none of it.
    """
    spark = df.sparkSession
    path = f"{new_table_dir(spark, name)[0]}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``limit`` bytes of text.

    One longer text makes a slice of its own, so memory follows the longest
    text and not the number of rows in a batch.
    """
    for batch in batches:
        ends = batch.column(column).cast(pa.large_binary())
        offsets = pa.Array.from_buffers(pa.int64(), len(ends) + 1, [None, ends.buffers()[1]],
                                        offset=ends.offset).to_numpy()
        at = 0
        while at < batch.num_rows:
            to = int(offsets.searchsorted(offsets[at] + limit, "right")) - 1
            to = min(max(to, at + 1), batch.num_rows)
            yield batch.slice(at, to - at)
            at = to
