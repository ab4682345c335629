"""Writing layer tables of the lake.

Tables are addressed by path (``{root}/{layer}/{table}``) on any Hadoop
file system.  Parquet is the default format; ``fmt="delta"`` works where the
Delta package is installed.  Appends are plain; a retry-safe append tags the
rows with their run and epoch and replaces exactly that partition, so writing
one micro-batch twice leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMNS = ["run_id", "epoch_id"]


def layer_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def layer_append(df: DataFrame, root: str, layer: str, table: str, fmt: str = "parquet") -> str:
    """Append ``df`` to a layer table; the first write creates it."""
    path = layer_path(root, layer, table)
    df.write.format(fmt).mode("append").save(path)
    return path


def batch_write(df: DataFrame, root: str, layer: str, table: str, run_id: str,
                epoch_id: int, fmt: str = "parquet") -> str:
    """Retry-safe append of one micro-batch.

    Rows are tagged with ``run_id`` and ``epoch_id`` and written with dynamic
    partition overwrite, which replaces only that batch's partition: a
    re-run of the same epoch replaces its earlier copy, while other epochs and
    other runs are left alone.  Use a ``run_id`` that is stable for one
    stream checkpoint and differs between checkpoints.
    """
    tagged = df.withColumn("run_id", F.lit(run_id)).withColumn("epoch_id", F.lit(int(epoch_id)))
    return replace_batches(tagged, root, layer, table, fmt)


def replace_batches(df: DataFrame, root: str, layer: str, table: str, fmt: str = "parquet") -> str:
    """Write rows that carry their ``run_id`` and ``epoch_id``; each batch among them replaces its earlier copy."""
    path = layer_path(root, layer, table)
    (df.write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*BATCH_COLUMNS).save(path))
    return path


def read_layer(spark: SparkSession, root: str, layer: str, table: str,
               fmt: str = "parquet", drop_batch_columns: bool = True) -> DataFrame:
    df = spark.read.format(fmt).load(layer_path(root, layer, table))
    if drop_batch_columns:
        df = df.drop(*[c for c in BATCH_COLUMNS if c in df.columns])
    return df


def read_batches(spark: SparkSession, root: str, layer: str, table: str, schema: str | T.StructType) -> DataFrame:
    """A Parquet table written batch by batch, with the columns of ``schema``; empty while no batch has had a row."""
    path, empty = layer_path(root, layer, table), spark.createDataFrame([], schema)
    return spark.read.schema(empty.schema).parquet(path).select(*empty.columns) if table_exists(spark, path) else empty


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)
