"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  Up to the last
one, a stage returns the columns of ``documents``, with ``text`` and ``n_chars``
as it leaves them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import jobs, near_copies, packing, quality, repeats, secrets
from tributary.llm.tables import settled, written


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the text and count its characters again."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else changed


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fixed limits or the learned rules reject."""
    rules = quality.fit_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    stats = F.col("stats")
    kept = quality.text_statistics(docs).where(~quality.base_failed(stats) & quality.verdict(rules, stats))
    return kept.select("row.*")


def numbered(docs: DataFrame) -> DataFrame:
    """The documents as row, text and doc (all other columns).

    No two rows share their number, even if their ids are equal or null; numbers
    follow the order of the ids.  As the other columns stay inside ``doc``, none can
    clash with those that a stage adds.
    """
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("doc")
    return written(ordered.select(F.monotonically_increasing_id().alias("row"), "text", others), "rows")


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns that ``docs`` had before it was numbered."""
    return rows.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each class of near copies, that with the smallest id; null ids come last.

    Null and empty texts are one class.
    """
    rows = numbered(docs)
    first = settled(lambda: near_copies.near_copies(rows, id_col="row").where("doc_id = class_id").select(F.col("doc_id").alias("row")), "first-copies")
    return restored(rows.join(first, "row", "left_semi"), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; a text of which nothing is left stays as an empty one."""
    rows = numbered(docs)
    left = settled(lambda: repeats.remove_repeats(rows, whole_characters=True, id_col="row").where(F.size("removed") > 0).select(
        F.col("doc_id").alias("cut"), F.decode("kept", "UTF-8").alias("kept")), "cut-texts")
    joined = rows.join(left, F.col("row") == F.col("cut"), "left")
    text = F.when(F.col("cut").isNull(), F.col("text")).otherwise(F.col("kept"))
    return with_text(restored(joined.select("row", text.alias("text"), "doc"), docs), F.col("text"))


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put a placeholder in the place of every credential that looks live.

    Its places are counted in the folder's own documents as well: earlier stages
    remove copies, and an example that many sites hold must not look like one
    owner's secret because of that.
    """
    rows, raw = numbered(docs), jobs.documents(spark, folder)
    places = secrets.places_of_values(raw, F.concat_ws("/", "source", "lang"), F.col("source"))
    found = secrets.find_secrets(rows, F.concat_ws("/", "doc.source", "doc.lang"), F.col("doc.source"), id_col="row", elsewhere=places)
    return with_text(restored(secrets.redact_secrets(rows, found, id_col="row"), docs), F.col("text"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written before the next one reads it."""
    docs = jobs.documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
