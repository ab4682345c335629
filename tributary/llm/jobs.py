"""Jobs over a folder of Parquet tables: each applies one operator to a whole table.

Texts are read from ``documents`` (doc_id, text, source, lang), web pages from
``pages`` (page_id, url, html) and quality labels from ``labels`` (doc_id,
quality).  The vocabulary file is found in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import bpe, classifier, lengths, near_copies, ngram_model, packing, quality, repeats, secrets, warc
from tributary.llm.tables import written


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    out = bpe.encode_documents(documents(spark, folder), tokenizer_file(), decode=True)
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with counts by kind.  A source's texts in one language are a repository."""
    found = secrets.find_secrets(documents(spark, folder), F.concat_ws("/", "source", "lang"), F.col("source"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE))
    live = F.filter("spans", lambda s: s["live"])
    return found.select("doc_id", *map(count, secrets.BASE), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), F.size(live).cast("long").alias("n_live"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read all records back through the index."""
    index = warc.write_archives(spark.read.parquet(f"{folder}/pages.parquet"))
    return warc.read_records(index).select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_file())


def context_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that each context limit keeps or cuts."""
    # Stored, as the totals read it twice: texts are encoded once.
    return lengths.totals_by_limit(written(lengths.length_histogram(documents(spark, folder), tokenizer_file()), "lengths"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is kept, by fixed limits and by learned rules."""
    docs = documents(spark, folder)
    rules = quality.fit_rules(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    out = quality.text_statistics(docs.select("doc_id", "text"))
    stats, failed = F.col("stats"), quality.base_failed(F.col("stats"))
    return out.select("row.doc_id", *(stats[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                      failed.alias("base_failed"), (~failed & quality.verdict(rules, stats)).alias("kept"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copies.near_copies(documents(spark, folder))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing passages that earlier documents have leaves of each document."""
    out = repeats.remove_repeats(documents(spark, folder))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return out.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def every_fifth(ids: np.ndarray) -> np.ndarray:
    """Documents kept from training: those whose id, as text, has a CRC-32 of 1 modulo 5."""
    return np.array([zlib.crc32(str(i).encode()) % 5 == 1 for i in ids.tolist()], bool)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each document under a model trained on four fifths of them."""
    return ngram_model.score(documents(spark, folder), every_fifth)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is a good one, learned from the labels of four fifths of them.

    Labels of documents whose id, as text, has a CRC-32 divisible by 5 are held out.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    scores = classifier.classify(docs, classifier.fit_classifier(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
