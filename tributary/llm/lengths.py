"""Token totals for every context limit, from the exact histogram of encoded lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.bpe import WordEncoder, map_ids

#: Lengths are summed in blocks of so many, then within a block, so that no task gets all of them.
BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of documents of each encoded length: n_tokens, n_docs.  Null texts have length 0."""
    def rows(bpe: WordEncoder, doc_ids: pa.Array, ids: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        size, count = np.unique(np.diff(first), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(size), pa.array(count)], ["n_tokens", "n"])

    lengths = map_ids(docs, tokenizer_file, rows, "n_tokens long, n long", id_col, text_col)
    return lengths.groupBy("n_tokens").agg(F.sum("n").alias("n_docs"))


def totals_by_limit(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps, for every limit at which an answer changes.

    Row ``n_tokens`` tells of a limit of so many tokens: n_docs have exactly
    that length, docs_longer are cut, total_tokens is what stays when longer
    documents are truncated, tokens_lost what goes, and share_within the part
    of documents that fit, so a quantile of length is the first row that
    reaches it.  Between two rows the answers follow from the lower one.
    """
    block = F.floor(F.col("n_tokens") / BLOCK)
    tokens = F.col("n_tokens") * F.col("n_docs")
    one = histogram.select("n_tokens", "n_docs", block.alias("block"), tokens.alias("tokens"))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = one.groupBy("block").agg(F.sum("n_docs").alias("d"), F.sum("tokens").alias("t")).select(
        "block", F.coalesce(F.sum("d").over(after), F.lit(0)).alias("docs_above"),
        F.coalesce(F.sum("t").over(after), F.lit(0)).alias("tokens_above"),
        F.sum("d").over(Window.partitionBy(F.lit(1))).alias("all_docs"),
        F.sum("t").over(Window.partitionBy(F.lit(1))).alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs_longer = F.col("docs_above") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_longer = F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))
    sums = one.join(blocks, "block").select("n_tokens", "n_docs", docs_longer.alias("docs_longer"),
                                            tokens_longer.alias("tokens_longer"), "all_docs", "all_tokens")
    lost = F.col("tokens_longer") - F.col("docs_longer") * F.col("n_tokens")
    return sums.select("n_tokens", "n_docs", "docs_longer", (F.col("all_tokens") - lost).alias("total_tokens"),
                       lost.alias("tokens_lost"), (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_within"))
