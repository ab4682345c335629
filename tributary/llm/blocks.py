"""Questions that blocks of documents ask of the whole corpus.

Documents are stored in blocks of a few MB of compressed text.  A block sends
the keys it wants to know about to buckets, each key once, and a bucket answers
every block that asked.  However often a key occurs in the corpus, a bucket
sees it at most once per block, so common words and passages stay light.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import new_table_dir, slices, text_rows, written
from tributary.llm.words import text_bytes

BLOCK_BYTES = 2 << 20
NO_ID = 2**63 - 1


@dataclass
class Block:
    """Document ids, the bytes of their texts in a row, and where each text starts, with the end last."""

    ids: np.ndarray
    data: np.ndarray
    at: np.ndarray

    def texts(self) -> pa.Array:
        return pa.Array.from_buffers(pa.large_binary(), len(self.ids), [None, pa.py_buffer(self.at), pa.py_buffer(self.data)])


def store_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = BLOCK_BYTES) -> DataFrame:
    """Write the documents as blocks: block, ids, sizes, text.  A null id becomes the largest one.

    The table is bucketed by block, so that answers come to the blocks and the
    texts are not shuffled.
    """
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=limit):
            data, at = text_bytes(part.column("text"))
            ids = part.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in (
                ids.astype("<i8").tobytes(), np.diff(at).astype("<i8").tobytes(), pa.compress(data.tobytes(), "zstd", asbytes=True))], ["ids", "sizes", "text"])

    rows = text_rows(docs, id_col, text_col).mapInArrow(run, "ids binary, sizes binary, text binary")
    path, name = new_table_dir(spark, "blocks", "blocks")
    (rows.withColumn("block", F.monotonically_increasing_id()).write.option("path", path)
     .bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").saveAsTable(name))
    return spark.table(name)


def load_block(row: dict) -> Block:
    at = np.concatenate([[0], np.cumsum(np.frombuffer(row["sizes"], "<i8"))])
    data = pa.decompress(row["text"], int(at[-1]), "zstd") if at[-1] else b""
    return Block(np.frombuffer(row["ids"], "<i8"), np.frombuffer(data, np.uint8), at)


def split(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The buckets that some keys belong to, each with the places of its keys."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    first = np.searchsorted(bucket[order], np.arange(buckets + 1))
    return ((b, order[first[b]:first[b + 1]]) for b in range(buckets) if first[b] < first[b + 1])


def ask(blocks: DataFrame, question: Callable[[dict], Iterator[tuple[int, bytes]]],
        answer: Callable[[list[bytes]], tuple[list[bytes], bytes]], name: str) -> tuple[DataFrame, DataFrame]:
    """Add to each block, as the column ``name``, the answers to its questions by bucket.

    ``question`` gives for a block the bucket and content of each message;
    ``answer`` gets all messages of a bucket and returns a reply to each, and a
    note on the bucket as a whole.  The notes are the second result.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                sent = list(question(row))
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]] * len(sent), pa.int64()), pa.array([b for b, _ in sent], pa.int32()),
                                                  pa.array([m for _, m in sent], pa.binary())], ["block", "bucket", "message"])

    def reply(group: pa.Table) -> pa.Table:
        said, note = answer(group.column("message").to_pylist())
        bucket = group.column("bucket")[0].as_py()
        return pa.table([pa.array([*group.column("block").to_pylist(), None], pa.int64()), pa.array([bucket] * (len(said) + 1), pa.int32()),
                         pa.array([*said, note], pa.binary())], ["block", "bucket", "message"])

    schema = "block long, bucket int, message binary"
    answers = written(blocks.mapInArrow(send, schema).groupBy("bucket").applyInArrow(reply, schema), "answers")
    by_block = answers.where("block is not null").groupBy("block").agg(F.collect_list(F.struct("bucket", "message")).alias(name))
    return blocks.join(by_block, "block", "left"), answers.where("block is null").select("message")


def heard(row: dict, name: str) -> dict[int, bytes]:
    """The answers that a block has got, by bucket."""
    return {x["bucket"]: x["message"] for x in row[name] or ()}
