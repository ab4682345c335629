"""Packing of tokenised documents into sequences of a fixed length, best fit decreasing.

Pieces are taken from the longest to the shortest, and each goes to the open
sequence with the least room that still holds it.  A segment tree over the
remaining capacities finds that sequence in logarithmic time.  Pieces of one
length are interchangeable, and so are sequences with the same room, so the
packing is worked out on the histogram of lengths: at most one number for each
length up to the capacity reaches the driver, whatever the input.  The moves
are then joined back to the pieces by their rank within their length.
"""

from __future__ import annotations

import zlib
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.bpe import WordEncoder, map_ids
from tributary.llm.tables import written


class TightestFit:
    """A segment tree over the capacities 0 to ``size`` that holds which of them are open."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.open = [False] * (2 * self.leaves)

    def set(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def at_least(self, capacity: int) -> int | None:
        """The smallest open capacity that is not below ``capacity``."""
        node = capacity + self.leaves
        if not self.open[node]:
            while node > 1 and (node % 2 or not self.open[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing moves for ``counts[length]`` pieces of each length.

    A move (length, rank, pieces, sequence, each, offset) puts the pieces with
    ranks from ``rank`` on into the sequences from ``sequence`` on, ``each`` of
    them side by side in one sequence, the first at ``offset``.
    """
    rooms: dict[int, deque[tuple[int, int]]] = {}
    tree, moves, opened = TightestFit(capacity), [], 0

    def leave(room: int, first: int, n: int) -> None:
        if n and room:
            rooms.setdefault(room, deque()).append((first, n))
            tree.set(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.at_least(length)
            each = (room or capacity) // length
            need = -(-left // each)
            if room is None:
                room, first, n = capacity, opened, need
                opened += need
            else:
                first, n = rooms[room].popleft()
                if not rooms[room]:
                    tree.set(room, False)
            used = min(n, need)
            placed = min(left, used * each)
            moves.append((length, rank, placed, first, each, capacity - room))
            full, rest = divmod(placed, each)
            leave(room - each * length, first, full)
            leave(room - rest * length, first + full, 1 if rest else 0)
            leave(room, first + used, n - used)
            rank, left = rank + placed, left - placed
    return moves


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, add the end token, and cut it into pieces of at most ``capacity`` tokens."""
    def rows(bpe: WordEncoder, doc_ids: pa.Array, ids: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        size = np.diff(first) + 1
        pieces = -(-size // capacity)
        doc = np.repeat(np.arange(len(size)), pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * capacity
        length = np.minimum(size[doc] - start, capacity)
        ids = np.insert(ids, first[1:], end_id).astype("<u4")
        begin = (np.cumsum(size) - size)[doc] + start
        crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin, begin + length)]
        return pa.RecordBatch.from_arrays(
            [doc_ids.take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
            ["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_ids(docs, tokenizer_file, rows, "doc_id long, piece int, start long, length long, ids_crc32 long", id_col, text_col)


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.  Only documents longer than a sequence are cut.  A
    null or empty text is the end token alone; repeated rows are packed as
    often as they occur; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = written(cut_documents(docs, tokenizer_file, capacity, end_id, id_col, text_col), "pieces")
    # A piece's rank within its length comes from its share's rank and the sizes of
    # the shares before it, so that a length which many documents have is spread.
    shares = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shares)))
    sizes = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    moves = spark.createDataFrame(pack_lengths(counts, capacity),
                                  "length long, first long, pieces long, sequence long, each long, base long")
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    in_share = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("in_share", F.row_number().over(in_share) - 1)
              .join(sizes, ["length", "share"])
              .withColumn("rank", F.col("earlier") + F.col("in_share")))
    # The moves are bounded by the capacity, not by the documents.
    moved = ranked.join(F.broadcast(moves), (ranked["length"] == moves["length"]) & (F.col("rank") >= F.col("first"))
                        & (F.col("rank") < F.col("first") + F.col("pieces"))).drop(moves["length"])
    step = F.col("rank") - F.col("first")
    return moved.select("doc_id", "piece", "start", "length", "ids_crc32",
                        (F.col("sequence") + F.floor(step / F.col("each"))).alias("sequence_id"),
                        (F.col("base") + step % F.col("each") * F.col("length")).alias("offset"))
