"""Find faults in conversations and repair them with the cheapest edits.

Ordinary conversations are repaired where their messages meet, after one
shuffle.  One with more than PIECE messages is cut into pieces that are sorted
and summed up in many tasks; only its repaired text then passes through a
single task, message by message, as its digest needs all of it in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm import edit_search as search
from tributary.llm.tables import written

PIECE = 4096
SPACE = " \t\n\x0b\x0c\r"
ROLES = {"s": search.SYSTEM, "u": search.USER, "a": search.ASSISTANT}
NAMES = {search.USER: "user", search.ASSISTANT: "assistant"}
REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
Message = tuple[int | None, str, str, bool]  # turn, role, text, whether an earlier message is the same


def fault(text: str, repeated: bool) -> str | None:
    """The first fault of a message: blank, duplicate, truncated or none."""
    text = text.rstrip(SPACE)
    return "blank" if not text else "duplicate" if repeated else "truncated" if text[-1] not in ".!?" else None


WEIGHT = {"blank": search.GONE, "duplicate": search.GONE, "truncated": search.CUT, None: 0}


def coded(messages: list[Message]) -> bytes:
    return bytes(ROLES.get(role[:1], search.OTHER) | WEIGHT[fault(text, repeated)] for _, role, text, repeated in messages)


class Repair:
    """Repairs one conversation, given piece by piece, and keeps its report; the text itself is only hashed."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns, self.first, self.last, self.illegal, self.role = 0, None, None, 0, None
        self.cost, self.state, self.audit, self.text, self.empty = 0, 0, [], sha256(), True

    def keep(self, role: str, text: str) -> None:
        self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def insert(self) -> None:
        self.state = search.WANTED[self.state]
        self.keep(NAMES[self.state], "")

    def add(self, messages: list[Message], after: search.Costs = search.AT_END) -> None:
        """Take the next messages; ``after`` says what the pieces behind them cost from each state."""
        for turn, role, text, repeated in messages:
            if (found := fault(text, repeated)) is not None:
                self.faults[found] += 1
            if turn is not None and turn != self.last:
                self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
            self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
            self.role = role[:1]
        path, _, cost = search.cheapest_edits(coded(messages), self.state, after)
        self.cost += cost
        self.audit.append(path)
        at = iter(messages)
        for letter in path:
            if letter == "I":
                self.insert()
                continue
            _, role, text, _ = next(at)
            if letter == "R":
                self.state = search.WANTED[self.state]
                self.keep(NAMES[self.state], text)
            elif letter == "K":
                self.state = ROLES[role[:1]]
                self.keep(role, text)

    def report(self) -> tuple:
        self.cost += search.AT_END[self.state]
        while search.AT_END[self.state]:
            self.audit.append("I")
            self.insert()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def reports(found: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Result rows (conversation and report) as batches."""
    rows: list[tuple] = []
    for row in found:
        rows.append(row)
        if len(rows) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repaired_whole(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repair conversations whose messages (conversation, turn, role, text) come in order."""
    for conversation, group in groupby(rows, itemgetter(0)):
        earlier: set[tuple[str, str]] = set()
        messages = []
        for _, turn, role, text in group:
            messages.append((turn, role, text, (role, text) in earlier))
            earlier.add((role, text))
        repair = Repair()
        repair.add(messages)
        yield conversation, *repair.report()


def pieces(messages: DataFrame, size: int) -> DataFrame:
    """Cut long conversations into pieces of neighbouring messages: conversation, piece (ascending), messages, costs.

    Sorting deals one conversation out to as many tasks as its size asks for.
    """
    fields = messages.schema["conversation"]
    schema = T.StructType([fields, T.StructField("messages", T.ArrayType(T.StructType(
        [T.StructField("turn", T.LongType()), T.StructField("role", T.StringType()), T.StructField("text", T.StringType()), T.StructField("repeated", T.BooleanType())]))),
        T.StructField("costs", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(rows_of([batch]))
            for conversation, group in groupby(rows, itemgetter(0)):
                group = [row[1:] for row in group]
                for k in range(0, len(group), size):
                    part = group[k:k + size]
                    costs = [c for row in search.crossing(coded(part)) for c in row]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([conversation], batch.schema.field(0).type), pa.array([[dict(zip(("turn", "role", "text", "repeated"), m)) for m in part]], PIECE_TYPE),
                        pa.array([costs], pa.list_(pa.int64()))], ["conversation", "messages", "costs"])

    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    repeated = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy(order[0])) > 1
    ordered = messages.withColumn("repeated", repeated).orderBy("conversation", *order, "repeated")
    return written(ordered.mapInArrow(run, schema).withColumn("piece", F.monotonically_increasing_id()), "conversation-pieces")


PIECE_TYPE = pa.list_(pa.struct([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("repeated", pa.bool_())]))


def costs_behind(group: pa.Table) -> pa.Table:
    """For each piece of a conversation, what the pieces behind it cost from each state."""
    group = group.sort_by("piece")
    after, out = search.AT_END, []
    for costs in reversed(group.column("costs").to_pylist()):
        out.append(after)
        after = search.before(tuple(tuple(costs[k:k + 4]) for k in range(0, 16, 4)), after)
    return pa.table([group.column("piece"), pa.array([list(a) for a in reversed(out)], pa.list_(pa.int64()))], ["piece", "after"])


def repaired_pieces(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Repair conversations whose pieces (conversation, messages, after) come in order."""
    for conversation, group in groupby(rows, itemgetter(0)):
        repair = Repair()
        for _, messages, after in group:
            repair.add([(m["turn"], m["role"], m["text"], m["repeated"]) for m in messages], tuple(after))
        yield conversation, *repair.report()


def repair_conversations(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", longest: int = PIECE) -> DataFrame:
    """Report and repair each conversation: its id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256.

    Messages are taken by turn, null ones first, and equal turns by role and
    text.  ``gaps`` counts turns that are missing between the first and the last.
    The first fault of each message counts: ``blank`` (no characters but
    spaces), ``duplicate`` (role and text seen earlier) or ``truncated`` (it does
    not end in a full stop, exclamation or question mark).  ``illegal`` counts
    neighbours whose roles do not follow each other.  ``audit`` has a letter for
    each of the cheapest edits: K keeps a message, R gives it the other role, D
    deletes it (as blank and duplicate ones must be) and I inserts an empty one.
    ``repaired_sha256`` is the digest of the repaired conversation, one line
    ``role:text`` for each message.

    Null roles and texts count as one space, messages with a null id make up a
    conversation, and other columns are left out.  A role that begins with none
    of s, u and a fits nowhere and must be turned or deleted.  Texts may be long:
    a task holds one ordinary conversation at a time, and of one with more than
    ``longest`` messages so many.
    """
    spark = messages.sparkSession
    blank = F.lit(" ")
    rows = messages.select(messages[id_col].alias("conversation"), messages[turn_col].cast("long").alias("turn"),
                           F.coalesce(messages[role_col], blank).alias("role"), F.coalesce(messages[text_col], blank).alias("text"))
    out = T.StructType([T.StructField(id_col, rows.schema["conversation"].dataType), *T._parse_datatype_string(REPORT).fields])
    arrow = spark.createDataFrame([], out).toArrow().schema
    sizes = rows.groupBy("conversation").agg(F.count("*").alias("n"))
    long = written(sizes.where(F.col("n") > longest).select(F.col("conversation").alias("long")), "long-conversations")
    is_long = F.col("conversation").eqNullSafe(F.col("long"))
    order = ["conversation", F.col("turn").asc_nulls_first(), "role", "text"]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reports(repaired_whole(rows_of(batches)), arrow)

    def in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reports(repaired_pieces(rows_of(batches)), arrow)

    none_long = long.isEmpty()
    usual = rows if none_long else rows.join(long, is_long, "left_anti")
    usual = usual.repartition("conversation").sortWithinPartitions(*order).mapInArrow(whole, out)
    if none_long:
        return usual
    parts = pieces(rows.join(long, is_long, "left_semi"), longest)
    behind = parts.select("conversation", "piece", "costs").groupBy("conversation").applyInArrow(costs_behind, "piece long, after array<long>")
    streamed = (parts.join(behind, "piece").repartition("conversation").sortWithinPartitions("conversation", "piece")
                .select("conversation", "messages", "after").mapInArrow(in_pieces, out))
    return usual.unionByName(streamed)
