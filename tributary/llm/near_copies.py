"""Near copies among documents: order MinHash finds candidates, banded alignment confirms them.

For each of several hash functions, a sketch takes the four smallest of the
text's five-word shingles and holds every two of them, in the order in which they
stand in the text.  Repeated shingles are told apart by their occurrence.  Texts
that are alike in the sense of edit distance share such pairs.  Documents that do
are compared by aligning their words within a band around the diagonal.

Equal texts are put together first.  Within a group of candidates every text is
then compared with one leader, the text whose values most others share: an
original leads its copies.  Where the rest of a group still holds several
classes, these are compared in full.  Tiles of the group's texts meet in
separate tasks, and two texts are aligned only if enough of their words are the
same, which no pair of near copies fails.

Texts are dealt out by their ids once.  Later steps move ids to them, and a text
only along with a pair that it is part of.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import new_table_dir, slices, text_rows, written
from tributary.llm.words import mixed, shingles, stirred, words_of

SHINGLE_WORDS = 5
FUNCTIONS = 7
LEAST = 4
#: The place of a shingle in a batch of texts takes the low bits of its hash value.
PLACE = np.uint64((1 << 28) - 1)
SLICE_BYTES = 1 << 20
#: Texts that one copy of a leader's text is compared with; a leader of more is copied.
FOLLOWERS = 10_000
#: Texts of one group that are compared within a task: about so many, with about so many characters.
TILE_TEXTS = 500
TILE_CHARACTERS = 4 << 20
#: Words are counted by so many remainders of their hashes.
BINS = 512
#: A first look adds up so many neighbouring bins.
COARSE = 16
#: Texts without an id are told apart by numbers from here on, so that any usual id is smaller.
NO_ID = 1 << 62
FACTORS = mixed(np.arange(1000, 1000 + FUNCTIONS)) | np.uint64(1)
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def occurrence_labelled(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Make the second, third and further occurrence of a shingle in its text differ from the first."""
    key = mixed(hashes ^ mixed(doc))
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order[1:]] != key[order[:-1]]
    place = np.arange(len(key))
    nth = np.empty(len(key), np.int64)
    nth[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(nth > 0, mixed(hashes + nth.astype(np.uint64)), hashes)


def order_sketches(texts: pa.Array) -> pa.Array:
    """The ordered pairs of least shingles of each text, some of them maybe equal; none for a text without words."""
    words = words_of(texts)
    runs, first = shingles(words.hashes(), words.first, SHINGLE_WORDS)
    size = np.diff(first)
    real = np.flatnonzero(size)
    pairs = list(combinations(range(LEAST), 2))
    out = np.empty((len(real), FUNCTIONS * len(pairs)), np.uint64)
    if len(real):
        runs = occurrence_labelled(runs, np.repeat(np.arange(len(size)), size))
        begin, used = first[:-1][real], np.uint64(2**64 - 1)
        for k, factor in enumerate(FACTORS):
            value = stirred(runs * factor) & ~PLACE | np.arange(len(runs), dtype=np.uint64)
            at = np.empty((len(real), LEAST), np.int64)
            for i in range(LEAST):
                least = np.minimum.reduceat(value, begin)
                # A text with fewer shingles takes its first one again.
                at[:, i] = np.where(least == used, at[:, 0], (least & PLACE).astype(np.int64))
                value[at[:, i]] = used
            at.sort(axis=1)
            for j, (a, b) in enumerate(pairs):
                out[:, k * len(pairs) + j] = mixed(runs[at[:, a]] * np.uint64(0x9E3779B97F4A7C15) + runs[at[:, b]])
    ends = np.searchsorted(real, np.arange(len(texts) + 1)) * out.shape[1]
    return pa.ListArray.from_arrays(ends.astype(np.int32), out.reshape(-1).view(np.int64))


def banded_distance(a: list[str], b: list[str], most: int) -> int:
    """The edit distance of two word lists if it is at most ``most``, else some greater number.

    Cells further than ``most`` from the diagonal are left out.  The others of
    one row are the bits of two integers that hold the steps between them.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return most + 1
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    a, b = a[start:], b[start:]
    end = next((i for i, (x, y) in enumerate(zip(reversed(a), reversed(b))) if x != y), len(b))
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not b:
        return len(a)
    k = min(most, len(a))
    if not k:
        return 1
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    top, full = 1 << 2 * k, (1 << 2 * k + 1) - 1
    up, down, distance, last = full ^ ((1 << k) - 1), 0, k, top >> 1
    for i, word in enumerate(b):
        same = places.get(word, 0)
        same = (same >> i - k if i >= k else same << k - i) & full
        diagonal = (((same & up) + up) ^ up) | same | down
        right_up = (down | ~(diagonal | up)) & full
        right_down = diagonal & up
        if i < len(a) - k:
            distance += not diagonal & top
        else:
            distance += bool(right_up & last) - bool(right_down & last)
            last >>= 1
        diagonal = (diagonal & full) >> 1
        up = (right_down | ~(diagonal | right_up)) & full
        down = diagonal & right_up
    return distance


def alike(a: str, b: str, similarity: float) -> bool:
    """Whether the words of two texts align: one minus edits over the longer one's words reaches ``similarity``."""
    return aligned(WORD.findall(a), WORD.findall(b), similarity)


def aligned(a: list[str], b: list[str], similarity: float) -> bool:
    most = int((1 - similarity) * max(len(a), len(b)) + 1e-9)
    return banded_distance(a, b, most) <= most


def dealt_out(texts: DataFrame) -> DataFrame:
    """Write texts (doc_id, text) in buckets by id, so that joining ids to them moves only the ids."""
    spark = texts.sparkSession
    path, name = new_table_dir(spark, "texts", "texts")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (texts.repartition(buckets, "doc_id").dropDuplicates(["doc_id"]).write.option("path", path).option("compression", "zstd")
     .bucketBy(buckets, "doc_id").saveAsTable(name))
    return spark.table(name)


def confirmed(led: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (leader, doc_id) whose texts are alike, as links (a, b)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            keep = [alike(x, y, similarity) for x, y in zip(part.column("led_by").to_pylist(), part.column("text").to_pylist())]
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    led = written(led, "pairs")
    copies = led.groupBy("leader").agg(F.ceil(F.count("*") / FOLLOWERS).cast("int").alias("copies"))
    shared = (copies.join(texts.withColumnRenamed("doc_id", "leader"), "leader")
              .select("leader", F.col("text").alias("led_by"), F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")))
    pairs = led.join(copies, "leader").select("leader", "doc_id", F.pmod(F.xxhash64("doc_id"), "copies").cast("int").alias("copy"))
    both = pairs.join(shared, ["leader", "copy"]).join(texts, "doc_id")
    return written(both.select(F.col("leader").alias("a"), F.col("doc_id").alias("b"), "led_by", "text").mapInArrow(run, "a long, b long"), "links")


def turned(edges: DataFrame) -> DataFrame:
    """One round of turning the edges (a, b) towards the smallest neighbour."""
    def least(e: DataFrame, keep_larger: bool) -> DataFrame:
        best = e.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        moved = e.join(best, "a")
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) if keep_larger else \
            moved.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(best.select("a", F.col("m").alias("b")))
        return moved.where("a <> b")

    return written(least(least(edges.union(edges.select("b", "a")), True), False).distinct(), "edges")


def downward(edges: DataFrame) -> DataFrame:
    """Different edges (a, b), each from its larger end."""
    return written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "edges")


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id of the edges (a, b) is connected with: doc_id, class_id.

    Edges are turned towards the smallest neighbour until every class is a star.
    """
    edges, before = downward(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("class_id")).union(edges.select("b", "b").distinct())
        before, edges = state, turned(edges)


def with_leaders(members: DataFrame) -> DataFrame:
    """Add leader to the members (value, doc_id, size) of groups of several texts."""
    several = members.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(members.join(several, "value"), "groups")
    weight = shared.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    leaders = shared.join(weight, "doc_id").groupBy("value").agg(F.max(F.struct("weight", "doc_id"))["doc_id"].alias("leader"))
    return written(shared.join(leaders, "value"), "candidates")


def connected(texts: list[dict], others: list[dict], value: int, similarity: float) -> Iterator[tuple[int, int]]:
    """Pairs of classes that alike texts connect, as few as join them; without ``others``, among the texts themselves.

    Two texts that share several values are compared in the group of the smallest.
    """
    rows = texts + others
    words = words_of(pa.array([r["text"] for r in rows], pa.string()))
    size = np.diff(words.first)
    bags = np.bincount(words.text_of() * BINS + (words.hashes() % np.uint64(BINS)).astype(np.int64), minlength=len(rows) * BINS)
    bags = bags.reshape(-1, BINS).astype(np.int32)
    coarse = bags.reshape(len(rows), -1, COARSE).sum(2, dtype=np.int32)
    sketch, class_id = np.array([r["sketch"] for r in rows]), np.array([r["class_id"] for r in rows])

    def allowed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.floor((1 - similarity) * np.maximum(a, b) + 1e-9)

    found = []
    for i in range(len(texts)):
        j = np.arange(len(texts) if others else i + 1, len(rows))
        j = j[class_id[j] != class_id[i]]
        # Each edit changes the length, and the words that two texts have in common, by one at most.
        j = j[np.abs(size[j] - size[i]) <= allowed(size[j], size[i])]
        for counts in (coarse, bags):
            edits = np.maximum(size[j], size[i]) - np.minimum(counts[j], counts[i]).sum(1)
            near = edits <= allowed(size[j], size[i])
            j, edits = j[near], edits[near]
        here = sketch[i][sketch[i] < value]
        first = ~np.isin(sketch[j], here).any(1)
        j, edits = j[first], edits[first]
        found += zip((edits / np.maximum(size[j], size[i])).tolist(), [i] * len(j), j.tolist())
    root = {c: c for c in class_id.tolist()}

    def whole(c: int) -> int:
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    split: dict[int, list[str]] = {}
    for _, i, j in sorted(found):
        a, b = whole(rows[i]["class_id"]), whole(rows[j]["class_id"])
        if a == b:
            continue
        for k in (i, j):
            if k not in split:
                split[k] = WORD.findall(rows[k]["text"])
        if aligned(split[i], split[j], similarity):
            root[a] = b
            yield a, b


def class_links(members: DataFrame, sketches: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the classes of members (value, doc_id, size, class_id) of the same group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                links = list(connected(row["tiles"][0], row["tiles"][1] if len(row["tiles"]) > 1 else [], row["value"], similarity))
                yield pa.RecordBatch.from_arrays([pa.array([x[c] for x in links], pa.int64()) for c in (0, 1)], ["a", "b"])

    tiles = F.ceil(F.greatest(F.count("*") / TILE_TEXTS, F.sum("size") / TILE_CHARACTERS)).cast("int").alias("n_tiles")
    several = members.groupBy("value").agg(tiles, F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least <> most")
    apart = written(members.join(several.select("value", "n_tiles"), "value")
                    .select("value", "n_tiles", F.pmod(F.xxhash64("doc_id"), "n_tiles").alias("tile"), "doc_id", "class_id"), "apart")
    tile = (apart.join(sketches, "doc_id").join(texts, "doc_id").groupBy("value", "n_tiles", "tile")
            .agg(F.collect_list(F.struct("class_id", "sketch", "text")).alias("texts"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))))
    met = tile.groupBy("value", F.least("tile", "other").alias("x"), F.greatest("tile", "other").alias("y")).agg(F.collect_list("texts").alias("tiles"))
    # A tile may be empty; one that met such a tile has nothing to compare.
    met = met.where("x = y or size(tiles) = 2")
    return written(met.select("value", "tiles").mapInArrow(run, "a long, b long"), "class-links")


def near_copies(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of near copies: doc_id, class_id (the smallest id of the class), copies (documents with an equal text).

    Two texts are linked if they share a sketch value and their words align
    with at least the given similarity; classes are what links connect.  Equal
    texts are always in one class, null ones with the empty ones.  Ids should be
    unique; each row gets its result.  A class in which no document has an id
    gets a number from ``NO_ID`` on, made from a text.
    """
    from_text = F.conv(F.substring(F.sha2("text", 256), 1, 15), 16, 10).cast("long") + NO_ID
    docs = text_rows(docs, id_col, text_col).select(F.col("doc_id").alias("given"), F.coalesce("doc_id", from_text).alias("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE_BYTES):
            text = part.column("text")
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("given", "doc_id", "digest")), pc.utf8_length(text), order_sketches(text)],
                                             ["given", "doc_id", "digest", "size", "sketch"])

    sketched = written(docs.select("given", "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), "text")
                       .mapInArrow(run, "given long, doc_id long, digest binary, size int, sketch array<long>"), "sketches")
    one = written(sketched.groupBy("digest").agg(F.min(F.struct("doc_id", "size", "sketch")).alias("first"), F.count("*").alias("copies"))
                  .select("digest", "copies", "first.*"), "texts")
    members = with_leaders(one.select("doc_id", "size", F.explode(F.array_distinct("sketch")).alias("value")))
    rest = members.where("doc_id <> leader")
    texts = dealt_out(docs.select("doc_id", "text"))
    links = confirmed(rest.select("leader", "doc_id").distinct(), texts, similarity)
    # Two rounds give nearly all texts of a class one name, which spares comparisons; the last step joins what is left.
    named = turned(turned(downward(links))).groupBy("a").agg(F.min("b").alias("class_id")).withColumnRenamed("a", "doc_id")
    names = written(one.select("doc_id").join(named, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")), "names")
    more = class_links(rest.join(names, "doc_id"), one.select("doc_id", "sketch"), texts, similarity)
    classes = components(links.union(more).union(names))
    named = one.join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    return sketched.select(F.col("given").alias("doc_id"), "digest").join(named.drop("doc_id"), "digest").select("doc_id", "class_id", "copies")
