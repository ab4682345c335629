"""Spelling variants: words that differ from a much more frequent one by a single character.

All words make up a trie, kept as a table of edges: what follows each beginning.
A frontier of states (word, position, node, whether it has been edited) moves
down the trie, one level with each join.  A state may follow its word's next
letter, or use up its one edit by skipping a letter or by taking another branch.
An edited state that ends where a word ends has found a neighbour.

Near the root nearly every branch exists, so states start half-way down their
word and edit only what follows.  A second trie of the reversed words serves the
edits in the first half.  Skipped letters find the shorter neighbour and other
branches the later one in the alphabet, so that each pair is found from one side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import slices, text_rows, written
from tributary.llm.words import LOWER, Words, text_bytes

SLICE_BYTES = 4 << 20
#: In UTF-8, the letters from U+00C0 to U+00FF are this byte and one more.
ACCENTED = 0xC3
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(ord("a"), ord("z") + 1), ACCENTED]] = True

#: What a state finds at its node: at most one neighbour, and the states that follow.
#: ``only`` is the one word below the node, if there are no others; ``here`` and
#: ``next`` are the letters that the state's word has from its position on.
NEAR = """CASE WHEN only IS NOT NULL THEN IF(edited AND substr(path, at + 1) = substr(only, length(node)), only, NULL)
               WHEN array_contains(letters, '') AND length(path) = IF(edited, at, at + 1) THEN substr(node, 2) END"""
MOVES = """CASE WHEN only IS NOT NULL OR here = '' THEN array()
                WHEN edited THEN IF(array_contains(letters, here), array(struct(here AS letter, 1 AS used, true AS edited)), array())
                ELSE concat(array(struct(here AS letter, 1 AS used, false AS edited)),
                            IF(next <> '' AND array_contains(letters, next), array(struct(next AS letter, 2 AS used, true AS edited)), array()),
                            transform(filter(letters, c -> c > here), c -> struct(c AS letter, 1 AS used, true AS edited))) END"""


def letter_runs(texts: pa.Array) -> Words:
    """The runs of letters (A-Z, a-z and U+00C0 to U+00FF) of each text, with A-Z lower-cased."""
    data, at = text_bytes(texts)
    data = LOWER[data]
    inside = np.append(IS_LETTER[data], False)
    inside[1:] |= data == ACCENTED
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    before = np.append(False, inside[:-1])
    starts, ends = np.flatnonzero(inside & (~before | cut)), np.flatnonzero(before & (~inside | cut))
    return Words(data, starts, ends, np.searchsorted(starts, at))


def word_counts(docs: DataFrame, least_length: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How often each word of at least so many characters occurs in all texts: word, n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SLICE_BYTES):
            found = letter_runs(part.column("text"))
            accents = np.append(0, np.cumsum(found.data == ACCENTED))
            long = found.ends - found.starts - (accents[found.ends] - accents[found.starts]) >= least_length
            found = Words(found.data, found.starts[long], found.ends[long], found.first)
            _, one, count = np.unique(found.hashes(), return_index=True, return_counts=True)
            start, size = found.starts[one], (found.ends - found.starts)[one]
            ends = np.append(0, np.cumsum(size))
            letters = found.data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
            words = pa.Array.from_buffers(pa.string(), len(one), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([words, pa.array(count)], ["word", "n"])

    return text_rows(docs, id_col, text_col).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def both_ways(words: DataFrame) -> DataFrame:
    """Each word as a path from the root, forwards and backwards; the mark keeps the two tries apart."""
    return words.select(F.inline(F.array(F.struct(F.lit(">").alias("mark"), F.col("word").alias("path")),
                                         F.struct(F.lit("<").alias("mark"), F.reverse("word").alias("path")))))


def trie_edges(paths: DataFrame, top: int) -> DataFrame:
    """The trie from depth ``top`` on: depth, node (mark and beginning), letters that follow ('' where a word ends), only."""
    nodes = paths.select("mark", "path", F.explode(F.sequence(F.lit(top), F.length("path"))).alias("depth"))
    nodes = nodes.select("depth", "path", F.concat("mark", F.expr("left(path, depth)")).alias("node"), F.expr("substr(path, depth + 1, 1)").alias("letter"))
    edges = nodes.groupBy("depth", "node").agg(F.collect_set("letter").alias("letters"), F.count("*").alias("below"), F.min("path").alias("only"))
    return edges.select("depth", "node", "letters", F.when(F.col("below") == 1, F.col("only")).alias("only")).sortWithinPartitions("depth")


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """All pairs (a, b) of words that differ by one inserted, deleted or replaced character, once each."""
    paths = written(both_ways(words).withColumn("start", (F.length("path") / 2).cast("int")), "paths")
    edges = written(trie_edges(paths, least_length // 2), "trie")
    starts = sorted(r["start"] for r in paths.select("start").distinct().collect())
    found, carried, depth = [], None, 0
    while starts or carried is not None:
        # Without states on their way, go on where the next words start.
        depth = starts[0] if carried is None else depth + 1
        states = [] if carried is None else [carried]
        if starts and starts[0] == depth:
            starts.pop(0)
            states.append(paths.where(F.col("start") == depth).select("path", F.concat("mark", F.expr("left(path, start)")).alias("node"),
                                                                      F.col("start").alias("at"), F.lit(False).alias("edited")))
        here = reduce(DataFrame.unionByName, states).join(edges.where(F.col("depth") == depth), "node")
        here = here.withColumns({"here": F.expr("substr(path, at + 1, 1)"), "next": F.expr("substr(path, at + 2, 1)")})
        moves = F.concat(F.expr(MOVES), F.when(F.col("near").isNotNull(), F.expr("array(struct(NULL AS letter, 0 AS used, true AS edited))")).otherwise(F.array()))
        steps = here.withColumn("near", F.expr(NEAR)).select("path", "node", "at", "near", F.inline(moves))
        level = written(steps.select("path", F.concat("node", "letter").alias("node"), (F.col("at") + F.col("used")).alias("at"), "edited",
                                     F.when(F.col("letter").isNull(), F.struct(F.left("node", F.lit(1)).alias("mark"), F.col("near").alias("path"))).alias("near")), "frontier")
        found.append(level.where("near IS NOT NULL").select("path", "near"))
        carried = level.where("near IS NULL").drop("near")
        if carried.isEmpty():
            carried = None
    if not found:
        return words.sparkSession.createDataFrame([], "a string, b string")
    a, b = (F.when(F.col("near.mark") == "<", F.reverse(c)).otherwise(F.col(c)) for c in ("path", "near.path"))
    return reduce(DataFrame.unionByName, found).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """Follow word to form until there is no further one: word, root.  Each round doubles the steps taken."""
    links = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = written(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, factor: int = 5,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group the words of all texts by spelling: word, form, root, n, n_near, form_n.

    Words are runs of letters (A-Z, a-z and U+00C0 to U+00FF; only A-Z are
    lower-cased) with at least ``least_length`` characters and ``least_count``
    occurrences, counted in ``n``.  Two words are near if one inserted, deleted
    or replaced character turns one into the other; ``n_near`` counts a word's near
    words.  Its ``form`` is the most frequent of them, the first in code-point
    order among equals, if that one occurs at least ``factor`` times as often;
    else null.  ``root`` follows forms to the last one and is the word itself
    without any.

    Null texts have no words; repeated rows count each time; ids and other
    columns are not used.  Very long texts are counted whole.
    """
    words = written(word_counts(docs, least_length, id_col, text_col).where(F.col("n") >= least_count), "words")
    pairs = written(near_words(words, least_length), "near-words")
    sides = pairs.select("a", "b").union(pairs.select("b", "a")).toDF("word", "other")
    counts = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = sides.join(counts, "other").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    known = words.join(best, "word", "left").withColumn("is_form", -F.col("best.rank") >= factor * F.col("n"))
    known = written(known.select("word", F.when(F.col("is_form"), F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                 F.when(F.col("is_form"), -F.col("best.rank")).alias("form_n")), "forms")
    last = roots(known.where(F.col("form").isNotNull()))
    return known.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
