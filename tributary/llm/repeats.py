"""Passages that documents share, found with suffix arrays and removed from all but the first.

Every string of LEAST bytes contains one anchor: the 16 bytes in it with the
smallest hash.  Equal strings have equal anchors, so all their occurrences meet
in one bucket.  There the surroundings of the anchors that more than one
document has are sorted into a suffix array with its common prefixes.  A scan
with a stack walks the tree of common-prefix intervals and reports each
interval whose occurrences differ in the byte before them: a maximal repeat,
with all its occurrences.  Intervals that can be extended to the left are
covered by the longer repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tributary.llm.blocks import NO_ID, Block, ask, heard, load_block, split, store_blocks
from tributary.llm.words import Words, windows

LEAST = 50
ANCHOR = 16
PLACE_BITS = np.uint64(28)
#: Suffixes sorted at once; the anchors of a bucket are taken in parts of about so many.
SORTED = 400_000
ASKED = np.dtype([("anchor", "<u8"), ("doc", "<i8"), ("size", "<u2")])
FOUND = np.dtype([("snippet", "<u4"), ("offset", "<u2"), ("length", "<u2"), ("first", "<i8")])


def anchored(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Snippets that together hold every string of LEAST bytes: anchor hash, start, end, document.

    A snippet is the text of neighbouring strings with the same anchor.
    """
    if len(block.data) < LEAST:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    hashes = windows(block.data, ANCHOR)
    least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, LEAST - ANCHOR + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(len(place) + 1, np.int64)
    long = np.diff(block.at) >= LEAST
    np.add.at(inside, block.at[:-1][long], 1)
    np.add.at(inside, block.at[1:][long] - LEAST + 1, -1)
    whole = np.flatnonzero(np.cumsum(inside)[:-1])
    place = place[whole]
    new = np.ones(len(whole), bool)
    new[1:] = (place[1:] != place[:-1]) | (whole[1:] != whole[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(whole)) - 1
    start = whole[first]
    return hashes[place[first]] & ~np.uint64(1), start, whole[last] + LEAST, np.searchsorted(block.at, start, "right") - 1


def different(anchor: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different anchors of a block, and which of them two of its documents have."""
    order = np.lexsort((doc, anchor))
    anchor, doc = anchor[order], doc[order]
    new = np.ones(len(anchor), bool)
    new[1:] = anchor[1:] != anchor[:-1]
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(anchor)) - 1
    return anchor[first], doc[first] != doc[last]


@dataclass
class Snippets:
    """The snippets of a block whose anchors other documents have too.

    ``one`` picks an occurrence of each different snippet, ``which`` names the
    snippet of every occurrence, ``first`` the smallest document id of each
    snippet, and ``places`` the snippets that each bucket is asked about.
    """

    block: Block
    anchor: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    one: np.ndarray
    which: np.ndarray
    first: np.ndarray
    places: dict[int, np.ndarray]


def shared_snippets(row: dict, buckets: int) -> Snippets:
    block = load_block(row)
    found = anchored(block)
    anchors, _ = different(found[0], found[3])
    shared, told = np.zeros(len(anchors), bool), heard(row, "shared")
    for b, places in split(anchors >> np.uint64(1), buckets):
        shared[places] = np.unpackbits(np.frombuffer(told[b], np.uint8), count=len(places))
    keep = np.isin(found[0], anchors[shared])
    anchor, start, end, doc = (x[keep] for x in found)
    _, one, which = np.unique(Words(block.data, start, end, block.at).hashes(), return_index=True, return_inverse=True)
    first = np.full(len(one), NO_ID)
    np.minimum.at(first, which, block.ids[doc])
    return Snippets(block, anchor, start, end, doc, one, which, first, dict(split(anchor[one] >> np.uint64(1), buckets)))


def maximal_repeats(data: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray) -> list[tuple[int, int, int, int]]:
    """All occurrences of maximal repeats among snippets: snippet, offset, length, smallest document id."""
    count = end - start - LEAST + 1
    snippet = np.repeat(np.arange(len(start)), count)
    offset = np.arange(len(snippet)) - np.repeat(np.cumsum(count) - count, count)
    at, left_over = start[snippet] + offset, (end - start)[snippet] - offset
    width = int(left_over.max())
    suffixes = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[at]
    suffixes[np.arange(width) >= left_over[:, None]] = 0
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    suffixes, snippet, offset, left_over = suffixes[order], snippet[order], offset[order], left_over[order]
    differ = suffixes[1:] != suffixes[:-1]
    common = np.where(differ.any(1), differ.argmax(1), width)
    common = np.append(np.minimum(common, np.minimum(left_over[1:], left_over[:-1])), 0)
    before = np.where(offset > 0, data[np.maximum(at[order] - 1, 0)].astype(np.int64), -1)
    near = common >= LEAST
    near[1:] |= near[:-1]
    near = np.flatnonzero(near)
    ids, offs, docs = snippet[near].tolist(), offset[near].tolist(), doc[snippet[near]].tolist()
    out = []
    stack: list[list[int]] = []  # common prefix, first suffix, smallest document, byte before (-1: they differ)
    for i, (prefix, byte) in enumerate(zip(common[near].tolist(), before[near].tolist())):
        first, begin = docs[i], i
        while stack and stack[-1][0] > prefix:
            length, begin, least, left = stack.pop()
            least, left = min(least, first), left if left == byte else -1
            if left < 0:
                out += [(ids[k], offs[k], length, least) for k in range(begin, i + 1) if docs[k] > least]
            first, byte = least, left
        if prefix < LEAST:
            continue
        if stack and stack[-1][0] == prefix:
            stack[-1][2], stack[-1][3] = min(stack[-1][2], first), stack[-1][3] if stack[-1][3] == byte else -1
        else:
            stack.append([prefix, begin, first, byte])
    return out


def find_repeats(messages: list[bytes]) -> tuple[list[bytes], bytes]:
    """Tell each block which parts of its snippets other documents have, and the smallest id of these."""
    anchors, sizes, docs, texts, ends = [], [], [], [], [0]
    for message in messages:
        n, size = np.frombuffer(message[:16], "<i8")
        head = np.frombuffer(message[16:16 + 18 * n], ASKED)
        anchors.append(head["anchor"])
        docs.append(head["doc"])
        sizes.append(head["size"].astype(np.int64))
        texts.append(pa.decompress(message[16 + 18 * n:], int(size), "zstd", asbytes=True))
        ends.append(ends[-1] + int(n))
    anchor, doc, size = map(np.concatenate, (anchors, docs, sizes))
    data = np.frombuffer(b"".join(texts), np.uint8)
    end = np.cumsum(size)
    start = end - size
    _, one, which = np.unique(Words(data, start, end, end).hashes(), return_index=True, return_inverse=True)
    first = np.full(len(one), NO_ID)
    np.minimum.at(first, which, doc)
    # The same text in another block, then parts of texts that differ elsewhere.
    same = np.flatnonzero(first[which] < doc)
    found = [np.rec.fromarrays([same, np.zeros(len(same)), size[same], first[which][same]], FOUND)]
    order = np.argsort(anchor[one], kind="stable")
    one, first = one[order], first[order]
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    new = np.flatnonzero(np.append(True, anchor[one][1:] != anchor[one][:-1]))
    several = np.repeat(np.diff(np.append(new, len(one))) > 1, np.diff(np.append(new, len(one))))
    total = np.cumsum(np.where(several, size[one] - LEAST + 1, 0))
    part = np.maximum.accumulate(np.where(np.isin(np.arange(len(one)), new), total // SORTED, 0))
    where = np.argsort(rank[which], kind="stable")
    copies = np.searchsorted(rank[which][where], np.arange(len(one) + 1))
    for p in np.unique(part[several]).tolist():
        here = np.flatnonzero(several & (part == p))
        hits = maximal_repeats(data, start[one[here]], end[one[here]], first[here])
        if hits:
            s, o, n, d = np.array(hits, np.int64).T
            s = here[s]
            many = copies[s + 1] - copies[s]
            place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(copies[s], many)
            found.append(np.rec.fromarrays([where[place], *(np.repeat(x, many) for x in (o, n, d))], FOUND))
    found = np.concatenate(found)
    found = found[np.argsort(found["snippet"], kind="stable")]
    cuts = np.searchsorted(found["snippet"], ends)
    out = []
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        mine = found[a:b].copy()
        mine["snippet"] -= ends[k]
        out.append(len(mine).to_bytes(8, "little") + pa.compress(mine.tobytes(), "zstd", asbytes=True) if len(mine) else b"")
    return out, b""


def shared_anchors(messages: list[bytes]) -> tuple[list[bytes], bytes]:
    """For each block, which of its anchors more than one document has."""
    keys = [np.frombuffer(m, "<u8") for m in messages]
    every = np.sort(np.concatenate([k & ~np.uint64(1) for k in keys] + [k[k & np.uint64(1) > 0] & ~np.uint64(1) for k in keys]))
    twice = np.unique(every[1:][every[1:] == every[:-1]])
    # Both sides are sorted; the last entry is no anchor and ends the search.
    twice = np.append(twice, np.uint64(2**64 - 1))
    keys = [k & ~np.uint64(1) for k in keys]
    return [np.packbits(twice[np.searchsorted(twice, k)] == k).tobytes() for k in keys], b""


def questions(buckets: int) -> tuple[Callable[[dict], Iterator[tuple[int, bytes]]], Callable[[dict], Iterator[tuple[int, bytes]]]]:
    """What a block asks: first which of its anchors others have, then which parts of the snippets around those."""
    def ask_anchors(row: dict) -> Iterator[tuple[int, bytes]]:
        anchor, _, _, doc = anchored(load_block(row))
        anchors, several = different(anchor, doc)
        for b, places in split(anchors >> np.uint64(1), buckets):
            yield b, (anchors[places] | several[places]).astype("<u8").tobytes()

    def ask_snippets(row: dict) -> Iterator[tuple[int, bytes]]:
        x = shared_snippets(row, buckets)
        for b, places in x.places.items():
            start, size = x.start[x.one[places]], (x.end - x.start)[x.one[places]]
            text = x.block.data[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)].tobytes()
            head = np.rec.fromarrays([x.anchor[x.one[places]], x.first[places], size], ASKED)
            yield b, np.array([len(places), len(text)], "<i8").tobytes() + head.tobytes() + pa.compress(text, "zstd", asbytes=True)

    return ask_anchors, ask_snippets


def spread(owner: np.ndarray, members: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pair each entry with all members of its owner: the entries' places and the members."""
    many = first[owner + 1] - first[owner]
    entry = np.repeat(np.arange(len(owner)), many)
    return entry, members[np.arange(len(entry)) + np.repeat(first[owner] - np.cumsum(many) + many, many)]


def removed(row: dict, buckets: int, whole_characters: bool) -> pa.RecordBatch:
    """Cut the repeats that a block was told of out of its documents."""
    x, told = shared_snippets(row, buckets), heard(row, "repeats")
    block, size = x.block, x.end - x.start
    found = [np.rec.fromarrays([np.arange(len(x.one)), np.zeros(len(x.one)), size[x.one], x.first], FOUND)]
    for b, places in x.places.items():
        if told[b]:
            raw = pa.decompress(told[b][8:], int.from_bytes(told[b][:8], "little") * FOUND.itemsize, "zstd", asbytes=True)
            hits = np.frombuffer(raw, FOUND).copy()
            hits["snippet"] = places[hits["snippet"]]
            found.append(hits)
    found = np.concatenate(found)
    order = np.argsort(x.which, kind="stable")
    entry, at = spread(found["snippet"].astype(np.int64), order, np.searchsorted(x.which[order], np.arange(len(x.one) + 1)))
    later = block.ids[x.doc[at]] > found["first"][entry]
    entry, at = entry[later], at[later]
    begin = x.start[at] + found["offset"][entry]
    steps = np.bincount(begin, minlength=len(block.data) + 1) - np.bincount(begin + found["length"][entry], minlength=len(block.data) + 1)
    gone = np.cumsum(steps[:-1]) > 0
    if whole_characters and len(gone):
        heads = np.flatnonzero((block.data & 0xC0) != 0x80)
        gone = np.repeat(np.logical_and.reduceat(gone, heads), np.diff(np.append(heads, len(gone))))
    edge = np.zeros(len(gone) + 1, bool)
    edge[block.at] = True
    on, before = np.append(gone, False), np.append(False, gone)
    starts, ends = np.flatnonzero(on & (~before | edge)), np.flatnonzero(before & (~on | edge))
    of = np.searchsorted(starts, block.at)
    base = block.at[np.searchsorted(block.at, starts, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
    kept = np.concatenate([[0], np.cumsum(~gone)])[block.at]
    left = pa.Array.from_buffers(pa.large_binary(), len(block.ids), [None, pa.py_buffer(kept), pa.py_buffer(block.data[~gone])])
    return pa.RecordBatch.from_arrays([pa.array(block.ids, mask=block.ids == NO_ID), pa.array(np.diff(block.at)),
                                       pa.ListArray.from_arrays(of.astype(np.int32), spans), left.cast(pa.binary())],
                                      ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, whole_characters: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove what a document shares with one of smaller id: doc_id, n_bytes, removed (start, end), kept.

    Every byte that lies in a string of LEAST bytes which also stands in a
    document with a smaller id is removed; positions count bytes of UTF-8, and
    strings are judged on the input.  ``kept`` holds the remaining bytes.  With
    ``whole_characters`` a character goes only if all of its bytes do, so the
    rest is text.  Null texts are empty; ids should be unique, and documents
    with the same id do not count as different.
    """
    spark = docs.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = store_blocks(docs, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield removed(batch.slice(k, 1).to_pylist()[0], buckets, whole_characters)

    anchors, snippets = questions(buckets)
    asked, _ = ask(blocks, anchors, shared_anchors, "shared")
    asked, _ = ask(asked, snippets, find_repeats, "repeats")
    return asked.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
