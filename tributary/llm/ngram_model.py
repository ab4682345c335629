"""A Katz backoff model of word pairs, trained on and evaluated over the whole corpus.

Counts are discounted after Good and Turing, and what the discounts free goes
to pairs not seen, in proportion to the probabilities of single words, with
weights that make each context's probabilities sum to one.  The tables are
spread over buckets by the hash of their key; blocks of documents ask the
buckets for the entries they need, and score their tokens with the answers: a
pair that the table has by its own probability, any other by the context's
backoff weight and the single word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tributary.llm.blocks import NO_ID, ask, heard, load_block, split, store_blocks
from tributary.llm.words import mixed, stirred, words_of

#: Counts above this are trusted as they are.
RELIABLE = 5
BLOCK_BYTES = 4 << 20
START, END = mixed(np.array([1, 2]) + 2**40)
PAIR_KEY = np.uint64(2**48 - 1)


def discounts(seen: np.ndarray) -> np.ndarray:
    """The factor for each count from 0 to RELIABLE; ``seen[r]`` entries occur r times.

    Where the counts of counts are too thin for an estimate between 0 and 1, the factor is 1.
    """
    out, n = np.ones(RELIABLE + 1), seen.astype(float)
    if n[1] and all(n[1:RELIABLE + 2]):
        excess = (RELIABLE + 1) * n[RELIABLE + 1] / n[1]
        r = np.arange(1, RELIABLE + 1)
        d = ((r + 1) * n[r + 1] / (r * n[r]) - excess) / (1 - excess) if excess < 1 else out[1:]
        out[1:] = np.where((d > 0) & (d <= 1), d, 1)
    return out


def discounted(count: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return count * np.where(count <= RELIABLE, factor[np.minimum(count, RELIABLE)], 1.0)


def pack(*columns: np.ndarray) -> bytes:
    """Columns of equal length as compressed bytes."""
    raw = b"".join(c.tobytes() for c in columns)
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(data: bytes, *kinds: str) -> list[np.ndarray]:
    raw = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    n, at, out = len(raw) // sum(np.dtype(k).itemsize for k in kinds), 0, []
    for kind in kinds:
        out.append(np.frombuffer(raw, kind, n, at))
        at += n * np.dtype(kind).itemsize
    return out


def total(messages: list[bytes]) -> tuple[list[bytes], bytes]:
    """Add up the counts that blocks have sent for each key.

    The reply to a block holds each key's count, doubled, plus one where the
    block is the one that answers for the key.  The note tells how many keys
    occur 0, 1, ... RELIABLE + 1 times, all keys that occur, and the sum.
    """
    sent = [unpack(m, "<u8", "<u4") for m in messages]
    ends = np.cumsum([0] + [len(k) for k, _ in sent])
    _, one, which = np.unique(np.concatenate([k for k, _ in sent]), return_index=True, return_inverse=True)
    count = np.bincount(which, np.concatenate([c for _, c in sent])).astype(np.int64)
    own = np.zeros(ends[-1], np.int64)
    own[one] = 1
    told = (2 * count[which] + own).astype("<u8")
    note = np.append(np.bincount(np.minimum(count, RELIABLE + 2), minlength=RELIABLE + 3)[:-1], [(count > 0).sum(), count.sum()])
    return [pack(told[a:b]) for a, b in zip(ends, ends[1:])], note.astype("<i8").tobytes()


def add_sums(messages: list[bytes]) -> tuple[list[bytes], bytes]:
    """Add up what blocks know of each context: discounted pair counts, and single probabilities of seen followers."""
    sent = [unpack(m, "<u8", "<f8", "<f8") for m in messages]
    ends = np.cumsum([0] + [len(x[0]) for x in sent])
    _, which = np.unique(np.concatenate([x[0] for x in sent]), return_inverse=True)
    pairs, singles = (np.bincount(which, np.concatenate([x[k] for x in sent]))[which] for k in (1, 2))
    return [pack(pairs[a:b], singles[a:b]) for a, b in zip(ends, ends[1:])], b""


@dataclass
class Table:
    """What training has seen: counts of counts, different keys and all tokens."""

    seen: np.ndarray
    kinds: int
    tokens: int

    @classmethod
    def of(cls, notes: DataFrame) -> Table:
        """Add up the notes of all buckets, a few numbers each."""
        sums = np.sum([np.frombuffer(r["message"], "<i8") for r in notes.collect()] or [np.zeros(RELIABLE + 4, np.int64)], 0)
        return cls(sums[:-2], int(sums[-2]), int(sums[-1]))


class Tokens:
    """The tokens of a block with what it has been told of them so far."""

    def __init__(self, row: dict, held_out: Callable[[np.ndarray], np.ndarray], buckets: int):
        self.row, self.buckets = row, buckets
        block = load_block(row)
        self.ids, words = block.ids, words_of(block.texts(), lower=True)
        self.size = np.diff(words.first) + 1
        ends = np.cumsum(self.size) - 1
        self.word = np.insert(words.hashes(), words.first[1:], END)
        self.context = np.append(np.uint64(0), self.word[:-1])
        self.context[ends - self.size + 1] = START
        self.held_out = held_out(self.ids)
        self.trains = np.repeat(~self.held_out, self.size)

    def counts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different keys, how often training documents have each, and the place of every token among them."""
        one, which = np.unique(keys, return_inverse=True)
        return one, np.bincount(which, self.trains if len(keys) == len(self.trains) else None, len(one)).astype("<u4"), which

    def told(self, name: str, keys: np.ndarray, *kinds: str) -> list[np.ndarray]:
        out, answers = [np.zeros(len(keys), k) for k in kinds], heard(self.row, name)
        for b, places in split(keys, self.buckets):
            for column, values in zip(out, unpack(answers[b], *kinds)):
                column[places] = values
        return out

    def singles(self, table: Table) -> None:
        """Every token's count in training, and its probability on its own."""
        one, _, which = self.counts(self.word)
        self.count = (self.told("words", one, "<u8")[0] >> np.uint64(1)).astype(np.int64)[which]
        factor = discounts(table.seen)
        counted = np.arange(RELIABLE + 1) * table.seen[:RELIABLE + 1]
        unseen = 1 + (counted * (1 - factor)).sum()
        self.single = np.where(self.count > 0, discounted(self.count, factor), unseen) / (table.tokens + 1)
        self.context_count = np.append(0, self.count[:-1])
        self.context_count[self.context == START] = self.count[self.word == END]

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The tokens whose pair training can have seen, as it has seen both words; different pairs, their counts in the block, and each token's pair."""
        common = np.flatnonzero((self.count > 0) & (self.context_count > 0))
        key = stirred(self.context[common] * np.uint64(0x9E3779B97F4A7C15) + self.word[common]) & PAIR_KEY
        one, which = np.unique(key, return_inverse=True)
        return common, one, np.bincount(which, self.trains[common], len(one)).astype("<u4"), which


def score(docs: DataFrame, held_out: Callable[[np.ndarray], np.ndarray], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Train on the documents that ``held_out`` leaves and score all of them.

    ``held_out`` maps an array of document ids to whether each is kept from
    training.  Words are lower-cased in A-Z, and each text ends with one end
    token.  Returns doc_id, held_out, n_tokens, n_known (tokens that training
    has seen), train_tokens, base_score (single words with half a count added)
    and score, both as log10 of the text's probability.  All words that
    training has not seen are one event.  Null texts are empty: the end alone.
    """
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = store_blocks(docs, id_col, text_col, BLOCK_BYTES)

    def ask_words(row: dict) -> Iterator[tuple[int, bytes]]:
        one, count, _ = (t := Tokens(row, held_out, buckets)).counts(t.word)
        return ((b, pack(one[places], count[places])) for b, places in split(one, buckets))

    asked, notes = ask(blocks, ask_words, total, "words")
    words = Table.of(notes)

    def ask_pairs(row: dict) -> Iterator[tuple[int, bytes]]:
        t = Tokens(row, held_out, buckets)
        t.singles(words)
        _, one, count, _ = t.pairs()
        return ((b, pack(one[places], count[places])) for b, places in split(one, buckets))

    asked, notes = ask(asked, ask_pairs, total, "pairs")
    factor = discounts(Table.of(notes).seen)

    def with_pairs(row: dict) -> tuple[Tokens, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The tokens, those whose pair training can have seen, their discounted pair counts, and the pairs this block answers for."""
        t = Tokens(row, held_out, buckets)
        t.singles(words)
        common, one, _, which = t.pairs()
        told = t.told("pairs", one, "<u8")[0].astype(np.int64)
        value = discounted(told >> 1, factor)
        _, first = np.unique(which, return_index=True)
        return t, common, value[which], common[first], np.where(told & 1, value, 0)

    def ask_contexts(row: dict) -> Iterator[tuple[int, bytes]]:
        t, _, _, first, mine = with_pairs(row)
        context, of = np.unique(t.context, return_inverse=True)
        pairs = np.bincount(of[first], mine, len(context))
        singles = np.bincount(of[first], t.single[first] * (mine > 0), len(context))
        return ((b, pack(context[places], pairs[places], singles[places])) for b, places in split(context, buckets))

    asked, _ = ask(asked, ask_contexts, add_sums, "contexts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                t, common, value, _, _ = with_pairs(batch.slice(k, 1).to_pylist()[0])
                context, of = np.unique(t.context, return_inverse=True)
                pairs, singles = (x[of] for x in t.told("contexts", context, "<f8", "<f8"))
                room = t.context_count + 1
                # Words that training has not seen have no pairs, so their weight as a context is 1.
                chance = (1 - pairs / room) / np.maximum(1 - singles, 1e-12) * t.single
                chance[common] = np.where(value > 0, value / room[common], chance[common])
                base = np.log10((t.count + 0.5) / (words.tokens + 0.5 * (words.kinds + 1)))
                first = np.cumsum(t.size) - t.size
                each = [np.add.reduceat(x, first) for x in ((t.count > 0).astype(np.int64), base, np.log10(chance))]
                n = len(t.ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(t.ids, mask=t.ids == NO_ID), pa.array(t.held_out), pa.array(t.size), pa.array(each[0]), pa.array(np.full(n, words.tokens)),
                     pa.array(each[1]), pa.array(each[2])], ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return asked.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
