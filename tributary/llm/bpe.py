"""Byte-pair encoding and decoding with a published vocabulary file.

A word is merged in a contiguous array of ranks: the ranks of its adjacent
parts stand side by side, the smallest is looked for, its boundary is deleted
and the ranks of the two neighbours are refreshed, until no pair has a rank.
Words of one length are merged together, one row of a matrix each.  A word is
merged once per task and then looked up, so the work follows the number of
different words.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tributary.llm.tables import slices, text_rows
from tributary.llm.words import LOWER, Words, words_of

#: Longer words are merged with a heap, whose cost does not grow with the square of the length.
SHORT_WORD = 64
#: Different words that a worker remembers before it starts afresh.
REMEMBERED = 2_000_000
NO_RANK = np.int32(2**31 - 1)
#: How bytes join into parts of the split pattern: letters, single digits, other characters;
#: words with a byte of kind SLOW go through the pattern itself.
LETTER, DIGIT, OTHER, SLOW = range(4)
KIND = np.full(256, SLOW, np.uint8)
KIND[:128] = OTHER
KIND[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = LETTER
KIND[[*b"0123456789"]] = DIGIT
KIND[ord("'")] = SLOW
#: In UTF-8, 0xC3 leads the letters from U+00C0 to U+00FF; two of these are signs.
LATIN, SIGNS = 0xC3, (0x97, 0xB7)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order.
    """
    own = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class WordEncoder:
    """Encodes and decodes texts as the vocabulary file's own library does.

    The file describes a byte-level vocabulary with word ends: texts are
    normalised to NFC and lower case, white space separates words and is
    dropped.  Special tokens in a text are found first.  Decoding joins the
    parts with blanks, as a file without a decoder asks for.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split).findall
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int32)
        self.final = np.array([ids[c + suffix] for c in letters], np.int32)
        pairs = [p if isinstance(p, list) else p.split(" ") for p in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(keys[order], np.int64(2**62)), np.append(order, NO_RANK).astype(np.int32)
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int32)
        self.parts = np.empty(1 + max(max(ids.values()), *self.special.values()), object)
        for part, i in [*ids.items(), *self.special.items()]:
            self.parts[i] = part
        self.forget()

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of parts; NO_RANK where the two never merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge_short(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of one length, each a row of ``parts``: rows padded behind, and their lengths."""
        out, size = parts.copy(), np.empty(len(parts), np.int64)
        rows, ranks = np.arange(len(parts)), self.rank(parts[:, :-1], parts[:, 1:])
        while len(rows):
            width = parts.shape[1]
            at = ranks.argmin(1) if width > 1 else np.zeros(len(rows), np.int64)
            least = ranks[np.arange(len(rows)), at] if width > 1 else np.full(len(rows), NO_RANK)
            done, going = least == NO_RANK, least < NO_RANK
            out[rows[done], :width], size[rows[done]] = parts[done], width
            rows, parts, ranks, at, least = rows[going], parts[going], ranks[going], at[going], least[going]
            if not len(rows):
                break
            each, column = np.arange(len(rows)), np.arange(width - 1)
            parts[each, at] = self.merged[least]
            parts = np.where(column > at[:, None], parts[:, 1:], parts[:, :-1])
            ranks = np.where(column[:-1] >= at[:, None], ranks[:, 1:], ranks[:, :-1])
            for left in (at - 1, at):
                ok = (left >= 0) & (left < width - 2)
                r, c = each[ok], left[ok]
                ranks[r, c] = self.rank(parts[r, c], parts[r, c + 1])
        return out, size

    def merge_long(self, parts: np.ndarray) -> np.ndarray:
        """Merge one long word: the same merges, with the ranks in a heap."""
        ids, n = parts.tolist(), len(parts)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(self.rank(parts[:-1], parts[1:]).tolist()) if r < NO_RANK]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[j] < n:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] < n:
                    left, right = ids[k], ids[after[k]]
                    if (again := int(self.rank(np.array([left]), np.array([right]))[0])) < NO_RANK:
                        heapq.heappush(heap, (again, k, left, right))
        return np.array([i for i in ids if i >= 0], np.int32)

    def merge(self, data: np.ndarray, starts: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode split words, given as spans of bytes: all ids in a row, and how many each word has."""
        count, blocks = np.zeros(len(starts), np.int64), []
        for length in np.unique(size).tolist():
            same = np.flatnonzero(size == length)
            raw = data[starts[same][:, None] + np.arange(length)]
            parts = self.inner[raw]
            parts[:, -1] = self.final[raw[:, -1]]
            if length <= SHORT_WORD:
                ids, count[same] = self.merge_short(parts)
                blocks.append((same, ids))
            else:
                for row, word in zip(same, parts):
                    ids = self.merge_long(word)
                    count[row] = len(ids)
                    blocks.append((np.array([row]), ids[None]))
        begin = np.cumsum(count) - count
        flat = np.empty(int(count.sum()), np.int32)
        for rows, ids in blocks:
            column = np.arange(ids.shape[1])
            real = column < count[rows][:, None]
            flat[(begin[rows][:, None] + column)[real]] = ids[real]
        return flat, count

    def split(self, raw: bytes) -> list[bytes]:
        """Normalise one string and cut it by the vocabulary's own pattern."""
        text = unicodedata.normalize("NFC", raw.decode()).replace("Σ", "σ")
        return [word.encode() for word in self.words(text.lower())]

    def encode_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ids of strings without plain white space, in a row, and how many each has."""
        size = words.ends - words.starts
        begin = np.cumsum(size) - size
        data = words.data[np.arange(size.sum()) + np.repeat(words.starts - begin, size)]
        kind = KIND[data]
        latin = np.flatnonzero(data[:-1] == LATIN)
        latin = latin[~np.isin(data[latin + 1], SIGNS)]
        kind[latin] = kind[latin + 1] = LETTER
        slow = np.flatnonzero(np.maximum.reduceat(kind, begin) == SLOW)
        lower = LOWER[data]
        capital = latin[data[latin + 1] < 0xA0 - 1] + 1
        lower[capital] += 32
        cut = np.ones(len(data), bool)
        cut[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
        cut[begin] = True
        owner = np.repeat(np.arange(len(size)), size)
        cut &= ~np.isin(owner, slow)
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        own = owner[starts]
        ends = np.minimum(ends, (begin + size)[own])
        extra, extra_own = [], []
        for i in slow.tolist():
            found = self.split(data[begin[i]:begin[i] + size[i]].tobytes())
            extra += found
            extra_own += [i] * len(found)
        if extra:
            length = np.array([len(x) for x in extra])
            starts = np.append(starts, len(lower) + np.cumsum(length) - length)
            ends = np.append(ends, len(lower) + np.cumsum(length))
            lower = np.append(lower, np.frombuffer(b"".join(extra), np.uint8))
            order = np.argsort(own := np.append(own, extra_own).astype(np.int64), kind="stable")
            starts, ends, own = starts[order], ends[order], own[order]
        ids, count = self.merge(lower, starts, ends - starts)
        return ids, np.bincount(own, count, len(size)).astype(np.int64)

    def learn(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """Encode the words that are not yet remembered; the place of every word in what is."""
        at = np.searchsorted(self.seen, hashes)
        new = np.flatnonzero(self.seen[np.minimum(at, len(self.seen) - 1)] != hashes) if len(self.seen) else np.arange(len(hashes))
        fresh, which = np.unique(hashes[new], return_index=True)
        if not len(fresh):
            return at
        new = new[which]
        ids, count = self.encode_words(Words(words.data, words.starts[new], words.ends[new], words.first))
        to = np.searchsorted(self.seen, fresh)
        self.seen = np.insert(self.seen, to, fresh)
        self.begin = np.insert(self.begin, to, len(self.store) + np.cumsum(count) - count)
        self.count = np.insert(self.count, to, count)
        self.store = np.append(self.store, ids)
        return at + np.searchsorted(fresh, hashes)

    def forget(self) -> None:
        self.seen, self.store = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.begin, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and where each text's ids start, with the end last."""
        for token in self.special:
            if pc.any(pc.match_substring(texts, token)).as_py():
                return self.encode_special(texts.to_pylist())
        if len(self.seen) > REMEMBERED:
            self.forget()
        words = words_of(texts)
        hashes = words.hashes()
        if not len(hashes):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        at = self.learn(words, hashes)
        count = self.count[at]
        total = np.concatenate([[0], np.cumsum(count)])
        return self.store[np.arange(total[-1]) + np.repeat(self.begin[at] - total[:-1], count)], total[words.first]

    def encode_special(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts of which some hold special tokens; these are found before anything else."""
        ids, ends = [], [0]
        for text in texts:
            for piece in self.special_pattern.split(text):
                ids.append(np.array([self.special[piece]], np.int32) if piece in self.special
                           else self.encode(pa.array([piece]))[0])
            ends.append(len(ids))
        sizes = np.concatenate([[0], np.cumsum([len(x) for x in ids])])
        return np.concatenate(ids), sizes[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The parts that the ids name, special tokens included, joined with blanks."""
        return " ".join(self.parts[ids].tolist())


@lru_cache(2)
def encoder(vocabulary: str) -> WordEncoder:
    """The encoder of a worker process, with the words it remembers."""
    return WordEncoder(vocabulary)


def map_ids(docs: DataFrame, tokenizer_file: str,
            rows: Callable[[WordEncoder, pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
            schema: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and turn each batch of ids into result rows within the same task.

    ``rows`` gets the encoder, the document ids, all token ids in a row and
    where each document's ids start.  The vocabulary file (a few MB, whatever
    the input) is read by the driver and sent to the executors, so these need
    no file of their own.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary.value)
        for part in slices(batches):
            yield rows(bpe, part.column("doc_id"), *bpe.encode(part.column("text")))

    return text_rows(docs, id_col, text_col).mapInArrow(run, schema)


def packed(ids: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian unsigned 32-bit integers."""
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1,
                                 [None, pa.py_buffer(4 * first), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())


def encode_documents(docs: DataFrame, tokenizer_file: str, decode: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: doc_id, n_tokens, ids (little-endian 32-bit integers), and decoded on request.

    A null or empty text has no tokens.  Repeated rows give repeated results,
    a null id is kept, and columns other than the two named ones are ignored.
    """
    def rows(bpe: WordEncoder, doc_ids: pa.Array, ids: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        columns = [doc_ids, pa.array(np.diff(first)), packed(ids, first)]
        if decode:
            columns.append(pa.array([bpe.decode(ids[a:b]) for a, b in zip(first, first[1:])], pa.string()))
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids", "decoded"][:len(columns)])

    schema = "doc_id long, n_tokens long, ids binary" + ", decoded string" * decode
    return map_ids(docs, tokenizer_file, rows, schema, id_col, text_col)
