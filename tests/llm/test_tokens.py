import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tributary.llm.bpe import WordEncoder, encode_documents
from tributary.llm.lengths import length_histogram, totals_by_limit
from tributary.llm.packing import TightestFit, pack_documents, pack_lengths

TEXTS = ["", None, "a", "Hello wörld, it's 42", " \x1c x\x1dy \x1f", "ΣΑΣ Σ İstanbul", "a<|endoftext|>b <|startoftext|>", "don't we'll I'D",
         "é ́a É×÷Ÿ", "x" * 100, "ab" * 3000, "汉字 かな　全", "1234 12a", "a\u0085b c", "🙂🙂 ok!!???", "ß ẞ ﬁ", "same text", "same text", "word " * 9000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)


def test_encoding_and_decoding_equal_the_library(docs, path, library):
    got = {r["doc_id"]: r for r in encode_documents(docs, path, decode=True).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == want, text
        assert got[i]["n_tokens"] == len(want)
        assert got[i]["decoded"] == library.decode(want, skip_special_tokens=False)


def test_long_words_merge_like_short_ones(path):
    with open(path, encoding="utf-8") as f:
        bpe = WordEncoder(f.read())
    rng = np.random.default_rng(1)
    for size in (2, 3, 17, 64):
        parts = bpe.inner[rng.integers(97, 105, (50, size))]
        ids, count = bpe.merge_short(parts)
        for row, got, n in zip(parts, ids, count):
            assert bpe.merge_long(row).tolist() == got[:n].tolist()


def test_empty_table(spark, path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(none, path).count() == 0
    assert pack_documents(none, path).count() == 0
    assert totals_by_limit(length_histogram(none, path)).count() == 0


def test_tightest_fit_finds_the_smallest_open_capacity():
    rng, tree, is_open = np.random.default_rng(2), TightestFit(50), set()
    for _ in range(500):
        c = int(rng.integers(0, 51))
        tree.set(c, c not in is_open)
        is_open ^= {c}
        for least in range(51):
            assert tree.at_least(least) == min((x for x in is_open if x >= least), default=None)


def test_moves_equal_packing_one_by_one():
    rng = np.random.default_rng(3)
    for _ in range(30):
        lengths = sorted(rng.integers(1, 21, int(rng.integers(1, 200))).tolist(), reverse=True)
        rooms = []
        for n in lengths:
            fits = [k for k, room in enumerate(rooms) if room >= n]
            if fits:
                rooms[min(fits, key=lambda k: rooms[k])] -= n
            else:
                rooms.append(20 - n)
        counts = {n: lengths.count(n) for n in set(lengths)}
        used = defaultdict(int)
        for length, _, pieces, first, each, _ in pack_lengths(counts, 20):
            for k in range(pieces):
                used[first + k // each] += length
        assert sorted(20 - n for n in used.values()) == sorted(rooms)


def test_packed_documents_are_whole_and_without_gaps(docs, path, library):
    rows = pack_documents(docs, path, capacity=512).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in enumerate(TEXTS):
        ids, at = [*library.encode(text or "", add_special_tokens=False).ids, 1], 0
        for piece, r in enumerate(sorted(by_doc[i], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (piece, at)
            part = np.array(ids[at:at + 512], "<u4")
            assert (r["length"], r["ids_crc32"]) == (len(part), zlib.crc32(part.tobytes()))
            at += len(part)
        assert at == len(ids)
    for inside in by_sequence.values():
        at = 0
        for r in sorted(inside, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 512


def test_totals_for_every_limit(docs, path, library):
    sizes = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    got = {r["n_tokens"]: r for r in totals_by_limit(length_histogram(docs, path)).collect()}
    assert set(got) == set(sizes)
    for limit, r in got.items():
        assert r["n_docs"] == sizes.count(limit)
        assert r["docs_longer"] == sum(n > limit for n in sizes)
        assert r["total_tokens"] == sum(min(n, limit) for n in sizes)
        assert r["tokens_lost"] == sum(max(n - limit, 0) for n in sizes)
        assert r["share_within"] == pytest.approx(sum(n <= limit for n in sizes) / len(sizes))
