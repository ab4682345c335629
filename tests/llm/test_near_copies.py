import random

import numpy as np
import pyarrow as pa

from tributary.llm.near_copies import NO_ID, alike, banded_distance, components, near_copies, order_sketches


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_banded_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(4000):
        a = [rng.choice("abc") for _ in range(rng.randrange(14))]
        b = [rng.choice("abc") for _ in range(rng.randrange(14))] if rng.random() < 0.5 else [rng.choice("abc") if rng.random() < 0.2 else c for c in a]
        most, full = rng.randrange(14), distance(a, b)
        got = banded_distance(a, b, most)
        assert got == full if full <= most else got > most, (a, b, most)


def test_components(spark):
    edges = [(5, 4), (4, 3), (3, 2), (9, 8), (8, 7), (2, 1), (20, 10), (20, 11), (7, 7)] + [(100 + i, 101 + i) for i in range(40)]
    got = {tuple(r) for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {(i, 1) for i in range(1, 6)} | {(i, 7) for i in (7, 8, 9)} | {(10, 10), (11, 10), (20, 10)} | {(100 + i, 100) for i in range(41)}
    assert got == want
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_classes_equal_brute_force(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    notice = " ".join(word() for _ in range(60))
    texts = [" ".join(word() for _ in range(200)) for _ in range(12)]
    texts += [edit_text for t in texts[:6] for edit_text in (t, *(" ".join(word() if rng.random() < 0.02 else w for w in t.split()) for _ in range(5)))]
    texts += [notice + " " + " ".join(word() for _ in range(140)) for _ in range(10)] + [None, "", "a", "a", "a b", "same words " * 3000, "x", "x"]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id long, text string, class_id string").repartition(3)
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(texts):
        for j in range(i):
            if (a or "") == (texts[j] or "") or (a and texts[j] and min(len(a), len(texts[j])) > 100 and alike(a, texts[j], 0.8)):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    got = {r["doc_id"]: r for r in near_copies(docs).collect()}
    assert {i: r["class_id"] for i, r in got.items()} == {i: find(i) for i in range(len(texts))}
    assert got[0]["copies"] == 2
    assert near_copies(docs.limit(0)).count() == 0


def test_a_large_group_without_a_common_centre_is_one_class(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    notice, base = [word() for _ in range(60)], [word() for _ in range(200)]

    def edited(at, size):
        return " ".join(base[:at] + [word() for _ in range(size)] + base[at + size:])

    copies = [edited(0, 30)] + [edited(rng.randrange(185), 15) for _ in range(60)]
    others = [" ".join(notice + [word() for _ in range(100)]) for _ in range(50)]
    assert not all(alike(copies[0], x, 0.8) for x in copies)
    docs = spark.createDataFrame(list(enumerate(copies + others)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["class_id"] for r in near_copies(docs).collect()}
    assert got == {i: 0 if i < 61 else i for i in range(111)}


def test_large_group_of_copies_alike_only_through_their_original(spark, monkeypatch):
    monkeypatch.setattr("tributary.llm.near_copies.TILE_TEXTS", 120)
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    # The copies share their first 60 words, so that all meet in some group.
    base = [word() for _ in range(300)]
    copies = [" ".join(base[:60] + [word() if rng.random() < 0.17 else w for w in base[60:]]) for _ in range(500)]
    copies = [c for c in copies if alike(c, " ".join(base), 0.8)]
    # A chain: each text is like the next one only, and none leads them all.
    chain, links = [word() for _ in range(240)], []
    for at in range(0, 240, 40):
        links.append(" ".join(base[:60] + chain))
        chain[at:at + 40] = [word() for _ in range(40)]
    others = [" ".join(base[:60] + [word() for _ in range(240)]) for _ in range(150)]
    assert not any(alike(copies[0], x, 0.8) for x in copies[1:20]) and not alike(links[0], links[2], 0.8)
    texts = [" ".join(base), *copies, *links, *others]
    order = rng.sample(range(len(texts)), len(texts))
    root, sketch = list(range(len(texts))), np.array(order_sketches(pa.array(texts)).to_pylist())

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in np.flatnonzero(np.isin(sketch, sketch[i]).any(1)).tolist():
            if find(i) != find(j) and alike(texts[i], texts[j], 0.8):
                root[find(j)] = find(i)
    want = {}
    for i in range(len(texts)):
        want.setdefault(find(i), []).append(order[i])
    assert max(map(len, want.values())) > 300
    docs = spark.createDataFrame(list(zip(order, texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: r["class_id"] for r in near_copies(docs).collect()}
    assert got == {i: min(ids) for ids in want.values() for i in ids}


def test_documents_without_an_id(spark):
    rng = random.Random(5)
    a, b, c, d = (" ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(80)) for _ in range(4))
    rows = [(None, a), (7, a), (3, a + " more"), (None, b), (None, b), (None, b + " more"), (None, c), (9, d), (9, d)]
    got = [tuple(r) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()]
    assert sorted((i or 0, k, n) for i, k, n in got if k < NO_ID) == [(0, 3, 2), (3, 3, 1), (7, 3, 2), (9, 9, 2), (9, 9, 2)]
    without = [k for i, k, _ in got if k >= NO_ID]
    assert sorted(map(without.count, set(without))) == [1, 3]


def test_edited_texts_share_a_value():
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    for share in (0.1, 0.15, 0.18):
        found = []
        while len(found) < 300:
            text = [word() for _ in range(300)]
            copy = [word() if rng.random() < share else w for w in text]
            if alike(" ".join(text), " ".join(copy), 0.8):
                a, b = order_sketches(pa.array([" ".join(text), " ".join(copy)])).to_pylist()
                found.append(bool(set(a) & set(b)))
        assert sum(found) > 0.9 * len(found), (share, sum(found))
        print(share, sum(found) / len(found))
