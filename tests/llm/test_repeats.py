import random

from tributary.llm.repeats import LEAST, remove_repeats


def brute(rows):
    seen, out = {}, {}
    for i, text in sorted(rows):
        raw = (text or "").encode()
        for k in range(len(raw) - LEAST + 1):
            seen.setdefault(raw[k:k + LEAST], i)
    for i, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - LEAST + 1):
            if seen[raw[k:k + LEAST]] < i:
                gone[k:k + LEAST] = b"\1" * LEAST
        spans = [(k, next((j for j in range(k, len(raw)) if not gone[j]), len(raw))) for k in range(len(raw)) if gone[k] and not (k and gone[k - 1])]
        out[i] = (len(raw), spans, bytes(c for c, g in zip(raw, gone) if not g))
    return out


def test_removed_bytes_equal_brute_force(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 8)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(n) for n in (9, 12, 30, 60)]
    rows = [(i, text(rng.randrange(40)) + "".join(p + text(rng.randrange(5)) for p in rng.sample(shared, 2))) for i in range(40)]
    rows += [(100 + i, " ".join(word() if rng.random() < 0.08 else w for w in rows[3][1].split())) for i in range(12)]
    rows += [(200, None), (201, ""), (202, "x" * 500), (203, "x" * 120), (204, "x" * 49), (205, rows[0][1]), (206, "ab" * 40 + "\0" * 60), (207, "\0" * 70 + "ab" * 30)]
    docs = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id long, text string, kept string").repartition(5)
    got = {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["removed"]], bytes(r["kept"])) for r in remove_repeats(docs).collect()}
    assert got == brute(rows)
    for r in remove_repeats(docs, whole_characters=True).collect():
        assert len(bytes(r["kept"]).decode()) >= len(got[r["doc_id"]][2].decode(errors="ignore"))
    assert remove_repeats(docs.limit(0)).count() == 0
