import random
import re
from collections import Counter

from tributary.llm import spelling


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and a[i + (len(a) == len(b)):] == b[i + 1:]


def expected(texts, length=6, least=5, factor=5):
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    found = {w: n for w, n in found.items() if len(w) >= length and n >= least}
    out = {}
    for w, n in found.items():
        others = sorted((-m, v) for v, m in found.items() if near(v, w))
        form = others[0][1] if others and -others[0][0] >= factor * n else None
        out[w] = [form, w, n, len(others), found[form] if form else None]
    for w, row in out.items():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {w: tuple(row) for w, row in out.items()}


def result(spark, texts, **options):
    docs = spark.createDataFrame([(k % 3 or None, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    got = spelling.spelling_variants(docs, **options).collect()
    assert len({r["word"] for r in got}) == len(got)
    return {r["word"]: tuple(r)[1:] for r in got}


def test_variants_equal_brute_force(spark):
    random.seed(6)
    words = {"".join(random.choice("aabé") for _ in range(random.randrange(3, 10))) for _ in range(250)}
    texts = [" ".join(random.choice([w, w.upper(), w.title()]) for w in sorted(words) for _ in range(random.choice([1, 2, 9, 60]))) for _ in range(3)]
    texts += [None, "", "12 ... !", "×÷ÿÀabcĀ " * 6, "endsHere", "endsHere", "long" * 9 + " "]
    want = expected(texts)
    assert any(row[0] for row in want.values()) and result(spark, texts) == want


def test_forms_are_followed_to_the_root(spark):
    long = "very" * 60
    texts = [("letters " * 3125 + "lettters " * 625 + "letttters " * 125 + "etttters " * 25 + "etttterss " * 5) + (long + " ") * 30 + (long[:200] + long[201:] + " ") * 5]
    got = result(spark, texts)
    assert got == expected(texts)
    assert {got[w][1] for w in ("lettters", "letttters", "etttters", "etttterss")} == {"letters"}
    assert got[long[1:]][0] if long[1:] in got else got[long[:200] + long[201:]][0] == long


def test_no_words(spark):
    assert result(spark, [None, "a b c"]) == {}
