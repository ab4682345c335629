import math
import random
from collections import Counter, defaultdict

import pytest

from tributary.llm.jobs import every_fifth
from tributary.llm.ngram_model import RELIABLE, score


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def discount(counts):
    n = Counter(counts)
    out = {}
    excess = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1
    usable = all(n[r] for r in range(1, RELIABLE + 2)) and excess < 1
    for r in range(1, RELIABLE + 1):
        d = ((r + 1) * n[r + 1] / (r * n[r]) - excess) / (1 - excess) if usable else 1
        out[r] = d if 0 < d <= 1 else 1
    return lambda c: c * out.get(c, 1)


def test_scores_equal_a_plain_model_that_sums_to_one(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(400):
        at, text = rng.randrange(300), []
        for _ in range(rng.randrange(60)):
            at = (at * 7 + min(int(rng.expovariate(0.7)), 299)) % 300 if rng.random() < 0.8 else int(300 * rng.random() ** 4)
            text.append(vocabulary[at].upper() if rng.random() < 0.1 else vocabulary[at])
        rows.append((i, " ".join(text) + (f" rare{i}" if i % 7 == 0 else "")))
    rows += [(1000, None), (1001, ""), (1002, "\t\n"), (1003, "É w1")]
    tokens = {i: [*lower(t).split(), "</s>"] for i, t in rows}
    held = {i: bool(every_fifth(__import__("numpy").array([i]))[0]) for i, _ in rows}
    one = Counter(w for i, t in tokens.items() if not held[i] for w in t)
    two = Counter(p for i, t in tokens.items() if not held[i] for p in zip(["<s>", *t], t))
    n, kinds = sum(one.values()), len(one)
    d1 = discount(one.values())
    unseen = (1 + n - sum(map(d1, one.values()))) / (n + 1)
    single = lambda w: d1(one[w]) / (n + 1) if one[w] else unseen
    size = lambda h: one["</s>"] if h == "<s>" else one[h]
    assert any(one[w] == 1 for _, w in two)
    d2, after = discount(two.values()), defaultdict(list)
    for (h, w), c in two.items():
        after[h].append((w, d2(c)))
    weight = {h: (1 - sum(c for _, c in ws) / (size(h) + 1)) / (1 - sum(single(w) for w, _ in ws)) for h, ws in after.items()}

    def chance(h, w):
        if (h, w) in two:
            return d2(two[h, w]) / (size(h) + 1)
        # A word that training has not seen has no pairs.
        return weight.get(h, 1) * single(w)

    for h in [*weight][:20]:
        assert sum(chance(h, w) for w in one) + chance(h, "never seen") == pytest.approx(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r["doc_id"]: r for r in score(docs, every_fifth).collect()}
    assert len(got) == len(rows)
    for i, t in tokens.items():
        r = got[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held[i], len(t), sum(one[w] > 0 for w in t), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((one[w] + 0.5) / (n + 0.5 * (kinds + 1))) for w in t))
        assert r["score"] == pytest.approx(sum(math.log10(chance(h, w)) for h, w in zip(["<s>", *t], t)))
    out = [r for r in got.values() if r["held_out"]]
    assert sum(r["score"] for r in out) > sum(r["base_score"] for r in out)
    assert score(docs.limit(0), every_fifth).count() == 0
