import random

import numpy as np
import pyarrow as pa
import pytest

from tributary.llm import additive_model, classifier


def share_ordered(score, label):
    """The share of pairs of a good and a bad example that the scores put in order."""
    good, bad = score[label == 1], score[label == 0]
    return np.mean([(g > bad).mean() + (g == bad).mean() / 2 for g in good])


def test_tables_add_up_to_the_score():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4000, 5))
    # Neither feature of the first pair says anything on its own.
    odds = np.where((x[:, 0] > 0) == (x[:, 1] > 0), 2.5, -2.5) + 2 * np.abs(x[:, 2])
    y = (rng.random(4000) < additive_model.probability(odds)).astype(int)
    model = additive_model.fit(x[:3000], y[:3000])
    assert (0, 1) in model.tables
    score = model.score(x[3000:])
    assert share_ordered(score, y[3000:]) > 0.85
    assert abs(score.mean() - y[3000:].mean()) < 0.05
    for row, got in zip(x[3000:3050], score):
        total = model.start
        for features, table in model.tables.items():
            cuts = model.cuts if len(features) == 1 else model.coarse
            total += table[tuple(sum(c <= row[f] for c in cuts[f]) for f in features)]
        assert got == pytest.approx(1 / (1 + np.exp(-total)))


def test_labels_of_one_kind_or_none_give_one_score():
    x = np.arange(20.0).reshape(10, 2)
    assert len(set(additive_model.fit(x, np.ones(10)).score(x))) == 1
    assert additive_model.fit(x[:0], np.zeros(0)).score(x) == pytest.approx(0.5)


def test_features_equal_brute_force():
    texts = ["", " \n ", "a", "Is it 5 é? YES! yes yes\n\nno | no\nno | no\n | x", "one two\none two\ntwo one\n", "x" * 70_000, "w " * 3000]
    got = classifier.text_features(pa.array(texts))
    for text, row in zip(texts, got):
        words = text.split()
        lines = [tuple(line.split()) for line in text.split("\n") if line.split()]
        values = dict(zip(classifier.FEATURES, row))
        assert values["words"] == len(words)
        if not words:
            assert not row.any()
            continue
        size = len("".join(words).encode())
        assert values["word_bytes"] == pytest.approx(size / len(words))
        assert values["capitals"] == pytest.approx(sum("A" <= c <= "Z" for c in text) / size)
        assert values["bare_symbols"] == pytest.approx(sum(not any(c.isalnum() for c in w) for w in words) / len(words))
        assert values["same_as_last"] == pytest.approx(sum(a == b for a, b in zip(words, words[1:])) / len(words))
        assert values["different_words"] == pytest.approx(len(set(words)) / len(words))
        assert values["line_words"] == pytest.approx(len(words) / len(lines))
        assert values["repeated_lines"] == pytest.approx(1 - len(set(lines)) / len(lines))


def test_held_out_documents_are_told_apart(spark):
    random.seed(4)
    word = lambda: "".join(random.choice("etaoinshrdlu") for _ in range(random.randint(2, 9)))
    good = [(i, " ".join(word() for _ in range(80)) + ".") for i in range(300)]
    bad = [(1000 + i, " | ".join(word() for _ in range(40))) for i in range(50)] + [(1050 + i, (word() + " ") * 60) for i in range(50)]
    odd = [(5000, None), (5001, ""), (None, "x"), (1, good[1][1]), (5002, "long " * 100_000)]
    docs = spark.createDataFrame([(*r, "kept out") for r in good + bad + odd], "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good + bad if i % 2] + [(5000, None), (None, 1), (77777, 1)], "doc_id long, quality int")
    model = classifier.fit_classifier(docs, labels)
    got = classifier.classify(docs, model).collect()
    assert sorted(str(r["doc_id"]) for r in got) == sorted(str(i) for i, _ in good + bad + odd)
    assert all(0 <= r["score"] <= 1 for r in got)
    held = [(r["score"], r["doc_id"] < 1000) for r in got if r["doc_id"] is not None and r["doc_id"] < 5000 and r["doc_id"] % 2 == 0]
    assert sum((s >= 0.5) == good for s, good in held) > 0.97 * len(held)
    assert classifier.classify(docs.limit(0), model).count() == 0
    assert classifier.fit_classifier(docs, labels.limit(0)).score(np.zeros((1, len(classifier.FEATURES)))) == pytest.approx(0.5)
