import re
from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tributary.llm import fingerprints, quality, secrets, warc

# Made up for the tests: none of these is a real credential.
KEY = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
SHARED = "0123456789abcdef0123456789abcdef01234567"
LOGIN = "see https://bob:hunter42x@example.org/ for more"


def test_secrets_are_told_apart_by_owner(spark):
    rows = [(i, f"é token = \"{SHARED}\" end", f"o{i}", f"r{i}") for i in range(5)]
    rows += [(10, f"password: {KEY} and {KEY}", "o1", "r1"), (11, LOGIN, "o2", None), (12, None, None, None), (13, "", "o1", "r1"),
             (14, "password= token: abcdefghij AKIAABCDEFGHIJKL AKIASHORT", "o1", "r1"), (14, "none", "o1", "r1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, owner string, repo string").repartition(3)
    got = [(r["doc_id"], [tuple(s) for s in r["spans"]]) for r in secrets.find_secrets(docs, F.col("repo"), F.col("owner")).collect()]
    assert sorted(i for i, _ in got) == sorted(r[0] for r in rows)
    spans = {i: s for i, s in got if s or i != 14}
    text = rows[0][1]
    assert spans[0] == [("assign", 2, text.index('" end'), 5, 5, False), ("hex", text.index("01"), text.index('" end'), 5, 5, False)]
    assert [(k, live) for k, *_, live in spans[10]] == [("assign", True), ("hex", True), ("hex", True)]
    assert [(k, LOGIN[a:b]) for k, a, b, *_ in spans[11]] == [("url_login", "bob:hunter42x")] if secrets.looks_random("bob:hunter42x") else spans[11] == []
    assert spans[12] == spans[13] == []
    assert [k for k, *_ in spans[14]] == ["access"]
    unique = docs.where("doc_id <> 14")
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(unique, secrets.find_secrets(unique, F.col("repo"), F.col("owner"))).collect()}
    assert clean[10] == "[assign] and [hex]" and clean[0] == text and clean[12] is None


def test_short_passwords_of_one_owner_are_live(spark):
    # Made up for the test: repeated characters, letters alone, and a value to be filled in.
    values = ["a7ka7kqq", "hunterhunter", "Tr0ub4dorr", "changeme"]
    docs = spark.createDataFrame([(i, f"password={v}") for i, v in enumerate(values)], "doc_id long, text string")
    found = secrets.find_secrets(docs, F.lit("r"), F.lit("o")).collect()
    assert {r["doc_id"]: [s["live"] for s in r["spans"]] for r in found} == {0: [True], 1: [True], 2: [True], 3: [False]}


def test_web_addresses_and_copies_of_one_owner_stay(spark):
    # Made up for the test: the last two texts hold invented tokens, one of them in many repositories.
    texts = ["see https://example.com/articles/2021/05/some-long-title for more", "www.example.org/News/World/2019/12/31/year-in-review-part2.html",
             "a state-of-the-art-2021-benchmark-suite", "key q7Zk/9fXv2Lm-Wp4Rt8Yb3Nc6 end"]
    rows = [(i, t, "r") for i, t in enumerate(texts)] + [(10 + i, "use Hq3vT8zLw5Kd1Xn7Rb2Ym9 here", f"r{i}") for i in range(9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repo string")
    clean = secrets.redact_secrets(docs, secrets.find_secrets(docs, F.col("repo"), F.lit("o"))).collect()
    assert {r["doc_id"]: r["text"] for r in clean} == {i: t for i, t, _ in rows} | {3: "key [random] end"}


def test_archives_round_trip(spark):
    page = "<p>" + "x" * 200
    rows = [(3, "http://a/ b", page), (1, None, "é" * 60), (2, "u", page), (7, "u", page), (4, "u", None), (5, "u", ""), (6, "u", "short"), (8, "u", "short"),
            (9, "u", "\r\n\r\n" + "y" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r["page_id"]: r for r in warc.read_records(warc.write_archives(pages)).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        raw = (html or "").encode()
        same = min(j for j, _, h in rows if (h or "").encode() == raw) if len(raw) >= 100 else i
        r = got[i]
        assert (r["payload_bytes"], r["digest"], r["record_type"]) == (len(raw), sha256(raw).hexdigest(), "response" if same == i else "revisit")
        assert r["refers_to"] == (None if same == i else same)
        assert r["html"] == ((html or "") if same == i else None)
    index = warc.write_archives(pages)
    assert [r["page_id"] for r in warc.read_records(index.where("page_id = 9")).collect()] == [9]
    assert warc.read_records(warc.write_archives(pages.limit(0))).count() == 0


def statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(map(text.count, "#*$%&|<>")), "n_marks": text.count("!"),
            "n_capitals": sum("A" <= c <= "Z" for c in text), "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(inside)}


def test_text_statistics_equal_brute_force(spark):
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "a a a a a", "a a a", "x y z\n\nz\n \nz\r\nz", "  lead trail  ", "A & B | <c> !! $5 é ü\x0b\x0cq",
             "one two three four one two three", "w " * 5000, " ".join(str(i % 97) for i in range(3000)), "a b c d a b c e b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("stats", F.lit(1)).repartition(2)
    got = quality.text_statistics(docs).select("row.doc_id", "stats.*").collect()
    assert {r["doc_id"]: {k: v for k, v in r.asDict().items() if k != "doc_id"} for r in got} == {i: statistics(t) for i, t in enumerate(texts)}


def test_rules_separate_held_out_documents(spark):
    good = [(i, f"plain words number {i} follow each other here " * 3, 1) for i in range(300)]
    bad = [(1000 + i, f"so$$$ many### signs*** in{i}&&& this*** one " * 3, 0) for i in range(60)]
    docs = spark.createDataFrame([r[:2] for r in good + bad] + [(5000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in good + bad if r[0] % 2] + [(5000, None)], "doc_id long, quality int")
    rules = quality.fit_rules(docs, labels)
    assert rules
    out = quality.text_statistics(docs).select("row.doc_id", quality.verdict(rules, F.col("stats")).alias("kept")).collect()
    assert all(r["kept"] == (r["doc_id"] < 1000 or r["doc_id"] == 5000) for r in out)
    assert quality.fit_rules(docs, labels.limit(0)) == []


def test_fingerprints_estimate_containment(spark):
    import random
    random.seed(5)
    a = "".join(random.choice("abcdefgh ") for _ in range(20_000))
    b = "".join(random.choice("abcdefgh ") for _ in range(60_000))
    rows = [(1, a, a), (2, a, b), (3, a[:5000], a), (4, None, ""), (5, "ab", "ab"), (6, "ab", "cd"), (7, "ab", None), (8, a + b, a)]
    df = spark.createDataFrame(rows, "doc_id long, x string, y string")
    both = fingerprints.fingerprint_columns(df, {"p": "x", "q": "y"})
    got = {r["doc_id"]: r for r in both.withColumn("near", fingerprints.likeness(F.col("p"), F.col("q"))).collect()}
    near = {i: r["near"] for i, r in got.items()}
    assert near[1] == near[4] == near[5] == 1 and near[6] == near[7] == 0
    assert near[2] < 0.02 and near[3] > 0.97 and near[8] > 0.97
    assert set(got[8]["p"]) >= set(got[1]["p"]) and len(got[1]["p"]) == pytest.approx(20_000 / 32, rel=0.2)
