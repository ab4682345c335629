import random
import re
from hashlib import sha256

from tests.llm.test_edit_search import brute_force
from tributary.llm import conversations

SCHEMA = "conv_id long, turn int, role string, text string, cost string"


def expected(messages):
    """The report of one conversation, computed plainly."""
    rows = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in messages))
    turns = {t for known, t, _, _ in rows if known}
    seen, faults, codes = set(), [], []
    for _, _, role, text in rows:
        last = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else "")
        seen.add((role, text))
        codes.append({"s": 1, "u": 2, "a": 3}.get(role[:1], 0) + {"": 0, "truncated": 4}.get(faults[-1], 8))
    audit, cost = brute_force(bytes(codes))
    kept, at, want = [], iter(rows), {"": "user", "s": "user", "u": "assistant", "a": "user"}
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(at)[2:]
        if letter != "D":
            kept.append((role if letter == "K" else want[kept[-1][0][:1] if kept else ""], text))
    illegal = sum((a[2][:1] + b[2][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest())


def check(spark, chats, **options):
    rows = [(c, *m, "not read") for c, messages in chats.items() for m in messages]
    random.shuffle(rows)
    got = conversations.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), **options).collect()
    assert {r["conv_id"]: tuple(r)[1:] for r in got} == {c: expected(m) for c, m in chats.items()}
    assert len(got) == len(chats)


def some_chats(count, most):
    """Invented chat turns with faults of every kind."""
    random.seed(count)
    texts = ["Yes.", "No!", "Why?", "cut off", "", None, " \n", "é. ", "x" * 3000 + "."]
    out = {}
    for c in range(count):
        n = random.randrange(1, most)
        out[c] = [(random.choice([k, k, k, k + 1, None]), random.choice(["user", "assistant"] * 4 + ["system", "tool", None]) if random.random() < 0.4 else ("user", "assistant")[k % 2],
                   random.choice(texts) if random.random() < 0.4 else f"Turn {k}.") for k in range(n)]
    return out


def test_reports_equal_brute_force(spark):
    chats = some_chats(120, 12)
    chats[None] = [(0, "user", "Hi."), (1, "assistant", "Hello."), (1, "assistant", "Hello.")]
    check(spark, chats)
    assert conversations.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_long_conversations_are_repaired_in_pieces(spark):
    chats = some_chats(8, 60)
    chats[None] = [(k, ("user", "assistant")[k % 2], f"{k}.") for k in range(31)]
    check(spark, chats, longest=7)
