"""Quality rules learned from labelled documents, as ordered Spark conditions.

Text statistics are plain column expressions.  Sequential covering learns a
decision list from the statistics of labelled documents: each rule is grown
as a conjunction of thresholds until it covers no good document, pruned on
documents it has not seen, and then the documents it covers are set aside.
The list becomes one conditional expression that Spark evaluates.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What rules may test: quotients of the counts that text_statistics returns.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "capitals_per_letter": ("n_capitals", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
Rule = list[tuple[str, str, float]]


def occurrences(text: Column, letters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, letters, ""))).cast("long")


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Count words, characters, lines and repetition of every whole text.

    Returns the input row as the struct ``row`` and its counts as the struct
    ``stats``: n_words, word_chars, n_symbols, n_marks (exclamation marks),
    n_capitals, n_lines (with a word), n_dup_lines, and n_repeat_words (words
    in three-word windows that occur more than once).  A null text counts as
    an empty one: every count is 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    call = F.call_function
    out = docs.select(F.struct("*").alias("row"), text.alias("text"))
    words = F.array_remove(F.split(F.btrim("text", F.lit(SPACE)), r"[\x20\x09-\x0D]+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    out = out.select("row", "text", words.alias("words"), lines.alias("lines"))
    counts = [F.size("words").cast("long").alias("n_words"), F.length(F.translate("text", SPACE, "")).cast("long").alias("word_chars"),
              occurrences(F.col("text"), SYMBOLS).alias("n_symbols"), occurrences(F.col("text"), "!").alias("n_marks"),
              occurrences(F.col("text"), CAPITALS).alias("n_capitals"), F.size("lines").cast("long").alias("n_lines"),
              (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")]
    # Each window's hash carries the window's place in its low bits, as many as the text needs.
    # Equal windows are neighbours once sorted.
    bits = F.length(F.bin(F.size("words")))
    window = F.transform("words", lambda w, i: call("shiftleft", call("shiftright", F.xxhash64(
        w, F.get("words", i + 1), F.get("words", i + 2)), F.col("bits")), F.col("bits")) + i)
    out = out.select("row", F.struct(*counts).alias("counts"), "words", bits.alias("bits"))
    out = out.select("row", "counts", "bits", F.sort_array(F.slice(window, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0)))).alias("windows"))
    same = lambda x, y: F.coalesce(call("shiftright", x, F.col("bits")) == call("shiftright", y, F.col("bits")), F.lit(False))
    twice = F.filter("windows", lambda x, i: same(x, F.get("windows", i + 1)) | same(x, F.get("windows", i - 1)))
    place = lambda x: x - call("shiftleft", call("shiftright", x, F.col("bits")), F.col("bits"))
    out = out.select("row", "counts", F.sort_array(F.transform(twice, place)).alias("at"))
    repeated = F.aggregate("at", F.struct(F.lit(-3).cast("long").alias("last"), F.lit(0).cast("long").alias("n")),
                           lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n")), lambda acc: acc["n"])
    # Filters on the counts stay above this generator; pushed below it, each would count anew.
    return out.select(F.inline(F.array(F.struct("row", F.struct("counts.*", repeated.alias("n_repeat_words")).alias("stats")))))


def covers(rule: Rule, example: dict[str, float]) -> bool:
    return all(example[f] >= t if side == ">=" else example[f] < t for f, side, t in rule)


def best_condition(examples: list[tuple[dict[str, float], bool]]) -> tuple[float, tuple[str, str, float] | None]:
    """The threshold with the highest gain in information about bad documents."""
    bad, good = sum(b for _, b in examples), sum(not b for _, b in examples)
    before, best = log2(bad / (bad + good)), (0.0, None)
    for feature in FEATURES:
        ordered = sorted((x[feature], b) for x, b in examples)
        p = n = 0
        for (value, is_bad), (following, _) in zip(ordered, ordered[1:]):
            p, n = p + is_bad, n + (not is_bad)
            if value == following:
                continue
            for side, hit, miss in (("<", p, n), (">=", bad - p, good - n)):
                gain = hit * (log2(hit / (hit + miss)) - before) if hit else 0
                if gain > best[0]:
                    best = gain, (feature, side, (value + following) / 2)
    return best


def learn_rules(examples: list[tuple[dict[str, float], bool]], least_precision: float = 0.9, least_cover: int = 3) -> list[Rule]:
    """Learn an ordered list of rules that describe bad documents.

    ``examples`` pairs the features of a document with whether it is bad.  Two
    of three examples grow a rule, the others prune it.  Learning ends with
    the first rule that covers too few bad documents or too many good ones.
    """
    grow, prune = [x for k, x in enumerate(examples) if k % 3], examples[::3]
    rules: list[Rule] = []
    while any(bad for _, bad in grow):
        rule, inside = [], grow
        while any(not bad for _, bad in inside):
            _, condition = best_condition(inside)
            if condition is None:
                break
            rule.append(condition)
            inside = [x for x in inside if covers([condition], x[0])]

        def worth(size: int) -> tuple[float, int]:
            hits = [bad for x, bad in prune if covers(rule[:size], x)]
            return (2 * sum(hits) - len(hits)) / max(len(hits), 1), -size

        rule = rule[:max(range(1, len(rule) + 1), key=worth, default=0)]
        hits = [bad for x, bad in examples if covers(rule, x)]
        if not rule or sum(hits) < least_cover or sum(hits) < least_precision * len(hits):
            break
        rules.append(rule)
        grow, prune, examples = ([x for x in part if not covers(rule, x[0])] for part in (grow, prune, examples))
    return rules


def features(stats: Column) -> list[Column]:
    """The features of a text; 0 where there is nothing to divide by."""
    return [F.coalesce(F.try_divide(stats[top], stats[bottom]), F.lit(0.0)).alias(name) for name, (top, bottom) in FEATURES.items()]


def verdict(rules: list[Rule], stats: Column) -> Column:
    """The rules in order as one conditional expression: false for the first rule that holds, else true."""
    values = dict(zip(FEATURES, features(stats)))
    out = F.when(F.lit(False), False)
    for rule in rules:
        holds = F.lit(True)
        for feature, side, threshold in rule:
            holds &= values[feature] >= threshold if side == ">=" else values[feature] < threshold
        out = out.when(holds, False)
    return out.otherwise(True)


def fit_rules(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, id_col: str = "doc_id",
              text_col: str = "text", good_col: str = "quality") -> list[Rule]:
    """Learn rules from labelled documents; label 0 marks a bad one.

    At most ``max_examples`` labelled documents are used, chosen by a hash of
    their id; their features are all that reaches the driver.  Null labels
    are passed over, and without labels there are no rules.
    """
    chosen = (labels.where(F.col(good_col).isNotNull()).select(F.col(id_col).alias("_labelled"), F.col(good_col).alias("_good"))
              .orderBy(F.xxhash64("_labelled"), "_good").limit(max_examples))
    known = docs.select(id_col, text_col).join(F.broadcast(chosen), F.col(id_col) == F.col("_labelled"))
    rows = text_statistics(known, text_col).select(F.col(f"row.{id_col}").alias("id"), (F.col("row._good") == 0).alias("bad"), *features(F.col("stats")))
    found = sorted(rows.collect(), key=lambda r: (hash(r["id"]), r["bad"], r["word_length"]))
    return learn_rules([({f: r[f] for f in FEATURES}, r["bad"]) for r in found])


def base_failed(stats: Column) -> Column:
    """Too short, or mostly repetition."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])
