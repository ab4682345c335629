"""Secrets in texts, told apart from copied examples by how many owners share them.

Every text is scanned for candidates.  Their hashes are then counted over the
whole corpus by distinct repositories and owners: a value that many owners
hold is an example that was copied around, while one that stays with few is
taken for a live credential.  Formats that ordinary text has too must also look
random.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.tables import slices, written

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                      re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Formats that pattern rules alone would report too often: taken only where the ownership speaks for them.
FORMATS = {
    "private_key": re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+"),
    "web_token": re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"),
    "url_login": re.compile(r"(?<=://)[^\s:/@]{1,256}:[^\s:/@]{4,256}(?=@)"),
    "random": re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"),
}
BASE = ("assign", "access", "hex")
#: Assigned values that stand for a credential still to be filled in.
PLACEHOLDERS = {"changeme", "change_me", "password", "your_password", "yourpassword", "your_token", "your_api_key", "your-api-key", "placeholder", "undefined"}
#: A part of a path or of a hyphenated phrase: a word, a number, or a word with a short number.
PLAIN_PART = re.compile(r"(?:[A-Z]?[a-z]+|[A-Z]+|(?:[A-Z]?[a-z]{2,})+)?[0-9]{0,4}|[0-9]+")
SPAN = "struct<kind:string,start:int,end:int,value:binary,possible:boolean>"


def looks_random(value: str) -> bool:
    """Digits and letters mixed, with at least three bits of entropy a character."""
    n = len(value)
    mixed = any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
    return mixed and -sum(k / n * math.log2(k / n) for k in Counter(value).values()) >= 3


def reads_as_words(value: str) -> bool:
    """Whether a value is a path or a hyphenated phrase: several parts, and plain ones have most of the characters."""
    parts = re.split("[/_+-]+", value.rstrip("="))
    return len(parts) > 1 and 2 * sum(len(p) for p in parts if PLAIN_PART.fullmatch(p)) > sum(map(len, parts))


def possible(kind: str, value: str) -> bool:
    """Whether a value can be live if few owners hold it."""
    return value.lower() not in PLACEHOLDERS if kind in BASE else looks_random(value)


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and value of each candidate, by start and then kind."""
    out = []
    if ":" in text or "=" in text:
        out += [("assign", *m.span(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    out += [("access", *m.span(), m[0]) for m in ACCESS_KEY.finditer(text)]
    out += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    taken = [(a, b) for _, a, b, _ in out]
    for kind, pattern in FORMATS.items():
        for m in pattern.finditer(text):
            if (kind != "random" or looks_random(m[0]) and not reads_as_words(m[0])) and not any(a < m.end() and m.start() < b for a, b in taken):
                out.append((kind, *m.span(), m[0]))
                taken.append(m.span())
    order = [*BASE, *FORMATS]
    return sorted(out, key=lambda x: (x[1], order.index(x[0])))


def scan(docs: DataFrame, repository: Column, owner: Column, id_col: str, text_col: str) -> DataFrame:
    """One row per document with its candidates; a value is kept only as a hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("value", pa.binary()), ("possible", pa.bool_())]))
        for part in slices(batches):
            spans = [[{"kind": k, "start": a, "end": b, "value": blake2b(v.encode(), digest_size=16).digest(), "possible": possible(k, v)}
                      for k, a, b, v in candidates(text)] for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(c) for c in ("doc_id", "repository", "owner")] + [pa.array(spans, kind)],
                                             ["doc_id", "repository", "owner", "spans"])

    rows = docs.select(docs[id_col].cast("long").alias("doc_id"), repository.cast("string").alias("repository"),
                       owner.cast("string").alias("owner"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id long, repository string, owner string, spans array<{SPAN}>")


def by_value(found: DataFrame) -> DataFrame:
    """One row per candidate of scanned documents; a null repository or owner is one of its own."""
    places = [F.coalesce(c, F.lit("")).alias(c) for c in ("repository", "owner")]
    others = [c for c in found.columns if c == "row"]
    return found.select(*others, *places, F.explode("spans").alias("s")).select(*others, "repository", "owner", "s.*")


def places_of_values(docs: DataFrame, repository: Column, owner: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where the candidates of some documents stand: value (hashed), repository, owner, each once."""
    return by_value(scan(docs, repository, owner, id_col, text_col)).select("value", "repository", "owner").distinct()


def find_secrets(docs: DataFrame, repository: Column, owner: Column, live_owners: int = 2, live_repositories: int = 5,
                 id_col: str = "doc_id", text_col: str = "text", elsewhere: DataFrame | None = None) -> DataFrame:
    """Find the secrets of every text: doc_id, spans (kind, start, end, n_repositories, n_owners, live).

    Assigned values, access keys and long hex strings are always reported.
    Other formats are added where they look random and the value stands with at
    most ``live_owners`` owners, in at most ``live_repositories`` repositories.
    ``live`` tells whether a span's value stands in so few places,
    unless it is a usual placeholder.  Positions
    are code points, ends exclusive.  ``elsewhere`` has further places, from
    ``places_of_values``, that count as well: those of a corpus from which
    copies have been removed since.  Null and empty texts give no spans; a
    null repository or owner counts as one of its own; repeated rows are
    reported as often as they occur.
    """
    found = written(scan(docs, repository, owner, id_col, text_col)
                    .withColumn("row", F.monotonically_increasing_id()), "candidates")
    each = by_value(found)
    # Distinct places first: these combine within each task, so a value that is everywhere stays small.
    held = each.select("value", "repository", "owner")
    places = (held if elsewhere is None else held.union(elsewhere)).groupBy("value", "repository", "owner").agg(F.lit(1).alias("here"))
    spread = (places.groupBy("value", "owner").agg(F.count("*").alias("n"))
              .groupBy("value").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners")))
    live = F.col("possible") & (F.col("n_owners") <= live_owners) & (F.col("n_repositories") <= live_repositories)
    judged = each.join(spread, "value").withColumn("live", live).where(F.col("kind").isin(*BASE) | F.col("live"))
    place = F.array_position(F.array(*map(F.lit, [*BASE, *FORMATS])), F.col("kind"))
    ordered = judged.select("row", F.struct("start", place.alias("place"), "end", "kind", "n_repositories", "n_owners", "live").alias("s"))
    spans = ordered.groupBy("row").agg(F.sort_array(F.collect_list("s")).alias("spans"))
    spans = spans.select("row", F.transform("spans", lambda s: F.struct(
        *(s[c].alias(c) for c in ("kind", "start", "end", "n_repositories", "n_owners", "live")))).alias("secrets"))
    return found.join(spans, "row", "left").select("doc_id", F.coalesce("secrets", F.array().cast(spans.schema["secrets"].dataType)).alias("spans"))


def redact_secrets(docs: DataFrame, found: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Put ``[kind]`` in the place of each live secret; overlapping spans are replaced together.

    ``docs`` needs unique ids.  All columns of ``docs`` are kept.
    """
    live = found.select(F.col("doc_id").alias("_secret_doc"), F.filter("spans", lambda s: s["live"]).alias("_secrets")).where(F.size("_secrets") > 0)
    start = F.struct(F.lit(1).alias("at"), F.lit("").alias("out"))
    text = F.col(text_col)
    cut = F.aggregate("_secrets", start, lambda acc, s: F.when(s["start"] + 1 < acc["at"], F.struct(
        F.greatest(acc["at"], s["end"] + 1).alias("at"), acc["out"].alias("out"))).otherwise(F.struct(
            (s["end"] + 1).alias("at"), F.concat(acc["out"], F.substring(text, acc["at"], s["start"] + 1 - acc["at"]),
                                                 F.lit("["), s["kind"], F.lit("]")).alias("out"))),
        lambda acc: F.concat(acc["out"], F.substring(text, acc["at"], F.length(text))))
    joined = docs.join(live, docs[id_col] == live["_secret_doc"], "left")
    new = F.when(F.col("_secrets").isNull(), text).otherwise(cut)
    return joined.select(*(new.alias(c) if c == text_col else docs[c] for c in docs.columns))
