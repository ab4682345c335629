"""A quality classifier for texts: text features scored by an additive model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.additive_model import AdditiveModel, fit
from tributary.llm.tables import slices, text_rows
from tributary.llm.words import IS_WORD, mixed, text_bytes, words_of

MAX_EXAMPLES = 20_000


def byte_class(characters: str) -> np.ndarray:
    out = np.zeros(256, bool)
    out[[ord(c) for c in characters]] = True
    return out


CLASSES = {
    "capitals": byte_class("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "digits": byte_class("0123456789"),
    "stops": byte_class(".,;:?"),
    "exclamations": byte_class("!"),
    "symbols": byte_class("#$%&*+<=>@[]^_{|}~\\/"),
    "brackets": byte_class("()\"'"),
}
FEATURES = ["words", "word_bytes", *CLASSES, "other_bytes", "bare_symbols", "same_as_last", "different_words", "line_words", "repeated_lines"]


def per_text(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The number of marks between neighbouring positions of ``at``."""
    total = np.concatenate([[0], np.cumsum(marks)])[at]
    return np.diff(total)


def different(values: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """How many different values each of ``n`` texts has."""
    key = np.sort((text.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
    new = np.append(True, key[1:] != key[:-1])[:len(key)]
    return np.bincount((key[new] >> np.uint64(40)).astype(np.int64), minlength=n)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES for each text; a text without words has zeros."""
    words = words_of(texts)
    data, at = text_bytes(texts)
    n, count = len(texts), np.diff(words.first)
    hashes, text = words.hashes(), words.text_of()
    inside = per_text(IS_WORD[data], at)
    columns = [count, inside / np.maximum(count, 1)]
    columns += [per_text(c[data], at) / np.maximum(inside, 1) for c in CLASSES.values()]
    columns.append(per_text(data >= 128, at) / np.maximum(inside, 1))
    letters = np.concatenate([[0], np.cumsum((data >= 128) | byte_class("abcdefghijklmnopqrstuvwxyz0123456789")[data] | CLASSES["capitals"][data])])
    bare = letters[words.ends] == letters[words.starts]
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))[:len(hashes)]
    columns += [np.bincount(text, x, n) / np.maximum(count, 1) for x in (bare, same)]
    columns.append(different(hashes, text, n) / np.maximum(count, 1))
    # A line is named by the sum of its words' hashes, each multiplied by its place in the line.
    breaks = np.concatenate([[0], np.cumsum(data == 10)])[words.starts]
    first = np.flatnonzero(np.append(True, (breaks[1:] != breaks[:-1]) | (text[1:] != text[:-1]))[:len(hashes)])
    place = np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes))))
    lines = np.add.reduceat(hashes * (mixed(place) | np.uint64(1)), first) if len(first) else np.zeros(0, np.uint64)
    n_lines = np.bincount(text[first], minlength=n)
    columns += [count / np.maximum(n_lines, 1), 1 - different(lines, text[first], n) / np.maximum(n_lines, 1)]
    return np.where(count[:, None] > 0, np.array(columns, float).T, 0.0)


def labelled_features(docs: DataFrame, labels: DataFrame, max_examples: int, id_col: str, text_col: str, label_col: str) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of at most ``max_examples`` labelled documents, chosen by a hash of their ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            values = text_features(part.column("text")).ravel()
            ends = np.arange(part.num_rows + 1) * len(FEATURES)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("label"), pa.ListArray.from_arrays(ends.astype(np.int32), values)], ["doc_id", "label", "x"])

    chosen = (labels.where(labels[label_col].isNotNull()).select(labels[id_col].cast("long").alias("doc_id"), labels[label_col].cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_examples))
    rows = text_rows(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    found = rows.mapInArrow(run, "doc_id long, label int, x array<double>").toArrow()
    values = found.column("x").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
    ids, label = (found.column(c).to_numpy() for c in ("doc_id", "label"))
    order = np.lexsort((*values.T, label, mixed(ids)))
    return values[order], label[order]


def fit_classifier(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality") -> AdditiveModel:
    """Learn from labelled documents which texts have label 1.

    At most ``max_examples`` labels are used, chosen by a hash of the document
    id; their features are all that reaches the driver.  Null labels and labels
    of unknown documents are passed over.
    """
    return fit(*labelled_features(docs, labels, max_examples, id_col, text_col, label_col))


def classify(docs: DataFrame, model: AdditiveModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: doc_id, score (the probability of label 1).

    A null text counts as an empty one, which has a score like any other.  Every
    row gets its result, so repeated rows and ids stay repeated; other columns
    are left out.  A very long text is scored whole, in a slice of its own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(model.score(text_features(part.column("text"))))], ["doc_id", "score"])

    return text_rows(docs, id_col, text_col).mapInArrow(run, "doc_id long, score double")
