"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other. Each model is a logistic
regression on how often a text has the words that best tell the category, plus
the probabilities of all earlier categories. For training, those probabilities
come from models fitted without the document at hand (out-of-fold), so a later
model learns how far to trust them.

The models are fitted on at most ``sample`` labelled documents, picked by a hash
of their id, and then score every whole text. Word counts stay in Spark; only the
chosen words and the sample's counts of them reach the driver. Null and empty texts score the
base rate and are not rejected by it; each input row gives one result row. With
no labelled document of a category, or only such, its probability is constant;
without any labels it is close to zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.llm.words import LOWER, flat_words, slices

SAMPLE = 8000
FEATURES = 128
FOLDS = 4
_BUCKETS = 1 << 18

#: Lower-cases, and turns every ASCII character that is no letter or digit into a space.
_PLAIN = LOWER.copy()
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts, and the bounds between texts."""
    w = flat_words(texts, _PLAIN)
    return (w.hashes() >> np.uint64(46)).astype(np.int32), w.first


@dataclass
class Model:
    """Weights for the chosen words, then for the earlier probabilities, then the constant."""

    words: np.ndarray
    weights: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:-1] + self.weights[-1], -50, 50)))


def _counts(buckets: np.ndarray, bounds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """log(1 + occurrences) of each chosen word in each text."""
    place = np.full(_BUCKETS, -1, dtype=np.int64)
    place[words] = np.arange(len(words))
    found = place[buckets]
    at = np.flatnonzero(found >= 0)
    doc = np.searchsorted(bounds, at, side="right") - 1
    n = len(bounds) - 1
    return np.log1p(np.bincount(doc * len(words) + found[at], minlength=n * len(words)).reshape(n, len(words)))


def telling_words(texts: DataFrame, categories: int, count: int = FEATURES) -> list[np.ndarray]:
    """For each category the words whose share of documents differs most surely between its two classes."""
    positives = [F.sum(F.col("y")[i]).alias(f"positive_{i}") for i in range(categories)]
    total = texts.agg(F.count("*").alias("documents"), *positives).first()
    seen = texts.select("y", F.explode(F.array_distinct("words")).alias("word"))
    words = stored(seen.groupBy("word").agg(F.count("*").alias("documents"), *positives).where("documents >= 5"), "word-counts")
    share, chosen = F.col("documents") / max(total["documents"], 1), []
    for i in range(categories):
        with_word, n1 = F.col(f"positive_{i}"), total[f"positive_{i}"] or 0.0
        n1, n0 = max(n1, 1.0), max(total["documents"] - n1, 1.0)
        spread = F.sqrt(F.greatest(share * (1 - share), F.lit(1e-12)) * (1 / n1 + 1 / n0))
        z = F.abs(with_word / n1 - (F.col("documents") - with_word) / n0) / spread
        best = words.orderBy(z.desc(), "word").limit(count).select("word").collect()
        chosen.append(np.sort(np.array([r["word"] for r in best], dtype=np.int64)))
    return chosen


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Weights and constant of a logistic regression, by Newton's method with a quadratic penalty; without rows, close to never."""
    if not len(x):
        return np.append(np.zeros(x.shape[1]), -50.0)
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        w = w - np.linalg.solve(hessian, x.T @ (p - y) + ridge * w)
    return w


def fit_chain(docs: DataFrame, labels: DataFrame, categories: list[str], sample: int = SAMPLE) -> list[Model]:
    """One model per category, in order; ``labels`` has doc_id and a 0/1 column for each category."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            buckets, first = _word_buckets(part.column("text"))
            held = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(buckets, pa.int32()))
            yield pa.record_batch([part.column("y"), held], ["y", "words"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column("words")
            bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(held))])
            x = np.column_stack([_counts(held.flatten().to_numpy(), bounds, words) for words in chosen_words])
            yield pa.record_batch([batch.column("text_hash"), batch.column("y"), pa.array([r.tobytes() for r in x], pa.binary())], ["text_hash", "y", "x"])

    y_columns = F.array(*[F.col(c).cast("double") for c in categories])
    chosen = labels.dropna().select("doc_id", y_columns.alias("y")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("y", "text").mapInArrow(read, "y array<double>, words array<int>")
    texts = stored(rows.groupBy("words").agg(F.max("y").alias("y")), "labelled-texts")  # copies would count as independent evidence
    chosen_words = telling_words(texts, len(categories))
    measured = texts.select(F.xxhash64("words").alias("text_hash"), "y", "words").mapInArrow(measure, "text_hash long, y array<double>, x binary")
    held = sorted(measured.collect())  # at most ``sample`` rows of FEATURES numbers a category
    y = np.array([r["y"] for r in held]).reshape(len(held), len(categories))
    counts = np.frombuffer(b"".join(r["x"] for r in held)).reshape(len(held), sum(map(len, chosen_words)))
    ends = np.cumsum([len(words) for words in chosen_words])
    fold = np.arange(len(held)) % FOLDS
    earlier, chain = np.zeros((len(held), 0)), []
    for i, words in enumerate(chosen_words):
        x = np.column_stack([counts[:, ends[i] - len(words) : ends[i]], earlier])
        chain.append(Model(words, fit_logistic(x, y[:, i])))
        unseen = np.zeros(len(held))
        for f in range(FOLDS):
            unseen[fold == f] = Model(words, fit_logistic(x[fold != f], y[fold != f, i])).probability(x[fold == f])
        earlier = np.column_stack([earlier, unseen])
    return chain


def score(docs: DataFrame, chain: list[Model], carry: list[str]) -> DataFrame:
    """Per input row ``row``, a struct of the columns to carry, and ``probabilities``, one per category."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            buckets, bounds = _word_buckets(part.column("text"))
            found = np.zeros((part.num_rows, 0))
            for model in chain:
                x = np.column_stack([_counts(buckets, bounds, model.words), found])
                found = np.column_stack([found, model.probability(x)])
            flat = pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(chain), dtype=np.int32), found.ravel())
            fields = [part.column("row").field(i) if c != "text" else part.column("text") for i, c in enumerate(others)]
            yield pa.record_batch([pa.StructArray.from_arrays(fields, names=others), flat], ["row", "probabilities"])

    others = list(carry)
    given = docs.select("text", F.struct(*[(F.lit(None).cast("string") if c == "text" else F.col(f"`{c}`")).alias(c) for c in carry]).alias("row"))
    kind = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row")).schema["row"].dataType.simpleString()
    return given.mapInArrow(run, f"row {kind}, probabilities array<double>")
