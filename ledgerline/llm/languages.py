"""Language identification with a string kernel.

Two texts are alike by the n-grams, of one to four letters, that occur in both: their
number over the geometric mean of how many each text has (a blended-spectrum presence
kernel). A Nyström approximation describes every text by its likeness to a few landmark
texts, and one ridge regression per language on that description tells its language from
the rest. Whole batches of texts are scored by matrix products.

Letters are the bytes of UTF-8 text, A-Z in lower case; digits, punctuation and white
space are blanks, and a run of blanks counts as one. N-grams are told apart by a hash of
``BUCKETS`` values.

The models are fitted on at most ``per_language`` different texts of each language, picked
by a hash, and landmarks are spread evenly over the languages. Only their n-grams, one bit
per bucket, reach the driver.

A null text, or one without a letter, is ``und`` with score 0, as is every text where
nothing was labelled. Texts count in full. Each input row gives one result row, also where
rows or ids repeat, and an empty table gives none. Of the other columns only ``lang`` is
read, and only for learning.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.llm.words import mixed, slices, text_bytes

BUCKETS = 1 << 14
LONGEST_GRAM = 4
#: Bytes whose n-grams are held at once.
STRETCH = 1 << 20
PER_LANGUAGE = 500
LANDMARKS = 256
PENALTY = 1e-3
UNKNOWN = "und"

#: Lower-cases A-Z, and turns every other ASCII character that is no letter into a space.
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


def _has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any alphabet."""
    data, offsets = text_bytes(texts)
    plain = np.concatenate([[0], np.cumsum((data < 128) & (_LETTERS[data] != 32))])
    found = plain[offsets[1:]] > plain[offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(c.isalpha() for c in texts[int(i)].as_py() or "")
    return found


def presence(texts: pa.Array) -> np.ndarray:
    """A row for each text telling which buckets its n-grams fall into."""
    data, offsets = text_bytes(texts)
    data = _LETTERS[data]
    blank = data == 32
    kept = np.ones(len(data), dtype=bool)
    kept[1:] = ~(blank[1:] & blank[:-1])
    data, owner = data[kept], np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[kept]
    found = np.zeros((len(texts), BUCKETS), dtype=bool)
    for at in range(0, len(data), STRETCH):  # stretches overlap by the rest of an n-gram
        stretch, text = data[at : at + STRETCH + LONGEST_GRAM - 1].astype(np.uint64), owner[at : at + STRETCH + LONGEST_GRAM - 1]
        gram = np.zeros(len(stretch), dtype=np.uint64)
        for n in range(1, min(LONGEST_GRAM, len(stretch)) + 1):
            gram = (gram[: len(stretch) - n + 1] << np.uint64(8)) | stretch[n - 1 :]
            inside = text[: len(gram)] == text[n - 1 :]
            bucket = (mixed(gram + np.uint64(n << 40)) >> np.uint64(50)).astype(np.int64)
            found.ravel()[(text[: len(gram)].astype(np.int64) * BUCKETS + bucket)[inside]] = True
    return found


def likeness(found: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The kernel of each text with each landmark."""
    sizes = np.sqrt(np.maximum(found.sum(axis=1), 1)[:, None] * np.maximum(landmarks.sum(axis=1), 1))
    return found.astype(np.float32) @ landmarks.T.astype(np.float32) / sizes


@dataclass
class LanguageModel:
    """Landmark texts, and the weight of the likeness to each of them for every language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, found: np.ndarray) -> np.ndarray:
        return likeness(found, self.landmarks) @ self.weights[:-1] + self.weights[-1]


def fit_ridge(found: np.ndarray, language: np.ndarray, count: int, landmarks: np.ndarray) -> np.ndarray:
    """Weights of one-versus-rest ridge regressions in the space that the landmarks span, with a constant."""
    values, vectors = np.linalg.eigh(likeness(landmarks, landmarks).astype(float))
    useful = values > 1e-6 * values[-1]
    project = vectors[:, useful] / np.sqrt(values[useful])
    x = likeness(found, landmarks) @ project
    y = np.equal.outer(language, np.arange(count)).astype(float)
    share = 1 / np.bincount(language, minlength=count)[language]  # every language counts alike
    share = share / share.sum()
    middle, level = share @ x, share @ y
    x, y = x - middle, y - level
    weights = np.linalg.solve((x * share[:, None]).T @ x + PENALTY * np.eye(x.shape[1]) / len(x), (x * share[:, None]).T @ y)
    return np.vstack([project @ weights, level - middle @ weights])


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE, landmarks: int = LANDMARKS) -> LanguageModel | None:
    """Learn from the ``text`` and ``lang`` of the rows where neither is null; None if there is none."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for at in range(0, part.num_rows, 256):
                few = part.slice(at, 256)
                bits = np.packbits(presence(few.column("text")), axis=1)
                yield pa.record_batch([few.column("lang"), few.column("hash"), pa.array([b.tobytes() for b in bits], pa.binary())], ["lang", "hash", "grams"])

    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang", F.xxhash64("text").alias("hash"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    different = usable.groupBy("lang", "hash").agg(F.lit(1).alias("one"))
    chosen = stored(different.withColumn("place", place).where(F.col("place") <= per_language).select("lang", "hash"), "language-sample")
    rows = usable.join(F.broadcast(chosen), ["lang", "hash"]).mapInArrow(read, "lang string, hash long, grams binary")
    held = sorted(rows.groupBy("lang", "hash").agg(F.first("grams").alias("grams")).collect())  # per_language rows each
    if not held:
        return None
    languages = sorted({r["lang"] for r in held})
    language = np.array([languages.index(r["lang"]) for r in held])
    found = np.unpackbits(np.frombuffer(b"".join(r["grams"] for r in held), dtype=np.uint8).reshape(len(held), -1), axis=1).astype(bool)
    turn = np.arange(len(held)) - np.searchsorted(language, language)
    marks = found[np.argsort(turn, kind="stable")[:landmarks]]
    return LanguageModel(languages, marks, fit_ridge(found, language, len(languages), marks))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, ``lang_pred`` and ``score`` (0 to 1) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            for at in range(0, part.num_rows, 256):
                few = part.slice(at, 256)
                known = _has_letter(few.column("text")) & (shared.value is not None)
                names, score = np.full(few.num_rows, UNKNOWN, dtype=object), np.zeros(few.num_rows)
                if known.any():
                    scores = shared.value.scores(presence(few.column("text")))
                    names = np.where(known, np.array(shared.value.languages, dtype=object)[scores.argmax(axis=1)], UNKNOWN)
                    score = np.where(known, np.clip(scores.max(axis=1), 0, 1), 0)
                yield pa.record_batch([few.column("doc_id"), pa.array(names, pa.string()), pa.array(score, pa.float64())], ["doc_id", "lang_pred", "score"])

    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
