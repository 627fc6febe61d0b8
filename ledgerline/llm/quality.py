"""Document quality by weak supervision.

Several rough rules look at measures of a whole text and vote good, bad or
abstain. Expectation-maximisation over the counts of vote patterns estimates
how often each rule votes each way on good and on bad documents; a document is
kept when its posterior probability of being good reaches one half. With R
rules there are at most 3^R patterns, however many documents, so the counts
cover the whole corpus and still fit anywhere.

Null and empty texts have zero words and fail the base test. Repeated rows and
ids give one result row per input row; columns other than the id and the text
are not read. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.llm.words import SPACE, counted, covered, flat_words, mixed, repeated, run_hashes, run_starts, slices, span_hashes

WINDOW = 8
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    w = flat_words(texts)
    docs = len(texts)
    doc_key = mixed(np.arange(1, docs + 1, dtype=np.uint64))

    starts = run_starts(w.first, WINDOW)
    owner = np.searchsorted(w.first, starts, side="right") - 1
    again = repeated(run_hashes(w.hashes(), WINDOW)[starts] ^ doc_key[owner])
    in_repeat = covered(starts[again], WINDOW, len(w.start))

    breaks = np.flatnonzero(w.data == 10)
    line_start = np.unique(np.concatenate([w.offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(w.data)]
    bounds = np.append(line_start, len(w.data))
    line_end = bounds[1:] - (w.data[bounds[1:] - 1] == 10) if len(line_start) else bounds[1:]
    filled = np.diff(np.searchsorted(w.start, bounds)) > 0
    line_start, line_end = line_start[filled], line_end[filled]
    line_doc = np.searchsorted(w.offsets, line_start, side="right") - 1
    distinct = np.unique(span_hashes(w.data, line_start, line_end) ^ doc_key[line_doc], return_index=True)[1]
    n_lines = np.bincount(line_doc, minlength=docs)

    letters = ((w.data & 0xC0) != 0x80) & ~SPACE[w.data]
    return {
        "n_words": w.counts,
        "word_chars": counted(letters, w.offsets),
        "n_symbols": counted(SYMBOLS[w.data], w.offsets),
        "n_dup_lines": n_lines - np.bincount(line_doc[distinct], minlength=docs),
        "n_repeat_words": counted(in_repeat, w.first),
        "n_lines": n_lines,
        "n_capitals": counted((w.data >= 65) & (w.data <= 90), w.offsets),
    }


def measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: words, characters in words, symbols, repeated lines and repeated words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = _measure(part.column("text"))
            yield pa.record_batch(
                [part.column("doc_id"), *(pa.array(found[m], pa.int64()) for m in MEASURES)], ["doc_id", *MEASURES]
            )

    schema = ", ".join(f"{m} long" for m in MEASURES)
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {schema}")


def rules() -> dict[str, tuple[Column, Column]]:
    """For each rule when it votes good and when it votes bad; otherwise it abstains."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return {
        "length": (words >= 50, words < 20),
        "symbols": (F.col("n_symbols") * 50 <= words, F.col("n_symbols") * 10 >= words),
        "repeated_words": (F.col("n_repeat_words") * 20 <= words, F.col("n_repeat_words") * 5 > words),
        "repeated_lines": (F.col("n_dup_lines") * 10 <= F.col("n_lines"), (F.col("n_dup_lines") >= 3) & (F.col("n_dup_lines") * 10 > F.col("n_lines") * 3)),
        "capitals": (F.col("n_capitals") * 100 <= chars * 15, F.col("n_capitals") * 10 >= chars * 4),
        "word_length": ((chars >= words * 3) & (chars <= words * 12), (chars < words * 2) | (chars > words * 20)),
    }


def fit_votes(votes: np.ndarray, weight: np.ndarray, rounds: int = 50, strength: float = 20.0) -> np.ndarray:
    """Posterior probability of a good document for each vote pattern (rows of -1, 0 and 1).

    A rule's accuracy is how often it votes bad on bad and on good documents;
    an abstention says nothing. A bad vote on a good document is held to be
    rare, which keeps the two classes from trading places or settling on some
    other split of the corpus. ``strength`` is the weight, in documents, of the
    prior accuracies; they decide while there are few rows.
    """
    bad, cast = votes == -1, votes != 0
    good = np.where(bad.any(axis=1), 0.05, 0.95)
    for _ in range(rounds):
        share = np.clip((weight @ good + 4) / (weight.sum() + 5), 0.5, 0.99)
        on_bad = ((weight * (1 - good)) @ bad + 0.4 * strength) / ((weight * (1 - good)) @ cast + strength)
        on_good = ((weight * good) @ bad + 0.002 * strength) / ((weight * good) @ cast + strength)
        on_bad, on_good = np.clip(on_bad, 0.1, 0.9), np.clip(on_good, 1e-4, 5e-3)
        odds = np.log(share / (1 - share)) + bad @ np.log(on_good / on_bad)
        odds += (votes == 1) @ np.log((1 - on_good) / (1 - on_bad))
        good = 1 / (1 + np.exp(-odds))
    return good


def quality(docs: DataFrame) -> DataFrame:
    """Per document its measures, ``base_failed``, the posterior ``p_good`` and whether it is ``kept``.

    The base test fails texts of under 20 words and texts of which over 30 in
    100 words lie in repeated windows of eight words.
    """
    votes = [F.when(bad, -1).when(good, 1).otherwise(0) for good, bad in rules().values()]
    pattern = reduce(lambda code, vote: code * 3 + vote + 1, votes, F.lit(0))
    measured = stored(measures(docs).withColumn("pattern", pattern.cast("int")), "quality-measures")
    rows = measured.groupBy("pattern").count().orderBy("pattern").collect()  # at most 3^rules
    codes = np.array([r["pattern"] for r in rows], dtype=np.int64)
    table = codes[:, None] // 3 ** np.arange(len(votes))[::-1] % 3 - 1
    good = fit_votes(table, np.array([r["count"] for r in rows], dtype=float)) if rows else []
    posterior = docs.sparkSession.createDataFrame(
        [(int(c), float(p)) for c, p in zip(codes, good)], "pattern int, p_good double"
    )
    failed = (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
    return (
        measured.join(F.broadcast(posterior), "pattern")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (F.col("p_good") >= 0.5))
        .drop("pattern")
    )
