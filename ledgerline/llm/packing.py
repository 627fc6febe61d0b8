"""Packing of documents into training sequences with a controlled mixture.

Each source is a queue of tokens. Deficit round-robin fills one window after
another: in every window each queue earns its share of tokens, hands over the
whole tokens it has earned and carries the fraction to the next window. After
w of W windows a queue of T tokens has handed over floor(w * T / W), so any
task can tell from a document's place in its queue which windows it falls in;
deficits carry over windows and partitions without passing any state. The
target proportions are those of the corpus, the only ones that use every token
once. Windows lie one after the other and are cut into sequences, so only the
last sequence can need padding.

A window is 32 sequences long and holds its sources one after the other, which
keeps documents in long pieces. The proportions hold for each window, not for a
single sequence, which has only a few sources.

Sources that hold under 1/64 of the tokens share one queue. Their documents are
cut into stretches of at most 1/64 of a window, and a stretch comes into the
queue where it lies in its own source, so each of these sources is spread over
all windows as well.

Null texts count as empty and still hold their end id; null sources count as
one source. Repeated rows are packed as
often as they occur. An empty table gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.llm.tokens import END_ID, FILE_OPTIONS, with_ids

SEQUENCE = 2048
WINDOW_SEQUENCES = 32
LEAST_SHARE = 64
#: Turns that are added up together; only a sum for each such stretch meets in one task.
TURNS = 10_000


def served(totals: np.ndarray, windows: int, w: np.ndarray) -> np.ndarray:
    """Tokens each queue has handed over after ``w`` windows: floor(w * total / windows), without overflow."""
    return np.multiply.outer(w, totals // windows) + np.multiply.outer(w, totals % windows) // windows


def place(queue: np.ndarray, start: np.ndarray, length: np.ndarray, totals: np.ndarray, windows: int, size: int):
    """Cut documents at windows and sequences: (document, start in it, length, place among all tokens) of each piece."""

    def window_of(at: np.ndarray, q: np.ndarray) -> np.ndarray:
        w = np.clip((at / totals[q] * windows).astype(np.int64), 0, windows - 1)
        for _ in range(3):  # mend the rounding of the quotient
            low = w * (totals[q] // windows) + w * (totals[q] % windows) // windows
            high = (w + 1) * (totals[q] // windows) + (w + 1) * (totals[q] % windows) // windows
            w = w - (at < low) + (at >= high)
        return w

    first, last = window_of(start, queue), window_of(start + length - 1, queue)
    doc = np.repeat(np.arange(len(start)), last - first + 1)
    w = np.arange(len(doc)) - np.repeat(np.cumsum(last - first + 1) - (last - first + 1), last - first + 1) + first[doc]
    known, back = np.unique(w, return_inverse=True)
    before, after = served(totals, windows, known), served(totals, windows, known + 1)
    share = after - before
    base = before.sum(axis=1)[:, None] + np.cumsum(share, axis=1) - share - before
    q = queue[doc]
    low = np.maximum(start[doc], before[back, q])
    high = np.minimum(start[doc] + length[doc], after[back, q])
    doc, low, high, shift = (x[high > low] for x in (doc, low, high, base[back, q]))

    at, to = low + shift, high + shift
    cuts = (to - 1) // size - at // size + 1
    piece = np.repeat(np.arange(len(doc)), cuts)
    sequence = np.arange(len(piece)) - np.repeat(np.cumsum(cuts) - cuts, cuts) + (at // size)[piece]
    begin, end = np.maximum(at[piece], sequence * size), np.minimum(to[piece], (sequence + 1) * size)
    return doc[piece], begin - shift[piece] - start[doc[piece]], end - begin, begin


def _spread(placed: DataFrame, windows: int, most: int) -> DataFrame:
    """Order the shared queue by the place of each stretch of ``most`` tokens in its own source.

    The queue takes as many turns as there are windows, and each source hands
    over its part of every turn. Stretches of one source and block that fall in
    the same turn follow each other, so they all move by the same distance and
    only these distances are put in order, not the documents.
    """
    shared = F.col("q") == 0
    cuts = F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(most).cast("long"))).otherwise(F.array("skipped"))
    length = F.when(shared, F.least(F.lit(most), F.col("doc_tokens") - F.col("skipped"))).otherwise(F.col("doc_tokens"))
    # a source of a single stretch has its turn anywhere, so such sources do not all meet in the middle
    point = F.col("start") + F.col("n_tokens") * F.pmod(F.xxhash64("queue"), F.lit(1024)) / 1024
    turn = F.least(F.floor(point / F.col("source_tokens") * windows), F.lit(windows - 1))
    placed = (
        placed.withColumn("skipped", F.explode(cuts))
        .withColumn("n_tokens", length)
        .withColumn("start", F.col("start") + F.col("skipped"))
        .withColumn("ids", F.when(F.col("n_tokens") == F.col("doc_tokens"), F.col("ids")).otherwise(F.slice("ids", F.col("skipped").cast("int") + 1, F.col("n_tokens").cast("int"))))
        .withColumn("turn", F.when(shared, turn).otherwise(-1))
    )
    runs = placed.where(shared).groupBy("turn", "queue", "block").agg(F.min("start").alias("first"), F.sum("n_tokens").alias("tokens"))
    earlier = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turns = runs.groupBy("turn", F.floor(F.col("turn") / TURNS).alias("stretch")).agg(F.sum("tokens").alias("tokens"))
    stretches = turns.groupBy("stretch").agg(F.sum("tokens").alias("tokens")).select("stretch", earlier(Window.orderBy("stretch")).alias("before_stretch"))
    turns = turns.withColumn("in_stretch", earlier(Window.partitionBy("stretch").orderBy("turn"))).join(stretches, "stretch")
    turns = turns.select("turn", (F.col("before_stretch") + F.col("in_stretch")).alias("before_turn"))
    moves = (
        runs.withColumn("in_turn", earlier(Window.partitionBy("turn").orderBy("queue", "block")))
        .join(turns, "turn")
        .select("turn", "queue", "block", (F.col("before_turn") + F.col("in_turn") - F.col("first")).alias("move"))
    )
    return placed.join(moves, ["turn", "queue", "block"], "left").withColumn("start", F.col("start") + F.coalesce("move", F.lit(0)))


def pack(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Pieces of all documents: their ids (little-endian, four bytes each), and their place in a sequence."""
    tokens = stored(with_ids(docs, tokenizer_file, "source", end_id), "packing-tokens", **FILE_OPTIONS)
    blocks = tokens.groupBy("queue", "block").agg(F.sum("n_tokens").alias("tokens")).persist()
    total = blocks.agg(F.sum("tokens")).first()[0] or 0
    large = (  # at most LEAST_SHARE rows
        blocks.groupBy("queue").agg(F.sum("tokens").alias("tokens")).where(F.col("tokens") * LEAST_SHARE >= total).orderBy("queue").collect()
    )
    totals = np.array([total - sum(r["tokens"] for r in large)] + [r["tokens"] for r in large], dtype=np.int64)
    number = {r["queue"]: i for i, r in enumerate(large, 1)}
    windows = max(1, total // (sequence * WINDOW_SEQUENCES))
    numbers = docs.sparkSession.createDataFrame(list(number.items()), "queue string, q int")
    source = Window.partitionBy("queue")
    before = F.sum("tokens").over(source.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.join(F.broadcast(numbers), "queue", "left").select(
        "queue", "block", F.coalesce("q", F.lit(0)).alias("q"), F.coalesce(before, F.lit(0)).alias("before"), F.sum("tokens").over(source).alias("source_tokens")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                q, start, length, skipped, whole = (
                    part.column(c).to_numpy(zero_copy_only=False) for c in ("q", "start", "n_tokens", "skipped", "doc_tokens")
                )
                doc, begin, size, place_at = place(q, start, length, totals, windows, sequence)
                ids = part.column("ids")
                flat = ids.flatten().to_numpy().astype("<i4", copy=False).view(np.uint8)
                offset = np.concatenate([[0], np.cumsum(length)])[doc] + begin
                # pieces of one document lie in order and leave nothing out, so the bytes need no copying
                order_ = np.argsort(offset, kind="stable")
                doc, begin, size, place_at = doc[order_], begin[order_], size[order_], place_at[order_]
                bounds = np.concatenate([[0], np.cumsum(size * 4)])
                held = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(size), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(flat)]
                )
                yield pa.record_batch(
                    [
                        part.column("doc_id").take(pa.array(doc)), pa.array(begin + skipped[doc]), pa.array(size), pa.array(whole[doc]),
                        pa.array(place_at // sequence), pa.array(place_at % sequence), held.cast(pa.binary()),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
                )

    placed = tokens.join(starts, ["queue", "block"]).withColumn("start", F.col("before") + F.col("start_in_block"))
    placed = placed.withColumns({"skipped": F.lit(0).cast("long"), "doc_tokens": F.col("n_tokens")})
    if totals[0]:
        placed = _spread(placed, int(windows), max(1, sequence * WINDOW_SEQUENCES // LEAST_SHARE))
    return placed.select("doc_id", "q", "start", "n_tokens", "ids", "skipped", "doc_tokens").mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
