"""Token ids of whole texts, and files of them in document order.

Made-up or not, words repeat: a text's ids are looked up word by word, and the
tokenizer only sees words a worker has not met before. This gives exactly the
ids of the whole text for tokenizers that drop white space and split at it.

Files hold one row per document: its ids as a dictionary-encoded list column,
and delta-encoded metadata. Small row groups and page indexes let a reader
fetch the ids or just the counts of a range of documents.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.llm.words import flat_words, slices

END_ID = 1
#: New words given to the tokenizer at once; bounds the memory of its answers.
AT_ONCE = 8192
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.row.count.limit": "1000",
}

#: Words of these characters have no other normal form, so lower-casing and splitting them is plain.
PLAIN = re.compile("[!-~À-ÖØ-öø-ÿ]+")
PIECE = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")


class SpanIds:
    """Remembers the ids of short spans of text, so that each distinct one is encoded once."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.at = np.zeros(1, dtype=np.int64)
        self.pool = np.zeros(0, dtype=np.int32)

    def ids(self, hashes: np.ndarray, text_of: Callable[[np.ndarray], list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all spans one after the other, and the offsets between spans; ``text_of`` gives spans by position."""
        if len(self.known) > self.most:
            self._forget()
        code = pc.index_in(pa.array(hashes), value_set=pa.array(self.known)).fill_null(-1).to_numpy(zero_copy_only=False)
        missing = np.flatnonzero(code < 0)
        if len(missing):
            new, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            ids, lengths = self.encode(text_of(missing[first]))
            code = code.copy()
            code[missing] = back + len(self.known)
            self.known = np.concatenate([self.known, new])
            self.at = np.concatenate([self.at, self.at[-1] + np.cumsum(lengths, dtype=np.int64)])
            self.pool = np.concatenate([self.pool, ids])
        length = np.diff(self.at)[code]
        bounds = np.concatenate([[0], np.cumsum(length)])
        return self.pool[np.repeat(self.at[code] - bounds[:-1], length) + np.arange(bounds[-1])], bounds


class WordTokenizer:
    """A lower-casing, white-space-dropping tokenizer that only encodes words it has not met."""

    def __init__(self, described: str, most_pieces: int = 250_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.whole = Tokenizer.from_str(described)
        self.model = self.whole.model
        # the character that stands for each byte, as the tokenizer's own byte-level step has it
        shown = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.letters = {b: chr(b) for b in range(33, 127)} | {
            b: shown(chr(c))[0][0][-1] for c in range(0xC0, 0x100) for b in [chr(c).encode()[-1]]
        } | {0xC3: shown("\u00e9")[0][0][0]}
        self.most_pieces, self.pieces = most_pieces, {}
        self.words = SpanIds(self._word_ids)

    def _word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self._some_word_ids(words[i : i + AT_ONCE]) for i in range(0, len(words), AT_ONCE)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _some_word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        split = [PIECE.findall(w.lower()) if PLAIN.fullmatch(w) and "<|" not in w else None for w in words]
        if len(self.pieces) > self.most_pieces:
            self.pieces = {}
        new = list({p for parts in split if parts for p in parts if p not in self.pieces})
        for piece in new:
            spelled = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
            self.pieces[piece] = array("i", [t.id for t in self.model.tokenize(spelled)]).tobytes()
        odd = [w for w, parts in zip(words, split) if parts is None]
        odd_ids = iter(self.whole.encode_batch_fast(odd, add_special_tokens=False))
        whole = (np.array(found.ids, dtype=np.int32).tobytes() for found in odd_ids)
        ids = [next(whole) if parts is None else b"".join([self.pieces[p] for p in parts]) for parts in split]
        return np.frombuffer(b"".join(ids), dtype=np.int32), np.array([len(i) // 4 for i in ids])

    def encode(self, texts: pa.Array, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, each followed by ``end_id``, and the offsets between texts."""
        w = flat_words(texts)
        found, bounds = self.words.ids(
            w.hashes(), lambda at: [w.data[s:e].tobytes().decode() for s, e in zip(w.start[at].tolist(), w.end[at].tolist())]
        )
        ends = bounds[w.first[1:]]
        return np.insert(found, ends, end_id), np.concatenate([[0], ends + np.arange(1, len(texts) + 1)])


_workers: dict[str, WordTokenizer] = {}


def with_ids(docs: DataFrame, tokenizer_file: str, queue: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Token ids of every document, ended by ``end_id``.

    ``block`` numbers the tasks in order, and ``start_in_block`` counts the ids
    before the document in its task (of the same ``queue`` if one is named).
    Null texts count as empty; null queues count as the queue ''.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        described = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(described)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _workers.setdefault(tokenizer_file, None) or WordTokenizer(shared.value)
        _workers[tokenizer_file] = tokenizer
        block, before = TaskContext.get().partitionId(), {}
        for part in slices(batches):
            ids, offsets = tokenizer.encode(part.column("text"), end_id)
            counts = np.diff(offsets)
            start = np.zeros(len(counts), dtype=np.int64)
            names = np.array(part.column("queue").to_pylist(), dtype=object)
            for name in set(names.tolist()):
                rows = np.flatnonzero(names == name)
                total = before.get(name, 0) + np.cumsum(counts[rows])
                start[rows] = total - counts[rows]
                before[name] = int(total[-1])
            yield pa.record_batch(
                [
                    pa.array(np.full(len(counts), block, dtype=np.int32)),
                    part.column("doc_id"),
                    part.column("queue"),
                    pa.array(start),
                    pa.array(counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                ],
                ["block", "doc_id", "queue", "start_in_block", "n_tokens", "ids"],
            )

    name = F.coalesce(F.col(queue).cast("string"), F.lit("")) if queue else F.lit("")
    schema = "block int, doc_id long, queue string, start_in_block long, n_tokens long, ids array<int>"
    return docs.select("doc_id", "text", name.alias("queue")).mapInArrow(run, schema)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of all documents to files in ascending doc_id order and return the stored rows."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(with_ids(ordered, tokenizer_file, end_id=end_id), "token-files", **FILE_OPTIONS)


def with_starts(files: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids of all documents before each one, over all files.

    Only one total per file is put in order; the rest was counted while writing.
    """
    before = F.sum("tokens").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = files.groupBy("block").agg(F.sum("n_tokens").alias("tokens"))
    offsets = blocks.select("block", F.coalesce(before, F.lit(0)).alias("before"))
    return files.join(offsets, "block").withColumn("start", F.col("before") + F.col("start_in_block")).drop("before", "queue")
