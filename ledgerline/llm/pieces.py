"""SentencePiece encoding and decoding with byte-pair-encoding models, by suffix arrays.

A batch's distinct spans (spaces and the word after them) are concatenated and
their suffixes sorted. A binary search for every vocabulary piece at once gives
the range of suffixes that start with it, hence all places where it occurs.
These occurrences are edges between places in the text; sorted by position,
they are relaxed: in every span the best-scored edge that joins exactly two
current symbols, leftmost among equals, merges them, until no edge fits.
Characters without a piece fall back to bytes.

This gives the ids of the library for models without normalisation rules, with
a leading space and byte fallback. Null and empty texts have no ids and decode
to an empty text. Repeated rows are encoded each; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerline.llm.tokens import SpanIds
from ledgerline.llm.words import flat_words, slices, span_hashes

SPACE_MARK = "▁"
LONGEST = 16
#: Characters whose suffixes are sorted at once; bounds a task's memory.
PART = 1 << 20
_BLANK = np.arange(256) == 32
_FIRST = np.uint64(0x5DEECE66D)


@dataclass
class Vocabulary:
    """Pieces by id with their scores; control pieces are empty strings, ``byte_ids`` has the id of each byte."""

    pieces: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
        pieces = [model.id_to_piece(i) if keep else "" for i, keep in zip(ids, plain)]
        by_byte = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], dtype=np.int32)
        return cls(pieces, np.array([model.get_score(i) for i in ids]), by_byte)


def _ragged(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges [low, high), and the number of the range of each."""
    size = high - low
    owner = np.repeat(np.arange(len(low)), size)
    return np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + low[owner], owner


def _fours(ranks: np.ndarray) -> list[np.ndarray]:
    """The next LONGEST characters from each position, four to a number."""
    r = np.concatenate([ranks, np.zeros(LONGEST, dtype=np.uint64)])
    four = (r[:-3] << np.uint64(48)) | (r[1:-2] << np.uint64(32)) | (r[2:-1] << np.uint64(16)) | r[3:]
    return [four[i : i + len(ranks)] for i in range(0, LONGEST, 4)]


class PieceEncoder:
    """Encodes spans of text with a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.byte_ids = vocabulary.byte_ids
        ids = np.array([i for i, p in enumerate(vocabulary.pieces) if p and len(p) <= LONGEST])
        pieces = [vocabulary.pieces[i] for i in ids]
        self.alphabet = np.unique(np.frombuffer("".join(pieces).encode("utf-32-le"), dtype=np.uint32))
        self.single = np.full(len(self.alphabet), -1, dtype=np.int32)
        length = np.array([len(p) for p in pieces])
        for i in np.flatnonzero(length == 1):
            self.single[np.searchsorted(self.alphabet, ord(pieces[i]))] = ids[i]
        long = np.flatnonzero(length > 1)
        self.ids, self.length = ids[long].astype(np.int32), length[long]
        self.rank = np.unique(-vocabulary.scores[self.ids], return_inverse=True)[1].astype(np.int64)
        low = np.zeros((len(long), LONGEST), dtype=np.uint64)
        for row, i in enumerate(long):
            low[row, : length[i]] = np.searchsorted(self.alphabet, np.frombuffer(pieces[i].encode("utf-32-le"), dtype=np.uint32)) + 1
        high = np.where(np.arange(LONGEST) < self.length[:, None], low, np.uint64(0xFFFF))
        self.low, self.high = ([_fours(k.ravel())[j][::LONGEST] for j in range(4)] for k in (low, high))
        self.spans = SpanIds(self.encode_spans)

    def _occurrences(self, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position, piece) of every occurrence of every piece of two characters or more."""
        keys = _fours(ranks)
        suffixes = np.lexsort(keys[::-1])

        def search(wanted: list[np.ndarray], beyond: bool) -> np.ndarray:
            low, high = np.zeros(len(self.ids), dtype=np.int64), np.full(len(self.ids), len(ranks))
            while (low < high).any():
                middle = (low + high) // 2
                at = suffixes[np.minimum(middle, len(ranks) - 1)]
                less, equal = np.zeros(len(at), dtype=bool), np.ones(len(at), dtype=bool)
                for key, want in zip(keys, wanted):
                    less |= equal & (key[at] < want)
                    equal &= key[at] == want
                right = (less | equal if beyond else less) & (low < high)
                low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
            return low

        at, piece = _ragged(search(self.low, False), search(self.high, True))
        return suffixes[at], piece

    def _part(self, spans: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = np.frombuffer("".join(spans).encode("utf-32-le"), dtype=np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in spans])])
        known = np.minimum(np.searchsorted(self.alphabet, text), len(self.alphabet) - 1)
        in_alphabet = self.alphabet[known] == text
        token = np.where(in_alphabet, self.single[known], -1)
        owner = np.repeat(np.arange(len(spans)), np.diff(bounds))

        start, piece = self._occurrences(np.where(in_alphabet, known + 1, len(self.alphabet) + 1).astype(np.uint64))
        order = np.argsort(start, kind="stable")
        start, piece = start[order], piece[order]
        end = start + self.length[piece]
        inside = end <= bounds[owner[start] + 1]
        start, end, piece = start[inside], end[inside], piece[inside]
        border = np.ones(len(text) + 1, dtype=bool)
        while len(start):
            count = np.cumsum(border)
            inner = count[end - 1] - count[start]
            alive = border[start] & border[end] & (inner > 0)
            start, end, piece, inner = start[alive], end[alive], piece[alive], inner[alive]
            fits = inner == 1
            span = owner[start]
            open_ = np.zeros(len(spans), dtype=bool)
            open_[span[fits]] = True
            going = open_[span]
            start, end, piece, fits, span = start[going], end[going], piece[going], fits[going], span[going]
            if not len(start):
                break
            key = np.where(fits, self.rank[piece] << 32 | start, np.iinfo(np.int64).max)
            heads = np.flatnonzero(np.append(True, span[1:] != span[:-1]))
            best = np.minimum.reduceat(key, heads)
            chosen = np.flatnonzero(key == np.repeat(best, np.diff(np.append(heads, len(key)))))
            token[start[chosen]] = self.ids[piece[chosen]]
            border[np.flatnonzero(border)[count[start[chosen]]]] = False

        at = np.flatnonzero(border[:-1])
        ids, point = token[at], text[at].astype(np.int64)
        width = np.where(ids >= 0, 1, 1 + (point >= 0x80) + (point >= 0x800) + (point >= 0x10000))
        place, of = _ragged(np.zeros(len(at), dtype=np.int64), width)
        bits = point[of] >> (6 * (width[of] - 1 - place))
        byte = np.where(place > 0, bits & 0x3F | 0x80, bits | np.array([0, 0, 0xC0, 0xE0, 0xF0])[width[of]])
        out = np.where(ids[of] >= 0, ids[of], self.byte_ids[byte & 0xFF]).astype(np.int32)
        return out, np.bincount(owner[at[of]], minlength=len(spans))

    def encode_spans(self, spans: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the spans, whose spaces are already marks, one after the other, and the number of each span."""
        sizes = np.cumsum([len(s) for s in spans]) // PART
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(spans)]
        found = [self._part(spans[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the offsets between texts."""
        w = flat_words(pc.replace_substring(texts, SPACE_MARK, " "), space=_BLANK)
        docs = len(w.offsets) - 1
        start = np.append(0, w.end[:-1])[: len(w.end)]
        filled = np.flatnonzero(w.counts > 0)
        start[w.first[filled]] = w.offsets[filled]
        last = w.offsets[:-1].copy()
        last[filled] = w.end[w.first[filled + 1] - 1]
        trailing = np.flatnonzero(last < w.offsets[1:])
        start = np.insert(start, w.first[trailing + 1], last[trailing])
        end = np.insert(w.end, w.first[trailing + 1], w.offsets[trailing + 1])
        first = w.first + np.concatenate([[0], np.cumsum(np.bincount(trailing, minlength=docs))])
        leads = np.zeros(len(start), dtype=bool)
        leads[first[:-1][np.diff(first) > 0]] = True

        def text_of(at: np.ndarray) -> list[str]:
            spans = zip(start[at].tolist(), end[at].tolist(), leads[at].tolist())
            return [(" " * lead + w.data[s:e].tobytes().decode()).replace(" ", SPACE_MARK) for s, e, lead in spans]

        ids, bounds = self.spans.ids(span_hashes(w.data, start, end) ^ leads * _FIRST, text_of)
        return ids, bounds[first]


_workers: dict[str, PieceEncoder] = {}


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Per input row: doc_id and ``ids``, the pieces of the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _workers.get(model_file) or _workers.setdefault(model_file, PieceEncoder(shared.value))
        for part in slices(batches):
            ids, bounds = encoder.encode(part.column("text"))
            held = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.record_batch([part.column("doc_id"), held], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``text``: the ids' pieces joined, without the leading space; broken byte sequences become U+FFFD."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        spelled = [p.replace(SPACE_MARK, " ").encode() for p in vocabulary.pieces]
        for byte, i in enumerate(vocabulary.byte_ids):
            spelled[i] = bytes([byte])
        pool = np.frombuffer(b"".join(spelled), dtype=np.uint8)
        at = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                part = batch.slice(row, 1000)
                ids = part.column("ids").flatten().to_numpy()
                counts = pc.list_value_length(part.column("ids")).fill_null(0).to_numpy(zero_copy_only=False)
                place, owner = _ragged(at[ids], at[ids + 1])
                sizes = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(ids)))])
                bounds = sizes[np.concatenate([[0], np.cumsum(counts)])].tolist()
                data = pool[place].tobytes()
                texts = [data[a + (data[a : a + 1] == b" ") : b].decode(errors="replace") if b > a else "" for a, b in zip(bounds, bounds[1:])]
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
