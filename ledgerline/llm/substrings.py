"""Duplicate passages, removed by looking up phrases of a fixed number of words.

The corpus is cut into blocks of ascending document ids, and each block is a
reference for the later ones. An index holds, for every phrase of ``length``
words, the first block with that phrase. A word goes when a phrase around it
occurs in an earlier block, or under a smaller id in its own block, so a passage
put together from several references is found as well.

``factors`` report where the phrases found lie: each is a stretch whose phrases
have the same first block. A passage copied whole from one block is split where
part of it also occurs in an earlier one, so they are not the longest matches
that a Lempel-Ziv parser would give.

Only distinct phrases of a block are sent to the index, one hash each, so a
passage in a third of all documents costs one entry per block. Null and empty
texts have no phrases. Rows without an id are neither changed nor used as
references; rows that share an id are not duplicates of each other. Other
columns are handed through in ``rest``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.blocks import in_blocks, partitions
from ledgerline.llm.words import Words, counted, covered, flat_words, run_hashes, run_starts

LENGTH = 13


def _phrases(docs: pa.Table, length: int) -> tuple[pa.Table, Words, np.ndarray, np.ndarray]:
    """The block's rows by ascending id, their words, and where each phrase starts with its hash."""
    docs = docs.sort_by("doc_id")
    words = flat_words(docs.column("text"))
    starts = run_starts(words.first, length)
    return docs, words, starts, run_hashes(words.hashes(), length)[starts]


def _cut_text(w: Words, removed: np.ndarray) -> pa.Array:
    """Each text without the removed words and the white space character after each."""
    gone = np.flatnonzero(removed)
    change = np.zeros(len(w.data) + 2, dtype=np.int8)
    change[w.start[gone]] += 1
    change[np.minimum(w.end[gone] + 1, w.offsets[1:][np.searchsorted(w.first, gone, side="right") - 1])] -= 1
    return _texts(w, np.cumsum(change[:-2], dtype=np.int8) == 0, w.data)


def _texts(w: Words, mask: np.ndarray, data: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(counted(mask, w.offsets))])
    kept = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[mask])]
    return pa.Array.from_buffers(pa.large_string(), len(w.offsets) - 1, kept).cast(pa.string())


def _joined_words(w: Words, removed: np.ndarray) -> pa.Array:
    """Each text's remaining words, joined by one space."""
    keep = np.flatnonzero(~removed)
    owner = np.searchsorted(w.first, keep, side="right")
    inner = np.append(owner[1:] == owner[:-1], False)[: len(keep)]
    stop = w.end[keep] + inner
    change = np.zeros(len(w.data) + 1, dtype=np.int8)
    change[w.start[keep]] += 1
    change[stop] -= 1
    mask = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    data = w.data.copy()
    data[w.end[keep][inner]] = 32
    return _texts(w, mask, data)


def factors(starts: np.ndarray, reference: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches (document, first word, words, reference) of phrases found one after the other in the same reference."""
    if not len(starts):
        return owner, starts, starts, reference
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(starts) != 1) | (np.diff(reference) != 0) | (np.diff(owner) != 0)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(starts)) - 1
    return owner[at], starts[at], starts[last] - starts[at] + length, reference[at]


def remove_repeats(docs: DataFrame, length: int = LENGTH, respace: bool = False) -> DataFrame:
    """Per row: doc_id, ``kept_text``, n_words, n_removed, ``factors`` and ``rest``.

    A word goes when it lies in a phrase of ``length`` words that also occurs
    in a document with a smaller id. White space between the other words stays,
    or becomes one space with ``respace``.
    """
    blocks = in_blocks(docs)
    buckets = 1 << (partitions(docs) - 1).bit_length()
    shift = np.uint64(64 - buckets.bit_length() + 1)

    def index_entries(key: tuple, table: pa.Table) -> pa.Table:
        block = key[0].as_py()
        found = np.unique(_phrases(table, length)[3]) if block >= 0 else np.zeros(0, dtype=np.uint64)
        cuts = np.searchsorted(found >> shift, np.arange(buckets + 1, dtype=np.uint64))
        used = np.flatnonzero(np.diff(cuts))
        phrases = [found[cuts[b] : cuts[b + 1]].tobytes() for b in used]
        return pa.table({"bucket": pa.array(used, pa.int32()), "block": pa.array([block] * len(used), pa.int32()), "phrases": pa.array(phrases, pa.binary())})

    def first_references(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        phrases = [np.frombuffer(p.as_buffer(), dtype=np.uint64) for p in table.column("phrases")]
        sizes = [len(p) for p in phrases]
        block = np.repeat(table.column("block").to_numpy(), sizes)
        merged = np.concatenate(phrases)
        order = np.argsort(merged, kind="stable")
        ordered = merged[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        first = np.empty(len(merged), dtype=np.int32)
        first[order] = block[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        earlier = first < block
        out, at = {"block": [], "bucket": [], "found": [], "reference": []}, 0
        for number, size in zip(table.column("block").to_pylist(), sizes):
            hit = earlier[at : at + size]
            if hit.any():
                out["block"].append(number)
                out["bucket"].append(key[0].as_py())
                out["found"].append(np.packbits(hit).tobytes())
                out["reference"].append(first[at : at + size][hit].tobytes())
            at += size
        types = {"block": pa.int32(), "bucket": pa.int32(), "found": pa.binary(), "reference": pa.binary()}
        return pa.table({c: pa.array(v, types[c]) for c, v in out.items()})

    def parse(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        table, words, starts, phrase = _phrases(table, length)
        own = table.column("block")[0].as_py() if table.num_rows else -1
        if own < 0:
            starts, phrase = starts[:0], phrase[:0]
        distinct, first_at, back = np.unique(phrase, return_index=True, return_inverse=True)
        cuts = np.searchsorted(distinct >> shift, np.arange(buckets + 1, dtype=np.uint64))
        reference = np.full(len(distinct), own, dtype=np.int32)
        for bucket, found, refs in zip(*(answers.column(c) for c in ("bucket", "found", "reference"))):
            low, high = cuts[bucket.as_py()], cuts[bucket.as_py() + 1]
            hit = np.unpackbits(np.frombuffer(found.as_buffer(), dtype=np.uint8), count=high - low).astype(bool)
            reference[low:high][hit] = np.frombuffer(refs.as_buffer(), dtype=np.int32)
        owner = np.searchsorted(words.first, starts, side="right") - 1
        ids = table.column("doc_id").to_numpy()
        known = (reference[back] < own) | (ids[owner[first_at]][back] < ids[owner])
        removed = covered(starts[known], length, len(words.start))
        doc, at, size, ref = factors(starts[known], reference[back][known], owner[known], length)
        bounds = np.searchsorted(doc, np.arange(table.num_rows + 1))
        spans = pa.StructArray.from_arrays(
            [pa.array(at - words.first[doc], pa.int64()), pa.array(size, pa.int64()), pa.array(ref, pa.int32())],
            ["start", "length", "reference"],
        )
        return pa.table(
            {
                "doc_id": table.column("doc_id"),
                "kept_text": (_joined_words if respace else _cut_text)(words, removed),
                "n_words": pa.array(words.counts, pa.int64()),
                "n_removed": pa.array(counted(removed, words.first), pa.int64()),
                "factors": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
                "rest": table.column("rest"),
            }
        )

    entries = blocks.select("block", "doc_id", "text", "rest").groupBy("block").applyInArrow(
        index_entries, "bucket int, block int, phrases binary"
    )
    answers = entries.groupBy("bucket").applyInArrow(first_references, "block int, bucket int, found binary, reference binary")
    rest = blocks.schema["rest"].dataType.simpleString()
    schema = (
        "doc_id long, kept_text string, n_words long, n_removed long, "
        f"factors array<struct<start: long, length: long, reference: int>>, rest {rest}"
    )
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(parse, schema)
