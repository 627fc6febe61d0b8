"""Secrets in texts, linking the parts of multipart credentials.

Three strong kinds are reported wherever they occur: a value assigned to a
name such as ``password``, an access key id, and a long hexadecimal string.
Weak candidates (a bare identifier, a bare random-looking key, an endpoint)
mean nothing alone, since texts are full of serial numbers and links. They are
joined by overlapping intervals: a bare key is reported when an identifier,
strong or weak, lies within ``reach`` characters of it, a bare identifier when
a key does, and an endpoint when it lies by such a pair.

Null and empty texts hold nothing. Each input row gives one result row, also
when rows or ids repeat; columns other than the id and the text are not read.
Positions are code points; the end is exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.llm.words import Words, flat_words, slices

REACH = 200
STRONG = ("assign", "access", "hex")
NAMES = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
HEX = re.compile(rb"(?<![0-9a-f])[0-9a-f]{16,}")
WEAK = re.compile(
    rb"(?<![A-Za-z0-9+/_=-])(?:(?P<identifier>(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{16,})"
    rb"|(?P<key>(?=[^0-9]{0,40}[0-9]|[A-Za-z+/_-]*[0-9])(?=[^A-Z]{0,40}[A-Z]|[a-z0-9+/_-]*[A-Z])(?=[^a-z]{0,40}[a-z]|[A-Z0-9+/_-]*[a-z])"
    rb"[A-Za-z0-9+/_-]{32,}={0,2}))(?![A-Za-z0-9+/_=-])"
    rb"|(?P<endpoint>https?://[^\x00-\x20\"'<>]+)"
)
Span = tuple[str, int, int]
SPAN = "struct<kind: string, start: long, end: long>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


#: Adds up, over the bytes of a word, its hexadecimal digits, other marks of a credential, and capitals.
_FIELD = 1 << 20
_WEIGHT = np.zeros(256, dtype=np.int64)
_WEIGHT[np.frombuffer(b"0123456789abcdef", dtype=np.uint8)] = 1
_WEIGHT[np.frombuffer(b"0123456789:", dtype=np.uint8)] += _FIELD
_WEIGHT[65:91] += _FIELD * _FIELD


def telling_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """All words, and the positions of those that can hold anything but an assignment: those with
    ``://``, and those of at least 16 bytes with a digit, a colon, 16 capitals or 16 hexadecimal digits."""
    w = flat_words(texts)
    long = np.flatnonzero(w.end - w.start >= 16)
    total = np.concatenate([[0], np.cumsum(_WEIGHT[w.data])])
    sums = total[w.end[long]] - total[w.start[long]]
    telling = (sums % _FIELD >= 16) | (sums // _FIELD % _FIELD >= 1) | (sums // _FIELD // _FIELD >= 16)
    colon = np.flatnonzero(w.data[:-2] == ord(":"))
    colon = colon[(w.data[colon + 1] == ord("/")) & (w.data[colon + 2] == ord("/"))]
    links = np.searchsorted(w.start, colon, side="right") - 1
    return w, np.union1d(long[telling | (w.end[long] - w.start[long] >= _FIELD)], links)


def find_spans(text: bytes, words: list[tuple[int, int]]) -> tuple[list[Span], list[Span]]:
    """Strong and weak (kind, start, end), in bytes; ``words`` are the places that may hold more than assignments."""
    strong = [("hex", *m.span()) for s, e in words for m in HEX.finditer(text, s, e)]
    strong += [("access", *m.span()) for s, e in words for m in ACCESS.finditer(text, s, e) if len(m[0]) >= 18]
    small = text.lower()
    if any(name in small for name in NAMES):
        strong += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    strong.sort(key=lambda s: (s[1], STRONG.index(s[0])))
    weak, at = [], 0
    for found in (m for s, e in words for m in WEAK.finditer(text, s, e)):
        while at < len(strong) and strong[at][2] <= found.start():
            at += 1
        if all(s[1] >= found.end() or s[2] <= found.start() for s in strong[at : at + 3]):
            weak.append((found.lastgroup or "", *found.span()))
    return strong, weak


def code_points(text: bytes, spans: list[Span]) -> list[dict]:
    """The spans counted in code points instead of bytes."""
    if text.isascii():
        return [{"kind": k, "start": s, "end": e} for k, s, e in spans]
    out, at, points = [], 0, 0
    for kind, start, end in spans:
        points += len(text[at:start].decode("utf-8", "ignore"))
        at = start
        out.append({"kind": kind, "start": points, "end": points + len(text[start:end].decode("utf-8", "ignore"))})
    return out


def digest(spans: list[dict]) -> str:
    """SHA-256 of ``kind:start:end`` of all spans, joined by commas."""
    return hashlib.sha256(",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans).encode()).hexdigest()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 40
    for part in slices(batches):
        w, telling = telling_words(part.column("text"))
        bounds = np.searchsorted(telling, w.first)
        strong, weak = [], []
        for i in range(part.num_rows):
            text = w.data[w.offsets[i] : w.offsets[i + 1]].tobytes()
            mine = telling[bounds[i] : bounds[i + 1]]
            spans = zip((w.start[mine] - w.offsets[i]).tolist(), (w.end[mine] - w.offsets[i]).tolist())
            sure, unsure = find_spans(text, list(spans))
            strong.append(code_points(text, sure))
            weak.append(code_points(text, unsure))
        rows = pa.array(range(row, row + part.num_rows), pa.int64())
        row += part.num_rows
        yield pa.record_batch(
            [rows, part.column("doc_id"), part.column("text_hash"), pa.array(strong, _ARROW_SPANS), pa.array(weak, _ARROW_SPANS), pa.array(map(digest, strong), pa.string())],
            ["row", "doc_id", "text_hash", "strong", "weak", "strong_sha256"],
        )


def linked_parts(scanned: DataFrame, reach: int = REACH) -> DataFrame:
    """(row, linked): the weak candidates of each text that have their complement within ``reach`` characters.

    The interval join compares parts that share a cell of ``reach`` characters
    or lie in neighbouring cells, so a text with many parts is not paired whole.
    Parts that share several cells meet in the first of them only.
    """
    parts = scanned.where(F.size("weak") > 0).select("row", F.explode(F.concat("weak", "strong")).alias("part")).select("row", "part.*")
    role = F.when(F.col("kind").isin("identifier", "access"), "identifier").when(F.col("kind") == "endpoint", "endpoint").otherwise("key")
    parts = parts.withColumn("role", role)
    other = parts.select(
        F.col("row").alias("other_row"), F.col("role").alias("other_role"), F.col("start").alias("other_start"), F.col("end").alias("other_end"),
        F.explode(F.sequence(F.expr(f"start div {reach} - 1"), F.expr(f"end div {reach} + 1"))).alias("cell"),
    ).where(F.col("other_role") != "endpoint")
    weak = parts.where(F.col("kind").isin("identifier", "key", "endpoint")).withColumn(
        "weak_cell", F.explode(F.sequence(F.expr(f"start div {reach}"), F.expr(f"end div {reach}")))
    )
    near = weak.join(
        other,
        (F.col("row") == F.col("other_row"))
        & (F.col("weak_cell") == F.col("cell"))
        & (F.col("cell") == F.expr(f"greatest(start div {reach}, other_start div {reach} - 1)"))
        & (F.col("role") != F.col("other_role"))
        & (F.col("other_start") < F.col("end") + reach)
        & (F.col("start") < F.col("other_end") + reach),
    )
    needed = F.when(F.col("role") == "endpoint", 2).otherwise(1)
    return (
        near.groupBy("row", "kind", "role", "start", "end")
        .agg(F.count_distinct("other_role").alias("complements"))
        .where(F.col("complements") >= needed)
        .groupBy("row")
        .agg(F.collect_list(F.struct("kind", "start", "end")).alias("linked"))
    )


def find_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """Per input row: doc_id, a hash of the text, ``strong`` and ``linked`` spans, and the digest of the strong ones."""
    scanned = stored(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
            _scan, f"row long, doc_id long, text_hash long, strong array<{SPAN}>, weak array<{SPAN}>, strong_sha256 string"
        ),
        "secret-parts",
    )
    linked = F.coalesce("linked", F.array().cast(f"array<{SPAN}>"))
    return scanned.join(linked_parts(scanned, reach), "row", "left").withColumn("linked", linked).drop("weak", "row")


def redacted(docs: DataFrame, mark: str = "[secret]", reach: int = REACH) -> DataFrame:
    """The same rows and columns, with every secret in ``text`` replaced by the mark."""
    found = find_secrets(docs, reach).withColumn("spans", F.concat("strong", "linked")).where(F.size("spans") > 0)
    inside = lambda s, o: (o["start"] <= s["start"]) & (o["end"] >= s["end"]) & (o["end"] - o["start"] > s["end"] - s["start"])
    outer = F.filter("spans", lambda s: ~F.exists("spans", lambda o: inside(s, o)))
    last_first = F.sort_array(F.array_distinct(F.transform(outer, lambda s: F.struct(s["start"], s["end"]))), asc=False)
    spans = found.select("doc_id", "text_hash", last_first.alias("spans")).dropDuplicates(["doc_id", "text_hash"])
    cut = F.expr(
        f"""aggregate(spans, named_struct('text', row.text, 'to', bigint(9223372036854775807)), (a, s) -> named_struct(
            'text', concat(substring(a.text, 1, int(s.start)), '{mark}', substring(a.text, int(least(s.end, a.to)) + 1)), 'to', s.start), a -> a.text)"""
    )
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))  # no other column can clash with these
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash"))
    masked = rows.join(spans, same, "left").withColumn("masked", F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(cut))
    return masked.select(*[F.col("masked" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns])
