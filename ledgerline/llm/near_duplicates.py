"""Near-duplicate documents: an n-gram Jaccard join with PartEnum signatures.

A document is its set of five-word shingles (all its words as one shingle if it
has fewer). Two sets link when their Jaccard similarity reaches 0.8. Sets fall
into bands by size, such that linked sets lie in the same or in neighbouring
bands; within a band a similarity of 0.8 bounds the number k of shingles by which two
sets differ. The shingle domain is hashed into (k + 1) / 2 partitions of
``PARTS`` parts each: in some partition two linked sets differ by at most one
shingle, so enumerating its subsets that leave out one part gives them a common
signature. Sets of a few shingles leave out single shingles instead.

Equal sets count as one. Sets that meet in a signature are compared: first each
with one pivot of its group; where the group then spans several components, with
two further pivots of other components; and where it still does, all members of
different components. A sketch with one bit of parity per few
shingles rules out nearly all false meetings, such as texts that share a licence: two sets
differ in at least as many shingles as their sketches in bits. What passes is
compared exactly, by the whole texts. Signatures, links and components stay
distributed, and a large group is compared in parts.

Null and empty texts have no shingles and link with nothing. Rows without an id
get no component and link with nothing; repeated rows are equal sets. Columns
other than the id and the text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.blocks import partitions
from ledgerline.llm.components import components
from ledgerline.llm.tables import stored
from ledgerline.llm.words import LOWER, flat_words, mixed, run_hashes, run_starts, slices

WORDS = 5
PARTS = 2
#: Sets up to this size are partitioned several times over, as few shingles may leave every agreeing part empty.
SMALL, SEEDS = 64, 4
TINY = 7
_DOC_BITS = 12
_DOC = np.uint64(64 - _DOC_BITS)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of up to 4096 texts, sorted by text, and the bounds between texts.

    The high bits of each value number the text, the others hash the shingle.
    """
    w = flat_words(texts, LOWER)
    h = w.hashes()
    starts = run_starts(w.first, WORDS)
    owner = np.searchsorted(w.first, starts, side="right") - 1
    short = np.flatnonzero((w.counts > 0) & (w.counts < WORDS))
    whole = [run_hashes(h[w.first[d] : w.first[d + 1]], int(w.counts[d]))[0] for d in short]
    found = np.concatenate([run_hashes(h, WORDS)[starts], np.array(whole, dtype=np.uint64)])
    owner = np.concatenate([owner, short]).astype(np.uint64)
    keys = np.unique(owner << _DOC | found >> np.uint64(_DOC_BITS))
    return keys, np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << _DOC).tolist() + [len(keys)]


def bands(largest: int) -> np.ndarray:
    """Largest size of each band; linked sets lie at most one band apart."""
    ends = [1]
    while ends[-1] < largest:
        ends.append((ends[-1] + 1) * 5 // 4)
    return np.array([*ends, (ends[-1] + 1) * 5 // 4])


def signatures(keys: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(set, signature) pairs of all sets, each for its own band and as a neighbour of the next."""
    sizes = np.diff(bounds)
    ends = bands(int(sizes.max(initial=1)))
    own = np.searchsorted(ends, sizes)
    element = keys << np.uint64(_DOC_BITS)
    out_set, out = [], []
    for step in (0, 1):
        end = ends[own + step]
        for seed in range(SEEDS):
            sets = np.flatnonzero((sizes > 0) & ((end > TINY) if seed == 0 else (end > TINY) & (end <= SMALL)))
            if not len(sets):
                continue
            where = np.repeat(np.arange(len(sets)), sizes[sets])
            at = np.arange(len(where)) - np.repeat(np.cumsum(sizes[sets]) - sizes[sets], sizes[sets]) + bounds[sets][where]
            value = element[at] if seed == 0 else mixed(element[at] + np.uint64(seed))
            firsts = (end[sets] * 2 // 9 + 2) // 2  # partitions such that one holds at most one difference
            grid = np.concatenate([[0], np.cumsum(firsts * PARTS)])
            cell = grid[where] + ((value >> np.uint64(32)) * (firsts * PARTS).astype(np.uint64)[where] >> np.uint64(32)).astype(np.int64)
            if seed:
                order = np.argsort(cell, kind="stable")
                cell, value = cell[order], value[order]
            edges = np.concatenate([[0], np.cumsum(np.bincount(cell, minlength=grid[-1]))])
            total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mixed(value + np.uint64(1)))])
            part = (total[edges[1:]] - total[edges[:-1]]).reshape(-1, PARTS)
            rest = part.sum(axis=1, dtype=np.uint64)[:, None] - part  # every subset that leaves out one part
            filled = np.diff(edges).reshape(-1, PARTS)
            filled = filled.sum(axis=1)[:, None] > filled
            of = np.repeat(np.arange(len(sets)), firsts)
            place = (np.arange(len(of)) - np.repeat(np.cumsum(firsts) - firsts, firsts)).astype(np.uint64)
            kind = mixed(end[sets][of].astype(np.uint64) << np.uint64(24) ^ np.uint64(seed) << np.uint64(60) ^ place)
            named = mixed(rest ^ kind[:, None]) + np.arange(PARTS, dtype=np.uint64)[None, :]
            out_set.append(np.repeat(sets[of], PARTS)[filled.ravel()])
            out.append(named.ravel()[filled.ravel()])
        for one in np.flatnonzero((sizes > 0) & (end <= TINY)):
            value = mixed(element[bounds[one] : bounds[one + 1]] + np.uint64(1))
            whole = value.sum(dtype=np.uint64)
            left = np.append(whole - value, whole)[len(value) == 1 :]
            out_set.append(np.full(len(left), one))
            out.append(mixed(left ^ np.uint64(end[one])))
    if not out:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return np.concatenate(out_set), np.concatenate(out)


def set_ids(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mixed(keys << np.uint64(_DOC_BITS) ^ np.uint64(0xABCDEF)))])
    return mixed(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def sketch_bits(sizes: np.ndarray) -> np.ndarray:
    """Bits in the sketch of a set: the power of two from its size on, 64 at least."""
    return np.int64(1) << np.ceil(np.log2(np.maximum(sizes, 64))).astype(np.int64)


def sketches(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sketches of all sets, one after the other: for each bit whether an odd number of shingles falls on it."""
    sizes = np.diff(bounds)
    bits = sketch_bits(sizes)
    grid = np.concatenate([[0], np.cumsum(bits)])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = grid[owner] + (keys & (bits[owner] - 1).astype(np.uint64)).astype(np.int64)
    return np.packbits((np.bincount(at, minlength=grid[-1]) & 1).astype(bool), bitorder="little")


def folded(sketch: bytes, length: int) -> np.ndarray:
    """The sketch as it would be with ``length`` bytes."""
    bits = np.frombuffer(sketch, dtype=np.uint64)
    return np.bitwise_xor.reduce(bits.reshape(-1, length // 8), axis=0)


def may_link(a: bytes, b: bytes, size_a: int, size_b: int, percent: int) -> bool:
    """False when the sketches prove that the sets differ in too many shingles."""
    length = min(len(a), len(b))
    apart = int(np.bitwise_count(folded(a, length) ^ folded(b, length)).sum())
    return apart * (100 + percent) <= (100 - percent) * (size_a + size_b)


def _parts(batches: Iterator[pa.RecordBatch], text: str, rows: int) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, text):
        for at in range(0, part.num_rows, rows):
            yield part.slice(at, rows)


def _meetings(docs: DataFrame) -> DataFrame:
    """Two kinds of rows: (doc_id, n_shingles, set_id) of each document, and ``members``, sets that share a signature."""
    buckets = 1 << (2 * partitions(docs) - 1).bit_length()
    shift = np.uint64(65 - buckets.bit_length())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "ids", "counts", "signatures"]
        for number, part in enumerate(_parts(batches, "text", 1 << _DOC_BITS)):
            keys, bounds = shingles(part.column("text"))
            bounds = np.array(bounds)
            ids = set_ids(keys, bounds)
            known = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            doc = part.column("doc_id").fill_null(0).to_numpy()
            rows = np.stack([doc, np.diff(bounds), ids, known.astype(np.int64)])
            yield pa.record_batch(
                [
                    pa.array([-1 - number % buckets], pa.int32()), pa.array([rows.tobytes()]),
                    pa.array([b""]), pa.array([sketches(keys, bounds).tobytes()]),
                ],
                names,
            )
            of, signed = signatures(keys, bounds)
            usable = known[of]
            of, signed = of[usable], signed[usable]
            bucket = (signed >> shift).astype(np.int64)
            order = np.argsort(bucket * len(doc) + of, kind="stable")
            of, signed, bucket = of[order], signed[order], bucket[order]
            new = np.flatnonzero(np.append(True, (np.diff(of) != 0) | (np.diff(bucket) != 0))) if len(of) else np.zeros(0, dtype=np.int64)
            counts = np.diff(np.append(new, len(of))).astype(np.int32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1))
            runs = np.searchsorted(new, cuts)
            used = np.flatnonzero(np.diff(cuts))
            yield pa.record_batch(
                [
                    pa.array(used, pa.int32()),
                    pa.array([ids[of[new[runs[b] : runs[b + 1]]]].tobytes() for b in used], pa.binary()),
                    pa.array([counts[runs[b] : runs[b + 1]].tobytes() for b in used], pa.binary()),
                    pa.array([signed[cuts[b] : cuts[b + 1]].tobytes() for b in used], pa.binary()),
                ],
                names,
            )

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        joined = lambda c, kind: np.frombuffer(b"".join(table.column(c).to_pylist()), dtype=kind)
        none = lambda n, kind: pa.nulls(n, kind)
        if key[0].as_py() < 0:
            doc, size, ids, known = np.concatenate(
                [np.frombuffer(b, dtype=np.int64).reshape(4, -1) for b in table.column("ids").to_pylist()], axis=1
            )
            held = pa.py_buffer(b"".join(table.column("signatures").to_pylist()))
            ends = pa.py_buffer(np.concatenate([[0], np.cumsum(sketch_bits(size) // 8)]).astype(np.int64))
            sketch = pa.Array.from_buffers(pa.large_binary(), len(size), [None, ends, held]).cast(pa.binary())
            columns = [pa.array(doc, mask=known == 0), pa.array(size), pa.array(ids), sketch, none(len(doc), pa.list_(pa.int64()))]
        else:
            signed, ids = joined("signatures", np.uint64), np.repeat(joined("ids", np.int64), joined("counts", np.int32))
            order = np.argsort(signed)
            signed, ids = signed[order], ids[order]
            same = np.append(signed[1:] == signed[:-1], False)
            same[1:] |= same[:-1]
            signed, ids = signed[same], ids[same]
            order = np.lexsort((ids, signed))
            signed, ids = signed[order], ids[order]
            fresh = np.append(True, (signed[1:] != signed[:-1]) | (ids[1:] != ids[:-1]))[: len(ids)]
            signed, ids = signed[fresh], ids[fresh]
            at = np.append(np.flatnonzero(np.append(True, signed[1:] != signed[:-1])[: len(ids)]), len(ids))
            groups = {ids[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist()) if b - a > 1}
            members = [np.frombuffer(g, dtype=np.int64) for g in groups]
            columns = [none(len(members), pa.int64())] * 3 + [none(len(members), pa.binary()), pa.array(members, pa.list_(pa.int64()))]
        return pa.table(columns, ["doc_id", "n_shingles", "set_id", "sketch", "members"])

    signed = docs.select("doc_id", "text").mapInArrow(sign, "bucket int, ids binary, counts binary, signatures binary")
    return signed.groupBy("bucket").applyInArrow(meet, "doc_id long, n_shingles long, set_id long, sketch binary, members array<long>")


def _linked(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, set_a, set_b) of documents whose shingle sets reach the similarity, compared in full."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches, "text_b", 500):
            left, left_bounds = shingles(part.column("text_a"))
            right, right_bounds = shingles(part.column("text_b"))
            left_bounds, right_bounds = np.array(left_bounds), np.array(right_bounds)
            common = np.bincount((np.intersect1d(left, right, assume_unique=True) >> _DOC).astype(np.int64), minlength=part.num_rows)
            union = np.diff(left_bounds) + np.diff(right_bounds) - common
            as_expected = (set_ids(left, left_bounds) == part.column("set_a").to_numpy()) & (
                set_ids(right, right_bounds) == part.column("set_b").to_numpy()
            )
            linked = pa.array((common * 100 >= percent * union) & as_expected)
            yield part.select(["a", "b"]).filter(linked)

    texts = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    first = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
    both = first.join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
    return both.select("a", "b", "set_a", "set_b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (set_a, set_b) that sizes and sketches allow to be linked, with their documents a and b."""

    def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = (batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b", "size_a", "size_b"))
            yield batch.select(["a", "b", "set_a", "set_b"]).filter(pa.array([may_link(*row, percent) for row in zip(*given)], pa.bool_()))

    a, b = (sets.withColumnsRenamed({"set_id": f"set_{s}", "first": s, "size": f"size_{s}", "sketch": f"sketch_{s}"}) for s in "ab")
    fitting = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    return pairs.join(a, "set_a").join(b, "set_b").where(fitting).mapInArrow(test, "a long, b long, set_a long, set_b long")


def _across(members: DataFrame, percent: int, part: int = 2000) -> DataFrame:
    """Plausible pairs (a, b, set_a, set_b) of different components that share a group.

    Rows are (number, high, component, set_id, first, size, sketch). A group of more
    than ``part`` members is cut into parts by a hash, and each two parts meet in a task of their own.
    Smaller groups meet by their largest component: groups that overlap mostly have the same one,
    and a task names a pair once, however many of its groups hold it. Where very many
    rows have one largest component, their groups are dealt to several tasks.
    """

    def compare(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("number")
        number, component, ids, first, size, side = (
            table.column(c).to_numpy() for c in ("number", "component", "set_id", "first", "size", "side")
        )
        held, out = table.column("sketch").to_pylist(), set()
        cuts = np.flatnonzero(np.append(True, number[1:] != number[:-1])).tolist() + [len(number)]
        for low, high in zip(cuts, cuts[1:]):
            if high - low < 2 or (component[low:high] == component[low]).all():
                continue
            length = min(len(s) for s in held[low:high])
            bits = np.stack([folded(s, length) for s in held[low:high]])
            for i in range(high - low - 1):
                rest = slice(low + i + 1, high)
                apart = np.bitwise_count(bits[i + 1 :] ^ bits[i]).sum(axis=1, dtype=np.int64)
                total = size[rest] + size[low + i]
                near = (component[rest] != component[low + i]) & (apart * (100 + percent) <= (100 - percent) * total)
                if key[1].as_py() != key[2].as_py():
                    near &= side[rest] != side[low + i]
                for j in np.flatnonzero(near) + low + i + 1:
                    x, y = sorted((low + i, int(j)), key=lambda r: ids[r])
                    out.add((first[x], first[y], ids[x], ids[y]))
        columns = np.array(sorted(out), dtype=np.int64).reshape(-1, 4).T
        return pa.table([pa.array(c) for c in columns], ["a", "b", "set_a", "set_b"])

    cells = partitions(members) * 4
    groups = members.groupBy("number").agg(F.count("*").alias("rows"), F.first("high").alias("largest"))
    tasks = groups.groupBy("largest").agg(F.ceil(F.sum("rows") / (10 * part)).alias("tasks"))
    place = F.pmod(F.xxhash64("largest", F.pmod(F.xxhash64("number"), F.col("tasks"))), F.lit(cells))
    counted = groups.join(tasks, "largest").select("number", F.ceil(F.col("rows") / part).cast("int").alias("parts"), place.alias("place"))
    side = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    dealt = (
        members.join(counted, "number").withColumn("side", side).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("low", F.least("side", "other")).withColumn("high", F.greatest("side", "other"))
        .withColumn("cell", F.when(F.col("parts") > 1, F.xxhash64("number")).otherwise(F.col("place")))
    )
    return dealt.groupBy("cell", "low", "high").applyInArrow(compare, "a long, b long, set_a long, set_b long").distinct()


def _open_groups(groups: DataFrame, labelled: DataFrame) -> DataFrame:
    """Members (number, set_id, component, high, pivots) of the groups that span several components.

    ``high`` is the largest component of the group, and ``pivots`` holds its middle
    and its last member, with their components.
    """
    members = groups.select("number", F.size("members").alias("size"), F.posexplode("members").alias("place", "set_id"))
    placed = members.join(labelled.select("set_id", "component"), "set_id")
    chosen = F.when(F.col("place").isin(F.col("size") - 1, F.floor(F.col("size") / 2)), F.struct("set_id", "component"))
    span = placed.groupBy("number").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.collect_list(chosen).alias("pivots"))
    return placed.join(span.where("low != high"), "number").select("number", "set_id", "component", "high", "pivots")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per input row: doc_id, n_shingles, and component_id, the smallest doc_id reachable over links."""
    met = stored(_meetings(docs), "shingle-sets")
    rows = met.where("n_shingles IS NOT NULL")
    sets = stored(
        rows.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_id")
        .agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")),
        "distinct-sets",
    )
    groups = met.where("members IS NOT NULL").select("members")

    def linked(pairs: DataFrame) -> DataFrame:
        ordered = pairs.select(F.least("x", "y").alias("set_a"), F.greatest("x", "y").alias("set_b")).distinct()
        return stored(_linked(docs, _plausible(ordered, sets, percent), percent), "links")

    def labelled() -> DataFrame:
        return sets.join(found, sets["first"] == found["id"], "left").withColumn("component", F.coalesce("component", "first")).drop("id")

    found = components(linked(groups.select(F.get("members", F.lit(0)).alias("x"), F.explode("members").alias("y")).where("x != y")))

    large = stored(groups.where(F.size("members") > 2).distinct().withColumn("number", F.monotonically_increasing_id()), "large-groups")
    apart = _open_groups(large, labelled())
    others = F.explode(F.filter("pivots", lambda p: p["component"] != F.col("component")))
    further = linked(apart.select(F.col("set_id").alias("y"), others.alias("pivot")).select("y", F.col("pivot.set_id").alias("x")))
    if further.head(1):
        found = components(found.union(further))

    apart = _open_groups(large, labelled()).drop("pivots")
    across = stored(_across(apart.join(sets, "set_id"), percent), "open-pairs")
    if across.head(1):
        found = components(found.union(_linked(docs, across, percent)))

    joined = rows.select("doc_id", "n_shingles", "set_id").join(labelled().select("set_id", "component"), "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
