"""Nearest neighbours by inner product over balanced posting lists.

Centroids are fitted on a bounded sample, held in memory by every task and
linked to their own neighbours; a search walks this graph from a few entries
and keeps expanding the closest centroids seen. A vector is posted to the list
of its nearest centroid and, if it lies near a boundary, to those hardly
farther away (``REPLICATE`` times the nearest distance at most). A query reads
the lists up to a certain ratio of its nearest distance, so a query in the middle
of a cluster reads few lists. That ratio is the one at which vectors of the sample
find ``RECALL`` of their neighbours there. Neighbouring lists are laid into groups
of bounded size, one task each, and queries go to the groups of their lists; a
crowded list is dealt over several groups, and a group that very many queries ask
is copied for each ``BLOCK`` of them.

Lists group vectors by distance. Where lengths differ, the nearest vector need not have
the largest inner product, so a further coordinate first brings all vectors to
the length of the longest; for a query, the order by distance is then the order
by inner product.

Equal vectors count as one and keep their ``count + 1`` smallest ids, which is
all that a result can hold of them. Vectors that are null, zero, of another
length than most, or hold null or non-finite numbers take no part. Scores are
double-precision inner products of the original vectors; ties go to the smaller
id. Rows that repeat an id are one row; columns other than the id and the vector
are not read. With no valid vector the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

#: Vectors that centroids and the distance ratio are fitted on, and how many of them a centroid needs.
SAMPLE = 32768
PER_CENTROID = 16
REPLICATE = 1.05
MOST_COPIES = 2
RECALL = 0.96
DEGREE = 16
#: Groups that lists are laid into; more, once they would hold over BLOCK vectors each.
GROUPS = 16
#: Vectors, and queries, that meet in one task.
BLOCK = 50_000


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with a coordinate that brings them to the greatest length."""
    return np.column_stack([x, np.sqrt(np.maximum(longest**2 - (x.astype(float) ** 2).sum(axis=1), 0))])


def aimed(q: np.ndarray, longest: float) -> np.ndarray:
    """Queries scaled to the greatest length, with nothing in the added coordinate."""
    return np.column_stack([q * (longest / np.sqrt((q**2).sum(axis=1)))[:, None], np.zeros(len(q))])


def fit_centroids(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centroids by k-means from evenly spaced starts; an empty cluster keeps its centroid."""
    centroids = sample[np.linspace(0, len(sample) - 1, count).astype(int)].astype(np.float32)
    for _ in range(rounds):
        nearest = np.argmax(sample @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
        size = np.bincount(nearest, minlength=count)
        order = np.argsort(nearest, kind="stable")
        filled = np.flatnonzero(size)
        sums = np.add.reduceat(sample[order], (np.cumsum(size) - size)[filled], axis=0)
        centroids[filled] = sums / size[filled, None]
    return centroids


def neighbour_graph(centroids: np.ndarray, degree: int = DEGREE) -> np.ndarray:
    """For each centroid its nearest others."""
    closeness = centroids @ centroids.T - (centroids**2).sum(axis=1) / 2
    np.fill_diagonal(closeness, -np.inf)
    return np.argsort(-closeness, axis=1)[:, : min(degree, max(1, len(centroids) - 1))]


def graph_search(x: np.ndarray, centroids: np.ndarray, graph: np.ndarray, reach: float, least: float) -> np.ndarray:
    """Distances from each vector to the centroids that the walk meets, others infinite.

    The walk goes on until every centroid within ``reach`` times the nearest
    distance found, or ``least``, has had its neighbours looked at.
    """
    rows = np.arange(len(x))[:, None]
    norms, squares = (x**2).sum(axis=1)[:, None], (centroids**2).sum(axis=1)
    distance = np.full((len(x), len(centroids)), np.inf, dtype=np.float32)
    entries = np.unique(np.linspace(0, len(centroids) - 1, 8).astype(int))
    distance[:, entries] = np.sqrt(np.maximum(norms + squares[entries] - 2 * x @ centroids[entries].T, 0))
    done = np.zeros(distance.shape, dtype=bool)
    while True:
        waiting = np.where(done, np.inf, distance)
        step = min(8, len(centroids))
        nodes = np.argpartition(waiting, step - 1, axis=1)[:, :step]
        useful = (waiting[rows, nodes] < np.inf) & (waiting[rows, nodes] <= np.maximum(distance.min(axis=1), least)[:, None] * reach)
        active = np.flatnonzero(useful.any(axis=1))
        if not len(active):
            return distance
        done[rows[active], nodes[active]] |= useful[active]
        near = graph[nodes[active]].reshape(len(active), -1)
        products = np.einsum("nd,nmd->nm", x[active], centroids[near])
        distance[active[:, None], near] = np.sqrt(np.maximum(norms[active] + squares[near] - 2 * products, 0))


def _lists(x: np.ndarray, centroids: np.ndarray, graph: np.ndarray, usual: float, ratio: float, most: int | None) -> tuple[np.ndarray, np.ndarray]:
    """(vector, list) pairs within the ratio of the nearest distance, at most ``most`` per vector."""
    least = 1e-6 if most else usual  # a query at a centroid reads as many lists as others do
    found = [np.zeros((2, 0), dtype=np.int64)]
    for at in range(0, len(x), 1024):
        distance = graph_search(x[at : at + 1024].astype(np.float32), centroids, graph, ratio, least)
        limit = np.maximum(distance.min(axis=1), least) * ratio
        if most and most < distance.shape[1]:
            limit = np.minimum(limit, np.partition(distance, most - 1, axis=1)[:, most - 1])
        vector, chosen = np.nonzero(distance <= limit[:, None])
        found.append(np.stack([vector + at, chosen]))
    return tuple(np.concatenate(found, axis=1))


def measured_ratio(sample: np.ndarray, longest: float, centroids: np.ndarray, graph: np.ndarray, usual: float, near: int) -> float:
    """The distance ratio at which vectors of the sample find ``RECALL`` of their ``near`` nearest others in it."""
    raised = lifted(sample, longest).astype(np.float32)
    asking = np.unique(np.linspace(0, len(sample) - 1, 512).astype(int))
    queries = aimed(sample[asking], longest).astype(np.float32)
    closeness = queries @ raised.T
    closeness[np.arange(len(asking)), asking] = -np.inf
    found, place = np.unique(np.argpartition(-closeness, near - 1, axis=1)[:, :near], return_inverse=True)
    vector, chosen = _lists(raised[found], centroids, graph, usual, REPLICATE, MOST_COPIES)
    squares = (queries**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1) - 2 * queries @ centroids.T
    distance = np.sqrt(np.maximum(squares, 0))
    ratio = distance / np.maximum(distance.min(axis=1), usual)[:, None]
    first, last = np.searchsorted(vector, np.arange(len(found))), np.searchsorted(vector, np.arange(len(found)), side="right") - 1
    copies = np.stack([chosen[np.minimum(first + copy, last)] for copy in range(MOST_COPIES)])
    least = ratio[np.arange(len(asking))[:, None], copies[:, place.reshape(len(asking), near)]].min(axis=0)
    return float(np.quantile(least, RECALL)) * (1 + 1e-6)


def laid_out(centroids: np.ndarray, sizes: dict[int, int]) -> dict[int, list[int]]:
    """The groups that hold each list: neighbouring lists share one, and a crowded list is dealt over several."""
    total = sum(sizes.values())
    groups = max(GROUPS, -(-total // BLOCK))
    room = -(-total // groups)
    coarse = fit_centroids(centroids, min(groups, len(centroids)))
    region = np.argmax(centroids @ coarse.T - (coarse**2).sum(axis=1) / 2, axis=1)
    pieces, filled = {}, 0
    for number in sorted(sizes, key=lambda i: (region[i], i)):
        pieces[number] = list(range(filled // room, filled // room + -(-sizes[number] // room)))
        filled += sizes[number]
    return pieces


def best_of(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: list[np.ndarray], asks: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """(query, id, score) of the ``count`` best ids for each query among the vectors it ``asks``, itself excluded."""
    take = min((count + 1) * MOST_COPIES, len(vectors))
    rough = np.where(asks, queries @ vectors.T, -np.inf)
    limit = np.partition(rough, len(vectors) - take, axis=1)[:, len(vectors) - take]
    slack = 1e-9 * np.maximum(1, np.abs(np.where(np.isfinite(limit), limit, 0)))
    query, vector = np.nonzero(asks & (rough >= (limit - slack)[:, None]))
    score = (queries[query] * vectors[vector]).sum(axis=1)
    many = np.array([len(i) for i in ids])[vector]
    query, score = np.repeat(query, many), np.repeat(score, many)
    found = np.concatenate([ids[v] for v in vector]) if len(vector) else np.zeros(0, dtype=np.int64)
    other = found != query_ids[query]
    query, score, found = query[other], score[other], found[other]
    order = np.lexsort((found, -score, query))
    query, score, found = query[order], score[order], found[order]
    fresh = np.append(True, (query[1:] != query[:-1]) | (found[1:] != found[:-1]))[: len(query)]
    query, score, found = query[fresh], score[fresh], found[fresh]
    best = np.arange(len(query)) - np.searchsorted(query, query) < count
    return query[best], found[best], score[best]


def nearest(vectors: DataFrame, queries: str, count: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows of each row that the condition ``queries`` selects."""
    spark = vectors.sparkSession
    v = F.col("vector")
    given = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.expr(queries).alias("asks")
    )
    sound = ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    valid = given.where(F.col("id").isNotNull() & v.isNotNull() & sound)
    lengths = valid.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    valid = valid.where(F.size("vector") == lengths["length"])
    among_equals = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    distinct = stored(
        valid.select("id", "vector").distinct().withColumn("place", among_equals).where(F.col("place") <= count + 1).groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")),
        "distinct-vectors",
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest, total = distinct.agg(F.max(length), F.count("*")).first()
    sample = np.array([r["vector"] for r in distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE).collect()])
    raised = lifted(sample, longest).astype(np.float32)
    centroids = fit_centroids(raised, max(1, min(len(sample) // PER_CENTROID, int(4 * total**0.5))))
    graph = neighbour_graph(centroids)
    usual = 1e-6 + float(np.median([graph_search(raised[i : i + 1], centroids, graph, 1.0, 1e-6).min() for i in range(0, len(sample), 1 + len(sample) // 500)]))
    near = max(1, min(len(sample) - 1, round(count * len(sample) / total)))
    prune = measured_ratio(sample, longest, centroids, graph, usual, near) if len(sample) > 1 else 1.0
    shared = spark.sparkContext.broadcast((centroids, graph, usual))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, chosen = _lists(lifted(matrix(batch.column("vector")), longest), *shared.value, REPLICATE, MOST_COPIES)
            yield pa.record_batch([pa.array(chosen, pa.int32()), *batch.select(["vector", "ids"]).take(pa.array(row)).columns], ["list", "vector", "ids"])

    posted = stored(distinct.mapInArrow(post, "list int, vector array<double>, ids array<long>"), "posting-lists")
    sizes = {r["list"]: r["count"] for r in posted.groupBy("list").count().collect()}  # a row for each centroid at most
    pieces = laid_out(centroids, sizes)
    asked = stored(valid.where("asks").select("id", "vector").distinct(), "queries")

    def ask(batches: Iterator[pa.RecordBatch], ratio: float) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, chosen = _lists(aimed(matrix(batch.column("vector")), longest), *shared.value, ratio, None)
            groups = [(r, g, c) for r, c in zip(row.tolist(), chosen.tolist()) for g in pieces.get(c, ())]
            by_group: dict[tuple[int, int], list[int]] = {}
            for r, g, c in groups:
                by_group.setdefault((r, g), []).append(c)
            rows = pa.array([r for r, _ in by_group], pa.int64())
            yield pa.record_batch(
                [pa.array([g for _, g in by_group], pa.int32()), *batch.take(rows).columns, pa.array(list(by_group.values()), pa.list_(pa.int32()))],
                ["group", "id", "vector", "lists"],
            )

    def search(key: tuple, table: pa.Table, wanted: pa.Table) -> pa.Table:
        out = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))]
        if table.num_rows and wanted.num_rows:
            table, wanted = table.combine_chunks(), wanted.combine_chunks()
            x, y = matrix(table.column("vector").combine_chunks()), matrix(wanted.column("vector").combine_chunks())
            ids = [np.array(i) for i in table.column("ids").to_pylist()]
            query_ids, held = wanted.column("id").to_numpy(), table.column("list").to_numpy()
            asks = wanted.column("lists").combine_chunks()
            bounds, wants = asks.offsets.to_numpy(), asks.flatten().to_numpy()
            bounds = bounds - bounds[0]
            order = np.argsort(wants[bounds[:-1]], kind="stable")  # queries that ask the same lists go together
            for at in range(0, len(order), 256):
                some = order[at : at + 256]
                asked_lists = np.zeros((len(some), len(centroids)), dtype=bool)
                for row, q in enumerate(some):
                    asked_lists[row, wants[bounds[q] : bounds[q + 1]]] = True
                rows = np.flatnonzero(asked_lists.any(axis=0)[held])
                if len(rows):
                    q, found, score = best_of(y[some], query_ids[some], x[rows], [ids[r] for r in rows], asked_lists[:, held[rows]], count)
                    out.append((query_ids[some][q], found, score))
        query, found, score = (np.concatenate(c) for c in zip(*out))
        return pa.table({"query_id": query, "vec_id": found, "score": score})

    def found(some: DataFrame, ratio: float) -> DataFrame:
        wanted = stored(some.mapInArrow(lambda batches: ask(batches, ratio), "group int, id long, vector array<double>, lists array<int>"), "asked-groups")
        copies = {r["group"]: -(-r["count"] // BLOCK) for r in wanted.groupBy("group").count().collect()}  # a row a group
        layout = spark.createDataFrame(
            [(int(number), place, len(groups), group, copies[group]) for number, groups in pieces.items() for place, group in enumerate(groups) if group in copies],
            "list int, place int, parts int, group int, copies int",
        )
        part = F.pmod(F.xxhash64("vector"), F.col("parts")) == F.col("place")
        lists = posted.join(F.broadcast(layout), "list").where(part).select(
            "group", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("block"), "list", "vector", "ids"
        )
        many = F.broadcast(layout.select("group", "copies").distinct())
        wanted = wanted.join(many, "group").select("group", F.pmod(F.xxhash64("id"), "copies").cast("int").alias("block"), "id", "vector", "lists")
        pairs = lists.groupBy("group", "block").cogroup(wanted.groupBy("group", "block"))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rows = pairs.applyInArrow(search, "query_id long, vec_id long, score double").distinct()
        return stored(rows.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= count), "neighbours")

    result = found(asked, prune)
    full = result.where(F.col("rank") == min(count, max(1, valid.select("id").distinct().count() - 1))).select("query_id")
    short = asked.join(full, asked["id"] == full["query_id"], "left_anti")
    if short.head(1):  # their lists held too few: read all lists
        more = found(short, float("inf"))
        result = result.join(more.select("query_id").distinct(), "query_id", "left_anti").unionByName(more)
    return result.select("query_id", "rank", "vec_id", "score")
