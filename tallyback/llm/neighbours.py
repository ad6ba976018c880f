"""Nearest vectors by cosine over an inverted multi-index.

Each half of a vector is assigned to the nearest centroid of its own codebook, and the pair
of centroids is the vector's cell. A query visits cells by the sum of its two halves'
distances to the centroids until they hold enough vectors, and what they hold is ranked by
exact cosine.

How many are enough depends on the data: vectors without clusters, such as random directions,
have neighbours hardly nearer than the rest. So some vectors of a sample are searched for in
full, and queries visit as many as it took to reach the wanted part of their nearest.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyback.sources.store import stored

CENTROIDS = 64
TRAINING_ROWS = 10_000
TRIAL_QUERIES = 500
ROUNDS = 10
RECALL = 0.95
ENTRIES_IN_BLOCK, QUERIES_IN_BLOCK = 2_048, 256
#: More than two ways of summing up a cosine can differ.
ROUNDING = 1e-9


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite numbers, not all zero, of the most common length."""
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull()).where(~bad & F.exists("vector", lambda x: x != 0))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common["n"] if common else 0))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, less each point's own length."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Centroids by k-means, from a fixed start."""
    points = np.unique(points, axis=0)
    centroids = points[np.random.default_rng(0).permutation(len(points))[:size]]
    for _ in range(ROUNDS):
        nearest = distances(points, centroids).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def halves(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    middle = (vectors.shape[1] + 1) // 2
    return vectors[:, :middle], vectors[:, middle:]


def cells(batches: Iterable[pa.RecordBatch], books: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Each vector with the numbers of its two nearest centroids."""
    for batch in batches:
        if batch.num_rows:
            parts = [distances(p, b).argmin(axis=1).astype(np.int32) for p, b in zip(halves(unit(matrix(batch["vector"]))), books, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, parts)], [*batch.schema.names, "first", "second"])


def visited(near: np.ndarray, near2: np.ndarray, filled: np.ndarray, wanted: int) -> list[tuple[int, int]]:
    """Pairs of centroids by summed distance until their cells hold `wanted` vectors.

    The heap has, for each first centroid reached, its nearest second centroid not yet taken.
    """
    order, order2 = np.argsort(near, kind="stable"), np.argsort(near2, kind="stable")
    heap, held, out = [(near[order[0]] + near2[order2[0]], 0, 0)], 0, []
    while heap and held < wanted:
        _, a, b = heapq.heappop(heap)
        first, second = int(order[a]), int(order2[b])
        if filled[first, second]:
            out.append((first, second))
            held += filled[first, second]
        if b + 1 < len(order2):
            heapq.heappush(heap, (near[order[a]] + near2[order2[b + 1]], a, b + 1))
        if b == 0 and a + 1 < len(order):
            heapq.heappush(heap, (near[order[a + 1]] + near2[order2[0]], a + 1, 0))
    return out


def enough(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], filled: np.ndarray, count: int, recall: float) -> int:
    """How many vectors queries must visit to find the part `recall` of their `count` nearest.

    Measured on the first vectors of the sample, among the whole sample. Where there are more
    vectors than that, the nearest are nearer and are reached sooner.
    """
    vectors, count = unit(sample), min(count, len(sample) - 1)
    asked = vectors[:TRIAL_QUERIES]
    scores = asked @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    nearest_of = np.argsort(-scores, axis=1)[:, :count]
    apart = [distances(p, b) for p, b in zip(halves(vectors), books, strict=True)]
    first, second = (d.argmin(axis=1) for d in apart)
    needed = []
    for k, found in enumerate(nearest_of):
        sums = apart[0][k][:, None] + apart[1][k]
        needed += [filled[sums < sums[first[n], second[n]]].sum() + 1 for n in found]
    return max(count + 1, int(np.quantile(needed, recall, method="higher")) if needed else 0)


def routes(batches: Iterable[pa.RecordBatch], books: tuple[np.ndarray, np.ndarray], filled: np.ndarray, wanted: int) -> Iterator[pa.RecordBatch]:
    """A row for each query and first centroid, with the second centroids to visit there."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = matrix(batch["vector"])
        near, near2 = (distances(p, b) for p, b in zip(halves(unit(vectors)), books, strict=True))
        rows = []
        for k, entry in enumerate(batch["entry"].to_pylist()):
            by_first: dict[int, list[int]] = {}
            for first, second in visited(near[k], near2[k], filled, wanted):
                by_first.setdefault(first, []).append(second)
            rows += [{"entry": entry, "vector": vectors[k], "first": a, "seconds": b} for a, b in by_first.items()]
        schema = pa.schema([("entry", pa.int64()), ("vector", pa.list_(pa.float64())), ("first", pa.int32()), ("seconds", pa.list_(pa.int32()))])
        yield pa.RecordBatch.from_pylist(rows, schema)


def ranked(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """For each query of a block, its `count` nearest among the entries in the cells it visits.

    Entries as near as the last one stay too, so that ties can be settled later. One product of
    all queries and entries finds them. Its last digits depend on the block, so they are scored anew.
    """
    for batch in batches:
        for entries, queries in zip(batch["entries"], batch["queries"], strict=True):
            entries, queries = entries.values, queries.values
            vectors, asked = matrix(entries.field("vector")), matrix(queries.field("vector"))
            lengths, asked_lengths = (np.sqrt(np.einsum("ij,ij->i", v, v)) for v in (vectors, asked))
            visits, seconds = np.zeros((len(asked), CENTROIDS), bool), queries.field("seconds")
            visits[np.repeat(np.arange(len(asked)), seconds.value_lengths()), seconds.flatten()] = True
            near = np.where(visits[:, entries.field("second")], asked @ vectors.T / lengths / asked_lengths[:, None], -np.inf)
            least = np.partition(near, -count, axis=1)[:, -count, None] if len(vectors) > count else -np.inf
            q, e = np.nonzero((near >= least - ROUNDING) & (near > -np.inf))
            scores = np.einsum("ij,ij->i", vectors[e], asked[q]) / (lengths[e] * asked_lengths[q])
            found = [queries.field("entry").take(pa.array(q)), entries.field("entry").take(pa.array(e)), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(found, ["query", "entry", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 5, recall: float = RECALL) -> DataFrame:
    """The `count` nearest vectors found for each query: query_id, rank, vec_id and score.

    vectors has vec_id and embedding, and queries has the vec_id of those to search for. Each
    query visits as many vectors as it took to find the part `recall` of the nearest ones of
    TRIAL_QUERIES vectors. These and the codebooks come from a sample of TRAINING_ROWS
    vectors; all are in the index. Ties go to the smaller vec_id, a query doesn't find its own id, and
    repeated rows count once. Null ids, and vectors that are null, zero, of an unusual length, or
    hold null or non-finite numbers take no part. Other columns are ignored.
    """
    rows = usable(vectors)
    same = Window.partitionBy("vector").orderBy("vec_id")
    smallest = rows.withColumn("nth", F.dense_rank().over(same)).where(F.col("nth") <= count + 1)  # cut before the shuffle too
    groups = smallest.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("vec_ids"))
    entries = stored(groups.withColumn("entry", F.monotonically_increasing_id()))
    drawn = entries.orderBy(F.xxhash64("vector"), "entry").limit(TRAINING_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    if not len(drawn):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(drawn)
    books = tuple(codebook(p, CENTROIDS) for p in halves(unit(sample)))
    placed = stored(entries.drop("vec_ids").mapInArrow(partial(cells, books=books), "vector array<double>, entry long, first int, second int"))
    filled = np.zeros((len(books[0]), len(books[1])), np.int64)
    for r in placed.groupBy("first", "second").count().collect():  # one row for each pair of centroids at most
        filled[r["first"], r["second"]] = r["count"]
    wanted = enough(sample, books, filled, count, recall)

    asked = rows.join(queries.select("vec_id").distinct(), "vec_id").distinct().withColumnRenamed("vec_id", "query_id")
    asked = stored(asked.join(entries.select("vector", "entry"), "vector"))
    distinct = asked.groupBy("entry").agg(F.first("vector").alias("vector"))
    route = distinct.mapInArrow(partial(routes, books=books, filled=filled, wanted=wanted), "entry long, vector array<double>, first int, seconds array<int>")
    width = F.lit(filled.sum(axis=1).tolist())[F.col("first")]
    salted = placed.withColumn("salt", F.pmod(F.xxhash64("entry"), F.ceil(width / ENTRIES_IN_BLOCK)))
    blocks = salted.groupBy("first", "salt").agg(F.collect_list(F.struct("entry", "second", "vector")).alias("entries"))
    # The three joins below sort both sides: what they join grows with the vectors, and Spark would take it for small enough to broadcast.
    parts = max(1, -(-distinct.count() // QUERIES_IN_BLOCK))
    part = F.pmod(F.xxhash64("entry"), F.lit(parts)).alias("part")
    groups_of = route.groupBy("first", part).agg(F.collect_list(F.struct("entry", "seconds", "vector")).alias("queries"))
    found = blocks.join(groups_of.hint("merge"), "first").select("entries", "queries").mapInArrow(partial(ranked, count=count + 1), "query long, entry long, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    near = found.withColumn("nth", F.rank().over(best)).where(F.col("nth") <= count + 1)
    named = near.join(entries.select("entry", F.explode("vec_ids").alias("vec_id")).hint("merge"), "entry")
    pairs = named.join(asked.select("query_id", F.col("entry").alias("query")).hint("merge"), "query").where("vec_id != query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
