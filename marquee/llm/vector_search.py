"""Exact nearest vectors by inner product, with a ball tree for every shard.

A ball's centre and radius bound the inner product of a query with anything inside. Each query visits balls
from the highest bound down, and stops once the bound is below its k-th best score so far. That score is
shared: it starts from a sample that all shards know, and goes on from one shard of a group to the next.

Queries and vectors are both dealt into groups of bounded size, and every group of queries meets every group of
vectors in a task of its own, so nothing but the sample passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import add_columns
from marquee.session import new_run_dir
from marquee.sources.sinks import write_version

SHARD = 4096           # vectors in one tree
LEAF = 128             # vectors in a ball that is not divided
GROUP = 16_384         # vectors, or queries, that one task holds
SAMPLE = 1024          # vectors that give the first k-th scores
_NONE = -np.iinfo(np.int64).max  # no score yet; unlike the smallest integer, it can be negated


class BallTree:
    """Vectors in the order of their balls; `levels` has centres and radii from the root down."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        bounds = [(0, len(ids))]
        order, self.levels = np.arange(len(ids)), []
        while True:
            centres = np.array([vectors[order[a:b]].mean(axis=0) for a, b in bounds])
            radii = np.array([np.sqrt(((vectors[order[a:b]] - c) ** 2).sum(axis=1).max())
                              for (a, b), c in zip(bounds, centres)])
            self.levels.append((centres, radii))
            if max(b - a for a, b in bounds) <= LEAF:
                break
            halves = []
            for a, b in bounds:
                part, middle = order[a:b], (b - a) // 2
                axis = int(np.argmax(vectors[part].var(axis=0)))
                order[a:b] = part[np.argpartition(vectors[part, axis], middle)]
                halves += [(a, a + middle), (a + middle, b)]
            bounds = halves
        self.leaves, self.ids, self.vectors = bounds, ids[order], vectors[order]

    def bounds(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The highest possible score of each query in each leaf; -inf below a ball it need not enter."""
        lengths = np.sqrt((queries ** 2).sum(axis=1))[:, None]
        above = np.full((len(queries), 1), np.inf)
        for level, (centres, radii) in enumerate(self.levels):
            if level:
                above = np.repeat(above, 2, axis=1)
            bound = queries @ centres.T + lengths * radii
            bound += 1e-9 * (np.abs(bound) + lengths * (1 + radii))  # more than rounding can take away
            above = np.minimum(above, bound)
            above[above < least[:, None]] = -np.inf
        return above


class TopScores:
    """The k best (score, id) of each query so far; equal scores go to the smaller id."""

    def __init__(self, ids: np.ndarray, k: int, least: np.ndarray):
        self.query_ids, self.k, self.least = ids, k, least.copy()
        self.scores = np.full((len(ids), k), _NONE)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def offer(self, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.where(ids[None, :] == self.query_ids[who, None], _NONE, scores)
        better = scores.max(axis=1) >= self.least[who]
        who, scores = who[better], scores[better]
        all_scores = np.concatenate([self.scores[who], scores], axis=1)
        all_ids = np.concatenate([self.ids[who], np.broadcast_to(ids, scores.shape)], axis=1)
        best = np.lexsort((all_ids, -all_scores), axis=-1)[:, :self.k]
        self.scores[who] = np.take_along_axis(all_scores, best, axis=1)
        self.ids[who] = np.take_along_axis(all_ids, best, axis=1)
        self.least[who] = np.maximum(self.least[who], self.scores[who, -1])


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those beyond 64 bits stop at the largest or smallest number there."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < 2 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = whole(queries).astype(object) @ whole(vectors).astype(object).T
    return np.clip(exact, _NONE + 1, np.iinfo(np.int64).max).astype(np.int64)


def search_shard(tree: BallTree, queries: np.ndarray, top: TopScores) -> None:
    """Bring `top` up to date with the vectors of one tree."""
    bounds = tree.bounds(queries, top.least)
    order = np.argsort(-bounds, axis=1)
    waiting = np.arange(len(queries))
    for turn in range(order.shape[1]):
        leaf = order[waiting, turn]
        open_ = bounds[waiting, leaf] >= np.maximum(top.least[waiting], -1e300)
        waiting, leaf = waiting[open_], leaf[open_]
        if not len(waiting):
            return
        for number in np.unique(leaf):
            who, (a, b) = waiting[leaf == number], tree.leaves[number]
            top.offer(who, inner_products(queries[who], tree.vectors[a:b]), tree.ids[a:b])


def _usable(embeddings: DataFrame, scale: int) -> DataFrame:
    """`vec_id` and whole-numbered `vector`, without vectors that lack a number somewhere."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    vector = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")).cast("double"))
    return embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0)
                            & F.forall("embedding", finite)).select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def _matrices(rows: pa.Table | pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors and their places in `rows`, for each number of dimensions apart."""
    ids, lists = rows.column("vec_id").to_numpy(), rows.column("vector").to_pylist()
    sizes = np.array([len(v) for v in lists], np.int64)
    for size in np.unique(sizes):
        chosen = np.flatnonzero(sizes == size)
        yield ids[chosen], np.array([lists[i] for i in chosen], np.float64), chosen


def top_inner_products(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """For each row where `is_query` holds: the `k` other vectors with the highest inner products.

    Components are taken as floor(scale * x), so scores are whole numbers. Returns `query_id`, `rank` from 1,
    `vec_id` and `score`; equal scores are ranked by vec_id, and fewer than `k` rows come where there are
    fewer vectors. Vectors are compared with those of the same number of dimensions. Null or empty vectors,
    and those with a null or non-finite component, take no part, nor do rows without an id. Repeated ids
    count as one vector each, but none of them is an answer to its own id; a repeated query id asks once, with
    the smallest of its vectors.

    Each group of queries and each group of vectors is sent once for every group of the other kind.
    """
    run = new_run_dir(embeddings.sparkSession, "vectors")
    vectors = write_version(_usable(embeddings, scale), run, "vectors")
    queries = _usable(embeddings.where(is_query), scale).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    queries = write_version(add_columns(queries, "least bigint", _first_scores(vectors.limit(SAMPLE), k)), run, "queries")

    vector_groups, query_groups = vectors.count() // GROUP + 1, queries.count() // GROUP + 1
    asked = _dealt(queries, "query_group", query_groups, "vector_group", vector_groups)
    answers = _dealt(vectors, "vector_group", vector_groups, "query_group", query_groups)
    keys = ["query_group", "vector_group"]
    found = asked.groupBy(*keys).cogroup(answers.groupBy(*keys)).applyInArrow(
        lambda q, v: _search_group(q, v, k), "query_id bigint, vec_id bigint, score bigint")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def _dealt(rows: DataFrame, own: str, groups: int, other: str, others: int) -> DataFrame:
    """Rows dealt evenly into `groups`, whatever their ids, and repeated for each group of the other kind."""
    return rows.withColumn(own, F.monotonically_increasing_id() % groups).withColumn(
        other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))


def _first_scores(sample: DataFrame, k: int) -> Callable[[pa.RecordBatch], list[pa.Array]]:
    """Gives each query the k-th best score among some vectors, below which no answer can lie."""
    known = {m.shape[1]: (ids, m) for ids, m, _ in _matrices(sample.toArrow())}

    def least(batch: pa.RecordBatch) -> list[pa.Array]:
        found = np.full(batch.num_rows, _NONE)
        for ids, matrix, rows in _matrices(batch):
            if matrix.shape[1] in known:
                top, (others, vectors) = TopScores(ids, k, found[rows]), known[matrix.shape[1]]
                top.offer(np.arange(len(ids)), inner_products(matrix, vectors), others)
                found[rows] = top.least
        return [pa.array(found)]

    return least


def _search_group(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The best answers to some queries among some vectors, searched shard by shard."""
    least, parts = queries.column("least").to_numpy(), []
    tops = {m.shape[1]: (m, TopScores(ids, k, least[rows])) for ids, m, rows in _matrices(queries)}
    for at in range(0, vectors.num_rows, SHARD):
        for ids, matrix, _ in _matrices(vectors.slice(at, SHARD)):
            if matrix.shape[1] in tops:
                search_shard(BallTree(ids, matrix), *tops[matrix.shape[1]])
    for _, top in tops.values():
        who, place = np.nonzero((top.scores > _NONE) & (top.scores >= top.least[:, None]))
        parts.append((top.query_ids[who], top.ids[who, place], top.scores[who, place]))
    columns = [np.concatenate([np.zeros(0, np.int64), *c]) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 3
    return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))
