"""Approximate nearest neighbours in hierarchical navigable small-world graphs.

The vectors are dealt over shards of bounded size, and each shard gets a graph
of its own.  Every vector is on the lowest level of the graph and linked there
to close vectors in different directions; fewer and fewer are on the levels
above.  A search starts at the top, goes to the vector closest to the question
and continues from it one level below.  The index is a table with one row per
vector, which holds its links as a flat array.

Every shard answers every question and the results are merged.  Questions are
put in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_library, stored
from ..sources.tables import read_table

TOP = 10
#: Distinct vectors in a shard, and questions in a block, on average.
SHARD, BLOCK = 10_000, 20_000
#: Links of a vector on each upper level; it has twice as many on the lowest.
LINKS = 16
#: How many of the closest vectors found so far a search keeps following: for building a graph and for answering.
BUILD, SEARCH = 48, 192
#: Vectors added, or questions answered, in one step.
BATCH = 256
#: Candidates that a search follows at a time.
AT_ONCE = 4

_FAR = np.inf


def _distances(vectors: np.ndarray, ids: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Squared distances from each row of ``asked`` to the vectors in its row of ``ids``; -1 stands for none."""
    away = vectors[ids]
    away -= asked[:, None]
    return np.where(ids < 0, _FAR, np.einsum("bmd,bmd->bm", away, away))


def _closest(ids: np.ndarray, away: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(away, axis=1, kind="stable")[:, :width]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(away, order, 1)


def follow(vectors: np.ndarray, links: np.ndarray, asked: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` closest vectors that a search over ``links`` finds for each row of ``asked``, and their squared distances.

    All searches go in step.  Each follows the links of its closest vectors
    until none of those it keeps is left to follow.
    """
    rows = np.arange(len(asked))[:, None]
    seen = np.zeros((len(asked), len(vectors) + 1), np.int32)  # the last column is for missing links
    ids = np.full((len(asked), width), -1)
    ids[:, : starts.shape[1]] = starts[:, :width]
    ids, away = _closest(ids, _distances(vectors, ids, asked), width)
    seen[rows, ids] = 1
    fresh = ids >= 0
    while fresh.any():
        busy = np.flatnonzero(fresh.any(axis=1))
        place = np.argsort(~fresh[busy], axis=1, kind="stable")[:, :AT_ONCE]
        chosen = np.where(np.take_along_axis(fresh[busy], place, 1), ids[busy[:, None], place], -1)
        fresh[busy[:, None], place] = False
        found = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(busy), -1)
        # Of several links to a vector that was not seen before, the one written last counts.
        new = (seen[busy[:, None], found] == 0) & (found >= 0)
        mark = np.arange(2, found.shape[1] + 2)[None, :]
        seen[busy[:, None], np.where(new, found, -1)] = mark
        new &= seen[busy[:, None], found] == mark
        # Left to right, only as many columns as needed.
        found = np.where(new, found, -1)
        columns = max(int(new.sum(axis=1).max()), 1)
        found = np.take_along_axis(found, np.argsort(~new, axis=1, kind="stable")[:, :columns], 1)
        both = np.hstack([ids[busy], found])
        far = np.hstack([away[busy], _distances(vectors, found, asked[busy])])
        open_ = np.hstack([fresh[busy], found >= 0])
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        ids[busy], away[busy] = np.take_along_axis(both, order, 1), np.take_along_axis(far, order, 1)
        fresh[busy] = np.take_along_axis(open_, order, 1)
    return ids, away


def choose_links(vectors: np.ndarray, ids: np.ndarray, away: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of each row's candidates, which are sorted by distance.

    First come those that are closer to the vector itself than to any chosen
    before, so that links lead in different directions, then the closest others.
    """
    given = vectors[ids]
    squares = np.einsum("bcd,bcd->bc", given, given)
    between = squares[:, :, None] + squares[:, None, :] - 2 * given @ given.transpose(0, 2, 1)
    chosen = np.zeros(ids.shape, bool)
    for c in range(ids.shape[1]):
        covered = (chosen & (between[:, c] < away[:, c : c + 1])).any(axis=1)
        chosen[:, c] = (ids[:, c] >= 0) & ~covered
    rank = np.where(ids < 0, 2, np.where(chosen, 0, 1))
    order = np.argsort(rank, axis=1, kind="stable")[:, :most]
    return np.take_along_axis(ids, order, 1)


def _link_back(vectors: np.ndarray, links: np.ndarray, new: np.ndarray) -> None:
    """Link the vectors that ``new`` ones are linked to back to them, and choose anew where there are too many."""
    most = links.shape[1]
    source, target = np.repeat(new, LINKS), links[new, :LINKS].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    ends, first, counts = np.unique(target, return_index=True, return_counts=True)
    added = np.full((len(ends), counts.max(initial=0)), -1)
    added[np.repeat(np.arange(len(ends)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
    taken = (links[ends] >= 0).sum(axis=1)
    room = taken + counts <= most
    free = np.repeat(room, counts)
    place = np.arange(len(target)) - np.repeat(first - taken, counts)
    links[target[free], place[free]] = source[free]
    ends, added = ends[~room], added[~room]
    for at in range(0, len(ends), BATCH):
        some = ends[at : at + BATCH]
        ids = np.hstack([links[some], added[at : at + BATCH]])
        ids, away = _closest(ids, _distances(vectors, ids, vectors[some]), 2 * most)
        links[some] = choose_links(vectors, ids, away, most)


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """The links of each level, from the lowest: one row for each vector on it, padded with -1.

    The first vectors are on the upper levels.  Each level has about one in
    ``LINKS`` of the vectors of the level below.
    """
    sizes = [len(vectors)]
    while sizes[-1] > LINKS:
        sizes.append(-(-sizes[-1] // LINKS))
    levels: list[np.ndarray] = []
    for size in reversed(sizes):
        most = LINKS if size < len(vectors) else 2 * LINKS
        links, done = np.full((size, most), -1), min(size, LINKS)
        # The first few vectors are all linked with each other.
        others = np.tile(np.arange(done), (done, 1))
        links[:done, : done - 1] = others[~np.eye(done, dtype=bool)].reshape(done, -1)
        while done < size:
            # Vectors added together do not see each other, so steps grow with the graph.
            new = np.arange(done, min(size, done + min(BATCH, done)))
            starts = _enter(vectors, levels, vectors[new])
            ids, away = follow(vectors, links, vectors[new], starts, BUILD)
            links[new, :LINKS] = choose_links(vectors, ids, away, LINKS)
            _link_back(vectors, links, new)
            done = new[-1] + 1
        levels.append(links)
    return levels[::-1]


def _enter(vectors: np.ndarray, upper: list[np.ndarray], asked: np.ndarray) -> np.ndarray:
    """Where to start on the level below ``upper``, which is sorted from the top."""
    starts = np.zeros((len(asked), 1), np.int64)
    for links in upper:
        starts, _ = follow(vectors, links, asked, starts, AT_ONCE)
    return starts


def search_graph(vectors: np.ndarray, levels: list[np.ndarray], asked: np.ndarray, width: int) -> np.ndarray:
    """For each row of ``asked`` the ``width`` closest vectors found, closest first, padded with -1."""
    found = np.full((len(asked), width), -1)
    for at in range(0, len(asked), BATCH):
        some = asked[at : at + BATCH]
        found[at : at + BATCH] = follow(vectors, levels[0], some, _enter(vectors, levels[:0:-1], some), width)[0]
    return found


def _rounded(rows: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``rows`` in single precision, on a scale that keeps the squares of ``vectors`` in range."""
    return np.clip(rows / np.abs(vectors).max(), -1e9, 1e9).astype(np.float32)


def usable(vector) -> F.Column:
    """Whether a vector takes part: it has finite numbers only and is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, top: int = TOP) -> DataFrame:
    """The graphs of all shards, one row per distinct vector: size, shard, place, vector, ids, links.

    ``ids`` has the smallest ids with that vector, one more than a search
    returns; ``links`` has the links of all levels, the lowest first.
    """
    ship_library(vectors.sparkSession)
    # However many copies a vector has, a search can return only its smallest ids.
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    few = vectors.withColumn("rank", rank).where(F.col("rank") <= top + 1)
    distinct = stored(few.groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")), "vectors")
    shards = max(-(-distinct.count() // SHARD), 1)
    dealt = distinct.select(F.size("vector").alias("size"), F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard"), "vector", "ids")

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.assign(first=[ids[0] for ids in shard["ids"]]).sort_values("first", ignore_index=True).drop(columns="first")
        # In an order that does not depend on the ids, as the first vectors are on the upper levels.
        shard = shard.sample(frac=1, random_state=0, ignore_index=True)
        vectors = np.stack(shard["vector"].to_numpy())
        levels = build_graph(_rounded(vectors, vectors))
        links = [np.concatenate([links[i] for links in levels if i < len(links)]) for i in range(len(shard))]
        return shard.assign(place=range(len(shard)), links=links)[["size", "shard", "place", "vector", "ids", "links"]]

    schema = "size int, shard int, place int, vector array<double>, ids array<long>, links array<int>"
    return stored(dealt.groupBy("size", "shard").applyInPandas(build, schema), "graphs")


def _levels(links: pd.Series) -> list[np.ndarray]:
    """The links of each level from the flat arrays of all vectors, which are in order."""
    sizes, flat, at, levels = links.map(len).to_numpy(), links.to_numpy(), 0, []
    while (sizes > at).any():
        most = LINKS if levels else 2 * LINKS
        levels.append(np.stack([row[at : at + most] for row in flat[sizes > at]]).astype(np.int64))
        at += most
    return levels


def search_index(index: DataFrame, questions: DataFrame, top: int = TOP) -> DataFrame:
    """For each question (query_id, vector) the ``top`` closest vectors of other ids: query_id, rank, vec_id, score."""
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    blocks = max(-(-questions.count() // BLOCK), 1)
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = questions.select("query_id", F.size("vector").alias("size"), "vector", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int").alias("block"), every(shards).alias("shard"))
    keys = ["size", "shard", "block"]

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        shard = shard.sort_values("place", ignore_index=True)
        vectors, wanted = (np.stack(rows["vector"].to_numpy()).astype(np.float64) for rows in (shard, block))
        found = search_graph(_rounded(vectors, vectors), _levels(shard["links"]), _rounded(wanted, vectors), SEARCH)
        # The graph is searched with rounded numbers, so the given ones decide which of the vectors found are nearest.
        ids, near, score = shard["ids"].to_numpy(), [], []
        for one, places in zip(wanted, found, strict=True):
            places = places[places >= 0]
            away = np.sqrt(np.square(vectors[places] - one).sum(axis=1))
            first = [ids[p][0] for p in places]
            order = np.lexsort((first, away))[: top + 1]
            near.append(places[order])
            score.append(away[order])
        query, places, score = np.repeat(np.arange(len(block)), [len(n) for n in near]), np.concatenate(near), np.concatenate(score)
        copies = np.array([len(ids[p]) for p in places], np.int64)
        rows = {"query_id": block["query_id"].to_numpy()[query].repeat(copies), "vec_id": np.concatenate([ids[p] for p in places]), "score": score.repeat(copies)}
        return pd.DataFrame(rows)

    placed = index.select("size", "shard", "place", "vector", "ids", "links", every(blocks).alias("block"))
    near = placed.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    near = near.where("query_id != vec_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def _given(vectors: DataFrame) -> DataFrame:
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    return given.where(F.col("vec_id").isNotNull() & usable(F.col("vector")))


def find_nearest(vectors: DataFrame, asked: DataFrame, top: int = TOP) -> DataFrame:
    """For each row of ``asked`` the ``top`` nearest of all ``vectors``, both with vec_id and embedding.

    Returns query_id, rank, vec_id and score, the Euclidean distance; equal
    distances are ranked by id.  A question never finds its own id.  Rows that
    share an id count as one, at the nearest of their vectors.  Vectors
    without an id, NULL, empty, zero, or with NULL or non-finite numbers take no
    part, and those of different length never meet.
    """
    questions = _given(asked).select(F.col("vec_id").alias("query_id"), "vector").distinct()
    return search_index(build_index(_given(vectors), top), questions, top)


def recall(vectors: DataFrame, found: DataFrame, asked: DataFrame, top: int = TOP) -> float:
    """Share of the true nearest neighbours of ``asked``, a small table, that ``found`` has."""
    rows, given = [], _given(vectors)
    for query in _given(asked).collect():
        point = F.array(*[F.lit(x) for x in query.vector])
        away = F.aggregate(F.zip_with("vector", point, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x)
        others = given.where((F.size("vector") == len(query.vector)) & (F.col("vec_id") != query.vec_id))
        rows += [(query.vec_id, r.vec_id) for r in others.orderBy(away, "vec_id").limit(top).collect()]
    true = vectors.sparkSession.createDataFrame(rows, "query_id long, vec_id long")
    return true.join(found, on=["query_id", "vec_id"], how="left_semi").count() / max(len(rows), 1)


def search_every_hundredth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of a folder for those whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest(vectors, vectors.where("vec_id % 100 = 0"))
