"""Near-duplicate embeddings, compared within overlapping shards.

The vectors of a label are cut into shards of bounded size around pivots, each
vector going to its two closest pivots.  Two vectors in range of each other can
still be parted by a cut, about one pair in twenty at the very limit.  So a
label that needs cuts is cut several times, around other pivots each time, and
a pair is lost only if every one of these independent cuts parts it.

Within a shard all vectors are compared, in blocks if it is large.  The links form groups; within a
group all members are compared once more, in blocks, which gives the number of
links.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.stats import join_keys
from ..session import checkpoint, ship_library, stored
from ..sources.tables import read_table

COSINE = 0.93
#: Most vectors in a shard, and in a block of a group.
SHARD = 1000
#: A larger shard is cut around this many of its vectors.
PIVOTS = 16
#: Independent cuts of a label.  Of random pairs with a cosine of 0.93 to 0.95, one cut parts about 5%, so all of them part 6 in a million.
CUTS = 4


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack(vectors.to_numpy()).astype(np.float64)
    # Scaled first, so that the squares of very large or small numbers stay in range.
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.sqrt((found * found).sum(axis=1, keepdims=True))


def _cut(rows: DataFrame) -> DataFrame:
    """``rows`` (shard, vec_id, vector) in shards of at most ``SHARD`` vectors, each vector in one or more.

    A shard that a cut leaves with more than half of its vectors, because they
    all lie in nearly one direction, stays as large as it is.
    """

    def nearest(batches):
        for batch in batches:
            unit, given = _unit(batch["vector"]), batch.pop("pivots")
            shards = np.empty(len(batch), object)
            for shard, at in batch.groupby("shard").indices.items():
                # All rows of a shard have the same pivots, those of one cut after those of another.
                pivots = _unit(pd.Series(list(given.iloc[at[0]].reshape(-1, unit[at[0]].size))))
                similar = unit[at] @ pivots.T
                near = [c + np.argsort(-similar[:, c : c + PIVOTS], axis=1, kind="stable")[:, :2] for c in range(0, len(pivots), PIVOTS)]
                for i, found in zip(at, np.hstack(near), strict=True):
                    shards[i] = [f"{shard}.{pivot}" for pivot in found]
            batch["shard"] = shards
            yield batch

    done, cuts, before = None, CUTS, None
    while True:
        sizes = rows.groupBy("shard").count().withColumn("cuttable", F.lit(True))
        if before is not None:
            cut = F.regexp_replace("shard", r"\.[0-9]+$", "").alias("cut")
            sizes = sizes.select("shard", "count", cut).join(before, on="cut").withColumn("cuttable", 2 * F.col("count") <= F.col("whole"))
        sizes = stored(sizes.select("shard", "count", (F.col("cuttable") & (F.col("count") > SHARD)).alias("large")), "shards")
        before = sizes.select(F.col("shard").alias("cut"), F.col("count").alias("whole"))
        small = rows.join(sizes.where("not large").select("shard"), on="shard", how="left_semi")
        done = small if done is None else done.unionByName(small)
        large = sizes.where("large").select("shard")
        if large.isEmpty():
            return done
        rest = rows.join(large, on="shard", how="left_semi")
        # Only a few rows of each shard pass the limit, on every task before the shuffle already.
        drawn = F.row_number().over(Window.partitionBy("shard").orderBy(F.xxhash64("vec_id", "shard"), "vec_id"))
        pivots = rest.withColumn("drawn", drawn).where(F.col("drawn") <= PIVOTS * cuts)
        pivots = pivots.groupBy("shard").agg(F.sort_array(F.collect_list(F.struct("drawn", "vector")))["vector"].alias("pivots"))
        near = rest.join(pivots.select("shard", F.flatten("pivots").alias("pivots")), on="shard")
        near = near.select("shard", "vec_id", "vector", "pivots")
        near = near.mapInPandas(nearest, "shard array<string>, vec_id long, vector array<float>")
        rows, cuts = checkpoint(near.select(F.explode("shard").alias("shard"), "vec_id", "vector")), 1


def _stars(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Links (a, b) from each id to the smallest one that it reaches over ``linked``, a square of truth values."""
    order = np.argsort(ids, kind="stable")
    ids, linked = ids[order], (linked | linked.T)[np.ix_(order, order)]
    np.fill_diagonal(linked, True)
    least, before = linked.argmax(axis=1), None
    while before is None or (least != before).any():
        before = least
        least = np.where(linked, least, len(ids)).min(axis=1)
        least = least[least]
    a = np.flatnonzero(ids[least] < ids)
    return pd.DataFrame({"a": ids[a], "b": ids[least[a]]})


def _compare(vectors: pd.DataFrame, in_range: float) -> pd.DataFrame:
    """For each vector of a shard, or of two blocks of it, the smallest id that it reaches over links there."""
    unit = _unit(vectors["vector"])
    return _stars(vectors["vec_id"].to_numpy(), unit @ unit.T >= in_range)


def _in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` once for each pair of blocks (low, high) that they belong to in their group, which has blocks of about ``SHARD``."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / SHARD).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    return (
        rows.join(sizes, on=group)
        .withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def _count(key: tuple, block: pd.DataFrame, in_range: float) -> pd.DataFrame:
    """Links between two blocks of a group, or within one; copies count one by one."""
    first, second = (block["block"] == key[1]).to_numpy(), (block["block"] == key[2]).to_numpy()
    unit, copies = _unit(block["vector"]), block["copies"].to_numpy()
    linked = unit[first] @ unit[second].T >= in_range
    counts = np.zeros(len(block), np.int64)
    counts[first] += linked @ copies[second]
    if key[1] != key[2]:
        counts[second] += linked.T @ copies[first]
    return pd.DataFrame({"vec_id": block["vec_id"], "links": counts})


def usable(vector, label) -> F.Column:
    """Whether a vector can be compared: it has a label, finite numbers only, and is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(label.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def find_near_vectors(vectors: DataFrame, in_range: float = COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors of one label are linked if their cosine is ``in_range`` or more.
    ``component_id`` is the smallest id that can be reached over links;
    ``kept`` says that it is the vector's own.  Vectors without an id or label,
    NULL, zero, or with NULL or non-finite numbers are linked with nothing.
    Vectors of different length are never compared.
    """
    ship_library(vectors.sparkSession)
    label = F.when(F.col("vec_id").isNotNull(), F.col("label")).alias("label")
    given = vectors.select("vec_id", label, F.col("embedding").cast("array<float>").alias("vector"))
    valid = given.where(usable(F.col("vector"), F.col("label")))
    # Equal vectors are compared as one, however many copies there are.
    places = checkpoint(valid.groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    whole = F.concat_ws("/", F.col("label").cast("string"), F.size("vector").cast("string"))
    shards = _cut(places.select(whole.alias("shard"), F.col("first").alias("vec_id"), "vector"))
    compared = _in_blocks(shards, "shard").groupBy("shard", "low", "high")
    links = stored(compared.applyInPandas(lambda block: _compare(block, in_range), "a long, b long").distinct(), "links")
    ends = links.select(F.explode(F.array("a", "b")).alias("first"))
    groups = stored(connected_components(ends, links, node="first"), "groups")

    members = places.join(groups, on="first").select("component", F.col("first").alias("vec_id"), "vector", "copies")
    pairs = _in_blocks(members, "component")
    counted = pairs.groupBy("component", "low", "high").applyInPandas(
        lambda key, block: _count(key, block, in_range), "vec_id long, links long"
    )
    counts = counted.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    found = places.join(groups, on="first", how="left").join(counts, on="first", how="left")
    # A vector in a group was counted with itself; one outside is linked with its copies alone.
    found = found.select(
        "label",
        "vector",
        (F.coalesce("links", "copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return join_keys(given, found, ["label", "vector"], how="left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def audit(vectors: DataFrame, found: DataFrame, sample: int = 100, in_range: float = COSINE) -> float:
    """Share of the links of ``sample`` vectors, drawn by a hash, that ``found`` counts.

    Compares the sample with every vector of the same label, without the shards.
    """
    valid = vectors.where(usable(F.col("embedding"), F.col("label"))).select("vec_id", "label", "embedding")
    drawn = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample)
    queries = drawn.select(F.col("vec_id").alias("query"), "label", F.col("embedding").alias("asked"))
    double = lambda x, y: x.cast("double") * y.cast("double")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, double), F.lit(0.0), lambda s, x: s + x)
    cosine = dot("asked", "embedding") / F.sqrt(dot("asked", "asked") * dot("embedding", "embedding"))
    near = valid.join(F.broadcast(queries), on="label").where(
        (F.size("asked") == F.size("embedding")) & (F.col("query") != F.col("vec_id")) & (cosine >= in_range)
    )
    true = near.groupBy(F.col("query").alias("vec_id")).count()
    total = true.join(found, on="vec_id").agg(F.sum("count"), F.sum(F.least("count", "n_links"))).first()
    return total[1] / total[0] if total[0] else 1.0


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of near copies among the embeddings of a folder."""
    return find_near_vectors(read_table(spark, data_dir, "embeddings"))
