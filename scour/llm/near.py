"""Near-duplicate documents by a MinHash forest, confirmed on the full shingle sets.

Each document's set of word shingles gets one signature of minimum hashes.
The forest sorts all signatures several times, each time beginning at another
place.  Documents that share many shingles share long prefixes in some of the
orders and become neighbours there.  A prefix is followed only as deep as it
takes to tell a document from its neighbours, so dense regions of the corpus
are compared more deeply than sparse ones, with one setting for all sizes.

Documents with equal sets are one from the start.  Of the neighbours, those
whose signatures differ too much are left out at once.  Each document is then
confirmed against its closest candidates, which joins most groups.  Documents
that are connected by candidates form a region, such as a few similar texts or
the pages of one template.  Where a region has more than one group, all of its
documents outside the largest group are compared with the whole region, as a
few real copies can be far apart among the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import star_forest
from ..session import checkpoint, ship_library, stored
from ..sources.tables import read_table

WORDS = 5
#: Documents are linked if this percentage of their joint shingles is common to both.
PERCENT = 80
#: Minimum hashes in a signature, of 16 bits each.
HASHES = 128
#: Sorted orders.  Of two documents with 80% of their shingles in common, all 24 orders miss a common prefix of
#: 4 hashes in 3 of a million cases, and one of 6 hashes in 7 of 10,000.
ORDERS = 24
#: Hashes in a prefix, the fewest that neighbours must share, and how many neighbours a document looks ahead.
PREFIX, SHARED, AHEAD = 16, 2, 4
#: Hashes that rows share if they are compared further apart, which one of the orders misses in 1 of 1,500 cases; longest such run.
DEEP, LONGEST = 6, 50_000
#: Closest candidates of each document that are confirmed first.
CLOSEST = 2
#: Bytes of text in a block of a group, when documents are compared with all of it.
BLOCK = 1 << 20

_MIX = np.random.default_rng(20240229).integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)


def shingles(text: str | None, words: int) -> np.ndarray:
    """64-bit hashes of the distinct runs of ``words`` words, sorted.

    Words are separated by ASCII white space, with A-Z in lower case.  A text
    with fewer words has one shingle of all of them; without words it has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    hashed = pd.util.hash_array(np.array(found, object), categorize=False)
    count = max(len(hashed) - words + 1, 1)
    joined = np.full(count, min(len(hashed), words), np.uint64)
    for i in range(min(words, len(hashed))):
        joined = (joined ^ hashed[i : i + count]) * _PLACES[0]
        joined ^= joined >> np.uint64(32)
    return np.unique(joined * _PLACES[1])


def signature(found: np.ndarray) -> np.ndarray:
    """``HASHES`` minimum hashes of a set, reduced to 16 bits."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 4096):
        np.minimum(least, (_MIX[:, None] * found[None, at : at + 4096]).min(axis=1), out=least)
    return ((least * _PLACES[2]) >> np.uint64(48)).astype("<u2")


def _sketches(texts: pd.Series, words: int) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text, words)
        least = signature(found)
        # Two sums over the whole set tell it from every other.
        whole = np.array([found.sum(), (found * found).sum()], np.uint64)
        # Two bits of each hash are enough to see how similar two signatures are.
        pairs = np.packbits(np.unpackbits((least & 3).astype(np.uint8)[:, None], axis=1)[:, 6:])
        rows.append((len(found), whole.tobytes(), least.tobytes(), pairs.tobytes()))
    return pd.DataFrame(rows, columns=["n_shingles", "whole", "least", "bits"])


#: What comes of comparing neighbours: pairs, or rows in order.
CANDIDATES = {"a": "long", "b": "long", "similar": "double", "place": "int", "prefix": "binary", "doc_id": "long", "bits": "binary"}


def _similar(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The estimated similarity of signatures, from two bits of each of their hashes."""
    differ = one ^ other
    differ = (differ | (differ >> np.uint64(1))) & np.uint64(0x5555555555555555)
    equal = 1 - np.bitwise_count(differ).sum(axis=-1) / HASHES
    return (equal - 0.25) / 0.75  # two bits are equal by chance in a quarter of all cases


def _whole_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order, cut between runs with a common deep prefix; each part begins with the last rows before it.

    Runs of more than ``LONGEST`` rows are cut too, to keep memory bounded.
    """
    before, rest = None, None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch])
        keys = rest["place"].astype(str) + rest["prefix"].map(lambda p: p[: 2 * DEEP].hex())
        first = len(rest) if len(rest) > LONGEST else int(np.argmax((keys == keys.iloc[-1]).to_numpy()))
        if first:
            part, rest = rest.iloc[:first], rest.iloc[first:]
            yield part if before is None else pd.concat([before, part])
            before = part.iloc[-AHEAD:]
            rest = rest if len(rest) else None
    if rest is not None:
        yield rest if before is None else pd.concat([before, rest])


def _neighbours(batches: Iterator[pd.DataFrame], at_least: float, linked: float) -> Iterator[pd.DataFrame]:
    """Candidate pairs (a, b, similar) of one task, and the rows (place, prefix, doc_id, bits) at its borders.

    Rows at most ``AHEAD`` apart are compared if they share a short prefix.  A
    row that meets no likely link this way, though more rows share a deeper
    prefix with it, is compared with all of those, and its closest are kept.
    """
    borders, last = [], None
    for rows in _whole_runs(batches):
        if last is None:
            borders.append(rows.iloc[:AHEAD])
        last = rows.iloc[-AHEAD:]
        keys = np.frombuffer(b"".join(rows["prefix"]), "<u2").reshape(len(rows), -1)
        orders, ids = rows["place"].to_numpy(), rows["doc_id"].to_numpy()
        bits = np.frombuffer(b"".join(rows["bits"]), np.uint64).reshape(len(rows), -1)
        found, settled = [], np.zeros(len(rows), bool)
        for ahead in range(1, min(AHEAD, len(rows) - 1) + 1):
            near = (keys[ahead:, :SHARED] == keys[:-ahead, :SHARED]).all(axis=1) & (orders[ahead:] == orders[:-ahead])
            i = np.flatnonzero(near)
            similar = _similar(bits[i], bits[i + ahead])
            settled[i[similar >= linked]] = settled[i[similar >= linked] + ahead] = True
            found.append((i, i + ahead, similar))
        new_run = (keys[1:, :DEEP] != keys[:-1, :DEEP]).any(axis=1) | (orders[1:] != orders[:-1])
        starts = np.flatnonzero(np.append(True, new_run))
        for start, end in zip(starts, np.append(starts[1:], len(rows)), strict=True):
            open_ = start + np.flatnonzero(~settled[start:end]) if end - start > AHEAD + 1 else []
            for i in open_:
                similar = _similar(bits[i], bits[start:end])
                similar[i - start] = -1
                closest = np.argpartition(-similar, CLOSEST)[:CLOSEST]
                found.append((np.full(CLOSEST, i), start + closest, similar[closest]))
        i, j, similar = (np.concatenate(part) for part in zip(*found)) if found else np.zeros((3, 0))
        enough = similar >= at_least
        a, b = ids[i[enough].astype(int)], ids[j[enough].astype(int)]
        yield pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b), "similar": similar[enough]}).reindex(columns=CANDIDATES)
    if last is not None:
        yield pd.concat([*borders, last]).reindex(columns=CANDIDATES)


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose full shingle sets have enough in common."""

    def common(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = []
            for one, other in zip(batch["one"], batch["other"], strict=True):
                x, y = shingles(one, words), shingles(other, words)
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[linked, ["a", "b"]]

    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("one"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other"))
    return pairs.select("a", "b").join(one, on="a").join(other, on="b").select("a", "b", "one", "other").mapInPandas(
        common, "a long, b long"
    )


def _unsettled(regions: DataFrame, groups: DataFrame) -> DataFrame:
    """(doc_id, component_id): the documents of regions with more than one group.

    The largest group of a region does not ask, as every link that is missing has an end outside of it.
    """
    own = groups.select("doc_id", F.col("component_id").alias("own"))
    members = regions.join(own, on="doc_id", how="left").withColumn("own", F.coalesce("own", "doc_id"))
    sizes = members.groupBy("component_id", "own").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("component_id").agg(F.max(F.struct("size", "own"))["own"].alias("largest"))
    return members.join(largest, on="component_id").where("own != largest").select("doc_id", "component_id")


def _ask_groups(asking: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the ``asking`` documents and members of the groups they ask, as few as join them.

    Both sides are cut into blocks of about ``BLOCK`` bytes, so no task holds a whole group.
    """

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        sets, asks = [shingles(t, words) for t in rows["text"]], rows["asks"].to_numpy()
        ids, sizes = rows["doc_id"].to_numpy(), np.array([len(s) for s in sets])
        members = np.flatnonzero(~asks)
        if not len(members):
            return pd.DataFrame({"a": [], "b": []})
        known = np.concatenate([sets[m] for m in members])
        order = np.argsort(known, kind="stable")
        known, owner = known[order], np.repeat(np.arange(len(members)), sizes[members])[order]
        links, joined = [], np.unique(ids, return_inverse=True)[1]
        for i in np.flatnonzero(asks):
            first, last = np.searchsorted(known, sets[i], "left"), np.searchsorted(known, sets[i], "right")
            common = np.concatenate([owner[f:l] for f, l in zip(first, last, strict=True)])
            both = np.bincount(common, minlength=len(members))
            near = np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[members] - both))
            # One link to each group that this block does not join to the document yet.
            others, at = np.unique(joined[members[near]], return_index=True)
            links += [(ids[i], ids[members[near[m]]]) for other, m in zip(others, at, strict=True) if other != joined[i]]
            joined[np.isin(joined, others)] = joined[i]
        return pd.DataFrame(links, columns=["a", "b"])

    asked = groups.join(asking.select("component_id").distinct(), on="component_id", how="left_semi")
    rows = (
        asked.select("doc_id", "component_id", F.lit(False).alias("asks"))
        .unionByName(asking.select("doc_id", "component_id", F.lit(True).alias("asks")))
        .join(texts.select("doc_id", F.octet_length("text").alias("bytes")), on="doc_id")
    )
    size = lambda side: F.ceil(F.sum(F.when(side, F.col("bytes")).otherwise(0)) / BLOCK).cast("int")
    blocks = rows.groupBy("component_id").agg(size(F.col("asks")).alias("asking"), size(~F.col("asks")).alias("members"))
    own = F.pmod(F.xxhash64("doc_id"), F.when(F.col("asks"), F.col("asking")).otherwise(F.col("members"))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("asks"), F.col("members")).otherwise(F.col("asking")) - 1)
    dealt = rows.join(blocks, on="component_id").select("*", own.alias("own"), F.explode(others).alias("other"))
    # One key for group and blocks, as Spark would otherwise leave all blocks of a group in the task that has the group.
    two = F.when(F.col("asks"), F.concat_ws("/", "other", "own")).otherwise(F.concat_ws("/", "own", "other"))
    keyed = dealt.select("doc_id", "asks", F.concat_ws("/", "component_id", two).alias("blocks"))
    return keyed.join(texts, on="doc_id").groupBy("blocks").applyInPandas(linked, "a long, b long")


def _groups(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) of all linked documents."""
    stars = star_forest(links)
    centers = stars.select("b").distinct().select(F.col("b").alias("doc_id"), F.col("b").alias("component_id"))
    return stars.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id")).unionByName(centers)


def find_near_copies(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest id that can be reached over links;
    ``kept`` says that it is the document's own.  NULL, empty and blank texts
    have no shingles and are linked with nothing.  Rows that share an id
    stay or go together; rows without an id all stay.
    """
    ship_library(docs.sparkSession)

    @F.pandas_udf("n_shingles long, whole binary, least binary, bits binary")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        return _sketches(texts, words)

    sketches = checkpoint(docs.select("doc_id", sketched("text").alias("sketch")).select("doc_id", "sketch.*"))
    # Equal sets are one document, named after the smallest id, however many copies there are.
    full = sketches.where("n_shingles > 0")
    sets = full.groupBy("n_shingles", "whole").agg(F.min("doc_id").alias("first"))
    one_each = full.join(sets.select(F.col("first").alias("doc_id")), on="doc_id", how="left_semi")

    twice = F.concat("least", "least")
    start = 2 * F.floor(F.col("place") * HASHES / ORDERS) + 1
    orders = (
        one_each.select("doc_id", "bits", twice.alias("twice"), F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("place"))
        .select("place", F.substring("twice", start.cast("int"), F.lit(2 * PREFIX)).alias("prefix"), "doc_id", "bits")
        .repartitionByRange("place", "prefix", "doc_id")
        .sortWithinPartitions("place", "prefix", "doc_id")
    )
    # Four standard deviations of the estimate from 128 pairs of bits.
    at_least = percent / 100 - 0.17
    schema = ", ".join(map(" ".join, CANDIDATES.items()))
    follow = lambda batches: _neighbours(batches, at_least, percent / 100)
    found = stored(orders.mapInPandas(follow, schema), "neighbours")
    # A few rows of each task, put in order once more, show the pairs across the borders between tasks.
    borders = found.where("doc_id is not null").select("place", "prefix", "doc_id", "bits")
    across = borders.repartition(1).sortWithinPartitions("place", "prefix", "doc_id").mapInPandas(follow, schema)
    both = found.unionByName(across).where("a != b")
    pairs = stored(both.groupBy("a", "b").agg(F.max("similar").alias("similar")), "pairs")

    # All candidates of a document are in its region.
    regions = stored(_groups(pairs), "regions")
    # The ids grow with the corpus, so texts are dealt by id at every size, not only where the ids are too many to broadcast.
    texts = docs.select("doc_id", "text").join(regions.select("doc_id").hint("merge"), on="doc_id", how="left_semi")
    texts = stored(texts.dropDuplicates(["doc_id"]), "texts")
    ends = pairs.select("a", "b", "similar", F.explode(F.array("a", "b")).alias("doc_id"))
    closest = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("similar"), "a", "b"))
    first = ends.withColumn("rank", closest).where(F.col("rank") <= CLOSEST).select("a", "b").distinct()
    groups = stored(_groups(stored(_confirm(first, texts, words, percent), "links")), "groups")

    asking = stored(_unsettled(regions, groups), "asking")
    stars = groups.select(F.col("doc_id").alias("a"), F.col("component_id").alias("b"))
    groups = _groups(stored(stars.unionByName(_ask_groups(asking, regions, texts, words, percent)), "links"))

    named = sets.join(groups.withColumnRenamed("doc_id", "first"), on="first", how="left").select(
        "n_shingles", "whole", F.coalesce("component_id", "first").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(named, on=["n_shingles", "whole"], how="left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_copies(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    dropped = find_near_copies(docs, **options).where("not kept").select("doc_id")
    return docs.join(dropped, on="doc_id", how="left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The groups of near copies among the documents of a folder, on shingles of four words."""
    return find_near_copies(read_table(spark, data_dir, "documents"), words=4)
