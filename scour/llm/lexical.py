"""Ranked lexical search in an index stratified by document length.

A term counts for more in a short document than in a long one, through the
document's normalizer: its length relative to the mean.  Documents with equal
normalizers form a stratum, and within a stratum the postings of a term are
grouped by how often it occurs.  All postings of such a group have one impact,
which is computed once.  The highest impacts of a question's terms bound what
any document of a stratum can score, so strata are visited from the highest
bound down, until none can reach the results found so far.

The index is spread over the cluster by normalizer.  Every task answers all
questions for its own strata, and the best results of all tasks are merged.
Questions are sent to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_library, stored
from ..sources.tables import read_table
from .order import running_totals

TOP = 10
#: Percentage of the normalizer that depends on the length of a document.
BY_LENGTH = 75
#: Bytes of question text that are sent to the tasks at a time.
BLOCK = 4 << 20
#: Postings that a task indexes at a time.
POSTINGS = 4_000_000

#: ASCII letters (in lower case), ASCII digits and all bytes of other characters belong to terms; the rest is space.
_TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def _count(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Of each document its length in terms, the numbers of those terms that are asked for, and how often each occurs."""
    for batch in batches:
        lengths, ends, found, times = [], [0], [], []
        for text in batch["text"].cast(pa.binary()):
            words = terms(text.as_py())
            counts = Counter(map(numbers.get, words))
            counts.pop(None, None)
            lengths.append(len(words))
            found.extend(counts)
            times.extend(counts.values())
            ends.append(len(found))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All numbers from ``first[i]`` up to, not including, ``last[i]``, for each i in turn."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


class Strata:
    """An index of documents that are sorted by normalizer."""

    def __init__(self, rows: pa.Table, weights: np.ndarray):
        column = lambda name: rows[name].combine_chunks()
        self.ids, normalizers = column("doc_id").to_numpy(), column("m").to_numpy()
        stratum = np.cumsum(np.diff(normalizers, prepend=normalizers[:1]) != 0)
        self.strata = stratum[-1] + 1
        doc = np.repeat(np.arange(len(self.ids)), column("terms").value_lengths().to_numpy())
        term, times = column("terms").flatten().to_numpy(), column("times").flatten().to_numpy().astype(np.int64)
        order = np.lexsort((times, stratum[doc], term))
        self.docs, term, times = doc[order], term[order], times[order]
        at = stratum[self.docs]
        # A cell holds the documents of one stratum in which a term occurs equally often.
        new_group = (np.diff(term, prepend=-1) != 0) | (np.diff(at, prepend=-1) != 0)
        self.first = np.flatnonzero(new_group | (np.diff(times, prepend=-1) != 0))
        self.last = np.append(self.first[1:], len(self.docs))
        self.stratum, times = at[self.first], times[self.first]
        self.impact = weights[term[self.first]] * (10**9 * times // (1000 * times + 8 * normalizers[self.docs[self.first]]))
        # Cells of a term and stratum end with the one of the highest impact.
        self.highest = np.append(new_group[self.first][1:], True)
        self.cells = np.searchsorted(term[self.first], np.arange(len(weights) + 1))
        self.scores = np.zeros(len(self.ids), np.int64)

    def search(self, asked: np.ndarray, repeats: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``top`` documents among ``best`` and this index, highest scores first."""
        cells = _ranges(self.cells[asked], self.cells[asked + 1])
        gain = self.impact[cells] * np.repeat(repeats, self.cells[asked + 1] - self.cells[asked])
        high, bounds = self.highest[cells], np.zeros(self.strata, np.int64)
        np.add.at(bounds, self.stratum[cells[high]], gain[high])
        visits, done, step = np.argsort(-bounds, kind="stable"), 0, 4
        turn = np.empty(len(visits), np.int64)
        turn[visits] = np.arange(len(visits))
        turn = turn[self.stratum[cells]]
        while done < len(visits):
            # A document with an equal score and a smaller id still counts.
            least = max(1, best[0][-1]) if len(best[0]) == top else 1
            reach = min(done + step, np.searchsorted(-bounds[visits], -least, "right"))
            if reach <= done:
                break
            now = (turn >= done) & (turn < reach)
            first, last = self.first[cells[now]], self.last[cells[now]]
            docs = self.docs[_ranges(first, last)]
            np.add.at(self.scores, docs, np.repeat(gain[now], last - first))
            docs = np.unique(docs[self.scores[docs] >= least])
            scores, ids = np.append(best[0], self.scores[docs]), np.append(best[1], self.ids[docs])
            order = np.lexsort((ids, -scores))[:top]
            best, done, step = (scores[order], ids[order]), reach, 2 * step
            self.scores[:] = 0
        return best


def _search(batches: Iterator[pa.RecordBatch], questions: list, weights: np.ndarray, top: int) -> Iterator[pa.RecordBatch]:
    """The best documents of one task for every question."""
    nothing = np.zeros(0, np.int64)
    best, waiting, size = [(nothing, nothing)] * len(questions), [], 0

    def visit() -> None:
        index = Strata(pa.Table.from_batches(waiting), weights)
        for i, (_, asked, repeats) in enumerate(questions):
            best[i] = index.search(asked, repeats, best[i], top)

    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += len(batch["terms"].flatten())
        if size > POSTINGS:
            visit()
            waiting, size = [], 0
    if waiting:
        visit()
    items = [item for (item, _, _), (scores, _) in zip(questions, best, strict=True) for _ in scores]
    columns = [pa.array(items, pa.int64()), pa.array(np.concatenate([b[1] for b in best])), pa.array(np.concatenate([b[0] for b in best]))]
    yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])


def _answer(docs: DataFrame, block: list, top: int) -> DataFrame:
    """The best documents of every task for a block of (item_id, text)."""
    counts = [(item, Counter(terms(text.encode()))) for item, text in block]
    numbers = {term: i for i, term in enumerate(sorted({t for _, c in counts for t in c}))}
    counted = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            lambda batches: _count(batches, numbers), "doc_id long, n long, terms array<int>, times array<int>"
        ),
        "terms",
    )
    total = counted.agg(F.count_if(F.col("n") > 0).alias("docs"), F.sum("n").alias("terms")).first()
    rarity = F.floor(1000 * F.ln((2 * F.lit(total.docs) + 2) / (2 * F.count("*") + 1))).alias("weight")
    weights = np.zeros(len(numbers), np.int64)
    # One row for each term of the block.
    for term, weight in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(rarity).collect():
        weights[term] = weight
    questions = [
        (item, np.array([numbers[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for item, c in counts if c
    ]
    normalizer = F.lit(100 - BY_LENGTH) + F.expr(f"({BY_LENGTH} * n * {total.docs}L) div {max(total.terms or 0, 1)}L")
    strata = (
        counted.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
        .select("doc_id", normalizer.alias("m"), "terms", "times")
        .repartitionByRange("m", "doc_id")
        .sortWithinPartitions("m")
    )
    return strata.mapInArrow(lambda batches: _search(batches, questions, weights, top), "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """For each item (item_id, text) the ``top`` highest-scoring documents: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z in lower case.  Repeated terms of an item count repeatedly.
    Documents of equal score are ranked by id; none has a score of 0.  NULL and
    empty texts have no terms.  Each row of ``docs`` is a document of its own;
    one without an id counts in all statistics but is never returned.  Different
    texts of the same item are asked as one.
    """
    ship_library(docs.sparkSession)
    text = F.array_join(F.array_sort(F.collect_set("text")), " ")
    asked = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(text.alias("text"))
    sized = running_totals(asked.withColumn("size", F.octet_length("text").cast("long")), ["item_id"], "size")
    blocks = stored(sized.select("item_id", "text", F.floor(F.col("before") / BLOCK).alias("block")), "questions")
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for (block,) in blocks.select("block").distinct().orderBy("block").collect():
        rows = blocks.where(F.col("block") == block).select("item_id", "text").collect()
        found = found.unionByName(_answer(docs, [tuple(r) for r in rows], top))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a folder that match each benchmark item best."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
