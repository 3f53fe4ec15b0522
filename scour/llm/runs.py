"""Periodic runs: stretches of words that repeat themselves again and again.

A suffix automaton of the words has a tree of suffix links, in which the path
from a prefix to the root holds all its suffixes.  Word by word, the path of
the new prefix is coloured with its end.  The path meets segments in the colours
of earlier ends; the deepest node of a segment is the longest suffix that the
two ends have in common.  Where it is no shorter than the distance of the ends,
the words between them repeat: that distance is the period of a run.  Segments
are found and recoloured by access in a link-cut tree, a logarithmic number of
them for each word.

Every run leaves a trace that is quick to find: many triples of words in a row
that occurred shortly before.  The automaton reads only the places with such a
trace, which hold every run in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_library

#: A run has at least this many words, and this many times its period.
LENGTH, TIMES = 6, 4

Run = tuple[int, int, int]


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """A suffix automaton: the suffix link and the length of each state, and the state of each prefix."""
    follow, link, length, states, last = [{}], [-1], [0], [], 0
    for word in words:
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at != -1 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at != -1:
            to = follow[at][word]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(follow)
                follow.append(dict(follow[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[new] = link[to] = copy
                while at != -1 and follow[at].get(word) == to:
                    follow[at][word] = copy
                    at = link[at]
        states.append(new)
        last = new
    return link, length, states


class ColouredPaths:
    """A link-cut tree whose preferred paths each have a colour, kept at the root of the path's splay tree."""

    def __init__(self, parents: list[int]):
        self.up, self.colour = list(parents), [-1] * len(parents)
        self.above, self.below = [-1] * len(parents), [-1] * len(parents)

    def _lift(self, x: int) -> None:
        """Exchange ``x`` with its parent in the splay tree."""
        up, above, below = self.up, self.above, self.below
        p = up[x]
        top = up[p]
        if above[p] == x:
            moved = above[p] = below[x]
            below[x] = p
        else:
            moved = below[p] = above[x]
            above[x] = p
        if moved != -1:
            up[moved] = p
        if top != -1:
            if above[top] == p:
                above[top] = x
            elif below[top] == p:
                below[top] = x
        up[p], up[x] = x, top
        self.colour[x] = self.colour[p]

    def _splay(self, x: int) -> None:
        up, above, below = self.up, self.above, self.below
        while (p := up[x]) != -1 and (above[p] == x or below[p] == x):
            top = up[p]
            if top != -1 and (above[top] == p or below[top] == p):
                self._lift(p if (above[top] == p) == (above[p] == x) else x)
            self._lift(x)

    def recolour(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from the root to ``node``; the former colours on it, each with its deepest node."""
        found, deeper, x = [], -1, node
        while x != -1:
            self._splay(x)
            if self.colour[x] != -1:
                found.append((self.colour[x], x))
            if self.below[x] != -1:
                self.colour[self.below[x]] = self.colour[x]
            self.below[x] = deeper
            deeper, x = x, self.up[x]
        self.colour[deeper] = colour
        return found


def _runs_inside(words: list[int]) -> Iterator[Run]:
    """(start, length, period) of all runs."""
    link, length, states = suffix_links(words)
    paths = ColouredPaths(link)
    for end, state in enumerate(states):
        for before, deepest in paths.recolour(state, end):
            period = end - before
            size = length[deepest] + period
            goes_on = end + 1 < len(words) and words[end + 1] == words[end + 1 - period]
            if size >= max(LENGTH, TIMES * period) and not goes_on:
                yield end + 1 - size, size, period


def _places(codes: np.ndarray) -> list[tuple[int, int]]:
    """Separate stretches (first, last + 1) that together hold every run in full.

    In a run of period p, every triple of words after the first p words
    occurred at most p words before.
    """
    if len(codes) < LENGTH:
        return []
    mix = np.uint64(0x9E3779B97F4A7C15)
    triples = ((codes[:-2] * mix) ^ codes[1:-1]) * mix ^ codes[2:]
    order = np.argsort(triples, kind="stable")
    again = np.flatnonzero(triples[order[1:]] == triples[order[:-1]])
    if len(again) < LENGTH - 3:
        return []
    away = np.full(len(triples), len(codes))
    away[order[again + 1]] = order[again + 1] - order[again]
    found, most = [], 1
    while TIMES * (least := most // 2 + 1) <= len(codes):
        near = np.flatnonzero(np.diff((away <= most).astype(np.int8), prepend=0, append=0))
        firsts, ends = near[::2], near[1::2]
        long = ends - firsts >= max(LENGTH, TIMES * least) - least - 2
        found += [(max(first - most, 0), end + 2) for first, end in zip(firsts[long].tolist(), ends[long].tolist(), strict=True)]
        most *= 2
    joined: list[tuple[int, int]] = []
    for first, end in sorted(found):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((first, end))
    return joined


def runs_of(words: list) -> list[Run]:
    """(start, length, period) of all runs in a list of words, by start and period.

    A run is a stretch with smallest period p, at least ``TIMES`` periods and
    ``LENGTH`` words long, that no neighbouring word continues.
    """
    numbers: dict = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint64)
    found = []
    for first, end in _places(codes):
        found += [(first + start, size, period) for start, size, period in _runs_inside(codes[first:end].tolist())]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: list, runs: list[Run]) -> list:
    """The words with only the first period of each run left."""
    kept = np.ones(len(words), bool)
    for start, size, period in runs:
        kept[start + period : start + size] = False
    return words if kept.all() else [w for w, k in zip(words, kept.tolist(), strict=True) if k]


def find_runs(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, runs (start, length and period of each, in words from 0), collapsed text.

    Words are separated by ASCII white space; the collapsed text joins the kept
    ones by single spaces.  NULL, empty and blank texts have no runs and
    collapse to an empty text.
    """
    ship_library(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, found, collapsed = [0], [], []
            for text in batch["text"].cast(pa.binary()):
                words = (text.as_py() or b"").split()
                runs = runs_of(words)
                found += runs
                ends.append(len(found))
                collapsed.append(b" ".join(collapse(words, runs)))
            columns = [pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))]
            runs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            texts = pa.array(collapsed, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], runs, texts], ["doc_id", "runs", "collapsed"])

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, schema)


def longest_runs(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the first counts, then the one with the smaller
    period; documents without runs have NULLs there.
    """
    rank = lambda run: F.struct((-run["length"]).alias("size"), run["start"].alias("start"), run["period"].alias("period"))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    found = find_runs(docs).withColumn("longest", F.array_min(F.transform("runs", rank)))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.size")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("(-1000 * longest.size) div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
