"""Texts as sets of hashed byte n-grams, and models fitted on a bounded sample of them.

Bytes need no word list and no knowledge of a language or script.  Whole texts
are read.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_library

BITS = 18
#: Steps for the share of n-grams that had occurred before.
STEPS = 16
#: Besides the hashed n-grams: that share by length of the text, and how many words repeat the one before.
N_FEATURES = (1 << BITS) + 64 * STEPS + 64
#: Most documents that a model is fitted on.
SAMPLE = 20_000


def indicators(text: str | None, length: int) -> np.ndarray:
    """The distinct features of a text, in ascending order: its n-grams and how repetitive it is.

    Upper case counts as such.  NULL counts as empty.
    """
    data = (text or "").encode()
    codes, size = np.frombuffer(data, np.uint8).astype(np.uint64), max(len(data) - length + 1, 0)
    grams = np.zeros(size, np.uint64)
    for i in range(length if size else 0):
        grams = (grams << np.uint64(8)) | codes[i : i + size]
    found = np.unique(((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int32))
    share = 1 - len(found) / size if size else 0.0
    words = data.split()
    doubled = sum(map(bytes.__eq__, words, words[1:]))
    shape = [size.bit_length() * STEPS + int(share * STEPS), 64 * STEPS + doubled.bit_length()]
    return np.append(found, np.array(shape, np.int32) + np.int32(1 << BITS))


def log_count_ratios(features: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """log(share of an n-gram among the n-grams of label 1 / of label 0), with each count one higher."""
    counts = np.ones((2, N_FEATURES))
    for found, label in zip(features, labels, strict=True):
        counts[label, found] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def scaled(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """The log-count ratios of a text's n-grams, scaled to length 1."""
    found = ratios[features]
    return found / max(float(np.sqrt(found @ found)), 1e-12)


def held_out(doc_id) -> F.Column:
    """True for the fifth of all documents whose labels no model sees."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit(
    docs: DataFrame,
    labels: DataFrame,
    length: int,
    model: Callable[[list[np.ndarray], np.ndarray], Any],
    sample: int = SAMPLE,
) -> Any:
    """Fit ``model(features, labels)`` on at most ``sample`` labelled documents and return the result.

    ``labels`` has doc_id and label (0 or 1).  The sample is drawn by a hash
    of the id from all labels that are neither NULL nor held out, so it is the
    same on every run.  Its features are made in parallel and fitted in one
    task; only the model returns.
    """
    ship_library(docs.sparkSession)
    usable = labels.where(F.col("label").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "label")
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            features = [indicators(t, length).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "features": features})

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([b for b in batches if len(b)] or [pd.DataFrame({"label": [], "features": [], "doc_id": []})])
        rows = rows.sort_values("doc_id")
        features = [np.frombuffer(f, np.int32) for f in rows["features"]]
        yield pd.DataFrame({"model": [pickle.dumps(model(features, rows["label"].to_numpy(np.int64)))]})

    # The sample is bounded by its size, so its ids can be broadcast and its features fit into one task.
    texts = docs.select("doc_id", "text").join(F.broadcast(drawn), on="doc_id")
    features = texts.mapInPandas(featurize, "doc_id long, label int, features binary")
    return pickle.loads(features.repartition(1).mapInPandas(learn, "model binary").first()["model"])


def apply(docs: DataFrame, length: int, score: Callable[[np.ndarray], tuple], schema: str) -> DataFrame:
    """(doc_id, *``schema``) with ``score(features)`` of every document's whole text."""
    ship_library(docs.sparkSession)
    names = [field.split()[0] for field in schema.split(", ")]

    @F.pandas_udf(schema)
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([score(indicators(t, length)) for t in texts], columns=names)

    return docs.select("doc_id", scored("text").alias("scored")).select("doc_id", "scored.*")
