"""A quality classifier: linear support vectors on n-grams scaled by naive Bayes.

Each n-gram of a text counts once, with the logarithm of how much more common
it is in good documents than in bad ones.  A linear model with hinge loss is
then fitted by dual coordinate descent (Hsieh et al., "A Dual Coordinate
Descent Method for Large-scale Linear SVM", ICML 2008) and its margin turned
into a probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import grams

#: Bytes in an n-gram: long enough to tell words from markup and noise, short enough to be common.
LENGTH = 4
#: Documents that are less likely than this to be good are rejected.
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """Weights per n-gram, and the line from margins to log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features] @ grams.scaled(self.ratios, features)) + self.bias

    def score(self, features: np.ndarray) -> tuple[float]:
        """Probability that a text is good."""
        return (float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.shift, -500, 500)))),)


def descend(model: QualityModel, features: list[np.ndarray], good: np.ndarray, passes: int, cost: float) -> None:
    """Fit weights and bias by dual coordinate descent on the hinge loss."""
    signs = np.where(good == 1, 1.0, -1.0)
    values = [grams.scaled(model.ratios, f) for f in features]
    dual = np.zeros(len(features))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(features)):
            found, value, sign = features[i], values[i], signs[i]
            slack = 1 - sign * (float(model.weights[found] @ value) + model.bias)
            # The bias acts as one more value of 1, so a text has squared length 2 (1 without any n-gram).
            step = np.clip(dual[i] + slack / (1 + float(value @ value)), 0, cost) - dual[i]
            if step:
                dual[i] += step
                model.weights[found] += step * sign * value
                model.bias += step * sign


def calibrate(margins: np.ndarray, good: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift of the logistic curve through the margins (Platt scaling, by Newton's method)."""
    n_good, n_bad = int((good == 1).sum()), int((good == 0).sum())
    target = np.where(good == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    line = np.array([1.0, 0.0])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(inputs @ line, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(curve, inputs.T @ (p - target) + 1e-3 * (line - [1.0, 0.0])), -2, 2)
    return float(line[0]), float(line[1])


def fit_quality(features: list[np.ndarray], good: np.ndarray, passes: int = 10, cost: float = 1.0) -> QualityModel:
    """Fit on four fifths of the sample and calibrate on the rest."""
    size = grams.N_FEATURES
    model = QualityModel(np.zeros(size), np.zeros(size), 0.0, 1.0, 0.0)
    last = np.arange(len(features)) % 5 == 4
    training = [f for f, other in zip(features, last, strict=True) if not other]
    model.ratios = grams.log_count_ratios(training, good[~last])
    descend(model, training, good[~last], passes, cost)
    margins = np.array([model.margin(f) for f, other in zip(features, last, strict=True) if other])
    model.slope, model.shift = calibrate(margins, good[last])
    return model


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = grams.SAMPLE) -> DataFrame:
    """(doc_id, score) for every document: how likely it is to be good, from 0 to 1.

    ``labels`` has doc_id and quality (1 good, 0 bad, NULL unknown).  At most
    ``sample`` labelled documents are fitted on, none of them held out; only
    texts decide a score.  NULL and empty texts get the same score.  Without
    any labels, every score is 0.5 or more.
    """
    known = labels.select("doc_id", F.col("quality").alias("label"))
    return grams.apply(docs, LENGTH, grams.fit(docs, known, LENGTH, fit_quality, sample).score, "score double")


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, **options) -> DataFrame:
    """The documents that the classifier does not reject, with all their columns."""
    rejected = score_quality(docs, labels, **options).where(F.col("score") < threshold).select("doc_id")
    return docs.join(rejected, on="doc_id", how="left_anti").select(*docs.columns)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of all documents of a folder, learned from its labels."""
    scores = score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", grams.held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
