"""Toxicity as a grade of severity, by cumulative-link ordinal regression.

A text is described by those of its n-grams that mark toxic texts: they occur
in more of them than chance explains.  One set of weights orders all texts on a
line, and ordered thresholds cut it into grades.  The probability of exceeding
each threshold is a logistic function of the distance to it; their sum is the
expected severity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import grams

#: Bytes in an n-gram: about a word, so that parts of harmless words mark nothing.
LENGTH = 7
#: An n-gram marks toxic texts if it is in this many standard deviations more of them than expected.
MARKED = 3.0


@dataclass
class SeverityModel:
    """What each n-gram marks, shared weights, and ascending thresholds between neighbouring grades."""

    marks: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, marked: np.ndarray) -> np.ndarray:
        """Probability that the grade of a text with these marking n-grams lies above each threshold."""
        place = float(self.weights[marked] @ grams.scaled(self.marks, marked))
        return 1 / (1 + np.exp(-np.clip(place - self.thresholds, -500, 500)))

    def score(self, features: np.ndarray) -> tuple[float, float, int]:
        """Expected severity, probability of any toxicity, and the median grade."""
        above = self.exceeds(features[self.marks[features] > 0])
        return float(above.sum()), float(above[0]), int((above >= 0.5).sum())


def marking(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """By how many standard deviations each n-gram is in more toxic texts than expected; 0 if below ``MARKED``."""
    counts = np.zeros((2, grams.N_FEATURES))
    for found, label in zip(features, toxic, strict=True):
        counts[label, found] += 1
    share = toxic.mean() if len(toxic) else 0.0
    total = counts.sum(axis=0)
    above = (counts[1] - share * total) / np.sqrt(share * (1 - share) * total + 1)
    return np.where(above > MARKED, above, 0.0)


def grade(marked: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Grades 0 (clean), 1 and 2 from labels that only say whether a text is toxic.

    A toxic text has grade 2 if it has more marking n-grams than half of them.
    """
    number = np.array([len(f) for f in marked], int)
    middle = np.median(number[toxic == 1]) if toxic.any() else 0
    return toxic + ((toxic == 1) & (number > middle))


def fit_severity(marked: list[np.ndarray], grades: np.ndarray, marks: np.ndarray, passes: int = 10) -> SeverityModel:
    """Fit weights and thresholds to the grades by stochastic gradient descent."""
    above = grades[:, None] > np.arange(int(grades.max(initial=1)))
    # Thresholds start where they alone would give each grade its share.
    share = (above.sum(axis=0) + 1) / (len(grades) + 2)
    model = SeverityModel(marks, np.zeros(grams.N_FEATURES), np.log(1 / share - 1))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(marked)):
            error = above[i] - model.exceeds(marked[i])
            model.weights[marked[i]] += error.sum() * grams.scaled(marks, marked[i])
            # A threshold moves against its own error, but never past its neighbour.
            model.thresholds = np.maximum.accumulate(model.thresholds - 0.1 * error)
    return model


def fit_toxicity(features: list[np.ndarray], toxic: np.ndarray) -> SeverityModel:
    """Grade the toxic texts of the sample and fit the ordinal regression."""
    marks = marking(features, toxic)
    marked = [f[marks[f] > 0] for f in features]
    return fit_severity(marked, grade(marked, toxic), marks)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = grams.SAMPLE) -> DataFrame:
    """(doc_id, severity, probability, grade) of every document.

    ``severity`` is the expected grade, from 0 (clean) to 2 (heavily toxic);
    ``probability`` is that of any toxicity.  ``labels`` has doc_id and toxic
    (0, 1 or NULL for unknown).  At most ``sample`` labelled documents are
    fitted on, none of them held out.  NULL counts as the empty text.
    """
    known = labels.select("doc_id", F.col("toxic").alias("label"))
    model = grams.fit(docs, known, LENGTH, fit_toxicity, sample)
    return grams.apply(docs, LENGTH, model.score, "severity double, probability double, grade int")


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity of all documents of a folder, and whether each is more likely toxic than not."""
    scores = score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scores.select("doc_id", "severity", "probability", "grade", (F.col("grade") > 0).alias("toxic"))
