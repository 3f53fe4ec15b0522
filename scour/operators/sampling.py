"""Uniform random samples of a fixed size per group.

Every row gets a pseudo-random key (a seeded 64-bit hash of its content, so
a retried task draws the same keys); the sample of a group is its ``k`` rows
with the smallest keys, which is a uniformly random k-subset.  To keep a hot
group off a single task, rows are first spread over ``salts`` sub-groups and
each keeps its own ``k`` smallest; the final cut ranks at most
``k * salts`` rows per group.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(df: DataFrame, group: str, k: int, seed: int | None = None, salts: int = 64) -> DataFrame:
    """``min(k, m)`` distinct-keyed rows of each group of ``m`` rows, every subset equally likely."""
    seed = random.randrange(1, 2**31) if seed is None else seed
    cols = df.columns
    keyed = df.withColumn("__key", F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in cols]))
    keyed = keyed.withColumn("__salt", F.pmod(F.xxhash64(F.lit(seed + 1), F.col("__key")), F.lit(salts)))
    local = Window.partitionBy(group, "__salt").orderBy("__key")
    firsts = keyed.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    final = Window.partitionBy(group).orderBy("__key")
    return firsts.withColumn("__r", F.row_number().over(final)).where(F.col("__r") <= k).select(*cols)
