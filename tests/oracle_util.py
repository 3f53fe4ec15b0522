"""Helpers to compare a Spark result with a DuckDB reference query over the same Parquet tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("permits", "cleaning_rules", "status_updates", "source_files", "branch_permits")


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def same_rows(spark_df, con, sql):
    cols = spark_df.columns
    got = Counter(tuple(norm(r[c]) for c in cols) for r in spark_df.collect())
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    want = Counter(tuple(norm(row[i]) for i in idx) for row in rel.fetchall())
    missing = want - got
    extra = got - want
    return not missing and not extra, list(missing.items())[:3], list(extra.items())[:3]
