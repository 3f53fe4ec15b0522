"""Exact copies, mixing, sharding and URL rules, on small tables made up for the tests."""

import hashlib
import re
import zlib

import pytest
from pyspark.sql import functions as F

from scour.llm import exact, mixing, shards, urls

DOCS = "doc_id long, text string, source string, size string, copies string"
#: Made-up rows with repeats, white space of all kinds, NULLs and column names that clash with results.
ROWS = [
    (1, "one two", "a", "x", "y"),
    (2, "one  two\n", "a", "x", "y"),
    (3, "onetwo", "b", None, None),
    (4, None, None, None, None),
    (5, "", "b", "x", "y"),
    (6, "\t\x0b long " * 2000, "c", "x", "y"),
    (7, "one\u00a0two", "c", "x", "y"),
]


def test_copies_keep_the_longest_then_the_smallest_id(spark):
    found = {r.doc_id: r for r in exact.find_copies(spark.createDataFrame(ROWS, DOCS)).collect()}
    assert {k: r.keep_id for k, r in found.items()} == {1: 2, 2: 2, 3: 2, 4: 4, 5: 4, 6: 6, 7: 7}
    assert found[1].group_size == 3 and found[2].kept and not found[1].kept
    assert found[3].text_sha256 == hashlib.sha256(b"onetwo").hexdigest()


def test_colliding_hashes_do_not_merge_texts(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    weak = exact.find_copies(docs, short_hash=lambda digest: F.lit("same"))
    assert sorted(weak.collect()) == sorted(exact.find_copies(docs).collect())


def test_dropping_copies_keeps_columns_and_empty_tables(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    left = exact.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 4, 6, 7]
    assert exact.drop_copies(docs.where("false")).isEmpty()


def test_word_count_splits_on_ascii_white_space_only(spark):
    texts = ["", " a", "a b\n\nc ", "a\u00a0b", "\x0b\x0c", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(mixing.count_words(F.col("t")).alias("n"))
    assert [r.n for r in got.collect()] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_targets_stop_at_the_limit_and_pass_on_the_rest(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 500), (None, 0)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # a may have 30 at most; b and c share the other 980 by 2 to 1.
    assert got == pytest.approx({"a": 30, "b": 980 * 2 / 3, "c": 980 / 3, None: 0})


def test_mix_meets_the_targets_and_repeats_whole_rows(spark):
    docs = spark.range(900).selectExpr(
        "id doc_id", "repeat('w ', cast(1 + id % 7 as int)) text", "if(id % 3 = 0, 'a', if(id % 3 = 1, 'b', null)) source", "'x' copies"
    )
    counts = mixing.repeat_counts(docs)
    taken = counts.groupBy("source").agg(F.sum(F.expr("size * copies")).alias("t"), F.first("target").alias("target"))
    assert all(abs(r.t - r.target) <= 7 for r in taken.collect())
    assert sorted(counts.collect(), key=str) == sorted(mixing.repeat_counts(docs.repartition(5)).collect(), key=str)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == counts.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(docs.where("false")).isEmpty()


def test_shards_are_contiguous_and_balanced(spark):
    docs = spark.range(1000).selectExpr("id doc_id", "if(id = 5, null, repeat('é', cast(id % 50 as int))) text", "1 shard")
    rows = sorted(shards.shard_by_bytes(docs, 8).collect())
    assert [r.shard for r in rows] == sorted(r.shard for r in rows) and {r.shard for r in rows} == set(range(8))
    sums = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert max(sums) - min(sums) <= 2 * (16 + 98)
    for s in range(8):
        assert [r.slot for r in rows if r.shard == s] == list(range(sum(r.shard == s for r in rows)))
    assert rows[7].text_crc32 == zlib.crc32("é".encode() * 7) and rows[5]["size"] == 16
    assert shards.shard_by_bytes(docs.where("false"), 8).isEmpty()


def test_longest_fitting_rule_wins(spark):
    rules = spark.createDataFrame(
        [("block", "net", "/"), ("allow", "shop.net", "/en"), ("block", "a.shop.net", "/en/x/")], "verdict string, host string, path string"
    )
    cases = {
        "http://SHOP.net/english": ("shop.net", "/english", "shop.net/en", "allow"),
        "http://a.shop.net/en/x/y?q#f": ("a.shop.net", "/en/x/y", "a.shop.net/en/x/", "block"),
        "http://myshop.net/en": ("myshop.net", "/en", "net/", "block"),
        "http://shop.net": ("shop.net", "", None, "allow"),
        "shop.net/en": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://" + "a." * 3000 + "net/" + "d/" * 3000: ("a." * 3000 + "net", "/" + "d/" * 3000, "net/", "block"),
    }
    pages = spark.createDataFrame([(u, "mine") for u in [*cases, None]], "url string, rule string")
    got = urls.judge_urls(pages, rules).collect()
    assert len(got) == len(cases) + 1
    assert all((r.host, r.path, r.rule, r.verdict) == cases[r.url] for r in got)
    assert {r.verdict for r in urls.judge_urls(pages, rules.where("false"), otherwise="block").collect()} == {"block"}
