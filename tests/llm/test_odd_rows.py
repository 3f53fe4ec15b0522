"""Every operator on rows with NULLs in any column, repeated rows and clashing column names, all made up for the tests."""

import pytest

from scour.llm import chat, exact, mixing, near, packing, quality, shards, toxicity, urls, vectors

LONG = "many words " * 30_000


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "one two three"), (1, "one two three"), (2, None), (None, None), (None, "one two three"), (3, ""), (4, LONG), (2**60 + 1, "x")]
    columns = "doc_id long, text string, source string, score int, size int, copies int, label int, piece int, kept int, shard int, hash int"
    return spark.createDataFrame([(*r, None, *range(8)) for r in rows], columns).coalesce(1)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (4, 0, 1), (None, 1, 1), (2, None, None), (1, 1, 0)], "doc_id long, quality int, toxic int")


REPORTS = {
    "quality": lambda docs, labels: quality.score_quality(docs, labels),
    "toxicity": lambda docs, labels: toxicity.score_toxicity(docs, labels),
    "exact": lambda docs, labels: exact.find_copies(docs),
    "near": lambda docs, labels: near.find_near_copies(docs),
    "mixing": lambda docs, labels: mixing.repeat_counts(docs),
    "shards": lambda docs, labels: shards.shard_by_bytes(docs, 3),
}


@pytest.mark.parametrize("name", REPORTS)
def test_every_row_is_reported_under_its_own_id(docs, labels, name):
    found = [r.doc_id for r in REPORTS[name](docs, labels).collect()]
    assert sorted(found, key=str) == sorted((r.doc_id for r in docs.collect()), key=str)


def test_rows_without_id_stay_and_displace_no_other(docs):
    for found in (exact.find_copies(docs), near.find_near_copies(docs)):
        assert {r.doc_id: r.kept for r in found.collect()}.items() >= {(1, True), (None, True), (4, True)}


def test_every_row_is_packed_under_its_own_id(docs):
    pieces = packing.pack_documents(docs).collect()
    assert sorted((r.doc_id for r in pieces if r.piece == 0), key=str) == sorted((r.doc_id for r in docs.collect()), key=str)


def test_filters_keep_columns_and_rows_without_id(docs, labels):
    for left in (quality.keep_good(docs, labels, threshold=0.0), exact.drop_copies(docs), near.drop_near_copies(docs)):
        assert left.columns == docs.columns and left.where("doc_id is null").count() > 0


def test_conversations_without_id_are_one(spark):
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "b"), (2**60 + 1, None, None, None), (7, 0, "assistant", LONG)]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, formatted int")
    found = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.format_conversations(turns).collect()}
    assert found == {None: (2, 1), 2**60 + 1: (1, 0), 7: (1, len(LONG))}


def test_vectors_without_id_are_linked_with_nothing_but_copies(spark):
    rows = [(None, [1.0, 0.0], 1), (2**60 + 1, [0.0, 1.0], 1), (5, [0.0, 2.0], 1), (6, None, None)]
    found = vectors.find_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {None: (0, None), 2**60 + 1: (1, 5), 5: (1, 5), 6: (0, 6)}


def test_rules_with_missing_parts_fit_nothing(spark):
    pages = spark.createDataFrame([("http://a.b/c",), (None,)], "url string")
    rules = spark.createDataFrame([(None, "b", "/"), ("block", None, "/"), ("block", "b", None)], "verdict string, host string, path string")
    assert {r.verdict for r in urls.judge_urls(pages, rules).collect()} == {"allow"}
