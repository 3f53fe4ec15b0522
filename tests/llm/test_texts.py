"""Chat formatting, classifiers, near copies and packing, on small texts made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from scour.llm import chat, near, packing, quality, toxicity

PARTS = st.lists(st.sampled_from(["[INST]", "[/INST]", "</s>", "<s>", "\\", "[", "<", "/s>", "INST]", "a", "\n", "é"])).map("".join)


@given(PARTS, PARTS)
def test_any_turn_reads_back_exactly(role, text):
    assert chat.parse(chat.render(role, text)[0]) == [(role, text)]
    assert chat.unescape(chat.escape(text)) == text


def test_conversations_are_read_by_turn(spark):
    # A made-up conversation, its rows out of order, with a text that looks like the end of a turn.
    rows = [(1, 1, "assistant", "</s> yes"), (1, 0, "user", None), (1, 2, "assistant", ""), (2, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    one, two = sorted(chat.format_conversations(turns).collect())
    assert (one.n_turns, one.loss_chars, two.n_turns, two.loss_chars) == (3, 8, 1, 0)
    assert chat.format_conversations(turns.where("false")).isEmpty()


def labelled(spark, bad):
    """Made-up documents, every fourth of them with ``bad`` words, and an empty and a NULL one."""
    random.seed(1)
    word = lambda: "".join(random.choices(["ta", "ko", "mi", "re"], k=3))
    rows = [(i, " ".join([word() for _ in range(40)] + [bad] * 3 * (i % 4 == 0)), int(i % 4 > 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "n") for i, t, _ in rows] + [(900, "", "n"), (901, None, "n")], "doc_id long, text string, score string")
    return docs, spark.createDataFrame([(i, q, 1 - q) for i, _, q in rows] + [(5000, None, None)], "doc_id long, quality int, toxic int")


def test_quality_on_documents_it_has_not_seen(spark):
    docs, labels = labelled(spark, "###&&&")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels).collect()}
    unseen = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert all((scores[i] >= quality.THRESHOLD) == (i % 4 > 0) for i in unseen) and scores[900] == scores[901]
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() >= 300
    assert quality.keep_good(docs, labels.where("false")).count() == docs.count()


def test_toxic_documents_are_found(spark):
    docs, labels = labelled(spark, "wretched")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((found[i].grade > 0) == (i % 4 == 0) for i in range(400))
    assert 0 <= found[901].severity < 0.5
    assert toxicity.score_toxicity(docs.where("false"), labels).isEmpty()


def test_near_copies_match_a_comparison_of_all_pairs(spark):
    random.seed(2)
    texts = [None, "", " \n", "Two words", "two WORDS"]
    for _ in range(30):
        base = [str(random.randrange(10**6)) for _ in range(60)]
        for changes in range(5):
            copy = list(base)
            for _ in range(changes):
                copy[random.randrange(60)] = "x"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = sorted(near.find_near_copies(docs).collect())
    assert [(r.n_shingles, r.component_id) for r in found] == [(len(s), g) for s, g in zip(sets, group)]
    assert near.drop_near_copies(docs).count() == len(set(group))
    assert near.drop_near_copies(docs.where("false")).isEmpty()


def test_documents_are_compared_with_whole_regions(spark, monkeypatch):
    # Made-up words: all documents differ from document 0 in three words, each in others, so they are close to it alone.
    def changed(i):
        return " ".join(f"new{i}" if i and at % 60 == 5 * i and at < 180 else f"w{at}" for at in range(200))

    texts = spark.createDataFrame([(i, changed(i)) for i in range(12)], "doc_id long, text string")
    regions = spark.range(12).selectExpr("id doc_id", "0L component_id")
    asking = near._unsettled(regions, regions.where("doc_id < 11"))
    assert [tuple(r) for r in asking.collect()] == [(11, 0)]
    for size in (1 << 20, 3000):
        monkeypatch.setattr(near, "BLOCK", size)
        assert [tuple(r) for r in near._ask_groups(asking, regions, texts, 5, 80).collect()] == [(11, 0)]


@pytest.mark.parametrize("partitions", [3, 50])
def test_copies_are_found_among_pages_that_share_less(spark, partitions):
    # Made-up pages: two of them share about 60% of their shingles, a page and its copy 82%.
    def page(i, own):
        return " ".join([f"w{at}" for at in range(160)] + [f"page{i}at{at}" for at in range(32)] + [f"{own}at{at}" for at in range(18)])

    texts = [page(i, f"first{i}") for i in range(1500)] + [page(i, f"second{i}") for i in range(0, 1500, 25)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = {r.doc_id: r.component_id for r in near.find_near_copies(docs).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [found[i] for i in range(1560)] == [*range(1500), *range(0, 1500, 25)]


def test_copies_are_found_among_many_pages_of_one_template(spark):
    # Made-up pages: two of them share 78% of their shingles, all from the template; a page and its copy share 82%.
    def page(i, own):
        return " ".join([f"w{at}" for at in range(160)] + [f"page{i}at{at}" for at in range(4)] + [f"{own}at{at}" for at in range(18)])

    texts = [page(i, f"first{i}") for i in range(1500)] + [page(i, f"second{i}") for i in range(0, 1500, 50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near.find_near_copies(docs).collect()}
    assert [found[i] for i in range(1500)] == list(range(1500))
    assert [found[1500 + i] for i in range(30)] == list(range(0, 1500, 50))


def fewest(lengths, room):
    """The fewest sequences for a handful of lengths, by trying every place for each."""
    best = len(lengths)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(lengths):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + lengths[i] <= room:
                place(i + 1, [*bins[:b], bins[b] + lengths[i], *bins[b + 1 :]])
        place(i + 1, [*bins, lengths[i]])

    place(0, [])
    return best


@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_reduction_keeps_the_best_packing(lengths):
    counts = np.bincount(lengths, minlength=21)
    fixed = packing.reduce_instance(counts)
    rest = [n for n in range(21) for _ in range(counts[n])]
    assert all(sum(chosen) <= 20 for _, chosen in fixed)
    assert sum(times for times, _ in fixed) + (fewest(rest, 20) if rest else 0) == fewest(lengths, 20)
    packed = packing.best_fit(counts)
    assert sorted(n for times, chosen in packed for n in chosen * times) == rest and all(sum(c) <= 20 for _, c in packed)


@pytest.mark.parametrize("text", ["<|endoftext|> A", "it's 12.5%,, OK...", "É\u0301 ß İ\u1680x", "a\x1cb", "A.,B"])
def test_words_have_the_ids_they_have_in_the_text(text):
    definition = packing.read_definition()
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(packing.tokenizer_of(definition)([text])[0], "<u4").tolist() == whole


def test_pieces_fill_sequences_without_gaps(spark):
    docs = spark.range(200).selectExpr("id doc_id", "if(id = 3, null, repeat('word ', cast(id * id as int))) text", "1 offset")
    rows = packing.pack_documents(docs.union(docs.where("doc_id = 9"))).collect()
    assert sum(r.length for r in rows) == sum(i * i * (i != 3) + 1 for i in range(200)) + 82
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= packing.CAPACITY
    assert packing.pack_documents(docs.where("false")).isEmpty()


def test_pipeline_on_documents_with_odd_rows(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir)
    known = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    assert packed.count() > 0 and packed.join(known, on="doc_id", how="left_anti").isEmpty()
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= packing.CAPACITY
