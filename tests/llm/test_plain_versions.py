"""Operators against plain versions of the same work, and the pipeline stage by stage."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np

import corpus_pipeline
from scour.llm import chat, exact, grams, quality, urls
from scour.session import scratch_path


def test_conversation_digests_match_the_source(spark, sf001):
    turns = defaultdict(list)
    for r in spark.read.parquet(os.path.join(sf001, "conversations.parquet")).collect():
        turns[r["conv_id"]].append((r["turn"], r["role"] or "", r["text"] or ""))
    found = {r["conv_id"]: r for r in chat.conversation_digests(spark, sf001).collect()}
    assert found.keys() == turns.keys()
    for conv, rows in turns.items():
        rows.sort()
        learned = "".join(text for _, role, text in rows if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in rows)
        got = found[conv]
        assert got["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (got["loss_chars"], got["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert (got["n_turns"], got["formatted_chars"]) == (len(rows), sum(len(chat.render(role, text)[0]) for _, role, text in rows))


def test_exact_copies_match_a_dictionary_of_texts(spark, odd_dir):
    groups = defaultdict(list)
    for r in spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text").collect():
        text = r["text"] or ""
        groups[text.translate(dict.fromkeys(map(ord, exact.WHITE_SPACE)))].append((-len(text), r["doc_id"]))
    expected = {doc: (min(g)[1], len(g), hashlib.sha256(text.encode()).hexdigest()) for text, g in groups.items() for _, doc in g}
    found = exact.exact_copies(spark, odd_dir).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["text_sha256"]) for r in found} == expected and len(found) == len(expected)


def test_verdicts_match_trying_every_rule(spark):
    # Made-up hosts and paths from few parts, so that many rules fit each page.
    rng = random.Random(4)
    host = lambda most: ".".join(rng.choices(["a", "b", "net"], k=rng.randint(1, most)))
    path = lambda most: "/" + "".join(rng.choices(["x", "y/", "/"], k=rng.randint(0, most)))
    rules = {(host(2), path(3)): rng.choice(["allow", "block"]) for _ in range(40)}
    pages = [(host(4), path(5)) for _ in range(500)]
    found = urls.judge_urls(
        spark.createDataFrame([(f"http://{h}{p}",) for h, p in pages], "url string"),
        spark.createDataFrame([(v, h, p) for (h, p), v in rules.items()], "verdict string, host string, path string"),
    )
    for r in found.collect():
        fitting = [(h, p) for h, p in rules if f".{r['host']}".endswith(f".{h}") and r["path"].startswith(p)]
        if not fitting:
            assert (r["rule"], r["verdict"]) == (None, "allow")
            continue
        longest = max(len(h + p) for h, p in fitting)
        assert (r["rule"], r["verdict"]) in {(h + p, rules[h, p]) for h, p in fitting if len(h + p) == longest}


def test_descent_ends_where_no_step_improves():
    rng = np.random.default_rng(5)
    features = [np.sort(rng.choice(30, size=6, replace=False)) for _ in range(120)]
    good = np.array([int(f[0] < 3) if rng.random() < 0.9 else 1 for f in features])
    model = quality.QualityModel(rng.normal(size=30), np.zeros(30), 0.0, 1.0, 0.0)
    quality.descend(model, features, good, passes=2000, cost=1.0)
    rows = np.zeros((120, 31))
    for row, found in zip(rows, features):
        row[found], row[30] = grams.scaled(model.ratios, found), 1.0
    signs = np.where(good == 1, 1.0, -1.0)
    loss = lambda w: w @ w / 2 + np.maximum(0, 1 - signs * (rows @ w)).sum()
    fitted = np.append(model.weights, model.bias)
    assert loss(fitted) < loss(np.zeros(31))
    assert all(loss(fitted) <= loss(fitted + step) + 1e-6 for size in (1e-3, 1e-1) for step in rng.normal(scale=size, size=(500, 31)))


def folder_of(spark, docs, labels):
    folder = scratch_path(spark, "made-up-documents")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_does_its_part(spark):
    # Made-up documents: every fourth is junk, 1001 is an exact copy of 1 and 1002 nearly one of 2.
    rng = random.Random(6)
    word = lambda: "".join(rng.choices(["ta", "ko", "mi", "re", "su"], k=4))
    texts = {i: " ".join([word() for _ in range(40)] + ["###&&&"] * 3 * (i % 4 == 0)) for i in range(400)}
    labels = [(i, int(i % 4 > 0), 0) for i in texts]
    texts |= {1001: texts[1].replace(" ", "\n"), 1002: f"{texts[2]} more"}
    folder = folder_of(spark, [(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()], labels)
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:4]:
        path = scratch_path(spark, "stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        kept.append([r["doc_id"] for r in docs.select("doc_id").collect()])
    good = {i for i in texts if i % 4 or i > 400}
    assert set(kept[0]) == good
    assert set(kept[1]) == good - {1001} and len(kept[1]) == len(good) - 1
    assert set(kept[2]) == good - {1001, 1002} and len(kept[2]) == len(good) - 2
    words = sum(len(texts[i].split()) for i in kept[2])
    taken = sum(len(texts[i].split()) for i in kept[3] if i % 2 == 0)
    assert set(kept[3]) <= set(kept[2]) and abs(taken - words * 5 / 7) <= 0.02 * words
    packed = corpus_pipeline.STAGES[4][1](spark, docs, folder)
    assert packed.where("piece = 0").count() == len(kept[3])


def test_no_documents_pass_through(spark):
    assert corpus_pipeline.run(spark, folder_of(spark, [], [(1, 1, 0)])).isEmpty()
