"""Vector search, source mixing and the toxicity classifier."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from rollcall.llm import source_mixing, toxicity, vector_search


def test_top_k_matches_brute_force(spark, monkeypatch):
    r = random.Random(4)
    vectors = [(i, [r.choice([0.0, 0.0, r.gauss(0, 1), -0.5]) for _ in range(12)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(15)]  # ties
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 12), (500, [float("inf")] * 12), (None, [1.0]), (600, []), (601, [2.0, 1.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(5)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in [*vectors, (600, []), (601, [2.0, 1.0])]}
    expected = {}
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected[q] = [(k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])]
    for block in (4096, 2):
        monkeypatch.setattr(vector_search, "QUERY_BLOCK", block)
        found: dict = {}
        for x in vector_search.top_k(frame, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
            found.setdefault(x["query_id"], []).append((x["rank"], x["vec_id"], x["score"]))
        assert found == expected


def test_repeated_rows_find_each_other(spark):
    rows = [(0, [2.0]), (0, [2.0]), (0, [3.0]), (1, [1.0]), (1, [1.0]), (2, [5.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    expected = []
    for at, (query, v) in enumerate(rows):
        others = sorted((-int(v[0] * w[0]) << 20, i) for k, (i, w) in enumerate(rows) if k != at)
        expected += [(query, k + 1, i, -s) for k, (s, i) in enumerate(others[:3]) if query == 0]
    assert sorted(tuple(r) for r in vector_search.top_k(frame, F.col("vec_id") == 0, 3).collect()) == sorted(expected)


def test_fewer_candidates_than_k(spark):
    two = spark.createDataFrame([(0, [1.0]), (1, [1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.top_k(two, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 1024)]
    assert vector_search.top_k(two.limit(0), F.lit(True)).count() == 0


def test_targets_share_the_excess_by_weight(spark):
    sizes = [("a", 10), ("b", 1000), ("c", 500), ("d", 0), (None, 700)]
    found = {r["source"]: r["target"] for r in source_mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    caps, left, targets = {s: 3 * n for s, n in sizes}, 2210.0, {}
    while True:
        open_ = [s for s in caps if s not in targets]
        share = left / sum(weights[s] for s in open_)
        over = [s for s in open_ if share * weights[s] > caps[s]]
        if not over:
            break
        for s in over:
            targets[s] = caps[s]
            left -= caps[s]
    targets |= {s: share * weights[s] for s in open_}
    assert found == pytest.approx(targets)


def test_mix_comes_near_its_targets_and_reruns_agree(spark):
    r = random.Random(1)
    rows = [(i, r.choice(["a", "a", "a", "b", "c", None]), "w " * r.randint(0, 60), i) for i in range(600)] + [(900, "c", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    sized = docs.select("doc_id", "source", source_mixing.word_count(F.col("text")).alias("size"))
    planned = source_mixing.copies_per_document(sized)
    taken = planned.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(taken) == 4
    for t in taken:
        assert t["taken"] == pytest.approx(t["target"], rel=0.02)
    assert planned.agg(F.max("copies")).first()[0] <= 3
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, source_mixing.mix_documents(docs.repartition(3)).collect()))
    assert mixed.count() == planned.agg(F.sum("copies")).first()[0]
    assert source_mixing.mix_documents(docs.limit(0)).count() == 0


def toxic_corpus(n: int) -> list[tuple[int, str, int]]:
    """Made-up texts; one in four holds words of a made-up insulting vocabulary."""
    from tests.llm.conftest import words

    bad = ["grumblefink", "snotwhistle", "muckbrained"]
    rows = []
    for i in range(n):
        text, label = words(i % 40, 30) + words(i + 5000, 30), int(i % 4 == 0)
        if label:
            text[i % 50] = bad[i % 3]
        rows.append((i, " ".join(text), label))
    return rows


def test_classifier_on_held_out_texts(spark):
    rows = toxic_corpus(800)
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows] + [(9000, None, 0.0), (9001, "", 0.0), (9002, "abc", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(5, None), (None, 1), (0, 0)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where(~toxicity.held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(spark, model, F.col("text")).alias("s"))
    found = {r["doc_id"]: r for r in scored.collect()}
    assert all(0 <= r["s"] <= 1 for r in found.values())
    held_out = [(found[i]["s"] >= 0.5, bool(y)) for i, _, y in rows if found[i]["held_out"]]
    assert len(held_out) > 100
    assert sum(a == b for a, b in held_out) / len(held_out) > 0.95
    assert found[9000]["s"] == found[9001]["s"] < 0.5


def test_one_class_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, "more text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.train(docs, none).score("some text") < 1e-6
    assert toxicity.train(docs, spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, toxic int")).score("any") > 0.99


def test_mixing_leaves_texts_where_they_are(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", "a b c") for i in range(60)] + [(None, None, None)], "doc_id long, source string, text string")
    mixed = source_mixing.mix_documents(docs)
    assert "Exchange hashpartitioning" not in mixed._jdf.queryExecution().executedPlan().toString()
    assert {r["text"] for r in mixed.collect()} == {"a b c"}
