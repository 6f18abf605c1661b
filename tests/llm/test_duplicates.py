"""Similarity join, repeated passages and fingerprints against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

from rollcall.llm import fingerprints, near_duplicates, repeated_passages

SCHEMA = "doc_id long, text string"


def grams(text: str | None) -> frozenset:
    w = (text or "").encode().split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_similar_documents_match_all_pairs(spark, corpus):
    found = {r["doc_id"]: r for r in near_duplicates.similar_documents(spark.createDataFrame(corpus, SCHEMA)).collect()}
    assert len(found) == len(corpus)
    texts = defaultdict(list)
    for doc_id, text in corpus:
        texts[text or ""].append(doc_id)
    reps = {min(ids): grams(text) for text, ids in texts.items()}
    root = {rep: rep for rep in reps}
    links = Counter()
    for a in sorted(reps):
        for b in sorted(reps):
            if a < b and reps[a] and reps[b] and 5 * len(reps[a] & reps[b]) >= 4 * len(reps[a] | reps[b]):
                links[a] += 1
                links[b] += 1
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    assert sum(links.values()) > 100
    for ids in texts.values():
        for doc_id in ids:
            r = found[doc_id]
            assert (r["same_text_as"], r["class_id"], r["n_links"]) == (min(ids), root[min(ids)], links[min(ids)])


def test_large_buckets_and_groups_are_cut_into_blocks(spark, corpus, monkeypatch):
    docs = spark.createDataFrame(corpus, SCHEMA)
    whole = sorted(near_duplicates.similar_documents(docs).collect())
    monkeypatch.setattr(near_duplicates, "BUCKET", 4)
    monkeypatch.setattr(near_duplicates, "SKETCH_BLOCK", 5)
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", 5)
    assert sorted(near_duplicates.similar_documents(docs).collect()) == whole


def test_one_per_class_keeps_columns_and_rows_without_id(spark, corpus):
    rows = [(i, t, "x", "y") for i, t in [*corpus, corpus[0], (None, "no id"), (None, "no id")]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string, sketch string")
    kept = near_duplicates.one_per_class(docs)
    assert kept.columns == docs.columns
    ids = Counter(r["doc_id"] for r in kept.collect())
    assert ids.pop(None) == 2
    assert set(ids.values()) == {1}
    assert {i for i in ids if 1000 <= i < 3000} == {1000}
    assert near_duplicates.one_per_class(docs.limit(0)).count() == 0


def test_one_id_with_several_texts(spark):
    """Every text under a shared id keeps its own links, and only near copies go."""
    from tests.llm.conftest import words

    a, b, c = (words(i, 100) for i in (1, 2, 3))
    rows = [(1, a), (1, b), (1, [*b[:-1], "edit"]), (2, [*b[:-2], "edit", "more"]), (3, [*a, "end"]), (4, c), (4, c)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], SCHEMA).repartition(3)
    found = Counter(tuple(r) for r in near_duplicates.similar_documents(docs).collect())
    assert found == Counter([(1, 1, 1, 1), (1, 1, 1, 2), (1, 1, 1, 2), (2, 1, 2, 2), (3, 1, 3, 1), (4, 4, 4, 0), (4, 4, 4, 0)])
    kept = [(r["doc_id"], r["text"]) for r in near_duplicates.one_per_class(docs).collect()]
    assert Counter(i for i, _ in kept) == Counter([1, 1, 4])
    assert sorted(t == " ".join(a) for i, t in kept if i == 1) == [False, True]


def test_repeated_passages_match_brute_force(spark, corpus, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 7)
    monkeypatch.setattr(fingerprints, "RANGES", 4)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 30_000)
    docs = spark.createDataFrame(corpus, SCHEMA).repartition(3)
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeats(docs, "doc_id", "text").collect()}
    assert len(found) == len(corpus)
    seen, removed = set(), 0
    for doc_id, text in sorted(corpus):
        w = (text or "").split()
        gone = set()
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        removed += len(gone)
        assert tuple(found[doc_id])[1:] == (len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone))
    assert removed > 1000


def test_repeated_rows_and_empty_table(spark):
    text = " ".join(str(i) for i in range(25))
    docs = spark.createDataFrame([(1, text)] * 3, SCHEMA)
    assert sorted(r["n_removed"] for r in repeated_passages.remove_repeats(docs, "doc_id", "text").collect()) == [0, 25, 25]
    assert repeated_passages.remove_repeats(docs.limit(0), "doc_id", "text").count() == 0


def fingerprinted(spark, rows, folder):
    spark.createDataFrame(rows, "doc_id long, text string, block string, place string").write.parquet(f"{folder}/documents.parquet")
    return {r["doc_id"]: r for r in fingerprints.document_fingerprints(spark, str(folder)).collect()}


def test_fingerprints(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", 9)
    monkeypatch.setattr(fingerprints, "RANGES", 3)
    found = fingerprinted(spark, [(i, t, "x", None) for i, t in corpus], tmp_path)
    assert len(found) == len(corpus)
    in_order = sorted(corpus)
    for (doc_id, text), (_, following) in zip(in_order, [*in_order[1:], in_order[0]]):
        text, following, r = text or "", following or "", found[doc_id]
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert r["n_chars"] == len(text)
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert (r["fingerprint"] == "") == (not text.split())
        if text.split() and edited.split():
            a, b = Counter(text.split()), Counter(edited.split())
            assert abs(r["near_edited"] - similarity(a, b)) < 0.3
    assert len({found[2000 + i]["fingerprint"] for i in range(5)}) == 1
    assert found[2000]["near_next"] == 1.0
    assert found[0]["near_next"] < 0.1


def similarity(a: Counter, b: Counter) -> float:
    return sum((a & b).values()) / sum((a | b).values())


def test_collision_rate_is_the_generalised_jaccard_similarity(spark):
    """Averaged over many pairs, as one signature of 64 bins is only an estimate."""
    from pyspark.sql import functions as F

    from tests.llm.conftest import words

    rows = []
    for i in range(60):
        a = words(i, 300)
        rows += [(i, 0, " ".join(a)), (i, 1, " ".join(a[:200] + words(i + 1000, 100)))]
    signed = fingerprints.signatures(spark.createDataFrame(rows, "i int, side int, text string"), ["i", "side"], "text")
    a, b = (signed.where(F.col("side") == k).select("i", F.col("signature").alias(f"s{k}")) for k in (0, 1))
    mean = a.join(b, "i").agg(F.avg(fingerprints.likeness(F.col("s0"), F.col("s1")))).first()[0]
    assert abs(mean - 0.5) < 0.03


def test_single_and_no_documents(spark, tmp_path):
    only = fingerprinted(spark, [(3, "abcd efgh", None, None)], tmp_path / "one")[3]
    assert only["near_next"] == 1.0
    assert only["edited_sha256"] == hashlib.sha256(b"abcd efab").hexdigest()
    assert fingerprinted(spark, [], tmp_path / "none") == {}


def test_texts_outside_groups_may_share_a_slot(spark, monkeypatch):
    """The filter before the join only saves work: with a single slot, which lets every text through, nothing changes."""
    texts = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts + [t + " more" for t in texts[:5]])), "doc_id long, text string")
    filtered = sorted(map(tuple, near_duplicates.similar_documents(docs).collect()))
    monkeypatch.setattr(near_duplicates, "SLOTS", 1)
    assert sorted(map(tuple, near_duplicates.similar_documents(docs).collect())) == filtered
    assert sum(row[3] for row in filtered) == 10
