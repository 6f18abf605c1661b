"""Toxicity scores from a character n-gram linear classifier.

Features are the distinct character n-grams of the lower-cased text, hashed into a
fixed number of slots. Each is scaled by its naive Bayes log-count ratio (how much
more often it occurs in toxic than in other examples), and a logistic regression is
trained on the scaled features. The ratios make rare but telling n-grams count.

Training uses at most ``SAMPLE_PER_CLASS`` labelled texts of each class, chosen by a
hash of their ids. Scoring reads every whole text in Arrow batches; the model is one
array of ``SLOTS`` numbers, which is all that is sent to the executors.

Edge cases: null and empty texts have no n-grams and get the model's base score;
a text shorter than an n-gram has no features of that length; a document labelled
more than once is toxic if any label says so; with examples of only one class, or of
none, every text gets the share of toxic labels (0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.tables import read_table

NGRAM_LENGTHS = (4, 6)
SLOTS = 1 << 20
#: Bound on the training sample: labelled texts per class.
SAMPLE_PER_CLASS = 4000
EPOCHS = 60
STEP = 0.3
#: Pull of the weights towards zero.
RIDGE = 1e-3
#: Standard errors by which a log-count ratio must differ from zero to count.
NOISE = 3.5


def ngram_slots(text: str | None) -> np.ndarray:
    """The slots of the text's distinct n-grams."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    found = []
    for n in NGRAM_LENGTHS:
        size = len(codes) - n + 1
        if size > 0:
            h = np.full(size, n, np.uint32)
            for k in range(n):
                h *= np.uint32(0x01000193)
                h ^= codes[k : k + size]
            h ^= h >> np.uint32(15)
            h *= np.uint32(0x85EBCA6B)
            found.append(h >> np.uint32(12))
    if not found:
        return np.empty(0, np.uint32)
    slots = np.concatenate(found)
    last = _scratch()
    order = np.arange(len(slots), dtype=np.int32)
    last[slots] = order
    return slots[last[slots] == order]


def _scratch(kept: list = []) -> np.ndarray:
    """One work array per process; every use overwrites what it reads."""
    if not kept:
        kept.append(np.zeros(SLOTS, np.int32))
    return kept[0]


class ToxicityModel:
    """``score = logistic(bias + sum of the weights of the text's slots)``."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | None) -> float:
        margin = self.bias + float(self.weights[ngram_slots(text)].sum(dtype=np.float64))
        return 1.0 / (1.0 + np.exp(-min(max(margin, -30.0), 30.0)))

    @classmethod
    def fit(cls, texts: list[str | None], toxic: list[int], base_rate: float) -> ToxicityModel:
        """``base_rate`` is the share of toxic texts among all, which the balanced sample hides."""
        y = np.asarray(toxic, np.float64)
        if len(y) == 0 or y.min() == y.max():
            rate = min(max(base_rate, 1e-9), 1 - 1e-9)
            return cls(np.zeros(SLOTS, np.float32), float(np.log(rate / (1 - rate))))
        rows = [ngram_slots(t) for t in texts]
        seen = [np.ones(SLOTS), np.ones(SLOTS)]
        for slots, label in zip(rows, toxic):
            seen[label][slots] += 1
        ratio = np.log(seen[1] / (y.sum() + 2)) - np.log(seen[0] / (len(y) - y.sum() + 2))
        # A ratio within a few standard errors of zero says nothing.
        ratio[np.abs(ratio) < NOISE * np.sqrt(1 / seen[0] + 1 / seen[1])] = 0.0
        rows = [r[ratio[r] != 0] for r in rows]
        lengths = np.array([len(r) for r in rows])
        slots = np.concatenate(rows) if lengths.sum() else np.empty(0, np.uint32)
        owner = np.repeat(np.arange(len(rows)), lengths)
        names, column = np.unique(slots, return_inverse=True)
        scale = ratio[names]
        v, bias = np.zeros(len(names)), 0.0
        step_v, step_b = np.full(len(names), 1e-8), 1e-8
        share = np.where(y == 1, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
        for _ in range(EPOCHS):
            margin = bias + np.bincount(owner, (v * scale)[column], len(rows))
            error = share * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y)
            slope = np.bincount(column, error[owner], len(names)) * scale + RIDGE * v
            step_v += slope**2
            v -= STEP * slope / np.sqrt(step_v)
            step_b += error.sum() ** 2
            bias -= STEP * error.sum() / np.sqrt(step_b)
        weights = np.zeros(SLOTS, np.float32)
        weights[names] = v * scale
        return cls(weights, float(bias + np.log(max(base_rate, 1e-9) / max(1 - base_rate, 1e-9)) / 2))


def train(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit the classifier on ``labels(doc_id, toxic)`` with the texts of ``docs(doc_id, text)``.

    One task fits it on the bounded sample; only the weights come back.
    """
    marks = (labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
             .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")))
    total, bad = marks.agg(F.count("*"), F.sum("toxic")).first()
    base_rate = (bad or 0) / (total or 1)
    by_hash = [F.xxhash64(F.lit("sample"), F.col("doc_id")), F.col("doc_id")]
    clean, toxic = (marks.where(F.col("toxic") == k).orderBy(*by_hash).limit(sample_per_class) for k in (0, 1))
    # The sample is bounded, so its ids travel as a broadcast and only its texts are shuffled.
    sample = docs.select("doc_id", "text").join(F.broadcast(clean.unionByName(toxic)), "doc_id")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"], kind="stable")
        model = ToxicityModel.fit(rows["text"].tolist(), rows["toxic"].tolist(), base_rate)
        used = np.flatnonzero(model.weights)
        return pd.DataFrame({"slots": [used.astype("<i4").tobytes()], "weights": [model.weights[used].tobytes()], "bias": [model.bias]})

    fitted = sample.groupBy().applyInPandas(fit, "slots binary, weights binary, bias double").first()
    if fitted is None:
        return ToxicityModel.fit([], [], base_rate)
    weights = np.zeros(SLOTS, np.float32)
    weights[np.frombuffer(fitted["slots"], "<i4")] = np.frombuffer(fitted["weights"], np.float32)
    return ToxicityModel(weights, fitted["bias"])


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: Column) -> Column:
    """The model's score of a text column, between 0 and 1."""
    shared = spark.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        here = ToxicityModel(*shared.value)
        for texts in batches:
            yield pd.Series([here.score(t) for t in texts], dtype="float64")

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, kept away from training to measure the scores."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score, predicted (1 from a score of 0.5)."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
