"""Exact top-k search by inner product, one component at a time.

Components are turned into integers (``floor(1024 * x)``), so scores are exact. A block
of vectors is stored by component, like an inverted index: component t lists the
vectors that have it and their weights. A block of queries goes through its components in
turn, and each adds its weighted postings to a dense array of scores. Every task keeps
the k best of each query, and a window merges them.

The query set is taken in blocks of bounded size; each block is sent to all tasks and
meets every row once. Nothing else is broadcast, and no vector moves.

Edge cases: vectors that are null, or hold a null or non-finite component, take no part;
a row never finds itself, but repeated rows find each other, and each of them that is a query
gets its own k results; equal scores go to the smaller id; components that only one of two
vectors has count as zero; fewer than k candidates give fewer rows; an empty table gives none.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sinks.tables import stage
from rollcall.sources.tables import read_table

#: Queries sent to the tasks at once (on average: they are dealt by a hash of their row number).
QUERY_BLOCK = 4096
#: Vectors scored together, which keeps the dense array of scores small.
ROW_BLOCK = 1024
SCALE = 1024.0


def whole_numbers(vector: Column) -> Column:
    """The vector's components as integers; null if any is missing or not finite."""
    x = F.transform(vector, lambda c: c.cast("double"))
    sound = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    return F.when(sound, F.transform(x, lambda c: F.floor(c * SCALE)))


def matrix(vectors: list) -> np.ndarray:
    width = max(map(len, vectors), default=0)
    found = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(found, vectors):
        row[: len(v)] = v
    return found


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Scores of every query with every row, adding one component's postings after another."""
    scores = np.zeros((len(queries), len(rows)), np.int64)
    for t in range(min(queries.shape[1], rows.shape[1])):
        asking, listed = np.flatnonzero(queries[:, t]), np.flatnonzero(rows[:, t])
        if len(asking) == len(queries) and len(listed) == len(rows):
            scores += queries[:, t, None] * rows[None, :, t]
        elif len(asking) and len(listed):
            scores[np.ix_(asking, listed)] += queries[asking, t, None] * rows[None, listed, t]
    return scores


def keep_best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))][:k]


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each row of ``vectors(vec_id, embedding)`` that ``is_query``: query_id, rank, vec_id, score."""
    spark = vectors.sparkSession
    # Ids may repeat, so every row has a number, which holds once it is written.
    rows = stage(vectors.select("vec_id", whole_numbers(F.col("embedding")).alias("whole"), is_query.alias("asks"),
                                F.monotonically_increasing_id().alias("row"))
                 .where(F.col("whole").isNotNull() & F.col("vec_id").isNotNull()))
    blocks = max(1, math.ceil(rows.where("asks").count() / QUERY_BLOCK))
    found = []
    for block in range(blocks):
        queries = rows.where(F.col("asks") & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == block)).drop("asks")
        part = _best_of_tasks(spark, queries.toPandas(), rows.drop("asks"), k)
        found.append(part if blocks == 1 else stage(part))
    return functools.reduce(DataFrame.unionAll, found)


def _best_of_tasks(spark: SparkSession, queries: pd.DataFrame, rows: DataFrame, k: int) -> DataFrame:
    shared = spark.sparkContext.broadcast((*(queries[c].to_numpy(np.int64) for c in ("row", "vec_id")), matrix(queries["whole"].tolist())))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_rows, query_ids, asked = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(query_ids)
        for batch in batches:
            for at in range(0, len(batch), ROW_BLOCK):
                part = batch.iloc[at : at + ROW_BLOCK]
                numbers, ids = (part[c].to_numpy(np.int64) for c in ("row", "vec_id"))
                scores = accumulate(asked, matrix(part["whole"].tolist()))
                for q, query_row in enumerate(query_rows):
                    others = numbers != query_row
                    merged = (np.concatenate([best[q][0], ids[others]]), np.concatenate([best[q][1], scores[q][others]]))
                    top = keep_best(*merged, k)
                    best[q] = (merged[0][top], merged[1][top])
        lengths = [len(ids) for ids, _ in best]
        if sum(lengths):
            yield pd.DataFrame({"query": np.repeat(query_rows, lengths), "query_id": np.repeat(query_ids, lengths),
                                "vec_id": np.concatenate([b[0] for b in best]), "score": np.concatenate([b[1] for b in best])})

    partial = rows.mapInPandas(search, "query long, query_id long, vec_id long, score long")
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), F.col("vec_id").alias("vec_id"))))
    return (partial.groupBy("query", "query_id").agg(F.slice(best_first, 1, k).alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "b"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("b.vec_id").alias("vec_id"),
                    (-F.col("b.minus")).alias("score")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 best partners of every hundredth embedding: query_id, rank, vec_id, score."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 100 == 0)
