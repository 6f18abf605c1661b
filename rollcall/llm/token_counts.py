"""Token counts of texts, without keeping token ids.

Each text is reduced to its pre-tokens and how often each occurs. Every distinct
pre-token of a task is then cut into pieces once, and a text's count is the sum of pieces
times frequency. Words repeat so much that this is a small part of tokenizing every text.

The pre-token frequencies and the piece counts meet inside the task that read the
texts. Joining them across the cluster would move every word of the corpus.

Edge cases: null counts as empty text, with 0 tokens and 0 bytes; added tokens inside
a text (such as ``<|endoftext|>``) count as one, as the library does by default.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.byte_pairs import REMEMBERED, BytePairs, read_tokenizer, slices, tokenizer_file
from rollcall.sources.tables import read_table


class PieceCounter:
    """Counts tokens, cutting every distinct pre-token into pieces once."""

    def __init__(self, tokenizer: str):
        self.pairs = BytePairs(tokenizer)
        self.n_pieces: dict[str, int] = {}

    def count(self, texts: list[str | None]) -> list[int]:
        frequencies = [Counter(self.pairs.pieces(t or "")) for t in texts]
        if len(self.n_pieces) > REMEMBERED:
            self.n_pieces.clear()
        self.n_pieces.update(dict.fromkeys(self.pairs.added, 1))
        new = list(set().union(*frequencies) - self.n_pieces.keys())
        if new:
            self.n_pieces.update(zip(new, self.pairs.lengths(new)))
        return [sum(n * self.n_pieces[p] for p, n in found.items()) for found in frequencies]


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """The number of tokens of a text column, by the tokenizer file at ``path``."""
    shared = spark.sparkContext.broadcast(read_tokenizer(path))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(shared.value)
        for texts in batches:
            yield pd.Series([n for part in slices(texts.tolist()) for n in counter.count(part)], dtype="int64")

    return count(text)


def document_tokens(spark: SparkSession, tables_dir: str, limit: int = 512) -> DataFrame:
    """Every document's length: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens)."""
    docs = read_table(spark, tables_dir, "documents")
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count(spark, F.col("text"), tokenizer_file()).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
