"""From raw documents to token ids for training, in five stages.

Every stage works on all documents that the stage before it kept. Its result is written as
Parquet in the shared folder and read again, so a lost executor repeats one stage at most.
All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.byte_pairs import encode_documents, tokenizer_file
from rollcall.llm.near_duplicates import one_per_class
from rollcall.llm.secret_scan import redact
from rollcall.llm.source_mixing import mix_documents
from rollcall.llm.toxicity import toxicity_score, train
from rollcall.sinks.tables import stage
from rollcall.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on all ``labels`` scores below 0.5."""
    model = train(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_score(spark, model, F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of similar texts."""
    return one_per_class(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials and random keys taken out of their texts."""
    return redact(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned out until every source has its share of words."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document in place of its text."""
    return encode_documents(docs.select("doc_id", "lang", "source", "text"), tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_pairs", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, function in STAGES:
        docs = stage(function(spark, docs, tables_dir))
    return docs
