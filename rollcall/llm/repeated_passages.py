"""Removing passages that already occur earlier in the corpus.

Passages are found by window hashing: every ``WINDOW`` words in a row are hashed, and the words
of each window that earlier text contains too are removed. Documents are dealt into blocks in
id order. Each block is indexed by the hashes of its windows, and the indexes meet by hash:
every shard of hashes tells each block which of its windows an earlier block has. Then a
block's documents are compared in order with those windows and the block's own earlier text.
Windows that overlap join into longer passages, also across two sources.

Only 8 bytes per window and block travel, and texts are dealt once. Hashes have 64
bits: a window of a corpus of n windows is taken for another with probability n / 2**64.

Edge cases: null counts as empty text; texts shorter than a window are kept; of equal
texts the one with the smallest id stays; rows with equal ids are taken in order of
their text; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.fingerprints import id_blocks
from rollcall.llm.word_hashes import slices, window_hashes, word_hashes
from rollcall.sinks.tables import stage
from rollcall.sources.tables import read_table

#: Words that must repeat in a row.
WINDOW = 20
#: Bytes of text whose windows meet in one shard.
SHARD_BYTES = 12_000_000


def index_entries(batches: Iterator[pd.DataFrame], shards: int, window: int) -> Iterator[pd.DataFrame]:
    """The distinct window hashes of ``(block, text)`` rows, as one sorted array per shard and block."""
    edges = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
    for batch in batches:
        batch = batch.sort_values("block", kind="stable")
        blocks, found = batch["block"].to_numpy(), []
        for start, texts in slices(batch["text"].tolist()):
            words, owner = word_hashes(texts)
            hashes, whole = window_hashes(words, owner, window)
            block_of = blocks[start + owner[: len(hashes)]]
            hashes, block_of = hashes[whole], block_of[whole]
            cuts = np.flatnonzero(np.diff(block_of)) + 1
            for first, part in zip([0, *cuts], np.split(hashes, cuts)):
                if len(part):
                    part = np.unique(part)
                    for shard, piece in enumerate(np.split(part, np.searchsorted(part, edges))):
                        if len(piece):
                            found.append((shard, block_of[first], piece.tobytes()))
        yield pd.DataFrame(found, columns=["shard", "block", "hashes"])


def seen_before(shard: pd.DataFrame) -> pd.DataFrame:
    """For each block, the hashes of the shard that an earlier block has too."""
    shard = shard.sort_values("block", kind="stable")
    arrays = [np.frombuffer(h, np.uint64) for h in shard["hashes"]]
    hashes = np.concatenate(arrays)
    block = np.repeat(shard["block"].to_numpy(), [len(a) for a in arrays])
    order = np.argsort(hashes, kind="stable")
    hashes, block = hashes[order], block[order]
    first = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    earliest = np.repeat(block[first], np.diff(first, append=len(hashes)))
    later = block > earliest
    repeated = pd.DataFrame({"block": block[later], "hash": hashes[later]}).groupby("block")["hash"]
    return pd.DataFrame([(b, h.to_numpy().tobytes()) for b, h in repeated], columns=["block", "hashes"])


def parse_block(docs: pd.DataFrame, repeated: pd.DataFrame, window: int) -> pd.DataFrame:
    """A block's documents without the words of their repeated windows."""
    docs = docs.sort_values(["key", "text"], kind="stable", na_position="first")
    known = np.unique(np.frombuffer(b"".join(repeated["hashes"]), np.uint64))
    parts = []
    for _, texts in slices(docs["text"].tolist()):
        words, owner = word_hashes(texts)
        hashes, whole = window_hashes(words, owner, window)
        inside = np.flatnonzero(whole)
        parts.append((texts, owner, inside, hashes[inside]))
    hashes = np.concatenate([p[3] for p in parts])
    found = np.ones(len(hashes), bool)
    found[np.unique(hashes, return_index=True)[1]] = False  # the first in the block is no repeat
    if len(known):
        found |= known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
    rows, at = [], 0
    for texts, owner, inside, own in parts:
        starts = inside[found[at : at + len(own)]]
        at += len(own)
        # Repeated passages: words from the start of a found window up to its end.
        depth = np.zeros(len(owner) + 1, np.int32)
        np.add.at(depth, starts, 1)
        np.add.at(depth, starts + window, -1)
        kept = np.cumsum(depth[:-1]) == 0
        bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
        for text, a, b in zip(texts, bounds, bounds[1:]):
            stay = kept[a:b]
            rows.append((b - a, b - a - int(stay.sum()), b" ".join(compress(text.split(), stay)).decode("utf-8")))
    result = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
    return result.assign(key=docs["key"].to_numpy())[["key", "n_words", "n_removed", "kept"]]


def remove_repeats(docs: DataFrame, key: str, text: str, window: int = WINDOW) -> DataFrame:
    """For every document its ``key``, ``n_words``, ``n_removed`` and the ``kept`` words, joined by spaces."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    shards = max(1, math.ceil(size / SHARD_BYTES))
    rows = docs.select(id_blocks(docs, key).alias("block"), F.col(key).alias("key"), F.col(text).alias("text"))
    entries = rows.select("block", "text").mapInPandas(
        lambda batches: index_entries(batches, shards, window), "shard int, block long, hashes binary")
    repeated = stage(entries.groupBy("shard").applyInPandas(seen_before, "block long, hashes binary"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, n_words long, n_removed long, kept string"
    return (rows.groupBy("block").cogroup(repeated.groupBy("block"))
            .applyInPandas(lambda d, r: parse_block(d, r, window), schema).withColumnRenamed("key", key))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps: doc_id, n_words, n_removed, kept_sha256."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeats(docs, "doc_id", "text").select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
