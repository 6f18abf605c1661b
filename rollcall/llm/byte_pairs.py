"""Byte-pair encoding and decoding with an index of pair positions.

A text is cut into pre-tokens (words with their leading space, numbers, punctuation,
white space). The distinct pre-tokens of an Arrow batch are laid out as one
sequence of bytes, and an index maps every adjacent pair of symbols to all its
positions. Merges are applied in ascending rank, each to all positions of its pair at
once, and only the lists of the neighbouring pairs are updated. So one pass over the
active ranks encodes the whole batch, and a text's ids are then joined from its
pre-tokens.

The tokenizer file (``tokenizers`` JSON, byte-level BPE) is read once on the driver
program and sent to the executors, a few megabytes whatever the corpus.

Edge cases: null counts as empty text; an empty text has no ids and decodes to an
empty text; the strings of added tokens (such as ``<|endoftext|>``) inside a text
become their single id, as the library does by default.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from rollcall.sources.tables import read_table

#: The pre-token pattern of byte-level tokenizers: words, numbers, English endings, other signs, white space.
PRE_TOKEN = r" ?\p{L}+| ?\p{N}+|'(?:[stmd]|re|ve|ll)| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bits of the right symbol in a pair's key.
PAIR = 24
#: Marks in a sequence: between words, and where a symbol was merged into its neighbour.
GAP, MERGED = -1, -2
#: Positions from which a merge is done on arrays instead of one by one.
MANY = 300
#: Encoded pre-tokens kept between batches of one task; beyond it the memory is cleared.
REMEMBERED = 600_000


def byte_of_character() -> dict[str, int]:
    """The printable stand-in for each byte in the vocabulary.

    Printable Latin-1 characters stand for their own byte; the other bytes, in order, for
    the characters from code point 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer's path in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The file's text, checked to be a tokenizer of the kind this module encodes."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    before = spec["pre_tokenizer"] or {}
    if (spec["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
            or not before.get("use_regex", True) or spec["normalizer"] or spec["model"].get("ignore_merges")
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
        raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
    return text


class PairIndex:
    """A sequence of symbols, linked both ways, with the positions of every pair that can merge."""

    def __init__(self, symbols: np.ndarray, ranks: dict[int, int]):
        n = len(symbols)
        # Each array has two faces over the same memory: numpy for long lists of positions,
        # and array.array, whose single elements are much faster to read, for short ones.
        self.symbols, self.afters, self.befores = (
            array("q", x.astype(np.int64).tobytes()) for x in (symbols, np.arange(1, n + 1), np.arange(-1, n - 1)))
        self.symbol, self.after, self.before = (
            np.frombuffer(x, np.int64) for x in (self.symbols, self.afters, self.befores))
        self.ranks = ranks
        self.places: dict[int, list[int]] = {}
        self.active: list[int] = []
        self.add_all(self.symbol[:-1], self.symbol[1:], np.arange(n - 1))

    def add(self, left: int, right: int, positions: list[int]) -> None:
        rank = self.ranks.get((left << PAIR) | right)
        if rank is not None:
            if rank in self.places:
                self.places[rank] += positions
            else:
                self.places[rank] = positions
                heapq.heappush(self.active, rank)

    def add_all(self, left: np.ndarray, right: np.ndarray, positions: np.ndarray) -> None:
        """Index many pairs at once, given by their symbols and the position of the left one."""
        inside = (left >= 0) & (right >= 0)
        pairs, positions = ((left << PAIR) | right)[inside], positions[inside]
        order = np.argsort(pairs, kind="stable")
        pairs, positions = pairs[order], positions[order]
        starts = np.flatnonzero(np.diff(pairs, prepend=-1)).tolist()
        for a, b in zip(starts, [*starts[1:], len(pairs)]):
            pair = int(pairs[a])
            self.add(pair >> PAIR, pair & ((1 << PAIR) - 1), positions[a:b].tolist())

    def apply(self, rank: int, left: int, right: int, merged: int) -> None:
        """Merge the pair at all its positions and update the lists of its neighbours."""
        here = self.places.pop(rank)
        if len(here) >= MANY and left != right:
            at = np.array(here)
            at = at[self.symbol[at] == left]
            at = at[self.symbol[self.after[at]] == right]
            gone, previous = self.after[at], self.before[at]
            following = self.after[gone]
            self.symbol[at], self.symbol[gone] = merged, MERGED
            self.after[at], self.before[following] = following, at
            new = np.full(len(at), merged)
            self.add_all(self.symbol[previous], new, previous)
            self.add_all(new, self.symbol[following], at)
            return
        symbols, after, before = self.symbols, self.afters, self.befores
        if left == right:
            here.sort()  # in a run of equal symbols the leftmost pairs merge
        for i in here:
            j = after[i]
            if symbols[i] != left or symbols[j] != right:
                continue  # an earlier merge took one of the two
            k, h = after[j], before[i]
            symbols[i], symbols[j] = merged, MERGED
            after[i], before[k] = k, i
            if symbols[h] >= 0:
                self.add(symbols[h], merged, [h])
            if symbols[k] >= 0:
                self.add(merged, symbols[k], [i])


class BytePairs:
    """Encodes and decodes batches of texts."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        byte, vocab = byte_of_character(), spec["model"]["vocab"]
        self.text_of = {i: bytes(byte[c] for c in token) for token, i in vocab.items()}
        self.id_of_byte = np.zeros(256, np.int64)
        for character, b in byte.items():
            self.id_of_byte[b] = vocab[character]
        merges = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges]
        self.ranks = {(left << PAIR) | right: rank for rank, (left, right, _) in enumerate(self.merges)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of |= {i: content.encode() for content, i in self.added.items()}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = regex.compile("|".join(map(regex.escape, longest_first)) or r"(?!)")
        self.pre_token = regex.compile(PRE_TOKEN)
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """The text's pre-tokens and added tokens, in order."""
        if not self.added_pattern.search(text):
            return self.pre_token.findall(text)
        found, at = [], 0
        for m in self.added_pattern.finditer(text):
            found += self.pre_token.findall(text[at : m.start()])
            found.append(m[0])
            at = m.end()
        return found + self.pre_token.findall(text[at:])

    def merged(self, words: list[str]) -> PairIndex:
        """The words as one sequence of symbols, after all merges."""
        # Byte 255 never occurs in UTF-8, so it marks the gaps that no pair reaches across.
        text = np.frombuffer(b"\xff" + b"".join(w.encode("utf-8") + b"\xff" for w in words), np.uint8)
        index = PairIndex(np.where(text == 255, GAP, self.id_of_byte[text]), self.ranks)
        while index.active:
            rank = heapq.heappop(index.active)
            index.apply(rank, *self.merges[rank])
        return index

    def lengths(self, words: list[str]) -> list[int]:
        """The number of tokens of each word."""
        index = self.merged(words)
        return np.diff(np.cumsum(index.symbol >= 0)[index.symbol == GAP]).tolist()

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        index = self.merged(words)
        kept = index.symbol >= 0
        ids = index.symbol[kept].astype("<u4").tobytes()
        ends = (np.cumsum(kept) * 4)[index.symbol == GAP].tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        cut = [self.pieces(t or "") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        for content, i in self.added.items():
            self.known[content] = i.to_bytes(4, "little")
        new = list(set().union(*cut) - self.known.keys())
        if new:
            self.known.update(zip(new, self.merge(new)))
        for pieces in cut:
            yield b"".join(map(self.known.__getitem__, pieces))

    def decode(self, ids: bytes) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.text_of.__getitem__, tokens)).decode("utf-8", "replace")


#: Texts are encoded in slices of about this many characters, which bounds a worker's memory.
SLICE_CHARACTERS = 8_000_000


def slices(texts: list[str | None], characters: int = SLICE_CHARACTERS) -> Iterator[list[str | None]]:
    """Consecutive parts of the list, each of bounded length but for single longer texts."""
    part, size = [], 0
    for t in texts:
        if part and size + len(t or "") > characters:
            yield part
            part, size = [], 0
        part.append(t)
        size += len(t or "")
    if part:
        yield part


def encode_documents(docs: DataFrame, path: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the column ``text`` replaced by its token ids, an ``array<int>`` at the end.

    Results leave a task in slices, so its memory depends on neither batch size nor text length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_tokenizer(path))
    others = [f for f in docs.schema if f.name != text]
    schema = StructType([*others, StructField(ids, ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        for batch in batches:
            at, kept = 0, batch.select([f.name for f in others])
            for part in slices(batch.column(text).to_pylist(), SLICE_CHARACTERS // 8):
                encoded = list(pairs.encode(part))
                ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
                values = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
                found = pa.ListArray.from_arrays(pa.array(ends), values)
                yield pa.RecordBatch.from_arrays([*kept.slice(at, len(part)).columns, found], names=schema.names)
                at += len(part)

    return docs.mapInArrow(encode, schema)


def decode_column(spark: SparkSession, ids: Column, path: str) -> Column:
    """The text of an ``array<int>`` column of token ids."""
    shared = spark.sparkContext.broadcast(read_tokenizer(path))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = BytePairs(shared.value)
        for rows in batches:
            yield pd.Series([None if r is None else pairs.decode(np.asarray(r, "<u4").tobytes()) for r in rows], dtype=object)

    return decode(ids)


def round_trip(spark: SparkSession, text: Column, path: str) -> Column:
    """Encode and decode a text; returns the number of tokens and digests of ids and decoded text.

    The same work as encoding and decoding in turn, without moving the ids between processes.
    """
    shared = spark.sparkContext.broadcast(read_tokenizer(path))

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = BytePairs(shared.value)
        for texts in batches:
            yield pd.DataFrame(
                [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(pairs.decode(ids).encode()).hexdigest())
                 for part in slices(texts.tolist()) for ids in pairs.encode(part)],
                columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return trip(text)


def document_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    docs = read_table(spark, tables_dir, "documents")
    return (docs.select("doc_id", round_trip(spark, F.col("text"), tokenizer_file()).alias("trip"))
            .select("doc_id", "trip.*"))
