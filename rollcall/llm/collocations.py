"""Phrases of two and three words that occur together more often than their parts explain.

Counting takes two passes. The first counts words and pairs of neighbouring words. The second
counts triples, but only those whose two pairs are both frequent, as no other triple can be.
A task recognises frequent pairs by a bit array of fixed size; it never misses one, and a
pair that it takes for frequent by mistake only costs some counting.

Scores need the counts of a phrase's parts. The counts are kept as sorted streams: phrases in
the order of their first part are merged with the counts of first parts, then in the order of the
rest with the counts of the rest. Triples in the order of their first and of their last pair
show which pairs mostly occur inside a longer phrase.

A phrase cut after its first k words has ``l`` (occurrences of the first part), ``r`` (of the
rest) and the score ``floor(1,000,000 * a * a / (l * r))``, ``a`` being its own occurrences. The cut with the
lowest score counts. Products are exact up to 10**15 occurrences.

Edge cases: a null text is empty; a null language is ``und``; repeated rows count as often as
they occur; an empty table gives no phrases; memory per task grows with the longest text only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.word_hashes import mix
from rollcall.sinks.tables import stage
from rollcall.sources.tables import read_table

#: Occurrences that a phrase needs.
LEAST = 10
#: A pair is left out if a triple around it has at least this percentage of its occurrences.
INSIDE = 50
TOP = 2000
#: Text that a task counts at once, in bytes.
SLICE_BYTES = 4_000_000
#: Counts that a task passes on at once.
ROWS = 100_000
#: Bits of the array of frequent pairs, as a power of two.
FILTER_BITS = 26

# Capitals become small letters, tabs spaces, and everything that ends a piece a full stop.
ENDS = b".,;:!?\n\x0b\x0c\r"
CAPITALS = bytes(range(65, 91))
PLAIN = bytes.maketrans(CAPITALS + b"\t" + ENDS, CAPITALS.lower() + b" " + b"." * len(ENDS))

COUNTS = "lang string, phrase string, n long"


class Words:
    """The words of some texts as numbers; 0 stands between pieces."""

    def __init__(self, texts: list[bytes]):
        words = b" . ".join([b"", *texts]).translate(PLAIN).replace(b".", b" . ").split()
        self.codes, names = pd.factorize(np.array(words, dtype=object))
        self.codes = self.codes.astype(np.int64)
        self.names = np.array([w.decode("utf-8") for w in names], dtype=object)

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word with the next, and whether both lie in one piece."""
        a, b = self.codes[:-1], self.codes[1:]
        return a, b, (a > 0) & (b > 0)


def count_short(lang: str, texts: list[bytes], frequent: None = None) -> pd.DataFrame:
    """Counts of all words and pairs; the empty phrase stands for the number of words."""
    words = Words(texts)
    a, b, inside = words.pairs()
    pairs, times = np.unique((a * len(words.names) + b)[inside], return_counts=True)
    left, right = np.divmod(pairs, len(words.names))
    single = np.bincount(words.codes, minlength=len(words.names))
    phrases = np.concatenate([[""], words.names[1:], words.names[left] + " " + words.names[right]])
    return pd.DataFrame({"lang": lang, "phrase": phrases, "n": np.concatenate([[single[1:].sum()], single[1:], times])})


def pair_slots(lang: str, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The places of pairs in the bit array, from hashes of their words."""
    seed = pd.util.hash_array(np.array([lang], dtype=object), categorize=False)
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second + seed) >> np.uint64(64 - FILTER_BITS)


def word_codes(words: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(words, categorize=False)


def count_triples(lang: str, texts: list[bytes], frequent: np.ndarray) -> pd.DataFrame:
    """Counts of the triples whose pairs are both marked in the bit array ``frequent``."""
    words = Words(texts)
    a, b, inside = words.pairs()
    codes = word_codes(words.names)
    at = np.flatnonzero(inside)
    slots = pair_slots(lang, codes[a[at]], codes[b[at]])
    marked = np.zeros(len(a) + 1, bool)
    marked[at] = (frequent[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1
    start = np.flatnonzero(marked[:-1] & marked[1:])
    size = len(words.names)
    pairs, pair = np.unique(a[start] * size + b[start], return_inverse=True)
    triples, times = np.unique(pair * size + words.codes[start + 2], return_counts=True)
    (first, second), third = np.divmod(pairs[triples // size], size), triples % size
    return pd.DataFrame({"lang": lang, "phrase": words.names[first] + " " + words.names[second] + " " + words.names[third], "n": times})


def counted(docs: DataFrame, count, frequent=None) -> DataFrame:
    """``count`` applied to slices of ``docs(lang, text)``, summed over all tasks."""
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = frequent.value if frequent is not None else None
        for texts in by_language(batches):
            for lang, part in texts.items():
                found = count(lang, part, bits)
                for at in range(0, len(found), ROWS):
                    yield found[at : at + ROWS]

    def by_language(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, list[bytes]]]:
        waiting, size = {}, 0
        for pdf in batches:
            for lang, text in zip(pdf["lang"], pdf["text"]):
                data = text.encode("utf-8")
                waiting.setdefault(lang, []).append(data)
                size += len(data)
                if size >= SLICE_BYTES:
                    yield waiting
                    waiting, size = {}, 0
        yield waiting

    return docs.mapInPandas(parts, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def bit_array(pairs: DataFrame) -> np.ndarray:
    """The bit array that marks every row of ``pairs(lang, phrase)``; its size is fixed."""
    @F.pandas_udf("long")
    def slot(langs: pd.Series, phrases: pd.Series) -> pd.Series:
        found = np.zeros(len(langs), np.int64)
        for lang in langs.unique():
            here = (langs == lang).to_numpy()
            words = phrases[here].str.split(" ")
            found[here] = pair_slots(lang, *(word_codes(words.str[k].to_numpy(object)) for k in (0, 1)))
        return pd.Series(found)

    slots = pairs.select(slot("lang", "phrase").alias("slot"))
    bits = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("bits"))

    def together(rows: pd.DataFrame) -> pd.DataFrame:
        marked = np.zeros(1 << (FILTER_BITS - 6), np.int64)
        marked[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
        return pd.DataFrame({"marked": [marked.tobytes()]})

    whole = bits.groupBy().applyInPandas(together, "marked binary").first()
    return np.frombuffer(whole["marked"], np.uint64) if whole else np.zeros(1 << (FILTER_BITS - 6), np.uint64)


def first_words(phrase, k: int) -> F.Column:
    return F.substring_index(phrase, " ", k)


def collocations(docs: DataFrame, least: int = LEAST, top: int = TOP) -> DataFrame:
    """The best ``top`` phrases per language of ``docs(lang, text)``: lang, rank, phrase, a, l, r, n, score."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    short = stage(counted(texts, count_short).where((F.col("n") >= least) | (F.col("phrase") == "")))
    pairs = short.where(F.col("phrase").contains(" "))
    frequent = spark.sparkContext.broadcast(bit_array(pairs))
    triples = stage(counted(texts, count_triples, frequent).where(F.col("n") >= least))

    # Every way to cut a phrase in two, merged with the counts of first parts, then with those of the rest.
    def cut(phrases: DataFrame, k: int) -> DataFrame:
        head = first_words("phrase", k)
        return phrases.select("lang", "phrase", F.col("n").alias("a"), F.lit(k).alias("k"), head.alias("head"),
                              F.substr("phrase", F.length(head) + 2).alias("rest"))

    parts = short.where("phrase != ''").hint("merge")
    cuts = cut(pairs, 1).unionByName(cut(triples, 1)).unionByName(cut(triples, 2))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    around = triples.select("lang", "n", F.explode(F.array(first_words("phrase", 2), first_words("phrase", -2))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = scored.join(around.hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < INSIDE * F.col("a"), F.lit(True)))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    totals = short.where("phrase = ''").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").alias("score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in ``documents``."""
    return collocations(read_table(spark, tables_dir, "documents"))
