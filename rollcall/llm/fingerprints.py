"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by its number of occurrences. Every term of weight
w draws gamma variates r and c and a uniform b from hashes of the term itself, and gets

    t = floor(ln(w) / r + b)        value = ln(c) - r * (t - b) - r

The term with the lowest value is the sample. Two texts draw the same sample with
a probability equal to their generalised Jaccard similarity (shared weight over joint
weight). Terms are dealt to ``BINS`` bins by hash and each bin keeps its own sample, so one
draw per term yields the whole signature. So that a frequent word does not fill one bin
alone, its weight is split evenly over up to ``BINS`` terms in neighbouring bins. The value
determines term and t, so its hash stands for the sample.

Everything is DataFrame functions. Rows are dealt once, in blocks of neighbouring ids,
and every later aggregation and window keeps that partitioning.

Edge cases: null counts as empty text; a text without words has an empty fingerprint, which
is entirely like another empty one and unlike all others; equal texts have equal
fingerprints; a single document is its own neighbour; documents without an id come first.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.sinks.tables import stage
from rollcall.sources.tables import read_table

BINS = 64
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Documents per block of neighbouring ids, on average.
BLOCK_ROWS = 1000
#: Ranges of ids with equally many documents, whatever the size of the corpus.
RANGES = 200


def id_blocks(docs: DataFrame, key: str) -> Column:
    """An expression numbering blocks of neighbouring keys, in key order.

    Quantiles cut the keys into ranges of equally many rows, and each range is cut evenly
    into as many blocks as its rows need.
    """
    bounds = sorted(set(docs.approxQuantile(key, [k / RANGES for k in range(RANGES + 1)], 0.5 / RANGES)))
    if len(bounds) < 2:
        return F.lit(0).cast("long")
    parts = max(1, math.ceil(docs.count() / BLOCK_ROWS / (len(bounds) - 1)))
    low, high = (F.array(*map(F.lit, b)) for b in (bounds[:-1], bounds[1:]))
    x = F.col(key).cast("double")
    at = F.greatest(F.size(F.filter(low, lambda b: b <= x)), F.lit(1))
    inside = (x - F.element_at(low, at)) / (F.element_at(high, at) - F.element_at(low, at))
    part = F.least(F.greatest(F.floor(inside * parts), F.lit(0)), F.lit(parts - 1))
    return F.coalesce(at.cast("long") * parts + part, F.lit(-1).cast("long"))


def with_successor(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows ``(block, place, key, text, next_text, extra)`` in key order; the last row's successor is the first.

    Each block also ends with a copy of the next block's first row, marked ``extra``.
    """
    block = id_blocks(docs, key)
    ids = stage(docs.select(block.alias("block"), F.col(key).alias("first")))
    # One row per block.
    firsts = ids.groupBy("block").agg(F.min("first").alias("first"))
    by_block = Window.orderBy("block")
    before = F.coalesce(F.lag("block").over(by_block), F.max("block").over(Window.partitionBy()))
    borders = stage(firsts.select("first", before.alias("block")))
    rows = docs.select(block.alias("block"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"), F.lit(False).alias("extra"))
    copies = rows.drop("block", "extra").join(borders, F.col("key").eqNullSafe(F.col("first"))).select(
        F.coalesce("block", F.lit(-1).cast("long")).alias("block"), "key", "text", F.lit(True).alias("extra"))
    in_order = Window.partitionBy("block").orderBy("extra", "key", "text")
    # One task per block, so that the words of a task's texts fit in its memory.
    dealt = rows.unionByName(copies).repartition(max(1, borders.count()), "block")
    return (dealt.withColumn("place", F.row_number().over(in_order))
            .withColumn("next_text", F.coalesce(F.lead("text").over(in_order), F.lit(""))))


def _uniform(term: Column, k: int) -> Column:
    """The term's k-th number in (0, 1)."""
    return (F.xxhash64(term, F.lit(k)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)


def sample_value(term: Column, weight: Column) -> Column:
    """The term's value in the sampling; the lowest one is drawn."""
    r = -F.log(_uniform(term, 1) * _uniform(term, 2))
    c = -F.log(_uniform(term, 3) * _uniform(term, 4))
    b = _uniform(term, 5)
    t = F.floor(F.log(weight) / r + b)
    return F.log(c) - r * (t - b) - r


def signatures(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and the ``signature`` (sorted samples, one for each bin in use) of every text with words."""
    words = (texts.select(*keys, F.explode(F.split(text, WHITE_SPACE)).alias("word")).where(F.col("word") != "")
             .select(*keys, F.xxhash64("word").alias("word")))
    counted = words.groupBy(*keys, "word").agg(F.count("*").alias("n"))
    terms = F.least("n", F.lit(BINS)).cast("int")
    split = counted.select(*keys, "word", (F.col("n") / terms).alias("weight"), F.explode(F.sequence(F.lit(0), terms - 1)).alias("k"))
    drawn = (split.select(*keys, ((F.pmod("word", F.lit(BINS)) + F.col("k")) % BINS).cast("int").alias("bin"),
                          sample_value(F.xxhash64("word", "k"), F.col("weight")).alias("value"))
             .groupBy(*keys, "bin").agg(F.min("value").alias("value")))
    sample = F.col("bin") * (1 << 16) + F.pmod(F.xxhash64("value"), F.lit(1 << 16)).cast("int")
    return drawn.groupBy(*keys).agg(F.sort_array(F.collect_list(sample)).alias("signature"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bins used by either signature in which both have the same sample."""
    bins = [F.transform(x, lambda s: F.shiftright(s, 16)) for x in (a, b)]
    used = F.size(F.array_union(*bins))
    return F.when(used == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / used)


def as_text(signature: Column) -> Column:
    """Six hex digits per bin in use: two for the bin, four for its sample."""
    return F.array_join(F.transform(signature, lambda s: F.lpad(F.hex(s), 6, "0")), "")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document compared with an edited copy and with the next document.

    The edited text has its last quarter replaced by the beginning of the next document.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = with_successor(docs, "doc_id", "text")
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - quarter), F.substr("next_text", F.lit(1), quarter))
    rows = rows.select("block", "place", "key", "extra", "text", edited.alias("edited"))
    both = rows.select("block", "place", F.explode(F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("v")).select("block", "place", "v.*")
    found = signatures(both, ["block", "place", "is_edited"], "text")
    found = found.groupBy("block", "place").agg(*[F.first(F.when(F.col("is_edited") == e, F.col("signature")), True).alias(name)
                                                  for e, name in ((False, "own"), (True, "changed"))])
    about = rows.select("block", "place", "key", "extra", F.char_length("text").cast("long").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"))
    none = F.array().cast("array<int>")
    joined = about.join(found, ["block", "place"], "left").withColumns(
        {c: F.coalesce(c, none) for c in ("own", "changed")})
    following = F.lead("own").over(Window.partitionBy("block").orderBy("place"))
    return (joined.withColumn("following", F.coalesce(following, none)).where(~F.col("extra"))
            .select(F.col("key").alias("doc_id"), "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                    as_text(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    likeness(F.col("own"), F.col("following")).alias("near_next")))
