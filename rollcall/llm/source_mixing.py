"""Mixing text sources to target weights.

The words of every source are added up and compared with the source's target share
of the corpus. The ratio is the source's repetition rate: each document is taken
``floor(rate)`` times, plus once more with probability equal to the fraction. That
last copy is decided by a seeded hash of the document id, so reruns agree.

Targets come from weights 5, 2, 1, repeating over the sources in code-point order (a
missing source name comes last). No source is repeated more than ``MAX_REPEATS``
times; what a capped source cannot take is shared among the others by weight.

Edge cases: a null text counts as empty; an empty document has size 0 and takes
nothing; documents with equal ids share one decision; an empty table gives an empty
result. Working columns carry a reserved prefix, so other columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.sinks.tables import stage
from rollcall.sources.tables import read_table

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3.0
#: Hash seeds tried per source; the one whose draw lands nearest the target is used.
SEEDS = 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``sizes(source, source_size)`` with each source's ``target`` in words added.

    With a common level L, a source gets ``min(max_repeats * size, L * weight)``, and L is
    such that the targets add up to the whole corpus. Taking the sources in the order in
    which they reach their caps, every prefix of capped sources proposes a level; the
    largest proposal is the one that holds. The windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
               .withColumn("cap", max_repeats * F.col("source_size")))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_cap.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def _draw(doc_id: Column, seed: Column | int) -> Column:
    """A number in [0, 1) that depends only on the document id and the seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.xxhash64(F.lit("mix"), seed.cast("int"), doc_id).bitwiseAND((1 << 53) - 1) / float(1 << 53)


def _copies(rate: Column, doc_id: Column, seed: Column | int) -> Column:
    whole = F.floor(rate)
    return whole + (_draw(doc_id, seed) < rate - whole).cast("long")


def _with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``rows(source, ...)`` with the columns of their source, of which ``sources`` has one row each."""
    sources = sources.withColumnRenamed("source", "_mix_source")
    return rows.join(sources, rows["source"].eqNullSafe(F.col("_mix_source"))).drop("_mix_source")


def source_rates(sized: DataFrame, weights: tuple = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Per source of ``sized(doc_id, source, size)``: ``source_size``, ``target``, repetition ``rate`` and hash ``seed``.

    A source with few or very long documents can miss its target by one unlucky draw.
    Each source therefore uses whichever of ``SEEDS`` hash seeds brings its total nearest.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stage(source_targets(sizes, weights, max_repeats).withColumn("rate", rate))

    totals = _with_source(sized, targets).groupBy("source").agg(
        F.first("target").alias("target"), F.first("rate").alias("rate"), F.first("source_size").alias("source_size"),
        *[F.sum(F.col("size") * _copies(F.col("rate"), F.col("doc_id"), k)).alias(f"taken_{k}") for k in range(SEEDS)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("off"),
                                             F.lit(k).alias("seed")) for k in range(SEEDS)]))
    return stage(totals.select("source", "source_size", "target", "rate", nearest["seed"].alias("seed")))


def copies_per_document(sized: DataFrame, weights: tuple = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """``sized(doc_id, source, size)`` with ``source_size``, ``target`` and ``copies`` added."""
    return _with_source(sized, source_rates(sized, weights, max_repeats)).withColumn("copies", _copies(F.col("rate"), F.col("doc_id"), F.col("seed"))).drop("rate", "seed")


def mix_documents(docs: DataFrame, weights: tuple = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every row of ``docs(doc_id, source, text, ...)`` as often as the mix takes it.

    A row's copies follow from its id and its source's rate, so texts stay where they are.
    """
    keys = [F.col("doc_id").alias("doc_id"), F.col("source").alias("source")]
    plan = stage(docs.select(*keys, word_count(F.col("text")).alias("size")))
    rates = source_rates(plan, weights, max_repeats).select("source", F.col("rate").alias("_mix_rate"), F.col("seed").alias("_mix_seed"))
    copies = _copies(F.col("_mix_rate"), F.col("doc_id"), F.col("_mix_seed"))
    return (_with_source(docs, rates).withColumn("_mix_turn", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
            .select(*docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document: doc_id, size, source_size, target, taken."""
    docs = read_table(spark, tables_dir, "documents")
    sized = stage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return copies_per_document(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
