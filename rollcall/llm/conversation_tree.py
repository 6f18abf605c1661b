"""Conversations as a tree of shared beginnings.

Conversations that begin with the same turns share the nodes of those turns, so the tree shows how often
each beginning occurs, where conversations part, and how much text a model reads again and again.

A beginning is known by its digest, which grows turn by turn. The totals below each node come from
tables of flat arrays. A task takes some of the conversations, gives each distinct digest among them
a slot by a minimal perfect hash, and checks the digest stored there at every look-up. It then
adds up leaves and repeated text from the deepest slots to their parents' slots. Every node's own
figures enter at one conversation only, its smallest member, so that the sums of all tasks add up to
the whole. Long conversations are cut into segments that different tasks add up.

Edge cases: turns without a number come first, turns with the same number stand in a fixed order that
their content decides; a null role or text is empty; repeated rows are repeated turns; rows without
a conversation id take no part; an empty table gives no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.llm.word_hashes import mix
from rollcall.sinks.tables import stage
from rollcall.sources.tables import read_table

#: Turns of one conversation that one task adds up.
SEGMENT = 4096
#: Turns per table of slots.
SHARD = 200_000
#: Conversation ids that are joined to one text before they are hashed.
ID_BLOCK = 1024
NODE = ["d1", "d2"]


class Slots:
    """A minimal perfect hash: n distinct digests get the slots 0 to n-1.

    Each level hashes the digests that are left to places of its own. A digest alone at its place
    gets a slot, the others go on to the next level.
    """

    def __init__(self, d1: np.ndarray, d2: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, taken, order = np.arange(len(d1)), 0, []
        while len(left):
            places = self._places(len(self.levels), 2 * len(left), d1[left], d2[left])
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            slots = np.where(alone, taken + np.cumsum(alone) - 1, -1)
            placed = alone[places]
            order.append(left[placed][np.argsort(places[placed])])
            taken += int(alone.sum())
            left = left[~placed]
            self.levels.append(slots)
        self.order = np.concatenate(order) if order else left
        self.d1, self.d2 = d1[self.order], d2[self.order]

    @staticmethod
    def _places(level: int, size: int, d1: np.ndarray, d2: np.ndarray) -> np.ndarray:
        seed = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        return (mix(d1.view(np.uint64) + seed) ^ mix(d2.view(np.uint64) * np.uint64(3) + seed)) % np.uint64(size)

    def find(self, d1: np.ndarray, d2: np.ndarray) -> np.ndarray:
        """The slots of digests; -1 for those that are not in the table."""
        found, left = np.full(len(d1), -1), np.arange(len(d1))
        for level, slots in enumerate(self.levels):
            here = slots[self._places(level, len(slots), d1[left], d2[left])]
            hit = here >= 0
            found[left[hit]] = here[hit]
            left = left[~hit]
        known = found >= 0
        known[known] = (self.d1[found[known]] == d1[known]) & (self.d2[found[known]] == d2[known])
        return np.where(known, found, -1)


def add_up(rows: pd.DataFrame, segment: int) -> pd.DataFrame:
    """Totals of every distinct node of some rows ``(on_path, depth, d1, d2, p1, p2, leaves, saved)``.

    Rows on a path give the nodes. The others hold figures, which count at their node and at all
    nodes above it in the same segment.
    """
    paths = rows[rows["on_path"]]
    nodes = paths.drop_duplicates(NODE)
    table = Slots(*(nodes[c].to_numpy(np.int64) for c in NODE))
    nodes = nodes.iloc[table.order]
    parent = table.find(nodes["p1"].to_numpy(np.int64), nodes["p2"].to_numpy(np.int64))
    depth = nodes["depth"].to_numpy(np.int64)
    parent[(depth == 0) | ((depth > 1) & ((depth - 1) % segment == 0))] = -1
    figures = rows[~rows["on_path"]]
    slot = table.find(*(figures[c].to_numpy(np.int64) for c in NODE))
    sums = np.zeros((len(nodes), 2), np.int64)
    np.add.at(sums, slot, figures[["leaves", "saved"]].to_numpy(np.int64))
    deepest = np.argsort(-depth, kind="stable")
    for level in np.split(deepest, np.flatnonzero(np.diff(depth[deepest])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(sums, parent[level], sums[level])
    return pd.DataFrame({"d1": table.d1, "d2": table.d2, "leaves": sums[:, 0], "saved": sums[:, 1]})


def in_order(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``turns(conv_id, turn, h1, h2, bytes)`` in order, with the length of every conversation.

    Turns are sorted over all tasks. A turn's number is its distance from the first turn of its
    conversation in its task, plus the conversation's turns in earlier tasks.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("h1"), F.col("h2")]
    placed = stage(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    placed = placed.withColumn("task", F.shiftright("at", 33))
    parts = placed.groupBy("conv_id", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    window = Window.partitionBy("conv_id").orderBy("task")
    parts = stage(parts.withColumn("before", F.sum("n").over(window) - F.col("n")))
    return placed.join(parts, ["conv_id", "task"]).select(
        "conv_id", "task", (F.col("before") + F.col("at") - F.col("first") + 1).alias("pos"), "h1", "h2", "bytes"), parts


def borrowed(conv_id) -> F.Column:
    """How many first turns a conversation takes from the first one of its group of five."""
    return F.crc32(conv_id.cast("string").cast("binary")) % 9


def with_shared_beginnings(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conversations whose first turns come from the first one of their group of five.

    Returns their turns ``(conv_id, depth, h1, h2, bytes, last)`` and their lengths ``(conv_id, length)``.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(F.lit(1), role, text).alias("h1"),
        F.xxhash64(F.lit(2), text, role).alias("h2"), F.octet_length(text).cast("long").alias("bytes"))
    turns, parts = in_order(turns)
    convs = parts.groupBy("conv_id").agg(F.sum("n").alias("own"))
    first = F.col("conv_id") - F.col("conv_id") % 5
    convs = convs.withColumns({"base": first, "h": borrowed(F.col("conv_id"))})
    convs = convs.join(convs.select(F.col("conv_id").alias("base"), F.col("own").alias("there")), "base", "left")
    taken = F.least("h", F.coalesce("there", F.lit(0)))
    convs = stage(convs.select("conv_id", "base", "h", taken.alias("taken"), (taken + F.greatest(F.col("own") - F.col("h"), F.lit(0))).alias("length")))
    # At most nine ids have the same base.
    group = convs.groupBy(F.col("base").alias("conv_id")).agg(F.collect_list(F.struct("conv_id", "h", "length")).alias("group"))
    rules = parts.select("conv_id", "task").join(convs, "conv_id").join(group, "conv_id", "left")

    inherited = F.transform(F.filter(F.coalesce("group", F.array()), lambda c: c["h"] >= F.col("pos")),
                            lambda c: F.struct(c["conv_id"].alias("conv_id"), F.col("pos").alias("depth"), c["length"].alias("length")))
    own = F.struct("conv_id", (F.col("pos") - F.col("h") + F.col("taken")).alias("depth"), "length")
    copies = F.concat(inherited, F.when(F.col("pos") > F.col("h"), F.array(own)).otherwise(F.array()))
    rows = turns.join(rules, ["conv_id", "task"]).select(F.explode(copies).alias("to"), "h1", "h2", "bytes")
    return (rows.select("to.conv_id", "to.depth", "h1", "h2", "bytes", (F.col("to.depth") == F.col("to.length")).alias("last")),
            convs.select("conv_id", "length"))


def with_digests(turns: DataFrame, segment: int) -> DataFrame:
    """Every turn with the digest of its conversation up to it, ``d1, d2``, and before it, ``p1, p2``."""
    seeded = turns.withColumns({"h1": F.xxhash64("depth", "h1"), "h2": F.xxhash64("h2", "depth"),
                                "segment": F.floor((F.col("depth") - 1) / segment)})
    seeded = stage(seeded)
    later = seeded.where(F.col("depth") > segment).select("conv_id").distinct()
    totals = seeded.join(later, "conv_id", "left_semi").groupBy("conv_id", "segment").agg(F.bit_xor("h1").alias("c1"), F.bit_xor("h2").alias("c2"))
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("conv_id", "segment", F.bit_xor("c1").over(before).alias("c1"), F.bit_xor("c2").over(before).alias("c2"))
    upto = Window.partitionBy("conv_id", "segment").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    local = seeded.withColumns({"d1": F.bit_xor("h1").over(upto), "d2": F.bit_xor("h2").over(upto)})
    whole = local.join(carried, ["conv_id", "segment"], "left").withColumns(
        {d: F.col(d).bitwiseXOR(F.coalesce(c, F.lit(0).cast("long"))) for d, c in (("d1", "c1"), ("d2", "c2"))})
    return whole.select("conv_id", "depth", "d1", "d2", F.col("d1").bitwiseXOR(F.col("h1")).alias("p1"),
                        F.col("d2").bitwiseXOR(F.col("h2")).alias("p2"), "bytes", "last")


def totals_below(paths: DataFrame, nodes: DataFrame, segment: int, shard: int) -> DataFrame:
    """Leaves and repeated bytes in the subtree of every node, as parts that add up."""
    own = nodes.select("conv_id", "depth", *NODE, (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    # What a conversation's later segments hold enters at the last turn of the segment before.
    place = F.greatest(F.ceil(F.col("depth") / segment) - 1, F.lit(0))
    borders = paths.where((F.col("depth") > 0) & (F.col("depth") % segment == 0)).select(
        "conv_id", (F.col("depth") / segment).cast("long").alias("segment"), F.struct("depth", *NODE).alias("at"), F.lit(0).alias("leaves"), F.lit(0).alias("saved"))
    later = own.where(F.col("depth") > segment).select("conv_id", place.alias("segment"), F.lit(None).alias("at"), "leaves", "saved")
    deeper = borders.unionByName(later).groupBy("conv_id", "segment").agg(F.max("at").alias("at"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    rest = Window.partitionBy("conv_id").orderBy(F.desc("segment"))
    carried = deeper.select("conv_id", "at.*", F.sum("leaves").over(rest).alias("leaves"), F.sum("saved").over(rest).alias("saved"))
    figures = own.unionByName(carried).where("leaves > 0 OR saved > 0")

    shards = max(1, -(-paths.count() // shard))
    key = F.pmod(F.xxhash64(F.floor(F.col("conv_id") / 5), place), F.lit(shards)).alias("shard")
    none = F.lit(0).cast("long")
    rows = paths.select(key, F.lit(True).alias("on_path"), "depth", *NODE, "p1", "p2", none.alias("leaves"), none.alias("saved")).unionByName(
        figures.select(key, F.lit(False).alias("on_path"), "depth", *NODE, none.alias("p1"), none.alias("p2"), "leaves", "saved"))
    return rows.groupBy("shard").applyInPandas(lambda pdf: add_up(pdf, segment), "d1 long, d2 long, leaves long, saved long")


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of each node of ``ends(d1, d2, conv_id)``, joined by commas.

    Blocks of ids are joined first; the texts of a node's blocks then pass through one running hash.
    """
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    blocks = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, running = None, None
        for pdf in batches:
            done = []
            for d1, d2, text in zip(pdf["d1"], pdf["d2"], pdf["ids"]):
                if (d1, d2) == node:
                    running.update(b"," + text.encode())
                else:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (d1, d2), hashlib.sha256(text.encode())
            yield pd.DataFrame(done, columns=[*NODE, "ends"])
        if node:
            yield pd.DataFrame([(*node, running.hexdigest())], columns=[*NODE, "ends"])

    return blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").mapInPandas(digest, "d1 long, d2 long, ends string")


def prefix_tree(turns: DataFrame, lengths: DataFrame, segment: int = SEGMENT, shard: int = SHARD) -> DataFrame:
    """The tree of ``turns(conv_id, depth, h1, h2, bytes, last)`` and ``lengths(conv_id, length)``, one row per node."""
    nothing = F.lit(0).cast("long")
    roots = lengths.select("conv_id", nothing.alias("depth"), *[nothing.alias(c) for c in ("d1", "d2", "p1", "p2", "bytes")], (F.col("length") == 0).alias("last"))
    paths = stage(with_digests(turns, segment).unionByName(roots))
    nodes = stage(paths.groupBy("depth", *NODE, "p1", "p2", "bytes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.count_if("last").alias("n_ends")))

    # Everything known about a node, from rows that each know a part.
    parts = [
        nodes.select(*NODE, "depth", "p1", "p2", "conv_id", "n_convs"),
        nodes.where("depth > 0").select(F.col("p1").alias("d1"), F.col("p2").alias("d2"), F.lit(1).cast("long").alias("n_children")),
        totals_below(paths, nodes, segment, shard).withColumnsRenamed({"leaves": "n_leaves", "saved": "saved_tokens"}),
        id_digests(paths.where("last").select(*NODE, "conv_id")),
    ]
    facts = parts[0]
    for part in parts[1:]:
        facts = facts.unionByName(part, allowMissingColumns=True)
    facts = stage(facts.groupBy(*NODE).agg(
        *[F.max(c).alias(c) for c in ("depth", "p1", "p2", "conv_id", "n_convs", "ends")],
        *[F.coalesce(F.sum(c), nothing).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")]))
    above = facts.select(F.col("d1").alias("p1"), F.col("d2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    linked = facts.where("depth > 0").join(above, ["p1", "p2"]).unionByName(facts.where("depth = 0"), allowMissingColumns=True)
    return linked.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of all conversations, whose groups of five share their first turns."""
    return prefix_tree(*with_shared_beginnings(read_table(spark, tables_dir, "conversations")))
