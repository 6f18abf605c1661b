"""Similarity join: texts that share at least 80% of their word 5-grams.

Similarity is the Jaccard index of the sets of 5-grams. Candidates come from a chosen-path
join. Every text is reduced to a sketch of minima (for each of ``SKETCH`` hash functions,
its 5-gram with the lowest hash). Texts are dealt into buckets by a sampled 5-gram: the
minimum under one hash function, which similar texts are likely to share. Buckets that are
still large are split again on further sampled minima, each text following two paths.
Small buckets are compared by brute force on the sketches. ``RUNS`` independent runs bring
the chance of missing a pair at the threshold below 1 in 1,000.

Texts linked by candidates form groups, and inside a group the exact sets are compared, all
texts with all. Equal texts count once throughout. Large buckets and groups are cut into
blocks, and each pair of blocks is a task of its own; no pair of texts becomes a row.

Edge cases: null counts as empty text; a text of one to four words has one gram, all its
words; texts without words are only similar to each other, as copies; repeated rows are
copies; different texts under one id are compared like any others, and each keeps its own row;
rows without an id keep their row, with the class of their text; an empty table gives no rows;
other columns are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm.word_hashes import mix, slices, window_hashes, word_hashes
from rollcall.operators.graph import components
from rollcall.sinks.tables import stage
from rollcall.sources.tables import read_table

GRAM = 5
THRESHOLD = 0.8
SKETCH = 64
#: Independent runs of the join. A pair at the threshold is missed by one with a chance of about 0.25.
RUNS = 6
#: Buckets up to this size are compared directly; larger ones are split, at most ``DEPTH`` times.
BUCKET = 1024
DEPTH = 4
#: Sketches, and gram sets, per block when a bucket or group is too large for one task.
SKETCH_BLOCK = 2048
SET_BLOCK = 256
#: Sketches agree in this share of places for a candidate: four standard errors below the threshold.
CANDIDATE = THRESHOLD - 4 * (THRESHOLD * (1 - THRESHOLD) / SKETCH) ** 0.5
#: 5-grams compared at once.
COLUMNS = 4096
#: Hash slots that tell which texts may belong to a group; their number bounds what every task gets to know.
SLOTS = 1 << 22


def gram_sets(texts: list[str | None], gram: int = GRAM) -> Iterator[np.ndarray]:
    """The sorted distinct gram hashes of every text."""
    for _, part in slices(texts):
        words, owner = word_hashes(part)
        hashes, whole = window_hashes(words, owner, gram)
        bounds = np.searchsorted(owner, np.arange(len(part) + 1))
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= gram:
                yield np.unique(hashes[a : b - gram + 1])
            elif b > a:
                yield mix(np.array([np.bitwise_xor.reduce(mix(words[a:b] + np.arange(b - a, dtype=np.uint64)))]))
            else:
                yield np.empty(0, np.uint64)


def sketch(grams: np.ndarray) -> np.ndarray:
    """The lowest 31-bit hash of the grams under each hash function."""
    factors = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)
    low = np.full(SKETCH, (1 << 31) - 1, np.uint64)
    for at in range(0, len(grams), COLUMNS):
        part = grams[at : at + COLUMNS]
        low = np.minimum(low, ((part[None, :] * factors[:, None]) >> np.uint64(33)).min(axis=1))
    return low.astype(np.int32)


def sketches(text: Column) -> Column:
    """The sketch of a text column; null for texts without words."""
    @F.pandas_udf("array<int>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([sketch(g) if len(g) else None for g in gram_sets(texts.tolist())], dtype=object)

    return of(text)


def _minimum(places: Column, bucket: Column, path: Column) -> Column:
    """The next bucket on a path: which minimum is sampled depends on the bucket alone."""
    sampled = F.pmod(F.xxhash64(F.lit("place"), bucket, path), F.lit(SKETCH)).cast("int") + 1
    return F.xxhash64(bucket, path, F.element_at(places, sampled))


def buckets(texts: DataFrame) -> DataFrame:
    """``texts(rep, sketch)`` dealt into ``(bucket, size, rep, sketch)``; buckets of one text are left out."""
    rows = texts.select("rep", "sketch", F.explode(F.sequence(F.lit(1), F.lit(RUNS))).alias("run"))
    rows = stage(rows.select(_minimum(F.col("sketch"), F.lit(0).cast("long"), F.col("run")).alias("bucket"), "rep"))
    done = []
    for depth in range(DEPTH + 1):
        sizes = rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
        sized = stage(rows.join(sizes, "bucket"))
        last = depth == DEPTH
        done.append(sized if last else sized.where(F.col("size") <= BUCKET))
        large = sized.where(F.col("size") > BUCKET)
        if last or large.isEmpty():
            break
        paths = large.join(texts, "rep").select("rep", "sketch", "bucket", F.explode(F.array(F.lit(1), F.lit(2))).alias("path"))
        rows = stage(paths.select(_minimum(F.col("sketch"), F.col("bucket"), F.col("path")).alias("bucket"), "rep"))
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found.dropDuplicates(["bucket", "rep"])


def compare_within(members: DataFrame, group: str, data: str, alike: Callable, block: int) -> DataFrame:
    """Compare all members of each group with all others: ``(rep, root, links)``.

    ``members(group, size, rep, data)`` are dealt into blocks of about ``block`` by hash, and every pair of
    blocks of a group is compared in one task. ``alike(a, b)`` returns a boolean matrix. Each
    task reports per text how many links it found and the smallest text that they lead to; the
    sums and the connections over all tasks are those of all pairs.
    """
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(F.xxhash64("rep"), blocks).cast("int")
    dealt = (members.select(group, "rep", data, own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .select(group, "rep", data, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rep")
        low, high = pdf["low"].iloc[0], pdf["high"].iloc[0]
        a, b = pdf[pdf["own"] == low], pdf[pdf["own"] == high]
        if not len(a) or not len(b):
            return pd.DataFrame({"rep": [], "root": [], "links": []})
        ra, rb = a["rep"].to_numpy(np.int64), b["rep"].to_numpy(np.int64)
        linked = alike(a[data].tolist(), b[data].tolist()) & (ra[:, None] != rb[None, :])
        roots = _roots(ra, rb, linked)
        found = [(ra, roots[0], linked.sum(axis=1))]
        if low != high:
            found.append((rb, roots[1], linked.sum(axis=0)))
        result = pd.concat([pd.DataFrame(dict(zip(("rep", "root", "links"), f))) for f in found])
        return result[result["links"] > 0]

    return dealt.groupBy(group, "low", "high").applyInPandas(compare, "rep long, root long, links long")


def _roots(rows: np.ndarray, columns: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest text that every row and column is connected to by the links of the matrix."""
    none = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(linked, columns[None, :], none).min(axis=1))
        new_columns = np.minimum(columns, np.where(linked, new_rows[:, None], none).min(axis=0))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def sketches_alike(a: list, b: list) -> np.ndarray:
    left, right = np.stack(a), np.stack(b)
    same = np.zeros((len(left), len(right)), np.int16)
    for k in range(SKETCH):
        same += left[:, k, None] == right[None, :, k]
    return same >= CANDIDATE * SKETCH


def sets_alike(a: list, b: list) -> np.ndarray:
    """Whether the Jaccard index of each two gram sets reaches the threshold."""
    sets = [np.frombuffer(x, np.uint64) for x in (*a, *b)]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[gram] > 1  # a gram of one text adds to no intersection
    number = np.cumsum(count > 1) - 1
    owner, gram = owner[shared], number[gram[shared]]
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    both = np.zeros((len(a), len(b)), np.float32)
    for first in range(0, int(number[-1]) + 1, COLUMNS):
        low, high = np.searchsorted(gram, [first, first + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[low:high], gram[low:high] - first] = 1
        both += has[: len(a)] @ has[len(a) :].T
    joint = sizes[: len(a), None] + sizes[None, len(a) :] - both
    return both >= THRESHOLD * joint - 1e-6 * joint


def text_classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All rows of ``docs(doc_id, text)`` as ``(doc_id, digest)``, and one row per different text that has an id.

    A text has its ``digest``, its smallest id ``first_id``, the number of different texts similar to it as ``n_links``, and
    the class of texts connected by links: ``class_id`` and ``class_digest`` are the id and digest of the class's first text by id.
    """
    text = F.coalesce("text", F.lit(""))
    read = stage(docs.select("doc_id", F.md5(text.cast("binary")).alias("digest"), sketches(text).alias("sketch"),
                             F.monotonically_increasing_id().alias("row")))
    # Texts are told apart by the number of one of their rows, as an id may have several texts.
    texts = stage(read.where("doc_id IS NOT NULL").groupBy("digest").agg(
        F.min("row").alias("rep"), F.min("doc_id").alias("first_id"), F.first("sketch").alias("sketch")))
    sketched = texts.where("sketch IS NOT NULL").select("rep", "sketch")

    near = buckets(sketched).join(sketched, "rep")
    candidates = compare_within(near, "bucket", "sketch", sketches_alike, SKETCH_BLOCK).select("rep", "root").distinct()
    groups = components(candidates, "rep", "root").withColumnRenamed("node", "rep")
    groups = stage(groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component")
                   .join(texts.select("rep", "first_id", "digest"), "rep"))

    @F.pandas_udf("binary")
    def grams(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in batches:
            yield pd.Series([g.tobytes() for g in gram_sets(part.tolist())], dtype=object)

    # Most texts belong to no group. They are left out before the join, so that they aren't shuffled.
    slot = F.pmod(F.xxhash64("digest"), F.lit(SLOTS))
    taken = groups.select(slot.alias("slot")).distinct()
    written = docs.select(F.col("doc_id").alias("first_id"), "text", F.md5(text.cast("binary")).alias("digest"))
    written = written.join(F.broadcast(taken), slot == F.col("slot"), "left_semi")
    members = written.join(groups, ["first_id", "digest"]).select("component", "size", "rep", grams("text").alias("grams")).dropDuplicates(["rep"])
    links = stage(compare_within(members, "component", "grams", sets_alike, SET_BLOCK))
    counts = links.groupBy("rep").agg(F.sum("links").alias("n_links"))
    classes = components(links, "rep", "root").withColumnRenamed("node", "rep")
    linked = (texts.select("digest", "rep", "first_id").join(counts, "rep", "left").join(classes, "rep", "left")
              .withColumn("component", F.coalesce("component", "rep")))
    first = linked.groupBy("component").agg(F.min(F.struct("first_id", "digest")).alias("first"))
    return read.select("doc_id", "digest"), linked.join(first, "component").select(
        "digest", "first_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.col("first.first_id").alias("class_id"), F.col("first.digest").alias("class_digest"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, class_id, same_text_as, n_links)``, one row each.

    ``n_links`` counts the different texts similar to the document's own, ``same_text_as`` is the
    smallest id with an equal text, and ``class_id`` the smallest id among all texts
    connected by links.
    """
    rows, texts = text_classes(docs)
    return rows.join(texts, "digest", "left").select(
        "doc_id", "class_id", F.col("first_id").alias("same_text_as"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"))


def one_per_class(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` without near-duplicates: the first text by id of each class stays, once.

    Rows without an id are kept, as nothing tells them apart.
    """
    firsts = text_classes(docs.select("doc_id", "text"))[1].where("digest = class_digest")
    firsts = firsts.select(F.col("first_id").alias("_first_id"), F.col("digest").alias("_digest"))
    named = docs.withColumn("_text", F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    once = named.join(firsts, (F.col("doc_id") == F.col("_first_id")) & (F.col("_text") == F.col("_digest")), "left_semi")
    return once.dropDuplicates(["doc_id", "_text"]).select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def document_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents: doc_id, class_id, same_text_as, n_links."""
    return similar_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
