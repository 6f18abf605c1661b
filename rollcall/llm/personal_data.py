"""Personal data in texts: e-mail addresses, IP addresses, payment cards and phone numbers.

Patterns with checks find the usual forms. People also write such data in other forms, with
mistyped digits, without a country code, or with ``(at)`` for ``@``. For those, generous
generators propose spans, which may overlap, and boosted trees judge them by format and context.

The trees learn from the checks, which they can't see. Of all numbers that look like a certain kind of
card number and stand in such places, either a tenth passes the checksum, as random numbers do, or
nearly all do. In the latter case one that fails is a card number too, with a typing error. So a span is
taken if at least ``PRECISION`` of the spans with its score or a higher one pass the check of their kind, measured on
examples that the trees haven't seen. All examples count, in the trees or in the measuring.

Spans are ``kind:start:end`` in code points, end exclusive. Edge cases: a null or empty text has no
spans; repeated rows are judged alike; a kind with too few examples adds no spans; time and
memory grow in proportion to the length of a text; other columns of the table play no role.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sinks.tables import stage
from rollcall.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

#: Signs between the two parts of an e-mail address, as people write them.
AT = re.compile(r"@|\x20?[(\[]at[)\]]\x20?", re.I)
DOT = re.compile(r"\x20?[(\[]dot[)\]]\x20?", re.I)
BEFORE_AT = re.compile(r"[^\s@<>()\[\]\",;:]+\Z")
AFTER_AT = re.compile(r"[\w-]+(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[\w-]+)+", re.I)
NUMBERS = re.compile(r"(?<![\w.])[+(]?[0-9][0-9\x20().:/-]*[0-9]")
PART = re.compile(r"[^\x20]+")
QUAD = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
#: Words that announce each kind.
CUES = (("mail", "contact"), ("ip", "host", "server"), ("card", "visa", "credit"), ("phone", "tel", "call", "fax", "mobile"))
#: Characters before a span that count as its context, and the longest parts of an address.
NEAR = 40
LONGEST = 254

PRECISION = 0.95
#: Unseen examples that a score must be measured on.
SUPPORT = 30
TREES, DEPTH, RATE = 40, 3, 0.3
#: Pull of each leaf towards no opinion, so that a few odd examples decide little.
CALM = 10
#: Sums over examples are kept as whole numbers of this fraction.
WHOLE = 1 << 20
#: So many different examples are added up without Spark's tasks.
FEW = 20_000


def luhn(digits: str) -> bool:
    """Whether the checksum of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(2 * int(d) - 9 * (d > "4") for d in digits[-2::-2])
    return total % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def is_card(text: str) -> bool:
    digits = NOT_DIGITS.sub("", text)
    return 14 <= len(digits) <= 19 and luhn(digits)


def is_phone(text: str) -> bool:
    return text[0] == "+" and 10 <= len(NOT_DIGITS.sub("", text)) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: the characters before each ``@`` that has a domain, up to the address before."""
    end = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def usual_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything in a usual form."""
    found = [(a, 0, b) for a, b in emails(text)]
    for kind, pattern, check in ((1, IP, is_ip), (2, CARD, is_card), (3, PHONE, is_phone)):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if check(m[0])]
    return sorted(found)


def proposals(text: str) -> Iterator[tuple[int, int, int, bool]]:
    """``(start, kind, end, passes)`` of every span that might be personal data."""
    for m in AT.finditer(text):
        local = BEFORE_AT.search(text[max(0, m.start() - LONGEST) : m.start()])
        domain = AFTER_AT.match(text, m.end(), m.end() + LONGEST)
        if local and domain:
            yield m.start() - len(local[0]), 0, domain.end(), m[0] == "@" and "(" not in domain[0] and "[" not in domain[0]
    for m in NUMBERS.finditer(text):
        if len(m[0]) < 7:
            continue
        spans = {m.span()} | {p.span() for p in PART.finditer(text, m.start(), m.end())}
        for start, end in sorted(spans):
            span = text[start:end]
            digits = len(NOT_DIGITS.sub("", span)) if 7 <= len(span) <= 40 else 0
            if QUAD.fullmatch(span):
                yield start, 1, end, is_ip(span)
                continue
            if 12 <= digits <= 19:
                yield start, 2, end, is_card(span)
            if 7 <= digits <= 15:
                yield start, 3, end, is_phone(span)


def looks(text: str, start: int, kind: int, end: int, others: int) -> list[float]:
    """Format and context of a span, without what its check looks at; ``others`` counts usual spans of other kinds."""
    span = AT.sub("@", DOT.sub(".", text[start:end])) if kind == 0 else text[start:end].lstrip("+")
    groups = [len(g) for g in re.split(r"[^0-9]+", span) if g] or [0]
    before, after = text[max(0, start - NEAR) : start].lower(), text[end : end + 1]
    return [len(span), sum(groups), len(groups), max(groups), min(groups), groups[0], groups[-1],
            *[span.count(c) for c in " -./:("], sum(map(str.isalpha, span)), len(set(span)), ord(span[0]) if span else 0,
            any(c in before for c in CUES[kind]), before[-1:].isalnum(), before[-1:] in "\"'=:/#", after.isalnum(), after in "\"'/", others]


def scan(text: str | None) -> dict:
    """All usual spans, and the other proposals with their features."""
    text = text or ""
    usual = usual_spans(text)
    digest = hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in usual).encode()).hexdigest()
    kinds = [k for _, k, _ in usual]
    offered = [(a, k, b, ok, looks(text, a, k, b, min(9, len(usual) - kinds.count(k)))) for a, k, b, ok in proposals(text)]
    return {**{f"n_{name}": kinds.count(k) for k, name in enumerate(KINDS)}, "base_sha256": digest, "usual": usual, "offered": offered}


SPAN = "start:int,kind:int,end:int"
SCANNED = (f"n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, usual array<struct<{SPAN}>>, "
           f"offered array<struct<{SPAN},passes:boolean,looks:array<float>>>")


def scan_column(text: Column) -> Column:
    """``scan`` of a text column, as a struct."""
    @F.pandas_udf(SCANNED)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan(t) for t in texts], columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "usual", "offered"])

    return scanned(text)


class BoostedTrees:
    """Trees that ask the same question at each level, fitted to what the trees before them got wrong."""

    def __init__(self, bias: float, features: np.ndarray, limits: np.ndarray, leaves: np.ndarray):
        self.bias, self.features, self.limits, self.leaves = bias, features, limits, leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        answers = x[:, self.features] > self.limits  # rows, trees, levels
        leaf = (answers << np.arange(answers.shape[2])).sum(axis=2)
        margin = self.bias + self.leaves[np.arange(len(self.leaves)), leaf].sum(axis=1)
        return 1 / (1 + np.exp(-margin))


#: The features of an example, as columns.
FEATURES = [f"look_{i}" for i in range(len(looks("1.2.3.4", 0, 1, 7, 0)))]


def questions(values: pd.DataFrame) -> np.ndarray:
    """``(feature, limit)`` pairs for one kind, from ``values(feature, value, n)``: how often each value occurs."""
    cuts = []
    for feature, part in values.sort_values("value").groupby("feature"):
        value, upto = part["value"].to_numpy(), part["n"].to_numpy().cumsum()
        at = np.unique(np.searchsorted(upto, np.floor(np.linspace(0, 1, 17) * (upto[-1] - 1)), side="right"))[:-1]
        # A question that hardly any example answers otherwise teaches nothing.
        cuts += [(feature, value[i]) for i in at if SUPPORT <= upto[i] <= upto[-1] - SUPPORT]
    return np.array(cuts or [(0, 0.0)], float)


def answer_sums(examples: DataFrame | pd.DataFrame, growing: dict[int, tuple[BoostedTrees, np.ndarray, np.ndarray]]) -> dict[int, np.ndarray]:
    """Per kind, what all examples in each leaf of a growing tree still pull, and their weight: in all, then for those that answer each question with yes.

    ``growing`` has the trees so far, the questions, and those that the growing tree asks already. Sums are whole
    numbers, so they don't depend on how examples are dealt to tasks.
    """
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for pdf in batches:
            for kind, rows in pdf.groupby("kind"):
                trees, cuts, asked = growing[kind]
                x, n = rows[FEATURES].to_numpy(float), rows["n"].to_numpy(float)
                p = trees.score(x)
                leaf = ((x[:, asked[:, 0].astype(int)] > asked[:, 1]) << np.arange(len(asked))).sum(axis=1)
                inside = np.eye(1 << len(asked))[leaf]
                answers = np.vstack([np.ones(len(x)), (x[:, cuts[:, 0].astype(int)] > cuts[:, 1]).T])
                found = [answers @ (inside * np.rint(WHOLE * v)[:, None]) for v in (rows["passed"].to_numpy(float) - n * p, n * p * (1 - p))]
                sums[kind] = sums.get(kind, 0) + np.stack(found, axis=-1).astype(np.int64)
        for kind, found in sums.items():
            pull, weight = found.reshape(-1, 2).T
            yield pd.DataFrame({"kind": kind, "at": np.arange(len(pull)), "pull": pull, "weight": weight})

    if isinstance(examples, pd.DataFrame):
        added = pd.concat(parts(iter([examples])))
    else:
        added = (examples.mapInPandas(parts, "kind int, at int, pull long, weight long").repartition(1)
                 .groupBy("kind", "at").agg(F.sum("pull").alias("pull"), F.sum("weight").alias("weight")).toPandas())
    return {kind: part.sort_values("at")[["pull", "weight"]].to_numpy(float).reshape(len(growing[kind][1]) + 1, -1, 2) / WHOLE
            for kind, part in added.groupby("kind")}


def fit(examples: DataFrame, trees: int = TREES, depth: int = DEPTH) -> dict[int, BoostedTrees]:
    """Trees for every kind from all ``examples(kind, n, passed, *FEATURES)``.

    Each question of a tree is chosen by sums over all examples. Spark adds them up, unless there are so few different
    examples that starting its tasks would take longer than adding.
    """
    value = F.posexplode(F.array(*FEATURES)).alias("feature", "value")
    values = examples.select("kind", "n", value).groupBy("kind", "feature", "value").agg(F.sum("n").alias("n")).toPandas()
    cuts = {kind: questions(part) for kind, part in values.groupby("kind")}
    models = {}
    for kind, n, passed in examples.groupBy("kind").agg(F.sum("n"), F.sum("passed")).collect():
        rate = min(max(passed / n, 0.01), 0.99)
        models[kind] = BoostedTrees(float(np.log(rate / (1 - rate))), np.zeros((0, depth), int), np.zeros((0, depth)), np.zeros((0, 1 << depth)))
    few = examples.limit(FEW + 1).toPandas()
    given = few if len(few) <= FEW else examples
    for _ in range(trees if models else 0):
        asked = {kind: np.zeros((0, 2)) for kind in models}
        for _ in range(depth):
            leaves = {}
            for kind, sums in answer_sums(given, {k: (models[k], cuts[k], asked[k]) for k in models}).items():
                every, yes = sums[0], sums[1:]
                gain = sum((side[..., 0] ** 2 / (side[..., 1] + CALM)).sum(axis=1) for side in (yes, every - yes))
                best = gain.argmax()
                asked[kind] = np.vstack([asked[kind], cuts[kind][best]])
                leaves[kind] = np.concatenate([every - yes[best], yes[best]])
        for kind, m in models.items():
            pull, weight = leaves[kind].T
            models[kind] = BoostedTrees(m.bias, np.vstack([m.features, asked[kind][:, 0].astype(int)]), np.vstack([m.limits, asked[kind][:, 1]]),
                                        np.vstack([m.leaves, RATE * pull / (weight + CALM)]))
    return models


def least_score(scores: np.ndarray, n: np.ndarray, passed: np.ndarray) -> float:
    """The lowest score from which on enough spans pass their check; above 1 if there is none.

    ``n`` spans have each of the different ``scores``, and ``passed`` of them pass. The limit lies halfway to the next lower
    score, so that small differences decide nothing. A span that more likely fails than passes is never taken along by better ones. If no score is lower, the trees' own estimate may be as low as ``PRECISION``.
    """
    order = np.argsort(-scores)
    upto = np.cumsum(n[order])
    good = np.flatnonzero((upto >= SUPPORT) & (np.cumsum(passed[order]) >= PRECISION * upto) & (scores[order] >= 0.5))
    if not len(good):
        return 2.0
    least, lower = float(scores[order][good[-1]]), scores[order][good[-1] + 1 :]
    return (least + float(lower[0])) / 2 if len(lower) else min(least, PRECISION)


def train(scanned: DataFrame) -> dict[int, tuple[float, BoostedTrees]]:
    """Per kind, the least score and the trees, learnt from all of ``scanned(text_hash, offered)``.

    Three quarters of the examples grow the trees, the others measure them; equal texts are on one side. Equal examples are kept as one row with their number.
    """
    examples = scanned.select("text_hash", F.explode("offered").alias("o")).select(
        "o.kind", "o.passes", (F.pmod(F.xxhash64("text_hash", "o.start"), F.lit(4)) == 0).alias("unseen"),
        *[F.col("o.looks")[i].alias(name) for i, name in enumerate(FEATURES)])
    examples = stage(examples.groupBy("kind", "unseen", *FEATURES).agg(F.count("*").alias("n"), F.sum(F.col("passes").cast("long")).alias("passed")))
    sides = examples.groupBy("kind").agg(F.sum(F.when(F.col("unseen"), F.col("n"))).alias("unseen"), F.sum(F.when(~F.col("unseen"), F.col("n"))).alias("seen"))
    kinds = [r["kind"] for r in sides.where(f"seen > 0 AND unseen >= {SUPPORT}").collect()]
    known = examples.where(F.col("kind").isin(kinds))
    models = fit(known.where("NOT unseen"))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for kind, rows in pdf.groupby("kind"):
                yield rows[["kind", "n", "passed"]].assign(score=np.round(models[kind].score(rows[FEATURES].to_numpy(float)), 4))

    # Scores are told apart by four decimals, which bounds the number of rows.
    measured = (known.where("unseen").mapInPandas(scored, "kind int, n long, passed long, score double")
                .groupBy("kind", "score").agg(F.sum("n").alias("n"), F.sum("passed").alias("passed")).toPandas()) if kinds else pd.DataFrame({"kind": []})
    return {kind: (least_score(*(part[c].to_numpy() for c in ("score", "n", "passed"))), models[kind]) for kind, part in measured.groupby("kind")}


def chosen(usual: list, offered: list, scores: np.ndarray) -> list[tuple[int, int, int]]:
    """The offered spans to add, best first: none inside a usual span, none overlapping a better one."""
    starts = [s["start"] for s in usual]
    reach = list(itertools.accumulate((s["end"] for s in usual), max))
    added: list[tuple[int, int, int]] = []
    for i in np.argsort(-scores, kind="stable")[: int((scores >= 0).sum())]:
        span = offered[i]["start"], offered[i]["kind"], offered[i]["end"]
        before = bisect.bisect_right(starts, span[0])
        at = bisect.bisect_left(added, span)
        if not (before and reach[before - 1] >= span[2] or at and added[at - 1][2] > span[0] or at < len(added) and added[at][0] < span[2]):
            added.insert(at, span)
    return added


def find_personal_data(docs: DataFrame, columns: list[Column | str]) -> DataFrame:
    """``columns`` of ``docs(text, ...)`` with the scan of each text and all ``_found`` spans in order."""
    scanned = stage(docs.select(*columns, scan_column(F.col("text")).alias("_scan"), F.xxhash64("text").alias("_text_hash")))
    models = train(scanned.select(F.col("_text_hash").alias("text_hash"), "_scan.offered"))

    @F.pandas_udf(f"array<struct<{SPAN}>>")
    def added(usual: pd.Series, offered: pd.Series) -> pd.Series:
        every = [o for row in offered for o in row]
        scores = np.full(len(every), -1.0)
        kinds = np.array([o["kind"] for o in every], int)
        for kind, (least, trees) in models.items():
            here = np.flatnonzero(kinds == kind)
            if len(here) and least <= 1:
                score = trees.score(np.array([every[i]["looks"] for i in here], float))
                scores[here] = np.where(score >= least, score, -1)
        ends = np.cumsum([len(row) for row in offered])
        return pd.Series([chosen(u, o, scores[e - len(o) : e]) if len(o) else [] for u, o, e in zip(usual, offered, ends)], dtype=object)

    more = F.when(F.size("_scan.offered") > 0, added("_scan.usual", "_scan.offered")).otherwise(F.array().cast(f"array<struct<{SPAN}>>"))
    return scanned.drop("_text_hash").withColumn("_found", F.array_sort(F.concat("_scan.usual", more)))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"), ["doc_id"])
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform("_found", lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string")))
    return found.select("doc_id", *[f"_scan.n_{k}" for k in KINDS], "_scan.base_sha256", F.concat_ws(",", spans).alias("spans"))
