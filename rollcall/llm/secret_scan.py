"""Secrets in texts: credential patterns, and strings that look random.

Three patterns find assignments (``password = ...``), access keys and long hex strings.
Random strings are found by tests. Every other long token gets the smallest usual
encoding that holds all its characters (hex, base 32, letters of one or both cases with
digits, base 64), and a battery of tests asks whether its characters could be uniform draws
from it: a chi-squared test of the alphabet's halves and character classes, the share of
letters that words are made of, a runs test, and the serial correlation of neighbours. Ordinary words fail them, random keys pass.

How well a token must pass depends on its length and encoding, as short words pass by chance
more often, and more often for letters of one case. Per such class, plain words with their letters only (which are no keys) show how
many false finds each score lets through, and the lowest score is taken at which they
stay below ``FALSE_SHARE`` of all finds. The words of all texts count.

Spans are ``kind:start:end`` in code points, end exclusive. Edge cases: a null or empty
text has no spans; repeated rows are scanned alike; a class without finds reports none; an empty
table gives no rows; time and memory grow in proportion to the length of a text.
"""

from __future__ import annotations

import bisect
import hashlib
import itertools
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sinks.tables import stage
from rollcall.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SHORTEST_VALUE = 6

#: Tokens that the randomness tests look at. One may follow ``=``, but only ends in it as padding.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])")
#: Alphabets in the order of their values; the first that holds a token is its encoding.
ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
)
#: Letters that make up most of a word in European languages, but not of a random string.
USUAL = frozenset("aeinorstAEINORST")
FALSE_SHARE = 0.05
#: Scores are kept to this many steps between 0 and 1.
STEPS = 50


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the pattern matches."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def tail(z: float) -> float:
    """Chance that a standard normal value is further from zero than ``z``."""
    return math.erfc(abs(z) / math.sqrt(2))


def encoding(token: str) -> int:
    """The number of the smallest encoding that holds a token, or -1."""
    used = set(token.rstrip("="))
    return next((i for i, a in enumerate(ENCODINGS) if used <= set(a)), -1)


def randomness(token: str) -> float:
    """The smallest p-value of the battery times the number of tests, at most 1; 0 without an encoding."""
    known, token = encoding(token), token.rstrip("=")
    if known < 0:
        return 0.0
    alphabet = ENCODINGS[known]
    size, n = len(alphabet), len(token)
    values = np.array([alphabet.index(c) for c in token], float)
    # Uniformity: how many characters of each class, against the class's share of the alphabet.
    classes = [[f(c) for c in alphabet] for f in (str.isdigit, str.islower, str.isupper, USUAL.__contains__)]
    p = []
    for members in classes:
        share = sum(members) / size
        if 0 < share < 1:
            count = sum(members[int(v)] for v in values)
            p.append(tail((count - n * share) / math.sqrt(n * share * (1 - share))))
    # Uniformity of single characters: repeats, as a chi-squared statistic.
    counts = np.bincount(values.astype(int), minlength=size)
    chi = float(((counts - n / size) ** 2).sum() / (n / size))
    spread = math.sqrt(2 * (size - 1) * (1 - 1 / n))
    p.append(tail(max(0.0, (chi - (size - 1)) / spread)))
    # Runs above and below the middle of the alphabet.
    high = values >= size / 2
    runs = 1 + int((high[1:] != high[:-1]).sum())
    p.append(tail((runs - (n + 1) / 2) / math.sqrt((n - 1) / 4)))
    # Correlation of each character with the next.
    middle = values - (size - 1) / 2
    p.append(tail(float((middle[1:] * middle[:-1]).sum()) / ((size**2 - 1) / 12) / math.sqrt(n - 1)))
    return min(1.0, min(p) * len(p))


def peers(token: str) -> int:
    """The class of a token: its encoding, and lengths that double (16-31, 32-63 and so on)."""
    return len(token).bit_length() * (len(ENCODINGS) + 1) + encoding(token) + 1


def scan(text: str | None) -> dict:
    """All base spans, and the tokens that may be random with their scores."""
    text = text or ""
    base = base_spans(text)
    starts, reach = [a for a, _, _ in base], list(itertools.accumulate((b for _, _, b in base), max))
    tokens = []
    for m in TOKEN.finditer(text):
        before = bisect.bisect_left(starts, m.end())
        if before and reach[before - 1] > m.start():
            continue
        plain = m[0].isalpha() and (m[0][1:].islower() or m[0].isupper())
        tokens.append((m.start(), m.end(), peers(m[0]), int(randomness(m[0]) * STEPS), plain))
    digest = hashlib.sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in base).encode()).hexdigest()
    kinds = [k for _, k, _ in base]
    return {"n_assign": kinds.count(0), "n_access": kinds.count(1), "n_hex": kinds.count(2), "base_sha256": digest,
            "base": base, "tokens": tokens}


SCANNED = ("n_assign long, n_access long, n_hex long, base_sha256 string, base array<struct<start:int,kind:int,end:int>>, "
           "tokens array<struct<start:int,end:int,peers:int,score:int,plain:boolean>>")


def scan_column(text: Column) -> Column:
    """``scan`` of a text column, as a struct."""
    names = ["n_assign", "n_access", "n_hex", "base_sha256", "base", "tokens"]

    @F.pandas_udf(SCANNED)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([scan(t) for t in texts], columns=names)

    return scanned(text)


def least_scores(scanned: DataFrame) -> dict[int, int]:
    """Per class of tokens, the lowest score at which plain words stay below the accepted share of finds.

    One row per class and score step is collected, whatever the size of the corpus.
    """
    counts = (scanned.select(F.explode("tokens").alias("t"))
              .groupBy("t.peers", "t.score").agg(F.count_if(F.col("t.plain")).alias("plain"), F.count_if(~F.col("t.plain")).alias("other"))
              .collect())
    least = {}
    for c in {r["peers"] for r in counts}:
        plain = other = 0
        for r in sorted((r for r in counts if r["peers"] == c), key=lambda r: -r["score"]):
            plain, other = plain + r["plain"], other + r["other"]
            if other and r["score"] > 0 and plain <= FALSE_SHARE * other:
                least[c] = r["score"]
    return least


def find_secrets(docs: DataFrame, columns: list[Column | str]) -> DataFrame:
    """``columns`` of ``docs(text, ...)`` with the counts, the digest and all ``found`` spans in order."""
    scanned = stage(docs.select(*columns, scan_column(F.col("text")).alias("_scan")))
    least = least_scores(scanned.select("_scan.tokens"))
    limits = F.create_map(*[F.lit(x) for pair in (least or {0: STEPS + 1}).items() for x in pair])
    random = F.transform(
        F.filter("_scan.tokens", lambda t: ~t["plain"] & (t["score"] >= F.coalesce(limits[t["peers"]], F.lit(STEPS + 1)))),
        lambda t: F.struct(t["start"].alias("start"), F.lit(KINDS.index("random")).alias("kind"), t["end"].alias("end")))
    return scanned.withColumn("_found", F.array_sort(F.concat("_scan.base", random)))


def span_text(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))))


def blanked(text: str | None, spans: list) -> str | None:
    """The text with its spans, in order of their start, replaced by ``[SECRET]``."""
    if text is None or not len(spans):
        return text
    parts, at = [], 0
    for s in spans:
        if s["start"] >= at:
            parts += [text[at : s["start"]], "[SECRET]"]
        at = max(at, s["end"])  # overlapping spans become one
    return "".join([*parts, text[at:]])


def blank_out(text: Column, spans: Column) -> Column:
    """``blanked`` for columns."""
    @F.pandas_udf("string")
    def clean(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([blanked(t, f) for t, f in zip(texts, found)], dtype=object)

    return clean(text, spans)


def redact(docs: DataFrame) -> DataFrame:
    """``docs(text, ...)`` with every secret in ``text`` replaced by ``[SECRET]``; all rows and columns stay."""
    found = find_secrets(docs, docs.columns)
    return found.withColumn("text", F.when(F.size("_found") > 0, blank_out(F.col("text"), F.col("_found"))).otherwise(F.col("text"))
                            ).select(*docs.columns)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: doc_id, n_assign, n_access, n_hex, base_sha256, spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"), ["doc_id"])
    return found.select("doc_id", "_scan.n_assign", "_scan.n_access", "_scan.n_hex", "_scan.base_sha256",
                        span_text(F.col("_found")).alias("spans"))
