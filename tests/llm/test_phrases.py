"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from rollcall.llm import collocations

SCHEMA = "lang string, text string, phrase string, n string"


def plain_collocations(docs: list[tuple], top: int) -> list[tuple]:
    counts, sizes = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, found in counts.items():
        rows, around = [], Counter()
        for phrase, a in found.items():
            if len(phrase) > 1 and a >= 10:
                cuts = [(1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                rows.append((phrase, a, found[phrase[:k]], found[phrase[k:]], score))
                if len(phrase) == 3:
                    for part in (phrase[:2], phrase[1:]):
                        around[part] = max(around[part], a)
        rows = [r for r in rows if len(r[0]) == 3 or 100 * around[r[0]] < 50 * r[1]]
        rows.sort(key=lambda r: (-r[4], -r[1], " ".join(r[0]).encode()))
        result += [(lang, i + 1, " ".join(p), a, l, r, sizes[lang], score) for i, (p, a, l, r, score) in enumerate(rows[:top])]
    return sorted(result)


def test_collocations_match_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 2000)
    r = random.Random(3)
    words = ["New", "york", "NEW", "the", "The", "a\x1cb", "É", "é", "of", "state", "x" * 300, "-", " ", "city"]
    docs = [(r.choice(["en", "de", None]), "".join(r.choice(words) + r.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", "\x0b"]) for _ in range(r.randint(0, 200))))
            for _ in range(80)]
    docs += [("en", None), ("en", ""), ("und", "new york " * 500), (None, "new york city " * 300), ("fr", "...")] + [("en", "one and the same row")] * 12
    frame = spark.createDataFrame([(*d, "clashing", "names") for d in docs], SCHEMA)
    for top in (5, 2000):
        found = collocations.collocations(frame, top=top)
        assert sorted(tuple(x) for x in found.collect()) == plain_collocations(docs, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
