"""Personal data against the stated patterns. All numbers and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time

import pytest

from rollcall.llm import personal_data


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        doubled = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and doubled % 10 == 0:
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_usual_forms_match_the_stated_patterns():
    r = random.Random(1)
    parts = ["@", ".", "a", "b-", "%", "+", "1", "23", "4", "0", "255", "256", " ", "-", "(", ")", "99999", "é", "a@b.c", "1.2.3.4", "4111111111111111",
             "+1 (017) 555-7713"]
    for _ in range(10_000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 18)))
        assert personal_data.usual_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("text", ["1" * 200_000, "a@" * 100_000, "1." * 100_000, "+1 " * 70_000, "a" * 200_000 + "@", "@a.b" * 50_000, "(at)" * 50_000])
def test_long_texts_take_little_time(text):
    started = time.monotonic()
    personal_data.scan(text)
    assert time.monotonic() - started < 15


def test_unusual_forms_are_learnt_from_usual_ones(spark):
    """Phone numbers without their country sign and cards with a wrong digit stand where right ones do; order numbers don't."""
    r = random.Random(2)

    def card(right: bool) -> str:
        digits = "4" + "".join(str(r.randint(0, 9)) for _ in range(14))
        last = next(d for d in "0123456789" if personal_data.luhn(digits + d))
        digits += last if right else str((int(last) + 1) % 10)
        return " ".join(digits[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        return f"+1 ({r.randint(100, 999)}) 555-{r.randint(1000, 9999)}"

    texts = [f"my card {card(True)} thanks, call {phone()} or mail jo.{i}@mail.example.com; order {r.randint(10**15, 10**16 - 1)}" for i in range(600)]
    odd = [f"my card {card(False)} thanks", f"call {phone()[1:]} or", "or mail jo.7 (at) mail.example.com; bye", "order 1234567890123456", None, ""]
    docs = spark.createDataFrame([(i, t, "clashing") for i, t in enumerate(texts + odd)], "doc_id long, text string, usual string")
    rows = personal_data.find_personal_data(docs, ["doc_id", "usual"]).orderBy("doc_id").collect()
    assert len(rows) == len(texts + odd)
    found = [[(s["kind"], t[s["start"] : s["end"]]) for s in row["_found"]] for row, t in zip(rows[-6:], odd)]
    assert found[0] == [(2, odd[0][8:27])]
    assert found[1] == [(3, odd[1][5:-3])]
    assert found[2] == [(0, "jo.7 (at) mail.example.com")]
    assert found[3:] == [[], [], []]
    for row, text in zip(rows, texts):
        usual = plain_spans(text)
        assert row["_scan"]["base_sha256"] == hashlib.sha256(",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in usual).encode()).hexdigest()
        assert set(usual) <= {(s["start"], s["kind"], s["end"]) for s in row["_found"]}


def made_up_examples(spark, n: int):
    """Examples of one kind that pass their check if their first feature is above 5, and seldom otherwise."""
    rows = [(2, 3, 3 if i % 10 > 5 or i % 97 == 0 else 0, *[float(i // 10**k % 10) for k in range(len(personal_data.FEATURES))]) for i in range(n)]
    return spark.createDataFrame(rows, "kind int, n long, passed long, " + ", ".join(f"{f} float" for f in personal_data.FEATURES))


def test_every_example_counts(spark):
    """The trees' first estimate is the share of passes among all examples, of which there are more than 4,000."""
    examples = made_up_examples(spark, 5000)
    passed = sum(r["passed"] for r in examples.select("passed").collect()) / 15000
    model = personal_data.fit(examples, trees=1)[2]
    assert 1 / (1 + math.exp(-model.bias)) == pytest.approx(passed)
    assert (model.features[0][0], model.limits[0][0]) == (0, 5.0)


def test_spark_adds_up_the_same_sums(spark, monkeypatch):
    examples = made_up_examples(spark, 600).repartition(3)
    alone = personal_data.fit(examples, trees=2)[2]
    monkeypatch.setattr(personal_data, "FEW", 0)
    spread = personal_data.fit(examples, trees=2)[2]
    assert all((getattr(alone, a) == getattr(spread, a)).all() for a in ("features", "limits", "leaves"))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(docs, ["doc_id"]).count() == 0
