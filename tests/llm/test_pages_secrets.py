"""Main text of pages and the secret scan. All pages, keys and passwords here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import random
import re
import string
import time

import pytest

from rollcall.llm import main_text, secret_scan

TEMPLATE = ("<html><head><title>t</title><style>p{{}}</style></head><body><div class='top'>Daily Example</div><nav><a>Home</a></nav>"
            "<div><p>{0} &amp; more<br>text</p><p>second\n  part {0}</p></div><div class='user-comments'><p>first!</p></div>"
            "<p>All rights reserved</p><script>var a='</p>';</script></body></html>")


def texts(spark, rows):
    return {r["page_id"]: r["text"] for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}


def test_template_is_learnt_from_pages_of_one_host(spark):
    rows = [(i, f"http://Example.org/{i}", TEMPLATE.format(f"story {i}"), "x") for i in range(8)]
    found = texts(spark, rows)
    assert found == {i: f"story {i} & more text\n\nsecond part story {i}" for i in range(8)}


def test_only_the_repeated_text_itself_is_template(spark):
    # Pages of very different lengths, flat, with one closing line; page 3 repeats a line of its own.
    stories = {i: [f"part {k} of {i}" for k in range(3 + 150 * (i % 5))] + ["again"] * (20 if i == 3 else 0) for i in range(10)}
    rows = [(i, "http://long.example/", "<body>" + "".join(f"<p>{t}</p>" for t in [*story, "All rights reserved"]) + "</body>", None)
            for i, story in stories.items()]
    # Most pages have the same text where the others have their own.
    rows += [(100 + i, "http://short.example/", f"<div><p>{'Nothing new' if i < 9 else 'A story'}</p></div><p>story {i}</p>", None) for i in range(10)]
    found = texts(spark, rows)
    assert {i: found[i].split("\n\n") for i in range(10)} == stories
    assert found[109] == "A story\n\nstory 9"
    assert found[101] == "story 1"


def test_template_does_not_rest_on_one_page(spark):
    # The first pages of the host are null, empty and laid out differently, and later ones have two layouts.
    rows = [(0, "http://a.example/", None, None), (1, "http://a.example/", "", None), (2, "http://a.example/", "<ul><li>All rights reserved<li>two</ul>", None)]
    rows += [(i, "http://a.example/", f"<div><p>story {i}</p></div><div><p>All rights reserved</p></div>", None) for i in range(3, 15)]
    rows += [(i, "http://a.example/", f"<table><tr><td>All rights reserved<td>story {i}</table>", None) for i in range(15, 23)]
    found = texts(spark, rows)
    assert {i: found[i] for i in range(3, 23)} == {i: f"story {i}" for i in range(3, 23)}
    assert (found[0], found[1], found[2]) == ("", "", "All rights reserved\n\ntwo")


def test_template_inside_articles_is_dropped(spark):
    page = "<article><h1>{0}</h1><p>{1}</p><div><p>Read more in our app</p></div></article>"
    rows = [(i, "http://b.example/", page.format(f"title {i}", "quoted" if i < 5 else f"story {i}"), None) for i in range(10)]
    assert texts(spark, rows) == {i: f"title {i}\n\n" + ("quoted" if i < 5 else f"story {i}") for i in range(10)}


def test_article_markup_decides(spark):
    page = ("<header>Site</header><main><article><header><h1>Title</h1></header><p>One<p><b>Two <i>three</b></i><ul><li>a<li>b</ul>"
            "<aside>ad</aside><form>f</form><footer>by x</footer></article></main><div>rest</div>")
    rows = [(i, "https://one.example/a", page, None) for i in range(9)]
    rows += [(20, None, None, None), (21, "no url", "", None), (22, "x://y", "plain text &lt;b", None), (23, "x://y", "</p></div><b>" * 3000 + "deep", None),
             (24, "x://z", "<article>" + "<p>long " * 3000, None)]
    found = texts(spark, rows)
    assert {found[i] for i in range(9)} == {"Title\n\nOne\n\nTwo three\n\na\n\nb"}
    assert (found[20], found[21], found[22], found[23]) == ("", "", "plain text <b", "deep")
    assert found[24] == "\n\n".join(["long"] * 3000)
    assert texts(spark, []) == {}


@pytest.mark.parametrize("page, text", [
    ("<html class='nav'><body class='has-sidebar menu'><p>a<div class='sidebar'>b</div>", "a"),
    ("<article class='post comments-open share'><h2 id='related-work'>Related</h2><h2 id='search'>Search</h2>a</article>", "Related\n\nSearch\n\na"),
    ("<div class='widget'><main id='search'>a story</main><div class='comment-list'><article>b</article></div></div>", "a story"),
    ("<article>a<div class='box site-footer'>b</div><div class='search-algorithms'>c</div><p hidden>d</p></article>", "a\n\nc"),
    ("<div class='related'><article>teaser</article></div><article>a</article>", "a"),
    ("<div class='widget'><main>a story</main></div><article>teaser</article>", "a story\n\nteaser"),
    ("<main><div class='widget'><article>a story</article></div><div class='comments'><article>b</article></div></main>", "a story"),
])
def test_names_never_hide_the_article(page, text):
    blocks = main_text.outline(main_text.parse(page))[1]
    marked = any(b.inside for b in blocks)
    assert "\n\n".join("".join(b.parts) for b in blocks if b.parts and b.inside == marked) == text


def test_tree_matching_keeps_parents_and_order():
    a = main_text.Tree("0 \n1 html\n2 div\n3 p\n2 ul\n3 li\n2 p")
    b = main_text.Tree("0 \n1 html\n2 div\n3 h1\n3 p\n2 p\n2 ul\n3 li\n3 li")
    pairs = main_text.match_trees(a, b)
    assert pairs == {0: 0, 1: 1, 2: 2, 3: 4, 4: 6, 5: pairs[5]}
    assert pairs[5] in (7, 8)


@pytest.mark.parametrize("text, spans", [
    (None, []),
    ("", []),
    ("password=hunter22", ["assign:0:17"]),
    ('API-KEY: x, "ApiKey" : "abc/def=" and token = short', ["assign:13:32"]),
    ("passwd: token = abcdefg", []),
    ("é AKIA" + "Q7" * 8 + " AKIAQ", ["access:2:22"]),
    ("0123456789abcdef01234567 0123456789abcdef0123456", ["hex:0:24"]),
    ("secret=" + "ab12" * 6, ["assign:0:31", "hex:7:31"]),
])
def test_patterns(text, spans):
    assert [f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in secret_scan.base_spans(text or "")] == spans
    assert len(secret_scan.scan(text)["base"]) == len(spans)


def random_keys(n: int) -> list[str]:
    r = random.Random(2)
    return [base64.b64encode(r.randbytes(30)).decode() for _ in range(n)]


def test_random_strings_pass_the_battery_and_words_fail():
    passing = sum(secret_scan.randomness(k) >= 0.02 for k in random_keys(200))
    assert passing > 180
    for word in ("internationalization", "Donaudampfschifffahrtsgesellschaft", "aaaaaaaaaaaaaaaaaaaaaaaa", "4041894974608795"):
        assert secret_scan.randomness(word) < 0.02


LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"


@pytest.mark.parametrize("alphabet", [LOWER + DIGITS, UPPER + DIGITS, LOWER + "234567", UPPER + "234567", LOWER + UPPER + DIGITS])
@pytest.mark.parametrize("n", [16, 32, 64])
def test_random_keys_of_every_alphabet_pass(alphabet, n):
    r = random.Random(n)
    assert sum(secret_scan.randomness("".join(r.choices(alphabet, k=n))) >= 0.02 for _ in range(200)) > 180


def test_words_with_digits_are_no_keys():
    for word in ("chapter12introduction", "uncharacteristically", "COUNTERREVOLUTIONARY", "presentation2019final"):
        assert secret_scan.randomness(word) < 0.02


def test_lower_case_keys_are_redacted(spark):
    r = random.Random(4)
    rows = [(i, f"use {''.join(r.choices(LOWER + DIGITS, k=32))} uncharacteristically") for i in range(60)]
    cleaned = secret_scan.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(c["text"] == "use [SECRET] uncharacteristically" for c in cleaned) > 50


def test_random_keys_are_found_and_redacted(spark):
    keys = random_keys(60)
    rows = [(i, f"the key {k} of an internationalization", i) for i, k in enumerate(keys)]
    rows += [(100, None, 1), (101, "", 1), (102, "no secrets here, only uncharacteristically long words", 1), (103, "password=hunter22!", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens int").repartition(3)
    cleaned = secret_scan.redact(docs)
    assert cleaned.columns == docs.columns
    found = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert len(found) == len(rows)
    assert sum(found[i] == "the key [SECRET] of an internationalization" for i in range(60)) > 50
    assert (found[100], found[101], found[102], found[103]) == (None, "", rows[-2][1], "[SECRET]!")
    assert secret_scan.redact(docs.limit(0)).count() == 0


def plain_spans(text: str) -> str:
    """The three patterns as they are stated, without any shortcut."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I)
             if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_base_spans_match_the_stated_patterns():
    """Random texts from parts of made-up credentials."""
    r = random.Random(4)
    parts = ["token", "Secret", "api_key", "apikey", '"', "'", " ", ":", "=", "x1.", "AKIA", "ABCDEFGH12345678", "0123456789abcdef", "f", "é", "PASSWORD"]
    for _ in range(5000):
        text = "".join(r.choice(parts) for _ in range(r.randint(0, 14)))
        assert secret_scan.scan(text)["base_sha256"] == hashlib.sha256(plain_spans(text).encode()).hexdigest(), text


def test_keys_after_an_equals_sign(spark):
    """Made-up random keys as settings and as parts of an address, among ordinary text."""
    r = random.Random(5)
    keys = ["".join(r.choice(string.ascii_letters + string.digits) for _ in range(40)) for _ in range(60)]
    texts = [f"AWS_ACCESS={k} and more" if i % 2 else f"see http://example.com/x?sig={k}&page=2" for i, k in enumerate(keys)]
    docs = spark.createDataFrame(list(enumerate([*texts, "LONG_SETTING_NAME=ordinarywordsinarow"])), "doc_id long, text string")
    cleaned = [row["text"] for row in secret_scan.redact(docs).orderBy("doc_id").collect()]
    assert sum(k in t for k, t in zip(keys, cleaned)) <= 6
    assert cleaned[-1] == "LONG_SETTING_NAME=ordinarywordsinarow"


def test_many_spans_take_little_time():
    started = time.monotonic()
    assert secret_scan.scan(("0123456789abcdef" * 2 + " ") * 100_000)["n_hex"] == 100_000
    assert time.monotonic() - started < 20


def test_pages_inside_one_form_keep_their_text():
    """Made-up pages of a site that puts everything into a form, beside a small form for a newsletter."""
    story = "<p>The first paragraph of a long story.</p><p>And its second one.</p>"
    small = "<form><label>Your name</label><p>Write to us</p><input></form>"
    for inner in (f"<nav>Home</nav><article>{story}{small}</article>", f"<nav>Home</nav><div>{story}</div>{small}"):
        for page in (f"<body><form id='aspnetForm'><label>Find</label>{inner}</form></body>", f"<body>{inner}</body>"):
            _, blocks = main_text.outline(main_text.parse(page))
            texts = [" ".join("".join(b.parts).split()) for b in blocks]
            assert [t for t in texts if t] == ["The first paragraph of a long story.", "And its second one."]
