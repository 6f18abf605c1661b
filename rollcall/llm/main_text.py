"""The main text of web pages, by wrapper induction.

Pages of one host are made from the same template. Every page is parsed into a tree. Texts
that nearly all pages of a host repeat may belong to its template, if they also stand in the
same place. So each tree is pruned to the branches that end in such texts. The frequent
results are the layouts of the host, and each tree is aligned with the layout most like it by
simple tree matching: the largest set of node pairs that keeps parents and order. Texts that
have the same partner on nearly all pages of a layout are template; everything else is
content, however long the page is.

Where the article is follows from the markup where it says so: menus, headers,
footers, sidebars, notices, adverts, forms and comments are named by their tags, roles
and classes, and left out. An ``article`` or ``main`` element bounds the text if there is one.
The template's texts are dropped inside and outside of articles, such as a call to subscribe below
every story; a passage that only some pages quote stays.

Counting texts is a partial aggregate per host and text, so a host with a third of all pages
is no harder than many small ones, and equal pruned trees are aligned once per task.

Edge cases: a null or empty page has an empty text; broken markup is read as browsers do for
unclosed and stray tags; pages without a host form one group; a host with few
pages has no template, and only the markup speaks; copies of a page count once, as they
would make its whole text look like template.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sinks.tables import stage
from rollcall.sources.tables import read_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that never hold article text.
LEFT_OUT = frozenset(
    "aside audio button canvas dialog datalist embed footer form head iframe input label menu nav noscript object option script select "
    "style svg template textarea title video".split())
#: Elements that an opening tag of the same group ends, and where that search stops.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}
SCOPES = frozenset("ul ol dl table tbody thead tfoot select html body".split())
#: Classes, ids and roles that name something other than the article: whole names, alone or with a usual companion.
NAMED = re.compile(
    r"(?:^|\s)(?:(?:site|main|global|top|bottom|left|right|primary|secondary|user|cookie|social|google)[_-])?"
    r"(?:ads?|adverts?|advertisement|advertising|banner|sponsor(?:ed)?|promo(?:tion)?|menu|nav(?:bar|igation)?|breadcrumbs?|"
    r"sidebar|aside|complementary|header|masthead|footer|contentinfo|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"subscription|comments?|disqus|replies|respond|related|recommended|share|sharing|social|search|login|signup|pagination|pager|"
    r"widget|toolbar|hidden)"
    r"(?:[_-](?:area|bar|block|box|buttons?|container|form|inner|items?|links?|list|menu|posts|section|thread|widget|wrap(?:per)?))?(?:$|\s)", re.I)
#: Elements that hold the text whatever they are called, and headings, whose ids repeat their words.
NEVER_NAMED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
#: A text is template if so many pages of its host, and so large a share of them, have it in one place.
TEMPLATE_PAGES = 5
TEMPLATE_SHARE = 0.8
#: A pruned tree is a layout of its own if it has so large a share of the host's pages.
LAYOUT_SHARE = 0.1
#: Levels of a tree; texts further down count as lying in their outer element of the last level.
DEEPEST = 60


class Node:
    __slots__ = ("tag", "named", "children", "parent")

    def __init__(self, tag: str, named: bool, parent: Node | None):
        self.tag, self.named, self.parent = tag, named, parent
        self.children: list[Node | str] = []


class TreeBuilder(HTMLParser):
    """Builds the tree of a page, closing what the page leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Node("", False, None)
        self.articles: list[Node] = []
        self.forms: list[Node] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.leave({"p"}, BLOCKS - {"p"})
        if tag in CLOSED_BY:
            self.leave(CLOSED_BY[tag], SCOPES)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        node = Node(tag, tag not in NEVER_NAMED and (hidden or bool(names and NAMED.search(names))), self.open)
        self.open.children.append(node)
        if tag in ("article", "main"):
            self.articles.append(node)
        elif tag == "form":
            self.forms.append(node)
        if tag not in VOID:
            self.open = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.leave({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)

    def leave(self, tags: set, stop: frozenset) -> None:
        """Close the innermost open element of ``tags``, unless one of ``stop`` lies inside it."""
        node = self.open
        while node.parent is not None and node.tag not in tags:
            if node.tag in stop:
                return
            node = node.parent
        if node.parent is not None:
            self.open = node.parent


def outer(node: Node) -> Iterator[Node]:
    while node.parent is not None:
        node = node.parent
        yield node


def length(node: Node) -> int:
    """Characters of text in an element."""
    n, todo = 0, [node]
    while todo:
        for child in todo.pop().children:
            if isinstance(child, str):
                n += len(child)
            else:
                todo.append(child)
    return n


def parse(html: str | None) -> Node:
    """The tree of a page. Names do not count on elements around its ``main`` element and its article.

    Comments and teasers may be ``article`` elements too. So if all lie in named elements, the longest is
    the article, unless it is the smaller part of ``main``. Some sites put whole pages into a form: one that
    holds an article or most of the page's text counts as a plain element.
    """
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    mains = [a for a in builder.articles if a.tag == "main"]
    for found in (mains, [a for a in builder.articles if a.tag == "article"]):
        if found and all(any(o.named for o in outer(a)) for a in found):
            longest = max(found, key=length)
            if found is mains or 2 * length(longest) > max(map(length, mains), default=0):
                for node in outer(longest):
                    node.named = False
    around = {node for article in builder.articles for node in outer(article)}
    half = length(builder.root) / 2 if builder.forms else 0
    for form in builder.forms:
        if form in around or length(form) > half:
            form.tag, form.named = "div", False
    return builder.root


class Block:
    """A stretch of text without block elements inside."""

    __slots__ = ("parts", "node", "inside")

    def __init__(self, node: int, inside: bool):
        self.parts: list[str] = []
        self.node, self.inside = node, inside


def outline(root: Node) -> tuple[str, list[Block]]:
    """The page's elements as ``depth tag`` lines in page order, and its blocks that may be content.

    A block carries the number of its element's line, or of the nearest outer element that has one.
    """
    lines: list[str] = []
    blocks = [Block(0, False)]
    # Entries: a node or text, its depth, the line of its element, whether it is inside an article.
    # A None entry ends a block element.
    todo: list[tuple] = [(root, 0, 0, False)]
    while todo:
        node, depth, line, inside = todo.pop()
        if node is None:
            blocks.append(Block(line, inside))
        elif isinstance(node, str):
            blocks[-1].parts.append(node)
        else:
            if depth < DEEPEST:
                line = len(lines)
                lines.append(f"{depth} {node.tag}")
            if node.named or node.tag in LEFT_OUT or node.tag == "header" and not inside:
                continue
            outer = (line, inside)
            inside = inside or node.tag in ("article", "main")
            if node.tag == "br":
                blocks[-1].parts.append(" ")
            if node.tag in BLOCKS:
                blocks.append(Block(line, inside))
                todo.append((None, depth, *outer))
            todo += [(child, depth + 1, line, inside) for child in reversed(node.children)]
    return "\n".join(lines), blocks


def prune(lines: str, nodes: list[int], said: list[int], recurring: set[int]) -> tuple[str, dict[int, int]]:
    """The outline of the branches that end in ``recurring`` texts, and the line of each block with such a text.

    ``nodes`` and ``said`` hold the blocks' lines in the full outline and the hashes of their texts.
    Equal branches of one element, such as the link below every entry of a list, become one.
    """
    tags, parents, path = [], [], []
    for i, entry in enumerate(lines.split("\n")):
        depth, tag = entry.split(" ", 1)
        del path[int(depth) :]
        tags.append(tag)
        parents.append(path[-1] if path else 0)
        path.append(i)
    # What lies below each element that is kept: elements, and blocks as ~number.
    below: dict[int, list[int]] = {0: []}
    shapes = {}
    for b, (node, text) in enumerate(zip(nodes, said)):
        if text in recurring:
            child, shapes[~b] = ~b, f"#{text}"
            while node not in below:
                below[node] = [child]
                child, node = node, parents[node]
            below[node].append(child)
    branches: dict[int, list[list[int]]] = {}
    for node in sorted(below, reverse=True):
        equal: dict[str, list[int]] = {}
        for child in below[node]:
            equal.setdefault(shapes[child], []).append(child)
        branches[node] = list(equal.values())
        shapes[node] = f"{tags[node]}({','.join(equal)})"
    kept: list[str] = []
    places: dict[int, int] = {}
    todo = [([0], 0)]
    while todo:
        same, depth = todo.pop()
        if same[0] < 0:
            places.update((~b, len(kept)) for b in same)
            kept.append(f"{depth} {shapes[same[0]]}")
        else:
            kept.append(f"{depth} {tags[same[0]]}")
            todo += [(sum(parts, []), depth + 1) for parts in reversed([*zip(*(branches[node] for node in same))])]
    return "\n".join(kept), places


class Tree:
    """An outline as a tree; equal subtrees have equal shapes."""

    def __init__(self, lines: str):
        self.children: list[list[int]] = []
        self.tags, path, depths = [], [], []
        for i, entry in enumerate(lines.split("\n")):
            depth, tag = entry.split(" ", 1)
            depths.append(int(depth))
            self.tags.append(tag)
            self.children.append([])
            del path[int(depth) :]
            if path:
                self.children[path[-1]].append(i)
            path.append(i)
        self.sizes, self.shapes = [1] * len(depths), [""] * len(depths)
        for i in reversed(range(len(depths))):
            self.sizes[i] += sum(self.sizes[c] for c in self.children[i])
            self.shapes[i] = f"{self.tags[i]}({','.join(self.shapes[c] for c in self.children[i])})"


def match_trees(a: Tree, b: Tree) -> dict[int, int]:
    """Simple tree matching: the nodes of ``a`` with their partners in ``b``."""
    weights: dict[tuple[int, int], int] = {}

    def equal_ends(x: list[int], y: list[int]) -> tuple[int, int]:
        """How many equal subtrees both lists start and end with; matching them is always best."""
        n, front, back = min(len(x), len(y)), 0, 0
        while front < n and a.shapes[x[front]] == b.shapes[y[front]]:
            front += 1
        while back < n - front and a.shapes[x[-1 - back]] == b.shapes[y[-1 - back]]:
            back += 1
        return front, back

    def table(x: list[int], y: list[int]) -> list[list[int]]:
        best = [[0] * (len(y) + 1)]
        for i in x:
            row = [0]
            for k, j in enumerate(y):
                row.append(max(best[-1][k + 1], row[k], best[-1][k] + weight(i, j)))
            best.append(row)
        return best

    def weight(i: int, j: int) -> int:
        if a.tags[i] != b.tags[j]:
            return 0
        if a.shapes[i] == b.shapes[j]:
            return a.sizes[i]
        if (i, j) not in weights:
            x, y = a.children[i], b.children[j]
            front, back = equal_ends(x, y)
            ends = sum(a.sizes[c] for c in (*x[:front], *x[len(x) - back :]))
            weights[i, j] = 1 + ends + table(x[front : len(x) - back], y[front : len(y) - back])[-1][-1]
        return weights[i, j]

    partners: dict[int, int] = {}
    todo = [(0, 0)] if a.tags[0] == b.tags[0] else []
    while todo:
        i, j = todo.pop()
        partners[i] = j
        x, y = a.children[i], b.children[j]
        front, back = equal_ends(x, y)
        todo += [*zip(x[:front], y[:front]), *zip(x[len(x) - back :], y[len(y) - back :])]
        x, y = x[front : len(x) - back], y[front : len(y) - back]
        best = table(x, y)
        m, n = len(x), len(y)
        while m and n:
            if best[m][n] == best[m - 1][n]:
                m -= 1
            elif best[m][n] == best[m][n - 1]:
                n -= 1
            else:
                m, n = m - 1, n - 1
                todo.append((x[m], y[n]))
    return partners


class Aligner:
    """Aligns outlines with reference outlines, each pair of outlines once."""

    def __init__(self):
        self.trees: dict[str, Tree] = {}
        self.partners: dict[tuple[str, str], dict[int, int]] = {}

    def tree(self, lines: str) -> Tree:
        if lines not in self.trees:
            self.trees[lines] = Tree(lines)
        return self.trees[lines]

    def __call__(self, page: str, reference: str) -> dict[int, int]:
        if len(self.partners) > 5000:
            self.__init__()
        if (page, reference) not in self.partners:
            self.partners[page, reference] = match_trees(self.tree(page), self.tree(reference))
        return self.partners[page, reference]


def place(align: Aligner, tree: str, layouts: list[str]) -> tuple[int, dict[int, int]]:
    """The slots of a pruned tree's lines, after the first slot of the layout most like it.

    Slots number the lines of all layouts of the host through.
    """
    best, found, first = (0, 0), (0, {}), 0
    for layout in layouts:
        partners, size = align(tree, layout), layout.count("\n") + 1
        if (len(partners), -size) > best:
            best, found = (len(partners), -size), (first, {i: first + j for i, j in partners.items()})
        first += size
    return found


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def page_blocks(html: Column) -> Column:
    """A page's outline and its blocks that may be content: those of its articles, if it has any."""
    @F.pandas_udf("outline string, blocks array<struct<text:string,node:int>>")
    def of(pages: pd.Series) -> pd.DataFrame:
        found = []
        for page in pages:
            lines, blocks = outline(parse(page))
            texts = [(" ".join("".join(b.parts).split()), b) for b in blocks]
            marked = any(text and b.inside for text, b in texts)
            found.append((lines, [(text, b.node) for text, b in texts if text and (b.inside or not marked)]))
        return pd.DataFrame(found, columns=["outline", "blocks"])

    return of(html)


def pruned(*page: Column | str) -> Column:
    """The pruned outline of a page, from its outline, nodes, text hashes and the host's recurring texts."""
    @F.pandas_udf("string")
    def of(lines: pd.Series, nodes: pd.Series, said: pd.Series, recurring: pd.Series) -> pd.Series:
        return pd.Series([prune(o, n, t, set(r))[0] for o, n, t, r in zip(lines, nodes, said, recurring)], dtype=object)

    return of(*page)


def slots(*tree: Column | str) -> Column:
    """The slots that a pruned outline fills, from it and the host's layouts, and the first slot of its layout."""
    @F.pandas_udf("layout int, slots array<int>")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        align = Aligner()
        for trees, layouts in batches:
            placed = [place(align, t, known) for t, known in zip(trees, layouts)]
            yield pd.DataFrame([(first, list(filled.values())) for first, filled in placed], columns=["layout", "slots"])

    return of(*tree)


def template_blocks(*page: Column | str) -> Column:
    """The numbers of a page's blocks that are template; null where the host has none."""
    @F.pandas_udf("array<int>")
    def of(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        align = Aligner()
        for batch in batches:
            found = []
            for lines, nodes, said, recurring, layouts, template in zip(*batch):
                if lines is None:
                    found.append(None)
                    continue
                tree, places = prune(lines, nodes, said, set(recurring))
                filled, template = place(align, tree, layouts)[1], set(template)
                found.append([b for b, line in places.items() if filled.get(line) in template])
            yield pd.Series(found, dtype=object)

    return of(*page)


def learn_templates(parsed: DataFrame) -> DataFrame:
    """Per host with a template: its recurring texts, its layouts and the slots that are template."""
    def frequent(n: Column, share: float) -> Column:
        return (n >= TEMPLATE_PAGES) & (n >= share * F.col("pages"))

    pages = parsed.where(F.size("said") > 0)
    texts = pages.select("host", "said").distinct()
    sizes = texts.groupBy("host").agg(F.count("*").alias("pages"))
    counts = texts.select("host", F.explode(F.array_distinct("said")).alias("text")).groupBy("host", "text").agg(F.count("*").alias("n"))
    recurring = stage(counts.where(F.col("n") >= TEMPLATE_PAGES).join(sizes, "host").where(frequent(F.col("n"), TEMPLATE_SHARE))
                      .groupBy("host", "pages").agg(F.collect_set("text").alias("recurring")))

    trees = stage(pages.join(recurring, "host")
                  .select("host", "pages", F.xxhash64("said").alias("copy"), pruned("outline", "nodes", "said", "recurring").alias("tree"))
                  .where(F.col("tree").contains("#")).distinct().groupBy("host", "pages", "tree").agg(F.count("*").alias("n")))
    # At most 1 / LAYOUT_SHARE layouts per host, and the most frequent one in any case.
    layouts = stage(trees.groupBy("host").agg(F.array_sort(F.array_union(
        F.array(F.max_by("tree", F.struct("n", "tree"))),
        F.collect_set(F.when(frequent(F.col("n"), LAYOUT_SHARE), F.col("tree"))))).alias("layouts")))
    # All pages of a layout fill its first slot, the root.
    template = (trees.join(layouts, "host").select("host", "n", slots("tree", "layouts").alias("s"))
                .select("host", "n", "s.layout", F.explode("s.slots").alias("slot"))
                .groupBy("host", "layout", "slot").agg(F.sum("n").alias("n"))
                .groupBy("host", "layout").agg(F.max("n").alias("pages"), F.collect_list(F.struct("slot", "n")).alias("filled"))
                .select("host", F.filter("filled", lambda s: frequent(s["n"], TEMPLATE_SHARE))["slot"].alias("slots"))
                .groupBy("host").agg(F.flatten(F.collect_list("slots")).alias("template")))
    return stage(template.join(layouts, "host").join(recurring.drop("pages"), "host"))


def extract(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` to ``(page_id, url, text)``."""
    parsed = stage(pages.select("page_id", "url", host_of(F.col("url")).alias("host"), page_blocks(F.col("html")).alias("page"))
                   .select("page_id", "url", "host", "page.*"))
    parsed = parsed.withColumns({"nodes": F.col("blocks.node"), "said": F.transform("blocks", lambda b: F.xxhash64(b["text"]))})
    known = F.col("template").isNotNull()
    template = template_blocks(*[F.when(known, F.col(c)) for c in ("outline", "nodes", "said", "recurring", "layouts", "template")])
    content = F.filter("blocks", lambda b, i: ~F.array_contains(F.coalesce("dropped", F.array().cast("array<int>")), i))
    return parsed.join(learn_templates(parsed), "host", "left").withColumn("dropped", template).select(
        "page_id", "url", F.array_join(F.transform(content, lambda b: b["text"]), "\n\n").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    found = extract(read_table(spark, tables_dir, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
