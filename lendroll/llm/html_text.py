"""Main text of web pages by boosted trees over DOM nodes.

Every block element is a node with statistics of its subtree, its attributes,
its depth and its siblings.  Boosted trees say how likely it holds main text;
a pass over the tree then picks the likeliest labels that agree: a node can
only be kept when all its ancestors are.

The trees learn from pages laid out for the purpose: paragraphs and link
labels of a bounded sample of the crawl are placed into many kinds of layout,
so the place of the main text is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import escape, unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendroll.llm.boosting import BoostedTrees
from lendroll.llm.common import read_table
from lendroll.session import ship_package

SAMPLE_PAGES = 300
TRAINING_PAGES = 500
PAGES_AT_ONCE = 256

#: Elements that start a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never text of the page.
SILENT = "script style title noscript template textarea select button iframe object svg math canvas audio video".split()
#: Elements that end when one of the listed elements starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
#: Words in class, id and role that hint at main text, and at what surrounds it.
INSIDE = re.compile(r"article|content|main|post|entry|story|body|text|prose", re.I)
AROUND = re.compile(
    r"\bads?\b|advert|sponsor|promo|banner|nav|menu|breadcrumb|head|foot|side|widget|related|share|social|comment|reply|respon|disqus|cookie|consent|"
    r"notice|alert|popup|modal|newsletter|subscri|sign-?up|log-?in|search|pagination|copyright|legal|meta|tags", re.I,
)
GROUPS = [{"article", "main"}, {"nav", "header", "footer", "aside", "form", "dialog", "menu"}, {"ul", "ol", "dl", "li", "dd", "dt"}, {"p", "pre", "blockquote"}, {"h1", "h2", "h3", "h4", "h5", "h6"}]

#: Silent elements whose content cannot hold markup, so without an end tag they last to the end of the page.
RAW = frozenset("script style title textarea".split())
#: Silent elements of other languages than HTML, which may close themselves.
FOREIGN = frozenset(["svg", "math"])

OPENING = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*+)|[!?/])")
REST_OF_TAG = re.compile(r"((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>")
END_TAGS = {tag: re.compile(rf"</{tag}\b[^>]*+>", re.I) for tag in SILENT}
#: After so many tags with an unclosed quote, quotes no longer count on a page.
BROKEN_QUOTES = 8
ATTRIBUTES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


@dataclass
class Page:
    """Block elements in page order, each after its parent, and the blocks of text between their tags."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    parents: list[int] = field(default_factory=lambda: [-1])
    hints: list[str] = field(default_factory=lambda: [""])
    marked: list[bool] = field(default_factory=lambda: [False])
    inputs: list[int] = field(default_factory=lambda: [0])
    links: list[int] = field(default_factory=lambda: [0])
    blocks: list[tuple[int, str]] = field(default_factory=list)


def markup(html: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """``(start, end, closing, tag, attributes)`` of every piece of markup in page order; silent elements are one piece.

    Pieces without a tag are comments, declarations and silent elements.
    Every search either moves on to what it finds or is not repeated, so the
    time grows with the length of the page, however broken it is.
    """
    at, broken, endless = 0, 0, set()
    to = lambda mark, start: len(html) if (found := html.find(mark, start)) < 0 else found + len(mark)
    while m := OPENING.search(html, at):
        start, tag = m.start(), (m[2] or "").lower()
        rest = REST_OF_TAG.match(html, m.end()) if tag and broken < BROKEN_QUOTES else None
        if not tag:
            at = to("-->", start + 4) if html.startswith("<!--", start) else to(">", start)
        elif rest:
            at = rest.end()
        else:
            at, broken = to(">", m.end()), broken + 1
        attributes = html[m.end() : at - 1]
        if tag in END_TAGS:
            if not m[1] and tag not in endless and not (tag in FOREIGN and attributes.endswith("/")):
                end = END_TAGS[tag].search(html, at)
                if end or tag in RAW:
                    at = end.end() if end else len(html)
                else:
                    endless.add(tag)
            tag = ""
        yield start, at, bool(m[1]), tag, attributes


def parse(html: str) -> Page:
    """The block structure of a page, however badly its tags are closed."""
    page, stack, parts, linked, at = Page(), [0], [], False, 0

    def flush() -> None:
        if parts:
            text = "".join(parts)
            text = " ".join((unescape(text) if "&" in text else text).split())
            if text:
                page.blocks.append((stack[-1], text))
            parts.clear()

    def say(text: str) -> None:
        parts.append(text)
        if linked:
            page.links[stack[-1]] += len(text)

    for start, end, closing, tag, attributes in markup(html):
        if start > at:
            say(html[at:start])
        at = end
        if tag == "a":
            linked = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in ("input", "label"):
            page.inputs[stack[-1]] += not closing
        elif tag in BLOCKS:
            flush()
            if closing:
                deep = next((i for i in range(len(stack) - 1, 0, -1) if page.tags[stack[i]] == tag), 0)
                if deep:
                    del stack[deep:]
                continue
            linked = False
            if tag in ("html", "body"):
                continue
            over = ENDS.get(tag, ()) if tag in ENDS else ("p",)
            for i in range(len(stack) - 1, max(0, len(stack) - 4), -1):
                if page.tags[stack[i]] in over or page.tags[stack[i]] == "p":
                    del stack[i:]
                elif page.tags[stack[i]] in ("ul", "ol", "table", "dl"):
                    break
            page.tags.append(tag)
            page.parents.append(stack[-1])
            page.hints.append(" ".join("".join(x) for x in ATTRIBUTES.findall(attributes)) if "=" in attributes else "")
            page.marked.append("data-keep" in attributes)
            page.inputs.append(0)
            page.links.append(0)
            if tag != "hr":
                stack.append(len(page.tags) - 1)
    if at < len(html):
        say(html[at:])
    flush()
    return page


def node_features(page: Page) -> np.ndarray:
    """One row a node: subtree text, density and links, tag group, attribute hints here and above, depth, siblings."""
    n = len(page.tags)
    text, stops, nodes, kinds = [0] * n, [0] * n, [1] * n, [0] * n
    links, inputs, children, rank = page.links[:], page.inputs[:], [0] * n, [0] * n
    for node, words in page.blocks:
        text[node] += len(words)
        stops[node] += words.count(". ") + words.count(", ") + words.endswith(".")
    own = text[:]
    for i in range(1, n):
        rank[i] = children[page.parents[i]]
        children[page.parents[i]] += 1
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        text[up] += text[i]
        stops[up] += stops[i]
        nodes[up] += nodes[i]
        links[up] += links[i]
        inputs[up] += inputs[i]
        kinds[up] += kinds[i] + (page.tags[i] == "p")
    depth, inside, around, framed = [0] * n, [0] * n, [0] * n, [0] * n
    out = []
    for i, tag in enumerate(page.tags):
        up, hint = max(0, page.parents[i]), page.hints[i]
        groups = [tag in g for g in GROUPS]
        here_in, here_around = bool(INSIDE.search(hint)), bool(AROUND.search(hint))
        if i:
            depth[i], inside[i], around[i], framed[i] = depth[up] + 1, inside[up] + (here_in or groups[0]), around[up] + here_around, framed[up] + groups[1]
        size = text[i] + 1
        out.append((
            size, size / (text[0] + 1), size / (text[up] + 1), own[i] / size, size / nodes[i], links[i] / size, stops[i] / size * 100, nodes[i], kinds[i],
            inputs[i] / nodes[i], depth[i], rank[i] / (children[up] + 1), children[up], children[i], *groups, here_in, here_around, inside[i], around[i], framed[i],
        ))
    return np.array(out, float)


def decode(parents: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The likeliest labels in which every kept node has a kept parent; the root is always kept.

    The gain of keeping a node is its log-odds and what its children gain at
    best; a node that would lose by it is dropped with all it contains.
    """
    gain = log_odds.tolist()
    for i in range(len(parents) - 1, 0, -1):
        gain[parents[i]] += max(0.0, gain[i])
    keep = np.ones(len(parents), bool)
    for i in range(1, len(parents)):
        keep[i] = keep[parents[i]] and gain[i] > 0
    return keep


def lay_out(rng: np.random.Generator, prose: list[str], labels: list[str]) -> str:
    """A page in a random layout; blocks of its main text carry the mark ``data-keep``."""
    pick = lambda options: options[int(rng.integers(len(options)))]
    some = lambda source, low, high: [escape(pick(source)) for _ in range(int(rng.integers(low, high)))]
    chance = lambda p: rng.random() < p

    def menu() -> str:
        return "<ul>" + "".join(f"<li><a href='/x'>{x}</a></li>" for x in some(labels, 2, 12)) + "</ul>"

    def frame(kind: str) -> str:
        prose_here = "".join(f"<p>{x}</p>" for x in some(prose, 1, 4))
        short = pick(some(labels, 2, 5)) + " " + escape(pick(prose)[:120])
        tag, names, body = {
            "menu": (pick(["nav", "div", "ul"]), ["", "menu", "navbar", "main-nav"], menu()),
            "header": (pick(["header", "div"]), ["site-header", "header", "top-bar"], f"<div>{short}</div>" + menu() * chance(0.5)),
            "footer": (pick(["footer", "div"]), ["footer", "site-footer", "copyright"], f"&copy; {short}" if chance(0.6) else f"<p>{short}</p>" + menu()),
            "sidebar": (pick(["aside", "div"]), ["sidebar", "widget", "related-posts"], f"<h3>{pick(labels)}</h3>" + (menu() if chance(0.5) else prose_here)),
            "advert": ("div", ["ad", "advert", "sponsored", "promo-box"], short if chance(0.5) else prose_here),
            "notice": (pick(["div", "section", "p"]), ["cookie-notice", "consent", "alert", "notice"], short),
            "form": ("form", ["", "search", "newsletter", "login-form"], f"<label>{short}</label><input name='q'>"),
            "comments": (pick(["div", "section", "ol"]), ["comments", "comment-list", "replies"], "".join(f"<div class='comment'><b>{pick(labels)}</b><p>{x}</p></div>" for x in some(prose, 1, 6))),
        }[kind]
        name = pick(names)
        if tag in ("div", "section", "ul", "ol", "p"):
            name = name or kind
        return f"<{tag}" + f" {pick(['class', 'id'])}='{name}'" * bool(name) + f">{body}</{tag}>"

    tag, name = pick([("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "article-body"), ("div", "post"), ("section", "story"), ("div", ""), ("div", "main-text")])
    blocks = [f"<{h} data-keep>{x}</{h}>" for h in [pick(["h1", "h1", "h2"])] for x in [escape(pick(prose)[:70])]] * chance(0.9)
    for x in some(prose, 1, 12):
        kind = rng.random()
        if kind < 0.85:
            blocks.append(f"<p data-keep>{'<b>' * chance(0.1)}{x}" + pick(["</p>", "</p>", "<br>"]))
        elif kind < 0.93:
            blocks.append("<ul data-keep>" + "".join(f"<li data-keep>{escape(y[:90])}</li>" for y in x.split(". ")[:4]) + "</ul>")
        else:
            blocks.append(f"<h2 data-keep>{x[:50]}</h2><blockquote data-keep>{x}</blockquote>")
    for kind in ("advert", "form", "notice", "comments", "sidebar"):
        if chance(0.12):
            blocks.insert(len(blocks) if kind == "comments" else int(rng.integers(1, len(blocks) + 1)), frame(kind))
    main = f"<{tag}" + f" class='{name}'" * bool(name) + f" data-keep>{''.join(blocks)}</{tag}>"
    before = [frame(k) for k in ("notice", "header", "menu", "advert", "form") if chance(0.5)]
    after = [frame(k) for k in ("sidebar", "comments", "advert", "form", "notice", "footer") if chance(0.45)]
    page = "".join(before) + main + "".join(after)
    return f"<html><body>{'<div id=wrap>' + page + '</div>' if chance(0.3) else page}</body></html>"


def train_extractor(pages: DataFrame, html: str = "html") -> BoostedTrees:
    """Trees fitted on ``TRAINING_PAGES`` layouts filled with the blocks of at most ``SAMPLE_PAGES`` pages."""
    marked = pages.where(F.length(html) > 0).select(F.xxhash64(html).alias("mark"), F.col(html).alias("h"))
    # Pages are drawn by their hashes, so only those that were drawn reach the driver.
    drawn = [r.mark for r in marked.select("mark").distinct().orderBy("mark").limit(SAMPLE_PAGES).collect()]
    sample = marked.where(F.col("mark").isin(drawn)).dropDuplicates(["mark"])
    texts = sorted({text for row in sample.collect() for _, text in parse(row.h).blocks})
    prose = [t for t in texts if len(t) > 80] or ["One sentence that stands for a paragraph, with a comma. And another one that follows it."]
    labels = [t for t in texts if len(t) <= 25] or ["Home", "About", "Contact"]
    rng, rows, kept = np.random.default_rng(23), [], []
    for _ in range(TRAINING_PAGES):
        page = parse(lay_out(rng, prose, labels))
        holds = page.marked[:]
        for i in range(len(holds) - 1, 0, -1):
            holds[page.parents[i]] |= holds[i]
        rows.append(node_features(page)[1:])
        kept.append(holds[1:])
    return BoostedTrees.fit(np.concatenate(rows), np.concatenate(kept).astype(float))


def main_texts(pages: list[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page, its blocks in page order with an empty line between them."""
    parsed = [parse(p or "") for p in pages]
    odds = model.log_odds(np.concatenate([node_features(p) for p in parsed])) if parsed else np.zeros(0)
    ends = np.cumsum([len(p.tags) for p in parsed])
    out = []
    for page, end in zip(parsed, ends, strict=True):
        keep = decode(page.parents, odds[end - len(page.tags) : end])
        out.append("\n\n".join(text for node, text in page.blocks if keep[node]))
    return out


def main_text(model: BoostedTrees, html: str = "html") -> Column:
    """Main text of a column of whole pages; empty for NULL, empty and textless pages."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        parts = (column.slice(at, PAGES_AT_ONCE).to_pylist() for at in range(0, len(column), PAGES_AT_ONCE))
        return pa.array([t for part in parts for t in main_texts(part, model)], pa.string())

    return extract(F.col(html).cast("string"))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    ship_package(spark)
    pages = read_table(spark, root, "pages")
    texts = pages.select("page_id", "url", main_text(train_extractor(pages)).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
