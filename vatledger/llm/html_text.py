"""Main text of web pages: flat text blocks, classified by a decision tree."""

from __future__ import annotations

import html
import itertools
import random
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Comments, elements whose content is no markup and runs to the end of the page without an end tag, and tags. A quote
# in a tag counts only after an equals sign.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|iframe|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|</?([a-zA-Z][a-zA-Z0-9]*)((?:[^>=]|=\s*\"[^\"]*\"|=\s*'[^']*'|=)*+)>"
    r"|<[!?][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements that stand within a line of text; all others start a new block.
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
# Elements with tags inside whose text is not shown or no part of a text.
_HIDDEN = frozenset("button select svg title".split())
# Elements that group blocks, and those of them that never hold an article's text.
_GROUPS = frozenset("article aside body dialog div fieldset footer form header main menu nav section table ul ol".split())
# Elements that end a hidden one which has no end tag.
_BLOCKS = _GROUPS | frozenset("address blockquote body center dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 li p pre td th tr".split())
_ASIDE = frozenset("aside dialog fieldset footer form menu nav".split())
# Words in class, id and role attributes that tell what a group is for.
_ASIDE_WORDS = frozenset("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    login masthead menu modal nav navbar navigation newsletter notice popup promo recommended related search share sidebar
    social sponsor sponsored subscribe tags toolbar widget""".split())
# Those of them that tell an article element from the page's own article.
_OTHERS_WORDS = frozenset("comment comments disqus recommended related".split())
_MAIN_WORDS = frozenset("article body content entry main post story text".split())


class Tag(NamedTuple):
    """A tag outside hidden elements, with the text before it. Comments and hidden elements have no name."""

    text: str
    name: str
    closing: bool
    attributes: str


class Block(NamedTuple):
    """A stretch of text without a block boundary, and where it stands."""

    text: str
    linked_words: int
    aside: bool
    main: bool
    heading: bool


def shown_tags(page: str) -> list[Tag]:
    """The tags of a page in order, and last the text after them.

    A hidden element ends at its end tag or, without one, at the next block. Only svg can
    be closed by a slash in its own tag. A tag that the page breaks off in runs to its end.
    """
    found = [(m, (m[2] or "").lower(), m[0].startswith("</")) for m in _TAG.finditer(page + ">")]
    ends, end_tags, block = {}, {name: [] for name in _HIDDEN}, len(found)
    for i in range(len(found) - 1, -1, -1):
        tag, name, closing = found[i]
        if name in _BLOCKS:
            block = i
        elif name in _HIDDEN and closing:
            end_tags[name].append(i)
        elif name in _HIDDEN and not (name == "svg" and tag[3].endswith("/")):
            ends[i] = end_tags[name].pop() if end_tags[name] else block
    out, at, shown = [], 0, 0
    for i, (tag, name, closing) in enumerate(found):
        if i < shown:
            continue
        out.append(Tag(page[at:tag.start()], "" if name in _HIDDEN else name, closing, tag[3] or ""))
        at = tag.end()
        if i in ends:
            shown = ends[i]
            at = found[shown][0].start() if shown < len(found) else len(page)
    return [*out, Tag(page[at:], "", False, "")]


def _words(tag: Tag) -> set[str]:
    """The words in the class, id and role of a start tag."""
    return set() if tag.closing else {
        w for m in _NAMES.finditer(tag.attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}


def _opened(groups: list[tuple], name: str, at: int, n_open: Counter) -> int:
    """The place in ``groups`` of the innermost open group of this name, or their number; the groups from there on end.

    ``n_open`` counts the open groups of each name, which stand at place ``at`` of their tuples.
    """
    first = len(groups)
    if n_open[name]:
        first = next(k for k in range(len(groups) - 1, -1, -1) if groups[k][at] == name)
        for group in groups[first:]:
            n_open[group[at]] -= 1
    return first


def wrappers(tags: list[Tag]) -> set[int]:
    """The places in ``tags`` of the main elements, the page's own article and all groups around them.

    The page's own article is the longest that is not named as a comment or the like. It has
    to be longer than each block outside articles, as teasers are articles too.
    """
    around: dict[int, int] = {}
    groups: list[tuple[int, str, int]] = []
    found, articles = [], []
    total = block_start = longest_outside = 0
    n_open: Counter = Counter()
    for i, tag in enumerate([*tags, Tag("", "", True, "")]):
        total += len(tag.text.strip())
        if i < len(tags) and (not tag.name or tag.name in _INLINE):
            continue
        if not n_open["article"]:
            longest_outside = max(longest_outside, total - block_start)
        block_start = total
        if tag.name in _GROUPS and not tag.closing:
            around[i] = groups[-1][0] if groups else -1
            groups.append((i, tag.name, total))
            n_open[tag.name] += 1
            if tag.name == "main":
                found.append(i)
        elif tag.name in _GROUPS or i == len(tags):
            first = 0 if i == len(tags) else _opened(groups, tag.name, 1, n_open)
            for at, name, before in groups[first:]:
                if name == "article" and not _words(tags[at]) & _OTHERS_WORDS:
                    articles.append((total - before, -at))
            del groups[first:]
    if articles and max(articles)[0] > longest_outside:
        found.append(-max(articles)[1])
    out: set[int] = set()
    for i in found:
        while i >= 0 and i not in out:
            out.add(i)
            i = around[i]
    return out


def blocks(page: bytes) -> list[Block]:
    """The text blocks of a page in order, with references decoded and white space joined."""
    out: list[Block] = []
    groups: list[tuple[str, bool, bool]] = []
    n_open: Counter = Counter()
    pieces: list[str] = []
    link = heading = alone_aside = False
    n_linked = 0

    def flush() -> None:
        nonlocal n_linked
        words = html.unescape("".join(pieces)).split()
        if words:
            aside, main = (groups[-1][1], groups[-1][2]) if groups else (False, False)
            out.append(Block(" ".join(words), min(n_linked, len(words)), aside or alone_aside, main, heading))
        pieces.clear()
        n_linked = 0

    tags = shown_tags(page.decode("utf-8", "replace"))
    holders = wrappers(tags)
    for i, tag in enumerate(tags):
        text, name, closing, _ = tag
        pieces.append(text)
        if link:
            n_linked += len(text.split())
        if not name:
            continue
        if name in _INLINE:
            if name == "a":
                link = not closing
            elif name == "br":
                pieces.append(" ")
            continue
        flush()
        heading = name in ("h1", "h2", "h3", "h4", "h5", "h6") and not closing
        named = _words(tag)
        # Themes name what is around an article after what else is there, as in "has-sidebar".
        telling = set() if name == "body" or i in holders else named & _OTHERS_WORDS if name == "article" else named
        alone_aside = bool(telling & _ASIDE_WORDS)
        if name not in _GROUPS:
            continue
        link = link and not closing
        if closing:
            del groups[_opened(groups, name, 0, n_open):]
        else:
            n_open[name] += 1
            _, aside, main = groups[-1] if groups else ("", False, False)
            main = main or name in ("article", "main") or name != "body" and bool(named & _MAIN_WORDS)
            page_header = (name == "header" or "header" in telling) and not main
            groups.append((name, aside or alone_aside or page_header or name in _ASIDE, main))
    flush()
    return out


def features(page_blocks: list[Block]) -> list[list[float]]:
    """Per block: words and link density of it and both neighbours, and the kind of its place."""
    sizes = [(float(b.text.count(" ") + 1), b.linked_words / (b.text.count(" ") + 1)) for b in page_blocks]
    edge = [(0.0, 1.0)]
    return [[*before, *own, *after, float(b.aside), float(b.main), float(b.heading)]
            for before, own, after, b in zip(edge + sizes, sizes, sizes[1:] + edge, page_blocks)]


def labelled_pages(seed: int = 1, n: int = 240) -> Iterator[tuple[str, set[str]]]:
    """Small made-up pages with the texts that are their articles, to train the tree on.

    Each page draws the container of its article, some with a telling name and some
    without, and a selection of the usual surroundings: menus, notices, adverts, related
    links, forms, comments and footers. Some bodies and wrappers around article and main
    elements are named after a sidebar, menu or the like.
    """
    rng = random.Random(seed)
    number = itertools.count()

    def text(low: int, high: int) -> str:
        return " ".join(f"w{next(number)}" for _ in range(rng.randint(low, high)))

    def links(low: int, high: int) -> str:
        return "".join(f"<li><a href='/x'>{text(1, 6)}</a></li>" for _ in range(rng.randint(low, high)))

    anywhere = [
        lambda: f"<div class='cookie-notice'><p>{text(5, 40)}</p></div>", lambda: f"<div class='ad'>{text(3, 40)}</div>",
        lambda: f"<aside><p>{text(5, 60)}</p></aside>", lambda: f"<form><p>{text(2, 20)}</p></form>",
        lambda: f"<div id='comments'><p>{text(5, 90)}</p><p>{text(5, 90)}</p></div>", lambda: f"<p class='notice'>{text(5, 40)}</p>",
        lambda: f"<footer><p>{text(3, 50)}</p></footer>", lambda: f"<div class='related'>{links(2, 6)}</div>",
    ]
    around = anywhere + [
        lambda: f"<nav><ul>{links(3, 9)}</ul></nav>", lambda: f"<div><ul>{links(3, 9)}</ul></div>",
        lambda: f"<header><p>{text(1, 12)}</p></header>",
        lambda: f"<div><a href='/x'>{text(3, 9)}</a> {text(1, 2)}</div>",
    ]
    holders = ["<article>{}</article>", "<main>{}</main>", "<div class='post-content'>{}</div>", "<div>{}</div>", "<section>{}</section>"]
    themes = ["has-sidebar", "content-sidebar-wrap", "with-menu", "cookie-banner-shown", "search-enabled"]
    for _ in range(n):
        title, paragraphs = text(2, 12), [text(1, 120) if rng.random() < 0.8 else text(1, 6) for _ in range(rng.randint(2, 9))]
        article = f"<h1>{title}</h1>" + "".join(
            f"<p>{p}</p>" + (rng.choice(anywhere)() if rng.random() < 0.15 else "") for p in paragraphs)
        before = "".join(rng.choice(around)() for _ in range(rng.randint(0, 4)))
        after = "".join(rng.choice(around)() for _ in range(rng.randint(0, 4)))
        holder = rng.choice(holders)
        content = f"{before}{holder.format(article)}{after}"
        if holder.startswith(("<article", "<main")) and rng.random() < 0.3:
            content = f"<div class='{rng.choice(themes)}'>{content}</div>"
        body = f"<body class='{rng.choice(themes)}'>" if rng.random() < 0.2 else "<body>"
        yield f"<html>{body}{content}</body></html>", {title, *paragraphs}


def train_tree(spark: SparkSession, depth: int = 6) -> tuple:
    """The decision tree as nested ``(feature, threshold, at most, above)``; leaves are booleans."""
    rows = []
    for page, article in labelled_pages():
        found = blocks(page.encode())
        rows += [(Vectors.dense(x), float(b.text in article)) for b, x in zip(found, features(found))]
    table = spark.createDataFrame(rows, ["features", "label"]).coalesce(1)
    model = DecisionTreeClassifier(maxDepth=depth, minInstancesPerNode=5, seed=1).fit(table)
    lines = [line.strip() for line in model.toDebugString.splitlines()[1:] if line.strip()]

    def read() -> tuple | bool:
        line = lines.pop(0)
        if line.startswith("Predict"):
            return float(line.split(":")[1]) == 1.0
        feature, threshold = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        at_most = read()
        lines.pop(0)
        return int(feature), float(threshold), at_most, read()

    return read()


def main_text(page: bytes, tree: tuple) -> str:
    """The blocks of a page that the tree takes for its article, one per line."""
    found = blocks(page)
    kept = []
    for block, values in zip(found, features(found)):
        node = tree
        while not isinstance(node, bool):
            node = node[2] if values[node[0]] <= node[1] else node[3]
        if node:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages(html, ...)`` with ``text``, the page's article, in place of ``html``.

    The article comes without menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, markup and comments; character references are decoded, white space within a
    block is one space, and blocks are lines in page order. The tree is trained on a small
    made-up table when the job starts and goes to the tasks, which treat each page where
    it is read. A null or empty page has an empty text, repeated rows get equal texts, and
    a column named ``text`` is replaced.
    """
    tree = train_tree(pages.sparkSession)
    pages = pages.drop("text")
    kept = [c for c in pages.columns if c != "html"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page or b"", tree) for page in batch.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=[*kept, "text"])

    source = pages.select(*kept, F.col("html").cast("binary").alias("html"))
    return source.mapInArrow(extract, pages.select(*kept, F.col("html").cast("string").alias("text")).schema)
