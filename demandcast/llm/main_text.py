"""Main text of web pages, from the container that a host's pages agree on.

Each page scores its containers by the text they hold outside links. The pages of a
host vote for the tag-and-class path of their best container, and every page is then
extracted from all containers on the winning path, or on that of its own best container
where it has no such path. A container inside an article or main element stands for that
whole element, so headlines and introductions beside it are kept. Menus, footers, sidebars, notices, adverts, forms and reader comments inside the
container are left out.

Null, empty and text-free pages give an empty text. Unclosed and truncated markup is
read as far as it goes. Pages without a readable host vote together.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import bytesops
from demandcast.llm.staging import in_tasks

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|</?[a-z!?][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?<![\w-])hidden(?![\w-])|display\s*:\s*none", re.I)
WHOLE = ("article", "main")
CONTAINERS = {"body", "main", "article", "section", "div", "td"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {"aside", "center", "details", "div", "dl", "fieldset", "figure", "footer", "header", "ol", "section", "table", "ul"}
LEFT_OUT = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
#: Words in class, id or role names that mark what isn't article text.
OTHER = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|signup|"
    r"nav\w*|menu|breadcrumbs?|sidebar|widget|footer|masthead|topbar|toolbar|share|sharing|social|related|recommended|"
    r"comments?|disqus|replies|respond|pagination|pager|skip|search)(?:$|[\s_-])",
    re.I,
)
#: Names that tell how a page is laid out around its article, not what the element is.
LAYOUT = re.compile(r"(?:^|[_-])(?:no|without|with|has)[_-]", re.I)
#: Readers' comments are left out even where they are marked up as articles.
COMMENTS = re.compile(r"comment|disqus|repl(?:y|ies)|respond", re.I)
LISTS = {"li": ({"li"}, {"ul", "ol", "menu"}), "tr": ({"tr"}, {"table"})}
LISTS |= dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})) | dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"}))
PART, SALTS = 0.6, 64


class Container:
    """An element that may hold the article, with the pieces of text below it."""

    def __init__(self, path: str, above: Container | None, tag: str = ""):
        self.path, self.above, self.tag, self.score, self.start, self.stop = path, above, tag, 0.0, 0, None

    def whole(self) -> Container:
        """The nearest article around it or, without one, the nearest main element; else itself."""
        around = [self]
        while around[-1].above:
            around.append(around[-1].above)
        return next((c for tag in WHOLE for c in around if c.tag == tag), self)


def is_other(tag: str, names: dict[str, str]) -> bool:
    """Whether class, id or role mark an element as something else than the article.

    Only blocks are judged by parts of names; a paragraph or the like must be named so as a whole.
    """
    if tag in INLINE or tag in ("html", "body", *WHOLE):
        return False
    every = (name for value in names.values() for name in value.split() if not LAYOUT.search(name))
    return any((found := OTHER.search(name)) and (tag in BLOCKS or found[0] == name) for name in every)


def implied_end(tag: str, opened: list[tuple]) -> int:
    """How many open elements end where ``tag`` begins: an open paragraph, item, row or cell."""
    closed, borders = LISTS.get(tag, ({"p"}, None))
    for depth, (name, *_) in enumerate(reversed(opened), 1):
        if name in closed:
            return depth
        if name in borders if borders else name not in INLINE:
            break
    return 0


def read(page: str, kept: frozenset[int] = frozenset()) -> tuple[list[str], list[Container]]:
    """Pieces of visible text in page order, and the containers with the range of pieces each holds.

    An element named like a sidebar that turns out to hold an article or main element is ``kept``,
    by its position, in a second reading.
    """
    pieces: list[str] = []
    root = Container("", None)
    found, inside, opened = [root], root, []
    counts: Counter[str] = Counter()
    left_out = links = at = 0
    outermost, wrong = None, set()
    for match in MARKUP.finditer(page):
        if match.start() > at and not left_out:
            text = page[at : match.start()]
            pieces.append(html.unescape(text) if "&" in text else text)
            if not links:
                inside.score += len(text)
        at = match.end()
        tag = (match["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE and not left_out:
            pieces.append(" ")
        ends = 0
        if match["end"]:
            ends = next(depth for depth, other in enumerate(reversed(opened), 1) if other[0] == tag) if counts[tag] else 0
        elif tag in LISTS or counts["p"] and tag not in INLINE:
            ends = implied_end(tag, opened)
        for _ in range(ends):
            name, container, out, link = opened.pop()
            counts[name] -= 1
            left_out, links = left_out - out, links - link
            if container:
                container.stop = len(pieces)
                inside = container.above
        if match["end"]:
            continue
        if tag in EMPTY or match["rest"].endswith("/") and tag not in CONTAINERS:
            continue
        names = {a.lower(): b or c or d for a, b, c, d in NAMES.findall(match["rest"])} if match["rest"] else {}
        outside = not any(counts[name] for name in WHOLE)
        out = tag in LEFT_OUT or tag == "header" and outside
        out = out or bool(match["rest"]) and bool(HIDDEN.search(re.sub(r"=\s*(\"[^\"]*\"|'[^']*')", lambda m: m[0] if "none" in m[0] else "", match["rest"])))
        if tag in WHOLE and left_out and outermost is not None:
            wrong.add(outermost)
        if not out and match.start() not in kept and is_other(tag, names):
            out = True
            if not left_out:
                outermost = None if any(map(COMMENTS.search, names.values())) else match.start()
        elif out and not left_out:
            outermost = None
        container = None
        if tag in CONTAINERS and not out and not left_out:
            kinds = ".".join(sorted(re.sub(r"\d+", "", names.get("class", "")).lower().split()))
            container = inside = Container(hashlib.blake2b(f"{inside.path}/{tag}.{kinds}".encode(), digest_size=12).hexdigest(), inside, tag)
            container.start = len(pieces)
            found.append(container)
        opened.append((tag, container, int(out), int(tag == "a")))
        counts[tag] += 1
        left_out, links = left_out + out, links + (tag == "a")
    if at < len(page) and not left_out:
        text = html.unescape(page[at:])
        pieces.append(text)
        inside.score += 0 if links else len(text)
    if wrong:
        return read(page, kept | wrong)
    for container in reversed(found):
        container.stop = len(pieces) if container.stop is None else container.stop
        if container.above:
            container.above.score += PART * container.score
    return pieces, found


def article(pieces: list[str], found: list[Container], path: str | None) -> str:
    """The text of all containers on ``path``, or else on the best container's path, in page order."""
    chosen = [c for c in found if c.path == path and c.score > 0]
    if not chosen:
        best = max(found, key=lambda c: c.score)
        chosen = [c for c in found if c.path == best.path and c.score > 0] or [best]
    wholes = dict.fromkeys(c.whole() for c in chosen)
    return " ".join(" ".join("".join(pieces[c.start : c.stop]).split()) for c in wholes)


def best_containers(pages: DataFrame) -> DataFrame:
    """``host, path, score`` of the best container of every page that has text."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches, "html"):
            best = [max(read(page or "")[1], key=lambda c: c.score) for page in block.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([block.column("host"), pa.array([c.path for c in best], pa.string()), pa.array([c.score for c in best], pa.float64())], ["host", "path", "score"])

    return in_tasks(pages.select("host", "html"), scored, "host string, path string, score double").where("score > 0")


def main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` to ``pages(page_id, url, html)``, in place of ``html``."""
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#:\s]+)", 1), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    votes = best_containers(pages).groupBy("host", "path").agg(F.count("*").alias("n"), F.sum(F.col("score").cast("decimal(20,3)")).alias("score"))
    winners = votes.groupBy("host").agg(F.max(F.struct("n", "score", "path")).alias("won")).select("host", F.col("won.path").alias("path"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in bytesops.blocks(batches, "html"):
            texts = []
            for page, path in zip(block.column("html").to_pylist(), block.column("path").to_pylist()):
                pieces, found = read(page or "")
                texts.append(article(pieces, found, path))
            yield pa.RecordBatch.from_arrays([block.column("page_id"), block.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    # A large host is dealt to several tasks.
    pages = pages.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)))
    winners = winners.withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return in_tasks(pages.join(winners, ["host", "salt"], "left").select("page_id", "url", "html", "path"), extracted, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
