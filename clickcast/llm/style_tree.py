"""Main text of web pages by a site style tree.

The pages of a host are merged into one tree of element paths, each step a tag
with its class or id. Each path has an importance between 0 and 1: by what its
element is for, where the tag, class, id or role says so (an article is content,
a menu is not), and else by two entropies over the pages of the host. The first
is that of what the path says: a block that says the same on every page tells
nothing, one that differs from page to page does. The second is that of its
presentation, the row of elements beside it: a menu has the same on every page,
an article seldom. Blocks at paths of low importance are cut from each page, and
the rest is its text.

The tree is never built in one place: each page adds hashes of its paths, blocks
and layouts, Spark sums them, and only the paths to cut go back to the pages. A
path is judged by entropy from ``LEAST_PAGES`` different pages of its host on;
pages with the same blocks count once.

Layout classes often name what is beside the article (``has-sidebar``), and some
pages lie in one form. So a marked element is only cut if it is not the frame of
the article or of nearly all text.

The text is a page's blocks in order, joined by two line ends; white space
within a block is one space, and character references are decoded.

Defined results: a null or empty page, and one without content, has an empty
text; equal pages of a host have equal texts; unclosed elements end with the
element around them.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcast.llm.blocks import column, map_blocks, text_blocks
from clickcast.session import written

LEAST_IMPORTANCE = 0.3
LEAST_PAGES = 4
#: Weight of the presentation in a path's importance. It is below the least
#: importance, so what is the same on all pages is cut in any layout.
PRESENTATION = 0.25
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([A-Za-z][^\s/>]*+)", re.S)
ATTRIBUTES = re.compile(r"((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
#: Attributes longer than this end at the first ">", quoted or not.
ATTRIBUTES_LENGTH = 10_000
NAMED = re.compile(r"(?:^|\s)(class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
MARKS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
#: Elements that end an open one of the same group.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
          "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that never hold an article's text.
UNSEEN = set("script style head title noscript iframe template textarea button select svg canvas object audio video".split())
#: Elements, and marks (words of class, id and role), that speak against an article.
ASIDE = set("nav header footer aside menu dialog".split())
ASIDE_MARKS = set("ad ads advert advertisement adsense banner breadcrumb breadcrumbs comment comments cookie cookies "
                  "consent disqus footer form header login masthead menu modal nav navbar navigation newsletter notice "
                  "pagination popup promo promoted promotion related search share sharing sidebar signup social "
                  "sponsor sponsored subscribe toolbar widget complementary contentinfo dialog alert".split())
CONTENT = {"article", "main"}
#: A header in an article holds its title.
IN_ARTICLE = {"header"}
#: What an element states by its tag or marks; between none and full importance, what it holds decides.
BY_TAG, BY_MARK = 0.1, 0.2
#: Share of the text from which a marked element is the frame of the page and no part beside the article.
FRAME = 0.8
#: What a page tells of a path: that it has it, what it says there, and the layout around.
PAGE, SAID, LAYOUT = range(3)


def purpose(tag: str, attributes: str, inside: bool) -> float | None:
    """Importance that an element states by itself, if it does."""
    if tag in UNSEEN or attributes and HIDDEN.search(attributes):
        return 0.0
    if tag in CONTENT:
        return 1.0
    if tag in ASIDE and not (inside and tag in IN_ARTICLE):
        return BY_TAG
    if tag == "form":
        return BY_MARK
    if attributes and tag != "body":
        marks = {w for m in MARKS.finditer(attributes) for w in re.split(r"[^a-z0-9]+", (m[1] or m[2] or m[3] or "").lower())}
        if marks & ASIDE_MARKS and not (inside and marks & IN_ARTICLE):
            return BY_MARK
    return None


class Part:
    """An element that states its importance, or the whole page."""

    def __init__(self, around: Part | None, stated: float | None):
        self.around, self.stated = around, stated
        self.size = 0
        self.inside = stated == 1 or around is not None and around.inside
        self.marks = (around.marks if around else 0) + (stated in (BY_TAG, BY_MARK))
        #: The article or page that a marked element is a part of.
        self.whole: Part = self if around is None or stated == 1 else around.whole
        self.frame = self.cut = False


def judge(parts: list[Part]) -> None:
    """Find the parts to cut. Marked elements around the articles with the fewest
    marks are frames; so are those that hold nearly all text of an article, or of
    a page without one."""
    for part in reversed(parts[1:]):
        part.around.size += part.size
    articles = [p for p in parts if p.stated == 1 and p.size]
    fewest = min((p.marks for p in articles), default=0)
    for part in articles:
        around = part.around if part.marks == fewest else None
        while around and not around.frame:
            around.frame = True
            around = around.around
    for part in parts[1:]:
        if part.stated == BY_MARK and (part.whole.stated == 1 or not articles):
            part.frame |= part.size >= FRAME * part.whole.size
        part.cut = part.around.cut or part.stated != 1 and not part.frame


def digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def step(path: int, tag: str, attributes: str) -> int:
    """Path of an element under ``path``. Numbers in a class or id are left out,
    as they often count pages, and so are the marks of the body."""
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMED.finditer(attributes)} if tag not in ("html", "body") else {}
    name = re.sub("[0-9]+", "", names.get("class") or names.get("id") or "")
    return digest(f"{path} {tag} {' '.join(name.split())}")


def blocks_of(page: str) -> list[tuple[int, int, float | None, str]]:
    """Text blocks of a page in order: element path, layout around the element,
    stated importance, text. Path and layout are 0 in an article.

    Elements stated to be no content are left out with all that they hold."""
    whole = Part(None, None)
    parts_of_page, found = [whole], []
    #: Tag, path, part, the elements in it and those beside it, of each open element.
    #: No part: what it holds is left out.
    stack: list[tuple[str, int, Part | None, list[str], list[str]]] = [("", 0, whole, [], [])]
    parts: list[str] = []
    at, size = 0, len(page)

    def block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            stack[-1][2].size += len(text)
            found.append((stack[-1][1], stack[-1][4], stack[-1][2], text))

    def stated_by(tag: str, attributes: str) -> float | None:
        return purpose(tag, attributes, stack[-1][2].inside) if stack[-1][2] else 0.0

    while at < size:
        m = MARKUP.search(page, at)
        if stack[-1][2]:
            parts.append(page[at:m.start() if m else size])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        rest = ATTRIBUTES.match(page, at, at + ATTRIBUTES_LENGTH)
        end = rest.end() if rest else page.find(">", at) + 1
        if not end:  # a "<" that opens no element
            if stack[-1][2]:
                parts.append(m[0])
            continue
        tag, closing, attributes = m[2].lower(), m[1], page[at:end - 1]
        at = end
        around = stack[-1][2]
        stated = None if closing else stated_by(tag, attributes)
        if tag in INLINE and (closing and tag != stack[-1][0] or not closing and stated is None or tag in VOID):
            if tag == "br" and around:
                parts.append(" ")
            continue
        if around and tag not in INLINE:
            block()
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag in RAW:
            end = re.compile(f"</{tag}\\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
        elif tag not in VOID:
            if stack[-1][0] in CLOSES.get(tag, ()):
                stack.pop()
                stated = stated_by(tag, attributes)
            part = stack[-1][2]
            if stated == 0 or tag in INLINE:
                part = None
            elif stated is not None:
                part = Part(part, stated)
                parts_of_page.append(part)
            path = step(stack[-1][1], tag, attributes) if part and not part.inside else 0
            stack[-1][3].append(tag)
            stack.append((tag, path, part, [], stack[-1][3]))
    if stack[-1][2]:
        block()
    judge(parts_of_page)
    layouts = {id(beside): beside for _, beside, part, _ in found if not part.inside and not part.cut}
    layout = {k: digest(" ".join(beside)) for k, beside in layouts.items()}
    return [(0, 0, 1.0, text) if part.inside else (path, layout[id(beside)], None, text)
            for path, beside, part, text in found if not part.cut]


def host_of(url: str) -> Column:
    """Host of an address without a leading www, empty if it has none."""
    host = F.lower(F.try_parse_url(F.col(url), F.lit("HOST")))
    return F.coalesce(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def site_styles(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Importance of each element path of each host that does not state its own:
    (``host``, ``path``, ``importance``).

    A block on c of the m pages that have its path has the entropy log c / log m,
    and so has a layout; the importance is one less the weighted mean entropy."""
    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, page):
            rows = []
            for host, text in zip(column(batch, "host").to_pylist(), column(batch, page).to_pylist()):
                blocks = blocks_of(text or "")
                own = {(path, kind, value) for path, layout, stated, said in blocks if stated is None
                       for kind, value in ((PAGE, 0), (SAID, digest(said)), (LAYOUT, layout))}
                if own:
                    same = digest("\n".join(f"{path} {said}" for path, _, _, said in blocks))
                    rows.append({"host": host, "same": same, "parts": [dict(zip(("path", "kind", "value"), r)) for r in sorted(own)]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("host", pa.string()), ("same", pa.int64()), ("parts", pa.list_(
                pa.struct([("path", pa.int64()), ("kind", pa.int32()), ("value", pa.int64())])))]))

    read = pages.select(host_of(url).alias("host"), page).mapInArrow(
        contents, "host string, same long, parts array<struct<path: long, kind: int, value: long>>")
    parts = read.dropDuplicates(["host", "same"]).select("host", F.inline("parts"))
    shared = parts.groupBy("host", "path", "kind", "value").agg(F.count("*").alias("pages"))

    def entropy(kind: int) -> Column:
        own = F.when(F.col("kind") == kind, F.col("pages"))
        return F.sum(own * F.log(own.cast("double"))) / F.sum(own)

    styles = shared.groupBy("host", "path").agg(
        F.max(F.when(F.col("kind") == PAGE, F.col("pages"))).alias("pages"),
        ((1 - PRESENTATION) * entropy(SAID) + PRESENTATION * entropy(LAYOUT)).alias("entropy"))
    return styles.where(F.col("pages") >= LEAST_PAGES).select(
        "host", "path", (1 - F.col("entropy") / F.log(F.col("pages").cast("double"))).alias("importance"))


def main_text(pages: DataFrame, url: str = "url", page: str = "html", least: float = LEAST_IMPORTANCE) -> DataFrame:
    """``pages`` with the ``text`` of their important blocks."""
    cut = written(site_styles(pages, url, page).where(F.col("importance") < least)
                  .groupBy("host").agg(F.collect_set("path").alias("cut_paths")), "site-styles")
    kept = [c for c in pages.columns if c not in ("text", "cut_paths", "site_host")]
    joined = pages.select(*kept, host_of(url).alias("site_host")).join(
        cut.withColumnRenamed("host", "site_host"), "site_host", "left")

    def work(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = []
        for source, paths in zip(column(batch, page).to_pylist(), column(batch, "cut_paths").to_pylist()):
            low = set(paths or ())
            texts.append("\n\n".join(t for path, _, stated, t in blocks_of(source or "") if stated == 1 or path not in low))
        return [pa.array(texts, pa.string())]

    return map_blocks(joined, page, work, "text string").drop("cut_paths", "site_host")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = main_text(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
