"""Main text of web pages, with the site's own frame removed by a style tree.

All pages of a host are merged into one tree of styles (element names and
classes from the body down).  A node whose texts repeat over the site's pages,
and whose layout does not vary either, carries no information of its own: its
branch is removed from every page.  Elements that declare themselves as menu,
footer, advert and the like are removed on any page.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.grouping import small_side
from tidewater.sources.tables import read_table

# A comment, a tag, a tag with a quote that never ends, or a declaration.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|"""
                 r"""<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?][^>]*>""", re.S)
NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
# Elements that don't begin a new block of text.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark math nobr q rp
rt ruby s samp small span strike strong sub sup svg time tt u var wbr""".split())
# Elements that are never part of an article.
FRAME = set("""nav footer aside form script style noscript template head title button select textarea iframe dialog menu
object canvas svg audio video""".split())
# Words in a class, id or role that mark a branch as something other than the article.
FRAME_WORDS = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo related replies respond share
sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Words that say what a branch has beside it or lacks, such as "has-sidebar"; they don't name the branch itself.
ABOUT_OTHERS = re.compile(r"\b(?:has|with|without|no)[-_]+[a-z0-9]+")
LEAST_PAGES = 3         # different pages of a host that must show a node before its importance counts
LEAST_IMPORTANCE = 0.2


def blocks(source: str) -> list[tuple[str, str]]:
    """(style path, text) for every block of text outside the declared frame, in page order."""
    found, text, at = [], [], 0
    stack = [("", "", False, False)]  # name, path, in the frame, in an article

    def flush():
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if joined:
            found.append((stack[-1][1], joined))

    def close(depth):
        if any(name not in INLINE for name, *_ in stack[depth:]):
            flush()
        del stack[depth:]

    while tag := TAG.search(source, at):
        if not stack[-1][2]:
            text.append(source[at:tag.start()])
        end_mark, name, attributes = tag.group(1, 2, 3) if tag[2] else tag.group(4, 5, 6)
        at, name = tag.end(), (name or "").lower()
        if not name:
            continue
        if end_mark:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name), 0)
            if depth:
                close(depth)
            continue
        if name in EMPTY:
            if name == "hr":
                flush()
            elif name == "br":
                text.append(" ")
            continue
        if name not in INLINE:
            # A paragraph, and an item of the same kind, ends where the next block begins.
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == "p" or stack[i][0] == name and name in ("li", "dt", "dd", "tr", "td", "th", "option"):
                    close(i)
                    break
                if stack[i][0] not in INLINE:
                    break
            flush()
        marks = [(k.lower(), (a or b or c).lower()) for k, a, b, c in NAMED.findall(attributes)]
        words = {w for _, value in marks for w in re.split(r"[^a-z0-9]+", ABOUT_OTHERS.sub("", value))}
        _, path, frame, article = stack[-1]
        frame = frame or name in FRAME or name == "header" and not article or bool(
            words & FRAME_WORDS and name not in ("html", "body", "article", "main"))
        frame = frame or name == "article" and bool(words & {"comment", "comments", "reply"})
        if name not in INLINE:
            path += "/" + ".".join([name, *sorted(w for k, v in marks if k == "class" for w in v.split())])
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        stack.append((name, path, frame, article or name in ("article", "main")))
    if not stack[-1][2]:
        text.append(source[at:])
    flush()
    return found


def node_importance(pages: DataFrame) -> DataFrame:
    """Importance (0 to 1) of every style node of every host, from the entropy of its texts and layouts.

    A text that many different pages share is worth little, one that a single
    page has is worth 1; a node is worth the mean of its texts, or the
    diversity of its layouts if that is more.  Pages whose blocks are all the same
    are copies and count as one page, so an article that a site shows many
    times keeps its worth.
    """

    def nodes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for host, source in zip(frame["host"], frame["html"]):
                found = blocks(source or "")
                if found:
                    page = hashlib.sha256("\n".join(text for _, text in found).encode("utf-8", "replace")).hexdigest()
                    per_path: dict = {}
                    for path, _ in found:
                        per_path[path] = per_path.get(path, 0) + 1
                    rows += [(host, path, text, page, per_path[path]) for path, text in found]
            yield pd.DataFrame(rows, columns=["host", "path", "text", "page", "layout"])

    seen = pages.select("host", "html").mapInPandas(
        nodes, "host string, path string, text string, page string, layout int").select(
        "host", "path", F.xxhash64("text").alias("text"), F.xxhash64("page").alias("page"), "layout").distinct()
    pages_of = seen.groupBy("host", "path").agg(F.approx_count_distinct("page", 0.02).alias("pages")).filter(
        F.col("pages") >= LEAST_PAGES)
    spread = seen.groupBy("host", "path", "text").agg(F.count("*").alias("n")).join(pages_of, ["host", "path"])
    content = spread.groupBy("host", "path").agg(
        F.avg(1 - F.least(F.lit(1.0), F.log("n") / F.log("pages"))).alias("content"))
    looks = seen.select("host", "path", "page", "layout").distinct().groupBy("host", "path", "layout").agg(
        F.count("*").alias("n")).join(pages_of, ["host", "path"])
    share = F.col("n") / F.col("pages")
    layout = looks.groupBy("host", "path").agg(F.sum(-share * F.log(share) / F.log("pages")).alias("layout"))
    return content.join(layout, ["host", "path"]).select(
        "host", "path", F.greatest("content", "layout").alias("importance"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url, ``text`` and ``n_chars``.

    Blocks of the main text stand on lines of their own, with character
    references decoded and white space collapsed.  A null or empty html, or a
    page without text of its own, gives an empty text.  Repeated rows each give
    their own; other columns are ignored.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.regexp_extract(
        F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1)).alias("host"))
    noise = node_importance(hosted).filter(F.col("importance") < LEAST_IMPORTANCE).groupBy("host").agg(
        F.collect_set("path").alias("noise"))

    @F.pandas_udf("string")
    def main_text(sources: pd.Series, removed: pd.Series) -> pd.Series:
        out = []
        for source, paths in zip(sources, removed):
            gone = tuple(paths) if paths is not None else ()
            out.append("\n".join(text for path, text in blocks(source or "") if path not in gone))
        return pd.Series(out, dtype="object")

    found = hosted.join(small_side(noise, "site-frames", 50_000), "host", "left")
    return found.select("page_id", "url", main_text("html", "noise").alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, base_dir, "pages"))
