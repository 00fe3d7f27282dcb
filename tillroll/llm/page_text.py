"""Main text of web pages by site style trees.

The pages of a host are merged into one tree of nested, styled elements. What
an element says is compared over the pages that have it: menus and notices
repeat, articles don't. Branches of low importance are cut from each page.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import broadcast_if_small, with_outputs
from tillroll.llm.url_rules import url_host

#: Elements whose content is never read as text, up to their end tag.
HIDDEN = "script|style|noscript|template|title|textarea|svg|iframe|object|select|button|audio|video|canvas"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-z][\w:-]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>|<[!?/][^>]*>|<[a-z!/][^<>]*$",
    re.S | re.I,
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: An open element that the start of one of these ends.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_STYLE_WORD = re.compile(r"[a-z]+")

#: Elements and style words that name a part of a page outside its article.
SIDE_ELEMENTS = frozenset("nav aside footer form menu dialog head search".split())
SIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget widgets".split()
)
#: Parts that can hold articles of their own, which are not the page's: teasers and
#: what readers write.
TEASER_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising comment comments disqus promo promotion recommended related replies respond sidebar "
    "sponsor sponsored widget widgets".split()
)
#: Names such as has-sidebar tell of the layout around them, not of a side part.
LAYOUT_WORDS = frozenset("has hide hides no show shows with without".split())
#: These words name a side part alone or with one of the others: related-posts, but
#: not related-work.
LINK_WORDS = frozenset(["related", "recommended"])
LINKED = frozenset("articles box content items links list news pages posts products reading section stories topics videos".split())
MAIN_ELEMENTS = frozenset(["article", "main"])
#: LOOSE parts are sides too, but an article within them is the page's.
LOOSE, SIDE, OPEN, MAIN = -1, 0, 1, 2


def _part(tag: str, attributes: str, above: int) -> tuple[str, int]:
    """An element's name in the style tree, and the part of the page it is in."""
    styles = [_STYLE_WORD.findall(s) for m in _ATTRIBUTE.finditer(attributes) for s in (m[1] or m[2] or m[3] or "").lower().split()] if attributes else []
    side = {w for words in styles if words and words[0] not in LAYOUT_WORDS for w in SIDE_WORDS.intersection(words)
            if w not in LINK_WORDS or len(words) == 1 or not LINKED.isdisjoint(words)}
    if tag == "main" or (tag == "article" and above != SIDE and TEASER_WORDS.isdisjoint(side)):
        part = MAIN
    elif above <= SIDE:
        part = SIDE if not TEASER_WORDS.isdisjoint(side) else above
    elif tag in SIDE_ELEMENTS or (tag == "header" and above != MAIN):
        part = LOOSE if tag == "form" else SIDE
    elif side and tag not in ("html", "body"):
        part = SIDE if not TEASER_WORDS.isdisjoint(side) else LOOSE
    else:
        part = above
    return ".".join([tag, *sorted({w for words in styles for w in words})]), part


def page_blocks(page: str | None) -> list[tuple[str, int, str]]:
    """The text blocks of a page in order: the styled path of the elements around
    each, the part of the page, and the text with references decoded and white
    space squeezed. Broken and unclosed markup is read as browsers do."""
    page, blocks, words = page or "", [], []
    stack: list[tuple[str, str, int]] = [("", "", OPEN)]

    def flush() -> None:
        text = " ".join(unescape("".join(words)).split())
        if text:
            blocks.append((stack[-1][1], max(stack[-1][2], SIDE), text))
        words.clear()

    at = 0
    for m in _TOKEN.finditer(page):
        words.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            words.append(" ")
        if tag not in BLOCKS:
            continue
        flush()
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
            continue
        while stack[-1][0] == "p" or stack[-1][0] in CLOSES.get(tag, ()):
            stack.pop()
        if tag != "hr" and not m[4].endswith("/"):
            name, part = _part(tag, m[4], stack[-1][2])
            stack.append((tag, f"{stack[-1][1]}/{name}", part))
    words.append(page[at:])
    flush()
    return blocks


def _branch(path: str) -> str:
    """The element that holds a block's element: paragraphs are judged together."""
    return path.rpartition("/")[0]


def style_tree(pages: DataFrame) -> DataFrame:
    """``host``, ``branch``, ``pages`` and ``importance`` of every branch outside
    the parts that name themselves as sides.

    A text that ``k`` of the branch's ``m`` pages have carries an entropy of
    log k / log m: 0 if it is one page's own and 1 if all have it. Importance is
    1 less the mean over the branch's texts. Digits and the host's name don't
    count as differences, and pages with the same longest block count as one, so
    that copies of an article don't make it look like a menu.
    """

    @F.pandas_udf("struct<longest:string,texts:array<struct<branch:string,text:string>>>")
    def texts(html: pd.Series, hosts: pd.Series) -> pd.DataFrame:
        rows = []
        for page, host in zip(html, hosts, strict=True):
            blocks = [b for b in page_blocks(page) if b[1] != SIDE]
            own = {(_branch(p), re.sub(r"\d+", "0", t.replace(host, "") if host else t)) for p, _, t in blocks}
            rows.append((max((t for _, _, t in blocks), key=len, default=""), [{"branch": b, "text": t} for b, t in own]))
        return pd.DataFrame(rows, columns=["longest", "texts"])

    rows = pages.select(url_host(F.col("url")).alias("host"), "html").select("host", texts("html", "host").alias("t"))
    rows = rows.select("host", F.xxhash64("t.longest").alias("page"), F.inline("t.texts"))
    rows = rows.select("host", "page", "branch", F.xxhash64("text").alias("text")).distinct()
    held = rows.groupBy("host", "branch", "text").agg(F.count("*").alias("k"))
    total = rows.select("host", "branch", "page").distinct().groupBy("host", "branch").agg(F.count("*").alias("pages"))
    entropy = F.when(F.col("pages") > 1, F.log("k") / F.log("pages")).otherwise(0.0)
    found = held.join(total, ["host", "branch"]).groupBy("host", "branch", "pages")
    return found.agg((1 - F.sum(entropy * F.col("k")) / F.sum("k")).alias("importance"))


def main_text(pages: DataFrame, min_importance: float = 0.4, min_pages: int = 5) -> DataFrame:
    """Add ``text``, the main text of each page's ``html``: its blocks in order,
    parted by empty lines. Input columns ``text`` are replaced.

    Left out are elements that name themselves as a menu, footer, sidebar,
    notice, advert, form or comments, and branches whose importance in the style
    tree of the URL's host is below ``min_importance``, if at least ``min_pages``
    pages show it. A main element, and an article outside teasers and comments, is
    read whatever the elements around it are called. If a page has an article or main element, only that is read.
    A null page has an empty text; a null URL belongs to the empty host.
    """
    weak = style_tree(pages).where((F.col("pages") >= min_pages) & (F.col("importance") < min_importance))
    weak = broadcast_if_small(weak.groupBy(F.col("host").alias("of")).agg(F.collect_set("branch").alias("weak")))

    @F.pandas_udf("string")
    def text(html: pd.Series, weak: pd.Series) -> pd.Series:
        out = []
        for page, cut in zip(html, weak, strict=True):
            blocks, cut = page_blocks(page), frozenset(cut if cut is not None else ())
            part = MAIN if any(b[1] == MAIN for b in blocks) else OPEN
            out.append("\n\n".join(t for path, where, t in blocks if where == part and _branch(path) not in cut))
        return pd.Series(out)

    rows = pages.select(F.struct("*").alias("row"), F.col("html").alias("html"), url_host(F.col("url")).alias("host"))
    rows = rows.join(weak, F.col("host") == F.col("of"), "left")
    return rows.select("row", text("html", "weak").alias("main")).select(*with_outputs(pages, "row", {"text": F.col("main")}))
