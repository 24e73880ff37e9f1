"""Main text of web pages by two passes of rules over their blocks.

The first pass decides blocks that speak for themselves: those in menus, forms, notices and the like
and those made of links are boilerplate; long ones with few links or many stop words are text, and so are
those marked up as an article. In the second pass the undecided blocks, mostly short, take the label of the
nearest decided block in the same section, where plain divisions don't count as sections of their own; a
section without any decided block is left out. On a page without any text decided this way, all undecided blocks count.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from barcast.llm.text import passes, prepare_python

#: Comments, elements whose content is no text, and tags with quoted attributes; a page may end inside any.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|textarea|svg|noscript|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9]*)((?:"[^"]*"|'[^']*'|[^'">])*+)>"""
    r"|<[!?/][^>]*>|<[a-z][^>]*>",
    re.S | re.I,
)
_HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol optgroup option p pre section"
    " select summary table tbody td tfoot th thead tr ul".split()
)
SECTIONS = frozenset("article aside button dialog div footer form head header main menu nav section select".split())
#: Elements that hold no main text; a header counts only outside an article.
BOILERPLATE = frozenset("aside button dialog footer form head menu nav select".split())
#: Of these, the ones that some pages put around everything, so an article inside counts as text.
WRAPPERS = frozenset(["form"])
#: Elements that only group blocks unless their names say more.
PLAIN = frozenset(["div", "section"])
#: Blocks whose names say nothing about what they hold.
UNNAMED = frozenset("body br caption hr html legend option".split())
#: Whole names in a class, id or role that mark such a section.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disclaimer disqus footer login menu modal nav navbar navigation newsletter notice pagination popup promo related"
    " respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget"
    " comment-body comment-list comment-respond comments-area comments-list comments-section complementary contentinfo cookie-banner cookie-bar"
    " cookie-consent cookie-notice footer-widgets main-menu main-nav main-navigation nav-links nav-menu page-footer"
    " post-navigation related-articles related-posts share-buttons sidebar-primary site-footer site-nav site-navigation"
    " social-links social-share widget-area".split()
)
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it its not of on or she that the they this to was were which"
    " will with you au aux avec ce cette dans de des du elle en est et il la le les leur mais ne nous ou par pas pour"
    " que qui sa se son sont sur un une vous aber als am auch auf aus bei das dem den der die ein eine einem einen einer"
    " er es für hat ich ihr im ist mit nach nicht noch oder sich sie sind so und von vor war wie wir zu zum zur al como"
    " con del el ella ellos era esta este fue ha las lo los más me mi muy no para pero por si sin sobre su sus también"
    " y ya".split()
)
#: A block of at least so many characters is text in any language if at most the share ``FEW_LINKS`` of them is in
#: links, and else if at least the share ``STOP_SHARE`` of its words are stop words.
LONG, FEW_LINKS, STOP_SHARE = 140, 0.2, 0.2
#: Characters of scripts that say in one what takes about three letters elsewhere.
_DENSE = re.compile("[\u2e80-\ud7ff\uf900-\ufaff\U00020000-\U0003ffff]")
#: A block with more than this share of its characters in links is boilerplate.
LINK_SHARE = 0.5


def blocks_of(page: str) -> list[tuple[str, int, tuple[int, bool | None]]]:
    """Blocks (text, characters in links, section) in page order; a section is (number, label or None)."""
    found, parts, linked = [], [], 0
    sections = [("", (0, None), False)]  # with whether an article inside is text all the same
    count, in_link, in_article, at = 0, False, 0, 0

    def close():
        nonlocal parts, linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append((text, linked, sections[-1][1]))
        parts, linked = [], 0

    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(page[at : tag.start()])
            linked += (tag.start() - at) * in_link
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            parts.append(" ")
        if name in BLOCKS or name in SECTIONS:
            close()
            in_link = in_link and name not in SECTIONS
            if sections[-1][0] == "p":  # a named paragraph ends with the next block
                sections.pop()
        hints = ()
        if tag[4] and not tag[2] and (name in BLOCKS or name in SECTIONS):
            hints = {w for m in _HINT.finditer(tag[4]) for w in m[1].strip("\"'").lower().split()}
        if name not in SECTIONS and name in BLOCKS - UNNAMED:
            # Lists, paragraphs and the like are sections only if their names mark them, with what they hold of their kind.
            if not BOILERPLATE_NAMES.isdisjoint(hints) or (not tag[2] and sections[-1][1][1] is False and any(s[0] == name for s in sections)):
                count += 1
                sections.append((name, (count, False), False))
                continue
            if not tag[2] or not any(s[0] == name for s in sections):
                continue
        elif name not in SECTIONS:
            continue
        if not tag[2]:
            _, section, open_to_articles = sections[-1]
            label, hinted = section[1], not BOILERPLATE_NAMES.isdisjoint(hints)
            if name == "main" or (name == "article" and not hinted):
                if label is not False or open_to_articles:
                    label = True
            elif name in BOILERPLATE or (name == "header" and not in_article) or hinted:
                only_hint = name in WRAPPERS or name in PLAIN
                open_to_articles = only_hint and (label is not False or open_to_articles)
                label = False
            if name not in PLAIN or label is not section[1]:
                count += 1
                section = (count, label)
            in_article += name in ("article", "main")
            sections.append((name, section, open_to_articles))
        elif any(s[0] == name for s in sections):
            while True:
                last = sections.pop()[0]
                in_article -= last in ("article", "main")
                if last == name:
                    break
    parts.append(page[at:])
    linked += (len(page) - at) * in_link
    close()
    return found


def _is_text(text: str, linked: int) -> bool:
    """Whether a block is long and reads like prose."""
    if len(text) < LONG and (text.isascii() or len(text) + 2 * len(_DENSE.findall(text)) < LONG):
        return False
    if linked <= FEW_LINKS * len(text):
        return True
    words = text.lower().split()
    return sum(w.strip(".,;:!?\"'()") in STOP_WORDS for w in words) >= STOP_SHARE * len(words)


def main_text(page: str | None) -> str:
    """The blocks of main text of a page, one per line."""
    blocks = blocks_of(page or "")
    labels: list[bool | None] = []
    for text, linked, (_, section) in blocks:
        if section is False or linked > LINK_SHARE * len(text):
            labels.append(False)
        else:
            labels.append(True if section or _is_text(text, linked) else None)
    if True not in labels:  # a page too short to have any telling block
        labels = [label is None for label in labels]
    nearest: list[tuple[float, bool | None]] = [(float("inf"), None)] * len(blocks)
    for order in (range(len(blocks)), reversed(range(len(blocks)))):
        decided: dict[int, int] = {}  # of each section, the last decided block passed
        for i in order:
            section = blocks[i][2][0]
            if labels[i] is not None:
                decided[section], nearest[i] = i, (0, labels[i])
            elif section in decided and abs(i - decided[section]) < nearest[i][0]:
                nearest[i] = (abs(i - decided[section]), labels[decided[section]])
    return "\n".join(text for (text, _, _), (_, label) in zip(blocks, nearest, strict=True) if label)


def main_texts(pages: DataFrame) -> DataFrame:
    """One row (page_id, url, text) for every row of ``pages(page_id, url, html)``; other columns are ignored.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined
    by line feeds. Null and empty pages, and pages without main text, have an empty text.
    """
    prepare_python(pages.sparkSession)
    pages = pages.select("page_id", "url", "html")

    def run(batches):
        for batch in batches:
            for row, column in passes(batch.column(2), 4 << 20):
                texts = pa.array([main_text(page) for page in column.to_pylist()], pa.string())
                ids, urls = (batch.column(k).slice(row, len(column)) for k in (0, 1))
                yield pa.record_batch([ids, urls, texts], names=["page_id", "url", "text"])

    return pages.mapInArrow(run, f"page_id {dict(pages.dtypes)['page_id']}, url string, text string")
