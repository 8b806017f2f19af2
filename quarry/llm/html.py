"""Main text of web pages by the text and punctuation that each tag path holds."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import rows_as_text

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of the second kind ends where one of the first kind starts.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: An element of the first kind is looked for only up to one of these.
SCOPES = frozenset("article aside body div footer form header main nav ol section table ul".split())
#: Elements that never hold the article.
ASIDE = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe label math menu nav noscript object script select style svg template textarea title video".split()
)
#: Words in class, id or role that mark what is not the article, unless it holds most of the page's text.
NAMES = frozenset(
    "ad ads advert advertisement advertisements adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disclaimer "
    "discussion disqus footer gdpr login menu modal nav navbar navigation newsletter notice notices popup promo promoted promotion related replies respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: These mark the head of the page, unless they stand inside the article.
PAGE_HEAD = frozenset(["header", "masthead"])
LANDMARKS = frozenset(["article", "main"])
#: Elements that can hold an article. The blocks in one belong together.
CONTAINERS = frozenset(["article", "body", "div", "main", "td"])
#: Text in an article or main element, and the score of its path, count so many times.
BONUS = 2
PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？]")


#: A comment, a declaration, or a tag with its slash, name and attributes.
MARKUP = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*+(?:>|\Z)|(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>)""", re.DOTALL)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)""", re.IGNORECASE)
#: Paths that end in the body itself, and in a headline.
BODY = re.compile(r"^$|(?:^|/)body(?:\.[^/]*)?$")
HEADLINE = re.compile(r"/h1(?:\.[^/]*)?$")
#: Elements that hold no markup: everything up to their end tag is text.
RAW = {tag: re.compile(f"</{tag}(?=[\\s/>])|\\Z", re.IGNORECASE) for tag in ("script", "style", "textarea", "title")}


class _Open(NamedTuple):
    """An open element."""

    tag: str
    path: str
    outside: bool  # not part of the article
    landmark: bool  # in an article or main element
    link: bool
    named: int  # number of the innermost element around that NAMES or PAGE_HEAD mark; 0 for none


ROOT = _Open("", "", False, False, False, 0)


def _entered(tag: str, attrs: str, parent: _Open, around: list[int]) -> _Open:
    """The element that a tag opens. `around` gets an entry for each marked one: the number of the marked one around it."""
    outside, landmark = parent.outside or tag in ASIDE, parent.landmark or tag in LANDMARKS
    names, named = [], parent.named
    if attrs:
        names = re.findall("[a-z]+", " ".join(MARKS.findall(attrs)).lower())
        outside = outside or HIDDEN.search(attrs) is not None
    if tag == "header":
        names.append("header")
    if names and tag not in LANDMARKS and tag != "html" and tag != "body":
        if not NAMES.isdisjoint(names) or not landmark and not PAGE_HEAD.isdisjoint(names):
            around.append(named)
            named = len(around) - 1
    label = ".".join([tag, *names]) if names else tag
    return _Open(tag, f"{parent.path}/{label}" if tag in BLOCKS else parent.path, outside, landmark, parent.link or tag == "a", named)


def _left_out(around: list[int], sizes: list[int]) -> list[bool]:
    """Which marked elements are left out: those with at most half of the page's text, and all in them.

    `sizes` holds the text that lies in each and in no marked one inside it.
    """
    for i in range(len(sizes) - 1, 0, -1):
        sizes[around[i]] += sizes[i]
    out = [False]
    for i in range(1, len(sizes)):
        out.append(out[around[i]] or 2 * sizes[i] <= sizes[0])
    return out


def blocks_of(html: str) -> list[tuple[str, bool, str, int]]:
    """Blocks of a page in order: (tag path, inside a landmark, text, characters inside links)."""
    blocks: list[tuple[_Open, list[tuple[str, _Open]]]] = []
    elements, text, around, at = [ROOT], [], [0], 0

    def end_block() -> None:
        nonlocal text
        blocks.append((elements[-1], text))
        text = []

    def add(raw: str) -> None:
        if raw and not elements[-1].outside:
            text.append((raw, elements[-1]))

    while tag_at := MARKUP.search(html, at):
        add(html[at : tag_at.start()])
        at = tag_at.end()
        slash, tag, attrs = tag_at.groups()
        if not tag:
            continue
        tag = tag.lower()
        block = tag in BLOCKS
        if block and text:
            end_block()
        if slash:
            for i in range(len(elements) - 1, 0, -1):
                if elements[i].tag == tag:
                    del elements[i:]
                    break
                if not block and elements[i].tag in SCOPES:
                    break
            continue
        if tag in VOID:
            continue
        if block:
            closed = ENDS.get(tag, ())
            for i in range(len(elements) - 1, 0, -1):
                name = elements[i].tag
                if name == "p" or name in closed:
                    del elements[i:]
                if name in SCOPES:
                    break
        elements.append(_entered(tag, attrs, elements[-1], around))
        if tag in RAW:
            stop = RAW[tag].search(html, at).start()
            add(html[at:stop])
            at = stop
    add(html[at:])
    end_block()

    sizes = [0] * len(around)
    for _, parts in blocks:
        for raw, element in parts:
            if not element.link:
                sizes[element.named] += len(raw.strip()) * (BONUS if element.landmark else 1)
    left_out = _left_out(around, sizes)
    found: list[tuple[str, bool, str, int]] = []
    for block, parts in blocks:
        kept = [(raw, element.link) for raw, element in parts if not left_out[element.named]]
        if joined := " ".join("".join(unescape(raw) if "&" in raw else raw for raw, _ in kept).split()):
            found.append((block.path, block.landmark, joined, sum(len(raw) for raw, link in kept if link)))
    return found


def _container(path: str) -> str:
    """Path of the innermost element of CONTAINERS around a block, itself included; the outermost article or main, if there is one."""
    steps = path.split("/")
    tags = [step.partition(".")[0] for step in steps]
    held = [i for i, tag in enumerate(tags) if tag in LANDMARKS][:1] or [i for i, tag in enumerate(tags) if tag in CONTAINERS][-1:]
    return "/".join(steps[: held[0] + 1]) if held else ""


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, joined by one space.

    Every tag path sums up the length, punctuation and links of its blocks. The ratios of text
    and of punctuation to blocks are smoothed over neighbouring blocks, fused into one score for
    each path, and paths that score at least half the page's mean are content. The score of a path
    inside an article or main element counts BONUS times. The elements that hold content paths are
    the article. All their blocks stay, such as headings, list items, quotes and table cells, as
    does an h1 anywhere; outside an article or main element, only paths of mostly links go. Of
    what lies directly in the body, elements that hold no content path go too. Menus, forms, notices, adverts, comments
    and the like are left out before, but an element that only its class, id or role marks stays if
    it holds most of the page's text. A page without such text gives an empty string.
    """
    blocks = blocks_of(html)
    if not blocks:
        return ""
    total: dict[str, list[float]] = defaultdict(lambda: [0, 0, 0, 0])
    for path, _, text, linked in blocks:
        for i, more in enumerate((1, len(text), len(PUNCTUATION.findall(text)), min(linked, len(text)))):
            total[path][i] += more
    ratio = {p: math.log1p(size / n) * (1 + math.log1p(stops / n)) * (1 - links / size) for p, (n, size, stops, links) in total.items()}
    each = [ratio[b[0]] for b in blocks]
    smooth = [(each[max(0, i - 1)] + 2 * x + each[min(len(each) - 1, i + 1)]) / 4 for i, x in enumerate(each)]
    fused: dict[str, float] = defaultdict(float)
    for (path, *_), value in zip(blocks, smooth):
        fused[path] += value / total[path][0]
    sizes = [len(b[2]) for b in blocks]
    least = 0.5 * sum(s * v for s, v in zip(sizes, smooth)) / sum(sizes)
    content = {path for path, landmark, *_ in blocks if fused[path] * (BONUS if landmark else 1) >= least}
    holders = {_container(path) for path in content}

    def stays(path: str, landmark: bool) -> bool:
        if path in content:
            return True
        if not landmark and 2 * total[path][3] > total[path][1]:
            return False
        own = _container(path)
        inside = own in holders or any(own.startswith(f"{holder}/") for holder in holders if not BODY.search(holder))
        return inside or HEADLINE.search(path) is not None

    kept = {path: stays(path, landmark) for path, landmark, *_ in blocks}
    return " ".join(text for path, _, text, _ in blocks if kept[path])


def extracted(html: Column) -> Column:
    """`main_text` of a column; a null page is empty."""

    def of_rows(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(x) for x in rows_as_text(pages)], pa.string())

    of_rows.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_rows, "string")(html)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """`pages` with the main text of each page in place of `html`, in a column `text`; all rows stay."""
    return pages.withColumn("text", extracted(F.col(html))).drop(*({html} - {"text"}))
