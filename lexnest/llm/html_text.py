"""Main text of web pages by tag-path ratios.

Text blocks with the same path of tags from the root belong to one part of a page design.  Parts
that hold much text and punctuation per block are the article; menus, notices and link lists are
not.  Parts that tags or names mark as furniture are left out, unless they hold the page's text.
Scores are smoothed in page order, fused and compared with a threshold; the article is then
the smallest section around the selected blocks, with its headings and short paragraphs.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments, declarations, and tags with quoted attributes; an unfinished tag runs to the end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"([^\s=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>]+)))?")

# Elements whose content is never text of a page.
RAW = frozenset("script style textarea title noscript template iframe svg canvas object select annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong"
    " sub sup time tt u var br wbr img"
    # Formulas stand within a sentence.
    " math semantics mrow mi mn mo ms mtext mspace mstyle mpadded mphantom menclose mfenced mfrac msqrt mroot msub msup"
    " msubsup munder mover munderover mmultiscripts mtable mtr mtd".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that page furniture is made of.
FURNITURE = frozenset("nav header footer aside form button dialog menu head".split())
# Words in class, id or role that name furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu menubar nav navbar"
    " navigation breadcrumb breadcrumbs sidebar aside complementary footer header masthead contentinfo search cookie"
    " cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login"
    " comment comments disqus replies reply respond social share sharing related recommended pagination pager toolbar"
    " skip widget".split()
)
# Those of them that name adverts also where they stand on a part of a sentence.
ADVERT_NAMES = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion".split())
NAMING = re.compile(r"hidden|display|class|id|role", re.IGNORECASE)
SECTIONS = frozenset("html body main article section div td".split())
# An open element that a new one of the second group closes.
CLOSED_BY = {
    "p": frozenset(
        "p div ul ol dl table section article main nav header footer aside form h1 h2 h3 h4 h5 h6 pre blockquote hr"
        " figure address fieldset".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
}
# Sentences in parts that look like furniture count this much against other text.
FURNITURE_WEIGHT = 0.1
PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？¿¡…]")


@dataclass
class Element:
    """One open block element."""

    tag: str
    path: int
    parent: Element | None
    depth: int
    signs: frozenset[str]
    hidden: bool
    in_article: bool
    weight: int = 0
    text_size: int = 0
    content_size: int = 0


def _names(tag: str, attributes: str) -> tuple[str, set[str], bool]:
    """The class attribute, the words of class, id and role, and whether the element is hidden.

    Words that are only part of a name, as in ``has-sidebar``, end with a hyphen.  The id of a heading
    repeats its text and names nothing.
    """
    found, group, hidden = set(), "", False
    for m in ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), m[2] or m[3] or m[4] or ""
        if name == "hidden" or name == "aria-hidden":
            hidden |= name == "hidden" or value.lower() == "true"
        elif name == "style":
            hidden |= "display:none" in "".join(value.lower().split())
        elif name in ("class", "role") or (name == "id" and tag not in HEADINGS):
            if name == "class":
                group = value
            for one in value.split():
                words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", one).lower())
                found.update(words if len(words) == 1 else [f"{word}-" for word in words])
    return group, found, hidden


def _without_furniture(blocks: list[tuple[str, Element]], elements: list[Element]) -> list[tuple[str, Element]]:
    """The blocks outside page furniture.

    Tags and names are signs of furniture, not proof: signs whose elements hold nearly all sentences
    of the page mean something else there and are ignored.
    """
    for text, element in blocks:
        element.weight += len(text) * bool(PUNCTUATION.search(text))
    for element in reversed(elements[1:]):
        element.parent.weight += element.weight
    ignored: frozenset[str] = frozenset()
    while True:
        inside, held = {id(elements[0]): False}, defaultdict(int)
        for element in elements[1:]:
            signs = element.signs - ignored
            if signs and not inside[id(element.parent)]:
                held[signs] += element.weight
            inside[id(element)] = bool(signs) or inside[id(element.parent)]
        signs = max(held, key=lambda s: (held[s], sorted(s)), default=frozenset())
        outside = [(text, element) for text, element in blocks if not inside[id(element)]]
        if FURNITURE_WEIGHT * held[signs] <= sum(len(text) for text, _ in outside):
            return outside
        ignored |= signs


def text_blocks(html: str) -> tuple[list[tuple[str, Element]], list[Element]]:
    """Blocks of visible text outside page furniture, in page order, and all elements, outer ones first."""
    here = Element("", 0, None, 0, frozenset(), False, False)
    elements, paths = [here], {}
    found, text, at = [], [], 0
    # An advert or hidden part within a sentence: its tag, how often that is open, and the depth of the block around it.
    quiet = None

    def flush() -> None:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined and not here.hidden:
            found.append((joined, here))

    while at < len(html):
        m = MARKUP.search(html, at)
        if not m:
            if not quiet:
                text.append(unescape(html[at:]))
            break
        if not quiet:
            text.append(unescape(html[at : m.start()]))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in RAW and not m["end"]:
            close = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
            at = close.end() if close else len(html)
            continue
        if tag == "br":
            text.append(" ")
        if tag in INLINE:
            if quiet and tag == quiet[0]:
                quiet[1] += -1 if m["end"] else 1
                quiet = quiet if quiet[1] else None
            elif not quiet and not m["end"] and tag not in VOID and NAMING.search(m["attributes"]):
                _, words, hidden = _names(tag, m["attributes"])
                if hidden or words & ADVERT_NAMES:
                    quiet = [tag, 1, here.depth]
            continue
        flush()
        if m["end"]:
            open_one = here
            while open_one.parent and open_one.tag != tag:
                open_one = open_one.parent
            if open_one.parent:
                here = open_one.parent
            quiet = quiet if quiet and here.depth >= quiet[2] else None
            continue
        if tag in VOID:
            continue
        while here.parent and tag in CLOSED_BY.get(here.tag, ()):
            here = here.parent
        quiet = quiet if quiet and here.depth >= quiet[2] else None
        group, words, hidden = _names(tag, m["attributes"])
        # An article has a header of its own, which holds its title.
        own_header = tag == "header" and here.in_article
        named = {w for w in words if w.rstrip("-") in FURNITURE_NAMES and not (here.in_article and w.rstrip("-") == "header")}
        signs = frozenset(() if tag in ("html", "body", "main") else named) | ({f"<{tag}>"} if tag in FURNITURE and not own_header else set())
        path = paths.setdefault((here.path, tag, group), len(paths) + 1)
        in_article = here.in_article or tag in ("article", "main")
        here = Element(tag, path, here, here.depth + 1, signs, here.hidden or hidden or bool(quiet), in_article)
        elements.append(here)
    flush()
    return _without_furniture(found, elements), elements


def _smooth(values: np.ndarray) -> np.ndarray:
    """Weighted mean with up to two neighbours on each side."""
    weights = np.array([1.0, 4.0, 6.0, 4.0, 1.0])
    total = np.convolve(values, weights)[2:-2]
    return total / np.convolve(np.ones(len(values)), weights)[2:-2]


def content_blocks(blocks: list[tuple[str, Element]]) -> np.ndarray:
    """Which blocks the tag-path ratios select as content."""
    sizes, marks, counts = defaultdict(int), defaultdict(int), defaultdict(int)
    for text, element in blocks:
        sizes[element.path] += len(text)
        marks[element.path] += len(PUNCTUATION.findall(text))
        counts[element.path] += 1
    paths = [element.path for _, element in blocks]
    text_ratio = _smooth(np.array([sizes[p] / counts[p] for p in paths], dtype=float))
    mark_ratio = _smooth(np.array([(marks[p] + 1) / counts[p] for p in paths], dtype=float))
    fused = text_ratio * mark_ratio
    lengths = np.array([len(text) for text, _ in blocks], dtype=float)
    return fused >= 0.3 * np.average(fused, weights=lengths)


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty for a page without text."""
    blocks, elements = text_blocks(html or "")
    if not blocks:
        return ""
    for (text, element), content in zip(blocks, content_blocks(blocks)):
        element.text_size += len(text)
        element.content_size += len(text) * bool(content)
    for element in reversed(elements[1:]):
        element.parent.text_size += element.text_size
        element.parent.content_size += element.content_size
    goal = 0.8 * elements[0].content_size
    around = [e for e in elements if e.content_size >= goal and (e.tag in SECTIONS or not e.parent)]
    best = max(around, key=lambda e: e.depth)
    # Take in the title and short parts beside the text: the article element, or a slightly larger section.
    up = best
    while up.parent:
        up = up.parent
        if up.tag in ("article", "main") or (up.text_size <= 1.25 * best.text_size and up.tag in SECTIONS):
            best = up
    lines = []
    for text, element in blocks:
        while element and element is not best:
            element = element.parent
        if element:
            lines.append(text)
    return "\n".join(lines)


def extract_main_text(html: Column) -> Column:
    """Main text of each whole page; a null page counts as empty and gives an empty text."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(value.as_py()) for value in column], pa.string())

    return extract(html)
