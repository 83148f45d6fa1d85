"""A small HTML reader: block elements with their text, links and role on the page."""

from __future__ import annotations

import re
from html import unescape

# Elements that stand in the flow of a line; all others part the text into blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
    "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())

# Elements, roles and words of class or id that mark what is not the article itself.
OFF_ELEMENTS = frozenset(
    "aside button canvas datalist dialog footer form head iframe input menu nav noscript object "
    "option script select style svg template textarea title".split())
OFF_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search tablist toolbar".split())
OFF_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted promotion related replies "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar".split())

# An opening tag ends these open elements of the same kind.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"},
}
SCOPE = frozenset("table ul ol dl select body html".split())

# A tag ends before the next one begins, so that each is read once, closed or not.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|"
    r"<(/?)([a-zA-Z][^\s/<>]*+)((?>\"[^\"]*\"|'[^']*'|[^\"'<>])*+)>", re.S)
_ATTRIBUTE = re.compile(r"(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?",
                        re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+")

# Blocks nested deeper than this are read as part of the block around them, as browsers do.
DEEPEST = 256


class Element:
    """A block element: its label, whether it is off the article, and its texts and blocks."""

    __slots__ = ("tag", "label", "off", "parts", "linked")

    def __init__(self, tag: str, label: str = "", off: bool = False):
        self.tag, self.label, self.off = tag, label or tag, off
        self.parts: list = []  # texts and elements, in page order
        self.linked = 0  # characters inside links


def _describe(tag: str, attributes: str, in_article: bool) -> tuple[str, bool]:
    """Label for alignment (tag and lettered class), and whether the element is off the article."""
    off = tag in OFF_ELEMENTS or (tag == "header" and not in_article)
    if not attributes or attributes.isspace():
        return tag, off
    label = tag
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" and not value:
            off = True
        elif name == "role":
            off |= value.lower() in OFF_ROLES
        elif name in ("class", "id"):
            words = [w.lower() for w in _WORD.findall(value)]
            if name == "class":
                label = f"{tag}.{'-'.join(words)}"
            if tag not in ("html", "body", "article", "main"):
                off |= not OFF_WORDS.isdisjoint(words) or ("header" in words and not in_article)
    return label, off


class _Open:
    """Open elements: the block that takes their text, and whether they are inside an article.

    The places of each name are kept as well, so no search runs through a deeply nested page."""

    def __init__(self, root: Element):
        self.stack: list[tuple[str, Element, bool, int]] = [("", root, False, 1)]
        self.places: dict[str, list[int]] = {}

    def push(self, name: str, block: Element, in_article: bool, depth: int) -> None:
        self.places.setdefault(name, []).append(len(self.stack))
        self.stack.append((name, block, in_article, depth))

    def last(self, names: frozenset[str] | set[str]) -> int:
        """Place of the innermost open element with one of the names, 0 without any."""
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=0)

    def close(self, place: int) -> None:
        while len(self.stack) > place:
            self.places[self.stack.pop()[0]].pop()


def parse(html: str) -> Element:
    """The tree of block elements. Never fails: unknown or unclosed tags are taken as they come."""
    root = Element("html")
    open_ = _Open(root)
    at, end = 0, len(html)
    texts: dict[int, list[str]] = {}  # text that still grows, by block

    def join(block: Element) -> None:
        if id(block) in texts:
            block.parts.append("".join(texts.pop(id(block))))

    while at < end:
        tag = _TAG.search(html, at)
        text = html[at:tag.start() if tag else end]
        _, block, in_article, depth = open_.stack[-1]
        if text:
            text = unescape(text) if "&" in text else text
            texts.setdefault(id(block), []).append(text)
            if open_.places.get("a"):
                block.linked += len(text)
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if closing:
            place = open_.last({name})
            if place:
                join(block)
                open_.close(place)
            continue
        ended = CLOSES.get(name) or ({"p"} if name not in INLINE and name not in VOID else ())
        place = open_.last(ended) if ended else 0
        if place > open_.last(SCOPE):
            join(block)
            open_.close(place)
            _, block, in_article, depth = open_.stack[-1]
        if name in INLINE:
            if name not in VOID:
                _, off = _describe(name, attributes, in_article)
                if off:  # an inline advert or notice is kept apart like a block
                    join(block)
                    inner = Element(name, off=True)
                    block.parts.append(inner)
                    block = inner
                open_.push(name, block, in_article, depth)
            continue
        join(block)
        label, off = _describe(name, attributes, in_article)
        element = Element(name, label, off)
        block.parts.append(element)
        if name in RAW:
            close = re.compile(f"</{name}", re.I).search(html, at)
            at = close.start() if close else end
            if name == "textarea" or not close:
                continue
        elif name not in VOID and not attributes.endswith("/"):
            inner = element if off or depth < DEEPEST else block
            open_.push(name, inner, in_article or name in ("article", "main"), depth + 1)
    for _, block, _, _ in open_.stack:
        join(block)
    return root
