"""Split an HTML page into visible lines of text, each classified by its enclosing markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

UNMARKED, FURNITURE, MAIN, ARTICLE = range(4)

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu
    nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# A slash right after an unquoted attribute value is part of that value.
_SELF_CLOSING_SUFFIXES = "/", " /", '"/', "'/"

# Elements with no visible text. Tags inside raw text elements are not parsed as markup.
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_INVISIBLE_TAGS = frozenset("audio canvas datalist object svg template video".split())

# The start tags that implicitly close each element, for pages that omit optional end tags.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe toolbar""".split()
)

# A class such as "has-sidebar" describes the layout around the content, not the element itself.
_LAYOUT_WORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?)([a-zA-Z][^\s/>]*+) ((?: =\s*+"[^"]*+" | =\s*+'[^']*+' | [^>=]++ | = )*+) >?
           | !--(?:-?>|.*?(?:--!?>|\Z))
           | [!?/][^>]*+>? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_WORD_PATTERN = re.compile("[a-z]+")


class Line(NamedTuple):
    text: str
    mark: int


class _Element(NamedTuple):
    tag: str
    mark: int
    visible: bool


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` for each tag."""
    pos = 0
    while match := _MARKUP_PATTERN.search(page, pos):
        is_end_tag = bool(match[1])
        tag = (match[2] or "").lower()
        text, pos = page[pos : match.start()], match.end()
        if tag in _RAW_TEXT_END_PATTERNS and not is_end_tag:
            tag, pos = "", _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
        yield text, is_end_tag, tag, match[3]
    yield page[pos:], True, "html", ""


def _build_element(tag: str, attributes: str, parent: _Element) -> _Element:
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    visible = parent.visible and not hidden and tag not in _INVISIBLE_TAGS

    boilerplate_signals = {tag} & _BOILERPLATE_TAGS
    if values and tag not in ("html", "body"):
        for name in " ".join(
            values.get(key, "") for key in ("class", "id", "role")
        ).split():
            if _LAYOUT_WORDS.isdisjoint(words := _WORD_PATTERN.findall(name)):
                boilerplate_signals.update(_BOILERPLATE_WORDS.intersection(words))
    if parent.mark in (MAIN, ARTICLE):
        boilerplate_signals.discard("header")

    # Some sites wrap the whole page in a form, so the main element overrides a boilerplate ancestor.
    if "main" in (tag, values.get("role")):
        return _Element(tag, max(parent.mark, MAIN), visible)
    if boilerplate_signals or parent.mark == FURNITURE:
        return _Element(tag, FURNITURE, visible)
    if tag == "article" or values.get("itemprop") == "articlebody":
        return _Element(tag, ARTICLE, visible)
    return _Element(tag, parent.mark, visible)


class _OpenElementStack:
    def __init__(self):
        self._stack = [_Element("", UNMARKED, True)]
        self._counts = Counter()

    @property
    def top(self) -> _Element:
        return self._stack[-1]

    def open(self, tag: str, attributes: str) -> None:
        if tag in _IMPLICITLY_CLOSED_BY["p"]:
            self.close("p")
        while tag in _IMPLICITLY_CLOSED_BY.get(self.top.tag, ()):
            self.close(self.top.tag)
        if tag not in _VOID_TAGS and attributes[-2:] not in _SELF_CLOSING_SUFFIXES:
            self._stack.append(_build_element(tag, attributes, self.top))
            self._counts[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Unmatched end tags are ignored."""
        target_count = self._counts[tag] - 1
        while self._counts[tag] > target_count >= 0:
            self._counts[self._stack.pop().tag] -= 1


def extract_visible_lines(page: str) -> list[Line]:
    """Return the page's text blocks in order, with entities decoded and whitespace collapsed.

    Boilerplate inside a block, such as a button within a paragraph, becomes a separate line.
    """
    lines, fragments, elements = [], {}, _OpenElementStack()
    for text, is_end_tag, tag, attributes in _tokenize_html(page):
        if text and elements.top.visible:
            fragments.setdefault(elements.top.mark, []).append(html.unescape(text))
        if fragments and tag in _BLOCK_TAGS:
            lines += (
                Line(" ".join("".join(parts).split()), mark)
                for mark, parts in fragments.items()
            )
            fragments = {}
        if is_end_tag:
            elements.close(tag)
        elif tag:
            elements.open(tag, attributes)
    return [line for line in lines if line.text]
