"""Tokenizes HTML into a flat sequence of words and tags, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple


class TokenKind(IntEnum):
    """Token categories, each with its own weight. Word kinds are ordered before tag kinds."""

    WORD = 0
    LINK_WORD = 1
    ARTICLE_WORD = 2
    OUTSIDE_WORD = 3
    INLINE_TAG = 4
    TEXT_TAG = 5
    LAYOUT_TAG = 6
    SERIES_TAG = 7
    FURNITURE = 8
    ARTICLE_TAG = 9


class Token(NamedTuple):
    """A tag or a run of ``size`` words, with its block index and innermost enclosing landmark."""

    kind: TokenKind
    size: int
    text: str
    block: int
    landmark: str


# HTML tags grouped by function, and the class, id and role keywords that indicate boilerplate.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_TEXT_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody td tfoot th thead "
    "tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_EMBEDDED_TAGS = frozenset(
    "audio button canvas iframe input label noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = _EMBEDDED_TAGS | frozenset(
    "aside dialog footer form header menu nav".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer foot footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo rail related replies reply "
    "responses share side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<closing>/?) (?P<name>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) (?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) ) | \Z""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z])")
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")
# Used to estimate word counts for writing systems that do not separate words with spaces.
_CHARACTERS_PER_WORD = 12


@dataclass
class _Element:
    """An open element: its start, first child block, and the signature and end tag of its latest child container."""

    name: str
    attributes: str = ""
    is_furniture: bool = False
    landmark: str = ""
    offset: int = -1
    start_tag: int = -1
    first_block: str = ""
    latest_build: tuple[str, ...] = ()
    latest_end_tag: int = -1


def _is_boilerplate(name: str, attribute_text: str, parent: _Element) -> bool:
    """Return whether an element's tag or attributes mark it as boilerplate. Headers inside an article are exempt."""
    if name in ("html", "body", "main"):
        return False
    exempt = {"header"} if parent.landmark == "article" else set()
    if (
        name in _BOILERPLATE_TAGS and name not in exempt
    ) or name == parent.landmark == "article":
        return True
    if not attribute_text:
        return False
    pairs = _ATTRIBUTE_PATTERN.findall(
        _CAMEL_CASE_BOUNDARY.sub("-", attribute_text).lower()
    )
    attributes = {key: "".join(value) for key, *value in pairs}
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    )
    return bool(_BOILERPLATE_NAMES.intersection(re.findall("[a-z]+", names)) - exempt)


class _PageTokenizer:
    """Single-pass tokenizer that tracks open elements. Elements at offsets in ``wrappers`` are never boilerplate."""

    def __init__(self, html: str, wrappers: Collection[int] = ()) -> None:
        self.tokens: list[Token] = []
        self.n_articles = 0
        self.possible_wrappers: set[int] = set()
        self._wrappers = wrappers
        self._stack = [_Element("")]
        self._open: Counter[str] = Counter()
        self._block = 0
        cursor = 0
        for match in _MARKUP_PATTERN.finditer(html):
            if match.start() > cursor:
                self._text(html[cursor : match.start()])
            cursor = match.end()
            if match["closing"]:
                self._end(match["name"].lower())
            elif match["name"]:
                self._start(match["name"].lower(), match["attributes"], match.start())

    def _text(self, raw: str) -> None:
        if not self._stack[-1].is_furniture:
            text = (
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            words = text.split()
            size = max(len(words), sum(map(len, words)) // _CHARACTERS_PER_WORD)
            kind = TokenKind.LINK_WORD if self._open["a"] else TokenKind.WORD
            self.tokens.append(
                Token(kind, size, text, self._block, self._stack[-1].landmark)
            )

    def _tag(self, element: _Element) -> None:
        if element.name not in _INLINE_TAGS and element.name not in _EMBEDDED_TAGS:
            self._block += 1
        if element.is_furniture:
            kind = TokenKind.FURNITURE
        elif element.name in _INLINE_TAGS:
            kind = TokenKind.INLINE_TAG
        else:
            kind = (
                TokenKind.TEXT_TAG
                if element.name in _TEXT_TAGS
                else TokenKind.LAYOUT_TAG
            )
        self.tokens.append(Token(kind, 1, "", self._block, element.landmark))

    def _start(self, name: str, attributes: str, offset: int) -> None:
        is_block = (
            name not in _INLINE_TAGS
            and name not in _VOID_TAGS
            and name not in _EMBEDDED_TAGS
        )
        if is_block:
            self._end("p")
        if name == "a" or name == self._stack[-1].name == "li":
            self._end(name)
        parent = self._stack[-1]
        in_boilerplate = parent.is_furniture and name != "main"
        landmark = (
            name
            if name in ("main", "article") and parent.landmark != "article"
            else parent.landmark
        )
        is_boilerplate = in_boilerplate or (
            offset not in self._wrappers and _is_boilerplate(name, attributes, parent)
        )
        element = _Element(
            name, attributes, is_boilerplate, landmark, offset, len(self.tokens)
        )
        self.n_articles += name == "article" and not is_boilerplate
        if is_block and not parent.first_block:
            parent.first_block = name
        if not in_boilerplate:
            self._tag(element)
        elif not self.possible_wrappers and (
            name == "article" or (name == "h1" and self._open["form"])
        ):
            self.possible_wrappers = {ancestor.offset for ancestor in self._stack}
        if name not in _VOID_TAGS and (name == "a" or not attributes.endswith("/")):
            self._stack.append(element)
            self._open[name] += 1

    def _end(self, name: str) -> None:
        while self._open[name]:
            element = self._stack.pop()
            self._open[element.name] -= 1
            if element.name == name:
                if not element.is_furniture:
                    self._tag(element)
                    if self.tokens[-1].kind == TokenKind.LAYOUT_TAG:
                        self._link_series(element, self._stack[-1])
                return

    def _link_series(self, container: _Element, parent: _Element) -> None:
        """Mark adjacent sibling containers with the same structure as a series, as they tend to belong to one text."""
        is_section = container.name == "section" and not container.attributes
        signature = (
            container.name,
            container.attributes,
            "" if is_section else container.first_block,
        )
        if signature == parent.latest_build:
            for index in (parent.latest_end_tag, container.start_tag):
                self.tokens[index] = self.tokens[index]._replace(
                    kind=TokenKind.SERIES_TAG
                )
        parent.latest_build, parent.latest_end_tag = signature, len(self.tokens) - 1


def tokenize_page(html: str) -> tuple[list[Token], int]:
    """Return a page's tokens and its number of ``article`` elements.

    HTML comments, scripts and styles are dropped. Each boilerplate element, such as a menu, advert or comment section,
    collapses to a single tag. If no words remain, the elements enclosing an article, or a form around the headline,
    are treated as wrappers and the page is tokenized again. Character references are decoded.
    """
    tokenizer = _PageTokenizer(html)
    if tokenizer.possible_wrappers and not any(
        token.kind == TokenKind.WORD and token.size for token in tokenizer.tokens
    ):
        tokenizer = _PageTokenizer(html, tokenizer.possible_wrappers)
    return tokenizer.tokens, tokenizer.n_articles


def tokenize_without_boilerplate_hints(html: str) -> list[Token]:
    """Tokenize a page with boilerplate detection disabled."""
    return _PageTokenizer(html, wrappers=range(len(html))).tokens
