"""Tokenize HTML into tags and text nodes, annotated with hints from the surrounding markup."""

import html
import re
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

# Token zones, in order of precedence: inside the element marked as the article; in boilerplate
# (menus, ads, etc.); outside the marked article; or on a page with no marked article.
WITHIN = "within"
FURNITURE = "furniture"
BESIDE = "beside"
UNMARKED = "unmarked"

# Block-level elements, void elements, and elements implicitly closed by the next tag of the same name.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Tags, and keywords in a class, id or role attribute, that identify an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer header masthead menu modal nav navbar navigation"
    " newsletter notice pagination popup promo related replies share sidebar social sponsor"
    " sponsored subscribe widget".split()
)
_WRAPPER_TAGS = ("article", "div", "form", "section", "table")

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?: -?> | .*?(?:--!?>|\Z) )
        | (?P<raw>iframe|noscript|script|style|textarea|title)(?=[\s/>])
          .*?(?: </(?P=raw)(?=[\s/>])[^>]*>? | \Z )
        | (?P<slash>/?)(?P<name>[a-z][^\s/>]*+)
          (?P<attributes>(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+)>?
        | [!?/][^>]*>? )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LAYOUT_NAME_PATTERN = re.compile(r"\b(?:has|no|with)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Token(NamedTuple):
    """A tag (``text`` is None) or a text node (``name`` is its enclosing block, or ``a`` in a link)."""

    name: str
    text: str | None
    is_furniture: bool


class _Element(NamedTuple):
    name: str = ""
    start: int = 0
    block: str = "body"
    is_furniture: bool = False
    is_mark: bool = False
    in_mark: bool = False


class TokenizedPage:
    """A page's ``tokens`` and their corresponding ``zones``. Parses any input in linear time.

    Some pages wrap everything in a form, or in a container named after its sidebar. Such a wrapper
    is detected because it contains the headline and most of the text, and the page is then parsed
    again with the wrapper's boilerplate hint ignored.
    """

    def __init__(self, source: str):
        self._wrappers: set[int] = set()
        self._read(source)
        self._wrappers = self._find_wrappers()
        if self._wrappers:
            self._read(source)
        self.zones = self._find_zones()

    def _read(self, source: str) -> None:
        self.tokens: list[Token] = []
        self._open, self._n_open = [_Element()], Counter()
        self._marks: list[range] = []
        self._headed: set[range] = set()
        self._last_headline, position = -1, 0
        for match in _MARKUP_PATTERN.finditer(source):
            if position < match.start():
                self._add_text(source[position : match.start()])
            position = match.end()
            if match["slash"]:
                self._close(match["name"].lower())
            elif match["name"]:
                self._start(match["name"].lower(), match["attributes"])
        self._add_text(source[position:])
        while len(self._open) > 1:
            self._close(self._open[1].name)

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        name = "a" if self._n_open["a"] else parent.block
        self.tokens.append(Token(name, _unescape(text), parent.is_furniture))

    def _start(self, name: str, attributes: str) -> None:
        block = self._open[-1].block
        if (block == "p" and name in BLOCK_TAGS and name != "br") or (
            block == name and name in _IMPLICITLY_CLOSED_TAGS
        ):
            self._close(block)
        parent = self._open[-1]
        is_boilerplate, is_article = _classify_element(name, attributes, parent.in_mark)
        is_boilerplate = is_boilerplate and len(self.tokens) not in self._wrappers
        is_boilerplate = is_boilerplate or (parent.is_furniture and name != "main")
        if name == "h1":
            self._last_headline = len(self.tokens)
        self.tokens.append(Token(name, None, is_boilerplate))
        if name not in _VOID_TAGS and (
            name in BLOCK_TAGS or not attributes.endswith((" /", '"/', "'/"))
        ):
            block = name if name in BLOCK_TAGS else parent.block
            start = len(self.tokens)
            in_article = is_article or parent.in_mark
            self._open.append(
                _Element(name, start, block, is_boilerplate, is_article, in_article)
            )
            self._n_open[name] += 1

    def _close(self, name: str) -> None:
        element = self._open[-1]
        while self._n_open[name]:
            element = self._open.pop()
            self._n_open[element.name] -= 1
            if element.is_mark and not element.is_furniture:
                self._marks.append(range(element.start, len(self.tokens)))
            if element.start <= self._last_headline:
                self._headed.add(range(element.start, len(self.tokens)))
            if element.name == name:
                break
        self.tokens.append(Token(name, None, element.is_furniture))

    def _find_wrappers(self) -> set[int]:
        """Return the token index of each page wrapper's opening tag."""
        opening_tags = ((span, self.tokens[span.start - 1]) for span in self._headed)
        candidates = [
            span
            for span, tag in opening_tags
            if tag.is_furniture and tag.name in _WRAPPER_TAGS
        ]
        if not candidates:
            return set()
        char_offsets = [
            0,
            *accumulate(len((token.text or "").strip()) for token in self.tokens),
        ]
        return {
            span.start - 1
            for span in candidates
            if 2 * (char_offsets[span.stop] - char_offsets[span.start])
            > char_offsets[-1]
        }

    def _find_zones(self) -> list[str]:
        """Select the marked article and return the zone of each token.

        The ``article`` element with the most non-link text is selected, falling back to ``main``.
        A candidate without a headline must contain at least a quarter of the page's text;
        otherwise it is treated as a teaser.
        """
        char_offsets = [0]
        for name, text, is_boilerplate in self.tokens:
            is_prose = text and not is_boilerplate and name != "a"
            char_offsets.append(
                char_offsets[-1] + (len(text.strip()) if is_prose else 0)
            )

        def count_chars(span: range) -> int:
            return char_offsets[span.stop] - char_offsets[span.start]

        def is_eligible(span: range) -> bool:
            return span in self._headed or 4 * count_chars(span) >= char_offsets[-1]

        def rank_key(span: range) -> tuple[bool, int]:
            return self.tokens[span.start - 1].name == "article", count_chars(span)

        article_span = max(filter(is_eligible, self._marks), key=rank_key, default=None)
        default_zone = UNMARKED if article_span is None else BESIDE
        zones = [
            FURNITURE if token.is_furniture else default_zone for token in self.tokens
        ]
        if article_span is not None:
            zones[article_span.start : article_span.stop] = [WITHIN] * len(article_span)
        return zones


def _classify_element(
    name: str, attributes: str, in_article: bool
) -> tuple[bool, bool]:
    """Return (is_boilerplate, is_article) for an element, based on its tag name and attributes."""
    is_boilerplate = name in _BOILERPLATE_TAGS or (name == "header" and not in_article)
    is_article = name in ("article", "main")
    if not attributes or name in ("html", "body", "main"):
        return is_boilerplate, is_article
    attrs = {
        key: "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    keywords = (
        set(re.findall("[a-z]+", _LAYOUT_NAME_PATTERN.sub("", labels)))
        & _BOILERPLATE_NAMES
    )
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    is_boilerplate = (
        is_boilerplate or is_hidden or keywords - ({"header"} if in_article else set())
    )
    is_article = (
        is_article
        or attrs.get("role") == "main"
        or attrs.get("itemprop") == "articlebody"
    )
    return bool(is_boilerplate), is_article


def _unescape(text: str) -> str:
    """Decode character references, truncating long numeric ones to avoid Python's int digit limit."""
    if "&#" in text:
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return html.unescape(text)
