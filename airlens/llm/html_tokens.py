"""Tokenize HTML into tags and text runs, each annotated with its location in the page."""

import re
from collections import Counter
from collections.abc import Container
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# Elements that start a new block of text.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that have no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open siblings it implicitly closes and the containers that limit its scope.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
# Elements, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form iframe label menu nav noscript object script "
    "select style svg template textarea title video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAME = re.compile(
    r"ads?|adsbygoogle|alert|announcement|aside|copyright|discussion|disqus|foot|gdpr|legal|login"
    r"|masthead|modal|pager|pagination|popup|promo|rail|recommended|related|repl(y|ies)|responses"
    r"|shar(e|ing)|side|signup|social|subscribe|toolbar|topbar|widget"
    r"|.*(advert|banner|breadcrumb|comment(?!ary)|consent|cookie|footer|menu|newsletter|notice).*"
    r"|.*(sidebar|sponsor).*|.*nav(bar|igation)?"
)
# Modifier classes that describe an element's context or topic, such as "has-sidebar".
_MODIFIER_NAME = re.compile(r"(?<![^\s_-])(?:has|with|no|tag|category)[-_]\S*")
# Headings that introduce a section of reader comments, related links or ads.
_BOILERPLATE_HEADING = re.compile(
    r"(\d+ |no |reader |user )?comments?( ?\(\d+\))?|\d+ (repl(y|ies)|responses?)"
    r"|(add|leave|post) a (comment|reply)|related (articles|links|posts|stories)"
    r"|you (may|might) also like|most (popular|read)|share this|advertisement|sponsored",
    re.IGNORECASE,
)
_SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
# A heading only classifies its container if it ends within this many tokens of the container's start.
_OPENING_TOKENS = 12
# Maximum number of re-parses, one per wrapper around the headline with a misleading class or id.
_MAX_WRAPPERS = 3
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Truncate to eight digits: that already exceeds any code point, and thousands would crash the parser.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_TAG_START = re.compile(r"<[A-Za-z/!]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class TokenLocation(NamedTuple):
    """The 1-based index of a token's outermost ``article``, and whether it is inside ``main``."""

    article: int = 0
    in_main: bool = False


class Token(NamedTuple):
    """A tag, such as ``<p>``, or a run of ``text`` whose ``feature`` is its enclosing element."""

    feature: str
    text: str
    breaks_block: bool
    place: TokenLocation


class _Element(NamedTuple):
    name: str
    text_feature: str
    place: TokenLocation
    # Tag of the element (this one or an ancestor) that marks it as boilerplate; empty if none.
    furniture: str
    first_token: int


def tokenize_html(html: str) -> list[Token]:
    """Return a page's tokens in order, collapsing each boilerplate element to one tag with no text.

    Class names and ids such as "content-sidebar-wrap" cause false positives. An element flagged
    only by its class or id is treated as a layout wrapper if removing it would drop the headline
    and most of the page's prose.
    """
    html = _DECIMAL_REFERENCE.sub(r"&#\1", html)
    truncated_tag = _TAG_START.search(html, html.rfind(">") + 1)
    html = html[: truncated_tag.start()] if truncated_tag else html
    wrappers = []
    strict = lenient = _HtmlTokenizer(html, wrappers)
    while lenient.around_headline and len(wrappers) < _MAX_WRAPPERS:
        wrappers.append(lenient.around_headline)
        lenient = _HtmlTokenizer(html, wrappers)
    use_lenient = wrappers and _count_prose_words(
        lenient.tokens
    ) > 4 * _count_prose_words(strict.tokens)
    return lenient.tokens if use_lenient else strict.tokens


def _count_prose_words(tokens: list[Token]) -> int:
    return sum(
        len(token.text.split()) for token in tokens if token.feature not in ("a", "h1")
    )


class _HtmlTokenizer(HTMLParser):
    """Tokenizes a page, skipping class/id checks for ``wrappers`` (1-based element numbers)."""

    def __init__(self, html: str, wrappers: Container[int]):
        super().__init__()
        self.tokens: list[Token] = []
        self._wrappers = wrappers
        self._open = [_Element("", "body", TokenLocation(), "", 0)]
        self._n_open = Counter()
        self._article_numbers = count(1)
        self._element_numbers = count(1)
        # The latest boilerplate element if flagged only by class/id, and the last such one with an h1.
        self._named = self._named_with_headline = 0
        self._shows_headline = False
        self.feed(html)
        self.close()

    @property
    def around_headline(self) -> int:
        """Number of the element whose class/id excludes the last h1; 0 if none or any h1 is kept."""
        return 0 if self._shows_headline else self._named_with_headline

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_implied(tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        role = attributes.get("role")
        location = parent.place
        boilerplate_tag = parent.furniture
        # Some sites wrap the whole page in a form, or in a layout element with a misleading class/id.
        if "main" in (tag, role):
            location = location._replace(in_main=True)
            boilerplate_tag = ""
        if "article" in (tag, role) and boilerplate_tag in ("", "form"):
            article_number = location.article or next(self._article_numbers)
            location = location._replace(article=article_number)
            boilerplate_tag = ""
        element_number = next(self._element_numbers)
        first_token = len(self.tokens)
        if boilerplate_tag in ("", "form") and self._starts_furniture(
            element_number, tag, attributes
        ):
            boilerplate_tag = tag
            self.tokens.append(
                Token("<furniture>", "", tag in _BLOCK_ELEMENTS, parent.place)
            )
        elif not boilerplate_tag:
            self.tokens.append(
                Token(f"<{tag}>", "", tag in _BLOCK_ELEMENTS, parent.place)
            )
        if tag == "h1":
            self._shows_headline |= not boilerplate_tag
            self._named_with_headline = self._named or self._named_with_headline
        if tag not in _VOID_ELEMENTS:
            in_link = "a" in (tag, parent.text_feature) and "h1" not in (
                tag,
                parent.text_feature,
            )
            feature = (
                "a"
                if in_link
                else tag if tag in _BLOCK_ELEMENTS else parent.text_feature
            )
            self._open.append(
                _Element(tag, feature, location, boilerplate_tag, first_token)
            )
            self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        while self._n_open[tag]:
            name, _, _, boilerplate_tag, _ = self._open.pop()
            self._n_open[name] -= 1
            if not boilerplate_tag:
                self.tokens.append(
                    Token(
                        f"<{name}>", "", name in _BLOCK_ELEMENTS, self._open[-1].place
                    )
                )
                if name in _SUBHEADINGS:
                    self._judge_box_by_heading()
            if name == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.furniture:
            self.tokens.append(Token(element.text_feature, data, False, element.place))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the standard parser fails on unknown section types."""
        return self.parse_bogus_comment(i, report)

    def _starts_furniture(
        self, element_number: int, tag: str, attributes: dict[str, str]
    ) -> bool:
        in_content = any(self._open[-1].place)
        if _is_boilerplate(tag, attributes, in_content):
            self._named = 0
            return True
        if element_number not in self._wrappers and _has_boilerplate_name(
            tag, attributes, in_content
        ):
            self._named = element_number
            return True
        return False

    def _judge_box_by_heading(self) -> None:
        """Mark the open container as boilerplate if its text so far is a heading like "3 comments"."""
        container = self._open[-1]
        if (
            container.name in ("div", "section")
            and len(self.tokens) - container.first_token <= _OPENING_TOKENS
        ):
            leading_tokens = self.tokens[container.first_token :]
            heading = " ".join("".join(token.text for token in leading_tokens).split())
            if _BOILERPLATE_HEADING.fullmatch(heading.rstrip(":")):
                self.tokens[container.first_token :] = [
                    leading_tokens[0]._replace(feature="<furniture>")
                ]
                self._open[-1], self._named = (
                    container._replace(furniture=container.name),
                    0,
                )

    def _end_implied(self, tag: str) -> None:
        if tag in _BLOCK_ELEMENTS and tag != "br":
            self.handle_endtag("p")
        if tag == "a":
            self.handle_endtag("a")
        siblings, containers = _IMPLIED_END_TAGS.get(tag, ((), ()))
        for element in (
            reversed(self._open) if any(map(self._n_open.get, siblings)) else ()
        ):
            if element.name in siblings:
                self.handle_endtag(element.name)
            if element.name in siblings or element.name in containers:
                break


def _is_boilerplate(tag: str, attributes: dict[str, str], in_content: bool) -> bool:
    if tag in _BOILERPLATE_ELEMENTS or (tag == "header" and not in_content):
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    return (
        attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )


def _has_boilerplate_name(
    tag: str, attributes: dict[str, str], in_content: bool
) -> bool:
    if not attributes or tag in ("html", "body", "main"):
        return False
    names = _MODIFIER_NAME.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    is_content = in_content or not words.isdisjoint(
        {"article", "entry", "post", "story"}
    )
    return any(map(_BOILERPLATE_NAME.fullmatch, words)) or (
        "header" in words and not is_content
    )
