"""A lenient, linear-time tokenizer that splits HTML into tags and text."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Page zones inferred from the markup. Boilerplate is INSET inside the article and CLUTTER
# elsewhere. Other non-article tokens are OUTSIDE on pages with article markup, otherwise UNMARKED.
ARTICLE = "article"
INSET = "inset"
CLUTTER = "clutter"
OUTSIDE = "outside"
UNMARKED = "unmarked"

# Text token kinds. All other tokens use their tag name as the kind.
WORD, LINK_WORD = "#word", "#link"

# HTML elements grouped by parsing and layout behaviour.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TAGS = "script style title textarea noscript iframe noembed noframes".split()
_OPTIONAL_END_TAGS = frozenset("a li dt dd td th tr option".split())

# Elements, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies footer masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sidebar social sponsor sponsored "
    "subscribe".split()
)
# Class prefixes that describe page state rather than boilerplate, as in "has-sidebar".
_STATE_NAMES = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_ENDS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for name in _RAW_TAGS
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Token(NamedTuple):
    kind: str
    zone: str
    text: str = ""

    @property
    def is_text(self) -> bool:
        return self.kind in (WORD, LINK_WORD)

    @property
    def is_furniture(self) -> bool:
        return self.zone in (INSET, CLUTTER)


def _decode_entities(text: str) -> str:
    """Decode HTML character references, truncating overlong numeric references first."""
    return html.unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_events(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield ``("text", "", text)``, ``("open", name, attributes)`` and ``("close", name, "")``."""
    position = 0
    while match := _MARKUP.search(page, position):
        if match.start() > position:
            yield "text", "", page[position : match.start()]
        position = match.end()
        closing, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if name not in _RAW_ENDS:
            yield ("close", name, "") if closing else ("open", name, attributes)
        elif not closing and not attributes.endswith("/"):
            end_match = _RAW_ENDS[name].search(page, position)
            position = end_match.end() if end_match else len(page)
    if position < len(page):
        yield "text", "", page[position:]


def _classify_zone(name: str, attributes: str, parent_zone: str) -> str:
    if name in ("html", "body"):
        return parent_zone
    boilerplate_zone = INSET if parent_zone in (ARTICLE, INSET) else CLUTTER
    attrs = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        return boilerplate_zone
    if "main" in (name, attrs.get("role")) or attrs.get("itemprop") == "articlebody":
        return ARTICLE
    labels = f"{attrs.get('class', '')} {attrs.get('id', '')}".replace("_", "-").split()
    label_parts = (label.split("-") for label in labels)
    words = {
        word for parts in label_parts if parts[0] not in _STATE_NAMES for word in parts
    }
    if (
        name in _BOILERPLATE_TAGS
        or attrs.get("role") in _BOILERPLATE_ROLES
        or words & _BOILERPLATE_NAMES
    ):
        return boilerplate_zone
    if parent_zone != OUTSIDE:
        return parent_zone
    if name == "header" or "header" in words:
        return boilerplate_zone
    return ARTICLE if name == "article" else OUTSIDE


class _OpenElementStack:
    """Stack of currently open elements. Closing an element also closes its descendants."""

    def __init__(self):
        self._stack = [("", OUTSIDE)]
        self.counts = Counter()

    @property
    def zone(self) -> str:
        return self._stack[-1][1]

    def open(self, name: str, attributes: str) -> str:
        if name not in INLINE_TAGS and name not in ("br", "button", "select", "svg"):
            self.close("p")
        if name in _OPTIONAL_END_TAGS and self._stack[-1][0] == name:
            self.close(name)
        zone = _classify_zone(name, attributes, self.zone)
        if name not in _VOID_TAGS and not (name == "svg" and attributes.endswith("/")):
            self._stack.append((name, zone))
            self.counts[name] += 1
        return zone

    def close(self, name: str) -> str:
        closed_tag, zone = None, self.zone
        while self.counts[name] and closed_tag != name:
            closed_tag, zone = self._stack.pop()
            self.counts[closed_tag] -= 1
        return zone


def tokenize(page: str) -> list[Token]:
    """Return tags and decoded text in order, skipping comments, scripts, styles and the title."""
    elements, tokens = _OpenElementStack(), []
    for event, name, content in _parse_events(page):
        if event == "text":
            kind = LINK_WORD if elements.counts["a"] else WORD
            tokens.append(Token(kind, elements.zone, _decode_entities(content)))
        elif event == "open":
            tokens.append(Token(name, elements.open(name, content)))
        else:
            tokens.append(Token(name, elements.close(name)))
    return (
        tokens if any(token.zone == ARTICLE for token in tokens) else unmarked(tokens)
    )


def unmarked(tokens: list[Token]) -> list[Token]:
    """Return the tokens with every non-boilerplate zone replaced by ``UNMARKED``."""
    return [
        token if token.is_furniture else token._replace(zone=UNMARKED)
        for token in tokens
    ]


def iter_text_blocks(tokens: list[Token]) -> Iterator[tuple[range, str]]:
    """Yield the token range and normalised text of each block with non-boilerplate text."""
    start, parts = 0, []
    for index, token in enumerate([*tokens, Token("p", OUTSIDE)]):
        if token.is_text:
            if not token.is_furniture:
                parts.append(token.text)
        elif token.kind not in INLINE_TAGS:
            if parts and (text := " ".join("".join(parts).split())):
                yield range(start, index), text
            start, parts = index + 1, []
