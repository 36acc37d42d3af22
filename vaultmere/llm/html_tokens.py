"""HTML tokenizer that produces a balanced stream of block tags and the text between them.

Inline markup is flattened to text, scripts and styles are dropped, and omitted optional end tags
are inserted.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that contain body text, as opposed to layout containers.
FLOW_TAGS = HEADING_TAGS.union(
    "p ul ol li dl dt dd blockquote pre figure figcaption".split()
)
_HEADINGS_AND_PARAGRAPHS = HEADING_TAGS | {"p"}
_BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
_BLOCK_TAGS = (FLOW_TAGS | _BOILERPLATE_TAGS).union(
    "div section article main address center details summary fieldset hgroup".split(),
    "table caption thead tbody tfoot tr td th".split(),
)
_BREAK_TAGS = frozenset("br hr html head body".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_CONTROL_TAGS = frozenset("button select label svg".split())
# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words in a class, id or role that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe toolbar widget
    """.split())
# Beyond this depth, an element nested in one with the same name and hint emits no tokens, which
# bounds recursion depth. It still splits text blocks, and suppresses hidden or boilerplate text.
_MAX_DEPTH = 100

_ATTRIBUTES = r"""(?:[^>=]++|=\s*"[^"]*+"|=\s*'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|template|iframe)(?=[\s/>]){_ATTRIBUTES}(?<!/)>
        .*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# A modifier class such as "has-sidebar" describes an element's context, not the element itself.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_A-Z]\S*")


class Hint(IntEnum):
    """An element's role, inferred from its tag name and attributes."""

    NONE = 0
    HIDDEN = 1
    FURNITURE = 2
    MAIN = 3
    ARTICLE = 4


class Tag(NamedTuple):
    """A start tag, reduced to the properties likely to be stable across a site's pages."""

    name: str
    style: str
    hint: Hint


class Text(NamedTuple):
    """A text block with character references decoded and whitespace collapsed."""

    content: str
    link_chars: int


END = None
Token = Tag | Text | None


def tokenize(html: str) -> Iterator[Token]:
    """Yield a page's start tags, text blocks and `END`s. Every start tag has a matching `END`."""
    parts = _MARKUP.split(html)
    elements = _OpenElements()
    run = _TextRun(parts[0])
    open_tags = elements.names
    for slash, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        name = name and name.lower()
        if name in _BLOCK_TAGS or name in _BREAK_TAGS:
            if block := run.finish():
                yield block
            if slash and name in elements:
                run.in_link = False
                while open_tags[-1] != name:
                    yield from elements.close()
                yield from elements.close()
            elif not slash and name in _BLOCK_TAGS:
                while open_tags and (
                    open_tags[-1] in _HEADINGS_AND_PARAGRAPHS
                    or open_tags[-1] in _IMPLIED_END_TAGS.get(name, ())
                ):
                    yield from elements.close()
                yield from elements.open(_parse_tag(name, attributes))
        elif name:
            run.meet_inline(name, attributes, bool(slash))
        if text and not elements.muting:
            run.add(text)
    if block := run.finish():
        yield block
    while open_tags:
        yield from elements.close()


class _OpenElements:
    """Stack of all open elements, at any depth. `open` and `close` return the tokens to emit."""

    def __init__(self):
        self.names: list[str] = []
        self.muting = 0
        self._counts: dict[str, int] = defaultdict(int)
        self._deep_hints: list[Hint] = []
        self._deep_counts: dict[tuple[str, Hint], int] = defaultdict(int)

    def __contains__(self, name: str) -> bool:
        return self._counts[name] > 0

    def open(self, tag: Tag) -> tuple[Token, ...]:
        self.names.append(tag.name)
        self._counts[tag.name] += 1
        if len(self.names) > _MAX_DEPTH:
            self._deep_hints.append(tag.hint)
            self._deep_counts[tag.name, tag.hint] += 1
            if self._deep_counts[tag.name, tag.hint] > 1:
                self.muting += tag.hint in (Hint.HIDDEN, Hint.FURNITURE)
                return ()
        return (tag,)

    def close(self) -> tuple[Token, ...]:
        name = self.names.pop()
        self._counts[name] -= 1
        if self._deep_hints:
            hint = self._deep_hints.pop()
            self._deep_counts[name, hint] -= 1
            if self._deep_counts[name, hint]:
                self.muting -= hint in (Hint.HIDDEN, Hint.FURNITURE)
                return ()
        return (END,)


class _TextRun:
    """Buffer for the text since the last block tag."""

    def __init__(self, text: str):
        self.in_link = False
        self._pieces = [unescape(text)]
        self._link_chars = 0
        self._muting: list[str] = []

    def add(self, text: str) -> None:
        if not self._muting:
            self._pieces.append(unescape(text))
            self._link_chars += len(text) if self.in_link else 0

    def meet_inline(self, name: str, attributes: str, is_end_tag: bool) -> None:
        if name == "a":
            self.in_link = not is_end_tag and "href" in attributes.lower()
        if is_end_tag:
            if name in self._muting[-1:]:
                self._muting.pop()
        elif name in _VOID_TAGS or attributes.endswith("/"):
            pass
        elif self._muting:
            self._muting += [name] * (name == self._muting[-1])
        elif name in _CONTROL_TAGS or _parse_tag(name, attributes).hint in (
            Hint.HIDDEN,
            Hint.FURNITURE,
        ):
            self._muting.append(name)

    def finish(self) -> Text | None:
        self._muting.clear()
        if not self._pieces:
            return None
        content = " ".join("".join(self._pieces).split())
        link_chars = self._link_chars
        self._pieces, self._link_chars = [], 0
        return Text(content, min(link_chars, len(content))) if content else None


@lru_cache(maxsize=4096)
def _parse_tag(name: str, attributes: str) -> Tag:
    attrs = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    # Ignore heading and paragraph ids, which are usually slugs of their own text.
    element_id = "" if name in _HEADINGS_AND_PARAGRAPHS else attrs.get("id", "")
    names = f"{attrs.get('class', '')} {element_id} {attrs.get('role', '')}".split()
    words = {
        word.lower() for word in _WORD.findall(_MODIFIER_CLASS.sub("", " ".join(names)))
    }
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        hint = Hint.HIDDEN
    elif name in _BOILERPLATE_TAGS or not words.isdisjoint(_BOILERPLATE_WORDS):
        hint = Hint.FURNITURE
    elif (
        "article" in (name, attrs.get("role")) or attrs.get("itemprop") == "articleBody"
    ):
        hint = Hint.ARTICLE
    else:
        hint = Hint.MAIN if "main" in (name, attrs.get("role")) else Hint.NONE
    return Tag(name, "-".join(_WORD.findall(names[0]))[:40] if names else "", hint)
