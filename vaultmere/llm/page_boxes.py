"""Detect comments, teasers and ads from wrapper structure when the markup gives no hint.

Like the article itself, their text varies from page to page. Comments and teasers are recognized
as records: repeated elements that start with a name or a link. Ads are either embedded between
paragraphs or start with a label.
"""

from collections.abc import Iterator
from string import digits, punctuation

from vaultmere.llm.html_tokens import HEADING_TAGS, Hint
from vaultmere.llm.wrappers import Term

MAX_BYLINE_CHARS = 50
_MAX_INSET_CHARS = 200
_BOX_TAGS = frozenset(["div", "section", "article", "center"])
# Labels that introduce boilerplate boxes on English, French, German and Spanish pages.
_LABELS = frozenset(
    [
        *(
            "ad",
            "advert",
            "advertisement",
            "sponsored",
            "comment",
            "comments",
            "related articles",
        ),
        *("publicité", "commentaires", "anzeige", "werbung", "kommentare"),
        *("publicidad", "comentarios"),
    ]
)


def find_boxes(page: Term, blocks: list[str]) -> Iterator[Term]:
    """Yield the records, insets and labelled boxes of a page annotated with wrapper statistics."""
    for parent in page.walk():
        has_prose = any(
            term.tag and term.tag.name in ("h1", "p") for term in parent.body
        )
        for term in parent.body:
            if term.tag and term.tag.name in _BOX_TAGS:
                has_box_layout = _is_inset(term) if has_prose else _is_record(term)
                if (
                    has_box_layout or _is_labelled(term, blocks)
                ) and not contains_landmark(term):
                    yield term


def contains_landmark(element: Term) -> bool:
    """Return whether the element contains an `h1` or a tag marked as the main content."""
    tags = (term.tag for term in element.walk() if term.tag)
    return any(tag.hint == Hint.MAIN or tag.name == "h1" for tag in tags)


def _is_record(element: Term) -> bool:
    if not (element.repeats and (field := _first_of_several_fields(element))):
        return False
    parent, slot = field
    is_byline = slot.chars - slot.link_chars <= MAX_BYLINE_CHARS * slot.count
    return is_byline and parent.tag.name not in HEADING_TAGS


def _is_inset(element: Term) -> bool:
    if len(element.body) != 1:
        return False
    slot = element.body[0]
    return slot.link_chars > 0 and slot.chars <= _MAX_INSET_CHARS * slot.pages


def _is_labelled(element: Term, blocks: list[str]) -> bool:
    is_prose = any(
        term.tag and term.tag.name == "p" and term.repeats for term in element.body
    )
    if is_prose or not (field := _first_of_several_fields(element)):
        return False
    return (
        blocks[field[1].blocks[0]].strip(f"{digits}{punctuation} ").lower() in _LABELS
    )


def _first_of_several_fields(element: Term) -> tuple[Term, Term] | None:
    fields = _iter_fields(element)
    first = next(fields, None)
    second = next(fields, None)
    return second and first


def _iter_fields(element: Term) -> Iterator[tuple[Term, Term]]:
    """Yield `(parent, slot)` for each slot within an element, in document order."""
    for term in element.body:
        if term.tag:
            yield from _iter_fields(term)
        else:
            yield element, term
