"""Main content extraction from a web page using its site's wrapper.

The page is aligned with the wrapper, which provides site-wide statistics for each text slot. Slots
that contain links, or the same few texts on every page, are treated as template content. The
article is the element containing the most remaining text. Markup hints such as `nav` or
`class="comments"` are also used, and are the only signal for a site with a single page.
"""

from collections.abc import Iterator

from vaultmere.llm.html_tokens import FLOW_TAGS, HEADING_TAGS, Hint, tokenize
from vaultmere.llm.page_boxes import MAX_BYLINE_CHARS, find_boxes, contains_landmark
from vaultmere.llm.wrappers import (
    MAX_VARIANTS,
    Term,
    align,
    checksum,
    opening,
    build_page_wrapper,
)

_MAX_LINK_SHARE = 0.6
# A slot is template content if it has at least this many pages per distinct text.
_PAGES_PER_VARIANT = 2
# Text in a variable slot is template content if it is on every page, given at least this many.
_MIN_PAGES_OF_CONSTANT = 5
# If less than this fraction of a site's text varies, its pages are duplicates of one article.
_MIN_VARIABLE_SHARE = 0.2
# Score multiplier for an element that contains the headline or is marked as content.
_CONTENT_BONUS = 4

Path = tuple[Term, ...]


def extract_article_text(html: str, wrapper: Term | None) -> str:
    """Return the article's text blocks in document order, one per line."""
    page, blocks = build_page_wrapper(tokenize(html))
    if wrapper:
        _copy_wrapper_stats(page, wrapper)
    return "\n".join(
        blocks[i] for i in sorted(_ArticleExtractor(page, blocks).article_blocks())
    )


def _copy_wrapper_stats(term: Term, site_term: Term) -> None:
    term.pages, term.count = site_term.pages, site_term.count
    term.chars, term.link_chars = site_term.chars, site_term.link_chars
    term.variants, term.constants = site_term.variants, site_term.constants
    # Within a repeated group, a page may have the wrapper's terms in any order.
    by_opening = {opening(site_child): site_child for site_child in site_term.body}
    for aligned, page_child in align(site_term.body, term.body):
        if page_child and (site_child := by_opening.get(opening(page_child), aligned)):
            _copy_wrapper_stats(page_child, site_child)


class _ArticleExtractor:
    def __init__(self, page: Term, blocks: list[str]):
        self._blocks = blocks
        self._paths = list(_paths_to_slots((page,)))
        self._furniture = self._find_furniture(page)
        prose = [path for path in self._paths if self._is_prose(path)]
        non_template = [path for path in prose if not _is_template(path)]
        self._has_template = _avg_non_link_chars(
            non_template
        ) >= _MIN_VARIABLE_SHARE * _avg_non_link_chars(prose)
        content = non_template if self._has_template else prose
        box_ids = set(map(id, find_boxes(page, blocks)))
        outside_boxes = [path for path in content if box_ids.isdisjoint(map(id, path))]
        # If a page has no other body text (e.g. a forum thread), its records are the content.
        self._content = (
            outside_boxes if any(map(_is_body_text, outside_boxes)) else content
        )

    def article_blocks(self) -> set[int]:
        if not self._content:
            return set()
        article = self._article()
        selected = {
            i
            for path in self._content
            if _path_contains(path, article)
            for i in self._own_blocks(path[-1])
        }
        # The article's own headings may be links.
        for *ancestors, heading, slot in self._paths:
            if (
                ancestors[-1:]
                and ancestors[-1] is article
                and heading.tag.name in HEADING_TAGS
            ):
                if id(heading) not in self._furniture and not _is_template((slot,)):
                    selected.update(self._own_blocks(slot))
        first_block = min(selected, default=0)
        headline = self._headline(article, first_block)
        return (
            selected
            | headline
            | self._lead(max(headline, default=first_block), first_block)
        )

    def _find_furniture(self, page: Term) -> set[int]:
        """Return the ids of boilerplate elements.

        A container of the main content is exempt, even if it is a form or is named as boilerplate.
        """
        boilerplate_ids = set()
        half_page_chars = _avg_non_link_chars(self._paths) / 2
        for term in page.walk():
            if term.tag and term.tag.hint in (Hint.HIDDEN, Hint.FURNITURE):
                wraps_content = (
                    term.tag.hint == Hint.FURNITURE
                    and term.tag.name not in ("header", "nav", "footer", "aside")
                    and contains_landmark(term)
                    and _avg_non_link_chars(
                        [path for path in self._paths if _path_contains(path, term)]
                    )
                    > half_page_chars
                )
                if not wraps_content:
                    boilerplate_ids.add(id(term))
        return boilerplate_ids

    def _is_prose(self, path: Path) -> bool:
        is_link_dense = path[-1].link_chars > _MAX_LINK_SHARE * path[-1].chars
        return not is_link_dense and self._furniture.isdisjoint(map(id, path))

    def _article(self) -> Term:
        """Return the element with the most direct paragraph text, or its marked article ancestor."""
        scores: dict[int, float] = {}
        containers: dict[int, Path] = {}
        for path in self._content:
            container = _container_path(path)
            # Penalize text that is spread across many repeated containers, such as comments.
            penalty = (container[-1].pages * container[-1].count) ** 0.5
            has_content_hint = any(
                term.tag.hint in (Hint.MAIN, Hint.ARTICLE) for term in container
            )
            nearby_tags = (
                term.tag for element in container[-2:] for term in element.body
            )
            has_headline = any(tag and tag.name == "h1" for tag in nearby_tags)
            score = _avg_non_link_chars([path]) * container[-1].pages / penalty
            score *= _CONTENT_BONUS ** (has_content_hint + has_headline)
            scores[id(container[-1])] = scores.get(id(container[-1]), 0.0) + score
            containers[id(container[-1])] = container
        best = containers[max(scores, key=scores.__getitem__)]
        articles = [term for term in best if term.tag.hint == Hint.ARTICLE]
        return (
            articles[0]
            if articles
            else next(term for term in best[::-1] if not term.repeats)
        )

    def _own_blocks(self, slot: Term) -> list[int]:
        if not (
            self._has_template
            and slot.constants
            and slot.pages >= _MIN_PAGES_OF_CONSTANT
        ):
            return slot.blocks
        constant_blocks = {
            i for i in slot.blocks if checksum(self._blocks[i]) in slot.constants
        }
        is_minor = (
            2 * sum(len(self._blocks[i]) for i in constant_blocks)
            < slot.chars / slot.pages
        )
        return [i for i in slot.blocks if not (is_minor and i in constant_blocks)]

    def _headline(self, article: Term, first_block: int) -> set[int]:
        """Return the article's `h1` blocks, even in links or a header, else the preceding `h1`."""
        headlines = [path for path in self._paths if path[-2].tag.name == "h1"]
        in_article = {
            i
            for path in headlines
            if _path_contains(path, article)
            for i in path[-1].blocks
        }
        preceding = [
            i
            for path in headlines
            if self._furniture.isdisjoint(map(id, path)) and not _is_template(path)
            for i in path[-1].blocks
            if i < first_block
        ]
        return in_article or set(sorted(preceding)[-1:])

    def _lead(self, headline_block: int, first_block: int) -> set[int]:
        """Return the lead paragraphs between the headline and the article body."""
        slots = (
            p[-1] for p in self._content if p[-2].tag.name == "p" and _is_body_text(p)
        )
        block_indices = (i for slot in slots for i in self._own_blocks(slot))
        return {i for i in block_indices if headline_block < i < first_block}


def _paths_to_slots(path: Path) -> Iterator[Path]:
    for term in path[-1].body:
        if term.tag is None:
            yield *path, term
        else:
            yield from _paths_to_slots((*path, term))


def _path_contains(path: Path, term: Term) -> bool:
    return any(node is term for node in path)


def _container_path(path: Path) -> Path:
    """Return the path to the innermost layout element that contains a slot."""
    while path[-1].tag is None or path[-1].tag.name in FLOW_TAGS:
        path = path[:-1]
    return path


def _avg_non_link_chars(paths: list[Path]) -> float:
    """Return the average number of non-link characters per page, summed over the slots."""
    return sum(
        (path[-1].chars - path[-1].link_chars) / path[-1].pages for path in paths
    )


def _is_template(path: Path) -> bool:
    n_variants = len(path[-1].variants)
    return (
        n_variants <= MAX_VARIANTS and path[-1].pages >= _PAGES_PER_VARIANT * n_variants
    )


def _is_body_text(path: Path) -> bool:
    is_long = path[-1].chars > MAX_BYLINE_CHARS * path[-1].pages
    return is_long and path[-2].tag.name not in HEADING_TAGS
