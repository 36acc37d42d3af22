"""Wrapper induction: infer a union-free regular expression that matches all pages of a site.

See Crescenzi, Mecca and Merialdo, "RoadRunner: Towards Automatic Data Extraction from Large Web
Sites" (2001). The first page is the initial wrapper, and each subsequent page is aligned with it.
A text mismatch turns a constant into a slot. On a tag mismatch, recurring terms become a repeated
group and terms missing from one side become optional. Two wrappers are aligned the same way, so a
site's pages can be generalized across any number of tasks and the partial results merged.
"""

import json
from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from itertools import pairwise
from zlib import crc32

import xxhash

from vaultmere.llm.html_tokens import END, Hint, Tag, Text, Token

# A slot with more distinct texts than this stops tracking them and is treated as variable.
MAX_VARIANTS = 8

Loop = tuple[int, int]


@dataclass(slots=True)
class Term:
    """A wrapper tree node: an element with children in `body`, or a text slot if `tag` is None.

    `loops` holds the repeated groups of the body as inclusive (first, last) index ranges. `pages`
    is the number of pages containing the term and `count` its total occurrences. A text slot also
    stores the checksums of its distinct texts (`variants`), the checksums of the texts common to
    all its pages (`constants`), and its text block indices in the current page (`blocks`).
    """

    tag: Tag | None
    optional: bool = False
    pages: int = 1
    count: int = 1
    chars: int = 0
    link_chars: int = 0
    variants: frozenset[int] = frozenset()
    constants: frozenset[int] = frozenset()
    loops: list[Loop] = field(default_factory=list)
    body: list["Term"] = field(default_factory=list)
    blocks: list[int] = field(default_factory=list)

    @property
    def repeats(self) -> bool:
        """Whether the term occurs more than once on any page."""
        return self.count > self.pages

    def walk(self) -> Iterator["Term"]:
        """Yield this term and its descendants in breadth-first order."""
        queue = [self]
        for term in queue:
            yield term
            queue.extend(term.body)

    def __str__(self) -> str:
        parts = [f"({term})?" if term.optional else str(term) for term in self.body]
        for first, last in self.loops:
            parts[first] = f"({parts[first]}"
            parts[last] += ")+"
        if self.tag is None:
            return "#FIXED" if len(self.variants) == 1 else "#TEXT"
        name = ".".join(filter(None, self.tag[:2]))
        return f"<{name}>{''.join(parts)}</{self.tag.name}>"


def checksum(text: str) -> int:
    """Return the CRC32 checksum that a wrapper stores in place of the text."""
    return crc32(text.encode(errors="replace"))


def build_page_wrapper(tokens: Iterable[Token]) -> tuple[Term, list[str]]:
    """Build the wrapper for a single page and return it with the page's text blocks."""
    stack = [Term(Tag("html", "", Hint.NONE))]
    blocks = []
    checksums = []
    for token in tokens:
        if token is END:
            _merge_repeated_children(stack.pop())
        elif isinstance(token, Text):
            checksums.append(checksum(token.content))
            slot = Term(None, chars=len(token.content), link_chars=token.link_chars)
            slot.variants, slot.blocks = frozenset(checksums[-1:]), [len(blocks)]
            stack[-1].body.append(slot)
            blocks.append(token.content)
        else:
            stack.append(Term(token))
            stack[-2].body.append(stack[-1])
    root = stack[0]
    _merge_repeated_children(root)
    for term in root.walk():
        term.pages = 1
        term.constants = frozenset(checksums[i] for i in term.blocks)
    return root, blocks


def generalize(wrapper: Term, other: Term) -> Term:
    """Merge `other` into `wrapper` in place so it matches both. `other` must not be reused."""
    wrapper.optional |= other.optional
    wrapper.pages += other.pages
    wrapper.count += other.count
    if wrapper.tag is None:
        wrapper.chars += other.chars
        wrapper.link_chars += other.link_chars
        wrapper.blocks += other.blocks
        wrapper.constants &= other.constants
        if len(wrapper.variants) <= MAX_VARIANTS:
            wrapper.variants |= other.variants
        return wrapper

    body, left_indices, right_indices = [], [], []
    for left, right in align(wrapper.body, other.body):
        if left:
            left_indices.append(len(body))
        if right:
            right_indices.append(len(body))
        body.append(generalize(left, right) if left and right else left or right)
        body[-1].optional |= not (left and right)
    wrapper.body = body
    loops = [(left_indices[first], left_indices[last]) for first, last in wrapper.loops]
    loops += [
        (right_indices[first], right_indices[last]) for first, last in other.loops
    ]
    if len(body) > len(left_indices):
        loops = _merge_reordered_terms(wrapper, loops)
    if loops:
        _merge_overlapping_loops(wrapper, loops)
    return wrapper


def align(
    left: list[Term], right: list[Term]
) -> Iterable[tuple[Term | None, Term | None]]:
    """Align two term sequences in order, pairing unmatched terms with None.

    Terms are matched first on their tag and their first child's tag, then on their own tag alone.
    """
    if len(left) == len(right) and all(a.tag == b.tag for a, b in zip(left, right)):
        return zip(left, right)
    return _align_by_keys(left, right, [opening, lambda term: term.tag])


def opening(term: Term) -> Hashable:
    """Return the key that distinguishes a term from its siblings: its tag and first child's tag."""
    return term.tag, term.body[0].tag if term.body else None


def term_paths(wrapper: Term) -> Iterator[tuple[Term, int]]:
    """Yield each term with a hash of its tag path. Only terms with the same path are merged."""
    queue = [(wrapper, 0)]
    for term, path_hash in queue:
        yield term, path_hash
        for child in term.body:
            segment = "{} {} {:d}".format(*child.tag).encode() if child.tag else b""
            queue.append((child, xxhash.xxh64_intdigest(segment, path_hash) >> 1))


def prune(wrapper: Term, terms_to_drop: Iterable[Term]) -> Term:
    """Remove `terms_to_drop` in place. Pages that contain them are parsed individually."""
    dropped_ids = set(map(id, terms_to_drop))
    for term in wrapper.walk():
        kept_indices = [
            i for i, child in enumerate(term.body) if id(child) not in dropped_ids
        ]
        spans = (
            [new for new, old in enumerate(kept_indices) if a <= old <= b]
            for a, b in term.loops
        )
        term.loops = [(span[0], span[-1]) for span in spans if span]
        term.body = [term.body[i] for i in kept_indices]
    return wrapper


def prune_paths(wrapper: Term, path_hashes: set[int]) -> Term:
    """Remove terms by their `term_paths` hash, except first children, which `opening` relies on."""
    first_child_ids = {id(term.body[0]) for term in wrapper.walk() if term.body}
    matched = (
        term for term, path_hash in term_paths(wrapper) if path_hash in path_hashes
    )
    return prune(wrapper, (term for term in matched if id(term) not in first_child_ids))


def to_json(wrapper: Term) -> str:
    """Serialize a wrapper to compact JSON for storage in a table."""

    def encode_term(term: Term) -> list:
        stats = [term.optional, term.pages, term.count, term.chars, term.link_chars]
        checksums = [sorted(term.variants), sorted(term.constants)]
        return [
            term.tag,
            stats,
            checksums,
            term.loops,
            [encode_term(child) for child in term.body],
        ]

    return json.dumps(encode_term(wrapper), separators=(",", ":"))


def from_json(serialized: str) -> Term:
    """Deserialize a wrapper produced by `to_json`."""

    def decode_term(
        tag: list | None, stats: list, checksums: list, loops: list, body: list
    ) -> Term:
        parsed_tag = tag and Tag(tag[0], tag[1], Hint(tag[2]))
        children = [decode_term(*fields) for fields in body]
        return Term(
            parsed_tag,
            *stats,
            *map(frozenset, checksums),
            list(map(tuple, loops)),
            children,
        )

    return decode_term(*json.loads(serialized))


def _align_by_keys(
    left: list[Term], right: list[Term], key_fns: list[Callable[[Term], Hashable]]
) -> Iterator[tuple[Term | None, Term | None]]:
    if not (key_fns and left and right):
        yield from ((term, None) for term in left)
        yield from ((None, term) for term in right)
        return
    matcher = SequenceMatcher(
        None, [*map(key_fns[0], left)], [*map(key_fns[0], right)], autojunk=False
    )
    left_end = right_end = 0
    for left_start, right_start, size in matcher.get_matching_blocks():
        yield from _align_by_keys(
            left[left_end:left_start], right[right_end:right_start], key_fns[1:]
        )
        left_end = left_start + size
        right_end = right_start + size
        yield from zip(left[left_start:left_end], right[right_start:right_end])


def _merge_repeated_children(element: Term) -> None:
    """Merge children with the same `opening` key into one term inside a repeated group."""
    if len(element.body) < 2:
        return
    index_by_key: dict[Hashable, int] = {}
    body, indices = [], []
    for term in element.body:
        indices.append(index_by_key.setdefault(opening(term), len(body)))
        if indices[-1] == len(body):
            body.append(term)
        else:
            generalize(body[indices[-1]], term)
    element.body = body
    transitions = set(pairwise([*indices, len(body)]))
    for src, dst in transitions:
        for skipped in body[src + 1 : dst]:
            skipped.optional = True
    _merge_overlapping_loops(
        element, [(dst, src) for src, dst in transitions if dst <= src]
    )


def _merge_reordered_terms(element: Term, loops: list[Loop]) -> list[Loop]:
    """Merge terms whose order varies between pages into a repeated group of optional terms."""
    index_by_key: dict[Hashable, int] = {}
    body, new_indices, new_loops = [], [], []
    for term in element.body:
        first = index_by_key.setdefault(opening(term), len(body))
        if first == len(body):
            body.append(term)
        else:
            generalize(body[first], term)
            new_loops.append((first, len(body) - 1))
            for member in body[first:]:
                member.optional = True
        new_indices.append(len(body) - 1)
    element.body = body
    return [
        *new_loops,
        *((new_indices[first], new_indices[last]) for first, last in loops),
    ]


def _merge_overlapping_loops(element: Term, loops: list[Loop]) -> None:
    """Merge overlapping repeated groups, marking terms outside their intersection as optional."""
    merged: list[list[int]] = []
    for first, last in sorted(loops):
        if not merged or first > merged[-1][1]:
            merged.append([first, last, first, last])
        start, end, _, common_last = merged[-1]
        merged[-1] = [start, max(end, last), first, min(common_last, last)]
    for first, last, common_first, common_last in merged:
        for i in range(first, last + 1):
            element.body[i].optional |= not common_first <= i <= common_last
    element.loops = [(first, last) for first, last, _, _ in merged]
