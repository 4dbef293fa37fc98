"""Union-free regular expressions over page tokens, based on RoadRunner (Crescenzi, Mecca and Merialdo, 2001).

A wrapper is initialised from one page and generalised by aligning it with the next. A text mismatch produces a
variable slot. A tag mismatch first triggers a search for a tandem repeat (the same run of elements twice in a
row), which becomes a repeated group; any terms that remain unmatched become optional.

Terms nest to any depth. Functions that recurse over them call each other directly, never through ``map``, a
generator or ``json``, which would exhaust the C stack; :func:`ensure_recursion_limit` allows enough Python frames.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import groupby
from typing import NamedTuple

# Semantic roles of elements, inferred from the markup.
PLAIN, PROSE, TITLE, ARTICLE, MAIN, FURNITURE = range(6)

MAX_TANDEM_REPEAT_LENGTH = 4
# Minimum number of siblings, or of similar siblings with child elements, to detect a list from a single page.
SIBLINGS_OF_A_LIST, RECORDS_OF_A_LIST = 40, 6
# Stack frames reserved for callers and for each nesting level, where collapsing a list takes log2(length) frames.
_BASE_FRAMES, _FRAMES_PER_LEVEL = 500, 48


class Label(NamedTuple):
    """An element's tag, the first name from its class or id, and its role."""

    tag: str
    name: str
    role: int


TEXT, GROUP = Label("#text", "", PROSE), Label("#group", "", PLAIN)


class Term(NamedTuple):
    """An element, a repeated ``GROUP`` of its children, or a ``TEXT`` slot, observed in ``pages`` pages.

    A slot accumulates total and link character counts, and keeps its text's ``checksum`` unless the text varies.
    ``blocks`` holds the indices of the current page's text blocks in the slot.
    """

    label: Label
    children: tuple[Term, ...]
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    checksum: int | None = None
    blocks: tuple[int, ...] = ()
    optional: bool = False

    def pattern(self) -> str:
        """Render the term in regex notation, with ``TEXT`` for variable slots and ``FIXED`` for constant ones."""
        inner = "".join([child.pattern() for child in self.children])
        suffix = "?" * self.optional
        if self.label == GROUP:
            return f"({inner}){'*' if self.optional else '+'}"
        if self.label == TEXT:
            return ("TEXT" if self.checksum is None else "FIXED") + suffix
        element = f"<{self.label.tag}>{inner}</{self.label.tag}>"
        return f"({element})?" if self.optional else element

    def terms(self) -> Iterator[Term]:
        """Yield this term and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += term.children[::-1]


def ensure_recursion_limit(depth: int) -> None:
    """Raise Python's recursion limit if needed to handle terms nested ``depth`` levels deep."""
    if (frames := _BASE_FRAMES + _FRAMES_PER_LEVEL * depth) > sys.getrecursionlimit():
        sys.setrecursionlimit(frames)


def build_element(label: Label, children: Sequence[Term]) -> Term:
    """Build an element of a single page, collapsing repeated paragraphs and list items into groups up front."""
    if len(children) > 1:
        counts = Counter(map(_lookahead_key, children))
        is_list = len(children) >= SIBLINGS_OF_A_LIST
        repeating_keys = {
            key
            for key, count in counts.items()
            if count > 1 and (is_list or key[0].role == PROSE)
        }
        repeating_keys |= {
            key
            for key, count in counts.items()
            if count >= RECORDS_OF_A_LIST and key[1] != TEXT
        }
        children = _collapse_repeats(children, repeating_keys)
    return Term(label, tuple(children))


def align(first: Term, second: Term, same_pages: bool = False) -> Term:
    """Merge two terms into one that matches what either does. Set ``same_pages`` if both come from the same pages."""
    align_children = _align_members if first.label == GROUP else _align_sequences
    return Term(
        first.label,
        (
            align_children(first.children, second.children, same_pages)
            if first.label != TEXT
            else ()
        ),
        max(first.pages, second.pages) if same_pages else first.pages + second.pages,
        first.chars + second.chars,
        first.link_chars + second.link_chars,
        first.checksum if first.checksum == second.checksum else None,
        first.blocks + second.blocks,
        first.optional or second.optional,
    )


def _align_sequences(
    first: Sequence[Term], second: Sequence[Term], same_pages: bool
) -> tuple[Term, ...]:
    if [term.label for term in first] == [term.label for term in second]:
        return tuple(
            [align(left, right, same_pages) for left, right in zip(first, second)]
        )
    repeating_keys = _find_repeating_keys(first, second)
    pairs = _pair_by_keys(
        _collapse_repeats(first, repeating_keys),
        _collapse_repeats(second, repeating_keys),
        [_lookahead_key, lambda term: term.label],
    )
    return _align_or_mark_optional(_pair_reordered_branches(pairs), same_pages)


def _align_members(
    first: Sequence[Term], second: Sequence[Term], same_pages: bool
) -> tuple[Term, ...]:
    """Align the members of two groups. Order is ignored because groups repeat."""
    index_by_key = {_lookahead_key(term): idx for idx, term in enumerate(second)}
    matched = [index_by_key.pop(_lookahead_key(term), None) for term in first]
    pairs = [
        (term, None if idx is None else second[idx])
        for term, idx in zip(first, matched)
    ]
    unmatched = sorted(set(range(len(second))) - set(matched))
    return _align_or_mark_optional(
        pairs + [(None, second[idx]) for idx in unmatched], same_pages
    )


def _align_or_mark_optional(
    pairs: Iterable[tuple[Term | None, Term | None]], same_pages: bool
) -> tuple[Term, ...]:
    return tuple(
        [
            align(a, b, same_pages) if a and b else (a or b)._replace(optional=True)
            for a, b in pairs
        ]
    )


def _lookahead_key(term: Term) -> tuple[Label, Label | None]:
    """Return the label plus one token of lookahead, to distinguish unnamed containers."""
    if term.label.role == PROSE or not term.children:
        return term.label, None
    first = term.children[0]
    return (
        term.label,
        (first.children[0] if first.label == GROUP and first.children else first).label,
    )


def _find_repeating_keys(
    first: Sequence[Term], second: Sequence[Term]
) -> set[Hashable]:
    """Return the lookahead keys in existing groups, or in tandem repeats whose counts differ between the sides."""
    repeating_keys = {
        _lookahead_key(member)
        for term in (*first, *second)
        if term.label == GROUP
        for member in term.children
    }
    sides = [[_lookahead_key(term) for term in side] for side in (first, second)]
    first_counts, second_counts = map(Counter, sides)
    for keys in (side for side in sides if len(set(side)) < len(side)):
        for length in range(1, MAX_TANDEM_REPEAT_LENGTH + 1):
            for start in range(len(keys) - 2 * length + 1):
                unit = keys[start : start + length]
                if unit == keys[start + length : start + 2 * length]:
                    repeating_keys.update(
                        unit
                        if any(first_counts[key] != second_counts[key] for key in unit)
                        else ()
                    )
    return repeating_keys


def _collapse_repeats(
    terms: Sequence[Term], repeating_keys: set[Hashable]
) -> list[Term]:
    """Collapse each run of repeating terms into a group with one member per key, marking rarer members optional."""
    collapsed = []
    for is_repeating, run in groupby(
        terms,
        lambda term: term.label == GROUP or _lookahead_key(term) in repeating_keys,
    ):
        run = list(run)
        if not is_repeating or len(run) == 1 and run[0].label == GROUP:
            collapsed += run
            continue
        by_key: dict[Hashable, list[Term]] = {}
        for member in (
            member
            for term in run
            for member in (term.children if term.label == GROUP else [term])
        ):
            by_key.setdefault(_lookahead_key(member), []).append(member)
        max_count = max(map(len, by_key.values()), default=0)
        members = [_align_all(bucket) for bucket in by_key.values()]
        members = [
            m._replace(optional=True) if len(bucket) < max_count else m
            for m, bucket in zip(members, by_key.values())
        ]
        pages = max(term.pages for term in run)
        optional = all(term.optional for term in run)
        collapsed.append(Term(GROUP, tuple(members), pages, optional=optional))
    return collapsed


def _align_all(occurrences: Sequence[Term]) -> Term:
    mid = len(occurrences) // 2
    return (
        align(_align_all(occurrences[:mid]), _align_all(occurrences[mid:]), True)
        if mid
        else occurrences[0]
    )


def _pair_by_keys(
    first: Sequence[Term],
    second: Sequence[Term],
    key_funcs: Sequence[Callable[[Term], Hashable]],
) -> Iterator[tuple[Term | None, Term | None]]:
    """Pair two sequences in order by the first key function, falling back to the next for unmatched spans."""
    if not (first and second and key_funcs):
        yield from [(term, None) for term in first] + [(None, term) for term in second]
        return
    first_keys = list(map(key_funcs[0], first))
    second_keys = list(map(key_funcs[0], second))
    if first_keys == second_keys:
        yield from zip(first, second)
        return
    for opcode, start, stop, other_start, other_stop in SequenceMatcher(
        None, first_keys, second_keys
    ).get_opcodes():
        left = first[start:stop]
        right = second[other_start:other_stop]
        yield from (
            zip(left, right)
            if opcode == "equal"
            else _pair_by_keys(left, right, key_funcs[1:])
        )


def _pair_reordered_branches(
    pairs: Iterable[tuple[Term | None, Term | None]],
) -> list[tuple[Term | None, Term | None]]:
    """Pair unmatched branches that occur on both sides, in a different order, between two required terms.

    Mutually exclusive layouts are stored in first-seen order. Leaving them unpaired would split their counts.
    """
    merged: list[tuple[Term | None, Term | None]] = []
    unmatched: dict[Hashable, list[int]] = {}
    for left, right in pairs:
        if left and right:
            if not (left.optional or right.optional):
                unmatched.clear()
        elif key := _branch_key(left or right):
            if indices := unmatched.get((key, not left)):
                idx = indices.pop(0)
                merged[idx] = left or merged[idx][0], right or merged[idx][1]
                continue
            unmatched.setdefault((key, not right), []).append(len(merged))
        merged.append((left, right))
    return merged


def _branch_key(term: Term) -> Hashable | None:
    """Return a position-independent key for a branch. Bare text and paragraphs have none and match by position."""
    if term.label.name:
        return term.label
    label, inner = _lookahead_key(term)
    return (
        (label, inner)
        if inner not in (None, TEXT) and (label != GROUP or inner.name)
        else None
    )


class WrapperIndex:
    """An index of a wrapper's named branches, so matching a page avoids traversing every other page's branches."""

    def __init__(self, term: Term) -> None:
        self.term = term
        self.places: dict[Label | None, list[int]] = {}
        self.below: dict[int, WrapperIndex] = {}
        for idx, child in enumerate(term.children):
            self.places.setdefault(
                child.label if child.label.name else None, []
            ).append(idx)

    def for_page(self, page: Term) -> Term:
        """Prune the wrapper, replacing each run of named branches absent from the page with one empty element."""
        return self._reached({None, *(term.label for term in page.terms())})

    def _reached(self, labels: set[Label | None]) -> Term:
        matched = {
            idx for label in self.places.keys() & labels for idx in self.places[label]
        }
        children = []
        for idx in sorted(
            {0, *matched, *(idx + 1 for idx in matched)} - {len(self.term.children)}
        ):
            child = self.term.children[idx]
            if idx in matched and idx not in self.below:
                self.below[idx] = WrapperIndex(child)
            children.append(
                self.below[idx]._reached(labels)
                if idx in matched
                else child._replace(children=())
            )
        return self.term._replace(children=tuple(children))


def get_shape(term: Term) -> tuple:
    """Return a term's structure without counts or texts. Aligning same-shaped terms only aggregates those values."""
    return tuple(
        [(node.label, node.optional, len(node.children)) for node in term.terms()]
    )


def to_json(term: Term) -> str:
    """Serialise a wrapper as a flat JSON list of terms with their child counts, omitting page-specific blocks."""
    fields = [
        [node.label, len(node.children), *node[2:6], node.optional]
        for node in term.terms()
    ]
    return json.dumps(fields, separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialise a wrapper written by :func:`to_json`."""
    terms, depths = [], []
    for label, count, *totals, optional in reversed(json.loads(text)):
        terms.append(
            Term(
                Label(*label),
                tuple([terms.pop() for _ in range(count)]),
                *totals,
                (),
                optional,
            )
        )
        depths.append(1 + max([depths.pop() for _ in range(count)], default=0))
    ensure_recursion_limit(depths[0])
    return terms[0]
