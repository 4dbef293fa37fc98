"""Extract a page's main content by selecting the wrapper slots that contain the article.

The wrapper provides host-level statistics that a single page cannot: which texts are static across pages, which
slots are link-heavy, and where most of the varying prose is. Semantic roles from the markup resolve the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from hitsieve.llm.markup import SUBHEADING_TAGS
from hitsieve.llm.wrappers import (
    ARTICLE,
    FURNITURE,
    GROUP,
    MAIN,
    PLAIN,
    PROSE,
    TEXT,
    TITLE,
    Term,
)

# Minimum fraction of the varying prose for a node to count as the article, with and without a markup hint.
HINTED_SHARE, DOMINANT_SHARE = 0.2, 0.7
# An element with at least this fraction in direct child paragraphs is the article itself, not a layout container.
OWN_PROSE_FRACTION = 0.1
# Down-weight repeated records with nested structure, since they are usually comments or teasers.
RECORD_WEIGHT = 0.1


class PageNode(NamedTuple):
    """An element or slot on the current page, weighted by the host's average amount of varying prose there."""

    term: Term
    parts: tuple[PageNode, ...]
    weight: float
    has_title: bool
    has_main: bool
    is_record: bool = False
    holds_only_records: bool = False


def find_main_blocks(wrapper: Term, host_has_varying_text: bool = False) -> list[int]:
    """Return the article's block indices, in page order, for the page most recently aligned into ``wrapper``.

    If the wrapper is pruned to the branches reachable from the page, pass the result of :func:`has_varying_text`
    on the full wrapper as ``host_has_varying_text``.
    """
    # If no text varies (e.g. the host has only copies of one page), static text does not indicate a template.
    page = _build_node(
        wrapper,
        _build_nodes(
            wrapper, has_template=host_has_varying_text or has_varying_text(wrapper)
        ),
    )
    page = _remove_boilerplate(page, page, in_article=False)
    main = max(_find_outermost(page, MAIN), key=lambda part: part.weight, default=page)
    article = max(
        _find_outermost(main, ARTICLE),
        key=lambda part: (part.has_title, part.weight),
        default=None,
    )
    if article and (article.has_title or article.weight >= HINTED_SHARE * main.weight):
        blocks = _blocks(article, is_marked=True)
    else:
        blocks = _blocks(_narrow_to_article(main), is_marked=False)
    titles = [
        block
        for part in _find_outermost(main, TITLE)
        if part.weight
        for block in _blocks(part, is_marked=True)
    ]
    if blocks and titles and max(titles) < min(blocks):
        blocks.append(max(titles))
    return sorted(blocks)


def _is_static_text(slot: Term) -> bool:
    # The current page is counted twice: once in its host's wrapper and once during alignment.
    return slot.checksum is not None and slot.pages > 2


def _is_link_heavy(slot: Term) -> bool:
    return 2 * slot.link_chars > slot.chars


def has_varying_text(term: Term) -> bool:
    """Return whether the text of any non-boilerplate slot varies."""
    return _check_variation_and_title(term)[0]


def _check_variation_and_title(term: Term) -> tuple[bool, bool]:
    is_varying = term.label == TEXT and term.checksum is None
    has_title = term.label.role == TITLE
    for child in term.children:
        child_varies, child_has_title = _check_variation_and_title(child)
        is_varying = is_varying or child_varies
        has_title = has_title or child_has_title
    return is_varying and (has_title or term.label.role != FURNITURE), has_title


def _is_record(term: Term) -> bool:
    return term.label.tag in ("div", "li", "article") and any(
        child.label != TEXT for child in term.children
    )


def _build_nodes(term: Term, has_template: bool, scale: float = 1.0) -> list[PageNode]:
    parts = []
    for child in term.children:
        is_record = term.label == GROUP and _is_record(child)
        if child.blocks:
            is_boilerplate = (
                has_template and _is_static_text(child)
            ) or _is_link_heavy(child)
            parts.append(
                PageNode(
                    child,
                    (),
                    0.0 if is_boilerplate else scale * child.chars / child.pages,
                    False,
                    False,
                )
            )
        elif child_parts := _build_nodes(
            child, has_template, RECORD_WEIGHT if is_record else scale
        ):
            parts += (
                child_parts
                if child.label == GROUP
                else [_build_node(child, child_parts, is_record)]
            )
    return parts


def _build_node(term: Term, parts: list[PageNode], is_record: bool = False) -> PageNode:
    weight = sum([part.weight for part in parts])
    role = term.label.role
    has_title = (role == TITLE and weight > 0) or any(
        [part.has_title for part in parts]
    )
    has_main = role == MAIN or any([part.has_main for part in parts])
    holds_only_records = bool(parts) and all(map(_has_only_records, parts))
    return PageNode(
        term, tuple(parts), weight, has_title, has_main, is_record, holds_only_records
    )


def _remove_boilerplate(node: PageNode, page: PageNode, in_article: bool) -> PageNode:
    """Remove elements marked as boilerplate, keeping article titles and layout containers that wrap the content."""
    retained_parts = []
    in_article = in_article or node.term.label.role in (ARTICLE, MAIN)
    for part in node.parts:
        if part.term.label == TEXT:
            retained_parts.append(part)
        elif part.term.label.role != FURNITURE or _is_layout_container(part, page):
            retained_parts.append(_remove_boilerplate(part, page, in_article))
        elif in_article or part.has_title:
            retained_parts += list(
                _find_outermost(part, TITLE)
            ) or _get_header_subheadings(part)
    return _build_node(node.term, retained_parts, node.is_record)


def _get_header_subheadings(node: PageNode) -> list[PageNode]:
    is_header = (
        node.term.label.tag == "header"
        or node.term.label.name.lower().endswith("header")
    )
    return [
        part
        for part in node.parts
        if is_header and part.weight and _is_subheading(part)
    ]


def _is_subheading(part: PageNode) -> bool:
    return part.term.label.tag in SUBHEADING_TAGS


def _is_layout_container(node: PageNode, page: PageNode) -> bool:
    """Return whether an element marked as boilerplate also wraps the main content."""
    if node.has_main or page.has_title or node.term.label.tag not in ("div", "form"):
        return node.has_main or _contains_article(node, page.weight)
    content = [part for part in node.parts if part.term.label.role != FURNITURE]
    return (
        len(content) < len(node.parts)
        and sum(part.weight for part in content) > DOMINANT_SHARE * page.weight
    )


def _contains_article(part: PageNode, page_weight: float) -> bool:
    return (
        part.has_title
        and 2
        * (part.weight - sum(title.weight for title in _find_outermost(part, TITLE)))
        > page_weight
    )


def _find_outermost(node: PageNode, role: int) -> Iterator[PageNode]:
    stack = list(node.parts[::-1])
    while stack:
        part = stack.pop()
        if part.term.label.role == role:
            yield part
        else:
            stack += part.parts[::-1]


def _narrow_to_article(region: PageNode) -> PageNode:
    """Descend to the innermost container that holds the article."""
    while region.weight:
        own_prose = sum(
            part.weight for part in region.parts if part.term.label.role == PROSE
        )
        containers = [
            part for part in region.parts if part.term.label.role not in (PROSE, TITLE)
        ]
        titled = [
            part
            for part in containers
            if _contains_article(part, 2 * HINTED_SHARE * region.weight)
        ]
        dominant = [
            part for part in containers if part.weight >= DOMINANT_SHARE * region.weight
        ]
        has_own_title = any(
            part.term.label.role == TITLE and part.weight for part in region.parts
        )
        is_sectioned = any(
            _is_section(part, containers, has_own_title) for part in dominant
        )
        if not titled and (
            own_prose >= OWN_PROSE_FRACTION * region.weight
            or is_sectioned
            or not dominant
        ):
            break
        region = (titled or dominant)[0]
    return region


def _is_section(
    part: PageNode, siblings: Sequence[PageNode], under_title: bool
) -> bool:
    """Return whether a container is only one section of the article, based on its tag or a same-named sibling."""
    label = part.term.label
    is_repeated = (
        bool(label.name)
        and sum(sibling.term.label == label for sibling in siblings) > 1
    )
    return is_repeated or (under_title and label.tag == "section")


def _blocks(node: PageNode, is_marked: bool) -> list[int]:
    """Return the indices of blocks that are neither static nor link-heavy.

    In an article identified by markup, include all prose except link lists.
    """
    blocks = []
    label = node.term.label
    after_prose = False
    holds_prose = label.role != PLAIN or label.tag in ("td", "th")
    is_trusted = (label.role == TITLE and node.weight > 0) or (
        is_marked and holds_prose
    )
    last_prose_index = max(
        (i for i, part in enumerate(node.parts) if not _has_only_records(part)),
        default=-1,
    )
    for i, part in enumerate(node.parts):
        if part.term.label == TEXT:
            if part.weight or (
                is_trusted and not (label.tag == "li" and _is_link_heavy(part.term))
            ):
                blocks += part.term.blocks
        elif part.term.label.role == PROSE or part.term.label.tag == "table":
            # Static text can be content: a common heading like "Conclusion", or a rare slot seen only in duplicates.
            is_content_heading = (
                i < last_prose_index
                and _is_subheading(part)
                and _is_content(node.parts[i + 1], node)
            )
            blocks += _blocks(
                part,
                is_marked
                or is_content_heading
                or (after_prose and _is_rare(part, node)),
            )
        elif not (
            after_prose
            and _is_supplementary(part, node, is_trailing=i > last_prose_index)
        ):
            blocks += _blocks(part, is_marked)
        after_prose |= part.weight > 0 and part.term.label.role != TITLE
    return blocks


def _is_rare(part: PageNode, parent: PageNode) -> bool:
    """Return whether ``part`` appears on at most half of its parent's pages, counting the current page once."""
    return 2 * (part.term.pages - 1) <= parent.term.pages - 1


def _is_content(part: PageNode, parent: PageNode) -> bool:
    return part.weight > 0 or _is_rare(part, parent)


def _has_only_records(part: PageNode) -> bool:
    return not part.weight or part.is_record or part.holds_only_records


def _is_supplementary(part: PageNode, parent: PageNode, is_trailing: bool) -> bool:
    """Return whether a container in an article is template boilerplate or trailing records under a static heading."""
    if part.term.label.tag not in ("div", "section") or not part.parts:
        return False
    is_discussion = (
        is_trailing
        and part.weight > 0
        and _is_subheading(part.parts[0])
        and not part.parts[0].weight
    )
    return is_discussion or not _is_content(part, parent)
