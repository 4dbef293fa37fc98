"""Parse HTML into a tree of block-level elements and text, tolerating unclosed and mismatched tags."""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable

from hitsieve.llm.wrappers import (
    ARTICLE,
    FURNITURE,
    MAIN,
    PLAIN,
    PROSE,
    TEXT,
    TITLE,
    Label,
    Term,
    ensure_recursion_limit,
    build_element,
)

SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_PROSE_TAGS = SUBHEADING_TAGS | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption caption".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form dialog menu button label".split()
)
_CONTAINER_TAGS = frozenset(
    "div section table tbody thead tfoot tr td th center address details summary".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _CONTAINER_TAGS
    | {"h1", "article", "main"}
    | (_BOILERPLATE_TAGS - {"button", "label"})
)
_BREAK_TAGS = frozenset({"br", "hr", "body"})
_VOID_TAGS = frozenset(
    "area base col embed head html img input link meta source track wbr".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu", "table"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Keywords in classes, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer header masthead menu modal nav navbar navigation newsletter "
    "notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe widget".split()
)

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|noscript|template|svg|iframe|select|textarea|object|video|audio)(?=[\s>])
        [^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
      | <[!?][^>]*+>?
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# These classes describe an element's features or topic, not its role.
_DESCRIPTIVE_CLASS = re.compile(r"\S*?\b(?:has|with|no|tag|category)-\S*")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def read_page(source: str) -> tuple[Term, list[str]]:
    """Parse HTML into a single-page wrapper and a list of text blocks, which the slots reference by index."""
    builder = _TreeBuilder()
    parts = _TOKEN.split(source)
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish(), builder.blocks


class _TreeBuilder:
    def __init__(self) -> None:
        self.blocks: list[str] = []
        self.labels = [Label("body", "", PLAIN)]
        self.children = [[]]
        # Stack depths of the open elements, keyed by tag.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.pieces: list[str] = []
        self.link_chars = 0
        self.in_link = False
        self.muted_tags = []

    def add_text(self, text: str) -> None:
        if not self.muted_tags:
            self.pieces.append(_decode_entities(text))
            self.link_chars += self.in_link * len(self.pieces[-1])

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if self.labels[-1].tag == "p":
                self._close()
            if tag in _IMPLIED_END_TAGS:
                self._close_innermost(*_IMPLIED_END_TAGS[tag])
            self.depths[tag].append(len(self.labels))
            self.labels.append(_build_label(tag, attributes))
            self.children.append([])
            ensure_recursion_limit(len(self.labels))
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag not in _VOID_TAGS:
            self.in_link |= tag == "a"
            if (
                tag in self.muted_tags
                or not self.muted_tags
                and self._is_inline_furniture(tag, attributes)
            ):
                self.muted_tags.append(tag)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close_innermost((tag,))
        elif tag in self.muted_tags[-1:]:
            self.muted_tags.pop()
        self.in_link &= tag != "a" and tag not in _CONTAINER_TAGS

    def finish(self) -> Term:
        self._end_block()
        while len(self.labels) > 1:
            self._close()
        return build_element(self.labels[0], self.children[0])

    def _is_inline_furniture(self, tag: str, attributes: str) -> bool:
        # Exempt <pre>, since syntax highlighting uses classes such as "comment".
        is_boilerplate = (attributes or tag in _BOILERPLATE_TAGS) and _build_label(
            tag, attributes
        ).role == FURNITURE
        return bool(is_boilerplate) and self.labels[-1].tag != "pre"

    def _end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            checksum = zlib.crc32(text.encode())
            indices = (len(self.blocks),)
            self.children[-1].append(
                Term(
                    TEXT,
                    (),
                    1,
                    len(text),
                    min(len(text), self.link_chars),
                    checksum,
                    indices,
                )
            )
            self.blocks.append(text)
        self.pieces, self.link_chars, self.muted_tags = [], 0, []

    def _close_innermost(
        self, tags: Iterable[str], boundary_tags: Iterable[str] = ()
    ) -> None:
        """Close the innermost in-scope element matching ``tags``, along with its unclosed descendants."""
        depth = self._innermost(tags)
        if depth > self._innermost(boundary_tags):
            while len(self.labels) > depth:
                self._close()

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths[tag]], default=0
        )

    def _close(self) -> None:
        label = self.labels.pop()
        children = self.children.pop()
        self.depths[label.tag].pop()
        if children:
            self.children[-1].append(build_element(label, children))


def _decode_entities(text: str) -> str:
    if "&#" in text:
        # Truncate numeric references to stay under Python's int conversion limit. No valid code point is that large.
        text = re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text)
    return html.unescape(text)


def _build_label(tag: str, attributes: str) -> Label:
    values = (
        {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes)
        }
        if attributes
        else {}
    )
    # A heading's id is a slug of its text, such as "share-prices", and could falsely match a boilerplate keyword.
    if tag in SUBHEADING_TAGS and not _BOILERPLATE_WORDS.issuperset(
        _NAME_WORD.findall(values.get("id", "").lower())
    ):
        del values["id"]
    names = " ".join(
        values[name] for name in ("class", "id", "role", "itemprop") if name in values
    )
    structural_names = [
        name for name in names.split() if not _DESCRIPTIVE_CLASS.match(name)
    ]
    words = {
        word.lower() for name in structural_names for word in _NAME_WORD.findall(name)
    }
    if "hidden" in values or "style" in values and _INVISIBLE.search(values["style"]):
        role = FURNITURE
    elif tag == "h1":
        role = TITLE
    elif tag == "main" or values.get("role") == "main":
        role = MAIN
    elif tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        role = FURNITURE
    elif tag == "article" or values.get("role") == "article":
        role = ARTICLE
    else:
        role = PROSE if tag in _PROSE_TAGS else PLAIN
    return Label(
        tag,
        (
            "-".join(_NAME_WORD.findall(structural_names[0]))[:32]
            if structural_names
            else ""
        ),
        role,
    )
