"""Parse an HTML page into text blocks, each with the path of block-level tags that encloses it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Elements whose content is never readable text, and void elements, which have no content.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe label noscript object script select style svg template textarea title video".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Tags and ARIA roles that mark an element as boilerplate, and class or id tokens that suggest it is.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "banner complementary contentinfo dialog menu navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment commentlist
    comments consent cookie cookies copyright dialog disclaimer discussion footer gdpr header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo recommended related replies reply respond search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Neutral tokens that only describe an element's position or type. The remaining tokens classify the class or id.
LAYOUT_WORDS = frozenset(
    """area article articles bar block body bottom box buttons column container content entry form inline inner item
    left links list main media page panel post posts primary reader right secondary section site slot stories text
    thread top unit user wrap wrapper""".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(frozen=True, eq=False)
class TagPath:
    """A node in the tag path tree, shared by elements with the same parent path, tag, class/id names and role.

    Elements that contain an ``h1`` get a separate node from those that do not, so an article can be
    distinguished even among containers with no class or id.
    """

    parent: TagPath | None
    tag: str
    names: frozenset[frozenset[str]]
    role: str = ""

    @property
    def is_furniture(self) -> bool:
        return self.tag in BOILERPLATE_TAGS or self.role in BOILERPLATE_ROLES

    @property
    def suspect_names(self) -> list[frozenset[str]]:
        """The tokenized class and id names that contain a boilerplate word."""
        return [name for name in self.names if not name.isdisjoint(BOILERPLATE_WORDS)]

    def ancestors(self) -> Iterator[TagPath]:
        path = self
        while path := path.parent:
            yield path


class Block(NamedTuple):
    path: TagPath
    text: str
    link_chars: int


class Page(NamedTuple):
    """A parsed page: its title, tag paths (parents before children) and text blocks in document order."""

    title: str
    paths: list[TagPath]
    blocks: list[Block]


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page``, handling malformed markup on a best-effort basis."""
    parser = _BlockParser()
    parser.feed(html.replace("<![", "<! ["))
    parser.close()
    parser.end_block()

    unique_paths: dict[tuple, TagPath] = {}
    path_by_element: dict[TagPath | None, TagPath | None] = {None: None}
    for element in parser.elements:
        path_key = (
            path_by_element[element.parent],
            element.tag,
            element.names,
            element.role,
        )
        path_by_element[element] = unique_paths.setdefault(
            (*path_key, element in parser.above_h1), TagPath(*path_key)
        )
    blocks = [
        block._replace(path=path_by_element[block.path]) for block in parser.blocks
    ]
    return Page(" ".join(parser.title.split()), list(unique_paths.values()), blocks)


class _OpenElement(NamedTuple):
    tag: str
    block: TagPath
    is_unread: bool
    in_link: bool


class _BlockParser(HTMLParser):
    """HTML parser that collects text blocks and creates a separate ``TagPath`` for each block-level element."""

    def __init__(self) -> None:
        super().__init__()
        self.title = ""
        self.elements = [TagPath(None, "body", frozenset())]
        self.above_h1: set[TagPath] = set()
        self.blocks: list[Block] = []
        self._open = [
            _OpenElement("", self.elements[0], is_unread=False, in_link=False)
        ]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        attributes = {name: value or "" for name, value in attrs}
        _, block, is_skipped, in_link = self._open[-1]
        if tag in BLOCK_TAGS:
            self.elements.append(
                block := TagPath(
                    block,
                    tag,
                    _tokenize_class_and_id(tag, attributes),
                    attributes.get("role", "").lower(),
                )
            )
        if tag == "h1":
            self.above_h1.update(
                takewhile(
                    lambda ancestor: ancestor not in self.above_h1, block.ancestors()
                )
            )
        is_skipped = is_skipped or tag in SKIPPED_TAGS or _is_hidden(attributes)
        self._open.append(
            _OpenElement(
                tag, block, is_skipped, in_link or (tag == "a" and "href" in attributes)
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_unread:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if element.in_link else 0
        elif element.tag == "title":
            self.title = self.title or data

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(Block(self._open[-1].block, text, self._link_chars))
        self._pieces, self._link_chars = [], 0


def _tokenize_class_and_id(
    tag: str, attributes: Mapping[str, str]
) -> frozenset[frozenset[str]]:
    """Split each class and id into lowercase tokens. Skip heading ids, which are anchors that repeat the heading."""
    names = [
        *attributes.get("class", "").split(),
        *([] if tag in HEADINGS else attributes.get("id", "").split()),
    ]
    return frozenset(
        frozenset(word.lower() for word in _NAME_WORD_RE.findall(name))
        for name in names
    )


def _is_hidden(attributes: Mapping[str, str]) -> bool:
    has_hidden_style = _HIDDEN_STYLE_RE.search(attributes.get("style", "")) is not None
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
