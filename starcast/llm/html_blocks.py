"""Parse HTML into text blocks and a tree of containers, dropping obvious boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Paragraph-level elements, containers of paragraphs, and void elements (which never have content).
_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd figcaption caption address summary".split()
)
_CONTAINER_TAGS = frozenset(
    "html body main article section div center blockquote figure details hgroup ul ol dl "
    "table thead tbody tfoot tr td th header footer nav aside form fieldset menu dialog".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags, ARIA roles and class/id keywords used to classify an element as boilerplate or content.
_BOILERPLATE_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object video audio "
    "nav aside footer menu dialog button select textarea label".split()
)
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar masthead "
    "footer foot contentinfo sidebar aside complementary widget related recommended trending search "
    "cookie cookies consent gdpr notice alert banner popup modal dialog alertdialog newsletter subscribe signup login "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo share sharing social "
    "comment comments reply replies respond discussion".split()
)
_HEADER_NAMES = frozenset(["header", "head"])
_CONTENT_NAMES = frozenset("article main content post entry story text".split())
# Classes such as ``has-sidebar`` or ``tag-ads`` describe the surrounding layout or topic, not the element's role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<!\S)(?:tag|category)-\S+|(?<![a-z])(?:has|with|no|and)[-_]\S+"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+(?![a-z]*\d+[a-z])|[A-Z]+(?![a-z])|\d\w*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Node:
    """An HTML element. ``furniture`` is the nearest ancestor-or-self marked as boilerplate, if any."""

    tag: str
    parent: Node | None = None
    furniture: Node | None = None
    is_hidden: bool = False
    is_link: bool = False
    is_content: bool = False
    in_article: bool = False


@dataclass(frozen=True)
class Block:
    """Text between two block boundaries. ``tag`` is the tag of the innermost enclosing block element."""

    text: str
    link_chars: int
    tag: str
    furniture: Node | None
    container: Node


def parse_blocks(html: str) -> tuple[list[Node], list[Block]]:
    """Return the containers (parents first) and the visible blocks in document order. Accepts any string."""
    parser = _BlockParser()
    # HTMLParser may reject marked sections, so make it treat them as comments, as browsers do.
    parser.feed(html.replace("<![", "<!_["))
    parser.close()
    parser.end_block()
    return parser.containers, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        root = Node("")
        self.containers, self.blocks = [root], []
        self.open = [root]
        self.open_blocks = [root]
        self.open_containers = [root]
        self.n_open = Counter()
        self.pieces = []
        self.link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in _VOID_TAGS:
            return
        if (
            tag in _BLOCK_TAGS
            and self.open[-1].is_hidden == self.open_blocks[-1].is_hidden
        ):
            while (
                open_tag := self.open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag("a")
        node = _create_node(tag, dict(attrs), self.open[-1], self.open_containers[-1])
        self.open.append(node)
        self.n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self.open_blocks.append(node)
        if tag in _CONTAINER_TAGS:
            self.open_containers.append(node)
            self.containers.append(node)

    def handle_endtag(self, tag: str) -> None:
        target_depth = self.n_open[tag] - 1
        while 0 <= target_depth < self.n_open[tag]:
            node = self.open.pop()
            self.n_open[node.tag] -= 1
            if node.tag in _BLOCK_TAGS:
                self.end_block()
                self.open_blocks.pop()
            if node.tag in _CONTAINER_TAGS:
                self.open_containers.pop()

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        if not node.is_hidden and node.furniture is self.open_blocks[-1].furniture:
            self.pieces.append(data)
            if node.is_link:
                self.link_chars += len(data.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            node = self.open_blocks[-1]
            link_chars = min(self.link_chars, len(text))
            self.blocks.append(
                Block(
                    text, link_chars, node.tag, node.furniture, self.open_containers[-1]
                )
            )
        self.pieces, self.link_chars = [], 0


def _create_node(
    tag: str, attributes: dict[str, str | None], enclosing: Node, container: Node
) -> Node:
    names = {tag}
    # Skip html, body and main, whose classes describe the whole page, and headings, whose ids repeat their text.
    if tag not in ("html", "body", "main") and tag not in HEADING_TAGS:
        for value in filter(None, map(attributes.get, ("class", "id", "role"))):
            names.update(
                map(str.lower, _NAME_WORD.findall(_DESCRIPTIVE_CLASS.sub("", value)))
            )
    is_content = not names.isdisjoint(_CONTENT_NAMES)
    is_page_header = not (
        names.isdisjoint(_HEADER_NAMES) or is_content or enclosing.in_article
    )
    is_boilerplate = (
        tag == "form" or is_page_header or not names.isdisjoint(_BOILERPLATE_NAMES)
    )
    is_hidden = (
        enclosing.is_hidden
        or tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )
    is_link = enclosing.is_link or (tag == "a" and "href" in attributes)
    in_article = enclosing.in_article or tag in ("article", "main")
    node = Node(
        tag, container, enclosing.furniture, is_hidden, is_link, is_content, in_article
    )
    if is_boilerplate:
        node.furniture = node
    return node
