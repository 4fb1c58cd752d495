"""Extract the main text of web pages by scoring their DOM trees.

Paragraphs are scored by length and comma count, and the scores propagate to their ancestors. Each
container's score is discounted by its link density, and the top-scoring container is kept along with
any siblings that also look like content. Pages are processed independently, so no shuffle is needed.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from starcast.llm.html_blocks import HEADING_TAGS, Block, Node, parse_blocks
from starcast.llm.words import iter_slices

# Fraction of a paragraph's score added to each ancestor, starting with its own container.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score bonus for elements marked as content, and score multiplier for elements inside boilerplate.
CONTENT_BONUS = 25
BOILERPLATE_FACTOR = 0.25
# Minimum fraction of the best container's score that a sibling needs to count as content.
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5
_PARAGRAPH_CHARS = 80


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article extracted from each row's ``html``, one line per block.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments are
    removed. Character references are decoded, and whitespace within a block is collapsed to one space.

    Null, empty and content-free pages yield an empty string. Malformed markup is parsed on a best-effort
    basis, with no length or depth limit. Ties go to the first container. Duplicate rows and other columns
    are preserved, but an existing ``text`` column is overwritten. Empty input returns an empty DataFrame.
    """
    return pages.withColumn("text", arrow_udf(_main_texts, "string")("html"))


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    containers, blocks = parse_blocks(html)
    scores, link_density = _score_containers(containers, blocks)
    wrappers = _find_content_wrappers(blocks)

    def score_node(node: Node) -> float:
        # The bonus at most triples the score, so a short label such as ``post-date`` cannot rank first.
        bonus = min(CONTENT_BONUS, 2 * scores[node]) if node.is_content else 0
        return (scores[node] + bonus) * (BOILERPLATE_FACTOR if node.furniture else 1)

    best = max(
        (node for node in containers if node in scores and node.furniture in wrappers),
        key=score_node,
        default=None,
    )
    if best is None:
        return ""
    candidates = [block for block in blocks if block.furniture is best.furniture]
    return "\n".join(
        block.text
        for block in _collect_article_blocks(
            best, containers, candidates, scores, link_density
        )
    )


def _find_content_wrappers(blocks: list[Block]) -> set[Node | None]:
    """Return the boilerplate nodes that may wrap the article, plus ``None`` for content outside any boilerplate."""
    n_paragraphs = Counter(
        block.furniture
        for block in blocks
        if len(block.text) - block.link_chars > _PARAGRAPH_CHARS
    )
    headline_wrappers = {
        block.furniture
        for block in blocks
        if block.tag == "h1" and n_paragraphs[block.furniture]
    }
    page_forms = {
        node
        for node, count in n_paragraphs.items()
        if node and node.tag == "form" and count > 2
    }
    return {None, *headline_wrappers, *page_forms}


def _score_containers(
    containers: list[Node], blocks: list[Block]
) -> tuple[dict[Node, float], dict[Node, float]]:
    """Return the link-discounted score of each scored container and the link density of each container with text."""
    scores = Counter()
    chars = Counter()
    link_chars = Counter()
    for block in blocks:
        node, length = block.container, len(block.text)
        if node.furniture is not block.furniture:
            continue
        chars[node] += length
        link_chars[node] += block.link_chars
        score = 1 + sum(map(block.text.count, ",，、،")) + min(length / 100, 3)
        score *= min(length / 25, 1) * (1 - block.link_chars / length)
        for weight in ANCESTOR_WEIGHTS:
            scores[node] += weight * score
            node = node.parent
            if node is None or node.furniture is not block.furniture:
                break
    for node in reversed(containers[1:]):
        if node.furniture is node.parent.furniture:
            chars[node.parent] += chars[node]
            link_chars[node.parent] += link_chars[node]
    link_density = {
        node: link_chars[node] / length for node, length in chars.items() if length
    }
    return {
        node: score * (1 - link_density[node])
        for node, score in scores.items()
        if score
    }, link_density


def _collect_article_blocks(
    best: Node,
    containers: list[Node],
    blocks: list[Block],
    scores: dict[Node, float],
    link_density: dict[Node, float],
) -> list[Block]:
    """Return the blocks of ``best`` and its content-like siblings, skipping containers with high link density."""
    root = _find_article_root(best, containers, blocks)
    is_complete = root.tag in ("article", "main")
    selected_nodes = {root}
    for node in containers[1:]:
        if link_density.get(node, 1) > MAX_LINK_DENSITY:
            continue
        if node.parent in selected_nodes:
            selected_nodes.add(node)
        elif node.parent is root.parent and not is_complete:
            meets_threshold = scores.get(node, 0) >= max(
                SIBLING_SCORE_RATIO * scores[best], min(10, 0.75 * scores[best])
            )
            if (meets_threshold and node.is_content >= root.is_content) or node.tag in (
                "blockquote",
                "ul",
                "ol",
                "dl",
            ):
                selected_nodes.add(node)

    def is_sibling_content(block: Block) -> bool:
        is_prose = block.tag == "p" and (
            len(block.text) > _PARAGRAPH_CHARS or block.text.endswith((".", "!", "?"))
        )
        is_eligible = block.tag == "h1" or (
            not is_complete and (is_prose or block.tag in HEADING_TAGS)
        )
        return (
            block.container is root.parent
            and is_eligible
            and block.link_chars < len(block.text) / 4
        )

    return [
        block
        for block in blocks
        if block.container in selected_nodes or is_sibling_content(block)
    ]


def _find_article_root(best: Node, containers: list[Node], blocks: list[Block]) -> Node:
    """Return the ``article`` enclosing ``best``, falling back to the outermost wrapper that adds no text."""
    n_blocks = Counter(block.container for block in blocks)
    for node in reversed(containers[1:]):
        n_blocks[node.parent] += n_blocks[node]
    wrapper = node = best
    while node is not None and node.furniture is best.furniture:
        if node.tag == "article" or (
            node.tag == "main" and n_blocks[node] == n_blocks[best]
        ):
            return node
        if n_blocks[node] == n_blocks[best]:
            wrapper = node
        node = node.parent
    return wrapper


def _main_texts(pages: pa.Array) -> pa.Array:
    chunks = [
        pa.array([main_text(html or "") for html in pages[rows].to_pylist()])
        for rows in iter_slices(pages)
    ]
    return pa.chunked_array(chunks, pa.string()).combine_chunks()
