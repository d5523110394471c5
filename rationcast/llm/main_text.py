"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Articles have many characters per tag and few of them in links; menus are the opposite. Each node is
assigned this link-adjusted density and the sum of its children's densities. The container with the
highest sum is the main content container. The minimum density on the path from the body to that
container is the threshold other subtrees must reach to be searched for additional content.

Density can't distinguish a text-heavy advert or a user comment from article text, so elements
marked as boilerplate by their tag, role or class are excluded before counting.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from rationcast.llm.dom import BLOCK_TAGS, TEXT_BLOCK_TAGS, Node, parse
from rationcast.llm.frames import map_texts

# Additional content containers must reach this fraction of the highest density sum.
_MIN_PART_RATIO = 0.25

# A list or container with multiple links is a menu if link text exceeds this fraction of its text.
_MENU_LINK_DENSITY = 0.8
_MENU_TAGS = frozenset(["ul", "ol", "div", "section"])


@dataclass
class Measures:
    """Statistics for a node's subtree. ``peak`` is its container with the highest density sum."""

    node: Node
    is_aside: bool
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    peak: "Measures | None" = None


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add a ``text`` column with the ``main_text`` of each row's HTML.

    The text is empty if the HTML is null or has no main content. Every row, including duplicates,
    is processed in full and independently, in one pass with no shuffle. An existing ``text`` column
    is overwritten, other columns pass through, and empty input produces empty output.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array([main_text(html) for html in htmls.to_pylist()], pa.string())

    return pages.withColumn("text", map_texts(extract_batch, "string", column))


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Malformed markup is
    parsed on a best-effort basis. If density sums tie, the first container is the main container.
    """
    nodes, blocks = parse(html)
    is_content = _build_content_mask(measure(nodes))
    lines = (
        "".join(text for idx, text in block if is_content[idx]).split()
        for block in blocks
    )
    return "\n\n".join(" ".join(words) for words in lines if words)


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Compute characters per tag, scaled by a log factor that penalises link-heavy nodes."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    link_tags = max(link_tags, 1)
    safe_link_chars = max(link_chars, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * safe_link_chars
        + page_link_ratio * chars
        + math.e
    )
    return chars / tags * math.log(chars / safe_link_chars * tags / link_tags, base)


def measure(nodes: list[Node]) -> list[Measures]:
    """Compute statistics for every node. Parents precede children, so no recursion is needed."""
    all_stats = [Measures(nodes[0], is_aside=False)]
    for node in nodes[1:]:
        all_stats.append(
            Measures(node, node.is_furniture or all_stats[node.parent].is_aside)
        )
    bottom_up_stats = [stats for stats in reversed(all_stats) if not stats.is_aside]

    for stats in bottom_up_stats:
        stats.chars += stats.node.own_chars
        stats.link_chars += stats.node.own_chars * stats.node.in_link
        if stats is not all_stats[0]:
            parent = all_stats[stats.node.parent]
            parent.chars += stats.chars
            parent.link_chars += stats.link_chars
            parent.tags += stats.tags + 1
            parent.link_tags += stats.link_tags + (stats.node.tag == "a")

    page_link_ratio = all_stats[0].link_chars / max(all_stats[0].chars, 1)
    for stats in bottom_up_stats:
        node = stats.node
        parent = all_stats[stats.node.parent]
        counts = stats.chars, stats.tags, stats.link_chars, stats.link_tags
        stats.density = composite_density(*counts, page_link_ratio)
        if node.tag in BLOCK_TAGS and node.tag not in TEXT_BLOCK_TAGS:
            # Treat text directly inside a container as an additional child.
            stats.density_sum += composite_density(
                node.own_chars, 0, 0, 0, page_link_ratio
            )
            if stats.peak is None or stats.density_sum >= stats.peak.density_sum:
                stats.peak = stats
        if stats is not parent:
            parent.density_sum += stats.density
            if stats.peak and (
                not parent.peak or stats.peak.density_sum >= parent.peak.density_sum
            ):
                parent.peak = stats.peak
    return all_stats


def _build_content_mask(all_stats: list[Measures]) -> list[bool]:
    """Return a flag per node indicating whether its direct text belongs to the article."""
    path = _path_to_body(all_stats[0].peak, all_stats)
    roots = _find_content_roots(
        all_stats, threshold=min(stats.density for stats in path)
    )
    # Without an <article>, headings and paragraphs may be siblings of the densest container or of
    # its ancestors.
    has_article_tag = any(
        all_stats[root_idx].node.tag == "article" for root_idx in roots
    )
    path_indices = set() if has_article_tag else {stats.node.number for stats in path}

    is_content = [0 in roots]
    for stats in all_stats[1:]:
        node = stats.node
        is_link_heavy = stats.link_chars > _MENU_LINK_DENSITY * stats.chars
        is_menu = is_link_heavy and stats.link_tags > 1 and node.tag in _MENU_TAGS
        is_text = node.tag in TEXT_BLOCK_TAGS if node.parent else node.tag == "h1"
        is_sibling_text = node.parent in path_indices and is_text and not is_link_heavy
        is_candidate = (
            node.number in roots or is_content[node.parent] or is_sibling_text
        )
        is_content.append(is_candidate and not stats.is_aside and not is_menu)
    return is_content


def _find_content_roots(all_stats: list[Measures], threshold: float) -> set[int]:
    """Descend from the body while density meets the threshold, collecting each subtree's peak."""
    main_stats = all_stats[0].peak
    visited = {0}
    roots = {}
    for stats in all_stats:
        if (
            stats.node.parent in visited
            and not stats.is_aside
            and stats.density >= threshold
        ):
            visited.add(stats.node.number)
            if (
                stats.peak
                and stats.peak.density_sum >= _MIN_PART_RATIO * main_stats.density_sum
            ):
                # An enclosing <article> defines the content boundary, including short headings.
                root = all_stats[stats.peak.node.article or stats.peak.node.number].node
                roots[root.number] = root
    articles = {idx for idx, root in roots.items() if root.tag == "article"}
    if main_stats.node.article or any(roots[idx].has_title for idx in articles):
        return articles
    return set(roots)


def _path_to_body(start: Measures, all_stats: list[Measures]) -> list[Measures]:
    path = [start]
    while path[-1] is not all_stats[0]:
        path.append(all_stats[path[-1].node.parent])
    return path
