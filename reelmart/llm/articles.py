"""Extract the main text of web pages by scoring their DOM elements.

Paragraphs are scored by length and comma count, and their scores propagate to ancestors with
decaying weights. Each container's score is penalized by its link density. The highest-scoring
container is selected, along with any siblings that appear to belong to the same article.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from reelmart.llm.batches import map_values
from reelmart.llm.columns import sanitize_text
from reelmart.llm.markup import ADVERT_KEYWORDS, HEADINGS, Block, Element, parse_html

# Tags, roles and class or id keywords that identify boilerplate around an article.
BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
BOILERPLATE_KEYWORDS = ADVERT_KEYWORDS | frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar header
    masthead banner footer contentinfo sidebar aside complementary widget related recommended share
    sharing social newsletter subscribe signup login search cookie cookies consent gdpr notice alert
    popup modal dialog sponsor promo comment comments reply replies discussion""".split()
)
ARTICLE_TAGS = frozenset({"article", "main"})
ARTICLE_KEYWORDS = frozenset("article main content entry post story body text".split())
# Paragraph-level tags, which are never candidates for the article container.
PARAGRAPH_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figcaption".split()
)
# Tags treated as menus when their link density is high, even inside the article.
MENU_TAGS = frozenset("div section table ul ol dl".split())

# Base scores for a generic container and for one with an article marker.
CONTAINER_SCORE = 5
ARTICLE_SCORE = 30
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SCORE_RATIO = 0.2
MIN_SIBLING_SCORE = 10
FULL_PARAGRAPH_CHARS = 25
STANDALONE_PARAGRAPH_CHARS = 80
MAX_LINK_DENSITY = 0.5


def _is_boilerplate(element: Element) -> bool:
    markers = (element.words & BOILERPLATE_KEYWORDS) | (
        {element.tag} & BOILERPLATE_TAGS
    )
    is_headline = element.in_article and (
        markers == {"header"} or element.tag in HEADINGS
    )
    return bool(markers) and not is_headline


def _has_article_marker(element: Element) -> bool:
    return element.tag in ARTICLE_TAGS or bool(element.words & ARTICLE_KEYWORDS)


def _find_wrapped_article(
    elements: list[Element], boilerplate: set[Element]
) -> Element | None:
    """Return the first element with an article marker that is excluded only by layout wrappers.

    Wrappers such as a page-wide form or a ``content-sidebar-wrap`` can be misclassified as
    boilerplate. They are distinguished from real forms and sidebars by their nested boilerplate.
    """
    boilerplate_ancestors: set[Element | None] = set()
    for element in reversed(elements):
        if element in boilerplate or element in boilerplate_ancestors:
            boilerplate_ancestors.add(element.parent)
    is_wrapped: dict[Element | None, bool] = {None: False}
    for element in elements:
        if element.parent not in is_wrapped:
            continue
        if element not in boilerplate:
            is_wrapped[element] = is_wrapped[element.parent]
            if is_wrapped[element] and _has_article_marker(element):
                return element
        elif element in boilerplate_ancestors and (
            element.tag == "form" or _has_article_marker(element)
        ):
            is_wrapped[element] = True
    return None


def _has_article(elements: list[Element], blocks: list[Block]) -> bool:
    """Return whether any block is prose or is inside an element with an article marker."""
    article_elements: set[Element] = set()
    for element in elements:
        if element.parent in article_elements or _has_article_marker(element):
            article_elements.add(element)
    return any(
        element in article_elements
        or len(text) - link_chars >= STANDALONE_PARAGRAPH_CHARS
        for element, text, link_chars in blocks
    )


def _remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Filter out blocks inside boilerplate elements.

    Ancestors of ``<main>`` are treated as layout wrappers regardless of their markers. If no
    article content remains, retry with the wrappers of a marked article exempted instead. If no
    blocks remain, fall back to exempting the ancestors of the first ``<article>``.
    """
    boilerplate = set(filter(_is_boilerplate, elements))

    def find_first(tag: str) -> Element | None:
        return next((element for element in elements if element.tag == tag), None)

    def filter_blocks(content_root: Element | None) -> list[Block]:
        excluded = boilerplate.difference(
            content_root.lineage() if content_root else ()
        )
        for element in elements:
            if element.parent in excluded:
                excluded.add(element)
        return [block for block in blocks if block.element not in excluded]

    content_blocks = filter_blocks(find_first("main"))
    if not _has_article(elements, content_blocks) and (
        article := _find_wrapped_article(elements, boilerplate)
    ):
        content_blocks = filter_blocks(article)
    return content_blocks or filter_blocks(find_first("article"))


def _link_densities(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, float]:
    total_chars = dict.fromkeys(elements, 0)
    link_chars = dict.fromkeys(elements, 0)
    for block in blocks:
        total_chars[block.element] += len(block.text)
        link_chars[block.element] += block.link_chars
    for element in reversed(elements[1:]):
        total_chars[element.parent] += total_chars[element]
        link_chars[element.parent] += link_chars[element]
    return {
        element: link_chars[element] / (total_chars[element] or 1)
        for element in elements
    }


def _score_containers(
    elements: list[Element], blocks: list[Block]
) -> dict[Element, float]:
    """Score each container as the weighted sum of its descendant paragraphs' scores."""
    containers: dict[Element | None, Element | None] = {None: None}
    for element in elements:
        containers[element] = (
            containers[element.parent] if element.tag in PARAGRAPH_TAGS else element
        )
    scores: dict[Element, float] = {}
    for element, text, _ in blocks:
        commas = text.count(",") + text.count("，") + text.count("、") + text.count("،")
        block_score = (
            min(len(text) / FULL_PARAGRAPH_CHARS, 1) + commas + min(len(text) // 100, 3)
        )
        # A <div> with no nested blocks is used as a paragraph, so score it as one.
        is_paragraph = element.is_leaf and element.tag == "div"
        ancestor = containers[element.parent if is_paragraph else element]
        for weight in ANCESTOR_WEIGHTS:
            scores[ancestor] = scores.get(ancestor, 0) + block_score * weight
            if (ancestor := containers[ancestor.parent]) is None:
                break
    return scores


def _select_content_elements(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Select the best container, qualifying siblings and their descendants, excluding menus."""
    density = _link_densities(elements, blocks)
    scores = _score_containers(elements, blocks)

    def score_candidate(element: Element) -> float:
        base_score = (
            ARTICLE_SCORE
            if _has_article_marker(element)
            else CONTAINER_SCORE if element.parent else 0
        )
        return (base_score + scores[element]) * (1 - density[element])

    best = max(scores, key=score_candidate)
    # Prefer the enclosing <article>: score decay can let one of its sections outscore it.
    best = next(
        (element for element in best.lineage() if element.tag == "article"), best
    )
    selected = {best}
    sibling_threshold = max(
        SIBLING_SCORE_RATIO * score_candidate(best), MIN_SIBLING_SCORE
    )
    for element in elements:
        if element.parent is best.parent and (
            best.tag != "article" or element.tag == "article"
        ):
            matches_best = best.words and (element.tag, element.words) == (
                best.tag,
                best.words,
            )
            if (
                matches_best
                or scores.get(element, 0) * (1 - density[element]) >= sibling_threshold
            ):
                selected.add(element)
    for element, text, _ in blocks if best.tag not in ARTICLE_TAGS else ():
        is_prose = element.tag == "p" and len(text) >= STANDALONE_PARAGRAPH_CHARS
        if element.parent is best.parent and (is_prose or element.tag == "h1"):
            if density[element] < MAX_LINK_DENSITY / 2:
                selected.add(element)
    for element in elements:
        is_menu = element.tag in MENU_TAGS and density[element] > MAX_LINK_DENSITY
        if element.parent in selected and not is_menu:
            selected.add(element)
    return selected


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, joined by single spaces."""
    elements, blocks = parse_html(html)
    blocks = _remove_boilerplate(elements, blocks)
    selected = _select_content_elements(elements, blocks) if blocks else ()
    return " ".join(block.text for block in blocks if block.element in selected)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from ``html`` in a single pass.

    The text is empty if the HTML is null, empty or entirely boilerplate. Pages are parsed in full
    regardless of length or nesting depth, and unclosed or unmatched tags are tolerated. Ties
    between containers are broken by the document order of their text. Each input row produces one
    output row, including duplicates and rows with a null ID or URL; empty input gives empty output.
    """

    def extract_batch(html_batch: pa.Array) -> list[pa.Array]:
        return [pa.array(map(main_text, html_batch.to_pylist()), pa.string())]

    return map_values(
        pages, ["page_id", "url"], sanitize_text("html"), extract_batch, "text string"
    )
