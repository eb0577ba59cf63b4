"""Main-content extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Article content has a high text-to-tag ratio and boilerplate has a low one. Per-line ratios are
smoothed with a Gaussian kernel and split into a low and a high cluster. The element containing most
of the high cluster's text is the content region. Its headings and short lines are kept; link lists
and elements marked as menus, ads or comments are removed.

Pages are processed independently, so no shuffle is needed, and each task parses one page at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from facetwire.llm.html_lines import (
    CELL_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_html_lines,
)
from facetwire.llm.rows import pack, text_or_empty, unpack_row, limit_arrow_batch_size

# Lines above this link density are treated as navigation, except for paragraphs and headings.
MAX_LINK_DENSITY = 0.5
# Weight of a line in the score of its container, then of each successive ancestor.
ANCESTOR_WEIGHTS = (1.0, 0.6, 0.3)
# Maximum number of lines by which a headline may precede the content region.
MAX_HEADLINE_DISTANCE = 3


def extract_main_text(pages: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Add a `text` column with the main content of `html`, one block per line in document order.

    `smoothing` is the standard deviation of the Gaussian kernel, in lines. Character references are
    decoded and whitespace within a block is collapsed. Null or empty HTML, or a page without main
    content, yields an empty string. Malformed, truncated and arbitrarily nested markup is supported.
    Ties between regions go to the first. Rows are processed independently, including duplicates.
    Input columns are preserved, except that an existing `text` column is replaced.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    limit_arrow_batch_size(pages.sparkSession)

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (parse_main_text(html.as_py(), smoothing) for html in html_batch),
            pa.string(),
        )

    return unpack_row(pack(pages, text=extract(text_or_empty("html"))), "text")


def parse_main_text(html: str, smoothing: float = 1.0) -> str:
    lines = parse_html_lines(html)
    is_candidate = _content_candidate_mask(lines)
    char_counts = (
        np.array([len(line.text) - line.link_chars for line in lines]) * is_candidate
    )
    if not char_counts.any():
        return ""
    ratios = np.log1p(char_counts / np.maximum([line.tags for line in lines], 1))
    # Smoothing should boost short lines between long ones without penalizing an isolated paragraph between menus.
    smoothed = np.maximum(gaussian_smooth(ratios, smoothing), ratios)
    is_dense = (smoothed > two_means_threshold(smoothed)) & is_candidate

    regions = _find_content_regions(lines, char_counts * is_dense)
    selected = [
        index
        for region in regions
        for index in _select_region_lines(lines, region, is_dense)
        if is_candidate[index]
    ]
    return "\n".join(
        lines[index].text for index in _prepend_headline(lines, is_candidate, selected)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the maximum of the lower cluster in the split that minimizes within-cluster variance.

    A zero is appended to represent markup without text, so a prose-only page still has a lower cluster.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    lower_sizes = np.arange(1, len(sorted_values))
    separation = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * (len(sorted_values) - lower_sizes)
    )
    return sorted_values[separation.argmax()]


def _content_candidate_mask(lines: list[Line]) -> np.ndarray:
    """Return a mask of the lines that are neither navigation nor inside boilerplate.

    A form or an element like `<div class="sidebar-layout">` is not treated as boilerplate if it
    contains a headline and most of the page's text.
    """
    cumulative_chars = np.cumsum([0, *(len(line.text) for line in lines)])
    cumulative_headlines = np.cumsum([0, *(line.block.tag == "h1" for line in lines)])

    def is_page_wrapper(element: Element) -> bool:
        char_count = cumulative_chars[element.stop] - cumulative_chars[element.first]
        has_headline = (
            cumulative_headlines[element.stop] > cumulative_headlines[element.first]
        )
        return (
            element.may_wrap and has_headline and 2 * char_count > cumulative_chars[-1]
        )

    def is_content_candidate(line: Line) -> bool:
        is_prose = line.block.tag == "p" or line.block.tag in HEADING_TAGS
        is_navigation = not is_prose and line.link_chars > MAX_LINK_DENSITY * len(
            line.text
        )
        return not is_navigation and (
            line.block.furniture is None or is_page_wrapper(line.block.furniture)
        )

    return np.array([is_content_candidate(line) for line in lines], bool)


def _find_content_regions(lines: list[Line], dense_chars: np.ndarray) -> list[Element]:
    """Find the element with the most dense text and expand it to its enclosing article or sibling sections."""
    scores: Counter[Element] = Counter()
    for index in np.flatnonzero(dense_chars):
        container = _get_container(lines[index].block)
        for weight in ANCESTOR_WEIGHTS:
            scores[container] += weight * dense_chars[index]
            if container.tag == "article" or not container.parent:
                break
            container = container.parent.block
    if not scores:
        return []

    best, _ = scores.most_common(1)[0]
    if best.article and best.article.tag == "article":
        return [best.article]
    return _expand_to_siblings(lines, best, dense_chars > 0)


def _expand_to_siblings(
    lines: list[Line], region: Element, is_dense: np.ndarray
) -> list[Element]:
    """Return the region and its matching siblings that contain any dense text at any depth, in document order.

    Elements without a class match regardless of their content, so for those, expansion stops at a likely
    comment thread: a sibling with no text of its own but several nested containers with text.
    """
    dense_elements: set[Element] = set()
    for index in np.flatnonzero(is_dense):
        element = lines[index].block
        while element and element not in dense_elements:
            dense_elements.add(element)
            element = element.parent
    siblings = sorted(
        (
            other
            for other in dense_elements
            if _sibling_signature(other) == _sibling_signature(region)
        ),
        key=lambda other: other.first,
    )
    if region.tag == "section" or region.classes:
        return siblings

    def continues_article(sibling: Element) -> bool:
        containers = {
            _get_container(lines[index].block)
            for index in range(sibling.first, sibling.stop)
            if is_dense[index]
        }
        return sibling in containers or len(containers) == 1

    position = siblings.index(region)
    before, after = (
        list(takewhile(continues_article, side))
        for side in (reversed(siblings[:position]), siblings[position + 1 :])
    )
    return [*reversed(before), region, *after]


def _get_container(block: Element) -> Element:
    """Return the element that groups a line with its neighbours: a paragraph's container or a multi-line block."""
    container = block
    if block.stop - block.first == 1 and block.parent and block is not block.article:
        container = block.parent.block
    while container.tag in PROSE_TAGS:
        container = container.parent.block
    return container


def _sibling_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.classes


def _select_region_lines(
    lines: list[Line], region: Element, is_dense: np.ndarray
) -> Iterator[int]:
    """Yield indices from the region's first dense line to its last, plus surrounding lines marked up as content."""
    dense_indices = np.flatnonzero(is_dense[region.first : region.stop]) + region.first
    signatures = {_sibling_signature(lines[index].block) for index in dense_indices}
    for index in range(region.first, region.stop):
        block = lines[index].block
        has_content_markup = (
            block.tag in PROSE_TAGS
            or block.tag in CELL_TAGS
            or _sibling_signature(block) in signatures
        )
        if (
            has_content_markup
            or region.tag == "article"
            or dense_indices[0] <= index <= dense_indices[-1]
        ):
            yield index


def _prepend_headline(
    lines: list[Line], is_candidate: np.ndarray, selected: list[int]
) -> list[int]:
    """If the selection has no headline, prepend a closely preceding one and the candidate lines in between."""
    if not selected or any(lines[index].block.tag == "h1" for index in selected):
        return selected
    preceding = [
        index
        for index in range(max(selected[0] - MAX_HEADLINE_DISTANCE, 0), selected[0])
        if is_candidate[index]
    ]
    return [
        *dropwhile(lambda index: lines[index].block.tag != "h1", preceding),
        *selected,
    ]
