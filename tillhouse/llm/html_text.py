"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Article content has a high text-to-tag ratio and boilerplate has a low one. Per-line ratios are
smoothed with a Gaussian kernel and clustered into high and low, and the regions around the
high-ratio lines are selected as content. Link text and elements marked up as menus, adverts or
comments are excluded from the text count.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_lines,
)
from tillhouse.llm.tasks import map_rows, sanitise_text

SMOOTHING_LINES = 1.0
# Regions with less than this fraction of the largest region's content are discarded.
MIN_REGION_SHARE = 0.25
# Maximum lines from the title to the article's first region, allowing for a byline and a lead.
MAX_TITLE_DISTANCE = 4
MAX_LINK_DENSITY = 0.8
LANDMARK_TAGS = ("h1", "main", "article")


def extract_main_text(
    pages: DataFrame, smoothing: float = SMOOTHING_LINES
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full ``html``, and its ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are
    joined with a newline. ``smoothing`` is the kernel's standard deviation, in lines.

    Null or empty HTML and pages without content produce an empty string. Malformed markup is
    parsed on a best-effort basis, and pages of any length are streamed through the parser. Each
    input row produces one output row, regardless of id and URL. Other columns are ignored, and
    empty input produces empty output. No shuffle is required.
    """
    extracted_df = map_rows(
        pages,
        lambda html: (extract_text_from_html(html, smoothing),),
        carry=["page_id", "url"],
        arguments=[sanitise_text("html")],
        returns="text string",
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_text_from_html(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    lines, blocks = parse_lines(html)
    chars, link_chars, tag_counts = (
        np.array([(len(line.text), line.link_chars, line.tags) for line in lines])
        .reshape(-1, 3)
        .T
    )
    eligible = _build_eligible_mask(lines, blocks, chars - link_chars)
    ratios = eligible * (chars - link_chars) / np.maximum(tag_counts, 1)
    if not ratios.any():
        return ""
    smoothed = gaussian_smooth(ratios, smoothing)
    # Require a high unsmoothed ratio too, or any advert next to the article would pass.
    density = np.minimum(ratios, smoothed)
    dense_indices = np.flatnonzero(
        density >= min(cluster_threshold(smoothed), density.max())
    )

    title_indices = [i for i in np.flatnonzero(ratios) if lines[i].element.tag == "h1"]
    is_prose = np.array(
        [line.element.tag == "p" or line.element.tag in HEADING_TAGS for line in lines]
    )
    selected = (
        _ranges_to_mask(
            len(lines), _find_content_regions(lines, dense_indices, title_indices)
        )
        & eligible
    )
    selected &= is_prose | (link_chars <= MAX_LINK_DENSITY * chars)
    return "\n".join(lines[i].text for i in np.flatnonzero(selected))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the lower centroid fixed at zero."""
    threshold = 0.0
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _build_eligible_mask(
    lines: list[Line], blocks: list[Element], non_link_chars: np.ndarray
) -> np.ndarray:
    """Return a mask of non-boilerplate lines, restricted to the article if the page marks one.

    When an article has both a title and body text, untitled articles next to or nested in it are
    excluded as reader comments or teasers.
    """
    titles, mains, articles = (
        [b for b in blocks if b.tag == tag] for tag in LANDMARK_TAGS
    )
    is_title = _ranges_to_mask(len(lines), _get_line_ranges(titles))
    count_chars = _make_range_sum(non_link_chars)
    count_titles = _make_range_sum(is_title)
    main_ancestors = _collect_ancestors(mains)
    titled_articles = [article for article in articles if count_titles(article)]
    in_titled_article = _ranges_to_mask(len(lines), _get_line_ranges(titled_articles))
    count_unambiguous_titles = _make_range_sum(
        is_title & in_titled_article & (len(titles) == 1)
    )
    half_total_chars = non_link_chars.sum() / 2

    def is_page_wrapper(block: Element) -> bool:
        if block.tag not in ("article", "div", "form", "section"):
            return block.tag in ("html", "body", "main")
        has_landmark = count_titles(block) or block in main_ancestors
        return bool(
            count_unambiguous_titles(block)
            or (has_landmark and count_chars(block) > half_total_chars)
        )

    boilerplate = (
        block for block in blocks if block.is_furniture and not is_page_wrapper(block)
    )
    eligible = ~_ranges_to_mask(len(lines), _get_line_ranges(boilerplate))
    for landmarks in (mains, articles):
        landmark_mask = eligible & _ranges_to_mask(
            len(lines), _get_line_ranges(landmarks)
        )
        if non_link_chars[landmark_mask].any():
            eligible = landmark_mask
    untitled_articles = (article for article in articles if not count_titles(article))
    article_mask = (
        eligible
        & in_titled_article
        & ~_ranges_to_mask(len(lines), _get_line_ranges(untitled_articles))
    )
    return article_mask if non_link_chars[article_mask & ~is_title].any() else eligible


def _find_content_regions(
    lines: list[Line], dense_indices: np.ndarray, title_indices: list[int]
) -> list[tuple[int, int]]:
    """Return the line ranges around dense lines, including headings and short paragraphs.

    The main region is the one under the title, falling back to the one with the most content.
    Regions with the same tag and classes are treated as parts of the same article.
    """
    cache: dict[Element, Element] = {}
    containers = [_find_container(line.element, cache) for line in lines]
    content_chars = Counter()
    for i in dense_indices:
        content_chars[containers[i]] += len(lines[i].text)
    first_line = {
        container: i for i, container in reversed(list(enumerate(containers)))
    }
    last_line = {container: i for i, container in enumerate(containers)}
    min_chars = MIN_REGION_SHARE * max(content_chars.values())
    regions = [
        container for container, chars in content_chars.items() if chars >= min_chars
    ]

    def find_title(region: Element) -> int | None:
        position = bisect_right(title_indices, last_line[region])
        is_near = (
            position
            and title_indices[position - 1] >= first_line[region] - MAX_TITLE_DISTANCE
        )
        return title_indices[position - 1] if is_near else None

    titled_regions = [region for region in regions if find_title(region) is not None]
    main = (
        min(titled_regions, key=last_line.get)
        if titled_regions
        else max(regions, key=content_chars.get)
    )
    if titled_regions:
        first_line[main] = min(first_line[main], find_title(main))
    matching_regions = (
        region
        for region in regions
        if (region.tag, region.classes) == (main.tag, main.classes)
    )
    return [(first_line[region], last_line[region] + 1) for region in matching_regions]


def _find_container(element: Element, cache: dict[Element, Element]) -> Element:
    """Return the enclosing article, else the nearest multi-line container, else the root."""
    path = []
    while element not in cache and element.parent:
        path.append(element)
        element = element.parent
    container = cache.get(element, element)
    for node in reversed(path):
        is_multiline_container = (
            node.tag in CONTAINER_TAGS and node.end - node.start > 1
        )
        if container.tag != "article" and (
            is_multiline_container or node.tag == "article"
        ):
            container = node
        cache[node] = container
    return container


def _collect_ancestors(elements: Iterable[Element]) -> set[Element]:
    ancestors = set()
    for element in elements:
        while (element := element.parent) and element not in ancestors:
            ancestors.add(element)
    return ancestors


def _make_range_sum(line_values: np.ndarray) -> Callable[[Element], int]:
    """Return a function that sums the values of an element's lines in constant time."""
    prefix_sums = np.append(0, np.cumsum(line_values))
    return lambda element: prefix_sums[element.end] - prefix_sums[element.start]


def _get_line_ranges(elements: Iterable[Element]) -> list[tuple[int, int]]:
    return [(element.start, element.end) for element in elements]


def _ranges_to_mask(length: int, ranges: Iterable[tuple[int, int]]) -> np.ndarray:
    deltas = np.zeros(length + 1, np.int64)
    for start, end in ranges:
        deltas[start] += 1
        deltas[end] -= 1
    return np.cumsum(deltas[:-1]) > 0
