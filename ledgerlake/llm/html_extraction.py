"""Main-text extraction using tag-path ratios (Wu et al., "Web News Extraction via Path Ratios", CIKM 2013).

An article's paragraphs share a tag path from the root and contain far more text and punctuation than menus do.
Text length and punctuation count are therefore aggregated per path, as totals and as per-block averages. These
four ratios are smoothed across the paths in a container, so headings and lists inherit weight from nearby
paragraphs. They are then combined into one score, which is thresholded relative to the best-scoring path.

Pages are processed independently, so extraction takes a single pass with no shuffle.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.html_blocks import CONTAINER_TAGS, Block, Element, parse_blocks
from ledgerlake.llm.html_names import BOILERPLATE_NAMES, HEADER_NAMES
from ledgerlake.llm.rows import limit_arrow_batch_size

# Tags that mark non-article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Weight of text outside the element marked as the article. If none is marked, the smallest element
# containing the headline and two paragraph-length blocks is used instead.
OUTSIDE_WEIGHT = 0.02
PARAGRAPH_CHARS = 120
# A heading more than this many blocks before the body text is treated as the site name, not the headline.
MAX_LEAD_BLOCKS = 4
# A comment thread has at least MIN_POSTS posts, each starting with a short byline (a name and a date).
MIN_POSTS = 3
BYLINE_CHARS = 40

_PUNCTUATION_RE = re.compile("[.,;:!?。，、！？]")
# Headings of comment sections and related-article lists, in English, German, French and Spanish.
_BOILERPLATE_HEADING_RE = re.compile(
    r"(?:\d+ |reader )?(?:comments?|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|\d+ (?:replies|responses)|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)


def extract_main_text(
    pages: DataFrame,
    threshold: float = 0.6,
    smoothing: float = 0.8,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Return ``pages`` with each row's article text in ``text_col``, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in document order; ``<br>`` ends a block. Unclosed tags and truncated pages are parsed on a
    best-effort basis. Null or empty HTML and boilerplate-only pages produce an empty string.

    A tag path counts as content if it scores at least ``threshold`` times the best score, so ties are kept.
    ``smoothing`` is the weight used to interpolate a path's ratios with the maximum ratios in its container.
    """

    @F.arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(page.as_py() or "", threshold, smoothing)
                for page in html
            ],
            pa.string(),
        )

    return limit_arrow_batch_size(pages).withColumn(
        text_col, extract_text_udf(html_col)
    )


def extract_page_text(html: str, threshold: float = 0.6, smoothing: float = 0.8) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    blocks, elements = parse_blocks(html)
    paths = _aggregate_tag_paths(blocks, elements)
    if not paths:
        return ""
    scores = list(map(_geometric_mean, _smooth_ratios(paths, smoothing, threshold)))
    min_score = threshold * max(scores)
    content_indices = sorted(
        idx
        for path, score in zip(paths, scores)
        if score >= min_score
        for idx in path.blocks
    )
    return "\n".join(blocks[idx].text for idx in content_indices)


@dataclass
class _TagPath:
    container: int
    leaf: str
    weight: float
    blocks: list[int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0

    def is_link_list(self) -> bool:
        return self.leaf != "h1" and self.link_chars >= 0.6 * self.chars

    def ratios(self) -> list[float]:
        """Return the four weighted ratios, adding one punctuation mark per block so unpunctuated text still scores."""
        chars = self.chars - self.link_chars + 1
        marks = self.punctuation + len(self.blocks)
        return [
            self.weight * value
            for value in (
                chars,
                marks,
                chars / len(self.blocks),
                marks / len(self.blocks),
            )
        ]


def _aggregate_tag_paths(
    blocks: list[Block], elements: list[Element]
) -> list[_TagPath]:
    """Aggregate block statistics by tag path, excluding boilerplate and paths that are mostly links.

    Each path segment is a tag plus its name tokens. Unnamed containers are distinguished by position; otherwise
    the article, sidebar and comments of a page built from bare ``div`` elements would share a path.
    """
    weights, article = _compute_element_weights(blocks, elements)
    id_by_key: dict[tuple, int] = {}
    path_ids, container_ids = {None: -1}, {}
    for element in elements:
        is_container = element.tag in CONTAINER_TAGS and (
            element.last - element.first > 1 or _is_top_level(element)
        )
        if article and _encloses(article, element):
            is_container = element is article or element.parent is None
        position = (
            element.first
            if is_container and not element.names and element.tag != "section"
            else None
        )
        path_key = (
            path_ids[element.parent],
            element.tag,
            element.names,
            position,
            weights[element],
        )
        path_ids[element] = id_by_key.setdefault(path_key, len(id_by_key))
        container_ids[element] = (
            path_ids[element] if is_container else container_ids[element.parent]
        )

    paths: dict[int, _TagPath] = {}
    for idx, (text, link_chars, element) in enumerate(blocks):
        path = paths.setdefault(
            path_ids[element],
            _TagPath(container_ids[element], element.tag, weights[element]),
        )
        path.blocks.append(idx)
        path.chars += len(text)
        path.link_chars += link_chars
        path.punctuation += len(_PUNCTUATION_RE.findall(text))
    return [path for path in paths.values() if path.weight and not path.is_link_list()]


def _geometric_mean(ratios: list[float]) -> float:
    return math.prod(ratios) ** (1 / len(ratios))


def _smooth_ratios(
    paths: list[_TagPath], smoothing: float, threshold: float
) -> list[list[float]]:
    """Interpolate each path's ratios with the maximum ratios in its container.

    Paths that lie between the best-scoring container's blocks, or between those blocks and the headline, are grouped
    with it. So is any container that meets the threshold on its own, which keeps its headings with their paragraphs.
    """
    raw_ratios = [path.ratios() for path in paths]
    scores = list(map(_geometric_mean, raw_ratios))
    best_score = max(scores)
    best_id = paths[scores.index(best_score)].container
    kept_ids = {
        path.container
        for path, score in zip(paths, scores)
        if score >= threshold * best_score
    }
    block_indices = [
        idx for path in paths if path.container == best_id for idx in path.blocks
    ]
    first, last = min(block_indices), max(block_indices)
    headline_indices = (
        idx
        for path in paths
        if path.leaf == "h1" and path.weight == 1
        for idx in path.blocks
    )
    headline_idx = max(
        (idx for idx in headline_indices if first - MAX_LEAD_BLOCKS <= idx <= last),
        default=first,
    )
    first = min(first, headline_idx)
    group_ids = [
        (
            best_id
            if path.container in kept_ids
            or first <= path.blocks[0] <= path.blocks[-1] <= last
            else path.container
        )
        for path in paths
    ]
    max_ratios = defaultdict(lambda: [0.0] * len(raw_ratios[0]))
    for group_id, ratios in zip(group_ids, raw_ratios):
        max_ratios[group_id] = list(map(max, max_ratios[group_id], ratios))
    return [
        [
            (1 - smoothing) * ratio + smoothing * max_ratio
            for ratio, max_ratio in zip(ratios, max_ratios[group_id])
        ]
        for group_id, ratios in zip(group_ids, raw_ratios)
    ]


def _compute_element_weights(
    blocks: list[Block], elements: list[Element]
) -> tuple[dict[Element, float], Element | None]:
    """Return markup-based element weights, from 0 (boilerplate) to 1, and the marked article element, if any."""
    page = _PageOutline(blocks, elements)
    boilerplate = page.furniture()

    def article_priority(element: Element) -> tuple:
        return (
            element in page.around_headline,
            element.landmark == "article",
            page.chars(element),
        )

    # Teasers are often marked as articles too, but are short and have no headline.
    body_chars = sum(
        len(text) - link_chars
        for text, link_chars, element in blocks
        if element not in boilerplate
    )
    candidates = [
        element
        for element in elements
        if element not in boilerplate
        and (element in page.around_headline or 5 * page.chars(element) >= body_chars)
    ]
    article = max(
        (element for element in candidates if element.landmark),
        key=article_priority,
        default=None,
    )
    content_root = (
        article or page.smallest_headed(candidates, paragraphs=2) or elements[0]
    )
    weights = {
        element: 1 if _encloses(content_root, element) else OUTSIDE_WEIGHT
        for element in elements
    }
    return weights | dict.fromkeys(boilerplate, 0), article


class _PageOutline:
    """Locates a page's headline, body text and boilerplate."""

    def __init__(self, blocks: list[Block], elements: list[Element]):
        self._blocks, self._elements = blocks, elements
        lengths = [len(block.text) - block.link_chars for block in blocks]
        self._chars_before = [0, *accumulate(lengths)]
        self._paragraphs_before = [
            0,
            *accumulate(length >= PARAGRAPH_CHARS for length in lengths),
        ]
        self.around_headline = {
            element
            for element in elements
            if element.tag == "h1" or element.landmark == "main"
        }
        for element in reversed(elements):
            if element in self.around_headline:
                self.around_headline.add(element.parent)

    def chars(self, element: Element) -> int:
        return self._chars_before[element.last] - self._chars_before[element.first]

    def smallest_headed(
        self, elements: list[Element], paragraphs: int
    ) -> Element | None:
        """Return the innermost element containing the headline and at least ``paragraphs`` paragraph-length blocks."""
        candidates = (
            element for element in reversed(elements) if element in self.around_headline
        )
        return next(
            (
                elem
                for elem in candidates
                if self._paragraphs(elem.first, elem.last) >= paragraphs
            ),
            None,
        )

    def furniture(self) -> set[Element]:
        """Return the elements identified as boilerplate by markup or structure, including their descendants."""
        boilerplate = self._threads()
        nearest_landmark = {None: None}
        for element in self._elements:
            parent_landmark = nearest_landmark[element.parent]
            nearest_landmark[element] = element if element.landmark else parent_landmark
            is_header = element.tag == "header" or not HEADER_NAMES.isdisjoint(
                element.names
            )
            is_boilerplate = (
                element.tag in BOILERPLATE_TAGS
                or not BOILERPLATE_NAMES.isdisjoint(element.names)
                or (is_header and not nearest_landmark[element])
                or self._is_response(element, parent_landmark)
            )
            if (
                element.parent in boilerplate
                or is_boilerplate
                and not self._is_layout(element)
            ):
                boilerplate.add(element)
        return boilerplate

    def _paragraphs(self, start: int, end: int) -> int:
        return self._paragraphs_before[end] - self._paragraphs_before[start]

    def _is_layout(self, element: Element) -> bool:
        """Return whether the element is a layout wrapper, even if it is a form or has a name like "sidebar-left".

        A wrapper contains the headline and either holds most of the text or is a landmark.
        """
        has_most_text = 2 * self.chars(element) > self._chars_before[-1]
        return element in self.around_headline and (
            has_most_text or element.landmark is not None
        )

    def _is_response(self, element: Element, landmark: Element | None) -> bool:
        """Return whether the element follows body text and is a nested article or has a boilerplate heading."""
        if (
            element.tag not in CONTAINER_TAGS
            or element in self.around_headline
            or element.first == element.last
        ):
            return False
        if not self._paragraphs(landmark.first if landmark else 0, element.first):
            return False
        if landmark and landmark.landmark == element.landmark == "article":
            return True
        first_block = self._blocks[element.first]
        return first_block.element.tag in HEADING_TAGS and bool(
            _BOILERPLATE_HEADING_RE.fullmatch(first_block.text)
        )

    def _threads(self) -> set[Element]:
        """Find unmarked comment threads: elements after the headline's container with only posts and optional title."""
        article = self.smallest_headed(self._elements, paragraphs=1)
        post_sizes = defaultdict(list)
        for element in self._elements if article else ():
            if (
                element.first >= article.last
                and element.last - element.first > 1
                and element.tag in ("div", "li")
            ):
                byline = self._blocks[element.first]
                if (
                    len(byline.text) <= BYLINE_CHARS
                    and byline.element.tag not in HEADING_TAGS
                ):
                    post_sizes[element.parent].append(element.last - element.first)
        return {
            thread
            for thread, sizes in post_sizes.items()
            if len(sizes) >= MIN_POSTS
            and sum(sizes) + 1 >= thread.last - thread.first
            and thread.first >= article.last
        }


def _is_top_level(element: Element) -> bool:
    return element.parent is None or element.parent.parent is None


def _encloses(outer: Element, inner: Element) -> bool:
    return outer.first <= inner.first and inner.last <= outer.last
