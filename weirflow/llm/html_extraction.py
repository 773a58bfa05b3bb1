"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

A *line* is the text between two block-level tags, so minified HTML needs no special handling. Each
line is scored by its character-to-tag ratio. The ratios are Gaussian-smoothed and split into a high
and a low cluster. Every line in the high cluster is kept regardless of position, along with short
paragraphs in the same containers. Lines marked up as boilerplate (menus, ads, etc.) get a ratio of
0. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from weirflow.llm.batches import as_bytes, iter_chunks
from weirflow.llm.corpus import restore_columns, with_original

SMOOTHING_LINES = 1.0
_REGION_SHARE = 0.8

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
_ASIDE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_TAGS = _ASIDE_TAGS | {"form", "header"}
_ROOT_TAGS = {"", "html", "body"}
_LANDMARK_TAGS = {"article", "main"}
_LAYOUT_TAGS = set(
    "address article center details div fieldset hgroup hr main section summary table tbody td "
    "tfoot th thead tr".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _ROOT_TAGS | _LAYOUT_TAGS
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_LABELS = set(
    "ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr header "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_text(pages: DataFrame, *, smoothing: float = SMOOTHING_LINES) -> DataFrame:
    """Extract the main content of `html` into a `text` column, replacing any existing one.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space. `smoothing` is the standard deviation of the Gaussian kernel, in lines.

    Null, empty or boilerplate-only HTML yields an empty string. Malformed HTML is parsed on a
    best-effort basis, and long pages are not truncated. Each input row, including duplicates,
    produces one output row, and other columns pass through unchanged. If a page has several
    text-dense regions, all of them are included.
    """
    if smoothing <= 0:
        raise ValueError("The smoothing must be positive")

    def extract_batch(html: pa.Array) -> pa.Array:
        raw_pages = (
            page for chunk in iter_chunks(html) for page in as_bytes(html[chunk])
        )
        texts = (
            extract_main_text(page.decode(errors="replace"), smoothing)
            for page in raw_pages
        )
        return pa.array(texts, pa.string(), size=len(html))

    text = arrow_udf(extract_batch, "string")("html")
    return restore_columns(with_original(pages, html="string"), pages, text=text)


def extract_main_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Extract the main text from a single HTML page."""
    page = _PageParser.read(html)
    lines = page.lines
    plain_chars = np.array([line.plain_chars for line in lines], dtype=np.int64)
    eligible = ~_build_boilerplate_mask(page, plain_chars)
    plain_chars *= eligible
    if not plain_chars.any():
        return ""
    ratios = _gaussian_smooth(
        plain_chars / [max(line.tags, 1) for line in lines], smoothing
    )
    content_chars = plain_chars * (
        ratios >= _find_cluster_threshold(ratios[plain_chars > 0])
    )
    selected_indices = np.flatnonzero(
        _build_content_mask(page, content_chars, eligible) & eligible
    )
    return " ".join(lines[i].text for i in selected_indices if not lines[i].is_link)


@dataclass(eq=False)
class _Element:
    """An HTML element spanning the line range [`first`, `end`)."""

    tag: str
    parent: _Element | None
    first: int
    end: int = 0
    labels: str = ""
    is_furniture: bool = False
    is_unseen: bool = False

    @property
    def lines(self) -> slice:
        return slice(self.first, self.end)

    def lineage(self) -> Iterator[_Element]:
        """Yield this element and then its ancestor blocks, innermost first."""
        element: _Element | None = self
        while element:
            yield element
            element = element.parent


@dataclass
class _Line:
    text: str
    plain_chars: int
    tags: int
    block: _Element

    @property
    def is_link(self) -> bool:
        """Whether this line is a navigation link rather than prose containing a link."""
        is_prose = self.block.tag == "p" or self.block.tag in _HEADING_TAGS
        return not is_prose and self.plain_chars * 4 < len(self.text)


class _PageParser(HTMLParser):
    """HTML parser that collects lines and blocks, closing any unclosed tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.blocks = [_Element("", None, 0)]
        self._block = self.blocks[0]
        self._open = [self._block]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = self._tags = 0

    @classmethod
    def read(cls, html: str) -> _PageParser:
        page = cls()
        # Truncate overlong character references, which can exceed Python's int conversion limit.
        page.feed(_OVERLONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")))
        page.close()
        while page._open:
            page._close_innermost()
        return page

    @cached_property
    def headline(self) -> _Element | None:
        """The `h1` with the most text under it, ranking site names and teaser titles last."""
        nearest_boilerplate: dict[_Element, _Element | None] = {}
        for block in self.blocks:
            nearest_boilerplate[block] = (
                block if block.is_furniture else nearest_boilerplate.get(block.parent)
            )
        heading, chars_by_heading = None, Counter()
        for line in self.lines:
            if line.block.tag == "h1" and line.plain_chars:
                heading = line.block
            boilerplate = nearest_boilerplate[line.block]
            if heading and (not boilerplate or boilerplate.first <= heading.first):
                chars_by_heading[heading] += line.plain_chars

        def rank_heading(heading: _Element) -> tuple[bool, int]:
            tags = {block.tag for block in heading.lineage()}
            is_boilerplate = heading.is_furniture or heading.parent.is_furniture
            return (
                bool(tags & _ASIDE_TAGS)
                or (is_boilerplate and not tags & _LANDMARK_TAGS),
                -chars_by_heading[heading],
            )

        return min(chars_by_heading, key=rank_heading, default=None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].is_unseen:
            self._end_line()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._block.tag, ()):
                self._close(self._block.tag)
        self._tags += 1
        if tag == "br":
            self._parts.append(" ")
        elif tag not in _VOID_TAGS and (
            tag != "a" or any(name == "href" for name, _ in attrs)
        ):
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._open_tags[tag] and tag not in _ROOT_TAGS:
            self._close(tag)
        elif tag in ("p", "br"):
            self._parts.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._parts.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![` as the start of a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        element = _Element(
            tag, self._block, len(self.lines), is_furniture=tag in _BOILERPLATE_TAGS
        )
        element.is_unseen = self._open[-1].is_unseen or tag in _NON_TEXT_TAGS
        if attributes and tag not in _ROOT_TAGS:
            element.labels = attributes.get("class") or ""
            element.is_furniture |= _has_boilerplate_label(attributes)
            element.is_unseen |= _is_hidden(attributes)
        if tag not in _BLOCK_TAGS:
            element.is_unseen |= element.is_furniture
        elif not element.is_unseen:
            self.blocks.append(element)
            self._block = element
        self._open.append(element)
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> None:
        while self._close_innermost() != tag:
            pass

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._block:
            self._end_line()
            element.end = len(self.lines)
            self._block = element.parent or element
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            plain_chars = max(len(text) - self._link_chars, 0)
            self.lines.append(_Line(text, plain_chars, self._tags, self._block))
            self._tags = 0
        self._parts, self._link_chars = [], 0


def _has_boilerplate_label(attributes: dict[str, str | None]) -> bool:
    labels = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    return any(
        word.lower() in _BOILERPLATE_LABELS for word in _LABEL_WORD.findall(labels)
    )


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _build_line_mask(elements: Sequence[_Element], n_lines: int) -> np.ndarray:
    """Return a boolean mask of the lines inside any of the given elements."""
    depth_deltas = np.zeros(n_lines + 1, dtype=np.int64)
    for element in elements:
        depth_deltas[element.first] += 1
        depth_deltas[element.end] -= 1
    return depth_deltas.cumsum()[:-1] > 0


def _build_boilerplate_mask(page: _PageParser, plain_chars: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the lines marked up as boilerplate."""
    ancestors = list(page.headline.lineage()) if page.headline else []
    landmarks = [block for block in ancestors if block.tag in _LANDMARK_TAGS]
    # A form or "has-sidebar" enclosing the headline and its article is a wrapper, not boilerplate.
    wrappers = {
        block
        for block in ancestors
        if 4 * plain_chars[block.lines].sum() >= plain_chars.sum()
    }
    is_teaser = any(
        block.tag in _ASIDE_TAGS and block not in wrappers for block in ancestors
    )
    if headline_in_landmark := bool(landmarks) and not is_teaser:
        wrappers = set(landmarks[0].lineage())
    boilerplate = [
        block for block in page.blocks if block.is_furniture and block not in wrappers
    ]
    is_boilerplate = _build_line_mask(boilerplate, len(page.lines))
    if headline_in_landmark:
        is_boilerplate[page.headline.lines] = False
    return is_boilerplate


def _gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def _find_cluster_threshold(ratios: np.ndarray) -> float:
    """Find the boundary between two k-means clusters, with the lower centroid fixed at zero."""
    threshold = 0.0
    while (new_threshold := ratios[ratios >= threshold].mean() / 2) > threshold:
        threshold = new_threshold
    return threshold


def _build_content_mask(
    page: _PageParser, content_chars: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the high-ratio lines, expanded to cover their containers."""
    containers = _find_containers(page)
    dense_indices = np.flatnonzero(content_chars)
    prefix_sums = np.concatenate([[0], content_chars.cumsum()]).tolist()
    # Include the block with most of the high-ratio text to keep sections of only short paragraphs.
    main_block = next(
        block
        for block in reversed(page.blocks)
        if prefix_sums[block.end] - prefix_sums[block.first]
        >= _REGION_SHARE * prefix_sums[-1]
    )
    selected = {
        containers[main_block],
        *(containers[page.lines[i].block] for i in dense_indices),
    }
    if page.headline and eligible[page.headline.lines].any():
        headline_container = containers[page.headline]
        selected.add(
            headline_container if headline_container.tag == "article" else page.headline
        )
    mask = _build_line_mask(
        [block for block in selected if block.tag not in _ROOT_TAGS], len(page.lines)
    )
    if root_indices := [
        i for i in dense_indices if containers[page.lines[i].block].tag in _ROOT_TAGS
    ]:
        mask |= _expand_to_adjacent_prose(page.lines, root_indices, eligible)
    return mask


def _find_containers(page: _PageParser) -> dict[_Element, _Element]:
    """Map each block to its enclosing `article`, the headline's parent, or its layout block."""
    headline_parent = page.headline.parent if page.headline else None
    containers: dict[_Element, _Element] = {}
    for block in page.blocks:
        outer = containers.get(block.parent, block)
        in_article = outer.tag == "article" or (
            outer is headline_parent and outer.tag not in _ROOT_TAGS
        )
        inherits_container = block.tag != "article" and (
            in_article or block.tag in _PROSE_TAGS
        )
        containers[block] = outer if inherits_container else block
    return containers


def _expand_to_adjacent_prose(
    lines: Sequence[_Line], dense_indices: Sequence[int], eligible: np.ndarray
) -> np.ndarray:
    """Return a boolean mask spanning the root-level high-ratio lines and any adjacent prose."""
    boundaries = np.flatnonzero(
        ~(eligible & [line.block.tag in _PROSE_TAGS for line in lines])
    )
    indices = np.arange(len(lines))
    lower_bound = boundaries[boundaries < dense_indices[0]].max(initial=-1)
    upper_bound = boundaries[boundaries > dense_indices[-1]].min(initial=len(lines))
    return (lower_bound < indices) & (indices < upper_bound)
