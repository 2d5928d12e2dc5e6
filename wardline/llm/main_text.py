"""Main text extraction from web pages using the line-block distribution (Chen, 2010).

With the markup stripped, a page is a sequence of lines, many of them blank. Text density is the
sum of the text lengths over a sliding window of lines. An article appears as a dense region that
reaches a threshold and ends where the density drops to zero.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.documents import utf8_bytes
from wardline.llm.html_lines import HEADING_TAGS, ElementContext, Line, extract_lines

WINDOW_LINES = 3
# A dense region must reach both this many characters and this fraction of the page's peak density.
DENSITY_THRESHOLD_CHARS = 200
DENSITY_THRESHOLD_RATIO = 0.5
# A line with at least this link density is a menu entry, unless it is an article's paragraph or heading.
MENU_LINK_DENSITY = 0.7


def extract_main_text(
    pages: DataFrame,
    window_lines: int = WINDOW_LINES,
    threshold_chars: int = DENSITY_THRESHOLD_CHARS,
) -> DataFrame:
    """Add or replace the ``text`` column with the article extracted from each row's full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in page order. A null or empty page, or one without an article, yields an empty
    string. Rows are processed independently without a shuffle, so duplicates are preserved and
    empty input gives empty output. Regions of equal density are all kept.
    """

    @F.arrow_udf("string")
    def extract_articles(html_batch: pa.Array) -> pa.Array:
        decoded = (html.as_py().decode(errors="replace") for html in html_batch)
        return pa.array(
            [
                extract_page_text(page, window_lines, threshold_chars)
                for page in decoded
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_articles(utf8_bytes("html")))


def extract_page_text(
    page: str,
    window_lines: int = WINDOW_LINES,
    threshold_chars: int = DENSITY_THRESHOLD_CHARS,
) -> str:
    """Return the text in the dense regions of a single page."""
    lines = [line for line in extract_lines(page) if not _is_menu_entry(line)]
    non_form_lines = [line for line in lines if not line.context.in_form]
    lines = _filter_to_landmarks(non_form_lines or lines)
    padded_lines = list(_insert_blank_lines(lines, window_lines))
    densities = window_sums([len(text) for text, _ in padded_lines], window_lines)
    peak = max(densities, default=0)
    # Some sites wrap the whole page in a form. Require the full threshold to distinguish that from form labels.
    if not non_form_lines and peak < threshold_chars:
        return ""
    # Cap the threshold at the peak so that short articles are not dropped.
    threshold = min(peak, max(threshold_chars, DENSITY_THRESHOLD_RATIO * peak))
    # Keep a region's containers whole, so an article that resumes after an inset need not reach the threshold again.
    content_boxes = {
        box
        for start, end in find_dense_regions(densities, threshold)
        for _, box in padded_lines[start:end]
    }
    return "\n".join(
        text for text, box in padded_lines if text and box in content_boxes
    )


def window_sums(lengths: Sequence[int], window_lines: int) -> list[int]:
    """Return the total text length of the sliding window starting at each line."""
    return [sum(lengths[start : start + window_lines]) for start in range(len(lengths))]


def find_dense_regions(
    densities: Sequence[int], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end of each run of nonzero densities that reaches ``threshold``.

    Including the whole run keeps the headline and short opening paragraphs.
    """
    start, reached_threshold = 0, False
    for line_no, density in enumerate([*densities, 0]):
        if density == 0:
            if reached_threshold:
                yield start, line_no
            start, reached_threshold = line_no + 1, False
        elif density >= threshold:
            reached_threshold = True


def _is_menu_entry(line: Line) -> bool:
    is_prose = line.context.article is not None and (
        line.context.block == "p" or line.context.block in HEADING_TAGS
    )
    return line.link_chars >= MENU_LINK_DENSITY * len(line.text) and not is_prose


def _filter_to_landmarks(lines: list[Line]) -> list[Line]:
    """Drop boilerplate outside the page's main or article landmarks, if it has any."""
    lines = [line for line in lines if line.context.in_main] or lines
    if all(line.context.article is None for line in lines):
        return lines
    return [
        line
        for line in lines
        if line.context.article is not None or _is_main_headline(line.context)
    ]


def _is_main_headline(context: ElementContext) -> bool:
    return context.in_main and context.block == "h1"


def _insert_blank_lines(
    lines: list[Line], window_lines: int
) -> Iterator[tuple[str, int | None]]:
    """Yield each line's text and article or container ID, with blank lines between unrelated containers.

    Using container boundaries instead of newlines makes the result independent of source formatting.
    """
    lines_per_box = Counter(
        box for *_, context in lines for box in (context.box, context.outer_box)
    )

    def get_container_ids(context: ElementContext) -> set[int]:
        if context.article is not None:
            return {context.article}
        # A section or a single-line container may just be part of its parent container.
        include_parent = context.box_tag == "section" or lines_per_box[context.box] == 1
        return {context.box, context.outer_box} if include_parent else {context.box}

    for previous, (text, _, context) in zip([None, *lines], lines):
        if previous and get_container_ids(previous.context).isdisjoint(
            get_container_ids(context)
        ):
            yield from [("", None)] * (
                window_lines - (previous.context.block in HEADING_TAGS)
            )
        yield text, context.box if context.article is None else context.article
