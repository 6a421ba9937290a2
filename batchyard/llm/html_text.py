"""Extract the main text of web pages using the line-block text density algorithm.

After markup is stripped, an article is a dense span of long lines, while the rest of the page
consists of sparse, short lines. The sliding-window sum of line lengths surges above a threshold
where the article begins and drops to zero where it ends. The sums cover the whole page: semantic
markup (article and main elements) only changes how lines are weighted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence, Set
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchyard.errors import require_positive
from batchyard.llm.markup import Line, extract_page_lines
from batchyard.llm.tasks import annotate_rows, to_utf8_bytes

WINDOW_LINES = 3
# Surge threshold as a fraction of the page's largest window sum, so short articles are found too.
SURGE_RATIO = 0.5
# A window with this many characters always counts as a surge.
SURGE_CHARS = 400
# A span next to a surge needs only this fraction of those characters to count as a continuation.
CONTINUATION_RATIO = 0.1
# Minimum number of links, with no prose between them, that form a link list.
MIN_LIST_LINKS = 3
# Weights of a semantic region with a headline, and of unmarked text outside it or a main element.
STORY_WEIGHT, BESIDE_STORY_WEIGHT = 2, 0.25
# An article without a headline may only be a teaser, so text outside it is penalized less.
OUTSIDE_ARTICLE_WEIGHT = 0.5

_PageRegion = tuple[int, int | None]


def find_dense_spans(
    lengths: Sequence[int], window: int, surge_chars: int
) -> Iterator[range]:
    """Yield the line ranges, delimited by empty windows, that reach the surge threshold."""
    window_sums = [
        sum(lengths[start : start + window]) for start in range(len(lengths) + 1)
    ]
    threshold = max(1, min(surge_chars, SURGE_RATIO * max(window_sums)))
    span_start, is_dense = 0, False
    for start, total in enumerate(window_sums):
        if total >= threshold:
            is_dense = True
        elif total == 0:
            if is_dense:
                yield range(
                    next(i for i in range(span_start, start) if lengths[i]), start
                )
            span_start, is_dense = start, False


def _find_link_list_lines(lines: list[Line]) -> set[int]:
    """Return the indices of lines that belong to link lists."""
    link_list_indices = set()
    text_indices = (i for i, line in enumerate(lines) if line.text)
    for has_prose, group in groupby(text_indices, lambda i: lines[i].prose_chars > 0):
        run = list(group)
        if not has_prose and sum(lines[i].links for i in run) >= MIN_LIST_LINKS:
            link_list_indices.update(run)
    return link_list_indices


def _gap_between(span_a: range, span_b: range) -> range:
    return range(min(span_a.stop, span_b.stop), max(span_a.start, span_b.start))


class _LineLengthDistribution:
    """A page's line lengths and its text spans, delimited by empty windows.

    Each line belongs to one page region: an article with a headline, the group of articles without
    one, the rest of the main element, or the unmarked remainder of the page.
    """

    def __init__(self, lines: list[Line], window: int, surge_chars: int):
        self._lines = lines
        self._window = window
        self._surge_chars = surge_chars
        self._listed = _find_link_list_lines(lines)
        self._lengths = [self._length(i) for i in range(len(lines))]
        self._stretches = list(find_dense_spans(self._lengths, window, surge_chars=1))
        self._headlines = {i for i, line in enumerate(lines) if line.block == "h1"}
        self._titled = {
            (lines[i].prominence, lines[i].article) for i in self._headlines
        }

    def main_lines(self) -> list[Line]:
        """Return the lines of the dense spans, their continuations and their headline."""
        if not self._stretches:
            return []
        dense_spans = self._surges()
        spans_by_region = defaultdict(list)
        selected = set()
        for span in self._stretches:
            spans_by_region[self._part(span.start)].append(span)
        for region, spans in spans_by_region.items():
            selected.update(self._continued(region, spans, dense_spans))
            selected.update(self._continued(region, spans[::-1], dense_spans))
        if self._headlines.isdisjoint(selected):
            selected.update(self._headline_above(min(selected)))
        last = max(selected)
        is_subheading = self._lines[last].is_heading and last not in self._headlines
        if is_subheading and not self._listed.isdisjoint((last + 1, last + 2)):
            # A trailing heading belongs to the link list below it.
            selected.remove(last)
        return [self._lines[i] for i in sorted(selected)]

    def _length(self, index: int) -> int:
        line = self._lines[index]
        is_standalone_link = (
            line.prominence and not line.prose_chars and index not in self._listed
        )
        return (
            len(line.text.replace(" ", "")) if is_standalone_link else line.prose_chars
        )

    def _part(self, index: int) -> _PageRegion:
        region = self._lines[index].prominence, self._lines[index].article
        return region if region in self._titled else (region[0], None)

    def _surges(self) -> set[range]:
        """Return the spans that are dense after weighting, plus the highest-scoring span."""
        regions = {self._part(i) for i, length in enumerate(self._lengths) if length}
        semantic_regions = regions - {(0, None)}
        has_main_content = any(
            region[0] == 1 or region in self._titled for region in semantic_regions
        )
        outside_weight = (
            BESIDE_STORY_WEIGHT
            if has_main_content
            else OUTSIDE_ARTICLE_WEIGHT if semantic_regions else 1
        )
        weighted = list(self._lengths)
        for span in self._stretches:
            unmarked_weight = outside_weight if self._headlines.isdisjoint(span) else 1
            for i in span:
                if not self._lines[i].prominence:
                    weighted[i] = math.ceil(weighted[i] * unmarked_weight)
                elif self._part(i) in self._titled:
                    weighted[i] *= STORY_WEIGHT
        best_span = max(
            self._stretches, key=lambda span: sum(weighted[i] for i in span)
        )
        return {best_span, *find_dense_spans(weighted, self._window, self._surge_chars)}

    def _continued(
        self, region: _PageRegion, spans: list[range], dense_spans: Set[range]
    ) -> Iterator[int]:
        """Yield line indices of a region's dense spans and continuations, in ``spans`` order.

        A span too short to be a continuation is kept if one follows it before any link list.
        """
        last_selected = last_skipped = None
        for span in spans:
            if last_skipped and not self._listed.isdisjoint(
                _gap_between(last_skipped, span)
            ):
                last_selected = None
            if span in dense_spans or (last_selected and self._is_sequel(span)):
                gap_indices = (
                    set(_gap_between(last_selected or span, span)) - self._listed
                )
                yield from (i for i in gap_indices if self._part(i) == region)
                yield from span
                last_selected, last_skipped = span, None
            else:
                last_skipped = span

    def _is_sequel(self, span: range) -> bool:
        """Return whether a span is long enough, or has article text or a main-element paragraph."""
        lines = self._lines[span.start : span.stop]
        if (
            sum(line.prose_chars for line in lines)
            >= CONTINUATION_RATIO * self._surge_chars
        ):
            return True
        return any(
            line.prominence == 2 or not line.is_loose
            for line in lines
            if line.prominence
        )

    def _headline_above(self, first_index: int) -> range:
        """Return the nearest span with a headline above line ``first_index``."""
        first_line = self._lines[first_index]
        for span in reversed(self._stretches):
            if span.stop <= first_index and not self._headlines.isdisjoint(span):
                # A headline outside a semantic region that has its own heading is the site name.
                is_outside = (
                    first_line.prominence and not self._lines[span.start].prominence
                )
                return range(0) if is_outside and first_line.is_heading else span
        return range(0)


def extract_page_text(
    page: str, window: int = WINDOW_LINES, surge_chars: int = SURGE_CHARS
) -> str:
    """Return the main text of a single page, with one line per block."""
    lines = extract_page_lines(page)
    if not any(line.prose_chars for line in lines):
        # Some sites wrap the whole page in a form.
        lines = extract_page_lines(page, inside_forms=True)
        lines = lines if any(line.prominence for line in lines) else []
    main_lines = _LineLengthDistribution(lines, window, surge_chars).main_lines()
    return "\n".join(line.text for line in main_lines if line.text)


def extract_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, surge_chars: int = SURGE_CHARS
) -> DataFrame:
    """Extract the article text of each web page from its ``html`` column.

    Adds ``text`` and ``n_chars``, its length in code points. Menus, page headers, footers,
    sidebars, notices, ads, forms, scripts, styles and reader comments are removed. Blocks appear
    in page order, one per line, with character references decoded and whitespace collapsed.
    A page that is null, empty or has no article produces an empty string. Pages are never
    truncated, and malformed markup is tolerated.
    """
    require_positive(window=window, surge_chars=surge_chars)

    def extract(page: bytes) -> tuple[str]:
        return (
            extract_page_text(
                page.decode("utf-8-sig", errors="replace"), window, surge_chars
            ),
        )

    extracted = annotate_rows(pages, [to_utf8_bytes("html")], "text string", extract)
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))
