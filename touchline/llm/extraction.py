"""Extract the main text of web pages using the line-block distribution.

Stripping the markup turns a page into a sequence of lines, with blank lines at container
boundaries. Text density is the sum of line lengths over a sliding window. It rises sharply where
the article starts and drops to zero where it ends; the text between the two points is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.markup import Line, extract_text_lines

# Blank lines per container boundary. A window of three bridges the gap to a nested container, but not to a sibling.
_BLANKS_PER_EDGE = 2
_WEIGHT_PER_EMPHASIS = 3
# In characters: a section is longer than an advert, and its first line longer than a comment's signature.
_SECTION_HEIGHT = 200
_SIGNATURE_LENGTH = 80


class _DensityPeak(NamedTuple):
    """A run of non-zero text density, with its maximum window sum, longest line length and container path.

    ``body_height`` is the maximum window sum excluding headlines.
    """

    lines: range
    height: int
    body_height: int
    longest: int
    place: tuple


def main_text(html: Column, window: int = 3, surge_share: float = 0.5) -> Column:
    """Extract the article text from each full HTML page, one block per line in page order.

    The density threshold is ``surge_share`` of the page's highest sum over ``window`` lines, so
    short articles are found as well as long ones. Null, empty and textless pages return an empty
    string. Malformed markup is parsed best-effort, and invalid UTF-8 becomes U+FFFD.
    """

    @F.arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        decoded = ((page.as_py() or b"").decode(errors="replace") for page in pages)
        return pa.array(
            (article(page, window, surge_share) for page in decoded), pa.string()
        )

    return extract_main_text(html.cast("binary"))


def article(page: str, window: int = 3, surge_share: float = 0.5) -> str:
    """Extract the article text from a single page. See :func:`main_text`."""
    lines = _drop_suspected_boilerplate(extract_text_lines(page))
    peaks = list(_find_density_peaks(lines, window))
    if not peaks:
        return ""
    max_height = max(peak.height for peak in peaks)
    threshold = surge_share * max_height
    first_peak = next(peak for peak in peaks if peak.height >= threshold)
    body_peak, threshold = _find_body_start(
        first_peak, peaks, lines, threshold, surge_share
    )
    parent_path = body_peak.place[:-1]
    first_line = next(line for line in lines if _is_within(line.place, parent_path))
    has_shared_heading = (
        bool(parent_path) and first_line.heading and first_line.place == parent_path
    )
    headline_index = next(
        (
            index
            for index in reversed(range(body_peak.lines.stop))
            if lines[index].headline
        ),
        None,
    )
    article_path = (
        () if headline_index is None else _story(headline_index, body_peak, lines)
    )

    def is_article_content(peak: _DensityPeak) -> bool:
        """Return whether a peak belongs to the article, which may resume after an embedded block.

        A peak with the body's container path always does. A sibling container needs several long lines, or
        must be a section under a shared heading. Any other must be a section that reaches the threshold and
        is inside the article container, has several long lines, or is the highest peak.
        """
        if peak == first_peak or peak.place == body_peak.place:
            return True
        has_long_lines = _has_long_lines(peak, threshold)
        is_section = _is_section(peak, lines)
        if peak.place[:-1] == parent_path and (
            has_long_lines or (has_shared_heading and is_section)
        ):
            return True
        in_article = bool(article_path) and _is_within(peak.place, article_path)
        return (
            is_section
            and peak.height >= threshold
            and (in_article or has_long_lines or peak.height == max_height)
        )

    selected = {
        index for peak in peaks if is_article_content(peak) for index in peak.lines
    }
    if article_path or headline_index in first_peak.lines:
        selected.update(
            index
            for index in range(headline_index, body_peak.lines[0])
            if _effective_length(lines[index])
        )
    if (article_path or headline_index == body_peak.lines[0] - 1) and not any(
        lines[index].headline for index in selected
    ):
        selected.add(headline_index)
    return "\n".join(lines[index].text for index in sorted(selected))


def _find_body_start(
    first_peak: _DensityPeak,
    peaks: list[_DensityPeak],
    lines: list[Line],
    threshold: float,
    ratio: float,
) -> tuple[_DensityPeak, float]:
    """Return the first body-text peak and its threshold, given a ``first_peak`` that may be only a headline.

    The search starts in the headline's container and moves outwards, recomputing the threshold at each level.
    A peak outside that container needs several long lines to replace body text next to the headline.
    """
    if first_peak.body_height >= threshold:
        return first_peak, threshold
    later_peaks = peaks[peaks.index(first_peak) + 1 :]
    for depth in reversed(range(len(first_peak.place) + 1)):
        candidates = [
            peak
            for peak in later_peaks
            if peak.body_height and _is_within(peak.place, first_peak.place[:depth])
        ]
        local_threshold = ratio * max(
            peak.body_height for peak in [first_peak, *candidates]
        )
        if first_peak.body_height and depth < len(first_peak.place):
            candidates = [
                peak
                for peak in candidates
                if _has_long_lines(peak, local_threshold) and _is_section(peak, lines)
            ]
        elif first_peak.body_height:
            candidates = [peak for peak in candidates if _is_section(peak, lines)]
        elif depth:
            candidates = [
                peak for peak in candidates if peak.body_height > _SIGNATURE_LENGTH
            ]
        if body_peaks := [
            peak for peak in candidates if peak.body_height >= local_threshold
        ]:
            return (
                first_peak
                if first_peak.body_height >= local_threshold
                else body_peaks[0]
            ), local_threshold
    return first_peak, threshold


def _story(headline_index: int, body_peak: _DensityPeak, lines: list[Line]) -> tuple:
    """Return the path of the container shared by headline and body, or ``()`` if the headline does not open it."""
    path = body_peak.place[
        : _common_prefix_length(lines[headline_index].place, body_peak.place)
    ]
    preceding_lines = (
        line for line in lines[:headline_index] if _is_within(line.place, path)
    )
    return (
        ()
        if any(len(line.text) > _SIGNATURE_LENGTH for line in preceding_lines)
        else path
    )


def _is_within(path: tuple, ancestor_path: tuple) -> bool:
    return path[: len(ancestor_path)] == ancestor_path


def _has_long_lines(peak: _DensityPeak, threshold: float) -> bool:
    return peak.height >= threshold and peak.height - peak.longest >= threshold / 2


def _drop_suspected_boilerplate(lines: list[Line]) -> list[Line]:
    """Drop suspected boilerplate lines, unless they are most of the text and the only ones with headings or emphasis."""
    content, suspected = (
        [line for line in lines if line.doubtful == flag] for flag in (False, True)
    )

    def has_content_signals(subset: list[Line]) -> bool:
        return any(line.heading or line.emphasis for line in subset)

    mostly_suspected = sum(map(_effective_length, suspected)) > sum(
        map(_effective_length, content)
    )
    return (
        lines
        if mostly_suspected
        and has_content_signals(suspected)
        and not has_content_signals(content)
        else content
    )


def _is_section(peak: _DensityPeak, lines: list[Line]) -> bool:
    """Return whether a peak is section-sized and, unlike a signed comment, opens its container with a heading or paragraph."""
    start = peak.lines[0]
    first_line = lines[start]
    opens_container = start == 0 or lines[start - 1].box != first_line.box
    return (
        opens_container
        and peak.height >= _SECTION_HEIGHT
        and (first_line.heading or len(first_line.text) > _SIGNATURE_LENGTH)
    )


def _effective_length(line: Line) -> int:
    """Return a line's length weighted by emphasis. Lines that are mostly links, as in a menu, count as 0."""
    if 2 * line.plain_length < len(line.text) and not (
        line.headline and line.emphasis > 1
    ):
        return 0
    return len(line.text) * _WEIGHT_PER_EMPHASIS**line.emphasis


def _find_density_peaks(lines: list[Line], window: int) -> Iterator[_DensityPeak]:
    lengths: list[int] = []
    row_to_line: dict[int, int] = {}
    path: tuple = ()
    for index, line in enumerate(lines):
        if line.place != path:
            boundary_count = (
                len(path)
                + len(line.place)
                - 2 * _common_prefix_length(path, line.place)
            )
            lengths += [0] * min(window, _BLANKS_PER_EDGE * boundary_count)
            path = line.place
        row_to_line[len(lengths)] = index
        lengths.append(_effective_length(line))

    densities = _window_sums(lengths, window)
    body_lengths = [
        0 if length and lines[row_to_line[row]].headline else length
        for row, length in enumerate(lengths)
    ]
    body_densities = _window_sums(body_lengths, window)
    for is_peak, run in groupby(range(len(densities)), lambda row: densities[row] > 0):
        if is_peak:
            rows = [row for row in run if lengths[row]]
            body_line = max(
                (lines[row_to_line[row]] for row in rows),
                key=lambda line: (not line.headline, len(line.text)),
            )
            line_indices = range(row_to_line[rows[0]], row_to_line[rows[-1]] + 1)
            maxima = (
                max(values[row] for row in rows)
                for values in (densities, body_densities, lengths)
            )
            yield _DensityPeak(line_indices, *maxima, body_line.place)


def _window_sums(lengths: list[int], window: int) -> list[int]:
    prefix_sums = [0] * window + list(accumulate(lengths))
    return [
        current - lagged for current, lagged in zip(prefix_sums[window:], prefix_sums)
    ]


def _common_prefix_length(left: tuple, right: tuple) -> int:
    return next(
        (depth for depth, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
