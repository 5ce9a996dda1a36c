"""Extract the main text from web pages using the line-block distribution algorithm (Chen, 2010).

After stripping markup, text density is measured by summing text lengths over a sliding window of lines. The article
starts where density rises sharply and ends where it drops to zero. Pages are parsed in the scan tasks, with no shuffle.
"""

from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tenura.llm.batches import map_texts
from tenura.llm.markup import MAIN_CONTENT_TAGS, Element, Line, extract_text_lines

HEADLINE_BONUS = 3


@dataclass(frozen=True)
class TextDensityConfig:
    """Text density settings. A `window` of lines is dense if its text reaches `surge_chars` or the page's maximum."""

    window: int = 2
    surge_chars: int = 80

    def main_text(self, page: str) -> str:
        lines = _restrict_to_main_content(extract_text_lines(page))
        runs = self._surges_to_dives(lines)
        return (
            "\n\n".join(
                lines[i].text
                for i in _select_article_lines(lines, runs)
                if lines[i].text
            )
            if runs
            else ""
        )

    def _surges_to_dives(self, lines: list[Line]) -> list[list[int]]:
        """Return the line indices of each run of nonzero density that contains a dense window."""
        weights = [line.weight for line in lines]
        density = [
            sum(weights[start : start + self.window]) for start in range(len(lines))
        ]
        threshold = min(self.surge_chars, max(density, default=0))
        runs = (
            list(run)
            for has_text, run in groupby(range(len(density)), lambda i: density[i] > 0)
            if has_text
        )
        return [run for run in runs if max(density[i] for i in run) >= threshold]


def with_main_text(
    pages: DataFrame, config: TextDensityConfig = TextDensityConfig()
) -> DataFrame:
    """Add a `text` column with the article extracted from `html`, as blocks in page order separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and boilerplate-only
    pages produce an empty string. Malformed markup is parsed leniently and pages are never truncated. All rows are
    preserved, including duplicates. If two runs of text score equally, the first is chosen as the article.
    """

    def kernel(html_batch: pa.StringArray) -> pa.StringArray:
        return pa.array(map(config.main_text, html_batch.to_pylist()), pa.string())

    return pages.withColumn("text", map_texts("html", lambda: kernel, "string"))


def _restrict_to_main_content(lines: list[Line]) -> list[Line]:
    """Blank out lines outside a main or article element if it has the headline or at least a quarter of the text."""
    for content_rank in MAIN_CONTENT_TAGS.values():
        content_lines = [
            line if line.inside.mark >= content_rank else Line() for line in lines
        ]
        if _has_headline(content_lines) or 4 * _total_weight(
            content_lines
        ) >= _total_weight(lines):
            lines = content_lines
    return lines


def _select_article_lines(lines: list[Line], runs: list[list[int]]) -> list[int]:
    """Return the line indices of the top-scoring run and of content split from it by images, tables or ads."""

    def get_dominant_element(run: list[int]) -> Element:
        return max((lines[i] for i in run), key=lambda line: line.weight).inside

    def score_run(run: list[int]) -> int:
        run_lines = [lines[i] for i in run]
        return _total_weight(run_lines) * (
            HEADLINE_BONUS if _has_headline(run_lines) else 1
        )

    main = get_dominant_element(max(runs, key=score_run))
    dense_indices = {
        i for run in runs if get_dominant_element(run).style == main.style for i in run
    }
    first = min(dense_indices)
    last = max(dense_indices)

    def is_article_line(i: int) -> bool:
        element = lines[i].inside
        is_similar = (
            element.style == main.style
            or element.block in ("td", "th")
            and not main.mark
        )
        return (
            i in dense_indices
            or element.box == main.box
            or is_similar
            and (first < i < last or main.mark > 0)
        )

    selected = [i for i, line in enumerate(lines) if line.text and is_article_line(i)]
    preceding = [i for i in range(selected[0]) if lines[i].text][-1:]
    prepend_headline = _has_headline(
        [lines[i] for i in preceding]
    ) and not _has_headline([lines[i] for i in selected])
    return preceding + selected if prepend_headline else selected


def _total_weight(lines: list[Line]) -> int:
    return sum(line.weight for line in lines)


def _has_headline(lines: list[Line]) -> bool:
    return any(line.inside.block == "h1" and line.weight for line in lines)
