"""Extract the main text of web pages using tag path ratios (Wu et al., 2013).

An article's paragraphs share a tag path whose text is long and rich in punctuation.
For each page:

1. *Aggregate* the block, non-link character and punctuation counts of each path.
2. *Fuse* those totals and their per-block ratios into one score, weighted by markup hints.
3. *Smooth* the scores over the path tree: each score is propagated to the path's whole container,
   so headings, lists and short paragraphs inherit the score of the surrounding prose.
4. *Threshold* the scores relative to the page's highest score.

Only boilerplate tags and roles remove an element outright. A class or id only affects its weight.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standin.llm.chunks import Columns, map_text_column
from standin.llm.html_blocks import (
    BOILERPLATE_WORDS,
    HEADINGS,
    LAYOUT_WORDS,
    Block,
    TagPath,
    parse_page,
)

# Elements that structure an article internally and are never treated as its container.
INNER_TAGS = frozenset(
    "blockquote dd details dl figure hgroup li ol table tbody tfoot thead tr ul".split()
)
# Weights for paths outside ``article`` and ``main``, near a headline, and near a headline that matches the page title.
# The first is mild because teasers are marked as articles too, so length and punctuation must be able to outweigh it.
OUTSIDE_ARTICLE_WEIGHT = 0.5
HEADLINE_WEIGHT = 3.0
TITLE_WEIGHT = 20.0
# Weights for a class or id that is clearly boilerplate (``comment-list``) or merely contains a boilerplate word
# (``side-effects``). The second is waived for text that reaches PROSE_SHARE of the page's highest ratio.
BOILERPLATE_NAME_WEIGHT = 0.002
SUSPECT_NAME_WEIGHT = 0.2
PROSE_SHARE = 0.5
# The score of a single plain word. A page whose highest score is lower contains only boilerplate.
MIN_SCORE = 0.5

_PUNCTUATION_RE = re.compile("[.,;:!?…。、，；：！？،؟।]")


@dataclass
class _PathStats:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0

    def ratios(self) -> float:
        """Return the geometric mean of the per-block non-link text length and punctuation count."""
        return (
            (self.chars - self.link_chars)
            / self.blocks
            * (1 + self.marks / self.blocks)
        ) ** 0.5

    def fused(self) -> float:
        """Return the geometric mean of the non-link text length, the punctuation count and their per-block ratios."""
        return (
            (self.chars - self.link_chars) * (1 + self.marks) * self.ratios() ** 2
        ) ** 0.25


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``(page_id, url, text)`` for each row of ``pages(page_id, url, html)``.

    Blocks are joined with newlines in document order, with character references decoded and
    whitespace collapsed. A page that is null or has no article yields an empty string. Each row is
    processed independently and in full, regardless of its id or length. Extra columns are ignored
    regardless of name, and empty input returns no rows.
    """

    def extract_chunk(chunk: pa.Array) -> Columns:
        return {
            "text": [
                extract_page_text(html or "", threshold) for html in chunk.to_pylist()
            ]
        }

    sanitized = pages.select("page_id", "url", F.make_valid_utf8("html").alias("html"))
    return map_text_column(sanitized, extract_chunk, "text string", text="html")


def extract_page_text(html: str, threshold: float = 0.5) -> str:
    """Return the text of blocks whose path scores at least ``threshold`` times the page's highest smoothed score."""
    title, paths, blocks = parse_page(html)
    path_stats = _aggregate_by_path(blocks)
    wrappers = _find_content_wrappers(paths, path_stats)
    boilerplate = _find_boilerplate_paths(paths, wrappers)
    candidates = {
        path: stats
        for path, stats in path_stats.items()
        if path not in boilerplate
        and (
            2 * stats.link_chars <= stats.chars
            or path.tag in HEADINGS
            or path.tag == "p"
        )
    }
    name_weights = _name_weights(paths, candidates, wrappers)
    headlines = [
        block for block in blocks if block.path.tag == "h1" and block.path in candidates
    ]
    headlines = [
        block
        for block in headlines
        if name_weights[block.path] > BOILERPLATE_NAME_WEIGHT
    ]
    title_matches = [
        block
        for block in headlines
        if block.text in title and 2 * len(block.text) >= len(title)
    ]
    headline = next((block.path for block in title_matches or headlines), None)
    scores = _smooth(
        paths,
        candidates,
        name_weights,
        headline,
        TITLE_WEIGHT if title_matches else HEADLINE_WEIGHT,
    )
    cutoff = threshold * max([MIN_SCORE, *scores.values()])
    return "\n".join(
        block.text
        for block in blocks
        if block.path in scores and scores[block.path] >= cutoff
    )


def _aggregate_by_path(blocks: Sequence[Block]) -> dict[TagPath, _PathStats]:
    path_stats: dict[TagPath, _PathStats] = defaultdict(_PathStats)
    for block in blocks:
        stats = path_stats[block.path]
        stats.blocks += 1
        stats.chars += len(block.text)
        stats.link_chars += min(block.link_chars, len(block.text))
        stats.marks += len(_PUNCTUATION_RE.findall(block.text))
    return dict(path_stats)


def _find_content_wrappers(
    paths: Sequence[TagPath], path_stats: Mapping[TagPath, _PathStats]
) -> set[TagPath]:
    """Return the paths that wrap an ``h1`` or ``main`` and most of the page's text. These are never boilerplate."""
    chars = {
        path: path_stats[path].chars if path in path_stats else 0 for path in paths
    }
    has_main_content = {path: path.tag in ("h1", "main") for path in paths}
    for path in reversed(paths[1:]):
        chars[path.parent] += chars[path]
        has_main_content[path.parent] |= has_main_content[path]
    return {
        path
        for path in paths
        if has_main_content[path]
        and 2 * chars[path] > chars[paths[0]]
        and path.tag != "header"
    }


def _find_boilerplate_paths(
    paths: Sequence[TagPath], wrappers: Set[TagPath]
) -> set[TagPath]:
    """Return the paths within elements whose tag or role marks them as boilerplate, such as menus and sidebars."""
    boilerplate = set()
    for path in paths[1:]:
        if _get_context_path(path) in boilerplate or (
            path.is_furniture and path not in wrappers
        ):
            boilerplate.add(path)
    return boilerplate


def _get_context_path(path: TagPath) -> TagPath:
    """Return the path to inherit a classification from: the parent, or the article for a heading in its header."""
    parent = path.parent
    in_header = parent.tag == "header" or any("header" in name for name in parent.names)
    return (
        parent.parent
        if path.tag in HEADINGS
        and in_header
        and parent.parent.tag in ("article", "main")
        else parent
    )


def _name_weights(
    paths: Sequence[TagPath],
    candidates: Mapping[TagPath, _PathStats],
    wrappers: Set[TagPath],
) -> dict[TagPath | None, float]:
    """Return each path's class/id weight, the minimum over its own element and the enclosing ones."""
    ratios = {
        path: candidates[path].ratios() if path in candidates else 0 for path in paths
    }
    for path in reversed(paths[1:]):
        if path in wrappers or not _has_boilerplate_name(path):
            ratios[path.parent] = max(ratios[path.parent], ratios[path])

    weights: dict[TagPath | None, float] = {None: 1, paths[0]: 1}
    for path in paths[1:]:
        if path in wrappers or not path.suspect_names:
            weight = 1
        elif _has_boilerplate_name(path):
            weight = BOILERPLATE_NAME_WEIGHT
        else:
            is_prose = (
                path.tag in ("article", "main", "section")
                or ratios[path] >= PROSE_SHARE * ratios[paths[0]]
            )
            weight = 1 if is_prose else SUSPECT_NAME_WEIGHT
        weights[path] = min(weight, weights[_get_context_path(path)])
    return weights


def _has_boilerplate_name(path: TagPath) -> bool:
    return any(name - BOILERPLATE_WORDS <= LAYOUT_WORDS for name in path.suspect_names)


def _smooth(
    paths: Sequence[TagPath],
    candidates: Mapping[TagPath, _PathStats],
    names: Mapping[TagPath | None, float],
    headline: TagPath | None,
    headline_weight: float,
) -> dict[TagPath, float]:
    """Score each candidate path by summing the weighted, fused scores of all paths whose container encloses it.

    ``names`` holds the class/id weights, which scale both a path's contribution to its container
    and the score it inherits from its ancestors.
    """
    nearest_article: dict[TagPath | None, TagPath | None] = {None: None}
    in_main: dict[TagPath | None, bool] = {None: False}
    for path in paths:
        nearest_article[path] = (
            path if path.tag == "article" else nearest_article[path.parent]
        )
        in_main[path] = path.tag in ("article", "main") or in_main[path.parent]

    def get_container(path: TagPath) -> TagPath:
        return nearest_article[path] or next(
            (
                ancestor
                for ancestor in path.ancestors()
                if ancestor.tag not in INNER_TAGS
            ),
            path,
        )

    near_headline = {get_container(headline)} if headline else set()
    for path in paths:
        if path.parent in near_headline:
            near_headline.add(path)

    smoothed: dict[TagPath | None, float] = defaultdict(float)
    for path, stats in candidates.items():
        weight = names[path] * (
            headline_weight if path in near_headline and path is not headline else 1
        )
        smoothed[get_container(path)] += (
            weight * (1 if in_main[path] else OUTSIDE_ARTICLE_WEIGHT) * stats.fused()
        )
    for path in paths:
        smoothed[path] += smoothed[path.parent] * names[path] / names[path.parent]

    scores = {path: smoothed[path] for path in candidates}
    best_path = max(scores, key=scores.get, default=None)
    # A headline is often placed just outside its article's container.
    if headline and not set(islice(headline.ancestors(), 2)).isdisjoint(
        islice(best_path.ancestors(), 3)
    ):
        scores[headline] = scores[best_path]
    return scores
