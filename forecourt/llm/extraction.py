"""Extracts a page's main text using tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

Content tends to share a few root-to-leaf tag paths with long, punctuated text. Text length and
punctuation are aggregated into one score per path. Scores are smoothed over the path tree, so that
headings and lists next to body text are retained, and then thresholded. Pages are processed
independently, so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.markup import Block, TagPath, parse_text_blocks
from forecourt.llm.workers import prepare_workers

_PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？،؟।]")
_HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Fraction of a score that propagates across the boundary of an article or main element or,
# elsewhere, from a container to its parent.
_DAMPING = 0.01
_MAX_LINK_SHARE = 0.7


def _compute_content_score(blocks: Sequence[Block]) -> float:
    """Return the geometric mean of text length and punctuation count, per node and per container.

    Comments and teasers each have their own container, so unlike paragraphs they do not accumulate.
    """
    length = sum(len(block.text) - block.linked for block in blocks)
    n_punct = 1 + sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    n_nodes = len(blocks)
    n_containers = len({block.container for block in blocks})
    return (
        length
        / n_nodes
        * length
        / n_containers
        * n_punct
        / n_nodes
        * n_punct
        / n_containers
    ) ** 0.25


def _is_menu(path: TagPath, blocks: Sequence[Block]) -> bool:
    link_length = sum(b.linked for b in blocks)
    text_length = sum(len(b.text) for b in blocks)
    return path.tag not in _HEADINGS and link_length > _MAX_LINK_SHARE * text_length


def _propagate_ancestor_scores(
    scores: dict[TagPath, float], paths: Sequence[TagPath]
) -> dict[TagPath, float]:
    """Give each path its ancestors' highest score. `paths` must list parents before children."""
    propagated: dict[TagPath, float] = defaultdict(float)
    title_containers = {path.headed for path in scores if path.tag == "h1"} - {paths[0]}
    for path in reversed(paths):
        own_score = scores.get(path, 0.0)
        if path is path.landmark or not path.parent:
            propagated[path] = max(propagated[path], own_score)
            upward_score = propagated[path] * _DAMPING
        elif path.in_article or path.parent in title_containers:
            upward_score = max(propagated[path], own_score)
        else:
            upward_score = max(propagated[path] * _DAMPING, own_score)
        propagated[path.parent] = max(propagated[path.parent], upward_score)
    for path in paths[1:]:
        inherited_score = propagated[path.parent] * (
            _DAMPING if path is path.landmark else 1
        )
        propagated[path] = max(propagated[path], inherited_score)
    return {path: propagated[path] for path in scores}


def _find_title_landmarks(paths: Collection[TagPath]) -> set[TagPath]:
    """Return the article or main elements that contain the page title.

    An h1 with no text under it is treated as the site name. The fallback is an h2, but only if
    exactly one landmark has any, since teasers usually appear in groups.
    """
    if titles := [
        path for path in paths if path.tag == "h1" and _is_content_heading(path)
    ]:
        return {path.landmark for path in titles} - {None}
    landmarks = {path.landmark for path in paths if path.tag == "h2"} - {None}
    return landmarks if len(landmarks) == 1 else set()


def _is_content_heading(heading: TagPath) -> bool:
    return heading.landmark is not None or heading.headed.length > heading.length


def extract_page_text(html: str | None, threshold: float = 0.5) -> str:
    """Return the blocks whose path scores at least `threshold` times the maximum, one per line."""
    blocks, paths = parse_text_blocks(html or "")
    blocks_by_path: dict[TagPath, list[Block]] = defaultdict(list)
    for block in blocks:
        if not block.path.furniture:
            blocks_by_path[block.path].append(block)
    candidates = {
        path: group
        for path, group in blocks_by_path.items()
        if not _is_menu(path, group)
    }
    scores = {path: _compute_content_score(group) for path, group in candidates.items()}

    # If the title is inside an article or main element, ignore paths outside that element.
    if title_landmarks := _find_title_landmarks(scores):
        scores = {
            path: score
            for path, score in scores.items()
            if path.lies_in(title_landmarks)
        }
    smoothed = _propagate_ancestor_scores(scores, paths)
    min_score = threshold * max(smoothed.values(), default=0)
    return "\n".join(
        block.text for block in blocks if smoothed.get(block.path, -1) >= min_score
    )


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Add or replace the `text` column by applying `extract_page_text` to each row's `html`.

    Character references are decoded and whitespace within a block is collapsed to a single space.
    Null or empty HTML and menu-only pages yield an empty string. Malformed HTML is parsed on a
    best-effort basis, and duplicate rows are preserved.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), threshold) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn("text", extract(F.make_valid_utf8("html")))
