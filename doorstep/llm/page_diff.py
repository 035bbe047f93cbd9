"""Extract a page's main text by removing the boilerplate lines it shares with neighbouring (partner) pages."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Hashable, Sequence
from itertools import accumulate, compress, dropwhile, islice
from math import isqrt
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from doorstep.llm.html_lines import BANNER, HEADLINE, PLAIN, PROSE, Outline

_READABLE_ROLES = (PLAIN, PROSE, HEADLINE)

# When locating the article, boost the element containing the first paragraph after the headline
# by this factor. Lines there shorter than ``_PARAGRAPH_CHARS`` are treated as bylines.
_HEADLINE_BONUS = 10
_PARAGRAPH_CHARS = 60

# Articles can quote the same sentence, so article prose is boilerplate only if all partners
# contain it and at least this many of them are not versions of the same page.
_QUORUM = 4


class PageSketch(NamedTuple):
    """Hashed representation of a page, used for comparison."""

    name: int
    """Hash of the title and headline, or 0 if both are missing."""
    lines: list[int]
    readable: list[bool]
    """For each line, whether it could belong to an article."""


class Comparison(NamedTuple):
    """Result of aligning a page with its partners."""

    partners: int
    other_names: int
    """Number of partners that are not versions of this page, based on title and headline."""
    votes: list[int]
    """For each line, the number of partners with an aligned match."""


def longest_common_subsequence(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence.

    Uses a bit-parallel algorithm (Crochemore et al., 2001): each DP row is one integer whose zero bits
    mark where the length increases. Only every ``sqrt(n)``-th row is checkpointed for backtracking.
    """
    right_positions = defaultdict(list)
    for index, item in enumerate(right):
        right_positions[item].append(index)
    repeated_masks = {
        item: sum(1 << index for index in indices)
        for item, indices in right_positions.items()
        if len(indices) > 1
    }
    full_mask = (1 << len(right)) - 1

    def compute_next_row(row: int, position: int) -> int:
        item = left[position]
        matched = row & (repeated_masks.get(item) or 1 << right_positions[item][0])
        return ((row + matched) | (row - matched)) & full_mask

    left_positions = [
        position for position, item in enumerate(left) if item in right_positions
    ]
    chunk_size = max(64, isqrt(len(left_positions)))
    chunks = [
        left_positions[start : start + chunk_size]
        for start in range(0, len(left_positions), chunk_size)
    ]
    checkpoints = [full_mask]
    for chunk in chunks[:-1]:
        *_, last_row = accumulate(chunk, compute_next_row, initial=checkpoints[-1])
        checkpoints.append(last_row)

    lcs_positions, remaining_mask = [], full_mask
    for chunk, checkpoint in zip(reversed(chunks), reversed(checkpoints)):
        rows = list(accumulate(chunk, compute_next_row, initial=checkpoint))
        for step in reversed(range(len(chunk))):
            increments = ~rows[step + 1] & remaining_mask
            if increments.bit_count() > (~rows[step] & remaining_mask).bit_count():
                lcs_positions.append(chunk[step])
                remaining_mask = (1 << (increments.bit_length() - 1)) - 1
    return lcs_positions[::-1]


def hash_text(*lines: str) -> int:
    return xxh3_64_intdigest("\n".join(lines).encode(errors="replace")) >> 1


def sketch_page(page: Outline) -> PageSketch:
    headline = next(
        (line for line, role in zip(page.lines, page.roles) if role == HEADLINE), ""
    )
    title_hash = hash_text(page.title, headline) if page.title or headline else 0
    return PageSketch(
        title_hash,
        list(map(hash_text, page.lines)),
        [role in _READABLE_ROLES for role in page.roles],
    )


def contains(other: PageSketch, page: PageSketch) -> bool:
    """Return whether ``other`` has every readable line of ``page``, so a diff would remove all its text."""
    return set(other.lines).issuperset(compress(page.lines, page.readable))


def compare_sketches(page: PageSketch, partners: Sequence[PageSketch]) -> Comparison:
    match_counts = Counter(
        line
        for other in partners
        for line in longest_common_subsequence(page.lines, other.lines)
    )
    num_other_titles = sum(
        not page.name or other.name != page.name for other in partners
    )
    return Comparison(
        len(partners),
        num_other_titles,
        [match_counts[line] for line in range(len(page.lines))],
    )


def _drop_shared_lines(
    page: Outline, comparison: Comparison
) -> tuple[list[int], list[int]]:
    """Return the indices of the retained lines and of the readable lines that no partner matches."""
    num_partners, num_other_titles, match_counts = comparison
    unique_lines = [
        line
        for line, role in enumerate(page.roles)
        if role in _READABLE_ROLES and not match_counts[line]
    ]

    def get_markup_key(line: int) -> tuple[int, int]:
        return page.parents[page.holders[line]], page.shapes[page.holders[line]]

    content_markup_keys = set(map(get_markup_key, unique_lines))

    def should_keep(line: int) -> bool:
        role = page.roles[line]
        is_article_text = role == PROSE or (
            role == HEADLINE and page.articles[page.holders[line]] > 0
        )
        if match_counts[line] == num_partners > 0:
            return is_article_text and num_other_titles < _QUORUM
        return (
            not match_counts[line]
            or is_article_text
            or role == HEADLINE
            or get_markup_key(line) in content_markup_keys
        )

    return [line for line in range(len(page.lines)) if should_keep(line)], unique_lines


def _largest_text_container(
    page: Outline, lines: Sequence[int], containers: Sequence[int]
) -> int:
    """Return the container with the most text, after applying the headline bonus."""
    weights: Counter[int] = Counter()
    for line in lines:
        weights[containers[line]] += len(page.lines[line])
    after_headline = dropwhile(lambda line: page.roles[line] != HEADLINE, lines)
    paragraphs = (
        line
        for line in islice(after_headline, 1, None)
        if len(page.lines[line]) >= _PARAGRAPH_CHARS
    )
    for first_paragraph in islice(paragraphs, 1):
        weights[containers[first_paragraph]] *= _HEADLINE_BONUS
    return max(weights, key=weights.get)


def _select_body_lines(
    page: Outline, readable_lines: list[int], unique_lines: list[int]
) -> list[int]:
    """Return the line indices of the element containing most of the page's unique text."""
    line_articles = [page.articles[element] for element in page.holders]
    for lines in (unique_lines, readable_lines):
        if article_lines := [line for line in lines if line_articles[line]]:
            article = _largest_text_container(page, article_lines, line_articles)
            return [line for line in readable_lines if line_articles[line] == article]

    line_counts = Counter(page.holders)
    containers = [
        element if line_counts[element] > 1 else page.parents[element]
        for element in page.holders
    ]
    best = _largest_text_container(page, unique_lines or readable_lines, containers)
    # Treat siblings with the same markup as additional sections of the article.
    in_body = [best == 0]
    for parent, shape in zip(page.parents[1:], page.shapes[1:]):
        in_body.append(
            in_body[parent]
            or (parent, shape) == (page.parents[best], page.shapes[best])
        )
    return [line for line in readable_lines if in_body[page.holders[line]]]


def difference(page: Outline, comparison: Comparison) -> tuple[str, int]:
    """Return the page's main text and the number of shared lines removed.

    Lines that align with a partner are removed as site boilerplate. Because articles can quote the
    same sentence, a line with the same markup as the page's unique paragraphs is removed only if all
    partners have it. Removing article prose also requires ``_QUORUM`` partners that are other pages.

    Ads, teasers and comments vary between pages, so the diff cannot detect them. They are filtered
    out afterwards, by their markup or because they fall outside the article body.
    """
    retained_lines, unique_lines = _drop_shared_lines(page, comparison)
    num_removed = len(page.lines) - len(retained_lines)
    readable_lines = [
        line for line in retained_lines if page.roles[line] in _READABLE_ROLES
    ]
    if not readable_lines:
        return "", num_removed

    body = _select_body_lines(page, readable_lines, unique_lines)
    first, last = body[0], body[-1]
    heading_roles = (HEADLINE, BANNER) if comparison.partners else (HEADLINE,)
    headline = [
        line
        for line in retained_lines
        if line < first and page.roles[line] in heading_roles
    ][-1:]
    if any(page.roles[line] == HEADLINE for line in body):
        headline = []
    elif headline and not page.articles[page.holders[first]]:
        first = headline[0] + 1
    output_lines = headline + [line for line in readable_lines if first <= line <= last]
    return "\n".join(page.lines[line] for line in output_lines), num_removed
