"""Classify a page's blocks as inside the article, outside it or undetermined, based on its markup.

Markup is often unreliable, so it is checked against the distribution of text. A form or an element
with an ambiguous class is treated as a page wrapper if it contains the article or nearly all the
text. A short article next to a long one is treated as a teaser. An article nested in boilerplate
(``FURNITURE``) still counts as content if the page has almost no other text.
"""

from collections.abc import Sequence

from perilbook.llm.html_blocks import ARTICLE, DOUBTFUL, FURNITURE, MAIN, Block, Region

OUTSIDE, UNSURE, INSIDE = range(3)

# Minimum character count and share of the page's text for a wrapper that contains no article.
_WRAPPED_CHARS, _WRAPPED_SHARE = 100, 0.8
# Length ratio at which one text dominates another.
_DOMINANCE_RATIO = 5
# Up to this many characters outside a declared article count as noise, however short the article.
_MAX_STRAY_CHARS = 600


def classify_blocks(blocks: Sequence[Block], regions: Sequence[Region]) -> list[int]:
    """Label each block as ``OUTSIDE``, ``UNSURE`` or ``INSIDE``."""
    char_counts = [0] * len(regions)
    for block in blocks:
        char_counts[block.region] += 0 if block.only_links else len(block.text)
    is_content = _roll_up_content_regions(regions, char_counts)

    # A region's container is its outermost article or main element, with no boilerplate in between.
    containers, is_reachable = [0], [True]
    for index, (role, parent, _) in enumerate(regions[1:], 1):
        own_container = index if role in (MAIN, ARTICLE) else 0
        containers.append(
            (containers[parent] or own_container) if is_content[index] else 0
        )
        is_reachable.append(is_reachable[parent] and is_content[index])
    declared = {containers[block.region] for block in blocks} - {0}
    reachable = [container for container in declared if is_reachable[container]]
    undeclared_chars = char_counts[0] - sum(
        char_counts[container] for container in reachable
    )
    fallback = [
        container
        for container in declared
        if char_counts[container] > _DOMINANCE_RATIO**2 * undeclared_chars
    ]
    articles = _filter_out_teasers(reachable or fallback, regions, char_counts)

    article_chars = sum(char_counts[container] for container in articles)
    drop_undeclared = (
        article_chars > 0
        and undeclared_chars <= _DOMINANCE_RATIO * article_chars + _MAX_STRAY_CHARS
    )

    def classify(block: Block) -> int:
        if container := containers[block.region]:
            return INSIDE if container in articles else OUTSIDE
        return (
            UNSURE
            if is_reachable[block.region] and not (drop_undeclared or block.only_links)
            else OUTSIDE
        )

    return list(map(classify, blocks))


def _roll_up_content_regions(
    regions: Sequence[Region], char_counts: list[int]
) -> list[bool]:
    """Flag non-boilerplate regions and add their ``char_counts`` to their parents' in place."""
    in_boilerplate = [False]
    for role, parent, _ in regions[1:]:
        in_boilerplate.append(role == FURNITURE or in_boilerplate[parent])
    total_chars = sum(
        count for count, excluded in zip(char_counts, in_boilerplate) if not excluded
    )
    has_article = [region.role in (MAIN, ARTICLE) for region in regions]
    is_content = [region.role != FURNITURE for region in regions]
    for index in reversed(range(1, len(regions))):
        role, parent, _ = regions[index]
        if role == DOUBTFUL:
            has_most_text = char_counts[index] >= max(
                _WRAPPED_CHARS, _WRAPPED_SHARE * total_chars
            )
            is_content[index] = has_article[index] or has_most_text
        if is_content[index]:
            char_counts[parent] += char_counts[index]
            has_article[parent] |= has_article[index]
    return is_content


def _filter_out_teasers(
    containers: list[int], regions: Sequence[Region], char_counts: list[int]
) -> set[int]:
    """Drop containers that are dominated by the longest one or are shorter than the main element."""
    thresholds = (
        char_counts[i] / (1 if regions[i].role == MAIN else _DOMINANCE_RATIO)
        for i in containers
    )
    min_chars = max(thresholds, default=0)
    return {i for i in containers if char_counts[i] >= min_chars}
