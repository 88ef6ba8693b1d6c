"""Extract the main text of web pages by two-pass block classification (Pomikálek's thesis, 2011).

The first pass classifies each block independently by length, link density and stop-word density.
The second resolves ambiguous blocks using the labels of their nearest good or bad neighbours.
Markup is used where available: blocks marked as menus, adverts or comments are bad regardless of
their text, and the boundaries of the article element count as good neighbours. The article element
is the one marked as such, or otherwise the one in which the first pass finds the most prose.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from string import punctuation

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from votegaps.llm.html_blocks import Block, parse_blocks

# Common function words of English, German, French, Spanish and Portuguese.
STOP_WORDS = frozenset("""
    a about after all an and are as at be been but by can for from had has have he her his i if in
    is it its more not of on or our she so that the their there they this to was we were when which
    who will with would you
    als am auch auf aus bei das dem den der des die ein eine einer er es für hat im ist mit nach
    nicht sich sie sind und von wie wird zu zum
    au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que
    qui sa se son sont sur un une vous
    al como con del el las lo los más no para pero por su sus una y
    ao com da do dos e em foi na não o os um uma
    """.split())

_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\d\W]*(?:(?:reader |leave a )?(?:comments?|repl(?:y|ies)|responses)|kommentare?"
    r"|commentaires?|coment[aá]rios?)[\d\W]*",
    re.IGNORECASE,
)

GOOD = "good"
NEAR_GOOD = "near_good"
SHORT = "short"
BAD = "bad"


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters and densities are fractions."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    max_link_density: float = 0.35
    max_article_link_density: float = 0.7
    stop_words: frozenset[str] = STOP_WORDS
    # Significance level for rejecting an article block that has too few stop words.
    least_chance: float = 1e-3


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Replace the ``html`` column with ``text``, the good blocks joined by single spaces.

    The text is empty if the page is null or has no good block. An existing ``text`` column is
    overwritten. Rows, including duplicates, are processed independently and without a shuffle.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py() or "", rules) for html in html_batch), pa.string()
        )

    return pages.withColumn("text", extract("html")).drop("html")


def main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the main text of a single HTML page."""
    blocks = _truncate_at_comments(_unflag_article_wrappers(parse_blocks(html), rules))
    article = _find_marked_article(blocks, rules) or _infer_article(blocks, rules)
    blocks = article or blocks
    if article:
        labels = _classify_article_blocks(article, rules)
    else:
        labels = propagate_labels(
            [classify_block(block, rules) for block in blocks], edge=BAD
        )
    return " ".join(block.text for block, label in zip(blocks, labels) if label == GOOD)


def classify_block(
    block: Block,
    rules: BlockRules,
    in_article: bool = False,
    baseline_density: float = 0,
) -> str:
    """Classify a block independently of its neighbours (the first pass).

    In an article, a block with too few stop words is bad only if the shortfall is statistically
    significant given the ``baseline_density`` of the article's prose. Otherwise it is ambiguous
    and labelled ``SHORT``.
    """
    length = len(block.text)
    max_link_density = (
        rules.max_article_link_density if in_article else rules.max_link_density
    )
    is_article_heading = in_article and block.setting.heading
    if _is_boilerplate(block) or (
        block.link_chars > max_link_density * length and not is_article_heading
    ):
        return BAD
    if length < rules.short_length:
        return NEAR_GOOD if block.setting.heading else SHORT
    n_stop_words, n_words = _count_stop_words(block.text.lower().split(), rules)
    if n_stop_words / n_words >= rules.high_stop_density and length > rules.long_length:
        return GOOD
    if n_stop_words / n_words >= rules.low_stop_density or is_article_heading:
        return NEAR_GOOD
    return (
        SHORT
        if in_article
        and _stop_word_p_value(block, rules, baseline_density) >= rules.least_chance
        else BAD
    )


def propagate_labels(labels: Sequence[str], edge: str) -> list[str]:
    """Resolve ambiguous labels from their nearest good or bad neighbours (the second pass).

    Both ends count as neighbours labelled ``edge``. Near-good blocks are resolved first and need
    one good neighbour to become good. Short blocks are resolved next and need two.
    """
    for ambiguous, quantifier in ((NEAR_GOOD, any), (SHORT, all)):
        prev_labels = _forward_fill_labels(labels, edge)
        next_labels = reversed([*_forward_fill_labels(labels[::-1], edge)])
        labels = [
            (
                label
                if label != ambiguous
                else GOOD if quantifier(x == GOOD for x in neighbours) else BAD
            )
            for label, *neighbours in zip(labels, prev_labels, next_labels)
        ]
    return labels


def _classify_article_blocks(blocks: list[Block], rules: BlockRules) -> list[str]:
    """Run both classification passes over the blocks of an article."""
    baseline_density = _baseline_stop_word_density(blocks, rules)
    labels = [classify_block(block, rules, True, baseline_density) for block in blocks]
    # An isolated bad block between good ones only interrupts the text, so don't propagate its label.
    contexts = zip(
        _forward_fill_labels(labels, BAD),
        labels,
        [*_forward_fill_labels(labels[::-1], BAD)][::-1],
    )
    isolated_bad = {
        i for i, context in enumerate(contexts) if context == (GOOD, BAD, GOOD)
    }
    labels = [SHORT if i in isolated_bad else label for i, label in enumerate(labels)]
    for i in range(1, len(blocks) - 1):
        # Demote a subheading that introduces bad blocks.
        if blocks[i].setting.heading > 1 and labels[i : i + 2] == [NEAR_GOOD, BAD]:
            labels[i] = SHORT
    return [
        BAD if i in isolated_bad else label
        for i, label in enumerate(propagate_labels(labels, edge=GOOD))
    ]


def _baseline_stop_word_density(blocks: list[Block], rules: BlockRules) -> float:
    """Return the stop-word density of the prose, or 0 if it is no longer than ``long_length``."""
    prose = [
        block
        for block in blocks
        if not block.setting.heading and _count_prose_chars([block], rules)
    ]
    if sum(len(block.text) for block in prose) <= rules.long_length:
        return 0.0
    n_stop_words, n_words = _count_stop_words(
        " ".join(block.text for block in prose).lower().split(), rules
    )
    return n_stop_words / (n_words + 1)


def _count_stop_words(words: list[str], rules: BlockRules) -> tuple[int, int]:
    """Return the stop-word count and the total word count."""
    return sum(word.strip(punctuation) in rules.stop_words for word in words), len(
        words
    )


def _stop_word_p_value(block: Block, rules: BlockRules, density: float) -> float:
    """Return the binomial probability of at most the block's stop-word count, given ``density``."""
    if not density:
        return 1.0
    # Collapse consecutive duplicate words, since they are not independent trials.
    words = [word for word, _ in groupby(block.text.lower().split())]
    n_stop_words, n_words = _count_stop_words(words, rules)
    p_value = 0.0
    log_pmf = n_words * math.log1p(-density)
    for count in range(n_stop_words + 1):
        p_value += math.exp(log_pmf)
        log_pmf += math.log(
            max(n_words - count, 1) / (count + 1) * density / (1 - density)
        )
    return p_value


def _forward_fill_labels(labels: Sequence[str], fill_label: str) -> Iterator[str]:
    for label in labels:
        yield fill_label
        if label in (GOOD, BAD):
            fill_label = label


def _is_boilerplate(block: Block) -> bool:
    context = block.setting
    is_title = context.heading and (context.article or context.main)
    is_header = context.header and not is_title
    return context.furniture or bool(context.named) or context.form or is_header


def _truncate_at_comments(blocks: list[Block]) -> list[Block]:
    """Drop all blocks from the reader comments heading onward, unless no body text precedes it."""
    seen_body_text = False
    for i, block in enumerate(blocks):
        if not _is_boilerplate(block):
            if (
                seen_body_text
                and block.setting.heading
                and _COMMENTS_HEADING_PATTERN.fullmatch(block.text)
            ):
                return blocks[:i]
            seen_body_text = (
                seen_body_text
                or len(block.text) - block.link_chars > BlockRules.short_length
            )
    return blocks


def _unflag_article_wrappers(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Clear the boilerplate flag of a wrapper like ``layout-sidebar`` if it holds the only article."""

    def looks_like_article(block: Block) -> bool:
        return (
            block.setting.article
            or block.setting.main
            or classify_block(block, rules) == GOOD
        )

    if any(looks_like_article(block) for block in blocks if not _is_boilerplate(block)):
        return blocks
    chars_by_wrapper: Counter[int] = Counter()
    for block in blocks:
        chars_by_wrapper[block.setting.named] += len(block.text) - block.link_chars
    candidate_ids = [
        context.named
        for _, _, context in blocks
        if context.article or context.heading == 1
    ]
    wrapper_id = max([0, *candidate_ids], key=chars_by_wrapper.__getitem__)
    return [
        (
            block._replace(setting=block.setting._replace(named=0))
            if block.setting.named == wrapper_id
            else block
        )
        for block in blocks
    ]


def _find_marked_article(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the blocks marked as article, or else as main, unless they are teasers or comments."""
    content = [block for block in blocks if not _is_boilerplate(block)]
    title_contexts = [block.setting for block in content if block.setting.heading == 1]
    for is_marked in map(attrgetter, ("article", "main")):
        if marked := [block for block in content if is_marked(block.setting)]:
            is_teaser = marked[0].link_chars == len(marked[0].text)
            is_ambiguous = is_teaser or (
                title_contexts and not any(map(is_marked, title_contexts))
            )
            if not is_ambiguous or 2 * _count_prose_chars(
                marked, rules
            ) >= _count_prose_chars(content, rules):
                return marked
    return []


def _infer_article(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the main container's title and prose, extended up to a bad block such as a link list."""
    is_candidate = [
        classify_block(block, rules, in_article=True) != BAD for block in blocks
    ]
    indices = _find_main_container(blocks, is_candidate, rules)
    if not indices:
        return []
    prose_indices = [
        i for i in indices if _count_prose_chars([blocks[i]], rules)
    ] or indices
    start = max(
        i + 1
        for i in range(-1, prose_indices[0])
        if i < indices[0] or not is_candidate[i]
    )
    end = min(
        i
        for i in range(prose_indices[-1] + 1, indices[-1] + 2)
        if i > indices[-1] or not is_candidate[i]
    )
    headings = [
        blocks[i]
        for i in range(start)[-2:]
        if is_candidate[i] and blocks[i].setting.heading
    ]
    return ([] if blocks[start].setting.heading else headings[-1:]) + blocks[start:end]


def _find_main_container(
    blocks: list[Block], is_candidate: list[bool], rules: BlockRules
) -> list[int]:
    """Return the block indices of the container with the most prose; empty if it is the page root.

    Containers with text directly after the highest-level heading score higher. An anonymous
    container is extended with the anonymous ones that follow, as long as they contain prose and
    do not start with a heading.
    """
    containers = {block.setting.container for block in blocks}
    # Assign bare text to the same container as its sibling paragraphs.
    container_ids = [
        ctx.group if ctx.group in containers else ctx.container for _, _, ctx in blocks
    ]
    scores = Counter({0: 0})
    containers_by_heading_level = defaultdict(set)
    for i, block in enumerate(blocks):
        scores[container_ids[i]] += is_candidate[i] * len(
            block.text
        ) + _count_prose_chars([block], rules)
        if (
            i
            and is_candidate[i]
            and is_candidate[i - 1]
            and blocks[i - 1].setting.heading
        ):
            containers_by_heading_level[blocks[i - 1].setting.heading].add(
                container_ids[i]
            )
    for container_id in containers_by_heading_level[
        min(containers_by_heading_level, default=0)
    ]:
        scores[container_id] *= 4
    main_id = max(scores, key=scores.get)
    indices = [
        i
        for i, container_id in enumerate(container_ids)
        if container_id == main_id != 0
    ]
    if indices and blocks[indices[-1]].setting.anonymous:
        for _, run_indices in groupby(
            range(indices[-1] + 1, len(blocks)), container_ids.__getitem__
        ):
            run = [blocks[i] for i in run_indices]
            if (
                not run[0].setting.anonymous
                or run[0].setting.heading
                or not _count_prose_chars(run, rules)
            ):
                break
            indices += range(indices[-1] + 1, indices[-1] + 1 + len(run))
    return indices


def _count_prose_chars(blocks: Sequence[Block], rules: BlockRules) -> int:
    """Count the characters in good and near-good blocks."""
    return sum(
        len(block.text)
        for block in blocks
        if classify_block(block, rules) in (GOOD, NEAR_GOOD)
    )
