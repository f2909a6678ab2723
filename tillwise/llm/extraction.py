"""Extract a web page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Each word is scored by its probability of being in the content region. Each tag is penalised in
proportion to its probability of being outside it. A single scan then finds the contiguous region
with the highest total score.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import with_kernel_columns, flat_map, utf8_bytes
from tillwise.llm.html_tokens import (
    ARTICLE,
    CLUTTER,
    INLINE_TAGS,
    INSET,
    LINK_WORD,
    OUTSIDE,
    WORD,
    Token,
    iter_text_blocks,
    tokenize,
    unmarked,
)

# Penalty for a tag with zero content probability, relative to the maximum word score of 1.
_TAG_COST = 3.25

# Prior content probabilities: by zone, or by token kind on unmarked pages.
_ZONE_PRIORS = {ARTICLE: 0.995, INSET: 0.995, OUTSIDE: 0.002, CLUTTER: 0.00001}
_PROSE_TAGS = "blockquote br h1 h2 h3 h4 h5 h6 p pre".split()
_LIST_TAGS = "dd dl dt figcaption figure li ol table tbody td th thead tr ul".split()
_LAYOUT_TAGS = (
    "article aside body div footer form header main nav section other".split()
)
_KIND_PRIORS = (
    dict.fromkeys([*INLINE_TAGS, *_PROSE_TAGS], 0.9)
    | dict.fromkeys([*_LIST_TAGS, "a"], 0.6)
    | dict.fromkeys(_LAYOUT_TAGS, 0.1)
    | {WORD: 0.9, LINK_WORD: 0.1}
)
_PRIOR_TOKENS = 20


@dataclass(frozen=True)
class TokenWeights:
    """Content and total token counts, keyed by token kind and zone.

    Rare tags share one kind, so there are a few hundred entries at most.
    """

    counts: dict[tuple[str, str], tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def fit(cls, pages: DataFrame, label: str | None = None) -> "TokenWeights":
        """Fit weights by counting content and total tokens across all labelled ``pages``.

        The ``label`` column holds the ground-truth text, one block per line. Unlabelled pages fall
        back to their ``<article>`` or ``<main>`` element and are skipped if they have neither.
        If no page can be labelled, the built-in priors apply unchanged.
        """
        ground_truth = F.col(label) if label else F.lit(None).cast("string")
        schema = "kind string, zone string, content long, seen long"
        counts = flat_map(
            pages.select(utf8_bytes("html"), ground_truth), _count_tokens, schema
        )
        totals = counts.groupBy("kind", "zone").sum("content", "seen").collect()
        return cls(
            {
                (kind, zone): (n_content, n_total)
                for kind, zone, n_content, n_total in totals
            }
        )

    def score(self, token: Token) -> float:
        kind, zone = _token_feature(token)
        n_content, n_total = self.counts.get((kind, zone), (0, 0))
        prior = _ZONE_PRIORS.get(zone) or _KIND_PRIORS[kind]
        probability = (n_content + _PRIOR_TOKENS * prior) / (n_total + _PRIOR_TOKENS)
        return (
            probability * _size(token)
            if token.is_text
            else _TAG_COST * (probability - 1)
        )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add ``text``, the highest-scoring region of each ``html`` page, and its length ``n_chars``.

    Ads, forms, comments and other boilerplate inside the region are removed. Character references
    are decoded, whitespace within a block is collapsed, and blocks are joined with newlines;
    ``<br>`` ends a block. Null, empty and boilerplate-only pages produce an empty string. Each row
    is processed independently, regardless of its other columns, and no shuffle is needed.
    """

    def extract_batch(documents: pa.Array) -> dict:
        texts = [main_text(page, weights) for page in _decode_pages(documents)]
        return {"text": texts, "n_chars": [len(text) for text in texts]}

    return with_kernel_columns(
        pages, extract_batch, "text string, n_chars long", utf8_bytes("html")
    )


def main_text(page: str, weights: TokenWeights) -> str:
    tokens = tokenize(page)
    region = find_best_region(map(weights.score, tokens))
    return "\n".join(text for _, text in iter_text_blocks(tokens[region]))


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm); empty if no score is positive."""
    best_sum, best_region = 0.0, slice(0, 0)
    running_sum, start = 0.0, 0
    for end, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum = running_sum
            best_region = slice(start, end)
    return best_region


def _decode_pages(documents: pa.Array) -> Iterator[str]:
    return (page.decode(errors="replace") for page in documents.to_pylist())


def _token_feature(token: Token) -> tuple[str, str]:
    return token.kind if token.kind in _KIND_PRIORS else "other", token.zone


def _size(token: Token) -> int:
    return len(token.text.split()) if token.is_text else 1


def _content_flags(tokens: list[Token], ground_truth: str | None) -> list[bool]:
    """Return a mask of the tokens in the content region, or an empty list if unlabelled."""
    if ground_truth is None:
        flags = [token.zone in (ARTICLE, INSET) for token in tokens]
        return flags if any(flags) else []
    lines = {" ".join(line.split()) for line in ground_truth.splitlines()}
    matched_spans = [span for span, text in iter_text_blocks(tokens) if text in lines]
    region = (
        range(matched_spans[0].start, matched_spans[-1].stop)
        if matched_spans
        else range(0)
    )
    return [
        index in region and token.zone != CLUTTER for index, token in enumerate(tokens)
    ]


def _count_tokens(documents: pa.Array, truths: pa.Array) -> dict:
    """Count content and total tokens by kind and zone.

    Pages with article markup are also counted as if they had none, to train the unmarked zone.
    """
    content_counts = Counter()
    total_counts = Counter()
    for page, ground_truth in zip(_decode_pages(documents), truths.to_pylist()):
        tokens = tokenize(page)
        for token, unmarked_token, is_content in zip(
            tokens, unmarked(tokens), _content_flags(tokens, ground_truth)
        ):
            size = _size(token)
            for feature in {_token_feature(token), _token_feature(unmarked_token)}:
                total_counts[feature] += size
                content_counts[feature] += size * is_content
    return {
        "kind": [kind for kind, _ in total_counts],
        "zone": [zone for _, zone in total_counts],
        "content": [content_counts[feature] for feature in total_counts],
        "seen": list(total_counts.values()),
    }
