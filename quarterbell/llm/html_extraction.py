"""Extract the main text of web pages as the maximum-scoring subsequence of their tokens.

The probability that each kind of token is content is estimated from labelled pages. A word scores
that probability (positive) and a tag scores the probability minus one (negative). A linear scan
finds the token span with the highest total score. See Pasternack and Roth, "Extracting Article Text
from the Web with Maximum Subsequence Segmentation" (2009).
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbell.llm import batches
from quarterbell.llm.html_tokens import (
    BESIDE,
    BLOCK_TAGS,
    FURNITURE,
    UNMARKED,
    WITHIN,
    TokenizedPage,
)
from quarterbell.llm.samples import SampleSize, draw_labelled_sample

# Key used to look up a token's weight: (zone, name, is_word).
TokenKind = tuple[str, str, bool]

_KNOWN_TOKEN_NAMES = BLOCK_TAGS | {"a", "img", "inline"}
_PRIOR_PSEUDOCOUNT = 20
_PRIOR_PROBABILITIES = {FURNITURE: 0.0001, BESIDE: 0.0001, WITHIN: 0.999}
_PROSE_TAGS = frozenset("blockquote br h1 h2 h3 h4 h5 h6 inline p pre".split())


def extract_main_text(
    pages: DataFrame, weights: Mapping[TokenKind, float]
) -> DataFrame:
    """Convert ``pages`` (page_id, url, html) to (page_id, url, text) without a shuffle.

    The text contains every block that overlaps the best-scoring span, one per line, with character
    references decoded and whitespace collapsed. Ads, forms and other boilerplate inside the span
    are dropped. Ties go to the first span. Null HTML, or HTML without words, yields "".
    """

    def extract_batch(html_values: pa.Array) -> batches.Columns:
        texts = [
            _extract_page_text(TokenizedPage(source), weights)
            for source in html_values.to_pylist()
        ]
        return {"text": pa.array(texts, pa.string())}

    pages = pages.select("page_id", "url", batches.sanitize_text("html").alias("html"))
    return batches.map_values(pages, "html", extract_batch, "text string")


def sample_weakly_labelled_pages(
    pages: DataFrame, limits: SampleSize = SampleSize(5_000)
) -> DataFrame:
    """Sample ``pages`` and return (html, main_text) for those whose markup identifies the article."""

    def label_batch(html_values: pa.Array) -> batches.Columns:
        texts = [
            _extract_marked_text(TokenizedPage(source))
            for source in html_values.to_pylist()
        ]
        return {"html": html_values, "main_text": pa.array(texts, pa.string())}

    docs = pages.select(F.col("page_id").alias("doc_id"), F.col("html").alias("text"))
    sample = draw_labelled_sample(docs, None, limits).select("text")
    labelled_df = batches.map_values(
        sample, "text", label_batch, "html string, main_text string"
    )
    return labelled_df.filter(F.col("main_text") != "")


def fit_token_weights(labelled_df: DataFrame) -> dict[TokenKind, float]:
    """Learn a weight for each token kind from ``labelled_df`` (html, main_text).

    Rows containing a null are ignored. Unseen kinds fall back to a prior. For unmarked pages, that
    prior is the mean of a default and the estimate for the same token name across all zones.
    """

    def count_token_kinds(batch: pa.RecordBatch) -> batches.Columns:
        total_counts = Counter()
        content_counts = Counter()
        for source, main_text in zip(
            batch["html"].to_pylist(), batch["main_text"].to_pylist()
        ):
            page = TokenizedPage(source)
            for (kind, count), is_content in zip(
                _iter_token_kinds(page), _label_content_tokens(page, main_text)
            ):
                total_counts[kind] += count
                content_counts[kind] += count * is_content
        rows = [
            (*kind, total_counts[kind], content_counts[kind]) for kind in total_counts
        ]
        return dict(
            zip(
                ["zone", "name", "is_word", "seen", "content"],
                map(pa.array, zip(*rows)),
            )
        )

    labelled_df = labelled_df.select(
        *(F.make_valid_utf8(c).alias(c) for c in ("html", "main_text"))
    )
    schema = "zone string, name string, is_word boolean, seen long, content long"
    partial_counts = batches.map_slices(
        labelled_df.dropna(), "html", count_token_kinds, schema
    )
    totals = (
        partial_counts.groupBy("zone", "name", "is_word")
        .sum("seen", "content")
        .collect()
    )
    total_counts = Counter()
    content_counts = Counter()
    for zone, name, is_word, n_seen, n_content in totals:
        for key in ((zone, name, is_word), (name, is_word)):
            total_counts[key] += n_seen
            content_counts[key] += n_content

    def estimate_probability(key: tuple, prior: float) -> float:
        return (content_counts[key] + _PRIOR_PSEUDOCOUNT * prior) / (
            total_counts[key] + _PRIOR_PSEUDOCOUNT
        )

    weights = {}
    for name, is_word in product(_KNOWN_TOKEN_NAMES, (False, True)):
        is_prose = name != "a" if is_word else name in _PROSE_TAGS
        default = 0.9 if is_prose else 0.1
        priors = _PRIOR_PROBABILITIES | {
            UNMARKED: (default + estimate_probability((name, is_word), default)) / 2
        }
        for zone, prior in priors.items():
            probability = estimate_probability((zone, name, is_word), prior)
            weights[zone, name, is_word] = probability if is_word else probability - 1
    return weights


def max_sum_subarray(scores: Iterable[float]) -> range:
    """Return the first span with the largest positive sum (Kadane's algorithm), or an empty range."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, i + 1)
            best_sum = running_sum
    return best_span


def _extract_page_text(page: TokenizedPage, weights: Mapping[TokenKind, float]) -> str:
    best_span = max_sum_subarray(
        weights[kind] * count for kind, count in _iter_token_kinds(page)
    )
    return "\n".join(
        text
        for span, text in _iter_text_blocks(page)
        if span.start < best_span.stop and best_span.start < span.stop
    )


def _extract_marked_text(page: TokenizedPage) -> str:
    blocks = _iter_text_blocks(page)
    return "\n".join(
        text for span, text in blocks if WITHIN in page.zones[span.start : span.stop]
    )


def _iter_token_kinds(page: TokenizedPage) -> Iterator[tuple[TokenKind, int]]:
    """Yield (kind, count) for each token, where count is 1 for a tag and the word count for text.

    Boilerplate inside the marked article has a count of 0, so that an ad cannot split the article.
    """
    for (name, text, is_boilerplate), zone in zip(page.tokens, page.zones):
        kind = zone, name if name in _KNOWN_TOKEN_NAMES else "inline", text is not None
        count = 1 if text is None else len(text.split())
        yield kind, 0 if is_boilerplate and zone == WITHIN else count


def _iter_text_blocks(page: TokenizedPage) -> Iterator[tuple[range, str]]:
    """Yield the token span and text of each block that contains non-boilerplate words."""
    start, fragments = 0, []
    for i, (name, text, is_boilerplate) in enumerate(
        [*page.tokens, ("html", None, False)]
    ):
        if text is None and name in BLOCK_TAGS:
            if fragments and (words := "".join(fragments).split()):
                yield range(start, i), " ".join(words)
            start, fragments = i + 1, []
        elif text and not is_boilerplate:
            fragments.append(text)


def _label_content_tokens(page: TokenizedPage, main_text: str) -> list[bool]:
    """Flag as content the blocks matching a ``main_text`` line, and tags between consecutive matches."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    is_content = [False] * len(page.tokens)
    start = None
    for span, text in _iter_text_blocks(page):
        if text in lines:
            for i in range(span.start if start is None else start, span.stop):
                is_content[i] = not page.tokens[i].is_furniture
        start = span.stop if text in lines else None
    return is_content
