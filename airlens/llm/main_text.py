"""Main text extraction by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words get positive scores and tags get negative scores, and a linear scan finds the contiguous token
range with the highest sum. A word's score is the probability that words in its element type are
content. A tag's penalty is proportional to the probability that it is not content.

The probabilities are estimated from labelled pages: those with ground-truth article text or, as a
fallback, those that mark their content with an ``article`` or ``main`` element.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, make_valid_utf8, pmod, xxhash64

from airlens.llm.html_tokens import Token, tokenize_html
from airlens.llm.text import map_texts

# Element names are unbounded, so keep only the most frequent features. The rest use the default.
MAX_FEATURES = 10_000
# A minimum penalty per tag stops a region from extending to include an isolated word.
_MIN_TAG_SHARE = 0.01


@dataclass(frozen=True)
class ContentModel:
    """Content and total counts of words or tags for each feature."""

    counts: dict[str, tuple[int, int]]
    tag_cost: float = 3.25

    def scores(self, tokens: list[Token]) -> Iterator[float]:
        for token, features in zip(tokens, _extract_features(tokens)):
            # Hierarchical smoothing: each feature uses the more general estimate as its prior.
            content_prob = 0.5
            for feature in features:
                n_content, n_all = self.counts.get(feature, (0, 0))
                content_prob = (n_content + 2 * content_prob) / (n_all + 2)
            if token.text:
                yield len(token.text.split()) * content_prob
            else:
                yield -self.tag_cost * max(1 - content_prob, _MIN_TAG_SHARE)


def fit_content_model(
    pages: DataFrame,
    *,
    article_col: str | None = None,
    sample_pages: int = 5_000,
    id_col: str = "page_id",
    html_col: str = "html",
) -> ContentModel:
    """Fit a model on about ``sample_pages`` full pages, sampled by id hash.

    ``article_col`` holds the ground-truth text. If it is missing, labels come from the page's
    markup. Null pages and pages with neither source of labels are ignored. With no labelled pages,
    all words get the same score and all tags get the same penalty.
    """
    hash_bucket = pmod(xxhash64(id_col), lit(max(pages.count(), 1)))
    article = make_valid_utf8(article_col or lit(None).cast("string"))
    counts_df = (
        pages.filter((hash_bucket < sample_pages) & col(html_col).isNotNull())
        .select(make_valid_utf8(html_col).alias("html"), article.alias("article"))
        .mapInArrow(_count_features, "feature string, n_content long, n_all long")
        .groupBy("feature")
        .agg(F.sum("n_content").alias("n_content"), F.sum("n_all").alias("n_all"))
        .orderBy(desc("n_all"), "feature")
        .limit(MAX_FEATURES)
    )
    return ContentModel(
        {row.feature: (row.n_content, row.n_all) for row in counts_df.collect()}
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, *, html_col: str = "html"
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Boilerplate such as
    menus, ads, forms and comments is removed, even inside the article. Null pages and pages with no
    content produce an empty string. Pages are processed independently and without truncation,
    including duplicates and malformed HTML. Ties go to the first region. An existing ``text``
    column is replaced; all others are preserved. Empty input produces empty output. Does not shuffle.
    """

    def extract_batch(htmls: pa.Array) -> pa.Array:
        return pa.array([_extract_page_text(html.as_py(), model) for html in htmls])

    return pages.withColumn("text", map_texts(html_col, extract_batch, "string"))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm), which is empty if no score is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, position + 1)
            best_sum = running_sum
    return best_slice


def _extract_page_text(html: str, model: ContentModel) -> str:
    """Return the full text of every block that overlaps the highest-scoring token range."""
    tokens = tokenize_html(html)
    block_ids = list(accumulate(token.breaks_block for token in tokens))
    blocks = {
        block_id: [] for block_id in block_ids[find_max_subarray(model.scores(tokens))]
    }
    for block_id, token in zip(block_ids, tokens):
        if block_id in blocks:
            blocks[block_id].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(texts).split()) for texts in blocks.values()))
    )


def _extract_features(tokens: list[Token]) -> list[tuple[str, ...]]:
    """Return each token's element and, if the page marks its content, whether it is inside it."""
    markup_labels = _label_from_markup(tokens)
    if markup_labels is None:
        return [(token.feature,) for token in tokens]
    regions = (
        "inside mark" if is_inside else "outside mark" for is_inside in markup_labels
    )
    return [
        (token.feature, region, f"{token.feature} {region}")
        for token, region in zip(tokens, regions)
    ]


def _label_from_markup(tokens: list[Token]) -> list[bool] | None:
    """Label the tokens marked up as content, trimming links at either end. Return None if none are.

    Teasers also use ``article`` elements, so an element qualifies only if it has a headline or at
    least a fifth of the page's words.
    """
    word_counts = [len(token.text.split()) for token in tokens]
    words_by_article = Counter()
    for token, n_words in zip(tokens, word_counts):
        words_by_article[token.place.article] += n_words
    headline_ids = {token.place.article for token in tokens if token.feature == "<h1>"}
    min_words = words_by_article.total() / 5
    candidate_ids = [
        i
        for i in +words_by_article
        if i and (i in headline_ids or words_by_article[i] >= min_words)
    ]
    best_id = max(
        candidate_ids, key=lambda i: (i in headline_ids, words_by_article[i]), default=0
    )
    is_inside = (
        token.place.article == best_id if best_id else token.place.in_main
        for token in tokens
    )
    signs = (-1 if token.feature == "a" else 1 for token in tokens)
    labels = _max_subarray_mask(
        list(map(math.prod, zip(is_inside, signs, word_counts)))
    )
    return labels if any(labels) else None


def _label_from_article(tokens: list[Token], article: str) -> list[bool]:
    """Label the token range whose words best match the ground-truth article."""
    article_words = set(article.split())
    return _max_subarray_mask(
        [sum(1 if w in article_words else -1 for w in t.text.split()) for t in tokens]
    )


def _max_subarray_mask(scores: list[int]) -> list[bool]:
    best_range = range(len(scores))[find_max_subarray(scores)]
    return [position in best_range for position in range(len(scores))]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_content, n_all = Counter(), Counter()
        for html, article in zip(batch["html"], batch["article"]):
            tokens = tokenize_html(html.as_py())
            labels = (
                _label_from_article(tokens, article.as_py())
                if article.is_valid
                else _label_from_markup(tokens)
            )
            for token, features, is_content in zip(
                tokens, _extract_features(tokens), labels or []
            ):
                weight = len(token.text.split()) if token.text else 1
                for feature in features:
                    n_all[feature] += weight
                    n_content[feature] += weight * is_content
        if n_all:
            columns = [
                list(n_all),
                [n_content[name] for name in n_all],
                list(n_all.values()),
            ]
            yield pa.record_batch(columns, ["feature", "n_content", "n_all"])
