"""Exact corpus token statistics, derived from a histogram of document lengths in tokens.

The corpus is tokenized once and only (length, count) pairs are shuffled. A corpus of T tokens has fewer than
sqrt(2T) + 1 distinct lengths, so the histogram stays small enough for an unpartitioned window at any scale. Its suffix
sums give totals, quantiles and truncation losses for any context limit without rescanning the text.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
)

from tickloom.llm.arrays import iter_text_slices
from tickloom.llm.tokenizing import Encoder, TokenizerDefinition


def token_count(text: Column | str, tokenizer_path: str | None = None) -> Column:
    """Count the tokens in the full text, returning 0 for null or empty text. Invalid UTF-8 is treated as U+FFFD."""
    tokenizer_definition = TokenizerDefinition(tokenizer_path)

    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(tokenizer_definition)
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        np.diff(encoder.encode(chunk)[1])
                        for (chunk,) in iter_text_slices(texts)
                    ]
                )
            )

    return arrow_udf(count_tokens, "bigint")(make_valid_utf8(text))


def length_histogram(
    documents: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Return the document count (`n_docs`) for each distinct token length (`n_tokens`).

    `docs_at_least` and `tokens_at_least` are suffix sums over this and all greater lengths. `truncated_tokens` is the
    number of tokens remaining if every document is truncated to this length, and `share_at_most` is the fraction of
    documents that fit without truncation. Every row also has `total_docs` and `total_tokens`.

    Reads only `text`. Null and empty texts have length 0, long texts are counted in full, and duplicate rows are
    counted separately. Empty input returns no rows.
    """
    lengths = documents.select(token_count("text", tokenizer_path).alias("n_tokens"))
    suffix_window = Window.orderBy(desc("n_tokens"))
    total_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(col("n_docs") * col("n_tokens"))
    return (
        lengths.groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
        .withColumns(
            {
                "docs_at_least": doc_sum.over(suffix_window),
                "tokens_at_least": token_sum.over(suffix_window),
                "total_docs": doc_sum.over(total_window),
                "total_tokens": token_sum.over(total_window),
            }
        )
        .selectExpr(
            "*",
            "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
            "(total_docs - docs_at_least + n_docs) / total_docs AS share_at_most",
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`), return the smallest `n_tokens` whose cumulative document fraction reaches it."""
    exact_probabilities = array(*(lit(Decimal(str(p))) for p in probabilities))
    return (
        histogram.withColumn("share", explode(exact_probabilities))
        .filter("total_docs - docs_at_least + n_docs >= share * total_docs")
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Summarize the effect of truncating documents to each `context_limit`.

    `cut_docs` counts the documents over the limit, `lost_tokens` the tokens dropped and `truncated_tokens` those kept.
    """
    return (
        histogram.withColumn(
            "context_limit", explode(lit(list(limits)).cast("array<bigint>"))
        )
        .groupBy("context_limit", "total_tokens")
        .agg(
            expr("max(IF(n_tokens > context_limit, docs_at_least, 0)) AS cut_docs"),
            expr(
                "max(IF(n_tokens > context_limit, tokens_at_least, 0)) AS their_tokens"
            ),
        )
        .withColumn("lost_tokens", expr("their_tokens - context_limit * cut_docs"))
        .selectExpr(
            "context_limit",
            "cut_docs",
            "lost_tokens",
            "total_tokens - lost_tokens AS truncated_tokens",
        )
    )
