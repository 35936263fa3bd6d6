"""Language identification with word-to-n-gram backoff (the HeLI method; Jauhiainen et al., 2016).

A word in the vocabulary of any language is scored by its log frequency in each language. An out-of-vocabulary word gets
the mean score of its in-vocabulary character n-grams, backing off from the longest n-grams until there is a match.

Training is a Spark aggregation over all labelled texts. Inference needs no shuffle: the model is bounded in size and is
shipped to the tasks, which score each distinct word once per batch slice.
"""

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, log, make_valid_utf8, struct

from tickloom.llm.arrays import (
    strings_to_buffers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    buffers_to_strings,
    iter_text_slices,
    text_udf,
)
from tickloom.llm.words import split_words
from tickloom.operators.keyed import materialize_lookup
from tickloom.workspace import materialize

UNDETERMINED = "und"
# Longer runs of letters, as in scripts without spaces, are split into multiple words.
MAX_WORD_LENGTH = 64
# Smoothing: the frequency assumed for a feature missing from a language, as a fraction of the frequency cutoff.
UNSEEN_RATIO = 0.05
_WHOLE_WORD_WIDTH = 0


class _FeatureTable(NamedTuple):
    """Sparse (CSR) feature-by-language matrix of log frequencies, relative to that of an unseen feature."""

    names: pa.LargeStringArray
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


class LanguageModel(NamedTuple):
    """Language labels in code point order, and feature tables keyed by n-gram length (0 for whole words)."""

    languages: list[str]
    features: dict[int, _FeatureTable]


def _tokenize_words(
    texts: pa.LargeStringArray,
) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
    """Return the distinct lowercase words in `texts`, plus the word index and text index of each token."""
    letters = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M} ]+", " ")
    words = split_words(
        pc.replace_substring_regex(letters, f"[^ ]{{{MAX_WORD_LENGTH}}}", r"\0 ")
    )
    encoded = words.values.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    has_letter = pc.match_substring_regex(encoded.dictionary, r"\p{L}").to_numpy(
        zero_copy_only=False
    )[word_ids]
    return (
        encoded.dictionary,
        word_ids[has_letter],
        lengths_to_parent_indices(words.counts)[has_letter],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts, labels in iter_text_slices(batch["text"], batch["lang"]):
            words, word_ids, text_ids = _tokenize_words(texts)
            labels = labels.dictionary_encode()
            label_ids = labels.indices.to_numpy().astype(np.int64)
            pairs, counts = np.unique(
                label_ids[text_ids] << 32 | word_ids, return_counts=True
            )
            columns = [
                labels.dictionary.take(pairs >> 32),
                words.take(pairs & 0xFFFFFFFF).cast(pa.string()),
                counts,
            ]
            yield pa.record_batch(columns, ["lang", "word", "n"])


def _count_features(labelled_df: DataFrame, max_ngram_length: int) -> DataFrame:
    """Count words and character n-grams per language, extracting n-grams only once per distinct word."""
    word_counts = (
        labelled_df.withColumn("text", make_valid_utf8("text"))
        .mapInArrow(_count_words, "lang STRING, word STRING, n BIGINT")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    last_start = f"IF(width = {_WHOLE_WORD_WIDTH}, 1, length(padded) - width + 1)"
    return (
        word_counts.withColumn("padded", expr("concat(' ', word, ' ')"))
        .withColumn(
            "width",
            expr(
                f"explode(sequence({_WHOLE_WORD_WIDTH}, least({max_ngram_length}, length(padded))))"
            ),
        )
        .withColumn("start", expr(f"explode(sequence(1, {last_start}))"))
        .withColumn(
            "feature",
            expr(
                f"IF(width = {_WHOLE_WORD_WIDTH}, word, substring(padded, start, width))"
            ),
        )
        .filter("feature != ' '")
        .groupBy("lang", "width", "feature")
        .agg(F.sum("n").alias("n"))
    )


def fit_language_model(
    documents: DataFrame, max_ngram_length: int = 5, max_entries: int = 4_000_000
) -> LanguageModel:
    """Fit a model on the full `text` of every row with a non-null `lang`. Rows are not deduplicated.

    `max_entries` caps the model size and is split evenly across (language, n-gram length) pairs. A pair with a budget
    of m entries keeps the features with a relative frequency of at least 1 / m, so it can never exceed that budget.
    Rarer words are scored as unseen.
    """
    counts = materialize(
        _count_features(documents.select("text", "lang").dropna(), max_ngram_length)
    )
    totals = materialize_lookup(
        counts.groupBy("lang", "width").agg(F.sum("n").alias("total"))
    )
    min_frequency = max(totals.count(), 1) / max_entries
    frequency = col("n") / col("total")
    entries = (
        counts.join(totals, ["lang", "width"])
        .filter(frequency >= min_frequency)
        .select(
            "width",
            "feature",
            "lang",
            log(frequency / (min_frequency * UNSEEN_RATIO)).alias("gain"),
        )
        .toArrow()
    )
    languages = entries["lang"].unique().sort()
    features = {
        width: _index_features(entries.filter(pc.field("width") == width), languages)
        for width in range(max_ngram_length + 1)
    }
    return LanguageModel(languages.to_pylist(), features)


def _index_features(entries: pa.Table, languages: pa.Array) -> _FeatureTable:
    entries = entries.sort_by("feature")
    names = (
        entries["feature"].combine_chunks().cast(pa.large_string()).dictionary_encode()
    )
    offsets = lengths_to_offsets(np.bincount(names.indices.to_numpy()))
    return _FeatureTable(
        names.dictionary,
        offsets,
        pc.index_in(entries["lang"], languages).to_numpy(),
        entries["gain"].to_numpy(),
    )


def _extract_ngrams(
    words: pa.LargeStringArray, width: int
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return the character n-grams of the space-padded words, and the word index of each. Width 0 gives whole words."""
    if width == _WHOLE_WORD_WIDTH:
        return words, np.arange(len(words))
    empty, space = pa.array(["", " "], words.type)
    data, offsets = strings_to_buffers(
        pc.binary_join_element_wise(empty, words, empty, space)
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = char_offsets.searchsorted(offsets)
    counts = np.maximum(np.diff(word_starts) - width + 1, 0)
    starts = concat_ranges(word_starts[:-1], counts)
    lengths = char_offsets[starts + width] - char_offsets[starts]
    return buffers_to_strings(
        data[concat_ranges(char_offsets[starts], lengths)], lengths_to_offsets(lengths)
    ), lengths_to_parent_indices(counts)


def _score_words(model: LanguageModel, words: pa.LargeStringArray) -> np.ndarray:
    """Return a language-by-word score matrix. A word with no matching features scores 0 in every language."""
    scores = np.zeros((max(len(model.languages), 1), len(words)))
    unscored = np.arange(len(words))
    for width in [_WHOLE_WORD_WIDTH, *range(max(model.features), 0, -1)]:
        table = model.features[width]
        ngrams, word_ids = _extract_ngrams(words.take(unscored), width)
        feature_ids = pc.index_in(ngrams, table.names).fill_null(-1).to_numpy()
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        n_matches = np.bincount(word_ids, minlength=len(unscored))
        n_languages = table.offsets[feature_ids + 1] - table.offsets[feature_ids]
        entries = concat_ranges(table.offsets[feature_ids], n_languages)
        word_ids = np.repeat(word_ids, n_languages)
        np.add.at(
            scores,
            (table.languages[entries], unscored[word_ids]),
            table.gains[entries] / n_matches[word_ids],
        )
        unscored = unscored[n_matches == 0]
        if not len(unscored):
            break
    return scores


def _predict(model: LanguageModel, texts: pa.LargeStringArray) -> pa.StructArray:
    words, word_ids, text_ids = _tokenize_words(texts)
    word_scores = _score_words(model, words)
    text_scores = np.array(
        [np.bincount(text_ids, scores[word_ids], len(texts)) for scores in word_scores]
    )
    n_words = np.bincount(text_ids, minlength=len(texts))
    coverage = np.bincount(
        text_ids, word_scores.any(axis=0)[word_ids], len(texts)
    ) / np.maximum(n_words, 1)
    posterior = 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0)
    labels = pa.array([*model.languages, UNDETERMINED])
    predictions = labels.take(
        np.where(n_words > 0, text_scores.argmax(axis=0), len(model.languages))
    )
    return pa.StructArray.from_arrays(
        [predictions, posterior * coverage, n_words], ["lang_pred", "score", "n_words"]
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `n_words` columns, computed solely from each row's full `text`.

    `score` is the posterior of the predicted language under a uniform prior, times the fraction of words that match at
    least one model feature. Ties go to the first language in code point order. Null texts and texts without letters get
    `und` with score 0, as do all texts if the model has no languages. All rows and other columns are preserved;
    existing columns with these three names are overwritten.
    """
    predict_udf = text_udf(
        functools.partial(_predict, model),
        "lang_pred STRING, score DOUBLE, n_words BIGINT",
    )
    prediction = predict_udf("text")
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "n_words")}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows, unchanged, that contain a letter and reach `min_score` (ignored if the model has no languages)."""
    scored_df = identify_languages(
        documents.select("text", struct("*").alias("row")), model
    )
    meets_threshold = col("score") >= (min_score if model.languages else 0)
    return scored_df.filter((col("n_words") > 0) & meets_threshold).select("row.*")
