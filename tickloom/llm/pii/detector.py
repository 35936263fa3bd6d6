"""Detect and redact PII by classifying candidate spans with gradient-boosted trees.

Detection is a single projection of built-in functions: no shuffle, no Python UDFs, and no dependence on partitioning.
Only training runs outside Spark, on the features of a bounded sample of candidates collected to the driver.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickloom.llm.pii.boosting import (
    Tree,
    select_threshold,
    calibrate,
    fit_trees,
    sigmoid,
    tree_to_sql,
    predict_tree,
)
from tickloom.llm.pii.candidates import PII_KINDS, with_candidates
from tickloom.llm.pii.expressions import exclusive_scan, let

_KIND_NAMES_SQL = f"array{PII_KINDS!r}"


@dataclass(frozen=True)
class Detector:
    """A tree ensemble with its Platt scaling coefficients and the minimum probability for redacting each PII kind."""

    trees: list[Tree]
    slope: float
    intercept: float
    thresholds: list[float]

    def chance_sql(self, features: str) -> str:
        tree_exprs = ", ".join(tree_to_sql(tree, features) for tree in self.trees)
        margin = f"aggregate(array({tree_exprs}), 0D, (total, value) -> total + value)"
        return f"1 / (1 + exp(-({self.slope!r}D * {margin} + {self.intercept!r}D)))"


def fit_detector(
    labelled: DataFrame, max_candidates: int = 100_000, false_negative_cost: float = 1.0
) -> Detector:
    """Train on `text` and ground-truth `spans` (`kind`, `start`, `end`), e.g. from `generate_synthetic_examples`.

    At most `max_candidates` candidates are sampled by hash. Candidates from a quarter of the texts are held out to
    calibrate the probabilities and tune each kind's threshold. `false_negative_cost` is the cost of a false negative
    relative to a false positive.
    """
    label_sql = f"exists(row.spans, s -> s.kind = {_KIND_NAMES_SQL}[c.kind] AND s.start = c.start AND s.end = c.end)"
    sample = (
        with_candidates(labelled.select("text", "spans"))
        .selectExpr("row", "explode_outer(candidates) AS c")
        .filter("NOT c.certain")
        .selectExpr(
            "xxhash64(row.text) AS luck",
            "c.features",
            f"coalesce({label_sql}, false) AS label",
        )
        .orderBy("luck", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    text_hashes, features, labels = (
        np.array([row[column] for row in sample]) for column in range(3)
    )
    held_out = text_hashes % 4 == 0
    if len(set(labels[held_out])) < 2 or len(set(labels[~held_out])) < 2:
        raise ValueError(
            "too few examples: both true and false candidates are needed to fit and to calibrate"
        )
    trees = fit_trees(features[~held_out], labels[~held_out])
    features, labels = features[held_out], labels[held_out]
    margins = sum(predict_tree(tree, features) for tree in trees)
    slope, intercept = calibrate(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    kind_masks = features[:, 0] == np.arange(len(PII_KINDS))[:, None]
    return Detector(
        trees,
        slope,
        intercept,
        [
            select_threshold(probs[mask], labels[mask], false_negative_cost)
            for mask in kind_masks
        ],
    )


def _with_spans(documents: DataFrame, detector: Detector) -> DataFrame:
    """Return the detected `spans` sorted by start, each with `reach`, the maximum end offset of the preceding spans.

    A span predicted by the model is dropped if it is contained in another span.
    """
    thresholds = ", ".join(f"{threshold!r}D" for threshold in detector.thresholds)
    scored = (
        "transform(candidates, c -> (c.start AS start, -c.end AS minus_end, NOT c.certain AS is_added, c.kind AS kind, "
        f"IF(c.certain, 1D, {let(detector.chance_sql('f'), f='c.features')}) AS chance))"
    )
    spans = let(
        "zip_with(chosen, reaches, (c, reach) -> (c.kind AS kind, c.start AS start, -c.minus_end AS end, "
        "NOT c.is_added AS certain, c.chance AS chance, reach AS reach))",
        ends="transform(chosen, c -> -c.minus_end)",
        reaches=exclusive_scan("ends", "greatest({}, {})"),
    )
    return (
        with_candidates(documents)
        .selectExpr(
            "row",
            "text",
            f"sort_array(filter({scored}, c -> c.chance >= array({thresholds})[c.kind])) chosen",
        )
        .selectExpr(
            "row",
            "text",
            f"filter({spans}, s -> s.certain OR s.end > s.reach) AS spans",
        )
    )


def find_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Add the PII `spans` detected in each row's full `text`, ordered by kind (email, ip, card, phone), then start.

    A span has a `kind`, `start` and exclusive `end` offsets in code points, a `certain` flag set when its format alone
    identifies it, and a calibrated probability, `chance`. Spans flagged `certain` are always kept and may overlap.
    Among candidates with the same offsets, a `certain` one takes precedence, then the kind listed first. Null and empty
    texts have no spans. All rows and columns are preserved, including duplicates, except that an existing `spans`
    column is replaced. Empty input produces no rows.
    """
    span_struct = f"({_KIND_NAMES_SQL}[s.kind] AS kind, s.start AS start, s.end AS end, s.certain AS certain, s.chance AS chance)"
    spans = expr(f"transform(sort_array(spans), s -> {span_struct})")
    return (
        _with_spans(documents, detector)
        .select(col("row").withField("spans", spans).alias("row"))
        .select("row.*")
    )


def redact_personal_data(documents: DataFrame, detector: Detector) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder for its kind, such as [EMAIL].

    A span contained in another gets no placeholder of its own. A null text stays null, and all other data is unchanged.
    """
    prefix = (
        "array_join(slice(characters, s.reach + 1, greatest(s.start - s.reach, 0)), '')"
    )
    segments = f"transform(filter(spans, s -> s.end > s.reach), s -> {prefix} || '[' || upper({_KIND_NAMES_SQL}[s.kind]) || ']')"
    suffix = "slice(characters, array_max(spans.end) + 1, size(characters))"
    redacted = let(
        f"array_join(concat({segments}, {suffix}), '')", characters="split(text, '')"
    )
    text = expr(f"IF(size(spans) = 0, row.text, {redacted})")
    return (
        _with_spans(documents, detector)
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
