"""Apply a corpus operator to a Parquet table and write the result to a new Parquet table."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.fingerprints import MinHasher
from tickloom.llm.language import fit_language_model, identify_languages
from tickloom.llm.main_text import extract_main_text
from tickloom.llm.mixing import plan_mix
from tickloom.llm.neighbours import build_index, find_nearest_neighbours
from tickloom.llm.packing import PackingConfig, pack_documents
from tickloom.llm.pii.detector import fit_detector, redact_personal_data
from tickloom.llm.pii.examples import generate_synthetic_examples
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.llm.token_counts import length_histogram
from tickloom.session import build_session


def _count_tokens(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Compute a histogram of document lengths in tokens."""
    return length_histogram(documents, options.tokenizer)


def _detect_languages(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Add the detected language and its score to each document."""
    labelled_df = (
        documents.sparkSession.read.parquet(options.labelled)
        if options.labelled
        else documents
    )
    return identify_languages(documents, fit_language_model(labelled_df))


def _find_neighbours(vectors: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Find the nearest neighbours of each query embedding."""
    return find_nearest_neighbours(
        build_index(vectors),
        vectors.sparkSession.read.parquet(options.queries),
        options.count,
    )


def _fingerprint(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Compute a MinHash fingerprint for each document."""
    return documents.select(
        "doc_id",
        MinHasher(options.shingle_words).fingerprint("text").alias("fingerprint"),
    )


def _redact(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Redact personal data (PII) by replacing it with placeholders."""
    spark = documents.sparkSession
    labelled_df = (
        spark.read.parquet(options.labelled)
        if options.labelled
        else generate_synthetic_examples(spark)
    )
    return redact_personal_data(documents, fit_detector(labelled_df))


def _deduplicate_documents(
    documents: DataFrame, options: argparse.Namespace
) -> DataFrame:
    """Deduplicate documents, keeping one from each group of near-duplicates."""
    return drop_near_duplicates(documents, max_distance=options.max_distance)


def _extract(pages: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Extract the main text of each page and drop its HTML."""
    return extract_main_text(pages).drop("html")


def _pack(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Pack token ids into training sequences."""
    tiers = tuple(sorted(set(options.tiers)))
    return pack_documents(
        documents, PackingConfig(tiers, device_tokens=2 * tiers[-1]), options.tokenizer
    )


def _mix(documents: DataFrame, options: argparse.Namespace) -> DataFrame:
    """Mix the sources, weighting each by its size raised to a power."""
    return plan_mix(
        documents, F.pow("source_size", options.power), max_epochs=options.max_epochs
    ).documents()


def _deduplicate_substrings(
    documents: DataFrame, options: argparse.Namespace
) -> DataFrame:
    """Remove long passages that occur more than once."""
    return remove_repeated_passages(documents, options.window)


_TOKENIZER_OPTION = {
    "help": "a `tokenizers` file; by default the one in $TOKENIZER_DIR"
}
_COMMANDS = {
    "count-tokens": (_count_tokens, {"--tokenizer": _TOKENIZER_OPTION}),
    "languages": (
        _detect_languages,
        {"--labelled": {"help": "a table with text and lang; by default the input"}},
    ),
    "neighbours": (
        _find_neighbours,
        {"--queries": {"required": True}, "--count": {"type": int, "default": 5}},
    ),
    "fingerprint": (
        _fingerprint,
        {"--shingle-words": {"type": int, "default": MinHasher.shingle_words}},
    ),
    "redact": (
        _redact,
        {
            "--labelled": {
                "help": "a table with text and true spans; by default made-up sentences"
            }
        },
    ),
    "drop-copies": (
        _deduplicate_documents,
        {"--max-distance": {"type": int, "default": 4, "help": "in bits"}},
    ),
    "extract": (_extract, {}),
    "pack": (
        _pack,
        {
            "--tiers": {"type": int, "nargs": "+", "default": PackingConfig.tiers},
            "--tokenizer": _TOKENIZER_OPTION,
        },
    ),
    "mix": (
        _mix,
        {
            "--power": {"type": float, "default": 0.7},
            "--max-epochs": {"type": int, "default": 3},
        },
    ),
    "drop-passages": (
        _deduplicate_substrings,
        {"--window": {"type": int, "default": 35, "help": "in words"}},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m tickloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, option_specs) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("input", help="a Parquet table")
        subparser.add_argument("output", help="a location that does not exist yet")
        for flag, kwargs in option_specs.items():
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    options.job(spark.read.parquet(options.input), options).write.parquet(
        options.output
    )
