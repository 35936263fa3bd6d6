"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. That output is checkpointed to shared storage as Parquet,
so losing an executor recomputes at most part of one stage. Every stage processes texts without truncation, accepts
nulls in any column, drops input columns other than the five document columns, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tickloom.llm.language import fit_language_model, filter_by_language_score
from tickloom.llm.mixing import cyclic_weights, plan_mix
from tickloom.llm.packing import pack_documents
from tickloom.llm.pii.detector import fit_detector, redact_personal_data
from tickloom.llm.pii.examples import generate_synthetic_examples
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, stored


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or are not confidently classified as one of the labeled languages.

    Null texts, empty texts and ties between languages are dropped. Duplicate rows are all kept or all dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return filter_by_language_score(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each connected component of SimHashes within Hamming distance 4.

    Null IDs sort last, and duplicate rows are reduced to one. Null and empty texts form a cluster like any other.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace emails, IP addresses, and card and phone numbers with placeholders. Keep all rows, including nulls."""
    return _update_char_counts(
        redact_personal_data(
            docs.select(DOCUMENT_COLUMNS),
            fit_detector(generate_synthetic_examples(spark)),
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to the cyclic weights 1, 2, 3, 1, ... A document appears once per epoch that samples it (up to
    three times), keeps its original ID, and contains only the sampled words.

    Null and empty texts are never sampled. Null is treated as a separate source, and duplicate rows each count.
    """
    return _update_char_counts(
        plan_mix(docs.select(DOCUMENT_COLUMNS), cyclic_weights(1, 2, 3)).documents()
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack it into sequences of up to 1,024 tokens, returning one row per document piece.

    A null or empty text yields only the EOS token. Duplicate rows are each packed.
    """
    return pack_documents(docs)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint"))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", redact),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
