"""Predefined reports that run the corpus operators on a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, sha2

from tickloom.llm.language import fit_language_model, identify_languages
from tickloom.llm.main_text import extract_main_text
from tickloom.llm.mixing import cyclic_weights, plan_mix
from tickloom.llm.neighbours import build_index, find_nearest_neighbours
from tickloom.llm.packing import pack_documents
from tickloom.llm.pii.candidates import PII_KINDS
from tickloom.llm.pii.detector import find_personal_data, fit_detector
from tickloom.llm.pii.examples import generate_synthetic_examples
from tickloom.llm.simhash import near_duplicate_groups
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.llm.tables import read_corpus_table
from tickloom.llm.token_counts import length_histogram

# Brute-force DuckDB equivalent of `repeated_passage_report` that counts every window. Assumes doc_id is a primary key.
REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 35 AS is_whole FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, is_whole AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (WHERE removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (WHERE NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length and derive totals, quantiles and truncated totals."""
    return length_histogram(read_corpus_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% `held_out` split."""
    is_held_out = expr("crc32(string(doc_id)) % 4 <=> 2 AS held_out")
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out, "text", "lang"
    )
    model = fit_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 50 = 0")
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's `certain` span counts by PII kind, a digest of those spans, and a list of all spans."""

    def format_spans(spans_col: str) -> Column:
        return expr(
            f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    detections = find_personal_data(
        documents, fit_detector(generate_synthetic_examples(spark))
    )
    return detections.withColumn("base", expr("filter(spans, s -> s.certain)")).select(
        "doc_id",
        *(
            expr(f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}")
            for kind in PII_KINDS
        ),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum doc_id of its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens and return each chunk's position and token id checksum."""
    chunks = pack_documents(read_corpus_table(spark, data_dir, "documents"))
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words used per document in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights(1, 2, 3)
    ).usage()


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of at least 35 words, and hash the remaining text."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )
