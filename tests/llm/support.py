"""Helpers for building small test corpora. All texts in these tests are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_ARROW_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    " Two\twords\n",
    "a b　c\x1cd\x85e \x00",
    "😀 É é İ ß 漢字 😀",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocab_size):x}" for _ in range(n_words))


def make_document_table(rows) -> pa.Table:
    """Build an Arrow table from (doc_id, text) tuples, optionally followed by lang and source."""
    padded_rows = [(*row, None, None)[:4] + (len(row[1] or ""),) for row in rows]
    return pa.Table.from_pylist(
        [
            dict(zip(DOCUMENTS_ARROW_SCHEMA.names, row, strict=True))
            for row in padded_rows
        ],
        DOCUMENTS_ARROW_SCHEMA,
    )


def corpus(spark, rows, *extra_columns: str) -> DataFrame:
    """Build a documents DataFrame with three partitions. Any extra columns are set to the literal "extra"."""
    return with_extra_columns(
        spark.createDataFrame(make_document_table(rows)), *extra_columns
    )


def with_extra_columns(df: DataFrame, *column_names: str) -> DataFrame:
    return df.repartition(3).select(
        "*", *(lit("extra").alias(name) for name in column_names)
    )


def to_sorted_tuples(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
