"""Synthetic documents and assertion helpers for tests."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.llm.documents import ddl_to_arrow_schema
from tests.compare import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "Ünï CÖDE   \U0001f98a\x00 İß",
    "a\x1cb\x85c d",
]
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "key",
    "row",
    "start",
    "suffix",
    "words",
    "group",
    "count",
    "label",
    "_key",
    "a.b",
]


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate lines of pseudo-words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiouü"]

    def make_word(word_id: int) -> str:
        suffix = (
            make_word(word_id // len(syllables)) if word_id >= len(syllables) else ""
        )
        return syllables[word_id % len(syllables)] + suffix

    words = (make_word(int(vocab_size ** rng.random())) for _ in range(n_words))
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    structs = pa.array(list(rows), pa.struct(ddl_to_arrow_schema(ddl)))
    return spark.createDataFrame(
        pa.Table.from_batches([pa.RecordBatch.from_struct_array(structs)])
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``."""
    full_rows = (
        (*(*row, "en", "web")[:4], row[1] and len(row[1]) or None) for row in rows
    )
    return table(spark, full_rows, DOCUMENTS_SCHEMA)


def with_edge_case_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Enumerate texts and `EDGE_CASE_TEXTS`; add a duplicate row, duplicate ID and two null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(-1, 60)),
        (None, generate_text(-2, 60)),
        (None, None),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in `CLASHING_COLUMNS`, with its own name as the value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_COLUMNS})


def assert_clashing_columns_preserved(rows: list) -> None:
    """Assert that every row still has the values added by `with_clashing_columns`."""
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Run a DuckDB query over the text tables and assert the DataFrame matches on its columns."""
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "conversations"):
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(sql)
    assert_same_rows(actual_df.select(expected.columns), expected.fetchall())
