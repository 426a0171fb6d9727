"""Convert raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and all
but the last preserve the input columns. Ids may be null or duplicated. Null text is treated as
empty: the quality rules reject it and other stages pass it through. Empty input gives empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.llm.decontamination import with_contamination
from roundcast.llm.quality import drop_low_quality
from roundcast.llm.queries import encode_and_verify, read_table
from roundcast.llm.repeats import with_repeats_removed
from roundcast.llm.simhash import drop_near_duplicates
from roundcast.sources.scratch import stage

MIN_PASSAGE_WORDS = 50


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Select id and text, and pack the row into a struct so operators can't overwrite columns."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _unpack_original_row(
    packed_docs: DataFrame, text: Column, is_changed: Column
) -> DataFrame:
    """Reverse `_pack_original_row`, updating text and length. Drop rows left blank by an edit."""
    row = F.col("row").withField(
        "text", F.when(is_changed, text).otherwise(F.col("text"))
    )
    if "n_chars" in packed_docs.schema["row"].dataType.names:
        n_chars = F.when(is_changed, F.length(text)).otherwise(F.col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return (
        packed_docs.filter(~is_changed | text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage that meets the minimum length in bytes or words."""
    deduplicated = with_repeats_removed(
        _pack_original_row(docs), whole_characters=True, min_words=MIN_PASSAGE_WORDS
    )
    return _unpack_original_row(
        deduplicated, F.col("kept_bytes").cast("string"), F.size("repeats") > 0
    )


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    flagged = with_contamination(
        _pack_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_original_row(
        flagged.filter(~F.col("contaminated")), F.col("clean_text"), F.col("n_hit") > 0
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify them by decoding."""
    return encode_and_verify(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_test_items),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
