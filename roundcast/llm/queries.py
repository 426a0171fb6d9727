"""Named queries over text tables. Each takes ``(spark, data_dir)`` and uses default settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.llm import (
    decontamination,
    language_model,
    pieces,
    quality,
    repeats,
    simhash,
)
from roundcast.llm.documents import text_bytes
from roundcast.llm.toxicity import ToxicityModel
from roundcast.llm.warc import Archive
from roundcast.operators.lookup import measure_and_join_lookup
from roundcast.sources.scratch import new_scratch_path, stage


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_buckets: int) -> Column:
    """Flag holdout documents. The split hashes only the id, so any engine can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % n_buckets == 0


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Return each document's N-best segmentations and whether the best one round-trips."""
    encoded = pieces.with_pieces(
        docs.select("doc_id", "text"), pieces.PieceModel.load()
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", n_tokens, "ids", "score", "alternatives", "round_trip"
    )


def nbest_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the N-best SentencePiece segmentations of each document."""
    return encode_and_verify(read_table(spark, data_dir, "documents"))


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filters."""
    return quality.score_quality(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate passage statistics and a digest of the remaining text.

    The last two columns count repeated passages of at least 50 words, including those below the
    minimum byte length for removal.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.length(text_bytes()).cast("bigint")
    n_words = F.aggregate(
        "word_repeats", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return repeats.with_repeats_removed(docs, report_words=repeats.MIN_WORDS).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_words.cast("bigint").alias("n_repeated_words"),
        F.size("word_repeats").cast("bigint").alias("n_word_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = ToxicityModel.fit(docs, labels.filter(~is_held_out(5)))
    return model.with_toxicity(docs).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a Pitman-Yor language model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_documents(docs, ~is_held_out(10)).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read back its response and revisit records."""
    archive = Archive.write(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archive")
    )
    size = F.length("payload").cast("bigint")
    records = stage(
        archive.records().withColumn("size", size).drop("payload", "url"), "records"
    )
    responses = records.filter("record_type = 'response'")
    originals = responses.select("record_id", "page_id", "size").distinct()
    revisits = records.filter("record_type = 'revisit'").drop("size")
    revisit_targets = originals.toDF("refers_to", "original", "size").join(
        revisits.select("refers_to").distinct(), "refers_to"
    )
    resolved = measure_and_join_lookup(revisits, revisit_targets, ["refers_to"])
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        F.col("size").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original").alias("refers_to"),
    )
