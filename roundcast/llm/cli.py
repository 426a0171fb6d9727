"""The command line of the text operators. Each command reads Parquet and writes a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundcast.llm import decontamination, pieces, quality, quotations, repeats, simhash
from roundcast.llm.language_model import PitmanYor, score_documents
from roundcast.llm.token_counts import index_token_files
from roundcast.llm.toxicity import ToxicityModel
from roundcast.llm.warc import Archive
from roundcast.session import build_session
from roundcast.sources import files

Job = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def _read(spark: SparkSession, path: str) -> DataFrame:
    files.require_path(spark, path, "table")
    return spark.read.parquet(path)


def _filter(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality.drop_low_quality(_read(spark, args.input), args.false_alarm_rate)


def _deduplicate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(
        _read(spark, args.input), max_distance=args.max_distance
    )


def _cut_repeats(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add each document's repeated passages, and as clean_text what remains without them."""
    docs = _read(spark, args.input)
    cut = repeats.with_repeats_removed(docs, args.min_bytes, whole_characters=True)
    return cut.withColumn("clean_text", F.col("kept_bytes").cast("string")).drop(
        "kept_bytes"
    )


def _decontaminate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add each document's passages of test items, and as clean_text what remains without them."""
    docs = _read(spark, args.input)
    benchmark = _read(spark, args.benchmark)
    return decontamination.with_contamination(docs, benchmark, args.window)


def _toxicity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Learn from the labelled documents, and add every document's chance of being toxic."""
    docs = _read(spark, args.input)
    return ToxicityModel.fit(docs, _read(spark, args.labels)).with_toxicity(docs)


def _perplexity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score every document with a language model of those that meet a condition."""
    return score_documents(
        _read(spark, args.input), F.expr(args.train_on), PitmanYor(args.order)
    )


def _encode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace each text by its best SentencePiece segmentations."""
    model = pieces.PieceModel.load(args.model)
    return pieces.with_pieces(_read(spark, args.input), model, args.n_best).drop("text")


def _decode(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the text that each row's ids spell."""
    return pieces.with_decoded(
        _read(spark, args.input), pieces.PieceModel.load(args.model)
    )


def _count_tokens(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the documents in a folder of flat token files, with their lengths."""
    files.require_path(spark, args.input, "folder of token files")
    return index_token_files(spark, args.input, args.separator, args.dtype)


def _chats(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn messages that quote each other into chats."""
    threads = quotations.with_threads(_read(spark, args.input), args.order, args.scope)
    return quotations.threads_to_chats(threads, args.role)


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store pages as a web archive with an index."""
    Archive.write(_read(spark, args.input), args.output)


def build_parser() -> argparse.ArgumentParser:
    """All commands and their options."""
    parser = argparse.ArgumentParser(prog="roundcast.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Job) -> argparse.ArgumentParser:
        name = job.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        options.add_argument("input")
        options.add_argument("output", help="a folder that does not exist yet")
        options.set_defaults(job=job)
        return options

    rate = {"type": float, "default": quality.FALSE_POSITIVE_RATE}
    command(_filter).add_argument("--false-alarm-rate", **rate)
    command(_deduplicate).add_argument(
        "--max-distance", type=int, default=simhash.MAX_DISTANCE
    )
    command(_cut_repeats).add_argument(
        "--min-bytes", type=int, default=repeats.MIN_BYTES
    )
    decontaminate = command(_decontaminate)
    decontaminate.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    decontaminate.add_argument(
        "--window", type=int, default=decontamination.WINDOW_WORDS
    )
    command(_toxicity).add_argument(
        "--labels", required=True, help="a table of doc_id and toxic"
    )
    perplexity = command(_perplexity)
    perplexity.add_argument(
        "--train-on", default="true", metavar="SQL", help="a row condition"
    )
    perplexity.add_argument("--order", type=int, default=PitmanYor.order)
    encode = command(_encode)
    decode = command(_decode)
    encode.add_argument("--n-best", type=int, default=pieces.N_BEST)
    for coding in (encode, decode):
        coding.add_argument("--model", help="a SentencePiece model file")
    count_tokens = command(_count_tokens)
    count_tokens.add_argument(
        "--separator", type=int, required=True, help="the end-of-document id"
    )
    count_tokens.add_argument("--dtype", default="<u2", help="the NumPy type of an id")
    chats = command(_chats)
    chats.add_argument("--order", nargs="+", required=True, metavar="COLUMN")
    chats.add_argument("--scope", nargs="+", default=[], metavar="COLUMN")
    chats.add_argument("--role", default="role", metavar="COLUMN")
    command(_archive)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A missing input or an occupied output gives a message and exit code 1."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    if files.exists(spark, args.output):
        parser.exit(1, f"{args.output} exists already\n")
    try:
        result = args.job(spark, args)
    except FileNotFoundError as error:
        parser.exit(1, f"{error}\n")
    if result is not None:
        result.write.parquet(args.output, compression="zstd")
