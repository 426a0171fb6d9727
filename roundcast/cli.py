"""Run extraction, training, scoring, reports and streams from the command line."""

import argparse
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roundcast.extraction import jobs as extraction
from roundcast.extraction.incremental import FeatureStore, compact_table
from roundcast.extraction.kills import FeatureOptions
from roundcast.learning import jobs as learning
from roundcast.learning.encoding import ModelColumns
from roundcast.learning.explanation import explain
from roundcast.learning.inspection import compute_split_importance
from roundcast.learning.model import WinModel
from roundcast.learning.parameters import TreeParameters
from roundcast.learning.promotion import retrain_and_promote
from roundcast.learning.search_space import DEFAULT_SPACE, Range, SearchSpace
from roundcast.learning.training import train_on_columns
from roundcast.learning.tuning import TUNING_METRICS
from roundcast.plans import named_queries
from roundcast.session import build_session
from roundcast.sources.feature_csv import read_feature_csv
from roundcast.sources.files import require_path
from roundcast.sources.schemas import SchemaError
from roundcast.sources.tables import Telemetry, write_table
from roundcast.streaming import matches, models
from roundcast.streaming.feeds import read_feed

log = logging.getLogger("roundcast")

# Each stream's job and the tables whose feeds it takes.
STREAMS = {
    "features": (matches.follow_features, ["demo_headers"]),
    "alive-counts": (matches.follow_alive_counts, ["player_ticks"]),
    "rounds": (matches.follow_rounds, ["round_start", "round_end"]),
    "player-totals": (matches.follow_player_totals, ["player_death"]),
    "fights": (matches.follow_fights, ["player_death"]),
    "model-health": (models.follow_model_health, ["prediction_log"]),
    "win-probability": (models.follow_win_probability, ["processed_kills"]),
}

_PATH_HELP = {
    "input": "folder that holds each table as <name>.parquet",
    "folder": "folder with one JSON Lines file of telemetry per match",
    "csv": "the feature CSV",
    "rows": "a Parquet table if the name ends in .parquet, else a feature CSV",
    "model": "folder of the saved model",
    "table": "folder of the stored table",
    "output": "folder to write to",
}


def search_space(text: str) -> SearchSpace:
    """A search space from JSON, in which an object is a `Range` and anything else a fixed value."""
    entries = json.loads(text).items()
    return {
        name: Range(**entry) if isinstance(entry, dict) else entry
        for name, entry in entries
    }


def tree_parameters(text: str) -> TreeParameters:
    """Tree parameters from a JSON object."""
    return TreeParameters.of(json.loads(text))


def _build_feature_options(args: Namespace) -> FeatureOptions:
    return FeatureOptions(site_in_hindsight=not args.no_hindsight, pair_by=args.pair_by)


def _read_rows(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path, "table")
    return (
        spark.read.parquet(path)
        if path.endswith(".parquet")
        else read_feature_csv(spark, path)
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Load per-match files into the tables that the other commands read."""
    extraction.ingest_match_files(spark, args.folder, args.output)


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Go from per-match files straight to the feature CSV."""
    extraction.extract_match_files(
        spark, args.folder, args.csv, _build_feature_options(args)
    )


def _validate(spark: SparkSession, args: Namespace) -> None:
    """Sort matches into accepted and quarantined ones."""
    extraction.sort_out_matches(spark, args.input, args.output).groupBy(
        "accepted"
    ).count().show()


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Write the labelled table of kills as CSV."""
    only = spark.read.parquet(args.only) if args.only else None
    extraction.extract_to_csv(
        spark, args.input, args.csv, _build_feature_options(args), only
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Bring a stored feature table up to date with new and re-uploaded recordings."""
    store = FeatureStore(spark, args.table, _build_feature_options(args))
    log.info("Applied batches: %s", store.catch_up(Telemetry.read(spark, args.input)))


def _baseline(spark: SparkSession, args: Namespace) -> None:
    """Fit, validate and save one model without tuning."""
    learning.train_baseline(spark, args.csv, args.model, args.parameters)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Tune, refit and save a model, and validate it beside the untuned one."""
    search = args.space, args.trials, args.metric, args.adaptive
    learning.train_tuned(spark, args.csv, args.model, *search, args.validation)


def _fit(spark: SparkSession, args: Namespace) -> None:
    """Fit and save a model on chosen columns of any table."""
    columns = ModelColumns(args.label, tuple(args.features), tuple(args.encode))
    train_on_columns(_read_rows(spark, args.rows), columns, args.parameters).save(
        args.model
    )


def _evaluate(spark: SparkSession, args: Namespace) -> None:
    """Show how a saved model does on labelled rows."""
    learning.evaluate_saved_model(args.model, _read_rows(spark, args.rows)).show()


def _explain(spark: SparkSession, args: Namespace) -> None:
    """Write how much each feature adds to a saved model's log odds for each row."""
    write_table(explain(args.model, _read_rows(spark, args.rows)), args.output)


def _promote(spark: SparkSession, args: Namespace) -> None:
    """Retrain with the matches of a stored feature table, and keep the better model."""
    store = FeatureStore(spark, args.table, _build_feature_options(args))
    retrain_and_promote(args.model, _read_rows(spark, args.rows), store).show()


def _run(spark: SparkSession, args: Namespace) -> None:
    """Extract and train in one go, reusing a finished CSV of the same input."""
    learning.extract_and_train(
        spark,
        args.input,
        args.csv,
        args.model,
        args.parameters,
        _build_feature_options(args),
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Write the win probability at each kill of newly decoded matches."""
    learning.score_matches(spark, args.input, args.model, args.output)


def _importance(spark: SparkSession, args: Namespace) -> None:
    """Show the features that a saved model splits on most."""
    compute_split_importance(spark, args.model, args.top).show(args.top, truncate=False)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query, and show its first rows or write all of them."""
    result = named_queries()[args.name](spark, args.input)
    if args.output:
        write_table(result, args.output)
    else:
        result.show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a stored table current as files are added to the input's table folders."""
    follow, tables = STREAMS[args.name]
    inputs = [
        read_feed(spark, f"{args.input}/{name}.parquet", name, args.files)
        for name in tables
    ]
    if follow is matches.follow_features:
        inputs.append(lambda: Telemetry.read(spark, args.input))
    elif follow is models.follow_win_probability:
        inputs.append(WinModel.load(spark, args.model))
    follow(*inputs, args.table, args.interval).query.awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Snapshot a stored table, so that readers need not go through all its revisions."""
    compact_table(spark, args.table)


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    parser = ArgumentParser(prog="roundcast", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], None],
        *paths: str,
        names: dict[str, Callable] | None = None,
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            help=run.__doc__,
            description=run.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        if names:
            added.add_argument(
                "name", choices=names, metavar="name", help="one of those below"
            )
            summaries = (
                f"{name}: {job.__doc__.splitlines()[0]}" for name, job in names.items()
            )
            added.epilog = "\n".join(summaries)
        for path in paths:
            added.add_argument(path, help=_PATH_HELP[path])
        return added

    command(_ingest, "folder", "output")
    convert = command(_convert, "folder", "csv")
    command(_validate, "input", "output")
    extract = command(_extract, "input", "csv")
    extract.add_argument(
        "--only", metavar="PATH", help="Parquet list of the match ids to take"
    )
    upsert = command(_upsert, "input", "table")
    baseline = command(_baseline, "csv", "model")

    train = command(_train, "csv", "model")
    train.add_argument(
        "--space", type=search_space, default=DEFAULT_SPACE, metavar="JSON"
    )
    train.add_argument("--trials", type=int, default=10)
    train.add_argument("--metric", choices=TUNING_METRICS, default="balanced_accuracy")
    train.add_argument(
        "--adaptive", action="store_true", help="let scores steer later trials"
    )
    train.add_argument(
        "--validation", metavar="CSV", help="validate on these kills, train on all"
    )

    fit = command(_fit, "rows", "model")
    fit.add_argument("--label", required=True, help="the 0/1 column to predict")
    fit.add_argument("--features", required=True, nargs="+", metavar="COLUMN")
    fit.add_argument(
        "--encode", default=[], nargs="+", metavar="COLUMN", help="features to code"
    )
    command(_evaluate, "model", "rows")
    command(_explain, "model", "rows", "output")
    promote = command(_promote, "model", "rows", "table")

    run_all = command(_run, "input", "csv", "model")
    command(_score, "input", "model", "output")
    command(_importance, "model").add_argument("--top", type=int, default=20)
    command(_query, "input", names=named_queries()).add_argument(
        "--output", help=_PATH_HELP["output"]
    )

    stream = command(
        _stream, "input", "table", names={k: job for k, (job, _) in STREAMS.items()}
    )
    stream.add_argument(
        "--interval", help="such as '30 seconds'; without it, catch up and end"
    )
    stream.add_argument("--files", type=int, help="the most files per batch")
    stream.add_argument("--model", help=f"{_PATH_HELP['model']}, for win-probability")
    command(_compact, "table")

    for extracting in (convert, extract, upsert, run_all, promote):
        extracting.add_argument(
            "--no-hindsight",
            action="store_true",
            help="give no bomb site before the plant",
        )
        extracting.add_argument("--pair-by", choices=("round", "seq"), default="round")
    for fitting in (baseline, fit, run_all):
        fitting.add_argument("--parameters", type=tree_parameters, metavar="JSON")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A missing, malformed or occupied path gives a message and exit code 1."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is _stream and args.name == "win-probability" and not args.model:
        parser.error("the win-probability stream needs --model")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.local), args)
    except (FileNotFoundError, FileExistsError, SchemaError) as error:
        log.error("%s", error)
        return 1
    return 0
