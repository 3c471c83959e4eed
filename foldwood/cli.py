"""Train and evaluate classifiers on Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from foldwood.errors import UnusableInputError
from foldwood.jobs import (
    balance,
    correlation,
    csv_prediction,
    ingest,
    scoring,
    sparse,
    survival,
    tree_updates,
)
from foldwood.operators import metrics, pipelines, prepare
from foldwood.operators.linear import elastic_net
from foldwood.operators.trees import pruning
from foldwood.plans.catalogue import get_named_queries
from foldwood.runtime import log
from foldwood.sources.csv_files import infer_column_types
from foldwood.sources.tables import read_table, stream_table
from foldwood.sources.text_files import read_lines
from foldwood.streaming import passengers, predictions, trials

MAX_DISPLAY_ROWS = 50

_CLASSIFIERS = {
    "logistic": pipelines.logistic_regression,
    "tree": pipelines.binned_tree,
}
_LOADERS = {
    "manifests": ingest.ingest_manifests,
    "trials": ingest.ingest_trials,
    "libsvm": ingest.ingest_sparse_vectors,
}
# Streaming job name -> (start function, static input tables, streaming source table).
_STREAMS = {
    "manifests": (passengers.upsert_manifests, [], "manifest_lines"),
    "scores": (passengers.score_feed, ["passengers"], "passenger_feed"),
    "confusion": (predictions.count_confusions, [], "prediction_log"),
    "accuracy": (predictions.track_daily_accuracy, [], "prediction_log"),
    "tree-hits": (trials.monitor_trees, ["rig_trees"], "balance_trials"),
    "split-gains": (trials.track_split_gains, [], "balance_trials"),
}

CommandHandler = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show its result or write it to ``--output``."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.WARNING if args.quiet else logging.INFO)
    builder = SparkSession.builder.appName(f"foldwood {args.command}")
    try:
        result = args.action(
            builder.config("spark.ui.enabled", "false").getOrCreate(), args
        )
    except UnusableInputError as error:
        raise SystemExit(f"foldwood: {error}") from error
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _handle_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    return get_named_queries()[args.name](spark, args.tables)


def _handle_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load text files into a typed table, quarantine invalid lines, and count lines by status."""
    return (
        _LOADERS[args.format](spark, args.files, args.folder)
        .lines.groupBy("status")
        .count()
    )


def _handle_infer_types(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Infer the column types of each CSV file."""
    return infer_column_types(read_lines(spark, args.files))


def _handle_holdout(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a survival model on passenger CSV files and evaluate it on a holdout set."""
    classifier = _CLASSIFIERS[args.classifier]()
    return survival.run_holdout(
        spark, args.files, classifier, args.test_share, args.seed
    ).confusion


def _handle_ablation(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ablate each numeric feature of a survival model trained on passenger CSV files."""
    classifier = None if args.classifier == "tree" else _CLASSIFIERS[args.classifier]()
    return survival.run_ablation(
        spark, args.files, classifier, args.test_share, args.seed
    )


def _handle_elastic_net(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit elastic-net logistic regression on LIBSVM files."""
    return sparse.run_elastic_net(
        spark, args.files, args.penalty, args.l1_share, args.iterations
    )


def _handle_cross_validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cross-validate the exact tree on headerless trial files."""
    return balance.run_cross_validation(
        spark,
        args.files,
        args.folds,
        args.train_only_chunks,
        args.z,
        args.interval_size,
    ).summary


def _handle_correlate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Correlate the numeric columns of trial files, or of any CSV files with a header."""
    if args.header or args.per_file:
        return correlation.correlate_csv(spark, args.files, args.per_file)
    return balance.run_correlation(spark, args.files)


def _handle_predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train on the labelled rows of CSV files and write predictions for the unlabelled rows."""
    return csv_prediction.predict_unlabelled(
        spark, args.files, args.folder, args.label, args.numbers, args.categories
    ).predictions


def _handle_prune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit the exact tree on the earlier trials, prune it on the later ones, and save it."""
    trials_df = read_table(spark, args.tables, "balance_trials")
    return balance.save_pruned_tree(trials_df, args.folder, args.train_share).nodes


def _handle_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load or fit a model, score the passenger feed, and write the scores to a new directory."""
    model = scoring.load_or_fit_survival_model(
        read_table(spark, args.tables, "passengers"), args.model
    )
    feed = read_table(spark, args.tables, "passenger_feed")
    return scoring.score_messages(model, feed, args.folder)


def _handle_merge_trials(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally merge new labelled trials into the class counts of each rig's tree."""
    inputs = (
        read_table(spark, args.tables, name) for name in ("rig_trees", "balance_trials")
    )
    return tree_updates.merge_trials(*inputs, args.folder)


def _handle_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Start or resume a streaming job that maintains its output table in a directory."""
    start_job, static_tables, source_table = _STREAMS[args.job]
    static_dfs = [read_table(spark, args.tables, name) for name in static_tables]
    stream_df = stream_table(spark, args.tables, source_table, args.files_per_batch)
    return start_job(*static_dfs, stream_df, args.folder, args.interval).result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foldwood", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: CommandHandler, /, **positionals: dict
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for positional, options in positionals.items():
            subparser.add_argument(positional, **options)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--quiet", action="store_true", help="skip the reports along the way"
        )
        return subparser

    files = {"help": "folder of text files"}
    tables = {"help": "folder of Parquet tables"}
    folder = {"help": "folder that the job writes to"}
    name = {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "see the list command",
    }

    add_command("query", _handle_query, name=name, tables=tables)
    add_command(
        "ingest",
        _handle_ingest,
        format={"choices": _LOADERS},
        files=files,
        folder=folder,
    )
    add_command("infer-types", _handle_infer_types, files=files)
    add_command(
        "score",
        _handle_score,
        tables=tables,
        model={"help": "folder of the model"},
        folder=folder,
    )
    add_command("merge-trials", _handle_merge_trials, tables=tables, folder=folder)

    for experiment_parser, default_classifier in (
        (add_command("holdout", _handle_holdout, files=files), "logistic"),
        (add_command("ablation", _handle_ablation, files=files), "tree"),
    ):
        experiment_parser.add_argument(
            "--classifier", choices=_CLASSIFIERS, default=default_classifier
        )
        experiment_parser.add_argument(
            "--test-share", type=float, default=prepare.TEST_FRACTION
        )
        experiment_parser.add_argument("--seed", type=int, default=prepare.SEED)

    correlate_parser = add_command("correlate", _handle_correlate, files=files)
    correlate_parser.add_argument(
        "--header", action="store_true", help="infer the columns from the files"
    )
    correlate_parser.add_argument(
        "--per-file", action="store_true", help="as --header, and for each file"
    )

    predict_parser = add_command("predict", _handle_predict, files=files, folder=folder)
    predict_parser.add_argument("--label", default=csv_prediction.LABEL)
    predict_parser.add_argument("--numbers", nargs="*", default=csv_prediction.NUMBERS)
    predict_parser.add_argument(
        "--categories", nargs="*", default=csv_prediction.CATEGORIES
    )

    prune_parser = add_command("prune", _handle_prune, tables=tables, folder=folder)
    prune_parser.add_argument(
        "--train-share", type=Fraction, default=pruning.TRAIN_FRACTION
    )

    elastic_net_parser = add_command("elastic-net", _handle_elastic_net, files=files)
    elastic_net_parser.add_argument(
        "--penalty", type=float, nargs="+", default=[elastic_net.REG_PARAM]
    )
    elastic_net_parser.add_argument(
        "--l1-share", type=float, default=elastic_net.L1_RATIO
    )
    elastic_net_parser.add_argument(
        "--iterations", type=int, default=elastic_net.MAX_ITERATIONS
    )

    cv_parser = add_command("cross-validate", _handle_cross_validate, files=files)
    cv_parser.add_argument("--folds", type=int, default=balance.FOLDS)
    cv_parser.add_argument(
        "--train-only-chunks", type=int, default=balance.TRAIN_ONLY_CHUNKS
    )
    cv_parser.add_argument("--z", type=float, default=metrics.Z_95)
    cv_parser.add_argument("--interval-size", type=int, default=balance.INTERVAL_SIZE)

    stream_parser = add_command(
        "stream",
        _handle_stream,
        job={"choices": _STREAMS},
        tables=tables,
        folder=folder,
    )
    stream_parser.add_argument(
        "--interval", help="keep running, with a batch every e.g. '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    return parser
