"""Command-line interface with one subcommand per job, plus one to run predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from exosift.jobs import ingest, monitor, prepare, publish, score, train
from exosift.models.classifier import DECISION_TREE, MODEL_NAMES
from exosift.models.store import SavedModels
from exosift.models.training import MAX_BINS
from exosift.operators.columns import filter_labelled
from exosift.plans import (
    catalog,
    cleaning,
    evaluation,
    exports,
    features,
    messages,
    scoring,
    streams,
    training,
)
from exosift.session import build_session
from exosift.sources.topics import PLANET_TOPIC, FolderTopic, Topic, open_topic
from exosift.sources.warehouse import KEY_BUCKETS, Table
from exosift.streaming.sinks import StreamRun

Arguments = argparse.Namespace

_QUERY_MODULES = (
    exports,
    messages,
    catalog,
    cleaning,
    features,
    training,
    evaluation,
    scoring,
    streams,
)

_OPTIONS = {
    "--csv": {"required": True, "help": "CSV file, or folder of CSV files"},
    "--catalog": {"required": True, "help": "the planet catalog in Parquet"},
    "--data": {
        "required": True,
        "help": "data folder with one <table>.parquet per table",
    },
    "--model": {"required": True, "help": "folder of the saved model"},
    "--tree": {"required": True, "help": "folder of a tree that MLlib saved"},
    "--features": {
        "required": True,
        "nargs": "+",
        "help": "the tree's input columns, in order",
    },
    "--messages": {
        "required": True,
        "help": "kafka://host:port, or the path of a message log",
    },
    "--table": {"required": True, "help": "output table, as [database.]table"},
    "--quarantine": {"required": True, "help": "table for faulty input"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder for the stream's progress",
    },
    "--topic": {"default": PLANET_TOPIC, "help": "topic name (default: %(default)s)"},
    "--interval": {"help": "keep running with this pause, such as '10 seconds'"},
    "--model-name": {"choices": MODEL_NAMES, "default": DECISION_TREE},
    "--inputs-of": {
        "required": True,
        "help": "folder of the saved model whose features to use",
    },
    "--drop-list": {
        "required": True,
        "help": "folder of the saved list of redundant columns",
    },
    "--preparation": {
        "required": True,
        "help": "folder of the saved fills, codes and features",
    },
    "--record-only": {
        "action": "store_true",
        "help": "use only the 53 columns of the record",
    },
    "--max-bins": {
        "type": int,
        "default": MAX_BINS,
        "help": "texts need fewer values than this",
    },
    "--buckets": {
        "type": int,
        "default": KEY_BUCKETS,
        "help": "partitions; the same in each run",
    },
    "--provider": {
        "default": "parquet",
        "help": "format of a new table, such as orc or hive",
    },
    "--partition-by": {
        "nargs": "+",
        "default": (),
        "help": "partition columns of a new table",
    },
    "--with-origin": {
        "action": "store_true",
        "help": "the table is one that store-catalog made",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}
_STREAM_OPTIONS = ("--messages", "--topic", "--table", "--checkpoint", "--interval")


def get_queries_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_topic_from_args(spark: SparkSession, args: Arguments) -> Topic:
    return open_topic(spark, args.messages, args.topic)


def _build_stream_kwargs(spark: SparkSession, args: Arguments) -> dict:
    return {
        "topic": _open_topic_from_args(spark, args),
        "table": Table(spark, args.table),
        "run": StreamRun(args.checkpoint, args.interval),
    }


def _train(spark: SparkSession, args: Arguments) -> None:
    """Train, compare and tune classifiers on a CSV export, and save the tuned tree."""
    train.train_from_export(
        spark,
        args.csv,
        args.model,
        record_only=args.record_only,
        max_bins=args.max_bins,
    )


def _retrain(spark: SparkSession, args: Arguments) -> None:
    """Fit a tree for scoring messages on all labelled catalog rows, and save it."""
    train.retrain_for_messages(
        spark.read.parquet(args.catalog), args.model, args.max_bins
    )


def _tune(spark: SparkSession, args: Arguments) -> None:
    """Tune a tree on all labelled catalog rows, with the features of a saved model, and save it."""
    spec = SavedModels(spark, args.inputs_of).features()
    train.tune_and_save_tree(
        filter_labelled(spark.read.parquet(args.catalog)), spec, args.model
    )


def _prune(spark: SparkSession, args: Arguments) -> None:
    """Find the catalog's redundant columns, and save them as a drop list."""
    prepare.fit_drop_list(spark.read.parquet(args.catalog), args.drop_list)


def _prepare_batches(spark: SparkSession, args: Arguments) -> None:
    """Impute and encode each batch of a message log independently, applying a saved drop list."""
    messages_df = FolderTopic(spark, args.messages, args.topic).read()
    Table(spark, args.table).replace(
        prepare.prepare_with_drop_list(messages_df, args.drop_list)
    )


def _fit_preparation(spark: SparkSession, args: Arguments) -> None:
    """Fit imputation, encoding and feature selection on the catalog, and save the result."""
    prepare.fit_preparation(spark.read.parquet(args.catalog), args.preparation)


def _prepare(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Apply saved preprocessing to each message, and append its features to a table."""
    return ingest.store_prepared(
        preparation_path=args.preparation, **_build_stream_kwargs(spark, args)
    )


def _import_tree(spark: SparkSession, args: Arguments) -> None:
    """Import an MLlib decision tree as a model that the other commands can load."""
    train.import_tree(
        spark.read.parquet(args.catalog), args.tree, args.features, args.model
    )


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish each row of a CSV export as a JSON message."""
    publish.publish_export(spark, args.csv, _open_topic_from_args(spark, args))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load a CSV export into a typed table, and quarantine invalid lines."""
    ingest.load_export(
        args.csv, Table(spark, args.table), Table(spark, args.quarantine)
    )


def _store_catalog(spark: SparkSession, args: Arguments) -> None:
    """Create a planet table with the given format and partitioning, and load the catalog."""
    catalog_df = spark.read.parquet(args.catalog)
    table = Table(spark, args.table)
    ingest.store_catalog_with_origin(
        catalog_df, table, args.provider, args.partition_by
    )


def _store(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Append each message's decoded record to the planet table."""
    store = (
        ingest.store_messages_with_origin if args.with_origin else ingest.store_messages
    )
    return store(**_build_stream_kwargs(spark, args))


def _sift(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Append valid messages to a table, and quarantine malformed ones."""
    quarantine = Table(spark, args.quarantine)
    return ingest.store_or_quarantine(
        quarantine=quarantine, **_build_stream_kwargs(spark, args)
    )


def _score_catalog(spark: SparkSession, args: Arguments) -> None:
    """Score the catalog, and overwrite the output table with the predictions."""
    catalog_df = spark.read.parquet(args.catalog)
    score.score_catalog(
        catalog_df, args.model, Table(spark, args.table), args.model_name
    )


def _score(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Score messages, and append them to a table with their predictions."""
    stream_kwargs = _build_stream_kwargs(spark, args)
    return score.score_topic(
        model_path=args.model, model_name=args.model_name, **stream_kwargs
    )


def _serve(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Score messages as a long-running service, starting from the topic's latest offsets."""
    topic = open_topic(spark, args.messages, args.topic, starting_offsets="latest")
    table = Table(spark, args.table)
    return score.serve_topic(topic, args.model, table, args.checkpoint, args.interval)


def _score_refit(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Score messages, refitting imputation and encoding on each logged batch."""
    return score.score_topic_refitting(
        model_path=args.model, **_build_stream_kwargs(spark, args)
    )


def _score_once(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Deduplicate messages, and score the first occurrence of each."""
    return score.score_first_copies(
        model_path=args.model, **_build_stream_kwargs(spark, args)
    )


def _score_latest(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Maintain the latest prediction per planet, from the catalog and the messages."""
    catalog_df = spark.read.parquet(args.catalog)
    stream_kwargs = _build_stream_kwargs(spark, args)
    return score.keep_latest_predictions(
        catalog_df, model_path=args.model, buckets=args.buckets, **stream_kwargs
    )


def _watch_model(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Maintain a running confusion matrix or hourly prediction counts."""
    track = {"confusion": monitor.track_confusion, "hours": monitor.track_hours}[
        args.statistic
    ]
    return track(model_path=args.model, **_build_stream_kwargs(spark, args))


def _watch_feed(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Maintain running means or category counts."""
    track = {"means": monitor.track_means, "categories": monitor.track_categories}[
        args.statistic
    ]
    return track(**_build_stream_kwargs(spark, args))


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a data folder."""
    result = get_queries_by_name()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The selected subcommand's handler is stored in ``job``."""
    parser = argparse.ArgumentParser(
        "exosift", description="Classify planets by habitability."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    parser.add_argument(
        "--hive", action="store_true", help="keep tables in the Hive metastore"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job: Callable, *options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command("train", _train, "--csv", "--model", "--record-only", "--max-bins")
    add_command("retrain", _retrain, "--catalog", "--model", "--max-bins")
    add_command("tune", _tune, "--catalog", "--inputs-of", "--model")
    add_command("prune", _prune, "--catalog", "--drop-list")
    add_command(
        "prepare-batches",
        _prepare_batches,
        "--messages",
        "--topic",
        "--drop-list",
        "--table",
    )
    add_command("fit-preparation", _fit_preparation, "--catalog", "--preparation")
    add_command("prepare", _prepare, *_STREAM_OPTIONS, "--preparation")
    add_command(
        "import-tree", _import_tree, "--tree", "--features", "--catalog", "--model"
    )
    add_command("publish", _publish, "--csv", "--messages", "--topic")
    add_command("load", _load, "--csv", "--table", "--quarantine")
    add_command(
        "store-catalog",
        _store_catalog,
        "--catalog",
        "--table",
        "--provider",
        "--partition-by",
    )
    add_command("store", _store, *_STREAM_OPTIONS, "--with-origin")
    add_command("sift", _sift, *_STREAM_OPTIONS, "--quarantine")
    add_command(
        "score-catalog",
        _score_catalog,
        "--catalog",
        "--model",
        "--model-name",
        "--table",
    )
    add_command("score", _score, *_STREAM_OPTIONS, "--model", "--model-name")
    add_command("serve", _serve, *_STREAM_OPTIONS, "--model").set_defaults(
        interval=score.SERVICE_INTERVAL
    )
    add_command("score-refit", _score_refit, *_STREAM_OPTIONS, "--model")
    add_command("score-once", _score_once, *_STREAM_OPTIONS, "--model")
    add_command(
        "score-latest",
        _score_latest,
        *_STREAM_OPTIONS,
        "--model",
        "--catalog",
        "--buckets"
    )
    watch_model = add_command("watch-model", _watch_model, *_STREAM_OPTIONS, "--model")
    watch_model.add_argument("statistic", choices=["confusion", "hours"])
    watch_feed = add_command("watch-feed", _watch_feed, *_STREAM_OPTIONS)
    watch_feed.add_argument("statistic", choices=["means", "categories"])
    query = add_command("query", _query, "--data", "--output")
    query.add_argument(
        "name",
        choices=sorted(get_queries_by_name()),
        metavar="name",
        help="%(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected command, and wait for any streaming query it returns to terminate."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("exosift").setLevel(logging.INFO)
    query = args.job(build_session(args.master, hive=args.hive), args)
    if query is not None:
        query.awaitTermination()
