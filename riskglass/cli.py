"""Command-line interface: ``python -m riskglass``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskglass.jobs.modelling import run_workflow, train_from_files
from riskglass.jobs.review import review_models
from riskglass.models.base import Model
from riskglass.plans import (
    attribution,
    curves,
    evaluation,
    fitting,
    preparation,
    profiling,
    scoring,
    streams,
    surrogates,
)
from riskglass.session import build_session
from riskglass.sources.book import PREDICTORS, CreditBook
from riskglass.sources.csv import stream_lines
from riskglass.sources.folders import Folder
from riskglass.sources.saved_models import load_model
from riskglass.sources.tables import Table
from riskglass.streaming import decisions

QUERY_MODULES = (
    preparation,
    profiling,
    fitting,
    scoring,
    evaluation,
    surrogates,
    curves,
    attribution,
    streams,
)


def get_query_catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_query_catalog().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
    else:
        args.action(build_session(args.master), args).show(args.show, truncate=40)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = get_query_catalog()[args.query]
    params = inspect.signature(query).parameters
    if args.model and "model_dir" not in params:
        raise SystemExit(f"{args.query} does not take a saved model")
    options = {"output_dir": args.output, "model_dir": args.model}
    result_df = query(
        spark, args.data, **{name: options[name] for name in options.keys() & params}
    )
    if not args.output:
        return result_df
    return Table(Folder(spark, args.output) / args.query).write(result_df).read()


def _workflow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_workflow(args.train, args.test, Folder(spark, args.output))


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    output = Folder(spark, args.output)
    return train_from_files(args.files, args.key, args.target, args.categorical, output)


def _load_models(dataset: CreditBook, model_specs: Sequence[str]) -> dict[str, Model]:
    """Load each model from the dataset by name, or from a saved model given as ``name=folder``."""
    return {
        name: (
            load_model(Table(Folder(dataset.spark, path)), PREDICTORS)
            if path
            else dataset.model(name)
        )
        for name, _, path in (spec.partition("=") for spec in model_specs)
    }


def _review(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    dataset = CreditBook(spark, args.data)
    return review_models(
        dataset.records(args.table),
        dataset.past_accounts,
        _load_models(dataset, args.models),
        dataset.expected_signs,
        Folder(spark, args.output),
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    models = _load_models(CreditBook(spark, args.data), args.models)
    job = decisions.score_files(
        stream_lines(spark, args.inbox), models, Folder(spark, args.output)
    )
    job.start(args.every).awaitTermination()
    return decisions.get_scored_lines(job.read())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskglass", description="Explainable default models on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the ready-made queries")

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--output", required=name != "run", help="folder for the result tables"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not set one"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        if name not in ("workflow", "train"):
            subparser.add_argument(
                "--data", required=True, help="folder of the credit book's tables"
            )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run, "run one ready-made query")
    run.add_argument("query", choices=get_query_catalog(), metavar="query")
    run.add_argument(
        "--model", help="folder of a saved boosted model, in place of the book's"
    )

    train = add_command(
        "train", _train, "fit the boosted model to CSV files of any layout"
    )
    train.add_argument(
        "--files", required=True, help="folder of CSV files with headers"
    )
    train.add_argument("--key", required=True, help="column that identifies an account")
    train.add_argument(
        "--target", required=True, help="column that is 1 for a default, else 0"
    )
    train.add_argument(
        "--categorical", nargs="*", default=[], help="integer columns of codes"
    )

    workflow = add_command(
        "workflow", _workflow, "fit, publish and explain models from CSV files"
    )
    workflow.add_argument(
        "--train", required=True, help="folder of CSV files to learn from"
    )
    workflow.add_argument(
        "--test", required=True, help="folder of CSV files to score and explain"
    )

    review = add_command("review", _review, "review models on a table of accounts")
    review.add_argument(
        "--table", default="credit_test", help="the book's table to review on"
    )

    watch = add_command("watch", _watch, "score CSV files as they land in a folder")
    watch.add_argument("--inbox", required=True, help="folder to watch")
    watch.add_argument(
        "--every", help='keep running, with a batch at this interval ("1 minute")'
    )

    for command_parser in review, watch:
        help_text = (
            "names of the book's models, or name=folder for a model that a job saved"
        )
        command_parser.add_argument(
            "--models", nargs="+", default=["gbm", "glm"], help=help_text
        )
    return parser
