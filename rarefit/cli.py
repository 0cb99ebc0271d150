"""The command line: study any labelled table, score one with a saved model, or run a ready-made job."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rarefit.models.saving import load_model
from rarefit.models.scorecards import Scorecards
from rarefit.models.tuning import GRIDS
from rarefit.plans import (
    encoding,
    evaluation,
    explanation,
    loading,
    neighbours,
    profiling,
    sampling,
    studies,
    training,
    tuning,
)
from rarefit.session import build_session
from rarefit.sources.outputs import Outputs
from rarefit.streaming import intake, scores
from rarefit.studies.inputs import ROW_KEY, StudyInput, read_input
from rarefit.studies.sets import StudySettings
from rarefit.studies.study import Study

BATCH_MODULES = (
    loading,
    profiling,
    sampling,
    encoding,
    neighbours,
    training,
    tuning,
    evaluation,
    explanation,
    studies,
)
STREAM_MODULES = (intake, scores)

DISPLAY_COLUMNS = (
    "rank_no",
    "model_kind",
    "cv_accuracy",
    "accuracy",
    "auc",
    "best_params",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions whose only required parameters are ``spark`` and ``data_dir``."""
    return {
        name: function
        for module in BATCH_MODULES + STREAM_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    required = [
        name
        for name, param in inspect.signature(function).parameters.items()
        if param.default is param.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    input_df = read_input(spark, args.input, dict(args.type), args.multi_line)
    source = StudyInput.of(
        input_df, args.outcome, args.positive, args.negative, args.key, args.ignore
    )
    settings = StudySettings(
        test_share=args.test_share,
        draws_per_class=args.draws_per_class,
        with_replacement=not args.without_replacement,
        balance_test=not args.natural_test,
        folds=args.folds,
        repeats=args.repeats,
        seed=args.seed,
    )
    study = Study(
        source.rows,
        [ROW_KEY],
        source.features,
        Outputs.of(spark, args.out, "study"),
        settings,
    )
    study.write_profile()
    return study.compare({kind: GRIDS[kind] for kind in args.models}).select(
        *DISPLAY_COLUMNS
    )


def _score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    model = load_model(Outputs(spark, args.model))
    if isinstance(model, Scorecards) and len(model.cards) != 1:
        raise ValueError(f"{args.model} holds {len(model.cards)} models, not one")
    input_df = read_input(
        spark, args.input, model.encoder.features.types, args.multi_line
    )
    return Outputs.of(spark, args.out, "score").write_table(
        "scored", model.append_scores(input_df)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = discover_jobs()[args.job]
    accepts_out_dir = "out_dir" in inspect.signature(job).parameters
    result_df = (
        job(spark, args.data, out_dir=args.out)
        if accepts_out_dir
        else job(spark, args.data)
    )
    return (
        Outputs.of(spark, args.out, args.job).write_table("result", result_df)
        if args.out
        else result_df
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rarefit", description=__doc__)
    defaults = StudySettings()
    commands = parser.add_subparsers(dest="command", required=True)
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "input",
        help="a headed CSV file or folder, or a table whose name ends in .parquet",
    )
    common.add_argument("--out", required=True, help="the folder for the results")
    common.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted CSV fields may hold line breaks",
    )

    study = commands.add_parser(
        "study",
        parents=[common],
        help="tune, test and explain models on a labelled table",
    )
    study.add_argument("--outcome", required=True, help="the column to predict")
    study.add_argument(
        "--positive", default="Yes", help="the outcome that counts as class 1"
    )
    study.add_argument(
        "--negative", default="No", help="the outcome that counts as class 0"
    )
    study.add_argument(
        "--key", help="a column that identifies each row, if there is one"
    )
    study.add_argument(
        "--ignore",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="columns that are no features",
    )
    study.add_argument(
        "--type",
        nargs=2,
        action="append",
        default=[],
        metavar=("COLUMN", "TYPE"),
        help="declare a column's type",
    )
    study.add_argument("--models", nargs="+", choices=GRIDS, default=list(GRIDS))
    study.add_argument("--test-share", type=float, default=defaults.test_share)
    study.add_argument("--draws-per-class", type=int, default=defaults.draws_per_class)
    study.add_argument(
        "--without-replacement", action="store_true", help="draw no training row twice"
    )
    study.add_argument(
        "--natural-test",
        action="store_true",
        help="test on the whole test side, unbalanced",
    )
    study.add_argument("--folds", type=int, default=defaults.folds)
    study.add_argument(
        "--repeats",
        type=int,
        default=defaults.repeats,
        help="shuffles per feature for its importance",
    )
    study.add_argument("--seed", type=int, default=defaults.seed)
    study.set_defaults(action=_study)

    score = commands.add_parser(
        "score",
        parents=[common],
        help="append a saved linear model's predictions to a table",
    )
    score.add_argument("--model", required=True, help="the folder of the saved model")
    score.set_defaults(action=_score)

    run = commands.add_parser(
        "run", help="run a ready-made job on the health survey's tables"
    )
    run.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="a name from the command 'jobs'",
    )
    run.add_argument("--data", required=True, help="the folder of Parquet tables")
    run.add_argument("--out", help="the folder for the job's outputs and its result")
    run.set_defaults(action=_run)

    commands.add_parser("jobs", help="list the ready-made jobs")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    else:
        args.action(SparkSession.getActiveSession() or build_session(), args).show(
            truncate=140
        )
