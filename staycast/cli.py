"""Command-line interface. Directories may be local paths or URIs on any file system that Spark can access."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from staycast.audits.saved_run import audit_run
from staycast.cohort.splits import DEFAULT_SEED, started_on_or_after
from staycast.columns import CLASSES
from staycast.errors import StaycastError
from staycast.evaluation.comparison import Evaluation
from staycast.evaluation.intervals import metric_intervals
from staycast.evaluation.overview import load_run_overview
from staycast.evaluation.reports import write_reports
from staycast.features.frame import frame_from_raw
from staycast.models.bundle import ModelBundle
from staycast.models.importance import permutation_importance
from staycast.models.run import RunOptions, run_training
from staycast.models.scoring import (
    read_scoring_input,
    score_file,
    score_from_raw,
    write_predictions,
)
from staycast.models.tuning import SCORINGS, Search
from staycast.operators.windows import FIRST_DAY_HOURS
from staycast.plans import (
    audits,
    cohort,
    events,
    features,
    models,
    preprocessing,
    scoring,
    streams,
    training,
)
from staycast.session import build_session
from staycast.sources.ingest import ingest, compute_control_totals
from staycast.sources.raw import RawTables
from staycast.sources.schemas import STAYS

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 20

JOBS = {
    name: job
    for module in (
        cohort,
        events,
        features,
        audits,
        preprocessing,
        models,
        training,
        scoring,
        streams,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

# A command handler returns the DataFrames to display, keyed by title.
Command = Callable[[SparkSession, argparse.Namespace], dict[str, DataFrame]]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if it raises ``StaycastError``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        for title, df in arguments.command(
            build_session(arguments.master), arguments
        ).items():
            print(title)
            df.show(arguments.rows, truncate=40)
    except StaycastError as error:
        log.error("%s", error)
        return 1
    return 0


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> dict[str, DataFrame]:
    """Convert CSV exports into typed Parquet tables."""
    exports = RawTables(spark, arguments.exports_dir)
    return {
        "Control totals": compute_control_totals(ingest(exports, arguments.raw_dir))
    }


def _build_features(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    """Build one feature row per stay from the raw tables, and store it as the processed table."""
    raw = RawTables(spark, arguments.raw_dir)
    frame = frame_from_raw(
        raw, arguments.hours, arguments.blocks_dir, arguments.strict
    ).write(arguments.processed_dir)
    return {"Vocabulary": frame.recipe.vocabulary.to_frame(spark)}


def _study_labels(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    """Compare two ways of binning length of stay."""
    directories = (
        arguments.raw_dir,
        arguments.output_dir,
        arguments.processed_dir,
        arguments.reports_dir,
    )
    return {"Binning schemes": cohort.label_definition_study(spark, *directories)}


def _train(spark: SparkSession, arguments: argparse.Namespace) -> dict[str, DataFrame]:
    """Fit, evaluate and save the four models."""
    search = (
        Search(arguments.candidates, arguments.folds, arguments.scoring)
        if arguments.tune
        else None
    )
    directories = (
        arguments.raw_dir,
        arguments.processed_dir,
        arguments.models_dir,
        arguments.reports_dir,
    )
    run = run_training(
        spark,
        *directories,
        from_raw=arguments.from_raw,
        options=RunOptions(arguments.seed, search),
    )
    return {"Model comparison": run.evaluation.comparison()}


def _score(spark: SparkSession, arguments: argparse.Namespace) -> dict[str, DataFrame]:
    """Score a CSV or Parquet table of labelled feature rows with a saved model, and evaluate the result."""
    return {
        "Predictions": score_file(
            spark, arguments.model_dir, arguments.input, arguments.output_dir
        )
    }


def _score_raw(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    """Score stays straight from the raw tables, whether or not they have ended."""
    raw = RawTables(spark, arguments.raw_dir)
    stays = (
        raw.read(STAYS).filter(started_on_or_after(arguments.since))
        if arguments.since
        else raw.read(STAYS)
    )
    predictions = score_from_raw(
        raw, stays, ModelBundle.load(spark, arguments.model_dir)
    )
    return {"Predictions": write_predictions(predictions, arguments.output_dir)}


def _evaluate(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    """Write the reports for a Parquet table of predictions that name their model and split."""
    evaluation = Evaluation.of(spark.read.parquet(arguments.input), arguments.classes)
    write_reports(evaluation, arguments.reports_dir)
    return {"Model comparison": evaluation.comparison()}


def _intervals(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    """Put 95 percent intervals on the metrics of a Parquet table of predictions, by resampling its patients."""
    predictions = spark.read.parquet(arguments.input)
    return {
        "Intervals": metric_intervals(
            predictions, arguments.resamples, seed=arguments.seed
        )
    }


def _importance(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    """Show which features a saved model relies on, by shuffling each in a table of labelled feature rows."""
    bundle = ModelBundle.load(spark, arguments.model_dir)
    features_df = read_scoring_input(spark, arguments.input, bundle)
    return {
        "Importance": permutation_importance(
            bundle, features_df, arguments.shuffles, arguments.seed
        )
    }


def _study_windows(
    spark: SparkSession, arguments: argparse.Namespace
) -> dict[str, DataFrame]:
    """Rebuild the features and retrain for several cut-offs, to see how early a prediction can be made."""
    study_args = (
        arguments.raw_dir,
        arguments.output_dir,
        arguments.hours,
        arguments.seed,
    )
    return {"Cut-offs": training.prediction_window_study(spark, *study_args)}


def _review(spark: SparkSession, arguments: argparse.Namespace) -> dict[str, DataFrame]:
    """Check a saved training run, trying its model on a table of feature rows, and show its results."""
    features_df = read_scoring_input(
        spark, arguments.input, ModelBundle.load(spark, arguments.model_dir)
    )
    audit = audit_run(arguments.model_dir, arguments.reports_dir, features_df)
    if arguments.strict:
        audit.require_passed()
    return {"Checks": audit.to_frame(spark)} | load_run_overview(
        spark, arguments.reports_dir
    )


def _job(spark: SparkSession, arguments: argparse.Namespace) -> dict[str, DataFrame]:
    """Run a ready-made job on a folder of tables."""
    job = JOBS[arguments.name]
    job_kwargs = {
        name: value
        for name in ("output_dir", "strict")
        if (value := getattr(arguments, name))
    }
    if unsupported_args := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise StaycastError(
            f"The job {arguments.name} takes no {', '.join(sorted(unsupported_args))}"
        )
    result_df = job(spark, arguments.data_dir, **job_kwargs)
    if arguments.save_as:
        result_df.write.parquet(arguments.save_as)
        result_df = spark.read.parquet(arguments.save_as)
    return {arguments.name: result_df}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staycast", description="Forecast intensive-care length of stay on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master, unless spark-submit or the Spark defaults name it",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=MAX_DISPLAY_ROWS,
        help="how many rows of each result to show",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *path_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag in path_flags:
            subparser.add_argument(flag, required=True)
        return subparser

    add_command("ingest", _ingest, "--exports-dir", "--raw-dir")

    subparser = add_command(
        "build-features", _build_features, "--raw-dir", "--processed-dir"
    )
    subparser.add_argument(
        "--hours",
        type=int,
        default=FIRST_DAY_HOURS,
        help="how much of each stay to look at",
    )
    subparser.add_argument(
        "--blocks-dir",
        help="keep each source's features here, so that a stopped build resumes",
    )
    subparser.add_argument(
        "--strict", action="store_true", help="refuse negative lengths of stay"
    )

    subparser = add_command("study-labels", _study_labels, "--raw-dir", "--output-dir")
    subparser.add_argument(
        "--processed-dir", help="used if there is no raw table of stays"
    )
    subparser.add_argument(
        "--reports-dir", help="add the test metrics of this training run"
    )

    subparser = add_command("train", _train, "--models-dir", "--reports-dir")
    subparser.add_argument(
        "--processed-dir", help="train on this folder's processed table if it has one"
    )
    subparser.add_argument(
        "--raw-dir", help="otherwise build the features from these tables"
    )
    subparser.add_argument(
        "--from-raw",
        action="store_true",
        help="build them even if there is a processed table",
    )
    subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    subparser.add_argument(
        "--tune", action="store_true", help="search for the best boosting settings"
    )
    subparser.add_argument(
        "--candidates",
        type=int,
        default=Search.candidates,
        help="how many settings to try",
    )
    subparser.add_argument(
        "--folds", type=int, default=Search.folds, help="on how many folds to try each"
    )
    subparser.add_argument(
        "--scoring",
        choices=SCORINGS,
        default=Search.scoring,
        help="what decides between them",
    )

    add_command("score", _score, "--model-dir", "--input", "--output-dir")

    subparser = add_command(
        "score-raw", _score_raw, "--model-dir", "--raw-dir", "--output-dir"
    )
    subparser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="only stays that began on this day or later",
    )

    subparser = add_command("evaluate", _evaluate, "--input", "--reports-dir")
    subparser.add_argument(
        "--classes",
        type=int,
        nargs="+",
        default=CLASSES,
        help="the classes to report, in order",
    )

    subparser = add_command("intervals", _intervals, "--input")
    subparser.add_argument("--resamples", type=int, default=1000)
    subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)

    subparser = add_command("importance", _importance, "--model-dir", "--input")
    subparser.add_argument(
        "--shuffles", type=int, default=5, help="how often to shuffle each feature"
    )
    subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)

    subparser = add_command(
        "study-windows", _study_windows, "--raw-dir", "--output-dir"
    )
    subparser.add_argument(
        "--hours", type=int, nargs="+", required=True, help="the cut-offs to compare"
    )
    subparser.add_argument("--seed", type=int, default=DEFAULT_SEED)

    subparser = add_command(
        "review", _review, "--model-dir", "--reports-dir", "--input"
    )
    subparser.add_argument(
        "--strict", action="store_true", help="fail if any check does"
    )

    subparser = add_command("job", _job, "--data-dir")
    subparser.add_argument("name", choices=JOBS, metavar="NAME", help=", ".join(JOBS))
    subparser.add_argument(
        "--output-dir",
        help="for a job that writes files of its own; a stream resumes from there",
    )
    subparser.add_argument(
        "--strict", action="store_true", help="for a job that can fail on its findings"
    )
    subparser.add_argument(
        "--save-as", help="store the whole result as a new Parquet table"
    )
    return parser
