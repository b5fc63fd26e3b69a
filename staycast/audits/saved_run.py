"""Audit a training run using only its saved artifacts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.audits.predictions import VALID_CLASS_SQL, VALID_PROBABILITIES_SQL
from staycast.cohort.labels import CURRENT_SCHEME
from staycast.cohort.splits import SPLIT, SPLITS, TEST
from staycast.columns import CLASSES, LABEL
from staycast.errors import DataQualityError, SchemaError
from staycast.evaluation import reports
from staycast.evaluation.comparison import MODEL
from staycast.evaluation.metrics import CONFUSION_COLUMNS
from staycast.evaluation.reports import SavedReports
from staycast.features.leakage import FORBIDDEN_NAME_RULE
from staycast.models.bundle import ModelBundle
from staycast.session import run_concurrently
from staycast.sources import files
from staycast.sources.workspace import create_small_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """The number of items a check examined and the number of violations it found."""

    name: str
    examined: int
    violations: int

    @property
    def status(self) -> str:
        """``passed`` or ``failed``."""
        return "failed" if self.violations else "passed"

    def __str__(self) -> str:
        return f"{self.name} ({self.violations} of {self.examined})"


@dataclass(frozen=True)
class RunAudit:
    """A run's check results, its selected model, and the model with the best macro F1 on the test split."""

    checks: list[CheckResult]
    selected_model: str
    leading_model: str | None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per check, with its status."""
        rows = [
            (check.name, check.examined, check.violations, check.status)
            for check in self.checks
        ]
        return create_small_dataframe(
            spark,
            rows,
            "check_name STRING, examined BIGINT, violations BIGINT, status STRING",
        )

    def require_passed(self) -> None:
        """Raise ``DataQualityError`` if any check failed."""
        if failed := [str(check) for check in self.checks if check.violations]:
            raise DataQualityError(f"The run failed these checks: {', '.join(failed)}")


def audit_run(
    bundle_dir: files.Location, reports_dir: files.Location, features_df: DataFrame
) -> RunAudit:
    """Validate a run's reports and selected model bundle, and smoke test the model on ``features_df``.

    Raises on a missing file, a target mismatch or a report with missing classes. Other problems become failed checks.
    """
    spark = features_df.sparkSession
    bundle = ModelBundle.load(spark, bundle_dir)
    saved_reports = SavedReports(spark, reports_dir)
    if (bundle.target, bundle.class_names) != (LABEL, CURRENT_SCHEME.class_names):
        raise SchemaError(
            f"The bundle has another target: {bundle.target} with classes {bundle.class_names}"
        )
    assignment_df = saved_reports.read(reports.ASSIGNMENT_TABLE)
    model_name = bundle.classifier.name
    best_model, integrity_check, names_check, labels_check, totals_check, smoke_test = (
        run_concurrently(
            spark,
            lambda: _get_best_model(saved_reports),
            lambda: _check_split_integrity(assignment_df),
            lambda: _check_split_names(assignment_df),
            lambda: _check_labels(assignment_df),
            lambda: _check_report_totals(saved_reports, model_name),
            lambda: _run_smoke_test(bundle, features_df),
        )
    )
    rank_message = "leads" if best_model == model_name else f"trails {best_model}"
    log.info(
        "By macro F1 on the test split, the selected model %s %s",
        model_name,
        rank_message,
    )
    return RunAudit(
        [
            integrity_check,
            names_check,
            labels_check,
            *_check_feature_lists(bundle, features_df),
            totals_check,
            smoke_test,
        ],
        model_name,
        best_model,
    )


def _get_best_model(saved_reports: SavedReports) -> str | None:
    test_metrics_df = saved_reports.read(reports.COMPARISON_TABLE).filter(
        F.col(SPLIT) == TEST
    )
    best_row = test_metrics_df.orderBy(F.desc("macro_f1"), MODEL).first()
    return best_row[MODEL] if best_row else None


def _check_split_integrity(assignment_df: DataFrame) -> CheckResult:
    patient_splits_df = assignment_df.groupBy("subject_id").agg(
        F.count_distinct(SPLIT).alias("n_splits")
    )
    return CheckResult(
        "split_integrity",
        *patient_splits_df.agg(F.count("*"), F.count_if(F.col("n_splits") > 1)).first(),
    )


def _check_split_names(assignment_df: DataFrame) -> CheckResult:
    split_names_df = assignment_df.select(SPLIT).distinct()
    n_names, n_expected = split_names_df.agg(
        F.count("*"), F.count_if(F.col(SPLIT).isin(*SPLITS))
    ).first()
    n_missing = len(SPLITS) - n_expected
    n_unexpected = n_names - n_expected
    return CheckResult("split_names", len(SPLITS), n_missing + n_unexpected)


def _check_labels(assignment_df: DataFrame) -> CheckResult:
    return CheckResult(
        "labels",
        *assignment_df.agg(
            F.count("*"), F.count_if(~F.col(LABEL).isin(*CLASSES))
        ).first(),
    )


def _check_feature_lists(
    bundle: ModelBundle, features_df: DataFrame
) -> list[CheckResult]:
    features = bundle.features.names
    input_columns = set(features_df.columns)
    typed_features = bundle.features.numeric + bundle.features.categorical
    return [
        CheckResult(
            "feature_leakage",
            len(features),
            sum(map(FORBIDDEN_NAME_RULE.matches, features)),
        ),
        CheckResult(
            "feature_partition",
            len(features),
            sum(typed_features.count(name) != 1 for name in features),
        ),
        CheckResult(
            "feature_match",
            len(features),
            sum(name not in input_columns for name in features),
        ),
    ]


def _check_report_totals(saved_reports: SavedReports, model_name: str) -> CheckResult:
    def sum_report(table: str, value_expr: str) -> int:
        report_df = saved_reports.read(table).filter(
            (F.col(MODEL) == model_name) & (F.col(SPLIT) == TEST)
        )
        class_rows = (
            report_df.selectExpr(LABEL, value_expr)
            .orderBy(LABEL)
            .take(len(CLASSES) + 1)
        )
        if tuple(label for label, _ in class_rows) != CLASSES:
            raise DataQualityError(
                f"The {table} report of {model_name} on the test split does not list classes {CLASSES}"
            )
        return sum(value for _, value in class_rows)

    confusion_total = sum_report(reports.CONFUSION_TABLE, " + ".join(CONFUSION_COLUMNS))
    support_total = sum_report(reports.PER_CLASS_TABLE, "support")
    return CheckResult(
        "report_totals", support_total, abs(confusion_total - support_total)
    )


def _run_smoke_test(bundle: ModelBundle, features_df: DataFrame) -> CheckResult:
    n_rows = features_df.count()
    try:
        # Avoid a filter: predicate pushdown would inline a copy of the model for every reference to a probability.
        [n_valid] = (
            bundle.score(features_df, ())
            .selectExpr(f"count_if({VALID_CLASS_SQL} AND {VALID_PROBABILITIES_SQL})")
            .first()
        )
    except SchemaError as error:
        log.warning("No row can be scored: %s", error)
        n_valid = 0
    return CheckResult("smoke_test", n_rows, abs(n_rows - n_valid))
