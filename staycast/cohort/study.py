"""Comparison of two length-of-stay binning schemes by class support.

Stays are aggregated once per scheme and class, so every window function here runs over a small table of counts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staycast.cohort.labels import (
    CURRENT_SCHEME,
    PAPER_STYLE_SCHEME,
    SCHEMES,
    BinningScheme,
    has_valid_los,
)
from staycast.cohort.splits import (
    DEFAULT_SEED,
    SPLIT,
    require_no_patient_overlap,
    split_by_patient,
)
from staycast.columns import CLASSES, LABEL
from staycast.functions.sql import display_name
from staycast.session import map_concurrently
from staycast.sources import files
from staycast.sources.delimited import write_csv_table
from staycast.sources.workspace import checkpoint

LONG_STAY_CLASS = CLASSES[-1]

# A long-stay class below either threshold has too few examples to train on.
SPARSE_CLASS_PERCENT = 5
SPARSE_CLASS_STAYS = 500
# Ratio above which one scheme's long-stay class is considered better supported than the other's.
SUPPORT_RATIO_THRESHOLD = 1.5


def count_by_scheme(stays: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``n_stays`` per scheme and observed class, additionally grouped by the ``by`` columns."""
    grouped = stays.filter(has_valid_los()).groupBy(
        *by, *(scheme.category().alias(scheme.name) for scheme in SCHEMES)
    )
    per_scheme = grouped.count().unpivot(
        [*by, "count"], [scheme.name for scheme in SCHEMES], "scheme", LABEL
    )
    return per_scheme.groupBy("scheme", *by, LABEL).agg(F.sum("count").alias("n_stays"))


def class_shares(counts: DataFrame) -> DataFrame:
    """Return each class's display label, stay count and cohort percentage from ``count_by_scheme`` output."""
    label = F.coalesce(
        *(
            F.when(
                F.col("scheme") == scheme.name, display_name(LABEL, scheme.class_names)
            )
            for scheme in SCHEMES
        )
    )
    percent = (
        100 * F.col("n_stays") / F.sum("n_stays").over(Window.partitionBy("scheme"))
    )
    totals = counts.groupBy("scheme", LABEL).agg(F.sum("n_stays").alias("n_stays"))
    return totals.select(
        "scheme", LABEL, label.alias("label"), "n_stays", percent.alias("percent")
    )


def class_support_by_split(counts: DataFrame) -> DataFrame:
    """Add split totals and within-split percentages to ``count_by_scheme`` output grouped by split."""
    with_totals = counts.withColumn(
        "split_total", F.sum("n_stays").over(Window.partitionBy("scheme", SPLIT))
    )
    return with_totals.withColumn(
        "percent_within_split", 100 * F.col("n_stays") / F.col("split_total")
    )


def diagnose_schemes(shares: DataFrame) -> DataFrame:
    """Summarise each scheme's smallest and long-stay classes from ``class_shares`` output.

    The ``verdict`` column compares the two schemes and is the same on every row.
    """
    is_long_stay = F.col(LABEL) == LONG_STAY_CLASS
    diagnostics = shares.groupBy("scheme").agg(
        F.sum("n_stays").alias("n_stays"),
        F.min_by(LABEL, F.struct("n_stays", LABEL)).alias("smallest_class"),
        F.min("n_stays").alias("smallest_count"),
        F.min("percent").alias("smallest_percent"),
        (F.max("n_stays") / F.min("n_stays")).alias("largest_to_smallest_ratio"),
        F.sum(F.when(is_long_stay, F.col("n_stays")).otherwise(0)).alias("long_count"),
        F.sum(F.when(is_long_stay, F.col("percent")).otherwise(0)).alias(
            "long_percent"
        ),
    )

    def get_stat(scheme: BinningScheme, column: str) -> Column:
        return F.max(F.when(F.col("scheme") == scheme.name, F.col(column))).over(
            Window.partitionBy()
        )

    is_sparse = (
        get_stat(PAPER_STYLE_SCHEME, "long_percent") < SPARSE_CLASS_PERCENT
    ) | (get_stat(PAPER_STYLE_SCHEME, "long_count") < SPARSE_CLASS_STAYS)
    has_more_support = get_stat(
        CURRENT_SCHEME, "long_count"
    ) > SUPPORT_RATIO_THRESHOLD * get_stat(PAPER_STYLE_SCHEME, "long_count")
    verdict = F.when(is_sparse, "paper_long_class_sparse").when(
        has_more_support, "current_has_more_support"
    )
    return diagnostics.withColumn("verdict", verdict.otherwise("both_usable"))


@dataclass(frozen=True)
class LabelStudy:
    """Result tables of a label study.

    ``test_metrics`` holds the test metrics of saved models under the current scheme, if available.
    """

    class_shares: DataFrame
    split_support: DataFrame
    diagnostics: DataFrame
    test_metrics: DataFrame | None = None

    def write(self, output_dir: files.Location) -> None:
        """Write each available table to ``output_dir`` as CSV, named after its field."""
        tables = {
            name: table for name, table in vars(self).items() if table is not None
        }
        map_concurrently(
            self.diagnostics.sparkSession,
            lambda name: write_csv_table(tables[name], output_dir, name),
            tables,
        )


def study_labels(
    stays: DataFrame, seed: int = DEFAULT_SEED, test_metrics: DataFrame | None = None
) -> LabelStudy:
    """Compare the binning schemes on the full cohort and on a patient-level split."""
    assignment = split_by_patient(stays.filter(has_valid_los()), seed=seed)
    require_no_patient_overlap(assignment)
    counts = checkpoint(count_by_scheme(assignment, [SPLIT])).coalesce(1)
    shares = class_shares(counts)
    return LabelStudy(
        shares, class_support_by_split(counts), diagnose_schemes(shares), test_metrics
    )
