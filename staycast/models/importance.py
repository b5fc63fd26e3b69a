"""Permutation importance: the drop in a model's AUC when one feature is permuted across stays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staycast.cohort.splits import DEFAULT_SEED
from staycast.columns import LABEL, require_columns
from staycast.errors import OptionError
from staycast.evaluation.auc import average_auc, class_auc
from staycast.evaluation.packed_auc import packed_class_auc, compute_score_boundaries
from staycast.functions.sql import quoted
from staycast.models.bundle import ModelBundle
from staycast.operators.ranking import with_row_index
from staycast.operators.sizing import get_shuffle_partitions
from staycast.session import run_concurrently
from staycast.sources.workspace import scratch_tables, create_small_dataframe

# Zero-based index of each (feature, permutation) pair, ordered by feature first.
_TRIAL_COL = "_trial"


def permutation_importance(
    bundle: ModelBundle, df: DataFrame, shuffles: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each feature's macro AUC ``drops`` per permutation of the labelled ``df``, with their mean and its rank.

    All trials are scored in a single job. The metrics are null unless every class is present.
    """
    if shuffles < 1:
        raise OptionError(f"An importance needs at least one shuffle, not {shuffles}")
    spark = df.sparkSession
    features = bundle.features.names
    require_columns(df.columns, ["stay_id", LABEL, *features], "The rows to shuffle")

    def collect_macro_aucs(
        class_auc_df: DataFrame, group_cols: tuple[str, ...]
    ) -> dict[tuple, float | None]:
        return {
            row[:-1]: row[-1]
            for row in average_auc(class_auc_df, group_cols)
            .select(*group_cols, "roc_auc_ovr_macro")
            .collect()
        }

    def compute_permuted_aucs(
        boundaries: list[list[float]],
    ) -> dict[tuple, float | None]:
        trials_df = bundle.score(
            _trials(df, features, shuffles, seed), [_TRIAL_COL, LABEL]
        )
        return collect_macro_aucs(
            packed_class_auc(trials_df, _TRIAL_COL, boundaries), (_TRIAL_COL,)
        )

    with scratch_tables(spark, "importance") as materialise:
        scored_df = materialise(bundle.score(df, [LABEL]))
        baseline_aucs, trial_aucs = run_concurrently(
            spark,
            lambda: collect_macro_aucs(class_auc(scored_df), ()),
            lambda: compute_permuted_aucs(compute_score_boundaries(scored_df)),
        )
    baseline = baseline_aucs[()]
    permuted_aucs = {
        (features[trial // shuffles], trial % shuffles): auc
        for (trial,), auc in trial_aucs.items()
    }
    drops = [
        (
            name,
            baseline,
            (
                None
                if baseline is None
                else [baseline - permuted_aucs[name, n] for n in range(shuffles)]
            ),
        )
        for name in features
    ]
    summary_df = create_small_dataframe(
        spark, drops, "feature STRING, baseline_auc DOUBLE, drops ARRAY<DOUBLE>"
    ).selectExpr(
        "*",
        f"aggregate(drops, 0D, (total, drop) -> total + drop) / {shuffles} AS importance",
        f"sqrt(aggregate(drops, 0D, (total, drop) -> total + pow(drop - importance, 2)) / {shuffles}) importance_std",
    )
    rank = F.rank().over(Window.orderBy(F.desc("importance"))).cast("long")
    return summary_df.withColumn(
        "importance_rank", F.when(F.isnotnull("importance"), rank)
    )


def _trials(
    df: DataFrame, features: tuple[str, ...], shuffles: int, seed: int
) -> DataFrame:
    """Replicate each row per (feature, permutation) pair, replacing that feature's value with a donor row's.

    Rows get one seeded ordering per permutation, plus a reference ordering numbered 0. Each row in the reference
    ordering is joined to the donor at the same index in the permuted ordering, so each value is used exactly once.
    """
    features_sql = f"struct({', '.join(map(quoted, features))}) AS own"
    replicated_df = df.selectExpr(
        "stay_id", LABEL, features_sql, f"explode(sequence(0, {shuffles})) AS _shuffle"
    )
    hashed_df = replicated_df.withColumn(
        "draw", F.xxhash64(F.lit(seed), "_shuffle", "stay_id")
    )
    indexed_df, total_rows = with_row_index(
        hashed_df, ["_shuffle", "draw", "stay_id"], "place"
    )
    permuted_df = indexed_df.withColumn(
        "place", F.col("place") % max(total_rows // (shuffles + 1), 1)
    )

    donors_df = permuted_df.filter("_shuffle > 0").selectExpr(
        "_shuffle", "place", "own AS donor"
    )
    pairs_df = (
        permuted_df.filter("_shuffle = 0")
        .select("place", LABEL, "own")
        .join(donors_df, "place")
    )
    # Repartition explicitly: each pair explodes into one row per feature, which Spark ignores when sizing tasks.
    repartitioned_df = pairs_df.repartition(
        get_shuffle_partitions(df.sparkSession), "place"
    )
    exploded_df = repartitioned_df.selectExpr(
        "*", f"explode(sequence(0, {len(features) - 1})) AS _feature"
    )
    swap_template = "IF(_feature = {0}, donor.{1}, own.{1}) AS {1}"
    swap_exprs = (
        swap_template.format(index, quoted(name)) for index, name in enumerate(features)
    )
    return exploded_df.selectExpr(
        f"_feature * {shuffles} + _shuffle - 1 AS {_TRIAL_COL}", LABEL, *swap_exprs
    )
