"""Tests for the optimizations behind repeated scoring and evaluation, as used for feature importance."""

import math

import numpy as np
import pytest

from staycast.columns import LABEL, PROBABILITIES
from staycast.evaluation.auc import class_auc
from staycast.evaluation.packed_auc import packed_class_auc, compute_score_boundaries
from staycast.models.boosting.trees import Trees
from staycast.models.bundle import ModelBundle
from staycast.models.majority import MajorityClassifier
from staycast.session import METHOD_LIMIT_SETTING
from tests.support.comparison import collect_sorted
from tests.support.tables import generate_synthetic_features, table


def test_packed_auc_is_exact_with_ties_and_missing_values_for_any_boundaries(spark):
    values = [None, math.nan, -0.0, 0.0, 0.5, 0.5, 0.5, 0.1, 0.7, 0.9, 1.0]
    sampled_indices = np.random.default_rng(0).integers(0, len(values), (300, 3))
    rows = [
        (n % 3, [0, 1, 2, None][n % 4], *(values[i] for i in indices))
        for n, indices in enumerate(sampled_indices)
    ]
    schema = ", ".join(
        [f"trial BIGINT, {LABEL} BIGINT", *(f"{name} DOUBLE" for name in PROBABILITIES)]
    )
    scored_df = table(schema, [*rows, (3, 0, None, 0.5, 0.5)]).repartition(3)
    expected = collect_sorted(class_auc(scored_df, ["trial"]))
    for boundaries in (
        compute_score_boundaries(scored_df),
        [[], [0.0, 0.5, 0.5], [0.2, 0.8]],
    ):
        assert (
            collect_sorted(packed_class_auc(scored_df, "trial", boundaries)) == expected
        )


@pytest.mark.parametrize("depth", [1, 5, 8])
def test_bitset_scoring_matches_tree_traversal(depth):
    rng = np.random.default_rng(0)
    node_shape = (4, 3, 2**depth - 1)
    codes = rng.integers(0, 255, (6, 101), np.uint8)
    trees = Trees(
        rng.integers(0, 6, node_shape),
        rng.integers(0, 256, node_shape, np.uint8),
        rng.random((4, 3, 2**depth)),
    )
    values = [
        np.take_along_axis(trees.leaf_value[step], trees.descend(step, codes, depth), 1)
        for step in range(4)
    ]
    assert (trees.scores(codes) == sum(values)).all()


def test_scoring_sets_codegen_method_limit_unless_already_configured(spark):
    df = generate_synthetic_features(20)
    bundle = ModelBundle.fit(df, ["unit"], MajorityClassifier.name)
    spark.conf.set(METHOD_LIMIT_SETTING, "9000")
    bundle.score(df, [])
    assert spark.conf.get(METHOD_LIMIT_SETTING) == "9000"
    spark.conf.unset(METHOD_LIMIT_SETTING)
    bundle.score(df, [])
    assert spark.conf.get(METHOD_LIMIT_SETTING) == "8000"
