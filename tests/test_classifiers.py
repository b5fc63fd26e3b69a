"""Tests for the four classifiers and model bundle persistence."""

import json
import pickle
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors

from staycast.columns import LABEL, PREDICTION, PROBABILITIES
from staycast.errors import (
    DataQualityError,
    LeakageError,
    MissingInputError,
    SchemaError,
)
from staycast.models import logistic
from staycast.models.boosting.model import BoostedTrees
from staycast.models.boosting.settings import BoostingSettings
from staycast.models.bundle import MANIFEST_ENTRIES, MANIFEST_FILE, ModelBundle
from staycast.models.forest import ForestSettings, RandomForest
from staycast.models.logistic import Logistic, LogisticSettings
from staycast.models.majority import MajorityClassifier
from staycast.models.training_set import TARGET, VECTOR, WEIGHT, TrainingSet
from tests.support.brute_force import has_valid_predictions, macro_auc, softmax
from tests.support.comparison import collect_sorted
from tests.support.tables import generate_synthetic_features, table

FEATURES = ["unit", "severity", "swing", "noise_0", "noise_1"]
SMALL_MODEL_SETTINGS = {
    Logistic: LogisticSettings(),
    RandomForest: ForestSettings(trees=12, max_depth=6),
    BoostedTrees: BoostingSettings(learning_rate=0.3, max_rounds=8, max_leaves=4),
}


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    return TrainingSet.prepare(generate_synthetic_features(600), FEATURES)


@pytest.fixture(scope="module", params=SMALL_MODEL_SETTINGS)
def bundle(request, training) -> ModelBundle:
    return ModelBundle(
        training.preprocessor,
        request.param.fit(training, settings=SMALL_MODEL_SETTINGS[request.param]),
    )


def logistic_gradient(training: TrainingSet, model: Logistic) -> np.ndarray:
    pdf = training.rows.toPandas()
    design_matrix = np.column_stack([np.stack(pdf[VECTOR]), np.ones(len(pdf))])
    residuals = (
        softmax(design_matrix @ model.weights.T)
        - np.eye(len(model.classes))[pdf[TARGET]]
    )
    return (residuals.T * pdf[WEIGHT].to_numpy()) @ design_matrix + np.pad(
        model.weights[:, :-1], [(0, 0), (0, 1)]
    )


def test_model_generalizes_to_unseen_data(bundle):
    predictions = bundle.score(
        generate_synthetic_features(500, seed=1), [LABEL]
    ).toPandas()
    assert has_valid_predictions(predictions)
    assert macro_auc(predictions) > 0.8


def test_loaded_bundle_gives_same_scores_regardless_of_partitioning(
    spark, bundle, tmp_path
):
    df = generate_synthetic_features(100, seed=2)
    bundle.save(spark, tmp_path)
    loaded = ModelBundle.load(spark, tmp_path)
    assert (loaded.features, loaded.target, loaded.class_names) == (
        bundle.features,
        LABEL,
        bundle.class_names,
    )
    assert collect_sorted(
        loaded.score(df.repartition(3), ["stay_id"])
    ) == collect_sorted(bundle.score(df, ["stay_id"]))


@pytest.mark.parametrize("kept", [(0, 2), (1,)])
def test_class_absent_from_training_gets_zero_probability(spark, kept):
    df = generate_synthetic_features(200)
    training_subset = TrainingSet.prepare(df.where(df[LABEL].isin(*kept)), FEATURES)
    for model_cls, settings in SMALL_MODEL_SETTINGS.items():
        predictions = (
            ModelBundle(
                training_subset.preprocessor,
                model_cls.fit(training_subset, settings=settings),
            )
            .score(df, [])
            .toPandas()
        )
        assert has_valid_predictions(predictions)
        assert set(predictions[PREDICTION]) == set(kept)
        assert [predictions[name].any() for name in PROBABILITIES] == [
            label in kept for label in range(3)
        ]


def test_load_rejects_incomplete_bundle(spark, training, tmp_path):
    with pytest.raises(MissingInputError):
        ModelBundle.load(spark, tmp_path)
    ModelBundle(training.preprocessor, MajorityClassifier.fit(training)).save(
        spark, tmp_path / "whole"
    )
    manifest = json.loads((tmp_path / "whole" / MANIFEST_FILE).read_text())
    for missing_key in MANIFEST_ENTRIES:
        (tmp_path / MANIFEST_FILE).write_text(
            json.dumps(
                {name: manifest[name] for name in manifest.keys() - {missing_key}}
            )
        )
        with pytest.raises(SchemaError, match=f"lacks: {missing_key}"):
            ModelBundle.load(spark, tmp_path)


def test_score_rejects_input_with_mismatched_schema(training):
    baseline = ModelBundle(training.preprocessor, MajorityClassifier.fit(training))
    df = generate_synthetic_features(5)
    with pytest.raises(SchemaError, match="unit, swing"):
        baseline.score(df.drop("unit", "swing"), [])
    with pytest.raises(SchemaError, match="kind .* swing"):
        baseline.score(df.withColumn("swing", df.swing.cast("string")), [])


def test_training_set_rejects_label_leakage_and_empty_input(spark):
    df = generate_synthetic_features(5)
    with pytest.raises(LeakageError):
        TrainingSet.prepare(df, ["severity", LABEL])
    with pytest.raises(DataQualityError, match="empty"):
        TrainingSet.prepare(df.where("stay_id < 0"), FEATURES)


def test_majority_classifier_is_unweighted_and_breaks_ties_by_lowest_class():
    assert MajorityClassifier.from_counts({2: 5, 1: 5, 0: 4}).classes == (1,)
    with pytest.raises(DataQualityError, match="empty"):
        MajorityClassifier.from_counts({})


def test_logistic_fit_reaches_optimum_with_multiple_partitions(spark):
    df = generate_synthetic_features(16_000).selectExpr(
        "*", "severity + 1e-7 * swing AS twin", "int(stay_id = 3) AS rare"
    )
    partitioned_training = TrainingSet.prepare(df, [*FEATURES, "twin", "rare"])
    model = Logistic.fit(partitioned_training)
    assert partitioned_training.partitions > 1
    np.testing.assert_allclose(
        logistic_gradient(partitioned_training, model), 0, atol=1e-3
    )
    np.testing.assert_allclose(model.weights.sum(axis=0), 0, atol=1e-9)


def test_logistic_fit_converges_on_separable_classes(spark):
    df = table(
        f"stay_id BIGINT, {LABEL} BIGINT, x DOUBLE",
        [(n, min(n, 2), -1e6 / (n + 1)) for n in range(300)],
    )
    separable_training = TrainingSet.prepare(df, ["x"])
    np.testing.assert_allclose(
        logistic_gradient(separable_training, Logistic.fit(separable_training)),
        0,
        atol=1e-2,
    )


def test_logistic_fit_does_not_collect_hessian_to_driver(spark, monkeypatch):
    def record_result_size(rdd):
        result_sizes.append(len(pickle.dumps(result := original_collect(rdd))))
        return result

    wide_training = TrainingSet.prepare(
        generate_synthetic_features(600).selectExpr("*", "string(stay_id % 50) AS bed"),
        ["swing", "bed"],
    )
    result_sizes, original_collect = [], RDD.collect
    monkeypatch.setattr(RDD, "collect", record_result_size)
    monkeypatch.setattr(logistic, "MAX_FAN_IN", 2)
    model = Logistic.fit(
        replace(wide_training, rows=wide_training.rows.repartition(3), partitions=3)
    )
    assert max(result_sizes) < 100 * wide_training.width
    np.testing.assert_allclose(logistic_gradient(wide_training, model), 0, atol=1e-3)


def test_both_logistic_solvers_agree(training):
    mllib_model = Logistic.fit(training, settings=LogisticSettings(solver="lbfgs"))
    np.testing.assert_allclose(
        mllib_model.weights, Logistic.fit(training).weights, atol=5e-3
    )


def test_solver_choice_is_independent_of_feature_count(spark, monkeypatch):
    wide_training = TrainingSet.prepare(
        generate_synthetic_features(1200).selectExpr(
            "*", "string(stay_id % 1000) AS bed"
        ),
        ["swing", "bed"],
    )
    monkeypatch.delattr(logistic, "_solve_by_mllib")
    assert wide_training.width == 1001
    np.testing.assert_allclose(
        logistic_gradient(wide_training, Logistic.fit(wide_training)), 0, atol=1e-3
    )


def test_logistic_model_scores_without_python_udfs(training, capsys):
    model = Logistic.fit(training)
    model.score(training.rows).explain()
    assert "Python" not in capsys.readouterr().out
    predictions = model.score(training.rows).toPandas()
    expected = softmax(
        np.stack(predictions[VECTOR]) @ model.weights[:, :-1].T + model.weights[:, -1]
    )
    np.testing.assert_allclose(predictions[list(PROBABILITIES)], expected)


def test_forest_averages_all_trees_across_subforests(training):
    forest = RandomForest.fit(training, settings=ForestSettings(trees=10))
    predictions = forest.score(training.rows.limit(20)).toPandas()
    votes = np.array(
        [
            [
                subforest.predictRaw(Vectors.dense(vector))
                for vector in predictions[VECTOR]
            ]
            for subforest in forest.groves
        ]
    )
    assert (
        len({subforest_votes.tobytes() for subforest_votes in votes})
        == len(forest.groves)
        > 1
    )
    np.testing.assert_allclose(predictions[list(PROBABILITIES)], votes.sum(axis=0) / 10)


def test_small_forest_trains_on_multiple_partitions(training, monkeypatch):
    def record_partition_sizes(estimator, df):
        partition_sizes.extend(df.select("stay_id").rdd.glom().map(len).collect())
        return original_fit(estimator, df)

    partition_sizes = []
    original_fit = RandomForestClassifier.fit
    monkeypatch.setattr(RandomForestClassifier, "fit", record_partition_sizes)
    RandomForest.fit(training, settings=ForestSettings(trees=1))
    assert sum(partition_sizes) == training.n_rows
    assert max(partition_sizes) < training.n_rows / 4


def test_forest_caps_training_sample_without_changing_settings_or_scored_rows(training):
    settings = ForestSettings(trees=2, max_rows=200)
    repartitioned_training = replace(
        training,
        rows=training.rows.repartition(3),
        class_counts=dict.fromkeys(range(3), 10**9),
    )
    baseline_forest, repartitioned_forest = (
        RandomForest.fit(dataset, settings=settings)
        for dataset in (training, repartitioned_training)
    )
    assert 190 <= baseline_forest.n_rows == repartitioned_forest.n_rows <= 200
    assert {
        (subforest.getMinInstancesPerNode(), subforest.getMaxDepth())
        for subforest in baseline_forest.groves + repartitioned_forest.groves
    } == {(5, 30)}
    scores = [
        collect_sorted(forest.score(training.rows).select("stay_id", *PROBABILITIES))
        for forest in (baseline_forest, repartitioned_forest)
    ]
    assert scores[0] == scores[1]
    assert len(scores[0]) == 600
