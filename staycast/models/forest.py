"""Random forest classifier. MLlib trains trees up to a size that fits on the driver; executors train deeper levels."""

from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import ClassVar, Self

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.cohort.splits import DEFAULT_SEED
from staycast.models.boosting.binning import Binning, feature_quantiles
from staycast.models.branches import Subtrees, SubtreeGrower
from staycast.models.classifier import PROBABILITIES_COL, Classifier, apply_to_vectors
from staycast.models.training_set import TARGET, VECTOR, WEIGHT, TrainingSet
from staycast.operators.sampling import bounded_sample
from staycast.session import map_concurrently, run_concurrently
from staycast.sources import files

NUM_SUBFORESTS = 8
# MLlib seeds bootstrap sampling per partition, so the partition count must not depend on the cluster size.
NUM_PARTITIONS = 8
# MLlib stores every node as objects on the driver and sends them all to each task. If a tree could exceed this many
# leaves, MLlib trains only its trunk (the top TRUNK_DEPTH levels).
MAX_DRIVER_LEAVES = 256
TRUNK_DEPTH = 3
MAX_BINS = 32

_INPUTS = "_inputs"
_VOTES = "_votes"
_LEAVES = "_leaves"


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters, independent of the training set size.

    Fully grown trees get larger with more training rows, and every scoring task holds all trees in memory. Training
    therefore uses at most ``max_rows`` rows, sampled by a seeded hash of ``stay_id``. Budget about 0.5 kB of task
    memory per sampled row.
    """

    trees: int = 300
    min_leaf_rows: int = 5
    max_depth: int = 30
    max_rows: int = 100_000


@dataclass(frozen=True)
class RandomForest(Classifier):
    """Trees trained on bootstrap samples of ``n_rows`` rows, considering sqrt(n_features) features at each split.

    ``groves`` holds the MLlib subforests. If ``branches`` is non-empty, there is a single subforest of trunks, and
    ``branches`` holds the subtrees below them, which split on features discretised by ``binning``.
    """

    name: ClassVar[str] = "random_forest"

    groves: tuple[RandomForestClassificationModel, ...]
    n_rows: int
    branches: tuple[Subtrees, ...] = ()
    binning: Binning | None = None

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        seed: int = DEFAULT_SEED,
        settings: ForestSettings = ForestSettings(),
    ) -> Self:
        """Train small trees as concurrent subforests, and large trees as MLlib trunks extended with subtrees.

        MLlib's per-level node bookkeeping is single-threaded and leaves the cluster idle. Trees are independent, so
        another subforest can train in the meantime. MLlib does not expose the rows it sampled for a trunk, so the
        subtrees of each tree share a separate bootstrap sample.
        """
        sample_df = bounded_sample(training.rows, settings.max_rows, ["stay_id"], seed)
        n_rows = sample_df.count()
        # Partition and sort by ID only, so the bootstrap is deterministic across clusters and task retries.
        train_df = sample_df.repartition(
            NUM_PARTITIONS, "stay_id"
        ).sortWithinPartitions("stay_id")
        train_df = train_df.withColumn(_INPUTS, array_to_vector(VECTOR))

        def fit_subforest(
            tree_ids: np.ndarray, depth: int = settings.max_depth
        ) -> RandomForestClassificationModel:
            estimator = RandomForestClassifier(
                featuresCol=_INPUTS,
                labelCol=TARGET,
                weightCol=WEIGHT,
                rawPredictionCol=f"{_VOTES}_{tree_ids[0]}",
                numTrees=len(tree_ids),
                minInstancesPerNode=settings.min_leaf_rows,
                maxDepth=depth,
                maxBins=MAX_BINS,
                featureSubsetStrategy="sqrt",
                cacheNodeIds=depth > TRUNK_DEPTH,
                seed=int(
                    np.random.default_rng([abs(seed), tree_ids[0]]).integers(2**31)
                ),
            )
            return estimator.fit(train_df).setPredictionCol("").setProbabilityCol("")

        if (
            min(n_rows // settings.min_leaf_rows, 2**settings.max_depth)
            <= MAX_DRIVER_LEAVES
        ):
            tree_groups = np.array_split(
                np.arange(settings.trees), min(settings.trees, NUM_SUBFORESTS)
            )
            return cls(
                training.classes,
                tuple(
                    map_concurrently(train_df.sparkSession, fit_subforest, tree_groups)
                ),
                n_rows,
            )

        trunks, binning = run_concurrently(
            train_df.sparkSession,
            lambda: fit_subforest(np.arange(settings.trees), TRUNK_DEPTH)
            .setRawPredictionCol("")
            .setLeafCol(_LEAVES),
            lambda: Binning.from_quantiles(
                feature_quantiles(replace(training, rows=sample_df)), MAX_BINS
            ),
        )
        subtree_depth = settings.max_depth - TRUNK_DEPTH
        grower = SubtreeGrower(
            binning, len(training.classes), settings.min_leaf_rows, subtree_depth, seed
        )
        subtrees = grower.grow(
            trunks.transform(train_df), _trunk_leaf_indices(), n_rows, settings.trees
        )
        return cls(training.classes, (trunks,), n_rows, subtrees, binning)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, classes: tuple[int, ...]) -> Self:
        def load_subforest(index: int) -> RandomForestClassificationModel:
            return (
                RandomForestClassificationModel.read()
                .session(spark)
                .load(cls._grove_path(folder, index))
            )

        metadata = files.read_json(spark, files.child(folder, f"{cls.name}.json"))
        subforests = tuple(
            map_concurrently(spark, load_subforest, range(metadata["groves"]))
        )
        paths = [
            cls._branches_path(folder, index)
            for index in range(metadata.get("branches", 0))
        ]
        subtrees = tuple(
            Subtrees.from_bytes(files.read_bytes(spark, path)) for path in paths
        )
        binning = (
            Binning([np.array(edges) for edges in metadata["edges"]])
            if subtrees
            else None
        )
        return cls(classes, subforests, metadata["n_rows"], subtrees, binning)

    def save(self, spark: SparkSession, folder: str) -> None:
        def save_subforest(index: int) -> None:
            self.groves[index].write().session(spark).overwrite().save(
                self._grove_path(folder, index)
            )

        map_concurrently(spark, save_subforest, range(len(self.groves)))
        metadata = {"groves": len(self.groves), "n_rows": self.n_rows}
        for index, subtrees in enumerate(self.branches):
            files.write_bytes(
                spark, self._branches_path(folder, index), subtrees.to_bytes()
            )
        if self.branches:
            metadata |= {
                "branches": len(self.branches),
                "edges": [edges.tolist() for edges in self.binning.edges],
            }
        files.write_json(
            spark, files.child(folder, f"{self.name}.json"), metadata, indent=None
        )

    def with_probabilities(self, encoded: DataFrame) -> DataFrame:
        scored_df = encoded.withColumn(_INPUTS, array_to_vector(VECTOR))
        for subforest in self.groves:
            scored_df = subforest.transform(scored_df)
        if self.branches:
            predict_fn = partial(_average_subtree_votes, self.branches, self.binning)
            probabilities = apply_to_vectors(
                encoded.sparkSession, predict_fn, more=[_trunk_leaf_indices()]
            )
            return scored_df.withColumn(PROBABILITIES_COL, probabilities).drop(
                _INPUTS, _LEAVES
            )
        vote_cols = [subforest.getRawPredictionCol() for subforest in self.groves]
        votes = reduce(
            _add_votes,
            map(vector_to_array, vote_cols),
            F.array_repeat(F.lit(0.0), len(self.classes)),
        )
        n_trees = sum(subforest.getNumTrees for subforest in self.groves)
        return scored_df.withColumn(
            PROBABILITIES_COL, F.transform(votes, lambda total: total / n_trees)
        ).drop(_INPUTS, *vote_cols)

    @classmethod
    def _grove_path(cls, folder: str, index: int) -> str:
        return files.child(folder, cls.name, f"grove-{index}")

    @classmethod
    def _branches_path(cls, folder: str, index: int) -> str:
        return files.child(folder, cls.name, f"branches-{index}.npz")


def _trunk_leaf_indices() -> Column:
    return vector_to_array(_LEAVES).cast("array<tinyint>")


def _average_subtree_votes(
    branches: tuple[Subtrees, ...],
    binning: Binning,
    vectors: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    bin_indices = np.ascontiguousarray(binning.encode(vectors).T)
    leaves_by_group = np.split(
        leaves, np.cumsum([len(group.roots) for group in branches]), axis=1
    )
    return (
        sum(
            group.votes(bin_indices, leaf_ids)
            for group, leaf_ids in zip(branches, leaves_by_group)
        )
        / leaves.shape[1]
    )


def _add_votes(totals: Column, votes: Column) -> Column:
    """Add vote arrays element-wise, padding with 0 because MLlib omits trailing classes unseen in training."""
    return F.zip_with(
        totals, votes, lambda total, vote: total + F.coalesce(vote, F.lit(0.0))
    )
