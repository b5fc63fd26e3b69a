"""A fitted model packaged with the preprocessing and metadata needed for inference."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from staycast.cohort.labels import CURRENT_SCHEME
from staycast.cohort.splits import DEFAULT_SEED
from staycast.columns import LABEL, SCORES, require_columns
from staycast.errors import MissingInputError, SchemaError
from staycast.features.frame import FeatureSpec
from staycast.functions.sql import quoted
from staycast.models.boosting.model import BoostedTrees
from staycast.models.classifier import Classifier
from staycast.models.forest import RandomForest
from staycast.models.logistic import Logistic
from staycast.models.majority import MajorityClassifier
from staycast.models.preprocessing import FeatureKinds, Preprocessor
from staycast.models.training_set import VECTOR, TrainingSet
from staycast.session import limit_codegen_method_size
from staycast.sources import files
from staycast.sources.workspace import create_small_dataframe

CLASSIFIERS = {
    classifier_cls.name: classifier_cls
    for classifier_cls in (MajorityClassifier, Logistic, RandomForest, BoostedTrees)
}

MANIFEST_FILE = "manifest.json"
MANIFEST_ENTRIES = (
    "model",
    "preprocessing",
    "features",
    "numeric",
    "categorical",
    "target",
    "class_names",
)


@dataclass(frozen=True)
class ModelBundle:
    """A classifier, its preprocessor and its target. With a feature spec (``recipe``) it can also score raw tables."""

    preprocessor: Preprocessor
    classifier: Classifier
    recipe: FeatureSpec | None = None
    target: str = LABEL
    class_names: Mapping[int, str] = field(
        default_factory=lambda: CURRENT_SCHEME.class_names
    )

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        model_name: str = BoostedTrees.name,
        feature_spec: FeatureSpec | None = None,
        seed: int = DEFAULT_SEED,
    ) -> Self:
        """Fit the preprocessor and one class-balanced model from ``CLASSIFIERS`` with its default settings."""
        training_set = TrainingSet.prepare(train_df, features)
        return cls(
            training_set.preprocessor,
            CLASSIFIERS[model_name].fit(training_set, seed),
            feature_spec,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: files.Location) -> Self:
        """Load the bundle from ``folder``, raising ``SchemaError`` if its manifest lacks a required entry."""
        manifest = files.read_json(
            spark,
            files.require(spark, files.child(folder, MANIFEST_FILE), "Model bundle"),
        )
        if missing_entries := [
            entry for entry in MANIFEST_ENTRIES if entry not in manifest
        ]:
            raise SchemaError(
                f"The model bundle in {folder} lacks: {', '.join(missing_entries)}"
            )
        feature_kinds = FeatureKinds(
            *(
                tuple(manifest[entry])
                for entry in ("features", "numeric", "categorical")
            )
        )
        model_metadata = manifest["model"]
        feature_spec = manifest.get("recipe")
        return cls(
            Preprocessor.from_dict(feature_kinds, manifest["preprocessing"]),
            CLASSIFIERS[model_metadata["name"]].load(
                spark, str(folder), tuple(model_metadata["classes"])
            ),
            feature_spec and FeatureSpec.from_dict(feature_spec),
            manifest["target"],
            {int(label): name for label, name in manifest["class_names"].items()},
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: files.Location) -> bool:
        """Return whether a ``save`` to ``folder`` has completed."""
        try:
            return bool(files.read_json(spark, files.child(folder, MANIFEST_FILE)))
        except (MissingInputError, json.JSONDecodeError):
            return False

    def save(self, spark: SparkSession, folder: files.Location) -> None:
        """Save to ``folder``. The manifest stays empty until the model is written, so a partial save fails to load."""
        manifest = {
            "model": {"name": self.classifier.name, "classes": self.classifier.classes},
            "target": self.target,
            "class_names": self.class_names,
            "features": self.features.names,
            "numeric": self.features.numeric,
            "categorical": self.features.categorical,
            "preprocessing": self.preprocessor.to_dict(),
            "recipe": self.recipe and self.recipe.to_dict(),
        }
        files.write_json(spark, files.child(folder, MANIFEST_FILE), {})
        self.classifier.save(spark, str(folder))
        files.write_json(spark, files.child(folder, MANIFEST_FILE), manifest)

    @property
    def features(self) -> FeatureKinds:
        """The model's input features."""
        return self.preprocessor.kinds

    def score(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Score a batch or streaming DataFrame, returning ``passthrough_cols``, the prediction and probabilities."""
        require_columns(
            df.columns, [*passthrough_cols, *self.features.names], "The input to score"
        )
        input_kinds = FeatureKinds.of(df.schema, self.features.names)
        if mismatched := sorted(set(input_kinds.numeric) ^ set(self.features.numeric)):
            raise SchemaError(
                f"Features are not of the kind that the model was trained on: {', '.join(mismatched)}"
            )
        limit_codegen_method_size(df.sparkSession)
        encoded_df = df.select(
            *map(quoted, passthrough_cols), self.preprocessor.vector().alias(VECTOR)
        )
        return self.classifier.score(encoded_df).select(
            *map(quoted, passthrough_cols), *SCORES
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return each feature's position and kind, with its fill value if numeric or cardinality if categorical."""
        fill_values = {
            name: scaling.fill for name, scaling in self.preprocessor.scalings.items()
        }
        cardinalities = {
            name: len(levels) for name, levels in self.preprocessor.levels.items()
        }
        rows = [
            (
                name,
                position,
                self.features.kind(name),
                fill_values.get(name),
                cardinalities.get(name),
            )
            for position, name in enumerate(self.features.names)
        ]
        schema = "feature STRING, position BIGINT, kind STRING, fill_value DOUBLE, n_levels BIGINT"
        return create_small_dataframe(spark, rows, schema)
