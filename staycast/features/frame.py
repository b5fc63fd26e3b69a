"""The modelling frame: ids, start time, label and features, one row per stay."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from staycast.cohort.labels import (
    NEGATIVE_LOS,
    INVALID_LOS_STATUSES,
    has_valid_los,
    label_stays,
    check_los_statuses,
)
from staycast.columns import LABEL, NON_FEATURES
from staycast.errors import MissingInputError, OptionError
from staycast.features.admission import ARRIVAL_FEATURES, build_arrival_features
from staycast.features.blocks import FeatureBlock, SourceAggregates, join_feature_blocks
from staycast.features.catalog import SOURCES
from staycast.features.declarations import Source
from staycast.features.events import EarlyEvents
from staycast.features.leakage import (
    DROPPED_NAME_RULE,
    require_no_leaks,
    select_features,
)
from staycast.features.store import BlockStore
from staycast.features.vocabulary import Vocabulary
from staycast.functions.numbers import value_or_null_sql
from staycast.functions.sql import quoted
from staycast.operators.windows import FIRST_DAY_HOURS
from staycast.session import map_concurrently, run_concurrently
from staycast.sources import files
from staycast.sources.raw import RawTables, processed_path, read_processed
from staycast.sources.schemas import ADMISSIONS, PATIENTS, STAYS

log = logging.getLogger(__name__)

FEATURES_FILE = "_features.json"
# Stored next to the table directory, because an overwrite clears that directory first.
WRITE_IN_PROGRESS_MARKER = "_writing_frame"


@dataclass(frozen=True)
class FeatureSpec:
    """The settings needed to reproduce a frame's event features for other stays."""

    hours: int
    sources: tuple[str, ...]
    vocabulary: Vocabulary

    @classmethod
    def from_dict(cls, data: dict) -> Self:
        """Deserialise a spec from the output of ``to_dict``."""
        return cls(
            data["hours"], tuple(data["sources"]), Vocabulary(data["vocabulary"])
        )

    def to_dict(self) -> dict:
        """Return the spec as a JSON-serialisable dict."""
        return {
            "hours": self.hours,
            "sources": list(self.sources),
            "vocabulary": self.vocabulary.families,
        }


@dataclass(frozen=True)
class ModelingFrame:
    """A DataFrame and its ordered feature list, plus the feature spec and blocks if built from raw tables."""

    rows: DataFrame
    features: list[str]
    recipe: FeatureSpec | None = None
    blocks: Sequence[FeatureBlock] = ()

    @property
    def event_features(self) -> list[str]:
        """The features that are not yet available at ICU admission."""
        return [name for name in self.features if name not in ARRIVAL_FEATURES]

    def write(self, folder: files.Location) -> Self:
        """Write the frame and its feature list as the processed table in ``folder``, and return the written copy.

        Overwrites a previous frame or the partial output of an interrupted write, but never an external extract.
        """
        spark = self.rows.sparkSession
        table_path = processed_path(folder)
        entry_names = files.list_entry_names(spark, table_path)
        is_pipeline_output = FEATURES_FILE in entry_names or files.exists(
            spark, files.child(folder, WRITE_IN_PROGRESS_MARKER)
        )
        if not is_pipeline_output and not all(
            name.startswith(("_", ".")) for name in entry_names
        ):
            raise OptionError(
                f"{table_path} holds a table that was not built from raw tables; choose another folder"
            )
        metadata = {
            "features": self.features,
            "recipe": self.recipe and self.recipe.to_dict(),
        }
        with files.marked(spark, files.child(folder, WRITE_IN_PROGRESS_MARKER)):
            self.rows.write.parquet(table_path, mode="overwrite")
            files.write_json(spark, files.child(table_path, FEATURES_FILE), metadata)
        return replace(
            self, rows=spark.read.schema(self.rows.schema).parquet(table_path)
        )


def featurise(
    early: EarlyEvents,
    sources: Sequence[Source] = SOURCES,
    vocabulary: Vocabulary | None = None,
    blocks_dir: files.Location | None = None,
) -> ModelingFrame:
    """Build the modelling frame for ``early.stays``, which must be labelled. Unavailable sources are skipped.

    If ``vocabulary`` is None, one is fitted on these stays, and sources with no in-window events add no features.
    If ``blocks_dir`` is set, each block is checkpointed there so an interrupted build resumes from completed blocks.
    """
    raw = early.raw
    raw.require(PATIENTS)
    raw.require(ADMISSIONS)
    store = BlockStore(blocks_dir, early, vocabulary) if blocks_dir else None
    available_sources = [
        source
        for source in sources
        if (store and store.holds(source)) or raw.offers(source.table)
    ]

    def build_block(source: Source) -> FeatureBlock:
        return (
            store.block(source)
            if store
            else SourceAggregates.build(source, early, vocabulary).block()
        )

    arrival_features, blocks = run_concurrently(
        raw.spark,
        lambda: build_arrival_features(
            early.stays, raw.read(PATIENTS), raw.read(ADMISSIONS)
        ),
        lambda: map_concurrently(raw.spark, build_block, available_sources),
    )
    if vocabulary is None:
        blocks = [block for block in blocks if not block.is_blank()]
    df = join_feature_blocks(arrival_features, blocks)
    merged_vocabulary = Vocabulary.union(block.vocabulary for block in blocks)
    spec = FeatureSpec(
        early.hours, tuple(block.source.name for block in blocks), merged_vocabulary
    )
    return ModelingFrame(df, select_features(df.columns), spec, blocks)


def frame_from_raw(
    raw: RawTables,
    hours: int = FIRST_DAY_HOURS,
    blocks_dir: files.Location | None = None,
    strict: bool = False,
) -> ModelingFrame:
    """Build the frame for all stays that can be labelled. A negative ``los`` raises if ``strict``, else is dropped."""
    stays = raw.read(STAYS)
    check_los_statuses(stays, refuse=[NEGATIVE_LOS] if strict else [])
    return featurise(EarlyEvents(raw, label_stays(stays), hours), blocks_dir=blocks_dir)


def frame_from_extract(extract: DataFrame, strict: bool = False) -> ModelingFrame:
    """Build a labelled frame from an external extract with one row per stay, dropping outcome and future columns.

    An existing label column is preserved. If ``strict``, a missing or negative ``los`` raises an error; otherwise
    the row is dropped.
    """
    has_label = LABEL in extract.columns
    if "los" in extract.columns or not has_label:
        check_los_statuses(extract, refuse=INVALID_LOS_STATUSES if strict else ())
        extract = extract.filter(has_valid_los()) if has_label else label_stays(extract)
    features = get_extract_feature_names(extract)
    feature_exprs = [
        f"{value_or_null_sql(extract.schema[name])} AS {quoted(name)}"
        for name in features
    ]
    non_feature_columns = [name for name in NON_FEATURES if name in extract.columns]
    return ModelingFrame(
        extract.selectExpr(*non_feature_columns, *feature_exprs), features
    )


def get_extract_feature_names(extract: DataFrame) -> list[str]:
    """Return the columns of a processed extract that can be used as features, in schema order."""
    return select_features(
        name for name in extract.columns if not DROPPED_NAME_RULE.matches(name)
    )


def load_frame(
    spark: SparkSession,
    raw_dir: files.Location | None,
    processed_dir: files.Location | None,
    strict: bool = False,
) -> ModelingFrame:
    """Load the frame from the processed table if it is configured and exists, else build it from the raw tables."""
    if processed_dir is None or not files.exists(spark, processed_path(processed_dir)):
        if raw_dir is None:
            raise MissingInputError(
                "There is no processed table, and no folder of raw tables to build one from"
            )
        log.info("Building features from the raw tables in %s", raw_dir)
        return frame_from_raw(RawTables(spark, raw_dir), strict=strict)
    if files.exists(spark, files.child(processed_dir, WRITE_IN_PROGRESS_MARKER)):
        raise MissingInputError(
            f"The frame in {processed_dir} was not written to the end; build it again"
        )
    df = read_processed(spark, processed_dir)
    metadata_path = files.child(processed_path(processed_dir), FEATURES_FILE)
    if not files.exists(spark, metadata_path):
        return frame_from_extract(df, strict)
    metadata = files.read_json(spark, metadata_path)
    require_no_leaks(metadata["features"])
    spec = metadata["recipe"] and FeatureSpec.from_dict(metadata["recipe"])
    return ModelingFrame(df, metadata["features"], spec)
