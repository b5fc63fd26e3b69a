"""Load length-of-stay data from the first available source."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staycast.cohort.labels import has_valid_los
from staycast.columns import STAY_IDS, require_columns
from staycast.errors import MissingInputError
from staycast.sources import files
from staycast.sources.raw import RawTables, conform_to_schema, processed_path
from staycast.sources.schemas import STAYS

log = logging.getLogger(__name__)

LOS_COLUMNS = (*STAY_IDS, "los")
PROCESSED_SOURCE = "processed"


def load_lengths_of_stay(
    spark: SparkSession, raw_dir: files.Location, processed_dir: files.Location
) -> tuple[str, DataFrame]:
    """Return the first available source's name and its stays with non-null subject and stay ids and a valid ``los``.

    Tries each format of the raw stay table before falling back to the processed table.
    """
    raw = RawTables(spark, raw_dir)
    candidates = raw.candidates(STAYS) | {
        PROCESSED_SOURCE: processed_path(processed_dir)
    }
    source = next(
        (name for name, path in candidates.items() if files.exists(spark, path)), None
    )
    if source is None:
        raise MissingInputError(
            f"No source of lengths of stay; tried {', '.join(candidates.values())}"
        )
    if source == PROCESSED_SOURCE:
        processed_df = spark.read.parquet(candidates[source])
        require_columns(processed_df.columns, LOS_COLUMNS, candidates[source])
        stays = conform_to_schema(
            processed_df, StructType([STAYS.schema[name] for name in LOS_COLUMNS])
        )
    else:
        stays = raw.read(STAYS, LOS_COLUMNS)
    stays = stays.filter("subject_id IS NOT NULL AND stay_id IS NOT NULL").filter(
        has_valid_los()
    )
    log.info(
        "Loaded %d stays from the %s source %s",
        stays.count(),
        source,
        candidates[source],
    )
    return source, stays
