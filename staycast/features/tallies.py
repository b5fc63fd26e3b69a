"""Pre-aggregation of a source's events into one small table, from which all its features and rankings are derived."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.features.declarations import Source


def aggregate_events(
    events: DataFrame, source: Source, by: Sequence[str] = ("stay_id",)
) -> DataFrame:
    """Aggregate events in a single pass, to one row per ``by`` key and value of each of the source's groupings.

    Each summary gets a column with its partial aggregate. Each family gets a level column, which is null if the row
    does not contribute to the family, and a column for each of its ``aggregates``.

    All aggregates are combined map-side, and distinct values become separate rows rather than sets. A stay's shuffle
    cost therefore depends on its distinct values, not its event count, and text is slugified once per output row.
    """
    level_names = {measure.level for measure in source.measures}
    groupings = [
        columns for columns in source.groupings if level_names.intersection(columns)
    ] or source.groupings[:1]
    # A grouping's other columns are functionally dependent on its first, so keep them only if a measure uses them.
    groupings = [
        (key, *(column for column in dependents if column in level_names))
        for key, *dependents in groupings
    ]
    use_grouping_sets = len(groupings) > 1

    def restrict_to_grouping(level: str | None, expression: str) -> str:
        return (
            f"IF(grouping({level or groupings[0][0]}) = 0, {expression}, NULL)"
            if use_grouping_sets
            else expression
        )

    agg_exprs = {
        summary.name: restrict_to_grouping(summary.level, summary.per_tally)
        for summary in source.summaries
    }
    for family in source.families:
        for function, name in family.aggregates.items():
            agg_exprs[name] = restrict_to_grouping(
                family.level, f"{function}({family.value or 1})"
            )

    keys = [*by, *(column for grouping in groupings for column in grouping)]
    grouped = (
        events.groupingSets([[*by, *grouping] for grouping in groupings], *keys)
        if use_grouping_sets
        else events.groupBy(keys)
    )
    aggregated = grouped.agg(
        *(F.expr(f"{expression} AS {name}") for name, expression in agg_exprs.items())
    )
    level_columns = [
        F.when(
            F.expr(f"{family.aggregates['count']} > 0"), family.level_column()
        ).alias(family.name)
        for family in source.families
    ]
    return aggregated.select(*by, *level_columns, *agg_exprs)
