"""Item label and category lookups from the item dictionary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.text import UNKNOWN
from staycast.operators.joins import lookup_join
from staycast.sources.schemas import EventTable


def deduplicate_dictionary(items: DataFrame) -> DataFrame:
    """Keep one entry per event table and item: the first by label and then category, with nulls last."""
    items = _add_missing_text_columns(items, "label", "category")
    nulls_last_key = F.expr("struct(label IS NULL, label, category IS NULL, category)")
    deduplicated = (
        items.filter("linksto IS NOT NULL")
        .groupBy("linksto", "itemid")
        .agg(F.min(nulls_last_key).alias("entry"), F.count("*").alias("n_entries"))
    )
    labelled = deduplicated.withColumns(
        _item_columns_with_defaults("entry.label", "entry.category")
    )
    return labelled.select(
        "linksto", "itemid", "item_label", "item_category", "n_entries"
    )


def with_item_labels(
    events: DataFrame, items: DataFrame | None, table: EventTable
) -> DataFrame:
    """Add ``item_label`` and ``item_category`` to the events of ``table``, preserving the row count.

    The label falls back to the item id if there is no entry, for example at a site without a dictionary. A dictionary
    without a ``linksto`` column applies to every table.
    """
    if items is None:
        labelled = _add_missing_text_columns(events, "item_label", "item_category")
    else:
        if "linksto" not in items.columns:
            items = items.withColumn("linksto", F.lit(table.name))
        entries = deduplicate_dictionary(items.filter(F.col("linksto") == table.name))
        labelled = lookup_join(
            events,
            entries.select("itemid", "item_label", "item_category"),
            ["itemid"],
            "left",
        )
    return labelled.withColumns(
        _item_columns_with_defaults("item_label", "item_category")
    )


def _item_columns_with_defaults(
    label_column: str, category_column: str
) -> dict[str, Column]:
    return {
        "item_label": F.expr(f"coalesce({label_column}, CAST(itemid AS STRING))"),
        "item_category": F.expr(f"coalesce({category_column}, '{UNKNOWN}')"),
    }


def _add_missing_text_columns(df: DataFrame, *names: str) -> DataFrame:
    missing_columns = {
        name: F.expr("CAST(NULL AS STRING)") for name in names if name not in df.columns
    }
    return df.withColumns(missing_columns) if missing_columns else df
