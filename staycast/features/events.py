"""Cleaned and labelled events from each source, restricted to the observation window at the start of each stay."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.columns import STAY_IDS
from staycast.features.dictionary import with_item_labels
from staycast.features.tagging import is_urine, tag_medications, tag_notes
from staycast.functions.clock import add_hours
from staycast.functions.numbers import has_number, nan_to_null, volume_ml
from staycast.operators.sizing import fits_broadcast
from staycast.operators.windows import FIRST_DAY_HOURS, needs_time_buckets, window_join
from staycast.sources import schemas
from staycast.sources.raw import RawTables


def join_events_to_stays(
    events: DataFrame,
    stays: DataFrame,
    table: schemas.EventTable,
    hours: int = FIRST_DAY_HOURS,
    slotted: bool = True,
) -> DataFrame:
    """Join events to stays with ``window_join``, using the join keys and time column of ``table``."""
    return window_join(events, stays, table.keys, table.time, hours, slotted=slotted)


def join_notes_to_stays(
    notes: DataFrame,
    stays: DataFrame,
    hours: int = FIRST_DAY_HOURS,
    slotted: bool = True,
) -> DataFrame:
    """Join radiology notes to stays, replacing their text with tags first to avoid shuffling it."""
    return join_events_to_stays(
        tag_notes(notes).drop("text"), stays, schemas.RADIOLOGY_NOTES, hours, slotted
    )


@dataclass(frozen=True)
class EarlyEvents:
    """Reader for the raw events in the first ``hours`` of ``stays``. Every row includes ``stay_id`` and ``intime``.

    ``span``, if known, holds the earliest and latest timestamps across all stay windows. ``slotted`` controls whether
    events without a stay id also use a time bucket as a join key.
    """

    raw: RawTables
    stays: DataFrame
    hours: int = FIRST_DAY_HOURS
    span: tuple[str, str] | None = None
    slotted: bool = True

    def with_span(self) -> Self:
        """Filter events to the stays' overall time range before the join. Useful when the stays cover one period."""
        bounds = F.min("intime"), F.max(add_hours("intime", self.hours))
        start, end = self.stays.agg(*(bound.cast("string") for bound in bounds)).first()
        return replace(self, span=(start, end)) if start else self

    def with_slots_if_needed(self) -> Self:
        """Disable time bucketing if the join is a shuffle join and no admission has many stays."""
        if fits_broadcast(self.stays.select(*STAY_IDS, "intime")):
            return self
        return replace(
            self, slotted=needs_time_buckets(self.stays, schemas.ADMISSION_JOIN_KEYS)
        )

    def linked(self, table: schemas.EventTable) -> DataFrame:
        """Return the rows of any event table joined to their stays, without cleaning the values."""
        return join_events_to_stays(
            self._read(table), self.stays, table, self.hours, self.slotted
        )

    def chart(self) -> DataFrame:
        """Return bedside observations."""
        return self.linked(schemas.CHART_EVENTS).withColumn(
            "valuenum", nan_to_null("valuenum")
        )

    def labs(self) -> DataFrame:
        """Return lab results. A result in two overlapping windows of the same admission appears for both stays."""
        return self.linked(schemas.LAB_EVENTS).withColumn(
            "valuenum", nan_to_null("valuenum")
        )

    def numbers(self, table: schemas.EventTable) -> DataFrame:
        """Return chart or lab events that have a numeric value. The filter is applied at the scan, before any join."""
        return join_events_to_stays(
            self._read(table).filter(has_number("valuenum")),
            self.stays,
            table,
            self.hours,
            self.slotted,
        )

    def inputs(self) -> DataFrame:
        """Return administered fluids and drugs, with item labels and ``volume_ml``."""
        events = self._labelled(schemas.INPUT_EVENTS)
        return events.withColumns(
            {
                "amount": nan_to_null("amount"),
                "volume_ml": volume_ml("amount", "amountuom"),
            }
        )

    def outputs(self) -> DataFrame:
        """Return measured outputs, with item labels, ``volume_ml`` and ``is_urine``."""
        derived = {
            "value": nan_to_null("value"),
            "volume_ml": volume_ml("value", "valueuom"),
            "is_urine": is_urine(),
        }
        return self._labelled(schemas.OUTPUT_EVENTS).withColumns(derived)

    def procedures(self) -> DataFrame:
        """Return procedures, with item labels."""
        return self._labelled(schemas.PROCEDURE_EVENTS)

    def prescriptions(self) -> DataFrame:
        """Return medication orders, with their drug class."""
        return tag_medications(self.linked(schemas.PRESCRIPTIONS))

    def notes(self) -> DataFrame:
        """Return radiology notes, with their text replaced by tags and flags."""
        return join_notes_to_stays(
            self._read(schemas.RADIOLOGY_NOTES), self.stays, self.hours, self.slotted
        )

    @cached_property
    def _items(self) -> DataFrame | None:
        return self.raw.read(schemas.ITEMS) if self.raw.offers(schemas.ITEMS) else None

    def _read(self, table: schemas.EventTable) -> DataFrame:
        events = self.raw.read(table)
        if self.span is None:
            return events
        return events.filter(
            F.col(table.time).between(
                *(F.lit(bound).cast(schemas.TIME) for bound in self.span)
            )
        )

    def _labelled(self, table: schemas.EventTable) -> DataFrame:
        return with_item_labels(self.linked(table), self._items, table)
