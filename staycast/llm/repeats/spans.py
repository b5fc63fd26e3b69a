"""Column expressions over sorted arrays of ``(start, stop)`` byte spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from staycast.llm.texts import to_utf8_bytes

_MAX_CONTINUATION_BYTES = 3


def merge_spans(spans: Column, only_equal: str | None = None) -> Column:
    """Merge consecutive spans that touch or overlap. If ``only_equal`` names a field, its values must also match."""

    def is_boundary(left: Column, right: Column) -> Column:
        has_gap = left["stop"] < right["start"]
        return F.coalesce(
            (
                has_gap | (left[only_equal] != right[only_equal])
                if only_equal
                else has_gap
            ),
            F.lit(True),
        )

    def merge(spans: Column) -> Column:
        first_spans = F.filter(
            spans, lambda span, index: is_boundary(F.get(spans, index - 1), span)
        )
        last_spans = F.filter(
            spans, lambda span, index: is_boundary(span, F.get(spans, index + 1))
        )
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: first.withField("stop", last["stop"]),
        )

    return _evaluate_once(spans, merge)


def extract_spans(content: Column, spans: Column) -> Column:
    """Return an array with the bytes of ``content`` in each span."""
    return _evaluate_once(
        content,
        lambda data: F.transform(
            spans, lambda span: _slice_bytes(data, span["start"], span["stop"])
        ),
    )


def bytes_outside_spans(text: Column | str, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` not covered by any span. The result may contain partial characters."""
    return _evaluate_once(
        to_utf8_bytes(text),
        lambda data: _remove_ranges(data, spans["start"], spans["stop"]),
    ).cast("binary")


def text_outside_spans(text: Column | str, spans: Column) -> Column:
    """Return ``text`` without the characters that lie entirely within a span. Nulls are preserved."""

    def remove_spans(data: Column) -> Column:
        starts = F.transform(
            spans, lambda span: _find_char_boundary(data, span["start"], 1)
        )
        stops = F.transform(
            spans, lambda span: _find_char_boundary(data, span["stop"], -1)
        )
        return _remove_ranges(data, starts, stops)

    return F.when(
        F.size(spans) > 0, _evaluate_once(to_utf8_bytes(text), remove_spans)
    ).otherwise(F.col(text) if isinstance(text, str) else text)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without recomputing or copying ``value`` for each array element that references it."""
    return F.transform(F.array(value), func)[0]


def _slice_bytes(data: Column, start: Column, stop: Column) -> Column:
    return data.substr(start + 1, stop - start)


def _remove_ranges(data: Column, starts: Column, stops: Column) -> Column:
    gap_starts = F.concat(F.array(F.lit(0)), stops)
    gap_stops = F.concat(starts, F.array(F.length(data)))
    return F.array_join(
        F.zip_with(
            gap_starts,
            gap_stops,
            lambda start, stop: _slice_bytes(data, start, stop).cast("string"),
        ),
        "",
    )


def _find_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary to ``offset``, searching forward (1) or backward (-1)."""
    candidates = [
        offset + direction * step for step in range(_MAX_CONTINUATION_BYTES + 1)
    ]
    return F.coalesce(
        *(
            F.when(~_slice_bytes(data, pos, pos + 1).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        ),
        offset
    )
