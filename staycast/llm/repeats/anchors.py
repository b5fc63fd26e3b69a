"""Compute anchors (minimizers): keys that are always equal for identical text windows, and usually for adjacent ones.

A window's anchor is the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). It depends
only on the window's content, so windows with different anchors never need to be compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.llm.arrays import (
    GOLDEN_RATIO_64,
    batch_segments,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from staycast.llm.texts import SLICE_BYTES, Texts

# Small enough for a batch's eight-byte hashes to fit in the CPU cache.
_HASH_BATCH_BYTES = 1 << 15

MIN_ANCHOR_BYTES = 8


def split_by_anchor(
    passages_df: DataFrame, window: int, anchor_bytes: int, with_content: bool
) -> DataFrame:
    """Split passages (doc, variant, start, content) into runs of windows that share an anchor, returned as ``key``.

    A run contains the windows that begin at document offsets in ``[start, stop)``. An anchor that occurs more than
    once is the key of more than one run.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in Texts.of(batch["content"]).slices():
                anchor_runs = find_anchor_runs(texts, window, anchor_bytes)
                starts, stops, keys = (
                    anchor_runs if with_content else _merge_periodic_runs(*anchor_runs)
                )
                passage_indices = np.searchsorted(texts.offsets, starts, "right") - 1
                locations = batch.select(["doc", "variant", "start"]).take(
                    passage_indices + rows.start
                )
                shift = locations["start"].to_numpy() - texts.offsets[passage_indices]
                bounds = {
                    "start": (starts + shift).astype(np.int32),
                    "stop": (stops + shift).astype(np.int32),
                }
                runs = pa.record_batch(
                    {
                        "key": keys,
                        "doc": locations["doc"],
                        "variant": locations["variant"],
                        **bounds,
                    }
                )
                yield from (
                    _with_content(runs, texts, starts, stops + window - 1)
                    if with_content
                    else [runs]
                )

    schema = "key BIGINT, doc BIGINT, variant INT, start INT, stop INT" + (
        ", content BINARY" if with_content else ""
    )
    return passages_df.select("doc", "variant", "start", "content").mapInArrow(
        split_batches, schema
    )


def find_anchor_runs(
    texts: Texts, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and anchor of each run of windows within one text that share an anchor occurrence."""
    n_windows = max(len(texts.data) - window + 1, 0)
    text_stops = np.maximum(texts.offsets[1:] - window + 1, texts.offsets[:-1])
    is_run_start = np.zeros(len(texts.data) + 1, bool)
    is_run_start[texts.offsets] = is_run_start[text_stops] = True
    keys = [np.empty(0, np.uint64)]
    for low in range(0, n_windows, _HASH_BATCH_BYTES):
        hash_start = max(low - 1, 0)
        high = min(low + _HASH_BATCH_BYTES, n_windows)
        hashes = _rolling_hashes(
            texts.data[hash_start : high + window - 1], anchor_bytes
        )
        anchors = _sliding_minimum(hashes, window - anchor_bytes + 1)
        is_run_start[hash_start + 1 : high] |= (anchors[:-1] != anchors[1:]) | (
            anchors[:-1] == hashes[: len(anchors) - 1]
        )
        keys.append(anchors[low - hash_start :][is_run_start[low:high]])
    bounds = np.append(np.flatnonzero(is_run_start[:n_windows]), n_windows)
    starts, stops = bounds[:-1], bounds[1:]
    is_within_text = (
        starts < text_stops[np.searchsorted(texts.offsets, starts, "right") - 1]
    )
    return (
        starts[is_within_text],
        stops[is_within_text],
        np.concatenate(keys)[is_within_text].view(np.int64),
    )


def _merge_periodic_runs(
    starts: np.ndarray, stops: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collapse each sequence of adjacent runs with the same key into at most two runs.

    Periodic text produces one run per period. Two are enough to detect a repeated anchor, so the rest are merged into
    the second.
    """
    continues_previous = (starts[1:] == stops[:-1]) & (keys[1:] == keys[:-1])
    is_run_start = np.ones(len(keys), bool)
    is_run_start[2:] = ~(continues_previous[1:] & continues_previous[:-1])
    return starts[is_run_start], stops[np.roll(is_run_start, -1)], keys[is_run_start]


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position, starting from eight bytes and repeatedly doubling the width."""
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    covered = MIN_ANCHOR_BYTES
    while covered < length:
        step = min(covered, length - covered)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        covered += step
    return hashes * GOLDEN_RATIO_64


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _with_content(
    runs: pa.RecordBatch, texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for rows in batch_segments(lengths_to_offsets(ends - starts), SLICE_BYTES):
        lengths = ends[rows] - starts[rows]
        content = Texts(
            texts.data[concat_ranges(starts[rows], lengths)],
            lengths_to_offsets(lengths),
        ).to_arrow()
        yield runs[rows].append_column("content", content.cast(pa.binary()))
