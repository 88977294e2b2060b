"""Helpers for half-open text spans, stored as arrays with one (begin, end) pair per row."""

from typing import AnyStr

import numpy as np
import pyarrow as pa

SPANS_SCHEMA = "array<struct<begin: bigint, end: bigint>>"


def read_spans(column: pa.ListArray) -> list[np.ndarray]:
    """Convert an Arrow list column to one span array per row. Null rows become empty arrays."""
    spans = np.column_stack(
        [field.to_numpy() for field in column.flatten().flatten()]
    ).astype(np.int64)
    return np.split(
        spans, np.cumsum(column.value_lengths().fill_null(0).to_numpy())[:-1]
    )


def spans_column(spans: list[np.ndarray]) -> pa.ListArray:
    """Convert span arrays to an Arrow list column. Inverse of ``read_spans``."""
    offsets = np.cumsum([0, *map(len, spans)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(np.concatenate(spans).T, ["begin", "end"])
    )


def merged_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    if len(spans) < 2:
        return spans
    begins, ends = np.sort(spans, axis=0).T
    has_gap = begins[1:] > ends[:-1]
    return np.column_stack(
        [begins[np.append(True, has_gap)], ends[np.append(has_gap, True)]]
    )


def remove_spans(text: AnyStr, spans: np.ndarray) -> AnyStr:
    """Return the text with the given spans removed. The spans must already be sorted and merged."""
    boundaries = [0, *spans.ravel().tolist(), len(text)]
    return text[:0].join(
        text[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
    )
