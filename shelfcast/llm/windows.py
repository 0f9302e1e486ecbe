"""Vectorised helpers for fixed-length windows over many documents at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers for wrap-around 64-bit hashing.
MIX = np.uint64(0x9E3779B97F4A7C15)
TWIST = np.uint64(0xC2B2AE3D27D4EB4F)


def sliding(values: np.ndarray, width: int, pick=np.minimum) -> np.ndarray:
    """The smallest (or, with ``np.maximum``, largest) value of every window of ``width``."""
    span = 1
    while span * 2 <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:-rest], values[rest:]) if rest else values


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * TWIST
    values = (values ^ (values >> np.uint64(27))) * MIX
    return values ^ (values >> np.uint64(31))


def text_chunks(
    batches: Iterator[pa.RecordBatch], size: int = 1_000_000
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Group (doc_id, text) rows into lists of about ``size`` bytes; null text is empty."""
    ids: list[int] = []
    texts: list[bytes] = []
    held = 0
    for batch in batches:
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            ids.append(key)
            texts.append(text or b"")
            held += len(texts[-1])
            if held >= size:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def groups_of(*keys: np.ndarray) -> np.ndarray:
    """True where a row differs from the one before it in any of the keys."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted (start, end) spans with overlapping and touching ones merged."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def without(items, spans: list[tuple[int, int]]) -> list:
    """The slices of ``items`` that lie outside sorted, disjoint spans."""
    kept, at = [], 0
    for start, end in spans:
        kept.append(items[at:start])
        at = end
    kept.append(items[at:])
    return kept
