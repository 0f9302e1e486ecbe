"""Remove text that already occurred earlier in the corpus, byte by byte, with a suffix sort."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import small_side, stored
from shelfcast.llm.suffixes import sort_suffixes
from shelfcast.llm.windows import (
    MIX, TWIST, groups_of, joined_spans, mixed, sliding, text_chunks, without,
)

GRAM = 40  # bytes of the pieces by which equal windows find each other
CROWDED = 1_000_000  # bytes of runs under one key beyond which their windows are compared by hash
REGIONS = "key bigint, digest bigint, doc_id bigint, start int, n int, kind int"
_FIELDS = ["key", "digest", "doc_id", "start", "n", "kind"]
# Kinds of runs: to be compared with others, also repeating within itself, known to be a repeat.
PLAIN, PERIODIC, REPEAT = 0, 1, 2


def _regions(texts: list[bytes], length: int):
    """Cut the windows of each text into runs that share their smallest gram hash.

    Equal windows have equal grams, so they fall into runs with the same key.
    Returns arrays (key, digest of the run's bytes, text number, start, windows,
    kind); a run that holds its smallest gram twice may repeat itself.
    """
    gram = min(GRAM, length)
    sizes = np.array([len(t) for t in texts], np.int64)
    line = b"".join(texts)
    count = len(line) - length + 1
    if count <= 0:
        return None
    view = np.ndarray((len(line) + 1,), "<u8", line + b"\0" * 16, strides=(1,))
    grams = len(line) - gram + 1
    code = np.zeros(grams, np.uint64)
    for at in [*range(0, gram - 7, 8), *([gram - 8] if gram % 8 and gram > 8 else [])]:
        code = (code ^ (code >> np.uint64(31)) ^ view[at : at + grams]) * (MIX if at % 16 else TWIST)
    code, width = mixed(code), length - gram + 1
    least = sliding(code, width)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[:count]
    whole = np.arange(count) + length <= ends[owner]
    first = np.flatnonzero(groups_of(least, owner, whole))
    n = np.diff(np.append(first, count))
    first, n = first[whole[first]], n[whole[first]]
    digest = np.fromiter(
        (xxhash.xxh3_64_intdigest(line[a:b]) for a, b in zip(first.tolist(), (first + n + length - 1).tolist())),
        np.uint64, len(first))
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate((edge, least, edge)), width, np.maximum) == code)
    twin = np.flatnonzero(code[chosen[1:]] == code[chosen[:-1]])
    after = np.append(chosen[twin + 1], grams + length)[np.searchsorted(chosen[twin], first)]
    kind = np.where(after < first + n + width - 1, PERIODIC, PLAIN)
    owner = owner[first]
    return least[first].view(np.int64), digest.view(np.int64), owner, first - (ends - sizes)[owner], n, kind


def _rows(key, digest, doc, start, n, kind) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(key, pa.int64()), pa.array(digest, pa.int64()), pa.array(doc, pa.int64()),
        pa.array(start, pa.int32()), pa.array(n, pa.int32()), pa.array(kind, pa.int32())], _FIELDS)


def _later(new, doc, start) -> np.ndarray:
    """True for rows at another place than the first of their group; repeated document rows stand at one place."""
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return (doc != doc[first]) | (start != start[first])


def _settled(key, digest, doc, start, n, kind) -> Iterator[pa.RecordBatch]:
    """The earliest of equal runs, and the later ones as known repeats, so a hot run sends one row per chunk."""
    by = np.lexsort((start, doc, digest, key))
    key, digest, doc, start, n, kind = (x[by] for x in (key, digest, doc, start, n, kind))
    new = groups_of(key, digest)
    yield _rows(key[new], digest[new], doc[new], start[new], n[new], kind[new])
    later = _later(new, doc, start)
    doc, start, n = doc[later], start[later], n[later]
    by = np.lexsort((start, doc))
    doc, start, n = doc[by], start[by], n[by]
    head = np.ones(len(doc), bool)
    head[1:] = (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + n[:-1])
    if len(doc):
        at = np.flatnonzero(head)
        spread = mixed(doc[at].astype(np.uint64) * MIX + start[at].astype(np.uint64)).view(np.int64)
        yield _rows(spread, spread, doc[at], start[at], np.add.reduceat(n, at), np.full(len(at), REPEAT))


def _cut_regions(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches, 4_000_000):
            found = _regions(texts, length)
            if not found or not len(found[0]):
                continue
            key, digest, owner, start, n, kind = found
            yield from _settled(key, digest, np.array(ids, np.int64)[owner], start, n, kind)

    return cut


def _match_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by (key, digest, place): mark later copies, keep runs that share only the key.

    A run whose key no other run has is unique and dropped, unless it repeats itself. The last first-of-its-kind
    run of a batch is held back until the next row shows whether its key goes on.
    """
    held, linked = None, False  # the held row, and whether the run before it had the same key
    for batch in batches:
        rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(6)]
        known = rows[5] == REPEAT
        if known.any():
            yield _rows(*(x[known] for x in rows))
            rows = [x[~known] for x in rows]
        if not len(rows[0]):
            continue
        if held is not None:
            rows = [np.concatenate(([h], x)) for h, x in zip(held, rows)]
        new = groups_of(rows[0], rows[1])
        later = _later(new, rows[2], rows[3])
        if later.any():
            yield _rows(*(x[later] for x in rows[:5]), np.full(later.sum(), REPEAT))
        rows = [x[new] for x in rows]
        same = np.concatenate(([linked], rows[0][1:] == rows[0][:-1]))
        shared = same[:-1] | same[1:] | (rows[5][:-1] == PERIODIC)
        yield _rows(*(x[:-1][shared] for x in rows))
        held, linked = [x[-1] for x in rows], bool(same[-1])
    if held is not None and (linked or held[5] == PERIODIC):
        yield _rows(*([x] for x in held))


def _fetch_bytes(length: int, size: int = 500_000):
    """Fetch the bytes of runs; of crowded ones only a row per window, keyed by the window's 128-bit hash."""

    def hashed(docs, starts, parts):
        windows = np.array([len(p) for p in parts]) - length + 1
        code = np.frombuffer(b"".join(
            xxhash.xxh3_128_digest(p[i : i + length]) for p in parts for i in range(len(p) - length + 1)), "<i8")
        inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        one = np.ones(len(inner), np.int64)
        found = _settled(code[::2], code[1::2], np.repeat(np.array(docs, np.int64), windows),
                         np.repeat(np.array(starts, np.int64), windows) + inner, one, one * PLAIN)
        for rows in found:
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.nulls(len(rows), pa.binary())], [*_FIELDS, "bytes"])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, starts, parts, held = [], [], [], 0
        for batch in batches:
            for doc, text, runs in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                few = [r for r in runs if not r["crowded"]]
                start, n = (np.array([r[c] for r in few], np.int64) for c in ("start", "n"))
                key = np.array([r["key"] for r in few], np.int64)
                rows = _rows(key, key, np.full(len(few), doc), start, n, np.full(len(few), PLAIN))
                part = pa.array([text[r["start"] : r["start"] + r["n"] + length - 1] for r in few], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, part], [*_FIELDS, "bytes"])
                for r in runs:
                    end = r["start"] + r["n"]
                    for at in range(r["start"], end if r["crowded"] else r["start"], size):
                        docs.append(doc)
                        starts.append(at)
                        parts.append(text[at : min(at + size, end) + length - 1])
                        held += len(parts[-1])
                        if held >= size:
                            yield from hashed(docs, starts, parts)
                            docs, starts, parts, held = [], [], [], 0
        if docs:
            yield from hashed(docs, starts, parts)

    return fetch


def _sort_runs(length: int, size: int = 1_000_000):
    """Suffix-sort runs key by key; of equal windows all but the earliest are repeats."""

    def settle(docs, starts, parts):
        sizes = np.array([len(p) for p in parts], np.int64)
        windows = sizes - length + 1
        owner = np.repeat(np.arange(len(parts)), windows)
        inner = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        order, leaf = sort_suffixes(b"".join(parts), (np.cumsum(sizes) - sizes)[owner] + inner, length)
        doc, start = np.array(docs, np.int64)[owner][order], (np.array(starts, np.int64)[owner] + inner)[order]
        by = np.lexsort((start, doc, leaf))
        later = by[~groups_of(leaf[by])]
        doc, start = doc[later], start[later]
        by = np.lexsort((start, doc))
        doc, start = doc[by], start[by]
        head = np.ones(len(doc), bool)
        head[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
        at = np.flatnonzero(head)
        n = start[np.append(at[1:], len(doc)) - 1] - start[at] + 1 if len(at) else at
        return pa.RecordBatch.from_arrays([pa.array(doc[at], pa.int64()), pa.array(start[at], pa.int32()), pa.array(n, pa.int32())], ["doc_id", "start", "n"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, starts, parts, held, last = [], [], [], 0, (None,) * 3
        for batch in batches:
            for key, doc, start, part in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if (key, doc, start) == last:  # from a repeated document row
                    continue
                if held >= size and key != last[0]:
                    yield settle(docs, starts, parts)
                    docs, starts, parts, held = [], [], [], 0
                docs.append(doc)
                starts.append(start)
                parts.append(part)
                held, last = held + len(part), (key, doc, start)
        if docs:
            yield settle(docs, starts, parts)

    return sort


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
            spans = [joined_spans([(r["start"], r["start"] + r["n"] + length - 1) for r in runs or []]) for runs in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array([b"".join(without(t, s)) for t, s in zip(texts, spans)], pa.binary()),
            ], ["doc_id", "n_bytes", "removed", "kept"])

    return remove


def remove_repeated_bytes(documents: DataFrame, length: int = 100) -> DataFrame:
    """Drop every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one;
    strings never cross documents, may overlap, and are judged on the input.
    Returns (doc_id, n_bytes, removed: sorted disjoint spans, kept: the remaining
    bytes). Null and empty texts have no bytes and lose none. doc_id is an integer;
    rows without one have no place in the order and are left out. Rows that repeat
    a doc_id and its text are one document: each of them gets its result.

    Equal strings share their smallest gram, so texts are cut into runs of windows
    keyed by it and only runs with a common key meet. Runs with equal bytes are
    settled by digest; the rest, which lie around edits and the ends of shared
    passages, are ordered by a deep-shallow suffix sort per key. A passage that very
    many documents hold gives more such runs than one task can sort; their windows
    are then told apart by digest too. ``length`` must be at least 8.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    matched = lambda rows: (
        rows.repartition("key").sortWithinPartitions("key", "digest", "doc_id", "start").mapInArrow(_match_regions, REGIONS))
    regions = stored(matched(texts.mapInArrow(_cut_regions(length), REGIONS)), "regions")
    near = regions.where(F.col("kind") != REPEAT)
    crowded = stored(
        near.groupBy("key").agg(F.sum(F.col("n") + length - 1).alias("size")).where(F.col("size") > CROWDED)
        .select("key", F.lit(True).alias("crowded")), "crowded")
    near = (
        near.join(small_side(crowded), "key", "left").groupBy("doc_id")
        .agg(F.collect_list(F.struct("key", "start", "n", "crowded")).alias("runs"))
    )
    pieces = stored(texts.join(near, "doc_id").mapInArrow(_fetch_bytes(length), REGIONS + ", bytes binary"), "pieces")
    sorted_runs = (
        pieces.where("bytes is not null").select("key", "doc_id", "start", "bytes")
        .repartition("key").sortWithinPartitions("key", "doc_id", "start")
        .mapInArrow(_sort_runs(length), "doc_id bigint, start int, n int")
    )
    known = regions.union(matched(pieces.where("bytes is null").drop("bytes"))).where(F.col("kind") == REPEAT)
    repeats = (
        known.select("doc_id", "start", "n").union(sorted_runs)
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    )
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        _remove(length), "doc_id bigint, n_bytes bigint, removed array<struct<start:int,end:int>>, kept binary")
