"""Pack documents into training sequences of bounded length, keeping conflicting ones apart."""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def cut_text(text: bytes, capacity: int) -> list[tuple[int, int, bytes]]:
    """Pieces (first word, words, bytes) of at most ``capacity`` words that join up to the text again."""
    starts = [m.start() for m in _WORD.finditer(text)]
    cuts = [0, *starts[capacity::capacity], len(text)]
    return [
        (i * capacity, min(capacity, len(starts) - i * capacity), text[a:b])
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if starts
    ]


def _bits(values: Iterable) -> list[int]:
    """One bit per value that occurs several times, 0 for null and for values that cannot conflict."""
    counts = Counter(v for v in values if v is not None and v == v)
    bit = {v: 1 << i for i, v in enumerate(v for v, n in counts.items() if n > 1)}
    return [bit.get(v, 0) if v is not None and v == v else 0 for v in values]


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int) -> list[int]:
    """The bin of each piece, numbered from 0, by best fit in order of falling size.

    Bins are ordered by the room they have left and carry a bitmap of their sources
    and one of their duplicate clusters. The search starts at the smallest room that
    takes the piece and moves on to the next larger one until neither bitmap
    conflicts; if no bin is left, a new one is opened.
    """
    source, cluster = _bits(sources), _bits(clusters)
    room: list[tuple[int, int]] = []
    seen: list[tuple[int, int]] = []
    placed = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        at = bisect_left(room, (sizes[i], -1))
        while at < len(room) and (seen[room[at][1]][0] & source[i] or seen[room[at][1]][1] & cluster[i]):
            at += 1
        if at < len(room):
            left, number = room.pop(at)
            seen[number] = seen[number][0] | source[i], seen[number][1] | cluster[i]
        else:
            left, number = capacity, len(seen)
            seen.append((source[i], cluster[i]))
        placed[i] = number
        if left > sizes[i]:
            insort(room, (left - sizes[i], number))
    return placed


def pack_sequences(documents: DataFrame, capacity: int = 1024, group_bytes: int = 16_000_000) -> DataFrame:
    """Sequences of at most ``capacity`` words filled with whole documents or pieces of long ones.

    ``documents`` has (doc_id, text, source, cluster). No sequence holds two pieces of
    one source or of one duplicate cluster; a null source or cluster conflicts with
    nothing. Documents are dealt at random into groups of about ``group_bytes`` of
    text, so that every group sees the same mix of sources, and each is packed on its
    own. Returns one row per sequence: sequence, n_words, doc_ids, pieces (doc_id,
    first word, words) in text order, text (pieces joined by a blank line). Texts
    without words, null ones included, need no room and are in no sequence; repeated
    rows are packed as often as they occur, those without a doc_id under a null id.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, -(-total // group_bytes))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids = [None if d is None else int(d) for d in rows["doc_id"]]
        texts = sorted(zip(ids, rows["text"], rows["source"], rows["cluster"]), key=lambda t: (t[0] is None, t[0]))
        pieces = [
            (doc, source, cluster, *piece)
            for doc, text, source, cluster in texts
            for piece in cut_text((text or "").encode(), capacity)
        ]
        if not pieces:
            return pd.DataFrame({c: [] for c in ("sequence", "n_words", "doc_ids", "pieces", "text")})
        bins: dict[int, list] = {}
        for piece, number in zip(pieces, best_fit([p[4] for p in pieces], [p[1] for p in pieces], [p[2] for p in pieces], capacity)):
            bins.setdefault(number, []).append(piece)
        return pd.DataFrame({
            "sequence": [key[0] << 32 | n for n in bins],
            "n_words": [sum(p[4] for p in held) for held in bins.values()],
            "doc_ids": [[p[0] for p in held] for held in bins.values()],
            "pieces": [[{"doc_id": p[0], "start": p[3], "n": p[4]} for p in held] for held in bins.values()],
            "text": [b"\n\n".join(p[5] for p in held).decode() for held in bins.values()],
        })

    return (
        # Ids travel as text: a column of numbers with nulls would lose digits in pandas.
        documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text", F.col("source").cast("string").alias("source"),
                         F.col("cluster").cast("string").alias("cluster"))
        .groupBy(F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("group"))
        .applyInPandas(pack, "sequence bigint, n_words int, doc_ids array<bigint>, "
                             "pieces array<struct<doc_id:bigint,start:int,n:int>>, text string")
    )
