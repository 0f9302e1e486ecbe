"""Remove passages whose word sequence also stands elsewhere, over a compacted de Bruijn graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import stored
from shelfcast.llm.windows import (
    MIX, TWIST, groups_of, joined_spans, mixed, sliding, text_chunks, without,
)

K = 8  # words of a k-mer
FREQUENT = 10_000  # bound on the number of k-mers that are broadcast
_INVERSE = {int(m): np.uint64(pow(int(m), -1, 2**64)) for m in (MIX, TWIST)}


class _Sums:
    """Hashes of any slice of a sequence from running sums of value x base^position."""

    def __init__(self, values: np.ndarray, base: np.uint64):
        powers = np.full(len(values), base)
        powers[:1] = 1
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * np.cumprod(powers))))
        back = np.full(len(values) + 1, _INVERSE[int(base)])
        back[0] = 1
        self.back = np.cumprod(back)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        size = (end - start).astype(np.uint64)
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + size * TWIST)


class _Words:
    """The words of many texts on one line, with their hashes and those of their k-mers."""

    def __init__(self, texts: list[bytes], window: int):
        line = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        gap = (line == 32) | ((line >= 9) & (line <= 13))
        turns = np.flatnonzero(np.diff(np.concatenate(([True], gap)).astype(np.int8)))
        start, end = turns[::2], turns[1::2]
        sizes = np.array([len(t) + 1 for t in texts], np.int64)
        self.owner = np.searchsorted(np.cumsum(sizes), start, "right")
        self.first = np.searchsorted(self.owner, np.arange(len(texts)))
        self.last = np.searchsorted(self.owner, np.arange(len(texts)), "right")
        words = _Sums(line.astype(np.uint64) + np.uint64(1), MIX).of(start, end)
        self.sums, self.twin = _Sums(words, MIX), _Sums(words, TWIST)
        count, k = len(start), min(K, window)
        self.k = k
        self.whole = self.least = self.code = np.zeros(0, np.uint64)
        self.nodes = np.zeros(0, np.int64)
        if count < window:
            return
        at = np.arange(count - k + 1)
        self.code, width = self.sums.of(at, at + k), window - k + 1
        at = at[: count - window + 1]
        self.whole = at + window <= self.last[self.owner[at]]
        self.least = np.where(self.whole, sliding(self.code, width), np.uint64(0))
        edge = np.zeros(width - 1, np.uint64)
        self.nodes = np.flatnonzero(sliding(np.concatenate((edge, self.least, edge)), width, np.maximum) == self.code)

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """For each chosen k-mer, the words from the one before to its end, and from it to the end of the next.

        At the ends of a text the edge runs to the first or last word.
        """
        node, owner = self.nodes, self.owner[self.nodes]
        begin, stop = self.first[owner], self.last[owner]
        back, ahead = begin.copy(), stop.copy()
        inner = owner[1:] == owner[:-1]
        back[1:][inner] = node[:-1][inner]
        ahead[:-1][inner] = node[1:][inner] + self.k
        return back, ahead


def _cut_nodes(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_chunks(batches):
            words = _Words(texts, window)
            node, owner = words.nodes, words.owner[words.nodes]
            back, ahead = words.edges()
            # Edges that end with the text get another code than equal words inside a text.
            edge_in = words.sums.of(back, node + words.k) + (back == words.first[owner]) * MIX
            edge_out = words.sums.of(node, ahead) + (ahead == words.last[owner]) * MIX
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(ids, np.int64)[owner]), *(pa.array(x.view(np.int64)) for x in (words.code[node], edge_in, edge_out))],
                ["doc_id", "node", "edge_in", "edge_out"])

    return cut


_PLACES = "code bigint, twin bigint, doc_id bigint, start int, n int, repeat boolean"


def _places(code, twin, doc, start, n, repeat) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(code, pa.int64()), pa.array(twin, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int32()),
         pa.array(n, pa.int32()), pa.array(repeat, pa.bool_())], ["code", "twin", "doc_id", "start", "n", "repeat"])


def _follow_paths(window: int):
    """Settle windows on nonbranching paths; send the others on by the hash of their words."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), *(batch.column(i).to_pylist() for i in (2, 3))):
                held.append(row)
                size += len(row[1])
                if size >= 1_000_000:
                    yield from settle(held)
                    held, size = [], 0
        if held:
            yield from settle(held)

    def settle(rows):
        words = _Words([r[1] for r in rows], window)
        node, owner = words.nodes, words.owner[words.nodes]
        if not len(node):
            return
        # Flags of the repeated k-mers: 1 for always the same next edge, 2 for the same previous one.
        flag_node = np.concatenate([np.array(r[2], np.int64) for r in rows]).view(np.uint64)
        flags = np.concatenate([np.array(r[3], np.int64) for r in rows])
        by = np.argsort(flag_node, kind="stable")
        flag_node, flags = flag_node[by], flags[by]
        at = np.minimum(np.searchsorted(flag_node, words.code[node]), len(flag_node) - 1)
        repeated = flag_node[at] == words.code[node]
        flag = np.where(repeated, flags[at], 0)
        back, ahead = words.edges()
        # A path goes on through every k-mer that always has the same next (or previous) edge.
        goes, came = (flag & 1) > 0, (flag & 2) > 0
        place, inner = np.arange(len(node)), owner[1:] == owner[:-1]
        stop = np.minimum.accumulate(np.where(goes & np.append(inner, False), len(node), place)[::-1])[::-1]
        begin = np.maximum.accumulate(np.where(came & np.append([False], inner), -1, place))
        right = np.where(goes[stop], ahead[stop], node[stop] + words.k)
        left = np.where(came[begin], back[begin], node[begin])
        # A window is judged by its own smallest k-mer, so equal windows are judged alike: on that
        # k-mer's path it repeats wherever it stands, off the path its words are compared.
        at = np.flatnonzero(words.whole)
        pick = np.searchsorted(node, at)
        rest = np.flatnonzero(words.code[node[pick]] != words.least[at])
        while len(rest):
            pick[rest] += 1
            rest = rest[words.code[node[pick[rest]]] != words.least[at[rest]]]
        on_path = (left[pick] <= at) & (at + window <= right[pick])
        open_, at = at[repeated[pick] & ~on_path], at[repeated[pick] & on_path]
        ids = np.array([r[0] for r in rows], np.int64)
        code, twin = (s.of(open_, open_ + window).view(np.int64) for s in (words.sums, words.twin))
        by = np.lexsort((twin, code))
        open_, code, twin = open_[by], code[by], twin[by]
        new = groups_of(code, twin)
        # Windows met several times in this chunk are settled; one row tells the other chunks.
        several = ~new
        several[:-1] |= ~new[1:]
        doc = words.owner[open_]
        yield _places(code[new], twin[new], ids[doc[new]], (open_ - words.first[doc])[new], np.ones(new.sum(), int), several[new])
        starts = np.sort(np.concatenate((at, open_[several])))
        if len(starts):
            head = np.ones(len(starts), bool)
            head[1:] = (starts[1:] != starts[:-1] + 1) | (words.owner[starts[1:]] != words.owner[starts[:-1]])
            first = np.flatnonzero(head)
            n = np.diff(np.append(first, len(starts)))
            starts = starts[first]
            doc = words.owner[starts]
            spread = mixed(ids[doc].astype(np.uint64) * MIX + starts.astype(np.uint64)).view(np.int64)
            yield _places(spread, np.full(len(n), None), ids[doc], starts - words.first[doc], n, np.ones(len(n), bool))

    return follow


def _match_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over rows sorted by (code, twin): keep settled runs and windows that have an equal one."""
    held, linked = None, False
    out = lambda rows, keep: pa.RecordBatch.from_arrays([pa.array(rows[i][keep], t) for i, t in ((2, pa.int64()), (3, pa.int32()), (4, pa.int32()))], ["doc_id", "start", "n"])
    for batch in batches:
        run = batch.column(1).is_null().to_numpy(zero_copy_only=False)
        rows = [(batch.column(i).fill_null(0) if i == 1 else batch.column(i)).to_numpy(zero_copy_only=False) for i in range(6)]
        if run.any():
            yield out(rows, run)
            rows = [x[~run] for x in rows]
        if not len(rows[0]):
            continue
        if held is not None:
            rows = [np.concatenate(([h], x)) for h, x in zip(held, rows)]
        new = groups_of(rows[0], rows[1])
        new[0] = not linked
        keep = rows[5].astype(bool) | ~new | np.concatenate((~new[1:], [False]))
        yield out([x[:-1] for x in rows], keep[:-1])
        held, linked = [x[-1] for x in rows], not new[-1]
    if held is not None and (linked or held[5]):
        yield out([np.array([x]) for x in held], np.ones(1, bool))


def _remove(window: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").split() for t in batch.column(1).cast(pa.binary()).to_pylist()]
            spans = [joined_spans([(r["start"], r["start"] + r["n"] + window - 1) for r in runs or []]) for runs in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(t) for t in texts], pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                pa.array([b" ".join(w for part in without(t, s) for w in part) for t, s in zip(texts, spans)]).cast(pa.string()),
            ], ["doc_id", "n_words", "removed", "kept"])

    return remove


def remove_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Drop every word covered by ``window`` consecutive words that also start anywhere else.

    All occurrences go, also within one document; windows are judged on the input
    and never cross documents. Returns (doc_id, n_words, removed: sorted disjoint
    word spans, kept: the other words joined by one space). Words are runs without
    ASCII whitespace. Null and empty texts have no words. doc_id is an integer;
    rows without one are left out.

    The graph's nodes are word k-mers, thinned to those that are smallest in some
    window, so every window holds one; its edges are the words between successive
    nodes. Joins tell every node whether it repeats and whether it always has the
    same next and previous edge. Through such nodes paths do not branch and compact
    into long spans, which repeat as a whole. Windows that leave a path are compared
    by a 128-bit hash of their words, place by place.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    nodes = stored(texts.mapInArrow(_cut_nodes(window), "doc_id bigint, node bigint, edge_in bigint, edge_out bigint"), "nodes")
    same = lambda side: (F.min(side) == F.max(side)).cast("int")
    repeated = (
        nodes.groupBy("node").agg(F.count("*").alias("n"), (same("edge_out") + 2 * same("edge_in")).alias("flag"))
        .where("n > 1").select("node", "flag", "n")
    )
    # Fewer than FREQUENT nodes can hold more than that share of all rows each. Broadcasting them keeps a
    # phrase of very many documents out of the shuffle, where all its rows would land in one task.
    share = F.lit(nodes.count() / FREQUENT)
    frequent = F.broadcast(repeated.where(F.col("n") > share).select("node", "flag"))
    marked = nodes.select("doc_id", "node").join(frequent, "node", "left")
    flagged = marked.where("flag is not null").unionByName(
        marked.where("flag is null").drop("flag").join(repeated.where(F.col("n") <= share).drop("n"), "node"))
    flags = (
        flagged.groupBy("doc_id")
        .agg(F.collect_set(F.struct("node", "flag")).alias("flags"))
        .select("doc_id", F.col("flags.node").alias("nodes"), F.col("flags.flag").alias("flags"))
    )
    repeats = (
        texts.join(flags, "doc_id").mapInArrow(_follow_paths(window), _PLACES)
        .repartition("code").sortWithinPartitions("code", "twin")
        .mapInArrow(_match_windows, "doc_id bigint, start int, n int")
        .groupBy("doc_id").agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    )
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        _remove(window), "doc_id bigint, n_words bigint, removed array<struct<start:int,end:int>>, kept string")
