"""Find and collapse text that repeats itself over and over, through a grammar of the word sequence."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST = 6  # words in the shortest run
REPEATS = 4  # times that a run holds its period, at least

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _shared(words: np.ndarray, a: int, b: int, most: int) -> int:
    """How many words from ``a`` on equal those from ``b`` on, ``most`` at most."""
    done, step = 0, 16
    while done < most:
        n = min(step, most - done)
        differ = words[a + done : a + done + n] != words[b + done : b + done + n]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + n, step * 4
    return done


def _candidates(words: np.ndarray, middle: np.ndarray, most: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
    """(rule, period) pairs whose period may fill two rounds on one side (1: after, -1: before) of the middle."""
    rule = np.repeat(np.arange(len(most)), most)
    period = np.arange(1, len(rule) + 1) - np.repeat(np.cumsum(most) - most, most)
    near, far = (0, -1) if side > 0 else (-1, 0)

    def holding(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        same = words[at] == words[at + side * period]
        return rule[same], period[same]

    rule, period = holding(middle[rule] + near)
    rule, period = holding(middle[rule] + far)
    for part in (1, 2, 4):
        rule, period = holding(middle[rule] + near + side * ((period - 1) // part))
    return rule, period


def crossing_runs(words: np.ndarray, begin: np.ndarray, middle: np.ndarray, end: np.ndarray) -> list[tuple[int, int, int, int]]:
    """(rule, start, stop, period) of the runs across the middle of each stretch, as far as the stretch reaches.

    A run holds its period four times, so two of them lie on one side of the middle. Any
    period that fits there is checked at a few words first. Once a period is
    known, its multiples only give the same run again.
    """
    back, total, found = words[::-1], len(words), set()
    for side, room in ((1, end - middle), (-1, middle - begin)):
        most = np.where(end - begin >= LEAST, np.minimum(room // 2, (end - begin) // REPEATS), 0)
        last, known = -1, []
        for rule, q in zip(*(c.tolist() for c in _candidates(words, middle, most, side))):
            if rule != last:
                last, known = rule, []
                lo, cut, hi = int(begin[rule]), int(middle[rule]), int(end[rule])
            if any(q % p == 0 and reach >= q for p, reach in known):
                continue
            at = cut if side > 0 else cut - q
            start = at - _shared(back, total - at, total - at - q, at - lo)
            stop = at + q + _shared(words, at, at + q, hi - at - q)
            known.append((q, stop - cut if side > 0 else cut - start))
            if stop - start >= max(LEAST, REPEATS * q):
                found.add((rule, start, stop, q))
    return sorted(found)


def _most_frequent(weight: np.ndarray) -> np.ndarray:
    """Which pairs to replace: those that outweigh both neighbours; of equal overlapping ones every second."""
    first = np.concatenate([[True], weight[1:] != weight[:-1]])
    group = np.cumsum(first) - 1
    starts = np.flatnonzero(first)
    peaks = np.concatenate([[0], weight[starts], [0]])
    wins = (peaks[1:-1] > peaks[:-2]) & (peaks[1:-1] > peaks[2:])
    return wins[group] & ((np.arange(len(weight)) - starts[group]) % 2 == 0)


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, stop, period) of all runs in ``words``; ``text`` is the number of the text each word belongs to.

    Re-Pair: pairs of symbols that occur most often become symbols of their own, round
    after round, until repeats are rare; what is left of each text is then paired up until
    one symbol is left. Each symbol stands for one stretch of words however often it occurs.
    Runs across its middle are computed once and then translated to all its places.
    """
    kinds = int(words.max(initial=-1)) + 1
    symbol, at, size = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
    rules: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    runs: list[tuple[int, int, int, int]] = []
    known = kinds
    while (joint := text[1:] == text[:-1]).any():
        key = np.where(joint, symbol[:-1] * known + symbol[1:], -1)
        code, _ = pd.factorize(key)
        weight = np.where(joint, np.bincount(code)[code], 0)
        if (weight > 1).sum() * 10 > len(symbol):
            chosen = _most_frequent(np.where(weight > 1, weight * len(key) + code, 0)) & (weight > 1)
        else:
            starts = np.flatnonzero(np.concatenate([[True], ~joint]))
            chosen = joint & ((np.arange(len(key)) - starts[np.cumsum(np.concatenate([[True], ~joint])) - 1][:-1]) % 2 == 0)
        left = np.flatnonzero(chosen)
        code, distinct = pd.factorize(key[left])
        example = np.empty(len(distinct), np.int64)
        example[code[::-1]] = left[::-1]
        begin, middle = at[example], at[example + 1]
        runs += [(known + r, a - begin[r], b - begin[r], q)
                 for r, a, b, q in crossing_runs(words, begin, middle, middle + size[example + 1])]
        rules.append((symbol[example], symbol[example + 1], middle - begin))
        symbol[left], size[left] = known + code, size[left] + size[left + 1]
        known += len(distinct)
        kept = np.ones(len(symbol), bool)
        kept[left + 1] = False
        symbol, at, size, text = symbol[kept], at[kept], size[kept], text[kept]
    return _largest(_places(symbol, at, kinds, known, rules, runs), len(words))


def _places(symbol: np.ndarray, at: np.ndarray, kinds: int, known: int, rules: list, runs: list) -> np.ndarray:
    """Rows (period, start, stop): the runs of every symbol at every place that derives from the roots."""
    if not runs:
        return np.empty((0, 3), np.int64)
    table = np.array(runs, np.int64)
    own = np.bincount(table[:, 0], minlength=known)
    first = np.cumsum(own) - own
    live, done = own > 0, kinds
    for left, right, _ in rules:
        live[done : done + len(left)] |= live[left] | live[right]
        done += len(left)
    left, right, cut = (np.concatenate(parts) for parts in zip(*rules))
    found = []
    while True:
        symbol, at = symbol[live[symbol]], at[live[symbol]]
        if not len(symbol):
            return np.concatenate(found)
        n = own[symbol]
        row = np.repeat(first[symbol] - np.cumsum(n) + n, n) + np.arange(n.sum())
        here = np.repeat(at, n)
        found.append(np.stack([table[row, 3], here + table[row, 1], here + table[row, 2]], axis=1))
        rule = symbol - kinds
        symbol, at = np.concatenate([left[rule], right[rule]]), np.concatenate([at, at + cut[rule]])


def _largest(found: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop every interval that lies inside another one of its period: a part of a run, seen from a smaller symbol."""
    period, start, stop = found[np.lexsort((-found[:, 2], found[:, 1], found[:, 0]))].T
    reach = period * (total + 1) + stop
    new = np.concatenate([[True], reach[1:] > np.maximum.accumulate(reach)[:-1]])[: len(reach)]
    order = np.lexsort((period[new], start[new]))
    return start[new][order], stop[new][order], period[new][order]


def _collapsed(texts: list[list[bytes]]) -> Iterator[tuple[int, list[dict], bytes]]:
    """(words, runs, remaining text) of each text."""
    ids: dict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    words = np.fromiter((ids[w] for t in texts for w in t), np.int64, int(sizes.sum()))
    start, stop, period = find_runs(words, np.repeat(np.arange(len(texts)), sizes))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, stop, -1)
    kept = np.cumsum(change)[:-1] == 0
    bounds = np.searchsorted(start, np.concatenate([[0], ends]))
    for i, (text, end) in enumerate(zip(texts, ends.tolist())):
        begin, mine = end - len(text), slice(bounds[i], bounds[i + 1])
        runs = [{"start": a - begin, "length": b - a, "period": q}
                for a, b, q in zip(start[mine].tolist(), stop[mine].tolist(), period[mine].tolist())]
        yield len(text), runs, b" ".join(compress(text, kept[begin:end].tolist()) if runs else text)


def collapse_runs(documents: DataFrame, chunk_words: int = 300_000) -> DataFrame:
    """Periodic runs of every text, and the text with each run cut down to one period.

    Words are separated by ASCII white space. A run is a stretch of at least six words
    that repeats its first ``period`` words at least four times in all, as far as it reaches.
    Returns one row per row of ``documents(doc_id, text)``: doc_id, n_words, runs (start, length,
    period; by start, then period), kept (the remaining words, joined by single spaces). Null,
    empty and blank texts have no words; repeated rows and null doc_ids are kept as they are.

    Texts are independent, so nothing is shuffled. Each task handles about ``chunk_words``
    words at a time, which share one grammar; a longer text is a chunk of its own.
    """
    schema = pa.schema([("doc_id", pa.null()), ("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("kept", pa.binary())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or b"").split() for t in batch["text"].to_pylist()]
            first, held = 0, 0
            for i, text in enumerate(texts):
                held += len(text)
                if held >= chunk_words or i == len(texts) - 1:
                    n_words, runs, kept = zip(*_collapsed(texts[first : i + 1]))
                    columns = [batch["doc_id"].slice(first, i + 1 - first), *(pa.array(c, f.type) for c, f in zip((n_words, runs, kept), list(schema)[1:]))]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                    first, held = i + 1, 0

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return (
        documents.select("doc_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(collapse, f"doc_id {id_type}, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, kept binary")
        .withColumn("kept", F.col("kept").cast("string"))
    )
