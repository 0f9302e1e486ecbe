"""Text quality scores from an additive model of boosted lookup tables with pairwise interactions."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = (
    "words", "word_length", "distinct_words", "top_word", "lines", "repeated_lines", "upper", "digits",
    "symbols", "stops", "not_ascii", "short_words", "repeated_pairs",
)


def text_features(text: bytes) -> list[float]:
    """What a text looks like, as one number per entry of ``FEATURES``; 0 throughout for an empty text."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [x for x in text.split(b"\n") if x]
    letters, counts = sum(map(len, words)), Counter(words)
    stops = int(seen[[33, 44, 46, 63]].sum())
    return [
        float(np.log1p(n)), letters / n, len(counts) / n**0.8, max(counts.values()) / n, len(lines) / n,
        1 - len(set(lines)) / max(len(lines), 1), seen[65:91].sum() / size, seen[48:58].sum() / size,
        (seen[33:48].sum() + seen[58:65].sum() + seen[91:97].sum() + seen[123:127].sum() - stops) / size,
        stops / n, seen[128:].sum() / size, sum(len(w) < 4 for w in words) / n,
        1 - len(set(zip(words, words[1:]))) / max(n - 1, 1),
    ]


def _grow(g: np.ndarray, h: np.ndarray, leaves: int) -> np.ndarray:
    """A shallow regression tree over ordered bins, returned as one value per bin."""
    parts, value = [(0, len(g))], np.zeros(len(g))
    gain = lambda a, b: g[a:b].sum() ** 2 / (h[a:b].sum() + 1)
    while len(parts) < leaves:
        best = max(
            ((gain(a, c) + gain(c, b) - gain(a, b), a, c, b) for a, b in parts for c in range(a + 1, b)), default=(0,))
        if best[0] <= 1e-9:
            break
        _, a, c, b = best
        parts.remove((a, b))
        parts += [(a, c), (c, b)]
    for a, b in parts:
        value[a:b] = g[a:b].sum() / (h[a:b].sum() + 1)
    return value


@dataclass
class AdditiveModel:
    """Bin edges per feature, a table of log-odds per feature and one per interacting pair."""

    base: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row: one lookup and addition per table."""
        at = self.bins(x)
        total = np.full(len(x), self.base)
        for table, b in zip(self.tables, at):
            total += table[b]
        for (i, j), table in self.pairs.items():
            total += table[at[i], at[j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_additive(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.2, bins: int = 24, pairs: int = 6
) -> AdditiveModel:
    """Boost one feature at a time, round after round, then the pairs that explain most of the rest.

    Without labels, or with labels of one kind, the model gives every text the same score.
    """
    share = (y.sum() + 0.5) / (len(y) + 1)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for j in range(x.shape[1])]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], {})
    if len(np.unique(y)) < 2:
        return model
    at, total = model.bins(x), np.full(len(x), model.base)

    def slopes():
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, table in enumerate(model.tables):
            g, h = slopes()
            step = rate * _grow(np.bincount(at[j], g, len(table)), np.bincount(at[j], h, len(table)), 3)
            table += step
            total += step[at[j]]

    def grid(i, j, values):
        shape = len(model.tables[i]), len(model.tables[j])
        return np.bincount(at[i] * shape[1] + at[j], values, shape[0] * shape[1]).reshape(shape)

    def quadrants(i, j):
        """The best cross of one cut per feature: its gain and the value of each cell."""
        g, h = slopes()
        g, h = (np.pad(grid(i, j, v).cumsum(0).cumsum(1), ((1, 0), (1, 0))) for v in (g, h))
        corners = lambda s: (s[1:-1, 1:-1], s[1:-1, -1:] - s[1:-1, 1:-1], s[-1:, 1:-1] - s[1:-1, 1:-1],
                             s[-1, -1] - s[1:-1, -1:] - s[-1:, 1:-1] + s[1:-1, 1:-1])
        gs, hs = corners(g), corners(h)
        gain = sum(a**2 / (b + 1) for a, b in zip(gs, hs))
        if not gain.size:
            return 0.0, None
        a, b = np.unravel_index(np.argmax(gain), gain.shape)
        low, right, down, rest = (float(u[a, b] / (v[a, b] + 1)) for u, v in zip(gs, hs))
        value = np.full((g.shape[0] - 1, g.shape[1] - 1), rest)
        value[: a + 1, : b + 1], value[: a + 1, b + 1 :], value[a + 1 :, : b + 1] = low, right, down
        return float(gain[a, b]), value

    ranked = sorted(combinations(range(x.shape[1]), 2), key=lambda p: -quadrants(*p)[0])
    for i, j in ranked[:pairs]:
        model.pairs[i, j] = np.zeros((len(model.tables[i]), len(model.tables[j])))
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = quadrants(i, j)[1]
            if step is not None:
                table += rate * step
                total += rate * step[at[i], at[j]]
    return model


def _featured(documents: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "features"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(read, "doc_id bigint, features array<double>")


def fit_quality(documents: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> AdditiveModel:
    """Fit the model on ``labels(doc_id, label)`` of 0 and 1.

    At most ``max_rows`` labelled rows are used, chosen by a hash of doc_id; that many
    rows of features come to the driver, whatever the size of the tables. Null
    labels and labels without a document are ignored.
    """
    chosen = (
        labels.where("label is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("id"), "label")
        .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_rows)
    )
    # The broadcast side has max_rows rows of two numbers at most.
    known = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("id"), "left_semi")
    rows = _featured(known).join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("doc_id", "features", "label").toPandas()
    rows = rows.sort_values("doc_id")
    x = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    return fit_additive(x, rows["label"].to_numpy(float))


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """(doc_id, score): how likely label 1 is, from the text alone.

    Null texts score like empty ones; doc_id may be null and of any type.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([text_features(t or b"") for t in batch.column(1).cast(pa.binary()).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(model.score(x.reshape(-1, len(FEATURES))))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
